"""Byte-level BPE encoding and decoding with a given public vocabulary.

Most of a corpus is the same words over and over, so each task splits its texts into words,
encodes every distinct word once and joins the ids back by position.  The word table lives in
the task: ids are several times larger than stored text, and joining a corpus-wide table by
position would shuffle all of them.

A cut is made only before a single space between two other characters, where byte-level BPE
never merges, so the ids are exactly those of encoding the text in one piece.  Ids are packed
as little-endian unsigned 32-bit integers.  Decoding joins ids to their byte pieces.

Equal texts have equal ids, and an empty table gives an empty result.  Null and empty texts have no tokens and decode to the empty text.  A special token's string in
a text becomes that token's id, as the tokenizer itself does it.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Distinct words that a task keeps at a time; beyond it the table starts anew.
TABLE_WORDS = 250_000
# Rows whose results are held before they are handed on.
SLICE = 256

_SPACES = re.compile(r" \s|\s |\0")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def load_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer definition as text, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def split_words(text: str) -> list[str]:
    """``text`` cut before each space that stands alone between two other characters."""
    return _CUT.split(text) if _SPACES.search(text) else text.replace(" ", "\0 ").split("\0")


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in small parts: ids of a whole batch of long texts take more memory than the texts."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


def encode(text: Column | str, vocabulary: str) -> Column:
    """The packed token ids of a text column."""

    @F.arrow_udf("binary")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        table: dict[str, bytes] = {}

        def ids(text: str | None) -> bytes:
            words = split_words(text or "")
            if new := list(set(words).difference(table)):
                if len(table) > TABLE_WORDS:
                    table.clear()
                    new = list(set(words))
                encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                table.update(zip(new, (array("I", e.ids).tobytes() for e in encoded)))
            return b"".join(map(table.__getitem__, words))

        for texts in _slices(batches):
            yield pa.array((ids(t.as_py()) for t in texts), pa.binary(), size=len(texts))

    return of(text)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter to byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes of each token, by id."""
    model, letters = json.loads(vocabulary), _byte_letters()
    by_id = {i: bytes(letters[c] for c in token) for token, i in model["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of packed token ids."""

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = pieces(vocabulary).__getitem__
        for packed in _slices(batches):
            yield pa.array((b"".join(map(piece, array("I", p.as_py() or b""))).decode("utf-8", "replace")
                            for p in packed), pa.string(), size=len(packed))

    return of(ids)
