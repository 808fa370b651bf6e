"""Language identification by compression.

Each language is a raw-content dictionary for zstandard, made of texts known to be in it.
A text is encoded with every dictionary, in blocks short enough that the dictionary rather
than the text's own start helps the encoder, and the language with the smallest total wins.
A text is rejected when the runner-up needs hardly more bytes.

Null texts and texts without a letter are ``und`` with score 0 and are rejected.  Equal sizes
go to the first language in code-point order.  With no labelled text at all every text is
``und``; with one language learned, every text with a letter is in it.  Repeated rows are judged alike, and
an empty table gives an empty result.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_LETTERS = re.compile(r"[\W\d_]+")
BLOCK = 1024
LEVEL = 5


def letters(text: str | None) -> str:
    """The words of ``text`` in lower case, so that capitals, digits and marks don't tell languages apart."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_dictionaries(labelled: DataFrame, texts: int = 24) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from rows of ``doc_id, text, lang`` whose lang is known.

    A bounded sample is enough: ``texts`` whole texts per language, chosen by a hash of the id.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("turn", F.row_number().over(order)).filter(
        F.col("turn") <= texts).select("doc_id").distinct()
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    found: dict[str, set[str]] = {}
    for lang, text in sample.collect():
        found.setdefault(lang, set()).add(letters(text))
    return {lang: "\n".join(sorted(found[lang])).encode() for lang in sorted(found)}


def identify(text: Column | str, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> Column:
    """``lang, score, accepted`` of a text column; the score is 1/n for a tie of n languages, near 1 for a clear win."""

    @F.arrow_udf("lang string, score double, accepted boolean")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = []
        for lang, content in dictionaries.items():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            encoders.append((lang, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False)))

        def judge(text: str | None) -> tuple[str, float, bool]:
            words = letters(text)
            data = words.encode()
            if not encoders or not any(map(str.isalpha, words)):
                return "und", 0.0, False
            blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
            sizes = [sum(len(encoder.compress(b)) for b in blocks) for _, encoder in encoders]
            best = min(sizes)
            scale = 1 + 0.01 * best
            score = 1 / sum(math.exp((best - s) / scale) for s in sizes)
            second = sorted(sizes)[1] if len(sizes) > 1 else math.inf
            return encoders[sizes.index(best)][0], score, second - best > min_margin * best

        for texts in batches:
            lang, score, accepted = zip(*(judge(t.as_py()) for t in texts)) if len(texts) else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["lang", "score", "accepted"])

    return of(text)
