"""Token ids against the tokenizer itself, and the round trip back to the text."""
import os
import sys

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revline.llm import bpe


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_round_trip(docs):
    vocabulary = bpe.load_vocabulary()
    rows = docs.withColumn("packed", bpe.encode("text", vocabulary)).withColumn(
        "back", bpe.decode("packed", vocabulary)).collect()
    tokenizer = library()
    for r in rows:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.packed, "<u4").tolist() == ids
        assert r.back == tokenizer.decode(ids, skip_special_tokens=False) == (r.text or "")


def test_cuts_never_change_the_ids():
    tokenizer = library()
    odd = [chr(c) for c in range(sys.maxunicode) if not 0xD800 <= c < 0xE000 and (c < 0x3100 or c % 97 == 0)]
    texts = [f"a{c} b {c} {c}c  {c} d\n {c}" for c in odd]
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    words = [bpe.split_words(t) for t in texts]
    assert ["".join(w) for w in words] == texts
    flat = iter(tokenizer.encode_batch([w for ws in words for w in ws], add_special_tokens=False))
    for text, ws in zip(whole, words):
        assert text.ids == [i for _ in ws for i in next(flat).ids]


def test_invalid_ids_decode_to_replacement_characters(spark):
    lone = np.array([bpe.pieces(bpe.load_vocabulary()).index(b"\xc3")], "<u4").tobytes()
    df = spark.createDataFrame([(bytearray(lone),), (None,)], "ids binary")
    assert [r[0] for r in df.select(bpe.decode(F.col("ids"), bpe.load_vocabulary())).collect()] == ["�", ""]
