import os

import pytest
from pyspark.sql import functions as F

# Made-up documents: nulls, empty and wordless texts, copies, near copies, ties and one long text.
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll larch marsh north ocean pines".split()
LONG = " ".join(WORDS[i * 7 % 16] + str(i % 97) for i in range(6000))
MADE = [
    (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t", None, "b"), (4, "Amber birch cedar", "en", None),
    (5, "amber BIRCH cedar", "en", "a"), (6, "amber birch cedar", "de", "b"), (7, "Ämber birch", "de", "b"),
    (8, "ämber birch", "de", "b"), (9, LONG, "en", "a"), (10, LONG + " knoll", "en", "c"), (11, LONG.upper(), "en", "c"),
    (12, "über  zwei\n\n Zeilen <|endoftext|> it's 42 m ", "de", "c"), (13, "12345 !!", "de", None),
    (14, "word", "en", "a"), (15, "日本語のテキスト。 🙂 end", None, "d"), (15, "日本語のテキスト。 🙂 end", None, "d"),
]


@pytest.fixture(scope="session")
def made(spark):
    """The made-up documents, with extra columns whose names operators might want for themselves."""
    df = spark.createDataFrame([(i, t, l, s, len(t or "")) for i, t, l, s in MADE],
                               "doc_id long, text string, lang string, source string, n_chars long")
    return df.withColumns({c: F.lit("x") for c in ("size", "hash", "fingerprint", "turn", "copies", "ids", "found")})


@pytest.fixture(scope="session")
def stored_docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(params=["made", "stored_docs", "empty"])
def docs(request):
    if request.param == "empty":
        return request.getfixturevalue("made").limit(0)
    return request.getfixturevalue(request.param)
