"""The corpus pipeline: every stage on odd rows, and all of them in a row."""
import corpus_pipeline
import pytest
from conftest import LONG
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture
def odd_docs(made, spark):
    """Nulls in every column and repeated rows besides the made-up documents."""
    more = spark.createDataFrame([(None, None, None, None, None)] * 2 + [(None, "amber birch cedar delta", "en", None, None)] * 2, made.select(COLUMNS).schema)
    return made.select(COLUMNS).union(more)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, odd_docs, name, stage):
    out = stage(spark, odd_docs, "")
    last = stage is corpus_pipeline.tokens
    assert out.columns == (["doc_id", "n_tokens", "ids"] if last else COLUMNS)
    rows = out.collect()
    assert 0 < len(rows) and (last or set(map(tuple, rows)) <= set(map(tuple, odd_docs.collect())))
    assert stage(spark, odd_docs.limit(0), "").count() == 0


def test_what_each_stage_drops(spark, odd_docs):
    def kept(stage):
        return [r.text for r in stage(spark, odd_docs, "").collect()]

    assert not {None, "", " \n\t", "12345 !!"} & set(kept(corpus_pipeline.known_language))
    distinct = kept(corpus_pipeline.distinct_texts)
    assert distinct.count("Amber birch cedar") + distinct.count("amber BIRCH cedar") + distinct.count("amber birch cedar") == 1
    near = kept(corpus_pipeline.distinct_contents)
    assert sum(t is not None and t.lower().startswith(LONG[:40]) for t in near) == 1
    assert "word" in near and sum((t or "").startswith("über") for t in near) == 1


def test_run_on_stored_documents(spark, stored_docs, tmp_path):
    stored_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text for r in stored_docs.select("doc_id", "text").collect()}
    assert len({r.doc_id for r in rows}) > 0.6 * len({t for t in texts.values() if t})
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in rows)
    empty = tmp_path / "empty"
    stored_docs.filter(F.lit(False)).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
