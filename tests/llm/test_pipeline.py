import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from paddock.llm.common import read_table  # after the check that the pipeline is there


def folder(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_stages_keep_clean_documents(spark):
    docs = read_table(spark, folder(), "documents").collect()
    schema = read_table(spark, folder(), "documents").schema
    kept = spark.createDataFrame(docs, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = kept.count()
        kept = spark.createDataFrame(stage(spark, kept, folder()).collect(), schema)
        assert 0.7 * before < kept.count() <= before
    ids = corpus_pipeline.STAGES[-1][1](spark, kept, folder())
    assert ids.count() == kept.count() and corpus_pipeline.run(spark, folder()).count() == kept.count()


def test_odd_rows(spark):
    # the password is made up for the test
    rows = [(1, None, "en", 1), (2, "", None, 2), (3, "a clean little text about rivers", "en", None), (3, "a clean little text about rivers", "en", None),
            (4, "A clean little text about rivers", None, 4), (None, "nobody named this other text", "en", 5), (6, "see é password=abcdef123456 here and token: 'zyxwvu987654'", "en", 6)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, n_chars long, key string")
    one, two, three, four, last = (f for _, f in corpus_pipeline.STAGES)
    assert one(spark, docs, folder()).count() == 5
    kept = two(spark, docs, folder())
    assert kept.columns == docs.columns and sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1, 3, 6]
    assert three(spark, docs, folder()).count() == len(rows) and three(spark, docs, folder()).columns == docs.columns
    texts = {r.doc_id: r.text for r in four(spark, docs, folder()).collect()}
    assert texts[6] == "see é [secret] here and [secret]'" and texts[3] == rows[2][1] and texts[1] is None
    assert last(spark, docs, folder()).count() == len(rows)


def test_no_rows(spark):
    docs = read_table(spark, folder(), "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder()).count() == 0
