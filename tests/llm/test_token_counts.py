import random

import pytest
from sentencepiece import SentencePieceProcessor

from paddock.llm.sentencepiece_bpe import read_model
from paddock.llm.token_counts import TokenLengths, count_tokens, frequent_pre_tokens, pre_tokens, token_counts

ODD = ["", " ", "a", "a ", " a", "  two  spaces ", "▁mark a▁b ▁", "<0x0A><s></s>", "\x00\t\n", "line\n line \n\nline", "漢字 😀 é é",
       "a" * 3000, " " * 2001, "the end of the line " * 20_000]


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_equals_the_library(model):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab  \n\t▁aéü漢字😀x1<>0A\x00the", k=rng.randrange(60))) for _ in range(5000)]
    expected = [len(ids) for ids in SentencePieceProcessor(model_proto=model).encode(texts)]
    for frequent in ({}, {"the": 1}):
        known = TokenLengths(model, frequent)
        assert known.count(texts) == known.count(texts) == expected


def test_full_cache_falls_back_on_the_frequent_words(model, monkeypatch):
    monkeypatch.setattr("paddock.llm.token_counts.REMEMBERED", 10)
    known = TokenLengths(model, {"the": 1})
    known.count([" ".join(map(str, range(50)))])
    assert known.count(["the end"]) == [2] and set(known) == {"the", "end"}


@pytest.mark.parametrize("frequent", [None, [], ["the", "the", "two words", "x" * 100_000]])
def test_columns(spark, model, frequent):
    lib = SentencePieceProcessor(model_proto=model)
    rows = [(i, t, 9) for i, t in enumerate([*ODD, None, ODD[2], ODD[-1]])] + [(None, "no id", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    expected = sorted(repr((i, len((t or "").encode()), n := len(lib.encode(t or "")), n > 4096)) for i, t, _ in rows)
    assert sorted(repr(tuple(r)) for r in token_counts(docs, model, frequent=frequent).collect()) == expected
    assert sorted(r.n_tokens for r in count_tokens(docs, model, frequent).collect()) == sorted(len(lib.encode(t or "")) for _, t, _ in rows)


def test_no_rows(spark, model):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_frequent_words_come_from_all_tasks(spark):
    docs = spark.range(1000).selectExpr("concat('common of the text ', id, ' common ', id % 50) text").repartition(200)
    assert frequent_pre_tokens(docs, size=200)[0] == "common"
    assert set(frequent_pre_tokens(docs, size=4)) == {"common", "of", "the", "text"}
    assert pre_tokens("a  b ") == ["a", " b", ""]
