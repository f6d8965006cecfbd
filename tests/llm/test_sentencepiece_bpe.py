import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from paddock.llm.sentencepiece_bpe import MergeTable, decode, encode, read_model, round_trip


@pytest.fixture(scope="module")
def model():
    return read_model()


ODD = ["", " ", "  two  spaces ", "▁mark a▁b", "<0x0A><s></s>", "\x00\t\n", "漢字 😀 é é", "a" * 3000, " " * 2001, "ab" * 2000,
       "the end of the line " * 20_000]


def test_matches_the_library(model):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab  \n\t▁aéü漢字😀x1<>0A\x00the", k=rng.randrange(60))) for _ in range(5000)]
    lib, table = SentencePieceProcessor(model_proto=model), MergeTable(model)
    expected = lib.encode(texts, add_eos=True)
    assert [x.tolist() for x in table.encode(texts)] == expected


@pytest.mark.parametrize("parts", [[*"abcdefghijklmnopqrstuvwxyzABC0123456789+/"], ["a", "aaaa", "the", "ing", "=", "=="], [*"ab"], [*"的一是不了人我在有他"]])
def test_long_text_without_spaces(model, parts):
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=n)) for n in [*range(150, 260, 5), 3000, 100_000]]
    expected = SentencePieceProcessor(model_proto=model).encode(texts, add_eos=True)
    assert [x.tolist() for x in MergeTable(model).encode(texts)] == expected


def test_columns(spark, model):
    lib = SentencePieceProcessor(model_proto=model)
    rows = [(i, t, [9]) for i, t in enumerate([*ODD, None, ODD[2]])] + [(None, "no id", [9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    both = decode(encode(docs, model), model).collect()
    assert len(both) == len(rows)
    for r in both:
        assert r.ids == lib.encode(r.text or "", add_eos=True) and r.decoded == lib.decode(r.ids)
    digests = {r.doc_id: r for r in round_trip(docs, model).collect()}
    for r in both:
        d = digests[r.doc_id]
        assert d.n_tokens == len(r.ids) and d.ids_sha256 == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest()
        assert d.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_missing_ids_and_no_rows(spark, model):
    assert decode(spark.createDataFrame([(None,)], "ids array<int>"), model).first().decoded is None
    assert round_trip(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
