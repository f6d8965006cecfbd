import random
from collections import Counter

import numpy as np
import pytest

from paddock.llm.suffixes import remove_repeats, suffix_order


@pytest.mark.parametrize("seed", range(30))
def test_order_of_suffixes(seed):
    rng = random.Random(seed)
    text = [rng.randrange(1, 4) for _ in range(rng.randrange(1, 80))]
    order, rank = suffix_order(np.array(text), len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert rank[order].tolist() == list(range(len(text)))


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {i + k for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for k in range(length)}
        out.append((len(d), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(d) if i not in gone)))
    return out


@pytest.mark.parametrize("length, sorted_bytes", [(40, 2_000_000), (200, 2_000_000), (40, 300), (200, 0)])
def test_against_every_window(spark, length, sorted_bytes):
    rng = random.Random(length)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [prose(rng.randrange(length - 5, 3 * length)) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [rng.choice([prose(rng.randrange(2 * length)), rng.choice(shared), rng.choice(shared)[:length + rng.randrange(5)]]) for _ in range(4)]
        texts.append("".join(parts))
    near = prose(5 * length)
    texts += [near[:i] + "X" + near[i + 1:] for i in rng.sample(range(len(near)), 10)]
    texts += [None, "", "short", texts[0], texts[0], "ab" * length, "same " * 3000, "\0" * length, "\0" * (length + 1), shared[0] + shared[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length, sorted_bytes).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, length)


def test_common_footer_in_many_texts(spark):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    footer = prose(250)
    texts = [prose(300) + footer + prose(300) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, 200, 10_000).collect()}
    assert [rows[i] for i in range(len(texts))] == plain(texts, 200)


def test_no_rows_and_no_ids(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = remove_repeats(spark.createDataFrame([(None, "x" * 300), (None, "x" * 300)], "doc_id long, text string")).collect()
    assert [r.n_removed for r in rows] == [300, 300]


def test_very_long_text(spark):
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    part = prose(5_000)
    texts = [prose(150_000) + part + prose(100_000) + part[100:4_000] + "z" * 20_000, part[1_000:1_300], prose(400)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, row string, anchor string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == plain(texts, 200)
