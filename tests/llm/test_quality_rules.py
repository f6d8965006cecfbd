import os
import random
import re

import pytest
from pyspark.sql import functions as F

from paddock.llm.common import read_table, running_sum
from paddock.llm.quality import quality


def plain(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_odd_rows(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a ", "B ", "cc ", "é#", "\n", " \t", "d|", " ", "😀 ", "a b a b "], k=rng.randrange(80))) for _ in range(200)]
    texts += [None, "", "\n \n", "one two three four five " * 2, "same line\n" * 30]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)] + [(None, texts[0], True)], "doc_id long, text string, kept boolean")
    rows = quality(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        expected = plain(texts[r.doc_id or 0])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id or 0]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept)


def test_long_text(spark):
    docs = spark.createDataFrame([(1, "word again " * 100_000), (2, " ".join(f"w{i}" for i in range(200_000)))], "doc_id long, text string")
    found = {r.doc_id: r.n_repeat_words for r in quality(docs).collect()}
    assert found == {1: 200_000, 2: 0}


def test_agrees_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality(read_table(spark, folder, "documents")).where("not base_failed").select("doc_id", "kept")
    rows = judged.join(read_table(spark, folder, "labels"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_one_bad_vote_is_outvoted(spark):
    # prose, damaged text and headings are made up for the test
    rng = random.Random(8)
    prose = lambda: [" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 8))) for _ in range(9)) + "." for _ in range(10)]
    sound = ["\n".join(prose()) for _ in range(150)]
    ruled = ["*" * 40 + "\n" + "\n".join(prose()) for _ in range(10)]
    capitals = ["\n".join(prose()).upper() for _ in range(10)]
    damaged = ["\n".join(prose()).replace(" ", "### ") for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(sound + ruled + capitals + damaged)), "doc_id long, text string")
    kept = {r.doc_id for r in quality(docs).where("kept").collect()}
    assert kept == set(range(170))


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 1000])
def test_running_sum(spark, n):
    numbers = list(range(n))
    row = spark.createDataFrame([(numbers,)], "x array<long>").select(running_sum(F.col("x")).alias("s")).first()
    assert row.s == [sum(numbers[:i + 1]) for i in range(n)]


def test_no_rows(spark):
    assert quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
