import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from paddock.llm.common import read_table
from paddock.llm.secrets import find_secrets, labelled_samples, learn_models, likelihood_ratio, masked, secret_report

# Every credential here is made up for the test.
SHAPES = {
    "assign": (re.compile("(?:(?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 12),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]+)"), 16),
}


def plain(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, n)) in enumerate(SHAPES.items())
             for m in p.finditer(text or "") if len(m[1]) >= n]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def test_known_shapes_and_odd_rows(spark):
    rng = random.Random(4)
    parts = ["password", "Token", "API_KEY", "apikey", '"', "'", " ", ": ", "=", "token=abcdefabcdef", "AKIA", "AKIAABCDEFGH1234567", "0123456789abcdef",
             "é", "😀", "\n", "x.y", "deadbeef", "secret:", "ABCD", "-", "/", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "password=token:abcdefghijklmnop", "secret = 'a.b-c_d=e/f+g'", "ab " * 60_000 + "0123456789abcdef " * 2000]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] + [(None, texts[0], 3)], "doc_id long, text string, known int")
    rows = secret_report(find_secrets(docs, learn_models(docs.selectExpr("text", "1 as label").limit(0)))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        expected = plain(texts[r.doc_id or 0])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert r.spans == ",".join(expected)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in expected) for k in SHAPES]


def test_models_tell_random_strings_from_words(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    held_out = F.col("doc_id") % 2 == 0
    ratios = learn_models(labelled_samples(docs.where(~held_out)))
    judged = labelled_samples(docs.where(held_out)).where("length(text) between 16 and 60 and (label = 0 or text rlike '[G-Zg-z]')")
    right = judged.select("label", (likelihood_ratio(F.col("text"), ratios) >= 20).cast("int").alias("random")).groupBy("label").agg(
        F.avg("random").alias("share"), F.count("*").alias("n")).collect()
    share = {r.label: r.share for r in right}
    assert share[1] > 0.95 and share[0] < 0.001, right


def test_random_strings_are_added(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    ratios = learn_models(labelled_samples(docs))
    text = "é see Zq8Kx2VbW9rTn4LpYc7M and the internationalization"
    row = secret_report(find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios)).first()
    assert row.spans == "random:6:26" and row.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_kinds_of_keys_and_names(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    ratios = learn_models(labelled_samples(docs))
    rng = random.Random(12)
    alphabets = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0123456789"]
    keys = ["".join(rng.choices(a, k=n)) for a in alphabets for n in (20, 24) for _ in range(100)]
    names = ["org/wiki/Python/library", "src/main/java/com/example", "getElementsByClassName", "MAX_CONNECTION_TIMEOUT_MS", "HttpServletRequestWrapper",
             "usr/local/lib/python3/site-packages", "wp-content/uploads/2019/07/header", "XMLHttpRequestEventTarget", "2024-01-15-weekly-meeting-notes",
             "-" * 40, "_" * 20]
    rows = find_secrets(spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string"), ratios).select("doc_id", F.size("random").alias("n")).collect()
    found = {r.doc_id for r in rows if r.n}
    assert len([i for i in found if i < len(keys)]) > 0.98 * len(keys)
    assert [names[i - len(keys)] for i in found if i >= len(keys)] == []


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(docs, learn_models(labelled_samples(docs))).collect() == []


def test_masks_any_number_of_spans(spark):
    # Made-up spans that overlap, touch, repeat or are empty.
    rng, rows = random.Random(3), []
    for n in [0, 1, 2, 3, 128, 129, 700] * 10:
        text = "".join(rng.choices("abé漢😀 ", k=900))
        starts = sorted(rng.randrange(1, 880) for _ in range(n))
        rows.append((text, [(a, a + rng.randrange(1, 6)) for a in starts]))
    expected = []
    for text, found in rows:
        out, end = "", 0
        for start, stop in found:
            if start >= end:
                out += text[end:start] + "[secret]"
            end = max(end, stop)
        expected.append(out + text[end:])
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, text string, found array<struct<start:long,end:long>>")
    assert [r[1] for r in sorted(df.select("id", masked(F.col("text"), F.col("found"))).collect())] == expected
