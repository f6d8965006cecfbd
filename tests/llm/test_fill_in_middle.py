import hashlib

import pytest

from paddock.llm.fill_in_middle import arrange, fill_in_middle, joined, restore, restored, round_trip

ODD = ["", "a", "é", "漢字😀 é", "holds <M> itself", "<P", "P><S", "<<P", "\x00\n\r", " " * 40, "long é text " * 30_000]


def plain_version(text: str, doc_id) -> tuple:
    """The same result by slicing the text."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_and_restores(spark):
    rows = [(i, ODD[i % len(ODD)], "old") for i in range(400)] + [(7, None, "old"), (None, "no id", "old"), (3, ODD[3], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    expected = sorted((repr((i, *plain_version(t or "", i), t or "")) for i, t, _ in rows))
    out = restored(fill_in_middle(docs)).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored").collect()
    assert sorted(repr(tuple(r)) for r in out) == expected
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    digests = round_trip(docs).collect()
    assert sorted(map(repr, map(tuple, digests))) == sorted(repr((i, *(v := plain_version(t or "", i))[:4], sha(v[4]), sha(t or ""))) for i, t, _ in rows)
    assert {r.form for r in digests} == {"plain", "psm", "spm"}


def test_shares_and_no_rows(spark):
    docs = spark.range(300).selectExpr("id doc_id", "'some text' text")
    assert {r.form for r in fill_in_middle(docs, plain_percent=0, spm_percent=100).collect()} == {"spm"}
    assert {r.form for r in fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}
    assert round_trip(docs.limit(0)).collect() == []


def test_refuses_sentinels_in_another_order():
    form, *_, pieces = arrange(b"some text", "1:0", plain_percent=0, spm_percent=0)
    assert form == "psm"
    with pytest.raises(ValueError):
        restore(joined(pieces), "spm")
    with pytest.raises(ValueError):
        restore(b"no sentinels", "psm")
