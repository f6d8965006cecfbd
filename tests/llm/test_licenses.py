import random
from itertools import combinations

from paddock.llm.decontaminate import words_of
from paddock.llm.licenses import NOTICES, Templates, align, find_licenses, rising


def test_rising_is_longest():
    rng = random.Random(1)
    for _ in range(200):
        values = rng.sample(range(20), 7)
        pairs = list(enumerate(values))
        best = max(n for n in range(1, 8) for c in combinations(values, n) if list(c) == sorted(c))
        found = rising(pairs)
        assert len(found) == best and found == sorted(found) and [v for _, v in found] == sorted(v for _, v in found)


def test_alignment_skips_changed_words():
    template = "a b c a d e f a g".split()
    assert align("x a b c a d Q f a g y".split(), template) == [(i + 1, i) for i in range(9) if i != 5]
    assert align([], template) == [] and align(template, template) == [(i, i) for i in range(9)]


def test_notices_and_odd_rows(spark):
    mit = NOTICES["MIT text"]
    changed = mit.replace("any person", "every single person").replace("merge,", "")
    texts = ["Some text.\nReleased under the MIT License. " * 3, "the under of license " * 50_000 + "licensed under CC by-nc 4.0!", changed.upper(), None, "",
             "This is licensed under the GNU General Public License, version 2.", "the license under which the version of this is released", "Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")], "doc_id long, text string, licenses string")
    found = {r.doc_id: [(x.license, x.first_word) for x in r.licenses] for r in find_licenses(docs).collect()}
    assert found == {0: [("MIT", 2), ("MIT", 9), ("MIT", 16)], 1: [("CC-BY-NC-4.0", 200_000)], 2: [("MIT", 0)], 3: [], 4: [], 5: [("GPL-2.0", 2)], 6: [], 7: [("Apache-2.0", 0)], None: found[0]}


def test_whole_notice_after_prose(spark):
    mit = NOTICES["MIT text"]
    before = "we want to say the use of this and that to any of the people in the software and to the rest of us " * 2
    text = before + mit + " and more of the same to the end"
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().licenses
    first = len(words_of(before))
    assert [(x.license, x.coverage, x.first_word, x.last_word) for x in found] == [("MIT", 1.0, first, first + len(words_of(mit)) - 1)]


def test_relatives_and_whole_texts():
    templates = Templates(NOTICES, 0.8)
    names = lambda text: [x["license"] for x in templates.find(text)]
    for text, license_ in {
        "Released under the BSD License": "BSD",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
    }.items():
        assert names(f"This is {text}.") == [license_], text
    for name, text in NOTICES.items():
        assert names("Some words before. " + text + " And some after.") == [name.split()[0]], name


def test_no_rows(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
