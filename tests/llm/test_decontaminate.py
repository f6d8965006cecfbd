import random
import re

from paddock.llm.decontaminate import contaminated


def plain(docs, items, size=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc_id, text in docs:
        words, hit, named = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            n = min(size, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    named |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(words), len(hit), sorted(named)))
    return sorted(out, key=str)


def run(spark, docs, items):
    found = contaminated(spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, n_words int, key string"),
                         spark.createDataFrame(items, "item_id long, text string"))
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=str)


def test_against_every_window(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["The", "of", "a", "to,", "é", "x1", "Zü", "b"]) for _ in range(n))
    items = [(i, prose(rng.randrange(8, 40))) for i in range(25)] + [(30, "only three words"), (31, "single"), (32, ""), (33, None), (None, "no id here"), (3, "again number three")]
    items.append((40, items[0][1]))
    docs = [(i, prose(60) + " " + " ".join(items[rng.randrange(25)][1].split()[:rng.randrange(30)]).upper() + "! " + prose(30)) for i in range(50)]
    docs += [(60, "Only three, WORDS and no id here"), (61, "a SINGLE one"), (62, None), (63, ""), (60, "twice single"), (None, items[1][1]),
             (64, items[2][1]), (65, items[2][1]), (66, (items[3][1] + " zz ") * 2000)]
    assert run(spark, docs, items) == plain(docs, items)


def test_empty_tables(spark):
    docs = [(1, "some words"), (2, None)]
    assert run(spark, docs, []) == [(1, 2, 0, []), (2, 0, 0, [])]
    assert run(spark, [], [(1, "some words")]) == []
