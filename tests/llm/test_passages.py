import random

import numpy as np

from paddock.llm.passages import CONTEXT_SHARE, GAP_COST, SEED_WORDS, chains, dense_parts, longest_dense, repeated_passages, seeds


def test_chains_score_like_all_predecessors():
    rng = random.Random(2)
    for _ in range(200):
        points = sorted({(rng.randrange(40), rng.randrange(40)) for _ in range(12)}, key=lambda p: (p[0], -p[1]))
        score = []
        for i, (x, y) in enumerate(points):
            score.append(SEED_WORDS + max([0.0, *(score[j] - GAP_COST * (x - u + y - v) for j, (u, v) in enumerate(points[:i]) if u < x and v < y)]))
        a, b = (np.array(v) for v in zip(*points))
        by_point = dict(zip(points, score))
        assert max(by_point[last, other_last] for _, last, _, other_last in chains(a, b)) == max(score)


def test_dense_parts_leave_loose_matches():
    exact = [(i, i + 5) for i in range(60)]
    assert dense_parts(exact, 50, 0.8) == [(0, 59, 5, 64)]
    assert dense_parts([(i * 9, i * 9) for i in range(30)] + [(i + 400, i + 500) for i in range(55)], 50, 0.8) == [(400, 454, 500, 554)]
    assert dense_parts(exact[:40], 50, 0.8) == [] and dense_parts([], 50, 0.8) == []


def test_dense_parts_find_evenly_changed_passages():
    rng = random.Random(5)
    for n in (50, 60, 100, 400):
        for similarity in (0.82, 0.85, 0.9):
            for _ in range(30):
                changed = set(rng.sample(range(1, n - 1), int(n * (1 - similarity))))
                found = dense_parts([(i + 7, i) for i in range(n) if i not in changed], 50, 0.8)
                assert len(found) == 1 and found[0][1] - found[0][0] + 1 >= max(50, 0.8 * n), (n, similarity, found)


def test_longest_dense_is_longest():
    rng = random.Random(3)
    for _ in range(200):
        x, y, at = 0, 0, []
        for _ in range(rng.randrange(1, 40)):
            x, y = x + rng.choice([1, 1, 1, 2, 3]), y + rng.choice([1, 1, 1, 2])
            at.append((x, y))
        sizes = [j - i for i in range(len(at)) for j in range(i, len(at))
                 if min(w := [at[j][k] - at[i][k] + 1 for k in (0, 1)]) >= 10 and 5 * (j - i + 1) >= 4 * max(w)]
        found = longest_dense(np.array(at), 10, 0.8)
        assert (found[1] - found[0] if found else None) == max(sizes, default=None)


def test_planted_passages_and_odd_rows(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 8)))
    prose = lambda n: [word() for _ in range(n)]
    passage, other = prose(70), prose(90)
    changed = [w if i % 12 else word() for i, w in enumerate(other)]
    texts = [prose(100) + passage + prose(50), prose(20) + passage, passage + prose(300), prose(80) + other + prose(10), changed + prose(60),
             prose(200), prose(30) + passage[:30] + prose(30)]
    texts = [" ".join(t) for t in texts] + [None, "", texts and " ".join(prose(3)), "again and again " * 30_000]
    rows = list(enumerate(texts)) + [(20, texts[1]), (20, texts[1]), (None, texts[5])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, code string")
    found = repeated_passages(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    linked = {i: {p.other_id for p in by_id[i].passages} for i in range(len(texts))}
    assert linked[3] == {4} and linked[4] == {3} and all(not linked[i] for i in range(5, len(texts)))
    group = {0, 1, 2}
    assert all(linked[i] and linked[i] <= group - {i} for i in group)
    assert any(all(hub in linked[i] for i in group - {hub}) for hub in group)
    assert by_id[20].class_id == 1 and by_id[20].passages == by_id[1].passages and by_id[None].class_id == 5
    for i, start, n in ((0, 100, 70), (1, 20, 70), (2, 0, 70), (3, 80, 90)):
        assert abs(min(p.first_word for p in by_id[i].passages) - start) <= 3, by_id[i]
        assert abs(max(p.last_word for p in by_id[i].passages) - start - n + 1) <= 3, by_id[i]


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_neighbourhoods_of_changed_passages_are_alike():
    rng = random.Random(13)
    words = [b"w%d" % i for i in range(5_000)]
    prose = lambda n: [words[int(5_000 * rng.random() ** 3)] for _ in range(n)]
    met = kept = 0
    for _ in range(500):
        passage = prose(55)
        changed = set(rng.sample(range(55), 10))
        one, two = (seeds(prose(60) + p + prose(60)) for p in (passage, [w if i not in changed else rng.choice(words) for i, w in enumerate(passage)]))
        for i, j in zip(*np.nonzero(one[1][:, None] == two[1])):
            met += 1
            kept += any(np.bitwise_count(a[i] & b[j]) > CONTEXT_SHARE * min(np.bitwise_count(a[i]), np.bitwise_count(b[j])) for a, b in zip(one[2:], two[2:]))
    assert met > 300 and kept >= 0.98 * met, (met, kept)


def test_whole_passages_are_linked_though_many_texts_hold_their_parts(spark):
    rng = random.Random(17)
    prose = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    texts, pairs = [], []
    for n in range(30):
        passage = prose(90)
        changed = [w if i % 30 != 15 or n % 2 else "changed" for i, w in enumerate(passage)]
        pairs.append((len(texts), len(texts) + 1))
        texts += [prose(70) + passage + prose(70), prose(70) + changed + prose(70)]
        texts += [prose(40) + passage[i:i + 30] + prose(40) for i in (0, 30, 60) for _ in range(40)]
    # texts that repeat one word, made up for this test: most of them too seldom for a passage
    pairs.append((len(texts), len(texts) + 1))
    texts += [prose(70) + ["again"] * n + prose(70) for n in (80, 90, *[12] * 40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    linked = {r.doc_id: {p.other_id for p in r.passages} for r in repeated_passages(docs).collect()}
    whole = {i for pair in pairs for i in pair}
    assert not any(linked[i] for i in linked if i not in whole)
    missing = [(a, b) for a, b in pairs if linked[a] != {b} or linked[b] != {a}]
    assert not missing, missing
