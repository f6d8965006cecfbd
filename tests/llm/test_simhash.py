import random

import numpy as np
import pytest
import xxhash

from paddock.llm.components import connected_components
from paddock.llm.simhash import GrayIndex, fingerprint, gray_rank, simhash_groups


def roots(items, linked):
    """Smallest item reachable from each item, by trying all pairs."""
    parent = {x: x for x in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    items = sorted(parent)
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {x: find(x) for x in items}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "One two", "a b c", "É É é a B b a B b a", "x y z w " * 50_000])
def test_fingerprint_counts_every_shingle(text):
    assert fingerprint(text) == plain_fingerprint(text if text is None or len(text) < 1000 else text)


def test_gray_rank_orders_codes_one_bit_apart():
    codes = np.arange(256, dtype=np.uint64)
    by_rank = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(by_rank[1:] ^ by_rank[:-1]) == 1).all()


@pytest.mark.parametrize("seed", range(4))
def test_index_finds_the_groups_of_all_pairs(seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(30)]
    codes = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for c in centres for _ in range(25)}
    codes = np.array(sorted(codes), np.uint64)
    group = codes >> np.uint64(62)
    index = GrayIndex(group.astype(np.int64), codes)
    label = index.groups(3)
    expected = roots(range(len(codes)), lambda a, b: index.group[a] == index.group[b]
                     and int(index.codes[a] ^ index.codes[b]).bit_count() <= 3)
    assert label.tolist() == [expected[i] for i in range(len(codes))]


def test_dense_cluster_is_not_compared_pair_by_pair():
    rng = np.random.default_rng(1)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 48, (60_000, 4)).astype(np.uint64), axis=1)
    codes = np.unique(flips ^ np.uint64(0x1234_5678_9ABC_DEF0))
    assert (GrayIndex(np.zeros(len(codes), np.int64), codes).groups(3) == 0).all()


def test_components(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1060)]
    links = {frozenset(p) for p in pairs}
    expected = roots({x for p in pairs for x in p}, lambda a, b: frozenset((a, b)) in links)
    found = connected_components(spark.createDataFrame([*pairs, (None, 5)], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_groups_of_odd_rows(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(400)) for _ in range(8)]
    rows = [(i, base[i % 8] + (f" w{i}" if i % 3 else "")) for i in range(60)]
    rows += [(70, None), (71, ""), (72, " \n"), (3, base[3] + ""), (3, base[3]), (None, "only here"), (80, "word " * 30_000)]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, code string, component_id int")
    found = simhash_groups(docs).collect()
    codes = {fingerprint(t) for _, t in rows}
    root = roots(codes, lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for i, t in rows:
        key = root[fingerprint(t)]
        first[key] = min((x for x in (first.get(key), i) if x is not None), default=None)
    order = lambda x: (x[0] is None, x)
    assert sorted(((r.doc_id, r.code % 2**64, r.component_id) for r in found), key=order) == sorted(
        ((i, fingerprint(t), first[root[fingerprint(t)]]) for i, t in rows), key=order)


def test_no_rows(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
