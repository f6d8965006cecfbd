"""Near-duplicate groups by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import merge_labels, ranges, read_table, stored
from paddock.llm.components import connected_components

FANOUT = 16
#: (query, node) pairs a task looks at in one step.
FRONTIER = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    Only A-Z are lower-cased; words are parted by ASCII white space.  A bit is
    set if it is set in more than half of the shingles' XXH64 values (seed 42).
    A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints that lie in groups.

    Within a group, codes stand in Gray order and every 16 neighbours form a
    node; every 16 nodes form one a level up, to one root per group.  A node
    keeps the bits on which all codes below it agree, without those that its
    parent already states, so differences add up on the way down and a whole
    subtree is left as soon as they exceed the limit.
    """

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), group))
        self.order, self.codes, self.group = order, codes[order], group[order]
        n = len(codes)
        first = np.r_[True, self.group[1:] != self.group[:-1]] if n else np.zeros(0, bool)
        begin = np.flatnonzero(first)
        self.number = np.cumsum(first) - 1
        within = np.arange(n) - begin[self.number]
        # levels[0] are the codes themselves; of each node: mask, pattern, first child, children
        levels = [(np.full(n, ~np.uint64(0)), self.codes, np.arange(n), np.ones(n, np.int64))]
        starts, owner = np.arange(n), self.number
        while len(starts) > len(begin):
            within //= FANOUT
            cut = np.flatnonzero(np.r_[True, (within[1:] != within[:-1]) | (owner[1:] != owner[:-1])])
            mask, pattern = levels[-1][:2]
            agree = np.bitwise_and.reduceat(mask, cut)
            ones, any_ = np.bitwise_and.reduceat(pattern, cut), np.bitwise_or.reduceat(pattern, cut)
            agree &= ~(ones ^ any_)
            levels.append((agree, ones & agree, cut, np.diff(np.r_[cut, len(starts)])))
            starts, owner, within = starts[cut], owner[cut], within[cut]
        self.depth = len(levels) - 1
        self.mask = [m for m, *_ in levels]
        self.pattern = [p for _, p, *_ in levels]
        self.child, self.children = [c for *_, c, _ in levels], [k for *_, k in levels]
        self.own = []  # the bits that a node states and its parent doesn't
        for level in range(len(levels)):
            above = np.zeros(len(self.mask[level]), np.uint64)
            if level < self.depth:
                above = np.repeat(self.mask[level + 1], self.children[level + 1])
            self.own.append(self.mask[level] & ~above)

    def groups(self, max_bits: int) -> np.ndarray:
        """Label of each code (in index order): the first code linked to it through steps of at most ``max_bits``.

        Neighbours in Gray order are linked first.  The search then skips
        every subtree that is already of the searching code's own set, so a
        dense cluster costs about its size and not its square.
        """
        n = len(self.codes)
        label = np.arange(n)
        near = np.flatnonzero((self.number[1:] == self.number[:-1])
                              & (np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= max_bits))
        label = merge_labels(label, near, near + 1)
        at, step = 0, 256
        while at < n:
            low, high = self._spread(label)
            query = np.arange(at, min(at + step, n))
            a, b = self._links(query, label, low, high, max_bits)
            label = merge_labels(label, a, b)
            at, step = at + step, min(2 * step, 65_536)
        return label

    def _spread(self, label: np.ndarray) -> tuple[list, list]:
        """Smallest and largest label below each node."""
        low, high = [label], [label]
        for cut in self.child[1:]:
            low.append(np.minimum.reduceat(low[-1], cut))
            high.append(np.maximum.reduceat(high[-1], cut))
        return low, high

    def _links(self, query, label, low, high, max_bits) -> tuple[np.ndarray, np.ndarray]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        todo = [(self.depth, query, self.number[query], np.zeros(len(query), np.uint8))]
        while todo:
            level, q, node, bits = todo.pop()
            bits = bits + np.bitwise_count((self.codes[q] ^ self.pattern[level][node]) & self.own[level][node])
            mine = label[q]
            keep = (bits <= max_bits) & ((low[level][node] != mine) | (high[level][node] != mine))
            q, node, bits = q[keep], node[keep], bits[keep]
            if not len(q):
                continue
            if level == 0:
                found.append((q, node))
                continue
            count = self.children[level][node]
            parts = np.searchsorted(np.cumsum(count), np.arange(FRONTIER, int(count.sum()), FRONTIER))
            for part in np.split(np.arange(len(q)), parts):
                todo.append((level - 1, np.repeat(q[part], count[part]), ranges(self.child[level][node[part]], count[part]),
                             np.repeat(bits[part], count[part])))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect all ``code`` values within ``max_bits`` of each other.

    The 64 bits are cut into ``max_bits + 1`` blocks; two codes that differ in
    at most ``max_bits`` bits agree on a block.  Each code goes once to the
    group of each of its block values, and each task indexes the groups it was
    dealt.  A group gives one link for each code at most.  A task holds some
    hundred bytes for each code.
    """
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    keys = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("code", int(64 - hi)), int(64 - hi + lo)).alias("value"))
            for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["block"].to_numpy(), b["value"].to_numpy(), b["code"].to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        block, value, code = (np.concatenate(x) for x in zip(*parts))
        _, group = np.unique(np.stack([block.astype(np.int64), value]), axis=1, return_inverse=True)
        index = GrayIndex(group.ravel(), code.view(np.uint64))
        label = index.groups(max_bits)
        other = np.flatnonzero(label != np.arange(len(label)))
        ends = index.codes.view(np.int64)
        yield pd.DataFrame({"a": ends[other], "b": ends[label[other]]})

    return (
        codes.select("code", F.explode(F.array(*keys)).alias("k")).select("k.block", "k.value", "code")
        .repartition("block", "value").mapInPandas(link, "a long, b long")
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, code, component_id) for each row of ``docs`` (doc_id, text, ...).

    ``code`` is the fingerprint as a signed long.  Rows whose fingerprints are
    connected through steps of at most ``max_bits`` bits share a component,
    named by its smallest doc_id.  NULL and word-less texts have fingerprint 0
    and link like any other.  Repeated rows stay; a component whose ids are
    all NULL has a NULL name.  Other columns are ignored; no rows, no result.
    """

    @F.pandas_udf("long")
    def code(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], np.uint64).view(np.int64))

    rows = stored(docs.select("doc_id", code("text").alias("code")))
    first = rows.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("code"), max_bits))
    placed = first.join(roots, first.code == roots.node, "left").select("code", "first_id", F.coalesce("root", "code").alias("root"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select("code", "component_id")
    return rows.join(named, "code").select("doc_id", "code", "component_id")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = simhash_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
