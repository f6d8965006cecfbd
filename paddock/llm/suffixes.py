"""Removal of byte strings that repeat anywhere in a collection, by suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stored

#: Bytes of pieces that a task sorts at a time; a larger group of one anchor is split.
SORTED_BYTES = 500_000
#: Bits of the filter that tells which anchors may repeat.
FILTER_BITS = 1 << 25
#: A run of windows with one anchor: hashes of the anchor and of all bytes covered, the text's row, the anchor's place, first and last start.
RUN = "anchor long, span long, row binary, at int, low int, high int"


def suffix_order(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` (numbers from 1) in order, and the rank of each.

    Difference-cover sorting: the triples at two of every three places are
    sorted and named, the string of names is sorted in the same way until all
    names differ, and the remaining third is merged in by its first number and
    the rank of what follows.  Suffixes that agree on ``longest`` numbers
    may share a rank, which ends the recursion early.
    """
    n = len(text)
    if n < 3:
        order = np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        return order, rank
    padded = np.r_[text, np.zeros(4, text.dtype)].astype(np.int64)
    sample = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    names = _names([padded[sample], padded[sample + 1], padded[sample + 2]])
    if longest > 3 and names.max() < len(sample):
        names = suffix_order(names, -(-longest // 3))[1] + 1
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    # every suffix now has a key of its next numbers and a sampled rank at a place that any other can match
    at = np.arange(n)
    kind = at % 3
    third = at[kind == 0]
    order_third = third[np.argsort(_key([padded[third], rank[third + 1]]))]
    order_sample = sample[np.argsort(names, kind="stable")]
    order_sample = order_sample[order_sample < n]
    place = _merge(padded, rank, order_sample, order_third)
    order = np.empty(n, np.int64)
    order[place] = np.r_[order_sample, order_third]
    final = np.empty(n, np.int64)
    final[order] = np.arange(n)
    return order, final


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each row, in the order of the rows; equal rows get equal ones."""
    bits = [int(c.max(initial=0)).bit_length() for c in columns]
    if sum(bits) <= 63:
        packed = columns[0]
        for c, width in zip(columns[1:], bits[1:]):
            packed = packed << width | c
        return packed
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    key = np.empty(len(order), np.int64)
    key[order] = np.cumsum(new)
    return key


def _names(columns: list[np.ndarray]) -> np.ndarray:
    """Numbers from 1 in the order of the rows, without gaps; equal rows get equal ones."""
    key = _key(columns)
    order = np.argsort(key)
    key = key[order]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(np.r_[True, key[1:] != key[:-1]])
    return names


def _merge(padded, rank, sample, third) -> np.ndarray:
    """Places of the sorted ``sample`` and then of the sorted ``third`` in their common order."""
    low = np.zeros(len(third), np.int64)
    for kind in (1, 2):  # after so many numbers both have a sampled rank
        some = sample[sample % 3 == kind]
        at = np.r_[some, third]
        key = _key([*(padded[at + k] for k in range(kind)), rank[at + kind]])
        low += np.searchsorted(np.sort(key[:len(some)]), key[len(some):])
    low = np.maximum.accumulate(low)  # suffixes that share a rank can be found in any order
    before = np.searchsorted(low, np.arange(len(sample)), side="right")
    return np.r_[np.arange(len(sample)) + before, np.arange(len(third)) + low]


def repeated_starts(pieces: list[bytes], first: np.ndarray, length: int) -> np.ndarray:
    """For every byte of the joined pieces, whether its ``length`` bytes also start at another place.

    ``first`` tells the place of each piece's first byte, so that two pieces
    that overlap don't count as two places.
    """
    sizes = np.array([len(p) for p in pieces])
    data = b"".join(p + b"\0" for p in pieces)
    text = np.frombuffer(data, np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 1
    order, _ = suffix_order(text, length + 1)
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    place = first[piece] + np.arange(len(text)) - (ends - sizes)[piece]
    fits = (ends[piece] - np.arange(len(text)) >= length)[order]
    order = order[fits]
    if not len(order):
        return np.zeros(len(text), bool)
    same = _equal_prefix(data, order[:-1], order[1:], length)
    run = np.r_[0, np.cumsum(~same)]
    starts = np.flatnonzero(np.r_[True, ~same])
    low, high = np.minimum.reduceat(place[order], starts), np.maximum.reduceat(place[order], starts)
    found = np.zeros(len(text), bool)
    found[order] = (low != high)[run]
    return found


def _equal_prefix(data: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at a and at b are equal, looking on only where they still are."""
    width = min(8, length)
    words = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), width)
    if width == 8:
        words = words.copy().view(np.uint64)
    same = np.ones(len(a), bool)
    open_ = np.arange(len(a))
    for k in [*range(0, length - width, width), length - width]:
        equal = (words[a[open_] + k] == words[b[open_] + k]).all(axis=1)
        same[open_[~equal]] = False
        open_ = open_[equal]
    return same


def hashes(data: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at every place where so many follow."""
    factor = 0x9E3779B97F4A7C15
    powers = lambda x: np.cumprod(np.r_[np.uint64(1), np.full(len(data), x, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * powers(factor)[:-1])]
    found = (sums[size:] - sums[:-size]) * powers(pow(factor, -1, 1 << 64))[:len(sums) - size]
    found = (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def anchored_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts the starts of all ``length``-byte windows of a text that has one into runs with one anchor.

    A window's anchor is, of all strings half as long in it, the first with the
    smallest hash.  Equal windows so have equal anchors at the same distance
    from their start, wherever they stand.  Gives each run's anchor (its hash),
    the anchor's place, and the first and last start.
    """
    half = length // 2
    all_ = hashes(data, half)
    low_bits = np.uint64(0xFFFFFFFF)
    least = _least((all_ & ~low_bits) | np.arange(len(all_), dtype=np.uint64), length - half + 1) & low_bits
    low = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    at = least[low].astype(np.int64)
    return all_[at].view(np.int64), at, low, np.r_[low[1:], len(least)] - 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def repeated_filter(anchors: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, of which those of all values that ``anchors`` (anchor) holds twice are set.

    Of fixed size, whatever the number of anchors: others may share a set bit,
    so it only spares work.
    """
    per_block = 1 << 15
    slots = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        F.pmod("anchor", F.lit(FILTER_BITS)).alias("slot")).distinct()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(per_block, bool)
        bits[rows["slot"].to_numpy() % per_block] = True
        return pd.DataFrame({"block": [int(rows["slot"].iloc[0]) // per_block], "bits": [np.packbits(bits).tobytes()]})

    packed = np.zeros((FILTER_BITS // per_block, per_block // 8), np.uint8)
    blocks = slots.groupBy(F.floor(F.col("slot") / per_block).alias("b")).applyInPandas(pack, "block long, bits binary")
    for block, bits in blocks.collect():
        packed[block] = np.frombuffer(bits, np.uint8)
    return packed.ravel()


def set_bits(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values have their bit set in a filter of ``repeated_filter``."""
    slot = values % FILTER_BITS
    return (bits[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)


def split_pieces(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Pieces whose windows start at up to ``width`` distances from their anchor, with an anchor of all bytes common to such windows."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, at, low, high, piece in batch[["row", "at", "low", "high", "piece"]].itertuples(index=False):
                for near in range((at - high) // width * width, at - low + 1, width):
                    first, last = max(low, at - near - width + 1), min(high, at - near)
                    core = piece[at - near - low:at - near - width + 1 + length - low]
                    part = piece[first - low:last + length - low]
                    rows.append((_digest(core, near), _digest(part), row, at, first, last, part))
            yield pd.DataFrame(rows, columns=["anchor", "span", "row", "at", "low", "high", "piece"])

    return pieces.mapInPandas(split, RUN + ", piece binary")


def _digest(data: bytes, seed: int = 0) -> int:
    """A hash of 64 bits as a signed number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(data, seed)).view(np.int64))


def settle(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Runs that cover the same bytes as another, and one of each kind whose anchor has several kinds, with the bytes these cover.

    Counts are taken before rows are dealt out, so an anchor that very many
    texts share is no burden.
    """
    others = [c for c in runs.columns if c not in ("anchor", "span")]
    kinds = runs.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min_by(F.struct(*others), F.struct("row", "low")).alias("one"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(F.col("one.high") - F.col("one.low") + length).alias("bytes")).where("kinds > 1")
    same = runs.join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"], "left_semi").select("row", "low", "high")
    return same, kinds.join(several, "anchor").select("anchor", "one.*", "bytes")


def remove_repeats(docs: DataFrame, length: int = 200, sorted_bytes: int = SORTED_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text, ...).

    Removes every byte (UTF-8) that lies in a string of ``length`` bytes which
    also starts anywhere else, in the same text or another one, as judged on
    the texts as given; ``kept`` is the rest.  Repeated rows are texts of their
    own.  NULL is an empty text; texts shorter than ``length`` stay whole.
    Other columns are ignored, whatever their names.

    Texts are cut into runs of windows with one anchor, and runs meet by
    anchor; those whose anchor stands once cannot repeat.  Where two runs cover
    the same bytes, all their windows repeat.  Where runs with one anchor
    differ, their bytes are suffix-sorted, with all other pieces that the task
    was dealt, and neighbours in that order are compared.  Where the runs of an
    anchor cover more than ``sorted_bytes``, such as a footer's in many texts,
    they are first split into shorter ones with longer anchors.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    texts = docs.select("doc_id", data.alias("data")).withColumn(
        "row", F.unhex(F.md5(F.concat("data", F.encode(F.concat(F.lit("\0"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), "UTF-8")))))
    long_ = texts.where(F.octet_length("data") >= length).select("row", "data")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"anchor": np.concatenate([np.zeros(0, np.int64), *(anchored_runs(data, length)[0] for data in batch["data"])])})

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = known.value
        for batch in batches:
            parts = []
            for row, data in zip(batch["row"], batch["data"]):
                anchor, at, low, high = anchored_runs(data, length)
                some = set_bits(bits, anchor)
                anchor, at, low, high = anchor[some], at[some], low[some], high[some]
                span = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b + length]) for a, b in zip(low.tolist(), high.tolist())), np.uint64, len(low))
                parts.append(pd.DataFrame({"anchor": anchor, "span": span.view(np.int64), "row": row, "at": at, "low": low, "high": high}))
            if parts:
                yield pd.concat(parts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w["anchor"], row, w["at"], w["low"], w["high"], w["bytes"], data[w["low"]:w["high"] + length])
                    for row, data, wanted in zip(batch["row"], batch["data"], batch["wanted"]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "row", "at", "low", "high", "bytes", "piece"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(batch["anchor"], batch["row"], batch["low"], batch["piece"]):
                if size > sorted_bytes and row[0] != last:
                    yield repeats(held)
                    held, size = [], 0
                held.append(row[1:])
                size, last = size + len(row[3]), row[0]
        if held:
            yield repeats(held)

    def repeats(held: list[tuple]) -> pd.DataFrame:
        keys, lows, pieces = zip(*held)
        number = {k: i for i, k in enumerate(dict.fromkeys(keys))}
        first = np.array([number[k] << 40 for k in keys]) + np.array(lows)
        found = np.r_[False, repeated_starts(list(pieces), first, length), False].astype(np.int8)
        edge = np.diff(found)
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        starts = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        piece = np.searchsorted(starts, begin, side="right") - 1
        low = begin - starts[piece] + np.array(lows)[piece]
        return pd.DataFrame({"row": [keys[i] for i in piece], "low": low, "high": low + end - begin - 1})

    known = docs.sparkSession.sparkContext.broadcast(repeated_filter(long_.select("data").mapInPandas(anchors, "anchor long")))
    places, differing = settle(stored(long_.mapInPandas(runs, RUN)), length)
    wanted = differing.groupBy("row").agg(F.collect_list(F.struct("anchor", "at", "low", "high", "bytes")).alias("wanted"))
    pieces = stored(long_.join(wanted, "row").mapInPandas(cut, "anchor long, row binary, at int, low int, high int, bytes long, piece binary"))
    # by number, as small partitions take long to sort and shouldn't be put together
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = lambda places: places.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("repeated"))
    width, repeated = length - length // 2 + 1, listed(places)
    while True:
        fit = pieces.where(F.col("bytes") <= sorted_bytes).select("anchor", "row", "low", "piece")
        sorted_ = fit.repartition(tasks, "anchor").sortWithinPartitions("anchor").mapInPandas(compare, "row binary, low int, high int")
        repeated = repeated.union(listed(sorted_))
        large = pieces.where(F.col("bytes") > sorted_bytes)
        if large.isEmpty():
            break
        width = -(-width // 4)
        same, differing = settle(stored(split_pieces(large, length, width)), length)
        repeated, pieces = repeated.union(listed(same)), stored(differing)
    repeated = repeated.groupBy("row").agg(F.flatten(F.collect_list("repeated")).alias("repeated"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def without(data: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(data, repeated):
            if places is None:
                rows.append((0, 0, text))
                continue
            change = np.zeros(len(text) + 1, np.int64)
            for place in places:
                change[place["low"]] += 1
                change[place["high"] + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
            rows.append((int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return texts.join(repeated, "row", "left").select(
        "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), without("data", "repeated").alias("r"),
    ).select("doc_id", "n_bytes", "r.*")


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
