"""Passages that documents share, also with changed words, by chaining common word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stored, text_key, whole_groups
from paddock.llm.decontaminate import words_of
from paddock.llm.licenses import align
from paddock.llm.suffixes import repeated_filter, set_bits

SEED_WORDS = 5
#: Of so many neighbouring seeds, the one of smallest hash is kept.
SEED_WINDOW = 12
#: Score that a chain loses for each word it skips on either side.
GAP_COST = 0.2
#: Words on either side of a chain that alignment looks at besides.
MARGIN = 60
#: Words on either side of a seed that are compared roughly before texts are.
CONTEXT = 24
#: Least share of them, on one side, for a match to count.  A passage of 50 words of which 10 differ has 14 of 24 in common there.
CONTEXT_SHARE = 0.55
#: Words around a seed are taken as repeated if their sketches have no more bits than this.
REPEATED_BITS = 4
#: Alignments of more matches are first searched for stretches that leave out fewer than so many.
LONG_ALIGNMENT = 60
#: Passages cut from texts that a task holds before it hands them on, about.
CUT_ROWS = 5_000


def spread(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` (a minimum, maximum or bitwise or) of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = join(values[:-step], values[step:]), done + step
    return values


def seeds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of the word sequences kept: the smallest hash of every ``SEED_WINDOW`` neighbours.

    Then, for either side of each, 64 bits of which one is set for each of the ``CONTEXT`` nearest words.
    Of equal sequences in one stretch of ``CONTEXT`` words, as where a word is repeated on and on, only
    the one with the fewest different words around it is kept.
    """
    if len(words) < SEED_WORDS:
        return (np.zeros(0, np.int64),) * 4
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    many = np.zeros(len(one) - SEED_WORDS + 1, np.uint64)
    for i in range(SEED_WORDS):
        many = (many ^ many >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + one[i:i + len(many)]
    many = (many ^ many >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    width = min(SEED_WINDOW, len(many))
    none = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(spread(np.r_[none, spread(many, width, np.minimum), none], width, np.maximum) == many)
    none = np.zeros(CONTEXT, np.uint64)
    bits = spread(np.r_[none, np.uint64(1) << (one >> np.uint64(58)), none], CONTEXT, np.bitwise_or)
    left, right, value, part = bits[at], bits[at + CONTEXT + SEED_WORDS], many[at], at // CONTEXT
    order = np.lexsort((np.bitwise_count(left | right), part, value))
    again = (np.diff(value[order]) == 0) & (np.diff(part[order]) == 0)
    kept = np.sort(order[np.r_[True, ~again]])
    return at[kept], *(x[kept].view(np.int64) for x in (value, left, right))


def following(at: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each seed of a text the hash of the next one that begins ``SEED_WINDOW`` words later or more, or 0."""
    return np.r_[value, 0][np.searchsorted(at, at + SEED_WINDOW)]


def chains(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best chains of matches (place in one text, place in the other): first and last place on either side.

    A chain's places rise on both sides.  It scores ``SEED_WORDS`` for each
    match, less ``GAP_COST`` for each word between matches.  The best
    predecessor is the maximum over smaller places in b, kept in a Fenwick tree
    as a is walked in order; where going on costs more than it brings, a new
    chain begins.
    """
    order = np.lexsort((-b, a))
    a, b = a[order].tolist(), b[order].tolist()
    rank = {v: i + 1 for i, v in enumerate(sorted(set(b)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, root, first = [0.0] * len(a), list(range(len(a))), {}
    for i, (x, y) in enumerate(zip(a, b)):
        best, at = (-np.inf, -1), rank[y] - 1
        while at:
            best, at = max(best, tree[at]), at & (at - 1)
        gain = best[0] - GAP_COST * (x + y)
        score[i] = SEED_WORDS
        if gain > 0:
            score[i] += gain
            root[i] = root[best[1]]
        entry, at = (score[i] + GAP_COST * (x + y), i), rank[y]
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
        if score[i] > score[first.get(root[i], i)] or root[i] not in first:
            first[root[i]] = i
    return [(a[r], a[i], b[r], b[i]) for r, i in first.items()]


def shared_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """(code, class_id, first_word, last_word, other, other_id, other_first, other_last): passages that two different texts share.

    ``docs`` has doc_id and text.  A passage has ``least_words`` words or more
    on either side, of which a share of ``similarity`` aligns.  ``code`` and
    ``other`` stand for the two texts, class_id and other_id are the smallest
    ids that have them.  Each seed links a text with one that all texts with
    this seed are linked to, so a passage that thousands share gives
    thousands of links and not millions.  That one may hold only a part of
    the passage, so where more than two places have a seed, those that also
    agree in the seed after it, or in the words on both sides, are linked
    with one of their own.  A match counts only where the words
    near it are alike on one side, so common phrases link nothing.  Passages of one pair can overlap.  Words are compared without case and
    punctuation and counted from 0.  NULL, empty and short texts share nothing.
    """
    # ids travel through Python as text, which keeps large numbers exact beside NULLs
    coded = docs.where("text is not null").select("doc_id", "text", F.xxhash64(text_key(F.col("text"))).alias("code"))
    distinct = coded.groupBy("code").agg(F.first("text").alias("text"), F.min("doc_id").cast("string").alias("id"))

    def count_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"anchor": np.concatenate([np.zeros(0, np.int64), *(seeds(words_of(text))[1] for text in batch["text"])])})

    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [seeds(words_of(text)) for text in batch["text"]]
            if parts:
                after = np.concatenate([following(*p[:2]) for p in parts])
                at, value, left, right = (np.concatenate(x) for x in zip(*parts))
                found = pd.DataFrame({"seed": value, "code": np.repeat(batch["code"].to_numpy(), [len(p[0]) for p in parts]), "at": at, "left": left, "right": right, "after": after})
                yield found[set_bits(known.value, value)]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "code"):
            rows = []
            for (code, other), group in batch.groupby(["code", "other"], sort=False):
                for first, last, other_first, other_last in chains(group["at"].to_numpy(), group["other_at"].to_numpy()):
                    rows.append((code, first, last + SEED_WORDS - 1, other, other_first, other_last + SEED_WORDS - 1))
            yield pd.DataFrame(rows, columns=["code", "first", "last", "other", "other_first", "other_last"])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # one batch bounds the lists, however many links a text has
        columns = ["link", "code", "first", "last"]
        for batch in batches:
            ends = pd.concat([batch[columns].assign(side=0),
                              batch[["link", "other", "other_first", "other_last"]].set_axis(columns, axis=1).assign(side=1)])
            yield ends.groupby("code", as_index=False).agg(list)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["link", "side", "id", "start", "words"]
        for batch in batches:
            rows = []
            for text, id_, *ends in batch[["text", "id", "link", "side", "first", "last"]].itertuples(index=False):
                words = words_of(text)
                for link_id, side, first, last in zip(*ends):
                    start = max(0, first - MARGIN)
                    rows.append((link_id, side, id_, start, b" ".join(words[start:last + 1 + MARGIN])))
                if len(rows) >= CUT_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for code, other, id_, other_id, start, other_start, one, two in batch.itertuples(index=False):
                one, two = one.split(b" "), two.split(b" ")
                if sum(map(set(two).__contains__, one)) < similarity * least_words:
                    continue  # no alignment can match more words than these
                for a, b, c, d in dense_parts(align(one, two), least_words, similarity):
                    rows.append((code, id_, start + a, start + b, other, other_id, other_start + c, other_start + d))
            yield pd.DataFrame(rows, columns=["code", "class_id", "first_word", "last_word", "other", "other_id", "other_first", "other_last"])

    known = docs.sparkSession.sparkContext.broadcast(repeated_filter(coded.select("text").mapInPandas(count_seeds, "anchor long")))
    found = coded.select("code", "text").mapInPandas(find_seeds, "seed long, code long, at int, left long, right long, after long")
    common = lambda side: F.bit_count(F.col(side).bitwiseAND(F.col(f"leader.{side}"))) > CONTEXT_SHARE * F.least(
        F.bit_count(side), F.bit_count(f"leader.{side}"))
    first = lambda key, *columns: F.first(F.struct("code", "at", *columns)).over(Window.partitionBy(key).orderBy("code", "at"))
    whole = Window.partitionBy("seed")
    # where words repeat, the seed after one is often the same again, and the words on both sides tell more
    near = F.when(F.bit_count(F.col("left").bitwiseOR(F.col("right"))) <= REPEATED_BITS, F.xxhash64("seed", "left", "right")).otherwise(
        F.xxhash64("seed", "after"))
    by_seed = found.select("*", first("seed", "left", "right").alias("leader"), F.max("code").over(whole).alias("last"), F.count("*").over(whole).alias("places")).where(
        "leader.code != last").select("code", "at", near.alias("near"), "places", F.when(
            (F.col("code") != F.col("leader.code")) & (common("left") | common("right")), F.struct("leader.code", "leader.at")).alias("other"))
    by_place = by_seed.where("places > 2 OR other IS NOT NULL").withColumn("nearest", first("near")).select(
        "code", "at", F.explode(F.array("other", "nearest")).alias("other"))
    matches = by_place.where("code != other.code").select("code", "at", F.col("other.code").alias("other"), F.col("other.at").alias("other_at")).distinct()
    # a text has at most two matches for each of its seeds, so none makes a large group
    links = matches.repartition("code").sortWithinPartitions("code").mapInPandas(
        link, "code long, first int, last int, other long, other_first int, other_last int")
    links = stored(links.withColumn("link", F.xxhash64(*links.columns)))
    ends = links.mapInPandas(gather, "code long, link array<long>, first array<int>, last array<int>, side array<int>")
    cuts = distinct.select("code", "id", "text").join(ends, "code").mapInPandas(
        cut, "link long, side int, id string, start int, words binary")
    sides = cuts.groupBy("link").agg(*(F.max(F.when(F.col("side") == n, F.struct("start", "words", "id"))).alias(f"s{n}") for n in (0, 1)))
    id_type = docs.schema["doc_id"].dataType
    return links.select("link", "code", "other").join(sides, "link").select(
        "code", "other", F.col("s0.id"), F.col("s1.id").alias("other_id"), F.col("s0.start"), F.col("s1.start").alias("other_start"),
        F.col("s0.words"), F.col("s1.words").alias("other_words"),
    ).mapInPandas(
        compare, "code long, class_id string, first_word int, last_word int, other long, other_id string, other_first int, other_last int",
    ).withColumns({name: F.col(name).cast(id_type) for name in ("class_id", "other_id")})


def dense_parts(matches: list[tuple[int, int]], least: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """Stretches of an alignment that are long enough and match in a share of ``similarity`` on either side.

    The longest such stretch comes first, then those on its left and right.
    Ends that match in less than half of their words are left out where the
    rest is still long enough.
    """
    found, todo = [], [(0, len(matches))]
    place = np.array(matches, np.int64).reshape(-1, 2)
    while todo:
        low, high = todo.pop()
        if high - low < similarity * least:
            continue
        at = place[low:high]
        ends = longest_dense(at, least, similarity)
        if ends:
            first, last = tight_ends(at, *ends, least, similarity)
            (a, c), (b, d) = at[first].tolist(), at[last].tolist()
            found.append((a, b, c, d))
            todo += [(low, low + first), (low + last + 1, high)]
    return sorted(found)


def longest_dense(at: np.ndarray, least: int, similarity: float) -> tuple[int, int] | None:
    """First and last match of the stretch with most matches that is dense and long enough."""
    # from i to j a side is dense if its number of matches, less its words' share, has not fallen
    level = np.arange(len(at))[:, None] - similarity * at
    best, rows = None, max(1, 1_000_000 // len(at))
    most, i = int(np.ceil(similarity * least - 1e-9)) - 1, 0
    if len(at) > LONG_ALIGNMENT:
        # near copies match almost from end to end, which is told without comparing all pairs of ends
        for size in range(len(at) - 1, max(most, len(at) - LONG_ALIGNMENT), -1):
            good = (level[size:] + (1 - similarity) + 1e-9 >= level[:-size]) & (at[size:] + 1 - at[:-size] >= least)
            some = good.all(axis=1)
            if some.any():
                start = int(some.argmax())
                return start, start + size
    while i + most < len(at):
        starts = np.arange(i, min(i + rows, len(at) - most))
        later = slice(i + most, None)
        good = np.arange(len(at))[later] >= starts[:, None] + most
        for side in (0, 1):
            good &= level[later, side] + (1 - similarity) + 1e-9 >= level[starts, side][:, None]
            good &= at[later, side] + 1 - at[starts, side][:, None] >= least
        some = good.any(axis=1)
        if some.any():
            last = len(at) - 1 - good[:, ::-1].argmax(axis=1)
            size = np.where(some, last - starts, -1)
            k = int(size.argmax())
            best, most = (int(starts[k]), int(last[k])), int(size[k]) + 1
        i += rows
    return best


def tight_ends(at: np.ndarray, first: int, last: int, least: int, similarity: float) -> tuple[int, int]:
    """The stretch without loose ends, or as it was if it would then be too short or not dense."""
    level = np.arange(len(at)) - at.sum(axis=1) / 4
    end = last - int(level[first:last + 1][::-1].argmax())
    start = first + int(level[first:end + 1].argmin())
    for i, j in ((start, end), (first, end), (start, last)):
        words = at[j] - at[i] + 1
        if words.min() >= least and j - i + 1 >= similarity * words.max() - 1e-9:
            return i, j
    return first, last


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id, passages) for each row of ``docs`` (doc_id, text, ...).

    ``class_id`` is the smallest id among rows of the same text.  ``passages``
    lists what the text shares with other texts: first_word, last_word and
    other_id, the smallest class_id that this stretch was linked with; every
    row of a class lists the same.  A stretch that thousands of texts share
    stands once in the list of the text they are all linked to, and with that
    text's id in each of theirs.
    Texts without any, NULL and empty ones have an empty list.  Repeated rows stay.
    Other columns are ignored, whatever their names.
    """
    shared = shared_passages(docs, least_words, similarity)
    rows = docs.select("doc_id", F.xxhash64(text_key(F.col("text"))).alias("code"))
    classes = rows.groupBy("code").agg(F.min("doc_id").alias("class_id"))
    stretches = shared.select(F.explode(F.array(
        F.struct("code", "first_word", "last_word", "other_id"),
        F.struct(F.col("other").alias("code"), F.col("other_first").alias("first_word"), F.col("other_last").alias("last_word"), F.col("class_id").alias("other_id")),
    )).alias("p")).groupBy("p.code", "p.first_word", "p.last_word").agg(F.min("p.other_id").alias("other_id"))
    lists = stretches.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("first_word", "last_word", "other_id"))).alias("passages"))
    known = classes.join(lists, "code", "left")
    none = F.array().cast(lists.schema["passages"].dataType)
    return rows.join(known, "code").select("doc_id", "class_id", F.coalesce("passages", none).alias("passages"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class of equal texts, and passages of 50 words and more shared with other texts, for every document."""
    return repeated_passages(read_table(spark, folder, "documents"))
