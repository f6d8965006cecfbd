"""Benchmark passages in documents, found with a prefix-filtered set join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stored, text_key

#: Bits of the filter that says which shingles a benchmark may have; its size never depends on the data.
FILTER_BITS = 24
#: Digits, letters a-z and everything beyond ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def shingle_slots(words: list[bytes], width: int) -> np.ndarray:
    """The filter bit of each run of ``width`` words."""
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    many = np.zeros(max(0, len(one) - width + 1), np.uint64)
    for i in range(width):
        many = many * np.uint64(0x9E3779B97F4A7C15) + one[i:i + len(many)]
        many ^= many >> np.uint64(29)
    return (many * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def window_shape(n_words: int, window: int, shingle: int) -> tuple[int, int]:
    """Words of an item's windows and of their shingles."""
    n = min(n_words, window)
    return n, min(n, shingle)


def benchmark_filter(items: DataFrame, window: int, shingle: int) -> tuple[dict[int, int], np.ndarray]:
    """Fewest shingles in a row that a window needs, for each shingle width in use, and the bits of all items' shingles."""

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes: dict[int, int] = {}
        filled = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for words in map(words_of, batch["text"]):
                if words:
                    n, width = window_shape(len(words), window, shingle)
                    shapes[width] = min(shapes.get(width, n), n - width + 1)
                    filled[shingle_slots(words, width)] = True
        packed = np.packbits(filled, bitorder="little").view(np.int64)
        at = np.flatnonzero(packed)
        yield pd.DataFrame({"kind": -1, "at": list(shapes), "value": list(shapes.values())}, dtype="int64")
        yield pd.DataFrame({"kind": 0, "at": at, "value": packed[at]})

    rows = (
        items.select("text").mapInPandas(bits, "kind long, at long, value long").groupBy("kind", "at")
        .agg(F.min("value").alias("least"), F.bit_or("value").alias("bits")).toPandas()
    )
    shapes = rows[rows.kind == -1]
    slots = rows[rows.kind == 0]
    packed = np.zeros(1 << FILTER_BITS - 6, np.int64)
    packed[slots["at"].to_numpy(np.int64)] = slots["bits"].to_numpy(np.int64)
    return dict(zip(shapes["at"].tolist(), shapes["least"].tolist())), packed.view(np.uint8)


def candidate_passages(docs: DataFrame, shapes: dict[int, int], packed: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, key, n_words, passages).

    A window of n words can only stand where all its shingles in a row may
    belong to the benchmark.  ``passages`` are those runs of words, each with
    the place of its first word.
    """

    @F.pandas_udf("n_words long, passages array<struct<start: int, words: array<string>>>")
    def find(column: pd.Series) -> pd.DataFrame:
        counts, passages = [], []
        for text in column:
            words = words_of(text)
            inside = np.zeros(len(words) + 2, np.int8)
            for width, least in shapes.items():
                slots = shingle_slots(words, width)
                hit = np.r_[0, packed[slots >> 3] >> (slots & 7).astype(np.uint8) & 1, 0].astype(np.int8)
                edge = np.diff(hit)
                begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                for a, b in zip(begin, end):
                    if b - a >= least:
                        inside[a + 1:b + width] = 1
            edge = np.diff(inside)
            runs = zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))
            counts.append(len(words))
            passages.append([{"start": int(a), "words": [w.decode() for w in words[a:b]]} for a, b in runs])
        return pd.DataFrame({"n_words": counts, "passages": pd.Series(passages, dtype=object)})

    return docs.select("doc_id", text_key(F.col("text")).alias("key"), find("text").alias("f")).select("doc_id", "key", "f.*")


def shingles(words: Column, width: Column) -> Column:
    """(place, token) of every run of ``width`` words."""
    count = F.size(words) - width + 1
    places = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i, width)).alias("token")))


def item_windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """(item_id, words, width): every window of every item, with the width of its shingles."""

    @F.pandas_udf("array<array<string>>")
    def cut(column: pd.Series) -> pd.Series:
        out = []
        for text in column:
            words = [w.decode() for w in words_of(text)]
            n = min(window, len(words))
            out.append([words[i:i + n] for i in range(len(words) - n + 1)] if words else [])
        return pd.Series(out, dtype=object)

    windows = items.select("item_id", F.explode(cut("text")).alias("words"))
    return windows.withColumn("width", F.least(F.size("words"), F.lit(shingle)))


def contaminated(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each row of ``docs`` (doc_id, text, ...).

    ``n_hit`` counts the words that lie in an occurrence of a window: any
    ``window`` consecutive words of an item (item_id, text), or all words of a
    shorter one.  ``item_ids`` names, as sorted strings, the items with such a
    window.  Each window is looked up by its rarest shingle alone, since all
    of them must be there; how rare a shingle is, is counted over the candidate
    passages of all documents.  The words of each match are then compared.

    NULL and word-less texts have no words and no hits; an item without words
    is never found and one without an id is found but not named.  Repeated
    rows stay, equal texts are searched once.
    """
    shapes, packed = benchmark_filter(items, window, shingle)
    found = stored(candidate_passages(docs, shapes, packed))
    passages = (
        found.where(F.size("passages") > 0).select("key", "passages").dropDuplicates(["key"])
        .select("key", F.explode("passages").alias("p")).select("key", "p.start", "p.words")
    )
    widths = F.array(*map(F.lit, shapes)) if shapes else F.array().cast("array<int>")
    tokens = (
        passages.select("key", "start", "words", F.explode(widths).alias("width"))
        .select("key", "start", "words", "width", F.explode(shingles(F.col("words"), F.col("width"))).alias("s"))
        .select("key", "start", "words", "width", "s.place", "s.token")
    )
    windows = item_windows(items, window, shingle)
    rarity = tokens.groupBy("width", "token").agg(F.count("*").alias("n"))
    prefix = (
        windows.select("words", "width").distinct()
        .select("words", "width", F.explode(shingles(F.col("words"), F.col("width"))).alias("s"))
        .select("words", "width", F.col("s.place").alias("offset"), F.col("s.token").alias("token"))
        .join(rarity, ["width", "token"], "left")
        .groupBy("words", "width").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("rarest"))
        .where("rarest.n > 0")
        .select(F.col("words").alias("window"), "width", "rarest.token", "rarest.offset")
    )
    first = F.col("place") - F.col("offset") + 1
    fits = (first >= 1) & (first + F.size("window") - 1 <= F.size("words"))
    hits = stored(
        tokens.join(prefix, ["width", "token"]).where(fits)
        .where(F.slice("words", F.greatest(first, F.lit(1)), F.size("window")) == F.col("window"))
        .select("key", (F.col("start") + first - 1).alias("at"), "window")
    )
    n_hit = (
        hits.select("key", F.explode(F.sequence("at", F.col("at") + F.size("window") - 1)).alias("word")).distinct()
        .groupBy("key").agg(F.count("*").alias("n_hit"))
    )
    named = (
        hits.select("key", F.col("window").alias("words")).distinct().join(windows.select("item_id", "words").distinct(), "words")
        .groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    return (
        found.select("doc_id", "key", "n_words").join(n_hit.join(named, "key", "left"), "key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by benchmark passages, and by how many items."""
    found = contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
