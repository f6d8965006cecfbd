"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; any path Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Cuts the lineage, so a lost executor costs a reread and not the whole
    history.  Spark removes the files when the frame is no longer referenced
    if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; equal for equal texts, also for NULL and ''."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every range, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of ``a[i]`` and ``b[i]``; ``label`` maps an item to its group's smallest item."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up


def whole_groups(batches: Iterator, key: str) -> Iterator:
    """Pandas batches sorted by ``key``, recut so that no key is split between two of them."""
    import pandas as pd

    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = held[key].to_numpy()
        cut = int(np.argmax(keys == keys[-1]))
        if cut:
            yield held.iloc[:cut].reset_index(drop=True)
            held = held.iloc[cut:].reset_index(drop=True)
    if held is not None:
        yield held


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def running_sum(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... elements of an array<long>."""
    return running(numbers, lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda x, y: x + y), lambda x, y: x + y)


def running_max(numbers: Column) -> Column:
    """Largest of the first 1, 2, ... elements of an array<long> of numbers from 0 up."""
    return running(numbers, lambda a: F.coalesce(F.array_max(a), F.lit(0).cast("long")), F.greatest)


def running(numbers: Column, total, join, block: int = 256) -> Column:
    """``total`` of the first 1, 2, ... elements, where ``join`` combines the totals of two parts.

    Takes whole blocks first, so a long array costs its length times ``block``
    and not its square.
    """
    places = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def with_blocks(a):
        totals = F.transform(places(F.ceil(F.size(a) / block).cast("int")), lambda i: total(F.slice(a, i * block + 1, F.lit(block))))
        return let(totals, lambda s: let(F.transform(s, lambda _, i: total(F.slice(s, F.lit(1), i))), lambda before: F.transform(
            a, lambda _, i: join(F.get(before, F.floor(i / block).cast("int")), total(F.slice(a, F.floor(i / block).cast("int") * block + 1, i % block + 1))))))

    return let(numbers, with_blocks)
