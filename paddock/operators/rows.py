"""Row-level operators shared by many jobs.

``first_by`` picks one winning row per group with a hash aggregate over a
sort-key struct instead of a window: each task keeps only its current best
row per group before the shuffle, so a group holding a third of all rows
costs one row of shuffle per task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows kept once (NULLs compare equal).

    The de-duplication aggregates map-side first, so a row copied many
    times collapses before the shuffle.
    """
    return df.dropDuplicates()


def task_count(rows: int, usual: int, rows_a_task: int = 2_000_000) -> int:
    """Tasks to deal ``rows`` out to: the usual number, or more where each would hold over ``rows_a_task``."""
    return max(usual, -(-rows // rows_a_task))


def deal_out(df: DataFrame, *keys: str, rows: int | None = None, rows_a_task: int = 2_000_000) -> DataFrame:
    """``df`` shuffled by ``keys`` to as many tasks as its rows need.

    The session's number of shuffle partitions is fixed, so the memory of a
    task that sorts or groups its rows would grow with the table.  Adaptive
    execution would also merge partitions by their packed size, which says
    little about the memory that short rows take; it leaves a given number of
    tasks alone.  ``rows`` is how many ``df`` has at most, else they are
    counted, which is cheap for stored tables.
    """
    rows = df.count() if rows is None else rows
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*keys) if rows <= rows_a_task else df.repartition(task_count(rows, usual, rows_a_task), *keys)


def order_key(*parts: Column | tuple[Column, str]) -> Column:
    """An orderable struct for ``min``: each part ascending, NULLs last.

    Pass ``(col, "desc")`` for a descending part; NULLs still sort last.
    """
    fields = []
    for i, part in enumerate(parts):
        c, direction = part if isinstance(part, tuple) else (part, "asc")
        fields.append(c.isNull().alias(f"m{i}"))
        fields.append((-c if direction == "desc" else c).alias(f"v{i}"))
    return F.struct(*fields)


def first_by(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | tuple[Column, str]],
    keep: Sequence[str],
) -> DataFrame:
    """The first row of every group under ``order`` (ascending, NULLs last).

    Returns ``group`` columns plus ``keep`` columns of the winning row.  The
    order must be total over distinct rows for a deterministic answer.
    """
    packed = F.struct(order_key(*order).alias("k"), F.struct(*[F.col(c) for c in keep]).alias("row"))
    out = df.groupBy(*group).agg(F.min(packed).alias("_best"))
    return out.select(*group, *[F.col(f"_best.row.{c}").alias(c) for c in keep])
