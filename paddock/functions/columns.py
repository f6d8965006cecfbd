"""Column expressions shared by loading, checks and reports.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values the source uses for a missing value: its own "\N" plus the
# default missing-value markers of the CSV reader the source was built with.
# Matching is exact and case-sensitive.
NULL_TOKENS: tuple[str, ...] = (
    "\\N", "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c) -> Column:
    """True when a text value is one of the missing-value tokens."""
    return col_(c).isin(list(NULL_TOKENS))


def null_if_token(c) -> Column:
    """The value, or NULL when it is a missing-value token."""
    c = col_(c)
    return F.when(~c.isin(list(NULL_TOKENS)), c)


# Timing text: "m:ss.fff" or "s.fff", read as whole milliseconds.
_MIN_SEC = r"^(\d+):(\d{2})\.(\d{3})\z"
_SEC = r"^(\d+)\.(\d{3})\z"


def timing_text_ms(c) -> Column:
    """Milliseconds of a timing text, or NULL when the text is unreadable."""
    c = col_(c)
    return (
        F.when(
            c.rlike(_MIN_SEC),
            F.regexp_extract(c, _MIN_SEC, 1).cast("long") * 60000
            + F.regexp_extract(c, _MIN_SEC, 2).cast("long") * 1000
            + F.regexp_extract(c, _MIN_SEC, 3).cast("long"),
        )
        .when(
            c.rlike(_SEC),
            F.regexp_extract(c, _SEC, 1).cast("long") * 1000
            + F.regexp_extract(c, _SEC, 2).cast("long"),
        )
        .otherwise(F.lit(None).cast("long"))
    )


def round_ratio(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs are non-negative counts.  Integer arithmetic keeps the
    quotient exact before rounding, so 29/200 gives 0.15.
    """
    n = col_(numerator).cast("long")
    d = col_(denominator).cast("long")
    scale = 10 ** places
    return (F.floor((n * (2 * scale) + d) / (d * 2)) / F.lit(float(scale))).cast("double")


def ts_ntz(text: str) -> Column:
    """A zoneless timestamp literal from text such as '2025-01-01 00:00:00'."""
    return F.lit(text).cast("timestamp_ntz")


def utc_now() -> str:
    """The current time (UTC) to the microsecond, as text."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def recent_race(date_col, as_of: str | None = None, years: int = 5) -> Column:
    """A race counts as recent when it is at most ``years`` 365-day years old at ``as_of``, by default now (UTC).

    "At most 1825 whole days old" is exactly ``date > as_of - 1826 days``;
    later dates, including future ones, pass and a NULL date never does.
    The plain range form lets Parquet min/max statistics skip row groups.
    """
    bound = ts_ntz(as_of or utc_now()) - F.make_dt_interval(F.lit(365 * years + 1))
    return col_(date_col) > bound
