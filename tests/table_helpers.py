"""Reading, comparing and writing small tables in tests."""

from __future__ import annotations

import math
import os

import duckdb

from paddock.schema import TABLES


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
        elif os.path.isdir(os.path.join(folder, name)) and name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df_rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df_rows), key=_key)


def assert_same_rows(actual, expected, rel=1e-9):
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    sa, se = rows_of(a), rows_of(e)
    for x, y in zip(sa, se):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, folder: str, sql: str):
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected)


def write_tables(spark, folder: str, tables: dict[str, list[dict]]):
    """Write small hand-built tables as Parquet, typed by the declared schema.

    Columns missing from the rows are filled with a constant when required,
    else NULL.
    """
    from pyspark.sql import types as T

    for name, rows in tables.items():
        spec = TABLES[name]
        filled = []
        for r in rows:
            out = []
            for col, typ in spec.columns:
                v = r.get(col)
                if v is None and col not in r and col in spec.required:
                    v = "x" if isinstance(typ, T.StringType) else 1
                out.append(_coerce(v, typ))
            filled.append(tuple(out))
        schema = T.StructType([T.StructField(c, t, True) for c, t in spec.columns])
        spark.createDataFrame(filled, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )


def _coerce(v, typ):
    import datetime

    from pyspark.sql import types as T

    if v is None:
        return None
    if isinstance(typ, T.TimestampNTZType):
        if isinstance(v, str):
            return datetime.datetime.fromisoformat(v)
        return v
    if isinstance(typ, T.DoubleType):
        return float(v)
    if isinstance(typ, (T.LongType, T.IntegerType)):
        return int(v)
    return v
