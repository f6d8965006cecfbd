"""Integrity checks and profiles of the racing tables.

Every check returns its findings as a DataFrame (empty when the data is
clean).  Each table is scanned once per check: per-column conditions are
packed into one aggregate or one exploded array, not one job per column.
Key checks first collapse exact copies map-side (``groupBy`` on all columns
with a count), so a row repeated millions of times costs one shuffle row per
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import is_null_token
from paddock.schema import EDGES, SOURCE_TABLES, TABLES
from paddock.sources.tables import Tables, path_exists, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def present_tables(spark: SparkSession, folder: str, names=None) -> list[str]:
    """Those of the tables that ``folder``, any path Spark can read, holds."""
    return [n for n in names or SOURCE_TABLES if path_exists(spark, table_path(folder, n, spark))]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for the given columns, one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
                                for c in columns]))
    return counts.select(F.lit(table).alias("table_name"), pairs.alias("p")).select(
        "table_name", "p.column_name", "p.null_rows")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns, one row per table and column that has any."""
    frames = [null_counts(df, name, list(TABLES[name].required)) for name, df in tables.items()]
    return _union(frames).filter(F.col("null_rows") > 0)


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, with row and distinct-row counts.

    Keys with a NULL part are not compared.  Repeated keys are found on the
    key columns alone; only rows holding one of them are then compared in
    full, so the wide de-duplication touches the repeats, not the table.
    """
    complete = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    repeated = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    held = complete.join(repeated.select(*key), key, "left_semi")
    distinct = held.dropDuplicates().groupBy(*key).agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return repeated.join(distinct, key)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated single-column keys of every table keyed by one column."""
    frames = []
    for name, df in tables.items():
        key = TABLES[name].key
        if len(key) != 1:
            continue
        frames.append(
            repeated_keys(df, list(key)).select(
                F.lit(name).alias("table_name"), F.col(key[0]).cast("long").alias("key_value"),
                F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long"))
        )
    return _union(frames)


def check_composite_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated (race_id, driver_id, lap|stop) keys of lap times and pit stops.

    Each table is read and dealt out by race once; equal rows are counted
    there, and then the keys of what is left.
    """
    frames = []
    for name, df in tables.items():
        key = TABLES[name].key
        if len(key) != 3:
            continue
        complete = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        rows = complete.repartition("race_id").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        repeated = rows.groupBy(*key).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")).filter(F.col("n_rows") > 1)
        frames.append(
            repeated.select(
                F.lit(name).alias("table_name"), "race_id", "driver_id", F.col(key[2]).cast("int").alias("seq"),
                F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long"))
        )
    return _union(frames)


def row_key(name: str) -> F.Column:
    """A row's key as text: its first column, or race/driver/seq joined by '/'."""
    spec = TABLES[name]
    if len(spec.key) == 1:
        return F.col(spec.column_names[0]).cast("string")
    return F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in spec.key])


def text_length(c) -> F.Column:
    """Length in code points once trailing spaces (U+0020 only) are cut."""
    return F.char_length(F.regexp_replace(F.col(c), " +\\z", ""))


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per text value longer than its column's limit."""
    frames = []
    for name, df in tables.items():
        spec = TABLES[name]
        cols = spec.text_columns
        if not cols:
            continue
        found = F.filter(
            F.array(*[F.struct(F.lit(c).alias("column_name"), text_length(c).alias("length"),
                               F.lit(spec.limit_of(c)).alias("limit")) for c in cols]),
            lambda s: s["length"] > s["limit"],
        )
        frames.append(
            df.select(row_key(name).alias("row_key"), F.explode(found).alias("v")).select(
                F.lit(name).alias("table_name"), F.col("v.column_name"), "row_key",
                F.col("v.length").cast("int").alias("length"))
        )
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values with no parent row, over the declared references.

    Child values are counted per value before the anti join, so a hot value
    (one driver in most races) is one row by the time it meets the parent.
    """
    frames = []
    for e in EDGES:
        if e.child not in tables or e.parent not in tables:
            continue
        values = (
            tables[e.child].filter(F.col(e.column).isNotNull())
            .groupBy(F.col(e.column).alias("missing_id")).agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parents = tables[e.parent].select(F.col(e.parent_column).alias("missing_id"))
        frames.append(
            values.join(parents, "missing_id", "left_anti").select(
                F.lit(e.child).alias("child_table"), F.lit(e.column).alias("child_column"),
                F.col("missing_id").cast("long"), F.col("n_rows").cast("long"))
        )
    return _union(frames)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table, the rows with at least one dangling declared reference.

    Child rows are first counted per combination of their reference values
    (map-side combined), so a value held by a third of the rows is one row
    by the time it meets the parent keys.
    """
    frames = []
    for child in sorted({e.child for e in EDGES}):
        if child not in tables:
            continue
        edges = [e for e in EDGES if e.child == child and e.parent in tables]
        refs = sorted({e.column for e in edges})
        combos = tables[child].groupBy(*refs).agg(F.count(F.lit(1)).alias("_rows"))
        flags = []
        for i, e in enumerate(edges):
            flag = f"_ok{i}"
            known = tables[e.parent].select(F.col(e.parent_column).alias(e.column)).distinct().withColumn(flag, F.lit(True))
            combos = combos.join(known, e.column, "left")
            flags.append(F.col(e.column).isNotNull() & F.col(flag).isNull())
        orphan = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
        frames.append(combos.agg(F.lit(child).alias("table_name"),
                                 F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long")
                                 .alias("orphan_rows")))
    return _union(frames)


def _profile_value(f: T.StructField) -> F.Column:
    """A column's value as text for exact distinct counting (-0.0 counts as 0.0)."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _cells(df: DataFrame, t: int) -> DataFrame:
    """Every value of ``df`` as a (table, column, text, is-token) cell."""
    return df.select(F.explode(F.array(*[
        F.struct(
            F.lit(t).alias("t"),
            F.lit(i).alias("i"),
            _profile_value(f).alias("v"),
            (is_null_token(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(False)).alias("tok"),
        )
        for i, f in enumerate(df.schema.fields)
    ])).alias("cell")).select("cell.*")


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, null tokens and exact distinct values of every column of every table.

    All tables are unpivoted into (table, column, value) cells and counted
    together: once per distinct value with map-side combining, then per
    column, so the plan is two aggregations whatever the number of tables
    and columns.  An empty table still gets one row per column with zeros.
    """
    items = list(tables.items())
    cells = reduce(lambda a, b: a.union(b), [_cells(df, t) for t, (_, df) in enumerate(items)])
    per_value = cells.groupBy("t", "i", "v").agg(F.count(F.lit(1)).alias("n"), F.max("tok").alias("tok"))
    per_column = per_value.groupBy("t", "i").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("tok"), F.col("n")).otherwise(0)).alias("null_tokens"),
        F.count("v").alias("distinct_values"),
    )
    spark = items[0][1].sparkSession
    columns = spark.createDataFrame(
        [(t, i, name, f.name) for t, (name, df) in enumerate(items) for i, f in enumerate(df.schema.fields)],
        "t int, i int, table_name string, column_name string")
    return columns.join(per_column, ["t", "i"], "left").select(
        "table_name", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_rows", "nulls", "null_tokens", "distinct_values")])


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeated rows included; an empty table gives 0."""
    return _union([df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("n_rows"))
                   for name, df in tables.items()])


def null_token_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing-value tokens found in text columns: one row per table, column and token."""
    frames = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        found = F.filter(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in cols]),
            lambda s: is_null_token(s["token"]),
        )
        frames.append(
            df.select(F.explode(found).alias("v"))
            .groupBy(F.col("v.column_name").alias("column_name"), F.col("v.token").alias("token"))
            .agg(F.count(F.lit(1)).cast("long").alias("replaced"))
            .select(F.lit(name).alias("table_name"), "column_name", "token", "replaced")
        )
    return _union(frames)


def dedupe_lap_times(lap_times: DataFrame) -> DataFrame:
    """Distinct lap rows, flagged when another distinct row shares their key.

    Laps are dealt out by race once, which serves both the comparison of
    whole rows and that of keys.
    """
    key = ["race_id", "driver_id", "lap"]
    distinct = lap_times.repartition("race_id").dropDuplicates()
    w = Window.partitionBy(*key)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return distinct.select(*lap_times.columns, (complete & (F.count(F.lit(1)).over(w) > 1)).alias("conflict"))


# ---------------------------------------------------------------- jobs

_NORMALIZED = ["circuits", "constructors", "races", "drivers", "results", "qualifying", "pit_stops"]


def _all(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {n: t[n] for n in present_tables(spark, folder, names)}


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(_all(spark, folder))


def check_primary_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_key(_all(spark, folder))


def check_composite_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_composite_key(_all(spark, folder, ["lap_times", "pit_stops"]))


def check_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_length(_all(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_keys(_all(spark, folder))


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_profile(_all(spark, folder))


def load_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_counts(_all(spark, folder))


def normalize_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_token_counts(_all(spark, folder, _NORMALIZED))


def dedupe_lap_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_lap_times(Tables(spark, folder).lap_times)


# ----------------------------------------------- results stated in SQL
# DuckDB SQL over views named like the tables.

_TOKENS_SQL = ("'\\N', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
               "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'")


def _not_null_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        for c in TABLES[name].required:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_rows FROM {name}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE null_rows > 0"


def _primary_key_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        key = TABLES[name].key
        if len(key) != 1:
            continue
        k = key[0]
        parts.append(
            f"SELECT '{name}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(DISTINCT t) AS BIGINT) AS n_distinct_rows FROM {name} t WHERE {k} IS NOT NULL "
            f"GROUP BY {k} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _composite_key_sql() -> str:
    parts = []
    for name, seq in (("lap_times", "lap"), ("pit_stops", "stop")):
        parts.append(
            f"SELECT '{name}' AS table_name, race_id, driver_id, CAST({seq} AS INTEGER) AS seq, "
            f"CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT t) AS BIGINT) AS n_distinct_rows "
            f"FROM {name} t WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND {seq} IS NOT NULL "
            f"GROUP BY 1, 2, 3, 4 HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _length_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        spec = TABLES[name]
        if len(spec.key) == 1:
            key = f"CAST({spec.column_names[0]} AS VARCHAR)"
        else:
            key = " || '/' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in spec.key)
        for c in spec.text_columns:
            ln = f"length(rtrim(\"{c}\", ' '))"
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, {key} AS row_key, "
                         f"CAST({ln} AS INTEGER) AS length FROM {name} WHERE {ln} > {spec.limit_of(c)}")
    return "\nUNION ALL\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for e in EDGES:
        parts.append(
            f"SELECT '{e.child}' AS child_table, '{e.column}' AS child_column, CAST(c.{e.column} AS BIGINT) AS missing_id, "
            f"CAST(count(*) AS BIGINT) AS n_rows FROM {e.child} c WHERE c.{e.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {e.parent} p WHERE p.{e.parent_column} = c.{e.column}) GROUP BY 1, 2, 3")
    return "\nUNION ALL\n".join(parts)


def _load_counts_sql() -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {n}"
                                for n in SOURCE_TABLES)


def _normalize_nulls_sql() -> str:
    parts = []
    for name in _NORMALIZED:
        for c in TABLES[name].text_columns:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, \"{c}\" AS token, "
                         f"CAST(count(*) AS BIGINT) AS replaced FROM {name} WHERE \"{c}\" IN ({_TOKENS_SQL}) GROUP BY 3")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_COMPOSITE_KEY_SQL = _composite_key_sql()
CHECK_LENGTH_SQL = _length_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
LOAD_COUNTS_SQL = _load_counts_sql()
NORMALIZE_NULLS_SQL = _normalize_nulls_sql()

DEDUPE_LAP_TIMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM lap_times)
SELECT *, (race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
           AND count(*) OVER (PARTITION BY race_id, driver_id, lap) > 1) AS conflict
FROM d
"""


def _profile_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        spec = TABLES[name]
        for c, typ in spec.columns:
            tok = (f"count(*) FILTER (WHERE \"{c}\" IN ({_TOKENS_SQL}))"
                   if isinstance(typ, T.StringType) else "0")
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
                         f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
                         f"CAST({tok} AS BIGINT) AS null_tokens, "
                         f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values FROM {name}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()


def check_types(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Source text values that do not fit their declared column types.

    ``files`` maps table names to headed source CSV files; columns bind by
    position.  Whole-number columns accept a decimal that rounds half away
    from zero into range; timestamps accept a date with an optional time.
    One row per table and column with violations.
    """
    from paddock.sources.csv import fits, read_raw_csvs

    frames = []
    for name, raw in read_raw_csvs(spark, files).items():
        spec = TABLES[name]
        typed_cols = [(c, t) for c, t in spec.columns if not isinstance(t, T.StringType)]
        if not typed_cols:
            continue
        texts = {c: F.when(~is_null_token(F.col(f"`{raw.columns[i]}`")), F.col(f"`{raw.columns[i]}`"))
                 for i, (c, _) in enumerate(spec.columns) if i < len(raw.columns)}
        counts = raw.agg(*[F.count_if(~fits(texts[c], t)).alias(c) for c, t in typed_cols if c in texts])
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("bad_values"))
                                    for c, _ in typed_cols if c in texts]))
        frames.append(counts.select(F.lit(name).alias("table_name"), pairs.alias("p"))
                      .select("table_name", "p.column_name", "p.bad_values"))
    return _union(frames).filter(F.col("bad_values") > 0)
