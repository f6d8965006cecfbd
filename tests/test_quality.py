from __future__ import annotations

import pytest
from table_helpers import assert_matches_sql, data_dir, write_tables

from paddock.quality import checks as C

CASES = [
    (C.check_not_null_job, C.CHECK_NOT_NULL_SQL),
    (C.check_primary_key_job, C.CHECK_PRIMARY_KEY_SQL),
    (C.check_composite_key_job, C.CHECK_COMPOSITE_KEY_SQL),
    (C.check_length_job, C.CHECK_LENGTH_SQL),
    (C.check_foreign_keys_job, C.CHECK_FOREIGN_KEYS_SQL),
    (C.table_profile_job, C.TABLE_PROFILE_SQL),
    (C.load_counts_job, C.LOAD_COUNTS_SQL),
    (C.normalize_nulls_job, C.NORMALIZE_NULLS_SQL),
    (C.dedupe_lap_times_job, C.DEDUPE_LAP_TIMES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_injected_violations_are_found(spark, scratch):
    # Invented rows: a NULL surname, a repeated id, a five-letter code and an
    # unknown driver on a result.
    write_tables(spark, scratch, {
        "drivers": [
            {"id": 1, "driver_ref": "a", "forename": "A", "surname": None, "code": "ABCDE"},
            {"id": 1, "driver_ref": "a", "forename": "A", "surname": "Z  "},
            {"id": 2, "driver_ref": "b", "forename": "B", "surname": "Y", "code": "AB   "},
        ],
        "results": [{"id": 10, "race_id": 1, "driver_id": 9}],
        "races": [{"id": 1, "date": "2000-01-01"}],
    })
    tables = {n: spark.read.parquet(f"{scratch}/{n}.parquet") for n in ("drivers", "results", "races")}
    nn = {(r.table_name, r.column_name): r.null_rows for r in C.check_not_null(tables).collect()}
    assert nn[("drivers", "surname")] == 1
    pk = [(r.table_name, r.key_value, r.n_rows, r.n_distinct_rows) for r in C.check_primary_key(tables).collect()]
    assert pk == [("drivers", 1, 2, 2)]
    ln = [(r.column_name, r.row_key, r.length) for r in C.check_length(tables).collect()]
    assert ln == [("code", "1", 5)]
    fk = [(r.child_table, r.child_column, r.missing_id) for r in C.check_foreign_keys(tables).collect()]
    assert fk == [("results", "driver_id", 9)]


def test_dedupe_law(spark):
    rows = C.dedupe_lap_times_job(spark, data_dir("sf0.001")).collect()
    keys = [(r.race_id, r.driver_id, r.lap) for r in rows if not r.conflict and r.lap is not None]
    assert len(keys) == len(set(keys))


def test_profile_of_empty_table(spark):
    from paddock.schema import TABLES

    empty = spark.createDataFrame([], TABLES["races"].schema)
    rows = C.table_profile({"races": empty}).collect()
    assert len(rows) == len(TABLES["races"].columns)
    assert all((r.n_rows, r.nulls, r.null_tokens, r.distinct_values) == (0, 0, 0, 0) for r in rows)
