from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from table_helpers import assert_same_rows, data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.columns import round_ratio, timing_text_ms
from paddock.plans import history, laps, reports
from paddock.sources.tables import Tables


def test_results_survive_repartitioning(spark):
    t = Tables(spark, data_dir("sf0.01"))
    shuffled = t.results.repartition(7, F.rand(3))
    assert_same_rows(reports.grid_conversion(shuffled).collect(), reports.grid_conversion(t.results).collect())
    assert_same_rows(history.driver_careers(shuffled, t.races, t.drivers).collect(),
                     history.driver_careers(t.results, t.races, t.drivers).collect())
    laps_shuffled = t.lap_times.repartition(5, F.rand(4))
    assert_same_rows(laps.fastest_laps(laps_shuffled).collect(), laps.fastest_laps(t.lap_times).collect())


def test_wins_never_exceed_podiums(spark):
    folder = data_dir("sf0.01")
    for r in reports.head_to_head_job(spark, folder).collect():
        assert r.wins <= r.podiums <= r.races
    for r in history.constructor_seasons_job(spark, folder).collect():
        assert r.wins <= r.podiums


def test_team_mobility_shares_never_rise(spark):
    t = Tables(spark, data_dir("sf0.01"))
    for as_of in ("2000-01-01 00:00:00", "2025-01-01 00:00:00", "2010-06-30 12:00:00"):
        row = reports.team_mobility(t.results, t.races, as_of).first()
        if row.mas_un_equipo is not None:
            assert 1 >= row.mas_un_equipo >= row.mas_dos_equipos >= row.mas_tres_equipos >= 0


def _half_up(n: int, d: int) -> float:
    return float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(1, 10_000)), min_size=1, max_size=20))
def test_round_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [_half_up(n, d) for n, d in pairs]


def _timing(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d+):(\d{2})\.(\d{3})", text)
    if m:
        return int(m[1]) * 60000 + int(m[2]) * 1000 + int(m[3])
    m = re.fullmatch(r"(\d+)\.(\d{3})", text)
    if m:
        return int(m[1]) * 1000 + int(m[2])
    return None


timing_texts = st.one_of(
    st.builds(lambda m, s, f: f"{m}:{s:02d}.{f:03d}", st.integers(0, 99), st.integers(0, 59), st.integers(0, 999)),
    st.builds(lambda s, f: f"{s}.{f:03d}", st.integers(0, 999), st.integers(0, 999)),
    st.sampled_from(["\\N", "", "NA", "1:2.345", "1:23.45", " 1:23.456", "1:23.456 ", "abc", None]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(timing_texts, min_size=1, max_size=20))
def test_timing_text_matches_plain_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(timing_text_ms("t")).collect()]
    assert got == [_timing(t) for t in texts]
