"""Windows over an hour at a time return exactly what a plain window returns."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import assert_same
from fleetlake.operators import cadence, curate, models, values
from fleetlake.plans import reports
from fleetlake.sources import tables


@pytest.fixture(scope="module")
def odd_inputs(spark, odd):
    return tables.sensor_readings(spark, odd), tables.fleet_vehicles(spark, odd)


def test_gaps_match_sql(odd, odd_inputs):
    gaps = cadence.measurement_gaps(curate.fact_rows(*odd_inputs)).drop("next_timestamp")
    assert_same(gaps, reports.MEASUREMENT_GAPS_SQL, odd)


def test_sessions_match_sql(odd, odd_inputs):
    out = cadence.sessions(curate.distinct_readings(odd_inputs[0])).select(
        "vehicle_id", "session_start", "session_end", "readings", "measured")
    assert_same(out, reports.MEASUREMENT_SESSIONS_SQL, odd)


def _ewma_brute(pairs, alpha):
    out, e = [], None
    for t, v in sorted(pairs):
        e = v if e is None else alpha * v + (1 - alpha) * e
        out.append((t, v, e))
    return out


def test_ewma_matches_sequential(spark):
    rnd = random.Random(3)
    rows = []
    for vid, n in [("hot", 900), ("cold", 40), ("one", 1)]:
        for i in range(n):
            rows.append((vid, rnd.randrange(0, 10**8), rnd.uniform(-5, 5)))
    rows += [("hot", 5, 1.0), ("hot", 5, 1.0), ("cold", 2, float("nan")), ("cold", None, 1.0)]
    df = spark.createDataFrame(rows, "vehicle_id string, timestamp long, sensor_value double")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)  # hours then reach over several batches
    try:
        got = {(r.vehicle_id, r.timestamp, r.sensor_value): r.ewma for r in values.ewma(df, alpha=0.2).collect()}
    finally:
        spark.conf.set(size, before)
    clean = {(v, t, x) for v, t, x in rows if t is not None and not math.isnan(x)}
    want = {}
    for vid in {v for v, _, _ in clean}:
        for t, x, e in _ewma_brute([(t, x) for v, t, x in clean if v == vid], 0.2):
            want[(vid, t, x)] = e
    assert set(got) == set(want)
    for k, e in want.items():
        assert got[k] == pytest.approx(e, rel=1e-9, abs=1e-12), k


def test_ewma_finds_the_ends_of_hours_without_grouping(spark):
    # Made-up readings: three hours, a repeated reading, and rows that do not count.
    rows = [("a", 0, 1.0), ("a", 0, 1.0), ("a", 5, 3.0), ("a", 3_600_000, 2.0), ("a", 9_000_000, 0.0),
            ("b", 7, 4.0), (None, 1, 1.0), ("a", None, 1.0), ("a", 6, None), ("b", 8, float("inf"))]
    out = values.ewma(spark.createDataFrame(rows, "vehicle_id string, timestamp long, sensor_value double"), alpha=0.5)
    assert "Aggregate" not in _plan(out)
    assert {(r.vehicle_id, r.timestamp, r.sensor_value): r.ewma for r in out.collect()} == {
        ("a", 0, 1.0): 1.0, ("a", 5, 3.0): 2.0, ("a", 3_600_000, 2.0): 2.0, ("a", 9_000_000, 0.0): 1.0, ("b", 7, 4.0): 4.0}
    assert values.ewma(spark.createDataFrame([], "vehicle_id string, timestamp long, sensor_value double")).isEmpty()


def test_absurd_timestamps_do_not_fail(spark):
    # Made-up readings with timestamps far outside any calendar.
    rows = [("v1", 10**18, 1.0), ("v1", -(10**18), 2.0), ("v1", 1000, 3.0), ("v1", 5000, 3.0), ("v1", None, 4.0)]
    r = spark.createDataFrame(rows, "vehicle_id string, timestamp long, sensor_value double")
    v = spark.createDataFrame([("v1", "a", "truck")], "vehicle_id string, vehicle_name string, vehicle_type string")
    report = cadence.average_time_by_type(r, v).collect()
    assert [(x.vehicle_type, x.average_time) for x in report] == [("truck", 4.0)]
    gaps = cadence.measurement_gaps(curate.fact_rows(r, v)).where(F.col(cadence.GAP).isNotNull()).collect()
    assert [g[cadence.GAP] for g in gaps] == [4]
    hours = values.hourly_resample(r).collect()
    assert sorted(h.n for h in hours if h.hour_start is not None) == [2]
    assert sum(1 for h in hours if h.hour_start is None) == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_medians_need_no_histogram(spark):
    # Made-up gaps: an even number of them, many equal, and a vehicle without a type.
    rows = [("a", "t", g) for g in (1, 1, 5, 5, 90, 900)] + [("b", None, g) for g in (3, None, 31)] + [("z", "t", 0)] * 3
    gaps = spark.createDataFrame(rows, f"vehicle_id string, vehicle_type string, {cadence.GAP} long").withColumns(
        {"days": F.lit("2026-11-01").cast("date"), "timestamp": F.lit(1000).cast("long")})
    out = cadence.gap_outliers_per_vehicle(gaps)
    assert {(r.vehicle_id, r.gap_seconds, r.median_gap) for r in out.collect()} == {("a", 90, 5), ("a", 900, 5), ("b", 31, 3)}
    assert "Window" not in _plan(out)
    features = models.cadence_features(gaps)
    assert {(r.vehicle_id, round(math.expm1(r.f2))) for r in features.collect()} == {("a", 5), ("b", 3), ("z", 0)}
    assert "Join" not in _plan(features)


def test_sessions_window_over_totals_not_readings(spark):
    # Made-up readings: silences of exactly the limit and one millisecond more, around zero.
    times = [-1_800_000, -1, 0, 0, 1_800_000, 3_600_001, 3_600_002]
    readings = spark.createDataFrame([("a", t, None if t == 0 else 1.0) for t in times], "vehicle_id string, timestamp long, sensor_value double")
    out = cadence.sessions(readings)
    assert {(r.session_start, r.session_end, r.readings, r.measured) for r in out.collect()} == {
        (-1_800_000, 1_800_000, 5, 3), (3_600_001, 3_600_002, 2, 2)}
    initial = _plan(out).split("Initial Plan")[-1]
    assert initial.rfind("HashAggregate") > initial.rfind("Window [")  # the scan feeds an aggregation, never a window
