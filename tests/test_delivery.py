"""Publishing holds back exactly the days with a window that never landed whole."""

from __future__ import annotations

import datetime as dt

from fleetlake.operators import delivery
from fleetlake.sources import schemas, tables


def test_a_repeated_request_completes_a_window(spark):
    start, end = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc), dt.datetime(2026, 11, 4, tzinfo=dt.timezone.utc)
    rows = [(1, "a", 2), (2, "a", 2), (3, "b", 2), (4, "b", 2), (5, "c", 0)]
    totals = spark.createDataFrame([(i, "sensor", account, dt.date(2026, 11, 4), start, end, 10, pages) for i, account, pages in rows],
                                   "request_id long, dataset string, account string, load_date date, window_start timestamp, "
                                   "window_end timestamp, page_size int, total_pages int")
    # Both pages of request 2 landed, but only one page of each request for b.
    landed = [(2, 1), (2, 2), (3, 1), (4, 2)]
    attempts = spark.createDataFrame([(r, p, 1, start, "succeeded", 5, None) for r, p in landed],
                                     "request_id long, page int, attempt int, started_at timestamp, status string, rows_returned int, error string")
    got = {r.account: r.complete for r in delivery.sensor_windows(totals, attempts).collect()}
    assert got == {"a": True, "b": False, "c": True}


def _scans_of_readings(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    return sum("ExistingRDD" in line and "sensor_value" in line for line in plan.splitlines())


def test_the_gap_trend_reads_readings_once(spark):
    # Made-up readings: accounts a and b both delivered the first; nobody asked for request 9.
    day = 1_793_577_600_000
    rows = [("v", day, 1.0, 1), ("v", day, 1.0, 2), ("v", day + 10_000, 1.0, 9), ("v", day + 40_000, 1.0, 1), ("x", day, 1.0, 1), (None, day, 1.0, 1)]
    load = dt.date(2026, 11, 3)
    readings = spark.createDataFrame([(v, t, x, load, r, 1) for v, t, x, r in rows], schemas.LANDED_READING)
    vehicles = spark.createDataFrame([("v", "V", "van")], schemas.RAW_VEHICLE)
    totals = spark.createDataFrame([(1, "a"), (2, "b")], "request_id long, account string")
    out = delivery.gap_trend_by_account(readings, vehicles, totals)
    assert {tuple(r) for r in out.collect()} == {("a", load, 1, 1, 10.0, 10.0), ("b", load, 1, 1, 10.0, 10.0)}
    assert _scans_of_readings(out) == 1


def test_peaks_read_readings_once(spark):
    # Made-up readings: two vehicles meet in one millisecond, and one stays active past midnight.
    day = 1_793_577_600_000
    rows = [("a", day + 5_000), ("a", day + 1_000_000), ("b", day + 1_000_000), ("c", day + 86_399_000), ("c", day + 86_401_000)]
    readings = spark.createDataFrame([(v, t, 1.0) for v, t in rows], schemas.RAW_READING)
    out = delivery.peak_active_vehicles(readings)
    assert {tuple(r) for r in out.collect()} == {
        (dt.date(2026, 11, 2), 2, day + 1_000_000), (dt.date(2026, 11, 3), 1, day + 86_400_000)}
    assert _scans_of_readings(out) == 1
