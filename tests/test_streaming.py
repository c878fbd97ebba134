"""Streaming jobs: restarting from the checkpoint, replaying a batch and
late vehicles all end with the batch answer.

Readings are made up for the test.  How many files a load date has, and in which
order they were written, must not matter.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_checks import rows_match, spark_rows
from fleetlake.session import fresh_folder
from fleetlake.sources import schemas, store as st
from fleetlake.streaming import common, state, watermarked

DAY_MS = 86_400_000
BASE = 1_793_577_600_000  # 2026-11-02 00:00 UTC


def _readings():
    rows = []
    for d in range(6):
        load = dt.date(2026, 11, 3) + dt.timedelta(days=d)
        start = BASE + d * DAY_MS
        for i in range(40):
            rows.append((f"v{i % 4}", start + i * 97_000, float(i % 7), load, 1, 1))
        rows.append(("v1", start + 5_000, 1.0, load, 1, 1))          # repeat within a load
        rows.append(("v2", BASE, 0.0, load, 2, 1))                     # repeat of an old reading
        rows.append(("v9", start + 60_000, 2.0, load, 1, 1))           # vehicle known only later
        rows.append(("v3", start - 3 * DAY_MS, 4.0, load, 1, 1))       # three days late
        rows.append(("v0", start + 1000, None, load, 1, 1))            # no value
        rows.append(("v0", None, 3.0, load, 1, 1))                     # no timestamp
    return rows


def _land(spark, rows, folder, files=1):
    df = spark.createDataFrame(rows, schemas.LANDED_READING)
    df.repartition(files, F.rand(files)).write.mode("append").partitionBy("load_date").parquet(folder)
    return df


def _vehicles(spark, with_late=False):
    rows = [("v0", "Zero", "truck"), ("v1", "One", "van"), ("v1", "One II", "van"),
            ("v2", "Two", ""), ("v3", "Three", "bus"), ("v3", "Three", "car")]
    if with_late:
        rows.append(("v9", "Nine", "truck"))
    return spark.createDataFrame(rows, schemas.RAW_VEHICLE)


def test_dedup_and_last_value_survive_restart(spark):
    rows = _readings()
    root = fresh_folder(spark, "stream-state-test")
    _land(spark, [r for r in rows if r[3] <= dt.date(2026, 11, 4)], f"{root}/landing")
    stream = common.landed_stream(spark, f"{root}/landing", schemas.LANDED_READING)
    state.stream_dedup_readings(stream, f"{root}/dedup", f"{root}/ck1")
    state.stream_last_value(stream, f"{root}/last", f"{root}/ck2")
    _land(spark, [r for r in rows if r[3] > dt.date(2026, 11, 4)], f"{root}/landing")
    stream = common.landed_stream(spark, f"{root}/landing", schemas.LANDED_READING)
    dedup = state.stream_dedup_readings(stream, f"{root}/dedup", f"{root}/ck1")
    last = state.stream_last_value(stream, f"{root}/last", f"{root}/ck2")
    df = spark.createDataFrame(rows, schemas.LANDED_READING)
    want = df.groupBy(*schemas.READING_COLUMNS).agg(F.min("load_date").alias("load_date"))
    assert rows_match(spark_rows(dedup), spark_rows(want))[0]
    best = (df.where("vehicle_id is not null and timestamp is not null and sensor_value is not null")
            .groupBy("vehicle_id").agg(F.max(F.struct("timestamp", "sensor_value")).alias("b"))
            .select("vehicle_id", "b.timestamp", "b.sensor_value"))
    assert rows_match(spark_rows(last), spark_rows(best))[0]


def _kept_counts(rows, delay):
    by_load = {}
    for r in rows:
        if r[1] is not None:
            by_load.setdefault(r[3], []).append(r[1])
    kept, high = {}, None
    for load in sorted(by_load):
        wm = None if high is None else high - delay
        for t in by_load[load]:
            if wm is None or t >= wm:
                h = t - t % 3_600_000
                kept[h] = kept.get(h, 0) + 1
        high = max([x for x in [high, max(by_load[load])] if x is not None])
    return kept


@pytest.mark.parametrize("files", [1, 3])
def test_tumbling_counts_restart_matches_rule(spark, files):
    rows = _readings()
    delay = 26 * 3_600_000
    root = fresh_folder(spark, "stream-window-test")
    _land(spark, [r for r in rows if r[3] <= dt.date(2026, 11, 5)], f"{root}/landing", files)
    stream = common.landed_stream(spark, f"{root}/landing", schemas.LANDED_READING)
    watermarked.stream_tumbling_counts(stream, f"{root}/state", f"{root}/ck", delay_ms=delay)
    _land(spark, [r for r in rows if r[3] > dt.date(2026, 11, 5)], f"{root}/landing", files)
    stream = common.landed_stream(spark, f"{root}/landing", schemas.LANDED_READING)
    out = watermarked.stream_tumbling_counts(stream, f"{root}/state", f"{root}/ck", delay_ms=delay)
    got = {r.ws: r.readings for r in out.select(F.unix_millis("window_start").alias("ws"), "readings").collect()}
    assert got == _kept_counts(rows, delay)


def _sessions_brute(rows, delay, silence=1_800_000):
    by_load = {}
    for vid, ts, _v, load, _r, _p in rows:
        if ts is not None:
            by_load.setdefault(load, []).append((vid, ts))
    kept, high = [], None
    for load in sorted(by_load):
        wm = None if high is None else high - delay
        kept += [(vid, ts) for vid, ts in by_load[load] if vid is not None and (wm is None or ts >= wm)]
        high = max([x for x in [high, max(ts for _, ts in by_load[load])] if x is not None])
    out = []
    for vid in sorted({v for v, _ in kept}):
        tss = sorted(ts for v, ts in kept if v == vid)
        start, prev, n = tss[0], tss[0], 1
        for t in tss[1:]:
            if t - prev > silence:
                out.append((vid, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((vid, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("files", [1, 3])
def test_sessions_incremental_restart(spark, files):
    rows = _readings()
    delay = 26 * 3_600_000
    root = fresh_folder(spark, "stream-session-test")
    _land(spark, [r for r in rows if r[3] <= dt.date(2026, 11, 5)], f"{root}/landing", files)
    stream = common.landed_stream(spark, f"{root}/landing", schemas.LANDED_READING)
    watermarked.stream_session_windows(stream, f"{root}/state", f"{root}/ck", delay_ms=delay)
    _land(spark, [r for r in rows if r[3] > dt.date(2026, 11, 5)], f"{root}/landing", files)
    stream = common.landed_stream(spark, f"{root}/landing", schemas.LANDED_READING)
    out = watermarked.stream_session_windows(stream, f"{root}/state", f"{root}/ck", delay_ms=delay)
    got = sorted(tuple(r) for r in out.select("vehicle_id", "session_start", "session_end", "readings").collect())
    assert got == _sessions_brute(rows, delay)


def test_load_dates_that_arrive_together_are_one_step(spark):
    rows = _readings()
    root = fresh_folder(spark, "stream-one-step-test")
    _land(spark, rows, f"{root}/landing")
    stream = common.landed_stream(spark, f"{root}/landing", schemas.LANDED_READING)
    watermarked.stream_session_windows(stream, f"{root}/state", f"{root}/ck")
    versions = [name for name in st.list_folders(spark, f"{root}/state/sessions") if name.startswith("version=")]
    assert len({r[3] for r in rows}) == 6 and len(versions) == 1
