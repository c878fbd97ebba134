"""Table layout, catalog names, plan shape and result invariants."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import threading

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck_query, rows_match, spark_rows
from fleetlake.operators import curate
from fleetlake.plans import ingestion, loads, refresh, reports
from fleetlake.session import fresh_folder
from fleetlake.sources import schemas, store as st, tables
from fleetlake.sources.store import TableStore


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_layout_codec_and_create_is_noop(spark, small):
    readings, vehicles = tables.sensor_readings(spark, small), tables.fleet_vehicles(spark, small)
    store = TableStore(fresh_folder(spark, "layout"), database="layout_test")
    assert loads.create_vehicles(vehicles, store)
    assert loads.create_sensor(readings, store)
    vfiles = glob.glob(os.path.join(_local(st.current_folder(spark, store.vehicles_path)), "vehicle_type=*", "*.parquet"))
    ffiles = glob.glob(os.path.join(_local(st.current_folder(spark, store.sensor_path)), "days=*", "vehicle_type=*", "*.parquet"))
    assert vfiles and ffiles
    assert all(f.endswith(".snappy.parquet") for f in vfiles + ffiles)
    assert glob.glob(os.path.join(_local(st.current_folder(spark, store.vehicles_path)), "vehicle_type=__HIVE_DEFAULT_PARTITION__"))
    before = loads.read_vehicles_table(spark, store).count()
    assert not loads.create_vehicles(vehicles.limit(1), store)
    assert loads.read_vehicles_table(spark, store).count() == before


def test_names_see_new_partitions(spark, small):
    readings, vehicles = tables.sensor_readings(spark, small), tables.fleet_vehicles(spark, small)
    store = TableStore(fresh_folder(spark, "names"), database="names_test")
    first = F.col("load_date") <= F.to_date(F.lit("2026-11-05"))
    loads.daily_refresh(vehicles.where(first), readings.where(first), store, steps=loads.STEPS[:4])
    n1 = spark.sql("SELECT count(*) FROM names_test.sensor_data").first()[0]
    loads.daily_refresh(vehicles, readings, store, steps=loads.STEPS[:4])
    n2 = spark.sql("SELECT count(*) FROM names_test.sensor_data").first()[0]
    assert n2 == loads.read_sensor_table(spark, store).count() > n1


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    plan = reports.average_time_by_type(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(sensor_value)" in plan
    assert "ReadSchema: struct<vehicle_id:string,timestamp:bigint,sensor_value:double>" in plan
    window = reports.extract_window(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp," in window and "LessThan(timestamp," in window


def test_partition_filter_on_stored_fact(spark, small):
    store = TableStore(fresh_folder(spark, "prune"), database="prune_test")
    loads.create_vehicles(tables.fleet_vehicles(spark, small), store)
    loads.create_sensor(tables.sensor_readings(spark, small), store)
    fact = loads.read_sensor_table(spark, store).where(F.col("vehicle_type").between("bus", "trailer"))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(vehicle_type" in plan


def test_new_readings_take_one_shuffle(spark, small):
    readings = tables.sensor_readings(spark, small)
    for null_safe in (False, True):
        plan = curate.new_readings(readings, readings.where("sensor_value > 0"), null_safe)
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_stores_do_not_share_names(spark):
    one, two = (TableStore(fresh_folder(spark, "names")) for _ in range(2))
    for store, rows in ((one, 3), (two, 5)):
        st.overwrite_table(spark.range(rows), store.path("numbers"), spark.range(1).schema)
    schema = spark.range(1).schema
    names = [st.register_table(spark, store, "numbers", schema) for store in (one, two)]
    assert [spark.table(name.replace("`", "")).count() for name in names] == [3, 5]
    with pytest.raises(ValueError, match="another store"):
        st.register_table(spark, TableStore(two.root, database=one.database), "numbers", schema)


def _instants(df):
    """Timestamps as epoch microseconds, so pandas conversion cannot depend
    on the session time zone."""
    return df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_results_ignore_session_time_zone(spark, small, zone):
    queries = [reports.sensor_time_columns, reports.average_time_by_type, reports.hourly_resample_per_vehicle,
               reports.late_readings, ingestion.page_manifest]
    base = [spark_rows(_instants(q(spark, small))) for q in queries]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for q, want in zip(queries, base):
            assert rows_match(spark_rows(_instants(q(spark, small))), want)[0], q.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_report_ignores_input_order(spark, small):
    readings, vehicles = tables.sensor_readings(spark, small), tables.fleet_vehicles(spark, small)
    from fleetlake.operators import cadence
    shuffled = readings.orderBy(F.rand(11)).repartition(5)
    a = spark_rows(cadence.average_time_by_type(readings, vehicles))
    b = spark_rows(cadence.average_time_by_type(shuffled, vehicles.orderBy(F.rand(3))))
    assert rows_match(a, b)[0]


def test_approximate_percentiles_within_rank_bound(spark, small):
    approx = {r.vehicle_type: r for r in reports.approx_gap_percentiles_by_type(spark, small).collect()}
    gaps = duck_query("WITH" + reports.FACT_ROWS_SQL + " SELECT vehicle_type, seconds_to_next_measurement AS g "
                      "FROM gaps WHERE seconds_to_next_measurement IS NOT NULL", small)
    for vtype, grp in gaps.groupby(gaps["vehicle_type"].fillna("<null type>"), dropna=False):
        values = sorted(grp["g"].tolist())
        n = len(values)
        row = approx[None if vtype == "<null type>" else vtype]
        assert row.gaps == n
        for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (vtype, q)


def test_approximate_distinct_within_bound(spark, small):
    got = {r.days: r for r in reports.approx_distinct_vehicles_per_day(spark, small).collect()}
    exact = duck_query("SELECT " + reports.DAY_SQL + " AS days, count(DISTINCT vehicle_id) AS n, count(*) AS rows "
                       "FROM sensor_readings WHERE vehicle_id IS NOT NULL AND \"timestamp\" IS NOT NULL GROUP BY 1",
                       small)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[rec.days.date()]
        assert row.rows == rec.rows
        assert abs(row.approx_vehicles - rec.n) <= 0.05 * rec.n


def test_compaction_keeps_rows_and_the_name(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = refresh.two_daily_loads(spark, folder, idempotent=True, purpose="compact-test")
    table = schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS
    before, old = spark_rows(loads.read_sensor_table(spark, store)), st.current_folder(spark, store.sensor_path)
    name = st.register_table(spark, store, "sensor_data", *table)
    begun = spark.table(store.plain_name("sensor_data"))

    found, stop = [], threading.Event()

    def look() -> None:
        while not stop.is_set():
            found.append(spark.catalog.tableExists(store.plain_name("sensor_data")))

    watcher = threading.Thread(target=look)
    watcher.start()
    try:
        new = st.compact_table(spark, store, "sensor_data", *table)
    finally:
        stop.set()
        watcher.join()
    assert found and all(found)  # the name resolved all the time
    assert st.count_data_files(spark, new) < st.count_data_files(spark, old)
    assert rows_match(spark_rows(spark.sql(f"SELECT * FROM {name}")), before)[0]
    assert begun.count() == len(before)  # a reader that began earlier still has its files

    # Later loads add to the compacted copy.
    row = spark.createDataFrame([("new", 0, 1.0, None, "van")], schemas.SENSOR_TABLE)
    st.append_by_name(row, store.sensor_path, *table)
    st.register_curated(spark, store)
    assert st.current_folder(spark, store.sensor_path) == new
    assert spark.sql(f"SELECT * FROM {name}").count() == len(before) + 1


def test_repair_rewrites_only_wrong_partitions(spark):
    day, other = dt.date(2026, 11, 5), dt.date(2026, 11, 6)
    correct = [("a", 1, 1.0, day, "van"), ("b", 2, None, day, None), ("a", 3, float("nan"), other, "van")]
    wrong = [correct[0]] * 3 + [correct[2], ("x", 9, 1.0, None, "it's"), ("x", 9, 1.0, other, None)]
    store = TableStore(fresh_folder(spark, "repair"))
    st.create_table_if_absent(spark.createDataFrame(wrong, schemas.SENSOR_TABLE), store.sensor_path, schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)
    untouched = glob.glob(os.path.join(_local(st.current_folder(spark, store.sensor_path)), f"days={other}", "vehicle_type=van", "*.parquet"))
    rows = spark.createDataFrame(correct, schemas.SENSOR_TABLE)
    found = {(r.days, r.vehicle_type): tuple(r)[2:] for r in loads.repair_fact(spark, store, rows).collect()}
    assert found == {(day, "van"): (3, 1, 0, 2), (day, None): (0, 1, 1, 0), (None, "it's"): (1, 0, 0, 1), (other, None): (1, 0, 0, 1)}
    assert rows_match(spark_rows(loads.read_sensor_table(spark, store)), spark_rows(rows))[0]
    assert all(os.path.exists(f) for f in untouched) and untouched
    assert loads.repair_fact(spark, store, rows).isEmpty()


def test_repair_makes_the_correct_rows_once(spark):
    # Made-up readings of one vehicle; every one is given twice and counts once.
    store = TableStore(fresh_folder(spark, "repair-once"))
    stored = spark.createDataFrame([("a", 0, 0.0, dt.date(1970, 1, 1), "van")], schemas.SENSOR_TABLE)
    st.create_table_if_absent(stored, store.sensor_path, schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)
    made = spark.sparkContext.accumulator(0)

    def make(value):
        made.add(1)
        return value

    readings = spark.range(20).select(F.lit("a").alias("vehicle_id"), F.expr("id div 2").alias("timestamp"))
    rows = readings.select("*", F.udf(make, "double")(F.lit(0.0) * F.col("timestamp")).alias("sensor_value"),
                           F.lit(dt.date(1970, 1, 1)).alias("days"), F.lit("van").alias("vehicle_type"))
    found = loads.repair_fact(spark, store, rows, readings)
    assert [tuple(r)[2:] for r in found.collect()] == [(1, 10, 9, 0)]
    assert loads.read_sensor_table(spark, store).count() == 10
    assert made.value == 20


def test_removal_counts_the_readings_once(spark, odd, monkeypatch):
    counted, count = [], curate.day_sizes
    monkeypatch.setattr(curate, "day_sizes", lambda readings: counted.append(1) or count(readings))
    monkeypatch.setattr(curate, "ROWS_PER_SHARE", 20)  # days then have several shares
    assert_same(refresh.remove_account_data(spark, odd), refresh.REMOVE_ACCOUNT_SQL, odd)
    assert len(counted) == 1


def test_append_does_not_read_a_table_just_built(spark, monkeypatch):
    # Made-up readings: repeated, without a value, a time or a vehicle, and of an unknown vehicle.
    readings = spark.createDataFrame(
        [("a", 1000, 1.0)] * 2 + [("a", 2000, None)] * 2 + [("a", None, 3.0), ("a", 3000, math.nan), ("b", 1000, -0.0), ("x", 1000, None), ("x", 1, 1.0), (None, 1, 1.0)],
        "vehicle_id string, timestamp long, sensor_value double")
    vehicles = spark.createDataFrame([("a", "A", "van"), ("a", "renamed", "van"), ("b", "B", ""), (None, "C", "van")], schemas.RAW_VEHICLE)
    reads, find = [], curate.new_readings

    def new_readings(candidates, known, null_safe):
        reads.append("parquet" in known._jdf.queryExecution().optimizedPlan().toString())
        return find(candidates, known, null_safe)

    monkeypatch.setattr(curate, "new_readings", new_readings)
    for idempotent, count in ((False, 5 + 4), (True, 5)):
        together, apart = (TableStore(fresh_folder(spark, "built")) for _ in range(2))
        for store, runs in ((together, [loads.STEPS[:4]]), (apart, [loads.STEPS[:3], loads.STEPS[3:4]])):
            for steps in runs:
                loads.daily_refresh(vehicles, readings, store, idempotent, steps, register=False)
        stored = spark_rows(loads.read_sensor_table(spark, together))
        assert len(stored) == count and rows_match(stored, spark_rows(loads.read_sensor_table(spark, apart)))[0]
    assert reads == [False, True] * 2


def test_a_create_that_stopped_half_way_is_built_again(spark):
    path, schema = fresh_folder(spark, "half"), schemas.RAW_VEHICLE
    rows = spark.createDataFrame([("a", "A", "van"), ("b", "B", "bus")], schema)
    # What a stopped job leaves: files, but no commit marker.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        rows.limit(1).write.partitionBy("vehicle_type").parquet(f"{path}/version-00000001")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert st.current_folder(spark, path) is None
    assert st.create_table_if_absent(rows, path, schema, ["vehicle_type"])
    assert not st.create_table_if_absent(rows.limit(0), path, schema, ["vehicle_type"])
    assert st.read_curated(spark, path, schema).count() == 2


def test_recommended_conf_scales_with_input():
    from fleetlake.session import recommended_conf
    small = recommended_conf(10 * 2**20, 8)
    big = recommended_conf(100 * 2**40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
