"""A small hand-worked fleet run through three daily refreshes in both
matching modes: run 1 sees batch 1, run 2 both batches, run 3 repeats run 2.

The rows are made up for the test; each one exercises a rule: whole-second
gaps, no gap across midnight, tied timestamps, NULL values skipped by the
report but re-appended by plain matching, a renamed and a retyped vehicle,
and a vehicle that arrives after its readings.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import loads
from fleetlake.session import fresh_folder
from fleetlake.sources.store import TableStore

BASE = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC

VEHICLES = [
    (1, "v1", "Alpha", "truck"), (1, "v1", "Alpha", "truck"), (1, "v2", "Bravo", "truck"),
    (1, "v3", "Charlie", "car"), (1, "v4", "Delta", "bus"), (1, "v5", None, "van"),
    (2, "v1", "Alpha II", "truck"), (2, "v3", "Charlie", "van"), (2, "v9", "India", "car"),
]

READINGS = [
    (1, "v1", 999, 1.0), (1, "v1", 1001, 2.0), (1, "v1", 1001, 2.0), (1, "v1", 5000, None),
    (1, "v1", 10000, 3.0), (1, "v2", 86_390_000, 1.0), (1, "v2", 86_410_000, 2.0),
    (1, "v2", 86_440_000, 3.0), (1, "v3", 0, 1.0), (1, "v3", 0, 2.0), (1, "v3", 60000, 3.0),
    (1, "v4", 0, 1.0), (1, "v5", 0, 1.0), (1, "v9", 0, 1.0), (1, "v9", 10000, 2.0),
    (2, "v1", 20000, 4.0), (2, "v3", 120000, 4.0), (2, "v5", 40000, 2.0),
]

# mode -> per run: (dimension rows, fact rows, {type: average_time})
EXPECTED = {
    False: [(6, 13, {"bus": None, "car": 30.0, "truck": 17.5, "van": None}),
            (10, 24, {"bus": None, "car": 25.0, "truck": 17.5, "van": 40 / 3}),
            (11, 26, {"bus": None, "car": 25.0, "truck": 17.5, "van": 40 / 3})],
    True: [(5, 12, {"bus": None, "car": 30.0, "truck": 17.5, "van": None}),
           (8, 18, {"bus": None, "car": 25.0, "truck": 55 / 3, "van": 40.0}),
           (8, 18, {"bus": None, "car": 25.0, "truck": 55 / 3, "van": 40.0})],
}


def _frames(spark):
    vehicles = spark.createDataFrame(VEHICLES, "batch int, vehicle_id string, vehicle_name string, "
                                               "vehicle_type string")
    readings = spark.createDataFrame(READINGS, "batch int, vehicle_id string, offset long, "
                                               "sensor_value double")
    readings = readings.select("batch", "vehicle_id", (F.lit(BASE) + F.col("offset")).alias("timestamp"),
                               "sensor_value")
    return vehicles, readings


@pytest.mark.parametrize("idempotent", [False, True], ids=["default", "idempotent"])
def test_three_runs(spark, idempotent):
    vehicles, readings = _frames(spark)
    store = TableStore(fresh_folder(spark, "golden"))
    for run, batches in enumerate([(1,), (1, 2), (1, 2)]):
        v = vehicles.where(F.col("batch").isin(*batches))
        r = readings.where(F.col("batch").isin(*batches))
        report = loads.daily_refresh(v, r, store, idempotent=idempotent)
        dim_rows, fact_rows, averages = EXPECTED[idempotent][run]
        assert loads.read_vehicles_table(spark, store).count() == dim_rows
        assert loads.read_sensor_table(spark, store).count() == fact_rows
        got = {row.vehicle_type: row.average_time for row in report.collect()}
        assert set(got) == set(averages)
        for vtype, value in averages.items():
            if value is None:
                assert got[vtype] is None, vtype
            else:
                assert got[vtype] == pytest.approx(value, rel=1e-12), vtype


def test_report_order_nulls_last(spark):
    vehicles, readings = _frames(spark)
    vehicles = vehicles.union(spark.createDataFrame([(1, "v7", "Golf", None)], vehicles.schema))
    readings = readings.union(spark.createDataFrame([(1, "v7", BASE, 1.0), (1, "v7", BASE + 5000, 1.0)],
                                                    readings.schema))
    store = TableStore(fresh_folder(spark, "golden-order"))
    report = loads.daily_refresh(vehicles.where("batch = 1"), readings.where("batch = 1"), store)
    types = [r.vehicle_type for r in report.collect()]
    assert types == ["bus", "car", "truck", "van", None]
