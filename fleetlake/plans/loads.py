"""Daily load jobs: raw feed records to curated tables, and the saved report.

The daily refresh runs, in order:

1. ``create_vehicles``  build the vehicle table if it does not exist;
2. ``append_vehicles``  add raw vehicle rows not yet stored;
3. ``create_sensor``    build the reading fact table if it does not exist;
4. ``append_sensor``    add raw readings not yet stored, paired with types;
5. ``report``           compute the average-time report and save it.

Two matching modes exist.  The default reproduces plain SQL equality: a row
holding a NULL never matches a stored row and is appended again on every run,
and new readings pair with every stored vehicle row (so a renamed vehicle
stores its new readings twice).  ``idempotent=True`` compares NULL-safely,
reads an empty type as NULL and pairs readings with distinct (vehicle, type)
pairs, so rerunning a load on the same input adds nothing.

Every append rereads all raw readings, so a reading that arrived before its
vehicle is picked up by the first run after the vehicle appears.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.keys import blank_as_null
from fleetlake.operators import cadence, curate
from fleetlake.sources import schemas, store as st
from fleetlake.session import ensure_checkpoint_dir
from fleetlake.sources.store import TableStore

STEPS = ("create_vehicles", "append_vehicles", "create_sensor", "append_sensor", "report")


def read_vehicles_table(spark: SparkSession, store: TableStore) -> DataFrame:
    return st.read_curated(spark, store.vehicles_path, schemas.VEHICLES_TABLE)


def read_sensor_table(spark: SparkSession, store: TableStore) -> DataFrame:
    return st.read_curated(spark, store.sensor_path, schemas.SENSOR_TABLE)


def create_vehicles(raw_vehicles: DataFrame, store: TableStore, idempotent: bool = False) -> bool:
    """Build the vehicle table from distinct raw rows; no-op if it exists.
    In idempotent mode an empty type is read as NULL before removing repeats,
    so the table holds one row per vehicle record as it reads back."""
    raw = raw_vehicles.select(*schemas.VEHICLE_COLUMNS)
    if idempotent:
        raw = raw.withColumn("vehicle_type", blank_as_null("vehicle_type"))
    return st.create_table_if_absent(curate.distinct_vehicles(raw), store.vehicles_path,
                                     schemas.VEHICLES_TABLE, schemas.VEHICLES_PARTITIONS)


def vehicles_to_append(raw_vehicles: DataFrame, stored: DataFrame, idempotent: bool) -> DataFrame:
    """Raw vehicle rows with no equal stored row (see module docstring)."""
    raw = raw_vehicles.select(*schemas.VEHICLE_COLUMNS)
    if idempotent:
        raw = raw.withColumn("vehicle_type", blank_as_null("vehicle_type"))
    return curate.new_vehicles(raw, stored, null_safe=idempotent)


def append_vehicles(raw_vehicles: DataFrame, store: TableStore, idempotent: bool = False) -> None:
    spark = raw_vehicles.sparkSession
    new = vehicles_to_append(raw_vehicles, read_vehicles_table(spark, store), idempotent)
    st.append_by_name(new, store.vehicles_path, schemas.VEHICLES_TABLE, schemas.VEHICLES_PARTITIONS)


def create_sensor(raw_readings: DataFrame, store: TableStore, sizes: curate.DaySizes | None = None) -> bool:
    """Build the fact table: distinct readings of known vehicles, with the
    UTC day and each type of the vehicle; no-op if it exists.  The readings are
    counted first unless their ``sizes`` are given."""
    spark = raw_readings.sparkSession
    if st.current_folder(spark, store.sensor_path):
        return False
    rows = curate.lay_out(curate.paired_readings(raw_readings, read_vehicles_table(spark, store)), sizes or raw_readings)
    return st.create_table_if_absent(rows.distinct(), store.sensor_path, schemas.SENSOR_TABLE,
                                     schemas.SENSOR_PARTITIONS, laid_out=True)


def readings_to_append(raw_readings: DataFrame, fact: DataFrame, vehicles: DataFrame,
                       idempotent: bool) -> DataFrame:
    """Fact rows to add: distinct raw readings not yet stored, paired with the
    stored vehicle rows (every row in default mode; distinct (vehicle, type)
    pairs in idempotent mode)."""
    unseen = curate.new_readings(raw_readings, fact, null_safe=idempotent)
    if idempotent:
        types = curate.vehicle_types(vehicles, blank_type_as_null=True)
    else:
        types = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "vehicle_type")
    return curate.project_fact(curate.with_days(unseen.join(types, "vehicle_id", "inner")))


def append_sensor(raw_readings: DataFrame, store: TableStore, idempotent: bool = False,
                  just_built: bool = False) -> None:
    """Add the readings not yet stored (see module docstring).

    A fact table ``just_built`` from the same readings and vehicles holds all that
    can be paired.  It is not read then: only readings that hold a NULL are added
    in default mode, and none in idempotent mode.
    """
    spark = raw_readings.sparkSession
    fact = read_sensor_table(spark, store)
    if just_built:
        fact = fact.where(F.lit(False))
        raw_readings = raw_readings.where(F.lit(False) if idempotent else curate.holds_null())
    rows = readings_to_append(raw_readings, fact, read_vehicles_table(spark, store), idempotent)
    st.append_by_name(rows, store.sensor_path, schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)


def save_report(spark: SparkSession, store: TableStore) -> DataFrame:
    """Compute the average-time report from the stored fact table, replace
    the saved report with it, and return the saved rows in report order."""
    report = cadence.average_time_from_fact(read_sensor_table(spark, store))
    st.overwrite_table(report, store.report_path, schemas.REPORT)
    return read_report(spark, store)


def read_report(spark: SparkSession, store: TableStore) -> DataFrame:
    return (st.read_curated(spark, store.report_path, schemas.REPORT)
            .orderBy(F.asc_nulls_last("vehicle_type")))


def daily_refresh(raw_vehicles: DataFrame, raw_readings: DataFrame, store: TableStore,
                  idempotent: bool = False, steps: Sequence[str] = STEPS,
                  register: bool = True) -> DataFrame | None:
    """Run the daily refresh steps in order (a prefix of :data:`STEPS` stops
    early, as an interrupted run would).  Returns the saved report when the
    report step ran.  With ``register`` the tables are bound to their
    catalog names after the loads, so SQL sees new partitions."""
    spark = raw_vehicles.sparkSession
    unknown = set(steps) - set(STEPS)
    if unknown:
        raise ValueError(f"unknown steps: {sorted(unknown)}")
    if "create_vehicles" in steps:
        create_vehicles(raw_vehicles, store, idempotent)
    if "append_vehicles" in steps:
        append_vehicles(raw_vehicles, store, idempotent)
    just_built = "create_sensor" in steps and create_sensor(raw_readings, store)
    if "append_sensor" in steps:
        append_sensor(raw_readings, store, idempotent, just_built)
    if register:
        st.register_curated(spark, store)
    if "report" in steps:
        return save_report(spark, store)
    return None


def replace_days(spark: SparkSession, store: TableStore, rows: DataFrame, days: Sequence[str]) -> None:
    """Replace every partition of the given days in the fact table with
    ``rows`` (fact rows of those days), leaving other days untouched.

    Each day is one ``INSERT OVERWRITE ... PARTITION (days = d, vehicle_type)``
    with static overwrite, so a (day, type) partition that no longer has rows
    disappears too.  ``rows`` is checkpointed to the shared folder first, so
    the per-day statements read it instead of recomputing it from raw data.
    """
    ensure_checkpoint_dir(spark)
    name = st.bind_folder(spark, store, "sensor_data", schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)
    staged = rows.select(*schemas.FACT_COLUMNS).checkpoint()
    view = f"fleetlake_days_{uuid.uuid4().hex[:8]}"
    staged.createOrReplaceTempView(view)
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "static")
    try:
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (days = DATE '{day}', vehicle_type) "
                      f"SELECT vehicle_id, `timestamp`, sensor_value, vehicle_type FROM {view} "
                      f"WHERE days = DATE '{day}'")
    finally:
        spark.conf.set(conf_key, previous)
        spark.catalog.dropTempView(view)


HISTORY_SCHEMA = T.StructType(schemas.REPORT.fields + [T.StructField("run_date", T.DateType())])


def save_report_snapshot(report: DataFrame, path: str, run_date: str) -> None:
    """Store a report as the snapshot of ``run_date`` in a history table
    partitioned by run date; saving a date again replaces only its snapshot."""
    rows = report.withColumn("run_date", F.to_date(F.lit(run_date)))
    st.overwrite_partitions(rows, path, HISTORY_SCHEMA, ["run_date"])


def compare_fact(stored: DataFrame, correct: DataFrame, readings: DataFrame | curate.DaySizes) -> DataFrame:
    """Each row of two fact tables with how often it is ``stored`` and whether
    it is ``correct`` (1 or 0, however often it is given).  NULL equals NULL and
    NaN equals NaN.  ``readings`` are those that ``correct`` is made from, or the
    sizes of both tables together."""
    both = (stored.select(*schemas.FACT_COLUMNS, F.lit(1).alias("stored"), F.lit(0).alias("correct"))
            .unionByName(correct.select(*schemas.FACT_COLUMNS, F.lit(0).alias("stored"), F.lit(1).alias("correct"))))
    if isinstance(readings, DataFrame):
        readings = stored.select("timestamp").unionByName(readings.select("timestamp"))
    return (curate.lay_out(both, readings)
            .groupBy(*schemas.FACT_COLUMNS, curate.SHARE).agg(F.sum("stored").alias("stored"), F.max("correct").cast("long").alias("correct")))


def wrong_partitions(rows: DataFrame) -> DataFrame:
    """Partitions in which the two tables of :func:`compare_fact` differ, with
    their row counts: rows ``missing`` from the stored one, and ``surplus``
    rows, each further copy counting."""
    return (rows.groupBy(*schemas.SENSOR_PARTITIONS)
            .agg(F.sum("stored").alias("stored_rows"), F.sum("correct").alias("correct_rows"),
                 F.sum(F.greatest(F.col("correct") - F.col("stored"), F.lit(0))).alias("missing"),
                 F.sum(F.greatest(F.col("stored") - F.col("correct"), F.lit(0))).alias("surplus"))
            .where("missing > 0 or surplus > 0"))


def repair_fact(spark: SparkSession, store: TableStore, correct: DataFrame,
                readings: DataFrame | curate.DaySizes | None = None) -> DataFrame:
    """Make the stored fact table equal to the distinct rows of ``correct`` by
    rewriting only the partitions that differ; returns what
    :func:`wrong_partitions` found before.  With the raw ``readings`` that
    ``correct`` is made from, its rows are counted without making them; with the
    sizes of the stored and the correct table together, neither is counted.

    Both tables are shuffled once; the compared rows stay on disk, from where
    the wrong partitions are written.  A repair that stopped half way is finished
    by running it again, which then lists the partitions that were still wrong.
    """
    rows = compare_fact(read_sensor_table(spark, store), correct, correct if readings is None else readings).persist(StorageLevel.DISK_ONLY)
    found = wrong_partitions(rows)
    path = store.path("fact_repairs")
    st.overwrite_table(found, path, found.schema)
    found = st.read_curated(spark, path, found.schema)
    wrong = found.where("correct_rows > 0").select(*[F.col(c).alias(f"_{c}") for c in schemas.SENSOR_PARTITIONS])
    same = [rows[c].eqNullSafe(wrong[f"_{c}"]) for c in schemas.SENSOR_PARTITIONS]
    st.overwrite_partitions(rows.where("correct > 0").join(F.broadcast(wrong), same, "left_semi"), store.sensor_path,
                            schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS, laid_out=True)
    rows.unpersist()

    # Partitions that should not exist: one statement each empties them.
    gone = found.where("correct_rows = 0").select(*schemas.SENSOR_PARTITIONS).collect()
    if gone:
        name = st.bind_folder(spark, store, "sensor_data", schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)
        for days, vehicle_type in gone:
            place = ", ".join(f"{c} = {'null' if v is None else repr(str(v))}" for c, v in (("days", days), ("vehicle_type", vehicle_type)))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({place}) "
                      "SELECT CAST(null AS string), CAST(null AS bigint), CAST(null AS double) WHERE false")
    return found
