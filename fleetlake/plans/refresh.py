"""Load jobs over the landed tables, each run against a fresh table store.

Every function takes a session and the folder holding ``fleet_vehicles`` and
``sensor_readings`` (the parsed raw feeds), runs one or more daily loads into
a new store below the session's shared folder (``spark.checkpoint.dir``),
and returns the resulting table read back from storage.

Multi-run jobs replay two daily runs: the first sees the rows landed up to
:data:`FIRST_RUN_LAST_LOAD`, the second sees everything.  ``*_SQL`` constants
state the same results in DuckDB SQL by replaying the steps as CTEs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.keys import one_spelling
from fleetlake.operators import cadence, curate, fleet
from fleetlake.plans import loads
from fleetlake.plans.reports import AVERAGE_TIME_BY_TYPE_SQL, CURRENT_ATTRIBUTES_SQL, FACT_ROWS_SQL
from fleetlake.session import fresh_folder
from fleetlake.sources import landing, schemas, store as st, tables
from fleetlake.sources.store import TableStore

FIRST_RUN_LAST_LOAD = "2026-11-16"
REPROCESS_DAYS = ("2026-11-10", "2026-11-11", "2026-11-12")
HISTORY_RUN_DATES = ("2026-11-10", "2026-11-20", "2026-12-01")
LOAD_STEPS = loads.STEPS[:4]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.sensor_readings(spark, tables_dir), tables.fleet_vehicles(spark, tables_dir)


def _up_to(df: DataFrame, last_load: str | None) -> DataFrame:
    if last_load is None:
        return df
    return df.where(F.col("load_date") <= F.to_date(F.lit(last_load)))


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(fresh_folder(spark, purpose))


def two_daily_loads(spark: SparkSession, tables_dir: str, idempotent: bool, purpose: str,
                    steps: Sequence[str] = LOAD_STEPS) -> TableStore:
    """Run the daily load twice into a new store: on the rows landed up to
    :data:`FIRST_RUN_LAST_LOAD`, then on all rows."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, purpose)
    for last_load in (FIRST_RUN_LAST_LOAD, None):
        loads.daily_refresh(_up_to(vehicles, last_load), _up_to(readings, last_load), store,
                            idempotent=idempotent, steps=steps, register=False)
    return store


# --------------------------------------------------------------------------
# SQL replay of the loads (DuckDB).
# --------------------------------------------------------------------------

_DAY = "DATE '1970-01-01' + CAST(floor(({t} // 1000) / 86400.0) AS INTEGER)"


def _eq(a: str, b: str, cols: Sequence[str], null_safe: bool) -> str:
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    return " AND ".join(f'{a}."{c}" {op} {b}."{c}"' for c in cols)


def load_replay_sql(idempotent: bool, runs: Sequence[str | None] = (FIRST_RUN_LAST_LOAD, None)) -> str:
    """CTEs ``vt<k>`` (vehicle table) and ``ft<k>`` (fact table) after each run."""
    vc = ["vehicle_id", "vehicle_name", "vehicle_type"]
    rc = ["vehicle_id", "timestamp", "sensor_value"]
    ctes = []
    for k, last in enumerate(runs, start=1):
        where = f"WHERE load_date <= DATE '{last}'" if last else ""
        prev_vt = f"vt{k - 1}" if k > 1 else None
        prev_ft = f"ft{k - 1}" if k > 1 else None
        vtype = "NULLIF(vehicle_type, '')" if idempotent else "vehicle_type"
        ctes.append(f"vd{k} AS (SELECT DISTINCT vehicle_id, vehicle_name, {vtype} AS vehicle_type "
                    f"FROM fleet_vehicles {where})")
        ctes.append(f"rd{k} AS (SELECT DISTINCT vehicle_id, \"timestamp\", sensor_value "
                    f"FROM sensor_readings {where})")
        if prev_vt is None:
            ctes.append(f"vc{k} AS (SELECT vehicle_id, vehicle_name, NULLIF(vehicle_type, '') AS vehicle_type FROM vd{k})")
            base_vt = f"vc{k}"
        else:
            base_vt = prev_vt
        ctes.append(f"va{k} AS (SELECT * FROM vd{k} d WHERE NOT EXISTS "
                    f"(SELECT 1 FROM {base_vt} t WHERE {_eq('t', 'd', vc, idempotent)}))")
        ctes.append(f"vt{k} AS (SELECT * FROM {base_vt} UNION ALL "
                    f"SELECT vehicle_id, vehicle_name, NULLIF(vehicle_type, '') FROM va{k})")
        pairs = (f"(SELECT DISTINCT vehicle_id, vehicle_type FROM vt{k})" if idempotent
                 else f"(SELECT vehicle_id, vehicle_type FROM vt{k})")
        if prev_ft is None:
            ctes.append(f"fc{k} AS (SELECT DISTINCT r.vehicle_id, r.\"timestamp\", r.sensor_value, "
                        f"{_DAY.format(t='r.\"timestamp\"')} AS days, t.vehicle_type "
                        f"FROM rd{k} r JOIN vt{k} t ON r.vehicle_id = t.vehicle_id)")
            base_ft = f"fc{k}"
        else:
            base_ft = prev_ft
        ctes.append(f"ra{k} AS (SELECT * FROM rd{k} d WHERE NOT EXISTS "
                    f"(SELECT 1 FROM {base_ft} f WHERE {_eq('f', 'd', rc, idempotent)}))")
        ctes.append(f"ft{k} AS (SELECT * FROM {base_ft} UNION ALL "
                    f"SELECT a.vehicle_id, a.\"timestamp\", a.sensor_value, "
                    f"{_DAY.format(t='a.\"timestamp\"')} AS days, t.vehicle_type "
                    f"FROM ra{k} a JOIN {pairs} t ON a.vehicle_id = t.vehicle_id)")
    return "WITH " + ",\n".join(ctes) + "\n"


def _report_over(fact_cte: str) -> str:
    return f""",
gaps AS (
    SELECT vehicle_id, vehicle_type,
           lead("timestamp" // 1000) OVER (PARTITION BY days, vehicle_id, vehicle_type
                                          ORDER BY "timestamp", sensor_value) - "timestamp" // 1000 AS g
    FROM {fact_cte} WHERE sensor_value IS NOT NULL
),
per_vehicle AS (SELECT vehicle_id, vehicle_type, avg(g) AS m FROM gaps GROUP BY vehicle_id, vehicle_type)
SELECT vehicle_type, avg(m) AS average_time FROM per_vehicle GROUP BY vehicle_type
ORDER BY vehicle_type NULLS LAST
"""


CREATE_VEHICLES_TABLE_SQL = """
SELECT vehicle_id, vehicle_name, NULLIF(vehicle_type, '') AS vehicle_type
FROM (SELECT DISTINCT vehicle_id, vehicle_name, vehicle_type FROM fleet_vehicles)
"""
APPEND_VEHICLES_SQL = load_replay_sql(False) + "SELECT * FROM vt2"
APPEND_VEHICLES_IDEMPOTENT_SQL = load_replay_sql(True) + "SELECT * FROM vt2"
CREATE_SENSOR_TABLE_SQL = ("WITH" + FACT_ROWS_SQL +
                           ' SELECT vehicle_id, "timestamp", sensor_value, days, vehicle_type FROM fact')
APPEND_SENSOR_SQL = load_replay_sql(False) + "SELECT * FROM ft2"
APPEND_SENSOR_IDEMPOTENT_SQL = load_replay_sql(True) + "SELECT * FROM ft2"
DAILY_REFRESH_SQL = AVERAGE_TIME_BY_TYPE_SQL
REFRESH_RESTART_SQL = AVERAGE_TIME_BY_TYPE_SQL
COMPACT_SENSOR_PARTITIONS_SQL = CREATE_SENSOR_TABLE_SQL


def _incremental_report_sql(idempotent: bool) -> str:
    replay = load_replay_sql(idempotent).rstrip()
    return replay + _report_over("ft2")


AVERAGE_TIME_INCREMENTAL_SQL = _incremental_report_sql(False)
AVERAGE_TIME_INCREMENTAL_IDEMPOTENT_SQL = _incremental_report_sql(True)

SENSOR_TABLE_CALENDAR_LAYOUT_SQL = "WITH" + FACT_ROWS_SQL + """
SELECT vehicle_id, "timestamp", sensor_value, CAST(year(days) AS INTEGER) AS year,
       CAST(month(days) AS INTEGER) AS month, CAST(day(days) AS INTEGER) AS day, vehicle_type
FROM fact
"""

_DAYS_LIST = ", ".join(f"DATE '{d}'" for d in REPROCESS_DAYS)
REPROCESS_DAYS_SQL = load_replay_sql(False) + f""",
fresh AS (
    SELECT DISTINCT r.vehicle_id, r."timestamp", r.sensor_value,
           {_DAY.format(t='r."timestamp"')} AS days, NULLIF(v.vehicle_type, '') AS vehicle_type
    FROM sensor_readings r JOIN fleet_vehicles v ON r.vehicle_id = v.vehicle_id
)
SELECT * FROM ft2 WHERE days IS NULL OR days NOT IN ({_DAYS_LIST})
UNION ALL
SELECT * FROM fresh WHERE days IN ({_DAYS_LIST})
"""

_RUNS_VALUES = ", ".join(f"(DATE '{d}')" for d in HISTORY_RUN_DATES)
REPORT_HISTORY_SQL = f"""
WITH runs AS (SELECT * FROM (VALUES {_RUNS_VALUES}) AS t(run_date)),
fact AS (
    SELECT DISTINCT u.run_date, r.vehicle_id, r."timestamp", r.sensor_value,
           {_DAY.format(t='r."timestamp"')} AS days, NULLIF(v.vehicle_type, '') AS vehicle_type
    FROM runs u
    JOIN sensor_readings r ON r.load_date <= u.run_date
    JOIN fleet_vehicles v ON v.vehicle_id = r.vehicle_id AND v.load_date <= u.run_date
),
gaps AS (
    SELECT run_date, vehicle_id, vehicle_type,
           lead("timestamp" // 1000) OVER (PARTITION BY run_date, days, vehicle_id, vehicle_type
                                          ORDER BY "timestamp", sensor_value) - "timestamp" // 1000 AS g
    FROM fact WHERE sensor_value IS NOT NULL
),
per_vehicle AS (SELECT run_date, vehicle_id, vehicle_type, avg(g) AS m FROM gaps
                GROUP BY run_date, vehicle_id, vehicle_type)
SELECT run_date, vehicle_type, avg(m) AS average_time FROM per_vehicle GROUP BY run_date, vehicle_type
"""

SENSOR_DATA_CURRENT_TYPE_SQL = "WITH" + CURRENT_ATTRIBUTES_SQL + f""",
r AS (SELECT DISTINCT vehicle_id, "timestamp", sensor_value FROM sensor_readings WHERE vehicle_id IS NOT NULL)
SELECT r.vehicle_id, r."timestamp", r.sensor_value, {_DAY.format(t='r."timestamp"')} AS days,
       NULLIF(c.vehicle_type, '') AS vehicle_type
FROM r JOIN cur c ON r.vehicle_id = c.vehicle_id
"""


# --------------------------------------------------------------------------
# Jobs.
# --------------------------------------------------------------------------

def create_vehicles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vehicle table on an empty store and read it back."""
    _, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "create-vehicles")
    loads.create_vehicles(vehicles, store)
    return loads.read_vehicles_table(spark, store)


def _vehicle_runs(spark: SparkSession, tables_dir: str, idempotent: bool) -> DataFrame:
    store = two_daily_loads(spark, tables_dir, idempotent, "append-vehicles",
                            steps=("create_vehicles", "append_vehicles"))
    return loads.read_vehicles_table(spark, store)


def append_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle table after two daily runs with plain-equality appends."""
    return _vehicle_runs(spark, tables_dir, idempotent=False)


def append_vehicles_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle table after two daily runs with NULL-safe appends."""
    return _vehicle_runs(spark, tables_dir, idempotent=True)


def create_sensor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vehicle and fact tables on an empty store; read the fact back."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "create-sensor")
    loads.create_vehicles(vehicles, store)
    loads.create_sensor(readings, store)
    return loads.read_sensor_table(spark, store)


def append_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table after two daily runs with the default append rules."""
    store = two_daily_loads(spark, tables_dir, idempotent=False, purpose="append-sensor")
    return loads.read_sensor_table(spark, store)


def append_sensor_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table after two daily runs with NULL-safe, fan-out-free appends."""
    store = two_daily_loads(spark, tables_dir, idempotent=True, purpose="append-sensor-idem")
    return loads.read_sensor_table(spark, store)


def average_time_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the fact table as two default daily runs leave it."""
    store = two_daily_loads(spark, tables_dir, idempotent=False, purpose="incremental")
    return cadence.average_time_from_fact(loads.read_sensor_table(spark, store))


def average_time_incremental_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the fact table as two idempotent daily runs leave it."""
    store = two_daily_loads(spark, tables_dir, idempotent=True, purpose="incremental-idem")
    return cadence.average_time_from_fact(loads.read_sensor_table(spark, store))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full daily refresh on an empty store; returns the saved report."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "daily-refresh")
    return loads.daily_refresh(vehicles, readings, store)


def refresh_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An idempotent refresh stopped after building the fact table, then run
    again from the start; ends as one clean run would."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "refresh-restart")
    loads.daily_refresh(vehicles, readings, store, idempotent=True, steps=loads.STEPS[:3])
    return loads.daily_refresh(vehicles, readings, store, idempotent=True)


def sensor_table_calendar_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table in the layout partitioned by year, month, day and type."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "calendar-layout")
    loads.create_vehicles(vehicles, store)
    rows = curate.calendar_fact_rows(readings, loads.read_vehicles_table(spark, store))
    path = store.path("sensor_data_calendar")
    st.create_table_if_absent(rows, path, schemas.SENSOR_CALENDAR_TABLE,
                              schemas.SENSOR_CALENDAR_PARTITIONS)
    return st.read_curated(spark, path, schemas.SENSOR_CALENDAR_TABLE)


def compact_sensor_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact table in two loads, which leave two files in most
    partitions, compact it, and read it back through its catalog name."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "compact")
    rows = curate.fact_rows(readings, vehicles)
    later = F.pmod(F.xxhash64("timestamp"), F.lit(2)) == 1
    for part in (~later, later):
        st.append_by_name(rows.where(part), store.sensor_path, schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)
    st.compact_table(spark, store, "sensor_data", schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)
    return spark.table(store.plain_name("sensor_data"))


def reprocess_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting from two default daily runs, rebuild chosen days of the fact
    table from all raw input; other days stay as they were."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = two_daily_loads(spark, tables_dir, idempotent=False, purpose="reprocess")
    days = list(REPROCESS_DAYS)
    rows = curate.fact_rows(readings, vehicles).where(F.col("days").isin(*[F.to_date(F.lit(d)) for d in days]))
    loads.replace_days(spark, store, rows, days)
    return loads.read_sensor_table(spark, store)


def report_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dated history of the report: one snapshot per run date, each over
    the rows landed by then; rerunning a date replaces its snapshot."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "report-history")
    path = store.path("average_time_history")
    for run_date in HISTORY_RUN_DATES:
        report = cadence.average_time_by_type(_up_to(readings, run_date), _up_to(vehicles, run_date))
        loads.save_report_snapshot(report, path, run_date)
    return st.read_curated(spark, path, loads.HISTORY_SCHEMA).select(
        "run_date", "vehicle_type", "average_time")


def sensor_data_current_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the fact table so each reading carries its vehicle's current
    type only, replacing the previous layout."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "current-type")
    loads.create_vehicles(vehicles, store)
    loads.create_sensor(readings, store)
    rows = fleet.readings_with_current_type(readings, vehicles)
    st.overwrite_table(rows, store.sensor_path, schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS, laid_out=True)
    return loads.read_sensor_table(spark, store)


def register_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the newest lines of both feeds as JSON files, name the raw files and
    the tables curated from them in one database, and count each table's rows
    through SQL by name; lines that do not parse are a table of their own."""
    store = new_store(spark, "register")
    requests = tables.read_table(spark, tables_dir, tables.PAGE_TOTALS).select("request_id", "load_date")
    lines = tables.read_table(spark, tables_dir, tables.LANDED_LINES).join(requests, "request_id")
    landing.land_pages(lines, f"{store.root}/landing")
    names = landing.register_raw(spark, store, f"{store.root}/landing")
    loads.daily_refresh(spark.table(store.plain_name("raw_vehicles_data")), spark.table(store.plain_name("raw_sensor_data")), store)
    names |= st.register_curated(spark, store)
    return reduce(DataFrame.unionByName, [
        spark.sql(f"SELECT '{key}' AS table_key, '{name}' AS table_name, count(*) AS row_count FROM {name}")
        for key, name in names.items()])


REPAIR_FACT_TABLE_SQL = load_replay_sql(False) + f""",
correct AS (SELECT DISTINCT r.vehicle_id, r."timestamp", r.sensor_value, {_DAY.format(t='r."timestamp"')} AS days,
                   NULLIF(v.vehicle_type, '') AS vehicle_type
            FROM sensor_readings r JOIN fleet_vehicles v ON r.vehicle_id = v.vehicle_id),
n AS (SELECT vehicle_id, "timestamp", sensor_value, days, vehicle_type, sum(s) AS s, sum(c) AS c
      FROM (SELECT *, 1 AS s, 0 AS c FROM ft2 UNION ALL SELECT *, 0, 1 FROM correct) GROUP BY ALL)
SELECT days, vehicle_type, CAST(sum(s) AS BIGINT) AS stored_rows, CAST(sum(c) AS BIGINT) AS correct_rows,
       CAST(sum(greatest(c - s, 0)) AS BIGINT) AS missing, CAST(sum(greatest(s - c, 0)) AS BIGINT) AS surplus
FROM n GROUP BY days, vehicle_type HAVING sum(abs(s - c)) > 0
"""


def repair_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the fact table that two default daily runs leave with all raw
    data, rewrite the partitions that differ, and list them."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = two_daily_loads(spark, tables_dir, idempotent=False, purpose="repair")
    return loads.repair_fact(spark, store, curate.paired_readings(readings, vehicles), readings)


REMOVED_ACCOUNT = "acct-000-1"
_KEPT = f"WHERE request_id NOT IN (SELECT request_id FROM page_totals WHERE account = '{REMOVED_ACCOUNT}')"
REMOVE_ACCOUNT_SQL = f"""
SELECT DISTINCT r.vehicle_id, r."timestamp", r.sensor_value, {_DAY.format(t='r."timestamp"')} AS days, NULLIF(v.vehicle_type, '') AS vehicle_type
FROM (SELECT * FROM sensor_readings {_KEPT}) r JOIN (SELECT * FROM fleet_vehicles {_KEPT}) v ON r.vehicle_id = v.vehicle_id
"""


def remove_account_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw and curated tables into a store, then remove all that one
    account delivered; returns the fact table that is left.

    The raw tables go first, so a removal that stops and runs again still finds
    what the curated tables should be.  What another account delivered too stays.
    """
    store = new_store(spark, "remove-account")
    raw = {"raw_sensor_data": (tables.SENSOR_READINGS, schemas.LANDED_READING),
           "raw_vehicles_data": (tables.FLEET_VEHICLES, schemas.LANDED_VEHICLE),
           "landed_lines": (tables.LANDED_LINES, tables.read_table(spark, tables_dir, tables.LANDED_LINES).schema)}
    for key, (name, schema) in raw.items():
        st.create_table_if_absent(tables.read_table(spark, tables_dir, name), store.path(key), schema, [], laid_out=True)
    readings, vehicles = (st.read_curated(spark, store.path(key), raw[key][1]) for key in ("raw_sensor_data", "raw_vehicles_data"))
    sizes = curate.day_sizes(readings)
    loads.create_vehicles(vehicles, store)
    loads.create_sensor(readings, store, sizes)

    gone = tables.read_table(spark, tables_dir, tables.PAGE_TOTALS).where(F.col("account") == REMOVED_ACCOUNT).select("request_id")
    for key, (_, schema) in raw.items():
        st.overwrite_table(st.read_curated(spark, store.path(key), schema).join(gone, "request_id", "left_anti"), store.path(key), schema, laid_out=True)
    readings, vehicles = (st.read_curated(spark, store.path(key), raw[key][1]) for key in ("raw_sensor_data", "raw_vehicles_data"))
    st.overwrite_table(curate.distinct_vehicles(vehicles), store.vehicles_path, schemas.VEHICLES_TABLE, schemas.VEHICLES_PARTITIONS)
    # A day and type has at most one row for each reading of the day, before and after the removal.
    both = curate.DaySizes(2 * sizes.busiest, 2 * sizes.rows)
    loads.repair_fact(spark, store, curate.paired_readings(readings, vehicles), both)
    return loads.read_sensor_table(spark, store)


def _unified(column: str) -> str:
    return f"NULLIF(lower(trim({column}, ' ' || chr(9) || chr(10) || chr(13))), '')"


UNIFY_SPELLINGS_SQL = f"""
WITH v AS (SELECT DISTINCT {_unified('vehicle_id')} AS vehicle_id, {_unified('vehicle_type')} AS vehicle_type FROM fleet_vehicles),
r AS (SELECT DISTINCT {_unified('vehicle_id')} AS vehicle_id, "timestamp", sensor_value, {_DAY.format(t='"timestamp"')} AS days
      FROM sensor_readings WHERE sensor_value IS NOT NULL),
g AS (SELECT r.vehicle_id, v.vehicle_type, CASE WHEN days IS NOT NULL THEN
             lead("timestamp" // 1000) OVER (PARTITION BY days, r.vehicle_id, v.vehicle_type ORDER BY "timestamp", sensor_value)
             - "timestamp" // 1000 END AS g
      FROM r JOIN v ON r.vehicle_id = v.vehicle_id),
p AS (SELECT vehicle_id, vehicle_type, count(*) AS n, avg(g) AS m FROM g GROUP BY ALL)
SELECT vehicle_type, count(*) AS vehicles, CAST(sum(n) AS BIGINT) AS readings, avg(m) AS average_time FROM p GROUP BY vehicle_type
"""


def unify_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated tables with one spelling for each vehicle id and type, and per
    type the fleet, its readings and its average time between measurements."""
    readings, vehicles = _inputs(spark, tables_dir)
    store = new_store(spark, "one-spelling")
    loads.create_vehicles(vehicles.withColumns({c: one_spelling(c) for c in ("vehicle_id", "vehicle_type")}), store)
    loads.create_sensor(readings.withColumn("vehicle_id", one_spelling("vehicle_id")), store)
    return cadence.fleet_by_type(loads.read_sensor_table(spark, store))
