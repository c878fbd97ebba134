"""Reports on deliveries: who is slow, what came late, and what is missing.

Each function takes a session and the folder of the landed tables.  The ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import cadence, delivery
from fleetlake.plans.ingestion import DECODE_TASKS_SQL, OUTCOMES_SQL
from fleetlake.plans.reports import DAY_SQL, FACT_ROWS_SQL, MEASUREMENT_SESSIONS_SQL, VEHICLE_HISTORY_SQL
from fleetlake.session import fresh_folder
from fleetlake.sources import landing, schemas, store as st, tables


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [tables.read_table(spark, tables_dir, name) for name in names]


GAP_TREND_SQL = "WITH" + FACT_ROWS_SQL + """,
g AS (SELECT vehicle_id, "timestamp", sensor_value, any_value(seconds_to_next_measurement) AS gap
      FROM gaps GROUP BY vehicle_id, "timestamp", sensor_value),
d AS (SELECT DISTINCT g.*, r.load_date, t.account
      FROM sensor_readings r JOIN page_totals t ON r.request_id = t.request_id
      JOIN g ON r.vehicle_id = g.vehicle_id AND r."timestamp" IS NOT DISTINCT FROM g."timestamp" AND r.sensor_value = g.sensor_value),
a AS (SELECT account, load_date, vehicle_id, avg(gap) AS m, count(gap) AS n FROM d GROUP BY ALL),
w AS (SELECT load_date, vehicle_id, avg(gap) AS m
      FROM (SELECT DISTINCT vehicle_id, "timestamp", sensor_value, gap, load_date FROM d) GROUP BY ALL),
f AS (SELECT load_date, avg(m) AS fleet_average_time FROM w GROUP BY load_date)
SELECT a.account, a.load_date, count(*) AS vehicles, CAST(sum(a.n) AS BIGINT) AS gaps, avg(a.m) AS average_time,
       any_value(f.fleet_average_time) AS fleet_average_time
FROM a JOIN f ON a.load_date = f.load_date GROUP BY a.account, a.load_date
"""


def gap_trend_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average time between measurements per feed account and load date, beside the whole fleet's."""
    return delivery.gap_trend_by_account(*_t(spark, tables_dir, tables.SENSOR_READINGS, tables.FLEET_VEHICLES, tables.PAGE_TOTALS))


LATE_VEHICLE_SQL = """
WITH r AS (SELECT vehicle_id, "timestamp", sensor_value, min(load_date) AS l FROM sensor_readings GROUP BY ALL),
     v AS (SELECT vehicle_id, min(load_date) AS v FROM fleet_vehicles GROUP BY vehicle_id)
SELECT l AS load_date, CAST(v - l AS INTEGER) AS delay_days, count(*) AS readings, count(DISTINCT r.vehicle_id) AS vehicles
FROM r JOIN v ON r.vehicle_id = v.vehicle_id WHERE v > l GROUP BY ALL
"""


def late_vehicle_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings held back for a vehicle that landed later, by load date and days of delay."""
    return delivery.late_vehicle_recovery(*_t(spark, tables_dir, tables.SENSOR_READINGS, tables.FLEET_VEHICLES))


def publish_complete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report for days of which every window landed, saved and read
    back; the windows that hold other days back are listed beside it."""
    readings, vehicles, lines, totals, attempts = _t(
        spark, tables_dir, tables.SENSOR_READINGS, tables.FLEET_VEHICLES, tables.LANDED_LINES, tables.PAGE_TOTALS, tables.PAGE_ATTEMPTS)
    new = landing.good_records(landing.parse_sensor_lines(lines), totals, schemas.RAW_READING)
    readings = readings.select(*schemas.READING_COLUMNS).unionByName(new.select(*schemas.READING_COLUMNS))
    new = landing.good_records(landing.parse_vehicle_lines(lines), totals, schemas.RAW_VEHICLE)
    vehicles = vehicles.select(*schemas.VEHICLE_COLUMNS).unionByName(new.select(*schemas.VEHICLE_COLUMNS))

    root = fresh_folder(spark, "publish")
    windows = delivery.sensor_windows(totals, attempts)
    held_back = windows.where("not complete")
    st.overwrite_table(held_back, f"{root}/held_back_windows", held_back.schema)
    days = windows.groupBy("days").agg({"complete": "bool_and"}).toDF("days", "complete").where("complete")
    report = cadence.average_time_per_day(readings, vehicles).join(days, "days", "left_semi").select(
        "days", "vehicle_type", "vehicles", "average_time")
    st.overwrite_table(report, f"{root}/daily_report", report.schema)
    return st.read_curated(spark, f"{root}/daily_report", report.schema)


def _daily_sql(name: str, where: str) -> str:
    return f"""
{name}_fact AS (SELECT DISTINCT r.vehicle_id, r."timestamp", r.sensor_value, {DAY_SQL.replace('"timestamp"', 'r."timestamp"')} AS days,
                       NULLIF(v.vehicle_type, '') AS vehicle_type
                FROM sensor_readings r JOIN fleet_vehicles v ON r.vehicle_id = v.vehicle_id WHERE r.sensor_value IS NOT NULL AND {where}),
{name}_gaps AS (SELECT *, lead("timestamp" // 1000) OVER (PARTITION BY days, vehicle_id, vehicle_type ORDER BY "timestamp", sensor_value)
                          - "timestamp" // 1000 AS g FROM {name}_fact WHERE days IS NOT NULL),
{name}_v AS (SELECT days, vehicle_id, vehicle_type, avg(g) AS m, count(*) AS n FROM {name}_gaps GROUP BY ALL),
{name} AS (SELECT days, vehicle_type, count(*) AS vehicles, avg(m) AS average_time, sum(n) AS n FROM {name}_v GROUP BY ALL)"""


REPORT_RESTATEMENT_SQL = "WITH" + _daily_sql("f", "true") + "," + _daily_sql(
    "e", "r.load_date <= " + DAY_SQL.replace('"timestamp"', 'r."timestamp"') + " + 1") + """
SELECT f.days, f.vehicle_type, coalesce(e.vehicles, 0) AS first_vehicles, e.average_time AS first_average_time,
       f.vehicles AS final_vehicles, f.average_time AS final_average_time, CAST(f.n - coalesce(e.n, 0) AS BIGINT) AS late_readings
FROM f LEFT JOIN e ON f.days = e.days AND f.vehicle_type IS NOT DISTINCT FROM e.vehicle_type
"""


def report_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report as first reported and after all loads, with the readings that came late."""
    return delivery.report_restatement(*_t(spark, tables_dir, tables.SENSOR_READINGS, tables.FLEET_VEHICLES))


PAGES_WITHOUT_TASK_SQL = "WITH" + OUTCOMES_SQL + f""",
told AS (SELECT regexp_extract(url_dest, '/request=([0-9]+)/page=([0-9]+)\\.json$', ['r', 'p']) AS k
         FROM ({DECODE_TASKS_SQL}) WHERE url_src IS NOT NULL AND url_dest IS NOT NULL)
SELECT request_id, page, dataset, account, load_date, status FROM o
WHERE NOT EXISTS (SELECT 1 FROM told WHERE TRY_CAST(k.r AS BIGINT) = o.request_id AND TRY_CAST(k.p AS BIGINT) = o.page)
"""


def pages_without_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that no download worker was told to fetch, because their message is missing or unreadable."""
    return delivery.pages_without_task(*_t(spark, tables_dir, tables.PAGE_TOTALS, tables.PAGE_ATTEMPTS, tables.TASK_MESSAGES))


TYPE_HISTORY_SQL = f"""
WITH h AS ({VEHICLE_HISTORY_SQL}),
v AS (SELECT vehicle_id, NULLIF(vehicle_type, '') AS vehicle_type, valid_to,
             CASE WHEN row_number() OVER (PARTITION BY vehicle_id ORDER BY valid_from) = 1 THEN NULL ELSE valid_from END AS valid_from
      FROM h),
r AS (SELECT DISTINCT vehicle_id, "timestamp", sensor_value, {DAY_SQL} AS days FROM sensor_readings WHERE "timestamp" IS NOT NULL)
SELECT r.vehicle_id, r."timestamp", r.sensor_value, r.days, v.vehicle_type
FROM r JOIN v ON r.vehicle_id = v.vehicle_id AND (v.valid_from IS NULL OR v.valid_from <= r.days + 1)
                 AND (v.valid_to IS NULL OR v.valid_to > r.days + 1)
"""


def sensor_data_type_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table in which each reading has the type that its vehicle had on that day."""
    rows = delivery.readings_with_type_of_day(*_t(spark, tables_dir, tables.SENSOR_READINGS, tables.FLEET_VEHICLES))
    path = fresh_folder(spark, "type-history")
    st.create_table_if_absent(rows, path, schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS)
    return st.read_curated(spark, path, schemas.SENSOR_TABLE)


PEAK_ACTIVE_SQL = f"""
WITH s AS ({MEASUREMENT_SESSIONS_SQL}),
e AS (SELECT session_start AS t, 1 AS c FROM s UNION ALL SELECT session_end + 1, -1 FROM s
      UNION ALL SELECT CAST(unnest(range((session_start // 86400000 + 1) * 86400000, session_end + 1, 86400000)) AS BIGINT), 0 FROM s),
m AS (SELECT t, sum(c) AS c FROM e GROUP BY t),
a AS (SELECT t, sum(c) OVER (ORDER BY t) AS n FROM m),
d AS (SELECT t, n, DATE '1970-01-01' + CAST(floor(t / 86400000.0) AS INTEGER) AS days FROM a WHERE n > 0)
SELECT days, CAST(max(n) AS BIGINT) AS peak_vehicles, arg_min(t, (-n, t)) AS peak_start FROM d GROUP BY days
"""


def peak_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the greatest number of vehicles active at once, and when it was first reached."""
    return delivery.peak_active_vehicles(*_t(spark, tables_dir, tables.SENSOR_READINGS))
