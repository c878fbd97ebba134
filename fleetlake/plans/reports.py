"""Reports over the landed tables: cadence, fleet, values and data quality.

Each function takes a session and the folder holding the landed tables
(``sensor_readings``, ``fleet_vehicles``) and returns a lazy DataFrame.  The
``*_SQL`` constants beside them state the same results in plain SQL (DuckDB
dialect, each table a view under its own name); the test suite checks the
Spark plans against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import cadence, curate, fleet, quality, values
from fleetlake.sources import tables


def epoch_ms(day: str) -> int:
    """Epoch milliseconds of 00:00 UTC on an ISO date."""
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp() * 1000)


# Parameters of the fixed-parameter reports.
NEW_ROWS_LOAD_DATE = "2026-11-20"
EXTRACT_AS_OF = "2026-11-15"
STALE_AS_OF = "2026-12-01"
TYPE_RANGE = ("bus", "trailer")
LONG_GAP_SECONDS = 3600
OUTLIER_FACTOR = 10
ZSCORE_THRESHOLD = 4.0
HEAVY_HITTER_SHARE = 0.01
TOP_K = 10


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.sensor_readings(spark, tables_dir), tables.fleet_vehicles(spark, tables_dir)


def _gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, vehicles = _inputs(spark, tables_dir)
    return cadence.measurement_gaps(curate.fact_rows(readings, vehicles))


# --------------------------------------------------------------------------
# SQL building blocks (DuckDB).
# --------------------------------------------------------------------------

DAY_SQL = "DATE '1970-01-01' + CAST(floor((\"timestamp\" // 1000) / 86400.0) AS INTEGER)"
HOUR_MS_SQL = "(\"timestamp\" - ((\"timestamp\" % 3600000) + 3600000) % 3600000)"

FACT_ROWS_SQL = f"""
fact AS (
    SELECT DISTINCT r.vehicle_id, r."timestamp", r.sensor_value,
           DATE '1970-01-01' + CAST(floor((r."timestamp" // 1000) / 86400.0) AS INTEGER) AS days,
           NULLIF(v.vehicle_type, '') AS vehicle_type
    FROM sensor_readings r JOIN fleet_vehicles v ON r.vehicle_id = v.vehicle_id
),
measured AS (SELECT * FROM fact WHERE sensor_value IS NOT NULL),
gaps AS (
    SELECT *,
           lead("timestamp") OVER w AS next_timestamp,
           lead("timestamp" // 1000) OVER w - "timestamp" // 1000 AS seconds_to_next_measurement
    FROM measured
    WINDOW w AS (PARTITION BY days, vehicle_id, vehicle_type ORDER BY "timestamp", sensor_value)
)"""

CURRENT_ATTRIBUTES_SQL = """
cur AS (
    SELECT vehicle_id, vehicle_name, vehicle_type, first_load_date, load_date AS last_load_date
    FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY load_date DESC, request_id DESC,
                                      page DESC, vehicle_name DESC NULLS LAST,
                                      vehicle_type DESC NULLS LAST) AS rn,
                 min(load_date) OVER (PARTITION BY vehicle_id) AS first_load_date
          FROM fleet_vehicles WHERE vehicle_id IS NOT NULL)
    WHERE rn = 1
)"""

CLEAN_READINGS_SQL = """
clean AS (
    SELECT DISTINCT vehicle_id, "timestamp", sensor_value FROM sensor_readings
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND sensor_value IS NOT NULL
      AND isfinite(sensor_value)
)"""


# --------------------------------------------------------------------------
# Cadence.
# --------------------------------------------------------------------------

AVERAGE_TIME_BY_TYPE_SQL = "WITH" + FACT_ROWS_SQL + """,
per_vehicle AS (
    SELECT vehicle_id, vehicle_type, avg(seconds_to_next_measurement) AS avg_gap
    FROM gaps GROUP BY vehicle_id, vehicle_type
)
SELECT vehicle_type, avg(avg_gap) AS average_time
FROM per_vehicle GROUP BY vehicle_type ORDER BY vehicle_type NULLS LAST
"""


def average_time_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average seconds between consecutive measurements per vehicle type,
    each vehicle weighted equally."""
    readings, vehicles = _inputs(spark, tables_dir)
    return cadence.average_time_by_type(readings, vehicles)


AVERAGE_TIME_GAPS_ONLY_SQL = "WITH" + FACT_ROWS_SQL + """,
per_vehicle AS (
    SELECT vehicle_id, vehicle_type, avg(seconds_to_next_measurement) AS avg_gap
    FROM gaps WHERE seconds_to_next_measurement IS NOT NULL GROUP BY vehicle_id, vehicle_type
)
SELECT vehicle_type, avg(avg_gap) AS average_time
FROM per_vehicle GROUP BY vehicle_type ORDER BY vehicle_type NULLS LAST
"""


def average_time_by_type_gaps_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-time report over readings that have a successor; types without any gap drop out."""
    readings, vehicles = _inputs(spark, tables_dir)
    return cadence.average_time_gaps_only(readings, vehicles)


CADENCE_CHANGES_SQL = "WITH" + FACT_ROWS_SQL + """,
y AS (SELECT vehicle_id, days, avg(g) AS y
      FROM (SELECT DISTINCT vehicle_id, days, "timestamp", sensor_value, seconds_to_next_measurement AS g FROM gaps WHERE days IS NOT NULL)
      WHERE g IS NOT NULL GROUP BY vehicle_id, days),
s AS (SELECT a.vehicle_id, a.days, count(*) AS n, avg(b.y) FILTER (WHERE b.days < a.days) AS m1, avg(b.y) FILTER (WHERE b.days >= a.days) AS m2,
             var_pop(b.y) FILTER (WHERE b.days < a.days) * count(*) FILTER (WHERE b.days < a.days)
             + var_pop(b.y) FILTER (WHERE b.days >= a.days) * count(*) FILTER (WHERE b.days >= a.days) AS e, var_pop(b.y) * count(*) AS t
      FROM y a JOIN y b ON a.vehicle_id = b.vehicle_id GROUP BY a.vehicle_id, a.days HAVING count(*) FILTER (WHERE b.days < a.days) > 0)
SELECT vehicle_id, n AS measured_days, days AS change_day, m1 AS mean_before, m2 AS mean_after, CASE WHEN t > 0 THEN 1 - e / t END AS explained
FROM s QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY round(e / greatest(t, 1e-300), 10), days) = 1
"""


def cadence_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vehicle, the day on which its measuring rhythm changed most lastingly."""
    return cadence.cadence_changes(*_inputs(spark, tables_dir))


AVERAGE_TIME_PER_DAY_SQL = "WITH" + FACT_ROWS_SQL + """,
per_vehicle_day AS (
    SELECT days, vehicle_id, vehicle_type, avg(seconds_to_next_measurement) AS m
    FROM gaps GROUP BY days, vehicle_id, vehicle_type
)
SELECT days, vehicle_type, count(DISTINCT vehicle_id) AS vehicles, avg(m) AS average_time
FROM per_vehicle_day GROUP BY days, vehicle_type
"""


def average_time_by_type_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trend of the report: per UTC day and type, vehicles reporting and the mean of their
    daily mean gaps."""
    readings, vehicles = _inputs(spark, tables_dir)
    return cadence.average_time_per_day(readings, vehicles)


VEHICLE_DAY_CADENCE_SQL = "WITH" + FACT_ROWS_SQL + """
SELECT days, vehicle_id, vehicle_type, count(*) AS readings,
       count(seconds_to_next_measurement) AS gaps,
       avg(seconds_to_next_measurement) AS mean_gap_seconds,
       max(seconds_to_next_measurement) AS max_gap_seconds
FROM gaps GROUP BY days, vehicle_id, vehicle_type
"""


def vehicle_day_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, vehicle and type: measured readings, gaps, mean gap and
    longest gap; the daily building block behind the average-time reports,
    computed from the per-row gaps."""
    gaps = _gaps(spark, tables_dir)
    return (gaps.groupBy("days", "vehicle_id", "vehicle_type")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(cadence.GAP).alias("gaps"),
                 F.avg(cadence.GAP).alias("mean_gap_seconds"),
                 F.max(cadence.GAP).alias("max_gap_seconds")))


MEASUREMENT_GAPS_SQL = "WITH" + FACT_ROWS_SQL + """
SELECT vehicle_id, vehicle_type, days, "timestamp", sensor_value, seconds_to_next_measurement FROM gaps
"""


def measurement_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole seconds from each measured reading to the next one of the same
    vehicle, type and UTC day."""
    return _gaps(spark, tables_dir).drop("next_timestamp")


AVG_GAP_PER_VEHICLE_SQL = "WITH" + FACT_ROWS_SQL + """
SELECT vehicle_id, vehicle_type, count(seconds_to_next_measurement) AS gaps,
       avg(seconds_to_next_measurement) AS avg_gap_seconds
FROM gaps GROUP BY vehicle_id, vehicle_type
"""


def avg_gap_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and type: number of gaps and their mean over all days."""
    readings, vehicles = _inputs(spark, tables_dir)
    return cadence.avg_gap_per_vehicle(readings, vehicles)


GAP_PERCENTILES_SQL = "WITH" + FACT_ROWS_SQL + """,
ranked AS (
    SELECT vehicle_type, seconds_to_next_measurement AS g,
           row_number() OVER (PARTITION BY vehicle_type ORDER BY seconds_to_next_measurement) AS rn,
           count(*) OVER (PARTITION BY vehicle_type) AS n
    FROM gaps WHERE seconds_to_next_measurement IS NOT NULL
)
SELECT vehicle_type, max(n) AS gaps,
       min(g) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(g) FILTER (WHERE rn * 100 >= n * 90) AS p90,
       min(g) FILTER (WHERE rn * 100 >= n * 99) AS p99
FROM ranked GROUP BY vehicle_type
"""


def gap_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of gaps per type, pooled over vehicles.
    Exact nearest-rank median, 90th and 99th percentile of gaps per type, pooled over vehicles."""
    return cadence.gap_percentiles_by_type(_gaps(spark, tables_dir))


def approx_gap_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gaps per type from mergeable quantile
    sketches."""
    return cadence.approx_gap_percentiles_by_type(_gaps(spark, tables_dir))


GAP_HISTOGRAM_SQL = "WITH" + FACT_ROWS_SQL + """,
b AS (
    SELECT vehicle_type,
           CAST(CASE WHEN seconds_to_next_measurement >= 3600 THEN 3600
                     WHEN seconds_to_next_measurement >= 300 THEN 300
                     WHEN seconds_to_next_measurement >= 60 THEN 60
                     WHEN seconds_to_next_measurement >= 10 THEN 10
                     WHEN seconds_to_next_measurement >= 1 THEN 1 ELSE 0 END AS BIGINT) AS bucket_start
    FROM gaps WHERE seconds_to_next_measurement IS NOT NULL
)
SELECT vehicle_type, bucket_start, count(*) AS gaps,
       count(*) / sum(count(*)) OVER (PARTITION BY vehicle_type) AS share
FROM b GROUP BY vehicle_type, bucket_start
"""


def gap_histogram_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps per type in fixed buckets (0, 1, 10, 60, 300, 3600 s) with each bucket's share."""
    return cadence.gap_histogram_by_type(_gaps(spark, tables_dir))


LONG_GAP_ALERTS_SQL = "WITH" + FACT_ROWS_SQL + f"""
SELECT vehicle_id, vehicle_type, days, "timestamp", next_timestamp,
       seconds_to_next_measurement AS gap_seconds
FROM gaps WHERE seconds_to_next_measurement > {LONG_GAP_SECONDS}
"""


def long_gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences: consecutive measurements of a vehicle on one day more than an hour apart."""
    return cadence.long_gap_alerts(_gaps(spark, tables_dir), LONG_GAP_SECONDS)


GAP_OUTLIERS_SQL = "WITH" + FACT_ROWS_SQL + f""",
ranked AS (
    SELECT vehicle_id, vehicle_type, seconds_to_next_measurement AS g,
           row_number() OVER (PARTITION BY vehicle_id, vehicle_type ORDER BY seconds_to_next_measurement) AS rn,
           count(*) OVER (PARTITION BY vehicle_id, vehicle_type) AS n
    FROM gaps WHERE seconds_to_next_measurement IS NOT NULL
),
med AS (
    SELECT vehicle_id, vehicle_type, min(g) FILTER (WHERE rn * 2 >= n) AS median_gap
    FROM ranked GROUP BY vehicle_id, vehicle_type
)
SELECT g.vehicle_id, g.vehicle_type, g.days, g."timestamp",
       g.seconds_to_next_measurement AS gap_seconds, m.median_gap
FROM gaps g JOIN med m
  ON g.vehicle_id = m.vehicle_id AND g.vehicle_type IS NOT DISTINCT FROM m.vehicle_type
WHERE m.median_gap > 0 AND g.seconds_to_next_measurement > {OUTLIER_FACTOR} * m.median_gap
"""


def gap_outliers_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps more than ten times the vehicle's median gap."""
    return cadence.gap_outliers_per_vehicle(_gaps(spark, tables_dir), OUTLIER_FACTOR)


MEASUREMENT_SESSIONS_SQL = """
WITH r AS (
    SELECT DISTINCT vehicle_id, "timestamp", sensor_value FROM sensor_readings
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
),
p AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY vehicle_id ORDER BY "timestamp", sensor_value) AS prev
    FROM r
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY "timestamp", sensor_value
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM p
)
SELECT vehicle_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS readings, count(sensor_value) AS measured
FROM s GROUP BY vehicle_id, sid
"""


def measurement_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, activity sessions separated by silences over 30 minutes."""
    return cadence.sessions(tables.sensor_readings(spark, tables_dir), repeats=False).select(
        "vehicle_id", "session_start", "session_end", "readings", "measured")


# --------------------------------------------------------------------------
# Curation views (no writes).
# --------------------------------------------------------------------------

DISTINCT_VEHICLES_SQL = "SELECT DISTINCT vehicle_id, vehicle_name, vehicle_type FROM fleet_vehicles"


def distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vehicle records without exact repeats."""
    return curate.distinct_vehicles(tables.fleet_vehicles(spark, tables_dir))


DISTINCT_READINGS_SQL = 'SELECT DISTINCT vehicle_id, "timestamp", sensor_value FROM sensor_readings'


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings without repeats, whether within a page or from a rerun."""
    return curate.distinct_readings(tables.sensor_readings(spark, tables_dir))


ENRICH_READINGS_SQL = f"""
SELECT DISTINCT r.vehicle_id, r."timestamp", r.sensor_value,
       DATE '1970-01-01' + CAST(floor((r."timestamp" // 1000) / 86400.0) AS INTEGER) AS days,
       v.vehicle_type
FROM sensor_readings r JOIN fleet_vehicles v ON r.vehicle_id = v.vehicle_id
"""


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading under each distinct type of its vehicle, with
    the UTC day; an empty type stays empty."""
    readings, vehicles = _inputs(spark, tables_dir)
    return curate.enrich_readings(readings, vehicles, blank_type_as_null=False)


FACT_ROWS_QUERY_SQL = "WITH" + FACT_ROWS_SQL + ' SELECT vehicle_id, "timestamp", sensor_value, days, vehicle_type FROM fact'

NEW_VEHICLES_SQL = f"""
WITH c AS (SELECT DISTINCT vehicle_id, vehicle_name, vehicle_type FROM fleet_vehicles
           WHERE load_date = DATE '{NEW_ROWS_LOAD_DATE}'),
     k AS (SELECT vehicle_id, vehicle_name, vehicle_type FROM fleet_vehicles
           WHERE load_date < DATE '{NEW_ROWS_LOAD_DATE}')
SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM k WHERE k.vehicle_id = c.vehicle_id AND k.vehicle_name = c.vehicle_name
                      AND k.vehicle_type = c.vehicle_type)
"""


def new_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows of one load date not among earlier rows (plain equality)."""
    vehicles = tables.fleet_vehicles(spark, tables_dir)
    d = F.to_date(F.lit(NEW_ROWS_LOAD_DATE))
    return curate.new_vehicles(vehicles.where(F.col("load_date") == d),
                               vehicles.where(F.col("load_date") < d), null_safe=False)


NEW_READINGS_SQL = f"""
WITH c AS (SELECT DISTINCT vehicle_id, "timestamp", sensor_value FROM sensor_readings
           WHERE load_date = DATE '{NEW_ROWS_LOAD_DATE}'),
     k AS (SELECT vehicle_id, "timestamp", sensor_value FROM sensor_readings
           WHERE load_date < DATE '{NEW_ROWS_LOAD_DATE}')
SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM k WHERE k.vehicle_id = c.vehicle_id AND k."timestamp" = c."timestamp"
                      AND k.sensor_value = c.sensor_value)
"""


def new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of one load date not among earlier loads (plain equality)."""
    readings = tables.sensor_readings(spark, tables_dir)
    d = F.to_date(F.lit(NEW_ROWS_LOAD_DATE))
    return curate.new_readings(readings.where(F.col("load_date") == d),
                               readings.where(F.col("load_date") < d), null_safe=False)


UNMATCHED_READINGS_SQL = """
SELECT vehicle_id, "timestamp", sensor_value, min(load_date) AS first_load_date, count(*) AS copies
FROM sensor_readings
WHERE vehicle_id IS NULL
   OR vehicle_id NOT IN (SELECT vehicle_id FROM fleet_vehicles WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id, "timestamp", sensor_value
"""


def unmatched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose vehicle is unknown, with first load date and copies, kept for retry."""
    readings, vehicles = _inputs(spark, tables_dir)
    return curate.unmatched_readings(readings, vehicles).select(
        "vehicle_id", "timestamp", "sensor_value", "first_load_date", "copies")


SENSOR_TIME_COLUMNS_SQL = f"""
SELECT vehicle_id, "timestamp", "timestamp" // 1000 AS seconds,
       to_timestamp("timestamp" // 1000) AS event_time, {DAY_SQL} AS days
FROM sensor_readings
"""


def sensor_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole epoch seconds, event time and UTC day of every reading."""
    return quality.time_columns(tables.sensor_readings(spark, tables_dir))


FILTER_TYPE_RANGE_SQL = "WITH" + FACT_ROWS_SQL + f"""
SELECT vehicle_id, "timestamp", sensor_value, days, vehicle_type FROM fact
WHERE vehicle_type BETWEEN '{TYPE_RANGE[0]}' AND '{TYPE_RANGE[1]}'
"""


def filter_type_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose type lies in an inclusive binary string range.  On a
    stored fact table this predicate prunes ``vehicle_type`` partitions."""
    lo, hi = TYPE_RANGE
    return curate.filter_type_range(fact_rows(spark, tables_dir), lo, hi)


FACT_PARTITION_COUNTS_SQL = "WITH" + FACT_ROWS_SQL + """
SELECT days, vehicle_type, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (WHERE sensor_value IS NULL) AS null_values
FROM fact GROUP BY days, vehicle_type
"""


def fact_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, vehicles and value-less rows per (day, type) partition of the fact table."""
    readings, vehicles = _inputs(spark, tables_dir)
    return quality.fact_partition_counts(readings, vehicles)


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading fact as first built, without writing it."""
    readings, vehicles = _inputs(spark, tables_dir)
    return curate.fact_rows(readings, vehicles)


# --------------------------------------------------------------------------
# Fleet.
# --------------------------------------------------------------------------

VEHICLE_CURRENT_ATTRIBUTES_SQL = "WITH" + CURRENT_ATTRIBUTES_SQL + " SELECT * FROM cur"


def vehicle_current_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest name and type of every vehicle, with its first and last load date."""
    return fleet.current_attributes(tables.fleet_vehicles(spark, tables_dir))


VEHICLE_HISTORY_SQL = """
WITH d AS (
    SELECT vehicle_id, load_date, vehicle_name, vehicle_type
    FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, load_date
                                      ORDER BY request_id DESC, page DESC, vehicle_name DESC NULLS LAST,
                                               vehicle_type DESC NULLS LAST) AS rn
          FROM fleet_vehicles WHERE vehicle_id IS NOT NULL)
    WHERE rn = 1
),
c AS (
    SELECT *, lag(vehicle_name) OVER w AS pn, lag(vehicle_type) OVER w AS pt, lag(load_date) OVER w AS pd
    FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY load_date)
),
s AS (
    SELECT * FROM c
    WHERE pd IS NULL OR vehicle_name IS DISTINCT FROM pn OR vehicle_type IS DISTINCT FROM pt
)
SELECT vehicle_id, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY vehicle_id ORDER BY load_date) AS valid_to,
       vehicle_name, vehicle_type,
       lead(load_date) OVER (PARTITION BY vehicle_id ORDER BY load_date) IS NULL AS is_current
FROM s
"""


def vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history of each vehicle's name and type, valid from load date to load date."""
    return fleet.attribute_history(tables.fleet_vehicles(spark, tables_dir))


CONFLICTING_TYPES_SQL = """
SELECT vehicle_id, list_sort(list(DISTINCT vehicle_type)) AS types,
       CAST(count(DISTINCT vehicle_type) AS INTEGER) AS n_types
FROM fleet_vehicles WHERE vehicle_id IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY vehicle_id HAVING count(DISTINCT vehicle_type) >= 2
"""


def vehicles_with_conflicting_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles recorded under more than one type."""
    return fleet.conflicting_types(tables.fleet_vehicles(spark, tables_dir))


VEHICLES_PER_TYPE_SQL = "WITH" + CURRENT_ATTRIBUTES_SQL + """,
p AS (SELECT DISTINCT vehicle_id, vehicle_type FROM fleet_vehicles WHERE vehicle_id IS NOT NULL)
SELECT p.vehicle_type, count(*) AS vehicles,
       count(*) FILTER (WHERE p.vehicle_type IS NOT DISTINCT FROM cur.vehicle_type) AS current
FROM p LEFT JOIN cur ON p.vehicle_id = cur.vehicle_id GROUP BY p.vehicle_type
"""


def vehicles_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet size per type, and how many of those vehicles currently have that type."""
    return fleet.vehicles_per_type(tables.fleet_vehicles(spark, tables_dir))


STALE_VEHICLES_SQL = "WITH" + CURRENT_ATTRIBUTES_SQL + f""",
last AS (
    SELECT vehicle_id, max("timestamp") AS last_timestamp FROM sensor_readings
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND sensor_value IS NOT NULL
      AND "timestamp" < {epoch_ms(STALE_AS_OF)}
    GROUP BY vehicle_id
)
SELECT c.vehicle_id, c.vehicle_type, l.last_timestamp
FROM cur c LEFT JOIN last l ON c.vehicle_id = l.vehicle_id
WHERE l.last_timestamp IS NULL OR l.last_timestamp < {epoch_ms(STALE_AS_OF) - 3 * 86_400_000}
"""


def stale_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known vehicles with no measured reading in the three days before a cut-off."""
    readings, vehicles = _inputs(spark, tables_dir)
    return fleet.stale_vehicles(vehicles, readings, epoch_ms(STALE_AS_OF))


LAST_READING_SQL = """
WITH r AS (
    SELECT vehicle_id, "timestamp", sensor_value, min(load_date) AS load_date FROM sensor_readings
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND sensor_value IS NOT NULL
    GROUP BY vehicle_id, "timestamp", sensor_value
)
SELECT vehicle_id, "timestamp", sensor_value, load_date
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC, sensor_value DESC) AS rn
      FROM r)
WHERE rn = 1
"""


def last_reading_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent measured reading of every vehicle id."""
    return fleet.last_reading(tables.sensor_readings(spark, tables_dir))


READINGS_BEFORE_VEHICLE_SQL = """
WITH vf AS (SELECT vehicle_id, min(load_date) AS vehicle_first FROM fleet_vehicles
            WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id),
     r AS (SELECT vehicle_id, "timestamp", sensor_value, min(load_date) AS fl FROM sensor_readings
           WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id, "timestamp", sensor_value)
SELECT r.vehicle_id, vf.vehicle_first, min(r.fl) AS first_reading_load,
       count(*) FILTER (WHERE r.fl < vf.vehicle_first) AS early_readings
FROM r JOIN vf ON r.vehicle_id = vf.vehicle_id
GROUP BY r.vehicle_id, vf.vehicle_first
HAVING count(*) FILTER (WHERE r.fl < vf.vehicle_first) > 0
"""


def readings_before_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose readings landed before the vehicle record itself."""
    readings, vehicles = _inputs(spark, tables_dir)
    return fleet.readings_before_vehicle(vehicles, readings)


UNMATCHED_ID_SUGGESTIONS_SQL = r"""
WITH known AS (SELECT DISTINCT vehicle_id FROM fleet_vehicles WHERE vehicle_id IS NOT NULL),
counts AS (
    SELECT vehicle_id, sum(c) AS readings, count(*) AS distinct_readings
    FROM (SELECT vehicle_id, "timestamp", sensor_value, count(*) AS c FROM sensor_readings
          WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id, "timestamp", sensor_value)
    GROUP BY vehicle_id
),
unknown AS (SELECT * FROM counts WHERE vehicle_id NOT IN (SELECT vehicle_id FROM known))
SELECT u.vehicle_id, k.vehicle_id AS suggested_id, CAST(u.readings AS BIGINT) AS readings, u.distinct_readings
FROM unknown u JOIN known k
  ON lower(regexp_replace(u.vehicle_id, '^\s+|\s+$', '', 'g'))
   = lower(regexp_replace(k.vehicle_id, '^\s+|\s+$', '', 'g'))
"""


def unmatched_id_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown reading vehicle ids that match a known id up to case and
    surrounding white space, with the readings they hold."""
    readings, vehicles = _inputs(spark, tables_dir)
    return fleet.unmatched_id_suggestions(readings, vehicles)


TYPE_SPELLING_GROUPS_SQL = r"""
WITH s AS (
    SELECT vehicle_type, count(DISTINCT vehicle_id) AS vehicles, count(*) AS records,
           lower(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g')) AS canonical_type
    FROM fleet_vehicles WHERE vehicle_type IS NOT NULL AND vehicle_type <> '' GROUP BY vehicle_type
),
g AS (SELECT canonical_type FROM s GROUP BY canonical_type HAVING count(*) >= 2)
SELECT s.canonical_type, s.vehicle_type, s.vehicles, s.records FROM s JOIN g ON s.canonical_type = g.canonical_type
"""


def type_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type spellings that differ only by case or surrounding white space."""
    return fleet.type_spelling_groups(tables.fleet_vehicles(spark, tables_dir))


# --------------------------------------------------------------------------
# Values and volumes.
# --------------------------------------------------------------------------

TOP_VEHICLES_SQL = f"""
WITH c AS (
    SELECT vehicle_id, count(*) AS readings
    FROM (SELECT DISTINCT vehicle_id, "timestamp", sensor_value FROM sensor_readings
          WHERE vehicle_id IS NOT NULL)
    GROUP BY vehicle_id
)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, readings
FROM c ORDER BY readings DESC, vehicle_id LIMIT {TOP_K}
"""


def top_vehicles_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicle ids with the most distinct readings."""
    return values.top_vehicles(tables.sensor_readings(spark, tables_dir), TOP_K)


HEAVY_HITTERS_SQL = f"""
SELECT vehicle_id, count(*) AS approx_rows FROM sensor_readings WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id HAVING count(*) >= {HEAVY_HITTER_SHARE} * (SELECT count(*) FROM sensor_readings)
"""


def heavy_hitter_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids producing at least one percent of all raw reading rows."""
    return values.heavy_hitters(tables.sensor_readings(spark, tables_dir), HEAVY_HITTER_SHARE)


VALUE_STATS_SQL = "WITH" + FACT_ROWS_SQL + """,
v AS (SELECT vehicle_type, sensor_value,
             (NOT isfinite(sensor_value) AND abs(sensor_value) <> 'inf'::DOUBLE) AS is_nan FROM measured)
SELECT vehicle_type, count(CASE WHEN NOT is_nan THEN 1 END) AS n,
       count(CASE WHEN is_nan THEN 1 END) AS nan_values,
       min(CASE WHEN NOT is_nan THEN sensor_value END) AS min_value,
       max(CASE WHEN NOT is_nan THEN sensor_value END) AS max_value,
       avg(CASE WHEN NOT is_nan THEN sensor_value END) AS mean_value,
       stddev_samp(CASE WHEN NOT is_nan THEN sensor_value END) AS stddev_value
FROM v GROUP BY vehicle_type
"""


def sensor_value_stats_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, NaN count, min, max, mean and sample standard deviation of values per type."""
    return values.value_stats_by_type(fact_rows(spark, tables_dir))


ZSCORE_OUTLIERS_SQL = f"""
WITH r AS (
    SELECT DISTINCT vehicle_id, "timestamp", sensor_value FROM sensor_readings
    WHERE vehicle_id IS NOT NULL AND sensor_value IS NOT NULL AND isfinite(sensor_value)
),
s AS (SELECT vehicle_id, avg(sensor_value) AS m, stddev_pop(sensor_value) AS sd FROM r GROUP BY vehicle_id)
SELECT r.vehicle_id, r."timestamp", r.sensor_value, (r.sensor_value - s.m) / s.sd AS zscore
FROM r JOIN s ON r.vehicle_id = s.vehicle_id
WHERE s.sd > 0 AND abs(r.sensor_value - s.m) > {ZSCORE_THRESHOLD} * s.sd
"""


def sensor_value_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than four standard deviations from their vehicle's mean."""
    return values.zscore_outliers(tables.sensor_readings(spark, tables_dir), ZSCORE_THRESHOLD)


HOURLY_RESAMPLE_SQL = "WITH" + CLEAN_READINGS_SQL + f"""
SELECT vehicle_id, to_timestamp({HOUR_MS_SQL} // 1000) AS hour_start, count(*) AS n, avg(sensor_value) AS mean_value,
       min(sensor_value) AS min_value, max(sensor_value) AS max_value
FROM clean GROUP BY vehicle_id, {HOUR_MS_SQL}
"""


def hourly_resample_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum of each vehicle's values."""
    return values.hourly_resample(tables.sensor_readings(spark, tables_dir))


FORWARD_FILL_SQL = "WITH" + CLEAN_READINGS_SQL + f""",
hl AS (
    SELECT vehicle_id, hs, sensor_value AS v
    FROM (SELECT vehicle_id, sensor_value, {HOUR_MS_SQL} AS hs,
                 row_number() OVER (PARTITION BY vehicle_id, {HOUR_MS_SQL}
                                    ORDER BY "timestamp" DESC, sensor_value DESC) AS rn
          FROM clean)
    WHERE rn = 1
),
span AS (SELECT vehicle_id, min(hs) AS lo, max(hs) AS hi FROM hl GROUP BY vehicle_id),
grid AS (SELECT vehicle_id, unnest(range(lo, hi + 1, 3600000)) AS hs FROM span)
SELECT g.vehicle_id, to_timestamp(g.hs // 1000) AS hour_start,
       last_value(hl.v IGNORE NULLS) OVER (PARTITION BY g.vehicle_id ORDER BY g.hs
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       hl.v IS NULL AS filled
FROM grid g LEFT JOIN hl ON g.vehicle_id = hl.vehicle_id AND g.hs = hl.hs
"""


def forward_fill_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular hourly series per vehicle with the last known value carried forward."""
    return values.forward_fill_hourly(tables.sensor_readings(spark, tables_dir))


def ewma_sensor_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially smoothed value per vehicle (alpha 0.2) along time."""
    return values.ewma(tables.sensor_readings(spark, tables_dir), alpha=0.2)


READINGS_PER_HOUR_SQL = "WITH" + FACT_ROWS_SQL + f"""
SELECT vehicle_type, to_timestamp({HOUR_MS_SQL} // 1000) AS window_start, count(*) AS readings,
       count(DISTINCT vehicle_id) AS vehicles
FROM measured WHERE "timestamp" IS NOT NULL GROUP BY vehicle_type, {HOUR_MS_SQL}
"""


def readings_per_hour_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling one-hour counts of measured readings and vehicles per type."""
    readings, vehicles = _inputs(spark, tables_dir)
    return values.readings_per_hour_by_type(readings, vehicles)


SLIDING_AVG_SQL = "WITH" + FACT_ROWS_SQL + """,
k AS (SELECT vehicle_type, "timestamp" AS t, sensor_value FROM measured
      WHERE "timestamp" IS NOT NULL AND isfinite(sensor_value)),
w AS (SELECT vehicle_type, (t - ((t % 900000) + 900000) % 900000) - o AS ws, sensor_value
      FROM k, (VALUES (0), (900000), (1800000), (2700000)) AS offsets(o))
SELECT vehicle_type, to_timestamp(ws // 1000) AS window_start, count(*) AS n, avg(sensor_value) AS mean_value
FROM w GROUP BY vehicle_type, ws
"""


def sliding_avg_value_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour sliding mean of values per type, every fifteen minutes."""
    readings, vehicles = _inputs(spark, tables_dir)
    return values.sliding_mean_by_type(readings, vehicles)


DAILY_ACTIVE_SQL = "WITH" + FACT_ROWS_SQL + """
SELECT days, vehicle_type, count(DISTINCT vehicle_id) AS active_vehicles, count(*) AS readings
FROM measured GROUP BY days, vehicle_type
"""


def daily_active_vehicles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with a measured reading, and readings, per UTC day and type."""
    readings, vehicles = _inputs(spark, tables_dir)
    return values.daily_active_by_type(readings, vehicles)


def approx_distinct_vehicles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles (HyperLogLog++) and exact rows per UTC day."""
    return values.approx_distinct_per_day(tables.sensor_readings(spark, tables_dir))


# --------------------------------------------------------------------------
# Data quality.
# --------------------------------------------------------------------------

LOAD_QUALITY_SQL = """
WITH ids AS (SELECT DISTINCT vehicle_id FROM fleet_vehicles WHERE vehicle_id IS NOT NULL),
r AS (
    SELECT s.*, CAST(date_diff('day', DATE '1970-01-01', s.load_date) - 1 AS BIGINT) * 86400000 AS w,
           (s.vehicle_id IS NOT NULL AND s.vehicle_id NOT IN (SELECT vehicle_id FROM ids)) AS unknown
    FROM sensor_readings s
),
d AS (
    SELECT load_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT load_date, vehicle_id, "timestamp", sensor_value FROM sensor_readings)
    GROUP BY load_date
)
SELECT r.load_date, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS null_vehicle,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE sensor_value IS NULL) AS null_value,
       count(*) FILTER (WHERE isnan(sensor_value)) AS nan_value,
       count(*) FILTER (WHERE unknown) AS unknown_vehicle,
       count(*) FILTER (WHERE "timestamp" < w) AS late,
       count(*) FILTER (WHERE "timestamp" >= w + 86400000) AS early
FROM r JOIN d ON r.load_date = d.load_date GROUP BY r.load_date
"""


def load_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: repeats, missing fields, NaN, unknown vehicles, late and early rows."""
    readings, vehicles = _inputs(spark, tables_dir)
    return quality.load_quality_summary(readings, vehicles)


LATE_READINGS_SQL = f"""
WITH r AS (
    SELECT load_date, CAST((load_date - 1) - ({DAY_SQL}) AS INTEGER) AS days_late,
           vehicle_id, "timestamp", sensor_value
    FROM sensor_readings WHERE "timestamp" IS NOT NULL
),
g AS (SELECT load_date, days_late, vehicle_id, "timestamp", sensor_value, count(*) AS c
      FROM r WHERE days_late >= 1 GROUP BY ALL)
SELECT load_date, days_late, sum(c)::BIGINT AS rows, count(*) AS distinct_readings
FROM g GROUP BY load_date, days_late
"""


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per load date by how many days their timestamp precedes the load window."""
    return quality.late_readings(tables.sensor_readings(spark, tables_dir))


FUTURE_READINGS_SQL = """
SELECT vehicle_id, "timestamp", sensor_value, load_date, request_id, page,
       "timestamp" - CAST(date_diff('day', DATE '1970-01-01', load_date) AS BIGINT) * 86400000 AS ahead_ms
FROM sensor_readings
WHERE "timestamp" >= CAST(date_diff('day', DATE '1970-01-01', load_date) AS BIGINT) * 86400000
"""


def future_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stamped after their load window closed, and by how much."""
    return quality.future_readings(tables.sensor_readings(spark, tables_dir))


EXTRACT_WINDOW_SQL = f"""
SELECT * FROM sensor_readings
WHERE "timestamp" >= {epoch_ms(EXTRACT_AS_OF) - 86_400_000} AND "timestamp" < {epoch_ms(EXTRACT_AS_OF)}
"""


def extract_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in the trailing UTC day before a fixed instant."""
    readings = tables.sensor_readings(spark, tables_dir)
    return quality.extract_window(readings, epoch_ms(EXTRACT_AS_OF), days=1)
