"""Ingestion bookkeeping and landing jobs over the landed tables.

Functions take a session and the folder holding ``page_totals``,
``page_attempts``, ``task_messages``, ``landed_lines`` and the parsed raw
tables, and return lazy DataFrames (jobs that write return what they wrote,
read back).  ``*_SQL`` constants state results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import pages
from fleetlake.session import fresh_folder
from fleetlake.sources import landing, tables


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, name)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_outcomes(_t(spark, tables_dir, tables.PAGE_TOTALS),
                               _t(spark, tables_dir, tables.PAGE_ATTEMPTS))


def _landed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.landed_row_counts(_t(spark, tables_dir, tables.SENSOR_READINGS),
                                   _t(spark, tables_dir, tables.FLEET_VEHICLES),
                                   _t(spark, tables_dir, tables.LANDED_LINES))


_BASE_SQL = ("CASE dataset " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pages.DEFAULT_FEED_URLS.items())
             + " ELSE 'https://' || dataset || '.example.invalid/v2/records' END")

MANIFEST_SQL = f"""
WITH p AS (
    SELECT *, CAST(unnest(range(1, total_pages + 1)) AS INTEGER) AS page
    FROM page_totals WHERE total_pages >= 1
)
SELECT request_id, page, dataset, account, load_date,
       {_BASE_SQL} || '?account=' || account
       || '&fromCreationDate=' || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
       || '&toCreationDate=' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
       || '&timeZone=UTC&pageSize=' || page_size || '&page=' || page AS url_src,
       '{pages.DEFAULT_LANDING_ROOT}/' || dataset || '/load_date=' || strftime(load_date, '%Y-%m-%d')
       || '/request=' || request_id || '/page=' || page || '/' AS url_dest
FROM p
"""

OUTCOMES_SQL = """
m AS (
    SELECT request_id, CAST(unnest(range(1, total_pages + 1)) AS INTEGER) AS page, dataset, account, load_date
    FROM page_totals WHERE total_pages >= 1
),
a AS (
    SELECT request_id, page, count(*) AS attempts, bool_or(status = 'succeeded') AS any_ok,
           min(CASE WHEN status = 'succeeded' THEN struct_pack(n := attempt, r := rows_returned) END) AS first_ok,
           max(CASE WHEN status = 'failed' THEN struct_pack(n := attempt, e := error) END) AS last_fail,
           max(struct_pack(n := attempt, e := error)) AS last_any,
           max(started_at) AS last_attempt_at
    FROM page_attempts GROUP BY request_id, page
),
o AS (
    SELECT m.request_id, m.page, m.dataset, m.account, m.load_date,
           coalesce(a.attempts, 0) AS attempts,
           CASE WHEN a.any_ok THEN 'landed' WHEN coalesce(a.attempts, 0) >= 5 THEN 'failed'
                WHEN coalesce(a.attempts, 0) >= 1 THEN 'retrying' ELSE 'pending' END AS status,
           a.first_ok.r AS rows, a.last_fail.e AS last_error, a.last_any.e AS last_error_any,
           a.last_attempt_at
    FROM m LEFT JOIN a ON m.request_id = a.request_id AND m.page = a.page
)"""

PAGE_OUTCOMES_SQL = "WITH" + OUTCOMES_SQL + """
SELECT request_id, page, dataset, load_date, attempts, status, rows, last_error FROM o
"""


def page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One download task per page of every feed request."""
    return pages.page_manifest(_t(spark, tables_dir, tables.PAGE_TOTALS))


def page_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of every page task from the fetch log."""
    return pages.outcome_columns(_outcomes(spark, tables_dir))


DEAD_LETTER_SQL = "WITH" + OUTCOMES_SQL + """
SELECT request_id, page, dataset, account, load_date, attempts, last_error_any AS last_error, last_attempt_at
FROM o WHERE status = 'failed'
"""


def dead_letter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that ran out of attempts, appended to a failed-task table in a
    new folder and read back from it."""
    rows = pages.dead_letter_pages(_outcomes(spark, tables_dir))
    path = fresh_folder(spark, "dead-letters")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


LOAD_COMPLETENESS_SQL = "WITH" + OUTCOMES_SQL + """,
k AS (SELECT DISTINCT dataset, load_date FROM page_totals),
c AS (SELECT dataset, load_date, count(*) AS expected,
             count(*) FILTER (WHERE status = 'landed') AS landed,
             count(*) FILTER (WHERE status = 'failed') AS failed
      FROM o GROUP BY dataset, load_date)
SELECT k.dataset, k.load_date, coalesce(c.expected, 0) AS expected, coalesce(c.landed, 0) AS landed,
       coalesce(c.failed, 0) AS failed,
       coalesce(c.expected, 0) - coalesce(c.landed, 0) - coalesce(c.failed, 0) AS pending
FROM k LEFT JOIN c ON k.dataset = c.dataset AND k.load_date = c.load_date
"""


def load_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load date: pages expected, landed, failed, pending."""
    totals = _t(spark, tables_dir, tables.PAGE_TOTALS)
    return pages.load_completeness(totals, _outcomes(spark, tables_dir))


REPLAY_FAILED_SQL = "WITH" + OUTCOMES_SQL + """
SELECT request_id, page, dataset, load_date, status, attempts + 1 AS next_attempt
FROM o WHERE status <> 'landed'
"""


def replay_failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task list for a retry run: every page not yet landed, with its next attempt number."""
    return pages.replay_failed_pages(_outcomes(spark, tables_dir))


LANDED_COUNTS_SQL = """
lc AS (
    SELECT request_id, page, count(*) AS rows_landed FROM (
        SELECT request_id, page FROM sensor_readings
        UNION ALL SELECT request_id, page FROM fleet_vehicles
        UNION ALL SELECT request_id, page FROM landed_lines)
    GROUP BY request_id, page
)"""

RECONCILIATION_SQL = "WITH" + OUTCOMES_SQL + "," + LANDED_COUNTS_SQL + """
SELECT o.request_id, o.page, o.dataset, o.load_date, o.rows AS rows_reported,
       coalesce(lc.rows_landed, 0) AS rows_landed, o.rows = coalesce(lc.rows_landed, 0) AS matches
FROM o LEFT JOIN lc ON o.request_id = lc.request_id AND o.page = lc.page
WHERE o.status = 'landed'
"""


def page_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page: rows the fetch reported against rows found in the landing."""
    return pages.page_row_reconciliation(_outcomes(spark, tables_dir), _landed_counts(spark, tables_dir))


FETCH_STATS_SQL = """
SELECT t.dataset, a.worker, count(*) AS attempts,
       count(*) FILTER (WHERE a.status = 'failed') AS failed,
       count(*) FILTER (WHERE a.status = 'failed' AND a.http_status IS NULL) AS timeouts,
       avg(a.duration_ms) AS mean_duration_ms, max(a.duration_ms) AS max_duration_ms
FROM page_attempts a JOIN page_totals t ON a.request_id = t.request_id
GROUP BY t.dataset, a.worker
"""


def fetch_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, timeouts and durations per feed and worker."""
    return pages.fetch_attempt_stats(_t(spark, tables_dir, tables.PAGE_TOTALS),
                                     _t(spark, tables_dir, tables.PAGE_ATTEMPTS))


DECODE_TASKS_SQL = """
SELECT message_id, sent_at,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.url_src') = 'VARCHAR'
            THEN json_extract_string(body, '$.url_src') END AS url_src,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.url_dest') = 'VARCHAR'
            THEN json_extract_string(body, '$.url_dest') END AS url_dest
FROM task_messages
"""


def decode_page_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source URL and landing destination of every queue message body."""
    return pages.decode_page_tasks(_t(spark, tables_dir, tables.TASK_MESSAGES))


DUPLICATE_TASKS_SQL = """
SELECT body, count(*) AS copies, min(message_id) AS first_message_id, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM task_messages GROUP BY body HAVING count(*) >= 2
"""


def duplicate_task_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page tasks sent more than once, so duplicate downloads can be suppressed."""
    return pages.duplicate_task_messages(_t(spark, tables_dir, tables.TASK_MESSAGES))


FEED_VOLUME_SQL = "WITH" + OUTCOMES_SQL + "," + LANDED_COUNTS_SQL + """,
req AS (SELECT dataset, account, load_date, count(*) AS requests, sum(total_pages) AS pages
        FROM page_totals GROUP BY dataset, account, load_date),
lp AS (SELECT dataset, account, load_date, count(*) AS landed_pages FROM o WHERE status = 'landed'
       GROUP BY dataset, account, load_date),
rec AS (SELECT t.dataset, t.account, t.load_date, sum(lc.rows_landed) AS records
        FROM page_totals t JOIN lc ON t.request_id = lc.request_id GROUP BY t.dataset, t.account, t.load_date)
SELECT req.dataset, req.account, req.load_date, req.requests, CAST(coalesce(req.pages, 0) AS BIGINT) AS pages,
       coalesce(lp.landed_pages, 0) AS landed_pages, CAST(coalesce(rec.records, 0) AS BIGINT) AS records,
       req.requests - 1 AS reruns
FROM req
LEFT JOIN lp ON req.dataset = lp.dataset AND req.account = lp.account AND req.load_date = lp.load_date
LEFT JOIN rec ON req.dataset = rec.dataset AND req.account = rec.account AND req.load_date = rec.load_date
"""


def feed_volume_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, pages, landed pages and records per feed, account and load date."""
    totals = _t(spark, tables_dir, tables.PAGE_TOTALS)
    return pages.feed_volume_by_account(totals, _outcomes(spark, tables_dir),
                                        _landed_counts(spark, tables_dir))


# --------------------------------------------------------------------------
# Landing and parsing.
# --------------------------------------------------------------------------

def _lines_with_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, tables.LANDED_LINES)
    req = _t(spark, tables_dir, tables.PAGE_TOTALS).select("request_id", "load_date")
    return lines.join(req, "request_id", "inner")


LAND_RAW_PAGES_SQL = """
SELECT l.dataset, t.load_date, l.request_id, l.page, l.line_no, l.line
FROM landed_lines l JOIN page_totals t ON l.request_id = t.request_id
"""


def land_raw_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed page as one NDJSON file per page folder (twice, to
    show a re-landing replaces rather than adds) and read the landing back."""
    lines = _lines_with_load_date(spark, tables_dir)
    dest = fresh_folder(spark, "landing")
    landing.land_pages(lines, dest)
    landing.land_pages(lines, dest)
    return landing.read_landing(spark, dest)


def parse_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor lines parsed with the reading schema; bad lines kept, flagged."""
    parsed = landing.parse_sensor_lines(_t(spark, tables_dir, tables.LANDED_LINES))
    return parsed.select("request_id", "page", "line_no", "vehicle_id", "timestamp", "sensor_value",
                         "corrupt")


def parse_vehicle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle lines parsed with the vehicle schema; bad lines kept, flagged."""
    parsed = landing.parse_vehicle_lines(_t(spark, tables_dir, tables.LANDED_LINES))
    return parsed.select("request_id", "page", "line_no", "vehicle_id", "vehicle_name", "vehicle_type",
                         "corrupt")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines of both feeds with a reason, written to a quarantine table
    and read back."""
    bad = landing.quarantine_bad_lines(_t(spark, tables_dir, tables.LANDED_LINES))
    path = fresh_folder(spark, "quarantine")
    bad.write.mode("append").partitionBy("dataset").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select(*bad.columns)


def ingest_landed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the newest landed lines of both feeds and add their good
    records to the raw tables (twice, to show a re-ingest adds nothing);
    returns the raw reading table afterwards."""
    lines = _t(spark, tables_dir, tables.LANDED_LINES)
    totals = _t(spark, tables_dir, tables.PAGE_TOTALS)
    readings = _t(spark, tables_dir, tables.SENSOR_READINGS)
    vehicles = _t(spark, tables_dir, tables.FLEET_VEHICLES)
    root = fresh_folder(spark, "ingest")
    for _ in range(2):
        landing.ingest_lines(lines, totals, readings, vehicles, root)
    return landing.raw_readings_after_ingest(spark, readings, root)


def landed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types that landed lines really carry, to notice a changed
    feed before it is loaded."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of repeated keys counts, at any depth
    return landing.field_inventory(_t(spark, tables_dir, tables.LANDED_LINES))


def encode_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw reading as one JSON line with NULL fields written as null."""
    return landing.encode_readings(_t(spark, tables_dir, tables.SENSOR_READINGS))
