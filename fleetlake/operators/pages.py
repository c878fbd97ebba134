"""Page bookkeeping for the paged feeds: the task manifest, the fate of each
page from the fetch log, dead letters, completeness and replay lists.

A feed request asks "how many pages for this account and window?"
(``page_totals``); every page then becomes one download task, and every try
to download it is logged (``page_attempts``).  A page is *landed* once any
attempt succeeded, *failed* after five unsuccessful attempts, *retrying*
while it has fewer, and *pending* before its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.json import string_field

MAX_ATTEMPTS = 5

# Base URL of each feed's record listing, and the landing root.  Both are
# defaults only; callers pass their own.
DEFAULT_FEED_URLS = {
    "sensor": "https://sensor-feed.example.invalid/v2/records",
    "vehicles": "https://vehicle-feed.example.invalid/v2/records",
}
DEFAULT_LANDING_ROOT = "raw-landing"


def _iso(ts: str) -> F.Column:
    return F.date_format(F.to_utc_timestamp(F.col(ts), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")


def page_manifest(page_totals: DataFrame, feed_urls: dict[str, str] | None = None,
                  landing_root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """One task per page 1..total_pages of every request (none when the
    request reports 0 pages), with its source URL and landing folder."""
    urls = feed_urls or DEFAULT_FEED_URLS
    base = F.coalesce(*[F.when(F.col("dataset") == F.lit(k), F.lit(v)) for k, v in urls.items()],
                      F.concat(F.lit("https://"), F.col("dataset"), F.lit(".example.invalid/v2/records")))
    req = page_totals.where(F.col("total_pages") >= 1)
    pages = req.select("*", F.explode(F.sequence(F.lit(1), F.col("total_pages"))).alias("page"))
    url_src = F.format_string(
        "%s?account=%s&fromCreationDate=%s&toCreationDate=%s&timeZone=UTC&pageSize=%d&page=%d",
        base, F.col("account"), _iso("window_start"), _iso("window_end"),
        F.col("page_size"), F.col("page"))
    url_dest = F.format_string("%s/%s/load_date=%s/request=%d/page=%d/", F.lit(landing_root),
                               F.col("dataset"), F.date_format("load_date", "yyyy-MM-dd"),
                               F.col("request_id"), F.col("page"))
    return pages.select("request_id", F.col("page").cast("int").alias("page"), "dataset", "account",
                        "load_date", url_src.alias("url_src"), url_dest.alias("url_dest"))


def page_outcomes(page_totals: DataFrame, page_attempts: DataFrame) -> DataFrame:
    """Final state of every manifest page: attempts, status, rows reported
    by the first successful attempt, and the error of the last failure."""
    manifest = page_manifest(page_totals).select("request_id", "page", "dataset", "account", "load_date")
    ok = F.col("status") == F.lit("succeeded")
    failed = F.col("status") == F.lit("failed")
    per_page = (page_attempts.groupBy("request_id", "page")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max(ok).alias("_any_ok"),
                     F.min(F.when(ok, F.struct("attempt", "rows_returned"))).alias("_first_ok"),
                     F.max(F.when(failed, F.struct("attempt", "error"))).alias("_last_fail"),
                     F.max(F.struct("attempt", "error")).alias("_last"),
                     F.max("started_at").alias("last_attempt_at")))
    j = manifest.join(per_page, ["request_id", "page"], "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    status = (F.when(F.col("_any_ok"), F.lit("landed"))
              .when(attempts >= MAX_ATTEMPTS, F.lit("failed"))
              .when(attempts >= 1, F.lit("retrying"))
              .otherwise(F.lit("pending")))
    return j.select("request_id", "page", "dataset", "account", "load_date",
                    attempts.alias("attempts"), status.alias("status"),
                    F.col("_first_ok.rows_returned").alias("rows"),
                    F.col("_last_fail.error").alias("last_error"),
                    F.col("_last.error").alias("_last_error_any"), "last_attempt_at")


def outcome_columns(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("request_id", "page", "dataset", "load_date", "attempts", "status",
                           "rows", "last_error")


def dead_letter_pages(outcomes: DataFrame) -> DataFrame:
    """Pages that ran out of attempts, with what is needed to replay them."""
    return (outcomes.where(F.col("status") == F.lit("failed"))
            .select("request_id", "page", "dataset", "account", "load_date", "attempts",
                    F.col("_last_error_any").alias("last_error"), "last_attempt_at"))


def load_completeness(page_totals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per (dataset, load_date): pages expected, landed, failed, pending."""
    keys = page_totals.select("dataset", "load_date").distinct()
    counts = (outcomes.groupBy("dataset", "load_date")
              .agg(F.count(F.lit(1)).alias("expected"),
                   F.count(F.when(F.col("status") == "landed", 1)).alias("landed"),
                   F.count(F.when(F.col("status") == "failed", 1)).alias("failed")))
    j = keys.join(counts, ["dataset", "load_date"], "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("expected", "landed", "failed")]
    out = j.select("dataset", "load_date", *z)
    return out.withColumn("pending", F.col("expected") - F.col("landed") - F.col("failed"))


def replay_failed_pages(outcomes: DataFrame) -> DataFrame:
    """Every manifest page not yet landed, with its next attempt number."""
    return (outcomes.where(F.col("status") != F.lit("landed"))
            .select("request_id", "page", "dataset", "load_date", "status",
                    (F.col("attempts") + 1).cast("long").alias("next_attempt")))


def landed_row_counts(sensor_readings: DataFrame, fleet_vehicles: DataFrame,
                      landed_lines: DataFrame) -> DataFrame:
    """Rows found in the landing per (request_id, page), across both parsed
    feeds and the not-yet-parsed lines (repeats and blank lines counted)."""
    cols = ["request_id", "page"]
    rows = (sensor_readings.select(*cols).unionByName(fleet_vehicles.select(*cols))
            .unionByName(landed_lines.select(*cols)))
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows_landed"))


def page_row_reconciliation(outcomes: DataFrame, landed_counts: DataFrame) -> DataFrame:
    """Per landed page: rows the fetch reported versus rows found."""
    landed = outcomes.where(F.col("status") == F.lit("landed"))
    j = landed.join(landed_counts, ["request_id", "page"], "left")
    rows_landed = F.coalesce(F.col("rows_landed"), F.lit(0)).cast("long")
    return j.select("request_id", "page", "dataset", "load_date",
                    F.col("rows").alias("rows_reported"), rows_landed.alias("rows_landed"),
                    (F.col("rows").cast("long") == rows_landed).alias("matches"))


def fetch_attempt_stats(page_totals: DataFrame, page_attempts: DataFrame) -> DataFrame:
    """Per (dataset, worker): attempts, failures, timeouts and durations."""
    req = page_totals.select("request_id", "dataset")
    j = page_attempts.join(req, "request_id", "inner")
    failed = F.col("status") == F.lit("failed")
    return (j.groupBy("dataset", "worker")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(failed, 1)).alias("failed"),
                 F.count(F.when(failed & F.col("http_status").isNull(), 1)).alias("timeouts"),
                 F.avg("duration_ms").alias("mean_duration_ms"),
                 F.max("duration_ms").alias("max_duration_ms")))


def decode_page_tasks(task_messages: DataFrame) -> DataFrame:
    """Source URL and landing destination of each queue message body."""
    parsed = string_field("body", ["url_src", "url_dest"])
    return task_messages.select("message_id", "sent_at", parsed["url_src"].alias("url_src"),
                                parsed["url_dest"].alias("url_dest"))


def duplicate_task_messages(task_messages: DataFrame) -> DataFrame:
    """Bodies sent more than once (byte-for-byte), with first and last send."""
    return (task_messages.groupBy("body")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("message_id").alias("first_message_id"),
                 F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"))
            .where(F.col("copies") >= 2))


def feed_volume_by_account(page_totals: DataFrame, outcomes: DataFrame,
                           landed_counts: DataFrame) -> DataFrame:
    """Per (dataset, account, load_date): requests, pages, landed pages,
    records landed and reruns."""
    keys = ["dataset", "account", "load_date"]
    req = (page_totals.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("requests"),
                F.sum("total_pages").cast("long").alias("pages")))
    landed = (outcomes.where(F.col("status") == "landed").groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("landed_pages")))
    per_request = landed_counts.groupBy("request_id").agg(F.sum("rows_landed").alias("_rows"))
    records = (page_totals.select("request_id", *keys).join(per_request, "request_id", "inner")
               .groupBy(*keys).agg(F.sum("_rows").cast("long").alias("records")))
    j = req.join(landed, keys, "left").join(records, keys, "left")
    return j.select(*keys, "requests", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
                    F.coalesce("landed_pages", F.lit(0)).cast("long").alias("landed_pages"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    (F.col("requests") - 1).cast("long").alias("reruns"))
