"""Paged download with an injected fetch function (no network).

Fifteen made-up readings are split into pages of 4, 4, 4 and 3 lines; the
fetch function serves them and fails on purpose for some pages.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetlake.operators import pages

READINGS = [{"vehicle_id": f"v{i % 3}", "timestamp": 1_704_067_200_000 + i * 1000, "sensor_value": float(i)}
            for i in range(15)]
PAGES = {1: READINGS[0:4], 2: READINGS[4:8], 3: READINGS[8:12], 4: READINGS[12:15]}


def _totals(spark, total_pages=4):
    row = (7, "sensor", "acct-1", dt.date(2024, 1, 2), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2),
           4, total_pages, dt.datetime(2024, 1, 2, 1))
    return spark.createDataFrame([row], "request_id long, dataset string, account string, load_date date, "
                                        "window_start timestamp, window_end timestamp, page_size int, "
                                        "total_pages int, requested_at timestamp")


def make_fetch(served):
    """A fetch function shipped by value to executors: page 2 times out
    twice, page 3 always fails, the rest succeed."""
    def fetch(task, attempt):
        page = task["page"]
        if page == 2 and attempt <= 2:
            raise TimeoutError("no response")
        if page == 3:
            raise ConnectionError("503")
        return [json.dumps(r) for r in served[page]]
    return fetch


def test_manifest_and_empty_request(spark):
    assert pages.page_manifest(_totals(spark)).count() == 4
    assert pages.page_manifest(_totals(spark, total_pages=0)).count() == 0
    urls = pages.page_manifest(_totals(spark)).select("url_dest").distinct().count()
    assert urls == 4


def make_ask():
    """A feed that answers the second time it is asked for a page count."""
    def ask(request, attempt):
        if attempt == 1 or request["account"] == "silent":
            raise TimeoutError("no response")
        return 4
    return ask


def outcomes_schema(spark):
    return spark.createDataFrame([], "request_id long, page int, dataset string, load_date date, attempts int, error string").schema


def test_pending_page_in_completeness(spark):
    totals = _totals(spark)
    attempts = spark.createDataFrame(
        [(1, 7, 1, 1, dt.datetime(2024, 1, 2, 1), 10, "succeeded", 200, 4, None, "w1"),
         (2, 7, 2, 1, dt.datetime(2024, 1, 2, 1), 10, "succeeded", 200, 4, None, "w1"),
         (3, 7, 3, 1, dt.datetime(2024, 1, 2, 1), 10, "failed", 500, None, "boom", "w2")],
        "attempt_id long, request_id long, page int, attempt int, started_at timestamp, duration_ms int, "
        "status string, http_status int, rows_returned int, error string, worker string")
    outcomes = pages.page_outcomes(totals, attempts)
    row = pages.load_completeness(totals, outcomes).collect()[0]
    assert (row.expected, row.landed, row.failed, row.pending) == (4, 2, 0, 2)
    replay = {r.page: r for r in pages.replay_failed_pages(outcomes).collect()}
    assert replay[3].status == "retrying" and replay[3].next_attempt == 2
    assert replay[4].status == "pending" and replay[4].next_attempt == 1
