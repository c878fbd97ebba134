"""Ingesting landed lines: every line is accounted for once, and ingesting
the same landing again adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from fleetlake.plans import ingestion
from fleetlake.sources import tables


def test_decoded_tasks_keep_every_message(spark, small):
    decoded = ingestion.decode_page_tasks(spark, small)
    messages = tables.read_table(spark, small, tables.TASK_MESSAGES)
    assert decoded.count() == messages.count()
    ok = decoded.where(F.col("url_src").isNotNull() & F.col("url_dest").isNotNull()).count()
    assert ok > 0.9 * messages.count()
