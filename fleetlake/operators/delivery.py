"""How deliveries shape the reports: slow accounts, late readings, vehicles that
arrive after their readings, and days that landed incompletely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.keys import blank_as_null
from fleetlake.functions.time import day_start_ms, epoch_seconds, floor_div, utc_day, utc_day_of_seconds
from fleetlake.operators import cadence, curate, fleet, pages, sequence
from fleetlake.sources.schemas import READING_COLUMNS


def gap_trend_by_account(raw_readings: DataFrame, vehicles: DataFrame, page_totals: DataFrame) -> DataFrame:
    """Per account and load date: vehicles, gaps and the mean over vehicles of
    their mean gap, beside the same mean over all accounts of that date.

    A reading's gap counts for everyone who delivered the reading, whoever
    delivered the next one.
    """
    delivery = F.when(F.col("asked"), F.struct("load_date", "account", F.lit(False).alias("fleet")))
    raw = (cadence.measured(curate.with_days(raw_readings)).where("vehicle_id is not null")
           .join(page_totals.select("request_id", "account", F.lit(True).alias("asked")), "request_id", "left"))
    # Repeats and gaps both stay within a vehicle's day, so one shuffle serves them.
    # Counting first keeps what a task sorts in memory.
    readings = (sequence.spread(raw.select(*READING_COLUMNS, "days", delivery.alias("delivery")), "vehicle_id", "days", rows=raw_readings.count())
                .groupBy("days", *READING_COLUMNS).agg(F.collect_set("delivery").alias("deliveries")))
    gaps = cadence.measurement_gaps(readings.withColumn("vehicle_type", F.lit(None).cast("string")), ["deliveries"])
    dates = F.array_distinct(F.transform("deliveries", lambda d: F.struct(
        d["load_date"].alias("load_date"), F.lit(None).cast("string").alias("account"), F.lit(True).alias("fleet"))))
    keys = ["fleet", "account", "load_date"]
    per_vehicle = (gaps.select("vehicle_id", F.col(cadence.GAP).alias("gap"), F.inline(F.concat("deliveries", dates)))
                   .groupBy(*keys, "vehicle_id").agg(F.avg("gap").alias("mean"), F.count("gap").alias("gaps"))
                   .join(vehicles.select("vehicle_id").distinct(), "vehicle_id", "left_semi"))
    trend = per_vehicle.groupBy(*keys).agg(F.count("*").alias("vehicles"), F.sum("gaps").alias("gaps"), F.avg("mean").alias("average_time"))
    whole = F.max(F.when(F.col("fleet"), F.col("average_time"))).over(Window.partitionBy("load_date"))
    return (trend.withColumn("fleet_average_time", whole).where("not fleet and load_date is not null")
            .select("account", "load_date", "vehicles", "gaps", "average_time", "fleet_average_time"))


def late_vehicle_recovery(raw_readings: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Per load date and delay: readings held back because their vehicle landed
    that many days later, and their vehicles."""
    first = raw_readings.groupBy(*READING_COLUMNS).agg(F.min("load_date").alias("load_date"))
    arrived = raw_vehicles.groupBy("vehicle_id").agg(F.min("load_date").alias("arrived"))
    held = first.join(arrived, "vehicle_id").where("arrived > load_date")
    # Counted per vehicle first, so that no distinct count sees single readings.
    return (held.groupBy("load_date", F.datediff("arrived", "load_date").alias("delay_days"), "vehicle_id").agg(F.count("*").alias("n"))
            .groupBy("load_date", "delay_days").agg(F.sum("n").alias("readings"), F.count("*").alias("vehicles")))


def sensor_windows(page_totals: DataFrame, page_attempts: DataFrame) -> DataFrame:
    """``days, account, window_start, window_end, complete`` of every window of
    the sensor feed.  A repeated request can complete a window, but pages of
    different requests do not add up."""
    lost = (pages.page_outcomes(page_totals, page_attempts).where("status <> 'landed'").select("request_id").distinct()
            .withColumn("lost", F.lit(True)))
    return (page_totals.where("dataset = 'sensor'").join(lost, "request_id", "left")
            .groupBy("account", "window_start", "window_end").agg(F.bool_or(F.col("lost").isNull()).alias("complete"))
            .select(utc_day_of_seconds(F.unix_seconds("window_start")).alias("days"), "account", "window_start", "window_end", "complete"))


def report_restatement(raw_readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The daily report as it stood after the load of each day, and after all
    loads, with the measured readings that came too late for the first."""
    def report(readings: DataFrame, name: str) -> DataFrame:
        stats = cadence.vehicle_day_stats(readings, vehicles).where("days is not null")
        mean = F.when(F.col("gaps") > 0, F.col("gap_sum") / F.col("gaps"))
        return stats.groupBy("days", "vehicle_type").agg(F.count("*").alias(f"{name}_vehicles"), F.avg(mean).alias(f"{name}_average_time"),
                                                         F.sum("rows").alias(f"{name}_rows"))

    final = report(raw_readings, "final")
    first = report(raw_readings.where(F.col("load_date") <= F.date_add(utc_day("timestamp"), 1)), "first").withColumnsRenamed(
        {"days": "first_days", "vehicle_type": "first_type"})
    both = final.join(first, (final["days"] == first["first_days"]) & final["vehicle_type"].eqNullSafe(first["first_type"]), "left")
    return both.select("days", "vehicle_type", F.coalesce("first_vehicles", F.lit(0)).alias("first_vehicles"), "first_average_time",
                       "final_vehicles", "final_average_time", (F.col("final_rows") - F.coalesce("first_rows", F.lit(0))).alias("late_readings"))


def pages_without_task(page_totals: DataFrame, page_attempts: DataFrame, task_messages: DataFrame) -> DataFrame:
    """Pages that no readable queue message names, with what became of them."""
    tasks = pages.decode_page_tasks(task_messages).where("url_src is not null")
    place = r"/request=([0-9]+)/page=([0-9]+)\.json$"
    told = tasks.where(F.col("url_dest").rlike(place)).select(
        *[F.expr(f"try_cast(regexp_extract(url_dest, r'{place}', {i}) as {kind})").alias(name)
          for i, name, kind in ((1, "request_id", "bigint"), (2, "page", "int"))])
    return (pages.page_outcomes(page_totals, page_attempts).join(told, ["request_id", "page"], "left_anti")
            .select("request_id", "page", "dataset", "account", "load_date", "status"))


def readings_with_type_of_day(raw_readings: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Fact rows in which a reading has the one type that its vehicle had that day.

    A load covers the day before it, so a day takes the newest version valid by
    the next day, or the vehicle's first.  A vehicle has at most one version
    for each load date, so its versions travel as one short list.
    """
    versions = (fleet.attribute_history(raw_vehicles).groupBy("vehicle_id")
                .agg(F.sort_array(F.collect_list(F.struct("valid_from", blank_as_null("vehicle_type").alias("type")))).alias("versions")))
    rows = curate.with_days(curate.distinct_readings(raw_readings.where("timestamp is not null"))).join(versions, "vehicle_id")
    valid = F.filter("versions", lambda v: v["valid_from"] <= F.date_add("days", 1))
    now = F.coalesce(F.try_element_at(valid, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    return curate.project_fact(rows.withColumn("vehicle_type", now["type"]))


def peak_active_vehicles(raw_readings: DataFrame) -> DataFrame:
    """Per UTC day, the most vehicles active in one millisecond, and the first
    such millisecond.

    Starts and ends are summed by millisecond and then followed within each
    minute, which gives its peak above the number of vehicles active as it
    begins.  That number comes from one window over the minutes' totals.
    """
    sessions = cadence.sessions(raw_readings, repeats=False)
    first, last = utc_day("session_start"), utc_day("session_end")
    # A session that passes midnight makes a day's first millisecond a candidate.
    midnights = F.when(first < last, F.transform(F.sequence(F.date_add(first, 1), last),
                                                 lambda day: F.struct(day_start_ms(day).alias("ms"), F.lit(0).alias("change"))))
    ends = F.array(F.struct(F.col("session_start").alias("ms"), F.lit(1).alias("change")),
                   F.struct((F.col("session_end") + 1).alias("ms"), F.lit(-1).alias("change")))
    changes = (sessions.select(F.inline(F.concat(ends, F.coalesce(midnights, F.array().cast("array<struct<ms:bigint,change:int>>")))))
               .withColumn("minute", floor_div(epoch_seconds("ms"), 60)))
    changes = sequence.spread(changes, "minute").groupBy("minute", "ms").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("minute").orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = (changes.withColumn("above", F.sum("change").over(within)).groupBy("minute")
               .agg(F.sum("change").alias("total"), F.max(F.struct("above", (-F.col("ms")).alias("at"))).alias("peak")))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    active = minutes.select((F.coalesce(F.sum("total").over(before), F.lit(0)) + F.col("peak.above")).alias("vehicles"), "peak.at")
    return (active.where("vehicles > 0").groupBy(utc_day(-F.col("at")).alias("days"))
            .agg(F.max(F.struct("vehicles", "at")).alias("peak"))
            .select("days", F.col("peak.vehicles").alias("peak_vehicles"), (-F.col("peak.at")).alias("peak_start")))
