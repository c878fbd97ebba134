"""Models of measurement cadence and sensor values, trained with Spark.

* :func:`cadence_clusters` groups (vehicle, type) pairs into cadence
  profiles with k-means on (log mean gap, log median gap).  MLlib's k-means||
  picks the starting centres; Lloyd iterations then run as DataFrame jobs
  until the assignment no longer changes, so the result is an exact fixed
  point (each row is nearest to its own cluster's mean).  Only the k centres
  travel to the driver.
* :func:`next_gap_model` fits a linear model (MLlib) on log gaps that
  predicts a reading's gap from the two previous gaps of the same vehicle
  and day and the vehicle's typical gap, trained on earlier days and scored
  on held-out later days.
* :func:`anomaly_scores` scores readings by how far their value, their gap
  and their change from the previous reading stray from the vehicle's own
  history (robust z-scores, combined as a root mean square).
* :func:`hourly_value_forecast` forecasts each vehicle's hourly mean value
  for the day after its data ends from its recent profile by hour of day.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import MS_PER_DAY, MS_PER_HOUR, floor_to, instant_of_ms
from fleetlake.operators import cadence, sequence
from fleetlake.operators.cadence import GAP, GROUP
from fleetlake.session import fresh_folder


# --------------------------------------------------------------------------
# Cadence profiles.
# --------------------------------------------------------------------------

def cadence_features(gaps: DataFrame) -> DataFrame:
    """Per (vehicle, type) with at least one gap: f1 = ln(1 + mean gap) and
    f2 = ln(1 + nearest-rank median gap)."""
    return (gaps.where(F.col(GAP).isNotNull()).groupBy("vehicle_id", "vehicle_type")
            .agg(F.log1p(F.avg(GAP)).alias("f1"), F.log1p(cadence.median_gap().cast("double")).alias("f2")))


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    dists = [F.struct(((F.col("f1") - F.lit(c1)) ** 2 + (F.col("f2") - F.lit(c2)) ** 2).alias("d"),
                      F.lit(j).alias("j"))
             for j, (c1, c2) in enumerate(centers)]
    best = F.array_min(F.array(*dists))
    return points.withColumn("cluster", best["j"].cast("int")).withColumn("_d", best["d"])


def kmeans_fixed_point(points: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 10_000) -> DataFrame:
    """Assign each row of ``points`` (columns f1, f2) to one of ``k``
    clusters so that the assignment is a fixed point of Lloyd's algorithm;
    no cluster is left empty while there are at least ``k`` distinct points.
    Raises an error if ``max_iter`` steps do not lead there."""
    pts = points.persist()
    vec = VectorAssembler(inputCols=["f1", "f2"], outputCol="_v").transform(pts)
    distinct = pts.select("f1", "f2").distinct().limit(k).count()
    k_eff = min(k, distinct)
    if k_eff == 0:
        return pts.withColumn("cluster", F.lit(None).cast("int"))
    model = KMeans(k=k_eff, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while len(centers) < k_eff:
        centers.append(centers[-1])
    assigned = _assign(pts.withColumn("_last", F.lit(-1)), centers)
    for _ in range(max_iter):
        rows = assigned.groupBy("cluster").agg(F.avg("f1").alias("m1"), F.avg("f2").alias("m2"),
                                               F.max(F.col("cluster") != F.col("_last")).alias("moved")).collect()
        stats = {r.cluster: (r.m1, r.m2) for r in rows}
        empty = [j for j in range(k_eff) if j not in stats]
        new_centers = [stats.get(j, centers[j]) for j in range(k_eff)]
        if empty:
            # Re-seed an empty cluster with the point farthest from its centre.
            far = assigned.orderBy(F.desc("_d")).select("f1", "f2").first()
            new_centers[empty[0]] = (float(far.f1), float(far.f2))
        if not empty and not any(r.moved for r in rows):
            return assigned.drop("_d", "_last")
        last = _assign(pts, centers).withColumnRenamed("cluster", "_last")
        centers = new_centers
        assigned = _assign(last, centers)
    raise RuntimeError(f"no fixed point after {max_iter} steps")


def cadence_clusters(gaps: DataFrame, k: int = 4) -> DataFrame:
    feats = cadence_features(gaps)
    return kmeans_fixed_point(feats, k).select("vehicle_id", "vehicle_type", "f1", "f2", "cluster")


# --------------------------------------------------------------------------
# Next-gap forecast.
# --------------------------------------------------------------------------

def next_gap_model(gaps: DataFrame, holdout_days: int = 5) -> DataFrame:
    """Predict each gap of the last ``holdout_days`` days from the two gaps
    before it on that day and the vehicle's usual gap; earlier days train the
    model and give the usual gap.

    Where a day has no such earlier gap yet, the usual gap stands in for it;
    for a vehicle without training days, that of all vehicles does.  Returns
    the held-out gaps, actual and predicted.
    """
    spark = gaps.sparkSession
    g = gaps.where(F.col(GAP).isNotNull()).select(*GROUP, "timestamp", "sensor_value", F.log1p(GAP).alias("y"), GAP)
    keys, order = ["vehicle_id", "vehicle_type"], ["timestamp", "sensor_value"]
    before = sequence.with_neighbor(g, GROUP, order, ["y"], "prev", "x1_")
    before = sequence.with_neighbor(before, GROUP, order, ["x1_y"], "prev", "x2_").drop("sensor_value", "y")
    # Several passes follow; stored once, they read the gaps instead of finding them again.
    folder = fresh_folder(spark, "next-gap")
    before.write.parquet(folder)
    before = spark.read.schema(before.schema).parquet(folder).withColumn("y", F.log1p(GAP))

    cutoff = F.date_sub(F.lit(before.agg(F.max("days")).first()[0]).cast("date"), holdout_days - 1)
    usual = (before.where(F.col("days") < cutoff).groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
             .agg(F.log1p(F.avg(GAP)).alias("_own")))
    overall = usual.agg(F.avg("_own")).first()[0]
    x = (before.join(usual, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
         .withColumn("x_usual", F.coalesce("_own", F.lit(overall).cast("double")))
         .select(*GROUP, "timestamp", F.col(GAP).alias("actual_gap"), "y", "x_usual",
                 F.coalesce("x1_y", "x_usual").alias("x_1"), F.coalesce("x2_x1_y", "x_usual").alias("x_2")))
    columns = ["vehicle_id", "vehicle_type", "days", "timestamp", "actual_gap"]
    if overall is None:  # nothing to learn from
        return x.where(F.col("days") >= cutoff).select(*columns, F.lit(None).cast("double").alias("predicted_gap"))
    x = VectorAssembler(inputCols=["x_1", "x_2", "x_usual"], outputCol="features").transform(x)
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.01).fit(x.where(F.col("days") < cutoff))
    return (model.transform(x.where(F.col("days") >= cutoff))
            .select(*columns, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_gap")))


# --------------------------------------------------------------------------
# Reading anomalies.
# --------------------------------------------------------------------------

def anomaly_scores(gaps: DataFrame) -> DataFrame:
    """Score each measured reading with a finite value by three robust
    z-scores against its own vehicle's history: the value, the log gap to
    the next reading, and the change from the previous reading.  Medians and
    spreads are approximate per-vehicle quantiles (mergeable sketches)."""
    keys = ["vehicle_id", "vehicle_type"]
    v = F.col("sensor_value")
    r = gaps.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(math.inf)))
    stats = (r.groupBy(*keys)
             .agg(F.percentile_approx("sensor_value", [0.25, 0.5, 0.75], 1000).alias("_qv"),
                  F.percentile_approx(F.log1p(GAP), [0.25, 0.5, 0.75], 1000).alias("_qg")))
    # A vehicle that always reports the same has no spread of its own; the
    # usual spread among vehicles of its type then says what is far.
    typical = (stats.groupBy(F.col("vehicle_type").alias("_type"))
               .agg(*[F.percentile_approx(F.when(F.col(q)[2] > F.col(q)[0], F.col(q)[2] - F.col(q)[0]), 0.5)
                      .alias(f"{q}_type") for q in ("_qv", "_qg")]))
    stats = (stats.join(typical, F.col("vehicle_type").eqNullSafe(F.col("_type")))
             .select(*[F.col(k).alias(f"_{k}") for k in keys], "_qv", "_qg", "_qv_type", "_qg_type"))
    j = r.join(stats, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])

    def z(x: F.Column, q: str) -> F.Column:
        own = F.col(q)[2] - F.col(q)[0]
        spread = F.when(own > 0, own).otherwise(F.coalesce(f"{q}_type", F.lit(1.349))) / F.lit(1.349)
        return (x - F.col(q)[1]) / spread

    zv = z(F.col("sensor_value"), "_qv")
    zg = z(F.log1p(GAP), "_qg")
    previous = F.when(F.abs("prev_value") < F.lit(math.inf), F.col("prev_value"))  # neither NaN nor infinite
    zd = z(F.col("sensor_value") - previous + F.col("_qv")[1], "_qv")
    parts = [F.coalesce(zv * zv, F.lit(0.0)), F.coalesce(zg * zg, F.lit(0.0)), F.coalesce(zd * zd, F.lit(0.0))]
    count = (F.lit(1) + F.when(zg.isNotNull(), 1).otherwise(0) + F.when(zd.isNotNull(), 1).otherwise(0))
    score = F.sqrt((parts[0] + parts[1] + parts[2]) / count)
    return j.select("vehicle_id", "vehicle_type", "days", "timestamp", "sensor_value",
                    zv.alias("value_z"), zg.alias("gap_z"), zd.alias("change_z"), score.alias("score"))


def with_prev_value(gaps: DataFrame) -> DataFrame:
    order = ["timestamp", "sensor_value"]
    return sequence.with_neighbor(gaps, GROUP, order, ["sensor_value"], "prev", "prev_") \
        .withColumnRenamed("prev_sensor_value", "prev_value")


# --------------------------------------------------------------------------
# Hourly value forecast.
# --------------------------------------------------------------------------

def hourly_value_forecast(hourly: DataFrame, profile_days: int = 7) -> DataFrame:
    """Forecast each vehicle's hourly mean value for the day after its last
    data: per hour of day, the mean of that hour's hourly means over the
    vehicle's last ``profile_days`` days, falling back to the vehicle's mean
    over those days for hours it never reported.  ``hourly`` has vehicle_id,
    hour_start (timestamp) and mean_value."""
    h = hourly.select("vehicle_id", F.unix_millis("hour_start").alias("_h"), "mean_value")
    last = h.groupBy("vehicle_id").agg(F.max("_h").alias("_last"))
    h = h.join(last, "vehicle_id")
    day0 = floor_to("_last", MS_PER_DAY) + F.lit(MS_PER_DAY)
    recent = h.where(F.col("_h") >= day0 - F.lit(profile_days * MS_PER_DAY))
    slot = F.pmod(F.col("_h"), F.lit(MS_PER_DAY))
    profile = recent.groupBy("vehicle_id", slot.alias("_slot")).agg(F.avg("mean_value").alias("_p"))
    level = recent.groupBy("vehicle_id").agg(F.avg("mean_value").alias("_level"))
    grid = last.select("vehicle_id", day0.alias("_d0")).select(
        "vehicle_id", "_d0", F.explode(F.sequence(F.lit(0), F.lit(MS_PER_DAY - MS_PER_HOUR),
                                                  F.lit(MS_PER_HOUR))).alias("_slot"))
    j = grid.join(profile, ["vehicle_id", "_slot"], "left").join(level, "vehicle_id", "left")
    return j.select("vehicle_id", instant_of_ms(F.col("_d0") + F.col("_slot")).alias("hour_start"),
                    F.coalesce("_p", "_level").alias("forecast"))
