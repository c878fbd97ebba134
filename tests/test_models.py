"""Model jobs: the k-means fixed point, held-out accuracy against naive
baselines, and whether injected outliers score as anomalies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import cadence, curate, models, values
from fleetlake.plans import models as model_plans
from fleetlake.sources import tables


def test_cadence_clusters_fixed_point(spark, small):
    pdf = model_plans.cadence_clusters(spark, small).toPandas()
    assert len(pdf) > 0 and pdf["cluster"].between(0, 3).all()
    if len(pdf[["f1", "f2"]].drop_duplicates()) >= 4:
        assert pdf["cluster"].nunique() == 4
    means = pdf.groupby("cluster")[["f1", "f2"]].mean()
    pts = pdf[["f1", "f2"]].to_numpy()
    d = ((pts[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), [list(means.index).index(c) for c in pdf["cluster"]]]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_kmeans_on_built_points(spark):
    # Made-up points: three tight groups and one far point.
    rows = [(f"v{i}", "t", 0.0 + i * 1e-3, 0.0) for i in range(5)] + \
           [(f"w{i}", "t", 5.0, 5.0 + i * 1e-3) for i in range(5)] + \
           [(f"x{i}", None, 10.0, 0.0) for i in range(3)] + [("far", "t", 50.0, 50.0)]
    pts = spark.createDataFrame(rows, "vehicle_id string, vehicle_type string, f1 double, f2 double")
    out = {r.vehicle_id: r.cluster for r in models.kmeans_fixed_point(pts, 4).collect()}
    assert len(set(out.values())) == 4
    assert len({out[f"v{i}"] for i in range(5)}) == 1 and len({out[f"w{i}"] for i in range(5)}) == 1
    with pytest.raises(RuntimeError, match="no fixed point"):
        models.kmeans_fixed_point(pts, 4, max_iter=1)


def test_next_gap_beats_mean_baseline(spark, small):
    pred = model_plans.next_gap_forecast(spark, small).toPandas()
    assert len(pred) > 100
    model_mae = np.mean(np.abs(pred["actual_gap"] - pred["predicted_gap"]))
    assert model_mae < np.mean(np.abs(pred["actual_gap"] - pred["actual_gap"].mean()))
    gaps = cadence.measurement_gaps(curate.fact_rows(tables.sensor_readings(spark, small),
                                                     tables.fleet_vehicles(spark, small))).toPandas()
    earlier = gaps[gaps["days"] < pred["days"].min()]
    usual = earlier.groupby(["vehicle_id", "vehicle_type"])[cadence.GAP].mean().rename("usual").reset_index()
    known = pred.merge(usual, on=["vehicle_id", "vehicle_type"])
    assert np.mean(np.abs(known["actual_gap"] - known["predicted_gap"])) < np.mean(np.abs(known["actual_gap"] - known["usual"]))
    assert len(pred) == (gaps["days"] >= pred["days"].min())[gaps[cadence.GAP].notna()].sum()


def test_injected_outliers_score_highest(spark, small):
    scored = model_plans.reading_anomaly_model(spark, small)
    cut = scored.approxQuantile("score", [0.99], 0.001)[0]
    outliers = scored.where(F.col("sensor_value") >= 1e11)
    n = outliers.count()
    assert n > 0
    assert outliers.where(F.col("score") > cut).count() == n


def test_hourly_forecast_held_out(spark, small):
    readings = tables.sensor_readings(spark, small)
    hourly = values.hourly_resample(readings)
    last_day = hourly.agg(F.max(F.to_date(F.col("hour_start")))).first()[0]
    train = hourly.where(F.to_date("hour_start") < F.lit(last_day))
    actual = hourly.where(F.to_date("hour_start") == F.lit(last_day))
    forecast = models.hourly_value_forecast(train)
    per_vehicle = forecast.groupBy("vehicle_id").count().toPandas()
    assert (per_vehicle["count"] == 24).all()
    j = forecast.join(actual, ["vehicle_id", "hour_start"]).toPandas()
    assert len(j) > 0
    global_mean = train.agg(F.avg("mean_value")).first()[0]
    model_mae = np.mean(np.abs(j["forecast"] - j["mean_value"]))
    base_mae = np.mean(np.abs(global_mean - j["mean_value"]))
    assert model_mae < base_mae
