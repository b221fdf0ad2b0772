"""Model jobs: the calibration matches SQL; learned models beat simple baselines on
held-out hours; clustering separates clearly different climates."""

import math

from pyspark.sql import functions as F

from stratus.jobs import gold, models
from stratus.jobs import silver as sv
from stratus.plans import models as M
from stratus.plans import silver as S
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_calibration_matches_sql(spark, medium_dir):
    assert_same_rows(
        spark_rows(models.feed_calibration_fit(spark, medium_dir)),
        duck_rows(models.FEED_CALIBRATION_FIT_SQL, medium_dir),
        rel=1e-7, abs_tol=1e-7,
    )


def test_forecast_beats_the_mean_and_matches_persistence(spark, medium_dir):
    hours = gold.reconciled(spark, medium_dir, keep_time=True)
    feats = M.lagged_features(hours).where(F.col("label").isNotNull()).cache()
    cut = feats.approxQuantile("time_unix", [0.8], 0.0)[0]
    train, test = feats.where(F.col("time_unix") < cut), feats.where(F.col("time_unix") >= cut)
    model = M.fit_forecaster(train)
    pred = model.transform(test)
    mean_label = train.agg(F.avg("label")).first()[0]
    r = pred.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("lag0") - F.col("label")) ** 2)).alias("persist"),
        F.sqrt(F.avg((F.lit(mean_label) - F.col("label")) ** 2)).alias("mean"),
    ).first()
    feats.unpersist()
    assert r["model"] < 0.5 * r["mean"]
    assert r["model"] <= 1.05 * r["persist"]


def test_condition_model_beats_majority_class(spark, medium_dir):
    b = S.silver_feed_b(spark.read.parquet(f"{medium_dir}/obs_feed_b.parquet"))
    rows = M.condition_training_rows(b)
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    labels, model = M.fit_condition_model(train)
    scored = model.transform(test).withColumn(
        "predicted", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    )
    acc = scored.agg(F.avg((F.col("predicted") == F.col("condition")).cast("double"))).first()[0]
    majority = test.groupBy("condition").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority


def test_clusters_separate_distinct_climates(spark):
    # Made-up reconciled hours: locations 1-3 are hot and dry, 4-6 cold and wet.
    rows = []
    for loc in range(1, 7):
        hot = loc <= 3
        for month in range(1, 13):
            for day in (1, 15):
                rows.append((loc, f"2024-{month:02d}-{day:02d} 12", 90.0 + loc if hot else 20.0 + loc,
                             0.0 if hot else 0.5))
    joined = spark.createDataFrame(rows, "location_id bigint, Date_Hour string, Temp double, precip_in double")
    out = {r[0]: r[1] for r in spark_rows(M.climate_clusters(joined, k=2))}
    assert len(out) == 6
    assert out[1] == out[2] == out[3] and out[4] == out[5] == out[6] and out[1] != out[4]


def test_condition_job_fills_only_feed_a_hours(spark, medium_dir):
    got = spark_rows(models.condition_from_measures(spark, medium_dir))
    b_hours = {(r[0], r[1]) for r in spark_rows(sv.silver_feed_b(spark, medium_dir).select("location_id", "time_unix"))}
    assert got
    for loc, t, cond, conf in got:
        assert (loc, t) not in b_hours and cond and 0 < conf <= 1 and not math.isnan(conf)
