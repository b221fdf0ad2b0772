"""Models over the cleaned and reconciled tables, trained and applied with Spark.

* feed calibration: per-location least squares from mergeable moments (no collect);
* climate clusters: k-means over each location's monthly temperature/precipitation profile;
* next-hour forecast: linear regression on lagged temperatures built with equi-joins on
  (location, hour) -- no per-location window;
* condition classifier: random forest from numeric measures to feed B's condition text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.dedup import latest_per_key
from stratus.plans.analytics import paired_temperatures
from stratus.session import cut_lineage

HOUR = 3600
KEY = ["location_id", "time_unix"]


# --------------------------------------------------------------------- calibration

def feed_calibration_fit(silver_a: DataFrame, silver_b: DataFrame, min_hours: int = 3) -> DataFrame:
    """Per location, y = intercept + slope * x from feed A (x) to feed B (y) temperature."""
    x, y = F.col("x"), F.col("y")
    m = paired_temperatures(silver_a, silver_b).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") == 0, F.lit(1.0)).otherwise(
        F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))
    )
    return (
        m.where((F.col("n_hours") >= min_hours) & (F.col("vx") > 0))
        .select(
            "location_id", "n_hours", slope.alias("slope"),
            (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"),
        )
    )


# ------------------------------------------------------------------------- clusters

MONTHS = list(range(1, 13))


def monthly_profiles(joined: DataFrame) -> DataFrame:
    """Per location: mean Temp and mean daily precipitation for each calendar month
    (months without data take the location's overall mean)."""
    d = F.to_date(F.col("Date_Hour").substr(1, 10))
    per_month = joined.groupBy("location_id", F.month(d).alias("m")).agg(
        F.avg("Temp").alias("t"), F.sum("precip_in").alias("p"), F.countDistinct(d).alias("days")
    ).withColumn("p", F.col("p") / F.col("days"))
    wide = per_month.groupBy("location_id").pivot("m", MONTHS).agg(F.first("t").alias("t"), F.first("p").alias("p"))
    means = per_month.groupBy("location_id").agg(F.avg("t").alias("mean_t"), F.avg("p").alias("mean_p"))
    out = wide.join(means, "location_id")
    return out.select(
        "location_id", "mean_t", "mean_p",
        *[F.coalesce(F.col(f"{m}_t"), F.col("mean_t")).alias(f"t{m}") for m in MONTHS],
        *[F.coalesce(F.col(f"{m}_p"), F.col("mean_p")).alias(f"p{m}") for m in MONTHS],
    )


def climate_clusters(joined: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster locations by standardised monthly temperature and precipitation profiles; without
    reconciled hours there are no rows."""
    prof = cut_lineage(monthly_profiles(joined))  # read for the count, the fit and the result
    n = prof.count()
    if not n:
        return prof.sparkSession.createDataFrame([], "location_id bigint, cluster int, mean_temp double, annual_precip_in double")
    feats = [f"t{m}" for m in MONTHS] + [f"p{m}" for m in MONTHS]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(prof)
    return model.transform(prof).select(
        "location_id", F.col("cluster").cast("int"),
        F.col("mean_t").alias("mean_temp"), (F.col("mean_p") * 365).alias("annual_precip_in"),
    )


# ------------------------------------------------------------------------- forecast

LAGS = [0, 1, 2, 23]


def lagged_features(hours: DataFrame) -> DataFrame:
    """For each hour t: Temp at t, t-1h, t-2h and t-23h (an absent lag takes Temp at t), the
    hour of day, and the label Temp at t+1h (null when that hour is absent).  Equi-joins on
    (location, hour) keep a large location spread over many tasks."""
    base = hours.select(*KEY, F.col("Temp").alias("lag0"))
    out = base
    for lag in LAGS[1:]:
        shifted = hours.select(
            "location_id", (F.col("time_unix") + lag * HOUR).alias("time_unix"), F.col("Temp").alias(f"lag{lag}")
        )
        out = out.join(shifted, KEY, "left").withColumn(f"lag{lag}", F.coalesce(f"lag{lag}", "lag0"))
    label = hours.select("location_id", (F.col("time_unix") - HOUR).alias("time_unix"), F.col("Temp").alias("label"))
    hod = F.pmod(F.col("time_unix") + HOUR, F.lit(86400)) / F.lit(86400) * F.lit(2 * 3.141592653589793)
    return out.join(label, KEY, "left").withColumns({"hod_sin": F.sin(hod), "hod_cos": F.cos(hod)})


FORECAST_FEATURES = [f"lag{lag}" for lag in LAGS] + ["hod_sin", "hod_cos"]


def fit_forecaster(train: DataFrame):
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ])
    return pipe.fit(train.where(F.col("label").isNotNull()))


def next_hour_temp_forecast(joined_with_time: DataFrame) -> DataFrame:
    """Fit on all complete hours, then predict the hour after each location's latest
    hour; without two hours in a row there is nothing to learn, and no rows."""
    feats = cut_lineage(lagged_features(joined_with_time))  # read for the fit and the result
    if feats.where(F.col("label").isNotNull()).isEmpty():
        return feats.sparkSession.createDataFrame(
            [], "location_id bigint, base_time_unix bigint, forecast_time_unix bigint, last_temp double, predicted_temp double"
        )
    model = fit_forecaster(feats)
    latest = latest_per_key(feats, ["location_id"], [F.col("time_unix").desc()])
    return model.transform(latest).select(
        "location_id",
        F.col("time_unix").alias("base_time_unix"),
        (F.col("time_unix") + HOUR).alias("forecast_time_unix"),
        F.col("lag0").alias("last_temp"),
        F.col("prediction").alias("predicted_temp"),
    )


# ----------------------------------------------------------------------- conditions

CONDITION_FEATURES = ["temp", "humidity", "cloud", "wind_mph", "pressure"]


def condition_training_rows(silver_b: DataFrame) -> DataFrame:
    """Feed B hours with a condition and all shared measures, labelled by the condition
    text in lower case without outer blanks."""
    return silver_b.select(
        *KEY,
        F.col("temp_f").alias("temp"), F.col("humidity").cast("double").alias("humidity"),
        F.col("cloud").cast("double").alias("cloud"), "wind_mph", F.col("pressure_in").alias("pressure"),
        F.lower(F.trim("condition_text")).alias("condition"),
    ).na.drop()


def condition_spellings(silver_b: DataFrame) -> dict[str, str]:
    """The most frequent spelling of each condition (ties: the first in text order).
    Providers use a few dozen conditions."""
    counts = silver_b.where("condition_text is not null").groupBy("condition_text").count()
    best = F.min_by("condition_text", F.struct(-F.col("count"), "condition_text"))
    return {r[0]: r[1] for r in counts.groupBy(F.lower(F.trim("condition_text"))).agg(best).collect()}


def feed_a_only_rows(silver_a: DataFrame, silver_b: DataFrame) -> DataFrame:
    """Hours only feed A reported, with its measures in feed B's units."""
    a = silver_a.select(
        *KEY,
        F.col("main_temp").alias("temp"), F.col("main_humidity").cast("double").alias("humidity"),
        F.col("clouds_all").cast("double").alias("cloud"), F.col("wind_speed").alias("wind_mph"),
        F.col("main_pressure").alias("pressure"),
    )
    return a.join(silver_b.select(*KEY), KEY, "left_anti")


def fit_condition_model(train: DataFrame, seed: int = 7):
    """Returns (label names by index, fitted model scoring rows of CONDITION_FEATURES)."""
    indexer = StringIndexer(inputCol="condition", outputCol="label", handleInvalid="skip").fit(train)
    pipe = Pipeline(stages=[
        # A missing measure takes the mean of the training rows.
        Imputer(inputCols=CONDITION_FEATURES, outputCols=[f"{c}_filled" for c in CONDITION_FEATURES]),
        VectorAssembler(inputCols=[f"{c}_filled" for c in CONDITION_FEATURES], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=8, seed=seed),
    ])
    return indexer.labels, pipe.fit(indexer.transform(train))


def condition_from_measures(silver_a: DataFrame, silver_b: DataFrame) -> DataFrame:
    """Predict feed B's condition text for hours only feed A reported; without conditions to
    learn from there are no rows."""
    train = condition_training_rows(silver_b)
    if train.isEmpty():
        return train.sparkSession.createDataFrame([], "location_id bigint, time_unix bigint, predicted_condition string, confidence double")
    labels, model = fit_condition_model(train)
    scored = model.transform(feed_a_only_rows(silver_a, silver_b))
    spellings = condition_spellings(silver_b)
    names = F.array(*[F.lit(spellings[x]) for x in labels])
    return scored.select(
        *KEY,
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_condition"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )

