"""Weather analytics over the silver and reconciled tables.

Per-location sequence logic (neighbouring hours, episodes, trailing sums) never uses a
window partitioned by location alone; it relies on self-joins on ``(location, hour)`` or
on the bucketed operators of ``stratus.operators.series``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import epoch_date, is_extreme, label_date, month_start
from stratus.functions.blend import EXTREME_GUST_MPH, FREEZING_F
from stratus.operators.dedup import latest_per_key
from stratus.operators.joins import join_dimension
from stratus.operators.series import BUCKET, DAY, HALO, MONTH, series_row_number, with_halo
from stratus.plans.silver import silver_feed_b

HOUR = 3600
KEY = ["location_id", "time_unix"]


def is_real(c):
    return c.isNotNull() & ~F.isnan(c)


# ---------------------------------------------------------------- reconciled-hour reports

def extreme_hours(joined: DataFrame) -> DataFrame:
    """Reconciled hours with gusts above 50 mph or blended temperature below 32 F."""
    high_gust = F.coalesce(F.col("gust_mph") > EXTREME_GUST_MPH, F.lit(False))
    freezing = F.coalesce(F.col("Temp") < FREEZING_F, F.lit(False))
    return joined.where(is_extreme(F.col("gust_mph"), F.col("Temp"))).select(
        "location_id", "Date_Hour", "gust_mph", "Temp",
        high_gust.alias("high_gust"), freezing.alias("freezing"),
    )


def temperature_anomaly(joined: DataFrame) -> DataFrame:
    """Each hour's departure from the location's mean temperature at that hour of day.

    The (location, hour-of-day) baselines are aggregated with partial aggregation and
    joined back; a hot location's rows are split by adaptive skew-join handling.
    """
    base = joined.groupBy("location_id", "Hour").agg(
        F.avg("Temp").alias("baseline"), F.stddev_pop("Temp").alias("_sd")
    )
    anomaly = F.col("Temp") - F.col("baseline")
    return joined.select("location_id", "Hour", "Date_Hour", "Temp").join(
        base, ["location_id", "Hour"], "inner"
    ).select(
        "location_id", "Date_Hour", "Temp", "baseline", anomaly.alias("anomaly"),
        F.when(F.col("_sd") != 0, anomaly / F.col("_sd")).alias("z"),
    )


def daily_wind_dir_mode(joined: DataFrame) -> DataFrame:
    """Most frequent wind direction per location and day (ties: alphabetically first)."""
    per_dir = (
        joined.withColumn("date", label_date(F.col("Date_Hour")))
        .groupBy("location_id", "date", "wind_dir")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("wind_dir").alias("dir")))
    return per_dir.groupBy("location_id", "date").agg(
        best.alias("_best"), F.sum("n").alias("day_hours")
    ).select(
        "location_id", "date",
        F.col("_best.dir").alias("mode_wind_dir"),
        (-F.col("_best.neg_n")).alias("mode_hours"),
        "day_hours",
    )


def monthly_climate_rollup(joined: DataFrame) -> DataFrame:
    """Monthly summary per location, with per-location and grand totals (ROLLUP)."""
    return (
        joined.withColumn("month", month_start(label_date(F.col("Date_Hour"))))
        .rollup("location_id", "month")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg("Temp").alias("avg_temp"),
            F.min("Temp").alias("min_temp"),
            F.max("Temp").alias("max_temp"),
            F.sum("precip_in").alias("total_precip_in"),
        )
    )


def approx_monthly_temp_quantiles(joined: DataFrame, accuracy: int = 200) -> DataFrame:
    """Approximate median and 90th percentile of Temp per location and month.

    Mergeable quantile sketches with a rank error of at most n / accuracy (0.5% of the
    group at the default), small enough per group for millions of location-months.
    """
    q = F.percentile_approx("Temp", [0.5, 0.9], accuracy)
    return (
        joined.withColumn("month", month_start(label_date(F.col("Date_Hour"))))
        .groupBy("location_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("location_id", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# ------------------------------------------------------------------- daily-table reports

def degree_days(daily: DataFrame, base: float = 65.0) -> DataFrame:
    """Heating and cooling degree days from the daily temperature range."""
    mean = (F.col("min_temp") + F.col("max_temp")) / 2
    return daily.select(
        "location_id", "date", mean.alias("mean_temp"),
        F.greatest(F.lit(0.0), F.lit(base) - mean).alias("hdd"),
        F.greatest(F.lit(0.0), mean - F.lit(base)).alias("cdd"),
    )


def hottest_locations_per_day(daily: DataFrame, k: int = 5) -> DataFrame:
    """Top-k locations per date by daily maximum temperature (ties: smaller id).

    ``row_number() <= k`` is planned with a map-side group limit, so at most k rows per
    date and task are shuffled.
    """
    w = Window.partitionBy("date").orderBy(F.col("max_temp").desc(), F.col("location_id"))
    return (
        daily.select("date", "location_id", "max_temp")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int"), "location_id", "max_temp")
    )


# ------------------------------------------------------------------ feed B series reports

def current_conditions(bronze_b: DataFrame) -> DataFrame:
    """Latest observation of every location: the latest load of its latest hour, taken
    straight from bronze (top-1 with a map-side group limit)."""
    latest = latest_per_key(bronze_b, ["location_id"], [F.col("time_epoch").desc(), F.col("ingest_seq").desc()])
    return silver_feed_b(latest).select(
        "location_id", "time_unix", "temp_f", "condition_text", "wind_mph", "wind_dir"
    )


def wind_rose(silver_b: DataFrame) -> DataFrame:
    """Share of hours by compass direction and speed band, per location."""
    s = F.col("wind_mph")
    # Speed bands of the wind rose, in mph.
    band = (
        F.when(s < 5, "0-5").when(s < 10, "5-10").when(s < 20, "10-20").when(s < 30, "20-30").otherwise("30+")
    )
    counted = (
        silver_b.where(F.col("wind_dir").isNotNull() & is_real(s))
        .groupBy("location_id", "wind_dir", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    # Aggregated first: a location has at most (directions x bands) rows here.
    total = F.sum("hours").over(Window.partitionBy("location_id"))
    return counted.withColumn("share", F.col("hours") / total)


def condition_transitions(silver_b: DataFrame) -> DataFrame:
    """Counts of condition changes between consecutive hours (self-join on hour + 1)."""
    cur = silver_b.select("location_id", "time_unix", F.col("condition_text").alias("from_condition"))
    nxt = silver_b.select(
        "location_id", (F.col("time_unix") - HOUR).alias("time_unix"),
        F.col("condition_text").alias("to_condition"),
    )
    return (
        cur.join(nxt, KEY, "inner")
        .where(~F.col("from_condition").eqNullSafe(F.col("to_condition")))
        .groupBy("location_id", "from_condition", "to_condition")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def rolling_24h_precip(silver_b: DataFrame, span: int = 24 * HOUR) -> DataFrame:
    """Trailing 24-hour precipitation and snow at every hour, by time not row count.

    Windows run per (location, 30 days) with the last hours before them copied in as halo.
    """
    look = span - HOUR
    rows = with_halo(
        silver_b.select("location_id", "time_unix", "precip_in", "snow_cm"),
        "time_unix", MONTH, before=look,
    )
    w = Window.partitionBy("location_id", BUCKET).orderBy("time_unix").rangeBetween(-look, 0)
    return (
        rows.select(
            "location_id", "time_unix", HALO,
            F.sum("precip_in").over(w).alias("precip_24h"),
            F.sum("snow_cm").over(w).alias("snow_24h"),
            F.count(F.lit(1)).over(w).alias("hours_present"),
        )
        .where(~F.col(HALO))
        .drop(HALO)
    )


def fill_short_gaps(silver_b: DataFrame, max_missing: int = 3) -> DataFrame:
    """Linearly interpolated temp_f for runs of 1 to 3 missing hours between valid hours."""
    reach = (max_missing + 1) * HOUR
    valid = silver_b.where(is_real(F.col("temp_f"))).select("location_id", "time_unix", "temp_f")
    rows = with_halo(valid, "time_unix", DAY, after=reach)
    w = Window.partitionBy("location_id", BUCKET).orderBy("time_unix")
    pairs = (
        rows.select(
            "location_id", HALO,
            F.col("time_unix").alias("t0"), F.col("temp_f").alias("v0"),
            F.lead("time_unix").over(w).alias("t1"), F.lead("temp_f").over(w).alias("v1"),
        )
        .where(~F.col(HALO))
        .where((F.col("t1") - F.col("t0") >= 2 * HOUR) & (F.col("t1") - F.col("t0") <= reach))
    )
    t = F.col("time_unix")
    return pairs.withColumn(
        "time_unix", F.explode(F.sequence(F.col("t0") + HOUR, F.col("t1") - HOUR, F.lit(HOUR)))
    ).select(
        "location_id", "time_unix",
        (F.col("v0") + (F.col("v1") - F.col("v0")) * (t - F.col("t0")) / (F.col("t1") - F.col("t0"))).alias("temp_f"),
    )


def storm_episodes(silver_b: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet hours per location, with duration, totals, peak gust.

    Within a run ``time_unix - 3600 * position`` is constant (positions counted over the
    location's wet hours in time order), so each run is one group of an aggregation.
    """
    wet = silver_b.where((F.col("precip_in") > 0) | (F.col("snow_cm") > 0)).select(
        "location_id", "time_unix", "precip_in", "snow_cm", "gust_mph"
    )
    # Hours of another minute and second are another series: they never follow one another.
    wet = wet.withColumn("_phase", F.col("time_unix") % HOUR)
    ranked = series_row_number(wet, ["location_id", "_phase"], "time_unix", "_pos")
    return (
        ranked.withColumn("_run", F.col("time_unix") - F.lit(HOUR) * F.col("_pos"))
        .groupBy("location_id", "_phase", "_run")
        .agg(
            F.min("time_unix").alias("start_epoch"),
            F.max("time_unix").alias("end_epoch"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("precip_in").alias("total_precip_in"),
            F.sum("snow_cm").alias("total_snow_cm"),
            F.max("gust_mph").alias("max_gust_mph"),
        )
        .drop("_phase", "_run")
    )


def outlier_readings(silver_b: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Temperatures more than 5 median absolute deviations from the location's monthly
    median.  Groups are (location, month): bounded by the hours in a month."""
    vals = silver_b.where(is_real(F.col("temp_f"))).select(
        "location_id", "time_unix", "temp_f",
        F.trunc(epoch_date(F.col("time_unix")), "month").alias("month"),
    )
    med = vals.groupBy("location_id", "month").agg(F.median("temp_f").alias("median"))
    dev = vals.join(med, ["location_id", "month"], "inner").withColumn(
        "_dev", F.abs(F.col("temp_f") - F.col("median"))
    )
    mad = dev.groupBy("location_id", "month").agg(F.median("_dev").alias("mad"))
    return (
        dev.join(mad, ["location_id", "month"], "inner")
        .where((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad")))
        .select("location_id", "time_unix", "temp_f", "median", "mad", (F.col("_dev") / F.col("mad")).alias("score"))
    )


def local_time_labels(silver_b: DataFrame, locations: DataFrame) -> DataFrame:
    """Each feed B hour labelled in its location's own zone (session must be UTC)."""
    local = F.from_utc_timestamp(F.timestamp_seconds(F.col("time_unix")), F.col("tz_name"))
    return join_dimension(
        silver_b.select("location_id", "time_unix"), locations.select("location_id", "tz_name"), ["location_id"]
    ).select(
        "location_id", "time_unix", "tz_name",
        F.date_format(local, "yyyy-MM-dd HH").alias("local_date_hour"),
        F.to_date(local).alias("local_date"),
        F.hour(local).alias("local_hour"),
    )


# ----------------------------------------------------------------- feed A series reports

def preview_earliest_hours(silver_a: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest cleaned feed A hours of every location (map-side group limit)."""
    w = Window.partitionBy("location_id").orderBy("time_unix")
    return silver_a.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


# ------------------------------------------------------------------ two-feed comparisons

def paired_temperatures(silver_a: DataFrame, silver_b: DataFrame) -> DataFrame:
    """Hours with real temperatures in both feeds: x = feed A, y = feed B (Fahrenheit)."""
    a = silver_a.where(is_real(F.col("main_temp"))).select(*KEY, F.col("main_temp").alias("x"))
    b = silver_b.where(is_real(F.col("temp_f"))).select(*KEY, F.col("temp_f").alias("y"))
    return a.join(b, KEY, "inner")


def feed_temperature_bias(silver_a: DataFrame, silver_b: DataFrame) -> DataFrame:
    """How far the feeds disagree on temperature per location (d = B - A)."""
    d = F.col("y") - F.col("x")
    return paired_temperatures(silver_a, silver_b).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(d).alias("mean_diff"),
        F.avg(F.abs(d)).alias("mean_abs_diff"),
        F.max(F.abs(d)).alias("max_abs_diff"),
    )


def feed_disagreement_by_condition(silver_a: DataFrame, silver_b: DataFrame) -> DataFrame:
    """Per location and feed B condition text, over hours both feeds report: how far the
    providers disagree on temperature (F) and wind speed (mph), to spot conditions where
    one provider is unreliable."""
    a = silver_a.select(*KEY, "main_temp", "wind_speed")
    b = silver_b.select(*KEY, "condition_text", "temp_f", "wind_mph")
    dt_ = F.abs(F.col("temp_f") - F.col("main_temp"))
    dw = F.abs(F.col("wind_mph") - F.col("wind_speed"))
    return a.join(b, KEY, "inner").groupBy("location_id", "condition_text").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.when(is_real(dt_), dt_)).alias("mean_abs_temp_diff"),
        F.avg(F.when(is_real(dw), dw)).alias("mean_abs_wind_diff"),
        F.max(F.when(is_real(dt_), dt_)).alias("max_abs_temp_diff"),
    )


# Largest differences at which the two feeds count as agreeing: temperature (F), wind
# speed (mph) and pressure (inHg).
AGREEMENT_TOLERANCE = {"temp": 2.0, "wind": 5.0, "pressure": 0.1}


def daily_feed_agreement(silver_a: DataFrame, silver_b: DataFrame, tol: dict | None = None) -> DataFrame:
    """Per location and UTC day, over hours both feeds report: how many hours, and the
    share of them where the feeds agree within tolerance on temperature, wind speed and
    pressure (each measure over hours where both readings are real)."""
    tol = tol or AGREEMENT_TOLERANCE
    a = silver_a.select(*KEY, "main_temp", "wind_speed", "main_pressure")
    b = silver_b.select(*KEY, "temp_f", "wind_mph", "pressure_in")

    def share(x, y, t):
        both = is_real(F.col(x)) & is_real(F.col(y))
        return F.avg(F.when(both, (F.abs(F.col(x) - F.col(y)) <= t).cast("double")))

    return (
        a.join(b, KEY, "inner")
        .withColumn("date", epoch_date(F.col("time_unix")))
        .groupBy("location_id", "date")
        .agg(
            F.count(F.lit(1)).alias("paired_hours"),
            share("main_temp", "temp_f", tol["temp"]).alias("temp_agree_share"),
            share("wind_speed", "wind_mph", tol["wind"]).alias("wind_agree_share"),
            share("main_pressure", "pressure_in", tol["pressure"]).alias("pressure_agree_share"),
        )
    )


def condition_hours_by_month(silver_b: DataFrame) -> DataFrame:
    """Hours per location, UTC month and condition text with case and outer blanks
    ignored, so one condition is not split across spellings."""
    cond = F.lower(F.trim(F.col("condition_text")))
    return (
        silver_b.select(
            "location_id", F.trunc(epoch_date(F.col("time_unix")), "month").alias("month"), cond.alias("condition")
        )
        .groupBy("location_id", "month", "condition")
        .agg(F.count(F.lit(1)).alias("hours"))
    )


def seasonal_feed_bias(silver_a: DataFrame, silver_b: DataFrame) -> DataFrame:
    """Per location and calendar month (1-12, all years together): paired hours and the
    mean temperature difference feed B minus feed A, to see whether bias drifts with the
    season."""
    p = paired_temperatures(silver_a, silver_b)
    return p.groupBy("location_id", F.month(epoch_date(F.col("time_unix"))).alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.col("y") - F.col("x")).alias("mean_diff")
    )
