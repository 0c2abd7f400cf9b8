"""Daily and monthly weather from observation lines and daily files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.functions.codes import FILL_CODES, RAIN_CODE
from ridedemand.operators.series import BUCKET_ROWS, day_runs, fill_gaps, is_gap, previous_row
from ridedemand.sources.weather import RAIN_FIELD, TEMP_FIELD, TIME_FIELD


def fill_sentinel(df: DataFrame, col: str, sentinel: float = RAIN_CODE, value: float = 0.0) -> DataFrame:
    """Replace cells of ``col`` equal to ``sentinel`` with ``value``; nothing else changes."""
    c = F.col(col)
    return df.withColumn(col, F.when(c == F.lit(float(sentinel)), F.lit(float(value))).otherwise(c))


def mask_sentinels(df: DataFrame, cols, sentinels=FILL_CODES) -> DataFrame:
    """Turn cells equal to a missing-value code into null."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(~is_gap(F.col(c), sentinels), F.col(c)))
    return out


def project_weather(obs: DataFrame, temp: int = TEMP_FIELD, rain: int = RAIN_FIELD) -> DataFrame:
    """Station, position, date, temperature and rain of parsed observations."""
    return obs.select(
        "wx_station", "row_idx", "obs_date",
        F.col(f"f{temp}").alias("temp_c"), F.col(f"f{rain}").alias("rain_mm"),
    )


def filled_weather(obs: DataFrame, method: str = "halving", bucket_size: int = BUCKET_ROWS) -> DataFrame:
    """Temperature gaps filled per station in file order, rain code 999.9 set to zero."""
    w = project_weather(obs)
    w = fill_gaps(w, ["temp_c"], "row_idx", ("wx_station",), FILL_CODES, method, bucket_size)
    return fill_sentinel(w, "rain_mm")


def daily_weather(filled: DataFrame) -> DataFrame:
    """Per station and date: mean temperature, mean rain (nulls skipped) and readings."""
    return (
        filled.filter(F.col("obs_date").isNotNull())
        .groupBy("wx_station", "obs_date")
        .agg(F.avg("temp_c").alias("temp_c"), F.avg("rain_mm").alias("rain_mm"), F.count(F.lit(1)).alias("readings"))
    )


def daily_weather_runs(filled: DataFrame, bucket_size: int = BUCKET_ROWS) -> DataFrame:
    """Daily weather by runs of readings, the run-based rollup.

    Days are runs of equal day of month in file order; the first reading of
    every run but the very first is left out of the means, so a one-reading
    run gives null.
    """
    runs = day_runs(filled, "obs_date", "row_idx", ("wx_station",), bucket_size)
    used = ~(F.col("run_start") & (F.col("run_no") > 1))
    return runs.groupBy("wx_station", "run_no").agg(
        F.min_by("run_date", F.col("row_idx")).alias("run_date"),
        F.avg(F.when(used, F.col("temp_c"))).alias("temp_c"),
        F.avg(F.when(used, F.col("rain_mm"))).alias("rain_mm"),
    ).select("wx_station", "run_date", "run_no", "temp_c", "rain_mm")


def city_daily_weather(daily: DataFrame) -> DataFrame:
    """Per date: the mean over weather stations of their daily means (nulls skipped).

    One row per date, so the table is bounded by the calendar span, not by
    the number of readings.
    """
    return daily.groupBy("obs_date").agg(F.avg("temp_c").alias("temp_c"), F.avg("rain_mm").alias("rain_mm"))


def monthly_weather(daily: DataFrame, keys=("file_name",), files: DataFrame | None = None) -> DataFrame:
    """Per key and month of year 1-12 (years pooled): days with a date and mean temperature and rain.

    Every key gets all twelve months; an empty month has zero days and null
    means.  ``files`` holds the keys to report, also those without a daily
    row (a file of blank lines); by default the keys of ``daily``.
    """
    spark: SparkSession = daily.sparkSession
    dated = daily.filter(F.col("obs_date").isNotNull())
    agg = dated.groupBy(*keys, F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("temp_c").alias("temp_c"), F.avg("rain_mm").alias("rain_mm")
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    grid = (daily if files is None else files).select(*keys).distinct().join(F.broadcast(months), how="inner")
    return grid.join(agg, [*keys, "month"], "left").select(
        *keys, "month", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "temp_c", "rain_mm"
    )


def station_day_readings(obs: DataFrame) -> DataFrame:
    """Per station and non-null date: lines, mean of non-gap temperatures, mean rain (999.9 as 0).

    Temperature gaps are skipped, not filled, so the result depends only on
    the set of lines and can be maintained incrementally from partial sums.
    """
    return day_reading_sums(obs).transform(finish_day_readings)


def day_reading_sums(obs: DataFrame) -> DataFrame:
    """Partial sums behind ``station_day_readings``: they add across batches."""
    t = F.col(f"f{TEMP_FIELD}")
    r = F.col(f"f{RAIN_FIELD}")
    temp = F.when(~is_gap(t, FILL_CODES), t)
    rain = F.when(r == F.lit(RAIN_CODE), F.lit(0.0)).otherwise(r)
    return (
        obs.filter(F.col("obs_date").isNotNull())
        .groupBy("wx_station", "obs_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(temp).alias("temp_sum"),
            F.count(temp).alias("temp_n"),
            F.sum(rain).alias("rain_sum"),
            F.count(rain).alias("rain_n"),
        )
    )


def finish_day_readings(sums: DataFrame) -> DataFrame:
    """Means from partial sums; null where no reading counted."""
    return sums.select(
        "wx_station",
        "obs_date",
        "readings",
        F.try_divide("temp_sum", "temp_n").alias("temp_c"),
        F.try_divide("rain_sum", "rain_n").alias("rain_mm"),
    )


def station_coverage(obs: DataFrame, bucket_size: int = BUCKET_ROWS) -> DataFrame:
    """Per station, year and month: lines, days, temperature gaps, missing rain,
    out-of-order lines and lines repeating the previous line's text."""
    t = obs.select(
        "wx_station", "row_idx", "obs_date", "line",
        F.col(f"f{TIME_FIELD}").alias("hhmm"),
        is_gap(F.col(f"f{TEMP_FIELD}"), FILL_CODES).alias("tgap"),
        (F.col(f"f{RAIN_FIELD}").isNull() | (F.col(f"f{RAIN_FIELD}") == F.lit(RAIN_CODE))).alias("rmiss"),
    )
    p = previous_row(t, ["obs_date", "hhmm", "line"], "row_idx", ("wx_station",), bucket_size)
    earlier = (F.col("obs_date") < F.col("prev_obs_date")) | (
        (F.col("obs_date") == F.col("prev_obs_date")) & (F.col("hhmm") < F.col("prev_hhmm"))
    )
    p = p.select(
        "wx_station",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        "obs_date",
        "tgap",
        "rmiss",
        F.coalesce(earlier, F.lit(False)).alias("ooo"),
        F.coalesce(F.col("line") == F.col("prev_line"), F.lit(False)).alias("rep"),
    )
    per_day = p.groupBy("wx_station", "year", "month", "obs_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("tgap").alias("tg"),
        F.count_if("rmiss").alias("rm"),
        F.count_if("ooo").alias("oo"),
        F.count_if("rep").alias("rp"),
    )
    return per_day.groupBy("wx_station", "year", "month").agg(
        F.sum("n").alias("lines"),
        F.count("obs_date").alias("days"),
        F.sum("tg").alias("temp_gaps"),
        F.sum("rm").alias("rain_missing"),
        F.sum("oo").alias("out_of_order"),
        F.sum("rp").alias("repeats"),
    )
