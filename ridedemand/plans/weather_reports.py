"""Weather jobs over a data folder holding ``weather_lines.parquet`` and
``daily_weather_lines.parquet``.

The cleaning job screens the 48 fields of each weather station, drops failing
fields, fills missing-value codes in the kept ones and stores the clean matrix
with its verdicts, correlation and singular values.  The daily job turns
readings into daily temperature and rain per station.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedemand.functions.codes import FILL_CODES, MATRIX_COUNT_CODES
from ridedemand.operators import linalg, screening, series, weather
from ridedemand.operators.ordering import row_positions
from ridedemand.session import checkpoint_root, data_path, list_dirs, run_folder
from ridedemand.sources.sinks import exponent_line, format_exponent_lines, write_named_files
from ridedemand.sources.weather import (
    TEMP_FIELD,
    WEATHER_WIDTH,
    parse_daily_weather_lines,
    parse_weather_lines,
    read_daily_weather_lines,
    read_observations,
    read_weather_lines,
)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_weather_lines(read_weather_lines(spark, data_path(data_dir, "weather_lines")))


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations: station, file position, date and the 48 fields as an array."""
    obs = _obs(spark, data_dir)
    return obs.select(
        "wx_station", "row_idx", "obs_date", F.array(*[F.col(f"f{k}") for k in range(WEATHER_WIDTH)]).alias("values")
    )


def write_weather_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the typed observation table and return it read back."""
    weather_ingest(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def weather_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and field: cells, non-numeric cells, spread and code cells."""
    return screening.column_profile(_obs(spark, data_dir))


def weather_column_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the screening verdict of each of the 48 fields."""
    return screening.column_verdicts(screening.column_profile(_obs(spark, data_dir)))


def clean_matrix_parts(obs: DataFrame, bucket_size: int = series.BUCKET_ROWS):
    """Verdicts, kept-field masks and the clean matrix of parsed observations.

    Kept cells are filled as one long series per station and field, then put
    back together per line.
    """
    verdicts = screening.column_verdicts(screening.column_profile(obs, codes=MATRIX_COUNT_CODES))
    masks = screening.kept_masks(verdicts)
    cells = screening.kept_cells(obs, masks)
    filled = series.fill_gaps(cells, ["value"], "row_idx", ("wx_station", "col"), FILL_CODES, "halving", bucket_size)
    matrix = screening.assemble_rows(filled)
    # Lines without any kept field still get a row, with an empty array.
    lines = obs.select("wx_station", "row_idx")
    matrix = lines.join(matrix, ["wx_station", "row_idx"], "left").select(
        "wx_station", "row_idx", F.coalesce("values", F.array().cast("array<double>")).alias("values")
    )
    return verdicts, masks, matrix


def weather_clean_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean weather matrix: per line, the kept fields after gap filling."""
    _, _, matrix = clean_matrix_parts(_obs(spark, data_dir))
    return matrix


def _decomposition(spark: SparkSession, data_dir: str):
    _, masks, matrix = clean_matrix_parts(_obs(spark, data_dir))
    decomp = linalg.station_decompositions(linalg.station_factors(linalg.missing_as_zero(matrix)))
    return decomp, masks


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of kept fields per station."""
    decomp, masks = _decomposition(spark, data_dir)
    return linalg.correlation_pairs(decomp, masks)


def weather_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values of each station's clean matrix, uncentred and unscaled."""
    decomp, _ = _decomposition(spark, data_dir)
    return linalg.singular_values(decomp)


def weather_svd_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading three right singular vectors of each station's clean matrix."""
    decomp, masks = _decomposition(spark, data_dir)
    return linalg.right_singular_vectors(decomp, masks)


def run_weather_cleaning(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False) -> dict:
    """Standalone cleaning job: read observation lines, write every product.

    ``lines_path`` is a Parquet table of lines or, with ``text``, a folder of
    headerless station text files (one file per weather station).  Writes
    ``verdicts``, ``clean_matrix``, ``correlation`` and ``singular_values``
    under ``out_dir`` and returns them read back.
    """
    lines = read_observations(spark, lines_path) if text else read_weather_lines(spark, lines_path)
    obs = parse_weather_lines(lines)
    verdicts, masks, matrix = clean_matrix_parts(obs)
    paths = {name: os.path.join(out_dir, name) for name in ("verdicts", "clean_matrix", "correlation", "singular_values")}
    verdicts.write.mode("overwrite").parquet(paths["verdicts"])
    matrix.write.mode("overwrite").parquet(paths["clean_matrix"])
    stored = spark.read.parquet(paths["clean_matrix"])
    decomp = linalg.station_decompositions(linalg.station_factors(linalg.missing_as_zero(stored))).cache()
    linalg.correlation_pairs(decomp, masks).write.mode("overwrite").parquet(paths["correlation"])
    linalg.singular_values(decomp).write.mode("overwrite").parquet(paths["singular_values"])
    decomp.unpersist()
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def temperature_gap_fill(spark: SparkSession, data_dir: str, method: str = "halving") -> DataFrame:
    """Each line's raw temperature and the value after gap filling."""
    obs = _obs(spark, data_dir).select("wx_station", "row_idx", F.col(f"f{TEMP_FIELD}").alias("temp_raw"))
    filled = series.fill_gaps(
        obs.withColumn("temp_filled", F.col("temp_raw")), ["temp_filled"], "row_idx", ("wx_station",), FILL_CODES, method
    )
    return filled.select("wx_station", "row_idx", "temp_raw", "temp_filled")


def temperature_gap_fill_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature gaps filled with the midpoint of the nearest valid readings."""
    return temperature_gap_fill(spark, data_dir, method="midpoint")


def weather_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive readings with the same day of month, per station."""
    obs = _obs(spark, data_dir).select("wx_station", "row_idx", "obs_date")
    return series.day_runs(obs).select("wx_station", "row_idx", "run_no", "run_date")


def daily_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature (gaps filled) and rain (999.9 as 0) per weather station."""
    return weather.daily_weather(weather.filled_weather(_obs(spark, data_dir))).select(
        "wx_station", "obs_date", "temp_c", "rain_mm", "readings"
    )


def daily_weather_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values of each station's daily (date number, temperature, rain) matrix."""
    from ridedemand.functions.calendar import encode_numeric_date

    daily = daily_weather_features(spark, data_dir)
    m = daily.select(
        "wx_station", F.array(encode_numeric_date("obs_date"), F.col("temp_c"), F.col("rain_mm")).alias("values")
    )
    return linalg.singular_values(linalg.station_decompositions(linalg.station_factors(m)))


def run_daily_weather(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False) -> dict:
    """Standalone daily job: daily temperature and rain per station, and its singular values.

    Writes ``daily`` (Parquet) and ``singular_values`` under ``out_dir``.
    """
    from ridedemand.functions.calendar import encode_numeric_date

    lines = read_observations(spark, lines_path) if text else read_weather_lines(spark, lines_path)
    daily = weather.daily_weather(weather.filled_weather(parse_weather_lines(lines)))
    paths = {n: os.path.join(out_dir, n) for n in ("daily", "singular_values")}
    daily.write.mode("overwrite").partitionBy("wx_station").parquet(paths["daily"])
    stored = spark.read.schema(daily.schema).parquet(paths["daily"])  # keeps station codes such as 014732 as text
    m = stored.select(
        "wx_station", F.array(encode_numeric_date("obs_date"), F.col("temp_c"), F.col("rain_mm")).alias("values")
    )
    linalg.singular_values(linalg.station_decompositions(linalg.station_factors(m))).write.mode("overwrite").parquet(
        paths["singular_values"]
    )
    return {"daily": stored, "singular_values": spark.read.parquet(paths["singular_values"])}


def daily_weather_reference_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather by runs of equal day of month, each later run's first reading skipped."""
    return weather.daily_weather_runs(weather.filled_weather(_obs(spark, data_dir)))


# The part of a station's lines that the daily tables are made from: lines 5,762 to 45,344 of 47,335.
DAILY_ROWS = (5762, 45345, 47335)


def daily_weather_row_range(spark: SparkSession, data_dir: str, start: int = DAILY_ROWS[0], stop: int = DAILY_ROWS[1], of: int = DAILY_ROWS[2]) -> DataFrame:
    """Daily weather from the lines between two shares of each station's file, cut after gap filling.

    Of ``n`` lines, those from ``start / of`` up to, but not including,
    ``stop / of`` of them remain.
    """
    filled = row_positions(weather.filled_weather(_obs(spark, data_dir)), ["row_idx"], ["wx_station"])
    lines = filled.groupBy("wx_station").agg(F.count(F.lit(1)).alias("n"))
    share = lambda part: F.expr(f"n * {int(part)}L div {int(of)}L")
    kept = series.slice_rows(filled.join(lines, "wx_station"), share(start), share(stop), "position")
    return weather.daily_weather(kept)


def export_clean_matrix(matrix: DataFrame, out_dir: str) -> DataFrame:
    """Write each station's matrix as ``<out_dir>/<station>.txt`` and return the lines read back from there."""
    lines = row_positions(matrix, ["row_idx"], ["wx_station"]).select("wx_station", "position", exponent_line("values").alias("line"))
    names = write_named_files(lines, "wx_station", ["position"], out_dir, ".txt")
    if not names:
        return matrix.sparkSession.createDataFrame([], "wx_station string, line_no long, line string")
    return read_observations(matrix.sparkSession, f"{out_dir}/*.txt").select(
        F.url_decode("wx_station").alias("wx_station"), (F.col("row_idx") + 1).alias("line_no"), "line"
    )


def weather_clean_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's clean matrix written as a headerless text file of exponent-form numbers; returns the lines."""
    return export_clean_matrix(weather_clean_matrix(spark, data_dir), run_folder(spark, "weather_clean_matrix_export"))


def weather_svd_left_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's entries in the left singular vectors of its station's clean matrix."""
    checkpoint_root(spark)
    matrix = linalg.missing_as_zero(weather_clean_matrix(spark, data_dir)).checkpoint(eager=True)
    return linalg.left_singular_vectors(matrix)


def city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the mean over weather stations of their daily temperature and rain."""
    return weather.city_daily_weather(daily_weather_features(spark, data_dir))


def weather_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: readings, covered days, gaps and ordering faults."""
    return weather.station_coverage(_obs(spark, data_dir))


def _daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_daily_weather_lines(read_daily_weather_lines(spark, data_path(data_dir, "daily_weather_lines")))


def daily_weather_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated temperature and rain rows of the daily weather text files."""
    return _daily_files(spark, data_dir)


def monthly_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily weather file and month of year: days and mean temperature and rain."""
    lines = read_daily_weather_lines(spark, data_path(data_dir, "daily_weather_lines"))
    return weather.monthly_weather(parse_daily_weather_lines(lines), files=lines)


def daily_weather_lines_out(daily: DataFrame) -> DataFrame:
    """Per station, its daily rows as numbered ``%.18e`` text lines in date order.

    The numbering window runs per station over its days, which are bounded by
    the calendar span.
    """
    from ridedemand.functions.calendar import encode_numeric_date

    w = Window.partitionBy("wx_station").orderBy("obs_date")
    lines = daily.select(
        "wx_station",
        "obs_date",
        format_exponent_lines([encode_numeric_date("obs_date"), F.col("temp_c"), F.col("rain_mm")]).alias("line"),
    )
    return lines.select("wx_station", F.row_number().over(w).cast("long").alias("line_no"), "line", "obs_date")


def export_daily_weather(daily: DataFrame, out_dir: str) -> str:
    """Write one space-separated text file per station (``wx_station=<code>/part-*.txt``)."""
    lines = daily_weather_lines_out(daily)
    (
        lines.repartition("wx_station")
        .sortWithinPartitions("wx_station", "line_no")
        .select("wx_station", "line")
        .write.mode("overwrite")
        .partitionBy("wx_station")
        .text(out_dir)
    )
    return out_dir


def daily_weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather written as one exponent-form text file per station; returns the lines."""
    daily = daily_weather_features(spark, data_dir)
    out = run_folder(spark, "daily_weather_export")
    export_daily_weather(daily, out)
    if not list_dirs(spark, out):
        return spark.createDataFrame([], "wx_station string, line_no long, line string")
    written = spark.read.schema("value string, wx_station string").text(out)
    # A line starts with its date, in a form that sorts as text.
    number = F.row_number().over(Window.partitionBy("wx_station").orderBy("value"))
    return written.select("wx_station", number.cast("long").alias("line_no"), F.col("value").alias("line"))


def main(argv=None) -> None:
    """Command line: ``python -m ridedemand.plans.weather_reports LINES_PATH OUT_DIR``."""
    ap = argparse.ArgumentParser(description="Screen, fill and decompose raw weather observation lines.")
    ap.add_argument("lines_path", help="Parquet folder of weather lines (wx_station, row_idx, line)")
    ap.add_argument("out_dir", help="folder for verdicts, clean matrix, correlation and singular values")
    ap.add_argument("--text", action="store_true", help="lines_path is a folder of station text files")
    ap.add_argument("--daily", action="store_true", help="write the daily weather table and its singular values instead")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("weather-cleaning").getOrCreate()
    if args.daily:
        run_daily_weather(spark, args.lines_path, args.out_dir, args.text)
    else:
        run_weather_cleaning(spark, args.lines_path, args.out_dir, args.text)


if __name__ == "__main__":
    main()
