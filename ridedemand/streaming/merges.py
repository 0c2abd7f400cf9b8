"""Incremental batch merges: station-day demand, daily weather, prediction files.

Input arrives in pieces (a trip file, a batch of weather lines, a run's
prediction files).  Each piece is merged into a versioned table by key, and
the piece's id is recorded, so merging the same piece again changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.functions.calendar import iso_week, is_weekday
from ridedemand.operators.demand import departures
from ridedemand.operators.weather import day_reading_sums, finish_day_readings
from ridedemand.session import data_path, run_folder
from ridedemand.sources.predictions import is_prediction_csv, station_of_file
from ridedemand.sources.trips import read_trip_records, typed_trips
from ridedemand.sources.weather import parse_weather_lines, read_weather_lines
from ridedemand.streaming import tables

DEMAND_KEY = ["station_id", "trip_date"]


def merge_trip_files(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Add the station-day departures of newly arrived trip files to ``table``.

    ``lines`` holds raw trip lines of one or more files.  Files already merged
    are skipped; late-filed trips add to the earlier days they belong to.
    """
    new = tables.pending(spark, table, lines, "file_name")
    counts = (
        departures(typed_trips(new))
        .groupBy(F.col("start_id").alias("station_id"), F.to_date("start_ts").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("demand"))
    )
    ids = new.select(F.col("_merge_id").alias("id")).distinct()
    return tables.merge_into(spark, table, counts, DEMAND_KEY, "add", add_cols=("demand",), ids=ids)


def demand_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged station-day table with ISO week and weekday flag."""
    t = tables.read_table(spark, table)
    return t.select(
        "station_id", "trip_date", iso_week("trip_date").alias("iso_week"),
        is_weekday("trip_date").alias("is_weekday"), "demand",
    )


def arrival_batches(lines: DataFrame, col: str = "file_name") -> list[str]:
    """Arrival groups of trip files: one per year prefix of the file names, in order.

    The list holds one entry per year, so it is bounded by the calendar span.
    """
    years = lines.select(F.substring(col, 1, 4).alias("y")).distinct().orderBy("y").collect()
    return [r.y for r in years]


def station_daily_demand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day demand kept current by merging trip files as they arrive.

    Files arrive year by year in name order; the first year's files are then
    merged a second time, which changes nothing.
    """
    lines = read_trip_records(spark, data_path(data_dir, "trip_records"))
    table = f"{run_folder(spark, 'station_daily_demand_merge')}/demand"
    groups = arrival_batches(lines)
    for y in groups or [""]:  # no files still make an (empty) table
        merge_trip_files(spark, table, lines.filter(F.substring("file_name", 1, 4) == y))
    if groups:
        merge_trip_files(spark, table, lines.filter(F.substring("file_name", 1, 4) == groups[0]))
    return demand_table(spark, table)


def merge_weather_batch(spark: SparkSession, table: str, lines: DataFrame, batch_id: str) -> DataFrame:
    """Merge one batch of raw weather lines into the per-station daily table.

    The table stores partial sums, so each touched day is recomputed from all
    lines seen so far; a batch id already merged is ignored.
    """
    done = tables.applied_ids(spark, table)
    if done is not None and done.filter(F.col("id") == batch_id).limit(1).count() > 0:
        return tables.read_table(spark, table)
    sums = day_reading_sums(parse_weather_lines(lines))
    ids = spark.createDataFrame([(batch_id,)], "id string")
    return tables.merge_into(
        spark, table, sums, ["wx_station", "obs_date"], "add",
        add_cols=("readings", "temp_sum", "temp_n", "rain_sum", "rain_n"), ids=ids,
    )


def daily_weather_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Daily weather kept current by merging raw lines batch by batch.

    Lines arrive in ``batches`` hash-assigned batches; the last batch is then
    merged again, which changes nothing.
    """
    lines = read_weather_lines(spark, data_path(data_dir, "weather_lines"))
    table = f"{run_folder(spark, 'daily_weather_upsert')}/daily"
    part = F.pmod(F.xxhash64("wx_station", "row_idx"), F.lit(batches))
    for b in list(range(batches)) + [batches - 1]:
        merge_weather_batch(spark, table, lines.filter(part == b), f"batch-{b}")
    return finish_day_readings(tables.read_table(spark, table)).select(
        "wx_station", "obs_date", "readings", "temp_c", "rain_mm"
    )


PREDICTION_COLUMNS = ("run_id", "model_name", "file_name", "row_no", "station_id", "label", "prediction")


def ingest_prediction_files(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append the csv prediction files of ``rows`` not loaded before to ``table``."""
    csv = rows.filter(is_prediction_csv("file_name"))
    file_id = F.concat_ws("/", F.col("run_id").cast("string"), F.col("file_name"))
    new = tables.pending(spark, table, csv, file_id)
    typed = new.select(
        "run_id", "model_name", "file_name", "row_no", station_of_file("file_name").alias("station_id"),
        "label", "prediction",
    )
    ids = new.select(F.col("_merge_id").alias("id")).distinct()
    return tables.merge_into(spark, table, typed, [], "append", ids=ids)


def prediction_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction files loaded run by run into one typed table; reloading changes nothing."""
    rows = spark.read.parquet(data_path(data_dir, "prediction_rows"))
    table = f"{run_folder(spark, 'prediction_file_ingest')}/predictions"
    ingest_prediction_files(spark, table, rows)
    ingest_prediction_files(spark, table, rows)
    return tables.read_table(spark, table).select(*PREDICTION_COLUMNS)
