"""Trip records: raw lines of the monthly trip CSV files, and their typed form.

Raw lines keep every field as text (``trip_records``).  ``typed_trips`` turns
them into typed columns with one projection of built-in expressions, so Catalyst
prunes whatever a report does not use and the scan reads only needed columns.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridedemand.functions.calendar import parse_trip_time
from ridedemand.functions.numbers import (
    is_header_line,
    read_double,
    read_int,
    read_number_int,
)

# The fifteen trip fields, in file order, under snake_case names.
TRIP_FIELDS = (
    "trip_duration",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lon",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lon",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
)

RAW_TRIP_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TRIP_FIELDS])


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip lines stored as Parquet (``file_name`` plus the 15 text fields)."""
    return spark.read.parquet(path)


def read_trip_csv(spark: SparkSession, paths) -> DataFrame:
    """Read trip CSV files into raw lines with ``file_name``.

    Fields bind by position, so header spelling does not matter; quoted fields
    with commas are kept whole.  Header lines repeated inside a file stay in the
    result and are removed by ``drop_header_rows``.
    """
    df = spark.read.csv(paths, schema=RAW_TRIP_SCHEMA, header=True, quote='"', escape='"', mode="PERMISSIVE")
    return df.select(F.col("_metadata.file_name").alias("file_name"), *TRIP_FIELDS)


def union_trips(*dfs: DataFrame) -> DataFrame:
    """Stack raw trip frames by column position, keeping repeated lines."""
    return reduce(DataFrame.union, dfs)


def drop_header_rows(df: DataFrame, start_time: str = "start_time") -> DataFrame:
    """Remove header lines repeated inside trip files (null start times are kept)."""
    return df.filter(~is_header_line(start_time))


def typed_trips(raw: DataFrame, numbers_through_double: bool = True) -> DataFrame:
    """Typed trips: one row per raw line, every field parsed, nothing dropped.

    * times: ``timestamp_ntz`` from either file layout, null when unreadable;
    * station ids: trimmed integer text, else null;
    * bike id, birth year, gender: numbers read through double and truncated
      (``'1984.0'`` gives 1984) when ``numbers_through_double``;
    * duration and coordinates: doubles; names trimmed.

    ``start_ts`` / ``stop_ts`` and ``start_id`` / ``end_id`` are the parsed
    columns; ``is_header`` marks header lines.
    """
    to_int = read_number_int if numbers_through_double else read_int
    cols = [
        F.col("file_name"),
        is_header_line("start_time").alias("is_header"),
        read_double("trip_duration").alias("duration_s"),
        parse_trip_time("start_time").alias("start_ts"),
        parse_trip_time("stop_time").alias("stop_ts"),
        read_int("start_station_id").alias("start_id"),
        read_number_int("start_station_id").alias("start_id_num"),
        F.trim("start_station_name").alias("start_name"),
        read_double("start_lat").alias("start_lat_d"),
        read_double("start_lon").alias("start_lon_d"),
        read_int("end_station_id").alias("end_id"),
        F.trim("end_station_name").alias("end_name"),
        read_double("end_lat").alias("end_lat_d"),
        read_double("end_lon").alias("end_lon_d"),
        to_int("bike_id").alias("bike"),
        read_int("bike_id").alias("bike_int"),
        F.trim("user_type").alias("user_type_t"),
        read_number_int("birth_year").alias("birth"),
        to_int("gender").alias("gender_i"),
        read_int("gender").alias("gender_int"),
    ]
    return raw.select(*cols)


def counted_departures(raw: DataFrame) -> DataFrame:
    """Typed trips with a usable start time and start station id."""
    t = typed_trips(raw)
    return t.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull())


def project_trips(df: DataFrame, cols=("start_time", "start_station_id")) -> DataFrame:
    """Keep only the named trip fields (plus ``file_name`` when present)."""
    keep = (["file_name"] if "file_name" in df.columns else []) + list(cols)
    return df.select(*keep)


def cast_trips(raw: DataFrame) -> DataFrame:
    """Typed trip fields under their file names; bad text gives null, never an error."""
    t = typed_trips(raw)
    return t.select(
        "file_name", F.col("duration_s").alias("trip_duration"), F.col("start_ts").alias("start_time"),
        F.col("stop_ts").alias("stop_time"), F.col("start_id").alias("start_station_id"),
        F.col("start_name").alias("start_station_name"), F.col("start_lat_d").alias("start_lat"),
        F.col("start_lon_d").alias("start_lon"), F.col("end_id").alias("end_station_id"),
        F.col("end_name").alias("end_station_name"), F.col("end_lat_d").alias("end_lat"),
        F.col("end_lon_d").alias("end_lon"), F.col("bike").alias("bike_id"), F.col("user_type_t").alias("user_type"),
        F.col("birth").alias("birth_year"), F.col("gender_i").alias("gender"),
    )


def read_trips(spark: SparkSession, paths) -> DataFrame:
    """Raw trip lines from CSV files (a glob, a folder or a list), header lines removed."""
    return drop_header_rows(read_trip_csv(spark, paths))
