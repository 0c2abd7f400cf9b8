"""Streaming readers of trip and weather lines landing as Parquet files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.session import is_file


def line_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet lines.

    ``path`` is a folder that files land in, or one Parquet file (then its
    folder is watched for that name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def event_time(ts_ntz: str):
    """A watermarkable ``timestamp`` for a wall-clock ``timestamp_ntz``.

    The reading is counted in microseconds from 1970-01-01 00:00 as if it were
    UTC, so the session time zone never shifts it (no daylight-saving gaps).
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts_ntz))
    return F.timestamp_micros(micros)


def wall_clock(ts) -> "F.Column":
    """Inverse of ``event_time``: the instant back to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
