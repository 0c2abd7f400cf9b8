"""Streaming daily weather: readings per station and day kept current from raw lines."""

from pyspark.sql import DataFrame, SparkSession

from ridedemand.operators.weather import day_reading_sums, finish_day_readings
from ridedemand.session import run_folder
from ridedemand.sources.weather import parse_weather_lines
from ridedemand.streaming import tables
from ridedemand.streaming.sources import line_stream
from ridedemand.streaming.trips import run_to_end

WEATHER_LINE_SCHEMA = "wx_station string, row_idx long, line string"


def start_daily_weather(spark: SparkSession, source: str, table: str, max_files_per_trigger=None):
    """Per station and day: readings, mean non-gap temperature and mean rain, kept in ``table``.

    The streaming aggregate keeps partial sums per station-day as state, so a
    late reading updates its day whenever it arrives; each micro-batch
    writes the changed days to its own change folder of ``table``, and the
    newest row per day is the current value.
    """
    obs = parse_weather_lines(line_stream(spark, source, WEATHER_LINE_SCHEMA, max_files_per_trigger))
    sums = day_reading_sums(obs)
    days = finish_day_readings(sums)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(spark, table, batch, batch_id)

    return days.writeStream.outputMode("update").foreachBatch(write)


def streaming_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather lines of ``data_dir`` into daily readings; returns the final table."""
    work = run_folder(spark, "streaming_daily_weather")
    run_to_end(start_daily_weather(spark, f"{data_dir}/weather_lines.parquet", f"{work}/daily"), f"{work}/checkpoint")
    out = tables.latest_rows(spark, f"{work}/daily", ["wx_station", "obs_date"])
    return out.select("wx_station", "obs_date", "readings", "temp_c", "rain_mm")
