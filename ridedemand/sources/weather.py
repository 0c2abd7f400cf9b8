"""Weather sources: raw hourly observation lines and daily weather text files.

An observation line is a headerless comma-separated record.  Fields are read
by position: 3 is the date as the number ``yyyyMMdd``, 4 the time as ``HHMM``,
21 the air temperature in degrees Celsius and 32 the rain in millimetres.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.functions.calendar import decode_numeric_date
from ridedemand.functions.numbers import read_double

# Fields per observation line.
WEATHER_WIDTH = 48
# Positions of the named fields (0-based).
DATE_FIELD, TIME_FIELD, TEMP_FIELD, RAIN_FIELD = 3, 4, 21, 32


def read_weather_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw observation lines stored as Parquet: ``wx_station, row_idx, line``."""
    return spark.read.parquet(path)


def read_observations(spark: SparkSession, path: str, station: str | None = None) -> DataFrame:
    """Read headerless observation text files into ``wx_station, row_idx, line``.

    ``row_idx`` is the 0-based line number in file order.  It is built from the
    byte offset of each split (``_metadata.file_block_start``): lines are
    counted per split, running totals give each split's first line number, and
    the position inside the split is added.  Unlike
    ``monotonically_increasing_id`` this is dense and follows the file.
    ``wx_station`` is ``station`` or, when not given, the file name without
    its extension.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Within one split, monotonically_increasing_id follows the line order.
    in_block = raw.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_mid")) - 1
    )
    blocks = in_block.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = blocks.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    name = F.lit(station) if station is not None else F.regexp_replace("_file", r"\.[^.]*$", "")
    return in_block.join(offsets, ["_path", "_block"]).select(
        name.alias("wx_station"),
        (F.col("_offset") + F.col("_pos")).cast("long").alias("row_idx"),
        F.col("value").alias("line"),
    )


def weather_field(parts: Column, k: int) -> Column:
    """Field ``k`` (0-based) of a split line, trimmed and read as a double.

    Text such as ``M``, ``T`` or ``**``, an empty cell and a missing field all
    give null; so does the text ``NaN``.
    """
    return read_double(F.get(parts, k))


def parse_weather_lines(lines: DataFrame, width: int = WEATHER_WIDTH) -> DataFrame:
    """Typed observations: ``wx_station, row_idx, obs_date, f0 .. f{width-1}``.

    Every line is kept.  ``f{k}`` is field ``k`` as a double (null when it is
    not a number); ``obs_date`` is field 3 read as ``yyyyMMdd``.
    """
    split = lines.select("wx_station", "row_idx", "line", F.split("line", ",").alias("_parts"))
    fields = [weather_field(F.col("_parts"), k).alias(f"f{k}") for k in range(width)]
    typed = split.select("wx_station", "row_idx", "line", *fields)
    return typed.select(
        "wx_station",
        "row_idx",
        decode_numeric_date(F.col(f"f{DATE_FIELD}")).alias("obs_date"),
        "line",
        *[f"f{k}" for k in range(width)],
    )


def field_array(width: int = WEATHER_WIDTH) -> Column:
    """The ``f0 .. f{width-1}`` columns as one ``array<double>``."""
    return F.array(*[F.col(f"f{k}") for k in range(width)])


def read_daily_weather_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw daily weather text lines stored as Parquet: ``file_name, line_no, line``."""
    return spark.read.parquet(path)


def read_daily_weather_file(spark: SparkSession, path: str) -> DataFrame:
    """Read space-separated daily weather text files into ``file_name, line_no, line``.

    ``line_no`` is 1-based in file order (see ``read_observations`` for how the
    order is recovered).
    """
    obs = read_observations(spark, path)
    return obs.select(
        F.concat(F.col("wx_station"), F.lit(".txt")).alias("file_name"),
        (F.col("row_idx") + 1).alias("line_no"),
        "line",
    )


def parse_daily_weather_lines(lines: DataFrame) -> DataFrame:
    """Daily rows ``file_name, line_no, obs_date, temp_c, rain_mm`` from text lines.

    Each line holds three space-separated numbers in exponent form: the date as
    ``yyyyMMdd``, temperature and rain.  Blank lines are skipped; ``nan`` or
    unreadable numbers give null, and so does a date that is not a real date.
    """
    t = lines.filter(F.trim("line") != "").select(
        "file_name", "line_no", F.split(F.trim("line"), r"\s+").alias("_p")
    )
    return t.select(
        "file_name",
        "line_no",
        decode_numeric_date(read_double(F.get(F.col("_p"), 0))).alias("obs_date"),
        read_double(F.get(F.col("_p"), 1)).alias("temp_c"),
        read_double(F.get(F.col("_p"), 2)).alias("rain_mm"),
    )


def read_daily_weather(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather text files (space-separated date, temperature, rain) as dated rows."""
    return parse_daily_weather_lines(read_daily_weather_file(spark, path))
