"""Trip-line quality: header lines, repeated lines, late filing, birth years.

Repeated-line detection shuffles a hash of each line first and then only the
lines whose hash was found twice, which are grouped by all fields.  Spark's
partial aggregation collapses copies map-side, so even a line copied millions
of times is reduced to one partial count per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.calendar import iso_week, is_weekday, parse_trip_time
from ridedemand.functions.numbers import is_header_line, read_number_int
from ridedemand.operators.demand import repair_birth_year
from ridedemand.sources.trips import TRIP_FIELDS, typed_trips


def file_month(file_name: Column | str = "file_name") -> Column:
    """First day of the ``yyyyMM`` month at the start of a trip file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    ym = F.regexp_extract(c, r"^(\d{4})(\d{2})", 0)
    y = F.regexp_extract(c, r"^(\d{4})(\d{2})", 1).try_cast("int")
    m = F.regexp_extract(c, r"^(\d{4})(\d{2})", 2).try_cast("int")
    ts = F.try_make_timestamp_ntz(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(ym != "", ts.cast("date"))


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def possible_repeats(lines: DataFrame, cols) -> DataFrame:
    """Every line that equals another one in ``cols``, and a few more that only seem to.

    Hashes found twice are marked in a table of 64-bit words, at most 2^20 of
    them whatever the input, which is broadcast.  Lines of other hashes are
    unique and are left out without a shuffle.
    """
    hashed = lines.withColumn("_hash", F.xxhash64(*cols))
    word, bit = F.shiftrightunsigned("_hash", 44), F.expr("shiftleft(1L, cast(_hash & 63 AS int))")
    twice = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marks = twice.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = hashed.join(F.broadcast(marks), word == F.col("_word")).filter(F.col("_bits").bitwiseAND(bit) != 0)
    return marked.select(*lines.columns)


def repeated_trip_lines(raw: DataFrame) -> DataFrame:
    """Trip lines found two or more times anywhere (all 15 fields, nulls equal)."""
    lines = raw.filter(~is_header_line("start_time"))
    return (
        possible_repeats(lines, TRIP_FIELDS).groupBy(*TRIP_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def late_filed_trips(raw: DataFrame) -> DataFrame:
    """Lines filed in a monthly file later than the month in which the trip started."""
    t = raw.select(
        "file_name",
        file_month("file_name").alias("file_month"),
        parse_trip_time("start_time").alias("start_ts"),
        F.trim("start_station_id").try_cast("int").alias("start_station_id"),
    )
    late = t.filter(F.col("start_ts").isNotNull() & (F.col("start_ts") < F.col("file_month")))
    return late.select(
        "file_name",
        "file_month",
        "start_ts",
        "start_station_id",
        (_month_index(F.col("file_month")) - _month_index(F.col("start_ts"))).cast("int").alias("months_late"),
    )


def trip_quality_report(raw: DataFrame) -> DataFrame:
    """Per trip file: lines, header lines, unusable starts and stations, repeats, late lines.

    Lines are checked and counted where they are read, so a file's counts are
    all that is shuffled; only lines that may be repeated are compared in full.
    """
    t = raw.select(
        "file_name",
        is_header_line("start_time").alias("hdr"),
        parse_trip_time("start_time").alias("ts"),
        F.trim("start_station_id").try_cast("int").alias("sid"),
        file_month("file_name").alias("fm"),
    )
    hdr = F.col("hdr")
    checked = t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(hdr).alias("header_lines"),
        F.count_if(~hdr & F.col("ts").isNull()).alias("bad_start"),
        F.count_if(~hdr & F.col("sid").isNull()).alias("no_station"),
        F.lit(0).cast("long").alias("repeated"),
        F.count_if(_month_index(F.col("ts")) < _month_index(F.col("fm"))).alias("late"),
    )
    cols = ["file_name", *TRIP_FIELDS]
    copies = possible_repeats(raw, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    counts = [c for c in checked.columns if c != "file_name"]
    repeats = copies.select("file_name", *[(F.col("c") - 1 if c == "repeated" else F.lit(0).cast("long")).alias(c) for c in counts])
    return checked.unionByName(repeats).groupBy("file_name").agg(*[F.sum(c).alias(c) for c in counts])


def birth_year_repair(raw: DataFrame, floor: int = 1900, shift: int = 100) -> DataFrame:
    """Per distinct raw birth-year text: the year read, the repaired year and its lines."""
    lines = raw.filter(~is_header_line("start_time"))
    per_text = lines.groupBy(F.col("birth_year").alias("raw_birth_year")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    year = read_number_int("raw_birth_year")
    return per_text.select(
        "raw_birth_year",
        year.alias("birth_year"),
        repair_birth_year(year, floor, shift).cast("int").alias("repaired"),
        "lines",
    )


# Typed trip columns in file order; a line is complete when none is null.
_TYPED_FIELDS = (
    "duration_s",
    "start_ts",
    "stop_ts",
    "start_id",
    "start_name",
    "start_lat_d",
    "start_lon_d",
    "end_id",
    "end_name",
    "end_lat_d",
    "end_lon_d",
    "bike",
    "user_type_t",
    "birth",
    "gender_i",
)


def _complete(cols=_TYPED_FIELDS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def birth_year_fill_value(trips: DataFrame, complete_rows: bool = True) -> DataFrame:
    """One row: complete lines, their mean repaired birth year and the fill value.

    The fill value truncates the mean toward zero, as an integer column does.
    With ``complete_rows=False`` every known birth year counts.
    """
    t = trips.filter(F.col("start_ts").isNotNull()).withColumn("rep", repair_birth_year("birth"))
    cond = _complete() if complete_rows else F.col("rep").isNotNull()
    return t.agg(
        F.count_if(cond).alias("complete_lines"),
        F.avg(F.when(cond, F.col("rep"))).alias("mean_birth_year"),
        F.count_if(F.col("birth").isNull()).alias("filled_lines"),
    ).select(
        "complete_lines",
        "mean_birth_year",
        F.col("mean_birth_year").try_cast("int").alias("fill_value"),
        "filled_lines",
    )


def impute_birth_year(trips: DataFrame, fill_value: int | None) -> DataFrame:
    """Trips with a start, birth years repaired and nulls replaced by ``fill_value``.

    ``fill_value`` is the scalar from ``birth_year_fill_value``; it enters the
    plan as a literal.
    """
    fill = F.lit(fill_value).cast("int")
    return trips.filter(F.col("start_ts").isNotNull()).withColumn(
        "birth", F.coalesce(repair_birth_year("birth"), fill).cast("int")
    )


def trip_calendar_parts(raw: DataFrame) -> DataFrame:
    """Each line's raw start text, parsed start and its calendar parts."""
    t = raw.select("file_name", F.col("start_time").alias("start_raw"),
                   parse_trip_time("start_time").alias("start_ts"))
    ts = F.col("start_ts")
    return t.select(
        "file_name",
        "start_raw",
        "start_ts",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        iso_week(ts).alias("iso_week"),
        is_weekday(ts).alias("is_weekday"),
    )


def typed_trip_table(raw: DataFrame) -> DataFrame:
    """The typed trips table: usable lines only, columns named as in the files.

    A line is usable when its start time and start station id are known.
    Header lines never are.  ``year`` and ``month`` are of the start.
    """
    t = typed_trips(raw)
    ok = t.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull())
    return ok.select(
        "file_name",
        F.col("duration_s").alias("trip_duration"),
        F.col("start_ts").alias("start_time"),
        F.col("stop_ts").alias("stop_time"),
        F.col("start_id").alias("start_station_id"),
        F.col("start_name").alias("start_station_name"),
        F.col("start_lat_d").alias("start_lat"),
        F.col("start_lon_d").alias("start_lon"),
        F.col("end_id").alias("end_station_id"),
        F.col("end_name").alias("end_station_name"),
        F.col("end_lat_d").alias("end_lat"),
        F.col("end_lon_d").alias("end_lon"),
        F.col("bike").alias("bike_id"),
        F.col("user_type_t").alias("user_type"),
        F.col("birth").alias("birth_year"),
        F.col("gender_i").alias("gender"),
        F.year("start_ts").alias("year"),
        F.month("start_ts").alias("month"),
    )


def quarantined_trip_lines(raw: DataFrame) -> DataFrame:
    """Non-header lines that cannot be loaded, with the reason."""
    t = raw.select(
        "*",
        is_header_line("start_time").alias("_hdr"),
        parse_trip_time("start_time").alias("_ts"),
        F.trim("start_station_id").try_cast("int").alias("_sid"),
    )
    reason = F.when(F.col("_ts").isNull(), F.lit("bad_start")).when(F.col("_sid").isNull(), F.lit("no_station"))
    return t.filter(~F.col("_hdr") & reason.isNotNull()).select(
        "file_name", *TRIP_FIELDS, reason.alias("reason")
    )


def header_lines_per_file(raw: DataFrame) -> DataFrame:
    """Header lines dropped, per trip file."""
    return raw.groupBy("file_name").agg(F.count_if(is_header_line("start_time")).alias("header_lines"))


def impute_mean(df: DataFrame, col: str, complete_rows: bool = True) -> DataFrame:
    """Fill nulls of ``col`` with its mean, cast to the column's type (an int mean truncates).

    With ``complete_rows`` the mean is over rows without any null field, else
    over all non-null values.  The mean is one aggregate, fetched as a scalar.
    """
    base = df.na.drop() if complete_rows else df.filter(F.col(col).isNotNull())
    mean = base.agg(F.avg(col)).first()[0]
    dtype = df.schema[col].dataType
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(mean).try_cast(dtype)))
