"""Trips against single weather readings: the reading at a trip's start, and trips during spells of rain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.functions.calendar import reading_time, wall_micros
from ridedemand.functions.codes import FILL_CODES
from ridedemand.operators.demand import departures
from ridedemand.operators.series import BUCKET_ROWS, fill_gaps, running_sums
from ridedemand.operators.weather import fill_sentinel
from ridedemand.session import stored
from ridedemand.sources.weather import RAIN_FIELD, TEMP_FIELD, TIME_FIELD

MINUTE = 60_000_000


def weather_readings(obs: DataFrame, bucket_size: int = BUCKET_ROWS) -> DataFrame:
    """Lines with a valid date and time: ``wx_station, row_idx, read_at, temp_c`` (gaps filled over all lines), ``rain_mm``."""
    w = obs.select(
        "wx_station", "row_idx", reading_time("obs_date", f"f{TIME_FIELD}").alias("read_at"),
        F.col(f"f{TEMP_FIELD}").alias("temp_c"), F.col(f"f{RAIN_FIELD}").alias("rain_mm"),
    )
    filled = fill_gaps(w, ["temp_c"], "row_idx", ("wx_station",), FILL_CODES, "halving", bucket_size)
    return fill_sentinel(filled, "rain_mm").filter(F.col("read_at").isNotNull())


def _hour(ts: str):
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def hourly_readings(readings: DataFrame, max_age_h: int = 24) -> DataFrame:
    """Per clock hour, the readings that a moment in it may need: ``hour, seen``.

    Readings fall on whole minutes, so of each minute only the one that wins
    (the greatest station, then the greatest line) is kept: at most 60 in an
    hour, however many stations there are.  The newest reading of earlier
    hours is carried in.  The table is bounded by the calendar.
    """
    reading = F.struct("read_at", "wx_station", "row_idx", "temp_c", "rain_mm")
    minutes = readings.groupBy("read_at").agg(F.max(reading).alias("r")).withColumn("hour", _hour("read_at"))
    hours = minutes.groupBy("hour").agg(F.collect_list("r").alias("own"), F.max("r").alias("last"))
    later = F.sequence(F.lit(0), F.lit(max_age_h))
    spread = hours.select(
        F.explode(later).alias("k"), "hour", F.when(F.col("k") == 0, F.col("own")).alias("own"), F.when(F.col("k") > 0, F.col("last")).alias("last")
    )
    return spread.groupBy((F.col("hour") + F.col("k")).alias("hour")).agg(
        F.concat(F.flatten(F.collect_list("own")), F.array_compact(F.array(F.max("last")))).alias("seen")
    )


def trip_weather_at_start(trips: DataFrame, readings: DataFrame, max_age_h: int = 24) -> DataFrame:
    """Each counted trip with the latest reading of any station at or before its start, at most ``max_age_h`` hours old.

    The search needs no common key: a trip meets its own clock hour's few
    readings only.  One row for each trip; the reading is null if there is
    none.
    """
    t = departures(trips).select(F.col("start_id").alias("station_id"), "start_ts", _hour("start_ts").alias("hour"))
    joined = t.join(hourly_readings(readings, max_age_h), "hour", "left")
    oldest = F.col("start_ts") - F.expr(f"INTERVAL {max_age_h} HOURS")
    seen = F.filter("seen", lambda r: (r["read_at"] <= F.col("start_ts")) & (r["read_at"] >= oldest))
    return joined.withColumn("r", F.array_max(seen)).select(
        "station_id", "start_ts", "r.read_at", "r.wx_station", "r.temp_c", "r.rain_mm"
    )


def rain_spells(readings: DataFrame, max_hours: int = 3) -> DataFrame:
    """Spells of rain per weather station: ``wx_station, spell_start, spell_end``.

    A reading time with any rain covers the span to the station's next
    reading, at most ``max_hours``; spans that touch are one spell.  The
    windows run over a station's distinct reading minutes.
    """
    w = Window.partitionBy("wx_station").orderBy("read_at")
    times = readings.groupBy("wx_station", "read_at").agg(F.coalesce(F.max("rain_mm") > 0, F.lit(False)).alias("wet"))
    limit = F.col("read_at") + F.expr(f"INTERVAL {max_hours} HOURS")
    spans = times.withColumn("until", F.least(F.lead("read_at").over(w), limit)).filter("wet")
    begins = F.coalesce(F.lag("until").over(w) < F.col("read_at"), F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(w))
    return numbered.groupBy("wx_station", "spell").agg(F.min("read_at").alias("spell_start"), F.max("until").alias("spell_end")).drop("spell")


def rain_spell_trips(trips: DataFrame, spells: DataFrame) -> DataFrame:
    """Per spell: trips ``caught`` on the way, trips ``begun`` in it, and ``ride_s``, the seconds all of them rode in it.

    Spells begin and end on whole minutes, and what is asked follows from
    three running totals at those minutes: trips started, trips on the way,
    and time ridden so far.  No trip is joined to a spell, so the work does
    not grow with the number of weather stations.  The totals have a row for
    each minute of the calendar at most; they and the spells are stored, so
    trips and readings are read once.
    """
    spells = stored(spells, "rain-spells")
    t = departures(trips).filter(F.col("stop_ts") > F.col("start_ts"))
    start, stop = wall_micros("start_ts"), wall_micros("stop_ts")
    began, ended = F.floor(start / MINUTE) + 1, F.ceil(stop / MINUTE)  # the first whole minute after the start, from the stop on
    row = lambda minute, started, riding, ridden: F.struct(
        minute.cast("long").alias("minute"), F.lit(started).cast("long").alias("started"), F.lit(riding).cast("long").alias("riding"), ridden.cast("long").alias("ridden")
    )
    # ridden: micros up to that minute; after it, everyone on the way adds 60 seconds a minute.
    events = t.select(F.inline(F.array(row(began, 1, 1, began * MINUTE - start), row(ended, 0, -1, stop - ended * MINUTE))))
    minute = lambda c: F.floor(wall_micros(c) / MINUTE).cast("long")
    asked = spells.select(F.explode(F.array(minute("spell_start"), minute("spell_end"))).alias("minute")).select("minute", *[F.lit(0).cast("long").alias(c) for c in ("started", "riding", "ridden")])
    totals = events.unionByName(asked).groupBy("minute").agg(*[F.sum(c).alias(c) for c in ("started", "riding", "ridden")])
    totals = stored(totals, "trip-minutes")
    totals = running_sums(totals.withColumn("weighted", F.col("riding") * F.col("minute")), ["started", "riding", "ridden", "weighted"], "minute")
    until = (F.col("riding") * F.col("minute") - F.col("weighted")) * 60 + F.col("ridden") / 1_000_000
    totals = totals.select("minute", "started", "riding", until.alias("seconds"))
    at = lambda name: totals.select(*[F.col(c).alias(f"{name}_{c}") for c in totals.columns])
    joined = spells.join(at("a"), minute("spell_start") == F.col("a_minute")).join(at("b"), minute("spell_end") == F.col("b_minute"))
    return joined.select(
        "wx_station", "spell_start", "spell_end", F.col("a_riding").alias("caught"), (F.col("b_started") - F.col("a_started")).alias("begun"),
        (F.col("b_seconds") - F.col("a_seconds")).alias("ride_s"),
    )
