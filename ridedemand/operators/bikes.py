"""What happens to bikes between trips: moves without a rider, and where they stand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.demand import departures
from ridedemand.operators.series import adjacent_row

# The order of a bike's trips; nulls first.
TRIP_ORDER = ("start_ts", "stop_ts", "start_id", "end_id")

# A bike that nobody has taken for so long counts as gone.
STANDING_DAYS = 30


def bike_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips with a known bike and start: ``bike_id``, the columns of ``TRIP_ORDER`` and the start's ``month``.

    Lines that repeat a trip, also in another file, are dropped where the
    bike's month is brought together, which the chains below need anyway.
    """
    t = trips.filter(F.col("bike").isNotNull() & F.col("start_ts").isNotNull())
    t = t.select(F.col("bike").alias("bike_id"), (F.year("start_ts") * 12 + F.month("start_ts")).alias("month"), *TRIP_ORDER)
    return t.repartition("bike_id", "month").distinct()


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the later one starts elsewhere than the earlier one ended."""
    chain = adjacent_row(bike_trips(trips), ["end_id", "stop_ts"], TRIP_ORDER, ["bike_id"], F.col("month"))
    return chain.filter(F.col("prev_end_id") != F.col("start_id")).select(
        "bike_id", F.col("prev_end_id").alias("from_station_id"), F.col("start_id").alias("to_station_id"),
        F.col("prev_stop_ts").alias("left_at"), F.col("start_ts").alias("found_at"),
    )


def standing_bikes(trips: DataFrame, days: int = STANDING_DAYS) -> DataFrame:
    """Bikes that stand at a station at 00:00, per ``station_id`` and ``stock_date``.

    A bike stands where its trip ended until its next trip starts, and for at
    most ``days`` days.
    """
    chain = adjacent_row(bike_trips(trips), ["start_ts"], TRIP_ORDER, ["bike_id"], F.col("month"), after=True, prefix="next_")
    limit = F.col("stop_ts") + F.expr(f"INTERVAL {days} DAYS")
    stays = chain.filter(F.col("end_id").isNotNull() & (F.col("stop_ts") >= F.col("start_ts"))).select(
        F.col("end_id").alias("station_id"), "stop_ts", F.least("next_start_ts", limit).alias("until")
    )
    stays = stays.filter(F.col("until") > F.col("stop_ts"))
    midnight = lambda c: F.to_date(c).cast("timestamp_ntz")
    first = F.when(midnight("stop_ts") == F.col("stop_ts"), F.to_date("stop_ts")).otherwise(F.date_add(F.to_date("stop_ts"), 1))
    last = F.when(midnight("until") == F.col("until"), F.date_sub(F.to_date("until"), 1)).otherwise(F.to_date("until"))
    nights = stays.select("station_id", first.alias("first"), last.alias("last")).filter(F.col("first") <= F.col("last"))
    nights = nights.select("station_id", F.explode(F.sequence("first", "last")).alias("stock_date"))
    return nights.groupBy("station_id", "stock_date").agg(F.count(F.lit(1)).alias("bikes"))


def station_bike_stock(trips: DataFrame, days: int = STANDING_DAYS) -> DataFrame:
    """Bikes at each station every midnight beside that day's departures, up to the newest counted start."""
    daily = departures(trips).groupBy(F.col("start_id").alias("station_id"), F.to_date("start_ts").alias("stock_date")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    newest = departures(trips).agg(F.max(F.to_date("start_ts")).alias("newest"))
    both = standing_bikes(trips, days).join(F.broadcast(newest)).filter(F.col("stock_date") <= F.col("newest")).select(
        "station_id", "stock_date", "bikes", F.lit(0).cast("long").alias("departures")
    ).unionByName(daily.withColumn("bikes", F.lit(0).cast("long")))
    return both.groupBy("station_id", "stock_date").agg(F.sum("bikes").alias("bikes"), F.sum("departures").alias("departures"))
