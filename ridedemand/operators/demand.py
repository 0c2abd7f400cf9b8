"""Demand counts over typed trips (see ``ridedemand.sources.trips.typed_trips``).

Every operator is one declarative aggregate, so Spark combines partial counts
map-side before the shuffle and a station that starts a third of all trips
never lands whole in one task.  Calendar features are derived after grouping
where possible, so they are computed once per group instead of once per trip.
Distinct counts are written as two grouping steps (group by the distinct key
first), which keeps them partial-aggregatable.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedemand.functions.calendar import iso_week, iso_year, is_weekday
from ridedemand.operators.ordering import row_positions
from ridedemand.session import stored

#: Trips that one task sorts at a time for the subtotals.
TASK_ROWS = 1 << 18


def departures(trips: DataFrame) -> DataFrame:
    """Trips with a parsed start time and a start station id (the counted trips)."""
    return trips.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull())


def station_daily_demand(trips: DataFrame) -> DataFrame:
    """Departures per start station and start date, with ISO week and weekday flag.

    Days without trips have no row.
    """
    daily = (
        departures(trips)
        .groupBy(F.col("start_id").alias("station_id"), F.to_date("start_ts").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("demand"))
    )
    return daily.select(
        "station_id",
        "trip_date",
        iso_week("trip_date").alias("iso_week"),
        is_weekday("trip_date").alias("is_weekday"),
        "demand",
    )


def filter_station(df: DataFrame, station_id: int = 320, col: str = "station_id", drop: bool = True) -> DataFrame:
    """Keep one station's rows, dropping the key column by default."""
    out = df.filter(F.col(col) == F.lit(station_id))
    return out.drop(col) if drop else out


def route_weekly_demand(trips: DataFrame) -> DataFrame:
    """Trips per directed route and calendar year, month, ISO week and weekday flag.

    A trip counts when its start time and start station are known; a null end
    station forms its own route.  Weeks crossing a month boundary give two rows.
    """
    by_day = (
        departures(trips)
        .groupBy(
            F.col("start_id").alias("start_station_id"),
            F.col("end_id").alias("end_station_id"),
            F.to_date("start_ts").alias("d"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return by_day.groupBy(
        "start_station_id",
        "end_station_id",
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        iso_week("d").alias("iso_week"),
        is_weekday("d").alias("is_weekday"),
    ).agg(F.sum("n").alias("trips"))


def route_rows(trips: DataFrame) -> DataFrame:
    """Route-period rows for clustering: both station ids known."""
    return route_weekly_demand(trips.filter(F.col("end_id").isNotNull()))


def _months(spark: SparkSession) -> DataFrame:
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per month of year pooled over years; twelve rows, zero when empty."""
    spark = trips.sparkSession
    counts = (
        trips.filter(F.col("start_ts").isNotNull())
        .groupBy(F.month("start_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return _months(spark).join(counts, "month", "left").select(
        "month", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )


def average_monthly_demand(trips: DataFrame, divisors: dict | None = None) -> DataFrame:
    """Trips per month of year over the number of years in which that month has trips.

    ``divisors`` maps month to a fixed divisor instead (for example 3 for
    January-June and 4 for July-December when those counts of years are known).
    """
    spark = trips.sparkSession
    ym = (
        trips.filter(F.col("start_ts").isNotNull())
        .groupBy(F.year("start_ts").alias("y"), F.month("start_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_month = ym.groupBy("month").agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("years"))
    out = _months(spark).join(per_month, "month", "left").select(
        "month",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("years", F.lit(0)).cast("long").alias("years"),
    )
    if divisors is None:
        div = F.col("years").cast("double")
    else:
        div = F.lit(None).cast("double")
        for m, v in sorted(divisors.items()):
            div = F.when(F.col("month") == m, F.lit(float(v))).otherwise(div)
    return out.withColumn("avg_trips", F.try_divide(F.col("trips").cast("double"), div))


def station_total_demand(trips: DataFrame) -> DataFrame:
    """All departures per start station, whatever their time."""
    return (
        trips.filter(F.col("start_id").isNotNull())
        .groupBy(F.col("start_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def active_stations(totals: DataFrame, id_col: str = "station_id", demand_col: str = "demand") -> DataFrame:
    """Stations with demand, numbered 1..n in ascending id order.

    The input is one row per station, so the global ordering runs over the
    small station table, never over trips.
    """
    w = Window.orderBy(id_col)
    return (
        totals.filter(F.col(demand_col) > 0)
        .select(F.row_number().over(w).cast("int").alias("ordinal"), id_col, demand_col)
    )


def station_hourly_profile(trips: DataFrame) -> DataFrame:
    """Departures per start station and hour of day, with the number of active days."""
    per_day = (
        departures(trips)
        .groupBy(
            F.col("start_id").alias("station_id"),
            F.hour("start_ts").alias("hour"),
            F.to_date("start_ts").alias("d"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("station_id", "hour").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("days_active")
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and arrivals minus departures.

    Both sides are projected into one frame and counted by a single aggregate,
    so the job has one shuffle instead of two aggregates and a join.
    """
    dep = trips.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull()).select(
        F.col("start_id").alias("station_id"),
        F.to_date("start_ts").alias("flow_date"),
        F.lit(1).alias("dep"),
        F.lit(0).alias("arr"),
    )
    arr = trips.filter(F.col("stop_ts").isNotNull() & F.col("end_id").isNotNull()).select(
        F.col("end_id").alias("station_id"),
        F.to_date("stop_ts").alias("flow_date"),
        F.lit(0).alias("dep"),
        F.lit(1).alias("arr"),
    )
    flows = dep.unionByName(arr).groupBy("station_id", "flow_date").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    )
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per directed (start, end) pair with both ids known, whatever their time."""
    return (
        trips.filter(F.col("start_id").isNotNull() & F.col("end_id").isNotNull())
        .groupBy(F.col("start_id").alias("start_station_id"), F.col("end_id").alias("end_station_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def top_destinations(trips: DataFrame, k: int = 5) -> DataFrame:
    """For each start station its ``k`` most frequent end stations, with their share.

    The ranking window runs over the pair counts, so each window partition is
    one start station's distinct destinations, not its trips.
    """
    pairs = station_pair_counts(trips)
    by_start = Window.partitionBy("start_station_id")
    ranked = pairs.select(
        "*",
        F.row_number()
        .over(by_start.orderBy(F.col("trips").desc(), F.col("end_station_id")))
        .cast("int")
        .alias("rank"),
        F.sum("trips").over(by_start).alias("_all"),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "start_station_id",
        "rank",
        "end_station_id",
        "trips",
        (F.col("trips") / F.col("_all")).alias("share"),
    )


def station_weekly_demand(trips: DataFrame) -> DataFrame:
    """Departures per start station, ISO week-based year and ISO week."""
    daily = (
        departures(trips)
        .groupBy(F.col("start_id").alias("station_id"), F.to_date("start_ts").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy(
        "station_id", iso_year("d").alias("iso_year"), iso_week("d").alias("iso_week")
    ).agg(F.sum("n").alias("trips"))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per start station: trips, trips returning to the same station, and their share."""
    pairs = station_pair_counts(trips)
    out = pairs.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.sum("trips").alias("trips"),
        F.sum(F.when(F.col("start_station_id") == F.col("end_station_id"), F.col("trips")).otherwise(0))
        .cast("long")
        .alias("round_trips"),
    )
    return out.withColumn("share", F.col("round_trips") / F.col("trips"))


def route_symmetry(trips: DataFrame) -> DataFrame:
    """Per unordered station pair (a < b): trips a to b, b to a, and their imbalance."""
    pairs = station_pair_counts(trips).filter(F.col("start_station_id") != F.col("end_station_id"))
    a = F.least("start_station_id", "end_station_id")
    b = F.greatest("start_station_id", "end_station_id")
    out = pairs.groupBy(a.alias("station_a"), b.alias("station_b")).agg(
        F.sum(F.when(F.col("start_station_id") < F.col("end_station_id"), F.col("trips")).otherwise(0))
        .cast("long")
        .alias("a_to_b"),
        F.sum(F.when(F.col("start_station_id") > F.col("end_station_id"), F.col("trips")).otherwise(0))
        .cast("long")
        .alias("b_to_a"),
    )
    return out.withColumn(
        "imbalance",
        F.abs(F.col("a_to_b") - F.col("b_to_a")) / (F.col("a_to_b") + F.col("b_to_a")),
    )


def station_duration_stats(trips: DataFrame, long_trip_s: float = 86400.0) -> DataFrame:
    """Per start station: trips with a duration, mean, min and max seconds, and long trips."""
    return (
        trips.filter(F.col("start_id").isNotNull() & F.col("duration_s").isNotNull())
        .groupBy(F.col("start_id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("duration_s").alias("mean_s"),
            F.min("duration_s").alias("min_s"),
            F.max("duration_s").alias("max_s"),
            F.count_if(F.col("duration_s") > long_trip_s).alias("long_trips"),
        )
    )


def repair_birth_year(c, floor: int = 1900, shift: int = 100):
    """Years below ``floor`` get ``shift`` added once (1885 becomes 1985)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < floor, col + shift).otherwise(col)


def rider_profile(trips: DataFrame) -> DataFrame:
    """Trips by start year, user type and gender, with birth-year coverage and mean age."""
    t = trips.filter(F.col("start_ts").isNotNull()).select(
        F.year("start_ts").alias("year"),
        F.col("user_type_t").alias("user_type"),
        F.col("gender_int").alias("gender"),
        repair_birth_year("birth").alias("by"),
    )
    return t.groupBy("year", "user_type", "gender").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("by").alias("with_birth_year"),
        F.avg(F.col("year") - F.col("by")).alias("mean_age"),
    )


def bike_daily_usage(trips: DataFrame) -> DataFrame:
    """Per bike and start date: trips, riding seconds and distinct start stations."""
    per_station = (
        trips.filter(F.col("start_ts").isNotNull() & F.col("bike").isNotNull())
        .groupBy(F.col("bike").alias("bike_id"), F.to_date("start_ts").alias("trip_date"), F.col("start_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("duration_s").alias("s"))
    )
    return per_station.groupBy("bike_id", "trip_date").agg(
        F.sum("n").alias("trips"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("ride_s"),
        F.count("start_id").alias("stations"),
    )


def demand_subtotals(trips: DataFrame) -> DataFrame:
    """Trips and distinct bikes for every way to keep or pool station, year and month.

    All lines but header lines count.  A pooled column is null and marked in
    ``all_stations``, ``all_years`` or ``all_months``, which tells it from an
    unreadable value.  Trips are first counted per station, month and bike.
    For each way, a bike counts on the first of its rows with equal kept
    values; these marks can be summed, so only one row per station and month
    is repeated for the eight ways.
    """
    kept = ["station_id", "year", "month"]
    parts = trips.count() // TASK_ROWS + 1  # a task's memory stays the same however many trips there are
    lines = trips.filter(~F.col("is_header")).select(
        F.col("start_id").alias("station_id"), F.year("start_ts").alias("year"), F.month("start_ts").alias("month"), "bike"
    )
    rows = lines.repartition(parts, *kept, "bike").groupBy(*kept, "bike").agg(F.count(F.lit(1)).alias("n")).repartition(parts, "bike")
    # Bit w of ``firsts`` is the mark for way w.  Three sort orders serve all ways: each keeps the first columns of one.
    rows = rows.withColumn("firsts", F.lit(1 << 7))
    for order, lengths in ((kept, (0, 1, 2)), (["year", "month", "station_id"], (1, 2)), (["month", "station_id", "year"], (1, 2))):
        for n in lengths:
            way = sum(1 << kept.index(c) for c in order[:n])
            place = F.row_number().over(Window.partitionBy("bike", *order[:n]).orderBy(*order[n:]))
            rows = rows.withColumn("firsts", F.col("firsts") + F.when(place == 1, 1 << way).otherwise(0))
    first = lambda way: F.col("bike").isNotNull() & (F.col("firsts").bitwiseAND(1 << way) != 0)
    months = rows.groupBy(*kept).agg(F.sum("n").alias("n"), *[F.count_if(first(way)).alias(f"bikes{way}") for way in range(8)])
    ways = [[F.col(c) for i, c in enumerate(kept) if way >> i & 1] for way in range(8)]
    pooled = ("all_stations", "all_years", "all_months")
    totals = months.groupingSets(ways, *kept).agg(
        *[F.sum(c).alias(c) for c in ("n", *[f"bikes{way}" for way in range(8)])], *[F.grouping(c).cast("boolean").alias(a) for c, a in zip(kept, pooled)]
    )
    way = sum((F.when(F.col(a), 0).otherwise(1 << i) for i, a in enumerate(pooled)), F.lit(0))
    return totals.select(*kept, *pooled, F.col("n").alias("trips"), F.get(F.array(*[f"bikes{w}" for w in range(8)]), way).alias("bikes"))


def trip_duration_ranks(trips: DataFrame) -> DataFrame:
    """Every counted departure with a finite duration, in the order of all durations, longest first.

    ``row_no`` numbers the trips from 1; equal durations share
    ``duration_rank`` (1 + the number of longer trips) and ``percentile`` (the
    share of trips that are no longer).
    """
    rows = departures(trips).filter(F.abs("duration_s") < float("inf")).select(
        "duration_s", F.col("start_id").alias("station_id"), "start_ts", F.col("bike").alias("bike_id")
    )
    order = [F.col("duration_s").desc(), "start_ts", "station_id", F.col("bike_id").asc_nulls_first()]
    placed = row_positions(rows, order)
    ranks = placed.groupBy("duration_s").agg(F.min("position").alias("longer"))
    total = placed.agg(F.count(F.lit(1)).alias("total"))
    return placed.join(ranks, "duration_s").join(F.broadcast(total)).select(
        (F.col("position") + 1).alias("row_no"), (F.col("longer") + 1).alias("duration_rank"),
        ((F.col("total") - F.col("longer")) / F.col("total")).alias("percentile"), "duration_s", "station_id", "start_ts", "bike_id",
    )


def weekday_weekend_ratio(daily: DataFrame) -> DataFrame:
    """Per station, mean daily departures on weekdays against weekend days.

    ``daily`` is ``station_daily_demand`` output.
    """
    wd = F.col("is_weekday") == 1
    out = daily.groupBy("station_id").agg(
        F.count_if(wd).alias("weekday_days"),
        F.count_if(~wd).alias("weekend_days"),
        F.avg(F.when(wd, F.col("demand"))).alias("weekday_mean"),
        F.avg(F.when(~wd, F.col("demand"))).alias("weekend_mean"),
    )
    return out.withColumn("ratio", F.try_divide("weekday_mean", "weekend_mean"))


def hot_station_daily_profile(trips: DataFrame, station_id: int = 320) -> DataFrame:
    """Departures, arrivals, mean duration and distinct bikes per day for one station."""
    dep = trips.filter((F.col("start_id") == station_id) & F.col("start_ts").isNotNull()).select(
        F.to_date("start_ts").alias("trip_date"),
        F.lit(1).alias("dep"),
        F.lit(0).alias("arr"),
        F.col("duration_s"),
        F.col("bike"),
    )
    arr = trips.filter((F.col("end_id") == station_id) & F.col("stop_ts").isNotNull()).select(
        F.to_date("stop_ts").alias("trip_date"),
        F.lit(0).alias("dep"),
        F.lit(1).alias("arr"),
        F.lit(None).cast("double").alias("duration_s"),
        F.lit(None).cast("int").alias("bike"),
    )
    per_bike = dep.unionByName(arr).groupBy("trip_date", "bike").agg(
        F.sum("dep").alias("d"),
        F.sum("arr").alias("a"),
        F.sum("duration_s").alias("s"),
        F.count("duration_s").alias("ns"),
    )
    out = per_bike.groupBy("trip_date").agg(
        F.sum("d").cast("long").alias("departures"),
        F.sum("a").cast("long").alias("arrivals"),
        F.try_divide(F.sum("s"), F.sum("ns")).alias("mean_duration_s"),
        F.count(F.when(F.col("d") > 0, F.col("bike"))).alias("bikes"),
    )
    return out


def station_directory(trips: DataFrame) -> DataFrame:
    """One entry per station id: latest name, usual coordinates, first and last use.

    Each trip gives two sightings (its start and its end station) dated by the
    trip's start; both come out of one pass over the trips.  Coordinates of 0
    count as unknown.  Sightings are first collapsed per (station, name,
    coordinates), which is small and stored, and the entry is built from that.
    """
    def _coord(c):
        return F.when(F.col(c) != 0, F.col(c))

    def sighting(prefix):
        return F.struct(
            F.col(f"{prefix}_id").alias("station_id"),
            F.col(f"{prefix}_name").alias("name"),
            _coord(f"{prefix}_lat_d").alias("lat"),
            _coord(f"{prefix}_lon_d").alias("lon"),
        )

    seen = trips.filter(~F.col("is_header") & F.col("start_ts").isNotNull()).select(
        F.col("start_ts").alias("ts"), F.inline(F.array(sighting("start"), sighting("end")))
    ).filter(F.col("station_id").isNotNull())
    grouped = seen.groupBy("station_id", "name", "lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    grouped = stored(grouped, "station-sightings")
    ids = grouped.groupBy("station_id").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.max(F.when(F.col("name").isNotNull(), F.struct("last", "name"))).getField("name").alias("name"),
        F.count_distinct("name").alias("names"),
    )
    pairs = (
        grouped.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("station_id", "lat", "lon")
        .agg(F.sum("n").alias("n"))
        .groupBy("station_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "lat", "lon")).alias("p"))
    )
    return ids.join(pairs, "station_id", "left").select(
        "station_id",
        "name",
        F.col("names").cast("long").alias("names"),
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        "first_seen",
        "last_seen",
    )
