"""Trip demand reports over a data folder holding ``trip_records.parquet``.

Each function takes ``(spark, data_dir)``, reads the raw trip lines, types them
with built-in expressions and returns the report as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.operators import bikes, cleaning, demand
from ridedemand.session import data_path
from ridedemand.sources.trips import read_trip_records, typed_trips


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_records(spark, data_path(data_dir, "trip_records"))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_trips(_raw(spark, data_dir))


def station_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start station and day, with ISO week and weekday flag."""
    return demand.station_daily_demand(_trips(spark, data_dir))


def route_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per directed route, calendar year, month, ISO week and weekday flag."""
    return demand.route_weekly_demand(_trips(spark, data_dir))


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month of year over all years; twelve rows."""
    return demand.monthly_trip_counts(_trips(spark, data_dir))


def average_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month of year divided by the years in which that month has trips."""
    return demand.average_monthly_demand(_trips(spark, data_dir))


def station_total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departures per start station."""
    return demand.station_total_demand(_trips(spark, data_dir))


def station_demand_features(spark: SparkSession, data_dir: str, station_id: int = 320) -> DataFrame:
    """Model rows of one station: a row per day with departures, features and label."""
    daily = demand.filter_station(demand.station_daily_demand(_trips(spark, data_dir)), station_id)
    return daily.select("trip_date", "iso_week", "is_weekday", F.col("demand").cast("double").alias("label"))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start station and hour of day, with active days."""
    return demand.station_hourly_profile(_trips(spark, data_dir))


def demand_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and bikes by station, year and month, with all subtotals."""
    return demand.demand_subtotals(_trips(spark, data_dir))


def trip_duration_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's place in the city-wide order of durations."""
    return demand.trip_duration_ranks(_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of bikes between stations without a trip."""
    return bikes.bike_relocations(_trips(spark, data_dir))


def station_bike_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes standing at each station every midnight, beside the day's departures."""
    return bikes.station_bike_stock(_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: departures, arrivals and net inflow."""
    return demand.station_net_flow(_trips(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent end stations of each start station."""
    return demand.top_destinations(_trips(spark, data_dir), 5)


def station_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start station and ISO year-week."""
    return demand.station_weekly_demand(_trips(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station, trips and the share that return to it."""
    return demand.round_trip_share(_trips(spark, data_dir))


def route_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unordered station pair, trips in each direction and their imbalance."""
    return demand.route_symmetry(_trips(spark, data_dir))


def station_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip duration statistics per start station."""
    return demand.station_duration_stats(_trips(spark, data_dir))


def rider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by year, user type and gender, with birth-year coverage and mean age."""
    return demand.rider_profile(_trips(spark, data_dir))


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike and day: trips, riding seconds and distinct start stations."""
    return demand.bike_daily_usage(_trips(spark, data_dir))


def weekday_weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, mean daily departures on weekdays against weekends."""
    return demand.weekday_weekend_ratio(demand.station_daily_demand(_trips(spark, data_dir)))


def hot_station_daily_profile(spark: SparkSession, data_dir: str, station_id: int = 320) -> DataFrame:
    """Departures, arrivals, mean duration and distinct bikes per day for one station."""
    return demand.hot_station_daily_profile(_trips(spark, data_dir), station_id)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station id: latest name, usual coordinates and first and last use."""
    return demand.station_directory(_trips(spark, data_dir))


def demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start station numbered in id order, for the demand charts.

    The monthly series of the same charts are ``monthly_trip_counts`` and
    ``average_monthly_demand``; ``demand_report_series`` returns all three.
    """
    totals = demand.station_total_demand(_trips(spark, data_dir)).withColumnRenamed("trips", "demand")
    return demand.active_stations(totals)


def demand_report_series(spark: SparkSession, data_dir: str) -> dict:
    """The three chart series: stations by ordinal, monthly counts, monthly averages."""
    trips = _trips(spark, data_dir)
    totals = demand.station_total_demand(trips).withColumnRenamed("trips", "demand")
    return {
        "stations": demand.active_stations(totals),
        "monthly": demand.monthly_trip_counts(trips),
        "monthly_average": demand.average_monthly_demand(trips),
    }


def trip_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip line's parsed start and its calendar parts."""
    return cleaning.trip_calendar_parts(_raw(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file, counts of lines by quality problem."""
    return cleaning.trip_quality_report(_raw(spark, data_dir))


def birth_year_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw birth-year text: the year read, the repaired year and the lines."""
    return cleaning.birth_year_repair(_raw(spark, data_dir))


def repeated_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines occurring more than once, with their copy count."""
    return cleaning.repeated_trip_lines(_raw(spark, data_dir))


def late_filed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips filed in a monthly file later than their start month."""
    return cleaning.late_filed_trips(_raw(spark, data_dir))


def trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trips table: usable lines, header lines never kept."""
    return cleaning.typed_trip_table(_raw(spark, data_dir))


def run_trip_ingest(spark: SparkSession, trips_path: str, out_dir: str) -> dict:
    """Standalone load: typed trips partitioned by year and month, quarantined lines
    with their reason, and header lines dropped per file, all written under ``out_dir``."""
    import os

    raw = read_trip_records(spark, trips_path)
    paths = {n: os.path.join(out_dir, n) for n in ("trips", "quarantine", "header_lines")}
    cleaning.typed_trip_table(raw).write.mode("overwrite").partitionBy("year", "month").parquet(paths["trips"])
    cleaning.quarantined_trip_lines(raw).write.mode("overwrite").parquet(paths["quarantine"])
    cleaning.header_lines_per_file(raw).write.mode("overwrite").parquet(paths["header_lines"])
    return {n: spark.read.parquet(p) for n, p in paths.items()}
