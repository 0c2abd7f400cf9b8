"""Approximate and sampled trip reports.

Distinct counts use mergeable HLL sketches (exact for small sets, about 1%
error at lgConfigK 14 beyond them); quantiles use Spark's Greenwald-Khanna
``percentile_approx``, which returns actual data values.  Both are partial
aggregates, so a hot station never needs its rows in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.demand import station_pair_counts


def approx_distinct_bikes(trips: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct bikes leaving each station per calendar month."""
    t = trips.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull() & F.col("bike_int").isNotNull())
    return t.groupBy(
        F.col("start_id").alias("station_id"), F.year("start_ts").alias("year"), F.month("start_ts").alias("month")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("bike_int", lg_config_k)).alias("bikes"))


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start station: trips, and approximate median, 90th and 99th percentile duration.

    Station ids and durations are read as numbers through double here.
    """
    t = trips.filter(F.col("start_id_num").isNotNull() & F.col("duration_s").isNotNull())
    q = t.groupBy(F.col("start_id_num").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "station_id", "trips", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")
    )


def top_routes(trips: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest directed routes.

    Counts are exact: the pair aggregate combines map-side, and the final
    top-k is Spark's per-partition take-ordered, so no task sees all routes.
    """
    pairs = station_pair_counts(trips)
    return pairs.orderBy(F.col("trips").desc(), "start_station_id", "end_station_id").limit(k)


def sampled_monthly_demand(trips: DataFrame, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    """Monthly departures per station estimated from a Bernoulli sample of lines."""
    t = trips.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull())
    s = t.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = round(1.0 / fraction)
    return s.groupBy(
        F.col("start_id").alias("station_id"), F.year("start_ts").alias("year"), F.month("start_ts").alias("month")
    ).agg((F.count(F.lit(1)) * F.lit(scale)).cast("long").alias("trips_est"))
