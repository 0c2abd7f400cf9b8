"""Queries without reference SQL run over the odd tables (nulls, repeats, repeated keys) and keep their laws."""

import os

import pytest
from pyspark.sql import functions as F

from ridedemand.plans import model_reports, weather_reports
from ridedemand.streaming import merges
from ridedemand.streaming import trips as stream_trips


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize(
    "fn",
    [
        weather_reports.weather_clean_matrix,
        weather_reports.weather_correlation,
        weather_reports.weather_singular_values,
        weather_reports.weather_svd_vectors,
        weather_reports.daily_weather_reference_runs,
        weather_reports.daily_weather_export,
        weather_reports.daily_weather_singular_values,
        model_reports.glm_weather_comparison,
        model_reports.approx_distinct_bikes,
        model_reports.approx_duration_quantiles,
        model_reports.approx_monthly_demand_sample,
        model_reports.neighbourhood_growth,
        model_reports.station_demand_forecast,
        stream_trips.streaming_trip_dedup,
        stream_trips.streaming_late_trips,
    ],
    ids=lambda f: f.__name__,
)
def test_runs_on_odd_tables(spark, odd, fn):
    fn(spark, odd).write.format("noop").mode("overwrite").save()


def test_route_clusters_cover_every_row(spark, odd):
    prof = model_reports.route_cluster_profile(spark, odd).collect()
    routes = model_reports._routes(spark, odd).count()
    assert 1 <= len(prof) <= 5 and sum(r.routes for r in prof) == routes
    centres = [r.centre_trips for r in prof]
    assert centres == sorted(centres)


def test_late_trip_split_counts_every_trip(spark, odd):
    late = stream_trips.streaming_late_trips(spark, odd)
    total = late.agg(F.sum(F.col("on_time_trips") + F.col("late_trips"))).first()[0]
    batch = merges.station_daily_demand_merge(spark, odd).agg(F.sum("demand")).first()[0]
    assert total == batch
