"""Physical plans keep their shape: pruned scans, one exchange per aggregate, no trip-sized broadcast."""

import os
import re

import pytest

from ridedemand.operators import cleaning
from ridedemand.plans import model_reports, trip_reports
from ridedemand.streaming import trips as stream_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list:
    """Columns read by each Parquet scan, without expression ids."""
    return sorted(re.sub(r"#\d+L?", "", cols) for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan))


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_station_day_demand_reads_two_columns_and_shuffles_once(spark, sf001):
    plan = _plan(trip_reports.station_daily_demand(spark, sf001))
    assert _scans(plan) == ["start_time,start_station_id"]
    assert _exchanges(plan) == 1
    assert "partial_count" in plan


def test_net_flow_is_one_aggregate_over_both_sides(spark, sf001):
    plan = _plan(trip_reports.station_net_flow(spark, sf001))
    assert _exchanges(plan) == 1
    assert _scans(plan) == ["start_time,start_station_id", "stop_time,end_station_id"]


def test_weather_join_broadcasts_only_the_per_date_table(spark, sf001):
    plan = _plan(model_reports.demand_weather_daily(spark, sf001))
    assert "BroadcastHashJoin" in plan
    broadcast = plan.split("BroadcastExchange", 1)[1]
    assert "trip_records" not in broadcast.split("BroadcastExchange")[0]


def test_route_only_join_forms_no_pairs(spark, sf001):
    plan = _plan(model_reports.route_cluster_join_profile(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert os.path.exists(os.path.join(sf001, "trip_records.parquet"))


def test_quality_report_counts_lines_where_they_are_read(spark, sf001):
    plan = _plan(trip_reports.trip_quality_report(spark, sf001))
    assert "file_name,start_time,start_station_id" in _scans(plan)


@pytest.mark.parametrize("query", [model_reports.station_demand_forecast, model_reports.rain_spell_trips, trip_reports.station_directory])
def test_trips_are_counted_once_and_stored(spark, sf001, query):
    assert "start_time" not in _plan(query(spark, sf001))


def test_unique_lines_are_left_out_before_lines_are_compared(spark):
    lines = spark.range(5000).selectExpr("'f' AS file_name", *[f"cast(id + {i} AS string) AS {c}" for i, c in enumerate(cleaning.TRIP_FIELDS)])
    copied = lines.unionAll(lines.filter("start_time < '11'"))
    compared = cleaning.possible_repeats(copied, cleaning.TRIP_FIELDS)
    copies = lines.filter("start_time < '11'").count()
    assert 2 * copies <= compared.count() < 2 * copies + 100
    assert cleaning.repeated_trip_lines(copied).count() == copies


@pytest.mark.parametrize("query", [stream_trips.trip_stream_ingest, stream_trips.streaming_late_trips])
def test_streams_keep_no_trip_lines_in_memory(spark, sf001, monkeypatch, query):
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *a: kept.append(df.columns) or persist(df, *a))
    assert query(spark, sf001).count() > 0
    assert not any({"start_time", "start_ts"} & set(columns) for columns in kept)


def test_growth_reads_no_trips_after_its_counts(spark, sf001, monkeypatch):
    plans, ranked = [], model_reports.row_positions
    monkeypatch.setattr(model_reports, "row_positions", lambda df, *a, **k: plans.append(_plan(df)) or ranked(df, *a, **k))
    model_reports.neighbourhood_growth(spark, sf001)
    assert len(plans) == 1 and "start_time" not in plans[0]


def test_subtotals_repeat_no_row_of_a_bike(spark, sf001):
    expands = re.findall(r"Expand .*", _plan(trip_reports.demand_subtotals(spark, sf001)))
    assert expands and not any(re.search(r"\bbike#", line) for line in expands)
