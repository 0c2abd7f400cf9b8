"""Property tests: gap filling, splits and error ranges hold for generated inputs."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridedemand.functions.codes import FILL_CODES
from ridedemand.operators.metrics import normalized_error
from ridedemand.operators.series import fill_gaps

CODES = set(FILL_CODES)
readings = st.one_of(
    st.sampled_from([999.9, 9.0, 99.0, None]),
    st.floats(min_value=-30, max_value=45, allow_nan=False).map(lambda x: round(x, 1)),
)


def _loop_fill(values):
    """Straight-line fill over a Python list, as the gap rule states it."""
    valid = [v is not None and v not in CODES for v in values]
    out = list(values)
    idx = [i for i, ok in enumerate(valid) if ok]
    if not idx:
        return [None] * len(values)
    for i, ok in enumerate(valid):
        if ok:
            continue
        left = max((j for j in idx if j < i), default=None)
        right = min((j for j in idx if j > i), default=None)
        if left is None:
            out[i] = values[right]
        elif right is None:
            out[i] = values[left]
        else:
            x = values[left]
            for _ in range(i - left):
                x = x if x in CODES else (x + values[right]) / 2
            out[i] = x
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=st.lists(readings, min_size=1, max_size=25), bucket=st.integers(min_value=1, max_value=7))
def test_fill_matches_loop_for_any_bucket(spark, series, bucket):
    df = spark.createDataFrame([("s", i * 3, v) for i, v in enumerate(series)], "wx_station string, row_idx long, t double")
    got = [r.t for r in fill_gaps(df, ["t"], bucket_size=bucket).orderBy("row_idx").collect()]
    want = _loop_fill(series)
    assert len(got) == len(want)
    for g, w, v in zip(got, want, series):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, rel=1e-12, abs=1e-12)
        if v is not None and v not in CODES:
            assert g == v


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 60), st.one_of(st.none(), st.floats(0, 80, allow_nan=False))), min_size=1, max_size=30))
def test_normalized_error_range(spark, pairs):
    df = spark.createDataFrame([("f", float(l), p) for l, p in pairs], "file_name string, label double, prediction double")
    r = normalized_error(df, ["file_name"]).collect()
    for row in r:
        if row.normalized_error is not None:
            assert 0.0 <= row.normalized_error <= math.sqrt(2) + 1e-12


def test_demand_totals_agree_across_reports(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from ridedemand.operators import demand
    from ridedemand.sources.trips import read_trip_records, typed_trips

    for folder in ("sf0.01", "odd"):
        trips = typed_trips(read_trip_records(spark, os.path.join(data_root, folder, "trip_records.parquet")))
        counted = trips.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull()).count()
        timed = trips.filter(F.col("start_ts").isNotNull()).count()
        assert demand.station_daily_demand(trips).agg(F.sum("demand")).first()[0] == counted
        assert demand.route_weekly_demand(trips).agg(F.sum("trips")).first()[0] == counted
        assert demand.station_weekly_demand(trips).agg(F.sum("trips")).first()[0] == counted
        assert demand.station_hourly_profile(trips).agg(F.sum("trips")).first()[0] == counted
        assert demand.monthly_trip_counts(trips).agg(F.sum("trips")).first()[0] == timed
        avg = demand.average_monthly_demand(trips).agg(F.sum("trips")).first()[0]
        assert avg == timed


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from ridedemand.plans import trip_reports
    from ridedemand.streaming import trips as stream_trips

    old = spark.conf.get("spark.sql.session.timeZone")
    got = {}
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got[tz] = [
                sorted(map(repr, f(spark, sf001).collect()))
                for f in (trip_reports.trip_calendar_parts, stream_trips.streaming_station_hourly_demand)
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got["UTC"] == got["America/New_York"]
