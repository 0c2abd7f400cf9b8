"""Every query with reference SQL returns the same rows as that SQL (sf0.01 and the odd tables)."""

import os

import pytest

from ridedemand.plans import model_reports, prediction_reports, trip_reports, weather_reports
from ridedemand.plans.oracles import ORACLE_SQL
from ridedemand.streaming import merges
from ridedemand.streaming import trips as stream_trips
from ridedemand.streaming import weather as stream_weather

from oracle_compare import compare, duck

QUERIES = {}
for mod in (trip_reports, prediction_reports, weather_reports, model_reports, merges, stream_trips, stream_weather):
    for name in ORACLE_SQL:
        if hasattr(mod, name) and name not in QUERIES:
            QUERIES[name] = getattr(mod, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert name in QUERIES, name
    compare(QUERIES[name](spark, data_dir), duck(data_dir), ORACLE_SQL[name], rel=1e-7, abs_tol=1e-9)
