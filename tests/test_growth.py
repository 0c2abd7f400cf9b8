"""Growth of neighbourhoods and next week's forecast on trips made up for the test."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from ridedemand.plans import model_reports
from ridedemand.sources.trips import TRIP_FIELDS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Station 1 is used evenly for 20 months, station 2 grows from month 15 on, station 3 is idle at the end."""
    starts = [(1, m, d) for m in range(20) for d in range(1, 11)] + [(2, m, d) for m in range(15, 20) for d in range(1, m - 12)]
    starts += [(3, m, d) for m in (2, 3, 4) for d in range(1, 6)]
    rows = []
    for station, m, d in starts:
        at = datetime(2015 + m // 12, m % 12 + 1, d, 9)
        trip = dict.fromkeys(TRIP_FIELDS) | {
            "trip_duration": "600", "start_time": str(at), "stop_time": str(at + timedelta(minutes=10)), "start_station_id": str(station),
            "start_lat": str(40 + station / 10), "start_lon": "-74.0", "bike_id": "7"}
        rows.append(("a.csv", *(trip[f] for f in TRIP_FIELDS)))
    path = str(tmp_path_factory.mktemp("growth"))
    schema = "file_name string, " + ", ".join(f"{f} string" for f in TRIP_FIELDS)
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, "trip_records.parquet"))
    weather = []
    for k in range(0, 620):
        day = datetime(2015, 1, 1) + timedelta(days=k)
        cells = ["x"] * 48
        cells[3], cells[4], cells[21], cells[32] = f"{day:%Y%m%d}", "900", str(k % 30), "0.5"
        weather.append(("W", k, ",".join(cells)))
    spark.createDataFrame(weather, "wx_station string, row_idx long, line string").write.parquet(os.path.join(path, "weather_lines.parquet"))
    return path


def test_months_without_trips_count_in_the_trend(spark, folder):
    got = {r["cell_lat"]: r for r in model_reports.neighbourhood_growth(spark, folder).collect()}
    series = {1: [10] * 20, 2: [m - 13 for m in range(15, 20)], 3: [5] * 3 + [0] * 15}
    for station, trips in series.items():
        row = min(got.values(), key=lambda r: abs(r["cell_lat"] - (40 + station / 10)))
        slope = np.polyfit(range(len(trips)), trips, 1)[0]
        assert row["months"] == len(trips) and row["growth_per_year"] == pytest.approx(12 * slope / np.mean(trips), abs=1e-9)
    assert min(got.values(), key=lambda r: r["rank"])["cell_lat"] == pytest.approx(40.2, abs=0.011)


def test_all_stations_are_forecast_for_the_same_week(spark, folder):
    rows = {r.station_id: r for r in model_reports.station_demand_forecast(spark, folder).collect()}
    assert set(rows) == {1, 2, 3} and len({r.forecast_week for r in rows.values()}) == 1
    assert rows[3].last_week_trips == 0 and rows[1].last_week_trips > 0
