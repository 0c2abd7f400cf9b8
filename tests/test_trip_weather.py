"""Weather at the start of trips, rain spells, and tables made from the clean weather matrix, against plain Python."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridedemand.operators import trip_weather
from ridedemand.plans import model_reports, weather_reports
from ridedemand.sources.predictions import read_predictions
from ridedemand.sources.sinks import write_named_files
from ridedemand.sources.trips import read_trip_records, typed_trips

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module", params=["odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def readings(spark, folder):
    """Readings from the filled temperatures and the lines' own fields, as tuples (time, station, line, temperature, rain)."""
    filled = {(r.wx_station, r.row_idx): r.temp_filled for r in weather_reports.temperature_gap_fill(spark, folder).collect()}
    out = []
    for r in spark.read.parquet(os.path.join(folder, "weather_lines.parquet")).collect():
        f = [x.strip() for x in r.line.split(",")] + [""] * 48
        try:
            day, hhmm = float(f[3]), float(f[4])
            at = datetime(int(day) // 10000, int(day) // 100 % 100, int(day) % 100, int(hhmm) // 100, int(hhmm) % 100)
        except ValueError:
            continue
        try:
            rain = float(f[32])
        except ValueError:
            rain = None
        rain = None if rain is None or math.isnan(rain) else 0.0 if rain == 999.9 else rain
        out.append((at, r.wx_station, r.row_idx, filled[r.wx_station, r.row_idx], rain))
    return sorted(out, key=lambda r: r[:3])


def test_weather_at_start(spark, folder, readings):
    from bisect import bisect_right

    trips = typed_trips(read_trip_records(spark, os.path.join(folder, "trip_records.parquet")))
    times = [r[0] for r in readings]
    want = Counter()
    for r in trips.filter("start_ts is not null and start_id is not null").select("start_id", "start_ts").collect():
        k = bisect_right(times, r.start_ts) - 1
        found = readings[k] if k >= 0 and r.start_ts - times[k] <= 24 * HOUR else (None,) * 5
        want[r.start_id, r.start_ts, found[0], found[1], found[3], found[4]] += 1
    assert Counter(map(tuple, model_reports.trip_weather_at_start(spark, folder).collect())) == want


def test_a_reading_is_used_for_24_hours(spark):
    at = datetime(2016, 3, 1, 10, 30)
    readings = spark.createDataFrame([("A", 5, at, 1.0, 0.0), ("B", 1, at, 2.0, None), ("B", 0, at, 3.0, 0.0)],
                                     "wx_station string, row_idx long, read_at timestamp_ntz, temp_c double, rain_mm double")
    second = timedelta(seconds=1)
    trips = spark.createDataFrame([(7, at - second), (7, at), (7, at + 24 * HOUR), (7, at + 24 * HOUR + second), (None, at), (7, None)], "start_id int, start_ts timestamp_ntz")
    got = {r.start_ts: (r.wx_station, r.temp_c, r.rain_mm) for r in trip_weather.trip_weather_at_start(trips, readings).collect()}
    assert got == {at - second: (None,) * 3, at: ("B", 2.0, None), at + 24 * HOUR: ("B", 2.0, None), at + 24 * HOUR + second: (None,) * 3}


def plain_spells(readings):
    times = defaultdict(dict)
    for at, station, _, _, rain in readings:
        times[station][at] = times[station].get(at, False) or bool(rain and rain > 0)
    out = []
    for station, wet in times.items():
        moments, open_ = sorted(wet), None
        for at, after in zip(moments, [*moments[1:], datetime.max]):
            if wet[at]:
                until = min(after, at + 3 * HOUR)
                if open_ and open_[2] == at:
                    open_[2] = until
                else:
                    out.append(open_ := [station, at, until])
    return out


def test_rain_spell_trips(spark, folder, readings):
    trips = typed_trips(read_trip_records(spark, os.path.join(folder, "trip_records.parquet")))
    rides = [(r.start_ts, r.stop_ts) for r in trips.filter("start_ts is not null and start_id is not null and stop_ts > start_ts").select("start_ts", "stop_ts").collect()]
    want = {}
    for station, a, b in plain_spells(readings):
        caught = sum(s < a < e for s, e in rides)
        begun = sum(a <= s < b for s, _ in rides)
        ride = sum((min(e, b) - max(s, a)).total_seconds() for s, e in rides if s < b and e > a)
        want[station, a] = (b, caught, begun, pytest.approx(ride, abs=1e-3))
    got = {(r.wx_station, r.spell_start): (r.spell_end, r.caught, r.begun, r.ride_s) for r in model_reports.rain_spell_trips(spark, folder).collect()}
    assert want and got == want


def test_row_range(spark, folder):
    whole = weather_reports.daily_weather_row_range(spark, folder, 0, 1, 1)
    daily = weather_reports.daily_weather_features(spark, folder)
    close = lambda df: {(r.wx_station, r.obs_date): (r.readings, pytest.approx(r.temp_c), pytest.approx(r.rain_mm)) for r in df.collect()}
    exact = lambda df: {(r.wx_station, r.obs_date): (r.readings, r.temp_c, r.rain_mm) for r in df.collect()}
    assert exact(whole) == close(daily)
    lines = defaultdict(list)
    for r in spark.read.parquet(os.path.join(folder, "weather_lines.parquet")).orderBy("row_idx").collect():
        lines[r.wx_station].append(r.line)
    kept = sum(len(x) * 45345 // 47335 - len(x) * 5762 // 47335 for x in lines.values())
    part = weather_reports.daily_weather_row_range(spark, folder)
    dated = [len([1 for line in x[len(x) * 5762 // 47335:len(x) * 45345 // 47335] if line.split(",")[3].strip()[:2] == "20"]) for x in lines.values()]
    assert part.agg(F.sum("readings")).first()[0] <= kept and part.agg(F.sum("readings")).first()[0] == pytest.approx(sum(dated), abs=3)


def test_clean_matrix_files_read_back_to_the_same_numbers(spark, folder):
    matrix = defaultdict(list)
    for r in weather_reports.weather_clean_matrix(spark, folder).orderBy("wx_station", "row_idx").collect():
        matrix[r.wx_station].append([math.nan if v is None else v for v in r["values"]])
    lines = weather_reports.weather_clean_matrix_export(spark, folder).orderBy("wx_station", "line_no").collect()
    got = defaultdict(list)
    for r in lines:
        got[r.wx_station].append([float(x) for x in r.line.split()])
        assert r.line_no == len(got[r.wx_station]) and r.line == " ".join("%.18e" % v for v in got[r.wx_station][-1])
    assert got.keys() == matrix.keys() and all(np.array_equal(got[s], matrix[s], equal_nan=True) for s in matrix)


def orthonormal(vectors, matrix):
    """The laws of left singular vectors."""
    u, a = np.array(vectors), np.array(matrix)
    s = np.linalg.svd(a, compute_uv=False)
    s = s[s >= 1e-9 * s[0]]
    assert u.shape == (len(a), len(s))
    assert np.abs(u.T @ u - np.eye(len(s))).max() < 1e-6
    back = a.T @ u
    assert np.linalg.norm(back, axis=0) == pytest.approx(s, rel=1e-6)
    assert all(b[np.argmax(np.abs(b))] > 0 for b in back.T)


def test_left_singular_vectors(spark, folder):
    matrix = defaultdict(list)
    for r in weather_reports.weather_clean_matrix(spark, folder).orderBy("row_idx").collect():
        matrix[r.wx_station].append([v or 0.0 for v in r["values"]])
    got = defaultdict(list)
    for r in weather_reports.weather_svd_left_vectors(spark, folder).orderBy("row_idx").collect():
        got[r.wx_station].append(r.u)
    assert got.keys() == matrix.keys()
    for station, rows in matrix.items():
        orthonormal(got[station], rows) if np.any(rows) else None


def test_prediction_files(spark, folder, tmp_dir):
    path = lambda name: os.path.join(folder, f"{name}.parquet")
    predictions, errors = model_reports.run_prediction_files(spark, path("trip_records"), path("weather_lines"), tmp_dir)
    rows = predictions.collect()
    days = [{(r.station_id, r.trip_date, r.label) for r in rows if r.model_name == m} for m in ("glm", "glm_weather")]
    assert days[0] == days[1] and 2 * len(days[0]) == len(rows)
    joined = model_reports.demand_weather_daily(spark, folder).filter("temp_c is not null and rain_mm is not null")
    n = joined.count()
    assert abs(len(days[0]) / n - 0.4) <= 3 * math.sqrt(0.24 / n)
    for run, model in enumerate(("glm", "glm_weather")):
        back = Counter((r.station_id, r.label, r.prediction) for r in read_predictions(spark, os.path.join(tmp_dir, model), run, model).collect())
        assert back == Counter((r.station_id, r.label, r.prediction) for r in rows if r.model_name == model)
    assert errors.count() == 2 * len({d[0] for d in days[0]})


def test_named_files_are_ordered_and_never_replaced(spark, tmp_dir):
    rows = [(name, k, f"{name} {k}") for name in ("a/b", "014", "é") for k in range(300)]
    df = spark.createDataFrame(rows, "name string, k int, line string").repartition(7)
    files = write_named_files(df, "name", ["k"], tmp_dir, ".txt")
    assert sorted(f for f in os.listdir(tmp_dir) if not f.startswith(".")) == sorted([*files, "_SUCCESS"])
    assert open(os.path.join(tmp_dir, "014.txt"), encoding="utf-8").read().splitlines() == [f"014 {k}" for k in range(300)]
    with pytest.raises(FileExistsError):
        write_named_files(df, "name", ["k"], tmp_dir, ".txt")


def test_weather_sensitivity_ranks(spark, folder):
    rows = model_reports.station_weather_sensitivity(spark, folder).collect()
    days = {r.station_id: r.days for r in model_reports.glm_weather_comparison(spark, folder).collect()}
    assert {r.station_id: r.days for r in rows} == days
    for column, rank in (("per_degree", "temp_rank"), ("per_mm", "rain_rank")):
        order = sorted(rows, key=lambda r: (-abs(r[column]), r.station_id))
        assert [r[rank] for r in order] == list(range(1, len(rows) + 1))
