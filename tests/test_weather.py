"""Weather screening, filling, daily rollups and text round trips on invented readings."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridedemand.operators import weather
from ridedemand.plans.weather_reports import daily_weather_lines_out, export_daily_weather
from ridedemand.sources.weather import parse_daily_weather_lines, parse_weather_lines

WIDE = ["1,5,99.9,1,8,9999", "2,5,9999,999,6,9999", "x,5,1,3,4,9999", "4,5.1,2,4,2,9999"]


@pytest.fixture()
def wide_obs(spark):
    lines = spark.createDataFrame([("st", i, l) for i, l in enumerate(WIDE)], "wx_station string, row_idx long, line string")
    return parse_weather_lines(lines, width=6)


OBS = [(0, 20130701, 20, 0), (1, 20130701, 22, 2), (2, 20130702, 10, 6), (3, 20130702, 24, 999.9),
       (4, 20130702, 26, 3), (5, 20130703, 30, 1)]


@pytest.fixture()
def obs(spark):
    df = spark.createDataFrame([("st", i, str(d), float(t), float(r)) for i, d, t, r in OBS],
                               "wx_station string, row_idx long, d string, temp_c double, rain_mm double")
    return weather.fill_sentinel(df.withColumn("obs_date", F.to_date("d", "yyyyMMdd")).drop("d"), "rain_mm")


def test_daily_and_reference_runs(obs):
    daily = {str(r.obs_date): (r.temp_c, r.rain_mm) for r in weather.daily_weather(obs).collect()}
    assert daily == {"2013-07-01": (21, 1), "2013-07-02": (20, 3), "2013-07-03": (30, 1)}
    for b in (1 << 17, 2):
        runs = {str(r.run_date): (r.temp_c, r.rain_mm) for r in weather.daily_weather_runs(obs, b).collect()}
        assert runs == {"2013-07-01": (21, 1), "2013-07-02": (25, 1.5), "2013-07-03": (None, None)}


def test_monthly_weather(obs):
    daily = weather.daily_weather(obs)
    m = {r.month: r for r in weather.monthly_weather(daily, ("wx_station",)).collect()}
    assert len(m) == 12 and m[7].days == 3
    assert m[7].temp_c == pytest.approx(23.666667, abs=1e-6) and m[7].rain_mm == pytest.approx(1.666667, abs=1e-6)
    assert m[1].days == 0 and m[1].temp_c is None


def test_daily_file_round_trip(spark, tmp_dir):
    daily = spark.createDataFrame(
        [("st", "2013-07-01", 21.0, 1.0), ("st", "2013-07-02", 26.52507838213630009, None), ("xy", "2014-01-05", -1.25, 0.0)],
        "wx_station string, d string, temp_c double, rain_mm double",
    ).withColumn("obs_date", F.to_date("d")).drop("d")
    lines = {(r.wx_station, r.line_no): r.line for r in daily_weather_lines_out(daily).collect()}
    assert lines[("st", 1)] == "2.013070100000000000e+07 2.100000000000000000e+01 1.000000000000000000e+00"
    assert lines[("st", 2)] == "%.18e %.18e nan" % (20130702, 26.52507838213630009)
    out = os.path.join(tmp_dir, "daily")
    export_daily_weather(daily, out)
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["_SUCCESS", "wx_station=st", "wx_station=xy"]
    files = [f for f in os.listdir(os.path.join(out, "wx_station=st")) if f.endswith(".txt")]
    assert len(files) == 1
    back = spark.read.text(out).select(F.col("wx_station").alias("file_name"), F.lit(1).alias("line_no"), F.col("value").alias("line"))
    parsed = {(r.file_name, str(r.obs_date)): (r.temp_c, r.rain_mm) for r in parse_daily_weather_lines(back).collect()}
    want = {(r.wx_station, str(r.obs_date)): (r.temp_c, r.rain_mm) for r in daily.collect()}
    assert parsed == want


def test_daily_lines_parse(spark):
    rows = [("f", 1, "2.013070100000000000e+07 2.100000000000000000e+01 1.000000000000000000e+00"),
            ("f", 2, "   "), ("f", 3, "2.013023100000000000e+07 nan 1.0"), ("f", 4, "x 1 2")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted((r.line_no, None if r.obs_date is None else str(r.obs_date), r.temp_c, r.rain_mm)
                 for r in parse_daily_weather_lines(df).collect())
    assert got == [(1, "2013-07-01", 21.0, 1.0), (3, None, None, 1.0), (4, None, 1.0, 2.0)]


def test_numbers_with_type_letters_are_text(spark):
    from ridedemand.functions.numbers import read_double

    texts = ["12d", "7F", "1.5", " 2e3 ", "x", None]
    assert [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(read_double("t")).collect()] == [
        None, None, 1.5, 2000.0, None, None]


def test_daily_job_keeps_station_codes_as_text(spark, tmp_dir):
    from ridedemand.plans.weather_reports import run_daily_weather

    cells = ["9"] * 48
    cells[3], cells[21], cells[32] = "20160101", "4.5", "0.2"
    spark.createDataFrame([("014732", 0, ",".join(cells))], "wx_station string, row_idx long, line string").write.parquet(f"{tmp_dir}/lines")
    out = run_daily_weather(spark, f"{tmp_dir}/lines", f"{tmp_dir}/out")
    assert [r.wx_station for r in out["daily"].collect()] == ["014732"]


def test_a_file_of_blank_lines_has_twelve_empty_months(spark):
    lines = spark.createDataFrame(
        [("blank.txt", 1, " "), ("full.txt", 1, "2.016020300000000000e+07 1.5e+00 0.0e+00"), ("full.txt", 2, "")],
        "file_name string, line_no long, line string",
    )
    rows = weather.monthly_weather(parse_daily_weather_lines(lines), files=lines).collect()
    assert len(rows) == 24 and [(r.file_name, r.month, r.temp_c) for r in rows if r.days] == [("full.txt", 2, 1.5)]
