"""Text readers recover file order; typed helpers never fail on bad text."""

import os

from pyspark.sql import functions as F

from ridedemand.operators.cleaning import impute_mean
from ridedemand.operators.series import slice_rows
from ridedemand.operators.weather import mask_sentinels
from ridedemand.sources.trips import project_trips
from ridedemand.sources.weather import read_daily_weather_file, read_observations


def test_observation_positions_follow_file_order(spark, tmp_dir):
    path = os.path.join(tmp_dir, "WX1.txt")
    lines = [f"WX1,{i},FM-15,{20140101 + i % 28},{i % 2400}," + ",".join(str(i * k % 97) for k in range(43)) for i in range(3000)]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        obs = read_observations(spark, path)
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        got = [(r.row_idx, r.line) for r in obs.orderBy("row_idx").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines))
    assert {r.wx_station for r in obs.collect()} == {"WX1"}


def test_daily_file_reader_numbers_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "daily_A.txt")
    with open(path, "w") as f:
        f.write("2.013070100000000000e+07 2.1e+01 1.0e+00\n\n2.013070200000000000e+07 nan 0.0\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_daily_weather_file(spark, path).collect())
    assert got[0] == ("daily_A.txt", 1, "2.013070100000000000e+07 2.1e+01 1.0e+00")
    assert [g[1] for g in got] == [1, 2, 3]


def test_impute_mean_truncates_int_mean(spark):
    df = spark.createDataFrame([(1980, 1), (1985, 2), (None, 1), (1991, None), (1975, 1)], "birth_year int, gender int")
    complete = [r.birth_year for r in impute_mean(df, "birth_year").collect()]
    assert complete[2] == 1980
    every = [r.birth_year for r in impute_mean(df, "birth_year", complete_rows=False).collect()]
    assert every[2] == 1982


def test_mask_slice_and_project(spark):
    df = spark.createDataFrame([(0, 9.0), (1, 999.9), (2, 12.5), (3, 99.9)], "row_idx long, t double")
    assert [r.t for r in mask_sentinels(df, ["t"]).orderBy("row_idx").collect()] == [None, None, 12.5, 99.9]
    assert [r.row_idx for r in slice_rows(df, 1, 3).orderBy("row_idx").collect()] == [1, 2]
    raw = spark.createDataFrame([("f", "7/1/2014 6:54", "320", "x")], "file_name string, start_time string, start_station_id string, other string")
    assert project_trips(raw).columns == ["file_name", "start_time", "start_station_id"]


def test_standalone_weather_jobs_on_text_files(spark, tmp_dir, data_root):
    from ridedemand.plans.weather_reports import run_daily_weather, run_weather_cleaning

    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "weather_lines.parquet"))
    folder = os.path.join(tmp_dir, "stations")
    os.makedirs(folder)
    for st in [r.wx_station for r in lines.select("wx_station").distinct().collect()]:
        rows = [r.line for r in lines.filter(F.col("wx_station") == st).orderBy("row_idx").collect()]
        with open(os.path.join(folder, f"{st}.txt"), "w") as f:
            f.write("\n".join(rows) + "\n")
    out = run_weather_cleaning(spark, folder, os.path.join(tmp_dir, "clean"), text=True)
    assert out["clean_matrix"].count() == lines.count()
    assert out["verdicts"].count() == 48 * lines.select("wx_station").distinct().count()
    daily = run_daily_weather(spark, folder, os.path.join(tmp_dir, "daily"), text=True)
    assert daily["daily"].count() > 0 and daily["singular_values"].count() > 0


def test_prediction_files_with_another_column_order_are_rejected(spark, tmp_dir):
    import pytest

    from ridedemand.sources.predictions import read_prediction_csv

    for name, head in (("1.csv", "label,prediction"), ("2.csv", "prediction,label")):
        with open(f"{tmp_dir}/{name}", "w") as f:
            f.write(f"{head}\n1.0,2.0\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_prediction_csv(spark, tmp_dir, 1, "glm").collect()
