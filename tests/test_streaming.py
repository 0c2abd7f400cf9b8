"""Streaming jobs and incremental merges survive restarts without loss or double counting."""

import os

import pytest
from pyspark.sql import functions as F

from ridedemand.operators.cleaning import typed_trip_table
from ridedemand.operators.demand import station_daily_demand
from ridedemand.sources.trips import typed_trips
from ridedemand.streaming import merges, tables
from ridedemand.streaming import trips as st


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "trip_records.parquet")).cache()


def _land(lines, folder, files):
    for f in files:
        lines.filter(F.col("file_name") == f).write.mode("overwrite").parquet(os.path.join(folder, f.replace(".csv", "")))


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _file_names(lines):
    return sorted(r.file_name for r in lines.select("file_name").distinct().collect())


def test_trip_ingest_restart(spark, lines, tmp_dir):
    src = os.path.join(tmp_dir, "landing")
    work = os.path.join(tmp_dir, "work")
    files = _file_names(lines)
    half = len(files) // 2
    _land(lines, src, files[:half])
    st.run_to_end(st.start_trip_ingest(spark, src + "/*", work, max_files_per_trigger=3), work + "/checkpoint")
    _land(lines, src, files[half:])
    st.run_to_end(st.start_trip_ingest(spark, src + "/*", work, max_files_per_trigger=5), work + "/checkpoint")
    st.run_to_end(st.start_trip_ingest(spark, src + "/*", work), work + "/checkpoint")
    got = tables.read_batches(spark, work + "/trips")
    want = typed_trip_table(lines)
    cols = list(st.STREAM_TRIP_COLUMNS)
    assert _rows(got, cols) == _rows(want, cols)
    assert tables.read_batches(spark, work + "/quarantine").count() == lines.filter(
        ~F.trim("start_time").isin("starttime", "Start Time")
    ).count() - want.count()


def test_dedup_restart(spark, lines, tmp_dir):
    src = os.path.join(tmp_dir, "landing")
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    files = _file_names(lines)
    _land(lines, src, files[:3])
    st.run_to_end(st.start_trip_dedup(spark, src + "/*", out), ck)
    _land(lines, src, files[3:])
    # Invented copies: a file repeating lines that arrived earlier.
    lines.filter(F.col("file_name") == files[0]).write.mode("overwrite").parquet(os.path.join(src, "copies"))
    st.run_to_end(st.start_trip_dedup(spark, src + "/*", out, max_files_per_trigger=4), ck)
    got = spark.read.parquet(out)
    fields = list(st.TRIP_FIELDS)
    want = lines.filter(~F.trim("start_time").isin("starttime", "Start Time")).select(*fields).distinct()
    assert got.count() == want.count()
    assert _rows(got.select(*fields), fields) == _rows(want, fields)


def test_hourly_demand_restart_matches_batch(spark, lines, tmp_dir):
    src, table, ck = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "hourly"), os.path.join(tmp_dir, "ck")
    files = _file_names(lines)
    _land(lines, src, files[::2])
    st.run_to_end(st.start_station_hourly_demand(spark, src + "/*", table, max_files_per_trigger=4), ck)
    _land(lines, src, files[1::2])
    st.run_to_end(st.start_station_hourly_demand(spark, src + "/*", table, max_files_per_trigger=4), ck)
    got = tables.latest_rows(spark, table, ["station_id", "window_start"])
    t = typed_trips(lines).filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull())
    want = t.groupBy(F.col("start_id").alias("station_id"), F.date_trunc("hour", "start_ts").cast("timestamp_ntz").alias("window_start")).count()
    assert _rows(got, ["station_id", "window_start", "trips"]) == _rows(want, ["station_id", "window_start", "count"])


def test_station_day_merge_idempotent_with_late_files(spark, lines, tmp_dir):
    table = os.path.join(tmp_dir, "demand")
    files = _file_names(lines)
    for f in reversed(files):
        merges.merge_trip_files(spark, table, lines.filter(F.col("file_name") == f))
    before = _rows(merges.demand_table(spark, table), ["station_id", "trip_date", "demand"])
    merges.merge_trip_files(spark, table, lines.filter(F.col("file_name").isin(files[:2])))
    after = _rows(merges.demand_table(spark, table), ["station_id", "trip_date", "demand"])
    want = _rows(station_daily_demand(typed_trips(lines)), ["station_id", "trip_date", "demand"])
    assert before == after == want


def test_prediction_ingest_skips_loaded_files(spark, sf001, tmp_dir):
    rows = spark.read.parquet(os.path.join(sf001, "prediction_rows.parquet"))
    table = os.path.join(tmp_dir, "pred")
    runs = sorted(r.run_id for r in rows.select("run_id").distinct().collect())
    merges.ingest_prediction_files(spark, table, rows.filter(F.col("run_id") == runs[0]))
    merges.ingest_prediction_files(spark, table, rows)
    merges.ingest_prediction_files(spark, table, rows)
    got = tables.read_table(spark, table)
    assert got.count() == rows.filter(F.col("file_name").endswith("csv")).count()
