"""Reports over per-station prediction files (``prediction_rows.parquet``).

Only files whose name ends in ``csv`` hold predictions; other files in a run's
folder are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.operators import metrics
from ridedemand.session import data_path
from ridedemand.sources.predictions import (
    is_prediction_csv,
    parse_prediction_rows,
    read_prediction_rows,
    station_of_file,
)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prediction_rows(spark, data_path(data_dir, "prediction_rows"))


def _csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).filter(is_prediction_csv("file_name"))


def _files(rows: DataFrame) -> DataFrame:
    """One row per run and csv file, whether or not it has scored rows."""
    return rows.select("run_id", "file_name").distinct()


def prediction_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every run's csv prediction files with station id and parsed features."""
    return parse_prediction_rows(_rows(spark, data_dir)).select(
        "run_id", "file_name", "row_no", "station_id", "features", "label", "prediction"
    )


def prediction_mae_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute prediction error per run and csv file."""
    rows = _csv_rows(spark, data_dir)
    mae = metrics.mean_absolute_error(rows, ["run_id", "file_name"])
    return _files(rows).join(mae, ["run_id", "file_name"], "left").select(
        "run_id", "file_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "mae"
    )


def _file_errors(rows: DataFrame) -> DataFrame:
    err = metrics.normalized_error(rows, ["run_id", "file_name"])
    return _files(rows).join(err, ["run_id", "file_name"], "left").select(
        "run_id",
        "file_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "normalized_error",
    )


def normalized_error_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized error per run and csv file."""
    return _file_errors(_csv_rows(spark, data_dir)).select("run_id", "file_name", "normalized_error")


def prediction_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized error per run and station file, with the station id and scored rows."""
    err = _file_errors(_csv_rows(spark, data_dir))
    return err.select(
        "run_id", "file_name", station_of_file("file_name").alias("station_id"), "rows", "normalized_error"
    )


def overall_normalized_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: csv files with a defined error and their unweighted mean error."""
    rows = _rows(spark, data_dir)
    runs = rows.groupBy("run_id").agg(F.max("model_name").alias("model_name"))
    per_run = metrics.overall_normalized_error(_file_errors(rows.filter(is_prediction_csv("file_name"))), ["run_id"])
    return runs.join(per_run, "run_id", "left").select(
        "run_id", "model_name", F.coalesce("files", F.lit(0)).cast("long").alias("files"), "overall"
    )


def model_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model kind: runs, scored rows, pooled MAE and mean per-file normalized error."""
    rows = _csv_rows(spark, data_dir)
    scored = rows.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    l, p = F.col("label"), F.col("prediction")
    per_file = scored.groupBy("model_name", "run_id", "file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(l - p)).alias("abs_sum"),
        metrics.normalized_error_expr().alias("ne"),
    )
    return per_file.groupBy("model_name").agg(
        F.count_distinct("run_id").alias("runs"),
        F.sum("n").alias("rows"),
        (F.sum("abs_sum") / F.sum("n")).alias("mae"),
        F.avg("ne").alias("mean_normalized_error"),
    )
