"""Per-station prediction files: one CSV per station with label and prediction.

A run is one folder of such files.  Files whose name does not end in ``csv``
(notes, logs) are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.functions.numbers import plain_double


def read_prediction_rows(spark: SparkSession, path: str) -> DataFrame:
    """Prediction rows stored as Parquet (``run_id, model_name, file_name, row_no, ...``)."""
    return spark.read.parquet(path)


def read_prediction_csv(spark: SparkSession, path: str, run_id: int, model_name: str) -> DataFrame:
    """Read one run's folder of prediction CSV files into prediction rows.

    Only files ending in ``csv`` are read, by the column names ``label``,
    ``prediction`` and, when present, ``features``.  All files of a run must
    have the same header: one with other names or another order fails the read,
    so a label is never taken for a prediction.  Each file's
    name becomes ``file_name`` and ``row_no`` numbers data rows per file from 0.
    """
    from pyspark.sql import Window

    df = spark.read.csv(path, header=True, enforceSchema=False, pathGlobFilter="*csv")
    feats = F.col("features") if "features" in df.columns else F.lit(None).cast("string")
    df = df.select(
        feats.alias("features"),
        plain_double("label").alias("label"),
        plain_double("prediction").alias("prediction"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # One small file is one split; the id follows the line order inside it.
    w = Window.partitionBy("file_name").orderBy("_blk", "_mid")
    return df.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(model_name).alias("model_name"),
        "file_name",
        (F.row_number().over(w) - 1).cast("long").alias("row_no"),
        "features",
        "label",
        "prediction",
    )


def is_prediction_csv(file_name: Column | str = "file_name") -> Column:
    """True for files whose name ends in ``csv`` (case as stored)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.coalesce(c.endswith("csv"), F.lit(False))


def station_of_file(file_name: Column | str = "file_name") -> Column:
    """The station id in a file name ``<id>.csv``; null when it is not an integer."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stem = F.regexp_extract(c, r"^(.*)\.csv$", 1)
    return F.when(c.rlike(r"\.csv$"), stem.try_cast("int"))


def parse_features(text: Column | str = "features") -> Column:
    """Feature-vector text such as ``[23.0,1.0]`` to ``array<double>``.

    Null when the text is null, is not bracketed, or holds an unreadable number.
    """
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    inner = F.regexp_extract(c, r"^\[(.*)\]$", 1)
    nums = F.transform(F.split(inner, ","), lambda x: plain_double(x))
    parsed = F.when(F.trim(inner) == "", F.array().cast("array<double>")).otherwise(nums)
    ok = c.rlike(r"^\[.*\]$") & ~F.exists(parsed, lambda x: x.isNull() | F.isnan(x))
    return F.when(ok, parsed)


def parse_prediction_rows(rows: DataFrame) -> DataFrame:
    """Rows of csv prediction files with ``station_id`` and parsed ``features``."""
    return rows.filter(is_prediction_csv("file_name")).select(
        "run_id",
        "model_name",
        "file_name",
        "row_no",
        station_of_file("file_name").alias("station_id"),
        parse_features("features").alias("features"),
        "label",
        "prediction",
    )


def read_predictions(spark: SparkSession, folder: str, run_id: int = 0, model_name: str = "glm") -> DataFrame:
    """One run's prediction files with ``station_id`` and parsed features; other files are ignored."""
    return parse_prediction_rows(read_prediction_csv(spark, folder, run_id, model_name))
