"""Versioned Parquet tables with merge (upsert) and exactly-once batch tracking.

Without a transactional table format, a merge writes a complete new version
of the table next to the old one and commits it with a marker file; readers
take the newest committed version.  A version never overwrites the files it
was computed from, so a failed merge leaves the previous version intact and
a re-run starts from it.  Each version also records the ids (files, batches)
already applied, so applying the same input twice changes nothing.

Layout: ``<table>/v000001/data``, ``<table>/v000001/applied`` and the marker
``<table>/v000001/_COMMITTED``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.session import exists, list_dirs

_MARK = "_COMMITTED"


def _versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in list_dirs(spark, table):
        if name.startswith("v") and name[1:].isdigit() and exists(spark, f"{table}/{name}/{_MARK}"):
            out.append(int(name[1:]))
    return sorted(out)


def current_version(spark: SparkSession, table: str) -> int | None:
    """Newest committed version number, or None for a table not yet written."""
    v = _versions(spark, table)
    return v[-1] if v else None


def _vdir(table: str, v: int) -> str:
    return f"{table}/v{v:06d}"


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of ``table`` (None when there is none)."""
    v = current_version(spark, table)
    return None if v is None else spark.read.parquet(f"{_vdir(table, v)}/data")


def applied_ids(spark: SparkSession, table: str) -> DataFrame | None:
    """Ids already merged into ``table`` (column ``id``), or None."""
    v = current_version(spark, table)
    return None if v is None else spark.read.parquet(f"{_vdir(table, v)}/applied")


def _commit(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def merge_into(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    keys,
    how: str = "replace",
    add_cols=(),
    ids: DataFrame | None = None,
    partition_by=(),
) -> DataFrame:
    """Merge ``updates`` into ``table`` and return the new version.

    * ``how="replace"``: an update row replaces the stored row with the same keys;
    * ``how="add"``: ``add_cols`` of matching rows are summed;
    * ``how="append"``: update rows are added as they are.

    ``ids`` (one column ``id``) names the input being applied (file names,
    batch ids).  Ids already applied are skipped by the caller through
    ``pending``; they are recorded here so a repeated merge is a no-op.
    """
    keys = list(keys)
    old = read_table(spark, table)
    if old is None:
        merged = updates
    elif how == "append":
        merged = old.unionByName(updates)
    elif how == "replace":
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    elif how == "add":
        u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in add_cols])
        j = old.join(u, keys, "full")
        merged = j.select(
            *keys,
            *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_u_{c}"), F.lit(0))).cast(old.schema[c].dataType).alias(c) for c in add_cols],
        )
    else:
        raise ValueError("how must be 'replace', 'add' or 'append'")
    v = (current_version(spark, table) or 0) + 1
    vdir = _vdir(table, v)
    w = merged.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{vdir}/data")
    prev_ids = applied_ids(spark, table)
    new_ids = ids if ids is not None else spark.createDataFrame([], "id string")
    all_ids = new_ids.select(F.col("id").cast("string").alias("id"))
    if prev_ids is not None:
        all_ids = prev_ids.unionByName(all_ids)
    all_ids.distinct().coalesce(1).write.mode("overwrite").parquet(f"{vdir}/applied")
    _commit(spark, f"{vdir}/{_MARK}")
    return spark.read.parquet(f"{vdir}/data")


def pending(spark: SparkSession, table: str, df: DataFrame, id_col) -> DataFrame:
    """Rows of ``df`` whose id (column or expression ``id_col``) is not yet applied to ``table``."""
    done = applied_ids(spark, table)
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    tagged = df.withColumn("_merge_id", idc.cast("string"))
    if done is None:
        return tagged
    return tagged.join(done.withColumnRenamed("id", "_merge_id"), "_merge_id", "left_anti")


# Change folders for streaming sinks ------------------------------------------------
#
# A streaming sink writes each micro-batch into its own folder ``batch=<id>``
# (overwritten if Spark replays the batch after a failure), so a write costs
# the batch, never the table.  Readers combine the folders: the newest row per
# key for streams in update mode, or a sum per key for additive counts.


def write_batch(spark: SparkSession, table: str, df: DataFrame, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch's rows to ``<table>/batch=<batch_id>``, replacing a partial earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """All micro-batch rows of ``table`` with their ``batch`` number (None before the first batch).

    Pass the ``schema`` where batches may have left no file at all.
    """
    if not list_dirs(spark, table):
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(table)


def latest_rows(spark: SparkSession, table: str, keys) -> DataFrame | None:
    """The newest row per key across micro-batches (streams in update mode)."""
    rows = read_batches(spark, table)
    if rows is None:
        return None
    keys = list(keys)
    vals = [c for c in rows.columns if c not in keys and c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*vals), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])


def summed_rows(spark: SparkSession, table: str, keys, cols) -> DataFrame | None:
    """Per key, the sum of ``cols`` across micro-batches (additive counts)."""
    rows = read_batches(spark, table)
    if rows is None:
        return None
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])
