"""Dense row numbers over sorts of any size.

A window over a whole table (or over one station that holds a third of it)
would bring all its rows into one task.  Here rows are dealt out by ranges of
the sort key, numbered inside their partition, and moved up by the rows of the
partitions before, which is one small row per partition and key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.session import run_folder

# monotonically_increasing_id holds the partition above this bit, the place inside it below.
_PLACE_BITS = 33


def row_positions(df: DataFrame, order_by, keys=(), position: str = "position") -> DataFrame:
    """``df`` with each row's 0-based place in the order of ``order_by`` among the rows of equal ``keys``.

    ``order_by`` holds column names or sort expressions over columns of
    ``df``; ``keys`` are column names, and a null key is a key of its own.
    Rows that tie in everything get different places in no fixed order, so
    pass a full order for repeatable numbers.  ``position`` replaces a column
    of that name.  The sorted rows are written once to the session's
    checkpoint folder: range bounds are sampled, and a second run of the sort
    could draw others.
    """
    keys = list(keys)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    path = run_folder(df.sparkSession, "row-positions")
    (
        df.drop(position)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    rows = df.sparkSession.read.parquet(path)
    rows = rows.withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    names = [f"_key{i}" for i in range(len(keys))]
    parts = rows.groupBy("_part", *[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_part").alias("_of"), *names, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    if not keys:
        parts = F.broadcast(parts)  # one row for each partition of the sort
    same = F.col("_part") == F.col("_of")
    for k, n in zip(keys, names):
        same = same & F.col(k).eqNullSafe(F.col(n))
    kept = [c for c in df.columns if c != position]
    return rows.join(parts, same).select(*kept, (F.col("_at") + F.col("_shift")).alias(position))
