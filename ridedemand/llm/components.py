"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.common import stored


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node of its component.

    Each round hangs a node's larger neighbours on its smallest one, then its smaller neighbours; a hub
    never forms pairs of its neighbours.  Every round is written to the shared checkpoint folder.  The joins are
    sort-merge joins: a broadcast would gather a row for each node in the driver.
    """
    edges = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a <> b")
    sign = None
    for _ in range(max_rounds):
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small_low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(small_low.hint("merge"), "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").where("a <> b").distinct()
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.countDistinct("a")).first()
        if now == sign:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        sign = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
