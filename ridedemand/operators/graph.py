"""PageRank of stations over the weighted, directed trip graph.

With damping d and N nodes, PageRank with dangling mass spread evenly is

    r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/out(u) + D/N),   D = mass on nodes without out-trips.

It is proportional to the solution of x = 1/N + d * sum_u x(u) w(u,v)/out(u),
which needs no global scalar inside an iteration; r is x normalised to sum 1
at the end.  Each iteration is a join of the (cached) edge table with the
rank table and an aggregate by destination.  Lineage is cut with reliable
checkpoints in the session's checkpoint folder every few iterations, and the
loop stops when an iteration changes the normalised ranks by less than
``tol`` in L1 norm.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.session import checkpoint_root


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 500,
    check_every: int = 5,
) -> DataFrame:
    """``(node, score)`` for every node on an edge; scores sum to 1.

    The edge table is hash-partitioned by source once and cached; the rank
    table comes out of the aggregate hash-partitioned by node with the same
    partition count, so the join of an iteration needs no shuffle and each
    iteration costs one exchange (the aggregate by destination).  Only nodes
    with incoming trips are stored: every other node keeps the base value.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w")).checkpoint()
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    norm = e.join(out, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p"))
    norm = norm.repartition(parts, "u").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct()
    n = nodes.count()
    try:
        if n == 0:
            return spark.createDataFrame([], "node int, score double")
        base = F.lit(1.0 / n)

        def step(x, unknown=base):
            joined = norm.join(x.withColumnRenamed("v", "u"), "u", "left")
            return joined.groupBy("v").agg(
                (base + F.lit(damping) * F.sum(F.col("p") * F.coalesce(F.col("x"), unknown))).alias("x")
            )

        # Without dead ends the solution sums to 1 / (1 - d); starting from that sum, only its spread has to settle.
        start = F.lit(1.0 / n / (1.0 - damping))
        x = step(norm.select(F.col("u").alias("v"), F.lit(None).cast("double").alias("x")).limit(0), start).checkpoint()
        it = 1
        while it < max_iter:
            prev = x
            for _ in range(check_every):
                x = step(x)
                it += 1
            x = x.checkpoint()
            diff = x.join(prev.withColumnRenamed("x", "x0"), "v", "full").agg(
                F.sum(F.abs(F.coalesce("x", base) - F.coalesce("x0", base))).alias("d"),
                F.sum(F.coalesce("x", base)).alias("s"),
                F.count("x").alias("stored"),
            ).first()
            # Nodes without incoming trips are not stored; each holds the base value.
            missing = n - diff["stored"]
            total = diff["s"] + missing / n
            if diff["d"] / total < tol:
                break
        else:
            raise RuntimeError(f"PageRank did not settle in {max_iter} iterations")
        full = nodes.join(x.withColumnRenamed("v", "node"), "node", "left").select(
            "node", F.coalesce("x", base).alias("x")
        )
        total = full.agg(F.sum("x")).first()[0]
        return full.select("node", (F.col("x") / F.lit(total)).alias("score"))
    finally:
        norm.unpersist()
