"""Mix sources to target weights in exact block quotas, dealt to output shards by a splitting tree.

The documents of a source are permuted by a hash and cut into blocks.  A source's target fixes how many blocks
the mix draws from it, whole passes first; its last block is drawn up to the document that comes nearest to the
target.  A binary tree over the output shards splits those quotas by multivariate hypergeometric draws, so every
shard is a fair sample of the mix, no block is drawn twice in a pass, and quotas are met exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridedemand.llm.common import WORD, stored, table

WEIGHTS, SHARE, MOST, BLOCKS, SHARDS, SEED = (5.0, 2.0, 1.0), 1.5, 2.0, 1024, 64, 17


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target): words wanted of each source.

    Weights repeat over the sources by code point, null last.  A source's target stops at ``most`` times its
    size; what is above is shared again by weight.  With sources in order of limit over weight, the first ones
    stop at their limits and the rest share what is left, so one running sum finds the level.
    """
    every = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = W.orderBy(F.col("cap") / F.col("weight"), "rank")
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    s = s.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
    s = s.withColumn("cap", F.col("source_size") * most).withColumn("total", F.sum("source_size").over(every) * share)
    before = F.coalesce(F.sum("cap").over(level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(level.rowsBetween(W.currentRow, W.unboundedFollowing))
    s = s.withColumn("level", (F.col("total") - before) / rest)
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(every)
    return s.select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * open_level, "cap")).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) for each of ``shards`` shards (rows): halve the shards again and again."""
    rng = np.random.default_rng(seed)

    def split(left: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [left]
        half, open_, taken = n // 2, int(left.sum()), np.zeros_like(left)
        want = open_ * half // n
        for i, have in enumerate(left):
            open_ -= int(have)
            taken[i] = rng.hypergeometric(int(have), open_, want) if want else 0
            want -= int(taken[i])
        return split(taken, half) + split(left - taken, n - half)

    return np.array(split(quotas.astype(np.int64), shards))


def draws(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, blocks: int = BLOCKS,
          shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(doc_id, source, order, size, source_size, target, shards): every document and the shards that take a copy.

    ``shards`` lists one shard for each copy and is empty for documents left out.  A null text has size 0.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"))
    sized = stored(sized.withColumn("block", F.pmod(F.xxhash64("order"), F.lit(blocks)).cast("int")), "mixing-sizes")
    targets = stored(source_targets(sized, weights, share), "mixing-targets")
    # At most `blocks` rows a source from here on.
    line = W.partitionBy("source").orderBy("block")
    cut = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).join(
        targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cut = cut.withColumn("passes", passes.cast("int")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    cut = cut.withColumn("before", F.sum("words").over(line) - F.col("words")).withColumn("rank", F.row_number().over(line) - 1)
    cut = stored(cut.withColumn("more", F.col("before") < F.col("rest")), "mixing-blocks")
    quota = cut.groupBy("source").agg(F.sum(F.col("passes") + F.col("more").cast("int")).cast("long").alias("n")).orderBy(
        F.col("source").asc_nulls_last()).collect()  # one row for each named source
    tree = split_quotas(np.array([q["n"] for q in quota] or [0]), shards, seed)
    ends = spark.createDataFrame([(q["source"], np.cumsum(tree[:, i]).tolist()) for i, q in enumerate(quota)],
                                 "s string, ends array<long>")
    cut = cut.join(ends, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    # The draws of a source are numbered pass by pass; a shard takes the numbers between two ends.
    blocks_here = F.count("*").over(W.partitionBy("source"))
    cut = cut.withColumn("in_source", blocks_here)
    number = lambda p: F.col("rank") + p * F.col("in_source")
    shard = lambda p: F.size(F.filter("ends", lambda e: e <= number(p)))
    copies = F.transform(F.expr("sequence(0, passes + if(more, 1, 0))"), lambda p: p)
    cut = cut.select(F.col("source").alias("s"), F.col("block").alias("b"), "source_size", "target", "passes", "more", "before",
                     "rest", "words", F.transform(F.slice(copies, F.lit(1), F.col("passes") + F.col("more").cast("int")), shard).alias("shards"))
    placed = sized.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b")
    # Only a source's last block is drawn in part, document by document.
    last = F.col("more") & (F.col("before") + F.col("words") > F.col("rest"))
    partly = placed.where(last).withColumn("at", F.col("before") + F.sum("size").over(
        W.partitionBy("source").orderBy("order", "doc_id").rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
    drawn = F.col("at") + F.col("size") / 2 <= F.col("rest")
    partly = partly.withColumn("shards", F.when(drawn, F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.col("passes"))))
    out = ["doc_id", "source", "order", "size", "source_size", "target", "shards"]
    return placed.where(~last).select(out).unionAll(partly.select(out))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as often as drawn, shard by shard in shuffled order."""
    seed, shards = settings.get("seed", SEED), settings.get("shards", SHARDS)
    taken = draws(docs, **settings).where(F.size("shards") > 0).select(F.col("order").alias("_order"), F.posexplode("shards").alias("_copy", "_shard"))
    keyed = docs.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "text"))
    return (keyed.join(taken.dropDuplicates(["_order", "_copy"]), "_order")
            .repartitionByRange(shards, "_shard", F.xxhash64("_order", "_copy"))
            .sortWithinPartitions("_shard", F.xxhash64("_order", "_copy")).select(docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    return draws(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"))
