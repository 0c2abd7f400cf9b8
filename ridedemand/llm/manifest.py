"""A manifest that proves which documents a data set holds: hash trees kept as append logs in completion order.

Every source has a tree over its documents in id order, and a tree over the sources joins them under one root.  A node
is the digest of up to three consecutive nodes below it.  Builders take aligned blocks of ``BLOCK`` leaves and write each
node when its last child is done (postorder), so a builder only ever appends and a block is one run of the log.  Block
roots are the leaves of the next round of builders.  A node's place in a log follows from the sizes of the subtrees before
it, which is how proofs find their siblings without an index.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridedemand.llm.common import stored
from ridedemand.operators.ordering import row_positions
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

#: Children of a node, and leaves of a builder: a power of ``FAN``, so blocks are whole subtrees.
FAN, HEIGHT = 3, 6
BLOCK = FAN**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 32

LOG = "tree string, block long, leaves long, levels int, log binary"


def leaf(doc: dict[str, Column] | None = None) -> Column:
    """Digest of a document: each field as its byte count, a colon and its value; a dash for null."""
    doc = doc or {}
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(part(doc.get(f, F.col(f)).cast("string")) for f in FIELDS)), 256)


def join(digests: list[bytes]) -> bytes:
    """Digest of a node from its children's."""
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def begins(leaf_no: int) -> int:
    """Place of a leaf in its log: the leaves before it and the nodes that they completed."""
    place, size = leaf_no, FAN
    while size <= leaf_no:
        place, size = place + leaf_no // size, size * FAN
    return place


def place(level: int, number: int, leaves: int) -> int:
    """Place in the log of a tree of ``leaves`` leaves of the ``number``-th node of a level: ``level`` nodes after its last leaf."""
    return begins(min((number + 1) * FAN**level, leaves) - 1) + level


def append(leaves: list[bytes], levels: int) -> bytes:
    """The log of a block: every node of ``levels`` levels above the leaves, each when its last child is written."""
    log, waiting = bytearray(), [[] for _ in range(levels + 1)]

    def write(level: int, digest: bytes, last: bool) -> None:
        log.extend(digest)
        waiting[level].append(digest)
        if level < levels and (last or len(waiting[level]) == FAN):
            children, waiting[level] = waiting[level], []
            write(level + 1, join(children), last)

    for k, digest in enumerate(leaves):
        write(0, digest, k == len(leaves) - 1)
    return bytes(log)


def height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("position")
    # Only a tree's sole block can have fewer leaves than BLOCK and the number 0.
    levels = HEIGHT if key[1] else height(len(rows))
    log = append([bytes.fromhex(d) for d in rows["digest"]], levels)
    return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "leaves": [len(rows)], "levels": [levels], "log": [log]})


def tree_logs(nodes: DataFrame) -> list[DataFrame]:
    """The logs of trees over ``nodes`` (tree, position, digest; positions from 0 without gaps), round after round.

    Each has one row for a builder's block: its number, how many leaves and levels it has, and its nodes' digests in the
    order of completion.  The last round has one block for each tree left, whose last digest is the tree's root.  A tree
    that is complete after a round has no row in later ones.
    """
    logs = []
    while True:
        blocks = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
        log = stored(blocks.groupBy("tree", "block").applyInPandas(_build, LOG), "manifest-log")
        logs.append(log)
        open_ = log.where("block > 0").select("tree").distinct()
        if open_.isEmpty():
            return logs
        nodes = log.join(open_, "tree", "left_semi").select("tree", F.col("block").alias("position"), last_digest().alias("digest"))


def last_digest() -> Column:
    """A block's root: the last node of its log."""
    return F.lower(F.hex(F.expr(f"substring(log, -{DIGEST})")))


def roots(logs: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree."""
    done = None
    for log, above in zip(logs, [*logs[1:], None]):
        whole = log if above is None else log.join(above.select("tree").distinct(), "tree", "left_anti")
        rows = whole.select("tree", last_digest().alias("root"))
        done = rows if done is None else done.unionAll(rows)
    return done


def _siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every leaf of a block with its siblings on the way up, then those of the block itself."""
    for b in batches:
        for i in range(b.num_rows):
            row = b.slice(i, 1)
            value = lambda name: row.column(name)[0].as_py()
            leaves, levels, log = value("leaves"), value("levels"), memoryview(value("log"))
            widths = [leaves]
            for _ in range(levels):
                widths.append(-(-widths[-1] // FAN))
            nodes = [[log[DIGEST * (at := place(level, k, leaves)):DIGEST * (at + 1)].hex() for k in range(widths[level])] for level in range(levels)]
            up = [value("up_before") or [], value("up_after") or []]
            before, after = [], []
            for k in range(leaves):
                left, right = [], []
                for row_of in nodes:
                    first = k - k % FAN
                    left.append("".join(row_of[first:k]))
                    right.append("".join(row_of[k + 1:first + FAN]))
                    k //= FAN
                before.append(left + up[0])
                after.append(right + up[1])
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [row.column("items").flatten(), pa.array(before, texts), pa.array(after, texts), row.column("about").take(pa.array([0] * leaves))],
                names=["item", "before", "after", "about"])


def proofs(logs: list[DataFrame], leaves: DataFrame, over: DataFrame) -> DataFrame:
    """``leaves`` (tree, position and any other columns) with the digests beside their way to the root.

    Adds ``before`` and ``after``, the siblings left and right of each level from the leaf up, and ``about`` of the tree.
    ``over`` has a row (tree, up_before, up_after, about) for every tree, whose levels follow the tree's own.  Logs are read
    from the last round to the first, since a block's own siblings come from the round above; blocks, not leaves, are joined.
    """
    above = None
    for level, log in reversed(list(enumerate(logs))):
        if level:
            numbers = F.sequence(F.col("block") * BLOCK, F.col("block") * BLOCK + F.col("leaves") - 1)
            rows = log.withColumn("items", F.transform(numbers, lambda k: F.struct("tree", k.alias("position"))))
        else:
            item = F.struct("position", *(c for c in leaves.columns if c != "position"))
            rows = log.join(leaves.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
                F.array_sort(F.collect_list(item)).alias("items")), ["tree", "block"])  # at most BLOCK items
        rows = rows.join(over, "tree")
        if above is not None:
            next_ = above.select("item.tree", F.col("item.position").alias("block"), "before", "after")
            rows = rows.join(next_, ["tree", "block"], "left").withColumns(
                {"up_before": F.coalesce("before", "up_before"), "up_after": F.coalesce("after", "up_after")})
        rows = rows.select("items", "leaves", "levels", "log", "up_before", "up_after", "about")
        kinds = {f.name: f.dataType for f in rows.schema.fields}
        texts = T.ArrayType(T.StringType())
        above = rows.mapInArrow(_siblings, T.StructType([
            T.StructField("item", kinds["items"].elementType), T.StructField("before", texts), T.StructField("after", texts),
            T.StructField("about", kinds["about"])]))
    return above.select("item.*", "before", "after", "about")


def folded(digest: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    steps = F.arrays_zip(before.alias("b"), after.alias("a"))
    return F.aggregate(steps, digest, lambda d, s: F.sha2(F.concat(s["b"], d, s["a"]), 256))


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document with its digest, its source's root, the root of all, and the siblings that prove it.

    Returns doc_id, source, leaf, subroot, root, before, after and the columns named in ``keep``.  Documents are ordered by
    source (null first) and doc_id (null first); rows that share an id follow each other by digest, and equal rows each have
    a leaf.  Other columns are ignored.  An empty table has an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select("doc_id", "source", tree.alias("tree"), leaf().alias("digest"), F.struct(F.lit(0), *keep).alias("kept"))
    leaves = stored(row_positions(leaves, [F.col("doc_id").asc_nulls_first(), "digest"], ["tree"]), "manifest-leaves")
    own = tree_logs(leaves.select("tree", "position", "digest"))
    subroots = row_positions(roots(own).select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest")), ["of"])
    joined = tree_logs(subroots)
    none = F.lit(None).cast("array<string>")
    top = roots(joined).select("tree", none.alias("up_before"), none.alias("up_after"), F.struct("root").alias("about"))
    over = proofs(joined, subroots, top).select(
        F.col("of").alias("tree"), F.col("before").alias("up_before"), F.col("after").alias("up_after"),
        F.struct(F.col("digest").alias("subroot"), F.col("about.root")).alias("about"))
    return proofs(own, leaves, stored(over, "manifest-sources")).select(
        "doc_id", "source", F.col("digest").alias("leaf"), "about.subroot", "about.root", "before", "after", *(f"kept.{c}" for c in keep))


def proof_digest(before: Column, after: Column) -> Column:
    """Digest of all siblings, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)
