"""Drops lines that many documents share, and moves only suspected repeats.

Two Bloom filters remember the hashes of lines seen once and seen twice.  Every task fills its own pair; where pairs meet,
what both have seen once counts as seen twice.  Lines outside the second filter are unique and go nowhere.  The rest, true
repeats and a few false ones, are counted by their text, so the result is exact whatever the filters say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridedemand.llm.common import stored, table
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

SPACE = " \t\n\x0b\f\r"
PROBES = 4
#: Bits of a filter for each line, and its least and largest size.  Beyond the largest (32 MB) more unique lines are
#: suspected and counted; a filter that is full suspects all, which costs one shuffle of the lines and changes no result.
BITS_PER_LINE, LEAST_BITS, MOST_BITS = 16, 1 << 19, 1 << 28
#: Filters are merged and kept in pieces of so many bytes.
PIECE = 1 << 16


def line_keys(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """What lines are compared by: without white space at their ends, A-Z in lower case; and where each text's lines begin.

    A null text has one empty line.
    """
    lines = pc.split_pattern(pc.ascii_lower(pc.fill_null(texts, "")), "\n")
    return lines.offsets.to_numpy() - lines.offsets[0].as_py(), pc.ascii_trim(lines.flatten(), SPACE)


def hashed(keys: pa.Array) -> np.ndarray:
    """A 64-bit hash of each key."""
    return pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter's bits of each hash, one row a probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(k) * step) & np.uint64(bits - 1) for k in range(PROBES)])


def _holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(bitmap[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 for p in places]).astype(bool)


def _set(bitmap: np.ndarray, places: np.ndarray) -> None:
    p = places.ravel()
    np.bitwise_or.at(bitmap, p >> np.uint64(3), np.left_shift(np.uint8(1), (p & np.uint64(7)).astype(np.uint8)))


def twice_seen(texts: DataFrame, bits: int) -> np.ndarray:
    """The filter of the lines that occur twice or more in ``texts`` (one column)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for b in batches:
            found, n = np.unique(hashed(line_keys(b.column(0))[1]), return_counts=True)
            places = _places(found, bits)
            _set(twice, places[:, (n > 1) | _holds(once, places)])
            _set(once, places)
        for k in range(0, len(once), PIECE):
            if once[k:k + PIECE].any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([k // PIECE], pa.int32()), "once": [once[k:k + PIECE].tobytes()],
                                                  "twice": [twice[k:k + PIECE].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for b in batches:
            for piece, *pair in zip(*(c.to_pylist() for c in b.columns)):
                one, two = (np.frombuffer(x, np.uint8) for x in pair)
                if piece in held:
                    before = held[piece]
                    held[piece] = [before[0] | one, before[1] | two | (before[0] & one)]
                else:
                    held[piece] = [one, two]
        for piece, (_, two) in held.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "twice": [two.tobytes()]})

    parts = texts.mapInArrow(fill, "piece int, once binary, twice binary").repartition("piece").mapInArrow(merge, "piece int, twice binary")
    bitmap = np.zeros(bits // 8, np.uint8)
    for r in parts.collect():  # MOST_BITS together at most
        bitmap[r["piece"] * PIECE:r["piece"] * PIECE + len(r["twice"])] = np.frombuffer(r["twice"], np.uint8)
    return bitmap


def suspected(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id, mark, lines: the places and keys of lines that may occur in two documents."""
    n = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    bits = min(max(LEAST_BITS, 1 << int(BITS_PER_LINE * n).bit_length()), MOST_BITS)
    seen = docs.sparkSession.sparkContext.broadcast(twice_seen(docs.select("text"), bits))

    @F.arrow_udf("array<struct<place: int, key: string>>")
    def repeated(texts: pa.Array) -> pa.Array:
        """Lines that the filter holds, but for empty ones."""
        begins, keys = line_keys(texts)
        at = np.flatnonzero(_holds(seen.value, _places(hashed(keys), bits)) & (pc.binary_length(keys).to_numpy() > 0))
        ends = np.searchsorted(at, begins)
        places = at - np.repeat(begins[:-1], np.diff(ends))
        lines = pa.StructArray.from_arrays([pa.array(places, pa.int32()), keys.take(pa.array(at))], names=["place", "key"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)

    return docs.select("doc_id", text_mark(), repeated("text").alias("lines"))


def text_mark() -> Column:
    """Tells rows of the same doc_id apart by their texts."""
    return F.md5(F.coalesce("text", F.lit(""))).alias("mark")


@F.arrow_udf(T.StringType())
def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines at the dropped places."""
    lines = pc.split_pattern(texts, "\n")
    begins = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    keep = np.ones(begins[-1], bool)
    n = pc.fill_null(pc.list_value_length(dropped), 0).to_numpy(zero_copy_only=False)
    keep[dropped.flatten().to_numpy(zero_copy_only=False) + np.repeat(begins[:-1], n)] = False
    ends = np.concatenate([[0], np.cumsum(keep)])[begins]
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines.flatten().filter(pa.array(keep)))
    return pc.binary_join(left, "\n")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, keep_first: bool = True) -> DataFrame:
    """Documents without lines that ``min_docs`` documents or more hold: doc_id, text, n_lines, n_dropped.

    Lines are compared by ``line_keys``; empty ones never count.  With ``keep_first`` one line of each repeated key stays:
    the first one of the smallest doc_id (null first, rows of one id by their texts' digest).  Else all go.  A document
    left without lines has an empty text.  Each row is a document, also where ids or texts repeat; rows equal
    in both lose and keep the same lines.  Other columns are ignored.
    Places and keys of suspected lines are written once to the shared folder.
    """
    rows = docs.select("doc_id", "text")
    found = stored(suspected(rows), "repeated-lines")
    # A document counts once for each of its keys.
    keys = found.select("doc_id", "mark", F.explode(F.array_distinct(F.transform("lines", lambda x: x["key"]))).alias("key"))
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", "mark")).alias("first")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), *([first] if keep_first else [])).where(F.col("docs") >= min_docs)
    # Written first: a key that very many lines have can then be split where the two meet.
    lines = found.select("doc_id", "mark", F.inline("lines")).join(stored(shared, "shared-lines"), "key")  # equal rows give the same places
    if keep_first:
        here = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.mark") == F.col("mark"))
        lines = lines.groupBy("doc_id", "mark", "key").agg(F.collect_set("place").alias("places"), F.first(here).alias("here"))
        lines = lines.withColumn("places", F.when(F.col("here"), F.slice(F.array_sort("places"), 2, F.size("places"))).otherwise(F.col("places")))
        dropped = lines.groupBy("doc_id", "mark").agg(F.flatten(F.collect_list("places")).alias("places"))
    else:
        dropped = lines.groupBy("doc_id", "mark").agg(F.collect_set("place").alias("places"))
    dropped = dropped.select(F.col("doc_id").alias("id"), F.col("mark").alias("of"), "places")
    text = F.coalesce("text", F.lit(""))
    both = rows.withColumn("mark", text_mark()).join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("of")), "left")
    places = F.coalesce("places", F.array().cast("array<int>"))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return both.select("doc_id", F.when(F.size(places) > 0, without(text, places)).otherwise(text).alias("text"),
                       n_lines.cast("long").alias("n_lines"), F.size(places).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and the digest of what stays."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents"), min_docs=10, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
