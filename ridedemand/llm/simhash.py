"""Near-duplicate groups by SimHash fingerprints and a generalised pigeonhole search.

A pair within ``distance`` differing bits must, in at least one of m bit groups,
differ by no more than that group's threshold, as long as the thresholds sum to
``distance - m + 1``.  Bits that vary together share a group; the number of groups
and their thresholds minimise the estimated number of probes and candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.llm.common import stored, table
from ridedemand.llm.components import components
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS, DISTANCE, SEED, BITS = 4, 4, 42, 64


def fingerprint(text: str | None, words: int) -> int:
    """Majority bits over the XXH64 hashes of all word shingles (0 for a text without words)."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    count = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # long texts in blocks, so that the bit matrix stays small
        spans = zip(starts[at:min(n, at + (1 << 16))].tolist(), last[at:at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        count += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(count * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": np.fromiter(
                (fingerprint(t, words) for t in b["text"]), np.int64, len(b))})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fp long")


def bit_products(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each two bits, how many have both set: 4,096 sums over all rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, both = 0, np.zeros((BITS, BITS))
        for b in batches:
            bits = np.unpackbits(b["fp"].to_numpy().astype(">i8").view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            total, both = total + len(b), both + bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), total).astype(np.int64)})

    rows = fps.mapInPandas(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    sums = np.zeros(BITS * BITS + 1)
    for r in rows:
        sums[r["cell"]] = r["n"]
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def bit_groups(total: int, both: np.ndarray, m: int) -> list[list[int]]:
    """``m`` groups of nearly equal size; each grows by the bit most correlated with its members."""
    p = np.diag(both) / max(1, total)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs(both / max(1, total) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for g in range(m):
        group = [left.pop(0)]
        while len(group) < (BITS - sum(map(len, groups))) // (m - g):
            group.append(left.pop(int(np.argmax(corr[np.ix_(left, group)].sum(1)))))
        groups.append(sorted(group))
    return groups


def thresholds(total: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Dynamic programme over the groups: thresholds of sum ``distance - m + 1`` (-1: not probed) of least cost."""
    p = np.diag(both) / max(1, total)
    cost = []
    for group in groups:
        within, row = np.array([1.0]), {-1: 0.0}
        for bit in group:
            q = 2 * p[bit] * (1 - p[bit])
            within = np.convolve(within, [1 - q, q])
        for t in range(distance + 1):
            keys = sum(math.comb(len(group), k) for k in range(t + 1))
            row[t] = total * (keys + 1) + total * total * within[: t + 1].sum() / 4
        cost.append(row)
    best = {0: (0.0, [])}
    for row in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, c in row.items():
                if used + t not in step or spent + c < step[used + t][0]:
                    step[used + t] = (spent + c, [*chosen, t])
        best = step
    return best[distance - len(groups) + 1]


def moved(group: int, part: Column, flips: list[int]) -> Column:
    """Array of (part, key): the bits of one group with each set of flips applied."""
    return F.transform(F.array(*map(F.lit, flips)), lambda f: F.struct(
        F.lit(group).alias("part"), part.bitwiseXOR(f).alias("key")))


def near_links(fps: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b): every pair of different fingerprints ``fp`` with at most ``distance`` differing bits, a < b."""
    total, both = bit_products(fps)
    plans = [(thresholds(total, both, g, distance), g) for g in (bit_groups(total, both, m) for m in (2, 3, 4))]
    (_, limits), groups = min(plans, key=lambda x: x[0][0])
    keys, probes = [], []
    for i, (group, t) in enumerate(zip(groups, limits)):
        if t < 0:
            continue
        ones = [1 << (BITS - 1 - b) for b in group]
        signed = lambda v: v - (1 << 64) if v >> 63 else v
        part = F.col("fp").bitwiseAND(F.lit(signed(sum(ones))))
        # Half of the threshold is spent on either side: two keys within t meet at one between them.
        for out, radius in ((keys, t // 2), (probes, t - t // 2)):
            flips = [signed(sum(c)) for k in range(radius + 1) for c in combinations(ones, k)]
            out.append(moved(i, part, flips))
    index = fps.select(F.col("fp").alias("a"), F.explode(F.concat(*keys)).alias("k")).select("a", "k.*")
    probe = fps.select(F.col("fp").alias("b"), F.explode(F.concat(*probes)).alias("k")).select("b", "k.*")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (index.join(probe.hint("merge"), (index["part"] == probe["part"]) & (index["key"] == probe["key"])
                       & (F.col("a") != F.col("b")) & close)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for every row; component_id is the smallest doc_id reachable over near links.

    Equal fingerprints are one node, so groups of copies never form pairs.  Texts without words share
    fingerprint 0.  A repeated doc_id keeps its rows; an empty table gives an empty result.  Tables with a row for
    each fingerprint are never broadcast, so the driver's memory does not grow with the documents.
    """
    own = stored(fingerprints(docs, words), "simhash-fingerprints")
    nodes = stored(own.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    group = components(stored(near_links(nodes.select("fp"), distance), "simhash-links"))
    labelled = nodes.join(group.hint("merge"), nodes["fp"] == group["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    names = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    names = labelled.join(names.hint("merge"), "root").select("fp", "component_id")
    return own.join(names.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
