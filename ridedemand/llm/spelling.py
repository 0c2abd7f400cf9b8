"""Groups spelling variants: words one inserted, deleted or replaced sign apart, each led to the most frequent form.

Two words are a single edit apart if their common prefix and common suffix together reach the longer length minus one.  One of
the two then covers half of the longer word, so only words that share such a half are compared: they are laid out as tiles of
padded code points, and a tile compares all its rows at once.  A half that very many words share is cut into blocks, and its
block pairs are spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.common import stored
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

#: Words of a block at most, and code points that a block's comparisons may touch: long words get smaller blocks.
BLOCK, CELLS = 256, 1 << 22
PAIRS = "word string, near string, near_n long"


def halves(words: DataFrame) -> DataFrame:
    """Each word under the first and the last half of its own length and of the next: tile, own block, and what a tile needs.

    ``most`` is the longer length of the pairs sought, ``tail`` tells the last half from the first.
    """
    size = F.length("word")
    keys = F.array(*(F.struct((size + more).alias("most"), F.lit(tail).alias("tail"),
                              (F.right if tail else F.left)(F.col("word"), F.floor((size + more) / 2).cast("int")).alias("half"))
                     for more in (0, 1) for tail in (False, True)))
    rows = words.select("word", "n", F.inline(keys))
    shared = rows.groupBy("most", "tail", "half").agg(F.count(F.lit(1)).alias("words"), F.max(F.length("word")).alias("longest"))
    block = F.greatest(F.lit(8), F.least(F.lit(BLOCK), F.floor(F.sqrt(F.lit(CELLS) / F.col("most")))))
    shared = shared.where("words > 1 and longest = most").select("most", "tail", "half", F.ceil(F.col("words") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    rows = rows.join(shared, ["most", "tail", "half"]).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return rows.select("most", "tail", "half", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "word", "n")


def _points(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros on one side."""
    text = "".join(w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _common(points: np.ndarray) -> np.ndarray:
    """For every pair of rows, how many leading code points are equal."""
    differ = points[:, None, :] != points[None, :, :]
    return np.where(differ.any(axis=2), differ.argmax(axis=2), points.shape[1])


def single_edits(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every pair of words, whether one edit tells them apart, and the length of their common prefix."""
    sizes = np.array([len(w) for w in words])
    longer, shorter = np.maximum.outer(sizes, sizes), np.minimum.outer(sizes, sizes)
    prefix = np.minimum(_common(_points(words, max(sizes), False)), shorter)
    suffix = np.minimum(_common(_points(words, max(sizes), True)[:, ::-1]), shorter)
    return (longer - shorter <= 1) & (prefix + suffix >= longer - 1) & (prefix < longer), prefix


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of both sides of each pair.  Whole tiles, sorted, are gathered until a comparison is worth its while."""

    def near(rows: list[tuple]) -> pa.RecordBatch:
        tiles = np.cumsum([0] + [x[:5] != y[:5] for x, y in zip(rows, rows[1:])])
        most, tail, a, b, own = (np.array([r[k] for r in rows]) for k in (0, 1, 3, 4, 5))
        words, n = [r[6] for r in rows], [r[7] for r in rows]
        edit, prefix = single_edits(words)
        sizes = np.array([len(w) for w in words])
        edit &= (tiles[:, None] == tiles) & (np.maximum.outer(sizes, sizes) == most)
        edit &= (a == b) | (own[:, None] != own)
        edit &= ~tail | (prefix < most // 2)  # else the first half has found the pair
        i, j = np.nonzero(edit)
        return pa.RecordBatch.from_pydict({"word": pa.array([words[k] for k in i], pa.string()), "near": pa.array([words[k] for k in j], pa.string()),
                                           "near_n": pa.array([n[k] for k in j], pa.int64())})

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[:5] != held[-1][:5] and (len(held) >= BLOCK or len(held) ** 2 * row[0] >= CELLS):
                yield near(held)
                held = []
            held.append(row)
    if held:
        yield near(held)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words of ``words`` (word, n; distinct) that one edit tells apart, in both directions."""
    tile = ["most", "tail", "half", "a", "b"]
    return halves(words).repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_compare, PAIRS)


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where each word of ``links`` (word, form) leads in the end; every round doubles the steps taken."""
    links = stored(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if further.where("moved").isEmpty():
            return links
        links = further.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Frequent words with their likely right spelling: word, n, n_near, form, form_n, root.

    ``words`` has occurrences (word, n); counts of equal words add up, null words and other columns are ignored.  Words of
    ``min_length`` code points and ``min_count`` occurrences take part.  ``n_near`` counts the words one edit away; the most
    frequent of them (ties: the smallest) is the word's form if it occurs at least ``ratio`` times as often (2 or more, so
    forms never go round in a circle), else null.  ``root`` is the last form of the chain, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    counts = stored(counts, "spelling-words")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = counts.join(best, "word", "left")
    often = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(joined.select("word", "n", F.coalesce("near", F.lit(0)).alias("n_near"),
                                 F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")), "spelling-forms")
    ends = last_forms(forms.where("form is not null"))
    return forms.join(ends, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
