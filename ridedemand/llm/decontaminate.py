"""Find benchmark passages in documents, also with some words changed, added or left out.

A random walk reads the words of an item-sized window and repeats or advances at each step by one bit of the word's
hash (the CGK embedding): windows a few edits apart then agree at most steps.  Each repetition samples a few steps of
one walk as a key, always inside the item; windows and items that share a key are compared by exact edit distance.
Repetitions are added until simulated copies of every item length reach the target recall.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ridedemand.llm.common import table
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

EDITS, RECALL, STEPS, SAMPLED, MOST_WALKS, BLOCK_ITEMS = 0.1, 0.95, 10, 5, 24, 20_000
#: Fewest words that a walk passes where the item allows it; simulated copies for each item length.
SPAN, COPIES = 4, 100


def edit_distance(item: np.ndarray, window: np.ndarray, most: int) -> int:
    """Fewest word edits between the item and any run of words of the window; ``most`` + 1 if there are more."""
    steps = np.arange(len(item) + 1)
    row, best = steps, len(item)
    for word in window:
        new = np.minimum(row[:-1] + (item != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[0], new]) - steps) + steps
        best = min(best, row[-1])
    return int(min(best, most + 1))


class Items:
    """Benchmark items, the numbers of their words, and their keys for every walk."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS, recall: float = RECALL, seed: int = 5):
        words = [(i, t.lower().split()) for i, t in items]
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for _, ws in words for w in ws}), 1)}
        self.hashes = np.array([0] + [xxhash.xxh64_intdigest(w.encode("utf-8", "replace"), seed) for w in self.vocabulary], np.uint64)
        self.items = [(i, np.array([self.vocabulary[w] for w in ws])) for i, ws in words if ws]
        self.sets = [frozenset(w.tolist()) for _, w in self.items]
        self.edits, self.walks, rng = edits, [], np.random.default_rng(seed)
        by_steps: dict[int, list[int]] = defaultdict(list)
        for k, (_, w) in enumerate(self.items):
            by_steps[min(STEPS, len(w))].append(k)  # so that a walk from an item's first word stays inside
        for steps, members in sorted(by_steps.items()):
            self.add_walks(steps, members, recall, rng)

    def add_walks(self, most_steps: int, members: list[int], recall: float, rng: np.random.Generator) -> None:
        """Walks of so many steps for these items, until copies of every item length are found at the target recall."""
        lengths: dict[int, list[int]] = defaultdict(list)
        for k in members:
            lengths[len(self.items[k][1])].append(k)
        owner = np.array([k for same in lengths.values() for k in rng.choice(same, COPIES)])
        size = np.array([len(self.items[k][1]) for k in owner])
        around = lambda: rng.integers(1, len(self.hashes), STEPS)  # a copy stands between words of the benchmark
        parts = [np.concatenate([around(), self.changed(self.items[k][1], rng), around()]) for k in owner]
        line, begins = np.concatenate(parts), np.cumsum([0, *map(len, parts)])[:-1]
        found = np.zeros(len(owner), bool)
        for _ in range(MOST_WALKS):
            steps, turn = np.sort(rng.choice(most_steps, min(SAMPLED, most_steps), replace=False)), int(rng.integers(0, 64 - STEPS))
            by_key, least = defaultdict(list), STEPS
            for k in members:
                item = self.items[k][1]
                starts = np.arange(len(item))
                keys, last = self.keys(item, starts, steps, turn)
                inside = starts[(last < len(item)) & (last - starts + 1 >= min(SPAN, len(item)))]
                inside = inside if len(inside) else starts[last < len(item)][:1]
                at = int(inside[int(rng.integers(len(inside)))])  # where in the item this walk begins
                by_key[int(keys[at])].append((k, at))
                least = min(least, int(last[at]) - at + 1)
            self.walks.append((steps, turn, least, np.array(sorted(by_key), np.uint64), dict(by_key)))
            for start, hits in self.hits(line, self.walks[-1]):
                c = int(np.searchsorted(begins, start, "right")) - 1
                off = start - int(begins[c]) - STEPS
                found[c] |= any(k == owner[c] and abs(off - at) <= int(self.edits * size[c]) for k, at in hits)
            if all(found[size == n].mean() >= recall for n in lengths):
                return
        raise ValueError(f"{MOST_WALKS} walks do not find {recall:.0%} of the copies of every item with {self.edits:.0%} of its words changed")

    def changed(self, words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """The words with as many random edits as still count as a copy."""
        out = words.tolist()
        for _ in range(int(self.edits * len(words))):
            at, kind = int(rng.integers(len(out))), int(rng.integers(3))
            out[at:at + (kind != 1)] = [] if kind == 0 and len(out) > 1 else [0]
        return np.array(out)

    def keys(self, words: np.ndarray, starts: np.ndarray, steps: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """For each start, the words under the walk at the sampled steps as one key, and the place of the last one."""
        at, key, last = starts.copy(), np.zeros(len(starts), np.uint64), starts
        for step in range(int(steps[-1]) + 1):
            here = words[np.minimum(at, len(words) - 1)]
            if step in steps:
                key, last = key * np.uint64(1_000_003) + here.astype(np.uint64) + np.uint64(1), at.copy()
            at += ((self.hashes[here] >> np.uint64(turn + step)) & np.uint64(1)).astype(np.int64)
        return key, last

    def hits(self, words: np.ndarray, walk: tuple) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Starts whose key is an item's, with the items and the walk's place in them."""
        steps, turn, least, sorted_keys, by_key = walk
        # A key can only match where all words that the shortest walk passes are the benchmark's own.
        known = np.concatenate([[0], np.cumsum(words > 0)])
        starts = np.arange(max(0, len(words) - least + 1))
        starts = starts[known[starts + least] - known[starts] == least]
        if not len(starts):
            return
        keys, _ = self.keys(words, starts, steps, turn)
        place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        for hit in np.flatnonzero(sorted_keys[place] == keys):
            yield int(starts[hit]), by_key[int(keys[hit])]

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item_id, first word, edits) of the best window for each item found in a text."""
        get, numbers, ends = self.vocabulary.get, [], []
        for t in texts:
            numbers += [get(w, 0) for w in t.lower().split()]
            ends.append(len(numbers))
            numbers += [0] * STEPS
        words, begins = np.array(numbers, np.int64), np.array([0, *ends]) + np.array([0] + [STEPS] * len(ends))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        tried = set()
        for walk in self.walks:
            for start, found in self.hits(words, walk):
                text = int(np.searchsorted(begins, start, "right")) - 1
                for k, at in found:
                    first, item = max(start - at, int(begins[text])), self.items[k][1]
                    if (first, k) in tried or best.get((text, k), (1, 0))[0] == 0:
                        continue
                    tried.add((first, k))
                    most = int(self.edits * len(item))
                    n = 0
                    if not np.array_equal(words[first:first + len(item)], item):
                        window = words[max(first - most, int(begins[text])):min(first + len(item) + most, ends[text])]
                        if len(self.sets[k].intersection(window.tolist())) < len(self.sets[k]) - most:
                            continue
                        n = edit_distance(item, window, most)
                    if n <= most and n < best.get((text, k), (most + 1, 0))[0]:
                        best[text, k] = (n, first - int(begins[text]))
        for (text, k), (n, first) in best.items():
            yield text, self.items[k][0], first, n


def passages(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, recall: float = RECALL) -> DataFrame:
    """(doc_id, item_id, first_word, edits) for each benchmark item found in a document.

    An item counts as found where at most ``edits`` times its words are changed; letter case does not matter.
    Null or empty items and texts match nothing.  The items are read in blocks of ``BLOCK_ITEMS``, each sent to all tasks.
    """
    schema, found, block = "doc_id long, item_id long, first_word long, edits int", None, []

    def scan(part: list[tuple[int, str]]) -> DataFrame:
        items = Items(part, edits, recall)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                ids = b["doc_id"].tolist()
                rows = [(ids[t], *rest) for t, *rest in items.search([t or "" for t in b["text"]])]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "edits"])

        return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(run, schema)

    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            found, block = scan(block) if found is None else found.unionAll(scan(block)), []
    return found if found is not None and not block else scan(block) if found is None else found.unionAll(scan(block))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds."""
    return passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
