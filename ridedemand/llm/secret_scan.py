"""Secrets in texts: wide patterns find candidates, a random forest trained on labelled findings removes false ones."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: A value in quotes or after a sign of assignment that follows a word for secrets, of any length and signs.
ASSIGNED = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|token|secret|key|auth(?:orization)?|credentials?|bearer)(?:[_-]?\w{1,20})?["']?"""
                      r"""(?:\s{0,5}(?:=>|:=|[:=]|\bis\b)\s{0,5}(?:bearer\s|basic\s)?|\s{1,5}(?=["'`]))(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|([^\s"'`]+))""", re.I)
#: One of these is in every text that the pattern above can match; looking for them first is much faster.
SECRET_WORDS = ("pass", "pwd", "token", "secret", "key", "auth", "credential", "bearer")
HINTS = re.compile(r"pass(?:word|wd)?|token|secret|key|auth|credential|bearer", re.I)
FEATURES = ["length", "changes", "covered", "path", "hint", "assigned"]
TRAIN_FINDINGS, DICTIONARY = 20_000, 5_000


def dictionary(docs: DataFrame, most: int = DICTIONARY) -> frozenset[str]:
    """The most frequent words of four to twelve letters, in lower case."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) between 4 and 12")
    rows = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()
    return frozenset(r["word"] for r in rows)


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate: long runs of key characters, and values given to a word for secrets."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    low = text.lower()
    for m in ASSIGNED.finditer(text) if any(w in low for w in SECRET_WORDS) else ():
        start, end = m.span(m.lastindex)
        if m.lastindex == 4:  # without quotes, a separator at the end is not part of the value
            end = start + len(text[start:end].rstrip(",;"))
        if end > start:
            found.add((start, end))
    return sorted(found)


def features(text: str, start: int, found: str, words: frozenset[str]) -> list[float]:
    """Length, share of neighbouring characters of another kind, share covered by words, path signs, words before."""
    kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    low, at, covered = found.lower(), 0, 0
    while at < len(low):
        n = next((k for k in range(min(12, len(low) - at), 3, -1) if low[at:at + k] in words), 0)
        covered, at = covered + n, at + max(n, 1)
    before = text[max(0, start - 40):start]
    return [float(len(found)), sum(a != b for a, b in zip(kind, kind[1:])) / len(found), covered / len(found),
            float(found.count("/")), float(bool(HINTS.search(before))), float(before.rstrip(" \"'")[-1:] in ("=", ":"))]


def candidates(docs: DataFrame, words: frozenset[str]) -> DataFrame:
    """(doc_id, start, found, features...): every candidate of every whole text; start counts from 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(d, start, t[start:end], *features(t, start, t[start:end], words))
                    for d, t in zip(b["doc_id"].tolist(), b["text"]) if t for start, end in spans(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "found", *FEATURES])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        run, "doc_id long, start long, found string, " + ", ".join(f"{f} double" for f in FEATURES))


def secrets(found: DataFrame, labelled: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, start, found, score): candidates that the forest scores at ``least`` or more.

    ``labelled`` has the columns of :func:`candidates` and ``label`` (1: a secret).  At most ``TRAIN_FINDINGS`` of each
    label are used, chosen by a hash.  With fewer than two labels nothing can be removed: all candidates stay, score 1.
    """
    vector = array_to_vector(F.array(*FEATURES)).alias("features")
    mixed = F.xxhash64("doc_id", "start")
    side = lambda n: labelled.where(F.col("label") == n).orderBy(mixed, "found").limit(TRAIN_FINDINGS)
    train = side(0).unionAll(side(1)).select(F.col("label").cast("double"), vector).cache()
    if train.select("label").distinct().count() < 2:
        return found.select("doc_id", "start", "found", F.lit(1.0).alias("score"))
    model = RandomForestClassifier(numTrees=20, maxDepth=5, seed=11).fit(train)
    train.unpersist()
    scored = model.transform(found.select("doc_id", "start", "found", vector))
    return scored.select("doc_id", "start", "found", vector_to_array("probability")[1].alias("score")).where(F.col("score") >= least)
