"""Toxic texts, found also where words are disguised by look-alike signs, spacing or repeated letters.

A disguised word is a lattice of letters that its signs may stand for.  The Viterbi path through it under a letter
model of the whole corpus restores the word.  Restored words are then weighed by how often their beginnings occur in
texts labelled toxic, and the heaviest words of a text give its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.llm.common import fold, table
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

#: Most labelled texts to learn from, most word beginnings kept, distinct words that a task counts before it passes them on.
TRAIN_TEXTS, MOST_WEIGHTS, FLUSH = 10_000, 20_000, 200_000
#: Letters that a sign may stand for.
LOOKS = {"0": "o", "1": "il", "!": "il", "|": "il", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "+": "t", "8": "b", "9": "g"}
LETTER = r"[^\W\d_]"
SIGN = r"[013-57-9|@$+]"
#: Words with signs between, before or after letters, or with a letter three times; an exclamation mark at the end is none.
#: Anchored at the start of a word, so that a long word is searched once and not again from each of its letters.
DISGUISED = re.compile(rf"(?<!\S)(?:\S*?(?:{LETTER}[0-9!|@$+*._-]+{LETTER}|({LETTER})\1\1|{LETTER}[!*._-]*{SIGN}|(?:{SIGN}|!){LETTER})|[0-9@$!]+{LETTER}{{2}})\S*")
SPACED = re.compile(rf"(?<!\S)(?:{LETTER}|{SIGN}|!)(?:[ .*_-](?:{LETTER}|{SIGN}|!)){{3,}}(?!\S)")
WORDS = re.compile(rf"{LETTER}+")
ALPHABET = frozenset("abcdefghijklmnopqrstuvwxyzàâäáãåæçéèêëíìîïñóòôöõøœúùûüýÿß")


def known(letter: str) -> str:
    """The letter itself, or ? for letters outside the model's alphabet (which bounds the model's size)."""
    return letter if letter in ALPHABET or letter == "^" else "?"


def restore(word: str, model: dict[str, float]) -> str:
    """Most likely word behind a disguised one; ``model``: log chance of each letter after the two before it."""
    word = word.lower()
    paths = {"^^": (0.0, "")}
    for run in re.finditer(r"(.)\1*", word, re.S):
        sign, n = run[1], len(run[0])
        if sign.isalpha():
            options = [(sign, 0.0)] if n == 1 else [(sign, -2.0 if n > 2 else -4.0), (sign * 2, -3.0 if n > 2 else 0.0)]
        elif sign in LOOKS:
            options = [(c * k, -1.5) for c in LOOKS[sign] for k in {1, min(n, 2)}] + [("", -5.0)]
        else:
            options = [("", -0.5)]
        new: dict[str, tuple[float, str]] = {}
        for state, (cost, text) in paths.items():
            for letters, paid in options:
                s, c = state, cost + paid
                for x in letters:
                    c += model.get(s + known(x), -9.0)
                    s = s[1] + known(x)
                if s not in new or c > new[s][0]:
                    new[s] = (c, text + letters)
        paths = new
    return max(paths.values())[1]


def restored(text: str, model: dict[str, float], memory: dict[str, str] | None = None) -> str:
    """The text with every disguised word restored; all else stays.  ``memory`` keeps restored words for later texts."""
    memory = {} if memory is None else memory

    def word(found: str) -> str:
        core = found.rstrip("!?.,;:")
        if core not in memory:
            memory[core] = restore(core, model)
        return memory[core] + found[len(core):]

    def joined(m: re.Match[str]) -> str:
        return word(re.sub(r"[ .*_-]", "", m[0])) if WORDS.search(m[0]) else m[0]  # numbers alone stay

    return DISGUISED.sub(lambda m: word(m[0]), SPACED.sub(joined, text))


def letter_model(docs: DataFrame) -> dict[str, float]:
    """Log chance of a letter after two others, from the words of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        row = lambda: pd.DataFrame({"word": list(seen), "n": list(seen.values())})
        for b in batches:
            for t in b["text"]:
                seen.update((t or "").split())
                if len(seen) > FLUSH:
                    yield row()
                    seen = Counter()
        if seen:
            yield row()

    def triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for b in batches:
            for word, n in zip(b["word"], b["n"]):
                for w in WORDS.findall(word.lower()):
                    line = "^^" + "".join(map(known, w))
                    for i in range(len(w)):
                        seen[line[i:i + 3]] += n
        if seen:
            yield pd.DataFrame({"triple": list(seen), "n": list(seen.values())})

    words = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = words.mapInPandas(triples, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    before: Counter[str] = Counter()
    for r in rows:
        before[r["triple"][:2]] += r["n"]
    return {r["triple"]: math.log((r["n"] + 0.1) / (before[r["triple"][:2]] + 6)) for r in rows}


def beginnings(word: str) -> list[str]:
    """What a word may be known by: its first four to six letters, and the whole word."""
    return [*{word[:k] for k in (4, 5, 6) if len(word) > k}, word + "$"]


class Scorer:
    """Restores texts and weighs their words; remembers words it has seen, up to a bound."""

    def __init__(self, model: dict[str, float], weights: dict[str, float]):
        self.model, self.weights, self.seen, self.memory = model, weights, {}, {}

    def words(self, text: str | None) -> set[str]:
        if len(self.memory) > FLUSH:
            self.memory = {}
        return set(restored(text or "", self.model, self.memory).lower().split())

    def weight(self, raw: str) -> float:
        return max((self.weights.get(b, 0.0) for w in WORDS.findall(raw) for b in beginnings(w)), default=0.0)

    def top(self, text: str | None) -> list[float]:
        """The three largest word weights of a text."""
        if len(self.seen) > 500_000:
            self.seen = {}
        words = self.words(text)
        for w in words.difference(self.seen):
            self.seen[w] = self.weight(w)
        return sorted(filter(None, map(self.seen.__getitem__, words)), reverse=True)[:3] + [0.0] * 3


def word_weights(train: DataFrame, model: dict[str, float]) -> dict[str, float]:
    """Log odds of ``toxic`` for texts with a word beginning, drawn towards the share of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, every, toxic, names = Scorer(model, {}), Counter(), Counter(), {}
        for b in batches:
            for text, label in zip(b["text"], b["toxic"]):
                found = set()
                for w in scorer.words(text):
                    if w not in names:
                        names[w] = [x for p in WORDS.findall(w) for x in beginnings(p)]
                    found.update(names[w])
                every.update([*found, ""])
                if label:
                    toxic.update([*found, ""])
            names = {} if len(names) > FLUSH else names
        yield pd.DataFrame({"name": list(every), "n": list(every.values()), "toxic": [toxic[x] for x in every]})

    counts = train.select("text", "toxic").mapInPandas(count, "name string, n long, toxic long").groupBy("name").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    rows = counts.where("toxic >= 3 or name = ''").orderBy(F.expr("name = ''").desc(), F.expr("toxic / (n + 10)").desc(), "name").limit(MOST_WEIGHTS).collect()
    base = next(((r["toxic"] + 1) / (r["n"] + 2) for r in rows if not r["name"]), 0.5)
    odds = lambda p: math.log(p / (1 - p))
    found = {r["name"]: odds((r["toxic"] + 10 * base) / (r["n"] + 10.001)) - odds(base) for r in rows if r["name"]}
    return {k: v for k, v in found.items() if v > 0.5}


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly penalised logistic regression with intercept, by Newton steps."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row: chance that its text is toxic, as ``labels`` (doc_id, toxic) mark it.

    Word weights come from half of at most ``TRAIN_TEXTS`` labelled texts, chosen by a hash of doc_id; the other half
    sets the final curve.  Null texts count as empty, null labels are left out.
    """
    model = letter_model(docs)
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_TEXTS)
    train = docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("half", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(2)))
    weights = word_weights(train.where("half = 0"), model)

    def tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model, weights)
        for b in batches:
            top = np.array([scorer.top(t)[:3] for t in b["text"]]).reshape(-1, 3)
            yield pd.DataFrame({"key": b.iloc[:, 0], "a": top[:, 0], "b": top[:, 1], "c": top[:, 2]})

    fit = train.where("half = 1").select("toxic", "text").mapInPandas(tops, "key long, a double, b double, c double").toPandas()
    curve = logistic(fit[["a", "b", "c"]].to_numpy(), (fit["key"] > 0).to_numpy(float))
    total = F.col("a") * float(curve[0]) + F.col("b") * float(curve[1]) + F.col("c") * float(curve[2]) + float(curve[3])
    return docs.select("doc_id", "text").mapInPandas(tops, "key long, a double, b double, c double").select(
        F.col("key").alias("doc_id"), (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out fold."""
    labels = table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    return score_toxicity(table(spark, data_dir, "documents"), labels).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
