"""Text quality by a sparse ensemble of rules.

Shallow trees over text statistics supply conjunctive rules (every path from a root to a node); a lasso
logistic regression keeps few of them; the kept rules and weights compile into one Spark column expression.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.llm.common import WORD, fold, stored, table

#: Most labelled rows that a model is fitted on.
TRAIN_ROWS = 20_000

Rule = tuple[tuple[int, float, bool], ...]  # (statistic, threshold, true where the value is at most the threshold)


def statistics(text: Column) -> dict[str, Column]:
    """Counts and shares of a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.regexp_count(text, F.lit(WORD))
    share = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / chars
    parts = F.split(text, r"[\x20\x09-\x0D]+")
    return {
        "words": words.cast("double"),
        "word_length": chars / F.greatest(words, F.lit(1)),
        "distinct_words": F.size(F.array_distinct(parts)) / F.size(parts),
        "signs": share(r"[!-&(-+/:-@\[-`{-~]+"),
        "digits": share("[0-9]+"),
        "capitals": share(r"\p{Lu}+"),
        "stops": share("[.,]+"),
    }


def tree_rules(node, path: Rule = ()) -> list[Rule]:
    """Conditions on the way to each node of a fitted tree."""
    if not node.getClass().getSimpleName().startswith("Internal"):
        return [path]
    at = (node.split().featureIndex(), float(node.split().threshold()))
    found = [path] if path else []
    return found + tree_rules(node.leftChild(), (*path, (*at, True))) + tree_rules(node.rightChild(), (*path, (*at, False)))


def rule_column(rule: Rule, values: list[Column]) -> Column:
    """1 where every condition of the rule holds, else 0."""
    tests = [values[i] <= t if low else values[i] > t for i, t, low in rule]
    return reduce(Column.__and__, tests).cast("double")


def fit_rules(train: DataFrame, names: list[str], most: int = TRAIN_ROWS, trees: int = 10, depth: int = 3,
              penalty: float = 0.002) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules for ``label`` (0/1), from at most ``most`` rows chosen by a hash of doc_id.

    With fewer than two classes there are no rules, and the intercept gives the share of label 1.
    """
    rows = train.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = rows.withColumn("features", array_to_vector(F.array(*names))).repartition(2).cache()
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < n:
        return float(np.log((ones + 1) / (n - ones + 1))), []
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree._java_obj.rootNode()) if r})
    holds = array_to_vector(F.array(*(rule_column(r, [F.col(c) for c in names]) for r in rules)))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=25, standardization=False).fit(
        rows.select("label", holds.alias("features")))
    rows.unpersist()
    return float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients) if w]


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row: the chance that a text is good (``labels``: doc_id, quality), from its text alone.

    Repeated labels of a document count as often as they occur; null labels are left out.
    """
    measured = docs.select("doc_id", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    names = measured.columns[1:]
    measured = stored(measured, "quality-statistics")
    train = measured.join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    intercept, rules = fit_rules(train, names)
    total = reduce(Column.__add__, [rule_column(r, [F.col(c) for c in names]) * w for r, w in rules], F.lit(intercept))
    return measured.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the held-out fold."""
    return table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out fold."""
    scored = score_quality(table(spark, data_dir, "documents"), training_labels(spark, data_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
