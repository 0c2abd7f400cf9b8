"""Demand regression: features, reproducible splits and ridge-penalised Gaussian models.

``fit_demand_glm`` trains one Spark ML ``GeneralizedLinearRegression`` (Gaussian
family, identity link, L2 penalty) for one station.  Fitting
one model per station that way would need one Spark job per station, so
``fit_ridge_by_group`` fits every group at once: Spark aggregates each group's
covariances in one pass, and a small NumPy solve per group applies the
standardised ridge formula that Spark's solver uses,

    b = (C + (reg / s) * diag(C))^-1 c,   intercept = mean(y) - b . mean(x),

with C the population covariance of the features, c their covariance with the
label and s the label's population standard deviation.  A constant feature
gets coefficient 0 and a constant label gives an intercept-only model.
"""

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

# Hex prefix of an md5 digest below which a row goes to training: 0x9999999a
# is 60% of 2^32.
TRAIN_BELOW = {0.6: "9999999a"}


def assemble_features(df: DataFrame, cols, label: str | None = None, out: str = "features") -> DataFrame:
    """Add a dense feature vector of ``cols`` (no scaling or encoding); ``label`` becomes ``label``."""
    src = df.select("*", *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    va = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(cols))], outputCol=out, handleInvalid="skip")
    res = va.transform(src).drop(*[f"_x{i}" for i in range(len(cols))])
    if label is not None:
        res = res.withColumn("label", F.col(label).cast("double"))
    return res


def split_hash(seed: int, keys) -> Column:
    """First eight hex digits of md5 over ``seed`` and ``keys`` joined by ``|``."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8)


def train_test_split(df: DataFrame, weights=(0.6, 0.4), seed: int = 11, keys=None):
    """Split rows into (train, test).

    With ``keys`` the split is a hash of the seed and the key values, so the
    same input and seed give the same split under any partitioning; without
    them it is Spark's ``randomSplit``.
    """
    if keys is None:
        return tuple(df.randomSplit(list(weights), seed))
    share = weights[0] / float(sum(weights))
    cut = TRAIN_BELOW.get(round(share, 6)) or format(int(share * (1 << 32)), "08x")
    h = split_hash(seed, keys)
    return df.filter(h < F.lit(cut)), df.filter(h >= F.lit(cut))


def split_label(df: DataFrame, weights=(0.6, 0.4), seed: int = 11, keys=("trip_date",)) -> DataFrame:
    """``df`` with ``split`` = ``train`` or ``test`` from the reproducible hash split."""
    share = weights[0] / float(sum(weights))
    cut = TRAIN_BELOW.get(round(share, 6)) or format(int(share * (1 << 32)), "08x")
    return df.withColumn("split", F.when(split_hash(seed, keys) < F.lit(cut), "train").otherwise("test"))


def fit_demand_glm(train: DataFrame, reg_param: float = 0.3, max_iter: int = 10, features: str = "features"):
    """Gaussian GLM with identity link and L2 penalty ``reg_param`` (a ridge regression)."""
    glr = GeneralizedLinearRegression(
        family="gaussian", link="identity", regParam=reg_param, maxIter=max_iter, featuresCol=features, labelCol="label"
    )
    return glr.fit(train)


def predict_demand(model, df: DataFrame) -> DataFrame:
    """Score rows with a fitted model; predictions are neither clipped nor rounded."""
    return model.transform(df)


def _moments(df: DataFrame, keys, features, label) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my"), F.stddev_pop(label).alias("sy")]
    p = len(features)
    for i, f in enumerate(features):
        aggs.append(F.avg(f).alias(f"mx{i}"))
        aggs.append(F.covar_pop(f, label).alias(f"cy{i}"))
        for j in range(i, p):
            aggs.append(F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}"))
    src = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias(label))
    return src.groupBy(*keys).agg(*aggs)


def _solve_factory(p: int, reg: float, key_names):
    def solve(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                b = np.zeros(p)
                s = r["sy"]
                if r["n"] > 1 and s is not None and np.isfinite(s) and s > 0:
                    c = np.array([[r[f"c{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)], dtype=float)
                    cy = np.array([r[f"cy{i}"] for i in range(p)], dtype=float)
                    live = np.diag(c) > 0
                    if live.any():
                        cl = c[np.ix_(live, live)]
                        m = cl + (reg / s) * np.diag(np.diag(cl))
                        b[live] = np.linalg.solve(m, cy[live])
                mx = np.array([r[f"mx{i}"] for i in range(p)], dtype=float)
                intercept = float(r["my"] - b @ mx)
                rows.append([r[k] for k in key_names] + [int(r["n"]), intercept, b.tolist()])
            yield pd.DataFrame(rows, columns=[*key_names, "n", "intercept", "coefficients"])

    return solve


def fit_ridge_by_group(df: DataFrame, keys, features, label: str = "label", reg_param: float = 0.3) -> DataFrame:
    """Per group: ``n``, ``intercept`` and ``coefficients`` (``array<double>``, in ``features`` order).

    One aggregate pass computes each group's moments with Spark's numerically
    stable covariance aggregates; the per-group solve touches only that
    group's few numbers.
    """
    keys, features = list(keys), list(features)
    mom = _moments(df, keys, features, label)
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        ]
    )
    return mom.mapInPandas(_solve_factory(len(features), float(reg_param), keys), schema)


def score_by_group(df: DataFrame, models: DataFrame, keys, features, out: str = "prediction", how: str = "inner") -> DataFrame:
    """Add ``out`` = intercept + coefficients . features using each row's group model.

    ``models`` has one row per group, so Spark broadcasts it at run time when
    its measured size allows and shuffles both sides otherwise.  With
    ``how="left"`` rows of a group without a model stay, with a null ``out``.
    """
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("coefficients")[i] * F.col(f).cast("double")
    joined = df.join(models.select(*keys, "intercept", "coefficients"), list(keys), how)
    return joined.withColumn(out, pred).drop("intercept", "coefficients")
