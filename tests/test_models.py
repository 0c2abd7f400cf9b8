"""Regression, splits, k-means, PageRank, prediction metrics and approximate reports."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridedemand.operators import approx, clustering, graph, metrics, regression
from ridedemand.plans.prediction_reports import _file_errors
from ridedemand.sources.predictions import read_prediction_csv

REG_ROWS = [(1, 0, 10.0), (1, 1, 18.0), (3, 0, 16.0), (3, 1, 24.0)]


def test_spark_glm_matches_ridge_fixture(spark):
    df = spark.createDataFrame(REG_ROWS, "iso_week int, is_weekday int, label double")
    model = regression.fit_demand_glm(regression.assemble_features(df, ["iso_week", "is_weekday"]), 0.3, 10)
    assert list(model.coefficients) == pytest.approx([2.830189, 7.547170], abs=1e-6)
    assert model.intercept == pytest.approx(7.566038, abs=1e-6)
    pred = regression.predict_demand(model, regression.assemble_features(df, ["iso_week", "is_weekday"]))
    assert metrics.mean_absolute_error(pred).first().mae == pytest.approx(0.226415, abs=1e-6)


def test_grouped_ridge_matches_spark_glm(spark):
    rng = np.random.default_rng(5)
    rows = [("a", int(w), int(d), float(3 * w + 8 * d + rng.normal())) for w, d in rng.integers(0, [53, 2], size=(60, 2))]
    rows += [("b", 1, 0, 10.0), ("b", 1, 1, 18.0), ("b", 3, 0, 16.0), ("b", 3, 1, 24.0)]
    rows += [("const_label", 4, 1, 5.0), ("const_label", 9, 0, 5.0), ("one_day", 3, 1, 7.0)]
    rows += [("const_feature", 7, 0, 3.0), ("const_feature", 7, 1, 6.0), ("const_feature", 7, 1, 8.0)]
    df = spark.createDataFrame(rows, "g string, iso_week int, is_weekday int, label double")
    fits = {r.g: r for r in regression.fit_ridge_by_group(df, ["g"], ["iso_week", "is_weekday"]).collect()}
    assert fits["b"].coefficients == pytest.approx([2.830189, 7.547170], abs=1e-6)
    assert fits["const_label"].coefficients == [0.0, 0.0] and fits["const_label"].intercept == 5.0
    assert fits["one_day"].coefficients == [0.0, 0.0] and fits["one_day"].intercept == 7.0
    assert fits["const_feature"].coefficients[0] == 0.0
    for g in ("a", "b", "const_feature"):
        sub = regression.assemble_features(df.filter(F.col("g") == g), ["iso_week", "is_weekday"])
        m = regression.fit_demand_glm(sub, 0.3, 10)
        assert fits[g].coefficients == pytest.approx(list(m.coefficients), rel=1e-8, abs=1e-10), g
        assert fits[g].intercept == pytest.approx(m.intercept, rel=1e-8), g


def test_hash_split_reproducible_disjoint_complete(spark):
    df = spark.range(2000).select(F.lit(320).alias("station"), F.date_add(F.lit("2014-01-01").cast("date"), F.col("id").cast("int")).alias("trip_date"))
    one = regression.split_label(df.repartition(1), keys=("station", "trip_date"))
    many = regression.split_label(df.repartition(7), keys=("station", "trip_date"))
    a = {(str(r.trip_date), r.split) for r in one.collect()}
    b = {(str(r.trip_date), r.split) for r in many.collect()}
    assert a == b and len(a) == 2000
    share = sum(1 for _, s in a if s == "train") / 2000
    assert abs(share - 0.6) < 3 * np.sqrt(0.24 / 2000)
    train, test = regression.train_test_split(df, keys=("station", "trip_date"))
    assert train.count() + test.count() == 2000 and train.join(test, ["station", "trip_date"]).count() == 0


def test_kmeans_invariants(spark):
    rng = np.random.default_rng(1)
    rows = []
    for c in (1, 20, 60, 150, 400):
        for _ in range(40):
            rows.append((int(rng.integers(1, 53)), int(rng.integers(0, 2)), int(c + rng.integers(0, 3))))
    df = spark.createDataFrame(rows, "iso_week int, is_weekday int, trips long")
    model = clustering.fit_route_clusters(df, ("trips",), 5, 10, 4, 0)
    centres = clustering.ordered_centres(model, ("trips",), ("trips",))
    assert len(centres) <= 5
    assigned = clustering.assign_clusters(df, centres, ("trips",)).collect()
    for r in assigned:
        d = [(r.trips - c[0]) ** 2 for c in centres]
        assert d[r.cluster] == min(d) and r.cluster == d.index(min(d))
    two = spark.createDataFrame([(1, 1, 1)] * 10 + [(2, 0, 50)] * 10, "iso_week int, is_weekday int, trips long")
    m2 = clustering.fit_route_clusters(two, clustering.ROUTE_FEATURES, 5, 10, 2, 0)
    assert len(m2.clusterCenters()) <= 2


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0), (4, 1, 5.0), (3, 5, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r.node: r.score for r in graph.pagerank(df).collect()}
    ids = sorted(got)
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[ix[s], ix[d]] += x
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        step = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 0)
        r = 0.15 / n + 0.85 * (r @ step + r[out == 0].sum() / n)
    for v in ids:
        assert got[v] == pytest.approx(r[ix[v]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


PRED_FILES = {"72.csv": "label,prediction\n3,4\n8,6\n", "79.csv": "label,prediction\n5,12\n",
              "320.csv": "label,prediction\n0,0\n", "notes.txt": "not a prediction file\n"}


def test_prediction_files_and_errors(spark, tmp_dir):
    run = os.path.join(tmp_dir, "run1")
    os.makedirs(run)
    for name, text in PRED_FILES.items():
        with open(os.path.join(run, name), "w") as f:
            f.write(text)
    rows = read_prediction_csv(spark, run, 1, "glm")
    assert rows.select("file_name").distinct().count() == 3
    mae = {r.file_name: r.mae for r in metrics.mean_absolute_error(rows, ["file_name"]).collect()}
    assert mae == {"72.csv": 1.5, "79.csv": 7.0, "320.csv": 0.0}
    err = {r.file_name: r.normalized_error for r in _file_errors(rows).collect()}
    assert err["72.csv"] == pytest.approx(0.2) and err["79.csv"] == pytest.approx(0.538462, abs=1e-6)
    assert err["320.csv"] is None
    overall = metrics.overall_normalized_error(_file_errors(rows), ["run_id"]).first()
    assert overall.files == 2 and overall.overall == pytest.approx(0.369231, abs=1e-6)


def _typed(spark, rows):
    df = spark.createDataFrame(rows, "start_id int, start_ts timestamp_ntz, bike_int int, duration_s double")
    return df.withColumn("start_id_num", F.col("start_id"))


def test_approx_distinct_and_quantiles_within_bounds(spark):
    import datetime

    rng = np.random.default_rng(7)
    t0 = datetime.datetime(2016, 5, 3, 8, 0)
    rows = [(1, t0, int(b), float(d)) for b, d in zip(rng.integers(0, 5000, 20000), rng.exponential(600, 20000))]
    rows += [(2, t0, int(b), 100.0 + i) for i, b in enumerate(rng.integers(0, 40, 90))]
    df = _typed(spark, rows)
    est = {r.station_id: r.bikes for r in approx.approx_distinct_bikes(df).collect()}
    exact = {r.start_id: r.n for r in df.groupBy("start_id").agg(F.count_distinct("bike_int").alias("n")).collect()}
    assert est[2] == exact[2]
    assert abs(est[1] - exact[1]) <= 0.05 * exact[1]
    q = {r.station_id: r for r in approx.approx_duration_quantiles(df).collect()}
    durs = np.sort(np.array([d for s, _, _, d in rows if s == 1]))
    n = len(durs)
    for p, v in ((0.5, q[1].p50_s), (0.9, q[1].p90_s), (0.99, q[1].p99_s)):
        rank = int(np.ceil(p * n))
        lo, hi = np.searchsorted(durs, v, "left") + 1, np.searchsorted(durs, v, "right")
        assert v in durs and lo - 0.01 * n <= rank <= hi + 0.01 * n


def test_weighted_kmeans_matches_row_cost(spark):
    rows = [(w, d, t) for w, d, t in [(1, 1, 1)] * 30 + [(20, 0, 2)] * 20 + [(40, 1, 9)] * 5 + [(52, 0, 30)] * 2]
    df = spark.createDataFrame(rows, "iso_week int, is_weekday int, trips long")
    model = clustering.fit_route_clusters(df, clustering.ROUTE_FEATURES, 3, 10, 3, 0)
    centres = clustering.ordered_centres(model)
    assigned = clustering.assign_clusters(df, centres).collect()
    cost = sum(sum((getattr(r, f) - centres[r.cluster][i]) ** 2 for i, f in enumerate(clustering.ROUTE_FEATURES)) for r in assigned)
    assert cost == pytest.approx(model.summary.trainingCost, rel=1e-9, abs=1e-9)
