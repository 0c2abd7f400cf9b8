"""K-means clustering of route-period rows and cluster profiles.

Training uses Spark ML ``KMeans`` with random initialisation; the lowest-cost
model of several seeded restarts is kept (the ``runs`` option of the old
MLlib API no longer exists).  Clusters are renumbered by their sorted centres
so numbering does not depend on the seed.  Assignment is a built-in
expression over the (at most k) centres, with ties going to the lower
cluster number.
"""

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.regression import assemble_features

ROUTE_FEATURES = ("iso_week", "is_weekday", "trips")


class PointCentres:
    """A k-means result with one centre per distinct point (at most k of them)."""

    class _Summary:
        trainingCost = 0.0

    def __init__(self, centres):
        self._centres = centres
        self.summary = self._Summary()

    def clusterCenters(self):
        return self._centres


def fit_route_clusters(
    routes: DataFrame, features=ROUTE_FEATURES, k: int = 5, max_iter: int = 10, runs: int = 10, seed: int = 0
):
    """Train k-means ``runs`` times with seeds ``seed .. seed+runs-1``; return the lowest-cost model.

    Route-period points repeat heavily (ISO week, weekday flag and a small
    trip count), so training runs on the distinct points weighted by how many
    rows share them: the k-means objective and its minimisers are the same,
    and the training set is bounded by the number of distinct points however
    many rows there are.  The weighted points are persisted once and the
    restarts are submitted as concurrent Spark jobs.  Ties in cost go to the
    lower seed.
    """
    from concurrent.futures import ThreadPoolExecutor

    cols = list(features)
    points = routes.groupBy(*[F.col(c).cast("double").alias(c) for c in cols]).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    data = assemble_features(points, cols).select("features", "weight")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_points = data.count()
        if n_points <= k:
            # Spark's k-means fails with fewer points than centres; then each point is its own centre (cost 0).
            return PointCentres([list(map(float, r.features)) for r in data.select("features").collect()])

        def fit(r):
            km = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed + r, featuresCol="features", weightCol="weight")
            model = km.fit(data)
            return model.summary.trainingCost, r, model

        with ThreadPoolExecutor(max_workers=max(1, runs)) as pool:
            results = list(pool.map(fit, range(runs)))
        return min(results, key=lambda t: (t[0], t[1]))[2]
    finally:
        data.unpersist()


def ordered_centres(model, features=ROUTE_FEATURES, order=("trips", "iso_week", "is_weekday")):
    """Centres as lists, sorted by the ``order`` features (at most k of them)."""
    idx = [list(features).index(f) for f in order if f in features]
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return sorted(centres, key=lambda c: tuple(c[i] for i in idx))


def centres_frame(spark, centres, names) -> DataFrame:
    """The (small) centre list as a DataFrame ``cluster, <names>``."""
    rows = [(i, *c) for i, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def assign_clusters(routes: DataFrame, centres, features=ROUTE_FEATURES, out: str = "cluster") -> DataFrame:
    """Add the number of each row's nearest centre (squared Euclidean; ties to the lower number; null without centres)."""
    if not centres:
        return routes.withColumn(out, F.lit(None).cast("int"))
    cands = []
    for i, c in enumerate(centres):
        d = F.lit(0.0)
        for f, v in zip(features, c):
            diff = F.col(f).cast("double") - F.lit(float(v))
            d = d + diff * diff
        cands.append(F.struct(d.alias("d"), F.lit(i).alias("c")))
    return routes.withColumn(out, F.array_min(F.array(*cands)).getField("c").cast("int"))


def cluster_profile(labelled: DataFrame, label: str = "cluster", value: str = "trips") -> DataFrame:
    """Rows and mean ``value`` per cluster label."""
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean_trips"))


ROUTE_KEY = ("start_station_id", "end_station_id", "year", "month", "iso_week", "is_weekday")


def join_route_clusters(routes: DataFrame, labels: DataFrame, on=ROUTE_KEY) -> DataFrame:
    """Inner equi-join of route rows to stored labels on ``on`` (by default the full row key)."""
    return routes.join(labels, list(on), "inner")


def route_only_join_profile(routes: DataFrame, labels: DataFrame, value: str = "trips", label: str = "label") -> DataFrame:
    """Profile of joining route rows to labelled rows on (start, end) alone.

    Joined literally, a route with m rows yields m x m pairs.  The same
    profile follows from per-route sums without forming any pair: a label l
    carried by n_l rows of a route with m rows and trip total S contributes
    m * n_l pairs and S * n_l left-hand trips.
    """
    route = ["start_station_id", "end_station_id"]
    left = routes.groupBy(*route).agg(F.count(F.lit(1)).alias("m"), F.sum(value).alias("s"))
    right = labels.groupBy(*route, label).agg(F.count(F.lit(1)).alias("nl"))
    joined = right.join(left, route, "inner")
    return joined.groupBy(label).agg(
        F.sum(F.col("m") * F.col("nl")).alias("pairs"),
        (F.sum(F.col("s") * F.col("nl")) / F.sum(F.col("m") * F.col("nl"))).alias("mean_trips"),
    )
