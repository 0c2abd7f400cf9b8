"""Demand models, clustering, graph ranking and weather-joined demand reports.

Each function takes ``(spark, data_dir)`` with ``trip_records.parquet`` (and
``weather_lines.parquet`` where weather is used) in ``data_dir``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.operators import approx, clustering, demand, graph, metrics, regression, trip_weather, weather
from ridedemand.operators.cleaning import birth_year_fill_value, impute_birth_year
from ridedemand.operators.ordering import row_positions
from ridedemand.plans.trip_reports import _trips
from ridedemand.plans.weather_reports import daily_weather_features
from ridedemand.session import checkpoint_root, data_path, run_folder, stored
from ridedemand.sources.predictions import read_predictions
from ridedemand.sources.sinks import write_named_files
from ridedemand.sources.trips import read_trip_records, typed_trips
from ridedemand.sources.weather import parse_weather_lines, read_weather_lines

FEATURES = ("iso_week", "is_weekday")
WEATHER_FEATURES = ("iso_week", "is_weekday", "temp_c", "rain_mm")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.station_daily_demand(_trips(spark, data_dir)).withColumn("label", F.col("demand").cast("double"))


def _materialized(df: DataFrame) -> DataFrame:
    """Write a reused intermediate (station-day sized) to the checkpoint folder once.

    The reliable checkpoint survives executor loss and keeps the trip scan
    from running again for each consumer.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Demand split and the single-station model ---------------------------------

def demand_train_test_split(spark: SparkSession, data_dir: str, station_id: int = 320, seed: int = 11) -> DataFrame:
    """Station demand days labelled ``train`` (about 60%) or ``test``, reproducibly."""
    days = demand.filter_station(_daily(spark, data_dir), station_id, drop=False)
    days = days.withColumn("station", F.col("station_id"))
    return regression.split_label(days, (0.6, 0.4), seed, ("station", "trip_date")).select("trip_date", "split")


def station_glm_predictions(trips: DataFrame, station_id: int = 320, seed: int = 11, reg_param: float = 0.3) -> DataFrame:
    """Test-day predictions of the ridge GLM fitted on one station's training days; null where there are none."""
    days = demand.filter_station(demand.station_daily_demand(trips), station_id, drop=False)
    days = days.withColumn("label", F.col("demand").cast("double")).withColumn("station", F.col("station_id"))
    labelled = _materialized(regression.split_label(days, (0.6, 0.4), seed, ("station", "trip_date")))
    data = regression.assemble_features(labelled, list(FEATURES))
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    if train.isEmpty():
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = regression.predict_demand(regression.fit_demand_glm(train, reg_param, 10), test)
    return scored.select("trip_date", "iso_week", "is_weekday", "label", "prediction")


def station_demand_glm(spark: SparkSession, data_dir: str, station_id: int = 320) -> DataFrame:
    """One station's test days with the ridge GLM's predictions."""
    return station_glm_predictions(_trips(spark, data_dir), station_id)


def run_station_demand_glm(spark: SparkSession, trips_path: str, station_id: int = 320):
    """Standalone job: fit one station's model and report its mean absolute test error."""
    preds = station_glm_predictions(typed_trips(read_trip_records(spark, trips_path)), station_id).cache()
    err = metrics.mean_absolute_error(preds).first()
    return preds, (err["mae"] if err else None)


def main(argv=None) -> None:
    """Command line: ``python -m ridedemand.plans.model_reports TRIPS_PATH [--station 320]``."""
    ap = argparse.ArgumentParser(description="Fit the station demand GLM and print its test error.")
    ap.add_argument("trips_path", help="Parquet trip lines (file_name and the 15 raw fields)")
    ap.add_argument("--station", type=int, default=320)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("station-demand-glm").getOrCreate()
    preds, mae = run_station_demand_glm(spark, args.trips_path, args.station)
    n = preds.count()
    print(f"station {args.station}: {n} test days, mean absolute error {mae}")


# Models for every station ----------------------------------------------------

def _per_station_models(daily: DataFrame, features=FEATURES) -> DataFrame:
    return regression.fit_ridge_by_group(daily, ["station_id"], list(features), "label", 0.3)


def per_station_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge model of week and weekday per start station, with in-sample MAE."""
    daily = _materialized(_daily(spark, data_dir))
    models = _per_station_models(daily)
    scored = regression.score_by_group(daily, models, ["station_id"], list(FEATURES))
    mae = scored.groupBy("station_id").agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"))
    return models.join(mae, "station_id").select(
        "station_id",
        F.col("n").alias("days"),
        "intercept",
        F.col("coefficients")[0].alias("coef_week"),
        F.col("coefficients")[1].alias("coef_weekday"),
        "mae",
    )


def demand_glm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-day scored by its station's ridge model."""
    daily = _materialized(_daily(spark, data_dir))
    scored = regression.score_by_group(daily, _per_station_models(daily), ["station_id"], list(FEATURES))
    return scored.select("station_id", "trip_date", "label", "prediction")


# Demand joined with weather ------------------------------------------------

def _city(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.city_daily_weather(daily_weather_features(spark, data_dir))


def _with_weather(daily: DataFrame, city: DataFrame) -> DataFrame:
    # One row per date: bounded by the calendar span, so it is broadcast.
    c = F.broadcast(city.withColumnRenamed("obs_date", "trip_date"))
    return daily.join(c, "trip_date", "left")


def demand_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day departures with the city's daily temperature and rain."""
    daily = demand.station_daily_demand(_trips(spark, data_dir))
    return _with_weather(daily, _city(spark, data_dir)).select("station_id", "trip_date", "demand", "temp_c", "rain_mm")


def rainy_day_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, mean daily departures on dry and on wet days."""
    daily = demand.station_daily_demand(_trips(spark, data_dir))
    j = _with_weather(daily, _city(spark, data_dir)).filter(F.col("rain_mm").isNotNull())
    dry = F.col("rain_mm") == 0
    wet = F.col("rain_mm") > 0
    out = j.groupBy("station_id").agg(
        F.count_if(dry).alias("dry_days"),
        F.count_if(wet).alias("wet_days"),
        F.avg(F.when(dry, F.col("demand"))).alias("dry_mean"),
        F.avg(F.when(wet, F.col("demand"))).alias("wet_mean"),
    )
    return out.withColumn("ratio", F.try_divide("wet_mean", "dry_mean"))


def temperature_band_demand(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """City-wide trips per day by band of daily temperature (``width`` degrees)."""
    trips = _trips(spark, data_dir).filter(F.col("start_ts").isNotNull())
    per_day = trips.groupBy(F.to_date("start_ts").alias("obs_date")).agg(F.count(F.lit(1)).alias("trips"))
    city = _city(spark, data_dir).filter(F.col("temp_c").isNotNull())
    days = city.join(per_day, "obs_date", "left").select(
        (F.floor(F.col("temp_c") / width) * width).cast("int").alias("band_c"),
        F.coalesce("trips", F.lit(0)).alias("trips"),
    )
    return days.groupBy("band_c").agg(
        F.count(F.lit(1)).alias("days"), F.sum("trips").cast("long").alias("trips"), F.avg("trips").alias("trips_per_day")
    )


def glm_weather_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, in-sample normalized error without and with daily temperature and rain."""
    daily = _materialized(_with_weather(_daily(spark, data_dir), _city(spark, data_dir)).filter(
        F.col("temp_c").isNotNull() & F.col("rain_mm").isNotNull()
    ))
    key = ["station_id"]
    plain = regression.score_by_group(daily, _per_station_models(daily, FEATURES), key, list(FEATURES), "p0")
    both = regression.score_by_group(plain, _per_station_models(daily, WEATHER_FEATURES), key, list(WEATHER_FEATURES), "p1")
    out = both.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"),
        metrics.normalized_error_expr("label", "p0").alias("error_without"),
        metrics.normalized_error_expr("label", "p1").alias("error_with"),
    )
    return out.filter(F.col("days") >= 2)


def _weather_days(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Station-days with temperature and rain, ``label`` = departures; written once."""
    daily = demand.station_daily_demand(trips).withColumn("label", F.col("demand").cast("double"))
    city = weather.city_daily_weather(weather.daily_weather(weather.filled_weather(parse_weather_lines(lines))))
    return _materialized(_with_weather(daily, city).filter(F.col("temp_c").isNotNull() & F.col("rain_mm").isNotNull()))


def held_out_predictions(days: DataFrame, seed: int = 11) -> DataFrame:
    """Test-day predictions of every station's demand model without (``glm``) and with (``glm_weather``) weather.

    About 60% of a station's days train; both models share the split, which
    depends on seed, station and date alone.
    """
    split = regression.split_label(days, (0.6, 0.4), seed, ("station_id", "trip_date"))
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    both = None
    for name, features in (("glm", FEATURES), ("glm_weather", WEATHER_FEATURES)):
        scored = regression.score_by_group(test, _per_station_models(train, features), ["station_id"], list(features), how="left")
        rows = scored.select(F.lit(name).alias("model_name"), "station_id", "trip_date", "label", "prediction")
        both = rows if both is None else both.unionByName(rows)
    return both


def run_prediction_files(spark: SparkSession, trips_path: str, weather_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Standalone job: write every station's held-out predictions as ``<out_dir>/<model>/<station_id>.csv``.

    Returns the predictions and, per model and station, the normalized error
    of the files as the error report reads them.
    """
    predictions = _materialized(held_out_predictions(_weather_days(typed_trips(read_trip_records(spark, trips_path)), read_weather_lines(spark, weather_path))))
    errors = None
    for run, model in enumerate(("glm", "glm_weather")):
        rows = predictions.filter(F.col("model_name") == model).drop("model_name")
        names = write_named_files(rows, "station_id", ["trip_date"], f"{out_dir}/{model}", ".csv", "csv", header=True)
        if names:
            read = metrics.normalized_error(read_predictions(spark, f"{out_dir}/{model}", run, model), ["model_name", "station_id"])
            errors = read if errors is None else errors.unionByName(read)
    return predictions, errors


def station_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of every station with and without weather, also written as one file per model and station."""
    predictions, _ = run_prediction_files(
        spark, data_path(data_dir, "trip_records"), data_path(data_dir, "weather_lines"), run_folder(spark, "station_prediction_files")
    )
    return predictions


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by the change in daily departures per degree of temperature and per millimetre of rain."""
    days = _weather_days(_trips(spark, data_dir), read_weather_lines(spark, data_path(data_dir, "weather_lines")))
    means = days.groupBy("station_id").agg(F.avg("label").alias("mean_departures"))
    fits = _per_station_models(days, WEATHER_FEATURES).filter(F.col("n") >= 2).join(means, "station_id").select(
        "station_id", F.col("n").alias("days"), "mean_departures",
        F.col("coefficients")[2].alias("per_degree"), F.col("coefficients")[3].alias("per_mm"),
    )
    for column, rank in (("per_degree", "temp_rank"), ("per_mm", "rain_rank")):
        fits = row_positions(fits, [F.abs(column).desc(), "station_id"], position=rank)
    return fits.withColumns({r: (F.col(r) + 1).cast("int") for r in ("temp_rank", "rain_rank")})


# Trips and single readings ------------------------------------------------------

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_weather.weather_readings(parse_weather_lines(read_weather_lines(spark, data_path(data_dir, "weather_lines"))))


def trip_weather_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted trip with the weather at the moment it started."""
    return trip_weather.trip_weather_at_start(_trips(spark, data_dir), _readings(spark, data_dir))


def rain_spell_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each spell of rain: trips caught on the way, trips begun in it, and the seconds ridden in it."""
    return trip_weather.rain_spell_trips(_trips(spark, data_dir), _materialized(trip_weather.rain_spells(_readings(spark, data_dir))))


# Clustering --------------------------------------------------------------------

def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.route_rows(_trips(spark, data_dir))


def route_clusters(routes: DataFrame, k: int = 5, features=clustering.ROUTE_FEATURES, runs: int = 10):
    """The best k-means model's ordered centres and the rows assigned to them.

    The route-period table is written to the checkpoint folder once, since
    training and assignment both read it.
    """
    routes = _materialized(routes)
    model = clustering.fit_route_clusters(routes, features, k, 10, runs, 0)
    order = [f for f in ("trips", "iso_week", "is_weekday") if f in features]
    centres = clustering.ordered_centres(model, features, order)
    return centres, clustering.assign_clusters(routes, centres, features)


_CENTRE_NAMES = {"iso_week": "centre_week", "is_weekday": "centre_weekday", "trips": "centre_trips"}


def route_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the five-cluster k-means model over route-period points."""
    centres, _ = route_clusters(_routes(spark, data_dir))
    names = [_CENTRE_NAMES[f] for f in clustering.ROUTE_FEATURES]
    return clustering.centres_frame(spark, centres, names).select("cluster", "centre_week", "centre_weekday", "centre_trips")


def route_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route-period row with its nearest centre."""
    centres, assigned = route_clusters(_routes(spark, data_dir))
    names = [_CENTRE_NAMES[f] for f in clustering.ROUTE_FEATURES]
    cf = F.broadcast(clustering.centres_frame(spark, centres, names))
    return assigned.join(cf, "cluster").select(*clustering.ROUTE_KEY, "trips", "cluster", "centre_week", "centre_weekday", "centre_trips")


def route_cluster_profile_job(spark: SparkSession, trips_path: str, k: int = 5) -> DataFrame:
    """Cluster route-period rows with k-means and profile each cluster."""
    routes = demand.route_rows(typed_trips(read_trip_records(spark, trips_path)))
    centres, assigned = route_clusters(routes, k)
    names = [_CENTRE_NAMES[f] for f in clustering.ROUTE_FEATURES]
    cf = clustering.centres_frame(spark, centres, names)
    prof = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("routes"), F.avg("trips").alias("mean_trips"))
    return cf.join(prof, "cluster", "left").select(
        "cluster", "centre_week", "centre_weekday", "centre_trips",
        F.coalesce("routes", F.lit(0)).cast("long").alias("routes"), "mean_trips",
    )


def route_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per k-means cluster of route-period rows (k = 5)."""
    return route_cluster_profile_job(spark, data_path(data_dir, "trip_records"), 5)


def trip_count_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-period rows clustered on trip count alone into at most five groups."""
    centres, assigned = route_clusters(_routes(spark, data_dir), 5, ("trips",))
    cf = clustering.centres_frame(spark, centres, ["centre_trips"])
    prof = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), F.min("trips").alias("min_trips"), F.max("trips").alias("max_trips"),
        F.avg("trips").alias("mean_trips"),
    )
    return cf.join(prof, "cluster", "inner").select("cluster", "centre_trips", "rows", "min_trips", "max_trips", "mean_trips")


def _labelled_routes(routes: DataFrame) -> DataFrame:
    lab = F.pmod(F.col("start_station_id") + F.col("end_station_id") + F.col("iso_week"), F.lit(5)).cast("int")
    return routes.withColumn("label", lab)


def route_cluster_join_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows joined to labelled rows on the route alone, profiled per label."""
    routes = _routes(spark, data_dir)
    return clustering.route_only_join_profile(routes, _labelled_routes(routes))


def route_cluster_profile_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows joined to their labels on the full route-period key, profiled per label."""
    routes = _routes(spark, data_dir)
    labels = _labelled_routes(routes).select(*clustering.ROUTE_KEY, "label")
    joined = clustering.join_route_clusters(routes, labels)
    return clustering.cluster_profile(joined, "label", "trips")


# Graph and approximate reports --------------------------------------------------

def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by PageRank over the trip graph weighted by trip counts."""
    pairs = demand.station_pair_counts(_trips(spark, data_dir)).filter(
        F.col("start_station_id") != F.col("end_station_id")
    )
    ranks = graph.pagerank(pairs, "start_station_id", "end_station_id", "trips")
    return ranks.select(F.col("node").cast("int").alias("station_id"), "score")


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bikes leaving each station per month."""
    return approx.approx_distinct_bikes(_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip duration per start station."""
    return approx.approx_duration_quantiles(_trips(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest directed routes."""
    return approx.top_routes(_trips(spark, data_dir), 100)


def approx_monthly_demand_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly departures per station estimated from a 1% sample of trip lines."""
    return approx.sampled_monthly_demand(_trips(spark, data_dir), 0.01, 11)


# Birth years ---------------------------------------------------------------------

def birth_year_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value for missing birth years; the filled trips are written as a table.

    The one-row summary is returned; the filled trips go to a fresh folder
    under the session's checkpoint folder.
    """
    trips = _trips(spark, data_dir)
    summary = birth_year_fill_value(trips).cache()
    row = summary.first()
    filled = impute_birth_year(trips, row["fill_value"])
    filled.write.mode("overwrite").parquet(run_folder(spark, "birth_year_impute"))
    return summary


# Growth and forecasts -------------------------------------------------------------

def neighbourhood_growth(spark: SparkSession, data_dir: str, cell_deg: float = 0.01, min_months: int = 3) -> DataFrame:
    """Neighbourhoods ranked by the growth of their station demand.

    A neighbourhood is a grid cell of ``cell_deg`` degrees (about 1 km) around
    the stations' usual coordinates.  Each cell's monthly departures, from its
    first month to the newest month of all, are fitted with a least-squares
    trend in which months without trips count as 0; ``growth_per_year`` is the
    trend over twelve months relative to the cell's mean monthly departures,
    so busy and quiet cells compare.  Cells younger than ``min_months`` months
    have no trend yet and are left out; rank 1 is the fastest-growing cell.
    """
    trips = _trips(spark, data_dir)
    stations = demand.station_directory(trips).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = stations.select(
        "station_id",
        (F.floor(F.col("lat") / cell_deg) * cell_deg).alias("cell_lat"),
        (F.floor(F.col("lon") / cell_deg) * cell_deg).alias("cell_lon"),
        "first_seen",
    )
    monthly = (
        demand.departures(trips)
        .groupBy(F.col("start_id").alias("station_id"), (F.year("start_ts") * 12 + F.month("start_ts") - 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    monthly, cells = stored(monthly, "station-months"), stored(cells, "station-cells")
    per_cell = monthly.join(cells, "station_id").groupBy("cell_lat", "cell_lon", "m").agg(F.sum("trips").alias("trips"))
    newest = monthly.agg(F.max("m").alias("newest"))
    sums = per_cell.groupBy("cell_lat", "cell_lon").agg(
        F.min("m").alias("first"), F.sum("trips").alias("y"), F.sum(F.col("m") * F.col("trips")).alias("my")
    ).join(F.broadcast(newest)).withColumn("months", F.col("newest") - F.col("first") + 1)
    # Months count from 0 in each cell; their mean and variance follow from how many there are.
    n, late = F.col("months").cast("double"), F.col("my") - F.col("first") * F.col("y")
    trend = sums.select(
        "cell_lat", "cell_lon", F.col("months").cast("long").alias("months"), (F.col("y") / n).alias("mean_monthly_trips"),
        F.try_divide(late / n - (n - 1) / 2 * F.col("y") / n, (n * n - 1) / 12).alias("slope"),
    )
    counts = cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("stations"))
    out = trend.filter(F.col("months") >= min_months).join(counts, ["cell_lat", "cell_lon"]).withColumn(
        "growth_per_year", F.try_divide(F.col("slope") * 12, F.col("mean_monthly_trips"))
    )
    ranked = row_positions(out, [F.col("growth_per_year").desc_nulls_last(), "cell_lat", "cell_lon"], position="rank")
    return ranked.select(
        F.round("cell_lat", 6).alias("cell_lat"), F.round("cell_lon", 6).alias("cell_lon"), "stations", "months",
        "mean_monthly_trips", "growth_per_year", (F.col("rank") + 1).cast("int").alias("rank"),
    )


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week departures per station from last week's demand and the weather.

    Weeks run Monday to Sunday.  Per station, a ridge model (regParam 0.3)
    relates a week's departures to the previous week's departures (0 when
    there were none) and the week's mean city temperature and rain.  The
    forecast is for the week after the newest week of all data, the same for
    every station, from the station's departures in that newest week (0 if it
    was idle) and the mean weather of the same ISO week in past years.
    The weekly and weather tables are aggregate-sized (stations x weeks) and
    stored, so trips and readings are read once.
    """
    trips = _trips(spark, data_dir)
    week = F.date_trunc("week", "start_ts").cast("date")
    weekly = demand.departures(trips).groupBy(F.col("start_id").alias("station_id"), week.alias("week")).agg(
        F.count(F.lit(1)).cast("double").alias("trips")
    )
    weekly, city = stored(weekly, "station-weeks"), stored(_city(spark, data_dir), "city-weather")
    wk_weather = city.groupBy(F.date_trunc("week", "obs_date").cast("date").alias("week")).agg(
        F.avg("temp_c").alias("temp_c"), F.avg("rain_mm").alias("rain_mm")
    )
    clim = city.groupBy(F.weekofyear("obs_date").alias("iso_week")).agg(
        F.avg("temp_c").alias("temp_c"), F.avg("rain_mm").alias("rain_mm")
    )
    prev = weekly.select("station_id", F.date_add("week", 7).alias("week"), F.col("trips").alias("prev_trips"))
    rows = (
        weekly.join(prev, ["station_id", "week"], "left")
        .withColumn("prev_trips", F.coalesce("prev_trips", F.lit(0.0)))
        .join(F.broadcast(wk_weather), "week", "inner")
        .filter(F.col("temp_c").isNotNull() & F.col("rain_mm").isNotNull())
    )
    rows = _materialized(rows)
    feats = ["prev_trips", "temp_c", "rain_mm"]
    models = regression.fit_ridge_by_group(rows, ["station_id"], feats, "trips", 0.3)
    newest = weekly.agg(F.max("week").alias("last_week"))
    here = F.sum(F.when(F.col("week") == F.col("last_week"), F.col("trips")))
    last = weekly.join(F.broadcast(newest)).groupBy("station_id", "last_week").agg(F.coalesce(here, F.lit(0.0)).alias("prev_trips"))
    nxt = last.withColumn("forecast_week", F.date_add("last_week", 7)).withColumn("iso_week", F.weekofyear("forecast_week"))
    nxt = nxt.join(F.broadcast(clim), "iso_week", "left")
    scored = regression.score_by_group(nxt, models, ["station_id"], feats, "forecast_trips")
    return scored.select(
        "station_id", "last_week", F.col("prev_trips").cast("long").alias("last_week_trips"), "forecast_week",
        F.when(F.col("forecast_trips").isNotNull(), F.greatest("forecast_trips", F.lit(0.0))).alias("forecast_trips"),
    )


if __name__ == "__main__":
    main()
