"""Trip sources and demand operators on small hand-made CSV files (all rows invented)."""

import os

import pytest
from pyspark.sql import functions as F

from ridedemand.operators import cleaning, clustering, demand
from ridedemand.sources.trips import drop_header_rows, read_trip_csv, typed_trips, union_trips

A_CSV = '''"tripduration","starttime","stoptime","start station id","start station name","start station latitude","start station longitude","end station id","end station name","end station latitude","end station longitude","bikeid","usertype","birth year","gender"
"600","2014-12-29 08:05:00","2014-12-29 08:15:00","320","Elm St, North","40.71","-74.00","72","Oak Ave","40.76","-73.99","1","Subscriber","1980","1"
"600","2014-12-29 17:40:10","2014-12-29 17:50:10","320","Elm St, North","40.71","-74.00","72","Oak Ave","40.76","-73.99","2","Subscriber","1885","2"
"600","2014-12-30 09:00:00","2014-12-30 09:10:00","320","Elm St, North","40.71","-74.00","72","Oak Ave","40.76","-73.99","3","Customer","\\N","0"
"600","2014-12-30 09:30:00","2014-12-30 09:40:00","72","Oak Ave","40.76","-73.99","320","Elm St, North","40.71","-74.00","1","Subscriber","1991","1"
'''

B_CSV = '''Trip Duration,Start Time,Stop Time,Start Station ID,Start Station Name,Start Station Latitude,Start Station Longitude,End Station ID,End Station Name,End Station Latitude,End Station Longitude,Bike ID,User Type,Birth Year,Gender
300,1/1/2015 0:01,1/1/2015 0:06,320,Elm St,40.71,-74.00,72,Oak Ave,40.76,-73.99,1,Subscriber,1975,1
300,1/3/2015 14:20:05,1/3/2015 14:25:05,320,Elm St,40.71,-74.00,79,Pine Rd,40.72,-74.01,4,Customer,,0
300,1/1/2016 00:00:41,1/1/2016 00:05:41,79,Pine Rd,40.72,-74.01,320,Elm St,40.71,-74.00,4,Subscriber,1900,
'''


@pytest.fixture()
def csv_dir(tmp_dir):
    with open(os.path.join(tmp_dir, "a.csv"), "w") as f:
        f.write(A_CSV)
    with open(os.path.join(tmp_dir, "b.csv"), "w") as f:
        f.write(B_CSV)
    return tmp_dir


@pytest.fixture()
def trips(spark, csv_dir):
    return typed_trips(drop_header_rows(read_trip_csv(spark, os.path.join(csv_dir, "*.csv"))))


def test_read_by_glob_and_concatenated(spark, csv_dir, tmp_dir):
    assert drop_header_rows(read_trip_csv(spark, os.path.join(csv_dir, "*.csv"))).count() == 7
    one = os.path.join(tmp_dir, "both.txt")
    with open(one, "w") as f:
        f.write(A_CSV + B_CSV)
    assert drop_header_rows(read_trip_csv(spark, one)).count() == 7
    parts = [read_trip_csv(spark, os.path.join(csv_dir, n)) for n in ("a.csv", "b.csv")]
    assert drop_header_rows(union_trips(*parts)).count() == 7


def test_station_daily_demand(trips):
    got = sorted((r.station_id, str(r.trip_date), r.iso_week, r.is_weekday, r.demand)
                 for r in demand.station_daily_demand(trips).collect())
    assert got == [
        (72, "2014-12-30", 1, 1, 1), (79, "2016-01-01", 53, 1, 1), (320, "2014-12-29", 1, 1, 2),
        (320, "2014-12-30", 1, 1, 1), (320, "2015-01-01", 1, 1, 1), (320, "2015-01-03", 1, 0, 1),
    ]


def test_route_weekly_demand(trips):
    got = sorted(tuple(r) for r in demand.route_weekly_demand(trips).collect())
    assert got == [
        (72, 320, 2014, 12, 1, 1, 1), (79, 320, 2016, 1, 53, 1, 1), (320, 72, 2014, 12, 1, 1, 3),
        (320, 72, 2015, 1, 1, 1, 1), (320, 79, 2015, 1, 1, 0, 1),
    ]


def test_monthly_counts_and_averages(trips):
    monthly = {r.month: r.trips for r in demand.monthly_trip_counts(trips).collect()}
    assert len(monthly) == 12 and monthly[1] == 3 and monthly[12] == 4 and monthly[6] == 0
    avg = {r.month: r.avg_trips for r in demand.average_monthly_demand(trips).collect()}
    assert avg[1] == 1.5 and avg[12] == 4.0 and avg[6] is None
    fixed = {m: (3 if m <= 6 else 4) for m in range(1, 13)}
    ref = {r.month: r.avg_trips for r in demand.average_monthly_demand(trips, fixed).collect()}
    assert ref[1] == 1.0 and ref[12] == 1.0


def test_station_totals_numbered_by_id(trips):
    totals = demand.station_total_demand(trips).withColumnRenamed("trips", "demand")
    got = [tuple(r) for r in demand.active_stations(totals).orderBy("ordinal").collect()]
    assert got == [(1, 72, 1), (2, 79, 1), (3, 320, 5)]


def test_birth_year_repair_and_fill(trips):
    years = [r.y for r in trips.select(demand.repair_birth_year("birth").alias("y")).collect()]
    assert sorted(y for y in years if y is not None) == [1900, 1975, 1980, 1985, 1991]
    summary = cleaning.birth_year_fill_value(trips).first()
    assert summary.complete_lines == 4
    assert summary.mean_birth_year == pytest.approx(1982.75)
    assert summary.fill_value == 1982
    assert summary.filled_lines == 2
    filled = cleaning.impute_birth_year(trips, summary.fill_value)
    assert filled.filter(F.col("birth").isNull()).count() == 0
    assert filled.filter(F.col("birth") == 1982).count() == 2


def test_route_join_profiles(trips):
    routes = demand.route_rows(trips)
    labels = routes.withColumn("label", F.when(F.col("trips") == 3, "X").otherwise("Y"))
    full = clustering.cluster_profile(clustering.join_route_clusters(routes, labels.select(*clustering.ROUTE_KEY, "label")), "label")
    assert {r.label: (r.rows, r.mean_trips) for r in full.collect()} == {"X": (1, 3.0), "Y": (4, 1.0)}
    route_only = {r.label: (r.pairs, r.mean_trips) for r in clustering.route_only_join_profile(routes, labels).collect()}
    assert route_only["X"] == (2, 2.0)
    assert route_only["Y"][0] == 5 and route_only["Y"][1] == pytest.approx(1.4)
    brute = routes.join(labels.select("start_station_id", "end_station_id", "label"), ["start_station_id", "end_station_id"])
    want = {r.label: (r.c, r.m) for r in brute.groupBy("label").agg(F.count("*").alias("c"), F.avg("trips").alias("m")).collect()}
    assert {k: (v[0], pytest.approx(v[1])) for k, v in route_only.items()} == want


def test_time_layouts(spark):
    from ridedemand.functions.calendar import parse_trip_time

    cases = [
        ("7/1/2014 6:54", "2014-07-01 06:54:00"),
        (' "8/12/2016 08:36:00" ', "2016-08-12 08:36:00"),
        ("2017-11-30 09:39:43.0551", "2017-11-30 09:39:43.055100"),
        ("0000-00-00 00:00:00", None),
        ("2/30/2015 1:00", None),
        ("starttime", None),
        ("Start Time", None),
        (None, None),
        ("2017-11-30T09:39:43", None),
        ("3/8/2015 2:30", "2015-03-08 02:30:00"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r.t for r in df.select(F.date_format(parse_trip_time("v"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()]
    want = [None if w is None else (w if "." in w else w + ".000000") for _, w in cases]
    assert got == want
