"""Bike chains, stock, subtotals and duration ranks against plain Python over the same typed trips."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from ridedemand.operators import bikes, demand
from ridedemand.operators.ordering import row_positions
from ridedemand.sources.trips import read_trip_records, typed_trips
from ridedemand.streaming import trips as st

DAY = timedelta(days=1)


def order(*values):
    """A sort key with nulls first."""
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


@pytest.fixture(scope="module", params=["odd"])
def trips(spark, data_root, request):
    raw = read_trip_records(spark, os.path.join(data_root, request.param, "trip_records.parquet"))
    frame = typed_trips(raw).cache()
    return frame, frame.collect()


def chains(rows):
    by = defaultdict(set)
    for r in rows:
        if r.bike is not None and r.start_ts is not None:
            by[r.bike].add((r.start_ts, r.stop_ts, r.start_id, r.end_id))
    return {b: sorted(t, key=lambda x: order(*x)) for b, t in by.items()}


def test_relocations(trips):
    frame, rows = trips
    want = Counter((b, x[3], y[2], x[1], y[0]) for b, t in chains(rows).items() for x, y in zip(t, t[1:])
                   if x[3] is not None and y[2] is not None and x[3] != y[2])
    assert want and Counter(map(tuple, bikes.bike_relocations(frame).collect())) == want


def test_bike_stock(trips):
    frame, rows = trips
    counted = [r for r in rows if r.start_ts is not None and r.start_id is not None]
    want, newest = defaultdict(lambda: [0, 0]), max(r.start_ts for r in counted).date()
    for r in counted:
        want[r.start_id, r.start_ts.date()][1] += 1
    for t in chains(rows).values():
        for (start, stop, _, end), after in zip(t, [*t[1:], None]):
            if end is None or stop is None or stop < start:
                continue
            until = min(stop + 30 * DAY, after[0] if after else datetime.max)
            night = datetime.combine(stop.date(), datetime.min.time())
            while night < until:
                if night >= stop and night.date() <= newest:
                    want[end, night.date()][0] += 1
                night += DAY
    got = {(r.station_id, r.stock_date): [r.bikes, r.departures] for r in bikes.station_bike_stock(frame).collect()}
    assert got == dict(want)


def test_subtotals(trips):
    frame, rows = trips
    n, seen = Counter(), defaultdict(set)
    for r in rows:
        if r.is_header:
            continue
        values = (r.start_id, r.start_ts and r.start_ts.year, r.start_ts and r.start_ts.month)
        for pooled in product((False, True), repeat=3):
            key = (*(None if p else v for p, v in zip(pooled, values)), *pooled)
            n[key] += 1
            seen[key] |= {r.bike} - {None}
    got = {tuple(r)[:6]: tuple(r)[6:] for r in demand.demand_subtotals(frame).collect()}
    assert got == {k: (v, len(seen[k])) for k, v in n.items()}


def test_duration_ranks(trips):
    frame, rows = trips
    want = [r for r in rows if r.start_ts is not None and r.start_id is not None and r.duration_s is not None and math.isfinite(r.duration_s)]
    want.sort(key=lambda r: (-r.duration_s, r.start_ts, r.start_id, order(r.bike)))
    durations = [r.duration_s for r in want]
    first = {d: k for k, d in reversed(list(enumerate(durations)))}
    got = sorted(map(tuple, demand.trip_duration_ranks(frame).collect()))
    assert got == [(k + 1, first[r.duration_s] + 1, pytest.approx((len(want) - first[r.duration_s]) / len(want)), r.duration_s, r.start_id, r.start_ts, r.bike)
                   for k, r in enumerate(want)]


def test_positions_of_a_stream_that_stops(spark, data_root, tmp_dir):
    raw = read_trip_records(spark, os.path.join(data_root, "odd", "trip_records.parquet")).cache()
    files = sorted(r.file_name for r in raw.select("file_name").distinct().collect())
    source, table, checkpoint = (os.path.join(tmp_dir, x) for x in ("landing", "bikes", "checkpoint"))
    # The newest files arrive first.
    for part in (files[len(files) // 2:], files[:len(files) // 2], files[:2]):
        raw.filter(F.col("file_name").isin(part)).write.parquet(os.path.join(source, str(len(os.listdir(source)) if os.path.exists(source) else 0)))
        st.run_to_end(st.start_bike_positions(spark, source + "/*", table), checkpoint)
    last = {b: t[-1] for b, t in chains(typed_trips(raw).collect()).items()}
    newest = max(t[0] for t in last.values())
    got = {r.bike_id: tuple(r)[1:] for r in st.bike_positions(spark, table).collect()}
    assert got == {b: (t[3], t[1], t[0], t[0] < newest - 30 * DAY) for b, t in last.items()}


def test_row_positions_per_key(spark):
    rows = [(k % 3 or None, k // 7, k) for k in range(500)]
    df = spark.createDataFrame(rows, "kind int, a int, b int").repartition(6)
    got = row_positions(df, [F.col("a").desc(), "b"], ["kind"]).collect()
    want = {}
    for kind in (None, 1, 2):
        for at, r in enumerate(sorted((r for r in rows if r[0] == kind), key=lambda r: (-r[1], r[2]))):
            want[r] = at
    assert {(r.kind, r.a, r.b): r.position for r in got} == want and len(got) == 500
    assert row_positions(df.limit(0), ["a"]).collect() == []
