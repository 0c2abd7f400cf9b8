import pytest
from pyspark.sql import functions as F

from ridedemand.operators.series import day_runs, fill_gaps, previous_row

S = 999.9

CASES = [
    ("single gap", [10, S, 20], [10, 15, 20]),
    ("run", [10, S, S, S, 26], [10, 18, 22, 24, 26]),
    ("leading run", [S, S, 4, 6], [4, 4, 4, 6]),
    ("one trailing", [4, 6, S], [4, 6, 6]),
    ("trailing run", [4, 6, S, S], [4, 6, 6, 6]),
    ("first fill is a code", [8, S, S, 10], [8, 9, 9, 10]),
    ("later fill is a code", [0, S, S, S, 12], [0, 6, 9, 9, 12]),
    ("a real 9", [8, 9, 12], [8, 10, 12]),
    ("counted but not filled", [1, 99.9, 3], [1, 99.9, 3]),
    ("nothing valid", [S, S], [None, None]),
    ("null is a gap", [2, None, 4], [2, 3, 4]),
]


def _series(spark, cases, sparse=False):
    rows = []
    for key, (name, values, _) in enumerate(cases):
        for i, v in enumerate(values):
            idx = i * 7 + 3 if sparse else i
            rows.append((f"s{key}", idx, None if v is None else float(v)))
    return spark.createDataFrame(rows, "wx_station string, row_idx long, t double")


def _collect(df, col="t"):
    out = {}
    for r in df.orderBy("wx_station", "row_idx").collect():
        out.setdefault(r["wx_station"], []).append(r[col])
    return out


@pytest.mark.parametrize("bucket_size", [1 << 17, 2, 3])
@pytest.mark.parametrize("sparse", [False, True])
def test_halving_fill_cases(spark, bucket_size, sparse):
    df = _series(spark, CASES, sparse)
    got = _collect(fill_gaps(df, ["t"], bucket_size=bucket_size))
    for key, (name, _, want) in enumerate(CASES):
        assert got[f"s{key}"] == want, name


def test_midpoint_fill(spark):
    df = _series(spark, [("run", [10, S, S, S, 26], None)])
    for b in (1 << 17, 2):
        assert _collect(fill_gaps(df, ["t"], method="midpoint", bucket_size=b))["s0"] == [10, 18, 18, 18, 26]


def test_fill_long_gap_matches_loop(spark):
    values = [5.0] + [S] * 150 + [1.0e6]
    df = _series(spark, [("long", values, None)])
    want = [5.0]
    x = 5.0
    for _ in range(150):
        x = x if x in (9, 99, 999, 9999, 99999, 999999, 999.9) else (x + 1.0e6) / 2
        want.append(x)
    want.append(1.0e6)
    for b in (1 << 17, 16):
        assert _collect(fill_gaps(df, ["t"], bucket_size=b))["s0"] == want


def test_fill_several_columns_leaves_valid_cells(spark):
    rows = [("a", i, float(v), float(w)) for i, (v, w) in enumerate([(1, 999), (999.9, 2), (3, 4), (9, 9999)])]
    df = spark.createDataFrame(rows, "wx_station string, row_idx long, x double, y double")
    out = fill_gaps(df, ["x", "y"], bucket_size=2).orderBy("row_idx").collect()
    assert [r.x for r in out] == [1, 2, 3, 3]
    assert [r.y for r in out] == [2, 2, 4, 4]


def test_day_runs_cross_buckets(spark):
    dates = ["2013-07-01", "2013-07-01", "2013-07-02", None, None, "2013-08-02", "2013-08-02", "2013-07-03"]
    rows = [("a", i, d) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, "wx_station string, row_idx long, d string").withColumn("obs_date", F.to_date("d"))
    want_no = [1, 1, 2, 3, 4, 5, 5, 6]
    want_date = ["2013-07-01", "2013-07-01", "2013-07-02", None, None, "2013-08-02", "2013-08-02", "2013-07-03"]
    want_start = [True, False, True, True, True, True, False, True]
    for b in (1 << 17, 2, 3):
        out = day_runs(df, bucket_size=b).orderBy("row_idx").collect()
        assert [r.run_no for r in out] == want_no, b
        assert [None if r.run_date is None else str(r.run_date) for r in out] == want_date, b
        assert [r.run_start for r in out] == want_start, b


def test_previous_row_cross_buckets(spark):
    rows = [("a", i, f"l{i}") for i in range(7)] + [("b", 0, "x")]
    df = spark.createDataFrame(rows, "wx_station string, row_idx long, line string")
    for b in (1 << 17, 2):
        out = previous_row(df, ["line"], bucket_size=b).orderBy("wx_station", "row_idx").collect()
        assert [r.prev_line for r in out] == [None, "l0", "l1", "l2", "l3", "l4", "l5", None]
