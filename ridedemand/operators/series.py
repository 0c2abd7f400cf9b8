"""Order-dependent operators over long series: gap filling, day runs, previous row.

A series (one weather station's lines in ``row_idx`` order) may be very long,
and one station may hold a large share of all lines.  None of these operators
windows over a whole series.  Each splits the order key into fixed-size
buckets, runs the window inside ``(keys, bucket)``, and carries what crosses a
bucket edge (the last valid value, a run counter, the previous row) through a
small per-bucket summary table that is windowed by key.  The summary has one
row per bucket, so it stays small, and Spark broadcasts it back to the rows at
run time when its measured size allows.  The result does not depend on the
bucket size; tests check this with buckets of two rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.functions.codes import FILL_CODES, is_code

# Order-key values per bucket: large enough that an ordinary series is one
# bucket, small enough that a hot series spreads over many tasks.
BUCKET_ROWS = 1 << 17

# Halving towards R converges to a fixed point of (x + R) / 2 in fewer than
# 2,100 steps for any double, so capping the fold there changes no result.
HALVING_CAP = 2100


def _bucketed(df: DataFrame, order_by: str, bucket_size: int) -> DataFrame:
    return df.withColumn("_bk", F.floor(F.col(order_by) / F.lit(bucket_size)).cast("long"))


def _windows(keys, order_by):
    part = [*keys, "_bk"]
    asc = Window.partitionBy(*part).orderBy(F.col(order_by).asc())
    fwd = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(*part).orderBy(F.col(order_by).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return part, asc, fwd, bwd


def _summary_windows(keys):
    by_bucket = Window.partitionBy(*keys).orderBy("_bk")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("_bk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return by_bucket, before, after


def is_gap(c: Column, codes=FILL_CODES) -> Column:
    """A missing reading: null or exactly one of ``codes``."""
    return c.isNull() | is_code(c, codes)


def halving_fill(left: Column, right: Column, k: Column, codes=FILL_CODES) -> Column:
    """Value of the ``k``-th cell of a gap between valid ``left`` and ``right``.

    x_0 = left and x_k = (x_{k-1} + right) / 2, except that a value equal to a
    code repeats unchanged for the rest of the gap.
    """
    steps = F.sequence(F.lit(1).cast("long"), F.least(k, F.lit(HALVING_CAP).cast("long")))
    return F.aggregate(
        steps,
        left,
        lambda x, _j: F.when(x.isin([F.lit(float(v)) for v in codes]), x).otherwise((x + right) / 2),
    )


def fill_gaps(
    df: DataFrame,
    cols,
    order_by: str = "row_idx",
    keys=("wx_station",),
    codes=FILL_CODES,
    method: str = "halving",
    bucket_size: int = BUCKET_ROWS,
) -> DataFrame:
    """Replace missing readings in ``cols`` from the nearest valid readings.

    Per ``keys`` in ``order_by`` order, a cell is a gap when it is null or equals
    one of ``codes``.  Valid cells keep their value.  Between valid L and R the
    k-th gap cell becomes:

    * ``method="halving"``: x_k = (x_{k-1} + R) / 2 from x_0 = L, where a value
      that equals a code repeats (10, -, -, -, 26 gives 10, 18, 22, 24, 26);
    * ``method="midpoint"``: (L + R) / 2 for every cell of the gap.

    Leading gaps take the first valid value, trailing gaps the last, and a
    series without any valid value stays null.  ``k`` counts rows, so a sparse
    order key is first turned into dense positions.
    """
    if method not in ("halving", "midpoint"):
        raise ValueError("method must be 'halving' or 'midpoint'")
    keys = list(keys)
    cols = list(cols)
    part, asc, fwd, bwd = _windows(keys, order_by)
    rows = _bucketed(df, order_by, bucket_size).withColumn("_p", F.row_number().over(asc).cast("long"))

    def mark(c):
        return F.when(~is_gap(F.col(c), codes), F.struct(F.col("_p").alias("p"), F.col(c).alias("v")))

    scans = []
    for i, c in enumerate(cols):
        scans.append(F.last(mark(c), ignorenulls=True).over(fwd).alias(f"_lp{i}"))
        scans.append(F.last(mark(c), ignorenulls=True).over(bwd).alias(f"_ln{i}"))
    scanned = rows.select("*", *scans)

    # One row per bucket: its size and its first and last valid cells.
    aggs = [F.max("_p").alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.min(mark(c)).alias(f"_f{i}"), F.max(mark(c)).alias(f"_l{i}")]
    summary = rows.groupBy(*part).agg(*aggs)
    _, before, after = _summary_windows(keys)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))

    def glob(s, off="_off"):
        return F.when(F.col(s).isNotNull(), F.struct((F.col(off) + F.col(s).p).alias("g"), F.col(s).v.alias("v")))

    carries = []
    for i in range(len(cols)):
        carries.append(F.last(glob(f"_l{i}"), ignorenulls=True).over(before).alias(f"_cp{i}"))
        carries.append(F.last(glob(f"_f{i}"), ignorenulls=True).over(after).alias(f"_cn{i}"))
    summary = summary.select(*part, "_off", *carries)

    joined = scanned.join(summary, part, "left")
    g = F.col("_off") + F.col("_p")
    out = []
    for i, c in enumerate(cols):
        left = F.coalesce(glob(f"_lp{i}"), F.col(f"_cp{i}"))
        right = F.coalesce(glob(f"_ln{i}"), F.col(f"_cn{i}"))
        if method == "halving":
            between = halving_fill(left.v, right.v, g - left.g, codes)
        else:
            between = (left.v + right.v) / 2
        filled = (
            F.when(~is_gap(F.col(c), codes), F.col(c))
            .when(left.isNull() & right.isNull(), F.lit(None).cast("double"))
            .when(left.isNull(), right.v)
            .when(right.isNull(), left.v)
            .otherwise(between)
        )
        out.append(filled.cast("double").alias(c))
    keep = [F.col(c) for c in df.columns if c not in cols]
    return joined.select(*keep, *out).select(*df.columns)


def day_runs(
    df: DataFrame,
    date_col: str = "obs_date",
    order_by: str = "row_idx",
    keys=("wx_station",),
    bucket_size: int = BUCKET_ROWS,
) -> DataFrame:
    """Number runs of consecutive rows with the same day of month.

    A run starts at a key's first row and wherever the day of month differs
    from the previous row's; a null day differs from everything.  Adds
    ``run_no`` (from 1 per key), ``run_date`` (date of the run's first row) and
    ``run_start`` (true on that first row).
    """
    keys = list(keys)
    part, asc, fwd, _ = _windows(keys, order_by)
    dom = F.dayofmonth(date_col)
    rows = _bucketed(df, order_by, bucket_size).select(
        "*", F.row_number().over(asc).cast("long").alias("_p"), F.lag(dom).over(asc).alias("_pd")
    )
    local_start = (F.col("_p") == 1) | F.col("_pd").isNull() | dom.isNull() | (dom != F.col("_pd"))
    rows = rows.withColumn("_s", local_start)
    scanned = rows.select(
        "*",
        F.sum(F.col("_s").cast("long")).over(fwd).alias("_cs"),
        F.last(F.when(F.col("_s"), F.struct(F.col("_p").alias("p"), F.col(date_col).alias("d"))), True)
        .over(fwd)
        .alias("_ls"),
    )

    summary = rows.groupBy(*part).agg(
        F.sum(F.col("_s").cast("long")).alias("_ns"),
        F.min_by(dom, F.col("_p")).alias("_fd"),
        F.max_by(dom, F.col("_p")).alias("_ld"),
        F.min_by(F.col(date_col), F.col("_p")).alias("_fdate"),
        F.max(F.when(F.col("_s") & (F.col("_p") > 1), F.struct(F.col("_p").alias("p"), F.col(date_col).alias("d")))).alias("_lx"),
    )
    by_bucket, before, _ = _summary_windows(keys)
    summary = summary.select(
        "*",
        F.lag("_ld").over(by_bucket).alias("_prev_ld"),
        F.lag("_bk").over(by_bucket).alias("_prev_bk"),
    )
    first_is_start = (
        F.col("_prev_bk").isNull() | F.col("_fd").isNull() | F.col("_prev_ld").isNull() | (F.col("_fd") != F.col("_prev_ld"))
    )
    summary = summary.withColumn("_fs", first_is_start)
    last_real = F.when(F.col("_lx").isNotNull(), F.struct(F.col("_lx").d.alias("d"))).when(
        F.col("_fs"), F.struct(F.col("_fdate").alias("d"))
    )
    summary = summary.select(
        *part,
        "_fs",
        F.coalesce(
            F.sum(F.col("_ns") - F.when(F.col("_fs"), 0).otherwise(1)).over(before), F.lit(0)
        ).cast("long").alias("_prior"),
        F.last(last_real, ignorenulls=True).over(before).alias("_carry"),
    )
    joined = scanned.join(summary, part, "left")
    adjust = F.when(F.col("_fs"), 0).otherwise(1)
    inherited = (F.col("_ls").p == 1) & ~F.col("_fs")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_prior") + F.col("_cs") - adjust).alias("run_no"),
        F.when(inherited, F.col("_carry").d).otherwise(F.col("_ls").d).alias("run_date"),
        F.when(F.col("_p") == 1, F.col("_fs")).otherwise(F.col("_s")).alias("run_start"),
    )


def previous_row(
    df: DataFrame,
    cols,
    order_by: str = "row_idx",
    keys=("wx_station",),
    bucket_size: int = BUCKET_ROWS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` holding each row's predecessor's ``c`` (null on the first row)."""
    keys = list(keys)
    cols = list(cols)
    part, asc, _, _ = _windows(keys, order_by)
    rows = _bucketed(df, order_by, bucket_size)
    rows = rows.select(
        "*",
        F.row_number().over(asc).alias("_p"),
        *[F.lag(c).over(asc).alias(f"_lag{i}") for i, c in enumerate(cols)],
    )
    last = rows.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)]), F.col(order_by)).alias("_last")
    )
    by_bucket, _, _ = _summary_windows(keys)
    last = last.select(*part, F.lag("_last").over(by_bucket).alias("_pl"))
    joined = rows.join(last, part, "left")
    prev = [
        F.when(F.col("_p") == 1, F.col("_pl").getField(f"c{i}")).otherwise(F.col(f"_lag{i}")).alias(prefix + c)
        for i, c in enumerate(cols)
    ]
    return joined.select(*[F.col(c) for c in df.columns], *prev)


def adjacent_row(
    df: DataFrame, cols, order_by, keys, bucket: Column, after: bool = False, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` with the ``c`` of the row before (or ``after``) each row, null where there is none.

    Rows of equal ``keys`` are ordered by the columns ``order_by``, nulls
    first.  ``bucket`` cuts a key's rows into runs that follow each other in
    that order (the month of a time, for example), so a key with very many
    rows is worked on in many tasks; only the outermost row of each run is
    carried to the next run.
    """
    keys, cols, order_by = list(keys), list(cols), list(order_by)
    way = (lambda c: F.col(c).desc_nulls_last()) if after else (lambda c: F.col(c).asc_nulls_first())
    inside = Window.partitionBy(*keys, "_bk").orderBy(*[way(c) for c in order_by])
    carried = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = df.withColumn("_bk", bucket).select(
        "*", F.row_number().over(inside).alias("_p"), F.lag(carried).over(inside).alias("_near")
    )
    outermost = (F.min_by if after else F.max_by)(carried, F.struct(*order_by))
    runs = rows.groupBy(*keys, "_bk").agg(outermost.alias("_edge"))
    runs = runs.select(*keys, "_bk", F.lag("_edge").over(Window.partitionBy(*keys).orderBy(way("_bk"))).alias("_far"))
    near = F.when(F.col("_p") == 1, F.col("_far")).otherwise(F.col("_near"))
    joined = rows.join(runs, [*keys, "_bk"], "left")
    return joined.select(*df.columns, *[near.getField(f"c{i}").alias(prefix + c) for i, c in enumerate(cols)])


def running_sums(df: DataFrame, cols, order_by: str, bucket_size: int = BUCKET_ROWS) -> DataFrame:
    """Replace ``cols`` by their running sums in the order of the integer column ``order_by``, without one-task windows."""
    cols = list(cols)
    rows = _bucketed(df, order_by, bucket_size)
    inside = Window.partitionBy("_bk").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)  # one row a bucket
    totals = rows.groupBy("_bk").agg(*[F.sum(c).alias(f"_t{i}") for i, c in enumerate(cols)])
    totals = totals.select("_bk", *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_t{i}") for i in range(len(cols))])
    sums = {c: F.sum(c).over(inside) for c in cols}
    joined = rows.withColumns(sums).join(totals, "_bk")
    return joined.select(*[(F.col(c) + F.col(f"_t{cols.index(c)}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def slice_rows(df: DataFrame, start: int | Column | None = None, stop: int | Column | None = None, order_by: str = "row_idx") -> DataFrame:
    """Rows whose 0-based position ``order_by`` lies in ``[start, stop)``; the bounds may differ by row."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(order_by) >= start)
    if stop is not None:
        cond = cond & (F.col(order_by) < stop)
    return df.filter(cond)
