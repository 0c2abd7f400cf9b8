"""Streaming trip jobs: typed load, de-duplication, hourly and route counts, late trips.

Every job reads trip lines as a file stream and keeps its progress in a
checkpoint folder under the session's shared checkpoint folder.  Sinks write
each micro-batch into its own change folder (``ridedemand.streaming.tables``),
which a replayed batch overwrites, so a restart after a stop neither loses nor
double-counts a line; de-duplication uses Spark's exactly-once file sink.
``run_to_end`` drives a job over everything available (``availableNow``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.functions.numbers import is_header_line
from ridedemand.operators.bikes import STANDING_DAYS, TRIP_ORDER
from ridedemand.operators.cleaning import quarantined_trip_lines, typed_trip_table
from ridedemand.session import run_folder
from ridedemand.sources.trips import TRIP_FIELDS, typed_trips
from ridedemand.streaming import tables
from ridedemand.streaming.sources import event_time, line_stream, wall_clock

TRIP_LINE_SCHEMA = "file_name string, " + ", ".join(f"{f} string" for f in TRIP_FIELDS)

# Lines may arrive in any order, months after the trip started, and every one
# must be counted, so the hourly job keeps its (station, hour) state without a
# watermark by default: the state is bounded by stations x hours of calendar,
# not by the number of trips.  Passing an allowance such as "100 days" bounds
# the state further, at the price of dropping lines that arrive later.
LATE_ALLOWANCE = None


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip lines as a stream (``file_name`` plus the 15 text fields)."""
    return line_stream(spark, source, TRIP_LINE_SCHEMA, max_files_per_trigger)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a ``DataStreamWriter`` over all available input, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


STREAM_TRIP_COLUMNS = (
    "file_name", "start_time", "start_station_id", "end_station_id", "trip_duration", "bike_id", "birth_year", "gender",
)


def start_trip_ingest(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    """Typed trip load as a stream: usable lines to ``work/trips``, others to ``work/quarantine``.

    Each micro-batch writes its own folder in both tables (replaced if Spark
    replays the batch), so a batch costs its own size and a restart neither
    loses nor duplicates lines.  Returns the ``DataStreamWriter``;
    ``run_to_end(writer, work + '/checkpoint')`` or ``writer.start()`` runs it.
    """
    lines = trip_stream(spark, source, max_files_per_trigger)
    trips_t, quarantine_t = f"{work}/trips", f"{work}/quarantine"

    def load(batch: DataFrame, batch_id: int) -> None:
        # Read for each table: a kept batch holds all lines as text and takes many times the size of its files.
        good = typed_trip_table(batch).select(*STREAM_TRIP_COLUMNS, "year", "month")
        tables.write_batch(spark, quarantine_t, quarantined_trip_lines(batch), batch_id)
        tables.write_batch(spark, trips_t, good, batch_id, partition_by=("year", "month"))

    return lines.writeStream.foreachBatch(load)


def trip_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip lines of ``data_dir`` into the typed table and return it."""
    work = run_folder(spark, "trip_stream_ingest")
    source = f"{data_dir}/trip_records.parquet"
    run_to_end(start_trip_ingest(spark, source, work), f"{work}/checkpoint")
    typed = typed_trip_table(spark.read.parquet(source)).select(*STREAM_TRIP_COLUMNS)
    stored = tables.read_batches(spark, f"{work}/trips", typed.schema)
    return typed.limit(0) if stored is None else stored.select(*STREAM_TRIP_COLUMNS)


def line_fingerprint() -> "F.Column":
    """SHA-256 of the 15 raw fields serialised as JSON (nulls and empty text differ)."""
    return F.sha2(F.to_json(F.struct(*[F.col(f) for f in TRIP_FIELDS])), 256)


def start_trip_dedup(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None):
    """Append each distinct trip line once to the Parquet table ``out``.

    The set of seen lines is streaming state keyed by a SHA-256 fingerprint of
    the fields (32 bytes per distinct line) and lives in the checkpoint; the
    file sink's own log makes the append exactly-once.
    """
    lines = trip_stream(spark, source, max_files_per_trigger).filter(~is_header_line("start_time"))
    distinct = lines.withColumn("_fp", line_fingerprint()).dropDuplicates(["_fp"]).drop("_fp")
    return distinct.writeStream.format("parquet").option("path", out).outputMode("append")


def streaming_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip line of ``data_dir`` once, with the file of one of its copies."""
    work = run_folder(spark, "streaming_trip_dedup")
    run_to_end(start_trip_dedup(spark, f"{data_dir}/trip_records.parquet", f"{work}/lines"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/lines").select("file_name", *TRIP_FIELDS)


def _update_writer(spark: SparkSession, agg: DataFrame, table: str):
    """Write each micro-batch of an update-mode aggregate to its own change folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(spark, table, batch, batch_id)

    return agg.writeStream.outputMode("update").foreachBatch(write)


def start_station_hourly_demand(
    spark: SparkSession, source: str, table: str, late_allowance: str | None = LATE_ALLOWANCE, max_files_per_trigger=None
):
    """Departures per start station and clock hour; ``table`` receives each batch's changed hours."""
    t = typed_trips(trip_stream(spark, source, max_files_per_trigger))
    t = t.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull())
    t = t.select(F.col("start_id").alias("station_id"), event_time("start_ts").alias("et"))
    if late_allowance:
        t = t.withWatermark("et", late_allowance)
    agg = (
        t.groupBy("station_id", F.window("et", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("station_id", wall_clock(F.col("window.start")).alias("window_start"), "trips")
    )
    return _update_writer(spark, agg, table)


def streaming_station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip lines into hourly station departures; returns the final table."""
    work = run_folder(spark, "streaming_station_hourly_demand")
    w = start_station_hourly_demand(spark, f"{data_dir}/trip_records.parquet", f"{work}/hourly")
    run_to_end(w, f"{work}/checkpoint")
    return tables.latest_rows(spark, f"{work}/hourly", ["station_id", "window_start"]).select(
        "station_id", "window_start", "trips"
    )


def start_route_daily_counts(spark: SparkSession, source: str, table: str, max_files_per_trigger=None):
    """Trips per directed route and start date; ``table`` receives each batch's changed days."""
    t = typed_trips(trip_stream(spark, source, max_files_per_trigger))
    t = t.filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull() & F.col("end_id").isNotNull())
    agg = t.groupBy(
        F.col("start_id").alias("start_station_id"),
        F.col("end_id").alias("end_station_id"),
        F.to_date("start_ts").alias("trip_date"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    return _update_writer(spark, agg, table)


def streaming_route_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip lines into route-day counts; returns the final table."""
    work = run_folder(spark, "streaming_route_daily_counts")
    run_to_end(start_route_daily_counts(spark, f"{data_dir}/trip_records.parquet", f"{work}/routes"), f"{work}/checkpoint")
    keys = ["start_station_id", "end_station_id", "trip_date"]
    return tables.latest_rows(spark, f"{work}/routes", keys).select(*keys, "trips")


def start_bike_positions(spark: SparkSession, source: str, table: str, max_files_per_trigger=None):
    """The last trip of every bike as a stream; ``table`` receives the bikes that moved in each batch.

    Spark keeps one trip a bike as state.  The newest trip in the order of
    ``bikes.TRIP_ORDER`` wins whenever it arrives, so a trip filed late never
    replaces a later one and repeats change nothing.
    """
    t = typed_trips(trip_stream(spark, source, max_files_per_trigger))
    t = t.filter(F.col("bike").isNotNull() & F.col("start_ts").isNotNull())
    last = t.groupBy(F.col("bike").alias("bike_id")).agg(F.max(F.struct(*TRIP_ORDER)).alias("trip"))
    return _update_writer(spark, last.select("bike_id", *[f"trip.{c}" for c in TRIP_ORDER]), table)


def bike_positions(spark: SparkSession, table: str, missing_days: int = STANDING_DAYS) -> DataFrame:
    """Where each bike is now, from the change folders of ``start_bike_positions``.

    ``missing`` compares a bike's last start with the newest of all bikes, so
    a bike is flagged as time goes on without a new line of its own.
    """
    last = tables.latest_rows(spark, table, ["bike_id"])
    if last is None:
        return spark.createDataFrame([], "bike_id int, station_id int, arrived_at timestamp_ntz, last_start timestamp_ntz, missing boolean")
    newest = last.agg(F.max("start_ts").alias("newest"))
    return last.join(F.broadcast(newest)).select(
        "bike_id", F.col("end_id").alias("station_id"), F.col("stop_ts").alias("arrived_at"), F.col("start_ts").alias("last_start"),
        (F.col("start_ts") < F.col("newest") - F.expr(f"INTERVAL {missing_days} DAYS")).alias("missing"),
    )


def streaming_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip lines into the current station of every bike; returns the final table."""
    work = run_folder(spark, "streaming_bike_positions")
    run_to_end(start_bike_positions(spark, f"{data_dir}/trip_records.parquet", f"{work}/bikes"), f"{work}/checkpoint")
    return bike_positions(spark, f"{work}/bikes")


def start_late_trip_demand(spark: SparkSession, source: str, work: str, allowance_days: int = 62, max_files_per_trigger=None):
    """Station-day demand as a stream, with trips behind the event-time watermark flagged.

    The watermark is the newest start seen in earlier batches minus
    ``allowance_days``.  Trips older than it are still counted, but in
    ``late_trips`` instead of ``on_time_trips``, and are listed in
    ``work/late`` so they can be reviewed.
    """
    demand_t, late_t, mark_t = f"{work}/demand", f"{work}/late", f"{work}/watermark"

    def process(batch: DataFrame, batch_id: int) -> None:
        # The watermark comes from batches before this one, so a replay sees the same value.
        prev = tables.read_batches(spark, mark_t)
        mark = None
        if prev is not None:
            mark = prev.filter(F.col("batch") < batch_id).agg(F.max("max_start")).first()[0]
        t = typed_trips(batch).filter(F.col("start_ts").isNotNull() & F.col("start_id").isNotNull())
        limit = F.lit(None).cast("timestamp_ntz") if mark is None else F.lit(mark) - F.expr(f"INTERVAL {allowance_days} DAYS")
        t = t.withColumn("late", F.coalesce(F.col("start_ts") < limit, F.lit(False)))
        counts = t.groupBy(F.col("start_id").alias("station_id"), F.to_date("start_ts").alias("trip_date")).agg(
            F.count_if(~F.col("late")).alias("on_time_trips"), F.count_if("late").alias("late_trips"), F.max("start_ts").alias("max_start")
        ).persist()  # a row for each station and day
        tables.write_batch(spark, late_t, t.filter("late").select("file_name", "start_ts", F.col("start_id").alias("station_id")), batch_id)
        tables.write_batch(spark, demand_t, counts.drop("max_start"), batch_id)
        tables.write_batch(spark, mark_t, counts.agg(F.max("max_start").alias("max_start")), batch_id)
        counts.unpersist()

    return trip_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)


def streaming_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day demand streamed from trip lines, split into on-time and late trips."""
    work = run_folder(spark, "streaming_late_trips")
    run_to_end(start_late_trip_demand(spark, f"{data_dir}/trip_records.parquet", work), f"{work}/checkpoint")
    out = tables.summed_rows(spark, f"{work}/demand", ["station_id", "trip_date"], ["on_time_trips", "late_trips"])
    return out.select("station_id", "trip_date", "on_time_trips", "late_trips")
