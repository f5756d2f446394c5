"""Streaming ingest of leg files.

Leg files land in a folder as line tables (``source_file, line_no, line``); a
leg file may arrive in any number of parts. Two jobs read that folder as a
stream with a declared schema:

* :func:`start_leg_upsert` keeps the lines that arrived, types and keys all
  lines so far of the files that a micro-batch touches, and upserts them into
  the typed leg table by leg id (the batch merge of
  :mod:`legwise.operators.upsert`, idempotent, so a replayed micro-batch after
  a restart writes the same rows again);
* :func:`start_daily_counts` keeps running per-day, per-carrier counts in the
  state store, where every leg counts however late it arrives.

Both checkpoint their progress in a folder given by the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legwise.config import CANCELLED, FLOWN, LEG_FIELDS
from legwise.functions.text import field, split_quoted_semicolon
from legwise.functions.timecols import parse_wall_clock
from legwise.operators.joins import join_small
from legwise.operators.upsert import merge_leg_files
from legwise.session import join_path, pin_utc
from legwise.sources.tables import SCHEMAS, LEG_LINES

#: Lines are kept in files of at most so many, which tasks read side by side: a
#: larger one is a single block that one task has to type alone.
LINES_PER_FILE = 50_000

COUNT_COLUMNS = ("sched_date", "carrier_icao", "legs", "cancelled", "flown")


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Lines of leg files landing in ``landing``, with the fixed line schema."""
    return (
        spark.readStream.schema(SCHEMAS[LEG_LINES])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _lines_so_far(batch: DataFrame, batch_id: int, kept: str) -> DataFrame:
    """Add a micro-batch to the lines kept in ``kept``; all lines of its files.

    A micro-batch that is run again after a failure is kept a second time, and
    only its newest copy counts."""
    spark, run = batch.sparkSession, dt.datetime.now(dt.timezone.utc).strftime("r%Y%m%dT%H%M%S%f")
    stamped = batch.withColumn("batch_id", F.lit(batch_id)).withColumn("run", F.lit(run))
    stamped.write.mode("append").option("maxRecordsPerFile", LINES_PER_FILE).partitionBy("source_file", "batch_id", "run").parquet(kept)
    schema = f"{SCHEMAS[LEG_LINES]}, batch_id bigint, run string"
    # One name for each leg file of a micro-batch; it selects folders to read.
    names = [r[0] for r in batch.select("source_file").distinct().collect()]
    lines = spark.read.schema(schema).parquet(kept).where(F.col("source_file").isin(names))
    newest = lines.groupBy("batch_id").agg(F.max("run").alias("run"))
    return join_small(lines, newest, ["batch_id", "run"], "left_semi").select("source_file", "line_no", "line")


def start_leg_upsert(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    pin_utc(spark)
    staging = join_path(checkpoint, "_staging")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            lines = _lines_so_far(batch, batch_id, join_path(checkpoint, "lines"))
            merge_leg_files(batch.sparkSession, store, lines, staging, label=f"s{batch_id:08d}", complete=False)

    w = line_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", join_path(checkpoint, "upsert")
    )
    return _trigger(w, available_now, interval).start()


def planned_legs(lines: DataFrame) -> DataFrame:
    """Carrier, status and planned departure of each data line (line 3 on)."""
    # Exploding one value keeps the filter below from splitting each line again.
    parts = lines.where(F.col("line_no") >= 3).select(F.explode(F.array(split_quoted_semicolon(F.col("line")))).alias("_f"))
    idx = {n: i + 1 for i, n in enumerate(LEG_FIELDS)}
    return parts.select(
        field(F.col("_f"), idx["carrier_icao"]).alias("carrier_icao"),
        field(F.col("_f"), idx["flight_status"]).alias("flight_status"),
        parse_wall_clock(field(F.col("_f"), idx["sched_departure_text"])).alias("sched_departure"),
    ).where(F.col("sched_departure").isNotNull())


def daily_counts(lines: DataFrame) -> DataFrame:
    """Running per-day, per-carrier counts, as a streaming aggregation.

    No watermark drops late legs: the state holds one row per day and carrier,
    however many legs arrive."""
    return (
        planned_legs(lines)
        .groupBy(F.to_date("sched_departure").alias("sched_date"), "carrier_icao")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count(F.when(F.col("flight_status") == CANCELLED, 1)).alias("cancelled"),
            F.count(F.when(F.col("flight_status") == FLOWN, 1)).alias("flown"),
        )
    )


def start_daily_counts(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Each micro-batch appends the groups it changed, with their running
    totals, under its batch id (a replayed batch appends the same totals
    again); :func:`current_daily_counts` reads the newest total per group."""

    pin_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(out)

    w = (
        daily_counts(line_stream(spark, landing, files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", join_path(checkpoint, "daily_counts"))
    )
    return _trigger(w, available_now, interval).start()


def current_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Newest running total of each (day, carrier) written by the stream."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy("sched_date", "carrier_icao").agg(
        F.max_by(F.struct("legs", "cancelled", "flown"), F.col("batch_id")).alias("c")
    )
    return latest.select("sched_date", "carrier_icao", "c.legs", "c.cancelled", "c.flown")
