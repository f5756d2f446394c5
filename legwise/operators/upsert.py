"""Incremental merge of newly arrived leg files into the typed leg table.

The typed table is stored as parquet partitioned by ``version`` and
``source_file``; nothing stored is ever deleted. A merge types the new
files' lines, numbers legs that repeat content already stored (the ordinal
continues the count of earlier files) and appends the files it touches as a
new version, then logs them. Readers take, per file, its newest logged version, so a leg id is
upserted: re-applying a batch appends the same rows as a newer version, and
a replay after a failure or restart neither loses nor duplicates a leg.

Ordinals depend on file order. Files normally arrive in name order; if an
older file arrives late, stored files named after it are renumbered in the
same merge, so the table always equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.operators.legs import (
    TYPED_LEG_COLUMNS, brought_together, number_legs, require_typing_contracts, type_legs, typing_checks, with_leg_id,
)
from legwise.operators.joins import join_small
from legwise.session import join_path, pin_utc
from legwise.sources.leg_files import ingest_leg_files

MERGE_LOG = "_merged_files"

#: Up to so many repeated hashes are sent to all executors (some 100 bytes each).
HASHES_SENT = 200_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def table_at(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table in a folder, or None where nothing has been written yet."""
    return spark.read.parquet(path) if _exists(spark, path) else None


def merged_files(spark: SparkSession, store: str) -> DataFrame | None:
    """The merge log: one row for each file of each finished merge."""
    return table_at(spark, join_path(store, MERGE_LOG))


def stored_legs(spark: SparkSession, store: str) -> DataFrame | None:
    """The typed table of a store (newest version of each file), columns in
    their declared order. Only versions in the merge log count, so a merge that
    ended halfway is not seen."""
    log = merged_files(spark, store)
    data = join_path(store, "legs")
    if log is None or not _exists(spark, data):
        return None
    newest = log.groupBy("source_file").agg(F.max("version").alias("version"))
    versions = spark.read.option("basePath", data).parquet(data)
    return with_leg_id(join_small(versions, newest, ["source_file", "version"], "left_semi")).select(*TYPED_LEG_COLUMNS)


def merge_leg_files(
    spark: SparkSession, store: str, new_lines: DataFrame, staging: str, label: str = "batch", complete: bool = True
) -> int:
    """Upsert the legs of the files in ``new_lines`` into the store by leg id.

    ``new_lines`` holds all lines of each file it names, or, if not
    ``complete``, all that have arrived so far: then a file whose header is
    still missing is no error. ``staging`` is a folder this run owns. Legs that
    break a typing contract stop the merge before the table changes. Returns
    the number of legs written.
    """
    pin_utc(spark)
    first = new_lines.agg(F.min("source_file")).first()[0]
    if first is None:
        return 0
    version = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{label}"

    def staged(df: DataFrame, name: str) -> DataFrame:
        path = join_path(staging, version, name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    batch_files = staged(new_lines.select("source_file").distinct(), "files")
    redo = type_legs(ingest_leg_files(new_lines, complete=complete)).drop("occurrence", "leg_id")
    stored = stored_legs(spark, store)
    if stored is not None:
        # Stored files named after the first new file are renumbered too.
        others = join_small(stored, batch_files, "source_file", "left_anti")
        redo = redo.unionByName(others.where(F.col("source_file") > F.lit(first)).drop("occurrence", "leg_id"))
    redo = staged(redo, "typed")

    numbered = number_legs(redo)
    if stored is not None:
        # How often earlier files hold the content of these legs. Short hashes tell
        # which stored legs can matter; only those are counted.
        short = F.xxhash64("leg_hash").alias("_short")
        earlier = others.where(F.col("source_file") < F.lit(first)).select("leg_hash", short)
        again = staged(redo.select(short).distinct().join(earlier.select("_short"), "_short", "left_semi"), "again")
        before = join_small(earlier, again, "_short", "left_semi").groupBy("leg_hash").agg(F.count(F.lit(1)).alias("_before"))
        numbered = join_small(numbered, staged(before, "before"), "leg_hash", "left", HASHES_SENT)
        occurrence = F.col("occurrence") + F.coalesce(F.col("_before"), F.lit(0))
        numbered = numbered.withColumn("occurrence", occurrence.cast("int"))
    # A leg id is its hash and ordinal, so readers spell it out and it takes no room.
    keyed = brought_together(with_leg_id(numbered).select(*TYPED_LEG_COLUMNS), "source_file").drop("leg_id").withColumn("version", F.lit(version))

    # Until it is logged, no reader sees the new version.
    path = join_path(store, "legs")
    keyed.write.mode("append").option("compression", "zstd").partitionBy("version", "source_file").parquet(path)
    out = spark.read.schema(keyed.schema).parquet(path).where(F.col("version") == version)
    checks = typing_checks(redo, out)
    require_typing_contracts(checks)
    written = out.select("source_file").union(batch_files).distinct()
    log = written.select("source_file", F.lit(version).alias("version"), F.current_timestamp().alias("merged_at"))
    log.write.mode("append").parquet(join_path(store, MERGE_LOG))
    return checks["typed_rows"]
