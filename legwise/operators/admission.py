"""Admission of arriving leg files: clean files are merged, others held back.

A file is judged as a whole and by itself, so one bad delivery neither stops the
load nor touches other files. Verdicts are logged with a checksum of the file's
lines: a file that arrives again unchanged is not worked on again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.config import CANCELLED, FLOWN, LEG_HEADER
from legwise.operators.joins import join_small
from legwise.operators.legs import type_legs
from legwise.operators.upsert import merge_leg_files, table_at
from legwise.session import join_path, pin_utc
from legwise.sources.leg_files import header_problems, parse_leg_lines, preamble_dates

CHECKS = ("missing_names", "bad_status", "negative_duration")
VERDICT_COLUMNS = ("source_file", "legs", *CHECKS, "admitted")
_LOG, _QUARANTINE = "_admissions", "quarantine"


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: its legs, the header names it lacks, its legs with an unknown
    status or a negative planned duration, and whether it may be merged. A leg
    counts in every check that it fails."""
    files = lines.groupBy("source_file").agg(
        F.count(F.when(F.col("line_no") >= 3, 1)).alias("legs"), F.bit_xor(F.xxhash64("line_no", "line")).alias("checksum")
    )
    typed = type_legs(parse_leg_lines(lines, preamble_dates(lines)))
    faults = typed.groupBy("source_file").agg(
        F.count(F.when(~F.col("flight_status").isin(FLOWN, CANCELLED), 1)).alias("bad_status"),
        F.count(F.when(F.col("sched_duration_min") < 0, 1)).alias("negative_duration"),
    )
    header = header_problems(lines, LEG_HEADER).groupBy("source_file").agg(F.max(F.size("missing")).alias("missing_names"))
    found = files.join(faults, "source_file", "left").join(header, "source_file", "left").fillna(0, list(CHECKS))
    return found.withColumn("admitted", F.greatest(*CHECKS) == 0).select(*VERDICT_COLUMNS, "checksum")


def admit_leg_files(spark: SparkSession, store: str, lines: DataFrame, staging: str, label: str = "admission") -> DataFrame:
    """Judge the files in ``lines`` (all lines of each), merge the clean ones into
    the typed leg table of ``store`` and keep the lines of the others, with the
    checks they failed, in its quarantine. Returns the verdicts.

    The verdicts are logged last. After a failure before that, the same call does
    the work again and has the same result.
    """
    pin_utc(spark)
    version = f"{label}-{uuid.uuid4().hex[:12]}"
    path = join_path(staging, version)
    file_verdicts(lines).write.parquet(path)
    verdicts = spark.read.parquet(path)

    new, log = verdicts, admissions(spark, store)
    if log is not None:
        new = verdicts.join(log.select("source_file", "checksum", "legs"), ["source_file", "checksum", "legs"], "left_anti")
    if not new.isEmpty():
        of = lambda admitted: join_small(lines, new.where(F.col("admitted") == admitted).select("source_file"), "source_file", "left_semi")
        merge_leg_files(spark, store, of(True), staging, label)
        failed = F.filter(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in CHECKS]), F.isnotnull)
        reasons = new.where(~F.col("admitted")).select("source_file", failed.alias("failed_checks"))
        held = join_small(lines, reasons, "source_file", "inner").withColumn("version", F.lit(version))
        held.write.mode("append").parquet(join_path(store, _QUARANTINE))
        new.select("*", F.lit(version).alias("version"), F.current_timestamp().alias("judged_at")).write.mode("append").parquet(join_path(store, _LOG))
    return verdicts.select(*VERDICT_COLUMNS)


def admissions(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest verdict on each file that has arrived at ``store``."""
    log = table_at(spark, join_path(store, _LOG))
    if log is None:
        return None
    return log.groupBy("source_file").agg(F.max_by(F.struct(*[c for c in log.columns if c != "source_file"]), "judged_at").alias("v")).select("source_file", "v.*")


def held_back_lines(spark: SparkSession, store: str) -> DataFrame | None:
    """The lines of the files held back at present, with the failed checks. A file
    that has since arrived in order is no longer among them."""
    lines, log = table_at(spark, join_path(store, _QUARANTINE)), admissions(spark, store)
    if lines is None or log is None:
        return None
    return join_small(lines, log.where(~F.col("admitted")).select("source_file", "version"), ["source_file", "version"], "left_semi")
