"""A stored leg fact that is brought up to date month by month.

New legs change more than their own month: a flight can become a ghost flight, or
a day atypical, for legs stored long ago. A refresh works out these rules anew,
compares them with what each stored leg says, and writes only the months in which
anything differs.

Months are written as new versions beside the old ones and logged when complete.
Readers take each month's newest logged version; files once written stay as they
are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.config import DEFAULT, Params
from legwise.functions.rates import pct
from legwise.operators.fact import FACT_COLUMNS, RULE_COLUMNS, build_fact, mark_rules
from legwise.operators.joins import join_small
from legwise.operators.upsert import table_at
from legwise.session import join_path, pin_utc

CHANGES = (
    "month_start date, legs bigint, added bigint, restated bigint, rate_before_pct double, rate_after_pct double, rewritten boolean"
)


def _month() -> Column:
    # Not to be taken for a date where it names a folder.
    return F.concat(F.lit("m"), F.coalesce(F.date_format("month_start", "yyyy-MM"), F.lit("")))


def stored_fact(spark: SparkSession, store: str) -> DataFrame | None:
    """The fact as of the last complete refresh, or None before the first."""
    log, data = table_at(spark, join_path(store, "_months")), table_at(spark, join_path(store, "fact"))
    if log is None or data is None:
        return None
    newest = log.groupBy("month").agg(F.max("version").alias("version"))
    return join_small(data, newest, ["month", "version"], "left_semi").select(*FACT_COLUMNS)


def refresh_fact(
    spark: SparkSession, store: str, typed: DataFrame, ghosts: DataFrame, days: DataFrame, airports: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """Bring the fact in ``store`` up to date with all ``typed`` legs and the rules
    found over them. Legs of files that the fact doesn't know yet are added; the
    others are already there, as files never change once merged.

    Returns what changed, per month: ``added`` legs, ``restated`` ones (stored
    before, with another ghost, atypical-day or cancellation flag now), and the
    cancellation rate before and after. Another call changes nothing.
    """
    pin_utc(spark)
    version = dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f")
    before = stored_fact(spark, store)
    if before is not None:
        typed = join_small(typed, before.select("source_file").distinct(), "source_file", "left_anti")
    added = build_fact(typed, ghosts, days, airports, params)
    old = {c: f"{c}_before" for c in RULE_COLUMNS}
    rows = added.select("*", *[F.lit(None).cast("boolean").alias(c) for c in old.values()], F.lit(True).alias("new"))
    if before is not None:
        again = mark_rules(before.withColumnsRenamed(old), ghosts, days, params)
        rows = rows.unionByName(again.withColumn("new", F.lit(False)))

    differs = F.lit(False)
    for now, then in old.items():
        differs = differs | ~F.col(now).eqNullSafe(F.col(then))

    counted = lambda ghost: F.col("in_cancellation") & ~F.col(ghost)
    count = lambda condition: F.count(F.when(condition, 1))
    changes = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("legs"),
        count(F.col("new")).alias("added"),
        count(~F.col("new") & differs).alias("restated"),
        pct(count(counted("ghost_before") & F.col("operational_cancel_before")), count(counted("ghost_before"))).alias("rate_before_pct"),
        pct(count(counted("ghost") & F.col("operational_cancel")), count(counted("ghost"))).alias("rate_after_pct"),
    )
    path = join_path(store, "changes", version)
    changes.withColumn("rewritten", F.col("added") + F.col("restated") > 0).write.parquet(path)
    changes = spark.read.schema(CHANGES).parquet(path)

    months = changes.where("rewritten").select(_month().alias("month"))
    if not months.isEmpty():
        touched = join_small(rows.select(*FACT_COLUMNS, _month().alias("month")), months, "month", "left_semi")
        # Legs are read by file or month, and a file hardly holds legs of other months
        # than its own. So each task writes to few folders, and no leg has to be moved.
        writer = touched.withColumn("version", F.lit(version)).write.mode("append").option("compression", "zstd")
        writer.partitionBy("version", "month").parquet(join_path(store, "fact"))
        months.withColumn("version", F.lit(version)).write.mode("append").parquet(join_path(store, "_months"))
    return changes
