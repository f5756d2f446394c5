"""Business rules computed over the whole period: ghost flights and atypical days.

Both read every typed leg (all DI codes, repeats included), as the published
rules do. They are plain grouped aggregations, so partial aggregation runs
before the shuffle and a carrier or day holding a large share of the legs
does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.config import CANCELLED, DEFAULT, Params
from legwise.functions.rates import lower_quantile


def ghost_flights(typed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Carrier and flight-number pairs filed at least ``ghost_min_occurrences``
    times and cancelled in at least ``ghost_min_share`` of them (unrounded).
    Flight numbers are compared as text: 0102 and 102 are different flights."""
    g = typed.groupBy("carrier_icao", "flight_number").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(F.col("flight_status") == CANCELLED, 1)).alias("cancelled"),
        F.count("actual_departure").alias("with_actual_departure"),
    )
    share = F.col("cancelled").cast("double") / F.col("occurrences")
    return (
        g.withColumn("cancel_share", share)
        .where((F.col("occurrences") >= params.ghost_min_occurrences) & (F.col("cancel_share") >= params.ghost_min_share))
        .select("carrier_icao", "flight_number", "occurrences", "cancelled", "cancel_share", "with_actual_departure")
    )


def daily_cancellation(typed: DataFrame) -> DataFrame:
    """Legs, cancellations and cancellation rate per planned day."""
    return (
        typed.where(F.col("sched_date").isNotNull())
        .groupBy(F.col("sched_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count(F.when(F.col("flight_status") == CANCELLED, 1)).alias("cancelled"),
        )
        .withColumn("rate", F.col("cancelled").cast("double") / F.col("legs"))
    )


def atypical_days(typed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Days with at least ``atypical_min_legs`` legs, their rate, the lower
    median rate of those days and the atypical flag (rate > factor x median).

    The median is taken over the per-day table, whose size is bounded by the
    calendar (one row per day), and joined back as a one-row table.
    """
    days = daily_cancellation(typed).where(F.col("legs") >= params.atypical_min_legs)
    median = days.agg(lower_quantile("rate", 0.5).alias("median_rate"))
    j = days.crossJoin(F.broadcast(median))
    times = F.try_divide(F.col("rate"), F.nullif(F.col("median_rate"), F.lit(0.0)))
    return j.select(
        "day", "legs", "cancelled", "rate", "median_rate",
        times.alias("times_median"),
        (F.col("rate") > F.lit(params.atypical_factor) * F.col("median_rate")).alias("atypical"),
    )
