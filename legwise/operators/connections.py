"""Planned connections between legs, and how many of them delays broke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwise.functions.rates import pct

_MINUTE = 60_000_000


def _micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def missed_connections(fact: DataFrame, transfer: int = 45, longest: int = 240) -> DataFrame:
    """Per airport and carrier, the connections between an arriving and a departing
    leg, and those missed.

    A leg connects to the legs of the same carrier that are planned to leave its
    destination ``transfer`` to ``longest`` minutes after its planned arrival,
    other than back to where it came from. The connection counts if the first leg's
    arrival and the second one's departure are known; it is missed if less than
    ``transfer`` minutes lay between them.

    Legs meet in time bins of ``longest`` minutes: a departure lies in one bin and
    an arrival looks into the one or two that its connections can lie in, so each
    pair is found once, and the legs of a busy hub are spread over its bins.
    """
    width = max(longest, 1) * _MINUTE
    legs = fact.where("in_punctuality")
    arrivals = legs.where(F.col("actual_arrival").isNotNull() & F.col("sched_arrival").isNotNull()).select(
        F.col("dest_icao").alias("airport_icao"),
        "carrier_icao",
        F.col("origin_icao").alias("came_from"),
        (_micros(F.col("sched_arrival")) + transfer * _MINUTE).alias("earliest"),
        (_micros(F.col("sched_arrival")) + longest * _MINUTE).alias("latest"),
        (_micros(F.col("actual_arrival")) + transfer * _MINUTE).alias("ready"),
    )
    departures = legs.where(F.col("actual_departure").isNotNull() & F.col("sched_departure").isNotNull()).select(
        F.col("origin_icao").alias("airport_icao"),
        "carrier_icao",
        F.col("dest_icao").alias("goes_to"),
        _micros(F.col("sched_departure")).alias("planned"),
        _micros(F.col("actual_departure")).alias("left_at"),
    )
    time_bin = lambda micros: F.floor(F.col(micros) / width)
    arrivals = arrivals.where("earliest <= latest").withColumn("time_bin", F.explode(F.sequence(time_bin("earliest"), time_bin("latest"))))
    pairs = arrivals.join(departures.withColumn("time_bin", time_bin("planned")), ["airport_icao", "carrier_icao", "time_bin"])
    pairs = pairs.where(F.col("planned").between(F.col("earliest"), F.col("latest")) & (F.col("goes_to") != F.col("came_from")))
    found = pairs.groupBy("airport_icao", "carrier_icao").agg(
        F.count(F.lit(1)).alias("connections"), F.count(F.when(F.col("left_at") < F.col("ready"), 1)).alias("missed")
    )
    return found.withColumn("missed_pct", pct(F.col("missed"), F.col("connections")))
