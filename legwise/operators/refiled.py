"""Legs that the agency filed again, and the legs they repeat."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REFILED = "D"
_SAME = ["carrier_icao", "flight_number", "origin_icao", "dest_icao", "flight_time"]


def refiled_leg_originals(typed: DataFrame) -> DataFrame:
    """For each leg with DI code D, how many legs it repeats (``originals``), the
    smallest id among them, and whether none of them is in the leg's own file.

    An original has another code, the same carrier, flight number and airports,
    and the same flight time: the actual departure, or the planned one where that
    is unknown. A missing value matches nothing; such a leg has no originals.

    Originals are counted per flight and file before the join, so a flight that is
    filed very often is one row for each file.
    """
    legs = typed.select("leg_id", "source_file", "di_code", *_SAME[:-1], F.coalesce("actual_departure", "sched_departure").alias("flight_time"))
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in _SAME))
    refiled = legs.where(F.col("di_code") == REFILED)
    wanted = refiled.where(complete).select(*_SAME).distinct()

    others = legs.where(F.col("di_code") != REFILED).join(wanted, _SAME, "left_semi")
    per_file = others.groupBy(*_SAME, "source_file").agg(F.count(F.lit(1)).alias("n"), F.min("leg_id").alias("first"))
    flights = per_file.groupBy(*_SAME).agg(F.sum("n").alias("originals"), F.min("first").alias("original_leg_id"))
    own_file = per_file.select(*_SAME, "source_file", F.lit(False).alias("other_file"))

    found = refiled.where(complete).join(flights, _SAME, "left").join(own_file, [*_SAME, "source_file"], "left")
    # Legs with a missing value are not sent through the joins, where they would all meet.
    found = found.unionByName(refiled.where(~complete), allowMissingColumns=True)
    return found.select(
        "leg_id",
        "carrier_icao",
        "source_file",
        F.coalesce("originals", F.lit(0)).cast("bigint").alias("originals"),
        "original_leg_id",
        F.when(F.col("originals") > 0, F.coalesce("other_file", F.lit(True))).alias("other_file"),
    )
