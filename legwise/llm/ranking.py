"""Positions of rows in a global order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.llm.tables import stored

#: ``monotonically_increasing_id`` counts a task's rows in its lowest 33 bits.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: list, group: str | None = None) -> DataFrame:
    """``rows`` with ``position`` (from 0) of each row in ``order`` and ``total``,
    the number of rows, both within the row's ``group`` if one is named.

    Rows are dealt to tasks by ranges of the order, so a group of any size is
    sorted in parts. What comes before a part is added up from one small row
    for each part and group.
    """
    part, own = F.shiftright("at", _ROW_BITS), F.col(group) if group else F.lit(None).cast("string")
    keys = [group, *order] if group else order
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed, "ordered")

    parts = placed.groupBy(part.alias("of_part"), own.alias("of_group")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of_group")
    parts = parts.select(
        "of_part",
        "of_group",
        (F.sum("n").over(whole.orderBy("of_part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("total"),
    )
    same = (part == F.col("of_part")) & own.eqNullSafe(F.col("of_group"))
    return placed.join(parts, same).select(*[placed[c] for c in rows.columns], (F.col("at") + F.col("shift")).alias("position"), "total")
