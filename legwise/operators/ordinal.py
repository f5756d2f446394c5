"""Row ordinal within a key that stays balanced when one key is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal_within_key(
    df: DataFrame,
    key: list[str],
    order: list[str],
    pieces: list[Column],
    out: str,
) -> DataFrame:
    """Add ``out`` = 1-based rank of each row among rows with the same ``key``,
    ordered by ``order`` (a total order within a key).

    A plain ``row_number`` over the key sends every row of a key to one task,
    so a key holding a third of the data would become one straggler. Here rows
    are numbered inside bounded *pieces* of a key instead (``pieces`` must be
    columns whose order agrees with ``order``, e.g. file and a block of line
    numbers), and each piece gets an offset: the number of rows of the same key
    in earlier pieces. Offsets come from a small per-piece count, aggregated
    map-side, and are joined back on the piece's own partitioning, so the big
    side is shuffled once.
    """
    piece_names = [f"_piece{i}" for i in range(len(pieces))]
    with_pieces = df.select("*", *[p.alias(n) for p, n in zip(pieces, piece_names)])
    group_cols = key + piece_names

    counts = with_pieces.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*key).orderBy(*piece_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.select(*group_cols, F.sum("_n").over(earlier).alias("_before"))
        .where(F.col("_before") > 0)
    )

    in_piece = Window.partitionBy(*group_cols).orderBy(*order)
    numbered = with_pieces.withColumn("_rn", F.row_number().over(in_piece))
    joined = numbered.join(offsets, on=group_cols, how="left")
    return joined.withColumn(out, (F.col("_rn") + F.coalesce(F.col("_before"), F.lit(0))).cast("int")).drop(
        "_rn", "_before", *piece_names
    )
