"""Joins against small tables, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.config import DEFAULT
from legwise.session import new_run_folder


def join_small(
    big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int | None = None, rows: int | None = None
) -> DataFrame:
    """Join ``big`` with a table expected to be small.

    The small side is counted first; it is broadcast only when it has at most
    ``max_rows`` rows. Beyond that the join is left to the planner (sort-merge,
    or a broadcast chosen by adaptive execution from measured sizes), so a
    dimension that outgrows its expectation slows down instead of exhausting
    executor memory. Callers pass materialised tables, so the count is cheap;
    ``rows``, when given, is a known upper bound of the small side's rows
    (e.g. the row count of the table it selects from) and saves the count.
    """
    limit = DEFAULT.broadcast_max_rows if max_rows is None else max_rows
    n = small.count() if rows is None else rows
    side = F.broadcast(small) if n <= limit else small
    return big.join(side, on=on, how=how)


def only_repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` occur in other rows too (and the rare row
    that only shares its short hash with another).

    Where few keys repeat, grouping all rows to find them would shuffle the whole
    table. Here only a short hash of each row's keys is counted; the rows are then
    filtered against the few that repeat, where they are read.
    """
    short = F.xxhash64(*keys).alias("_short")
    path = new_run_folder(df.sparkSession, "repeated-keys")
    df.select(short).groupBy("_short").count().where("count > 1").select("_short").write.parquet(path)
    return join_small(df.select("*", short), df.sparkSession.read.parquet(path), "_short", "left_semi").drop("_short")
