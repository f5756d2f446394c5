"""Aggregate expressions for counts, shares and percentages.

Three-valued flags follow SQL: a NULL flag leaves both the numerator and the
denominator of a share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_true(flag: Column) -> Column:
    """Rows where the flag is true (NULL and false do not count)."""
    return F.count(F.when(flag, F.lit(1)))


def share_true(flag: Column) -> Column:
    """Share of true among non-NULL values; NULL when none is known."""
    return F.try_divide(count_true(flag).cast("double"), F.nullif(F.count(flag), F.lit(0)))


def pct_true(flag: Column) -> Column:
    return F.lit(100.0) * share_true(flag)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)))


def pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * ratio(num, den)


def lower_quantile(col_name: str, p: float) -> Column:
    """Exact discrete quantile of a column: the smallest value v with at least
    a share p of the non-NULL values at or below v; NULL if there is none.

    The aggregation buffer is a map from distinct value to count, so memory
    is bounded by the number of distinct values (minutes of delay, not legs)
    and partial aggregation still runs before the shuffle.
    """
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{col_name}`)")
