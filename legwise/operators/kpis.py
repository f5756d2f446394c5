"""KPI tables over the leg fact: route x carrier x month, daily, airport x hour.

Each KPI keeps its counts next to its rates, so any rollup can be recomputed
exactly from numerators and denominators. Percentiles are exact discrete
quantiles whose buffers are bounded by the number of distinct minute values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.config import DEFAULT, Params
from legwise.functions.rates import count_true, lower_quantile, pct, share_true

ROUTE_MONTH_KEYS = ("route", "origin_icao", "dest_icao", "carrier_icao", "month_start", "scope")


def not_true(c: str):
    """Keeps NULL: the row passes unless the flag is known to be true."""
    return ~F.coalesce(F.col(c), F.lit(False))


def route_month_population(fact: DataFrame) -> DataFrame:
    return fact.where(
        F.col("in_cancellation")
        & ~F.col("ghost")
        & ~F.col("agency_duplicate")
        & ~F.col("source_repeat")
        & not_true("implausible_speed")
        & F.col("month_start").isNotNull()
    )


def reliability_index(on_time, cancel_share, p90, params: Params = DEFAULT):
    w_on, w_cancel, w_tail = params.index_weights
    cap = params.index_p90_cap_min
    tail = F.least(F.greatest(F.coalesce(p90, F.lit(0)), F.lit(0)) / F.lit(cap), F.lit(1.0))
    raw = F.lit(100.0) * (
        F.lit(w_on) * F.coalesce(on_time, F.lit(0.0)) + F.lit(w_cancel) * (F.lit(1.0) - cancel_share) + F.lit(w_tail) * (F.lit(1.0) - tail)
    )
    return F.round(raw, 1)


def route_month_kpi(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Route x carrier x month KPI: punctuality, cancellation, delay quantiles, reliability index."""
    g = route_month_population(fact).groupBy(*ROUTE_MONTH_KEYS).agg(
        F.max("distance_band").alias("distance_band"),
        F.max("km").alias("km"),
        F.count(F.lit(1)).alias("legs"),
        count_true(F.col("flown")).alias("flown"),
        count_true(F.col("operational_cancel")).alias("cancellations"),
        share_true(F.col("punctual_arrival")).alias("on_time_share"),
        F.avg("arr_delay_min").alias("mean_arr_delay"),
        lower_quantile("arr_delay_min", 0.5).cast("int").alias("p50_arr_delay"),
        lower_quantile("arr_delay_min", 0.9).cast("int").alias("p90_arr_delay"),
    ).where(F.col("legs") >= params.route_month_min_legs)
    cancel_share = F.col("cancellations").cast("double") / F.col("legs")
    return g.select(
        *ROUTE_MONTH_KEYS, "distance_band", "km", "legs", "flown", "cancellations", "on_time_share",
        cancel_share.alias("cancel_share"), "mean_arr_delay", "p50_arr_delay", "p90_arr_delay",
        reliability_index(F.col("on_time_share"), cancel_share, F.col("p90_arr_delay"), params).alias("reliability_index"),
    )


def route_delay_quantiles_approx(fact: DataFrame, params: Params = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 of arrival delay per route-month group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size) and always returns one of the values.
    """
    g = route_month_population(fact).groupBy(*ROUTE_MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count("arr_delay_min").alias("evaluated"),
        F.percentile_approx("arr_delay_min", 0.5, accuracy).alias("p50_approx"),
        F.percentile_approx("arr_delay_min", 0.9, accuracy).alias("p90_approx"),
    ).where(F.col("legs") >= params.route_month_min_legs)
    return g.select(
        "route", "carrier_icao", "month_start", "scope", "evaluated",
        F.col("p50_approx").cast("int").alias("p50_approx"), F.col("p90_approx").cast("int").alias("p90_approx"),
    )


def daily_kpi(fact: DataFrame) -> DataFrame:
    """Daily KPI per carrier, scope and atypical flag with separate numerators and denominators."""
    pop = fact.where(
        F.col("sched_date").isNotNull() & not_true("implausible_speed") & ~F.col("agency_duplicate") & ~F.col("source_repeat")
    )
    return pop.groupBy(F.col("sched_date").alias("day"), "carrier_icao", "scope", "atypical_day").agg(
        F.count(F.lit(1)).alias("legs"),
        count_true(F.col("flown")).alias("flown"),
        count_true(F.col("operational_cancel")).alias("cancelled"),
        count_true(F.col("ghost")).alias("ghost_rows"),
        count_true(F.col("punctual_departure")).alias("punctual_departures"),
        F.count("punctual_departure").alias("evaluable_departures"),
        count_true(F.col("punctual_arrival")).alias("punctual_arrivals"),
        F.count("punctual_arrival").alias("evaluable_arrivals"),
        F.avg("arr_delay_min").alias("mean_arr_delay"),
    )


def airport_hour_population(fact: DataFrame) -> DataFrame:
    return fact.where(
        F.col("in_punctuality") & ~F.col("atypical_day") & not_true("implausible_speed") & F.col("hour_brt").isNotNull()
    )


def airport_hour_kpi(fact: DataFrame) -> DataFrame:
    """Departure punctuality per origin airport, hour and weekday on normal days."""
    g = airport_hour_population(fact).groupBy(
        F.col("origin_icao").alias("airport_icao"), "hour_brt", "local_hour_origin", "weekday_name", "weekday_no"
    ).agg(
        F.count(F.lit(1)).alias("legs"),
        count_true(F.col("punctual_departure")).alias("punctual_departures"),
        F.count("punctual_departure").alias("evaluable_departures"),
        F.avg("dep_delay_min").alias("mean_dep_delay"),
        lower_quantile("dep_delay_min", 0.9).cast("int").alias("p90_dep_delay"),
    )
    return g.select(
        "airport_icao", "hour_brt", "local_hour_origin", "weekday_name", "weekday_no", "legs", "punctual_departures",
        "evaluable_departures", pct(F.col("punctual_departures"), F.col("evaluable_departures")).alias("punctuality_pct"),
        "mean_dep_delay", "p90_dep_delay",
    )

