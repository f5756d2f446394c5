"""Report queries over the fact, the KPIs and the rule tables.

Every report aggregates first and joins dimensions after, so joins see one
row per group rather than one per leg. Top-k reports order by a total order
(ties broken by keys) and use ``orderBy().limit()``, which Spark runs as a
bounded per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.config import CANCELLED
from legwise.functions.rates import count_true, lower_quantile, pct, pct_true, ratio
from legwise.operators.joins import join_small, only_repeated
from legwise.operators.kpis import airport_hour_population


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k.

    The sort is a bounded top-k (``TakeOrderedAndProject``); the rank window
    then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ---- airports ---------------------------------------------------------------

def airport_summary(fact: DataFrame, airport_dim: DataFrame, min_legs: int = 100) -> DataFrame:
    """Per origin airport with enough legs: place, coordinates, offset and departure punctuality."""
    per = fact.groupBy(F.col("origin_icao").alias("airport_icao")).agg(
        F.count(F.lit(1)).alias("legs"), pct_true(F.col("punctual_departure")).alias("punctuality_pct")
    ).where(F.col("legs") >= min_legs)
    dim = airport_dim.select(
        "airport_icao", "airport_name", "served_city", "state", "latitude", "longitude", "utc_offset",
        "operates_at_night", "country_class",
    )
    return per.join(dim, "airport_icao", "inner").select(
        "airport_icao", "airport_name", "served_city", "state", "latitude", "longitude", "utc_offset",
        "operates_at_night", "country_class", "legs", "punctuality_pct",
    )


def weighted_pct(value: str, weight: str = "legs") -> Column:
    """sum(weight * value) / sum(weight of rows whose value is not NULL)."""
    num = F.sum(F.col(weight) * F.col(value))
    den = F.sum(F.when(F.col(value).isNotNull(), F.col(weight)))
    return F.try_divide(num, F.nullif(den, F.lit(0)).cast("double"))


def airport_map_points(airport_hour_kpi: DataFrame, airport_dim: DataFrame, min_legs: int = 500) -> DataFrame:
    """Located airports with enough normal-day departures and their leg-weighted punctuality."""
    per = airport_hour_kpi.groupBy("airport_icao").agg(
        F.sum("legs").alias("legs"), weighted_pct("punctuality_pct").alias("punctuality_pct")
    )
    dim = airport_dim.where(F.col("latitude").isNotNull()).select(
        "airport_icao", "airport_name", "served_city", "state", "latitude", "longitude", "utc_offset", "operates_at_night"
    )
    return (
        per.join(dim, "airport_icao", "inner")
        .where(F.col("legs") >= min_legs)
        .select(
            "airport_icao", "airport_name", "served_city", "state", "latitude", "longitude", "utc_offset",
            "operates_at_night", "legs", "punctuality_pct",
        )
    )


def airport_peak_hour(fact: DataFrame, airport_dim: DataFrame, airports: list[str] | None = None) -> DataFrame:
    """Each origin airport's busiest departure hour on the source and local clocks."""
    f = fact.where(F.col("local_hour_origin").isNotNull())
    if airports:
        f = f.where(F.col("origin_icao").isin(list(airports)))
    counts = f.groupBy("origin_icao", "hour_brt", "local_hour_origin").agg(F.count(F.lit(1)).alias("legs"))
    # Busiest group first, then the smaller source hour, then the smaller local hour.
    best = counts.groupBy(F.col("origin_icao").alias("airport_icao")).agg(
        F.min(F.struct((-F.col("legs")).alias("neg"), F.col("hour_brt").alias("h"), F.col("local_hour_origin").alias("l"))).alias("b")
    )
    dim = airport_dim.select("airport_icao", "airport_name", "utc_offset")
    return best.join(dim, "airport_icao", "left").select(
        "airport_icao", "airport_name", "utc_offset",
        F.col("b.h").alias("peak_hour_brt"), F.col("b.l").alias("peak_hour_local"), (-F.col("b.neg")).alias("legs"),
    )


def night_window_by_airport(airport_hour_kpi: DataFrame, airport_dim: DataFrame, min_legs: int = 1000) -> DataFrame:
    """Departures between midnight and 4 a.m. per airport on both clocks."""
    dim = airport_dim.where(F.col("utc_offset").isNotNull()).select("airport_icao", "airport_name", "utc_offset")
    j = airport_hour_kpi.join(dim, "airport_icao", "inner")
    g = j.groupBy("airport_icao", "airport_name", "utc_offset").agg(
        F.coalesce(F.sum(F.when(F.col("hour_brt").between(0, 4), F.col("legs"))), F.lit(0)).alias("legs_00_04_brt"),
        F.coalesce(F.sum(F.when(F.col("local_hour_origin").between(0, 4), F.col("legs"))), F.lit(0)).alias("legs_00_04_local"),
        F.sum("legs").alias("total"),
    )
    return g.where(F.col("total") >= min_legs)


def timezone_effect(fact: DataFrame) -> DataFrame:
    """Legs whose departure hour changes on the origin's local clock."""
    f = fact.where(F.col("local_hour_origin").isNotNull())
    return f.agg(
        F.count(F.lit(1)).alias("legs_known_offset"),
        F.count(F.when(F.col("hour_brt") != F.col("local_hour_origin"), 1)).alias("legs_hour_changes"),
    ).select("legs_known_offset", "legs_hour_changes", pct(F.col("legs_hour_changes"), F.col("legs_known_offset")).alias("share_pct"))


# ---- national figures ----------------------------------------------------------

def national_summary(fact: DataFrame) -> DataFrame:
    """One-row national summary of records, populations, duplicates and punctuality."""
    return fact.agg(
        F.count(F.lit(1)).alias("records"),
        count_true(F.col("in_cancellation")).alias("eligible"),
        count_true(F.col("ghost")).alias("ghost_rows"),
        count_true(F.col("agency_duplicate")).alias("agency_duplicates"),
        count_true(F.col("source_repeat")).alias("source_repeats"),
        count_true(F.col("implausible_speed")).alias("implausible"),
        pct_true(F.col("punctual_departure")).alias("departure_punctuality_pct"),
        pct_true(F.col("punctual_arrival")).alias("arrival_punctuality_pct"),
    )


def denominator_waterfall(fact: DataFrame) -> DataFrame:
    """Four populations from one pass: A all, B eligible, C without ghosts,
    D also without atypical days; cancellations counted on raw status."""
    b = F.coalesce(F.col("in_cancellation"), F.lit(False))
    c = b & ~F.col("ghost")
    d = c & ~F.col("atypical_day")
    canc = F.coalesce(F.col("cancelled"), F.lit(False))
    one = fact.agg(
        F.count(F.lit(1)).alias("a_l"), count_true(canc).alias("a_c"),
        count_true(b).alias("b_l"), count_true(b & canc).alias("b_c"),
        count_true(c).alias("c_l"), count_true(c & canc).alias("c_c"),
        count_true(d).alias("d_l"), count_true(d & canc).alias("d_c"),
    )
    rows = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s.upper()).alias("step"), F.col(f"{s}_l").alias("legs"), F.col(f"{s}_c").alias("cancelled"))
                    for s in "abcd"
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.withColumn("cancel_pct", pct(F.col("cancelled"), F.col("legs")))


def delay_recovery_breakdown(fact: DataFrame) -> DataFrame:
    """Among legs that recovered minutes in the air, how many still arrived late."""
    f = fact.where(F.col("recovered_min") > 0)
    a = F.col("arr_delay_min")
    return f.agg(
        F.count(F.lit(1)).alias("recovered_any"),
        F.count(F.when(a <= 0, 1)).alias("on_time_or_early"),
        F.count(F.when(a > 0, 1)).alias("still_late"),
        F.count(F.when(a > 15, 1)).alias("late_over_15"),
    )


def distance_speed_coverage(fact: DataFrame) -> DataFrame:
    """Distance coverage, planned-speed spread and implausible schedules."""
    return fact.agg(
        F.count(F.lit(1)).alias("legs"),
        F.count("km").alias("with_km"),
        F.count("implausible_speed").alias("speed_computable"),
        count_true(F.col("implausible_speed")).alias("implausible"),
        lower_quantile("planned_speed_kmh", 0.5).alias("median_speed"),
        lower_quantile("planned_speed_kmh", 0.95).alias("p95_speed"),
    ).select(
        "legs", "with_km", ratio(F.col("with_km"), F.col("legs")).alias("km_coverage"), "speed_computable",
        "implausible", ratio(F.col("implausible"), F.col("speed_computable")).alias("implausible_share"),
        "median_speed", "p95_speed",
    )


def official_cancellation_rate(fact: DataFrame) -> DataFrame:
    """Official cancellation rate per carrier and month: eligible legs, ghosts left out of both terms."""
    f = fact.where(F.col("in_cancellation") & ~F.col("ghost"))
    g = f.groupBy("carrier_icao", "month_start").agg(
        F.count(F.lit(1)).alias("legs"), count_true(F.col("operational_cancel")).alias("cancellations")
    )
    return g.withColumn("rate_pct", pct(F.col("cancellations"), F.col("legs")))


def night_operation_cancellation(fact: DataFrame) -> DataFrame:
    """Official cancellation rate by whether the destination operates at night."""
    f = fact.where(F.col("in_cancellation") & ~F.col("ghost"))
    g = f.groupBy("dest_operates_at_night").agg(
        F.count(F.lit(1)).alias("legs"), count_true(F.col("operational_cancel")).alias("cancellations")
    )
    return g.withColumn("rate_pct", pct(F.col("cancellations"), F.col("legs")))


def monthly_series(fact: DataFrame, drop_ghosts: bool = False) -> DataFrame:
    """Monthly legs, operational cancellation and arrival punctuality."""
    f = fact.where(F.col("month_start").isNotNull())
    if drop_ghosts:
        f = f.where(~F.col("ghost"))
    g = f.groupBy(F.date_format("month_start", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"),
        count_true(F.col("operational_cancel")).alias("cancellations"),
        pct_true(F.col("punctual_arrival")).alias("on_time_pct"),
    )
    return g.select("month", "legs", "cancellations", pct(F.col("cancellations"), F.col("legs")).alias("cancel_pct"), "on_time_pct")


def weighted_national_cancellation(
    monthly: DataFrame, typed: DataFrame, ghosts: DataFrame, national: DataFrame, months: int = 12
) -> DataFrame:
    """Headline figures: leg-weighted cancellation of the first ``months`` months,
    the share of ghost flights in all cancelled legs, and the share of records
    outside the denominator."""
    first = monthly.orderBy("month").limit(months)
    w = first.agg(
        F.try_divide(F.sum(F.col("legs") * F.col("cancel_pct")), F.nullif(F.sum("legs"), F.lit(0)).cast("double")).alias(
            "weighted_cancel_pct"
        )
    )
    g = ghosts.agg(F.coalesce(F.sum("cancelled"), F.lit(0)).alias("gc"))
    d = typed.agg(F.count(F.when(F.col("flight_status") == CANCELLED, 1)).alias("dc"))
    n = national.select(
        (F.lit(100.0) * F.try_divide(
            (F.col("records") - (F.col("eligible") - F.col("ghost_rows"))).cast("double"), F.nullif(F.col("records"), F.lit(0))
        )).alias("outside_denominator_pct")
    )
    return w.crossJoin(g).crossJoin(d).crossJoin(n).select(
        "weighted_cancel_pct", pct(F.col("gc"), F.col("dc")).alias("ghost_share_pct"), "outside_denominator_pct"
    )


# ---- hours and heat map -----------------------------------------------------------

def hourly_punctuality_weighted(airport_hour_kpi: DataFrame) -> DataFrame:
    """Late departures by hour re-aggregated from airport-hour groups weighted by legs."""
    g = airport_hour_kpi.groupBy("hour_brt").agg(
        F.sum("legs").alias("legs"),
        weighted_pct("punctuality_pct").alias("punctuality_pct"),
        weighted_pct("mean_dep_delay").alias("mean_dep_delay"),
    )
    return g.select("hour_brt", "legs", "punctuality_pct", (F.lit(100.0) - F.col("punctuality_pct")).alias("late_pct"), "mean_dep_delay")


def hourly_punctuality_exact(fact: DataFrame) -> DataFrame:
    """Exact late departures by hour from evaluated departures only."""
    g = airport_hour_population(fact).groupBy("hour_brt").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count("punctual_departure").alias("evaluable"),
        count_true(F.col("punctual_departure")).alias("punctual"),
        F.avg("dep_delay_min").alias("mean_dep_delay"),
    )
    p = pct(F.col("punctual"), F.col("evaluable"))
    return g.select("hour_brt", "legs", "evaluable", "punctual", p.alias("punctuality_pct"), (F.lit(100.0) - p).alias("late_pct"), "mean_dep_delay")


def weekday_hour_heatmap(airport_hour_kpi: DataFrame) -> DataFrame:
    """Cells are weekday x hour (at most 168), so the min/max used for
    scaling is a one-row aggregate over a calendar-bounded table."""
    cells = airport_hour_kpi.groupBy("weekday_no", "weekday_name", "hour_brt").agg(
        F.sum("legs").alias("legs"), weighted_pct("punctuality_pct").alias("punctuality_pct")
    ).withColumn("late_pct", F.lit(100.0) - F.col("punctuality_pct"))
    bounds = cells.agg(F.min("late_pct").alias("lo"), F.max("late_pct").alias("hi"))
    j = cells.crossJoin(F.broadcast(bounds))
    scaled = (
        F.when(F.col("late_pct").isNull(), F.lit(None).cast("double"))
        .when(F.col("hi") == F.col("lo"), F.lit(0.0))
        .otherwise((F.col("late_pct") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    )
    return j.select("weekday_no", "weekday_name", "hour_brt", "legs", "punctuality_pct", "late_pct", scaled.alias("scaled"))


def peak_and_worst(hourly_weighted: DataFrame, days: DataFrame) -> DataFrame:
    """Worst and best hour for late departures and the peak cancellation day."""
    h = hourly_weighted.where(F.col("punctuality_pct").isNotNull()).select(
        "hour_brt", (F.lit(100.0) - F.col("punctuality_pct")).alias("late")
    )
    hours = h.agg(
        F.min(F.struct((-F.col("late")).alias("k"), F.col("hour_brt").alias("h"))).alias("w"),
        F.min(F.struct(F.col("late").alias("k"), F.col("hour_brt").alias("h"))).alias("b"),
    )
    peak = days.agg(F.min(F.struct((-F.col("rate")).alias("k"), F.col("day").alias("d"))).alias("p"))
    return hours.crossJoin(peak).select(
        F.col("w.h").alias("worst_hour"), (-F.col("w.k")).alias("worst_late_pct"),
        F.col("b.h").alias("best_hour"), F.col("b.k").alias("best_late_pct"),
        F.col("p.d").alias("peak_day"), (-F.col("p.k")).alias("peak_rate"),
    )


# ---- days and ghosts ----------------------------------------------------------------

def atypical_day_impact(days: DataFrame) -> DataFrame:
    """Overall daily cancellation rate against the rate on normal days only."""
    return days.agg(
        pct(F.sum("cancelled"), F.sum("legs")).alias("overall_pct"),
        pct(F.sum(F.when(~F.col("atypical"), F.col("cancelled"))), F.sum(F.when(~F.col("atypical"), F.col("legs")))).alias(
            "normal_days_pct"
        ),
    )


def exact_daily_median(days: DataFrame, factor: float = 3.0) -> DataFrame:
    """Interpolated median of the daily rate next to the lower median used by the atypical-day rule."""
    stats = days.agg(
        F.count(F.lit(1)).alias("days"),
        F.median("rate").alias("median_interpolated"),
        F.max("median_rate").alias("median_lower"),
    ).withColumn("cut_interpolated", F.lit(float(factor)) * F.col("median_interpolated"))
    flagged = (
        days.crossJoin(F.broadcast(stats.select("cut_interpolated")))
        .agg(F.count(F.when(F.col("rate") > F.col("cut_interpolated"), 1)).alias("flagged_interpolated"))
    )
    return stats.crossJoin(flagged).select("days", "median_interpolated", "median_lower", "cut_interpolated", "flagged_interpolated")


def worst_days(days: DataFrame, k: int = 10) -> DataFrame:
    """The days with the highest cancellation rate, with their multiple of the median."""
    r = ranked(days, [F.col("rate").desc(), F.col("day").asc()], k)
    return r.select("rank", "day", "legs", "cancelled", "rate", "median_rate", "times_median", "atypical")


def ghost_summary(ghosts: DataFrame, typed: DataFrame) -> DataFrame:
    """Size of the ghost-flight effect: pairs, rows, cancellations removed, share of all cancellations."""
    g = ghosts.agg(
        F.count(F.lit(1)).alias("ghost_pairs"),
        F.coalesce(F.sum("occurrences"), F.lit(0)).alias("ghost_rows"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancellations_removed"),
        F.coalesce(F.sum("with_actual_departure"), F.lit(0)).alias("ever_departed"),
    )
    c = typed.agg(F.count(F.when(F.col("flight_status") == CANCELLED, 1)).alias("all_cancelled"))
    return g.crossJoin(c).select(
        "ghost_pairs", "ghost_rows", "cancellations_removed", "ever_departed",
        ratio(F.col("cancellations_removed"), F.col("all_cancelled")).alias("share_of_cancellations"),
    )


def named_ghost_flights(ghosts: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """All ghost pairs with the carrier's name, most occurrences first."""
    names = carrier_dim.select("carrier_icao", "carrier_name")
    return join_small(ghosts, names, "carrier_icao", "left").orderBy(
        F.col("occurrences").desc(), "carrier_icao", "flight_number"
    )


def top_ghost_flights(ghosts: DataFrame, carrier_dim: DataFrame, k: int = 20) -> DataFrame:
    """The ghost pairs with most occurrences, named by carrier."""
    top = ranked(ghosts, [F.col("occurrences").desc(), F.col("carrier_icao").asc(), F.col("flight_number").asc()], k)
    names = carrier_dim.select("carrier_icao", "carrier_name")
    return join_small(top, names, "carrier_icao", "left").select(
        "rank", "carrier_icao", "carrier_name", "flight_number", "occurrences", "cancelled", "cancel_share",
        "with_actual_departure",
    ).orderBy("rank")


def ghost_detail(fact: DataFrame, carrier_dim: DataFrame, k: int = 8) -> DataFrame:
    """The largest ghost pairs seen from the fact: occurrences, cancellations, departures."""
    g = fact.where(F.col("ghost")).groupBy("carrier_icao", "flight_number").agg(
        F.count(F.lit(1)).alias("occurrences"),
        count_true(F.col("cancelled")).alias("cancelled"),
        F.count("actual_departure").alias("departed"),
    )
    named = join_small(g, carrier_dim.select("carrier_icao", "carrier_name"), "carrier_icao", "left")
    top = ranked(named, [F.col("occurrences").desc(), F.col("carrier_icao").asc(), F.col("flight_number").asc()], k)
    return top.select("rank", "carrier_icao", "carrier_name", "flight_number", "occurrences", "cancelled", "departed")


def ghost_pairs_per_carrier(ghosts: DataFrame, ranking: DataFrame) -> DataFrame:
    """Ghost pairs per carrier next to the carrier's record count."""
    per = ghosts.groupBy("carrier_icao").agg(F.count(F.lit(1)).alias("ghost_pairs"))
    return per.join(ranking.select("carrier_icao", "carrier_name", "records"), "carrier_icao", "inner").select(
        "carrier_icao", "carrier_name", "records", "ghost_pairs"
    )


# ---- carriers ----------------------------------------------------------------------

def carrier_cancellation_ranking(
    fact: DataFrame, carrier_dim: DataFrame, min_records: int = 1000, k: int | None = None
) -> DataFrame:
    """Per carrier, raw against ghost-free cancellation and departure punctuality."""
    not_ghost = ~F.col("ghost")
    per = fact.groupBy("carrier_icao").agg(
        F.count(F.lit(1)).alias("records"),
        count_true(F.col("ghost")).alias("ghost_rows"),
        count_true(F.col("cancelled")).alias("_canc"),
        count_true(F.col("cancelled") & not_ghost).alias("_canc_real"),
        count_true(not_ghost).alias("_real"),
        pct_true(F.col("punctual_departure")).alias("punctuality_pct"),
    ).where(F.col("records") >= min_records)
    j = per.join(carrier_dim.select("carrier_icao", "carrier_name"), "carrier_icao", "inner").select(
        "carrier_icao", "carrier_name", "records", "ghost_rows",
        pct(F.col("_canc"), F.col("records")).alias("raw_cancel_pct"),
        pct(F.col("_canc_real"), F.col("_real")).alias("real_cancel_pct"),
        "punctuality_pct",
    )
    if k is not None:
        j = j.orderBy(F.col("raw_cancel_pct").desc(), F.col("carrier_icao").asc()).limit(k)
    return j


def carrier_ranking_from_daily(daily: DataFrame, carrier_dim: DataFrame, min_records: int = 2000) -> DataFrame:
    """Carrier ranking re-aggregated from the daily KPI's numerators and denominators."""
    per = daily.groupBy("carrier_icao").agg(
        F.sum("legs").alias("records"),
        F.sum("ghost_rows").alias("ghost_rows"),
        F.sum("cancelled").alias("_canc"),
        F.sum("punctual_departures").alias("_p"),
        F.sum("evaluable_departures").alias("_e"),
    ).where(F.col("records") >= min_records)
    return per.join(carrier_dim.select("carrier_icao", "carrier_name"), "carrier_icao", "inner").select(
        "carrier_icao", "carrier_name", "records", "ghost_rows",
        pct(F.col("_canc") + F.col("ghost_rows"), F.col("records")).alias("raw_cancel_pct"),
        pct(F.col("_canc"), F.col("records") - F.col("ghost_rows")).alias("real_cancel_pct"),
        pct(F.col("_p"), F.col("_e")).alias("punctuality_pct"),
    )


# ---- routes ----------------------------------------------------------------------

def route_delay_profile(fact: DataFrame) -> DataFrame:
    """Mean and 90th-percentile arrival delay per route over the whole period."""
    f = fact.where(F.col("in_punctuality") & F.col("arr_delay_min").isNotNull())
    return f.groupBy("route").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg("arr_delay_min").alias("mean_arr_delay"),
        lower_quantile("arr_delay_min", 0.9).cast("int").alias("p90_arr_delay"),
    )


def reverse_route(route: Column) -> Column:
    """``B - A`` for route ``A - B``."""
    parts = F.split(route, " - ", -1)
    return F.concat(F.element_at(parts, -1), F.lit(" - "), F.element_at(parts, 1))


def route_median_duration(fact: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """Lower median planned duration per route next to the reverse route's.
    Per-route medians are one row per route, so the reverse lookup is a join
    of two aggregates."""
    f = fact if not routes else fact.where(F.col("route").isin(list(routes)) | reverse_route(F.col("route")).isin(list(routes)))
    per = f.groupBy("route").agg(
        F.count(F.lit(1)).alias("legs"),
        lower_quantile("sched_duration_min", 0.5).cast("int").alias("median_sched_duration"),
    )
    rev = per.select(F.col("route").alias("_r"), F.col("median_sched_duration").alias("reverse_median"))
    j = per.join(rev, reverse_route(per.route) == rev._r, "left").select("route", "legs", "median_sched_duration", "reverse_median")
    if routes:
        j = j.where(F.col("route").isin(list(routes)))
    return j


def route_rollup(route_month: DataFrame, min_legs: int = 100) -> DataFrame:
    """Route-month KPI rolled up to route and carrier as means of monthly values."""
    g = route_month.groupBy("route", "carrier_icao").agg(
        F.sum("legs").alias("legs"),
        F.max("km").alias("km"),
        F.max("distance_band").alias("distance_band"),
        F.avg(F.lit(100.0) * F.col("on_time_share")).alias("on_time_pct"),
        F.avg("mean_arr_delay").alias("mean_delay"),
        F.avg("p50_arr_delay").alias("p50"),
        F.avg("p90_arr_delay").alias("p90"),
        F.avg("reliability_index").alias("index"),
    )
    return g.where(F.col("legs") >= min_legs)


def top_reliable_routes(route_month: DataFrame, k: int = 10, min_legs: int = 2000) -> DataFrame:
    """The most reliable busy routes by mean monthly reliability index."""
    r = route_rollup(route_month, min_legs).where(F.col("index").isNotNull())
    top = ranked(r, [F.col("index").desc(), F.col("route").asc(), F.col("carrier_icao").asc()], k)
    return top.select("rank", "route", "carrier_icao", "legs", "on_time_pct", "mean_delay", "p90", "index")


def route_tail_gap_top(route_month: DataFrame, carrier_dim: DataFrame, min_legs: int = 1000, k: int = 20) -> DataFrame:
    """Routes whose mean delay hides the tail most (mean p90 minus mean delay)."""
    j = route_month.join(carrier_dim.select("carrier_icao", "carrier_name"), "carrier_icao", "inner")
    g = j.groupBy("route", "carrier_icao", "carrier_name").agg(
        F.sum("legs").alias("legs"),
        F.max("km").alias("km"),
        F.max("distance_band").alias("distance_band"),
        F.avg("mean_arr_delay").alias("mean_delay"),
        F.avg("p90_arr_delay").alias("p90"),
        F.avg("reliability_index").alias("index"),
    ).withColumn("gap", F.col("p90") - F.col("mean_delay"))
    g = g.where((F.col("legs") >= min_legs) & F.col("gap").isNotNull())
    top = ranked(g, [F.col("gap").desc(), F.col("route").asc(), F.col("carrier_icao").asc()], k)
    return top.select("rank", "route", "carrier_icao", "carrier_name", "legs", "km", "distance_band", "mean_delay", "p90", "gap", "index")


def similar_mean_different_tail(
    route_month: DataFrame, min_legs: int = 1000, low: float = 5, high: float = 12, k: int = 15
) -> DataFrame:
    """Routes with a similar mean delay but very different tails."""
    g = route_month.groupBy("route", "carrier_icao").agg(
        F.sum("legs").alias("legs"),
        F.round(F.avg("mean_arr_delay"), 1).alias("mean_delay"),
        F.round(F.avg("p90_arr_delay"), 1).alias("p90"),
        F.round(F.avg("reliability_index"), 1).alias("index"),
    )
    g = g.where((F.col("legs") >= min_legs) & F.col("mean_delay").between(low, high))
    top = ranked(g, [F.col("p90").desc(), F.col("route").asc(), F.col("carrier_icao").asc()], k)
    return top.select("rank", "route", "carrier_icao", "legs", "mean_delay", "p90", "index")


# ---- typed-leg inspections ------------------------------------------------------------

DUPLICATE_GROUP_KEYS = (
    "leg_hash", "carrier_icao", "flight_number", "di_code", "line_type", "origin_icao", "dest_icao", "sched_departure",
    "flight_status",
)


def source_duplicate_groups(typed: DataFrame) -> DataFrame:
    """Content-identical legs repeated by the source, with the files they came
    from. The file set of a group is bounded by the number of files."""
    g = only_repeated(typed.select(*DUPLICATE_GROUP_KEYS, "source_file"), ["leg_hash"]).groupBy(*DUPLICATE_GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("source_file")).alias("files")
    )
    return g.where(F.col("occurrences") > 1).select(*DUPLICATE_GROUP_KEYS, "occurrences", "files", F.size("files").alias("file_count"))


def duplicate_summary_by_carrier(groups: DataFrame) -> DataFrame:
    """Source-duplicate groups per carrier and line type, with the groups that span several files."""
    g = groups.groupBy("carrier_icao", "line_type").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("occurrences").alias("rows"),
        F.count(F.when(F.col("file_count") > 1, 1)).alias("cross_file_groups"),
    )
    return g.select("carrier_icao", "line_type", "groups", "rows", (F.col("rows") - F.col("groups")).alias("repeated_rows"), "cross_file_groups")


def key_uniqueness_probes(typed: DataFrame) -> DataFrame:
    """Duplicate groups under three candidate keys: business key, content hash, leg id."""
    def dup_groups(df: DataFrame, cols: list[str], probe: str) -> DataFrame:
        return (
            only_repeated(df.select(*cols), cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_groups"))
            .select(F.lit(probe).alias("probe"), "duplicate_groups")
        )

    business = typed.where(F.col("sched_departure").isNotNull())
    return (
        dup_groups(business, ["carrier_icao", "flight_number", "origin_icao", "dest_icao", "sched_departure"], "business_key")
        .unionByName(dup_groups(typed, ["leg_hash"], "content_hash"))
        .unionByName(dup_groups(typed, ["leg_id"], "technical_id"))
    )


def late_filed_legs(typed: DataFrame) -> DataFrame:
    """Per leg file, legs planned in an earlier or later month than the file's, and the largest lag."""
    f = typed.where(F.col("sched_date").isNotNull())
    file_month = F.try_to_date(F.regexp_extract(F.col("source_file"), r"legs_(\d{6})", 1), "yyyyMM")
    f = f.withColumn("_fm", file_month)
    earlier = F.col("sched_date") < F.col("_fm")
    return f.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count(F.when(earlier, 1)).alias("earlier_month"),
        F.count(F.when(F.col("sched_date") >= F.add_months(F.col("_fm"), 1), 1)).alias("later_month"),
        F.max(F.when(earlier, F.datediff(F.col("_fm"), F.col("sched_date")))).cast("int").alias("max_lag_days"),
    )


def absence_profile(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """How absence and format are written in the raw legs, and how many values typing could read."""
    ad = F.col("actual_departure_text")
    r = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ad.isNull() | (ad == "") | (F.lower(ad) == "null"), 1)).alias("actual_departure_absent"),
        F.count(F.when(F.lower(ad) == "null", 1)).alias("absent_as_text"),
        F.count(F.when(F.col("sched_departure_text").contains("."), 1)).alias("with_fraction"),
        count_true(F.col("fraction_marker")).alias("marker_true"),
    )
    t = typed.agg(
        F.count("sched_departure").alias("sched_departure_ok"),
        F.count("actual_departure").alias("actual_departure_ok"),
        F.count("sched_arrival").alias("sched_arrival_ok"),
        F.count("actual_arrival").alias("actual_arrival_ok"),
        F.count("dep_delay_min").alias("dep_delay_ok"),
        F.count("sched_duration_min").alias("sched_duration_ok"),
    )
    return r.crossJoin(t)


def unknown_operation_codes(typed: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes used by legs but absent from the operation-code reference,
    counted per code. Legs are aggregated per code before the anti join."""
    pairs = typed.select(
        F.explode(
            F.array(
                F.struct(F.lit("codigo_di").alias("domain"), F.col("di_code").alias("code")),
                F.struct(F.lit("codigo_tipo_linha").alias("domain"), F.col("line_type").alias("code")),
            )
        ).alias("p")
    ).select("p.*").where(F.col("code").isNotNull())
    used = pairs.groupBy("domain", "code").agg(F.count(F.lit(1)).alias("legs"))
    return used.join(codes.select("domain", "code"), ["domain", "code"], "left_anti")


# ---- trends ---------------------------------------------------------------------------

def carrier_monthly_punctuality(daily: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Per carrier and month, punctuality and cancellation rolled up exactly
    from the daily KPI's numerators and denominators, normal and atypical days
    apart from all days."""
    g = daily.groupBy("carrier_icao", F.trunc("day", "month").alias("month_start")).agg(
        F.sum("legs").alias("legs"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("punctual_departures").alias("punctual_departures"),
        F.sum("evaluable_departures").alias("evaluable_departures"),
        F.sum("punctual_arrivals").alias("punctual_arrivals"),
        F.sum("evaluable_arrivals").alias("evaluable_arrivals"),
        F.sum(F.when(~F.col("atypical_day"), F.col("punctual_departures"))).alias("_pn"),
        F.sum(F.when(~F.col("atypical_day"), F.col("evaluable_departures"))).alias("_en"),
    )
    named = join_small(g, carrier_dim.select("carrier_icao", "carrier_name"), "carrier_icao", "left")
    return named.select(
        "carrier_icao", "carrier_name", "month_start", "legs", "cancelled",
        pct(F.col("cancelled"), F.col("legs")).alias("cancel_pct"),
        pct(F.col("punctual_departures"), F.col("evaluable_departures")).alias("departure_punctuality_pct"),
        pct(F.col("punctual_arrivals"), F.col("evaluable_arrivals")).alias("arrival_punctuality_pct"),
        pct(F.col("_pn"), F.col("_en")).alias("departure_punctuality_normal_days_pct"),
    )


def route_reliability_trend(route_month: DataFrame) -> DataFrame:
    """Month-over-month change of each route and carrier's on-time share and
    reliability index; NULL when the month before is missing. The lag window is partitioned by route and carrier, so
    one partition holds at most one row per month of the period."""
    w = Window.partitionBy("route", "origin_icao", "dest_icao", "carrier_icao", "scope").orderBy("month_start")
    adjacent = F.lag("month_start").over(w) == F.add_months("month_start", -1)
    before = lambda c: F.when(adjacent, F.lag(c).over(w))
    return route_month.select(
        "route", "carrier_icao", "scope", "month_start", "legs", "on_time_share", "reliability_index",
        before("month_start").alias("previous_month"),
        (F.col("on_time_share") - before("on_time_share")).alias("on_time_share_change"),
        (F.col("reliability_index") - before("reliability_index")).alias("index_change"),
    )
