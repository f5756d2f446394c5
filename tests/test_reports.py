"""Reports on hand-made tables, each with a tie, a NULL and a row just below a limit."""

import datetime as dt

import pytest

from legwise.config import Params
from legwise.operators import reports, rules

DAY = lambda n: dt.date(2025, 3, n)
# Legs and cancellations per day; the last day has too few legs to count.
DAYS = {1: (500, 10), 2: (500, 10), 3: (1000, 30), 4: (500, 100), 5: (500, 100), 6: (499, 400)}


@pytest.fixture(scope="module")
def typed(spark):
    rows = [(DAY(d), "CANCELADO" if i < cancelled else "REALIZADO") for d, (legs, cancelled) in DAYS.items() for i in range(legs)]
    return spark.createDataFrame([*rows, (None, "CANCELADO"), (DAY(1), None)], "sched_date date, flight_status string")


@pytest.fixture(scope="module")
def days(typed):
    return rules.atypical_days(typed, Params(atypical_factor=3.0)).cache()


def test_worst_days_rank_ties_by_date(days):
    found = [(r["rank"], r.day.day, r.cancelled, r.atypical) for r in reports.worst_days(days, k=3).orderBy("rank").collect()]
    assert found == [(1, 4, 100, True), (2, 5, 100, True), (3, 3, 30, False)]


def test_normal_days_leave_out_atypical_ones(days):
    row = reports.atypical_day_impact(days).first()
    assert row.overall_pct == pytest.approx(100 * 250 / 3001) and row.normal_days_pct == pytest.approx(100 * 50 / 2001)


def test_interpolated_median_lies_between_days(spark):
    days = spark.createDataFrame([(0.02, 0.02), (0.02, 0.02), (0.04, 0.02), (0.10, 0.02)], "rate double, median_rate double")
    row = reports.exact_daily_median(days).first()
    assert tuple(row) == (4, pytest.approx(0.03), 0.02, pytest.approx(0.09), 1)


def test_peak_and_worst_take_the_earliest_of_equals(spark, days):
    hours = spark.createDataFrame([(5, 90.0), (6, 90.0), (20, 70.0), (21, 70.0), (3, None)], "hour_brt int, punctuality_pct double")
    row = reports.peak_and_worst(hours, days).first()
    assert tuple(row) == (20, 30.0, 5, 10.0, DAY(4), pytest.approx(0.2))


def test_ghost_share_counts_every_cancelled_leg(spark, typed):
    months = spark.createDataFrame([("2025-01", 100, 10.0), ("2025-02", 300, 2.0), ("2025-03", 900, 50.0)], "month string, legs bigint, cancel_pct double")
    national = spark.createDataFrame([(200, 150, 50)], "records bigint, eligible bigint, ghost_rows bigint")
    ghosts = spark.createDataFrame([(30,), (35,)], "cancelled bigint")
    row = reports.weighted_national_cancellation(months, typed, ghosts, national, months=2).first()
    assert tuple(row) == (pytest.approx(4.0), pytest.approx(100 * 65 / 651), pytest.approx(50.0))
    assert reports.weighted_national_cancellation(months, typed, ghosts.limit(0), national).first().ghost_share_pct == 0
    assert reports.weighted_national_cancellation(months, typed.limit(0), ghosts.limit(0), national).first().ghost_share_pct is None


@pytest.fixture(scope="module")
def carriers(spark):
    return spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Gamma")], "carrier_icao string, carrier_name string")


def test_daily_figures_add_up_per_carrier(spark, carriers):
    daily = spark.createDataFrame(
        [("AAA", 1500, 100, 30, 900, 1000), ("AAA", 500, 0, 8, 90, 100), ("BBB", 1999, 0, 1, 1, 1), ("CCC", 2000, 2000, 0, 0, 0), (None, 9000, 0, 0, 0, 0)],
        "carrier_icao string, legs bigint, ghost_rows bigint, cancelled bigint, punctual_departures bigint, evaluable_departures bigint",
    )
    found = {r.carrier_icao: tuple(r)[1:] for r in reports.carrier_ranking_from_daily(daily, carriers).collect()}
    assert found == {
        "AAA": ("Alpha", 2000, 100, pytest.approx(6.9), pytest.approx(2.0), pytest.approx(90.0)),
        "CCC": ("Gamma", 2000, 2000, 100.0, None, None),
    }


@pytest.fixture(scope="module")
def route_months(spark):
    schema = (
        "route string, carrier_icao string, legs bigint, km double, distance_band string, on_time_share double, "
        "mean_arr_delay double, p50_arr_delay double, p90_arr_delay double, reliability_index double"
    )
    month = lambda route, carrier, legs, mean, p90, index: (route, carrier, legs, 500.0, "medium", 0.9, mean, 1.0, p90, index)
    rows = [
        month("A - B", "AAA", 1000, 6.0, 40.0, 70.0), month("A - B", "AAA", 1000, 8.0, 50.0, 80.0),
        month("A - C", "AAA", 2000, 7.0, 45.0, 75.0), month("A - C", "BBB", 1999, 7.0, 90.0, 99.0),
        month("A - D", "CCC", 999, 7.0, 200.0, 10.0), month("A - E", "CCC", 5000, None, None, None), month("A - F", "CCC", 3000, 12.1, 13.0, 60.0),
    ]
    return spark.createDataFrame(rows, schema)


def test_reliable_routes_need_enough_legs(route_months):
    found = [tuple(r)[:4] for r in reports.top_reliable_routes(route_months).orderBy("rank").collect()]
    assert found == [(1, "A - B", "AAA", 2000), (2, "A - C", "AAA", 2000), (3, "A - F", "CCC", 3000)]


def test_tail_gap_is_between_mean_and_p90(route_months, carriers):
    found = [(r["rank"], r.route, r.carrier_name, round(r.gap, 6)) for r in reports.route_tail_gap_top(route_months, carriers).orderBy("rank").collect()]
    assert found == [(1, "A - C", "Beta", 83.0), (2, "A - B", "Alpha", 38.0), (3, "A - C", "Alpha", 38.0), (4, "A - F", "Gamma", 0.9)]


def test_similar_means_lie_within_bounds(route_months):
    found = [tuple(r) for r in reports.similar_mean_different_tail(route_months).orderBy("rank").collect()]
    assert [r[:6] for r in found] == [
        (1, "A - C", "BBB", 1999, 7.0, 90.0), (2, "A - B", "AAA", 2000, 7.0, 45.0), (3, "A - C", "AAA", 2000, 7.0, 45.0)
    ]
