"""Named jobs over a source folder: each takes ``(spark, source_dir)`` and
returns a DataFrame with default parameters.

All jobs of one session share one :class:`~legwise.plans.layers.Layers`
instance, so the typed legs, the fact and the KPIs are built once and each
report reads the written tables.
"""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

import uuid

from pyspark.sql import DataFrame, SparkSession

from legwise.config import DEFAULT, Params
from legwise.operators import assistant_log, connections, refiled, reports
from legwise.plans import incremental
from legwise.plans.layers import layers_for
from legwise.sources import registries
from legwise.operators.fact import DISTANCE_COLUMNS, LOCAL_TIME_COLUMNS, POPULATION_COLUMNS, PUNCTUALITY_COLUMNS
from legwise.operators.kpis import route_delay_quantiles_approx as _rdq


_PARAMS: ContextVar[Params] = ContextVar("legwise_params", default=DEFAULT)


@contextmanager
def using(params: Params):
    """Run the named jobs with other thresholds, e.g.
    ``with using(Params(atypical_min_legs=50)): atypical_days(spark, d)``."""
    token = _PARAMS.set(params)
    try:
        yield params
    finally:
        _PARAMS.reset(token)


def _L(spark, d):
    return layers_for(spark, d, _PARAMS.get())


# ---- ingest and typing -----------------------------------------------------------

def leg_file_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Raw leg table: one text row per data line, named fields, audit columns."""
    return _L(spark, d).raw_legs()


def leg_file_census_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per leg file, physical data lines against parsed rows."""
    return _L(spark, d).census()


def source_publication_dates(spark: SparkSession, d: str) -> DataFrame:
    """Publication date written in each source file's first lines, so stale sources can be told from late reads."""
    L = _L(spark, d)
    return registries.publication_dates(L.leg_lines(), L.registry_lines())


def leg_typing_and_key(spark: SparkSession, d: str) -> DataFrame:
    """Typed legs with content hash, ordinal among identical legs and stable leg id; nothing deleted."""
    return _L(spark, d).typed_legs()


def absence_profile(spark: SparkSession, d: str) -> DataFrame:
    """How absence and format are written in the raw legs, and how many values typing could read."""
    L = _L(spark, d)
    return reports.absence_profile(L.raw_legs(), L.typed_legs())


def source_duplicate_groups(spark: SparkSession, d: str) -> DataFrame:
    """Groups of content-identical legs repeated by the source, with the files they came from."""
    L = _L(spark, d)
    return L.materialise("duplicate_groups", lambda: reports.source_duplicate_groups(L.typed_legs()))


def duplicate_summary_by_carrier(spark: SparkSession, d: str) -> DataFrame:
    """Source-duplicate groups per carrier and line type, with the groups that span several files."""
    return reports.duplicate_summary_by_carrier(source_duplicate_groups(spark, d))


def key_uniqueness_probes(spark: SparkSession, d: str) -> DataFrame:
    """Duplicate groups under three candidate keys: business key, content hash, leg id."""
    return reports.key_uniqueness_probes(_L(spark, d).typed_legs())


def late_filed_legs(spark: SparkSession, d: str) -> DataFrame:
    """Per leg file, legs planned in an earlier or later month than the file's, and the largest lag."""
    return reports.late_filed_legs(_L(spark, d).typed_legs())


def unknown_operation_codes(spark: SparkSession, d: str) -> DataFrame:
    """DI and line-type codes used by legs but absent from the operation-code reference."""
    L = _L(spark, d)
    return reports.unknown_operation_codes(L.typed_legs(), L.operation_codes())


# ---- registries and codes ---------------------------------------------------------------

def aerodrome_registry_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Typed public aerodrome registry: coordinates, altitude and night-operation text."""
    return _L(spark, d).aerodromes()


def carrier_registry_ingest(spark: SparkSession, d: str) -> DataFrame:
    """National and foreign carrier registries in one table, tagged by origin."""
    return _L(spark, d).carriers()


def malformed_registry_lines(spark: SparkSession, d: str) -> DataFrame:
    """Carrier-registry lines whose raw field count is not the expected one."""
    L = _L(spark, d)
    return L.materialise("malformed_registry_lines", lambda: registries.malformed_carrier_lines(L.registry_lines()))


def operation_code_reference(spark: SparkSession, d: str) -> DataFrame:
    """The operation-code reference table (DI and line-type domains) with its curation time."""
    return _L(spark, d).operation_codes_ref()


def registry_inspection(spark: SparkSession, d: str) -> DataFrame:
    """Rows, usable keys, coordinates and publication date per registry."""
    L = _L(spark, d)
    return registries.registry_inspection(L.carriers(), L.aerodromes(), L.registry_lines())


# ---- dimensions, rules, fact -----------------------------------------------------------

def airport_dimension(spark: SparkSession, d: str) -> DataFrame:
    """Airports seen in legs, enriched from the registry, with country class and UTC offset."""
    return _L(spark, d).airport_dim()


def carrier_dimension(spark: SparkSession, d: str) -> DataFrame:
    """Carriers seen in legs, named from the registries, with a fallback name."""
    return _L(spark, d).carrier_dim()


def ghost_flights(spark: SparkSession, d: str) -> DataFrame:
    """Carrier and flight-number pairs filed often but almost always cancelled."""
    return _L(spark, d).ghosts()


def atypical_days(spark: SparkSession, d: str) -> DataFrame:
    """Daily cancellation rate against the period's lower median, with the atypical flag."""
    return _L(spark, d).days()


def flight_fact(spark: SparkSession, d: str) -> DataFrame:
    """The leg fact: every typed leg with its population, rule, clock, distance and punctuality columns."""
    return _L(spark, d).fact()


def leg_population_flags(spark: SparkSession, d: str) -> DataFrame:
    """Each leg's population flags, ghost status, operational cancellation and atypical day."""
    return _L(spark, d).fact().select(*POPULATION_COLUMNS)


def leg_local_time(spark: SparkSession, d: str) -> DataFrame:
    """Each leg's calendar parts and planned times on the origin's and destination's clocks."""
    return _L(spark, d).fact().select(*LOCAL_TIME_COLUMNS)


def leg_distance_speed(spark: SparkSession, d: str) -> DataFrame:
    """Each leg's great-circle distance, band, planned speed and implausible-schedule flag."""
    return _L(spark, d).fact().select(*DISTANCE_COLUMNS)


def leg_punctuality_flags(spark: SparkSession, d: str) -> DataFrame:
    """Each leg's three-valued punctuality, delay class, resolution, scope, nature and route."""
    return _L(spark, d).fact().select(*PUNCTUALITY_COLUMNS)


# ---- KPIs --------------------------------------------------------------------------------

def route_month_kpi(spark: SparkSession, d: str) -> DataFrame:
    """Route x carrier x month KPI: punctuality, cancellation, delay quantiles, reliability index."""
    return _L(spark, d).route_month_kpi()


def daily_kpi(spark: SparkSession, d: str) -> DataFrame:
    """Daily KPI per carrier, scope and atypical flag with separate numerators and denominators."""
    return _L(spark, d).daily_kpi()


def airport_hour_kpi(spark: SparkSession, d: str) -> DataFrame:
    """Departure punctuality per origin airport, hour and weekday on normal days."""
    return _L(spark, d).airport_hour_kpi()


def route_delay_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    """Approximate arrival-delay median and p90 per route-month group, at bounded rank error."""
    return _rdq(_L(spark, d).fact(), _PARAMS.get())


# ---- reports -------------------------------------------------------------------------------

def airport_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per origin airport with enough legs: place, coordinates, offset and departure punctuality."""
    L = _L(spark, d)
    return reports.airport_summary(L.fact(), L.airport_dim())


def airport_map_points(spark: SparkSession, d: str) -> DataFrame:
    """Located airports with enough normal-day departures and their leg-weighted punctuality."""
    L = _L(spark, d)
    return reports.airport_map_points(L.airport_hour_kpi(), L.airport_dim())


def national_summary(spark: SparkSession, d: str) -> DataFrame:
    """One-row national summary of records, populations, duplicates and punctuality."""
    return reports.national_summary(_L(spark, d).fact())


def denominator_waterfall(spark: SparkSession, d: str) -> DataFrame:
    """Cancellation rate as the population rule, ghost removal and atypical-day removal apply in turn."""
    return reports.denominator_waterfall(_L(spark, d).fact())


def timezone_effect(spark: SparkSession, d: str) -> DataFrame:
    """Legs whose departure hour changes on the origin's local clock."""
    return reports.timezone_effect(_L(spark, d).fact())


def airport_peak_hour(spark: SparkSession, d: str) -> DataFrame:
    """Each origin airport's busiest departure hour on the source and local clocks."""
    L = _L(spark, d)
    return reports.airport_peak_hour(L.fact(), L.airport_dim())


def night_window_by_airport(spark: SparkSession, d: str) -> DataFrame:
    """Departures between midnight and 4 a.m. per airport on both clocks."""
    L = _L(spark, d)
    return reports.night_window_by_airport(L.airport_hour_kpi(), L.airport_dim())


def route_median_duration(spark: SparkSession, d: str) -> DataFrame:
    """Median planned duration per route next to the reverse route's."""
    return reports.route_median_duration(_L(spark, d).fact())


def ghost_detail(spark: SparkSession, d: str) -> DataFrame:
    """The largest ghost pairs seen from the fact: occurrences, cancellations, departures."""
    L = _L(spark, d)
    return reports.ghost_detail(L.fact(), L.carrier_dim())


def delay_recovery_breakdown(spark: SparkSession, d: str) -> DataFrame:
    """Among legs that recovered minutes in the air, how many still arrived late."""
    return reports.delay_recovery_breakdown(_L(spark, d).fact())


def atypical_day_impact(spark: SparkSession, d: str) -> DataFrame:
    """Overall daily cancellation rate against the rate on normal days only."""
    return reports.atypical_day_impact(_L(spark, d).days())


def monthly_series(spark: SparkSession, d: str) -> DataFrame:
    """Monthly legs, operational cancellation and arrival punctuality."""
    return reports.monthly_series(_L(spark, d).fact())


def weighted_national_cancellation(spark: SparkSession, d: str) -> DataFrame:
    """Headline figures: leg-weighted monthly cancellation, ghost share, share outside the denominator."""
    L = _L(spark, d)
    fact = L.fact()
    return reports.weighted_national_cancellation(
        reports.monthly_series(fact), L.typed_legs(), L.ghosts(), reports.national_summary(fact)
    )


def exact_daily_median(spark: SparkSession, d: str) -> DataFrame:
    """Interpolated median of the daily rate next to the lower median used by the atypical-day rule."""
    L = _L(spark, d)
    return reports.exact_daily_median(L.days(), L.params.atypical_factor)


def carrier_cancellation_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Per carrier, raw against ghost-free cancellation and departure punctuality."""
    L = _L(spark, d)
    return reports.carrier_cancellation_ranking(L.fact(), L.carrier_dim())


def ghost_pairs_per_carrier(spark: SparkSession, d: str) -> DataFrame:
    """Ghost pairs per carrier next to the carrier's record count."""
    L = _L(spark, d)
    return reports.ghost_pairs_per_carrier(L.ghosts(), carrier_cancellation_ranking(spark, d))


def hourly_punctuality_weighted(spark: SparkSession, d: str) -> DataFrame:
    """Late departures by hour re-aggregated from airport-hour groups weighted by legs."""
    return reports.hourly_punctuality_weighted(_L(spark, d).airport_hour_kpi())


def hourly_punctuality_exact(spark: SparkSession, d: str) -> DataFrame:
    """Exact late departures by hour from evaluated departures only."""
    return reports.hourly_punctuality_exact(_L(spark, d).fact())


def weekday_hour_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """Weekday x hour late-departure heat map scaled between the coolest and hottest cell."""
    return reports.weekday_hour_heatmap(_L(spark, d).airport_hour_kpi())


def peak_and_worst(spark: SparkSession, d: str) -> DataFrame:
    """Worst and best hour for late departures and the peak cancellation day."""
    L = _L(spark, d)
    return reports.peak_and_worst(reports.hourly_punctuality_weighted(L.airport_hour_kpi()), L.days())


def official_cancellation_rate(spark: SparkSession, d: str) -> DataFrame:
    """Official cancellation rate per carrier and month: eligible legs, ghosts left out of both terms."""
    return reports.official_cancellation_rate(_L(spark, d).fact())


def route_delay_profile(spark: SparkSession, d: str) -> DataFrame:
    """Mean and 90th-percentile arrival delay per route over the whole period."""
    return reports.route_delay_profile(_L(spark, d).fact())


def night_operation_cancellation(spark: SparkSession, d: str) -> DataFrame:
    """Official cancellation rate by whether the destination operates at night."""
    return reports.night_operation_cancellation(_L(spark, d).fact())


def distance_speed_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Distance coverage, planned-speed spread and implausible schedules."""
    return reports.distance_speed_coverage(_L(spark, d).fact())


def ghost_summary(spark: SparkSession, d: str) -> DataFrame:
    """Size of the ghost-flight effect: pairs, rows, cancellations removed, share of all cancellations."""
    L = _L(spark, d)
    return reports.ghost_summary(L.ghosts(), L.typed_legs())


def top_ghost_flights(spark: SparkSession, d: str) -> DataFrame:
    """The ghost pairs with most occurrences, named by carrier."""
    L = _L(spark, d)
    return reports.top_ghost_flights(L.ghosts(), L.carrier_dim())


def worst_days(spark: SparkSession, d: str) -> DataFrame:
    """The days with the highest cancellation rate, with their multiple of the median."""
    return reports.worst_days(_L(spark, d).days())


def carrier_ranking_from_daily(spark: SparkSession, d: str) -> DataFrame:
    """Carrier ranking re-aggregated from the daily KPI's numerators and denominators."""
    L = _L(spark, d)
    return reports.carrier_ranking_from_daily(L.daily_kpi(), L.carrier_dim())


def route_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Route-month KPI rolled up to route and carrier as means of monthly values."""
    return reports.route_rollup(_L(spark, d).route_month_kpi())


def top_reliable_routes(spark: SparkSession, d: str) -> DataFrame:
    """The most reliable busy routes by mean monthly reliability index."""
    return reports.top_reliable_routes(_L(spark, d).route_month_kpi())


def route_tail_gap_top(spark: SparkSession, d: str) -> DataFrame:
    """Routes whose mean delay hides the tail most (mean p90 minus mean delay)."""
    L = _L(spark, d)
    return reports.route_tail_gap_top(L.route_month_kpi(), L.carrier_dim())


def similar_mean_different_tail(spark: SparkSession, d: str) -> DataFrame:
    """Routes with a similar mean delay but very different tails."""
    return reports.similar_mean_different_tail(_L(spark, d).route_month_kpi())


# ---- assistant log -------------------------------------------------------------------------

def sql_guard_audit(spark: SparkSession, d: str) -> DataFrame:
    """Verdict of the read-only guard on each request's generated SQL, with the limited text."""
    L = _L(spark, d)
    return assistant_log.sql_guard_audit(L.agent_requests(), L.params)


def sql_guard_reason_counts(spark: SparkSession, d: str) -> DataFrame:
    """Audited requests per guard verdict reason."""
    return assistant_log.sql_guard_reason_counts(sql_guard_audit(spark, d))


def sql_rule_tags(spark: SparkSession, d: str) -> DataFrame:
    """Requests whose generated SQL applies each business rule."""
    return assistant_log.sql_rule_tags(_L(spark, d).agent_requests())


def secret_redaction(spark: SparkSession, d: str) -> DataFrame:
    """Logged error messages with configured secret values hidden."""
    L = _L(spark, d)
    return assistant_log.secret_redaction(L.agent_requests(), L.service_keys(), L.params)


def question_normalisation(spark: SparkSession, d: str) -> DataFrame:
    """Normalised questions and the front door's verdict on each."""
    L = _L(spark, d)
    return assistant_log.question_normalisation(L.agent_requests(), L.params)


# ---- incremental loading ----------------------------------------------------------------------

def leg_upsert_batch(spark: SparkSession, d: str) -> DataFrame:
    """Typed legs built by merging leg files batch by batch; equals typing all files at once."""
    from legwise.plans.incremental import leg_upsert_batch as run

    return run(spark, d)


# ---- wide table, exports, contracts, refresh, bundle, documentation -------------------------

def wide_flight_table(spark: SparkSession, d: str) -> DataFrame:
    """Wide denormalised leg table with resolved names for ad-hoc questions."""
    return _L(spark, d).wide()


def data_contract_report(spark: SparkSession, d: str) -> DataFrame:
    """Contracts as one table. Uses the session's pipeline when its layers
    build; when a fatal contract stops them, reports from layers that record
    failures instead of stopping."""
    from legwise.plans.refresh import run_contracts
    from legwise.sources.leg_files import ContractError

    try:
        return run_contracts(_L(spark, d))
    except ContractError:
        return run_contracts(layers_for(spark, d, _PARAMS.get(), strict=False))


def full_refresh_run(spark: SparkSession, d: str) -> DataFrame:
    """Runs every stage in order into a new run folder; rows per table written."""
    from legwise.plans.refresh import full_refresh_run as run

    return run(spark, d)


def report_bundle(spark: SparkSession, d: str) -> DataFrame:
    """The dashboard's JSON bundle, one row per section."""
    from legwise.plans.bundle import report_bundle as run

    L = _L(spark, d)
    return run(spark, L, L.path(f"report-{uuid.uuid4().hex[:8]}"))


# ---- trends ---------------------------------------------------------------------------------

def carrier_monthly_punctuality(spark: SparkSession, d: str) -> DataFrame:
    """Per carrier and month, exact rollup of cancellation and punctuality from the daily KPI."""
    L = _L(spark, d)
    return reports.carrier_monthly_punctuality(L.daily_kpi(), L.carrier_dim())


def route_reliability_trend(spark: SparkSession, d: str) -> DataFrame:
    """Month-over-month change of each route's on-time share and reliability index."""
    return reports.route_reliability_trend(_L(spark, d).route_month_kpi())


# ---- connections and repeated filings -------------------------------------------------------

def missed_connections(spark: SparkSession, d: str) -> DataFrame:
    """Per airport and carrier, planned connections and how many delays broke."""
    return connections.missed_connections(_L(spark, d).fact())


def refiled_leg_originals(spark: SparkSession, d: str) -> DataFrame:
    """The leg that each leg filed again by the agency repeats."""
    return refiled.refiled_leg_originals(_L(spark, d).typed_legs())


# ---- answers of the assistant ---------------------------------------------------------------

def answer_sentences(spark: SparkSession, d: str) -> DataFrame:
    """The sentence each logged answer template gives with its result's first row."""
    L = _L(spark, d)
    return assistant_log.logged_answer_sentences(L.agent_answers(), L.agent_result_rows())


def assistant_responses(spark: SparkSession, d: str) -> DataFrame:
    """The status and text that each logged question was answered with."""
    L = _L(spark, d)
    return assistant_log.assistant_responses(L.agent_requests(), L.agent_answers(), L.agent_result_rows(), L.service_keys(), _PARAMS.get())


# ---- arriving months ------------------------------------------------------------------------

def leg_file_admission(spark: SparkSession, d: str) -> DataFrame:
    """Per arriving leg file, the typing contracts it breaks and whether it was merged."""
    return incremental.leg_file_admission(spark, d)


def monthly_fact_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Per month, what the newest month's files change in the stored leg fact."""
    return incremental.monthly_fact_refresh(spark, d, _PARAMS.get())
