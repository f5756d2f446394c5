"""Per-leg rule columns and the leg fact table.

The fact is one row per typed leg. Rule inputs that are per pair, per day or
per airport (ghost pairs, atypical days, the airport dimension twice) are
small tables joined after a size check; every other column is a projection,
so building the fact shuffles nothing but the broadcast sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwise.config import CANCELLED, DEFAULT, FLOWN, SOURCE_UTC_OFFSET, WEEKDAY_NAMES, Params
from legwise.functions.geo import haversine_km
from legwise.functions.timecols import shift_hours
from legwise.operators.joins import join_small

FACT_COLUMNS = (
    "leg_id", "carrier_icao", "flight_number", "origin_icao", "dest_icao", "route", "di_code", "line_type", "scope",
    "nature", "scheduled", "agency_duplicate", "source_repeat", "in_punctuality", "in_cancellation", "ghost",
    "operational_cancel", "atypical_day", "sched_departure", "sched_date", "hour_brt", "month_start", "weekday_no",
    "weekday_name", "actual_departure", "sched_arrival", "actual_arrival", "local_departure", "local_hour_origin",
    "local_arrival", "local_hour_dest", "dep_delay_min", "arr_delay_min", "recovered_min", "sched_duration_min",
    "actual_duration_min", "km", "distance_band", "planned_speed_kmh", "implausible_speed", "punctual_departure",
    "punctual_arrival", "delay_class", "resolved", "flight_status", "flown", "cancelled", "dest_operates_at_night",
    "fraction_marker", "source_file",
)

# What the fact takes from the typed legs.
LEG_COLUMNS = (
    "leg_id", "leg_hash", "occurrence", "carrier_icao", "flight_number", "di_code", "line_type", "origin_icao", "dest_icao",
    "sched_departure", "actual_departure", "sched_arrival", "actual_arrival", "sched_date", "flight_status", "dep_delay_min",
    "arr_delay_min", "recovered_min", "sched_duration_min", "actual_duration_min", "fraction_marker", "source_file",
)

POPULATION_COLUMNS = (
    "leg_id", "scheduled", "agency_duplicate", "source_repeat", "in_punctuality", "in_cancellation", "ghost",
    "operational_cancel", "atypical_day", "flown", "cancelled",
)
LOCAL_TIME_COLUMNS = (
    "leg_id", "hour_brt", "month_start", "weekday_no", "weekday_name", "local_departure", "local_hour_origin",
    "local_arrival", "local_hour_dest",
)
DISTANCE_COLUMNS = ("leg_id", "km", "distance_band", "planned_speed_kmh", "implausible_speed")
PUNCTUALITY_COLUMNS = (
    "leg_id", "punctual_departure", "punctual_arrival", "delay_class", "resolved", "scope", "nature", "route",
)


# ---- population (who counts in which denominator) -------------------------

def population_columns() -> list[Column]:
    di, occ, status = F.col("di_code"), F.col("occurrence"), F.col("flight_status")
    first = occ == 1
    return [
        (di == "0").alias("scheduled"),
        (di == "D").alias("agency_duplicate"),
        (occ > 1).alias("source_repeat"),
        ((di == "0") & first).alias("in_punctuality"),
        (di.isin("0", "2") & first).alias("in_cancellation"),
        (status == FLOWN).alias("flown"),
        (status == CANCELLED).alias("cancelled"),
    ]


# ---- calendar and local clock --------------------------------------------

def weekday_name(no: Column) -> Column:
    e = None
    for i, name in enumerate(WEEKDAY_NAMES, start=1):
        e = F.when(no == i, F.lit(name)) if e is None else e.when(no == i, F.lit(name))
    return e


def calendar_columns() -> list[Column]:
    sd = F.col("sched_departure")
    wd = F.dayofweek(sd)
    return [
        F.hour(sd).alias("hour_brt"),
        F.trunc(F.to_date(sd), "month").alias("month_start"),
        wd.alias("weekday_no"),
        weekday_name(wd).alias("weekday_name"),
    ]


def local_time_columns(planned: str, offset: str, time: str, hour: str) -> list[Column]:
    """Source times are a single UTC-3 wall clock; the local clock of an
    airport is that time plus (offset + 3) hours. NULL offset gives NULL."""
    local = shift_hours(F.col(planned), F.col(offset) - F.lit(SOURCE_UTC_OFFSET))
    return [local.alias(time), F.hour(local).alias(hour)]


# ---- distance and speed ---------------------------------------------------

def distance_band(km: Column, params: Params = DEFAULT) -> Column:
    e = None
    for edge, label in params.distance_bands:
        e = F.when(km < edge, F.lit(label)) if e is None else e.when(km < edge, F.lit(label))
    return F.when(km.isNull(), F.lit(None).cast("string")).otherwise(e.otherwise(F.lit(params.distance_band_last)))


def distance_columns(km: Column, params: Params = DEFAULT) -> list[Column]:
    dur = F.col("sched_duration_min")
    speed = km / F.nullif(dur, F.lit(0)) * F.lit(60.0)
    implausible = F.when(km.isNull() | dur.isNull() | (dur <= 0), F.lit(None).cast("boolean")).otherwise(
        (speed < F.lit(params.speed_lo_kmh)) | (speed > F.lit(params.speed_hi_kmh))
    )
    return [
        F.round(km, 1).alias("km"),
        distance_band(km, params).alias("distance_band"),
        F.round(speed, 1).alias("planned_speed_kmh"),
        implausible.alias("implausible_speed"),
    ]


# ---- punctuality ----------------------------------------------------------

def punctual(delay: Column, limit: int) -> Column:
    """Three-valued punctuality: NULL outside scheduled legs (DI 0) or when
    the delay is unknown, else delay <= limit."""
    return F.when((F.col("di_code") == "0") & delay.isNotNull(), delay <= limit)


def delay_class(delay: Column, params: Params = DEFAULT) -> Column:
    bands = ((params.punctuality_limit_min, params.delay_bands[0][1]),) + tuple(params.delay_bands[1:])
    e = None
    for edge, label in bands:
        e = F.when(delay <= edge, F.lit(label)) if e is None else e.when(delay <= edge, F.lit(label))
    return F.when(delay.isNull(), F.lit(None).cast("string")).otherwise(e.otherwise(F.lit(params.delay_band_last)))


def punctuality_columns(params: Params = DEFAULT) -> list[Column]:
    lt = F.col("line_type")
    limit = params.punctuality_limit_min
    return [
        punctual(F.col("dep_delay_min"), limit).alias("punctual_departure"),
        punctual(F.col("arr_delay_min"), limit).alias("punctual_arrival"),
        delay_class(F.col("arr_delay_min"), params).alias("delay_class"),
        ((F.col("recovered_min") > 0) & (F.col("arr_delay_min") <= limit)).alias("resolved"),
        F.when(lt.isin("N", "C"), "domestic").when(lt.isin("I", "G"), "international").alias("scope"),
        F.when(lt.isin("C", "G"), "cargo").otherwise("mixed").alias("nature"),
        F.concat(F.col("origin_icao"), F.lit(" - "), F.col("dest_icao")).alias("route"),
    ]


# ---- rules over the whole period ---------------------------------------------

RULE_COLUMNS = ("ghost", "atypical_day", "operational_cancel")


def mark_rules(legs: DataFrame, ghosts: DataFrame, days: DataFrame, params: Params = DEFAULT, sizes: dict | None = None) -> DataFrame:
    """``legs`` with the columns that depend on all legs of the period."""
    sizes, limit = sizes or {}, params.broadcast_max_rows
    ghost_keys = ghosts.select("carrier_icao", "flight_number", F.lit(True).alias("_ghost"))
    day_keys = days.where(F.col("atypical")).select(F.col("day").alias("sched_date"), F.lit(True).alias("_atypical"))
    j = join_small(legs, ghost_keys, ["carrier_icao", "flight_number"], "left", limit, sizes.get("ghosts"))
    j = join_small(j, day_keys, "sched_date", "left", limit, sizes.get("days"))
    ghost = F.coalesce(F.col("_ghost"), F.lit(False))
    return j.select(
        "*",
        ghost.alias("ghost"),
        F.coalesce(F.col("_atypical"), F.lit(False)).alias("atypical_day"),
        ((F.col("flight_status") == CANCELLED) & ~ghost).alias("operational_cancel"),
    ).drop("_ghost", "_atypical")


# ---- the fact ---------------------------------------------------------------

def build_fact(
    typed: DataFrame,
    ghosts: DataFrame,
    days: DataFrame,
    airport_dim: DataFrame,
    params: Params = DEFAULT,
    sizes: dict | None = None,
) -> DataFrame:
    """One row per typed leg with every rule column; no row lost or added.

    All joined tables are unique on their join keys (pairs, days, airport
    codes), which keeps the row count; the fact contract checks it.
    ``sizes`` may give known row counts of ``ghosts``, ``days`` and
    ``airports`` for the broadcast checks.

    Columns are worked out between the joins, as soon as their inputs are there.
    In one projection they make a method too long for the JVM to compile, which
    then takes most of the time.
    """
    sizes = sizes or {}
    origin = airport_dim.select(
        F.col("airport_icao").alias("origin_icao"),
        F.col("utc_offset").alias("origin_utc_offset"),
        F.col("latitude").alias("origin_latitude"),
        F.col("longitude").alias("origin_longitude"),
    )
    dest = airport_dim.select(
        F.col("airport_icao").alias("dest_icao"),
        F.col("utc_offset").alias("dest_utc_offset"),
        F.col("latitude").alias("dest_latitude"),
        F.col("longitude").alias("dest_longitude"),
        F.col("operates_at_night").alias("dest_operates_at_night"),
    )
    limit = params.broadcast_max_rows
    j = typed.select("*", *population_columns(), *punctuality_columns(params))
    j = mark_rules(j, ghosts, days, params, sizes)
    j = join_small(j, origin, "origin_icao", "left", limit, sizes.get("airports")).select(
        "*", *calendar_columns(), *local_time_columns("sched_departure", "origin_utc_offset", "local_departure", "local_hour_origin")
    )
    km = haversine_km(
        F.col("origin_latitude"), F.col("origin_longitude"), F.col("dest_latitude"), F.col("dest_longitude"),
        params.earth_radius_km,
    )
    j = join_small(j, dest, "dest_icao", "left", limit, sizes.get("airports")).select(
        "*", km.alias("_km"), *local_time_columns("sched_arrival", "dest_utc_offset", "local_arrival", "local_hour_dest")
    )
    return j.select("*", *distance_columns(F.col("_km"), params)).select(*FACT_COLUMNS)
