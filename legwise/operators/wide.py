"""The wide leg table: one denormalised row per leg for ad-hoc questions.

Names are resolved (carrier, airports, places, code descriptions) so questions
need no join. All joined tables are unique on their keys and small (airports,
carriers, code domains), so each join is a checked broadcast and the row
count equals the fact's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.operators.joins import join_small


def wide_flight_table(
    fact: DataFrame, airport_dim: DataFrame, carrier_dim: DataFrame, codes: DataFrame, sizes: dict | None = None
) -> DataFrame:
    """The wide table; ``sizes`` may give known row counts of ``airports``,
    ``carriers`` and ``codes`` for the broadcast checks."""
    sizes = sizes or {}
    carriers = carrier_dim.select("carrier_icao", "carrier_name", F.col("iata").alias("carrier_iata"))
    origin = airport_dim.select(
        F.col("airport_icao").alias("origin_icao"),
        F.col("airport_name").alias("origin_airport_name"),
        F.col("served_city").alias("origin_city"),
        F.col("state").alias("origin_state"),
        F.col("country_class").alias("origin_country_class"),
        F.col("utc_offset").alias("origin_utc_offset"),
    )
    dest = airport_dim.select(
        F.col("airport_icao").alias("dest_icao"),
        F.col("airport_name").alias("dest_airport_name"),
        F.col("served_city").alias("dest_city"),
        F.col("state").alias("dest_state"),
        F.col("country_class").alias("dest_country_class"),
        F.col("utc_offset").alias("dest_utc_offset"),
    )
    di = codes.where(F.col("domain") == "codigo_di").select(
        F.col("code").alias("di_code"), F.col("description").alias("di_description")
    )
    lt = codes.where(F.col("domain") == "codigo_tipo_linha").select(
        F.col("code").alias("line_type"), F.col("description").alias("line_type_description")
    )
    j = join_small(fact, carriers, "carrier_icao", "left", rows=sizes.get("carriers"))
    j = join_small(j, origin, "origin_icao", "left", rows=sizes.get("airports"))
    j = join_small(j, dest, "dest_icao", "left", rows=sizes.get("airports"))
    j = join_small(j, di, "di_code", "left", rows=sizes.get("codes"))
    j = join_small(j, lt, "line_type", "left", rows=sizes.get("codes"))
    place_route = F.concat(
        F.coalesce(F.col("origin_city"), F.col("origin_icao")), F.lit(" - "), F.coalesce(F.col("dest_city"), F.col("dest_icao"))
    )
    return j.select(
        "leg_id", "carrier_icao", "carrier_name", "carrier_iata", "flight_number",
        "di_code", "di_description", "line_type", "line_type_description", "scope", "nature",
        "origin_icao", "origin_airport_name", "origin_city", "origin_state", "origin_country_class", "origin_utc_offset",
        "dest_icao", "dest_airport_name", "dest_city", "dest_state", "dest_country_class", "dest_utc_offset",
        "route", place_route.alias("place_route"), "km", "distance_band",
        "sched_departure", "sched_date", "hour_brt", "local_departure", "local_hour_origin",
        "sched_arrival", "local_arrival", "local_hour_dest", "actual_departure", "actual_arrival",
        "weekday_name", "weekday_no", "month_start",
        "dep_delay_min", "arr_delay_min", "recovered_min", "sched_duration_min", "actual_duration_min",
        "planned_speed_kmh", "punctual_departure", "punctual_arrival", "delay_class", "resolved",
        "flight_status", "flown", "cancelled", "scheduled", "in_punctuality", "in_cancellation",
        "agency_duplicate", "source_repeat", "ghost", "operational_cancel", "atypical_day", "implausible_speed",
        "dest_operates_at_night", "fraction_marker", "source_file",
    )
