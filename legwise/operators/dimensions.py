"""Airport and carrier dimensions, built from the codes seen in the legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.config import (
    AIRPORT_FALLBACK, CARRIER_FALLBACK, DOMESTIC_ICAO_PREFIX, NO_NIGHT_OPERATION, OFFSET_BY_CODE, OFFSET_BY_STATE,
)
from legwise.operators.joins import join_small

AIRPORT_DIM_COLUMNS = (
    "airport_icao", "airport_name", "city", "served_city", "state", "latitude", "longitude", "altitude_m",
    "night_operation", "operates_at_night", "country_class", "utc_offset", "in_registry",
)
CARRIER_DIM_COLUMNS = ("carrier_icao", "carrier_name", "iata", "service", "registry_origin", "in_registry")


def utc_offset(code, state):
    """Fixed UTC offset of an airport: code overrides first, then the state
    rule; any other known state is UTC-3; unknown state stays NULL."""
    expr = None
    for c, off in OFFSET_BY_CODE.items():
        expr = F.when(code == c, F.lit(off)) if expr is None else expr.when(code == c, F.lit(off))
    for s, off in OFFSET_BY_STATE.items():
        expr = expr.when(state == s, F.lit(off))
    return expr.when(state.isNotNull(), F.lit(-3)).otherwise(F.lit(None)).cast("int")


def airports_seen(typed: DataFrame) -> DataFrame:
    """Distinct non-NULL airport codes used as origin or destination.
    Each side is de-duplicated map-side before the union is."""
    o = typed.select(F.col("origin_icao").alias("airport_icao")).distinct()
    d = typed.select(F.col("dest_icao").alias("airport_icao")).distinct()
    return o.union(d).distinct().where(F.col("airport_icao").isNotNull())


def airport_dimension(typed: DataFrame, aerodrome_table: DataFrame) -> DataFrame:
    reg = aerodrome_table.where(F.col("icao").isNotNull()).select(
        F.col("icao").alias("airport_icao"),
        F.col("name").alias("_name"),
        F.col("city").alias("_city"),
        F.col("served_city").alias("_served_city"),
        F.col("state").alias("_state"),
        F.col("served_state").alias("_served_state"),
        "latitude", "longitude", "altitude_m", "night_operation",
        F.lit(True).alias("_found"),
    )
    seen = airports_seen(typed)
    j = join_small(seen, reg, "airport_icao", "left")
    code = F.col("airport_icao")
    state = F.coalesce(F.col("_state"), F.col("_served_state"))
    return j.select(
        "airport_icao",
        F.coalesce(F.col("_name"), F.concat(F.lit(AIRPORT_FALLBACK + " ("), code, F.lit(")"))).alias("airport_name"),
        F.col("_city").alias("city"),
        F.coalesce(F.col("_served_city"), F.col("_city")).alias("served_city"),
        state.alias("state"),
        "latitude", "longitude", "altitude_m", "night_operation",
        F.when(F.col("night_operation").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("night_operation") != NO_NIGHT_OPERATION)
        .alias("operates_at_night"),
        F.when(code.rlike(DOMESTIC_ICAO_PREFIX), "domestic").otherwise("foreign").alias("country_class"),
        utc_offset(code, state).alias("utc_offset"),
        F.coalesce(F.col("_found"), F.lit(False)).alias("in_registry"),
    )


def carrier_dimension(typed: DataFrame, carrier_union: DataFrame) -> DataFrame:
    reg = carrier_union.where(F.col("icao").isNotNull() & (F.col("icao") != "")).select(
        F.col("icao").alias("carrier_icao"), "legal_name", "iata", "service", "registry_origin",
        F.lit(True).alias("_found"),
    )
    seen = typed.select("carrier_icao").distinct().where(F.col("carrier_icao").isNotNull())
    j = join_small(seen, reg, "carrier_icao", "left")
    return j.select(
        "carrier_icao",
        F.coalesce(F.col("legal_name"), F.concat(F.lit(CARRIER_FALLBACK + " ("), F.col("carrier_icao"), F.lit(")"))).alias(
            "carrier_name"
        ),
        "iata", "service", "registry_origin",
        F.coalesce(F.col("_found"), F.lit(False)).alias("in_registry"),
    )
