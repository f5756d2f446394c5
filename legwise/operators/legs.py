"""Typing and keying of raw legs.

Typing reads times as wall-clock values, derives minute measures and keeps
codes exactly as given. Keying gives every leg a stable id without deleting
anything: a SHA-256 content hash plus the leg's ordinal among legs with the
same content, ordered by file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.config import CANCELLED, FLOWN, NO_ACTUAL_TIME, NO_PLANNED_TIME
from legwise.functions.timecols import minutes_between, parse_wall_clock, to_second
from legwise.operators.joins import join_small, only_repeated
from legwise.operators.ordinal import ordinal_within_key
from legwise.session import join_path, new_run_folder
from legwise.sources.leg_files import ContractError

TYPED_LEG_COLUMNS = (
    "leg_id", "leg_hash", "occurrence", "carrier_icao", "flight_number", "di_code", "line_type",
    "origin_icao", "dest_icao", "sched_departure", "actual_departure", "sched_arrival", "actual_arrival",
    "sched_date", "flight_status", "justification_code", "dep_delay_min", "arr_delay_min", "recovered_min",
    "sched_duration_min", "actual_duration_min", "fraction_marker", "source_file", "line_no", "published_on",
)

# Lines per block when numbering legs of the same content; bounds the rows
# one window partition can hold.
ORDINAL_BLOCK_LINES = 1 << 20


def type_legs(raw: DataFrame) -> DataFrame:
    """Typed columns and content hash of each raw leg (no ordinal yet)."""
    sd = parse_wall_clock(F.col("sched_departure_text"))
    ad = parse_wall_clock(F.col("actual_departure_text"))
    sa = parse_wall_clock(F.col("sched_arrival_text"))
    aa = parse_wall_clock(F.col("actual_arrival_text"))
    typed = raw.select(
        "carrier_icao", "flight_number", "di_code", "line_type", "origin_icao", "dest_icao",
        sd.alias("sched_departure"), ad.alias("actual_departure"),
        sa.alias("sched_arrival"), aa.alias("actual_arrival"),
        "flight_status",
        F.when(F.col("justification_code") != "N/A", F.col("justification_code")).alias("justification_code"),
        "fraction_marker", "source_file", "line_no", "published_on", "sched_departure_text", "actual_departure_text",
    )
    dep = minutes_between(F.col("sched_departure"), F.col("actual_departure"))
    arr = minutes_between(F.col("sched_arrival"), F.col("actual_arrival"))
    content = F.concat_ws(
        "|",
        "carrier_icao", "flight_number", "di_code", "origin_icao", "dest_icao",
        F.when(F.col("sched_departure").isNull(), NO_PLANNED_TIME).otherwise(to_second("sched_departure_text")),
        F.when(F.col("actual_departure").isNull(), NO_ACTUAL_TIME).otherwise(to_second("actual_departure_text")),
    )
    return typed.select(
        "*",
        F.sha2(content, 256).alias("leg_hash"),
        F.to_date("sched_departure").alias("sched_date"),
        dep.alias("dep_delay_min"),
        arr.alias("arr_delay_min"),
        (dep - arr).alias("recovered_min"),
        minutes_between(F.col("sched_departure"), F.col("sched_arrival")).alias("sched_duration_min"),
        minutes_between(F.col("actual_departure"), F.col("actual_arrival")).alias("actual_duration_min"),
    ).drop("sched_departure_text", "actual_departure_text")


def with_leg_id(legs: DataFrame) -> DataFrame:
    """Add ``leg_id = leg_hash#occurrence``."""
    return legs.withColumn("leg_id", F.concat_ws("#", "leg_hash", F.col("occurrence").cast("string")))


def brought_together(legs: DataFrame, by: str) -> DataFrame:
    """Keyed legs, those of one value of ``by`` together, large values in several
    parts, to be written as one folder per value.

    Hashes are most of a leg and hardly compress as text. They move as bytes, once
    per leg, and are spelled out again afterwards."""
    moved = legs.drop("leg_id").withColumn("leg_hash", F.unhex("leg_hash")).hint("rebalance", F.col(by))
    return with_leg_id(moved.withColumn("leg_hash", F.lower(F.hex("leg_hash")))).select(*legs.columns)


def number_legs(typed: DataFrame) -> DataFrame:
    """Add ``occurrence``, the rank within ``leg_hash`` by file, then line.

    Few legs repeat, so hashes are counted first, in a short form, and only the
    legs whose hash occurs again are shuffled and numbered; all others are the
    first of their content.

    ``typed`` is often worked out from text, which takes much longer than reading
    it. So the short hashes are stored with the lines they stand in, and repeated
    legs are then found by their lines, before anything else is known of them.
    """
    spark, path = typed.sparkSession, new_run_folder(typed.sparkSession, "repeated-legs")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(join_path(path, name))
        return spark.read.schema(df.schema).parquet(join_path(path, name))

    place = F.xxhash64("source_file", "line_no").alias("_place")
    hashes = stored(typed.select("source_file", "line_no", F.xxhash64("leg_hash").alias("_short")), "hashes")
    again = stored(hashes.groupBy("_short").count().where("count > 1").select("_short"), "again")
    places = stored(join_small(hashes, again, "_short", "left_semi").select(place).distinct(), "places")

    placed = typed.select("*", place)
    first = join_small(placed, places, "_place", "left_anti").withColumn("occurrence", F.lit(1))
    numbered = ordinal_within_key(
        stored(join_small(placed, places, "_place", "left_semi"), "legs"),
        key=["leg_hash"],
        order=["source_file", "line_no"],
        pieces=[F.col("source_file"), F.floor(F.col("line_no") / F.lit(ORDINAL_BLOCK_LINES))],
        out="occurrence",
    )
    return first.unionByName(numbered).drop("_place")


def key_legs(typed: DataFrame) -> DataFrame:
    """Add each leg's ``occurrence`` and ``leg_id``."""
    return with_leg_id(number_legs(typed)).select(*TYPED_LEG_COLUMNS)


def typed_legs(raw: DataFrame) -> DataFrame:
    return key_legs(type_legs(raw))


def typing_checks(raw: DataFrame, typed: DataFrame) -> dict:
    """Counts behind the typing contracts, from one scan of the typed legs.

    A repeated (hash, ordinal) is a repeated leg id, a hash held by several legs
    is a source repeat. Only legs whose hash occurs again are grouped for that,
    per (hash, ordinal), then per hash; so few rows are shuffled, and a hash
    holding many legs is combined map-side.
    """
    bad_status = F.col("flight_status").isNotNull() & ~F.col("flight_status").isin(FLOWN, CANCELLED)
    t = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(bad_status, 1)).alias("bad"),
        F.count(F.when(F.col("sched_duration_min") < 0, 1)).alias("neg"),
    ).first()
    repeated = only_repeated(typed.select("leg_hash", "occurrence"), ["leg_hash"])
    per_id = repeated.groupBy("leg_hash", "occurrence").agg(F.count(F.lit(1)).alias("n"))
    per_hash = per_id.groupBy("leg_hash").agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 1, 1)).alias("dup_id"))
    h = per_hash.agg(
        F.count(F.when(F.col("n") > 1, 1)).alias("dup_hash"),
        F.coalesce(F.sum("dup_id"), F.lit(0)).alias("dup_id"),
    ).first()
    return {
        "raw_rows": raw.count(),
        "typed_rows": t["rows"],
        "status_outside_domain": t["bad"],
        "negative_duration": t["neg"],
        "duplicate_leg_hash": h["dup_hash"],
        "duplicate_leg_id": h["dup_id"],
    }


def require_typing_contracts(checks: dict) -> list[str]:
    """Raise on a failed fatal typing contract; return the warnings."""
    fatal = []
    if checks["raw_rows"] != checks["typed_rows"]:
        fatal.append(f"typed rows {checks['typed_rows']} != raw rows {checks['raw_rows']}")
    if checks["duplicate_leg_id"]:
        fatal.append(f"leg_id not unique ({checks['duplicate_leg_id']} groups)")
    if checks["status_outside_domain"]:
        fatal.append(f"{checks['status_outside_domain']} legs with unknown flight status")
    if checks["negative_duration"]:
        fatal.append(f"{checks['negative_duration']} legs with negative planned duration")
    if fatal:
        raise ContractError("; ".join(fatal))
    warnings = []
    if checks["duplicate_leg_hash"]:
        warnings.append(f"leg_hash repeats in {checks['duplicate_leg_hash']} groups (source repeats)")
    return warnings
