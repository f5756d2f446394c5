"""Registry files: public aerodromes (latin-1, unquoted) and the national and
foreign carrier registries (UTF-8, quoted, sometimes with stray quotes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.config import AERODROME_FILE, CARRIER_FILES
from legwise.functions.text import comma_decimal, field, first_iso_date, plain_decimal, split_plain
from legwise.operators.joins import join_small
from legwise.sources.leg_files import ContractError

AERODROME_CHARSET = "ISO-8859-1"
CARRIER_CHARSET = "UTF-8"


def decoded_registry_lines(registry_lines: DataFrame) -> DataFrame:
    """Registry lines as text, each file decoded with its own charset."""
    charset = F.when(F.col("source_file") == AERODROME_FILE, F.decode("line_bytes", AERODROME_CHARSET)).otherwise(
        F.decode("line_bytes", CARRIER_CHARSET)
    )
    return registry_lines.select("source_file", "line_no", charset.alias("line"))


def publication_dates(leg_lines: DataFrame, registry_lines: DataFrame) -> DataFrame:
    """Per source file, the first date of the earliest line saying ``Updated on``.
    Files without such a line are absent."""
    legs = leg_lines.select("source_file", "line_no", "line", F.lit("legs").alias("kind"))
    regs = decoded_registry_lines(registry_lines).withColumn("kind", F.lit("registry"))
    both = legs.unionByName(regs).where(F.col("line").contains("Updated on"))
    return both.groupBy("source_file", "kind").agg(
        F.min_by(first_iso_date(F.col("line")), F.col("line_no")).alias("published_on")
    ).select("source_file", "kind", "published_on")


def _file_dates(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select("source_file", first_iso_date(F.col("line")).alias("published_on"))


AERODROME_RAW_COLUMNS = (
    "icao", "ciad", "name", "city", "state", "served_city", "served_state", "lat_decimal_text", "lon_decimal_text",
    "latitude_dms", "longitude_dms", "altitude_text", "day_operation", "night_operation", "status", "valid_until",
)


def aerodromes_raw(registry_lines: DataFrame) -> DataFrame:
    """Raw aerodrome table: the sixteen fields of each data line as text.

    Every line is decoded as ISO-8859-1 (lines saved in UTF-8 stay garbled, as
    the source delivers them) and split on every ``;``: a double quote is the
    arc-second sign here, not a quote. Missing or empty fields are NULL.
    """
    lines = decoded_registry_lines(registry_lines.where(F.col("source_file") == AERODROME_FILE))
    data = lines.where(F.col("line_no") >= 3).select("source_file", "line_no", split_plain(F.col("line"), ";").alias("_f"))
    cols = [field(F.col("_f"), k + 1).alias(name) for k, name in enumerate(AERODROME_RAW_COLUMNS)]
    typed = data.select("source_file", "line_no", *cols)
    return join_small(typed, _file_dates(lines), "source_file", "left")


def aerodromes(raw: DataFrame) -> DataFrame:
    """Typed aerodrome table from the raw one: coordinates only from plain
    decimal numbers with a point, altitude with a decimal comma."""
    return raw.select(
        "icao", "ciad", "name", "city", "state", "served_city", "served_state",
        plain_decimal(F.col("lat_decimal_text")).alias("latitude"),
        plain_decimal(F.col("lon_decimal_text")).alias("longitude"),
        "latitude_dms", "longitude_dms",
        comma_decimal(F.col("altitude_text")).alias("altitude_m"),
        "night_operation", "source_file", "published_on",
    )


def _carrier_fields(line):
    inner = F.regexp_replace(F.regexp_replace(line, r'^"', ""), r'"$', "")
    return F.split(inner, '";"', -1)


def carrier_file(registry_lines: DataFrame, file_name: str) -> DataFrame:
    """Raw carrier table of one registry file, tagged by its origin.

    Fields are split on the three-character sequence ``";"``; quotes inside a
    field stay as text. Malformed lines are kept (12 fields give NULL for the
    13th, extra fields are ignored).
    """
    return carriers(registry_lines, [file_name])


def carriers(registry_lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Carrier registries (both by default) in one table tagged by origin."""
    names = list(CARRIER_FILES) if files is None else list(files)
    origin = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(CARRIER_FILES[n]))])
    lines = decoded_registry_lines(registry_lines.where(F.col("source_file").isin(names)))
    data = lines.where(F.col("line_no") >= 3).select("source_file", "line_no", _carrier_fields(F.col("line")).alias("_f"))

    def f(k):
        return field(F.col("_f"), k)

    return data.select(
        "source_file",
        "line_no",
        f(1).alias("icao"),
        f(2).alias("iata"),
        f(3).alias("legal_name"),
        f(5).alias("service"),
        f(8).alias("city"),
        f(9).alias("state"),
        f(13).alias("active"),
        origin[F.col("source_file")].alias("registry_origin"),
    )


def malformed_carrier_lines(registry_lines: DataFrame, expected: int = 13) -> DataFrame:
    """Carrier-registry lines whose raw field count is not ``expected``.

    Counted on the decoded text, without a CSV parser: only lines starting
    with a double quote are examined (that skips the preamble, the header is
    examined), and fields are the pieces between ``";"`` sequences.
    """
    lines = decoded_registry_lines(registry_lines.where(F.col("source_file").isin(list(CARRIER_FILES))))
    return (
        lines.where(F.col("line").startswith('"'))
        .select("source_file", "line_no", F.size(F.split("line", '";"', -1)).alias("fields"), F.col("line").alias("content"))
        .where(F.col("fields") != F.lit(expected))
    )


def duplicate_keys(df: DataFrame, key: str = "icao") -> DataFrame:
    """Non-empty key values held by more than one row."""
    return (
        df.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def require_unique_keys(df: DataFrame, what: str, key: str = "icao") -> None:
    bad = duplicate_keys(df, key).limit(5).collect()
    if bad:
        raise ContractError(f"{what}: key occurs twice: {[r[key] for r in bad]}")


def registry_inspection(carrier_union: DataFrame, aerodrome_table: DataFrame, registry_lines: DataFrame) -> DataFrame:
    """Rows, usable keys, coordinates and publication date per registry."""
    dates = _file_dates(decoded_registry_lines(registry_lines))
    usable = F.col("icao").isNotNull() & (F.col("icao") != "")
    carrier_stats = carrier_union.groupBy(F.col("registry_origin").alias("registry"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(usable, 1)).alias("with_key"),
        F.count_distinct(F.when(usable, F.col("icao"))).alias("distinct_keys"),
        F.lit(None).cast("bigint").alias("with_coordinates"),
    )
    aero_stats = aerodrome_table.groupBy(F.lit("aerodromes").alias("registry"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(usable, 1)).alias("with_key"),
        F.count_distinct(F.when(usable, F.col("icao"))).alias("distinct_keys"),
        F.count(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), 1)).alias("with_coordinates"),
    )
    stats = carrier_stats.unionByName(aero_stats)
    return join_small(stats, dates, "source_file", "left").select(
        "registry", "rows", "with_key", "distinct_keys", "with_coordinates", "published_on"
    )
