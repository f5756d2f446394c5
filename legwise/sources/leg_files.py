"""Ingest of the monthly leg files from their raw lines.

A leg file has a preamble (``Updated on: yyyy-MM-dd``, sometimes behind a
byte-order mark) on line 1, the header on line 2 and ``;``-separated quoted
data lines from line 3 on. The raw leg table keeps every data line as text,
one row per line, so nothing is lost before typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.config import LEG_FIELDS, LEG_HEADER
from legwise.functions.text import field, first_iso_date, split_quoted_semicolon

RAW_LEG_COLUMNS = (
    "source_file", "line_no", *LEG_FIELDS, "fraction_marker", "published_on", "ingested_at",
)


class ContractError(RuntimeError):
    """A fatal data contract failed; the run stops."""


def physical_line_counts(lines: DataFrame) -> DataFrame:
    """Data lines physically present per file: all lines minus preamble and header."""
    return lines.groupBy("source_file").agg((F.count(F.lit(1)) - F.lit(2)).alias("physical_lines"))


def header_problems(lines: DataFrame, expected=LEG_HEADER, complete: bool = True) -> DataFrame:
    """Files whose header (line 2) lacks any expected name, with the names
    missing. A file without a header lacks them all, unless files may still be
    incomplete."""
    files = lines.select("source_file").distinct()
    headers = lines.where(F.col("line_no") == 2).select(
        "source_file", split_quoted_semicolon(F.col("line")).alias("names")
    )
    want = F.array(*[F.lit(n) for n in expected])
    return (
        files.join(headers, "source_file", "left" if complete else "inner")
        .select("source_file", F.coalesce(F.array_except(want, F.col("names")), want).alias("missing"))
        .where(F.size("missing") > 0)
    )


def require_header(lines: DataFrame, expected=LEG_HEADER, complete: bool = True) -> None:
    bad = header_problems(lines, expected, complete).limit(5).collect()
    if bad:
        raise ContractError(f"header lacks expected names: {[(r.source_file, r.missing) for r in bad]}")


def preamble_dates(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Publication date of each file from its first line."""
    return lines.where(F.col("line_no") == 1).select(
        "source_file", first_iso_date(F.col(text_col)).alias("published_on")
    )


def parse_leg_lines(lines: DataFrame, published: DataFrame, ingested_at=None) -> DataFrame:
    """Raw leg table: one row per data line (line_no >= 3), twelve named text
    fields, the fraction marker and file audit columns. No row is dropped.

    Fields are split on ``;`` outside double quotes and unquoted; an empty
    field is NULL, every other text is kept exactly. Short lines get NULL for
    missing fields, fields past twelve are ignored.
    """
    data = lines.where(F.col("line_no") >= 3).select(
        "source_file", "line_no", split_quoted_semicolon(F.col("line")).alias("_f")
    )
    cols = [field(F.col("_f"), k + 1).alias(name) for k, name in enumerate(LEG_FIELDS)]
    parsed = data.select("source_file", "line_no", *cols).withColumn(
        "fraction_marker", F.col("sched_departure_text").contains(".")
    )
    # One row per file: bounded by the number of files, so broadcast without counting it.
    per_file = published.select("source_file", "published_on").dropDuplicates(["source_file"])
    stamped = parsed.join(F.broadcast(per_file), "source_file", "left")
    ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return stamped.withColumn("ingested_at", ts).select(*RAW_LEG_COLUMNS)


def reconcile(lines: DataFrame, raw_legs: DataFrame) -> DataFrame:
    """Per file, physical data lines against parsed rows, matched on the exact
    file name from both sides; a file missing on one side counts 0 there."""
    physical = physical_line_counts(lines)
    parsed = raw_legs.groupBy("source_file").agg(F.count(F.lit(1)).alias("parsed_rows"))
    both = physical.join(parsed, "source_file", "full_outer")
    p = F.coalesce(F.col("physical_lines"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("parsed_rows"), F.lit(0)).cast("bigint")
    return both.select(
        "source_file",
        p.alias("physical_lines"),
        r.alias("parsed_rows"),
        (r - p).alias("difference"),
        ((r - p) == 0).alias("ok"),
    )


def require_reconciled(recon: DataFrame) -> None:
    bad = recon.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise ContractError(f"parsed rows differ from physical lines: {[r.asDict() for r in bad]}")


def ingest_leg_files(lines: DataFrame, ingested_at=None, check: bool = True, complete: bool = True) -> DataFrame:
    """Raw leg table from the leg-file lines, after the header check.

    Reconciliation needs the written table, so callers that persist the result
    run :func:`reconcile` on it afterwards (see the pipeline layers).
    """
    if check:
        require_header(lines, complete=complete)
    return parse_leg_lines(lines, preamble_dates(lines), ingested_at)
