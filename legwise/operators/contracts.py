"""Data contracts of the pipeline, reported as one table.

Each contract is a count that must be zero. All counts are computed with
aggregations over the written tables; the report is a single small table
(contract, value, expected, fatal, status) and raises only when asked to and
a fatal contract fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.config import CANCELLED, FLOWN, LEG_HEADER
from legwise.sources.leg_files import ContractError, header_problems, reconcile
from legwise.sources.registries import CARRIER_FILES, duplicate_keys
from legwise.operators.reports import unknown_operation_codes


@dataclass(frozen=True)
class Contract:
    name: str
    fatal: bool
    description: str


CONTRACTS = (
    Contract("required_columns", True, "header names missing from leg files"),
    Contract("file_reconciliation", True, "leg files whose parsed rows differ from their physical data lines"),
    Contract("typed_count", True, "raw rows minus typed rows"),
    Contract("leg_id_unique", True, "leg ids held by more than one leg"),
    Contract("leg_hash_unique", False, "content hashes held by more than one leg (source repeats)"),
    Contract("status_domain", True, "legs whose status is neither flown nor cancelled"),
    Contract("duration_not_negative", True, "legs with negative planned duration"),
    Contract("codes_in_reference", False, "DI or line-type codes missing from the operation-code reference"),
    Contract("carrier_union_count", True, "carrier union rows minus the rows of both files"),
    Contract("registry_key_unique", True, "non-empty registry codes held twice (carriers plus aerodromes)"),
    Contract("registered_airport_offset", True, "registered airports without UTC offset"),
    Contract("wide_count", True, "wide-table rows minus fact rows"),
    Contract("fact_count", True, "fact rows minus typed rows"),
)


def _scalar(df: DataFrame, expr) -> DataFrame:
    return df.agg(expr.cast("bigint").alias("value"))


def _dup_groups(df: DataFrame, cols: list[str]) -> DataFrame:
    return _scalar(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), F.count(F.lit(1)))


def contract_values(
    leg_lines: DataFrame,
    raw: DataFrame,
    typed: DataFrame,
    registry_lines: DataFrame,
    carriers: DataFrame,
    aerodromes: DataFrame,
    codes: DataFrame,
    airport_dim: DataFrame,
    fact: DataFrame,
    wide: DataFrame,
) -> dict[str, DataFrame]:
    """One single-row DataFrame (column ``value``) per contract."""

    def n(df):
        return _scalar(df, F.count(F.lit(1)))

    carrier_file_rows = registry_lines.where(F.col("source_file").isin(list(CARRIER_FILES)) & (F.col("line_no") >= 3))
    return {
        "required_columns": _scalar(header_problems(leg_lines, LEG_HEADER), F.coalesce(F.sum(F.size("missing")), F.lit(0))),
        "file_reconciliation": _scalar(reconcile(leg_lines, raw), F.count(F.when(~F.col("ok"), 1))),
        "typed_count": n(raw).crossJoin(n(typed).withColumnRenamed("value", "t")).select((F.col("value") - F.col("t")).alias("value")),
        "leg_id_unique": _dup_groups(typed, ["leg_id"]),
        "leg_hash_unique": _dup_groups(typed, ["leg_hash"]),
        "status_domain": _scalar(
            typed, F.count(F.when(F.col("flight_status").isNotNull() & ~F.col("flight_status").isin(FLOWN, CANCELLED), 1))
        ),
        "duration_not_negative": _scalar(typed, F.count(F.when(F.col("sched_duration_min") < 0, 1))),
        "codes_in_reference": n(unknown_operation_codes(typed, codes)),
        "carrier_union_count": n(carriers).crossJoin(n(carrier_file_rows).withColumnRenamed("value", "t")).select(
            (F.col("value") - F.col("t")).alias("value")
        ),
        "registry_key_unique": n(duplicate_keys(carriers)).crossJoin(n(duplicate_keys(aerodromes)).withColumnRenamed("value", "t")).select(
            (F.col("value") + F.col("t")).alias("value")
        ),
        "registered_airport_offset": _scalar(airport_dim, F.count(F.when(F.col("in_registry") & F.col("utc_offset").isNull(), 1))),
        "wide_count": n(wide).crossJoin(n(fact).withColumnRenamed("value", "t")).select((F.col("value") - F.col("t")).alias("value")),
        "fact_count": n(fact).crossJoin(n(typed).withColumnRenamed("value", "t")).select((F.col("value") - F.col("t")).alias("value")),
    }


def contract_report(spark: SparkSession, values: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for c in CONTRACTS:
        parts.append(
            values[c.name].select(
                F.lit(c.name).alias("contract"), F.col("value").cast("bigint").alias("value"),
                F.lit(0).cast("bigint").alias("expected"), F.lit(c.fatal).alias("fatal"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("value") == F.col("expected"), "PASS").otherwise("FAIL"))


def raise_if_failed(report: DataFrame) -> None:
    """Stop the run when a fatal contract failed (the report has 13 rows)."""
    bad = report.where(F.col("fatal") & (F.col("status") == "FAIL")).collect()
    if bad:
        raise ContractError("fatal contracts failed: " + ", ".join(f"{r.contract}={r.value}" for r in bad))
