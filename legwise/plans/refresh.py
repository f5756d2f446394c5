"""Full refresh: every stage of the pipeline, in order, overwriting its tables.

Stages: raw (leg lines parsed), typed (legs keyed, duplicate groups),
reference (aerodromes, carriers, malformed lines, operation codes) and gold
(dimensions, rules, fact, KPIs). Each run writes its tables into a new run
folder under the warehouse folder and points the tables of the namespaces
(one per layer) at them, replacing the previous run's tables in full; earlier
run folders are left as they are. A failed fatal contract stops the run
before any table is re-pointed. The CSV export and the contract report run
last.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.config import DEFAULT, Params
from legwise.operators import contracts, reports
from legwise.plans import export
from legwise.plans.layers import Layers
from legwise.session import checkpoint_root, join_path
from legwise.sources import registries

NAMESPACES = {"raw": "legwise_raw", "typed": "legwise_typed", "reference": "legwise_ref", "gold": "legwise_gold"}

STAGES = (
    ("raw", "raw_legs"),
    ("typed", "typed_legs"),
    ("typed", "duplicate_groups"),
    ("reference", "aerodromes"),
    ("reference", "carriers"),
    ("reference", "malformed_registry_lines"),
    ("reference", "operation_codes_ref"),
    ("gold", "airport_dimension"),
    ("gold", "carrier_dimension"),
    ("gold", "ghost_flights"),
    ("gold", "atypical_days"),
    ("gold", "flight_fact"),
    ("gold", "route_month_kpi"),
    ("gold", "daily_kpi"),
    ("gold", "airport_hour_kpi"),
)


def build_stage(layers: Layers, name: str) -> DataFrame:
    builders = {
        "raw_legs": layers.raw_legs,
        "typed_legs": layers.typed_legs,
        "duplicate_groups": lambda: layers.materialise(
            "duplicate_groups", lambda: reports.source_duplicate_groups(layers.typed_legs())
        ),
        "aerodromes": layers.aerodromes,
        "carriers": layers.carriers,
        "malformed_registry_lines": lambda: layers.materialise(
            "malformed_registry_lines", lambda: registries.malformed_carrier_lines(layers.registry_lines())
        ),
        "operation_codes_ref": layers.operation_codes_ref,
        "airport_dimension": layers.airport_dim,
        "carrier_dimension": layers.carrier_dim,
        "ghost_flights": layers.ghosts,
        "atypical_days": layers.days,
        "flight_fact": layers.fact,
        "route_month_kpi": layers.route_month_kpi,
        "daily_kpi": layers.daily_kpi,
        "airport_hour_kpi": layers.airport_hour_kpi,
    }
    return builders[name]()


def run_contracts(layers: Layers) -> DataFrame:
    values = contracts.contract_values(
        layers.leg_lines(), layers.raw_legs(), layers.typed_legs(), layers.registry_lines(), layers.carriers(),
        layers.aerodromes(), layers.operation_codes(), layers.airport_dim(), layers.fact(), layers.wide(),
    )
    return contracts.contract_report(layers.spark, values)


def full_refresh(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, params: Params = DEFAULT
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run every stage; return (tables written, export summary, contract report)."""
    root = warehouse or join_path(checkpoint_root(spark), "legwise-warehouse")
    run = join_path(root, "runs", dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8])
    for layer, db in NAMESPACES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{join_path(root, 'catalog', layer)}'")
    layers = Layers(spark, source_dir, params, root=join_path(run, "tables"))
    counts = [(name, build_stage(layers, name).count()) for _, name in STAGES]
    exported = export.gold_csv_export(spark, layers, join_path(run, "export"))
    report = run_contracts(layers)
    contracts.raise_if_failed(report)
    for layer, name in STAGES:
        table = f"{NAMESPACES[layer]}.{name}"
        # The tables are external: dropping one forgets the entry, not the files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=layers.path(name), source="parquet")
        if name in layers.partitioning:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    written = spark.createDataFrame(counts, "table_name string, rows bigint")
    return written, exported, report


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    written, _, _ = full_refresh(spark, source_dir)
    return written.select("table_name", F.col("rows").cast("bigint"))
