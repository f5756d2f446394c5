"""The layered pipeline over one source folder.

Layers follow a medallion layout: raw legs (text),
typed legs (keyed), reference tables (aerodromes, carriers, codes), rules and
dimensions, the leg fact, then KPIs. Each layer is written once as a parquet
table in a folder of this run inside the shared checkpoint folder and read
back from there: the write cuts the lineage (a lost executor recomputes one
stage, not the pipeline) and later jobs read only the columns they use, with
filters pushed into the scan.

Fatal data contracts run when their layer is written, on the written table.
"""

from __future__ import annotations

import logging
import threading
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.config import DEFAULT, Params
from legwise.operators import dimensions, fact as fact_ops, kpis, legs, reports, rules, wide as wide_ops
from legwise.session import join_path, new_run_folder, pin_utc
from legwise.sources import leg_files, registries
from legwise.sources.tables import (
    AGENT_ANSWERS, AGENT_REQUESTS, AGENT_RESULT_ROWS, LEG_LINES, OPERATION_CODES, REGISTRY_LINES, SERVICE_KEYS, read_table, tables_state,
)


LOG = logging.getLogger("legwise")


class Layers:
    """Lazily materialised tables of one pipeline run over ``source_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        params: Params = DEFAULT,
        root: str | None = None,
        strict: bool = True,
    ):
        self.spark = spark
        pin_utc(spark)
        self.strict = strict
        self.failures: list[str] = []
        self.source_dir = source_dir
        self.params = params
        self.root = root or new_run_folder(spark, "layers")
        self._tables: dict[str, DataFrame] = {}
        self._failed: dict[str, Exception] = {}
        self._rows: dict[str, int] = {}
        self.partitioning: dict[str, str] = {}
        self._lock = threading.RLock()
        self.warnings: list[str] = []
        self.checks: dict = {}
        self.export_summary: DataFrame | None = None

    # -- sources -------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def leg_lines(self) -> DataFrame:
        return self.source(LEG_LINES)

    def registry_lines(self) -> DataFrame:
        return self.source(REGISTRY_LINES)

    def operation_codes(self) -> DataFrame:
        return self.source(OPERATION_CODES)

    def agent_requests(self) -> DataFrame:
        return self.source(AGENT_REQUESTS)

    def agent_answers(self) -> DataFrame:
        return self.source(AGENT_ANSWERS)

    def agent_result_rows(self) -> DataFrame:
        return self.source(AGENT_RESULT_ROWS)

    def service_keys(self) -> DataFrame:
        return self.source(SERVICE_KEYS)

    # -- materialisation -----------------------------------------------------
    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def materialise(
        self,
        name: str,
        build: Callable[[], DataFrame],
        after: Callable[[DataFrame], None] | None = None,
        partition_by: str | None = None,
        together: bool = False,
    ) -> DataFrame:
        """Write ``build()`` once as the table ``name`` and read it back.

        ``after`` runs the layer's fatal contracts on the written table; a
        failure stops the run, or is only recorded when the layers are not
        strict (the contract report then shows it). ``partition_by`` writes
        one folder per value of that column (the leg-grain tables use the
        planned month), so queries on a period read only its folders; rows are
        brought together by that column first, large values in several parts,
        so a folder gets a few files and not one per task (``together`` says that
        ``build()`` has done so). The table is read
        back with its own column order and types.
        """
        with self._lock:
            if name in self._failed:
                raise self._failed[name]
            if name not in self._tables:
                df = build()
                moved = df.hint("rebalance", F.col(partition_by)) if partition_by and not together else df
                # Hashes as text shrink to half with zstd, and not at all with the default.
                writer = moved.write.mode("errorifexists").option("compression", "zstd")
                if partition_by:
                    writer = writer.partitionBy(partition_by)
                writer.parquet(self.path(name))
                written = self.spark.read.parquet(self.path(name))
                if partition_by:
                    self.partitioning[name] = partition_by
                    written = written.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
                if after is not None:
                    try:
                        after(written)
                    except leg_files.ContractError as e:
                        if self.strict:
                            self._failed[name] = e
                            raise
                        self.failures.append(f"{name}: {e}")
                self._tables[name] = written
            return self._tables[name]

    def given(self, name: str, table: DataFrame) -> None:
        """Use ``table``, which is written already, as the layer ``name``."""
        with self._lock:
            self._tables[name] = table

    def written(self) -> dict[str, DataFrame]:
        return dict(self._tables)

    def rows(self, name: str) -> int:
        """Row count of a written table, counted once."""
        with self._lock:
            if name not in self._rows:
                self._rows[name] = self._tables[name].count()
            return self._rows[name]

    # -- raw ------------------------------------------------------------------
    def raw_legs(self) -> DataFrame:
        def after(raw):
            leg_files.require_reconciled(leg_files.reconcile(self.leg_lines(), raw))

        return self.materialise(
            "raw_legs", lambda: leg_files.ingest_leg_files(self.leg_lines(), check=self.strict), after
        )

    def census(self) -> DataFrame:
        return leg_files.reconcile(self.leg_lines(), self.raw_legs())

    # -- typed ----------------------------------------------------------------
    def typed_legs(self) -> DataFrame:
        def after(typed):
            self.checks["typing"] = legs.typing_checks(self.raw_legs(), typed)
            found = legs.require_typing_contracts(self.checks["typing"])
            unknown = reports.unknown_operation_codes(typed, self.operation_codes()).count()
            if unknown:
                found.append(f"{unknown} DI or line-type codes are missing from the operation-code reference")
            for w in found:
                LOG.warning(w)
            self.warnings += found

        return self.materialise("typed_legs", lambda: legs.typed_legs(self.raw_legs()), after)

    # -- reference --------------------------------------------------------------
    def aerodromes_raw(self) -> DataFrame:
        return self.materialise("aerodromes_raw", lambda: registries.aerodromes_raw(self.registry_lines()))

    def aerodromes(self) -> DataFrame:
        return self.materialise(
            "aerodromes",
            lambda: registries.aerodromes(self.aerodromes_raw()),
            lambda t: registries.require_unique_keys(t, "aerodromes"),
        )

    def carrier_files(self) -> dict[str, DataFrame]:
        """Raw carrier table of each registry file, written separately."""
        return {
            origin: self.materialise(f"carriers_{origin}", lambda f=f: registries.carrier_file(self.registry_lines(), f))
            for f, origin in registries.CARRIER_FILES.items()
        }

    def carriers(self) -> DataFrame:
        parts = self.carrier_files()

        def build():
            out = None
            for df in parts.values():
                out = df if out is None else out.unionByName(df)
            return out

        def after(t):
            if t.count() != sum(p.count() for p in parts.values()):
                raise leg_files.ContractError("carrier union rows differ from the sum of both files")
            registries.require_unique_keys(t, "carriers")

        return self.materialise("carriers", build, after)

    def operation_codes_ref(self) -> DataFrame:
        return self.materialise(
            "operation_codes_ref",
            lambda: self.operation_codes().withColumn("curated_at", F.current_timestamp()),
        )

    # -- gold -------------------------------------------------------------------
    def airport_dim(self) -> DataFrame:
        def after(t):
            bad = t.where(F.col("in_registry") & F.col("utc_offset").isNull()).count()
            if bad:
                raise leg_files.ContractError(f"{bad} registered airports without UTC offset")

        return self.materialise(
            "airport_dimension", lambda: dimensions.airport_dimension(self.typed_legs(), self.aerodromes()), after
        )

    def carrier_dim(self) -> DataFrame:
        return self.materialise(
            "carrier_dimension", lambda: dimensions.carrier_dimension(self.typed_legs(), self.carriers())
        )

    def ghosts(self) -> DataFrame:
        return self.materialise("ghost_flights", lambda: rules.ghost_flights(self.typed_legs(), self.params))

    def days(self) -> DataFrame:
        return self.materialise("atypical_days", lambda: rules.atypical_days(self.typed_legs(), self.params))

    def fact(self) -> DataFrame:
        def after(t):
            typed_rows = self.rows_of(self.typed_legs, "typed_legs")
            n = t.count()
            self.checks["fact_rows"] = n
            if n != typed_rows:
                raise leg_files.ContractError(f"fact rows {n} != typed rows {typed_rows}")

        def build():
            sizes = {
                "ghosts": self.rows_of(self.ghosts, "ghost_flights"),
                "days": self.rows_of(self.days, "atypical_days"),
                "airports": self.rows_of(self.airport_dim, "airport_dimension"),
            }
            # Typed legs have half the columns of the fact, so they are moved before it is built.
            typed = self.typed_legs().select(*fact_ops.LEG_COLUMNS, F.trunc("sched_date", "month").alias("_month"))
            typed = legs.brought_together(typed, "_month").drop("_month")
            return fact_ops.build_fact(typed, self.ghosts(), self.days(), self.airport_dim(), self.params, sizes)

        return self.materialise("flight_fact", build, after, partition_by="month_start", together=True)

    def rows_of(self, layer: Callable[[], DataFrame], name: str) -> int:
        layer()
        return self.rows(name)

    def route_month_kpi(self) -> DataFrame:
        return self.materialise("route_month_kpi", lambda: kpis.route_month_kpi(self.fact(), self.params))

    def daily_kpi(self) -> DataFrame:
        return self.materialise("daily_kpi", lambda: kpis.daily_kpi(self.fact()))

    def airport_hour_kpi(self) -> DataFrame:
        return self.materialise("airport_hour_kpi", lambda: kpis.airport_hour_kpi(self.fact()))

    def wide(self) -> DataFrame:
        def after(t):
            if t.count() != self.rows_of(self.fact, "flight_fact"):
                raise leg_files.ContractError("wide-table rows differ from fact rows")

        return self.materialise(
            "wide_flight_table",
            lambda: wide_ops.wide_flight_table(
                self.fact(), self.airport_dim(), self.carrier_dim(), self.operation_codes(),
                {
                    "airports": self.rows_of(self.airport_dim, "airport_dimension"),
                    "carriers": self.rows_of(self.carrier_dim, "carrier_dimension"),
                    "codes": self.operation_codes().count(),
                },
            ),
            after,
            partition_by="month_start",
            # The fact lies in a folder for each month, so its legs need not be moved again.
            together=True,
        )


_REGISTRY: dict[tuple, tuple[tuple, Layers]] = {}
_REGISTRY_LOCK = threading.Lock()


def layers_for(spark: SparkSession, source_dir: str, params: Params = DEFAULT, strict: bool = True) -> Layers:
    """The pipeline of ``source_dir`` for this session, built once for each
    state of the source tables.

    Reports of one session share the written layers instead of recomputing
    the fact for each of them; after a source table changed, they are rebuilt.
    """
    state = tables_state(spark, source_dir)
    key = (id(spark._jsparkSession), source_dir.rstrip("/"), params, strict)
    with _REGISTRY_LOCK:
        if key not in _REGISTRY or _REGISTRY[key][0] != state:
            _REGISTRY[key] = state, Layers(spark, source_dir, params, strict=strict)
        return _REGISTRY[key][1]


def forget_layers(spark: SparkSession | None = None) -> None:
    """Drop the cached pipelines (of one session, or all); the next job
    rebuilds its layers in a new folder."""
    with _REGISTRY_LOCK:
        for key in list(_REGISTRY):
            if spark is None or key[0] == id(spark._jsparkSession):
                del _REGISTRY[key]
