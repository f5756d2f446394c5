"""Incremental loading of leg files: batch merges in file-name order."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.config import DEFAULT, Params
from legwise.operators.admission import admit_leg_files
from legwise.operators.fact_store import CHANGES, refresh_fact
from legwise.operators.upsert import merge_leg_files, stored_legs
from legwise.plans.layers import Layers
from legwise.session import join_path, new_run_folder
from legwise.sources.tables import LEG_LINES, read_table

#: Leg files are named for their month; this much of the name tells it.
_MONTH_OF_NAME = len("legs_yyyyMM")

UPSERT_COLUMNS = ("leg_id", "leg_hash", "occurrence", "source_file", "line_no")


def file_names(lines: DataFrame) -> list[str]:
    """Names of the files in a line table, in name order. One row per file,
    so the list is bounded by the number of files, not by their lines."""
    return [r[0] for r in lines.select("source_file").distinct().orderBy("source_file").collect()]


def load_in_batches(spark: SparkSession, lines: DataFrame, batches: list[list[str]], store: str, staging: str) -> DataFrame:
    """Merge the files of each batch, in the given order, into ``store``."""
    for i, files in enumerate(batches):
        merge_leg_files(spark, store, lines.where(F.col("source_file").isin(files)), staging, label=f"b{i:05d}")
    return stored_legs(spark, store)


def leg_upsert_batch(spark: SparkSession, source_dir: str, initial_files: int | None = None) -> DataFrame:
    """Type the earliest files as the initial table, then merge the later ones
    in name order, each month's files as one batch, and re-apply the last batch
    to show the merge is idempotent. The result equals typing all files at once.

    Every merge reads the hashes of the stored legs, so their number follows the
    calendar and not the number of files."""
    lines = read_table(spark, source_dir, LEG_LINES)
    names = file_names(lines)
    k = max(1, len(names) // 2) if initial_files is None else initial_files
    batches = [names[:k]] + [list(files) for _, files in groupby(names[k:], lambda n: n[:_MONTH_OF_NAME])]
    if len(batches) > 1:
        batches.append(batches[-1])
    root = new_run_folder(spark, "upsert")
    table = load_in_batches(spark, lines, batches, join_path(root, "store"), join_path(root, "staging"))
    return table.select(*UPSERT_COLUMNS)


def leg_file_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all leg files of a folder: clean ones go into a typed leg table,
    the others into its quarantine. One verdict per file."""
    root = new_run_folder(spark, "admission")
    return admit_leg_files(spark, join_path(root, "store"), read_table(spark, source_dir, LEG_LINES), join_path(root, "staging"))


def merge_and_refresh(spark: SparkSession, source_dir: str, lines: DataFrame, root: str, params: Params = DEFAULT) -> DataFrame | None:
    """Merge the leg files in ``lines`` into the typed legs below ``root``, then
    bring the fact there up to date. Returns the changes per month; None as long
    as no file has arrived."""
    store = join_path(root, "legs")
    merge_leg_files(spark, store, lines, join_path(root, "staging"))
    typed = stored_legs(spark, store)
    if typed is None:
        return None
    layers = Layers(spark, source_dir, params)
    layers.given("typed_legs", typed)
    return refresh_fact(spark, join_path(root, "fact"), typed, layers.ghosts(), layers.days(), layers.airport_dim(), params)


def monthly_fact_refresh(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Store the fact of all months but the newest, then merge the newest month's
    files into it. Shows which months that rewrites and how their rates change."""
    lines, root = read_table(spark, source_dir, LEG_LINES), new_run_folder(spark, "months")
    month = F.substring("source_file", 1, _MONTH_OF_NAME)
    newest = lines.agg(F.max(month)).first()[0]
    merge_and_refresh(spark, source_dir, lines.where(month < newest), root, params)
    changes = merge_and_refresh(spark, source_dir, lines.where(month == newest), root, params)
    return spark.createDataFrame([], CHANGES) if changes is None else changes
