"""Files that arrive over time: admission file by file, and the stored fact."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from legwise.config import Params
from legwise.operators import admission, fact_store
from legwise.operators.fact import FACT_COLUMNS
from legwise.operators.legs import brought_together, key_legs, type_legs, typed_legs
from legwise.operators.upsert import stored_legs
from legwise.plans import incremental
from legwise.plans.incremental import merge_and_refresh
from legwise.plans.layers import Layers
from legwise.sources.leg_files import ingest_leg_files
from legwise.sources.tables import LEG_LINES, read_table

KEYED = ("leg_id", "source_file", "line_no")


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_a_bad_file_is_held_back_and_the_others_are_merged(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, LEG_LINES)
    names = [r[0] for r in lines.select("source_file").distinct().orderBy("source_file").collect()]
    # Faults made up for the test: a header name, a status, and an arrival before the departure.
    status = F.replace("line", F.lit('"REALIZADO"'), F.lit('"FLOWN"'))
    early = F.regexp_replace("line", r'^(("[^"]*";){8})"[^"]+"', '$1"2001-01-01 00:00:00"')
    bad = (
        F.when((F.col("source_file") == names[1]) & (F.col("line_no") == 2), F.replace("line", F.lit("Flight Status"), F.lit("Status")))
        .when((F.col("source_file") == names[2]) & (F.col("line_no") > 2), status)
        .when((F.col("source_file") == names[3]) & (F.col("line_no") > 2), early)
        .otherwise(F.col("line"))
    )
    store, staging = str(tmp_path / "store"), str(tmp_path / "staging")
    verdicts = {r.source_file: r for r in admission.admit_leg_files(spark, store, lines.withColumn("line", bad), staging).collect()}
    assert [n for n in names if not verdicts[n].admitted] == names[1:4]
    assert (verdicts[names[1]].missing_names, verdicts[names[2]].missing_names) == (1, 0)
    assert verdicts[names[2]].bad_status > 0 and verdicts[names[3]].negative_duration > 0

    clean = typed_legs(ingest_leg_files(lines.where(~F.col("source_file").isin(names[1:4]))))
    assert rows(stored_legs(spark, store), KEYED) == rows(clean, KEYED)
    held = admission.held_back_lines(spark, store)
    assert rows(held.select("source_file", "failed_checks").distinct(), ["source_file", "failed_checks"]) == [
        (names[1], ["missing_names"]), (names[2], ["bad_status"]), (names[3], ["negative_duration"])
    ]

    files = sorted(p for p, _, _ in os.walk(store))
    admission.admit_leg_files(spark, store, lines.withColumn("line", bad), staging)
    assert sorted(p for p, _, _ in os.walk(store)) == files

    admission.admit_leg_files(spark, store, lines, staging)
    assert rows(stored_legs(spark, store), KEYED) == rows(typed_legs(ingest_leg_files(lines)), KEYED)
    assert admission.held_back_lines(spark, store).isEmpty()


def test_a_file_without_a_header_lacks_all_names(spark):
    lines = spark.createDataFrame([("legs_202501_p00.csv", 1, "Updated on: 2025-02-01")], "source_file string, line_no bigint, line string")
    assert tuple(admission.file_verdicts(lines).drop("checksum").first()) == ("legs_202501_p00.csv", 0, 12, 0, 0, False)


@pytest.fixture(scope="module")
def before_dir(spark, sf0001, tmp_path_factory):
    """The sample folder as it was before the newest month's files."""
    folder = tmp_path_factory.mktemp("before")
    for name in os.listdir(sf0001):
        if name != f"{LEG_LINES}.parquet" and not name.startswith(("doc", "emb", "pages", "lineitem")):
            shutil.copy(os.path.join(sf0001, name), folder / name)
    lines = read_table(spark, sf0001, LEG_LINES)
    lines.where(~F.col("source_file").startswith("legs_202512")).write.parquet(str(folder / f"{LEG_LINES}.parquet"))
    return str(folder)


def test_refreshed_months_equal_a_full_rebuild(spark, sf0001, before_dir, tmp_path):
    # With these limits, one flight only becomes a ghost flight through the newest month.
    params = Params(ghost_min_occurrences=9, ghost_min_share=0.9)
    before, after = (Layers(spark, d, params).fact() for d in (before_dir, sf0001))
    lines, root = read_table(spark, sf0001, LEG_LINES), str(tmp_path)
    new = F.col("source_file").startswith("legs_202512")
    merge_and_refresh(spark, sf0001, lines.where(~new), root, params)
    store = os.path.join(root, "fact")
    assert rows(fact_store.stored_fact(spark, store), FACT_COLUMNS) == rows(before, FACT_COLUMNS)
    first_files = {os.path.join(p, f): os.stat(os.path.join(p, f)).st_mtime for p, _, fs in os.walk(store) for f in fs if f.startswith("part-")}

    changes = merge_and_refresh(spark, sf0001, lines.where(new), root, params).collect()
    assert rows(fact_store.stored_fact(spark, store), FACT_COLUMNS) == rows(after, FACT_COLUMNS)
    assert all(os.stat(f).st_mtime == t for f, t in first_files.items())

    flags = ("ghost", "operational_cancel", "atypical_day")
    old = {r.leg_id: r for r in before.collect()}
    want = {}
    for r in after.collect():
        w = want.setdefault(r.month_start, [0, 0, 0])
        w[0] += 1
        w[1] += r.leg_id not in old
        w[2] += r.leg_id in old and any(r[c] != old[r.leg_id][c] for c in flags)
    assert {c.month_start: [c.legs, c.added, c.restated] for c in changes} == want
    assert sum(c.restated for c in changes) > 0 and not all(c.rewritten for c in changes)
    assert all(c.rewritten == (c.added + c.restated > 0) for c in changes)

    def rate(fact, month):
        counted = [r.operational_cancel for r in fact if r.month_start == month and r.in_cancellation and not r.ghost]
        return 100 * sum(map(bool, counted)) / len(counted) if counted else None

    then, now = before.collect(), after.collect()
    for c in changes:
        assert (c.rate_before_pct, c.rate_after_pct) == (pytest.approx(rate(then, c.month_start)), pytest.approx(rate(now, c.month_start)))

    versions = sorted(os.listdir(os.path.join(store, "fact")))
    again = merge_and_refresh(spark, sf0001, lines.where(new), root, params).collect()
    assert not any(c.rewritten for c in again) and sorted(os.listdir(os.path.join(store, "fact"))) == versions


def test_each_later_month_is_one_merge(spark, tmp_path, monkeypatch):
    names = [f"legs_2025{m:02d}_p{p:02d}.csv" for m in range(1, 5) for p in range(3)]
    spark.createDataFrame([(n, 1, "") for n in names], "source_file string, line_no bigint, line string").write.parquet(
        str(tmp_path / "leg_file_lines.parquet")
    )
    merged = []
    monkeypatch.setattr(incremental, "merge_leg_files", lambda spark, store, lines, *a, **k: merged.append(incremental.file_names(lines)))
    monkeypatch.setattr(incremental, "stored_legs", lambda spark, store: spark.createDataFrame([], ", ".join(f"{c} string" for c in incremental.UPSERT_COLUMNS)))
    incremental.leg_upsert_batch(spark, str(tmp_path))
    assert merged == [names[:6], names[6:9], names[9:], names[9:]]


def test_legs_brought_together_are_unchanged(spark, sf0001, tmp_path):
    typed = type_legs(ingest_leg_files(spark.read.parquet(f"{sf0001}/leg_file_lines.parquet").limit(300), check=False))
    key_legs(typed).write.parquet(str(tmp_path / "keyed"))
    keyed = spark.read.parquet(str(tmp_path / "keyed"))
    moved = brought_together(keyed, "source_file")
    assert moved.columns == keyed.columns and rows(moved, keyed.columns) == rows(keyed, keyed.columns)


@pytest.fixture
def moved_by(spark, monkeypatch):
    """The columns by which rows are brought together from now on."""
    frame, columns = type(spark.range(1)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, name, *by: (columns.extend(map(str, by)), hint(df, name, *by))[1])
    return columns


def test_a_merge_and_refresh_moves_each_leg_once(spark, sf0001, tmp_path, moved_by):
    lines = read_table(spark, sf0001, LEG_LINES)
    merge_and_refresh(spark, sf0001, lines, str(tmp_path), Params())
    assert moved_by == ["Column<'source_file'>"]
    # Ids are spelled out from the stored hashes.
    assert "leg_id" not in spark.read.parquet(str(tmp_path / "legs" / "legs")).columns
    assert rows(stored_legs(spark, str(tmp_path / "legs")), KEYED) == rows(typed_legs(ingest_leg_files(lines)), KEYED)


def test_the_wide_table_does_not_move_the_fact_again(spark, sf0001, moved_by):
    layers = Layers(spark, sf0001)
    layers.fact()
    moved_by.clear()
    assert layers.wide().count() == layers.fact().count() and not moved_by
