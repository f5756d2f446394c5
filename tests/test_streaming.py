"""Streaming jobs over a landing folder, with a restart between arrivals."""

import os

from pyspark.sql import functions as F

from legwise.operators.legs import typed_legs
from legwise.operators.upsert import merge_leg_files, stored_legs
from legwise.sources.leg_files import ingest_leg_files
from legwise.streaming import leg_stream
from legwise.streaming.leg_stream import current_daily_counts, planned_legs, start_daily_counts, start_leg_upsert

from tests.test_edges import leg_line, lines_frame


def _files():
    """Leg files made up for the test: repeats, a late leg, a short line."""
    rep = leg_line("AAA", "1", "0", "N", "SBAA", "SBBB", "2025-01-31 23:00:00", "", "2025-02-01 01:00:00", "", "CANCELADO", "")
    late = leg_line("BBB", "2", "0", "N", "SBAA", "SBBB", "2025-01-20 10:00:00", "2025-01-20 10:05:00", "2025-01-20 11:00:00",
                    "2025-01-20 11:02:00", "REALIZADO", "")
    feb = leg_line("BBB", "3", "2", "I", "SBAA", "SBBB", "2025-02-03 10:00:00", "", "", "", "CANCELADO", "")
    mar = leg_line("AAA", "4", "0", "N", "SBAA", "SBBB", "2025-03-03 10:00:00", "", "", "", "CANCELADO", "")
    return {
        "legs_202501_p00.csv": [rep, rep],
        "legs_202502_p00.csv": [late, feb, rep],
        "legs_202503_p00.csv": [mar, '"CCC";"5";"0"'],
    }


def _land(spark, files, landing, names):
    for n in names:
        lines_frame(spark, {n: files[n]}).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, n.replace(".csv", "")))


def test_stream_upsert_and_counts_survive_restart(spark, tmp_path):
    files = _files()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    names = sorted(files)
    # Each leg file lands in its own sub-folder read by a glob.
    pattern = os.path.join(landing, "*")
    for part in (names[:1], names[1:]):
        _land(spark, files, landing, part)
        start_leg_upsert(spark, pattern, str(tmp_path / "store"), str(tmp_path / "ckpt")).awaitTermination()
        start_daily_counts(spark, pattern, str(tmp_path / "counts"), str(tmp_path / "ckpt")).awaitTermination()
    all_lines = lines_frame(spark, files)
    want = typed_legs(ingest_leg_files(all_lines))
    got = stored_legs(spark, str(tmp_path / "store"))
    cols = ["leg_id", "occurrence", "source_file", "line_no"]
    assert got.count() == want.count() == 7
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    counts = {(r.sched_date.isoformat(), r.carrier_icao): (r.legs, r.cancelled, r.flown) for r in current_daily_counts(spark, str(tmp_path / "counts")).collect()}
    ref = (
        want.where(F.col("sched_date").isNotNull()).groupBy("sched_date", "carrier_icao")
        .agg(F.count("*").alias("l"), F.count(F.when(F.col("flight_status") == "CANCELADO", 1)).alias("c"),
             F.count(F.when(F.col("flight_status") == "REALIZADO", 1)).alias("f"))
    )
    assert counts == {(r.sched_date.isoformat(), r.carrier_icao): (r.l, r.c, r.f) for r in ref.collect()}
    assert counts[("2025-01-20", "BBB")] == (1, 0, 1)  # filed a month late, counted on its own day


def test_several_tasks_can_type_a_large_leg_file(monkeypatch, spark, tmp_path):
    monkeypatch.setattr(leg_stream, "LINES_PER_FILE", 2, raising=False)
    landing, name = str(tmp_path / "landing"), "legs_202502_p00.csv"
    _land(spark, _files(), landing, [name])
    start_leg_upsert(spark, os.path.join(landing, "*"), str(tmp_path / "store"), str(tmp_path / "ckpt")).awaitTermination()
    # Preamble, header and three legs.
    assert len(list((tmp_path / "ckpt" / "lines").rglob("*.parquet"))) == 3
    assert stored_legs(spark, str(tmp_path / "store")).count() == 3


def test_daily_counts_keep_legs_far_behind_the_newest_date(spark, tmp_path):
    day = lambda d: leg_line("AAA", "1", "0", "N", "SBAA", "SBBB", f"{d} 10:00:00", "", "", "", "CANCELADO", "")
    # Made-up files: the first holds a leg planned decades ahead.
    files = {"legs_205201_p00.csv": [day("2052-01-05")], "legs_202501_p00.csv": [day("2025-01-05")], "legs_202502_p00.csv": [day("2024-10-01")]}
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    for name in files:
        _land(spark, files, landing, [name])
        start_daily_counts(spark, os.path.join(landing, "*"), out, ckpt).awaitTermination()
    assert current_daily_counts(spark, out).agg({"legs": "sum"}).first()[0] == 3


def test_a_leg_file_may_arrive_in_parts(spark, tmp_path):
    files = _files()
    lines = lines_frame(spark, files)
    landing, store, ckpt = (str(tmp_path / x) for x in ("landing", "store", "ckpt"))
    # The end of each file lands before its preamble and header, with a restart between.
    for part, some in (("end", "line_no > 3"), ("start", "line_no <= 3")):
        lines.where(some).coalesce(1).write.parquet(os.path.join(landing, part))
        start_leg_upsert(spark, os.path.join(landing, "*"), store, ckpt).awaitTermination()
    cols = ["leg_id", "source_file", "line_no", "published_on"]
    want, got = (df.select(*cols).collect() for df in (typed_legs(ingest_leg_files(lines)), stored_legs(spark, store)))
    assert sorted(got) == sorted(want) and len(got) == 7


def test_an_unfinished_merge_is_not_read(spark, tmp_path):
    store = str(tmp_path / "store")
    merge_leg_files(spark, store, lines_frame(spark, _files()), str(tmp_path / "staging"))
    legs = spark.read.parquet(os.path.join(store, "legs"))
    # Half of a newer version, as a merge leaves it that ended while writing.
    half = legs.where("line_no = 3").withColumn("version", F.lit("99990101T000000-late"))
    half.write.mode("append").partitionBy("version", "source_file").parquet(os.path.join(store, "legs"))
    assert stored_legs(spark, store).count() == 7


def test_daily_counts_split_each_line_once(spark):
    plan = planned_legs(lines_frame(spark, _files()))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
