"""Rules on small hand-built inputs, including odd rows."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from legwise.config import Params
from legwise.functions.text import split_quoted_semicolon
from legwise.operators import rules
from legwise.operators.fact import build_fact
from legwise.operators.legs import TYPED_LEG_COLUMNS, type_legs, typed_legs
from legwise.operators.ordinal import ordinal_within_key
from legwise.operators.reports import route_reliability_trend
from legwise.plans.layers import layers_for
from legwise.sources.leg_files import ingest_leg_files, reconcile

HEADER = ('"Carrier ICAO";"Flight Number";"Authorization Code (DI)";"Line Type Code";"Origin Aerodrome ICAO";'
          '"Destination Aerodrome ICAO";"Scheduled Departure";"Actual Departure";"Scheduled Arrival";"Actual Arrival";'
          '"Flight Status";"Justification Code"')


def leg_line(*fields):
    """A quoted leg-file data line; tests build their own, made up for the test."""
    return ";".join(f'"{f}"' for f in fields)


def lines_frame(spark, files):
    rows = []
    for name, data in files.items():
        rows.append((name, 1, "﻿Updated on: 2025-02-01"))
        rows.append((name, 2, HEADER))
        for i, line in enumerate(data, start=3):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_parsing_keeps_odd_lines(spark):
    files = {
        "legs_202501_p00.csv": [
            leg_line("AAA", "0102", "0", "N", "SBAA", "SBBB", "2025-01-10 08:15:00", "null", "2025-01-10 09:15:00", "", "CANCELADO", "N/A"),
            leg_line("AAA", "102", "0", "N", "SBAA", "SBBB", "2025-01-10 08:15:00.000000000", "2025-01-10 08:31:00",
                     "2025-01-10 09:15:00", "2025-01-10 09:30:59", "REALIZADO", "", "EXTRA"),
            '"BBB";"1";"2";"I";"SBAA";"SBBB";"2025-13-45 25:61:00";"";"";""',
        ]
    }
    lines = lines_frame(spark, files)
    raw = ingest_leg_files(lines).orderBy("line_no").collect()
    assert len(raw) == 3
    assert raw[0].actual_departure_text == "null" and raw[0].actual_arrival_text is None
    assert raw[0].published_on == dt.date(2025, 2, 1)
    assert raw[1].fraction_marker is True and raw[1].justification_code is None
    assert raw[2].flight_status is None and raw[2].justification_code is None
    typed = {r.line_no: r for r in type_legs(ingest_leg_files(lines)).collect()}
    assert typed[3].actual_departure is None and typed[3].justification_code is None
    assert typed[4].sched_departure == dt.datetime(2025, 1, 10, 8, 15)
    assert typed[4].dep_delay_min == 16 and typed[4].arr_delay_min == 15  # 15 min 59 s truncates to 15
    assert typed[5].sched_departure is None and typed[5].sched_date is None
    assert typed[3].leg_hash != typed[4].leg_hash  # 0102 and 102 are different flights


def test_reconciliation_one_sided_file(spark):
    lines = lines_frame(spark, {"legs_202501_p00.csv": [leg_line(*["x"] * 12)]})
    raw = ingest_leg_files(lines).union(
        ingest_leg_files(lines_frame(spark, {"legs_202502_p00.csv": [leg_line(*["y"] * 12)]}))
    )
    r = {x.source_file: x for x in reconcile(lines, raw).collect()}
    assert r["legs_202501_p00.csv"].ok and r["legs_202501_p00.csv"].difference == 0
    assert not r["legs_202502_p00.csv"].ok and r["legs_202502_p00.csv"].physical_lines == 0


def test_header_missing_name_fails(spark):
    lines = lines_frame(spark, {"legs_202501_p00.csv": []})
    bad = lines.withColumn("line", F.when(F.col("line_no") == 2, F.regexp_replace("line", "Flight Status", "Status")).otherwise(F.col("line")))
    from legwise.sources.leg_files import ContractError

    with pytest.raises(ContractError):
        ingest_leg_files(bad)


def test_occurrence_orders_by_file_then_line(spark):
    same = leg_line("AAA", "1", "0", "N", "SBAA", "SBBB", "2025-01-31 23:00:00", "", "2025-02-01 01:00:00", "", "CANCELADO", "")
    lines = lines_frame(spark, {"legs_202502_p00.csv": [same, same], "legs_202501_p00.csv": [same]})
    t = typed_legs(ingest_leg_files(lines)).collect()
    by = {(r.source_file, r.line_no): r.occurrence for r in t}
    assert by == {("legs_202501_p00.csv", 3): 1, ("legs_202502_p00.csv", 3): 2, ("legs_202502_p00.csv", 4): 3}
    assert len({r.leg_id for r in t}) == 3 and len({r.leg_hash for r in t}) == 1


def test_ordinal_splits_hot_key_like_row_number(spark):
    rows = [("hot", f"f{f}", i) for f in range(3) for i in range(1, 40)] + [("cold", "f1", 5), ("cold", "f0", 9)]
    df = spark.createDataFrame(rows, "k string, file string, line int")
    got = ordinal_within_key(df, ["k"], ["file", "line"], [F.col("file"), F.floor(F.col("line") / 7)], "o")
    want = df.withColumn("o", F.row_number().over(Window.partitionBy("k").orderBy("file", "line")))
    assert sorted(got.collect()) == sorted(want.collect())


def typed_frame(spark, rows):
    base = {c: None for c in TYPED_LEG_COLUMNS}
    out = []
    for i, r in enumerate(rows):
        d = dict(base)
        d.update({"leg_id": f"h{i}#1", "leg_hash": f"h{i}", "occurrence": 1, "source_file": "legs_202501_p00.csv", "line_no": i + 3})
        d.update(r)
        out.append(d)
    schema = (
        "leg_id string, leg_hash string, occurrence int, carrier_icao string, flight_number string, di_code string, "
        "line_type string, origin_icao string, dest_icao string, sched_departure timestamp_ntz, actual_departure timestamp_ntz, "
        "sched_arrival timestamp_ntz, actual_arrival timestamp_ntz, sched_date date, flight_status string, "
        "justification_code string, dep_delay_min int, arr_delay_min int, recovered_min int, sched_duration_min int, "
        "actual_duration_min int, fraction_marker boolean, source_file string, line_no bigint, published_on date"
    )
    return spark.createDataFrame([tuple(d[c] for c in TYPED_LEG_COLUMNS) for d in out], schema)


def test_ghost_thresholds(spark):
    rows = []
    for flight, n, canc in (("29", 29, 29), ("30", 30, 30), ("50a", 50, 49), ("50b", 50, 48)):
        for i in range(n):
            rows.append({"carrier_icao": "AAA", "flight_number": flight, "flight_status": "CANCELADO" if i < canc else "REALIZADO"})
    g = {r.flight_number: r for r in rules.ghost_flights(typed_frame(spark, rows)).collect()}
    assert set(g) == {"30", "50a"}
    assert g["50a"].cancel_share == pytest.approx(0.98)


def test_atypical_uses_lower_median_and_strict_cut(spark):
    # four days with rates 0.1, 0.2, 0.3, 0.6: lower median 0.2, cut 0.6 (not above itself)
    rows = []
    for day, canc in ((1, 1), (2, 2), (3, 3), (4, 6)):
        for i in range(10):
            rows.append({"sched_date": dt.date(2025, 1, day), "flight_status": "CANCELADO" if i < canc else "REALIZADO"})
    d = {r.day.day: r for r in rules.atypical_days(typed_frame(spark, rows), Params(atypical_min_legs=10)).collect()}
    assert d[1].median_rate == pytest.approx(0.2)
    assert not d[4].atypical and d[4].times_median == pytest.approx(3.0)


def test_fact_rules_on_edges(spark):
    t0 = dt.datetime(2025, 1, 10, 23, 30)
    rows = [
        # on time at exactly 15 min, same airport, speed undefined
        {"di_code": "0", "origin_icao": "SBAA", "dest_icao": "SBAA", "dep_delay_min": 15, "arr_delay_min": 16,
         "recovered_min": -1, "sched_duration_min": 0, "sched_departure": t0, "sched_arrival": t0, "flight_status": "REALIZADO"},
        # DI 2: punctuality unknown; destination offset -2 crosses midnight
        {"di_code": "2", "origin_icao": "SBAA", "dest_icao": "SBFN", "dep_delay_min": 5, "arr_delay_min": 121,
         "recovered_min": 3, "sched_duration_min": 60, "sched_departure": t0, "sched_arrival": t0 + dt.timedelta(minutes=60),
         "flight_status": "CANCELADO"},
        # unknown airport: no offset, no distance
        {"di_code": "0", "origin_icao": "KXXX", "dest_icao": "SBAA", "dep_delay_min": None, "arr_delay_min": 10,
         "recovered_min": None, "sched_duration_min": 100, "sched_departure": t0, "flight_status": None},
    ]
    typed = typed_frame(spark, rows)
    airports = spark.createDataFrame(
        [("SBAA", -3, -10.0, -50.0, True), ("SBFN", -2, -10.0, -50.0 + 1.0, None)],
        "airport_icao string, utc_offset int, latitude double, longitude double, operates_at_night boolean",
    )
    ghosts = spark.createDataFrame([], "carrier_icao string, flight_number string")
    days = spark.createDataFrame([], "day date, atypical boolean")
    f = {r.leg_id: r for r in build_fact(typed, ghosts, days, airports).collect()}
    a, b, c = f["h0#1"], f["h1#1"], f["h2#1"]
    assert a.punctual_departure is True and a.punctual_arrival is False and a.delay_class == "light"
    assert a.km == 0.0 and a.planned_speed_kmh is None and a.implausible_speed is None
    assert a.local_hour_origin == 23 and a.resolved is False
    assert b.punctual_departure is None and b.delay_class == "critical" and b.resolved is False
    assert b.local_arrival == dt.datetime(2025, 1, 11, 1, 30) and b.local_hour_dest == 1
    assert b.operational_cancel is True and b.in_cancellation is True and b.scheduled is False
    assert c.km is None and c.local_departure is None and c.implausible_speed is None
    assert c.flown is None and c.operational_cancel is None and c.atypical_day is False
    assert b.dest_operates_at_night is None and a.dest_operates_at_night is True


def test_speed_bounds_are_plausible(spark):
    # 1 degree of latitude is about 111.19 km; pick durations giving 200 and 950 km/h exactly
    from legwise.functions.geo import haversine_km

    km = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("km")).first().km
    airports = spark.createDataFrame([("A", -3, 0.0, 0.0, None), ("B", -3, 1.0, 0.0, None)],
                                     "airport_icao string, utc_offset int, latitude double, longitude double, operates_at_night boolean")
    lo, hi = Params().speed_lo_kmh, Params().speed_hi_kmh
    p = Params(speed_lo_kmh=km / 60 * 60, speed_hi_kmh=km / 7 * 60)
    rows = [{"origin_icao": "A", "dest_icao": "B", "sched_duration_min": m} for m in (60, 7, 61, 6)]
    f = build_fact(typed_frame(spark, rows), spark.createDataFrame([], "carrier_icao string, flight_number string"),
                   spark.createDataFrame([], "day date, atypical boolean"), airports, p)
    got = {r.sched_duration_min: r.implausible_speed for r in f.collect()}
    assert got == {60: False, 7: False, 61: True, 6: True}
    assert (lo, hi) == (200.0, 950.0)


def test_ordinal_of_a_hot_key_is_numbered_in_bounded_pieces(spark):
    """One key holds most rows; pieces of 5,000 lines keep every window
    partition bounded and the numbering equals a global row number."""
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).otherwise(F.lit("hot")).alias("k"),
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias("file"),
        (F.col("id") * 7 % n).alias("line"),
    )
    got = ordinal_within_key(df, ["k"], ["file", "line"], [F.col("file"), F.floor(F.col("line") / 5000)], "o")
    want = df.withColumn("o", F.row_number().over(Window.partitionBy("k").orderBy("file", "line")))
    assert got.exceptAll(want).count() == 0 and got.count() == n
    sizes = df.groupBy("k", "file", F.floor(F.col("line") / 5000)).count().agg(F.max("count")).first()[0]
    assert sizes <= 5000


def test_results_do_not_depend_on_the_session_zone(spark):
    same = leg_line("AAA", "1", "0", "N", "SBAA", "SBBB", "2025-02-16 00:30:00", "2025-02-16 01:45:00",
                    "2025-02-16 03:00:00", "", "REALIZADO", "")
    lines = lines_frame(spark, {"legs_202502_p00.csv": [same]})
    from legwise.session import pin_utc

    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # had daylight saving
    try:
        pin_utc(spark)
        r = typed_legs(ingest_leg_files(lines)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.dep_delay_min == 75 and r.sched_date == dt.date(2025, 2, 16)


def test_typing_checks_count_violations(spark):
    from legwise.operators.legs import typing_checks

    rows = [
        {"leg_hash": "h", "occurrence": 1, "flight_status": "REALIZADO", "sched_duration_min": 10},
        {"leg_hash": "h", "occurrence": 1, "flight_status": "ATRASADO", "sched_duration_min": -5},
        {"leg_hash": "h", "occurrence": 2, "flight_status": None, "sched_duration_min": None},
        {"leg_hash": "g", "occurrence": 1, "flight_status": "CANCELADO", "sched_duration_min": -1},
    ]
    typed = typed_frame(spark, rows)
    c = typing_checks(typed, typed)
    assert c == {"raw_rows": 4, "typed_rows": 4, "status_outside_domain": 1, "negative_duration": 2,
                 "duplicate_leg_hash": 1, "duplicate_leg_id": 1}


def test_a_line_may_hold_very_many_quoted_pieces(spark):
    # Made-up broken line: one field of 100,000 quoted pieces among plain ones.
    piece = '"a;b"x' * 100_000
    lines = [f'1;{piece};"2";3', 'a;"b;c;d', '"a";b";"c"', "", ";"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_quoted_semicolon(F.col("line")).alias("f")).collect()}
    assert got[0] == ["1", piece, "2", "3"]
    # With an odd number of quotes, separators count from the line's end.
    assert got[1] == ['a;"b', "c", "d"]
    assert got[3] == [""] and got[4] == ["", ""]


def test_route_trend_compares_neighbouring_months_only(spark):
    rows = [("R", "A", "B", "C", "domestic", dt.date(2025, m, 1), 10, share, 50.0) for m, share in ((1, 0.5), (2, 0.75), (6, 0.25))]
    kpi = spark.createDataFrame(
        rows,
        "route string, origin_icao string, dest_icao string, carrier_icao string, scope string, month_start date, "
        "legs bigint, on_time_share double, reliability_index double",
    )
    got = {r.month_start.month: (r.previous_month, r.on_time_share_change) for r in route_reliability_trend(kpi).collect()}
    assert got == {1: (None, None), 2: (dt.date(2025, 1, 1), 0.25), 6: (None, None)}


def test_jobs_notice_a_changed_source(spark, tmp_path):
    lines = lines_frame(spark, {"legs_202501_p00.csv": [leg_line("AAA", "1", "0", "N", "SBAA", "SBBB", "", "", "", "", "CANCELADO", "")]})
    table = str(tmp_path / "leg_file_lines.parquet")
    lines.write.parquet(table)
    assert layers_for(spark, str(tmp_path)).raw_legs().count() == 1
    assert layers_for(spark, str(tmp_path)) is layers_for(spark, str(tmp_path))
    lines.withColumn("source_file", F.lit("legs_202502_p00.csv")).write.mode("append").parquet(table)
    assert layers_for(spark, str(tmp_path)).raw_legs().count() == 2


def test_fact_is_worked_out_in_methods_that_the_jvm_compiles(spark, tmp_path):
    """The JVM only interprets methods of more than 8,000 bytes, many times slower."""
    import re

    line = leg_line("AAA", "0102", "0", "N", "SBAA", "SBBB", "2025-01-10 08:15:00", "2025-01-10 08:20:00",
                    "2025-01-10 09:15:00", "2025-01-10 09:15:00", "REALIZADO", "")
    typed_legs(ingest_leg_files(lines_frame(spark, {"legs_202501_p00.csv": [line]}))).write.parquet(str(tmp_path / "typed"))
    typed = spark.read.parquet(str(tmp_path / "typed"))
    airports = spark.createDataFrame(
        [("SBAA", -3, 1.0, 2.0, True)], "airport_icao string, utc_offset int, latitude double, longitude double, operates_at_night boolean"
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact = build_fact(typed, rules.ghost_flights(typed), rules.atypical_days(typed), airports)
        code = spark._jvm.PythonSQLUtils.explainString(fact._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_fractions_of_a_second_do_not_change_the_content_hash(spark):
    end = ("2025-01-10 09:15:00", "2025-01-10 09:15:00", "REALIZADO", "")
    data = [leg_line("AAA", "0102", "0", "N", "SBAA", "SBBB", f"2025-01-10 08:15:00{f}", f"2025-01-10 08:20:07{f}", *end) for f in ("", ".25")]
    hashes = {r.leg_hash for r in type_legs(ingest_leg_files(lines_frame(spark, {"legs_202501_p00.csv": data}))).collect()}
    assert hashes == {hashlib.sha256(b"AAA|0102|0|SBAA|SBBB|2025-01-10 08:15:00|2025-01-10 08:20:07").hexdigest()}
