"""End-to-end properties of the pipeline on the small sample folder."""

import json
import math

import pytest
from pyspark.sql import functions as F

from legwise.plans import queries as Q
from legwise.plans.incremental import load_in_batches, file_names
from legwise.plans.layers import layers_for
from legwise.session import join_path, new_run_folder
from legwise.sources.tables import LEG_LINES, read_table


def test_row_counts_are_preserved(spark, sf0001):
    L = layers_for(spark, sf0001)
    n = L.raw_legs().count()
    assert L.typed_legs().count() == n == L.fact().count() == L.wide().count()
    assert L.typed_legs().select("leg_id").distinct().count() == n


def test_contract_report_passes_fatal_contracts(spark, sf0001):
    r = {x.contract: x for x in Q.data_contract_report(spark, sf0001).collect()}
    assert len(r) == 13
    assert all(x.status == "PASS" for x in r.values() if x.fatal)
    assert r["leg_hash_unique"].fatal is False and r["codes_in_reference"].fatal is False


def test_batch_upsert_equals_full_typing_and_is_idempotent(spark, sf0001):
    lines = read_table(spark, sf0001, LEG_LINES)
    names = file_names(lines)
    root = new_run_folder(spark, "test-upsert")
    # Files arrive out of name order, one batch is applied twice.
    batches = [names[5:8], names[:3], names[3:5], names[8:], names[8:]]
    table = load_in_batches(spark, lines, batches, join_path(root, "store"), join_path(root, "staging"))
    cols = ["leg_id", "leg_hash", "occurrence", "source_file", "line_no", "dep_delay_min", "published_on"]
    full = Q.leg_typing_and_key(spark, sf0001).select(*cols)
    got = table.select(*cols)
    assert got.count() == full.count()
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_approximate_quantiles_within_rank_error(spark, sf001):
    L = layers_for(spark, sf001)
    approx = Q.route_delay_quantiles_approx(spark, sf001)
    from legwise.operators.kpis import ROUTE_MONTH_KEYS, route_month_population

    values = route_month_population(L.fact()).where(F.col("arr_delay_min").isNotNull()).groupBy(*ROUTE_MONTH_KEYS).agg(
        F.collect_list("arr_delay_min").alias("v")
    )
    keys = ["route", "carrier_icao", "month_start", "scope"]
    j = approx.join(values, [approx[k].eqNullSafe(values[k]) for k in keys], "left").collect()
    assert j
    for r in j:
        v = sorted(r.v or [])
        assert r.evaluated == len(v)
        for p, got in ((0.5, r.p50_approx), (0.9, r.p90_approx)):
            if not v:
                assert got is None
                continue
            n = len(v)
            need = math.ceil(p * n)
            assert got in v
            assert sum(1 for x in v if x < got) <= need + 0.01 * n
            assert sum(1 for x in v if x <= got) >= need - 0.01 * n


def test_report_bundle_sections(spark, sf0001):
    b = {r.section: r for r in Q.report_bundle(spark, sf0001).collect()}
    assert set(b) == {"rules", "summary", "hourly", "heatmap", "carriers", "monthly", "routes", "airports", "days", "ghosts"}
    assert b["summary"].rows == 1


def test_full_refresh_twice_gives_the_same_tables(spark, sf0001, tmp_path):
    from legwise.plans.refresh import STAGES, full_refresh

    first, _, report = full_refresh(spark, sf0001, warehouse=str(tmp_path / "wh"))
    second, exported, _ = full_refresh(spark, sf0001, warehouse=str(tmp_path / "wh"))
    a = {r.table_name: r.rows for r in first.collect()}
    b = {r.table_name: r.rows for r in second.collect()}
    assert a == b and len(a) == len(STAGES) == 15
    assert spark.table("legwise_gold.flight_fact").count() == a["flight_fact"]
    assert spark.table("legwise_raw.raw_legs").count() == a["raw_legs"]
    assert exported.count() == 7
    assert all(r.status == "PASS" for r in report.collect() if r.fatal)


def test_bundle_payload_round_trips(spark, sf0001):

    from legwise.operators import reports

    L = layers_for(spark, sf0001)
    b = {r.section: r for r in Q.report_bundle(spark, sf0001).collect()}
    hourly = json.loads(b["hourly"].payload)
    want = [r.asDict() for r in reports.hourly_punctuality_weighted(L.airport_hour_kpi()).orderBy("hour_brt").collect()]
    assert [h["hour_brt"] for h in hourly] == [w["hour_brt"] for w in want]
    assert [h["legs"] for h in hourly] == [w["legs"] for w in want]
    assert json.loads(b["rules"].payload)["punctuality_limit_min"] == 15


def test_wide_table_resolves_names(spark, sf0001):
    L = layers_for(spark, sf0001)
    wide = Q.wide_flight_table(spark, sf0001)
    L.fact().createOrReplaceTempView("f")
    L.airport_dim().createOrReplaceTempView("a")
    L.carrier_dim().createOrReplaceTempView("c")
    L.operation_codes().createOrReplaceTempView("o")
    want = spark.sql("""
        SELECT f.leg_id, c.carrier_name, oa.airport_name AS origin_airport_name, da.utc_offset AS dest_utc_offset,
               od.description AS di_description, ol.description AS line_type_description
        FROM f LEFT JOIN c ON c.carrier_icao = f.carrier_icao
        LEFT JOIN a oa ON oa.airport_icao = f.origin_icao LEFT JOIN a da ON da.airport_icao = f.dest_icao
        LEFT JOIN o od ON od.domain = 'codigo_di' AND od.code = f.di_code
        LEFT JOIN o ol ON ol.domain = 'codigo_tipo_linha' AND ol.code = f.line_type
    """)
    got = wide.select(*want.columns)
    assert got.count() == want.count() == L.fact().count()
    assert got.exceptAll(want).count() == 0


def test_contract_report_on_broken_input(spark, tmp_path, sf0001):
    """A leg file whose header lacks a name: the pipeline stops, the report
    lists the failure and raises only when asked."""
    import shutil

    from legwise.operators.contracts import raise_if_failed
    from legwise.sources.leg_files import ContractError

    src = tmp_path / "src"
    src.mkdir()
    for t in ("registry_lines", "operation_codes", "agent_requests", "service_keys"):
        shutil.copy(f"{sf0001}/{t}.parquet", src / f"{t}.parquet")
    lines = spark.read.parquet(f"{sf0001}/leg_file_lines.parquet")
    first = sorted(r[0] for r in lines.select("source_file").distinct().collect())[0]
    broken = lines.withColumn(
        "line",
        F.when((F.col("source_file") == first) & (F.col("line_no") == 2), F.regexp_replace("line", '"Flight Status";', ""))
        .otherwise(F.col("line")),
    )
    broken.write.parquet(str(src / "leg_file_lines.parquet"))
    with pytest.raises(ContractError):
        Q.leg_file_ingest(spark, str(src)).count()
    with pytest.raises(ContractError):
        Q.flight_fact(spark, str(src))
    report = Q.data_contract_report(spark, str(src))
    r = {x.contract: x for x in report.collect()}
    assert r["required_columns"].value == 1 and r["required_columns"].status == "FAIL"
    with pytest.raises(ContractError):
        raise_if_failed(report)


def test_threshold_override(spark, sf001):
    from legwise.config import Params

    default = Q.atypical_days(spark, sf001).count()
    with Q.using(Params(atypical_min_legs=40)):
        lowered = Q.atypical_days(spark, sf001).count()
    assert default == 0 and lowered > 300
    assert Q.atypical_days(spark, sf001).count() == 0


def test_the_bundle_is_one_json_document(spark, sf0001, tmp_path):
    from legwise.plans.bundle import report_bundle, sections
    from legwise.plans.layers import layers_for

    layers = layers_for(spark, sf0001)
    rows = report_bundle(spark, layers, str(tmp_path / "bundle")).collect()
    (part,) = (tmp_path / "bundle" / "document").glob("part-*")
    bundle = json.loads(part.read_text())
    assert set(bundle) == {"rules", "generated_at", *sections(layers)}
    assert all(json.loads(r.payload) == bundle[r.section] for r in rows)

