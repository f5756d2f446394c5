"""Registry parsing on hand-built bytes and KPI edge groups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from legwise.operators.dimensions import airport_dimension, carrier_dimension
from legwise.operators.kpis import route_month_kpi
from legwise.sources import registries

from tests.test_edges import typed_frame

AERO_HEADER = ("OACI Code;CIAD;Name;City;State;Served City;Served State;LATGEOPOINT;LONGEOPOINT;Latitude;Longitude;"
               "Altitude;Day Operation;Night Operation;Status;Registration Valid Until")
CARRIER_HEADER = '"ICAO";"IATA";"Legal Name";"Trade Name";"Service";"Tax Id";"Street";"City";"State";"Country";"Phone";"Email";"Active"'


def registry_frame(spark, files):
    rows = []
    for name, lines in files.items():
        for i, raw in enumerate(lines, start=1):
            rows.append((name, i, raw))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line_bytes binary")


def carrier_line(*fields):
    return ('"' + '";"'.join(fields) + '"').encode("utf-8")


@pytest.fixture(scope="module")
def regs(spark):
    # Registry rows below are made up for the test.
    aero = [
        b"Updated on: 2025-12-09",
        AERO_HEADER.encode(),
        "SBAA;1;Aeródromo São José;Cidade;Acre;;;-10.5;-67.8;10°30'00\"S;67°48'00\"W;150,5;H24;Sem Operação;Ativo;2030-01-01".encode("latin-1"),
        "SBBB;2;Aeródromo Ilhéus;;;Servida;Amazonas;-3,1;0;x;y;;H24;;Ativo;2030-01-01".encode("utf-8"),
        b"SBCC;3;Campo;C;Parana;;;0;0;a;b;abc;H24;H24;Ativo;2030-01-01",
        b"SBFN;4;Ilha;D;Pernambuco;;;-3.85;-32.42;a;b;10;H24;H24;Ativo;2030-01-01",
    ]
    carriers_nat = [
        b"Updated on: 2025-10-17",
        CARRIER_HEADER.encode(),
        carrier_line("AAA", "AA", "ALFA LINHAS AEREAS", "Alfa", "REGULAR", "1", "Rua", "Cidade", "SP", "BRASIL", "+0", "a@x", "SIM"),
        carrier_line("", "ZZ", "SEM CODIGO", "Sem", "CARGA", "2", "Rua", "Cidade", "SP", "BRASIL", "+0", "b@x", "SIM"),
        carrier_line("BBB", "BB", 'BETA "NOVA" AVIACAO', "Beta", "CARGA", "3", "Rua", "Cidade", "SP", "BRASIL", "+0", "c@x"),
    ]
    carriers_for = [
        b"Updated on: 2025-10-18",
        CARRIER_HEADER.encode(),
        carrier_line("CCC", "CC", "GAMMA AIR", "Gamma", "ESTRANGEIRA", "4", "St", "City", "", "PAIS", "+1", "d@x", "SIM", "EXTRA"),
    ]
    return registry_frame(spark, {"aerodromes_public.csv": aero, "carriers_national.csv": carriers_nat, "carriers_foreign.csv": carriers_for})


def test_aerodromes(spark, regs):
    a = {r.icao: r for r in registries.aerodromes(registries.aerodromes_raw(regs)).collect()}
    assert a["SBAA"].name == "Aeródromo São José" and a["SBAA"].altitude_m == 150.5
    assert a["SBAA"].latitude == -10.5 and a["SBAA"].latitude_dms == "10°30'00\"S"
    assert a["SBAA"].published_on == dt.date(2025, 12, 9)
    assert a["SBBB"].name == "Aeródromo Ilhéus".encode("utf-8").decode("latin-1")  # saved as UTF-8: stays garbled
    assert a["SBBB"].latitude is None and a["SBBB"].longitude == 0.0 and a["SBBB"].altitude_m is None
    assert a["SBCC"].altitude_m is None and a["SBCC"].latitude == 0.0


def test_carriers_and_malformed_lines(spark, regs):
    c = {(r.source_file, r.line_no): r for r in registries.carriers(regs).collect()}
    assert len(c) == 4
    assert c[("carriers_national.csv", 4)].icao is None
    beta = c[("carriers_national.csv", 5)]
    assert beta.legal_name == 'BETA "NOVA" AVIACAO' and beta.active is None
    gamma = c[("carriers_foreign.csv", 3)]
    assert gamma.registry_origin == "foreign" and gamma.active == "SIM" and gamma.state is None
    bad = {(r.source_file, r.line_no): r.fields for r in registries.malformed_carrier_lines(regs).collect()}
    assert bad == {("carriers_national.csv", 5): 12, ("carriers_foreign.csv", 3): 14}


def test_dimensions(spark, regs):
    typed = typed_frame(spark, [
        {"carrier_icao": "AAA", "origin_icao": "SBAA", "dest_icao": "SBBB"},
        {"carrier_icao": "AAA ", "origin_icao": "SBFN", "dest_icao": "KJFK"},
        {"carrier_icao": None, "origin_icao": "SBCC", "dest_icao": None},
    ])
    aero = registries.aerodromes(registries.aerodromes_raw(regs))
    d = {r.airport_icao: r for r in airport_dimension(typed, aero).collect()}
    assert set(d) == {"SBAA", "SBBB", "SBFN", "KJFK", "SBCC"}
    assert d["SBAA"].utc_offset == -5 and d["SBAA"].operates_at_night is False and d["SBAA"].served_city == "Cidade"
    assert d["SBBB"].state == "Amazonas" and d["SBBB"].utc_offset == -4 and d["SBBB"].city is None
    assert d["SBBB"].served_city == "Servida" and d["SBBB"].operates_at_night is None
    assert d["SBCC"].utc_offset == -3 and d["SBFN"].utc_offset == -2
    assert d["KJFK"].utc_offset is None and d["KJFK"].country_class == "foreign" and not d["KJFK"].in_registry
    assert d["KJFK"].airport_name == "AIRPORT NOT IN REGISTRY (KJFK)"
    c = {r.carrier_icao: r for r in carrier_dimension(typed, registries.carriers(regs)).collect()}
    assert c["AAA"].in_registry and c["AAA"].registry_origin == "national"
    assert not c["AAA "].in_registry and c["AAA "].carrier_name == "CARRIER NOT IN REGISTRY (AAA )"


def test_route_month_group_without_evaluated_arrival(spark):
    from legwise.operators.fact import build_fact

    month = dt.datetime(2025, 3, 3, 10, 0)
    rows = [{"di_code": "0", "origin_icao": "A", "dest_icao": "B", "carrier_icao": "AAA", "line_type": lt,
             "sched_departure": month, "flight_status": "CANCELADO" if i < 5 else "REALIZADO",
             "sched_duration_min": None}
            for i, lt in enumerate(["N"] * 20 + ["X"] * 20)]
    airports = spark.createDataFrame([], "airport_icao string, utc_offset int, latitude double, longitude double, operates_at_night boolean")
    fact = build_fact(typed_frame(spark, rows), spark.createDataFrame([], "carrier_icao string, flight_number string"),
                      spark.createDataFrame([], "day date, atypical boolean"), airports)
    k = {r.scope: r for r in route_month_kpi(fact).collect()}
    assert set(k) == {"domestic", None}  # unknown line type forms its own NULL scope group
    g = k["domestic"]
    assert g.legs == 20 and g.cancellations == 5 and g.on_time_share is None and g.p90_arr_delay is None
    assert g.reliability_index == pytest.approx(round(100 * (0.30 * (1 - 0.25) + 0.30), 1))
    f = fact.where(F.col("line_type") == "X").first()
    assert f.scope is None and f.nature == "mixed" and f.implausible_speed is None and f.planned_speed_kmh is None
