"""Connections and refiled legs, on hand-made legs and against all pairs."""

import datetime as dt
import random

from legwise.operators.connections import missed_connections
from legwise.operators.refiled import refiled_leg_originals

LEG = (
    "carrier_icao string, origin_icao string, dest_icao string, sched_departure timestamp_ntz, actual_departure timestamp_ntz, "
    "sched_arrival timestamp_ntz, actual_arrival timestamp_ntz, in_punctuality boolean"
)
START = dt.datetime(2025, 1, 31, 20, 0)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_connections_are_those_of_all_pairs(spark):
    pick = random.Random(4)
    legs = []
    for _ in range(600):
        start = pick.randrange(0, 2000, 5)
        late = lambda: pick.choice([None, 0, 0, 10, 50, 400])
        out, back = late(), late()
        times = [start, None if out is None else start + out, start + 60, None if back is None else start + 60 + back]
        places = [pick.choice(["AA", "BB", "CC", "HH", "HH", "HH", None]) for _ in range(2)]
        legs.append((pick.choice(["X", "X", "Y", None]), *places, *[at(None if pick.random() < 0.02 else t) for t in times], pick.random() < 0.9))
    want = {}
    for carrier, origin, dest, _, _, planned, real, counts in legs:
        for other, start, goes, leaves, left, _, _, also in legs:
            if not (counts and also) or None in (carrier, origin, dest, planned, real, goes, leaves, left):
                continue
            if carrier == other and dest == start and goes != origin and 45 <= (leaves - planned).total_seconds() / 60 <= 240:
                found = want.setdefault((dest, carrier), [0, 0])
                found[0] += 1
                found[1] += left < real + dt.timedelta(minutes=45)
    got = {(r.airport_icao, r.carrier_icao): [r.connections, r.missed] for r in missed_connections(spark.createDataFrame(legs, LEG)).collect()}
    assert got == want and sum(m for _, m in want.values()) > 0


def test_originals_of_refiled_legs(spark):
    leg = lambda i, di, file, carrier="X", actual=0, planned=0: (i, carrier, "0102", di, "AA", "BB", at(planned), at(actual), file)
    rows = [
        leg("d1", "D", "f1"), leg("b", "0", "f1"), leg("a", "2", "f2"), leg("n", None, "f1"),
        # The planned time stands in for an unknown departure.
        leg("d2", "D", "f1", "Y", None, 30), leg("c", "0", "f2", "Y", 30, 99),
        leg("d3", "D", "f1", None), leg("e", "0", "f1", None), leg("d4", "D", "f1", "Z"), leg("d5", "D", "f2", "Z"),
    ]
    schema = (
        "leg_id string, carrier_icao string, flight_number string, di_code string, origin_icao string, dest_icao string, "
        "sched_departure timestamp_ntz, actual_departure timestamp_ntz, source_file string"
    )
    got = {r.leg_id: (r.originals, r.original_leg_id, r.other_file) for r in refiled_leg_originals(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"d1": (2, "a", False), "d2": (1, "c", True), "d3": (0, None, None), "d4": (0, None, None), "d5": (0, None, None)}
