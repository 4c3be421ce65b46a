"""Vessel, port and berth jobs against plain versions on random rows made up for the tests."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from quaystar.functions.cleaning import conform
from quaystar.operators.sequences import with_latest, with_neighbours
from quaystar.plans import operations, voyages
from tests.conftest import sheet_rows

START = datetime(2024, 1, 28)
in_hours = lambda span: (Decimal(span // timedelta(microseconds=1)) / Decimal(3_600_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def made_rows(seed: int, n: int) -> list[dict]:
    r = random.Random(seed)
    rows = []
    for _ in range(n):
        arrival = START + timedelta(hours=r.randrange(150), minutes=r.choice([0, 0, 7]))
        stay = timedelta(hours=r.choice([-3, 0, 1, 2, 5, 16, 17, 90, 1500]), seconds=r.choice([0, 0, 1]))
        text = lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
        rows.append({
            "Call_Key": r.choice(["", *map(str, range(30))]), "IMO": r.choice(["9000001", "9000001", "9000010", "9000100", "900001", "nan"]),
            "port_name": r.choice(["P", "P", "Q", None]), "BerthID": r.choice(["B1", "B1", "b1", None]), "Arvl_Dt": r.choice([text(arrival)] * 9 + ["soon"]),
            "Dptr_Dt": text(arrival + stay), "VesselName": r.choice(["ONE", " one ", "TWO", None, "nan"]), "CountryCode": r.choice(["XA", "XA", "XA", "TOOLONG"]),
            "LOA": "100", "VesselClass": "C", "RadioCode": "R", "ShipOwner_Id": "O"})
    return rows


@pytest.fixture(scope="module")
def records(spark):
    # Many small ranges, so that neighbours stand in different ones.
    df = conform(sheet_rows(spark, made_rows(1, 250))).checkpoint()
    return df, [r.asDict() for r in df.orderBy("_seq").collect()]


@pytest.fixture(autouse=True)
def many_ranges(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_neighbours_and_latest_values_cross_ranges(spark):
    df = spark.range(0, 200, 1, 5).select((F.col("id") * 37 % 200).alias("k")).withColumn("v", F.when(F.col("k") % 50 == 10, F.col("k")))
    found = with_neighbours(df, ["k"], F.col("k")).orderBy("k").collect()
    assert [(r.before, r.after) for r in found] == [(k - 1 if k else None, k + 1 if k < 199 else None) for k in range(200)]
    assert [r.v for r in with_latest(df, ["k"], "v").orderBy("k").collect()] == [None if k < 10 else (k - 10) // 50 * 50 + 10 for k in range(200)]


def test_history_has_a_period_for_each_run_of_equal_attributes(records):
    df, rows = records
    shown = {}
    for r in rows:
        if r["IMO"] and r["Arvl_Dt"] and r["CountryCode"] == "XA":
            shown.setdefault((r["IMO"], r["Arvl_Dt"]), (r["VesselName"], r["CountryCode"]))
    periods = []
    for (imo, at), attributes in sorted(shown.items(), key=lambda x: x[0]):
        if not periods or periods[-1][0] != imo or periods[-1][2] != attributes:
            periods.append((imo, at, attributes))
    expected = set()
    for i, (imo, start, (name, country)) in enumerate(periods):
        end = periods[i + 1][1] if i + 1 < len(periods) and periods[i + 1][0] == imo else None
        calls = {r["Call_Key"] for r in rows if r["IMO"] == imo and r["Arvl_Dt"] and r["Arvl_Dt"] >= start and (end is None or r["Arvl_Dt"] < end)} - {None}
        expected.add((imo, start, end, name, country, len(calls)))
    found = voyages.vessel_periods(df).checkpoint()
    got = voyages.vessel_history(found, voyages.calls_with_vessels(df, found)).collect()
    assert len(got) == len(expected) > 20
    assert {(r.imo, r.valid_from, r.valid_to, r.vessel_name, r.country_code, r.calls) for r in got} == expected


def test_routes_join_stops_at_different_ports(records):
    df, rows = records
    stops = {}
    for r in rows:
        if None not in (r["Call_Key"], r["IMO"], r["port_name"], r["Arvl_Dt"], r["Dptr_Dt"]) and r["Dptr_Dt"] > r["Arvl_Dt"]:
            stops.setdefault(r["Call_Key"], (r["IMO"], r["Arvl_Dt"], r["Dptr_Dt"], r["Call_Key"], r["port_name"]))
    ordered = sorted(stops.values())
    expected = {(a[0], a[3], a[4], a[2], b[3], b[4], b[1], in_hours(b[1] - a[2]) if b[1] >= a[2] else None)
                for a, b in zip(ordered, ordered[1:]) if a[0] == b[0] and a[4] != b[4]}
    assert set(map(tuple, voyages.vessel_routes(df).collect())) == expected and expected


def stays_of(rows, place, who):
    out = defaultdict(set)
    for r in rows:
        if None not in (r[place], r[who], r["Arvl_Dt"], r["Dptr_Dt"]) and r["Dptr_Dt"] > r["Arvl_Dt"]:
            out[r[place]].add((r[who], r["Arvl_Dt"], r["Dptr_Dt"]))
    return out


def test_congestion_is_the_highest_number_of_vessels_at_once(records):
    df, rows = records
    expected = {}
    for port, stays in stays_of(rows, "port_name", "IMO").items():
        months = {datetime(2024, m, 1) for m in range(1, 8)}
        moments = sorted({t for _, a, b in stays for t in (a, b)} | months)
        for a, b in zip(moments, moments[1:]):
            n = len({who for who, start, end in stays if start <= a < end})
            peak = expected.get((port, a.year, a.month), (0, None, timedelta()))
            if n and n >= peak[0]:
                expected[port, a.year, a.month] = (n, peak[1], peak[2] + b - a) if n == peak[0] else (n, a, b - a)
    got = {(r.port_name, r.year, r.month): (r.peak_vessels, r.peak_from, r.peak_hours) for r in voyages.port_congestion(df).collect()}
    assert got == {k: (n, at, in_hours(span)) for k, (n, at, span) in expected.items()}


def test_conflicts_are_pairs_of_calls_at_one_berth(records):
    df, rows = records
    expected = {}
    for berth, stays in stays_of(rows, "BerthID", "Call_Key").items():
        moments = sorted({t for _, a, b in stays for t in (a, b)})
        for a, b in zip(moments, moments[1:]):
            there = sorted({who for who, start, end in stays if start <= a < end})
            for i, one in enumerate(there):
                for other in there[i + 1:]:
                    first, span = expected.get((berth, one, other), (a, timedelta()))
                    expected[berth, one, other] = (first, span + b - a)
    got = voyages.berth_conflicts(df).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (at, in_hours(span)) for k, (at, span) in expected.items()}


def test_mistyped_numbers_share_a_name(spark):
    names = {"9000001": "ONE", "9000010": " one", "9000011": "One ", "900001": "ONE", "8000001": "TWO", "9000100": "ONE", "19000001": "nan", "9000021": "oNe"}
    rows = [{"IMO": imo, "VesselName": name, "Call_Key": str(10 * i + k)} for i, (imo, name) in enumerate(names.items()) for k in range(1 + (i == 2))]
    got = {tuple(r) for r in voyages.same_vessel_candidates(conform(sheet_rows(spark, rows + rows))).collect()}
    # Swapped, replaced, missing and added characters; 9000100 differs from 9000001 in more than that.
    assert got == {("9000001", "9000010", 1, 1), ("9000011", "9000001", 2, 1), ("9000001", "9000021", 1, 1), ("9000001", "900001", 1, 1), ("900001", "9000010", 1, 1),
                   ("9000011", "900001", 2, 1), ("9000011", "9000010", 2, 1), ("9000011", "9000021", 2, 1), ("9000010", "9000100", 1, 1), ("900001", "9000021", 1, 1)}


def test_outliers_are_judged_by_the_medians_of_their_berth(spark):
    r = random.Random(2)
    facts = [(i, r.choice([1, 2, 3, 4, None]), None if i % 17 == 0 else Decimal(r.choice([1, 2, 3, 400, -77])) + Decimal(r.randrange(9999)) / 10000) for i in range(200)]
    facts += [(200 + i, 5, Decimal(i == 3)) for i in range(6)]
    tables = {"fact_port_operations": spark.createDataFrame(facts, "fact_key long, berth_key long, delay_weight decimal(10,4)"),
              "dim_berth": spark.createDataFrame([(i, f"B{i}") for i in (1, 2, 3, 5)], "berth_key long, berth_id string")}
    expected = set()
    for berth in (1, 2, 3, 5):
        own = [(k, w) for k, b, w in facts if b == berth and w is not None]
        middle = median(w for _, w in own)
        spread = median(abs(w - middle) for _, w in own)
        expected |= {(k, f"B{berth}", w, middle, spread) for k, w in own if abs(w - middle) > 3 * Decimal("1.4826") * spread}
    got = set(map(tuple, operations.delay_outliers(tables).collect()))
    assert got == expected and any(row[0] == 203 for row in got)
