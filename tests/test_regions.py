"""Migration regions step by step, and the gravity model against NumPy. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from odflow.operators.regions import expected_flows, migration_regions
from odflow.schema import CROSSWALK_SCHEMA, STANDARD_DISTRICTS_SCHEMA, STATE_POINTS_SCHEMA, SURVEY_SCHEMA


def survey_of(spark, moves):
    """A row per household, which moves from a state and district to another."""
    rows = [
        dict(hh_id=h, mem_id=1, mem_status="Emigrated", state_code=1, state=a, district=b, emigrated_immigrated_state=c, emigrated_immigrated_district=d)
        for h, (a, b, c, d) in enumerate(moves)
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in SURVEY_SCHEMA.names) for r in rows], SURVEY_SCHEMA)


@pytest.mark.parametrize("seed", range(2))
def test_regions_match_single_steps(spark, seed):
    rng = random.Random(seed)
    codes = range(1, 41)
    # A long chain of growing inflows, and random small flows with many ties.
    moves = [(i, i + 1) for i in range(1, 15) for _ in range(i + 3)] if seed == 0 else []
    moves += [(rng.choice(codes), rng.choice(codes)) for _ in range(0 if seed == 0 else 90)]
    flows = Counter((a, b) for a, b in moves if a != b)
    inflow = {c: sum(n for (_, b), n in flows.items() if b == c) for c in codes}
    follows = {}
    for c in codes:
        out = [(n, inflow[b], -b) for (a, b), n in flows.items() if a == c]
        follows[c] = -max(out)[2] if out and max(out)[1] > inflow[c] else None
    expected = set()
    for c in codes:
        centre, steps = c, 0
        while follows[centre]:
            centre, steps = follows[centre], steps + 1
        expected.add((c, inflow[c], follows[c], centre, steps))
    districts = spark.createDataFrame([(c, 1, "A", f"D{c}") for c in codes], STANDARD_DISTRICTS_SCHEMA)
    spelled = spark.createDataFrame([(1, f"d{c}", f"D{c}") for c in codes] + [(None, None, None), (1, "d1", "D1")], CROSSWALK_SCHEMA)
    survey = survey_of(spark, [("A", f"d{a}", "A", f"d{b}") for a, b in moves] + [("A", "d1", "A", None), ("A", "?", "A", "d2")])
    assert set(map(tuple, migration_regions(survey, spelled, districts).collect())) == expected
    assert max(steps for *_, steps in expected) > (10 if seed == 0 else 1)


PLACES = {"A": (0.0, 0.0), "B": (3.0, 4.0), "C": (10.0, 1.0), "D": (2.0, 9.0), "E": (7.0, 7.0)}


@pytest.mark.parametrize("states", ["ABCDE", "AB"])
def test_expected_flows_match_least_squares(spark, states):
    rng = random.Random(5)
    moves = [(a, "x", b, "y") for a in states for b in states for _ in range(rng.randint(1, 9))]
    residents = Counter(a for a, *_ in moves)
    flows = {p: n for p, n in Counter((a, b) for a, _, b, _ in moves).items() if p[0] != p[1]}
    survey = survey_of(spark, moves + [("A", "x", "Unknown", "y"), ("A", "x", None, None)])
    residents["A"] += 2
    points = spark.createDataFrame([(s, *at) for s, at in PLACES.items()] + [("A", 0.0, 0.0)], STATE_POINTS_SCHEMA)
    found = {(r.origin, r.destination): r for r in expected_flows(survey, points).collect()}
    far = {(a, b): float(np.hypot(*np.subtract(PLACES[a], PLACES[b]))) for a, b in flows}
    known = np.array([[1, np.log(residents[a]), np.log(residents[b]), np.log(far[a, b])] for a, b in flows])
    fitted = np.exp(known @ np.linalg.lstsq(known, np.log(list(flows.values())), rcond=None)[0])
    assert set(found) == set(flows)
    for (pair, n), fit in zip(flows.items(), fitted, strict=True):
        assert (found[pair]["count"], found[pair].distance) == (n, pytest.approx(far[pair]))
        assert found[pair].expected == pytest.approx(fit) and found[pair].ratio == pytest.approx(n / fit)


def test_no_flows(spark):
    points = spark.createDataFrame([("A", 0.0, 0.0)], STATE_POINTS_SCHEMA)
    assert expected_flows(survey_of(spark, [("A", "x", "B", "y")]), points).count() == 0
