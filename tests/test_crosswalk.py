"""Fuzzy district matching against a brute-force Python version of the same rule."""

from __future__ import annotations

import unicodedata

import pytest

from odflow.operators.crosswalk import build_crosswalk
from odflow.sources.tables import load


def normal_form(name: str) -> str:
    return "".join(ch for ch in name.lower() if unicodedata.category(ch)[0] in "LN")


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(spellings, standard, threshold=0.7):
    out = {}
    by_state = {}
    for code, name in standard:
        by_state.setdefault(code, []).append(name)
    for code, district in spellings:
        cands = by_state.get(code, [])
        if not cands:
            out[(code, district)] = (None, None)
            continue
        a = normal_form(district)
        scored = []
        for name in cands:
            b = normal_form(name)
            m = max(len(a), len(b))
            scored.append((0.0 if m == 0 else 1 - edit_distance(a, b) / m, name))
        best = max(s for s, _ in scored)
        name = min(n for s, n in scored if s == best)
        out[(code, district)] = (name if best >= threshold else None, best)
    return out


def test_matches_brute_force_on_stored_spellings(spark, data_root):
    root = f"{data_root}/odd"
    survey = load(spark, root, "migration_records")
    standard = load(spark, root, "standard_districts")
    got = {(r.state_code, r.district): (r.matched_district, r.score) for r in build_crosswalk(survey, standard).collect()}
    spellings = [(r.state_code, r.district) for r in survey.select("state_code", "district").distinct().collect()]
    expected = brute_force(spellings, [(r.state_code, r.district_name) for r in standard.collect()])
    assert set(got) == set(expected)
    for key, (name, score) in expected.items():
        g_name, g_score = got[key]
        assert g_name == name, key
        assert (g_score is None and score is None) or g_score == pytest.approx(score), key


def test_case_space_and_marks_do_not_matter(spark):
    # Made-up names for the test; the second spelling uses a combining macron.
    survey = spark.createDataFrame(
        [(1, "NORTH  FIELD"), (1, "Northfie-ld"), (1, "Soūthgate"), (2, "Nowhere"), (3, "Lone")],
        "state_code bigint, district string",
    )
    standard = spark.createDataFrame(
        [(10, 1, "S1", "Northfield"), (11, 1, "S1", "Southgate"), (12, 2, "S2", "Elsewhere")],
        "district_code bigint, state_code bigint, state_name string, district_name string",
    )
    got = {r.district: (r.matched_district, r.score) for r in build_crosswalk(survey, standard).collect()}
    assert got["NORTH  FIELD"] == ("Northfield", 1.0)
    assert got["Northfie-ld"] == ("Northfield", 1.0)
    assert got["Soūthgate"] == ("Southgate", 1.0)
    assert got["Nowhere"][0] is None and got["Nowhere"][1] < 0.7
    assert got["Lone"] == (None, None)
