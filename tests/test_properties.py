"""Laws of the flow queries: repeats and reordering change nothing, filters never add people,
totals agree, and every cube slice equals the direct query."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from odflow.operators import flows as fl
from odflow.operators import prepare as pr
from odflow.operators.cube import cube_slice, flow_cube
from odflow.query import FlowQuery
from odflow.sources.tables import load

from .fixtures import as_dict, mapping, survey

STATES = ["A", "B", "C", ""]
row = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 3)),
    st.sampled_from(["Emigrated", "Immigrated", "emigrated", None, "Deceased"]),
    st.just(1),
    st.sampled_from(STATES),
    st.sampled_from(["a1", "a2", "zz"]),
    st.one_of(st.none(), st.sampled_from(STATES)),
    st.one_of(st.none(), st.sampled_from(["A1", "B1"])),
    st.sampled_from(["Work", "Study", None, ""]),
    st.sampled_from(["K1", "K2", None]),
    st.sampled_from(["J1", "J2", None]),
    st.sampled_from(["X", "Y", "nan"]),
    st.sampled_from(["Jan 2022", "Feb 2023", "Sept 2024", None]),
)


def brute_state_flows(rows, direction):
    seen = {}
    for r in rows:
        if r[2] != direction:
            continue
        o, d = (r[4], r[6]) if direction == "Emigrated" else (r[6], r[4])
        if o is None or d is None:
            continue
        pid = f"{'nan' if r[0] is None else r[0]}_{'nan' if r[1] is None else r[1]}"
        seen.setdefault((o, d), set()).add(pid)
    return {k: len(v) for k, v in seen.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_state_flows_match_brute_force_and_ignore_repeats(spark, rows):
    df = survey(spark, rows)
    for direction in ("Emigrated", "Immigrated"):
        expected = brute_state_flows(rows, direction)
        assert as_dict(fl.state_flows(df, direction)) == expected
        doubled = df.unionByName(df).repartition(3)
        assert as_dict(fl.state_flows(doubled, direction)) == expected


def test_filters_never_add_people(spark, data_root):
    prepared = pr.prepare_survey(
        load(spark, f"{data_root}/sf0.001", "migration_records"), load(spark, f"{data_root}/sf0.001", "district_crosswalk")
    )
    base = as_dict(fl.count_flows(pr.select_moves(prepared, FlowQuery())))
    narrow = as_dict(fl.count_flows(pr.select_moves(prepared, FlowQuery(breakdown="caste_category", breakdown_value="General", reason="Employment"))))
    for k, v in narrow.items():
        assert v <= base[k]


def test_inflow_and_outflow_totals_agree_with_totals(spark, data_root):
    flows = fl.state_flows(load(spark, f"{data_root}/odd", "migration_records"), "Emigrated")
    total = fl.flow_totals(flows).first().total_migrants
    assert fl.inflows(flows).agg(F.sum("total_migrants")).first()[0] == total
    assert fl.outflows(flows).agg(F.sum("total_migrants")).first()[0] == total


@pytest.mark.parametrize(
    "query,g,labels",
    [
        (FlowQuery("Emigrated", "state"), 0, {}),
        (FlowQuery("Immigrated", "district", "caste_category", "General"), 1, {"caste_category": "General"}),
        (FlowQuery("Emigrated", "district", "religion", "Surya Dharma", None, "Employment"), 9,
         {"religion": "Surya Dharma", "reason": "Employment"}),
        (FlowQuery("Emigrated", "state", "overall", None, "Godur"), 3, {"caste": "Godur"}),
    ],
)
def test_cube_slices_equal_direct_queries(spark, data_root, query, g, labels):
    root = f"{data_root}/odd"
    prepared = pr.prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    cube = flow_cube(prepared)
    keys = fl.flow_keys(query.level)
    got = as_dict(cube_slice(cube, query.direction, query.level, g, **labels).select(*keys, "count"))
    direct = as_dict(fl.count_flows(pr.select_moves(prepared, query), query.level))
    assert got == direct


def test_district_flows_can_exceed_or_miss_state_totals(spark):
    rows = [(1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022")]
    prepared = pr.prepare_survey(survey(spark, rows), mapping(spark, [(1, "a1", "A1"), (1, "a1", "A1b")]))
    assert sum(as_dict(fl.district_flows(prepared)).values()) == 2
    assert sum(as_dict(fl.state_flows(survey(spark, rows), "Emigrated")).values()) == 1


def test_estimates_stay_within_five_percent_or_one(spark, data_root):
    for folder in ("odd", "sf0.01"):
        survey = load(spark, f"{data_root}/{folder}", "migration_records")
        exact = as_dict(fl.state_flows(survey, "Emigrated"))
        approx = as_dict(fl.approx_state_flows(survey, "Emigrated"), "count_estimate")
        assert set(exact) == set(approx)
        for k, n in exact.items():
            assert abs(approx[k] - n) <= max(1.0, 0.05 * n), k


def test_hot_pair_and_hot_copies_give_exact_counts(spark):
    # Made-up rows: one pair holds a third of the rows, one exact copy group another third.
    hot = [(i, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022") for i in range(300)]
    copies = [(999, 1, "Emigrated", 1, "A", "a1", "C", "C1", "Work", "K1", "J1", "X", "Jan 2022")] * 300
    rest = [(1000 + i, 2, "Emigrated", 1, "A", "a2", "D" if i % 2 else "A", "A1", "Study", "K2", "J2", "Y", "Feb 2022")
            for i in range(300)]
    df = survey(spark, hot + copies + rest).repartition(7)
    got = as_dict(fl.state_flows(df, "Emigrated"))
    assert got == {("A", "B"): 300, ("A", "C"): 1, ("A", "D"): 150, ("A", "A"): 150}
    prepared = pr.prepare_survey(df, mapping(spark))
    cube = flow_cube(prepared)
    total = as_dict(cube_slice(cube, "Emigrated", "state", 0).select("origin", "destination", "count"))
    assert total == got
