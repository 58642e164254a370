"""Flows, places, labels and options of a hand-checked eleven-row survey and its variants."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from odflow.operators import flows as fl
from odflow.operators import options as op
from odflow.operators import periods as pe
from odflow.operators import places as pl
from odflow.operators import prepare as pr
from odflow.plans.flow_map import flow_map
from odflow.query import FlowQuery

from .fixtures import as_dict, mapping, state_points, survey


@pytest.fixture()
def hand(spark):
    return survey(spark)


@pytest.fixture()
def prepared(spark, hand):
    return pr.prepare_survey(hand, mapping(spark))


def test_keep_migrants_keeps_ten_rows(hand):
    assert pr.keep_migrants(hand).count() == 10


def test_state_flows_of_emigrants(hand):
    got = as_dict(fl.state_flows(hand, "Emigrated"))
    assert got == {("A", "A"): 3, ("A", "B"): 2, ("A", "C"): 1, ("B", "Z"): 1}


def test_state_flows_of_immigrants(hand):
    assert as_dict(fl.state_flows(hand, "Immigrated")) == {("A", "B"): 1}


def test_both_directions_in_one_pass(hand):
    got = as_dict(fl.state_flows(hand))
    assert got[("Immigrated", "A", "B")] == 1
    assert got[("Emigrated", "A", "A")] == 3
    assert len(got) == 5


def test_reason_filter(prepared):
    moves = pr.select_moves(prepared, FlowQuery(reason="Work"))
    assert as_dict(fl.count_flows(moves)) == {("A", "B"): 2, ("B", "Z"): 1}


def test_totals_count_a_person_once_per_flow(hand):
    row = fl.flow_totals(fl.state_flows(hand, "Emigrated")).first()
    assert (row.total_migrants, row.num_flows) == (7, 4)


def test_totals_of_no_flows_are_zero(prepared):
    moves = pr.select_moves(prepared, FlowQuery(reason="No such reason"))
    row = fl.flow_totals(fl.count_flows(moves)).first()
    assert (row.total_migrants, row.num_flows) == (0, 0)


def test_district_flows(prepared):
    got = as_dict(fl.district_flows(prepared))
    assert got == {
        ("A1", "A", "A2", "A"): 1,
        ("A1", "A", "B1", "B"): 1,
        ("A1", "A", "C1", "C"): 1,
        ("A2", "A", "A1", "A"): 1,
        ("A2", "A", "A2", "A"): 1,
        ("B1", "B", "Z1", "Z"): 1,
    }


def test_edges(spark, hand):
    edges = pl.flow_edges(fl.state_flows(hand, "Emigrated"), state_points(spark)).collect()
    by_pair = {(e.origin, e.destination): e for e in edges}
    assert set(by_pair) == {("A", "B"), ("A", "C")}
    ab, ac = by_pair[("A", "B")], by_pair[("A", "C")]
    assert ab.width == pytest.approx(6.339850, abs=1e-6)
    assert (ab.arrow_lat, ab.arrow_lon) == pytest.approx((18.0, 78.0))
    assert ab.arrow_size == pytest.approx(9.509775, abs=1e-6)
    assert ab.arrow_angle == pytest.approx(45.0)
    assert ac.width == pytest.approx(4.0)
    assert (ac.arrow_lat, ac.arrow_lon) == pytest.approx((10.0, 62.0))
    assert ac.arrow_size == pytest.approx(6.0)
    assert ac.arrow_angle == pytest.approx(-90.0)


def test_width_floor(spark):
    flows = spark.createDataFrame([("P", "Q", 1), ("Q", "P", 100_000)], "origin string, destination string, count bigint")
    pts = state_points(spark, [("P", 1.0, 1.0), ("Q", 2.0, 2.0)])
    small = [e for e in pl.flow_edges(flows, pts).collect() if e["count"] == 1][0]
    assert small.width == pytest.approx(0.5)
    assert small.arrow_size == pytest.approx(4.0)


def test_profiles(spark, hand):
    prof = pl.place_profiles(fl.state_flows(hand, "Emigrated"), state_points(spark))
    got = {r.place: (r.in_total, r.out_total) for r in prof.collect()}
    assert got == {"A": (3, 6), "B": (2, 1), "C": (1, None)}


def test_place_label(spark, hand):
    prof = pl.with_place_label(pl.place_profiles(fl.state_flows(hand, "Emigrated"), state_points(spark)))
    label = {r.place: r.label for r in prof.collect()}["B"]
    assert label == (
        "<b>B</b><br><br><b>Inflows:</b> 2 migrants<br>From A: 2<br><br>"
        "<b>Outflows:</b> 1 migrants<br>To Z: 1"
    )


def test_partners_sort_by_code_point_of_the_name(spark):
    flows = spark.createDataFrame(
        [("N_10", "D", 5), ("N_1", "D", 1200), ("N_2", "D", 3)], "origin string, destination string, count bigint"
    )
    row = fl.inflows(flows).first()
    assert [p.name for p in row.origins] == ["N_1", "N_10", "N_2"]
    assert row.total_migrants == 1208


def test_options(prepared):
    rel = op.breakdown_options(prepared, FlowQuery(breakdown="religion"))
    assert [r.value for r in rel.orderBy("position").collect()] == ["X", "Y"]
    castes = op.caste_options(prepared, FlowQuery(breakdown="caste_category", breakdown_value="K1"))
    assert [r.value for r in castes.orderBy("position").collect()] == ["J1", "J3"]
    reasons = op.reason_options(prepared, FlowQuery(breakdown="caste_category", breakdown_value="K2"))
    assert [r.value for r in reasons.orderBy("position").collect()] == ["Marriage", "Work"]
    assert op.caste_options(prepared, FlowQuery(breakdown="religion", breakdown_value="X")).count() == 0


def test_month_filters_agree(hand):
    by_label = pe.filter_months(hand, 2022, 2024)
    by_date = pe.filter_date_range(hand, date(2022, 1, 1), date(2024, 12, 31))
    assert by_label.count() == by_date.count() == 9
    report = pe.retention_report(hand, F.col("month_slot").isin([f"{m} {y}" for y in (2022, 2023, 2024) for m in
                                                                   ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul",
                                                                    "Aug", "Sep", "Oct", "Nov", "Dec")])).first()
    assert (report.rows_before, report.rows_kept, report.rows_removed) == (11, 9, 2)
    assert report.pct_removed == pytest.approx(18.18, abs=0.01)


def test_period_coverage(hand):
    cov = pe.period_coverage(pe.filter_months(hand, 2022, 2024)).first()
    assert (cov.first_month, cov.last_month, cov.n_months) == ("Jan 2022", "Dec 2024", 5)
    assert (cov.text_first, cov.text_last) == ("Apr 2022", "Sep 2023")


def test_person_id_keeps_parts_apart_and_survives_nulls(spark):
    rows = [
        (1, 11, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
        (11, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
        (12, None, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
        (12, None, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Feb 2022"),
    ]
    ids = {r.unique_id for r in pr.with_person_id(survey(spark, rows)).collect()}
    assert ids == {"1_11", "11_1", "12_nan"}
    assert as_dict(fl.state_flows(survey(spark, rows), "Emigrated")) == {("A", "B"): 3}


def test_crosswalk_null_keys_match_and_repeats_multiply(spark):
    rows = [(1, 1, "Emigrated", None, "A", None, "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
            (2, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022")]
    cw = mapping(spark, [(None, None, "NULLED"), (1, "a1", "A1"), (1, "a1", "A1 bis")])
    out = pr.harmonize_districts(survey(spark, rows), cw)
    got = sorted((r.hh_id, r.matched_district) for r in out.collect())
    assert got == [(1, "NULLED"), (2, "A1"), (2, "A1 bis")]
    prepared = pr.prepare_survey(survey(spark, rows), cw)
    assert sum(as_dict(fl.state_flows(survey(spark, rows), "Emigrated")).values()) == 2
    assert len(as_dict(fl.district_flows(prepared))) == 3


def test_empty_filter_value_means_no_filter(prepared):
    a = as_dict(fl.count_flows(pr.select_moves(prepared, FlowQuery(breakdown="religion", breakdown_value=""))))
    b = as_dict(fl.count_flows(pr.select_moves(prepared, FlowQuery())))
    assert a == b


def test_unknown_parameters_raise():
    with pytest.raises(ValueError):
        FlowQuery(direction="Moved")
    with pytest.raises(ValueError):
        FlowQuery(level="county")
    with pytest.raises(ValueError):
        FlowQuery(breakdown="age")


def test_self_loop_is_equal_points_and_zero_point_is_valid(spark):
    flows = spark.createDataFrame(
        [("P", "Q", 4), ("P", "R", 2), ("P", "S", 1)], "origin string, destination string, count bigint"
    )
    pts = state_points(spark, [("P", 0.0, 0.0), ("Q", 0.0, 0.0), ("R", 1.0, 1.0), ("S", 5.0, 5.0), ("S", 6.0, 6.0)])
    edges = {(e.origin, e.destination): e for e in pl.flow_edges(flows, pts).collect()}
    assert set(edges) == {("P", "R")}
    # The width scale is the largest flow, even though that flow is not drawn.
    assert edges[("P", "R")].width == pytest.approx(8 * math.log(3) / math.log(5))


def test_conflicting_points_are_unlocated(spark):
    pts = state_points(spark, [("P", 1.0, 1.0), ("P", 1.0, 1.0), ("Q", 2.0, 2.0), ("Q", 3.0, 3.0)])
    located = {r.state_name for r in pl.place_points(pts, "state").collect()}
    assert located == {"P"}


def test_flow_map_layers(spark, hand):
    from odflow.operators.geometry import decode_geometry
    from odflow.functions.wkb import encode
    import numpy as np

    square = np.array([[69.0, 9.0], [71.0, 9.0], [71.0, 11.0], [69.0, 11.0], [69.0, 9.0]])
    shapes = spark.createDataFrame([("A", 1, encode(("Polygon", [[square]])))], "state_name string, state_code bigint, geometry binary")
    layers = flow_map(pr.prepare_survey(hand, mapping(spark)), state_points(spark), decode_geometry(shapes), FlowQuery())
    assert layers.outlines.count() == 1
    assert layers.edges.count() == 2
    assert layers.places.count() == 3
    summary = layers.summary.first()
    assert summary.text == (
        "Showing emigrated patterns at state level. Total unique migrants: 7 across 4 migration flows. "
    )
    table = layers.as_table()
    assert {r.layer for r in table.select("layer").distinct().collect()} == {"outline", "edge", "place", "summary"}


def test_summary_with_filters(prepared):
    q = FlowQuery("Emigrated", "district", "caste_category", "K1", "J1", "Work")
    assert q.active_filters == [("caste category", "K1"), ("Caste", "J1"), ("Reason", "Work")]


def test_map_query_from_stored_tables(spark, data_root):
    from odflow.plans.flow_map import map_query, query_options

    root = f"{data_root}/sf0.001"
    q = FlowQuery("Immigrated", "district", "caste_category", "General")
    layers = map_query(spark, root, q)
    summary = layers.summary.first()
    assert summary.num_flows >= layers.edges.count()
    assert summary.text.endswith("Filters: caste category: General")
    opts = query_options(spark, root, q)
    assert opts["breakdown"].where(F.col("value") == "General").count() == 1
    assert opts["reason"].count() > 0


def test_district_map_query_layers_agree(spark, data_root):
    from odflow.plans.flow_map import map_query

    root = f"{data_root}/sf0.001"
    layers = map_query(spark, root, FlowQuery("Emigrated", "district"))
    summary = layers.summary.first()
    flows_total = layers.places.agg(F.sum("in_total")).first()[0] or 0
    # Located places' inflows can only cover part of all flows' counts.
    assert flows_total <= summary.total_migrants
    assert {"district_name", "state_name", "part", "lons", "lats"} <= set(layers.outlines.columns)
    edges = layers.edges.collect()
    assert all(e.width <= 8.0 + 1e-9 and e.arrow_size >= 4.0 for e in edges)


def test_map_query_from_the_cube_equals_the_direct_query(spark, data_root, scratch):
    from odflow.operators.cube import flow_cube
    from odflow.operators.prepare import prepare_survey
    from odflow.plans.flow_map import map_query
    from odflow.sources.tables import load, write_table

    root = f"{data_root}/odd"
    prepared = prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    write_table(flow_cube(prepared), f"{scratch}/cube", partition_by=("direction", "level"))
    cube = spark.read.parquet(f"{scratch}/cube")
    for q in (
        FlowQuery("Emigrated", "state"),
        FlowQuery("Immigrated", "district", "caste_category", "General", None, "Employment"),
        FlowQuery("Emigrated", "state", "religion", "Surya Dharma", "Godur"),
    ):
        direct, looked_up = map_query(spark, root, q), map_query(spark, root, q, cube=cube)
        for a, b in ((direct.edges, looked_up.edges), (direct.places, looked_up.places), (direct.summary, looked_up.summary)):
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_command_line_runs_a_named_query(spark, data_root, scratch):
    from odflow.__main__ import main, named_queries

    assert "emigrant_state_flows" in named_queries() and "flow_cube" in named_queries()
    assert main(["emigrant_state_flows", f"{data_root}/sf0.001", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["origin", "destination", "count"]


def test_map_layers_written_by_layer(spark, data_root, scratch):
    from odflow.plans.flow_map import map_query

    layers = map_query(spark, f"{data_root}/sf0.001", FlowQuery())
    layers.write(f"{scratch}/map")
    back = spark.read.parquet(f"{scratch}/map")
    counts = {r.layer: r["count"] for r in back.groupBy("layer").count().collect()}
    assert counts["edge"] == layers.edges.count() and counts["summary"] == 1
    assert counts["outline"] == layers.outlines.count() and counts["place"] == layers.places.count()


def test_command_line_lists_queries(capsys):
    from odflow.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("state_flows: ") for line in listed) and len(listed) >= 70


def test_net_state_flows(hand):
    got = {tuple(r) for r in fl.net_flows(fl.state_flows(hand, "Emigrated")).collect()}
    assert got == {("A", 3, 6, -3), ("B", 2, 1, 1), ("C", 1, 0, 1), ("Z", 1, 0, 1)}


def test_net_district_flows(prepared):
    got = {tuple(r) for r in fl.net_flows(fl.district_flows(prepared, "Emigrated"), "district").collect()}
    assert got == {
        ("A1", "A", 1, 3, -2),
        ("A2", "A", 2, 2, 0),
        ("B1", "B", 1, 1, 0),
        ("C1", "C", 1, 0, 1),
        ("Z1", "Z", 1, 0, 1),
    }


def test_yearly_flows_and_their_trend(hand):
    trend = fl.flow_trend(fl.yearly_flows(hand))
    columns = ("origin", "destination", "year", "count", "previous_year", "previous_count", "change")
    assert {tuple(r) for r in trend.select(*columns).collect()} == {
        ("A", "A", 2021, 1, None, None, None),
        ("A", "A", 2024, 2, 2021, 1, 1),
        ("A", "B", 2022, 1, None, None, None),
        ("A", "B", 2024, 1, 2022, 1, 0),
        ("A", "C", 2023, 1, None, None, None),
        ("B", "Z", 2025, 1, None, None, None),
    }


def test_top_flows_leave_out_moves_within_a_state(hand):
    top = fl.top_flows(fl.state_flows(hand, "Emigrated"), 2).select("rank", "origin", "destination", "count")
    assert {tuple(r) for r in top.collect()} == {(1, "A", "B", 2), (2, "A", "C", 1)}


def test_flow_paths_cut_lines_into_equal_pieces(spark, hand):
    located = pl.locate_flows(fl.state_flows(hand, "Emigrated"), state_points(spark))
    paths = pl.flow_paths(pl.drawable_flows(located), segments=2)
    assert {(r.destination, r.seq, r.lat, r.lon) for r in paths.collect()} == {
        ("B", 0, 10.0, 70.0),
        ("B", 1, 15.0, 75.0),
        ("B", 2, 20.0, 80.0),
        ("C", 0, 10.0, 70.0),
        ("C", 1, 10.0, 65.0),
        ("C", 2, 10.0, 60.0),
    }


def test_district_label_names_partners_with_their_state(spark, prepared):
    points = spark.createDataFrame([("A2", "A", 1.0, 2.0)], "district_name string, state_name string, lat double, lon double")
    profiles = pl.place_profiles(fl.district_flows(prepared, "Emigrated"), points, "district")
    row = pl.with_place_label(profiles, "district").collect()[0]
    assert row.place == "A2 (A)"
    assert row.label == (
        "<b>A2</b> (A)<br><br><b>Inflows:</b> 2 migrants<br>From A1 (A): 1<br>From A2 (A): 1<br>"
        "<br><b>Outflows:</b> 2 migrants<br>To A1 (A): 1<br>To A2 (A): 1"
    )


def test_immigrants_of_one_group_and_reason_by_district(prepared):
    query = FlowQuery("Immigrated", "district", "caste_category", "K3", None, "Work")
    assert as_dict(fl.count_flows(pr.select_moves(prepared, query), "district")) == {("A1", "A", "B1", "B"): 1}
