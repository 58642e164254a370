"""Physical plans: filters reach the scan, dimensions are broadcast, the flow count spreads a
heavy pair by person, and only geometry steps run Python."""

from __future__ import annotations

import contextlib
import io
import re

from odflow.operators import flows as fl
from odflow.operators import prepare as pr
from odflow.operators.periods import filter_months
from odflow.plans import stored
from odflow.session import session_with_partitions, written
from odflow.sources.tables import load


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_status_and_month_filters_reach_the_parquet_scan(spark, data_root):
    survey = load(spark, f"{data_root}/sf0.001", "migration_records")
    text = plan_text(fl.state_flows(filter_months(survey, 2024, 2024), "Emigrated"))
    assert "PushedFilters" in text and "EqualTo(mem_status,Emigrated)" in text and "In(month_slot" in text
    assert "emigration_immigration_reason" not in text.split("ReadSchema")[1].split("\n")[0]


def test_crosswalk_join_is_broadcast(spark, data_root):
    root = f"{data_root}/sf0.001"
    prepared = pr.prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    text = plan_text(fl.district_flows(prepared))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_distinct_count_shuffles_on_keys_and_person_first(spark, data_root):
    text = plan_text(stored.emigrant_state_flows(spark, f"{data_root}/sf0.001"))
    first_exchange = [line for line in text.splitlines() if "hashpartitioning(" in line][0]
    assert "person" in first_exchange


def test_flow_queries_run_no_python(spark, data_root):
    root = f"{data_root}/sf0.001"
    for name in ("state_flows", "district_profiles", "flow_map_edges", "flow_cube", "validate_survey"):
        text = plan_text(getattr(stored, name)(spark, root))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_cube_shuffles_the_expanded_rows_only_as_partial_counts(spark, data_root):
    from odflow.operators.cube import flow_cube

    root = f"{data_root}/sf0.001"
    prepared = pr.prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    text = plan_text(flow_cube(prepared))
    # Distinct rows, the person partitioning, and the partial counts: three shuffles.
    assert text.count("hashpartitioning(") == 3


def test_cube_tasks_grow_with_the_survey(spark, data_root, monkeypatch):
    from odflow.operators import cube

    root = f"{data_root}/sf0.001"
    prepared = pr.prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    monkeypatch.setattr(cube, "ROWS_PER_TASK", 10)
    assert f", {1 + prepared.count() // 10}), REPARTITION_BY_NUM" in plan_text(cube.flow_cube(prepared))


def test_every_shuffle_of_the_flow_store_grows_with_the_survey(spark, data_root, scratch, monkeypatch):
    from odflow.operators import cube
    from odflow.plans import flow_store
    from odflow.sources.tables import write_table

    root = f"{data_root}/sf0.001"
    prepared = pr.prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    plans = []

    def write(df, uri, **options):
        plans.append(plan_text(df))
        write_table(df, uri, **options)

    monkeypatch.setattr(cube, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(flow_store, "write_table", write)
    flow_store.build_store(spark, root, scratch)
    tasks = 1 + prepared.count() // 50
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plans[0]) == [str(tasks)] * 3


def test_session_with_more_partitions_keeps_the_other_settings(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        own = session_with_partitions(spark, 77)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert own.conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"
    assert (own.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.shuffle.partitions")) == ("77", usual)


def test_cube_lookups_prune_by_direction_and_level(spark, data_root, scratch):
    from odflow.operators.cube import cube_slice, flow_cube
    from odflow.sources.tables import write_table

    root = f"{data_root}/sf0.001"
    prepared = pr.prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    write_table(flow_cube(prepared), f"{scratch}/cube", partition_by=("direction", "level"))
    text = plan_text(cube_slice(spark.read.parquet(f"{scratch}/cube"), "Immigrated", "district", 1))
    assert "PartitionFilters: [isnotnull(direction" in text and "(level" in text


def test_second_lookup_reads_only_stored_flows(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    first = stored.cube_query_flows(spark, root, f"{scratch}/flows")
    second = stored.cube_query_flows(spark, root, f"{scratch}/flows")
    assert sorted(first.inputFiles()) == sorted(second.inputFiles())
    answers = stored.answer_requests(spark, root, f"{scratch}/flows")
    assert not [f for f in second.inputFiles() + answers.inputFiles() if "migration_records" in f]


def test_map_queries_scan_the_survey_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    for name in ("flow_map_edges", "district_flow_edges"):
        df = getattr(stored, name)(spark, root)
        df.collect()
        executed = df._jdf.queryExecution().executedPlan().toString()
        final = executed.split("== Initial Plan ==")[0]
        assert final.count("migration_records") <= 1, name


def test_map_layers_share_flows_that_were_counted_once(spark, data_root, monkeypatch):
    """The survey is read by the step that writes the flows, in one scan, and by no layer."""
    root = f"{data_root}/sf0.001"
    counted = []

    def write(flows, name):
        counted.append(flows)
        return written(flows, name)

    monkeypatch.setattr("odflow.plans.flow_map.written", write)
    for name in ("flow_map", "district_flow_map"):
        layers = getattr(stored, name)(spark, root)
        assert not [f for f in layers.inputFiles() if "migration_records" in f], name
        scans = [x for x in plan_text(counted.pop()).splitlines() if "Location" in x and "migration_records" in x]
        assert len(scans) == 1 and not counted, name
