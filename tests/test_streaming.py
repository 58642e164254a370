"""The streaming flow table equals the batch answer, across several micro-batches and a
restart from the checkpoint."""

from __future__ import annotations

from odflow.operators import flows as fl
from odflow.sources.tables import load
from odflow.streaming.flows import run_state_flows, start_state_flows

from .fixtures import as_dict, survey as made_up_survey


def test_stream_matches_batch_across_batches_and_restart(spark, data_root, scratch):
    survey = load(spark, f"{data_root}/odd", "migration_records")
    source = f"{scratch}/incoming"
    # Rows arrive as several files in stored order; the second half arrives after a restart.
    parts = survey.randomSplit([1.0] * 6, seed=7)
    for i, part in enumerate(parts[:3]):
        part.write.mode("append").parquet(source)
    target, checkpoint = f"{scratch}/flows", f"{scratch}/checkpoint"
    first = run_state_flows(spark, source, target, checkpoint, max_files_per_trigger=2)
    first_rows = as_dict(first)
    batch_half = as_dict(fl.state_flows(spark.read.parquet(source), "Emigrated"))
    assert first_rows == batch_half
    for part in parts[3:]:
        part.write.mode("append").parquet(source)
    final = as_dict(run_state_flows(spark, source, target, checkpoint, max_files_per_trigger=2))
    expected = as_dict(fl.state_flows(survey, "Emigrated"))
    assert final == expected


def test_state_of_the_flows_stays_spread_over_tasks(spark, scratch):
    made_up_survey(spark).write.parquet(f"{scratch}/incoming")
    query = start_state_flows(spark, f"{scratch}/incoming", f"{scratch}/flows", f"{scratch}/checkpoint")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(s).numTasks for s in {s for j in jobs for s in j.stageIds}]
    # People seen and people counted are both kept in as many parts as the session shuffles into.
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) >= 2
