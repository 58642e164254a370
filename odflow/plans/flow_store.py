"""Flows counted once per state of the survey and then looked up.

A store has a folder for each version of the survey and crosswalk files. A build writes the cube and
the label combinations to a folder of its own and lists it when both are complete, so readers never
meet a part-written store and two builds at once don't disturb each other.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from odflow.operators.cube import cube_tasks, flow_cube, label_combinations
from odflow.operators.prepare import prepare_survey
from odflow.session import session_with_partitions, work_root
from odflow.sources.storage import dataset_version, exists
from odflow.sources.tables import load, table_uri, write_table


@dataclass(frozen=True)
class FlowStore:
    """The stored flow cube and the label combinations found in the survey."""

    cube: DataFrame
    labels: DataFrame


def _version_folder(spark: SparkSession, root: str, location: str | None) -> str:
    sources = [table_uri(root, name) for name in ("migration_records", "district_crosswalk")]
    base = location or f"{work_root(spark)}/odflow/flow-store"
    return f"{base.rstrip('/')}/{dataset_version(spark, sources)}"


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))


def build_store(spark: SparkSession, root: str, location: str | None = None) -> FlowStore:
    """Count the flows of the survey in ``root`` and store them at ``location``, or in the session's
    shared work folder.

    Larger surveys have more different flows too, so every shuffle of the build gets as many partitions
    as the survey needs, and the flows that one task merges stay few.
    """
    version = _version_folder(spark, root, location)
    folder = f"{version}/{uuid.uuid4().hex}"
    tasks = cube_tasks(_prepared(spark, root))
    prepared = _prepared(session_with_partitions(spark, tasks), root)
    write_table(flow_cube(prepared, tasks), f"{folder}/cube", partition_by=("direction", "level"))
    write_table(label_combinations(prepared), f"{folder}/labels")
    spark.createDataFrame([(folder,)], "folder string").write.mode("append").parquet(f"{version}/complete")
    return _read(spark, folder)


def open_store(spark: SparkSession, root: str, location: str | None = None) -> FlowStore:
    """The stored flows of the survey in ``root``, counted now only if there are none."""
    complete = f"{_version_folder(spark, root, location)}/complete"
    if exists(spark, complete):
        return _read(spark, spark.read.schema("folder string").parquet(complete).first().folder)
    return build_store(spark, root, location)


def _read(spark: SparkSession, folder: str) -> FlowStore:
    return FlowStore(spark.read.parquet(f"{folder}/cube"), spark.read.parquet(f"{folder}/labels"))
