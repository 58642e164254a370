"""The whole map query as data: boundary outlines, drawable flow lines, place markers and a
summary sentence for one direction, level and filter set."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.text import summary_text
from odflow.operators.flows import count_flows, flow_totals
from odflow.operators.geometry import boundary_outlines
from odflow.operators.places import flow_edges, place_profiles, with_place_label
from odflow.operators.prepare import select_moves
from odflow.query import FlowQuery
from odflow.session import written

# Key columns naming a boundary row at each level.
BOUNDARY_KEYS = {"state": ["state_name"], "district": ["district_name", "state_name"]}


class FlowMap(NamedTuple):
    """The four layers of a map query."""

    outlines: DataFrame
    edges: DataFrame
    places: DataFrame
    summary: DataFrame

    def as_table(self) -> DataFrame:
        """All four layers in one DataFrame tagged by ``layer``."""
        tagged = [
            self.outlines.withColumn("layer", F.lit("outline")),
            self.edges.withColumn("layer", F.lit("edge")),
            self.places.withColumn("layer", F.lit("place")),
            self.summary.withColumn("layer", F.lit("summary")),
        ]
        out = tagged[0]
        for t in tagged[1:]:
            out = out.unionByName(t, allowMissingColumns=True)
        cols = ["layer"] + [c for c in out.columns if c != "layer"]
        return out.select(*cols)

    def write(self, uri: str) -> None:
        """Write the four layers in one job as Parquet partitioned by ``layer``, replacing the
        target, so a map client reads one small folder per layer."""
        from odflow.sources.tables import write_table

        write_table(self.as_table(), uri, partition_by=("layer",))


def flow_map(
    prepared: DataFrame | None,
    points: DataFrame,
    boundaries: DataFrame,
    query: FlowQuery,
    flows: DataFrame | None = None,
) -> FlowMap:
    """Run one map query.

    ``prepared`` is the prepared migrant table, ``points`` the reference points and
    ``boundaries`` the decoded boundary table of the query's level. The flows are counted
    now and written to the session's work folder, from which the edge, place and summary layers read
    them, so the survey is read once; with no flows those layers are empty and the summary reports
    zero. Flows already counted, for example read from the flow cube, can be
    passed as ``flows`` instead of ``prepared``.
    """
    level = query.level
    if flows is None:
        flows = written(count_flows(select_moves(prepared, query), level), "map-flows")
    outlines = boundary_outlines(boundaries, BOUNDARY_KEYS[level])
    edges = flow_edges(flows, points, level)
    places = with_place_label(place_profiles(flows, points, level), level)
    totals = flow_totals(flows)
    summary = totals.select(
        "total_migrants",
        "num_flows",
        summary_text("total_migrants", "num_flows", query.direction, level, query.active_filters).alias("text"),
    )
    return FlowMap(outlines, edges, places, summary)


def map_query(spark: SparkSession, root: str, query: FlowQuery, cube: DataFrame | None = None) -> FlowMap:
    """Run any map query against the tables stored in ``root``: the prepared survey, and the
    reference points and decoded boundaries of the query's level.

    With a written flow ``cube`` the flows are looked up in it (a partition-pruned read)
    instead of being counted from the survey, unless the cube lacks the filter combination.
    """
    from odflow.operators.cube import cube_flows, holds_query
    from odflow.operators.geometry import decode_geometry
    from odflow.operators.prepare import prepare_survey
    from odflow.sources.tables import load

    points = load(spark, root, f"{query.level}_points")
    boundaries = decode_geometry(load(spark, root, f"{query.level}_shapes"))
    if cube is not None and holds_query(query):
        return flow_map(None, points, boundaries, query, flows=cube_flows(cube, query))
    prepared = prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    return flow_map(prepared, points, boundaries, query)


def query_options(spark: SparkSession, root: str, query: FlowQuery) -> dict[str, DataFrame]:
    """The cascading filter options offered for ``query``'s current choices: breakdown values,
    castes and reasons, each ranked in code-point order."""
    from odflow.operators import options
    from odflow.operators.prepare import prepare_survey
    from odflow.sources.tables import load

    prepared = prepare_survey(load(spark, root, "migration_records"), load(spark, root, "district_crosswalk"))
    return {
        "breakdown": options.breakdown_options(prepared, query),
        "caste": options.caste_options(prepared, query),
        "reason": options.reason_options(prepared, query),
    }
