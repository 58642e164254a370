"""Queries over a stored dataset folder.

Each function takes a SparkSession and the folder that holds the survey and place tables as
``<name>.parquet`` and returns the query's DataFrame. These are the named entry points a
scheduler or notebook runs; the work itself lives in ``odflow.operators`` and friends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow import schema, session
from odflow.functions import labels as lb
from odflow.functions import map_style as ms
from odflow.functions import text as tx
from odflow.operators import crosswalk as cw
from odflow.operators import cube as cb
from odflow.operators import curate as cu
from odflow.operators import flows as fl
from odflow.operators import geometry as gm
from odflow.operators import options as op
from odflow.operators import panel
from odflow.operators import periods as pe
from odflow.operators import places as pl
from odflow.operators import prepare as pr
from odflow.operators import quality as qa
from odflow.operators import regions as rg
from odflow.plans import flow_map as fm
from odflow.plans import jobs
from odflow.plans.flow_store import build_store, open_store
from odflow.sources import geo
from odflow.sources import tables as tb
from odflow.sources.tables import load
from odflow.streaming import flows as sf
from odflow.query import FlowQuery


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "migration_records")


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return pr.prepare_survey(_survey(spark, root), load(spark, root, "district_crosswalk"))


def _emigrant_state_flows(spark: SparkSession, root: str) -> DataFrame:
    return fl.state_flows(_survey(spark, root), "Emigrated")


def _emigrant_district_flows(spark: SparkSession, root: str) -> DataFrame:
    return fl.district_flows(_prepared(spark, root), "Emigrated")


# Preparation and filters -------------------------------------------------------------------


def keep_migrants(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows of people who emigrated or immigrated."""
    return pr.keep_migrants(_survey(spark, root))


def with_person_id(spark: SparkSession, root: str) -> DataFrame:
    """Every survey row with the person identifier used for distinct counting."""
    return pr.with_person_id(_survey(spark, root))


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every survey row with the four filter labels as plain text, values unchanged."""
    return pr.normalize_labels(_survey(spark, root))


def filter_direction(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows of immigrants."""
    return pr.filter_direction(_survey(spark, root), "Immigrated")


def harmonize_districts(spark: SparkSession, root: str) -> DataFrame:
    """Every survey row with its standard district name from the crosswalk."""
    return pr.harmonize_districts(_survey(spark, root), load(spark, root, "district_crosswalk"))


def prepare_survey(spark: SparkSession, root: str) -> DataFrame:
    """The prepared migrant table."""
    return _prepared(spark, root)


def orient_moves(spark: SparkSession, root: str) -> DataFrame:
    """Prepared migrants with origin and destination state and district."""
    return pr.orient_moves(_prepared(spark, root))


def filter_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows of religion 'Chandra Marga'."""
    return pr.filter_breakdown(_survey(spark, root), "religion", "Chandra Marga")


def filter_caste(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows of caste 'Godur', under any category."""
    return pr.filter_caste(_survey(spark, root), "Godur")


def filter_reason(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows whose migration reason is 'Marriage'."""
    return pr.filter_reason(_survey(spark, root), "Marriage")


# Flows -------------------------------------------------------------------------------------


def state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people between each pair of states, for both directions."""
    return fl.state_flows(_survey(spark, root))


def emigrant_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """The default view: distinct emigrants between each pair of states."""
    return _emigrant_state_flows(spark, root)


def district_flows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct emigrants between each pair of districts, with both states."""
    return _emigrant_district_flows(spark, root).select(
        "origin", "origin_state", "destination", "destination_state", "count"
    )


def query_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows of one full query: immigrants by district, category 'Backward Class', reason
    'Employment'."""
    query = FlowQuery("Immigrated", "district", "caste_category", "Backward Class", None, "Employment")
    moves = pr.select_moves(_prepared(spark, root), query)
    return fl.count_flows(moves, "district").select(
        "origin", "destination", "origin_state", "destination_state", "count"
    )


def period_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows over the 2024 survey months."""
    return fl.state_flows(pe.filter_months(_survey(spark, root), 2024, 2024), "Emigrated")


def approx_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows with estimated distinct-person counts."""
    return fl.approx_state_flows(_survey(spark, root), "Emigrated")


def state_inflows(spark: SparkSession, root: str) -> DataFrame:
    """Per destination state: total of incoming emigrant flows and the origins."""
    return fl.inflows(_emigrant_state_flows(spark, root), "state")


def state_outflows(spark: SparkSession, root: str) -> DataFrame:
    """Per origin state: total of outgoing emigrant flows and the destinations."""
    return fl.outflows(_emigrant_state_flows(spark, root), "state")


def district_inflows(spark: SparkSession, root: str) -> DataFrame:
    """Per destination district and state: total of incoming emigrant flows and the origins."""
    return fl.inflows(_emigrant_district_flows(spark, root), "district")


def district_outflows(spark: SparkSession, root: str) -> DataFrame:
    """Per origin district and state: total of outgoing emigrant flows and the destinations."""
    return fl.outflows(_emigrant_district_flows(spark, root), "district")


def flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals of the default view."""
    return fl.flow_totals(_emigrant_state_flows(spark, root))


def with_max_count(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows with the largest flow count on every row."""
    return fl.with_max_count(_emigrant_state_flows(spark, root))


# Places and map styling --------------------------------------------------------------------


def locate_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows with the coordinates of both ends."""
    return pl.locate_flows(_emigrant_state_flows(spark, root), load(spark, root, "state_points"))


def locate_district_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant district flows with the coordinates of both ends."""
    return pl.locate_flows(
        _emigrant_district_flows(spark, root), load(spark, root, "district_points"), "district"
    )


def drawable_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant district flows that can be drawn as lines."""
    located = pl.locate_flows(
        _emigrant_district_flows(spark, root), load(spark, root, "district_points"), "district"
    )
    return pl.drawable_flows(located)


def flow_width(spark: SparkSession, root: str) -> DataFrame:
    """Line width of every emigrant state flow."""
    scaled = fl.with_max_count(_emigrant_state_flows(spark, root))
    return scaled.select("origin", "destination", "count", ms.flow_width("count", "max_count").alias("width"))


def arrow_size(spark: SparkSession, root: str) -> DataFrame:
    """Arrow marker size of every emigrant state flow."""
    scaled = fl.with_max_count(_emigrant_state_flows(spark, root))
    return scaled.select(
        "origin", "destination", "count", ms.arrow_size(ms.flow_width("count", "max_count")).alias("arrow_size")
    )


def _located_state_flows(spark: SparkSession, root: str) -> DataFrame:
    located = pl.locate_flows(_emigrant_state_flows(spark, root), load(spark, root, "state_points"))
    return located.where(
        F.col("origin_lat").isNotNull()
        & F.col("origin_lon").isNotNull()
        & F.col("dest_lat").isNotNull()
        & F.col("dest_lon").isNotNull()
    )


def arrow_position(spark: SparkSession, root: str) -> DataFrame:
    """Arrow point 80% along each located emigrant state flow."""
    located = _located_state_flows(spark, root)
    return located.select(
        "origin",
        "destination",
        "count",
        ms.arrow_position("origin_lat", "dest_lat").alias("arrow_lat"),
        ms.arrow_position("origin_lon", "dest_lon").alias("arrow_lon"),
    )


def arrow_angle(spark: SparkSession, root: str) -> DataFrame:
    """Planar heading of each located emigrant state flow."""
    located = _located_state_flows(spark, root)
    return located.select("origin", "destination", "count", ms.arrow_angle().alias("angle"))


def flow_map_edges(spark: SparkSession, root: str) -> DataFrame:
    """Drawable state lines of the default view with width and arrows."""
    return pl.flow_edges(_emigrant_state_flows(spark, root), load(spark, root, "state_points"))


def district_flow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Drawable district lines for emigrants with width and arrows."""
    edges = pl.flow_edges(
        _emigrant_district_flows(spark, root), load(spark, root, "district_points"), "district"
    )
    return edges.select(
        "origin", "origin_state", "destination", "destination_state", "count",
        "width", "arrow_lat", "arrow_lon", "arrow_size", "arrow_angle",
    )


def flow_paths(spark: SparkSession, root: str) -> DataFrame:
    """Vertices of each drawable emigrant state line, cut into four segments."""
    located = pl.locate_flows(_emigrant_state_flows(spark, root), load(spark, root, "state_points"))
    return pl.flow_paths(pl.drawable_flows(located), segments=4)


def state_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per located state: totals and partner lists of immigrant state flows."""
    imm = fl.state_flows(_survey(spark, root), "Immigrated")
    return pl.place_profiles(imm, load(spark, root, "state_points"), "state")


def district_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per located district: totals and partner lists of emigrant district flows."""
    return pl.place_profiles(
        _emigrant_district_flows(spark, root), load(spark, root, "district_points"), "district"
    )


def flow_map_places(spark: SparkSession, root: str) -> DataFrame:
    """Place markers of the default view with label text."""
    profiles = pl.place_profiles(
        _emigrant_state_flows(spark, root), load(spark, root, "state_points"), "state"
    )
    return pl.with_place_label(profiles, "state").select(
        "place", "lat", "lon", "in_total", "out_total", "inflows", "outflows", "label"
    )


def place_text(spark: SparkSession, root: str) -> DataFrame:
    """Marker label of each located district of emigrant district flows."""
    profiles = pl.place_profiles(
        _emigrant_district_flows(spark, root), load(spark, root, "district_points"), "district"
    )
    return pl.with_place_label(profiles, "district").select("district", "state", "place", "label")


def partner_text(spark: SparkSession, root: str) -> DataFrame:
    """Inflow partner text of each destination district."""
    inc = fl.inflows(_emigrant_district_flows(spark, root), "district")
    return inc.select(
        "destination", "destination_state", tx.partner_text("origins", "From", with_state=True).alias("text")
    )


def summary_text(spark: SparkSession, root: str) -> DataFrame:
    """Summary sentence of the default view."""
    totals = fl.flow_totals(_emigrant_state_flows(spark, root))
    return totals.select(tx.summary_text("total_migrants", "num_flows", "Emigrated", "state").alias("text"))


def flow_map_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of one query: immigrants by district, category 'Backward Class', reason
    'Employment'."""
    query = FlowQuery("Immigrated", "district", "caste_category", "Backward Class", None, "Employment")
    moves = pr.select_moves(_prepared(spark, root), query)
    totals = fl.flow_totals(fl.count_flows(moves, "district"))
    return totals.select(
        "total_migrants",
        "num_flows",
        tx.summary_text("total_migrants", "num_flows", query.direction, query.level, query.active_filters).alias(
            "text"
        ),
    )


# Options -----------------------------------------------------------------------------------


def label_domains(spark: SparkSession, root: str) -> DataFrame:
    """Usable values of the four filter labels over all prepared migrants."""
    return op.label_domains(_prepared(spark, root))


def breakdown_options(spark: SparkSession, root: str) -> DataFrame:
    """Religions offered to emigrant queries, sorted."""
    return op.breakdown_options(_prepared(spark, root), FlowQuery("Emigrated", "state", "religion"))


def caste_options(spark: SparkSession, root: str) -> DataFrame:
    """Castes offered to emigrant queries in category 'Backward Class', sorted."""
    return op.caste_options(
        _prepared(spark, root), FlowQuery("Emigrated", "state", "caste_category", "Backward Class")
    )


def reason_options(spark: SparkSession, root: str) -> DataFrame:
    """Reasons offered to immigrant queries in category 'General', sorted."""
    return op.reason_options(_prepared(spark, root), FlowQuery("Immigrated", "state", "caste_category", "General"))


# Periods -----------------------------------------------------------------------------------


def filter_months(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows of the 24 month labels of 2023 and 2024."""
    return pe.filter_months(_survey(spark, root), 2023, 2024)


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows whose parsed month lies in 2022-2024, malformed labels dropped."""
    from datetime import date


    return pe.filter_date_range(_survey(spark, root), date(2022, 1, 1), date(2024, 12, 31), strict=False)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows without the three columns the extracts do not need."""
    return pe.drop_columns(_survey(spark, root), jobs.EXTRACT_DROP)


def available_months(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed survey month labels present, in calendar order."""
    return pe.available_months(_survey(spark, root))


def period_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest survey month and the number of distinct months."""
    return pe.period_coverage(_survey(spark, root))


def retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and removed by the 2023-2024 month filter."""
    return pe.retention_report(_survey(spark, root), F.col("month_slot").isin(lb.month_labels(2023, 2024)))


def period_column_values(spark: SparkSession, root: str) -> DataFrame:
    """The twenty smallest distinct values of each period-like survey column."""
    return pe.period_column_values(_survey(spark, root), 20)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five survey rows by household, member, month and entry time."""
    return pe.preview_rows(_survey(spark, root), ["hh_id", "mem_id", "month_slot", "recorded_at"], 5)


def parse_month(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct survey month label with its first day, null where it does not parse."""
    labels = _survey(spark, root).select("month_slot").where(F.col("month_slot").isNotNull()).distinct()
    return labels.select("month_slot", lb.parse_month("month_slot", strict=False).alias("month"))


# Quality and profiles ----------------------------------------------------------------------


def validate_survey(spark: SparkSession, root: str) -> DataFrame:
    """Values of the survey table that the flow jobs drop silently or that break them."""
    return qa.validate_survey(_survey(spark, root), load(spark, root, "district_crosswalk"))


def unmatched_districts(spark: SparkSession, root: str) -> DataFrame:
    """Home district spellings of migrants that the crosswalk leaves unharmonised."""
    return qa.unmatched_districts(_survey(spark, root), load(spark, root, "district_crosswalk"))


def centroid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Place keys whose reference points disagree."""
    return qa.centroid_conflicts(load(spark, root, "state_points"), load(spark, root, "district_points"))


PROFILED_TABLES = (
    "migration_records",
    "district_crosswalk",
    "standard_districts",
    "state_points",
    "district_points",
    "state_shapes",
    "district_shapes",
)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: type, rows, non-null values and logical bytes."""
    return qa.table_profile({name: load(spark, root, name) for name in PROFILED_TABLES})


def build_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Survey district spellings matched to standard district names of their state."""
    return cw.build_crosswalk(_survey(spark, root), load(spark, root, "standard_districts"))


# Cube --------------------------------------------------------------------------------------


def flow_cube(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Flows for every direction, level and grouping set, counted anew, stored for lookups
    (partitioned by direction and level) and read back."""
    return build_store(spark, root, location).cube.select(
        "direction", "level", "grouping_set", "caste_category", "caste", "religion", "reason",
        "origin", "destination", "origin_state", "destination_state", "count",
    )


# Boundaries --------------------------------------------------------------------------------


def _district_shapes(spark: SparkSession, root: str) -> DataFrame:

    return gm.decode_geometry(load(spark, root, "district_shapes"))


def read_geoparquet(spark: SparkSession, root: str) -> DataFrame:
    """Stored district boundaries with decoded geometry."""
    return geo.read_geoparquet(spark, tb.table_uri(root, "district_shapes"))


def boundary_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Outer ring of every polygon part of the district boundaries."""
    return gm.boundary_outlines(_district_shapes(spark, root), "district_code")


def boundary_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centre of each district boundary."""
    return gm.boundary_centroids(_district_shapes(spark, root), ["district_code", "district_name", "state_name"])


def simplify_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """District boundaries simplified at 0.02 degrees, each feature kept valid."""
    return gm.simplify_boundaries(_district_shapes(spark, root), gm.DISTRICT_TOLERANCE, "district_code")


def to_geojson(spark: SparkSession, root: str) -> DataFrame:
    """One GeoJSON Feature text per district boundary, written as text lines and read back."""
    target = f"{session.run_folder(spark, 'to_geojson')}/features"
    geo.write_geojson_lines(geo.to_geojson(_district_shapes(spark, root), ["district_code", "district_name", "state_name"]), target)
    lines = spark.read.text(target)
    return lines.select(
        F.get_json_object("value", "$.properties.district_code").cast("bigint").alias("district_code"),
        F.col("value").alias("feature"),
    )


def write_geoparquet(spark: SparkSession, root: str) -> DataFrame:
    """District boundaries written as GeoParquet and read back decoded."""
    target = f"{session.run_folder(spark, 'write_geoparquet')}/district_shapes"
    geo.write_geoparquet(_district_shapes(spark, root), target)
    return geo.read_geoparquet(spark, target).select("district_code", "district_name", "state_name", "geometry")


# Tables and jobs ---------------------------------------------------------------------------


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored survey table with its declared schema."""
    return _survey(spark, root)


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """The survey table written as Snappy Parquet, replacing the target, and read back."""
    target = f"{session.run_folder(spark, 'write_table')}/migration_records"
    tb.write_table(_survey(spark, root), target)
    return tb.read_table(spark, target, schema.SURVEY_SCHEMA)


def extract_period(spark: SparkSession, root: str) -> DataFrame:
    """The 2022-2024 extract without three columns, with its retention report."""
    target = f"{session.run_folder(spark, 'extract_period')}/migration_2022_2024"
    return jobs.extract_period(spark, tb.table_uri(root, "migration_records"), target, 2022, 2024, schema=schema.SURVEY_SCHEMA)


def render_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 records extract and coarse boundaries, with a size report."""
    return jobs.render_bundle(
        spark,
        tb.table_uri(root, "migration_records"),
        tb.table_uri(root, "state_shapes"),
        tb.table_uri(root, "district_shapes"),
        session.run_folder(spark, "render_bundle"),
    )


def compact_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Both boundary sets simplified again at the coarse tolerances, with point counts."""
    return jobs.compact_boundaries(
        spark,
        [
            ("state_shapes", tb.table_uri(root, "state_shapes"), gm.COARSE_STATE_TOLERANCE),
            ("district_shapes", tb.table_uri(root, "district_shapes"), gm.COARSE_DISTRICT_TOLERANCE),
        ],
        session.run_folder(spark, "compact_boundaries"),
    )


def stream_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows kept current over the survey rows read as a stream."""
    run = session.run_folder(spark, "stream_state_flows")
    return sf.run_state_flows(spark, tb.table_uri(root, "migration_records"), f"{run}/flows", f"{run}/checkpoint")


def flow_map(spark: SparkSession, root: str) -> DataFrame:
    """The default map query (emigrants between states) as one table of its four layers."""
    boundaries = gm.decode_geometry(load(spark, root, "state_shapes"))
    layers = fm.flow_map(_prepared(spark, root), load(spark, root, "state_points"), boundaries, FlowQuery())
    return layers.as_table()


# Further views -----------------------------------------------------------------------------


def net_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per state: emigrant inflow, outflow and net gain."""
    return fl.net_flows(_emigrant_state_flows(spark, root), "state")


def yearly_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows per survey year."""
    return fl.yearly_flows(_survey(spark, root), "Emigrated").select("year", "origin", "destination", "count")


def district_flow_map(spark: SparkSession, root: str) -> DataFrame:
    """The map query at district level for emigrants, as one table of its four layers."""
    boundaries = gm.decode_geometry(load(spark, root, "district_shapes"))
    query = FlowQuery("Emigrated", "district")
    layers = fm.flow_map(_prepared(spark, root), load(spark, root, "district_points"), boundaries, query)
    return layers.as_table()


def cube_query_flows(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The flows of one full query (immigrants by district, category 'Backward Class', reason
    'Employment') looked up in the stored flow cube instead of recounted from the survey."""
    cube = open_store(spark, root, location).cube
    grouping = cb.grouping_set_of(("caste_category", "reason"))
    slice_ = cb.cube_slice(
        cube, "Immigrated", "district", grouping, caste_category="Backward Class", reason="Employment"
    )
    return slice_.select("origin", "destination", "origin_state", "destination_state", "count")


def state_flow_trend(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows per survey year with the change from the pair's previous year."""
    return fl.flow_trend(fl.yearly_flows(_survey(spark, root), "Emigrated")).select(
        "origin", "destination", "year", "count", "previous_year", "previous_count", "change"
    )


def net_district_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per district and state: emigrant inflow, outflow and net gain at district level."""
    return fl.net_flows(_emigrant_district_flows(spark, root), "district")


def top_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest emigrant flows between two different states, ranked."""
    return fl.top_flows(_emigrant_state_flows(spark, root), 10).select("rank", "origin", "destination", "count")


def point_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per district boundary: its computed centre, its stored reference point and the distance."""
    centres = gm.boundary_centroids(_district_shapes(spark, root), ["district_code", "district_name", "state_name"])
    return qa.point_drift(centres, load(spark, root, "district_points"))


def answer_requests(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Totals for every combination of direction, level and labels that a map user can pick, answered
    from the stored flows."""
    store = open_store(spark, root, location)
    return cb.answer_requests(store.cube, store.labels)


def place_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per place and year, the share of the previous year's emigrants seen emigrating again."""
    return panel.place_retention(_survey(spark, root), load(spark, root, "district_crosswalk"))


def migration_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken stretch of the same move of a person, with its length and whether it ended."""
    return panel.migration_spells(_survey(spark, root))


def emigration_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the share of people who emigrate, by caste category, caste and religion."""
    return panel.emigration_rates(_survey(spark, root))


def curate_survey(spark: SparkSession, root: str) -> DataFrame:
    """One trusted row per member and month; unusable rows go to a second table with their reason."""
    run = session.run_folder(spark, "curate_survey")
    return cu.curate_survey(spark, _survey(spark, root), f"{run}/curated", f"{run}/quarantine")


def migration_regions(spark: SparkSession, root: str) -> DataFrame:
    """Districts grouped around the centres that their largest emigrant flows lead to."""
    return rg.migration_regions(
        _survey(spark, root), load(spark, root, "district_crosswalk"), load(spark, root, "standard_districts")
    )


def expected_flows(spark: SparkSession, root: str) -> DataFrame:
    """Emigrant state flows beside what the states' sizes and distance lead to expect."""
    return rg.expected_flows(_survey(spark, root), load(spark, root, "state_points"))


def caste_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes that emigrants of a caste take more or less often than others of their state."""
    return fl.caste_routes(_survey(spark, root))


def panel_attrition(spark: SparkSession, root: str) -> DataFrame:
    """People whom the panel keeps, finds again or loses after each wave, by state and status."""
    return panel.panel_attrition(_survey(spark, root))
