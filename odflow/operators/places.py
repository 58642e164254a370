"""Places on the map: reference points, located and drawable flows, flow-line styling and paths,
and per-place profiles of inflows and outflows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.map_style import arrow_angle, arrow_position, arrow_size, flow_width
from odflow.functions.text import place_text
from odflow.operators.flows import inflows, outflows, with_max_count

# Key columns of a place's reference point at each level.
POINT_KEYS = {"state": ["state_name"], "district": ["district_name", "state_name"]}
# Flow key columns of each end at each level.
END_KEYS = {
    "state": {"origin": ["origin"], "dest": ["destination"]},
    "district": {"origin": ["origin", "origin_state"], "dest": ["destination", "destination_state"]},
}


def point_candidates(points: DataFrame, level: str) -> DataFrame:
    """Per place key: the number of distinct (lat, lon) pairs and rows, and the pair if unique.

    Identical rows count once; a null coordinate is a value of its own.
    """
    keys = POINT_KEYS[level]
    pairs = points.groupBy(*keys, "lat", "lon").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("rows").alias("n_rows"),
        F.first("lat").alias("lat"),
        F.first("lon").alias("lon"),
    )


def place_points(points: DataFrame, level: str) -> DataFrame:
    """Located places: keys with exactly one distinct point and no null coordinate.

    A key whose rows disagree, or whose point has a null coordinate, is unlocated, because the
    table has no row order to pick one by.
    """
    keys = POINT_KEYS[level]
    return (
        point_candidates(points, level)
        .where((F.col("n_points") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(*keys, "lat", "lon")
    )


def _attach_end(flows: DataFrame, located: DataFrame, level: str, end: str) -> DataFrame:
    keys = POINT_KEYS[level]
    ends = END_KEYS[level][end]
    prefix = "origin" if end == "origin" else "dest"
    side = located.select(
        *[F.col(k).alias(f"_{prefix}_k{i}") for i, k in enumerate(keys)],
        F.col("lat").alias(f"{prefix}_lat"),
        F.col("lon").alias(f"{prefix}_lon"),
    )
    cond = None
    for i, e in enumerate(ends):
        c = flows[e] == side[f"_{prefix}_k{i}"]
        cond = c if cond is None else cond & c
    joined = flows.join(side, cond, "left")
    return joined.drop(*[f"_{prefix}_k{i}" for i in range(len(keys))])


def locate_flows(flows: DataFrame, points: DataFrame, level: str = "state") -> DataFrame:
    """Add origin_lat, origin_lon, dest_lat, dest_lon; null for an unlocated end.

    District ends are matched on (district, state) together, so equal district names in two
    states stay apart. The located points are a small dimension that Spark broadcasts by size.
    """
    located = place_points(points, level)
    out = _attach_end(flows, located, level, "origin")
    return _attach_end(out, located, level, "dest")


def drawable_flows(located: DataFrame) -> DataFrame:
    """Flows that can be drawn: both ends located, a positive count and different points.

    A self-loop is a pair of equal points, whatever the names; (0, 0) is a valid point.
    """
    both = (
        F.col("origin_lat").isNotNull()
        & F.col("origin_lon").isNotNull()
        & F.col("dest_lat").isNotNull()
        & F.col("dest_lon").isNotNull()
    )
    same = (F.col("origin_lat") == F.col("dest_lat")) & (F.col("origin_lon") == F.col("dest_lon"))
    return located.where(both & (F.col("count") > 0) & ~same)


def flow_edges(flows: DataFrame, points: DataFrame, level: str = "state") -> DataFrame:
    """Drawable flow lines with width, arrow position, arrow size and heading.

    The width scale is the largest count over all flows, taken before self-loops and unlocated
    flows are dropped, so the widest visible line may be narrower than 8.
    """
    scaled = with_max_count(flows)
    drawn = drawable_flows(locate_flows(scaled, points, level))
    width = flow_width("count", "max_count")
    return drawn.select(
        *[c for c in drawn.columns if c != "max_count"],
        width.alias("width"),
        arrow_position("origin_lat", "dest_lat").alias("arrow_lat"),
        arrow_position("origin_lon", "dest_lon").alias("arrow_lon"),
        arrow_size(width).alias("arrow_size"),
        arrow_angle().alias("arrow_angle"),
    )


def flow_paths(drawable: DataFrame, segments: int = 1) -> DataFrame:
    """Ordered vertices of each flow line, cut into ``segments`` straight pieces.

    One row per flow and vertex ``seq`` 0..segments at t = seq / segments; seq 0 is the origin.
    Planar straight lines, not great circles.
    """
    if segments < 1:
        raise ValueError("segments must be at least 1")
    keys = [c for c in ("origin", "origin_state", "destination", "destination_state") if c in drawable.columns]
    with_seq = drawable.select(
        *keys,
        "origin_lat",
        "origin_lon",
        "dest_lat",
        "dest_lon",
        F.explode(F.sequence(F.lit(0), F.lit(segments))).alias("seq"),
    )
    t = F.col("seq").cast("double") / F.lit(float(segments))
    return with_seq.select(
        *keys,
        F.col("seq").cast("int").alias("seq"),
        (F.col("origin_lat") + t * (F.col("dest_lat") - F.col("origin_lat"))).alias("lat"),
        (F.col("origin_lon") + t * (F.col("dest_lon") - F.col("origin_lon"))).alias("lon"),
    )


def place_profiles(flows: DataFrame, points: DataFrame, level: str = "state") -> DataFrame:
    """One row per located place that ends any flow: coordinates, inflow and outflow totals and
    partner lists. Self-loops count on both sides and unlocated partners count too; a side with
    no flows is null.
    """
    inc = inflows(flows, level)
    out = outflows(flows, level)
    if level == "state":
        inc = inc.select(
            F.col("destination").alias("place"),
            F.col("total_migrants").alias("in_total"),
            F.col("origins").alias("inflows"),
        )
        out = out.select(
            F.col("origin").alias("place"),
            F.col("total_migrants").alias("out_total"),
            F.col("destinations").alias("outflows"),
        )
        keys = ["place"]
        pts = place_points(points, level).withColumnRenamed("state_name", "place")
    else:
        inc = inc.select(
            F.col("destination").alias("district"),
            F.col("destination_state").alias("state"),
            F.col("total_migrants").alias("in_total"),
            F.col("origins").alias("inflows"),
        )
        out = out.select(
            F.col("origin").alias("district"),
            F.col("origin_state").alias("state"),
            F.col("total_migrants").alias("out_total"),
            F.col("destinations").alias("outflows"),
        )
        keys = ["district", "state"]
        pts = place_points(points, level).select(
            F.col("district_name").alias("district"), F.col("state_name").alias("state"), "lat", "lon"
        )
    ends = inc.join(out, keys, "full")
    profiles = ends.join(pts, keys, "inner")
    return profiles.select(*keys, "lat", "lon", "in_total", "inflows", "out_total", "outflows")


def with_place_label(profiles: DataFrame, level: str = "state") -> DataFrame:
    """Add the marker ``label``; districts also get ``place`` = 'district (state)'."""
    if level == "state":
        title = F.concat(F.lit("<b>"), F.col("place"), F.lit("</b>"))
        return profiles.withColumn(
            "label", place_text(title, "in_total", "inflows", "out_total", "outflows")
        )
    title = F.concat(F.lit("<b>"), F.col("district"), F.lit("</b> ("), F.col("state"), F.lit(")"))
    return profiles.withColumns(
        {
            "place": F.concat(F.col("district"), F.lit(" ("), F.col("state"), F.lit(")")),
            "label": place_text(title, "in_total", "inflows", "out_total", "outflows", True),
        }
    )
