"""Boundary jobs: decoding stored WKB, outer-ring outlines, simplification, centroids and point
counts.

Decoding and simplification run in Python workers through ``mapInArrow`` (Arrow batches in and
out, NumPy per geometry); features are independent, so the work spreads over all tasks. Outlines,
centroids and point counts are Spark higher-order functions over the decoded struct and stay
in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.schema import AREA_TYPES, GEOMETRY_TYPE
from odflow.session import ship_package

# Simplification tolerances in degrees: the standard set and the coarse render set.
STATE_TOLERANCE = 0.05
DISTRICT_TOLERANCE = 0.02
COARSE_STATE_TOLERANCE = 0.15
COARSE_DISTRICT_TOLERANCE = 0.08


def _replace_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, data_type, True) if f.name == name else f for f in schema.fields]
    )


def decode_geometry(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Replace a WKB column by the decoded struct (type, parts of rings of [lon, lat]).

    Coordinates are bit-identical to the stored doubles; null WKB gives a null struct; a third
    coordinate is ignored.
    """
    from odflow.functions import wkb

    ship_package(df.sparkSession)
    out_schema = _replace_field(df.schema, col, GEOMETRY_TYPE)

    def run(batches):
        for batch in batches:
            i = batch.schema.get_field_index(col)
            geoms = [wkb.decode(v) for v in batch.column(i).to_pylist()]
            yield batch.set_column(i, col, wkb.to_arrow(geoms))

    return df.mapInArrow(run, out_schema)


def encode_geometry(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Replace a decoded geometry struct by little-endian WKB."""
    import pyarrow as pa

    from odflow.functions import wkb

    ship_package(df.sparkSession)
    out_schema = _replace_field(df.schema, col, T.BinaryType())

    def run(batches):
        for batch in batches:
            i = batch.schema.get_field_index(col)
            geoms = wkb.from_arrow(batch.column(i))
            yield batch.set_column(i, col, pa.array([wkb.encode(g) for g in geoms], type=pa.binary()))

    return df.mapInArrow(run, out_schema)


def simplify_geometry(df: DataFrame, tolerance: float, col: str = "geometry") -> DataFrame:
    """Simplify a decoded geometry column at ``tolerance`` degrees, keeping each feature valid.

    Every output vertex is an input vertex of its ring in the same cyclic order, every input
    vertex lies within the tolerance of the output ring, rings keep at least four points, and no
    ring crosses itself or another. Null geometry, points, lines and empty polygons stay as they are.
    """
    from odflow.functions import simplify, wkb

    ship_package(df.sparkSession)
    schema = df.schema
    tol = float(tolerance)

    def run(batches):
        for batch in batches:
            i = batch.schema.get_field_index(col)
            geoms = [simplify.simplify_feature(g, tol) for g in wkb.from_arrow(batch.column(i))]
            yield batch.set_column(i, col, wkb.to_arrow(geoms))

    return df.mapInArrow(run, schema)


def is_area(g: Column) -> Column:
    """Whether a decoded geometry is a polygon or has polygons."""
    return g["type"].isin(*AREA_TYPES)


def ring_points(geometry: Column | str = "geometry") -> Column:
    """Total ring points of a decoded geometry, closing points included; 0 for null, points and lines."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    per_part = F.transform(
        g["parts"], lambda poly: F.aggregate(poly, F.lit(0).cast("bigint"), lambda acc, r: acc + F.size(r))
    )
    total = F.aggregate(per_part, F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return F.coalesce(F.when(is_area(g), total), F.lit(0).cast("bigint"))


def simplify_boundaries(boundaries: DataFrame, tolerance: float, key: str | list[str]) -> DataFrame:
    """Simplified geometry and its point count per boundary row of a decoded table."""
    keys = [key] if isinstance(key, str) else list(key)
    simplified = simplify_geometry(boundaries.select(*keys, "geometry"), tolerance)
    return simplified.withColumn("points", ring_points("geometry"))


def boundary_outlines(boundaries: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per polygon part with the lons and lats of its outer ring; holes are skipped, and
    null or empty geometry, points and lines give no rows."""
    keys = [key] if isinstance(key, str) else list(key)
    areas = boundaries.where(is_area(F.col("geometry")))
    parts = areas.select(*keys, F.posexplode("geometry.parts").alias("part", "poly"))
    outer = F.get("poly", F.lit(0))
    return parts.where(F.size(outer) > 0).select(
        *keys,
        F.col("part").cast("int").alias("part"),
        F.transform(outer, lambda v: v[0]).alias("lons"),
        F.transform(outer, lambda v: v[1]).alias("lats"),
    )


def drawable_parts(boundaries: DataFrame, keys: list[str]) -> DataFrame:
    """What a map can draw of each feature: its type, the number of outer rings, and a point's place."""
    g, first = F.col("geometry"), F.lit(0)
    outer_rings = F.size(F.filter(g["parts"], lambda part: F.size(F.get(part, first)) > 0))
    vertex = F.when(g["type"] == "Point", F.get(F.get(F.get(g["parts"], first), first), first))
    return boundaries.select(
        *keys,
        g["type"].alias("geometry_type"),
        F.when(is_area(g), outer_rings).otherwise(0).alias("outlines"),
        F.get(vertex, first).alias("lon"),
        F.get(vertex, F.lit(1)).alias("lat"),
    )


def _ring_terms(ring: Column, k: Column, ox: Column, oy: Column) -> Column:
    """Signed area and first moments of ring ``k`` of a polygon relative to (ox, oy).

    One pass of shoelace sums over the closed ring; the outer ring (k = 0) adds its absolute
    area and holes subtract theirs, whatever the winding.
    """
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    none = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    sign = F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0))

    def segment(i: Column) -> Column:
        x0, y0 = ring[i][0] - ox, ring[i][1] - oy
        x1, y1 = ring[i + 1][0] - ox, ring[i + 1][1] - oy
        return F.struct((x0 * y1 - x1 * y0).alias("c"), (x0 + x1).alias("sx"), (y0 + y1).alias("sy"))

    def step(acc: Column, seg: Column) -> Column:
        return F.struct(
            (acc["a2"] + seg["c"]).alias("a2"),
            (acc["mx"] + seg["sx"] * seg["c"]).alias("mx"),
            (acc["my"] + seg["sy"] * seg["c"]).alias("my"),
        )

    def finish(acc: Column) -> Column:
        orient = sign * F.signum(acc["a2"])
        return F.struct(
            (sign * F.abs(acc["a2"]) / 2.0).alias("area"),
            (orient * acc["mx"] / 6.0).alias("mx"),
            (orient * acc["my"] / 6.0).alias("my"),
        )

    segments = F.transform(F.sequence(F.lit(0), F.size(ring) - 2), segment)
    sums = F.aggregate(segments, zero, step, finish)
    return F.when(F.size(ring) >= 2, sums).otherwise(none)


def boundary_centroids(boundaries: DataFrame, keys: list[str]) -> DataFrame:
    """Planar area-weighted centre of each feature: outer rings add area and holes subtract it,
    whatever their winding; parts combine by area. Zero area gives null lat and lon; null
    geometry, points and lines give null lat, lon and area. Sums are taken relative to the feature's first vertex
    to keep precision."""
    g = F.col("geometry")
    first = F.lit(0)
    origin = F.get(F.get(F.get(g["parts"], first), first), first)
    base = boundaries.select(
        *keys, g.alias("_g"), F.struct(F.get(origin, first).alias("x"), F.get(origin, F.lit(1)).alias("y")).alias("_o")
    )
    ox, oy = F.col("_o")["x"], F.col("_o")["y"]
    terms = F.flatten(
        F.transform(F.col("_g")["parts"], lambda poly: F.transform(poly, lambda r, k: _ring_terms(r, k, ox, oy)))
    )
    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc: Column, t: Column) -> Column:
        return F.struct(
            (acc["area"] + t["area"]).alias("area"),
            (acc["mx"] + t["mx"]).alias("mx"),
            (acc["my"] + t["my"]).alias("my"),
        )

    def centre(acc: Column) -> Column:
        area = acc["area"]
        positive = area > 0
        return F.struct(
            F.when(positive, acc["my"] / area + oy).alias("lat"),
            F.when(positive, acc["mx"] / area + ox).alias("lon"),
            F.greatest(area, F.lit(0.0)).alias("area"),
        )

    result = F.when(is_area(F.col("_g")), F.aggregate(terms, zero, add, centre))
    return base.select(*keys, result.alias("_c")).select(*keys, "_c.lat", "_c.lon", "_c.area")
