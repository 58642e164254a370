"""Boundary coding, outlines, centroids and simplification, checked against known shapes and
against the JTS geometry library that ships with Spark."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from odflow.functions import simplify, wkb
from odflow.operators import geometry as G


def poly(*rings):
    return ("Polygon", [[np.asarray(r, dtype=float) for r in rings]])


def multi(*parts):
    return ("MultiPolygon", [[np.asarray(r, dtype=float) for r in rings] for rings in parts])


HOLE = poly([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)])
ISLANDS = multi([[(10, 0), (12, 0), (12, 2), (10, 2), (10, 0)]], [[(14, 0), (15, 0), (15, 1), (14, 1), (14, 0)]])
DENT = poly([(0, 0), (2, 0.03), (4, 0), (4, 4), (0, 4), (0, 0)])
SPECK = poly([(0, 0), (0.01, 0), (0.01, 0.01), (0, 0.01), (0, 0)])
GUARDED = poly([(0, 0), (2, -0.1), (4, 0), (4, 4), (0, 4), (0, 0)], [(1.9, -0.05), (2.1, -0.05), (2, 0.5), (1.9, -0.05)])
EDGE_START = poly([(2, 0), (4, 0), (4, 4), (0, 4), (0, 0), (2, 0)])


def frame(spark, geoms):
    rows = [(i, wkb.encode(g)) for i, g in enumerate(geoms)]
    return G.decode_geometry(spark.createDataFrame(rows, "id bigint, geometry binary"))


def jts(spark):
    return spark.sparkContext._jvm.org.locationtech.jts


def jts_geometry(spark, geom):
    reader = jts(spark).io.WKBReader()
    return reader.read(bytearray(wkb.encode(geom)))


def test_wkb_round_trip_is_bit_exact():
    for g in (HOLE, ISLANDS, DENT):
        back = wkb.decode(wkb.encode(g))
        assert back[0] == g[0]
        for a, b in zip(back[1], g[1]):
            for ra, rb in zip(a, b):
                assert np.array_equal(ra, rb)


def test_big_endian_and_3d_wkb_decode():
    import struct

    ring = [(0.0, 0.0, 5.0), (1.0, 0.0, 5.0), (1.0, 1.0, 5.0), (0.0, 0.0, 5.0)]
    body = struct.pack(">BII", 0, 1003, 1) + struct.pack(">I", len(ring))
    body += b"".join(struct.pack(">ddd", *v) for v in ring)
    kind, parts = wkb.decode(body)
    assert kind == "Polygon"
    assert parts[0][0].tolist() == [[0, 0], [1, 0], [1, 1], [0, 0]]


def test_decode_keeps_nulls_and_arrow_round_trip(spark):
    df = frame(spark, [HOLE, None, ISLANDS])
    rows = {r.id: r.geometry for r in df.collect()}
    assert rows[1] is None
    assert rows[0].type == "Polygon" and len(rows[0].parts) == 1 and len(rows[0].parts[0]) == 2
    assert rows[2].type == "MultiPolygon" and len(rows[2].parts) == 2
    back = {r.id: r.geometry for r in G.decode_geometry(G.encode_geometry(df)).collect()}
    assert back == rows


def test_outlines_skip_holes_and_null(spark):
    out = G.boundary_outlines(frame(spark, [HOLE, ISLANDS, None]), "id").collect()
    by = {(r.id, r.part): r for r in out}
    assert set(by) == {(0, 0), (1, 0), (1, 1)}
    assert len(by[(0, 0)].lons) == 5
    assert by[(1, 1)].lons[0] == 14.0


def test_centroids_of_known_shapes(spark):
    out = {r.id: r for r in G.boundary_centroids(frame(spark, [HOLE, ISLANDS, None]), ["id"]).collect()}
    assert (out[0].lon, out[0].lat) == pytest.approx((2.033333, 2.033333), abs=1e-6)
    assert out[0].area == pytest.approx(15.0)
    assert (out[1].lon, out[1].lat) == pytest.approx((11.7, 0.9), abs=1e-9)
    assert out[2].lat is None and out[2].area is None


def test_centroid_ignores_winding(spark):
    cw = poly([(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)], [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)])
    out = G.boundary_centroids(frame(spark, [cw]), ["id"]).first()
    assert (out.lon, out.lat) == pytest.approx((2.033333, 2.033333), abs=1e-6)


def test_zero_area_gives_null_centre(spark):
    flat = poly([(0, 0), (1, 0), (2, 0), (0, 0)])
    out = G.boundary_centroids(frame(spark, [flat]), ["id"]).first()
    assert out.lat is None and out.lon is None and out.area == 0.0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_centroids_match_jts_on_stored_shapes(spark, data_root, folder):
    from odflow.sources.tables import load

    shapes = G.decode_geometry(load(spark, f"{data_root}/{folder}", "district_shapes"))
    ours = G.boundary_centroids(shapes, ["district_code"]).where(F.col("lat").isNotNull()).collect()
    raw = {r.district_code: r.geometry for r in load(spark, f"{data_root}/{folder}", "district_shapes").collect()}
    reader = jts(spark).io.WKBReader()
    for r in ours:
        g = reader.read(bytearray(raw[r.district_code]))
        c = g.getCentroid()
        assert (r.lon, r.lat) == pytest.approx((c.getX(), c.getY()), abs=1e-7)
        assert r.area == pytest.approx(g.getArea(), rel=1e-9)


def simplified(g, tol):
    return simplify.simplify_feature(g, tol)


def test_dent_at_each_tolerance():
    assert simplify.count_points(simplified(DENT, 0.02)) == 6
    for tol in (0.05, 0.08, 0.15):
        assert simplify.count_points(simplified(DENT, tol)) == 5


def test_speck_keeps_four_points():
    for tol in (0.02, 0.15, 5.0):
        assert simplify.count_points(simplified(SPECK, tol)) >= 4


def test_guarded_hole_stays_whole():
    out = simplified(GUARDED, 0.15)
    assert simplify.count_points(out) == 10


def test_start_on_an_edge_stays_the_square():
    out = simplified(EDGE_START, 0.05)
    assert simplify.count_points(out) in (5, 6)


def _vertex_subset_in_order(original: np.ndarray, kept: np.ndarray) -> bool:
    pos = 0
    for v in kept[:-1]:
        while pos < len(original) and not np.array_equal(original[pos], v):
            pos += 1
        if pos == len(original):
            return False
    return True


def _max_gap(original: np.ndarray, kept: np.ndarray) -> float:
    a, b = kept[:-1], kept[1:]
    worst = 0.0
    for p in original:
        d = b - a
        dd = (d * d).sum(axis=1)
        t = np.clip(((p - a) * d).sum(axis=1) / np.where(dd == 0, 1, dd), 0, 1)
        q = a + t[:, None] * d
        worst = max(worst, float(np.min(np.hypot(*(p - q).T))))
    return worst


@pytest.mark.parametrize("folder,table,key,tol", [
    ("sf0.001", "district_shapes", "district_code", 0.02),
    ("sf0.001", "district_shapes", "district_code", 0.08),
    ("odd", "district_shapes", "district_code", 0.02),
    ("odd", "state_shapes", "state_name", 0.15),
])
def test_simplified_stored_shapes_are_valid_and_within_tolerance(spark, data_root, folder, table, key, tol):
    from odflow.sources.tables import load

    shapes = G.decode_geometry(load(spark, f"{data_root}/{folder}", table))
    if table == "state_shapes":
        shapes = shapes.withColumn("district_code", F.xxhash64("state_name", "state_code", "geometry"))
    simp = G.simplify_boundaries(shapes, tol, "district_code")
    before = {r.district_code: r.geometry for r in shapes.collect()}
    after = {r.district_code: r for r in simp.collect()}
    assert set(before) == set(after)
    wkb_reader = jts(spark).io.WKBReader()
    checked = 0
    for code, g in before.items():
        out = after[code]
        if g is None:
            assert out.geometry is None
            continue
        assert out.geometry.type == g.type
        assert len(out.geometry.parts) == len(g.parts)
        total = 0
        for p_in, p_out in zip(g.parts, out.geometry.parts):
            assert len(p_in) == len(p_out)
            for r_in, r_out in zip(p_in, p_out):
                r_in, r_out = np.asarray(r_in), np.asarray(r_out)
                assert len(r_out) >= 4 and np.array_equal(r_out[0], r_out[-1])
                assert _vertex_subset_in_order(r_in, r_out)
                assert _max_gap(r_in, r_out) <= tol + 1e-12
                total += len(r_out)
        assert out.points == total
        decoded = (out.geometry.type, [[np.asarray(r) for r in p] for p in out.geometry.parts])
        orig_valid = wkb_reader.read(bytearray(wkb.encode((g.type, [[np.asarray(r) for r in p] for p in g.parts])))).isValid()
        if orig_valid:
            assert wkb_reader.read(bytearray(wkb.encode(decoded))).isValid(), code
        checked += 1
    assert checked >= 0.9 * len(before)


def test_ewkb_with_srid_decodes():
    import struct

    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    body = struct.pack("<BI", 1, 3 | 0x20000000) + struct.pack("<I", 4326) + struct.pack("<II", 1, len(ring))
    body += b"".join(struct.pack("<dd", *v) for v in ring)
    kind, parts = wkb.decode(body)
    assert kind == "Polygon" and parts[0][0].tolist() == [list(v) for v in ring]


HOLE_IN_A_BAY = poly(
    [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)],
    [(2, 2), (8, 2), (8, 8), (5.01, 8), (5, 7.985), (4.99, 8), (2, 8), (2, 2)],
    [(4.998, 7.995), (5.002, 7.995), (5, 7.99), (4.998, 7.995)],
)
ISLAND_IN_A_LAKE = multi(
    [
        [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)],
        [(2, 2), (8, 2), (8, 8), (5.01, 8), (5, 8.015), (4.99, 8), (2, 8), (2, 2)],
    ],
    [[(4.998, 8.005), (5.002, 8.005), (5, 8.01), (4.998, 8.005)]],
)


@pytest.mark.parametrize("feature", [HOLE_IN_A_BAY, ISLAND_IN_A_LAKE])
def test_rings_in_bays_stay_on_their_side(spark, feature):
    assert jts_geometry(spark, feature).isValid()
    out = simplified(feature, 0.02)
    assert jts_geometry(spark, out).isValid()


def test_many_parts_are_simplified_in_seconds():
    import time

    angle = np.linspace(0, 2 * np.pi, 30)
    circle = np.stack([np.cos(angle), np.sin(angle)], axis=1) * 0.3
    circle[-1] = circle[0]
    islands = ("MultiPolygon", [[circle + (k % 70, k // 70)] for k in range(5000)])
    start = time.monotonic()
    out = simplified(islands, 0.05)
    assert time.monotonic() - start < 20
    assert simplify.count_points(out) < simplify.count_points(islands) / 2


POINT = ("Point", [[np.array([[3.0, 4.0]])]])
EMPTY = ("Polygon", [[]])
LINES = ("MultiLineString", [[np.array([[0.0, 0], [1, 1]])], [np.array([[2.0, 2], [3, 3], [4, 2]])]])
DOTS = ("MultiPoint", [[np.array([[1.0, 2]])], [np.array([[3.0, 4]])]])


def test_other_geometry_passes_through_every_step(spark):
    df = frame(spark, [POINT, EMPTY, LINES, DOTS, None, HOLE])
    before = df.collect()
    assert {r.id for r in G.boundary_outlines(df, "id").collect()} == {5}
    centres = {r.id: r.area for r in G.boundary_centroids(df, ["id"]).collect()}
    assert centres == {0: None, 1: 0.0, 2: None, 3: None, 4: None, 5: 15.0}
    simple = G.simplify_boundaries(df, 0.02, "id").collect()
    assert [r.geometry for r in simple] == [r.geometry for r in before]
    assert [r.points for r in simple] == [0, 0, 0, 0, 0, 10]
    for g in (POINT, LINES, DOTS):
        assert jts_geometry(spark, g).getGeometryType() == g[0]
