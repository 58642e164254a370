"""WKB coding and the Arrow form of decoded geometry.

Decoded geometry is a list of parts; a part is a list of lines; a line is an (n, 2) float64 array
of (lon, lat) vertices. The parts of polygons hold rings, outer ring first, closing point kept. A
line string is one line and a point a line of one vertex, each a part of its own. These helpers run
inside Spark tasks (``mapInArrow``) on one batch at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

POINT, LINE, POLYGON = 1, 2, 3
#: How much higher the code of a type of many members is than that of the member.
MULTI = 3
TYPE_NAMES = {
    1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon"
}
TYPE_CODES = {v: k for k, v in TYPE_NAMES.items()}

Geometry = tuple[str, list[list[np.ndarray]]]


def _header(buf: memoryview, off: int) -> tuple[str, int, int, int]:
    """Byte order, geometry type, coordinate dimension and the offset after the header.

    Reads ISO WKB (type codes 1000s Z, 2000s M, 3000s ZM) and EWKB (Z, M and SRID flags; the
    SRID itself is skipped).
    """
    order = "<" if buf[off] == 1 else ">"
    (code,) = struct.unpack_from(order + "I", buf, off + 1)
    off += 5
    dims = 2
    if code & 0x80000000:  # EWKB Z flag
        dims += 1
    if code & 0x40000000:  # EWKB M flag
        dims += 1
    if code & 0x20000000:  # EWKB SRID flag: a 4-byte SRID follows the type
        off += 4
    code &= 0x0FFFFFFF
    if code >= 1000:
        dims = 2 + {1: 1, 2: 1, 3: 2}[code // 1000]
        code %= 1000
    return order, code, dims, off


def _count(buf: memoryview, off: int, order: str) -> tuple[int, int]:
    return struct.unpack_from(order + "I", buf, off)[0], off + 4


def _part(buf: memoryview, off: int, order: str, code: int, dims: int) -> tuple[list[np.ndarray], int]:
    """The lines of one point, line string or polygon and the offset after it."""
    n_lines, off = _count(buf, off, order) if code == POLYGON else (1, off)
    lines = []
    dtype = np.dtype(np.float64).newbyteorder(order)
    for _ in range(n_lines):
        n, off = (1, off) if code == POINT else _count(buf, off, order)
        coords = np.frombuffer(buf, dtype=dtype, count=n * dims, offset=off).reshape(n, dims)
        if code == POINT and np.isnan(coords[0, 0]):  # an empty point
            coords = coords[:0]
        lines.append(np.ascontiguousarray(coords[:, :2], dtype=np.float64))
        off += 8 * n * dims
    return lines, off


def decode(wkb: bytes | None) -> Geometry | None:
    """Decode one WKB geometry other than a collection; a third or fourth coordinate is ignored."""
    if wkb is None:
        return None
    buf = memoryview(wkb)
    order, code, dims, off = _header(buf, 0)
    if code not in TYPE_NAMES:
        raise ValueError(f"unsupported WKB geometry type {code}")
    if code <= MULTI:
        return TYPE_NAMES[code], [_part(buf, off, order, code, dims)[0]]
    n_parts, off = _count(buf, off, order)
    parts = []
    for _ in range(n_parts):
        p_order, p_code, p_dims, off = _header(buf, off)
        if p_code != code - MULTI:
            raise ValueError(f"{TYPE_NAMES[code]} member of WKB type {p_code}")
        lines, off = _part(buf, off, p_order, p_code, p_dims)
        parts.append(lines)
    return TYPE_NAMES[code], parts


def _encoded_part(code: int, lines: Sequence[np.ndarray]) -> bytes:
    """A point, line string or polygon with its header; an empty point has NaN coordinates."""
    out = [b"\x01", struct.pack("<I", code)]
    if code == POLYGON:
        out.append(struct.pack("<I", len(lines)))
    elif not len(lines) or not len(lines[0]):
        lines = [np.full((1, 2), np.nan) if code == POINT else np.empty((0, 2))]
    for line in lines:
        if code != POINT:
            out.append(struct.pack("<I", len(line)))
        out.append(np.ascontiguousarray(line, dtype="<f8").tobytes())
    return b"".join(out)


def encode(geom: Geometry | None) -> bytes | None:
    """Little-endian 2-D WKB of a decoded geometry."""
    if geom is None:
        return None
    kind, parts = geom
    code = TYPE_CODES[kind]
    if code <= MULTI:
        return _encoded_part(code, parts[0] if parts else [])
    members = [_encoded_part(code - MULTI, lines) for lines in parts]
    return b"".join([b"\x01", struct.pack("<II", code, len(parts)), *members])


def to_arrow(geoms: Iterable[Geometry | None]) -> pa.StructArray:
    """Arrow struct<type, parts: list<list<list<list<double>>>>> of decoded geometries.

    Built from flat offset arrays, so no Python object is made per vertex.
    """
    types, valid = [], []
    part_off, ring_off, vert_off = [0], [0], [0]
    chunks = []
    n_parts = n_rings = n_verts = 0
    for g in geoms:
        if g is None:
            types.append(None)
            valid.append(False)
            part_off.append(n_parts)
            continue
        kind, parts = g
        types.append(kind)
        valid.append(True)
        for rings in parts:
            for r in rings:
                chunks.append(r.reshape(-1))
                n_verts += len(r)
                vert_off.append(n_verts)
            n_rings += len(rings)
            ring_off.append(n_rings)
        n_parts += len(parts)
        part_off.append(n_parts)
    flat = np.concatenate(chunks) if chunks else np.zeros(0, dtype=np.float64)
    vertex = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * n_verts + 1, 2, dtype=np.int32)), pa.array(flat))
    ring = pa.ListArray.from_arrays(pa.array(np.asarray(vert_off, dtype=np.int32)), vertex)
    poly = pa.ListArray.from_arrays(pa.array(np.asarray(ring_off, dtype=np.int32)), ring)
    mask = pa.array([not v for v in valid], type=pa.bool_())
    parts_arr = pa.ListArray.from_arrays(pa.array(np.asarray(part_off, dtype=np.int32)), poly, mask=mask)
    type_arr = pa.array(types, type=pa.string())
    return pa.StructArray.from_arrays([type_arr, parts_arr], names=["type", "parts"], mask=mask)


def from_arrow(arr: pa.Array) -> list[Geometry | None]:
    """Decoded geometries from an Arrow geometry struct column (the inverse of ``to_arrow``)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    types = arr.field("type").to_pylist()
    parts = arr.field("parts")
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    p_off = np.asarray(parts.offsets)
    polys = parts.values
    r_off = np.asarray(polys.offsets)
    rings = polys.values
    v_off = np.asarray(rings.offsets)
    verts = rings.values
    c_off = np.asarray(verts.offsets)
    flat = np.asarray(verts.values.to_numpy(zero_copy_only=False), dtype=np.float64)
    out: list[Geometry | None] = []
    for i in range(len(arr)):
        if not valid[i] or types[i] is None:
            out.append(None)
            continue
        geom_parts = []
        for p in range(p_off[i], p_off[i + 1]):
            geom_rings = []
            for r in range(r_off[p], r_off[p + 1]):
                v0, v1 = v_off[r], v_off[r + 1]
                starts = c_off[v0:v1]
                ring = np.stack([flat[starts], flat[starts + 1]], axis=1) if v1 > v0 else np.zeros((0, 2))
                geom_rings.append(ring)
            geom_parts.append(geom_rings)
        out.append((types[i], geom_parts))
    return out


def geometry_types(geoms: Iterable[Geometry | None]) -> list[str]:
    """Sorted distinct geometry type names present."""
    return sorted({g[0] for g in geoms if g is not None})


def bbox(geoms: Iterable[Geometry | None]) -> list[float] | None:
    """[min lon, min lat, max lon, max lat] over all vertices, or None without vertices."""
    lines = [line for g in geoms if g is not None for lines in g[1] for line in lines]
    vertices = np.concatenate(lines) if lines else np.empty((0, 2))
    if not len(vertices):
        return None
    return [*vertices.min(axis=0).tolist(), *vertices.max(axis=0).tolist()]
