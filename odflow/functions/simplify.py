"""Topology-preserving Douglas-Peucker simplification of one polygon feature.

Runs inside Spark tasks on one decoded geometry at a time. Each ring is first reduced by
Douglas and Peucker's method (1973) with point-to-segment distances, keeping at least three
distinct vertices, so every dropped vertex lies within the tolerance of the segment that
replaces it. A shortcut is then accepted only if the feature stays valid: no segment of any
ring crosses or touches a non-adjacent segment of the same or another ring, and no vertex of
another ring lies between the shortcut and the vertices it drops, so that every ring stays on its
side of every other. Offending shortcuts get back their farthest dropped vertex and the checks
repeat; since the input's own edges are never shortcuts, this ends at the latest when a ring is
back to its input.
"""

from __future__ import annotations

import numpy as np

from odflow.functions.wkb import Geometry
from odflow.schema import AREA_TYPES


def _seg_dist(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of points ``p`` (n, 2) to the segment a-b."""
    d = b - a
    dd = float(d @ d)
    if dd == 0.0:
        return np.hypot(p[:, 0] - a[0], p[:, 1] - a[1])
    t = np.clip(((p - a) @ d) / dd, 0.0, 1.0)
    q = a + t[:, None] * d
    return np.hypot(p[:, 0] - q[:, 0], p[:, 1] - q[:, 1])


def _farthest(ring: np.ndarray, i: int, j: int) -> tuple[int, float]:
    """Index and distance of the vertex strictly between i and j farthest from segment i-j."""
    if j - i < 2:
        return -1, 0.0
    d = _seg_dist(ring[i + 1 : j], ring[i], ring[j])
    k = int(np.argmax(d))
    return i + 1 + k, float(d[k])


def ring_keep(ring: np.ndarray, tolerance: float) -> list[int]:
    """Douglas-Peucker kept indices of a closed ring (first index 0, last the closing point)."""
    n = len(ring)
    m = n - 1  # distinct vertices; ring[m] repeats ring[0]
    if m <= 3:
        return list(range(n))
    dist0 = np.hypot(ring[:m, 0] - ring[0, 0], ring[:m, 1] - ring[0, 1])
    anchor = int(np.argmax(dist0))
    if anchor == 0:
        return list(range(n))
    keep = {0, anchor, m}
    stack = [(0, anchor), (anchor, m)]
    while stack:
        i, j = stack.pop()
        k, d = _farthest(ring, i, j)
        if k >= 0 and d > tolerance:
            keep.add(k)
            stack.extend([(i, k), (k, j)])
    if len(keep) < 4:  # fewer than three distinct vertices: add the farthest from the chord
        best, best_d = -1, -1.0
        for i, j in ((0, anchor), (anchor, m)):
            k, d = _farthest(ring, i, j)
            if k >= 0 and d > best_d:
                best, best_d = k, d
        if best >= 0:
            keep.add(best)
    return sorted(keep)


def _candidate_pairs(lo: np.ndarray, hi: np.ndarray, chunk: int = 1 << 20):
    """Pairs (i, j), i < j, of segments whose bounding boxes overlap on x, by sort and sweep.

    Yields index arrays in chunks of at most about ``chunk`` pairs, so a feature with very many
    segments never needs a quadratic table in memory.
    """
    order = np.argsort(lo[:, 0], kind="stable")
    xs = lo[order, 0]
    stop = np.searchsorted(xs, hi[order, 0], side="right")
    counts = np.maximum(stop - np.arange(len(order)) - 1, 0)
    start = 0
    while start < len(order):
        total = np.cumsum(counts[start:])
        end = start + int(np.searchsorted(total, chunk, side="right")) + 1
        end = min(end, len(order))
        idx = np.arange(start, end)
        c = counts[start:end]
        if c.sum() > 0:
            first = np.repeat(idx, c)
            offs = np.arange(int(c.sum())) - np.repeat(np.cumsum(c) - c, c)
            second = first + 1 + offs
            yield order[first], order[second]
        start = end


def _crossing_pairs(a: np.ndarray, b: np.ndarray, ring_id: np.ndarray, pos: np.ndarray,
                    ring_len: np.ndarray) -> np.ndarray:
    """Indices (i, j) of segment pairs that intersect, adjacent segments of a ring excluded."""
    lo = np.minimum(a, b)
    hi = np.maximum(a, b)
    hits = []
    for ii, jj in _candidate_pairs(lo, hi):
        keep = (lo[ii, 1] <= hi[jj, 1]) & (lo[jj, 1] <= hi[ii, 1])
        same = ring_id[ii] == ring_id[jj]
        gap = np.abs(pos[ii] - pos[jj])
        adjacent = same & ((gap == 1) | (gap == ring_len[ii] - 1))
        keep &= ~adjacent
        ii, jj = ii[keep], jj[keep]
        if len(ii) == 0:
            continue
        p1, p2, p3, p4 = a[ii], b[ii], a[jj], b[jj]

        def orient(p, q, r):
            return (q[:, 0] - p[:, 0]) * (r[:, 1] - p[:, 1]) - (q[:, 1] - p[:, 1]) * (r[:, 0] - p[:, 0])

        d1, d2 = orient(p3, p4, p1), orient(p3, p4, p2)
        d3, d4 = orient(p1, p2, p3), orient(p1, p2, p4)
        # Touching counts as crossing; collinear pairs reach here only with overlapping boxes.
        cross = (d1 * d2 <= 0) & (d3 * d4 <= 0)
        hits.append(np.stack([ii[cross], jj[cross]], axis=1))
    if not hits:
        return np.zeros((0, 2), dtype=np.int64)
    return np.concatenate(hits)


def _inside(pt: np.ndarray, ring: np.ndarray) -> bool:
    """Even-odd point-in-ring test."""
    x, y = pt
    xs, ys = ring[:-1, 0], ring[:-1, 1]
    xe, ye = ring[1:, 0], ring[1:, 1]
    straddle = (ys > y) != (ye > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = xs + (y - ys) * (xe - xs) / (ye - ys)
    return bool(np.count_nonzero(straddle & (x < xint)) % 2)


def simplify_feature(geom: Geometry | None, tolerance: float) -> Geometry | None:
    """Simplify every ring of a feature at ``tolerance`` while keeping the feature valid.

    Points, lines and polygons without a ring come back as they are.
    """
    if geom is None or geom[0] not in AREA_TYPES or not all(len(r) for rings in geom[1] for r in rings):
        return geom
    kind, parts = geom
    rings = [r for rings in parts for r in rings]
    if not rings:
        return geom
    keep = [ring_keep(r, tolerance) for r in rings]
    while True:  # each round restores a vertex, so it ends with the original ring at the latest
        a_list, b_list, rid, pos, rlen, span = [], [], [], [], [], []
        for r, (ring, kept) in enumerate(zip(rings, keep)):
            idx = np.asarray(kept)
            a_list.append(ring[idx[:-1]])
            b_list.append(ring[idx[1:]])
            nseg = len(idx) - 1
            rid.append(np.full(nseg, r))
            pos.append(np.arange(nseg))
            rlen.append(np.full(nseg, nseg))
            span.extend((r, int(idx[s]), int(idx[s + 1])) for s in range(nseg))
        a = np.concatenate(a_list)
        b = np.concatenate(b_list)
        pairs = _crossing_pairs(a, b, np.concatenate(rid), np.concatenate(pos), np.concatenate(rlen))
        refine: set[int] = set()
        for i, j in pairs:
            for s in (int(i), int(j)):
                if span[s][2] - span[s][1] > 1:
                    refine.add(s)
        if not refine:
            refine = _side_faults(rings, keep, span)
        if not refine:
            break
        for s in refine:
            r, i, j = span[s]
            k, _ = _farthest(rings[r], i, j)
            if k >= 0:
                keep[r] = sorted(set(keep[r]) | {k})
    out_rings = [ring[np.asarray(kept)] for ring, kept in zip(rings, keep)]
    out_parts, it = [], iter(out_rings)
    for rs in parts:
        out_parts.append([next(it) for _ in rs])
    return kind, out_parts


def _side_faults(rings: list[np.ndarray], keep: list[list[int]], span: list[tuple[int, int, int]]) -> set[int]:
    """Shortcuts that would move a vertex of another ring to their ring's other side.

    Vertices are sorted by longitude, so that a shortcut looks only at those near it.
    """
    if len(rings) == 1:
        return set()
    vertices = np.concatenate([ring[kept[:-1]] for ring, kept in zip(rings, keep)])
    ring_of = np.repeat(np.arange(len(rings)), [len(kept) - 1 for kept in keep])
    order = np.argsort(vertices[:, 0], kind="stable")
    vertices, ring_of = vertices[order], ring_of[order]
    faults = set()
    for s, (r, i, j) in enumerate(span):
        if j - i < 2:
            continue
        region = rings[r][[*range(i, j + 1), i]]
        (left, low), (right, high) = region.min(axis=0), region.max(axis=0)
        near = slice(np.searchsorted(vertices[:, 0], left), np.searchsorted(vertices[:, 0], right, side="right"))
        lat = vertices[near, 1]
        others = vertices[near][(ring_of[near] != r) & (lat >= low) & (lat <= high)]
        if any(_inside(v, region) for v in others):
            faults.add(s)
    return faults


def count_points(geom: Geometry | None) -> int:
    """Ring points of a feature, closing points included."""
    if geom is None:
        return 0
    return int(sum(len(r) for rings in geom[1] for r in rings))
