"""Exact predicates between a polygon and one extent polygon.

These plain functions test one shape at a time, in a script or as a check. Tables
go through :mod:`roofline.operators.areas`, which gives the same answers as joins.
A point is *in* the extent when it lies in the closed shell and not in the
open interior of a hole.
"""

from __future__ import annotations

from collections.abc import Sequence

Ring = Sequence[tuple[float, float]]
Polygon = Sequence[Ring]


def _cross(ax: float, ay: float, bx: float, by: float, px: float, py: float) -> float:
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def on_segment(ax: float, ay: float, bx: float, by: float, px: float, py: float) -> bool:
    """The point lies on the closed segment a-b."""
    return (_cross(ax, ay, bx, by, px, py) == 0
            and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by))


def ring_edges(ring: Ring):
    for i in range(len(ring) - 1):
        yield ring[i][0], ring[i][1], ring[i + 1][0], ring[i + 1][1]


def on_boundary(poly: Polygon, px: float, py: float) -> bool:
    return any(on_segment(*e, px, py) for ring in poly for e in ring_edges(ring))


def crossing_inside(poly: Polygon, px: float, py: float) -> bool:
    """Even-odd rule over all rings (inside the shell, outside the holes)."""
    inside = False
    for ring in poly:
        for ax, ay, bx, by in ring_edges(ring):
            if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                inside = not inside
    return inside


def point_in_extent(poly: Polygon, px: float, py: float) -> bool:
    """Closed shell, open holes: every ring boundary belongs to the extent."""
    return on_boundary(poly, px, py) or crossing_inside(poly, px, py)


def point_strictly_inside(poly: Polygon, px: float, py: float) -> bool:
    return not on_boundary(poly, px, py) and crossing_inside(poly, px, py)


def segments_meet(a: tuple[float, float, float, float], b: tuple[float, float, float, float]) -> bool:
    """Closed segments share at least one point."""
    ax, ay, bx, by = a
    cx, cy, dx, dy = b
    d1, d2 = _cross(cx, cy, dx, dy, ax, ay), _cross(cx, cy, dx, dy, bx, by)
    d3, d4 = _cross(ax, ay, bx, by, cx, cy), _cross(ax, ay, bx, by, dx, dy)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return (on_segment(cx, cy, dx, dy, ax, ay) or on_segment(cx, cy, dx, dy, bx, by)
            or on_segment(ax, ay, bx, by, cx, cy) or on_segment(ax, ay, bx, by, dx, dy))


def _split_params(edge: tuple[float, float, float, float], other: Polygon) -> list[float]:
    """Parameters along ``edge`` where it meets any edge of ``other``, plus 0 and 1."""
    ax, ay, bx, by = edge
    ux, uy = bx - ax, by - ay
    ts = {0.0, 1.0}
    for ring in other:
        for cx, cy, dx, dy in ring_edges(ring):
            vx, vy = dx - cx, dy - cy
            den = ux * vy - uy * vx
            if den != 0:
                t = ((cx - ax) * vy - (cy - ay) * vx) / den
                s = ((cx - ax) * uy - (cy - ay) * ux) / den
                if 0 <= t <= 1 and 0 <= s <= 1:
                    ts.add(t)
            seg2 = ux * ux + uy * uy
            if seg2 > 0:
                for qx, qy in ((cx, cy), (dx, dy)):
                    if on_segment(ax, ay, bx, by, qx, qy):
                        ts.add(((qx - ax) * ux + (qy - ay) * uy) / seg2)
    return sorted(ts)


def polygon_within(poly: Polygon, extent: Polygon) -> bool:
    """Every point of ``poly`` (edges included) lies in ``extent``.

    Vertices alone do not prove it for a concave or holed extent: each edge is
    split where it meets the extent's boundary and every piece's midpoint is
    tested. A hole is then wholly inside or outside the polygon, so one of its
    interior points decides, also where both share corners or edges.
    """
    for ring in poly:
        for x, y in ring:
            if not point_in_extent(extent, x, y):
                return False
        for edge in ring_edges(ring):
            ts = _split_params(edge, extent)
            ax, ay, bx, by = edge
            for t0, t1 in zip(ts, ts[1:]):
                tm = (t0 + t1) / 2
                if not point_in_extent(extent, ax + tm * (bx - ax), ay + tm * (by - ay)):
                    return False
    for hole in extent[1:]:
        inner = interior_point(hole)
        if inner and point_strictly_inside(poly, *inner):
            return False
    return True


def interior_point(ring: Ring) -> tuple[float, float] | None:
    """A point strictly inside a ring, halfway between two crossings of a level that meets no vertex."""
    levels = sorted({y for _, y in ring})
    if len(levels) < 2:
        return None
    y = (levels[0] + levels[1]) / 2
    xs = sorted(ax + (y - ay) * (bx - ax) / (by - ay) for ax, ay, bx, by in ring_edges(ring) if (ay < y) != (by < y))
    return ((xs[0] + xs[1]) / 2, y)


def box_meets_extent(xmin: float, ymin: float, xmax: float, ymax: float, extent: Polygon) -> bool:
    """The closed rectangle shares at least one point with the extent."""
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    rect = [corners]
    if any(xmin <= x <= xmax and ymin <= y <= ymax for x, y in extent[0]):
        return True
    if any(point_in_extent(extent, x, y) for x, y in corners[:4]):
        return True
    rect_edges = list(ring_edges(rect[0]))
    for ring in extent:
        for e in ring_edges(ring):
            if any(segments_meet(e, r) for r in rect_edges):
                return True
    return False


def ring_area(ring: Ring) -> float:
    if len(ring) < 2:
        return 0.0
    ox, oy = ring[0]
    s = 0.0
    for ax, ay, bx, by in ring_edges(ring):
        s += (ax - ox) * (by - oy) - (bx - ox) * (ay - oy)
    return abs(s) / 2


def polygon_area(poly: Polygon) -> float:
    """Shell area minus hole areas."""
    if not poly:
        return 0.0
    return ring_area(poly[0]) - sum(ring_area(r) for r in poly[1:])


def as_polygon(value) -> list[list[tuple[float, float]]]:
    """Normalise nested lists, dicts or Rows of x/y into a list of rings of tuples."""
    rings = []
    if value is None:
        return rings
    for ring in value:
        pts = []
        for p in ring:
            if isinstance(p, dict):
                pts.append((float(p["x"]), float(p["y"])))
            elif hasattr(p, "x"):
                pts.append((float(p.x), float(p.y)))
            else:
                pts.append((float(p[0]), float(p[1])))
        rings.append(pts)
    return rings
