"""Polygon expressions on plain Spark columns.

A polygon is ``array<array<struct<x:double,y:double>>>``: closed rings, the
shell first, then holes, either orientation. Everything here is a Spark SQL
expression (higher-order functions over the ring arrays), so it runs inside
the JVM next to the rest of the plan; no geometry library is needed.

Coordinates of national grids are large (around 10^5 m) and shoelace sums of
such values lose precision, so area and centroid sums are taken relative to
the polygon's first vertex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges_of_ring(ring: str, body: str) -> str:
    """``zip_with`` over consecutive vertex pairs ``a``, ``b`` of a ring."""
    n = f"greatest(size({ring}) - 1, 0)"
    return f"zip_with(slice({ring}, 1, {n}), slice({ring}, 2, {n}), (a, b) -> {body})"


def ring_stats_expr(geom: str) -> str:
    """Per ring: doubled signed area, first moments and edge-length sums.

    Everything is measured from the first vertex of the shell. The result is
    ``array<struct<a2, mx, my, len, lx, ly>>`` in ring order.
    """
    ox, oy = f"{geom}[0][0].x", f"{geom}[0][0].y"
    per_edge = (
        "named_struct("
        f"'u1', a.x - {ox}, 'v1', a.y - {oy}, 'u2', b.x - {ox}, 'v2', b.y - {oy})"
    )
    acc0 = "named_struct('a2', 0D, 'mx', 0D, 'my', 0D, 'len', 0D, 'lx', 0D, 'ly', 0D)"
    step = (
        "(s, e) -> named_struct("
        "'a2', s.a2 + (e.u1 * e.v2 - e.u2 * e.v1), "
        "'mx', s.mx + (e.u1 + e.u2) * (e.u1 * e.v2 - e.u2 * e.v1), "
        "'my', s.my + (e.v1 + e.v2) * (e.u1 * e.v2 - e.u2 * e.v1), "
        "'len', s.len + hypot(e.u2 - e.u1, e.v2 - e.v1), "
        "'lx', s.lx + hypot(e.u2 - e.u1, e.v2 - e.v1) * (e.u1 + e.u2) / 2, "
        "'ly', s.ly + hypot(e.u2 - e.u1, e.v2 - e.v1) * (e.v1 + e.v2) / 2)"
    )
    return f"transform({geom}, r -> aggregate({_edges_of_ring('r', per_edge)}, {acc0}, {step}))"


def polygon_area(geom: str = "geom") -> Column:
    """Planar area: shell area minus hole areas, whatever the ring orientation."""
    rs = ring_stats_expr(geom)
    return F.expr(
        f"aggregate(transform({rs}, (s, k) -> IF(k = 0, 1D, -1D) * abs(s.a2) / 2), 0D, (x, y) -> x + y)"
    )


def polygon_centroid(geom: str = "geom") -> Column:
    """Area-weighted centroid, holes subtracted, as ``struct<x, y>``.

    A polygon of zero area falls back to the length-weighted centroid of its
    edges, and one of zero length to its first vertex. The centroid may lie
    outside a concave or holed polygon.
    """
    rs = ring_stats_expr(geom)
    ox, oy = f"{geom}[0][0].x", f"{geom}[0][0].y"
    sign = "IF(k = 0, 1D, -1D) * signum(s.a2)"
    sums = (
        f"aggregate(transform({rs}, (s, k) -> named_struct("
        f"'a3', 3 * {sign} * s.a2, 'mx', {sign} * s.mx, 'my', {sign} * s.my, "
        "'len', s.len, 'lx', s.lx, 'ly', s.ly)), "
        "named_struct('a3', 0D, 'mx', 0D, 'my', 0D, 'len', 0D, 'lx', 0D, 'ly', 0D), "
        "(p, q) -> named_struct('a3', p.a3 + q.a3, 'mx', p.mx + q.mx, 'my', p.my + q.my, "
        "'len', p.len + q.len, 'lx', p.lx + q.lx, 'ly', p.ly + q.ly))"
    )
    pick = (
        "named_struct("
        f"'x', {ox} + CASE WHEN t.a3 != 0 THEN t.mx / t.a3 WHEN t.len != 0 THEN t.lx / t.len ELSE 0D END, "
        f"'y', {oy} + CASE WHEN t.a3 != 0 THEN t.my / t.a3 WHEN t.len != 0 THEN t.ly / t.len ELSE 0D END)"
    )
    # aggregate over a one-element array binds the sums to ``t`` once
    return F.expr(
        f"IF({geom} IS NULL OR size({geom}) = 0 OR size({geom}[0]) = 0, NULL, "
        f"aggregate(array({sums}), CAST(NULL AS STRUCT<x: DOUBLE, y: DOUBLE>), (acc, t) -> {pick}))"
    )


def _vertex_coords(geom: str, axis: str) -> str:
    return f"transform(flatten({geom}), p -> p.{axis})"


def bounding_box(geom: str = "geom") -> list[Column]:
    """``xmin, ymin, xmax, ymax`` over every vertex of every ring."""
    xs, ys = _vertex_coords(geom, "x"), _vertex_coords(geom, "y")
    return [
        F.expr(f"array_min({xs})").alias("xmin"),
        F.expr(f"array_min({ys})").alias("ymin"),
        F.expr(f"array_max({xs})").alias("xmax"),
        F.expr(f"array_max({ys})").alias("ymax"),
    ]


def polygon_edges(geom: str = "geom") -> Column:
    """All ring edges as ``array<struct<ax, ay, bx, by>>`` (holes included)."""
    body = "named_struct('ax', a.x, 'ay', a.y, 'bx', b.x, 'by', b.y)"
    return F.expr(f"flatten(transform({geom}, r -> {_edges_of_ring('r', body)}))")


def edges_in_band(edges: str, lo: Column, hi: Column, pad: float = 0.0) -> Column:
    """The edges whose y-range, padded by ``pad``, overlaps ``[lo, hi]``.

    For any point with ``lo <= y <= hi`` these are all the edges the
    membership test can use: a horizontal ray only meets edges spanning the
    point's y, and an edge or vertex within ``pad`` lies within ``pad`` in y.
    """
    p = float(pad)
    return F.filter(F.col(edges), lambda e: (F.greatest(e["ay"], e["by"]) + F.lit(p) >= lo)
                    & (F.least(e["ay"], e["by"]) - F.lit(p) <= hi))


def on_edge_expr(edges: str, px: str, py: str) -> str:
    """SQL test: the point lies on one of the closed ``edges``."""
    return (
        f"exists({edges}, e -> (e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax) = 0 "
        f"AND {px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
        f"AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))"
    )


def crossing_expr(edges: str, px: str, py: str) -> str:
    """SQL test: a ray from the point crosses the ``edges`` an odd number of times."""
    return (
        f"aggregate({edges}, false, (inside, e) -> inside != IF((e.ay > {py}) != (e.by > {py}), "
        f"{px} < (e.bx - e.ax) * ({py} - e.ay) / (e.by - e.ay) + e.ax, false))"
    )


def point_in_polygon_expr(edges: str, px: str, py: str, radius: float | None = None) -> str:
    """SQL test: the point lies in the closed polygon, holes' open interiors excluded.

    ``edges`` is a column made by :func:`polygon_edges`. Even-odd crossing over
    all rings puts a point inside the shell and outside every hole; points on
    any ring's boundary count as inside. With ``radius``, a point within that
    distance of any vertex also counts.
    """
    near = ""
    if radius is not None:
        r2 = float(radius) * float(radius)
        near = (f"exists({edges}, e -> ({px} - e.ax) * ({px} - e.ax) + ({py} - e.ay) * ({py} - e.ay) "
                f"<= {r2!r}D) OR ")
    # most candidates lie inside, so the crossing count goes first and settles them in one pass
    return f"({crossing_expr(edges, px, py)} OR {near}{on_edge_expr(edges, px, py)})"


def point_in_polygon(edges: str, px: str, py: str, radius: float | None = None) -> Column:
    """Column form of :func:`point_in_polygon_expr`."""
    return F.expr(point_in_polygon_expr(edges, px, py, radius))


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def inner_circle(edges: str, x: str, y: str) -> Column:
    """Squared radius of a circle around a point that lies wholly inside the polygon; 0 if the point doesn't.

    It is a little smaller than the distance to the nearest edge, so that rounding never takes it across.
    """
    dx, dy = "(e.bx - e.ax)", "(e.by - e.ay)"
    along = f"coalesce((({x} - e.ax) * {dx} + ({y} - e.ay) * {dy}) / nullif({dx} * {dx} + {dy} * {dy}, 0D), 0D)"
    apart = _let("t", f"greatest(0D, least(1D, {along}))",
                 f"pow({x} - e.ax - t * {dx}, 2) + pow({y} - e.ay - t * {dy}, 2)")
    return F.expr(f"IF({crossing_expr(edges, x, y)}, 0.999D * array_min(transform({edges}, e -> {apart})), 0D)")


def box_meets_polygon(edges: str, xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """The closed box shares at least one point with the polygon of these ``edges``.

    An edge misses a box if it lies beyond one of its sides, or has all four corners on one side of its line. A box
    that no edge meets is wholly inside or outside, which one corner decides.
    """
    sides = ", ".join(f"(e.bx - e.ax) * ({y} - e.ay) - (e.by - e.ay) * ({x} - e.ax)" for x in (xmin, xmax) for y in (ymin, ymax))
    met = (f"exists({edges}, e -> {_edge_near_box('e', xmin, ymin, xmax, ymax)} "
           f"AND least({sides}) <= 0 AND greatest({sides}) >= 0)")
    return F.expr(f"{met} OR {crossing_expr(edges, xmin, ymin)}")


def _edge_near_box(e: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    return (f"greatest({e}.ax, {e}.bx) >= {xmin} AND least({e}.ax, {e}.bx) <= {xmax} "
            f"AND greatest({e}.ay, {e}.by) >= {ymin} AND least({e}.ay, {e}.by) <= {ymax}")


def edges_near_box(edges: str, xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """Whether the box of any edge meets the closed box."""
    return F.expr(f"exists({edges}, e -> {_edge_near_box('e', xmin, ymin, xmax, ymax)})")


def hole_points(geom: str = "geom") -> Column:
    """A point strictly inside each hole, halfway between two crossings of a level that meets no vertex."""
    edges = _edges_of_ring("ring", "named_struct('ax', a.x, 'ay', a.y, 'bx', b.x, 'by', b.y)")
    crossings = (f"array_sort(transform(filter({edges}, e -> (e.ay < level) != (e.by < level)), "
                 "e -> e.ax + (level - e.ay) * (e.bx - e.ax) / (e.by - e.ay)))")
    point = _let("xs", crossings, "named_struct('x', (get(xs, 0) + get(xs, 1)) / 2, 'y', level)")
    level = _let("ys", "array_sort(array_distinct(transform(ring, p -> p.y)))", "(get(ys, 0) + get(ys, 1)) / 2")
    holes = f"slice({geom}, 2, greatest(size({geom}) - 1, 0))"
    return F.expr(f"filter(transform({holes}, ring -> {_let('level', level, point)}), p -> p.x IS NOT NULL)")


def polygon_within(edges: str, first: str, box: tuple[str, str, str, str], area_edges: str, area_hole_points: str) -> Column:
    """Every point of a polygon, edges included, lies in an area; the area's holes are open.

    ``edges``, ``first`` and ``box`` are the polygon's edges, first vertex and bounding box. If no edge of the area
    comes near the box, one vertex decides. Otherwise each edge of the polygon is cut where it meets the area's edges,
    and every piece is tested by its middle. A hole of the area is then wholly inside or outside the polygon, which
    one of its inner points decides.
    """
    xmin, ymin, xmax, ymax = box
    ux, uy, vx, vy = "(g.bx - g.ax)", "(g.by - g.ay)", "(c.bx - c.ax)", "(c.by - c.ay)"
    det = f"nullif({ux} * {vy} - {uy} * {vx}, 0D)"
    along = f"((c.ax - g.ax) * {vy} - (c.ay - g.ay) * {vx}) / {det}"
    across = f"((c.ax - g.ax) * {uy} - (c.ay - g.ay) * {ux}) / {det}"
    cuts = [f"IF({along} BETWEEN 0 AND 1 AND {across} BETWEEN 0 AND 1, {along}, NULL)"]
    for x, y in (("c.ax", "c.ay"), ("c.bx", "c.by")):
        cuts.append(f"IF({on_edge_expr('array(g)', x, y)}, "
                    f"(({x} - g.ax) * {ux} + ({y} - g.ay) * {uy}) / nullif({ux} * {ux} + {uy} * {uy}, 0D), NULL)")
    places = f"array_sort(array_distinct(array_compact(concat(array(0D, 1D), flatten(transform(near, c -> array({', '.join(cuts)})))))))"
    middles = _let("t", places, "zip_with(slice(t, 1, size(t) - 1), slice(t, 2, size(t) - 1), (t0, t1) -> (t0 + t1) / 2)")
    tested = f"transform(concat(array(0D), {middles}), m -> named_struct('x', g.ax + m * {ux}, 'y', g.ay + m * {uy}))"
    edges_in = f"forall({edges}, g -> forall({tested}, q -> {point_in_polygon_expr('band', 'q.x', 'q.y')}))"
    covers_hole = (f"exists({area_hole_points}, h -> {crossing_expr(edges, 'h.x', 'h.y')} "
                   f"AND NOT {on_edge_expr(edges, 'h.x', 'h.y')})")
    first_in = point_in_polygon_expr("band", f"{first}.x", f"{first}.y")
    # a ray along x meets only edges in the box's own band of y
    band = f"filter({area_edges}, c -> greatest(c.ay, c.by) >= {ymin} AND least(c.ay, c.by) <= {ymax})"
    near = f"filter(band, c -> {_edge_near_box('c', xmin, ymin, xmax, ymax)})"
    body = f"{first_in} AND (size(near) = 0 OR ({edges_in} AND NOT {covers_hole}))"
    return F.expr(_let("band", band, _let("near", near, body)))


def tile_edge_line() -> Column:
    """Lower-left edge line of a box: (xmax, ymin), (xmin, ymin), (xmin, ymax)."""
    return F.array(
        F.struct(F.col("xmax").alias("x"), F.col("ymin").alias("y")),
        F.struct(F.col("xmin").alias("x"), F.col("ymin").alias("y")),
        F.struct(F.col("xmin").alias("x"), F.col("ymax").alias("y")),
    )
