"""Polygon expressions and extent predicates on hand-worked shapes."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roofline.functions import extent as X
from roofline.functions import geometry as G

POLY = "gid long, geom array<array<struct<x:double,y:double>>>"

L_SHAPE = [[(0.0, 0.0), (6.0, 0.0), (6.0, 3.0), (3.0, 3.0), (3.0, 6.0), (0.0, 6.0), (0.0, 0.0)]]
HOLED = [[(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)],
         [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]
COLLINEAR = [[(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (1.0, 1.0)]]
REPEATED = [[(0.0, 0.0), (6.0, 0.0), (6.0, 0.0), (6.0, 3.0), (3.0, 3.0), (3.0, 6.0), (0.0, 6.0), (0.0, 6.0), (0.0, 0.0)]]


def _frame(spark, shapes):
    return spark.createDataFrame(list(enumerate(shapes)), POLY)


def test_area_and_centroid(spark):
    reversed_l = [list(reversed(L_SHAPE[0]))]
    df = _frame(spark, [L_SHAPE, HOLED, COLLINEAR, REPEATED, reversed_l])
    rows = df.select("gid", G.polygon_area().alias("a"), G.polygon_centroid().alias("c")).orderBy("gid").collect()
    assert rows[0]["a"] == 27.0 and (rows[0]["c"]["x"], rows[0]["c"]["y"]) == (2.5, 2.5)
    assert rows[1]["a"] == 96.0 and (rows[1]["c"]["x"], rows[1]["c"]["y"]) == (5.0, 5.0)
    # zero area: length-weighted centroid of the edges
    assert rows[2]["a"] == 0.0 and (rows[2]["c"]["x"], rows[2]["c"]["y"]) == (2.0, 2.0)
    # repeated vertices and ring direction change nothing
    for r in rows[3:]:
        assert r["a"] == 27.0 and (r["c"]["x"], r["c"]["y"]) == (2.5, 2.5)


def test_centroid_exact_on_tile_edge(spark):
    square = [[(80995.5, 1.0), (81004.5, 1.0), (81004.5, 5.0), (80995.5, 5.0), (80995.5, 1.0)]]
    c = _frame(spark, [square]).select(G.polygon_centroid().alias("c")).first()["c"]
    assert c["x"] == 81000.0


@pytest.mark.parametrize("px,py,inside", [
    (2.0, 2.0, True),     # interior
    (4.0, 2.0, True),     # on an edge
    (4.5, 4.0, True),     # within the vertex radius of (4, 4)
    (4.25, 2.0, False),   # outside, no vertex near
])
def test_point_membership_with_radius(spark, px, py, inside):
    square = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]]
    df = _frame(spark, [square]).select(G.polygon_edges().alias("e"))
    got = df.selectExpr(G.point_in_polygon_expr("e", repr(px), repr(py), 0.5) + " AS m").first()["m"]
    assert got is inside


def test_hole_interior_excluded_but_boundary_kept(spark):
    df = _frame(spark, [HOLED]).select(G.polygon_edges().alias("e"))
    for (px, py), want in [((5.0, 5.0), False), ((4.0, 5.0), True), ((2.0, 2.0), True), ((11.0, 5.0), False)]:
        got = df.selectExpr(G.point_in_polygon_expr("e", repr(px), repr(py)) + " AS m").first()["m"]
        assert got is want, (px, py)


U_SHAPE = [[(0.0, 0.0), (30.0, 0.0), (30.0, 30.0), (20.0, 30.0), (20.0, 10.0), (10.0, 10.0), (10.0, 30.0),
            (0.0, 30.0), (0.0, 0.0)]]


def test_within_concave_extent():
    across_gap = [[(5.0, 20.0), (25.0, 20.0), (25.0, 25.0), (5.0, 25.0), (5.0, 20.0)]]
    inside_arm = [[(2.0, 12.0), (8.0, 12.0), (8.0, 25.0), (2.0, 25.0), (2.0, 12.0)]]
    touching = [[(0.0, 0.0), (5.0, 0.0), (5.0, 5.0), (0.0, 5.0), (0.0, 0.0)]]
    assert not X.polygon_within(across_gap, U_SHAPE)
    assert X.polygon_within(inside_arm, U_SHAPE)
    assert X.polygon_within(touching, U_SHAPE)


def test_within_holed_extent():
    extent = [[(0.0, 0.0), (100.0, 0.0), (100.0, 100.0), (0.0, 100.0), (0.0, 0.0)],
              [(40.0, 40.0), (60.0, 40.0), (60.0, 60.0), (40.0, 60.0), (40.0, 40.0)]]
    around_hole = [[(30.0, 30.0), (70.0, 30.0), (70.0, 70.0), (30.0, 70.0), (30.0, 30.0)]]
    beside_hole = [[(10.0, 10.0), (20.0, 10.0), (20.0, 20.0), (10.0, 20.0), (10.0, 10.0)]]
    assert not X.polygon_within(around_hole, extent)
    assert X.polygon_within(beside_hole, extent)


def test_box_meets_extent():
    assert X.box_meets_extent(30.0, 0.0, 40.0, 10.0, U_SHAPE)       # touches the east side
    assert not X.box_meets_extent(12.0, 15.0, 18.0, 25.0, U_SHAPE)  # inside the notch
    assert X.box_meets_extent(-10.0, -10.0, 100.0, 100.0, U_SHAPE)  # contains the extent
    assert not X.box_meets_extent(31.0, 0.0, 40.0, 10.0, U_SHAPE)


@settings(max_examples=40, deadline=None)
@given(st.floats(-50, 50), st.floats(-50, 50), st.floats(1, 30), st.floats(1, 30))
def test_rectangle_area_property(x0, y0, w, h):
    ring = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h), (x0, y0)]
    assert math.isclose(X.polygon_area([ring]), w * h, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(X.polygon_area([list(reversed(ring))]), w * h, rel_tol=1e-9, abs_tol=1e-9)


def test_inner_circle_stays_inside(spark):
    # a square with a hole in one corner: the hole is nearer to the middle than the sides are
    shell = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    hole = [(7.0, 7.0), (9.0, 7.0), (9.0, 9.0), (7.0, 9.0), (7.0, 7.0)]
    edges = _frame(spark, [[shell, hole]]).select(G.polygon_edges("geom").alias("edges"))
    for at, apart in (((5, 5), math.sqrt(8)), ((1, 5), 1), ((8, 8), 0), ((12, 5), 0)):
        r = math.sqrt(edges.select(G.inner_circle("edges", f"{at[0]}D", f"{at[1]}D")).first()[0])
        assert 0.99 * apart <= r <= apart and (r < apart or not apart)
