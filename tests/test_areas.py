"""Polygons in areas and boxes meeting extents, compared with the direct predicates on random and hand-made shapes."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roofline.functions import extent as X
from roofline.operators.areas import LEAST_CELL, polygons_in_areas
from roofline.operators.tiling import footprints_in_extent, tiles_in_extent

POLYGON = "array<array<struct<x:double,y:double>>>"


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def star(rng, x, y, size, corners):
    """A ring around a point whose corners lie at random distances, on whole metres."""
    ring = [(float(round(x + size * rng.uniform(0.4, 1) * math.cos(2 * math.pi * k / corners))),
             float(round(y + size * rng.uniform(0.4, 1) * math.sin(2 * math.pi * k / corners)))) for k in range(corners)]
    return ring + ring[:1]


AREAS = {
    1: [box(0.0, 0.0, 1000.0, 1000.0), box(300.0, 300.0, 620.0, 700.0)],
    2: [[(0.0, 0.0), (900.0, 0.0), (900.0, 900.0), (600.0, 900.0), (600.0, 200.0), (300.0, 200.0), (300.0, 900.0), (0.0, 900.0), (0.0, 0.0)]],
    3: [star(random.Random(5), 500, 500, 700, 23)],
    4: [box(-6000.0, -6000.0, 6000.0, 6000.0)[::-1], box(0.0, 0.0, 500.0, 500.0)],
    5: [box(100.0, 100.0, 130.0, 130.0)],
}


def shapes():
    rng = random.Random(3)
    found = [[star(rng, rng.uniform(-100, 1100), rng.uniform(-100, 1100), rng.choice([6, 20, 80]), rng.randint(3, 9))] for _ in range(500)]
    found += [[box(300.0, 300.0, 620.0, 700.0)], [box(250.0, 250.0, 650.0, 750.0)], [box(620.0, 300.0, 700.0, 700.0)],
              [box(250.0, 250.0, 650.0, 750.0), box(300.0, 300.0, 620.0, 700.0)], [box(100.0, 100.0, 130.0, 130.0)],
              [box(250.0, 100.0, 650.0, 150.0)], [box(250.0, 100.0, 650.0, 200.0)], [box(250.0, 100.0, 650.0, 250.0)],
              [box(0.0, 0.0, 10.0, 10.0)], [box(-1.0, 0.0, 10.0, 10.0)]]
    return found


def rows(spark, polygons, key):
    data = [(k, [[{"x": x, "y": y} for x, y in ring] for ring in p]) for k, p in polygons]
    return spark.createDataFrame(data, f"{key} long, geom {POLYGON}")


def test_polygons_in_several_areas(spark):
    polygons = shapes()
    got = polygons_in_areas(rows(spark, enumerate(polygons), "gid"), rows(spark, AREAS.items(), "area_id"))
    want = sorted((a, i) for a, area in AREAS.items() for i, p in enumerate(polygons) if X.polygon_within(p, area))
    assert sorted((r.area_id, r.gid) for r in got.collect()) == want
    assert {a for a, _ in want} == set(AREAS) and len(want) > 500


@pytest.mark.parametrize("area", list(AREAS))
def test_boxes_meeting_an_extent(spark, area):
    rng = random.Random(area)
    corners = [(float(rng.randint(-200, 1200)), float(rng.randint(-200, 1200))) for _ in range(300)]
    boxes = [(x, y, x + rng.randint(1, 200), y + rng.randint(1, 200)) for x, y in corners]
    boxes += [(310.0, 310.0, 600.0, 690.0), (300.0, 300.0, 620.0, 700.0), (-9000.0, -9000.0, 9000.0, 9000.0), (1000.0, 1000.0, 1100.0, 1100.0)]
    tiles = rows(spark, [(i, [box(*b)]) for i, b in enumerate(boxes)], "id").withColumn("unit", F.lit("T"))
    got = {r.id for r in tiles_in_extent(tiles, AREAS[area]).collect()}
    assert got == {i for i, b in enumerate(boxes) if X.box_meets_extent(*b, AREAS[area])}


def test_extents_need_no_python(spark, capsys):
    footprints = rows(spark, enumerate(shapes()), "gid").withColumn("building_id", F.lit("b"))
    footprints_in_extent(footprints, AREAS[1]).explain()
    assert "Python" not in capsys.readouterr().out


def test_odd_rows(spark):
    square = [box(1.0, 1.0, 2.0, 2.0)]
    polygons = rows(spark, [(1, square), (1, square), (2, [])], "gid").unionByName(
        spark.createDataFrame([(3, None)], f"gid long, geom {POLYGON}"))
    areas = rows(spark, [(1, [box(0.0, 0.0, LEAST_CELL, LEAST_CELL)]), (2, [])], "area_id")
    assert [r.gid for r in polygons_in_areas(polygons, areas).collect()] == [1, 1]  # a repeated row stays repeated
    assert polygons_in_areas(polygons, areas.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="same area_id"):
        polygons_in_areas(polygons, areas.unionByName(areas))
