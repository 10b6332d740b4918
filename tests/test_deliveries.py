"""Deliveries by area and the comparison of two surveys."""

import json

import pytest
from pyspark.sql import functions as F

from roofline.functions import extent as X
from roofline.functions import geometry as G
from roofline.plans import deliveries, surveys
from roofline.plans.heights import plan_building_heights, run_building_heights
from roofline.session import fresh_dir, read_table


def ring(x0, y0, x1, y1):
    return [[x0, y0], [x0, y1], [x1, y1], [x1, y0], [x0, y0]]


def test_buildings_of_each_area(spark, sf_small, tmp_path):
    boxes = read_table(spark, sf_small, "footprint_tiles").select(*G.bounding_box("geom"))
    x0, y0, x1, y1 = boxes.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    mx, my, w, h = (x0 + x1) / 2, (y0 + y1) / 2, (x1 - x0) / 8, (y1 - y0) / 8
    areas = {7: [ring(x0, y0, mx, y1)], 8: [ring(x0 - 50, y0 - 50, x1 + 50, y1 + 50), ring(mx - w, my - h, mx + w, my + h)],
             9: [ring(x1 + 500, y1 + 500, x1 + 900, y1 + 900)]}
    shapes = [(i, {"type": "Polygon", "coordinates": rings}) for i, rings in areas.items()]
    shapes += [("north", shapes[0][1]), (4, None), (5, {"type": "Point", "coordinates": [x0, y0]})]
    file = tmp_path / "areas.geojson"
    file.write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"area_id": i}, "geometry": g} for i, g in shapes]}))
    out, rejected = fresh_dir(spark, "deliveries"), fresh_dir(spark, "rejects")
    got = deliveries.area_deliveries(spark, sf_small, str(file), out, rejected)
    buildings = run_building_heights(spark, sf_small)
    rows = buildings.collect()
    want = {(i, r.gid): r for i, area in areas.items() for r in rows if X.polygon_within(X.as_polygon(r.geom), area)}
    found = got.collect()
    assert {(r.area_id, r.gid): r[1:] for r in found} == {k: tuple(r) for k, r in want.items()} and len(found) == len(want)
    assert {i for i, _ in want} == {7, 8}
    assert got.columns == ["area_id", *buildings.columns]
    assert spark.read.parquet(f"{out}/area_id=7").count() == sum(i == 7 for i, _ in want)
    assert sorted((r.pos, r.reason) for r in spark.read.parquet(rejected).collect()) == [
        (3, "area_id is not a whole number"), (4, "no geometry"), (5, "geometry type Point is not Polygon")]


@pytest.mark.parametrize("old, new, change", [
    ((5, 5, 3.0), (5, 5, 4.001), "raised"), ((5, 5, 3.0), (5, 5, 4.0), "same"), ((5, 5, 3.0), (5, 5, 1.9), "lowered"),
    ((5, 0, None), (0, 5, 3.0), "built"), ((0, 0, None), (0, 5, 3.0), "unknown"),
    ((0, 5, 3.0), (5, 0, None), "demolished"), ((5, 5, 3.0), (0, 0, None), "unknown"), ((5, 0, None), (5, 0, None), "unknown")])
def test_kinds_of_change(spark, old, new, change):
    measured = spark.createDataFrame([(1, "t", "old", *old), (1, "t", "new", *new)],
                                     "gid long, tile_id string, route string, n_ground long, n_roof long, roof_p75 double")
    row, = surveys.compare_surveys(measured).collect()
    assert row.change == change and (row.old_n_ground, row.new_n_roof) == (old[0], new[1])


def test_changes_use_the_heights_of_both_surveys(spark, sf_small):
    got = {r.gid: r for r in surveys.survey_height_changes(spark, sf_small).collect()}
    measured = plan_building_heights(spark, sf_small).measured
    both = measured.groupBy("gid").agg(F.count("*").alias("n")).where("n = 2").select("gid")  # border tiles are measured twice
    rows = measured.join(both, "gid").select("gid", "route", "n_ground", "n_roof", "roof_p75").collect()
    compared = {}
    for r in rows:
        compared.setdefault(r.gid, set()).add(tuple(r[2:]))
    mine = {g: {(r.old_n_ground, r.old_n_roof, r.old_roof_p75), (r.new_n_ground, r.new_n_roof, r.new_roof_p75)} for g, r in got.items()}
    shared = compared.keys() & mine.keys()
    assert len(shared) > 10 and all(compared[g] == mine[g] for g in shared)
