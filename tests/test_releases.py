"""Partial runs, stored tiles, file audits, summaries and release differences against direct versions."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roofline.operators.catalog import SurveyDir
from roofline.plans import jobs, releases
from roofline.plans.heights import Inputs, plan_building_heights
from roofline.session import fresh_dir, read_table

from .brute_force import rings_of
from .compare import rows_of_spark


@pytest.fixture(scope="module")
def buildings(spark, sf_small):
    return jobs.building_heights(spark, sf_small)


def area(geom):
    parts = [abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(r - r[0], (r - r[0])[1:]))) / 2 for r in rings_of(geom)]
    return parts[0] - sum(parts[1:])


def test_partial_run_reads_its_own_files_and_equals_the_full_run(spark, sf_small, buildings):
    tile = buildings.groupBy("tile_id").count().orderBy(F.desc("count")).first()["tile_id"]
    run = plan_building_heights(spark, sf_small, tile_ids=[tile.upper()])
    plan = run.pairs._jdf.queryExecution().executedPlan().toString()
    run.release()
    scan = next(line for line in plan.splitlines() if "PushedFilters" in line and "path" in line and "classification" in line)
    assert tile in scan.split("PushedFilters")[1].lower() or tile in plan.lower()
    other = next(r["tile_id"] for r in buildings.select("tile_id").distinct().collect() if r["tile_id"] != tile)
    assert f"{other}.laz" not in plan.lower()
    part = jobs.building_heights_for_tiles(spark, sf_small, [tile])
    assert rows_of_spark(part) == rows_of_spark(buildings.where(F.col("tile_id") == tile))


def test_stored_tiles_measure_alone_and_together(spark, sf_small):
    path = fresh_dir(spark, "tiled")
    jobs.tile_footprints(spark, sf_small, path)
    full = jobs.height_percentiles(spark, sf_small)
    assert rows_of_spark(jobs.tile_footprints_read(spark, sf_small, tiled_path=path)) == rows_of_spark(full)
    tile = full.first()["tile_id"]
    one = jobs.tile_footprints_read(spark, sf_small, [tile], path)
    assert rows_of_spark(one) == rows_of_spark(full.where(F.col("tile_id") == tile))
    assert jobs.tile_footprints_read(spark, sf_small, ["no_such_tile"], path).count() == 0


def test_own_survey_folders(spark, sf_small, buildings):
    given = Inputs.from_dir(spark, sf_small)
    moved = F.regexp_replace(F.regexp_replace("path", "^/data/survey3/laz/C_", "/new/N-"), "^/data/survey2/merged/", "/old/")
    own = Inputs(given.footprints, given.tiles, given.survey, given.points.withColumn("path", moved), given.files.withColumn("path", moved))
    dirs = (SurveyDir(0, "/new", "N-{tile}.LAZ"), SurveyDir(1, "/old", "{tile}.laz"))
    run = plan_building_heights(spark, own, dirs=dirs)
    assert rows_of_spark(run.united.select(buildings.columns)) == rows_of_spark(buildings)
    run.release()
    with pytest.raises(ValueError, match="no listed file"):
        plan_building_heights(spark, own, dirs=(SurveyDir(0, "/elsewhere", "{tile}.laz"),))


def test_csv_export_comes_back_unchanged(spark, sf_small, buildings):
    back = jobs.export_buildings_csv(spark, sf_small, "2027-01-01")
    assert len(back.columns) == 28
    want = buildings.withColumns({"roof_flat": F.col("roof_flat").cast("int"), "height_valid": F.col("height_valid").cast("int"),
                                  "survey_date": F.to_date("survey_date")}).select(back.columns)
    assert rows_of_spark(back) == rows_of_spark(want)


def test_municipality_summary(spark, buildings):
    rows = pd.DataFrame([r.asDict() for r in buildings.collect()])
    rows["area"] = rows["geom"].map(area)
    rows["height"] = (rows["roof_p95"] - rows["ground_p10"]).where(rows["height_valid"].eq(True))
    got = {r["municipality"]: r for r in releases.summarise_municipalities(buildings).collect()}
    assert len(got) == rows["municipality"].nunique()
    for code, own in rows.groupby("municipality"):
        r, known = got[code], own[own["height"].notna()]
        assert (r["buildings"], r["valid"], r["measured"]) == (len(own), int(own["height_valid"].eq(True).sum()), len(known))
        assert math.isclose(r["footprint_area"], own["area"].sum(), rel_tol=1e-9)
        if len(known):
            assert math.isclose(r["median_height"], known["height"].median(), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r["volume"], (known["area"] * known["height"]).sum(), rel_tol=1e-9, abs_tol=1e-6)
        else:
            assert r["median_height"] is None and r["volume"] is None


def test_release_differences(spark, buildings):
    ids = [r["building_id"] for r in buildings.orderBy("building_id").limit(3).collect()]
    old = buildings.where(F.col("building_id") != ids[0])
    new = buildings.where(F.col("building_id") != ids[1]).withColumn("n_roof", F.when(F.col("building_id") == ids[2], -1).otherwise(F.col("n_roof")))
    new = new.withColumn("rmse_p25", F.lit(0.0))
    got = {r["building_id"]: r["change"] for r in releases.compare_releases(old, new).collect()}
    assert got == {ids[0]: "added", ids[1]: "removed", ids[2]: "changed"}
    assert releases.compare_releases(old, old).count() == 0


def test_survey_file_audit(spark, sf_small):
    rejects = fresh_dir(spark, "rejects")
    got = {r["path"]: r for r in jobs.audit_survey_files(spark, sf_small, rejects).collect()}
    points = read_table(spark, sf_small, "points").toPandas()
    sheets = {r["unit"].lower(): pd.DataFrame(r["geom"][0], columns=["x", "y"]) for r in read_table(spark, sf_small, "survey_tiles").collect()}
    assert set(got) == {r["path"] for r in jobs.scan_file_catalog(spark, sf_small).collect()}
    for path, r in got.items():
        own = points[points["path"] == path]
        assert (r["n_records"], r["n_repeated"]) == (len(own), len(own) - len(own.drop_duplicates()))
        ring = sheets[os.path.basename(path).lower().replace("c_", "").replace("unit_", "").removesuffix(".laz")]
        x0, x1, y0, y1 = ring["x"].min(), ring["x"].max(), ring["y"].min(), ring["y"].max()
        on = own[(own["x"] >= x0) & (own["x"] < x1) & (own["y"] >= y0) & (own["y"] < y1)]
        assert r["n_outside"] == len(own) - len(on)
        squares = set(zip((on["x"] - x0) // 50, (on["y"] - y0) // 50))
        assert math.isclose(r["covered_share"], len(squares) / (math.ceil((x1 - x0) / 50) * math.ceil((y1 - y0) / 50)))
    assert {r["path"] for r in spark.read.parquet(rejects).collect()} == {p for p, r in got.items() if r["problem"]}


def test_releases_measured_together_equal_single_ones(spark, sf_small):
    _, second = releases.releases_at(spark, sf_small, releases.FIRST, releases.SECOND)
    assert rows_of_spark(second) == rows_of_spark(releases.release(spark, sf_small, releases.SECOND))
