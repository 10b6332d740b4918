"""Plan shape and grid-size independence of the spatial joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roofline.operators import heights as H
from roofline.operators import tiling as T
from roofline.plans.heights import plan_building_heights
from roofline.session import read_table
from roofline.sources.readers import read_points

from .compare import rows_of_spark

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_joins_are_equi_joins_without_python(spark, sf_small):
    run = plan_building_heights(spark, sf_small)
    try:
        tiles = T.assign_tiles(read_table(spark, sf_small, "footprints"), read_table(spark, sf_small, "footprint_tiles"))
        for df in (run.pairs, tiles, run.united):
            text = _plan_text(df)
            for bad in FORBIDDEN:
                assert bad not in text, bad
    finally:
        run.release()


@pytest.mark.parametrize("cell", [3.0, 11.0, 100.0])
def test_point_join_independent_of_cell_size(spark, sf_small, cell):
    run = plan_building_heights(spark, sf_small)
    try:
        base = rows_of_spark(run.pairs)
        labelled = H.label_points(read_points(read_table(spark, sf_small, "points"),
                                              read_table(spark, sf_small, "point_files")))
        for broadcast in (True, False):
            other = H.join_points(run.owned, run.routes, labelled, cell=cell, broadcast_cells=broadcast)
            assert rows_of_spark(other) == base
    finally:
        run.release()


def test_points_are_sorted_only_if_tasks_cannot_hold_their_footprints(spark, sf_small, monkeypatch):
    """Also with rows that have no tile, place or height, and with repeated ones."""
    run = plan_building_heights(spark, sf_small)
    try:
        labelled = H.label_points(read_points(read_table(spark, sf_small, "points"), read_table(spark, sf_small, "point_files")))
        some = labelled.limit(50)
        odd = labelled.unionByName(some).unionByName(some.withColumn("z", F.lit(None).cast("double")))
        odd = odd.unionByName(some.withColumn("tile_id", F.lit(None).cast("string"))).unionByName(some.withColumn("x", F.lit(None).cast("double"))).localCheckpoint()
        joined = lambda: H.join_points(run.owned, run.routes, odd, broadcast_cells=False)
        streamed = joined()
        assert "ShuffledHashJoin" in _plan_text(streamed)
        monkeypatch.setattr(H, "BROADCAST_CELLS_BYTES", 0)
        ordered = joined()
        assert "ShuffledHashJoin" not in _plan_text(ordered) and "SortMergeJoin" in _plan_text(ordered)
        assert rows_of_spark(streamed) == rows_of_spark(ordered)
    finally:
        run.release()


def test_heights_of_points_without_height_or_role(spark):
    """A point without a height counts but has no part in percentiles; one without a known role doesn't count."""
    rows = [(1, "rest", "ground", 1.0), (1, "rest", "ground", None), (1, "rest", "ground", 3.0), (1, "rest", "roof", 8.0), (1, "rest", "roof", 8.0),
            (1, "rest", "water", 0.0), (2, "rest", None, 5.0), (None, "rest", "roof", 4.0), (1, None, "roof", None)]
    pairs = spark.createDataFrame(rows, "gid long, route string, role string, z double")
    got = {(r.gid, r.route): (r.n_ground, r.n_roof, r.ground_p00, r.ground_p50, r.roof_p25, r.rmse_p25) for r in H.height_stats(pairs).collect()}
    assert got == {(1, "rest"): (3, 2, 1.0, 1.0, 8.0, 0.0), (2, "rest"): (0, 0, None, None, None, None),
                   (None, "rest"): (0, 1, None, None, 4.0, 0.0), (1, None): (0, 1, None, None, None, None)}


def test_height_run_removes_its_intermediate_cells(spark, sf_small):
    import glob
    import os

    from roofline.plans.heights import run_building_heights_with_owned
    from roofline.session import work_dir

    root = work_dir(spark)
    before = set(glob.glob(os.path.join(root, "footprint-cells-*")))
    staged, owned = run_building_heights_with_owned(spark, sf_small)
    after = set(glob.glob(os.path.join(root, "footprint-cells-*")))
    assert after == before
    assert owned.count() > 0 and staged.count() > 0
