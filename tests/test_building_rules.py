"""Rules on single buildings and tiles, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roofline.operators import heights as H
from roofline.operators import quality as Q

SURVEY = dt.datetime(2014, 6, 1, tzinfo=dt.timezone.utc)
SQUARE = [[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 0.0)]]


@pytest.fixture(scope="module")
def buildings(spark):
    """One row per case: build year, status, ground and roof height (``half`` lacks the highest percentile)."""
    cases = [(1, 2014, "Pand in gebruik", 1.0, 9.0, 9.0), (2, 2015, "Pand in gebruik", 1.0, 9.0, 9.0), (3, 1990, "Pand gesloopt", None, 9.0, 9.0),
             (4, 1990, None, 1.0, None, None), (5, None, "Pand in gebruik", None, None, None), (6, 1990, "Bouw gestart", 1.0, 9.0, None)]
    rows = [(g, f"b{g}", "t", y, y and dt.date(y, 1, 1), s, SURVEY, 3, ground, roof, top, SQUARE) for g, y, s, ground, roof, top in cases]
    frame = spark.createDataFrame(rows, "gid long, building_id string, tile_id string, build_year int, build_date date, status string, "
                                  "survey_date timestamp, survey_version int, ground double, roof double, top double, "
                                  "geom array<array<struct<x:double,y:double>>>")
    return frame.select("*", *[F.col("ground").alias(f"ground_p{p:02d}") for p in H.GROUND_PCTS],
                        *[F.col("top" if p == 99 else "roof").alias(f"roof_p{p:02d}") for p in H.ROOF_PCTS])


def by_gid(df, *columns):
    return {r["gid"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_standing_and_outdated(buildings):
    assert set(by_gid(Q.filter_standing(buildings))) == {1}
    assert by_gid(Q.filter_outdated(buildings), "build_year") == {2: (2015,)}


def test_missing_heights(buildings):
    got = by_gid(Q.flag_missing(buildings), "ground_missing", "roof_missing", "height_missing")
    assert got == {1: (False, False, False), 2: (False, False, False), 3: (True, False, False), 4: (False, True, False),
                   5: (True, True, True), 6: (False, True, False)}
    assert by_gid(Q.classify_completeness(buildings), "completeness") == {
        1: ("has_height",), 2: ("has_height",), 3: ("no_ground",), 4: ("no_roof",), 5: ("no_height",), 6: (None,)}


def test_block_model(buildings):
    got = by_gid(H.block_model(buildings), "base_z", "top_z", "height")
    assert got[1] == (1.0, 9.0, 8.0) and got[3] == (None, 9.0, None) and got[4] == (1.0, None, None)
    with pytest.raises(ValueError):
        H.block_model(buildings, ground=15)


def test_processed_and_skipped_tiles(spark):
    routes = spark.createDataFrame([("a", "rest", 3), ("b", "rest", 2), ("c", "rest", None), ("d", "border_old", 2), ("d", "border_new", 3)],
                                   "tile_id string, route string, survey_version int")
    files = spark.createDataFrame([("a", 0), ("a", 0), ("b", 0), ("d", 1), ("d", 2)], "tile_id string, priority int")
    got = {r["route"]: (r["processed"], r["skipped"]) for r in Q.run_report(routes, files).collect()}
    assert got == {"rest": (1, 2), "border_old": (1, 0), "border_new": (0, 1)}
