"""Operators on small rows built here, including odd ones (NULLs, repeats, boundaries)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import numpy as np
from pyspark.sql import functions as F

from roofline.operators import buildings as B
from roofline.operators import catalog as C
from roofline.operators import heights as H
from roofline.operators import quality as Q
from roofline.operators import tiling as T

POLY = "array<array<struct<x:double,y:double>>>"
UTC = dt.timezone.utc


def rect(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def square_at(cx, cy, half=0.5):
    return rect(cx - half, cy - half, cx + half, cy + half)


def test_half_open_tile_ownership(spark):
    tiles = spark.createDataFrame([(1, "T1", rect(0, 0, 10, 10))], f"id long, unit string, geom {POLY}")
    owned = [(5, 5), (0, 5), (5, 0), (0, 0)]
    not_owned = [(10, 5), (5, 10), (10, 0), (0, 10), (10, 10)]
    fps = spark.createDataFrame([(i, square_at(x, y)) for i, (x, y) in enumerate(owned + not_owned)],
                                f"gid long, geom {POLY}")
    got = {r["gid"]: r["tile_id"] for r in T.assign_tiles(fps, tiles).collect()}
    assert got == {0: "t1", 1: "t1", 2: "t1", 3: "t1"}


def test_border_tiles_touching_rules(spark):
    d = dt.datetime(2014, 2, 2, tzinfo=UTC)
    rows = [
        (1, "a", True, 3, d, rect(0, 0, 10, 10)),     # shares an edge with c
        (2, "b", True, 3, d, rect(10, 10, 20, 20)),   # shares only a corner with c
        (3, "c", True, 2, d, rect(10, 0, 20, 10)),
        (4, "d", True, 3, d, rect(15, 5, 25, 15)),    # overlaps c: not a border sheet by touching alone
        (5, "e", True, 3, d, rect(100, 100, 110, 110)),  # far away
        (6, "f", True, None, d, rect(-10, 0, 0, 10)),  # unknown generation never makes a border
    ]
    survey = spark.createDataFrame(rows, f"id long, unit string, has_data boolean, survey_version int, "
                                         f"file_date timestamp, geom {POLY}")
    got = sorted(r["tile_id"] for r in T.border_tiles(survey).collect())
    assert got == ["a", "b"]
    interior = sorted(r["tile_id"] for r in T.interior_tiles(survey).collect())
    assert interior == ["c", "d", "e", "f"]


def _pairs(spark, gid, roof=(), ground=(), route="rest"):
    rows = [(gid, route, "roof", 0.0, 0.0, float(z)) for z in roof]
    rows += [(gid, route, "ground", 0.0, 0.0, float(z)) for z in ground]
    return spark.createDataFrame(rows, "gid long, route string, role string, x double, y double, z double")


def test_nearest_rank_percentiles(spark):
    s = H.height_stats(_pairs(spark, 1, roof=range(1, 11), ground=[5, 1, 3])).first()
    assert [s[f"roof_p{p:02d}"] for p in H.ROOF_PCTS] == [3, 5, 8, 9, 10, 10]
    # three ground values: ranks ceil(p*3/100) are 1, 1, 1, 1, 2, 2
    assert [s[f"ground_p{p:02d}"] for p in H.GROUND_PCTS] == [1, 1, 1, 1, 3, 3]
    assert (s["n_roof"], s["n_ground"]) == (10, 3)


def test_rmse_from_percentile_and_repeats(spark):
    s = H.height_stats(_pairs(spark, 1, roof=[1, 3])).first()
    assert s["roof_p50"] == 1 and math.isclose(s["rmse_p50"], math.sqrt(2))
    repeated = H.height_stats(_pairs(spark, 2, roof=[1, 1, 3])).first()
    assert repeated["n_roof"] == 3 and math.isclose(repeated["rmse_p50"], math.sqrt(4 / 3))
    assert repeated["ground_p00"] is None and repeated["n_ground"] == 0


def test_building_without_points_keeps_its_row(spark):
    owned = spark.createDataFrame([(1, "t"), (2, "t")], "gid long, tile_id string")
    routes = spark.createDataFrame([("t", "rest", 3)], "tile_id string, route string, survey_version int")
    stats = H.height_stats(_pairs(spark, 1, roof=[1, 2]))
    rows = {r["gid"]: r for r in H.measured_rows(owned, routes, stats).collect()}
    assert rows[2]["n_roof"] == 0 and rows[2]["n_ground"] == 0 and rows[2]["roof_p50"] is None


def test_approx_percentiles_within_rank_bound(spark):
    rng = np.random.default_rng(7)
    z = np.round(rng.normal(10, 3, 3000), 2)
    s = H.approx_height_stats(_pairs(spark, 1, roof=z)).first()
    srt = np.sort(z)
    n = len(z)
    for p in H.ROOF_PCTS:
        want_rank = max(1, math.ceil(p * n / 100))
        ranks = np.nonzero(srt == s[f"roof_p{p:02d}"])[0] + 1
        assert min(abs(ranks - want_rank)) <= max(1, 0.01 * n)


def test_height_valid_flag(spark):
    survey = dt.datetime(2014, 2, 2, tzinfo=UTC)
    rows = [(2014, dt.date(2014, 1, 1), 5, survey), (2015, dt.date(2015, 1, 1), 5, survey),
            (0, None, 5, survey), (None, None, 5, survey), (1990, dt.date(1990, 1, 1), 0, survey),
            (2015, dt.date(2015, 1, 1), 5, None)]
    df = spark.createDataFrame(rows, "build_year int, build_date date, n_roof long, survey_date timestamp")
    got = [r[0] for r in df.select(B.height_valid_flag()).collect()]
    assert got == [True, False, False, True, False, True]


def _enriched(spark, rows):
    cols = ", ".join(f"{c} double" for c in H.HEIGHT_COLUMNS)
    schema = f"gid long, building_id string, route string, survey_version int, rmse_p50 double, {cols}"
    full = []
    for gid, route, heights, rmse in rows:
        full.append((gid, f"b{gid}", route, 2 if route == "border_old" else 3, rmse, *heights))
    return spark.createDataFrame(full, schema)


def test_merge_border_rules(spark):
    complete = [1.0] * 12
    missing_one = [1.0] * 11 + [None]
    rows = [
        (1, "border_new", complete, 0.1), (1, "border_old", [2.0] * 12, 0.2),     # newer complete: newer
        (2, "border_new", missing_one, 0.1), (2, "border_old", missing_one, 0.2),  # newer lacks one: older
        (3, "border_new", complete, None), (3, "border_old", [2.0] * 12, 0.2),    # only RMSE missing: newer
        (4, "border_new", missing_one, 0.1),                                       # no older row: dropped
    ]
    got = {r["gid"]: r["survey_version"] for r in B.merge_border(_enriched(spark, rows)).collect()}
    assert got == {1: 3, 2: 2, 3: 3}


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "gid long")
    got = sorted((r["gid"] is None, r["gid"], r["n"]) for r in B.key_violations(df).collect())
    assert got == [(False, 2, 2), (True, None, 1)]


def test_priority_files_keep_all_of_the_best_rank(spark):
    cat = spark.createDataFrame([("A", "t", 0), ("B", "u", 1), ("C", "u", 1), ("D", "u", 2), ("E", "t", 1)],
                                "path string, tile_id string, priority int")
    got = sorted((r["tile_id"], r["path"]) for r in C.pick_priority_files(cat).collect())
    assert got == [("t", "A"), ("u", "B"), ("u", "C")]


def _header(doy, year, count=1234, length=227, magic=b"LASF"):
    buf = bytearray(length)
    buf[0:4] = magic
    if length >= 94:
        buf[90:92] = doy.to_bytes(2, "little")
        buf[92:94] = year.to_bytes(2, "little")
    if length >= 111:
        buf[107:111] = count.to_bytes(4, "little")
    return bytes(buf)


def test_las_header_dates_and_counts(spark):
    rows = [("/a/1", _header(33, 2014)), ("/a/2", _header(193, 2010)), ("/a/3", _header(0, 2014)),
            ("/a/4", _header(366, 2015)), ("/a/5", _header(33, 2014, length=61)), ("/a/6", _header(33, 2014, magic=b"LASX"))]
    files = spark.createDataFrame(rows, "path string, header binary")
    got = {r["path"]: (r["file_date"], r["corrupt"], r["point_count"]) for r in C.header_fields(files).collect()}
    assert got["/a/1"] == (dt.date(2014, 2, 2), False, 1234)
    assert got["/a/2"] == (dt.date(2010, 7, 12), False, 1234)
    assert got["/a/3"] == (None, True, 1234)
    assert got["/a/4"] == (None, True, 1234)   # day 366 of a common year
    assert got["/a/5"] == (None, True, None)   # truncated
    assert got["/a/6"] == (None, True, None)   # not a LAS file


def test_catalogue_patterns(spark):
    paths = ["/data/survey3/laz/C_K00101.LAZ", "/data/survey3/laz/c_k00102.laz", "/data/survey3/laz/readme.txt",
             "/data/survey2/merged/k00003.lax", "/data/survey2/merged/k00003.laz.part",
             "/data/survey2/merged/k00003.laz", "/data/survey2/merged/sub/k00004.laz",
             "/data/survey2/extra/unit_k00100.laz", "/data/survey2/extra/xunit_k00100.laz"]
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    got = sorted((r["path"], r["tile_id"], r["priority"]) for r in C.scan_file_catalog(files).collect())
    assert got == [("/data/survey2/extra/unit_k00100.laz", "k00100", 1),
                   ("/data/survey2/merged/k00003.laz", "k00003", 1),
                   ("/data/survey3/laz/C_K00101.LAZ", "k00101", 0),
                   ("/data/survey3/laz/c_k00102.laz", "k00102", 0)]


def test_height_bands(spark):
    survey = dt.datetime(2014, 2, 2, tzinfo=UTC)
    rows = [(1, 0.0, dt.date(2000, 1, 1)), (2, 5.0, dt.date(2000, 1, 1)), (3, 8.5, dt.date(2000, 1, 1)),
            (4, 21.0, dt.date(2000, 1, 1)), (5, -1.0, dt.date(2000, 1, 1)), (6, 30.0, dt.date(2000, 1, 1)),
            (7, None, dt.date(2016, 1, 1)), (8, 4.0, dt.date(2014, 2, 2)), (9, 4.0, None)]
    df = spark.createDataFrame([(g, h, d, survey) for g, h, d in rows],
                               "gid long, roof_p75 double, build_date date, survey_date timestamp")
    got = {r["gid"]: (r["band"], r["outdated"], r["missing"]) for r in Q.classify_height_band(df).collect()}
    assert got[1] == ("0-5", False, False) and got[2] == ("0-5", False, False)
    assert got[3] == ("5-8.5", False, False) and got[4] == ("8.5-21", False, False)
    assert got[5] == ("<0", False, False) and got[6] == (">21", False, False)
    assert got[7] == (None, True, True)
    assert got[8] == (None, False, False)   # equal dates: neither band nor outdated
    assert got[9] == (None, False, False)


def _diffs(spark, values, version=3):
    rows = [(i, version, "t", None if v is None else float(v), None, None, None, None, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "gid long, survey_version int, tile_id string, d_p25 double, d_p50 double, "
                                       "d_p75 double, d_p90 double, d_p95 double, d_p99 double")


def test_pack_coverage_json(spark):
    cov = spark.createDataFrame([("k2", 3, None), ("k1", 2, 2)], "tile_id string, register_cnt long, built_cnt long")
    row = Q.pack_coverage(cov).first()
    assert row["building_cnt_json"] == ('[{"tile_id":"k1","register_cnt":2,"built_cnt":2},'
                                        '{"tile_id":"k2","register_cnt":3,"built_cnt":null}]')
    empty = Q.pack_coverage(cov.where("false")).first()
    assert empty["building_cnt_json"] == "[]" and json.loads(empty["building_cnt_json"]) == []


def test_number_features_gapless(spark):
    df = spark.createDataFrame([(7, "a", 0), (7, "b", 1), (3, "c", 2), (9, "d", 3)], "id long, unit string, pos int")
    got = [(r["row_pos"], r["unit"]) for r in C.number_features(df.repartition(3), ["pos"]).orderBy("row_pos").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_preview_classes_top_n(spark):
    df = spark.createDataFrame([(g, "has_height" if g % 3 else "no_roof") for g in range(100)] + [(500, None)],
                               "gid long, completeness string")
    got = Q.preview_classes(df.repartition(5), n=4).collect()
    by = {}
    for r in got:
        by.setdefault(r["completeness"], []).append((r["rank"], r["gid"]))
    assert sorted(by["no_roof"]) == [(1, 0), (2, 3), (3, 6), (4, 9)]
    assert sorted(by["has_height"]) == [(1, 1), (2, 2), (3, 4), (4, 5)]
    assert None not in by


def test_quality_summary_empty_and_dates(spark):
    survey = dt.datetime(2014, 2, 2, tzinfo=UTC)
    df = spark.createDataFrame([(dt.date(2015, 1, 1), survey, 0, 1), (dt.date(2000, 1, 1), survey, 2, 0),
                                (None, survey, 1, 1), (dt.date(2000, 1, 1), None, 1, 1)],
                               "build_date date, survey_date timestamp, n_ground long, n_roof long")
    r = Q.quality_summary(df).first()
    assert r["total_cnt"] == 4 and r["invalid_height_pct"] == 25.0 and r["valid_height_pct"] == 75.0
    assert r["ground_missing_pct"] == 25.0 and r["roof_missing_pct"] == 25.0
    e = Q.quality_summary(df.where("false")).first()
    assert e["total_cnt"] == 0 and e["valid_height_pct"] is None


def test_label_points_by_own_generation(spark):
    rows = [("t", 3, 2), ("t", 3, 6), ("t", 3, 1), ("t", 3, 7), ("t", 2, 1), ("t", 2, 6), ("t", 2, 2)]
    pts = spark.createDataFrame([(t, v, 0.0, 0.0, 0.0, c) for t, v, c in rows],
                                "tile_id string, survey_version int, x double, y double, z double, classification tinyint")
    got = sorted((r["survey_version"], r["role"]) for r in H.label_points(pts).collect())
    assert got == [(2, "ground"), (2, "roof"), (3, "ground"), (3, "roof")]
    both = sorted((r["survey_version"], r["role"]) for r in H.label_points(pts, roof_classes=[1, 6]).collect())
    assert both == [(2, "ground"), (2, "roof"), (2, "roof"), (3, "ground"), (3, "roof"), (3, "roof")]


def test_join_points_counts_repeats_and_shared_points(spark):
    owned = spark.createDataFrame(
        [(1, "t", rect(0, 0, 4, 4), 0.0, 0.0, 4.0, 4.0), (2, "t", rect(4, 0, 8, 4), 4.0, 0.0, 8.0, 4.0)],
        f"gid long, tile_id string, geom {POLY}, box_xmin double, box_ymin double, box_xmax double, box_ymax double")
    routes = spark.createDataFrame([("t", "rest", 3)], "tile_id string, route string, survey_version int")
    pts = spark.createDataFrame([("t", 3, 2.0, 2.0, 1.0, "roof"), ("t", 3, 2.0, 2.0, 1.0, "roof"),
                                 ("t", 3, 4.0, 2.0, 1.0, "roof"), ("t", 3, 4.25, 2.0, 1.0, "ground"),
                                 ("u", 3, 2.0, 2.0, 1.0, "roof"), ("t", 2, 2.0, 2.0, 1.0, "roof")],
                                "tile_id string, survey_version int, x double, y double, z double, role string")
    got = sorted((r["gid"], r["x"]) for r in H.join_points(owned, routes, pts, cell=3.0).collect())
    # repeats count twice; the shared edge point counts for both; (4.25, 2) lies inside gid 2 only
    assert got == [(1, 2.0), (1, 2.0), (1, 4.0), (2, 4.0), (2, 4.25)]


def test_exact_quantiles_match_numpy(spark):
    from roofline.operators.ranks import exact_quantiles

    rng = np.random.default_rng(11)
    rows = [("a", float(v)) for v in np.round(rng.normal(0, 5, 1001), 2)]
    rows += [("b", float(v)) for v in [4.0, 1.0, 1.0, 3.0]] + [("c", 7.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, q in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert math.isclose(got[g][name], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12), (g, name)
        assert got[g]["n"] == len(vals)


def test_border_survey_agreement(spark):
    cols = ", ".join(f"{c} double" for c in H.HEIGHT_COLUMNS)
    schema = f"gid long, tile_id string, route string, {cols}"

    def row(gid, tile, route, p75):
        heights = [None] * 12
        heights[H.HEIGHT_COLUMNS.index("roof_p75")] = p75
        return (gid, tile, route, *heights)

    rows = [row(1, "a", "border_new", 10.0), row(1, "a", "border_old", 9.0),
            row(2, "a", "border_new", 5.0), row(2, "a", "border_old", 8.0),
            row(3, "a", "border_new", 7.0), row(3, "a", "border_old", None),     # not paired: old has no height
            row(4, "b", "border_new", 1.0), row(4, "b", "border_old", 1.5),
            row(5, "b", "rest", 3.0)]
    got = {r["tile_id"]: r for r in B.border_survey_agreement(spark.createDataFrame(rows, schema)).collect()}
    assert got["a"]["n"] == 2 and got["a"]["mean_diff"] == -1.0 and got["a"]["median_diff"] == -1.0
    assert got["a"]["n_over_1m"] == 1
    assert got["b"]["n"] == 1 and got["b"]["median_diff"] == -0.5 and got["b"]["n_over_1m"] == 0


def test_dates_independent_of_session_time_zone(spark):
    from roofline.functions import utc_date, utc_midnight

    df = spark.createDataFrame([(dt.datetime(2014, 1, 1, 0, 30, tzinfo=UTC), dt.date(2014, 1, 1))],
                               "t timestamp, d date")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(utc_date("t").alias("ud"), F.unix_seconds(utc_midnight("d")).alias("s")).first()
            assert r["ud"] == dt.date(2014, 1, 1) and r["s"] == 1388534400, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
