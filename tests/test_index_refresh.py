"""Survey index refresh, border restamping and routes on sheets and files built here."""

from __future__ import annotations

import datetime as dt

from roofline.operators import catalog as C
from roofline.operators import tiling as T

POLY = "array<array<struct<x:double,y:double>>>"
UTC = dt.timezone.utc
SURVEY = f"id long, unit string, has_data boolean, survey_version int, file_date timestamp, geom {POLY}"
FILES = "path string, header binary"


def rect(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def header(doy, year, length=227):
    buf = bytearray(length)
    buf[0:4] = b"LASF"
    if length >= 94:
        buf[90:92] = doy.to_bytes(2, "little")
        buf[92:94] = year.to_bytes(2, "little")
    return bytes(buf)


def test_refresh_rules(spark):
    old_date = dt.datetime(2012, 5, 5, tzinfo=UTC)
    survey = spark.createDataFrame([
        (1, "A", True, 2, None, rect(0, 0, 1, 1)),          # newer file arrived: generation 3, its date
        (2, "b", True, 3, old_date, rect(1, 0, 2, 1)),      # newer file unreadable: unchanged
        (3, "c", True, 3, old_date, rect(2, 0, 3, 1)),      # advertised, never arrived: 2, no date, not advertised
        (4, "d", False, 3, old_date, rect(3, 0, 4, 1)),     # older file readable: 2 and its date
        (5, "e", False, 3, old_date, rect(4, 0, 5, 1)),     # older file unreadable: unchanged
        (6, "f", False, None, None, rect(5, 0, 6, 1)),      # no files at all: unchanged
    ], SURVEY)
    files = spark.createDataFrame([
        ("/data/survey3/laz/C_A.LAZ", header(33, 2014)),
        ("/data/survey3/laz/C_B.LAZ", header(0, 2014)),
        ("/data/survey2/merged/d.laz", header(193, 2010)),
        ("/data/survey2/merged/e.laz", header(33, 2014, length=61)),
        ("/data/survey2/merged/e.laz.part", header(33, 2014)),
    ], FILES)
    got = {r["id"]: r for r in C.refresh_survey_index(survey, files).collect()}
    assert (got[1]["survey_version"], got[1]["file_date"], got[1]["has_data"]) == (3, dt.datetime(2014, 2, 2), True)
    assert (got[2]["survey_version"], got[2]["file_date"]) == (3, old_date.replace(tzinfo=None))
    assert (got[3]["survey_version"], got[3]["file_date"], got[3]["has_data"]) == (2, None, False)
    assert (got[4]["survey_version"], got[4]["file_date"]) == (2, dt.datetime(2010, 7, 12))
    assert (got[5]["survey_version"], got[5]["file_date"]) == (3, old_date.replace(tzinfo=None))
    assert (got[6]["survey_version"], got[6]["file_date"]) == (None, None)
    assert got[1]["tile_id"] == "a"


def test_restamp_and_routes(spark):
    d3 = dt.datetime(2016, 3, 13, tzinfo=UTC)
    survey = spark.createDataFrame([
        (1, "k1", True, 3, d3, rect(0, 0, 10, 10)),      # border: touches k2
        (2, "k2", False, 2, d3, rect(10, 0, 20, 10)),
        (3, "k3", True, 3, d3, rect(100, 0, 110, 10)),   # interior, generation 3
        (4, "K4", True, 3, d3, rect(0, 10, 10, 20)),     # border: touches k2 at a corner; no older file
    ], SURVEY)
    files = spark.createDataFrame([("/data/survey2/merged/k1.laz", header(40, 2011)),
                                   ("/data/survey2/merged/k2.laz", header(50, 2011))], FILES)
    border = T.border_tiles(survey)
    restamped = {r["tile_id"]: (r["survey_version"], r["file_date"]) for r in
                 T.restamp_border_dates(border, C.scan_las_headers(files)).collect()}
    assert restamped == {"k1": (2, dt.datetime(2011, 2, 9)), "k4": (None, None)}
    tiles = spark.createDataFrame([(1, "K1", rect(0, 0, 10, 10)), (3, "k3", rect(100, 0, 110, 10)),
                                   (9, "k9", rect(50, 50, 60, 60))], f"id long, unit string, geom {POLY}")
    routes = sorted((r["tile_id"], r["route"], r["survey_version"]) for r in
                    T.route_tiles(T.select_tiles(tiles, ["all"]), survey, border).collect())
    # k9 has no survey sheet and gets no route
    assert routes == [("k1", "border_new", 3), ("k1", "border_old", 2), ("k3", "rest", 3)]
