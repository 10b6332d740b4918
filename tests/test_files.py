"""Survey files on disk: listing with header bytes, LAS point records, WKB polygons.

The LAS files here are laid out byte by byte by the test (LAS 1.2 header,
point formats 0 and 1); they are made up for the test and hold no real survey.
"""

from __future__ import annotations

import datetime as dt
import os
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roofline.functions import wkb as W
from roofline.operators import catalog as C
from roofline.sources import files as FS
from roofline.sources.readers import read_register


def write_las(path, xyz_int, cls, fmt=1, scale=(0.01, 0.01, 0.01), offset=(80000.0, 430000.0, 0.0),
              day=33, year=2014):
    n = len(xyz_int)
    reclen = 28 if fmt == 1 else 20
    head = bytearray(227)
    head[0:4] = b"LASF"
    head[24], head[25] = 1, 2
    struct.pack_into("<HHHI", head, 90, day, year, 227, 227)
    struct.pack_into("<IBHI", head, 100, 0, fmt, reclen, n)
    struct.pack_into("<6d", head, 131, *scale, *offset)
    recs = bytearray(n * reclen)
    for i in range(n):
        base = i * reclen
        struct.pack_into("<iiiHBB", recs, base, *map(int, xyz_int[i]), 100 + i, (1 | (2 << 3)), int(cls[i]))
        if fmt == 1:
            struct.pack_into("<d", recs, base + 20, 1000.5 + i)
    with open(path, "wb") as fh:
        fh.write(bytes(head) + bytes(recs))


@pytest.fixture(scope="module")
def survey_dir():
    root = tempfile.mkdtemp(prefix="survey-", dir="/tmp")
    rng = np.random.default_rng(5)
    a = rng.integers(0, 100000, size=(2500, 3))
    b = rng.integers(-500, 500, size=(7, 3))
    write_las(os.path.join(root, "C_K00101.LAZ"), a, rng.integers(1, 10, 2500), fmt=1)
    write_las(os.path.join(root, "C_K00102.LAZ"), b, [2] * 7, fmt=0, day=193, year=2010)
    with open(os.path.join(root, "C_K00103.LAZ"), "wb") as fh:   # truncated delivery
        fh.write(b"LASF" + bytes(57))
    with open(os.path.join(root, "readme.txt"), "w") as fh:
        fh.write("not a point file")
    return root, a, b


def test_listing_reads_only_header_bytes(spark, survey_dir):
    root, _, _ = survey_dir
    listing = FS.list_survey_files(spark, [root])
    rows = {os.path.basename(r["path"]): r for r in listing.collect()}
    assert set(rows) == {"C_K00101.LAZ", "C_K00102.LAZ", "C_K00103.LAZ", "readme.txt"}
    assert len(rows["C_K00101.LAZ"]["header"]) == 227 and len(rows["C_K00103.LAZ"]["header"]) == 61
    dates = {os.path.basename(r["path"]): (r["file_date"], r["corrupt"], r["point_count"])
             for r in C.header_fields(listing).collect()}
    assert dates["C_K00101.LAZ"] == (dt.date(2014, 2, 2), False, 2500)
    assert dates["C_K00102.LAZ"] == (dt.date(2010, 7, 12), False, 7)
    assert dates["C_K00103.LAZ"] == (None, True, None)


def test_las_points_round_trip_in_chunks(spark, survey_dir):
    root, a, b = survey_dir
    listing = FS.list_survey_files(spark, [root])
    pts = FS.read_las_points(listing, chunk_records=300).toPandas()
    big = pts[pts["path"].str.endswith("C_K00101.LAZ")].sort_values("intensity").reset_index(drop=True)
    assert len(big) == 2500
    np.testing.assert_array_equal(big["x"].to_numpy(), a[:, 0] * 0.01 + 80000.0)
    np.testing.assert_array_equal(big["y"].to_numpy(), a[:, 1] * 0.01 + 430000.0)
    np.testing.assert_array_equal(big["z"].to_numpy(), a[:, 2] * 0.01 + 0.0)
    assert set(big["return_number"]) == {1} and set(big["number_of_returns"]) == {2}
    np.testing.assert_array_equal(big["gps_time"].to_numpy(), 1000.5 + np.arange(2500))
    small = pts[pts["path"].str.endswith("C_K00102.LAZ")]
    assert len(small) == 7 and small["gps_time"].isna().all() and set(small["classification"]) == {2}
    assert not pts["path"].str.endswith("C_K00103.LAZ").any()


def test_files_outside_a_box_are_not_opened(spark, tmp_path):
    steps = [[0, 0, 5], [1000, 1000, 5], [2000, 2000, 5]]  # at 80000, 80010 and 80020 m
    for name, far in (("near.las", 0), ("far.las", 900.0)):
        path = tmp_path / name
        write_las(path, steps, [2, 2, 6], offset=(80000.0 + far, 430000.0, 0.0))
        data = bytearray(path.read_bytes())
        struct.pack_into("<6d", data, 179, 80020.0 + far, 80000.0 + far, 430020.0, 430000.0, 0.05, 0.05)
        path.write_bytes(data)
    listing = FS.list_survey_files(spark, [str(tmp_path)])
    listing = spark.createDataFrame(listing.collect(), listing.schema)
    (tmp_path / "far.las").unlink()  # reading it would now fail
    box = (80010.0, 430000.0, 80100.0, 430020.0)
    assert sorted(r.x for r in FS.read_las_points(listing, box=box).collect()) == [80010.0, 80020.0]


def test_wkb_round_trip_and_register(spark):
    holed = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
             [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]
    from decimal import Decimal

    df = spark.createDataFrame([(1, Decimal(307100010000000), holed), (2, Decimal(9), None)],
                               f"gid long, building_id decimal(16,0), geom {W.POLYGON_DDL}")
    coded = df.withColumn("wkb", W.to_wkb("geom")).drop("geom")
    back = coded.withColumn("geom", W.from_wkb("wkb")).orderBy("gid").collect()
    assert [[(p["x"], p["y"]) for p in ring] for ring in back[0]["geom"]] == holed
    assert back[1]["geom"] is None
    blob = bytes(coded.orderBy("gid").first()["wkb"])
    assert blob[:9] == struct.pack("<BII", 1, 3, 2)
    full = coded.select("gid", "building_id", "wkb", *[F.lit(None).alias(c) for c in (
        "record_inactive", "record_correction", "official", "under_investigation", "document_number",
        "document_date", "build_year", "valid_from", "valid_to", "status")])
    reg = read_register(full, wkb_column="wkb").orderBy("gid").collect()
    assert reg[0]["building_id"] == "0307100010000000" and reg[1]["building_id"] == "0000000000000009"
    assert len(reg[0]["geom"]) == 2


def test_stream_ingest_reads_only_new_las_files(spark, survey_dir):
    from roofline.operators.catalog import SurveyDir
    from roofline.streaming import ingest as S

    root, a, b = survey_dir
    work = tempfile.mkdtemp(prefix="ingest-las-", dir="/tmp")
    listing_dir, target, ckpt = (os.path.join(work, n) for n in ("listing", "store", "ckpt"))
    FS.list_survey_files(spark, [root]).coalesce(1).write.parquet(listing_dir)
    dirs = (SurveyDir(3, root, "C_{tile}.LAZ"),)
    for _ in range(2):   # a repeated run stores nothing twice
        S.ingest_new_points(spark, listing_dir, S.records_from_las, target, ckpt, dirs=dirs)
    got = S.read_point_store(spark, target)
    counts = {r["tile_id"]: r["count"] for r in got.groupBy("tile_id").count().collect()}
    assert counts == {"k00101": len(a), "k00102": len(b)}
    assert {r["survey_version"] for r in got.select("survey_version").distinct().collect()} == {3}


def test_files_not_readable_at_first_are_stored_when_listed_again(spark):
    from roofline.operators.catalog import SurveyDir
    from roofline.streaming import ingest as S

    root, work = (tempfile.mkdtemp(prefix=f"ingest-{n}-", dir="/tmp") for n in ("files", "work"))
    listing_dir, target, ckpt = (os.path.join(work, n) for n in ("listing", "store", "ckpt"))
    whole, late, packed, gone = (os.path.join(root, f"C_K0020{k}.LAZ") for k in range(4))
    for path in (whole, late, packed, gone):
        write_las(path, [(i, i, i) for i in range(40)], [2] * 40)
    with open(late, "rb+") as fh:   # made up for the test: half uploaded
        content = fh.read()
        fh.truncate(600)
    with open(packed, "rb+") as fh:   # made up for the test: marked as compressed
        fh.seek(104)
        fh.write(bytes([129]))

    def run():
        S.ingest_new_points(spark, listing_dir, S.records_from_las, target, ckpt, dirs=(SurveyDir(3, root, "C_{tile}.LAZ"),))
        counts = {r["path"]: r["count"] for r in S.read_point_store(spark, target).groupBy("path").count().collect()}
        return counts, {r["path"]: r["reason"] for r in S.read_rejected_files(spark, target).collect()}

    listing = FS.list_survey_files(spark, [root]).coalesce(1).localCheckpoint()
    os.remove(gone)
    listing.write.parquet(listing_dir)
    assert run() == ({whole: 40}, {late: "ends early", packed: "compressed", gone: "not found"})
    with open(late, "wb") as fh:
        fh.write(content)
    listing.write.mode("append").parquet(listing_dir)
    for _ in range(2):
        assert run() == ({whole: 40, late: 40}, {packed: "compressed", gone: "not found"})
