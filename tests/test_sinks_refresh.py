"""Exports, publishing, register refresh and streaming ingestion: round trips and reruns."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roofline.operators.buildings import KeyViolation
from roofline.plans import jobs
from roofline.session import read_table
from roofline.streaming import ingest as S
from roofline.streaming.parts import LOG, append_part

from .compare import rows_of_spark


@pytest.fixture(scope="module")
def staged(spark, sf_small):
    return jobs.building_heights(spark, sf_small)


def scratch():
    return tempfile.mkdtemp(prefix="roofline-test-", dir="/tmp")


def test_stream_ingest_resumes_without_duplicates(spark, sf_small):
    listing = read_table(spark, sf_small, "point_files")
    points = read_table(spark, sf_small, "points")
    root = scratch()
    src, target, ckpt = (os.path.join(root, n) for n in ("listing", "store", "ckpt"))
    ordered = listing.orderBy("modified_at", "path").collect()
    half = len(ordered) // 2
    os.makedirs(src)
    spark.createDataFrame(ordered[:half], listing.schema).coalesce(1).write.parquet(os.path.join(root, "a"))
    spark.createDataFrame(ordered[half:], listing.schema).coalesce(1).write.parquet(os.path.join(root, "b"))
    for i, part in enumerate(("a", "b")):
        f = glob.glob(os.path.join(root, part, "part-*.parquet"))[0]
        os.link(f, os.path.join(src, f"arrival_{i}.parquet"))
        S.ingest_new_points(spark, src, points, target, ckpt)
        S.ingest_new_points(spark, src, points, target, ckpt)   # a repeated run changes nothing
    got = S.read_point_store(spark, target)
    files = S.point_files_of(listing)
    want = points.join(files, "path").select(*S.RECORD_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_one_scan_of_a_point_table_stores_all_listings(spark, sf_small):
    """However many listings have arrived; also with paths that are null, listed twice, or not in the table."""
    listing, points, root = read_table(spark, sf_small, "point_files"), read_table(spark, sf_small, "points"), scratch()
    src, target, ckpt = (os.path.join(root, n) for n in ("listing", "store", "ckpt"))
    odd = listing.limit(2).withColumn("path", F.when(F.monotonically_increasing_id() > 0, "/data/survey3/laz/C_none.LAZ"))
    for part in (*listing.randomSplit([1.0, 1.0], 5), listing.limit(9), odd):
        part.coalesce(1).write.mode("append").parquet(src)
    S.ingest_new_points(spark, src, points, target, ckpt)
    assert spark.read.parquet(f"{target}/{LOG}").select("part").distinct().count() == 1
    want = points.join(S.point_files_of(listing), "path").select(*S.RECORD_COLUMNS)
    assert rows_of_spark(S.read_point_store(spark, target)) == rows_of_spark(want)


def test_no_task_works_out_a_whole_listing_alone(spark):
    """The partitions of a listing are computed by tasks of their own, also when its log becomes one file."""
    target = os.path.join(scratch(), "store")
    files = spark.range(0, 80, 1, 8).select(F.concat_ws("-", "id", F.spark_partition_id()).alias("path"))
    append_part(files, files, target)
    logged = [r["path"].split("-") for r in spark.read.parquet(f"{target}/{LOG}").collect()]
    assert sorted((int(k), int(task)) for k, task in logged) == [(k, k // 10) for k in range(80)]
    assert len(glob.glob(f"{target}/{LOG}/part-*.parquet")) == 1
