"""Results that must hold at any table size, for shared boundaries, and after a stopped run."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roofline.functions.extent import polygon_within
from roofline.operators.catalog import number_features
from roofline.operators.ranks import with_group_ranks
from roofline.session import fresh_dir, read_tiled
from roofline.streaming import ingest, parts

ROWS = 200_000


def square(a, b):
    return [(a, a), (b, a), (b, b), (a, b), (a, a)]


def test_numbers_have_no_gaps_on_many_rows(spark):
    rows = spark.range(ROWS).select((F.xxhash64("id") % 1000).alias("place"), "id", F.col("id").cast("string").alias("name"))
    got = number_features(rows, ["place", "id"])
    n, distinct, low, high = got.agg(F.count("*"), F.count_distinct("row_pos"), F.min("row_pos"), F.max("row_pos")).first()
    assert (n, distinct, low, high) == (ROWS, ROWS, 1, ROWS)


def test_ranks_are_distinct_on_many_rows(spark):
    rows = spark.range(ROWS).select(F.lit("g").alias("g"), (F.col("id") % 977).cast("double").alias("v"), F.col("id").alias("extra"))
    ranked = with_group_ranks(rows, ["g"], "v")
    assert ranked.agg(F.count("*"), F.count_distinct("_rank"), F.max("_rank")).first()[:] == (ROWS, ROWS, ROWS)


def test_footprints_over_holes_are_not_within():
    extent = [square(0, 10), square(4, 6)]
    assert not polygon_within([square(4, 6)], extent)  # fills the hole
    assert not polygon_within([[(4, 4), (8, 4), (8, 6), (4, 6), (4, 4)]], extent)  # the hole's corners lie on its edge
    assert not polygon_within([square(3, 7)], extent)
    assert polygon_within([[(6, 4), (8, 4), (8, 6), (6, 6), (6, 4)]], extent)  # touches it from outside
    assert polygon_within([square(3, 7), square(4, 6)], extent)  # has the same hole


def test_tile_names_of_digits_stay_text(spark):
    path = fresh_dir(spark, "tiles")
    spark.createDataFrame([("0101", 1), ("k1", 2)], "tile_id string, v int").where("v = 1").write.partitionBy("tile_id").parquet(path)
    assert [r.tile_id for r in read_tiled(spark, path).collect()] == ["0101"]


def test_a_stopped_batch_is_stored_again_as_a_whole(spark):
    files = spark.createDataFrame([("/a.laz", "0007", 3)], "path string, tile_id string, survey_version int")
    columns = "path string, x double, y double, z double, intensity int, return_number tinyint, number_of_returns tinyint, classification tinyint, gps_time double"
    points = spark.createDataFrame([("/a.laz", float(i), 0.0, 0.0, 1, 1, 1, 2, 0.0) for i in range(50)], columns)
    target = fresh_dir(spark, "point-store")
    # a batch that stopped half way: some records, but no entry in the log
    (points.where("x < 20").join(files, "path").select(*ingest.RECORD_COLUMNS, F.lit("batch-stopped").alias("part"))
     .write.partitionBy("part", "survey_version", "tile_id").parquet(f"{target}/{parts.RECORDS}"))
    for _ in range(2):
        ingest._append_new(spark, files, ingest.records_from_table(points), target)
    got = ingest.read_point_store(spark, target)
    assert got.count() == 50 and got.select("tile_id").distinct().collect()[0][0] == "0007"
