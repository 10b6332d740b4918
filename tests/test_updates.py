"""Updates of the stored building table and stored height counts against full runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roofline.operators import heights as H
from roofline.operators.buildings import BUILDING_COLUMNS, KeyViolation
from roofline.plans import jobs, releases, updates
from roofline.plans.heights import Inputs, plan_building_heights
from roofline.session import fresh_dir, read_table
from roofline.streaming import counts as C

from .compare import rows_of_spark


def test_update_equals_a_full_run(spark, sf_small):
    first, second = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc), updates.SECOND
    root = fresh_dir(spark, "store")
    got = updates.update_building_heights(spark, sf_small, first, second, root)
    want = releases.release(spark, sf_small, second)
    assert rows_of_spark(got.drop("measured")) == rows_of_spark(want)
    again = updates.update_buildings(spark, releases.inputs_at(spark, sf_small, second), root)
    assert again.where("measured").isEmpty() and rows_of_spark(again.drop("measured")) == rows_of_spark(want)


def test_height_counts_add_up(spark, sf_small):
    tables = Inputs.from_dir(spark, sf_small)
    listing, target, checkpoint = (fresh_dir(spark, n) for n in ("listing", "counts", "checkpoint"))
    late = F.pmod(F.xxhash64("path"), F.lit(2)) == 1
    for part in (~late, late, late):  # the second delivery is listed twice
        tables.files.where(part).coalesce(1).write.mode("append").parquet(listing)
        C.add_height_counts(spark, listing, tables, target, checkpoint)
    got = C.read_height_counts(spark, target)
    run = plan_building_heights(spark, sf_small)
    assert rows_of_spark(got) == rows_of_spark(C.count_heights(run.pairs))
    assert rows_of_spark(C.stats_from_counts(got)) == rows_of_spark(H.height_stats(run.pairs))
    run.release()
