"""Figures and differences of whole releases of the building table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators.buildings import BUILDING_COLUMNS
from ..operators.heights import RMSE_COLUMNS
from .heights import Inputs, run_building_heights
from .refresh import refreshed_survey_tiles

FIRST = datetime(2018, 1, 1, tzinfo=timezone.utc)
SECOND = datetime(2019, 1, 1, tzinfo=timezone.utc)


def summarise_municipalities(buildings: DataFrame) -> DataFrame:
    """Per municipality: buildings, trusted heights, built-up area, and the median height and volume of its blocks.

    Height and volume look only at buildings with a trusted height and both block percentiles; they are NULL where
    no building has these.
    """
    block = F.col("roof_p95") - F.col("ground_p10")
    rows = buildings.select("municipality", "height_valid", G.polygon_area("geom").alias("area"),
                            F.when(F.col("height_valid"), block).alias("height"))
    return rows.groupBy("municipality").agg(
        F.count("*").alias("buildings"), F.count_if("height_valid").alias("valid"), F.count("height").alias("measured"),
        F.sum("area").alias("footprint_area"), F.median("height").alias("median_height"),
        F.sum(F.col("area") * F.col("height")).alias("volume"))


def municipality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The building stock of every municipality."""
    return summarise_municipalities(run_building_heights(spark, tables_dir))


def inputs_at(spark: SparkSession, tables_dir: str, date: datetime) -> Inputs:
    """The inputs as of a date: footprints valid then, and the survey files that had arrived."""
    now = Inputs.from_dir(spark, tables_dir)
    at = F.lit(date)
    files = now.files.where(F.col("modified_at") <= at)
    return Inputs(now.footprints.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))),
                  now.tiles, refreshed_survey_tiles(now.survey, files), now.points, files)


def release(spark: SparkSession, tables_dir: str, date: datetime) -> DataFrame:
    """The building table as of a date."""
    return run_building_heights(spark, inputs_at(spark, tables_dir, date))


def releases_at(spark: SparkSession, tables_dir: str, *dates: datetime) -> list[DataFrame]:
    """The building tables as of several dates, measured at the same time.

    A release has many small steps between its few large ones; those of one leave cores free for the others.
    """
    with ThreadPoolExecutor(len(dates)) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(release), spark, tables_dir, date) for date in dates]
    return [run.result() for run in runs]


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Buildings added, removed or changed between two building tables, matched by ``building_id``.

    A building is changed if any column but the RMSE ones differs; unchanged buildings are absent.
    """
    compared = [c for c in BUILDING_COLUMNS if c not in RMSE_COLUMNS]
    pack = lambda df, name: df.select("building_id", F.struct(*compared).alias(name))
    both = pack(old, "old").join(pack(new, "new"), "building_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "building_id", change.alias("change"), F.coalesce("new.tile_id", "old.tile_id").alias("tile_id"),
        F.col("old.survey_version").alias("old_survey_version"), F.col("new.survey_version").alias("new_survey_version"),
        F.col("old.roof_p75").alias("old_roof_p75"), F.col("new.roof_p75").alias("new_roof_p75"))


def release_changes(spark: SparkSession, tables_dir: str, first: datetime = FIRST, second: datetime = SECOND) -> DataFrame:
    """What users of the release of the first date must update to get that of the second."""
    return compare_releases(*releases_at(spark, tables_dir, first, second))
