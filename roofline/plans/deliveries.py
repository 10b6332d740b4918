"""Deliveries of the building table cut to a user's own areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.areas import polygons_in_areas
from ..operators.buildings import BUILDING_COLUMNS
from ..session import fresh_dir, store
from ..sinks.exports import deliver_areas
from ..sources.readers import read_geojson
from .heights import run_building_heights


def read_areas(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The polygons of GeoJSON files as ``area_id, geom``, and the rejected features as ``file, pos, reason``.

    ``area_id`` is a property of each feature. One without a whole number there is rejected, like one without polygon.
    """
    features, rejects = read_geojson(spark, path)
    features = features.withColumn("area_id", F.col("properties")["area_id"].try_cast("long"))
    unnamed = features.where("area_id IS NULL").select("file", "pos", F.lit("area_id is not a whole number").alias("reason"))
    return features.where("area_id IS NOT NULL").select("area_id", "geom"), rejects.unionByName(unnamed)


def area_deliveries(spark: SparkSession, tables_dir: str, areas_path: str, out_path: str | None = None,
                    rejects_path: str | None = None) -> DataFrame:
    """Write, for each area of a GeoJSON file, the buildings wholly within it; return all of them with their area.

    A building in several areas is delivered with each. Features that are no areas are written to ``rejects_path``.
    """
    areas, rejects = read_areas(spark, areas_path)
    rejects.write.mode("errorifexists").parquet(rejects_path or fresh_dir(spark, "area-rejects"))
    buildings = run_building_heights(spark, tables_dir).select(*BUILDING_COLUMNS)
    return deliver_areas(polygons_in_areas(buildings, store(areas, "areas")), out_path or fresh_dir(spark, "area-deliveries"))
