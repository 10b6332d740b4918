"""Comparison of the older and the newer elevation survey, building by building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import heights as H
from ..operators import tiling as T
from ..session import remove_own_folder, store, store_at
from ..sources.readers import read_points
from .heights import Inputs


def routes_of_both_surveys(catalog: DataFrame) -> DataFrame:
    """``tile_id, route, survey_version``: routes 'old' and 'new' of each tile that has files of both surveys."""
    surveys = catalog.groupBy("tile_id").agg(F.collect_set(C.generation_of()).alias("surveys")).where(F.size("surveys") == 2)
    return surveys.select("tile_id", F.explode("surveys").alias("survey_version")).withColumn(
        "route", F.when(F.col("survey_version") == 3, "new").otherwise("old"))


def compare_surveys(measured: DataFrame, threshold: float = 1.0) -> DataFrame:
    """One row per building from its rows of the routes 'old' and 'new', with the change of its 75th roof percentile.

    A roof that moved by more than ``threshold`` metres is raised or lowered. Where only one survey has roof points,
    the building was built or demolished if the other one has ground points there. Otherwise that flight may have
    missed it, and the change is unknown.
    """
    both = measured.groupBy("gid", "tile_id").agg(*[
        F.max(F.when(F.col("route") == route, F.col(c))).alias(f"{route}_{c}")
        for c in ("n_ground", "n_roof", "roof_p75") for route in ("old", "new")])
    both = both.withColumn("roof_change", F.round(F.col("new_roof_p75") - F.col("old_roof_p75"), 3))
    only = lambda there, other: (F.col(f"{there}_n_roof") > 0) & (F.col(f"{other}_n_roof") == 0) & (F.col(f"{other}_n_ground") > 0)
    change = (F.when(F.col("roof_change") > threshold, "raised").when(F.col("roof_change") < -threshold, "lowered")
              .when(F.col("roof_change").isNotNull(), "same").when(only("new", "old"), "built")
              .when(only("old", "new"), "demolished").otherwise("unknown"))
    return both.withColumn("change", change)


def survey_height_changes(spark: SparkSession, tables_dir: str, threshold: float = 1.0) -> DataFrame:
    """Buildings raised, lowered, built or demolished between the two surveys, on all tiles that both have flown."""
    tables = Inputs.from_dir(spark, tables_dir)
    catalog = C.scan_file_catalog(tables.files)
    routes = routes_of_both_surveys(catalog)
    owned, owned_path = store_at(T.tile_footprints(tables.footprints, tables.tiles), "tiled-footprints")
    cells, cells_path = store_at(H.footprint_cells(owned, routes), "footprint-cells")
    flown = catalog.join(routes.select("tile_id"), "tile_id", "left_semi")
    pairs = H.join_points(owned, routes, H.label_points(read_points(tables.points, tables.files, catalog=flown)), cells=cells,
                          broadcast_cells=H.footprint_cells_fit_broadcast(cells, cache=False))
    changes = store(compare_surveys(H.measured_rows(owned, routes, H.height_stats(pairs)), threshold), "height-changes")
    for path in (owned_path, cells_path):
        remove_own_folder(spark, path)
    return changes.select("gid", "tile_id", "old_n_ground", "new_n_ground", "old_n_roof", "new_n_roof", "old_roof_p75",
                          "new_roof_p75", "roof_change", "change")
