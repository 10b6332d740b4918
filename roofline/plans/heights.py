"""The building height job, end to end, and its variants.

Reads the footprint register, both tile indexes, the point records and the
file listing from one folder of tables, and writes the staged building table
(one row per building) after checking that ``gid`` is a key. Every variant
(a list of tiles, an extent, the older-date restamp, cross-tile points, the
approximate percentiles) is a keyword argument of :func:`run_building_heights`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import buildings as B
from ..operators import catalog as C
from ..operators import heights as H
from ..operators import tiling as T
from ..operators.grid import BROADCAST_ROW_LIMIT, broadcast_if_small
from ..session import fresh_dir, read_table, remove_own_folder, store_at
from ..sources.readers import normalise_building_id, read_points, read_register


@dataclass
class Inputs:
    """The tables the height job reads."""

    footprints: DataFrame
    tiles: DataFrame
    survey: DataFrame
    points: DataFrame
    files: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        return cls(read_table(spark, tables_dir, "footprints"), read_table(spark, tables_dir, "footprint_tiles"),
                   read_table(spark, tables_dir, "survey_tiles"), read_table(spark, tables_dir, "points"),
                   read_table(spark, tables_dir, "point_files"))


@dataclass
class HeightRun:
    """The lazy frames of one run, for jobs that report on its intermediate steps."""

    routes: DataFrame
    border: DataFrame
    owned: DataFrame
    pairs: DataFrame
    measured: DataFrame
    enriched: DataFrame
    united: DataFrame
    cached: list
    stored: dict

    def release(self) -> None:
        """Drop the small tables this run keeps in memory."""
        for df in self.cached:
            df.unpersist()

    def remove_stored(self, spark: SparkSession, keep: tuple[str, ...] = ()) -> None:
        """Delete the intermediate tables this run wrote, once nothing reads them any more."""
        for name, path in self.stored.items():
            if name not in keep:
                remove_own_folder(spark, path)


def plan_building_heights(spark: SparkSession, tables: "str | Inputs", tile_ids: list[str] | None = None,
                          extent=None, restamp: bool = False, cross_tile: bool = False, radius: float = 0.5,
                          approx: bool = False, tolerance: float = 0.5, point_cell: float = H.POINT_CELL,
                          roof_classes=None, dirs: tuple[C.SurveyDir, ...] | None = None,
                          tiled: DataFrame | None = None, own_tiles: bool = False) -> HeightRun:
    """Build (lazily) every step of the height job for the chosen tiles or extent.

    ``tables`` is a folder of tables or an :class:`Inputs` of DataFrames. ``dirs`` names the survey folders and
    their file patterns; a listing in which no file matches them is an error. ``tiled`` is a stored table of
    tiled footprints, which saves computing their tiles and centroids again. ``own_tiles`` says that the footprint
    tiles aren't the survey's sheets: then the sheet that owns a footprint decides its routes and dates, and it is
    measured from the files of every sheet that meets its tile.
    """
    inputs = tables if isinstance(tables, Inputs) else Inputs.from_dir(spark, tables)
    footprints, tiles, survey, points, files = (inputs.footprints, inputs.tiles, inputs.survey, inputs.points,
                                                inputs.files)

    given_dirs, dirs = dirs, dirs or C.DEFAULT_DIRS
    selected = T.select_tiles(tiles, tile_ids if tile_ids is not None else ["all"], extent)
    # tile-level tables are tiny: keep them in memory so every branch reads the same small table
    border = T.border_tiles(survey).cache()
    routes = T.route_tiles(T.select_tiles(survey, ["all"]) if own_tiles else selected, survey, border).cache()
    # at most two routes per tile (one sheet per tile, border tiles twice), so the index size bounds them
    small_routes = 2 * (survey if own_tiles else tiles).count() <= BROADCAST_ROW_LIMIT

    partial = extent is not None or tile_ids is not None and "all" not in [str(t).strip().lower() for t in tile_ids]
    chosen = broadcast_if_small(selected.select("tile_id")) if partial else None
    if tiled is not None:
        owned = tiled.join(chosen, "tile_id", "left_semi") if partial else tiled
    else:
        mine = tiles.join(chosen, F.lower("unit") == F.col("tile_id"), "left_semi") if partial else tiles
        owned = T.tile_footprints(footprints, mine)
    if own_tiles:
        owned = T.place_on_sheets(owned, tiles, survey)
    owned = owned.withColumn("building_id", normalise_building_id())
    if extent is not None:
        owned = owned.join(T.footprints_in_extent(footprints, extent).select("gid"), "gid", "left_semi")
    # stored once: the point join and the per-route rows both read it, and the
    # centroid expression behind it is the most expensive per-footprint step
    owned, owned_path = store_at(owned, "tiled-footprints")

    catalog = C.scan_file_catalog(files, dirs)
    if given_dirs and catalog.isEmpty():
        raise ValueError(f"no listed file matches the survey folders {[f'{d.directory}/{d.pattern}' for d in dirs]}")
    # across tiles, a footprint also meets the points of tiles that were not chosen
    needed = catalog
    if partial and not cross_tile:
        sheets = broadcast_if_small(owned.select(F.explode("sheets").alias("tile_id")).distinct()) if own_tiles else chosen
        needed = catalog.join(sheets, "tile_id", "left_semi")
    labelled = H.label_points(read_points(points, files, catalog=needed), roof_classes=roof_classes)
    cells, cells_path = store_at(H.footprint_cells(owned, routes, radius, point_cell, broadcast_routes=small_routes),
                                 "footprint-cells")
    small_cells = H.footprint_cells_fit_broadcast(cells, cache=False)
    pairs = H.join_points(owned, routes, labelled, radius=radius, cell=point_cell, cross_tile=cross_tile,
                          broadcast_cells=small_cells, cells=cells)
    stats = H.approx_height_stats(pairs) if approx else H.height_stats(pairs)
    measured = H.measured_rows(owned, routes, stats, extra=("building_id", *["map_tile"] * own_tiles), broadcast_routes=small_routes)
    measured = measured.withColumn("roof_flat", H.flat_roof(tolerance))

    provenance_border = border
    if restamp:
        provenance_border = T.restamp_border_dates(border, C.scan_las_headers(files, catalog), C.older_dir(dirs)).cache()
    measured = B.attach_provenance(measured, survey, provenance_border)
    if own_tiles:  # from here on, a building belongs to its own tile again
        measured, owned = (df.drop("tile_id").withColumnRenamed("map_tile", "tile_id") for df in (measured, owned))
    enriched = B.enrich_buildings(measured, read_register(footprints))
    united = B.united_rows(enriched)
    cached = [border, routes] + ([provenance_border] if restamp else [])
    return HeightRun(routes, border, owned, pairs, measured, enriched, united, cached,
                     {"owned": owned_path, "cells": cells_path})


def stage_buildings(spark: SparkSession, united: DataFrame, path: str | None = None) -> DataFrame:
    """Write the building table to a staging folder, fail on key violations, return it read back.

    Writing first cuts the lineage, so the check and every later reader scan
    the stored rows instead of recomputing the point join.
    """
    path = path or fresh_dir(spark, "staging-buildings")
    united.select(*B.BUILDING_COLUMNS).write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    bad = B.key_violations(staged).limit(5).collect()
    if bad:
        raise B.KeyViolation(f"gid is not a key of the building table: {[tuple(r) for r in bad]}")
    return staged


def run_building_heights(spark: SparkSession, tables: "str | Inputs", staging_path: str | None = None,
                         **options) -> DataFrame:
    """Run the height job and return the staged building table (one row per building)."""
    return run_building_heights_with_owned(spark, tables, staging_path, **options)[0]


def run_building_heights_with_owned(spark: SparkSession, tables: "str | Inputs", staging_path: str | None = None,
                                    **options) -> tuple[DataFrame, DataFrame]:
    """The staged building table and the stored footprint ownership it was measured from.

    Jobs that also count register footprints per tile reuse the stored
    ownership instead of computing every centroid again.
    """
    run = plan_building_heights(spark, tables, **options)
    try:
        staged = stage_buildings(spark, run.united, staging_path)
    finally:
        run.release()
    # the footprint cells only fed the point join; the ownership table stays for the caller
    run.remove_stored(spark, keep=("owned",))
    return staged, run.owned.select("gid", "tile_id")
