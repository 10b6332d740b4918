"""Bringing the building table up to date by measuring only the tiles that changed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import buildings as B
from ..operators import tiling as T
from ..operators.catalog import DEFAULT_DIRS, SurveyDir, scan_file_catalog
from ..operators.grid import broadcast_if_small
from ..session import fresh_dir, remove_own_folder, store, store_at
from ..sinks import exports as E
from ..sources.readers import read_register
from .heights import Inputs, plan_building_heights, stage_buildings
from .releases import inputs_at

FIRST = datetime(2018, 5, 1, tzinfo=timezone.utc)
SECOND = datetime(2018, 6, 1, tzinfo=timezone.utc)

#: Below the store: measured rows per building and route, and the building table made from them.
MEASURED, BUILDINGS = "measured", "buildings"


def tile_states(owned: DataFrame, files: DataFrame, routes: DataFrame) -> DataFrame:
    """``tile_id, state``: a digest of everything that decides the measured heights of a tile.

    That is its footprints, the files listed for it, and the generations it is measured from. Rows are hashed one by
    one and added up, so their order doesn't matter and no tile is ever held whole.
    """
    parts = [owned.select("tile_id", F.xxhash64(F.lit("footprint"), "gid", "building_id", "geom").alias("h")),
             files.select("tile_id", F.xxhash64(F.lit("file"), "path", "size_bytes", "modified_at", "priority").alias("h")),
             routes.select("tile_id", F.xxhash64(F.lit("route"), "route", F.coalesce("survey_version", F.lit(-1))).alias("h"))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("tile_id").agg(F.concat_ws(
        "/", F.count("*"), F.sum(F.col("h").cast("decimal(38,0)")), F.bit_xor("h")).alias("state"))


def update_buildings(spark: SparkSession, tables: Inputs, root: str, dirs: tuple[SurveyDir, ...] = DEFAULT_DIRS) -> DataFrame:
    """Update the building table stored below ``root`` to the given inputs and return it with the column ``measured``.

    The rows are those of a full run. Only tiles whose footprints, survey files or generations differ from the stored
    ones are measured, and only their points are read; ``measured`` marks their buildings. Register fields and survey
    dates are joined anew for all. Without a stored table, everything is measured. The new table replaces the old one
    only when it is complete and ``gid`` is its key, so a run that stops or fails leaves the old one as it was.
    """
    owned, owned_path = store_at(T.tile_footprints(tables.footprints, tables.tiles), "tiled-footprints")
    border = T.border_tiles(tables.survey).cache()
    routes = T.route_tiles(T.select_tiles(tables.tiles, ["all"]), tables.survey, border)
    files = scan_file_catalog(tables.files, dirs).join(tables.files.select("path", "size_bytes", "modified_at"), "path")
    states = store(tile_states(owned, files, routes), "tile-states")

    last = E.current_version(f"{root}/{MEASURED}", spark)
    old = spark.read.parquet(last) if last else None
    changed = states if old is None else states.join(broadcast_if_small(old.select("tile_id", "state").distinct()), ["tile_id", "state"], "left_anti")
    names = [r["tile_id"] for r in changed.select("tile_id").collect()]  # tile names, a few thousand for a country
    rows = []
    if old is not None:
        rows.append(old.join(broadcast_if_small(states), ["tile_id", "state"], "left_semi"))
    if names or old is None:
        run = plan_building_heights(spark, tables, tile_ids=["all"] if old is None else names, tiled=owned, dirs=dirs)
        fresh = run.measured.drop("survey_date", "survey_version").join(broadcast_if_small(states), "tile_id")
        rows.insert(0, store(fresh, "measured-tiles"))
        run.release()
        run.remove_stored(spark)
    measured = rows[0].unionByName(rows[1]) if len(rows) == 2 else rows[0]

    register = read_register(tables.footprints)
    enriched = B.enrich_buildings(B.attach_provenance(measured.drop("state"), tables.survey, border), register)
    staged = stage_buildings(spark, B.united_rows(enriched))
    marked = staged.join(broadcast_if_small(changed.select("tile_id", F.lit(True).alias("measured"))), "tile_id", "left")
    marked = store(marked.select(*B.BUILDING_COLUMNS, F.coalesce("measured", F.lit(False)).alias("measured")), "updated-buildings")
    E.write_version(measured, f"{root}/{MEASURED}", ("tile_id", "gid"))
    E.write_version(marked, f"{root}/{BUILDINGS}", ("tile_id", "gid"))
    border.unpersist()
    remove_own_folder(spark, owned_path)
    return E.read_production(spark, f"{root}/{BUILDINGS}")


def update_building_heights(spark: SparkSession, tables_dir: str, first: datetime = FIRST, second: datetime = SECOND,
                            root: str | None = None) -> DataFrame:
    """The stored building table after a run with the inputs of the first date and an update to those of the second."""
    root = root or fresh_dir(spark, "building-store")
    for date in (first, second):
        out = update_buildings(spark, inputs_at(spark, tables_dir, date), root)
    return out
