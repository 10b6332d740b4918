"""Counts of measured heights per building, to which newly arrived survey files are added.

A count per building, route, role and height is all that percentiles, deviations and flatness need. Counts of
separate deliveries simply add up, so a new file never makes older points be paired again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import heights as H
from ..operators import tiling as TL
from ..operators.catalog import DEFAULT_DIRS, SurveyDir, scan_file_catalog
from ..plans.heights import Inputs
from ..session import remove_own_folder, store_at
from ..sources.readers import read_points
from .ingest import LISTING_SCHEMA
from .parts import append_part, not_stored, read_parts

COUNT_SCHEMA = "gid bigint, route string, role string, z double, n bigint"
KEYS = ("gid", "route", "role", "z")


def count_heights(pairs: DataFrame) -> DataFrame:
    """``gid, route, role, z, n``: how many points of each height belong to a footprint."""
    return pairs.groupBy(*KEYS).agg(F.count("*").alias("n"))


def add_height_counts(spark: SparkSession, listing_dir: str, tables: Inputs, target: str, checkpoint: str, radius: float = 0.5,
                      files_per_batch: int = 1, dirs: tuple[SurveyDir, ...] = DEFAULT_DIRS) -> None:
    """Count the points of all survey files listed in ``listing_dir`` and not counted before, then stop.

    The listing is read as a stream. A file is counted once, by path, in whatever batch and order it arrives, also if a
    run was stopped. Footprints, tiles and survey sheets must be the same in every run over one ``target``.
    """
    owned, owned_path = store_at(TL.tile_footprints(tables.footprints, tables.tiles), "tiled-footprints")
    routes = TL.route_tiles(TL.select_tiles(tables.tiles, ["all"]), tables.survey)
    cells, cells_path = store_at(H.footprint_cells(owned, routes, radius), "footprint-cells")
    small = H.footprint_cells_fit_broadcast(cells, cache=False)

    def add(batch: DataFrame, epoch_id: int) -> None:
        files = not_stored(scan_file_catalog(batch, dirs).dropDuplicates(["path"]), target)
        labelled = H.label_points(read_points(tables.points, batch, catalog=files))
        append_part(count_heights(H.join_points(owned, routes, labelled, radius, broadcast_cells=small, cells=cells)), files, target)

    listing = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(listing_dir)
    (listing.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    for path in (owned_path, cells_path):
        remove_own_folder(spark, path)


def read_height_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts of all files so far: one row per building, route, role and height."""
    return read_parts(spark, target, COUNT_SCHEMA).groupBy(*KEYS).agg(F.sum("n").alias("n"))


def stats_from_counts(counts: DataFrame) -> DataFrame:
    """What :func:`roofline.operators.heights.height_stats` gives for the counted points, without reading any."""
    group = Window.partitionBy("gid", "route", "role")
    upto = F.sum("n").over(group.orderBy("z").rowsBetween(Window.unboundedPreceding, 0))
    total, mean = F.sum("n").over(group), F.sum(F.col("z") * F.col("n")).over(group) / F.sum("n").over(group)
    rows = counts.select("*", upto.alias("upto"), total.alias("total"), mean.alias("mean"))
    # the lowest height up to which at least p percent of the points lie
    rank = lambda role, p: F.min(F.when((F.col("role") == role) & (100 * F.col("upto") >= p * F.col("total")), F.col("z")))
    heights = {f"{role}_p{p:02d}": rank(role, p) for role, pcts in (("ground", H.GROUND_PCTS), ("roof", H.ROOF_PCTS)) for p in pcts}
    number = lambda role: F.coalesce(F.sum(F.when(F.col("role") == role, F.col("n"))), F.lit(0))
    roof = lambda c: F.when(F.col("role") == "roof", c)
    found = rows.groupBy("gid", "route").agg(
        *[c.alias(name) for name, c in heights.items()], number("ground").alias("n_ground"), number("roof").alias("n_roof"),
        F.max(roof(F.col("mean"))).alias("_mean"), F.sum(roof(F.col("n") * F.pow(F.col("z") - F.col("mean"), 2))).alias("_squares"))
    rmse = [F.sqrt(F.col("_squares") / F.col("n_roof") + F.pow(F.col("_mean") - F.col(f"roof_p{p:02d}"), 2)) for p in H.ROOF_PCTS]
    return found.select("gid", "route", *heights, *[F.when(F.col("n_roof") > 0, c).alias(n) for c, n in zip(rmse, H.RMSE_COLUMNS)], "n_ground", "n_roof")
