"""Tiles and routes: which footprints a run measures, and from which survey.

Footprints are owned by the map tile that holds their centroid (half-open on
the east and north edges, so ownership is unique). The elevation survey comes
in two generations; sheets of the newer survey that touch an older-survey
sheet are only partly covered and are measured twice ("border" routes), every
other sheet once ("rest").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import extent as X
from ..functions import geometry as G
from ..functions import utc_midnight
from .areas import extent_area, polygons_in_areas
from .grid import (BROADCAST_ROW_LIMIT, box_pairs, boxes_intersect, boxes_touch, broadcast_if_small, cell_of,
                   explode_cells, spread)

#: Grid cell used to pair tiles or sheets with each other and with centroids (metres).
TILE_CELL = 1000.0


def tile_boxes(tiles: DataFrame) -> DataFrame:
    """``id, tile_id, xmin, ymin, xmax, ymax`` of a tile index; tile_id is the lower-cased unit."""
    return tiles.select("id", F.lower("unit").alias("tile_id"), *G.bounding_box("geom"))


def with_tile_edges(tiles: DataFrame) -> DataFrame:
    """Bounding box and lower-left edge line of each tile (the edge owned by the tile)."""
    return tile_boxes(tiles).select("tile_id", "xmin", "ymin", "xmax", "ymax", G.tile_edge_line().alias("edge"))


def with_centroids(footprints: DataFrame) -> DataFrame:
    """``gid, centroid_x, centroid_y`` for every footprint with a geometry."""
    return _bind_centroid(spread(footprints.where(F.col("geom").isNotNull()).select("gid", "geom"), ["gid"])).drop("geom")


def _bind_centroid(df: DataFrame) -> DataFrame:
    """Add ``centroid_x, centroid_y`` computed exactly once per row.

    The centroid is a long expression; if it were a plain projection, filters
    that the optimizer infers from later joins (``isnotnull`` of a cell key)
    would be pushed below it and repeat it. Binding it through a one-element
    ``inline`` keeps those filters above the generator.
    """
    c = G.polygon_centroid("geom")
    bound = F.struct(c.getField("x").alias("centroid_x"), c.getField("y").alias("centroid_y"))
    return df.select("*", F.inline(F.array(bound)))


def with_areas(footprints: DataFrame, tiles: DataFrame) -> DataFrame:
    """Planar area of every footprint (kind 'footprint') and tile (kind 'tile')."""
    fp = footprints.where(F.col("geom").isNotNull()).select(
        F.lit("footprint").alias("kind"), F.col("gid").alias("id"), G.polygon_area("geom").alias("area"))
    tl = tiles.select(F.lit("tile").alias("kind"), F.col("id").cast("long").alias("id"),
                      G.polygon_area("geom").alias("area"))
    return fp.unionByName(tl)


def footprint_frames(footprints: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Footprints with a geometry, their centroid and bounding box (``box_*``)."""
    base = spread(footprints.where(F.col("geom").isNotNull()).select("gid", *extra, "geom"), ["gid"])
    boxed = _bind_centroid(base).select(
        "gid", *extra, "geom", "centroid_x", "centroid_y",
        F.inline(F.array(F.struct(*[c.alias(f"box_{n}") for c, n in
                                    zip(G.bounding_box("geom"), ("xmin", "ymin", "xmax", "ymax"))]))))
    return boxed


def own_by_tile(framed: DataFrame, tiles: DataFrame, cell: float = TILE_CELL,
                broadcast_tiles: bool | None = None) -> DataFrame:
    """Add ``tile_id`` of the tile owning each centroid; unowned rows drop out.

    Ownership is half-open: ``xmin <= x < xmax`` and ``ymin <= y < ymax``.
    The pairing is an equi-join on a coarse grid cell against the (small,
    size-checked) exploded tile boxes, never a nested loop.
    """
    boxes = explode_cells(tile_boxes(tiles).drop("id"), "xmin", "ymin", "xmax", "ymax", cell)
    if broadcast_tiles is None:
        # a tile covers a handful of cells, so the raw index size bounds the exploded table
        broadcast_tiles = tiles.count() <= BROADCAST_ROW_LIMIT // 16
    boxes = (F.broadcast(boxes) if broadcast_tiles else boxes).alias("t")
    f = (framed.withColumn("cell_x", cell_of("centroid_x", cell))
         .withColumn("cell_y", cell_of("centroid_y", cell)).alias("f"))
    cond = ((F.col("f.cell_x") == F.col("t.cell_x")) & (F.col("f.cell_y") == F.col("t.cell_y"))
            & (F.col("t.xmin") <= F.col("f.centroid_x")) & (F.col("f.centroid_x") < F.col("t.xmax"))
            & (F.col("t.ymin") <= F.col("f.centroid_y")) & (F.col("f.centroid_y") < F.col("t.ymax")))
    return f.join(boxes, cond).select("f.*", F.col("t.tile_id")).drop("cell_x", "cell_y")


def assign_tiles(footprints: DataFrame, tiles: DataFrame, cell: float = TILE_CELL) -> DataFrame:
    """``gid, tile_id, centroid_x, centroid_y``: the tile owning each footprint's centroid."""
    framed = with_centroids(footprints)
    return own_by_tile(framed, tiles, cell).select("gid", "tile_id", "centroid_x", "centroid_y")


def tile_footprints(footprints: DataFrame, tiles: DataFrame, cell: float = TILE_CELL) -> DataFrame:
    """Footprints ready for measuring: owning tile, centroid and bounding box with each."""
    framed = footprint_frames(footprints, extra=("building_id",))
    owned = own_by_tile(framed, tiles, cell)
    return owned.select("gid", "building_id", "tile_id", "centroid_x", "centroid_y",
                        "box_xmin", "box_ymin", "box_xmax", "box_ymax", "geom")


def place_on_sheets(owned: DataFrame, tiles: DataFrame, survey_tiles: DataFrame) -> DataFrame:
    """Tiled footprints of an index that differs from the survey's sheets, placed on those sheets.

    ``tile_id`` becomes the survey sheet that owns the centroid, which decides how a footprint is measured. The own
    tile moves to ``map_tile``, and ``sheets`` lists every sheet that meets it, whose points count for the footprint.
    """
    matched = match_survey_tiles(tiles, survey_tiles, identical=False).groupBy(F.col("tile_id").alias("map_tile")).agg(
        F.collect_set("survey_tile_id").alias("sheets"))
    placed = own_by_tile(owned.withColumnRenamed("tile_id", "map_tile"), survey_tiles)
    return placed.join(broadcast_if_small(matched), "map_tile")


# ---------------------------------------------------------------- selection

def _extent_literal_check(extent) -> list[list[tuple[float, float]]]:
    poly = X.as_polygon(extent)
    if not poly or len(poly[0]) < 4:
        raise ValueError("an extent needs a closed shell of at least three distinct vertices")
    return poly


def tiles_in_extent(tiles: DataFrame, extent) -> DataFrame:
    """``id, tile_id`` of the tiles whose closed rectangle meets the extent (touching counts)."""
    area = extent_area(tiles.sparkSession, _extent_literal_check(extent)).select(G.polygon_edges("geom").alias("edges"))
    # the extent is a single row
    boxes = tile_boxes(tiles).join(F.broadcast(area), G.box_meets_polygon("edges", "xmin", "ymin", "xmax", "ymax"))
    return boxes.select("id", "tile_id").dropDuplicates(["id"])


def footprints_in_extent(footprints: DataFrame, extent) -> DataFrame:
    """``gid, building_id, geom`` of the footprints lying wholly within the extent."""
    area = extent_area(footprints.sparkSession, _extent_literal_check(extent))
    return polygons_in_areas(footprints.select("gid", "building_id", "geom"), area).drop("area_id")


def coalesce_extent(footprints: DataFrame, tiles: DataFrame, extent, cell: float = TILE_CELL) -> DataFrame:
    """``gid, batch_id``: one batch 'extent' for a small extent spanning tiles, else the owning tile."""
    poly = _extent_literal_check(extent)
    inside = footprints_in_extent(footprints, extent)
    hit = tiles_in_extent(tiles, extent)
    area = X.polygon_area(poly)
    # two scalars decide the batching: how many tiles the extent meets and the smallest tile area
    n_hit = hit.count()
    tile_area = tiles.select(G.polygon_area("geom").alias("a")).agg(F.min("a")).first()[0]
    single = n_hit > 1 and tile_area is not None and area < tile_area
    if single:
        return inside.select("gid", F.lit("extent").alias("batch_id"))
    by_tile = own_by_tile(with_centroids(inside), tiles, cell)
    return by_tile.select("gid", F.col("tile_id").alias("batch_id"))


def select_tiles(tiles: DataFrame, ids: list[str] | None = None, extent=None) -> DataFrame:
    """``id, tile_id`` of the tiles of a run: an extent, every tile ('all'), or a list of IDs."""
    if extent is not None:
        return tiles_in_extent(tiles, extent)
    if ids is None:
        raise ValueError("select tiles by a list of tile IDs or by an extent")
    wanted = [str(i).strip().lower() for i in ids]
    boxes = tiles.select("id", F.lower("unit").alias("tile_id"))
    if "all" in wanted:
        return boxes
    return boxes.where(F.col("tile_id").isin(wanted))


# ---------------------------------------------------------------- survey sheets

def survey_boxes(survey_tiles: DataFrame) -> DataFrame:
    return survey_tiles.select("id", F.lower("unit").alias("tile_id"), "has_data", "survey_version",
                               "file_date", *G.bounding_box("geom"))


def match_survey_tiles(tiles: DataFrame, survey_tiles: DataFrame, identical: bool = True,
                       cell: float = TILE_CELL) -> DataFrame:
    """``tile_id, survey_tile_id, survey_version``: elevation sheets each footprint tile draws on."""
    sheets = survey_boxes(survey_tiles).where(F.col("survey_version").isNotNull())
    if identical:
        own = tiles.select(F.lower("unit").alias("tile_id"))
        return (own.join(broadcast_if_small(sheets.select(F.col("tile_id").alias("survey_tile_id"), "survey_version")),
                         F.col("tile_id") == F.col("survey_tile_id"))
                .select("tile_id", "survey_tile_id", "survey_version").distinct())
    pairs = box_pairs(tile_boxes(tiles), sheets, "tile_id", "tile_id", cell, boxes_intersect(),
                      out_l="tile_id", out_r="survey_tile_id")
    versions = sheets.select(F.col("tile_id").alias("survey_tile_id"), "survey_version")
    return pairs.join(versions, "survey_tile_id").select("tile_id", "survey_tile_id", "survey_version").distinct()


def border_tiles(survey_tiles: DataFrame, cell: float = TILE_CELL) -> DataFrame:
    """Newer-survey sheets touching an older-survey sheet, relabelled as generation 2.

    Sheets are paired on shared grid cells (closed boxes, so touching sheets
    share a boundary cell); one aggregation per newer sheet keeps it once.
    """
    sheets = survey_boxes(survey_tiles)
    newer = explode_cells(sheets.where(F.col("survey_version") == 3), "xmin", "ymin", "xmax", "ymax", cell).alias("l")
    older = explode_cells(sheets.where(F.col("survey_version") == 2), "xmin", "ymin", "xmax", "ymax", cell).alias("r")
    pairs = newer.join(older, (F.col("l.cell_x") == F.col("r.cell_x")) & (F.col("l.cell_y") == F.col("r.cell_y")))
    touching = pairs.where(boxes_touch()).groupBy(F.col("l.tile_id").alias("tile_id")).agg(
        F.min(F.col("l.file_date")).alias("file_date"))
    return touching.select("tile_id", F.lit(2).cast("int").alias("survey_version"), "file_date")


def interior_tiles(survey_tiles: DataFrame, border: DataFrame | None = None) -> DataFrame:
    """Every survey sheet that is not a border sheet, with its generation and date."""
    border = border if border is not None else border_tiles(survey_tiles)
    sheets = survey_tiles.select(F.lower("unit").alias("tile_id"), "survey_version", "file_date")
    return sheets.join(border.select("tile_id"), "tile_id", "left_anti")


def restamp_border_dates(border: DataFrame, headers: DataFrame,
                         older_dir: str = "/data/survey2/merged") -> DataFrame:
    """Border sheets carrying their older file's header date (00:00 UTC) and generation 2.

    ``headers`` comes from ``scan_las_headers`` (catalogue tile IDs are
    lower-cased, file names matched whole and case-insensitively). A sheet
    whose older file is missing or has no readable date gets NULL for both.
    """
    prefix = older_dir.rstrip("/") + "/"
    older = (headers.where(F.col("path").startswith(prefix) & ~F.substring(F.col("path"), len(prefix) + 1, 10_000)
                           .contains("/"))
             .groupBy("tile_id").agg(F.max("file_date").alias("old_date")))
    joined = border.join(older, "tile_id", "left")
    stamp = utc_midnight("old_date")
    return joined.select(
        "tile_id",
        F.when(stamp.isNotNull(), F.lit(2)).cast("int").alias("survey_version"),
        stamp.alias("file_date"),
    )


def sheet_per_tile(survey_tiles: DataFrame) -> DataFrame:
    """One survey sheet per lower-cased unit (the lowest id when units repeat)."""
    sheets = survey_tiles.select(F.lower("unit").alias("tile_id"), "id", "survey_version", "file_date")
    picked = sheets.groupBy("tile_id").agg(F.min_by(F.struct("survey_version", "file_date"), "id").alias("s"))
    return picked.select("tile_id", F.col("s.survey_version").cast("int").alias("survey_version"),
                         F.col("s.file_date").alias("file_date"))


def route_tiles(selected: DataFrame, survey_tiles: DataFrame, border: DataFrame | None = None) -> DataFrame:
    """``tile_id, route, survey_version, survey_date``: interior once, border twice.

    ``selected`` holds ``tile_id`` (lower-cased). A border tile is measured
    from older files only ('border_old', generation 2, the border table's
    date) and newer files only ('border_new', generation 3, the sheet's date).
    """
    border = border if border is not None else border_tiles(survey_tiles)
    sheets = sheet_per_tile(survey_tiles)
    sel = selected.select("tile_id").distinct()
    rest = (sel.join(sheets, "tile_id").join(border.select("tile_id"), "tile_id", "left_anti")
            .select("tile_id", F.lit("rest").alias("route"), "survey_version", F.col("file_date").alias("survey_date")))
    b = sel.join(border, "tile_id").join(sheets.select("tile_id", F.col("file_date").alias("sheet_date")),
                                         "tile_id", "left")
    old = b.select("tile_id", F.lit("border_old").alias("route"), F.col("survey_version").cast("int"),
                   F.col("file_date").alias("survey_date"))
    new = b.select("tile_id", F.lit("border_new").alias("route"), F.lit(3).cast("int").alias("survey_version"),
                   F.col("sheet_date").alias("survey_date"))
    return rest.unionByName(old).unionByName(new)


__all__ = [
    "assign_tiles", "border_tiles", "coalesce_extent", "footprint_frames",
    "footprints_in_extent", "interior_tiles", "match_survey_tiles", "own_by_tile", "restamp_border_dates",
    "route_tiles", "select_tiles", "survey_boxes", "tile_boxes", "tile_footprints", "tiles_in_extent",
    "with_areas", "with_centroids", "with_tile_edges",
]
