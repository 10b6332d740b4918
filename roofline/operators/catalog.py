"""Survey file catalogue: which point files exist, for which sheet, how current.

The catalogue is a listing of the survey directories (path, size, arrival
time and the first header bytes of each file). Directories are ranked: the
newer survey's files first, then the older survey's; a tile is measured from
all files of its best rank. LAS headers give each file's creation date and
point count without reading the points.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import utc_midnight
from ..session import store
from .grid import broadcast_if_small


@dataclass(frozen=True)
class SurveyDir:
    """One listed directory: its rank (0 is best), path and file-name pattern with ``{tile}``."""

    priority: int
    directory: str
    pattern: str


#: Default survey directories in priority order: the newer survey's tiles,
#: the older survey's merged tiles and its extra deliveries.
DEFAULT_DIRS = (
    SurveyDir(0, "/data/survey3/laz", "C_{tile}.LAZ"),
    SurveyDir(1, "/data/survey2/merged", "{tile}.laz"),
    SurveyDir(1, "/data/survey2/extra", "unit_{tile}.laz"),
)

NEWER_FILE = "/data/survey3/laz/C_{tile}.LAZ"
OLDER_FILE = "/data/survey2/merged/{tile}.laz"


def older_dir(dirs: tuple[SurveyDir, ...]) -> str:
    """The main folder of the older survey: the first that isn't of the best rank."""
    return next((d.directory for d in dirs if d.priority), dirs[0].directory)


def dir_regex(d: SurveyDir) -> str:
    """Anchored Java regex: the directory exactly, the file name case-insensitively."""
    before, after = d.pattern.split("{tile}")
    name = f"(?i:{re.escape(before)}([A-Za-z0-9_]+){re.escape(after)})"
    return "^" + re.escape(d.directory.rstrip("/") + "/") + name + "$"


def scan_file_catalog(point_files: DataFrame, dirs: tuple[SurveyDir, ...] = DEFAULT_DIRS) -> DataFrame:
    """``path, tile_id, priority`` for every listed file matching its directory's pattern."""
    tile = None
    prio = None
    for d in dirs:
        rx = dir_regex(d)
        hit = F.col("path").rlike(rx)
        t = F.lower(F.regexp_extract("path", rx, 1))
        tile = F.when(hit, t) if tile is None else tile.when(hit, t)
        prio = F.when(hit, F.lit(d.priority)) if prio is None else prio.when(hit, F.lit(d.priority))
    return (point_files.select("path", tile.alias("tile_id"), prio.cast("int").alias("priority"))
            .where(F.col("tile_id").isNotNull()))


def generation_of(priority_col: str = "priority"):
    """Survey generation of a catalogue row: 3 for the best rank, 2 otherwise."""
    return F.when(F.col(priority_col) == 0, 3).otherwise(2).cast("int")


def pick_priority_files(catalog: DataFrame) -> DataFrame:
    """Per tile, all files of its lowest priority (files per tile are few, so the window is small)."""
    w = Window.partitionBy("tile_id")
    return (catalog.withColumn("best", F.min("priority").over(w))
            .where(F.col("priority") == F.col("best")).drop("best"))


def resolve_tile_files(tiles: DataFrame, picked: DataFrame) -> DataFrame:
    """``tile_id, paths, versions, skipped``: the files each footprint tile is measured from."""
    files = picked.groupBy("tile_id").agg(
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.sort_array(F.collect_set(generation_of())).alias("versions"))
    own = tiles.select(F.lower("unit").alias("tile_id"))
    out = own.join(files, "tile_id", "left")
    return out.select(
        "tile_id",
        F.coalesce("paths", F.array().cast("array<string>")).alias("paths"),
        F.coalesce("versions", F.array().cast("array<int>")).alias("versions"),
        (F.col("paths").isNull()).alias("skipped"),
    )


def _u8(col: str, offset: int):
    """Unsigned byte at 0-based ``offset`` of a binary column."""
    return F.conv(F.hex(F.substring(F.col(col), offset + 1, 1)), 16, 10).cast("long")


def _le(col: str, offset: int, width: int):
    v = F.lit(0).cast("long")
    for i in range(width):
        v = v + _u8(col, offset + i) * F.lit(1 << (8 * i))
    return v


def header_fields(point_files: DataFrame) -> DataFrame:
    """``path, file_date, corrupt, point_count`` from each file's first header bytes.

    Readable means at least 94 bytes, the ``LASF`` signature, and a day of year
    (u16 LE at byte 90) and year (u16 LE at 92) forming a real date. The point
    count is the u32 LE at byte 107 when 111 bytes are present.
    """
    n = F.octet_length("header")
    signed = F.substring(F.col("header"), 1, 4) == F.lit(bytearray(b"LASF"))
    doy, year = _le("header", 90, 2), _le("header", 92, 2)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days = F.when(leap, 366).otherwise(365)
    readable = (n >= 94) & signed & (year >= 1) & (year <= 9999) & (doy >= 1) & (doy <= days)
    safe_year = F.when(readable, year).otherwise(F.lit(2000)).cast("int")
    safe_doy = F.when(readable, doy).otherwise(F.lit(1)).cast("int")
    date = F.date_add(F.make_date(safe_year, F.lit(1), F.lit(1)), safe_doy - 1)
    return point_files.select(
        "path",
        F.when(readable, date).alias("file_date"),
        (~F.coalesce(readable, F.lit(False))).alias("corrupt"),
        F.when((n >= 111) & signed, _le("header", 107, 4)).alias("point_count"),
    )


def scan_las_headers(point_files: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """``path, tile_id, file_date, corrupt, point_count`` for every catalogued file."""
    catalog = catalog if catalog is not None else scan_file_catalog(point_files)
    return catalog.select("path", "tile_id").join(header_fields(point_files), "path")


def _whole_name_file(files: DataFrame, template: str, alias: str) -> DataFrame:
    """Files matching ``template`` (``{tile}`` for the sheet) by whole name, case-insensitively."""
    d, name = template.rsplit("/", 1)
    cat = scan_file_catalog(files, (SurveyDir(0, d, name),))
    fields = header_fields(files)
    return (cat.join(fields, "path")
            .select("tile_id", F.lit(True).alias(f"{alias}_present"),
                    utc_midnight("file_date").alias(f"{alias}_date"))
            .groupBy("tile_id").agg(F.max(f"{alias}_present").alias(f"{alias}_present"),
                                    F.max(f"{alias}_date").alias(f"{alias}_date")))


def refresh_survey_index(survey_tiles: DataFrame, point_files: DataFrame,
                         newer: str = NEWER_FILE, older: str = OLDER_FILE) -> DataFrame:
    """``id, tile_id, has_data, survey_version, file_date``: the index brought up to date.

    A newer file present sets generation 3 and its date (an unreadable header
    changes nothing). Without one, an advertised sheet loses ``has_data`` and
    falls back to generation 2 with no date; otherwise the older file's date
    is taken, when readable.
    """
    n = _whole_name_file(point_files, newer, "new")
    o = _whole_name_file(point_files, older, "old")
    idx = survey_tiles.select("id", F.lower("unit").alias("tile_id"), "has_data", "survey_version", "file_date")
    j = idx.join(n, "tile_id", "left").join(o, "tile_id", "left")
    has_new = F.coalesce(F.col("new_present"), F.lit(False))
    advertised = F.coalesce(F.col("has_data"), F.lit(False))
    version = (F.when(has_new, F.when(F.col("new_date").isNotNull(), F.lit(3)).otherwise(F.col("survey_version")))
               .when(advertised, F.lit(2))
               .when(F.col("old_date").isNotNull(), F.lit(2))
               .otherwise(F.col("survey_version")))
    date = (F.when(has_new, F.coalesce(F.col("new_date"), F.col("file_date")))
            .when(advertised, F.lit(None).cast("timestamp"))
            .when(F.col("old_date").isNotNull(), F.col("old_date"))
            .otherwise(F.col("file_date")))
    has_data = F.when(~has_new & advertised, F.lit(False)).otherwise(F.col("has_data"))
    return j.select("id", "tile_id", has_data.alias("has_data"), version.cast("int").alias("survey_version"),
                    date.alias("file_date"))


def survey_inventory(survey_tiles: DataFrame, point_files: DataFrame) -> DataFrame:
    """One row: newer files present, new files, corrupt files, sheets advertised, sheets needing the older survey.

    The three inputs are tagged and united, and every figure is a conditional
    count in one aggregation.
    """
    catalog = scan_file_catalog(point_files)
    newer = catalog.where(F.col("priority") == 0)
    sheets = survey_tiles.select(F.lower("unit").alias("tile_id"), "survey_version", "has_data")
    is3 = sheets.groupBy("tile_id").agg(F.max((F.col("survey_version") == 3).cast("int")).alias("is3"))
    new_rows = newer.join(is3, "tile_id", "left").select(
        F.lit("newer").alias("kind"), (F.coalesce(F.col("is3"), F.lit(0)) == 0).alias("flag"))
    corrupt_rows = scan_las_headers(point_files, catalog).select(F.lit("header").alias("kind"),
                                                                 F.col("corrupt").alias("flag"))
    have_new = newer.select("tile_id").distinct().withColumn("has_new", F.lit(True))
    sheet_rows = sheets.join(have_new, "tile_id", "left").select(
        F.lit("sheet").alias("kind"), F.coalesce(F.col("has_data"), F.lit(False)).alias("flag"),
        F.col("has_new").isNull().alias("older_needed"))
    rows = (new_rows.withColumn("older_needed", F.lit(False))
            .unionByName(corrupt_rows.withColumn("older_needed", F.lit(False))).unionByName(sheet_rows))
    kind = F.col("kind")
    return rows.agg(
        F.count_if(kind == "newer").cast("long").alias("newer_present"),
        F.count_if((kind == "newer") & F.col("flag")).cast("long").alias("new_files"),
        F.count_if((kind == "header") & F.col("flag")).cast("long").alias("corrupt_files"),
        F.count_if((kind == "sheet") & F.col("flag")).cast("long").alias("advertised"),
        F.count_if((kind == "sheet") & F.col("older_needed")).cast("long").alias("older_needed"))


def pending_tiles(survey_tiles: DataFrame, point_files: DataFrame, raster_blocks: DataFrame,
                  interior: DataFrame) -> DataFrame:
    """``tile_id, file_name, kind``: point and raster files the index calls for and storage lacks."""
    sheets = survey_tiles.select(F.lower("unit").alias("tile_id"), "has_data")
    have = point_files.select(F.col("path").alias("file_name")).distinct()
    newer = sheets.where(F.col("has_data")).select(
        "tile_id", F.concat(F.lit("/data/survey3/laz/C_"), F.upper("tile_id"), F.lit(".LAZ")).alias("file_name"))
    older = sheets.select("tile_id", F.concat(F.lit("/data/survey2/merged/"), F.col("tile_id"), F.lit(".laz"))
                          .alias("file_name"))
    points = newer.unionByName(older).join(have, "file_name", "left_anti").withColumn("kind", F.lit("points"))
    rasters_have = raster_blocks.select(F.col("path").alias("file_name")).distinct()
    wanted = interior.where(F.col("survey_version").isin(2, 3)).select(
        "tile_id",
        F.when(F.col("survey_version") == 3, F.concat(F.lit("/data/raster/gen3/r_"), F.col("tile_id"), F.lit(".tif")))
        .otherwise(F.concat(F.lit("/data/raster/gen2/r"), F.col("tile_id"), F.lit(".tif"))).alias("file_name"))
    rasters = wanted.join(rasters_have, "file_name", "left_anti").withColumn("kind", F.lit("raster"))
    return points.unionByName(rasters).select("tile_id", "file_name", "kind").dropDuplicates(["file_name"])


def number_features(features: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``row_pos``, 1-based positions in ``order_cols`` order, without a single-task window.

    The rows are range-sorted and stored once with their partition numbers. Each partition's row count gives
    the next ones their offset, and every row adds its place within its own partition.
    """
    rows = store(features.orderBy(*order_cols).withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()), "sorted-features")
    counts = rows.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", "_first", F.coalesce(before, F.lit(0)).alias("_off"))
    # one row per partition of the sort
    return (rows.join(F.broadcast(offsets), "_pid")
            .withColumn("row_pos", F.col("_off") + F.col("_mono") - F.col("_first") + 1)
            .drop("_pid", "_mono", "_off", "_first"))


def audit_survey_files(point_files: DataFrame, points: DataFrame, survey_tiles: DataFrame, square: float = 50.0) -> DataFrame:
    """One row per catalogued file: what is wrong with it before a run measures buildings from it.

    Besides the header's point count it gives the records found, those that repeat another record exactly, those
    outside the file's sheet, and the share of the sheet's squares (``square`` metres wide) that hold a record.
    Without a sheet the last two are NULL. ``problem`` is 'unreadable', 'empty' or NULL.
    """
    files = scan_file_catalog(point_files)
    sheets = survey_tiles.select(F.lower("unit").alias("tile_id"), *G.bounding_box("geom")).dropDuplicates(["tile_id"])
    placed = files.join(broadcast_if_small(sheets), "tile_id", "left")
    small = broadcast_if_small(placed.select("path", "xmin", "ymin", "xmax", "ymax").distinct())
    # records are counted in three steps, so that a large file is spread over many tasks
    records = points.groupBy(*points.columns).agg(F.count("*").alias("n")).join(small, "path")
    on_sheet = ((F.col("x") >= F.col("xmin")) & (F.col("x") < F.col("xmax")) & (F.col("y") >= F.col("ymin")) & (F.col("y") < F.col("ymax")))
    place = F.when(on_sheet, F.struct(F.floor((F.col("x") - F.col("xmin")) / square).alias("i"),
                                      F.floor((F.col("y") - F.col("ymin")) / square).alias("j")))
    found = (records.groupBy("path", place.alias("place")).agg(F.sum("n").alias("n"), F.count("*").alias("different"))
             .groupBy("path").agg(F.sum("n").alias("n"), F.sum("different").alias("different"), F.count("place").alias("squares"),
                                  F.sum(F.when(F.col("place").isNull(), F.col("n")).otherwise(0)).alias("outside")))
    zero = lambda c: F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("long")
    squares = F.ceil((F.col("xmax") - F.col("xmin")) / square) * F.ceil((F.col("ymax") - F.col("ymin")) / square)
    known = F.col("xmin").isNotNull()
    return (placed.join(header_fields(point_files), "path").join(found, "path", "left").select(
        "path", "tile_id", generation_of().alias("survey_version"), "point_count", zero("n").alias("n_records"),
        zero(F.col("n") - F.col("different")).alias("n_repeated"), F.when(known, zero("outside")).alias("n_outside"),
        F.when(known, zero("squares") / squares).alias("covered_share"),
        F.when(F.col("corrupt"), "unreadable").when(zero("n") == 0, "empty").alias("problem")))
