"""Readers that turn delivered tables and files into the job's input frames."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.catalog import generation_of, scan_file_catalog
from ..operators.grid import broadcast_if_small

POLYGON = T.ArrayType(T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))

#: Value a surface raster uses for cells without data.
RASTER_NODATA = -3.4028235e38

REGISTER_COLUMNS = ("gid", "building_id", "record_inactive", "record_correction", "official",
                    "under_investigation", "document_number", "document_date", "build_year", "valid_from",
                    "valid_to", "geom", "status")


def normalise_building_id(col: str = "building_id"):
    """Register IDs as 16-character text: numbers or text shorter than 16 are left-padded with '0'."""
    s = F.col(col).cast("string")
    return F.when(F.length(s) < 16, F.lpad(s, 16, "0")).otherwise(s)


def read_register(footprints: DataFrame, wkb_column: str | None = None) -> DataFrame:
    """The register snapshot with normalised IDs; every row and column kept.

    IDs may arrive as numbers (e.g. ``decimal(16,0)``) or text. With
    ``wkb_column``, the footprint polygon is decoded from that WKB column.
    """
    if wkb_column is not None:
        from ..functions.wkb import from_wkb

        footprints = footprints.withColumn("geom", from_wkb(wkb_column))
    return footprints.select(*[normalise_building_id().alias("building_id") if c == "building_id" else F.col(c)
                               for c in REGISTER_COLUMNS])


#: Up to this many files, their paths become a scan filter, so that Parquet skips the other files' records.
SCAN_FILTER_FILES = 1000


def read_points(points: DataFrame, point_files: DataFrame, tile_ids: list[str] | None = None,
                catalog: DataFrame | None = None) -> DataFrame:
    """``tile_id, survey_version, x, y, z, classification`` of the catalogued files of the chosen tiles.

    Files come from the catalogue (tile and generation by directory); records
    of uncatalogued paths are absent. The catalogue is tiny next to the
    records, so it is joined by broadcast and never shuffles the points. If it
    lists few files, only their part of the records is scanned.
    """
    cat = catalog if catalog is not None else scan_file_catalog(point_files)
    if tile_ids is not None and not any(str(t).strip().lower() == "all" for t in tile_ids):
        cat = cat.where(F.col("tile_id").isin([str(t).strip().lower() for t in tile_ids]))
    files = cat.select("path", "tile_id", generation_of().alias("survey_version"))
    few = [r["path"] for r in files.select("path").limit(SCAN_FILTER_FILES + 1).collect()]
    if len(few) <= SCAN_FILTER_FILES:
        points, files = points.where(F.col("path").isin(few)), F.broadcast(files)
    else:
        files = broadcast_if_small(files)
    return points.join(files, "path").select("tile_id", "survey_version", "x", "y", "z", "classification")


def read_raster_cells(raster_blocks: DataFrame) -> DataFrame:
    """``tile_id, survey_version, x, y, value``: one row per data cell centre of the surface rasters."""
    gen3 = r"^/data/raster/gen3/r_([A-Za-z0-9_]+)\.tif$"
    gen2 = r"^/data/raster/gen2/r([A-Za-z0-9_]+)\.tif$"
    tagged = raster_blocks.select(
        F.when(F.col("path").rlike(gen3), F.lower(F.regexp_extract("path", gen3, 1)))
        .when(F.col("path").rlike(gen2), F.lower(F.regexp_extract("path", gen2, 1))).alias("tile_id"),
        F.when(F.col("path").rlike(gen3), 3).when(F.col("path").rlike(gen2), 2).cast("int").alias("survey_version"),
        "x0", "y0", "cell_size", "n_cols", "cells",
    ).where(F.col("tile_id").isNotNull())
    cells = tagged.select("tile_id", "survey_version", "x0", "y0", "cell_size", "n_cols",
                          F.posexplode("cells").alias("i", "v"))
    row, col = F.floor(F.col("i") / F.col("n_cols")), F.col("i") % F.col("n_cols")
    value = F.col("v").cast("double")
    nodata = F.lit(RASTER_NODATA).cast("float")
    return (cells.where(F.col("v").isNotNull() & ~F.isnan(F.col("v")) & (F.col("v") != nodata))
            .select("tile_id", "survey_version",
                    (F.col("x0") + (col + 0.5) * F.col("cell_size")).alias("x"),
                    (F.col("y0") - (row + 0.5) * F.col("cell_size")).alias("y"),
                    value.alias("value")))


# ------------------------------------------------------------------ GeoJSON

GEOJSON_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])


def read_geojson(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read feature collections into ``(features, rejects)``.

    ``features``: ``file, pos, properties, geom`` for every Polygon feature
    (rings and vertex order kept). ``rejects``: ``file, pos, reason`` for a
    feature without geometry or with another geometry type. Each file is one
    whole JSON document, read by Spark's JSON reader in multi-line mode.
    """
    schema = T.StructType([T.StructField("type", T.StringType()),
                           T.StructField("features", T.ArrayType(GEOJSON_FEATURE))])
    docs = (spark.read.schema(schema).option("multiLine", True).json(path)
            .withColumn("file", F.col("_metadata.file_path")))
    feats = docs.select("file", F.posexplode("features").alias("pos", "f"))
    gtype = F.col("f.geometry.type")
    reason = (F.when(F.col("f").isNull(), F.lit("empty feature"))
              .when(F.col("f.geometry").isNull(), F.lit("no geometry"))
              .when(gtype != "Polygon", F.concat(F.lit("geometry type "), gtype, F.lit(" is not Polygon"))))
    rings = F.from_json(F.col("f.geometry.coordinates"), "array<array<array<double>>>")
    geom = F.transform(rings, lambda r: F.transform(r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    tagged = feats.withColumn("reason", reason).withColumn("geom", geom)
    bad_coords = F.col("reason").isNull() & F.col("geom").isNull()
    tagged = tagged.withColumn("reason", F.when(bad_coords, F.lit("unreadable coordinates")).otherwise(F.col("reason")))
    good = tagged.where(F.col("reason").isNull()).select("file", "pos", F.col("f.properties").alias("properties"),
                                                         F.col("geom").cast(POLYGON).alias("geom"))
    rejects = tagged.where(F.col("reason").isNotNull()).select("file", "pos", "reason")
    return good, rejects


def read_tile_index_geojson(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A tile index in GeoJSON as ``id, unit, geom`` rows, plus the rejects."""
    good, rejects = read_geojson(spark, path)
    rows = good.select(F.col("properties")["id"].cast("long").alias("id"),
                       F.col("properties")["unit"].alias("unit"), "geom", "file", "pos")
    return rows, rejects


def extent_of(features: DataFrame) -> DataFrame:
    """The extent of each GeoJSON file: its first polygon feature."""
    first = features.groupBy("file").agg(F.min("pos").alias("pos"))
    return features.join(first, ["file", "pos"])


def features_to_geojson(rows: list[dict]) -> str:
    """FeatureCollection text for rows of ``id``, ``unit`` and a polygon (rings of x/y)."""
    feats = []
    for r in rows:
        geom = None
        if r.get("geom") is not None:
            geom = {"type": "Polygon", "coordinates": [[[p["x"], p["y"]] for p in ring] for ring in r["geom"]]}
        feats.append({"type": "Feature", "properties": {"id": r.get("id"), "unit": r.get("unit")}, "geometry": geom})
    return json.dumps({"type": "FeatureCollection", "features": feats})


# ------------------------------------------------------------------ heights CSV

#: Height columns of the external measuring program's CSV files, in file order.
HEIGHTS_CSV_FIELDS = (
    "id", "ground-0.00", "ground-0.10", "ground-0.20", "ground-0.30", "ground-0.40", "ground-0.50",
    "roof-0.25", "rmse-0.25", "roof-0.50", "rmse-0.50", "roof-0.75", "rmse-0.75",
    "roof-0.90", "rmse-0.90", "roof-0.95", "rmse-0.95", "roof-0.99", "rmse-0.99",
    "roof_flat", "nr_ground_pts", "nr_roof_pts",
)

_RENAMED = {
    "id": "building_id", "roof_flat": "roof_flat", "nr_ground_pts": "n_ground", "nr_roof_pts": "n_roof",
}


def _our_name(field: str) -> str:
    if field in _RENAMED:
        return _RENAMED[field]
    kind, q = field.split("-")
    return f"{kind}_p{int(round(float(q) * 100)):02d}"


def read_heights_csv(spark: SparkSession, directory: str, prefix: str = "") -> DataFrame:
    """Per-tile height CSVs (22 fields and a trailing comma; -99.99 is NULL; tile from the file name).

    Values are read as text and cast, so that a numeric NULL marker written as
    ``-99.99`` or ``-99.990`` is recognised and booleans may be 0/1 or words.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in HEIGHTS_CSV_FIELDS]
                          + [T.StructField("_trailing", T.StringType())])
    raw = spark.read.csv(os.path.join(directory, "*.csv"), schema=schema, header=True)
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)
    tile = F.lower(F.when(F.lit(prefix) != "", F.regexp_replace(stem, "^" + _java_quote(prefix), "")).otherwise(stem))

    def num(c):
        v = F.trim(F.col(f"`{c}`"))
        return F.when(v.try_cast("double") == F.lit(-99.99), None).otherwise(v.try_cast("double"))

    cols = [F.col("id").alias("building_id")]
    for f in HEIGHTS_CSV_FIELDS[1:19]:
        cols.append(num(f).alias(_our_name(f)))
    flat = F.lower(F.trim(F.col("roof_flat")))
    cols.append(F.when(flat.isin("1", "true", "t"), True).when(flat.isin("0", "false", "f"), False).alias("roof_flat"))
    cols.append(num("nr_ground_pts").cast("long").alias("n_ground"))
    cols.append(num("nr_roof_pts").cast("long").alias("n_roof"))
    cols.append(tile.alias("tile_id"))
    return raw.select(*cols)


def _java_quote(s: str) -> str:
    return "\\Q" + s + "\\E"
