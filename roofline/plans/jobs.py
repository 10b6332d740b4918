"""Jobs over a folder of tables: each takes ``(spark, tables_dir, **parameters)`` and returns a DataFrame.

These compose the operators into the runs a data team schedules or calls
ad hoc. Jobs that depend on the building table run the height job once and
work from its staged (written) rows, so the point join is never recomputed
within a job. Jobs that write files take an output folder; without one they
use a fresh folder below the session's shared work folder.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import buildings as B
from ..operators import catalog as C
from ..operators import heights as H
from ..operators import quality as Q
from ..operators import tiling as T
from ..operators import validation as V
from ..session import fresh_dir, read_table, read_tiled, store
from ..sinks import exports as E
from ..sources import readers as R
from .heights import (Inputs, plan_building_heights, run_building_heights, run_building_heights_with_owned,
                      stage_buildings)
from . import refresh as RF

DEFAULT_SEED = "0"


def _today() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d")


def _t(spark, d, name):
    return read_table(spark, d, name)


# ---------------------------------------------------------------- tiles and routes

def assign_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owning tile and centroid of every footprint."""
    return T.assign_tiles(_t(spark, tables_dir, "footprints"), _t(spark, tables_dir, "footprint_tiles"))


def with_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-weighted centroid of every footprint with a geometry."""
    return T.with_centroids(_t(spark, tables_dir, "footprints"))


def with_tile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box and owned lower-left edge line of every footprint tile."""
    return T.with_tile_edges(_t(spark, tables_dir, "footprint_tiles"))


def with_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar areas of footprints and tiles."""
    return T.with_areas(_t(spark, tables_dir, "footprints"), _t(spark, tables_dir, "footprint_tiles"))


def tile_footprints(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write footprints with centroid, box and owning tile, partitioned by tile; return them read back."""
    out_path = out_path or fresh_dir(spark, "tiled-footprints")
    stored = RF.write_tiled_footprints(_t(spark, tables_dir, "footprints"), _t(spark, tables_dir, "footprint_tiles"),
                                       out_path)
    return stored.select("gid", "building_id", "tile_id", "centroid_x", "centroid_y",
                         "box_xmin", "box_ymin", "box_xmax", "box_ymax", "geom")


def tile_footprints_read(spark: SparkSession, tables_dir: str, tile_ids: list[str] | None = None,
                         tiled_path: str | None = None) -> DataFrame:
    """Height percentiles of chosen tiles (all by default), measured from their stored footprints alone.

    ``tiled_path`` is a table that :func:`tile_footprints` wrote; without one it is written first.
    """
    if tiled_path is None:
        tiled_path = fresh_dir(spark, "tiled-footprints")
        tile_footprints(spark, tables_dir, tiled_path)
    tiled = read_tiled(spark, tiled_path)
    wanted = [str(t).strip().lower() for t in tile_ids or ["all"]]
    if "all" not in wanted:
        tiled = tiled.where(F.col("tile_id").isin(wanted))  # reads only these tiles' folders
    return H.height_percentiles(plan_building_heights(spark, tables_dir, tile_ids=wanted, tiled=tiled).measured)


def select_tiles(spark: SparkSession, tables_dir: str, ids: list[str] | None = None, extent=None) -> DataFrame:
    """Tiles of a run by ID list, 'all', or extent."""
    return T.select_tiles(_t(spark, tables_dir, "footprint_tiles"), ids, extent)


def tiles_in_extent(spark: SparkSession, tables_dir: str, extent) -> DataFrame:
    return T.tiles_in_extent(_t(spark, tables_dir, "footprint_tiles"), extent)


def footprints_in_extent(spark: SparkSession, tables_dir: str, extent) -> DataFrame:
    return T.footprints_in_extent(_t(spark, tables_dir, "footprints"), extent)


def coalesce_extent(spark: SparkSession, tables_dir: str, extent) -> DataFrame:
    return T.coalesce_extent(_t(spark, tables_dir, "footprints"), _t(spark, tables_dir, "footprint_tiles"), extent)


def match_survey_tiles(spark: SparkSession, tables_dir: str, identical: bool = True) -> DataFrame:
    return T.match_survey_tiles(_t(spark, tables_dir, "footprint_tiles"), _t(spark, tables_dir, "survey_tiles"),
                                identical)


def border_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.border_tiles(_t(spark, tables_dir, "survey_tiles"))


def interior_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.interior_tiles(_t(spark, tables_dir, "survey_tiles"))


def restamp_border_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _t(spark, tables_dir, "point_files")
    return T.restamp_border_dates(T.border_tiles(_t(spark, tables_dir, "survey_tiles")), C.scan_las_headers(files))


def route_tiles(spark: SparkSession, tables_dir: str, tile_ids: list[str] | None = None) -> DataFrame:
    tiles = _t(spark, tables_dir, "footprint_tiles")
    selected = T.select_tiles(tiles, tile_ids if tile_ids is not None else ["all"])
    return T.route_tiles(selected, _t(spark, tables_dir, "survey_tiles"))


# ---------------------------------------------------------------- catalogue

def scan_file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scan_file_catalog(_t(spark, tables_dir, "point_files"))


def pick_priority_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pick_priority_files(C.scan_file_catalog(_t(spark, tables_dir, "point_files")))


def resolve_tile_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    picked = C.pick_priority_files(C.scan_file_catalog(_t(spark, tables_dir, "point_files")))
    return C.resolve_tile_files(_t(spark, tables_dir, "footprint_tiles"), picked)


def scan_las_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scan_las_headers(_t(spark, tables_dir, "point_files"))


def audit_survey_files(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Check every survey file; those with a problem are also written to a reject list."""
    audit = store(C.audit_survey_files(_t(spark, tables_dir, "point_files"), _t(spark, tables_dir, "points"),
                                       _t(spark, tables_dir, "survey_tiles")), "survey-audit")
    audit.where("problem IS NOT NULL").select("path", "problem").write.parquet(rejects_path or fresh_dir(spark, "survey-rejects"))
    return audit


def refresh_survey_index(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the refreshed index next to its inventory and the list of unreadable files."""
    out_path = out_path or fresh_dir(spark, "survey-index")
    survey, files = _t(spark, tables_dir, "survey_tiles"), _t(spark, tables_dir, "point_files")
    C.refresh_survey_index(survey, files).write.mode("errorifexists").parquet(os.path.join(out_path, "index"))
    C.survey_inventory(survey, files).write.mode("errorifexists").parquet(os.path.join(out_path, "inventory"))
    C.scan_las_headers(files).where("corrupt").select("path", "tile_id") \
        .write.mode("errorifexists").parquet(os.path.join(out_path, "unreadable"))
    return spark.read.parquet(os.path.join(out_path, "index"))


def survey_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.survey_inventory(_t(spark, tables_dir, "survey_tiles"), _t(spark, tables_dir, "point_files"))


def pending_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    survey = _t(spark, tables_dir, "survey_tiles")
    return C.pending_tiles(survey, _t(spark, tables_dir, "point_files"), _t(spark, tables_dir, "raster_blocks"),
                           T.interior_tiles(survey))


def number_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renumber the survey index from 1 in stored order (file, then row within the file)."""
    survey = _t(spark, tables_dir, "survey_tiles").select(
        "id", "unit", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    numbered = C.number_features(survey, ["_file", "_row"])
    return numbered.select(F.col("row_pos").cast("long").alias("id"), F.col("id").alias("old_id"), "unit")


# ---------------------------------------------------------------- readers

def read_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_register(_t(spark, tables_dir, "footprints"))


def read_points(spark: SparkSession, tables_dir: str, tile_ids: list[str] | None = None) -> DataFrame:
    return R.read_points(_t(spark, tables_dir, "points"), _t(spark, tables_dir, "point_files"), tile_ids)


def read_raster_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_raster_cells(_t(spark, tables_dir, "raster_blocks"))


def read_tile_index_geojson(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """Polygon features of GeoJSON tile indexes; bad features are written to ``rejects_path``."""
    rows, rejects = R.read_tile_index_geojson(spark, path)
    rejects.write.mode("errorifexists").parquet(rejects_path or fresh_dir(spark, "geojson-rejects"))
    return rows.select("id", "unit", "geom")


def read_heights_csv(spark: SparkSession, directory: str, prefix: str = "") -> DataFrame:
    return R.read_heights_csv(spark, directory, prefix)


# ---------------------------------------------------------------- heights per route

def label_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.label_points(read_points(spark, tables_dir))


def join_points(spark: SparkSession, tables_dir: str, radius: float = 0.5) -> DataFrame:
    return plan_building_heights(spark, tables_dir, radius=radius).pairs


def height_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.height_percentiles(plan_building_heights(spark, tables_dir).measured)


def roof_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.roof_rmse(plan_building_heights(spark, tables_dir).measured)


def roof_flatness(spark: SparkSession, tables_dir: str, tolerance: float = 0.5) -> DataFrame:
    return plan_building_heights(spark, tables_dir, tolerance=tolerance).measured.select("gid", "route", "roof_flat")


def approx_height_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.height_percentiles(plan_building_heights(spark, tables_dir, approx=True).measured)


def attach_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_building_heights(spark, tables_dir).measured.select(
        "gid", "route", "tile_id", "survey_date", "survey_version")


def with_register_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = B.with_register_fields(R.read_register(_t(spark, tables_dir, "footprints")))
    return reg.select("gid", "building_id", "municipality", "build_date")


def flag_height_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of each measured row, with the register fields of the footprint's own record."""
    measured = plan_building_heights(spark, tables_dir).measured.drop("building_id")
    reg = B.with_register_fields(R.read_register(_t(spark, tables_dir, "footprints"))).select(
        "gid", "build_year", "build_date")
    return measured.join(reg, "gid").select("gid", "route", B.height_valid_flag().alias("height_valid"))


def enrich_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_building_heights(spark, tables_dir).enriched


def merge_border(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.merge_border(plan_building_heights(spark, tables_dir).enriched)


def border_survey_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per border tile, the difference between the newer and the older survey's roof heights."""
    run = plan_building_heights(spark, tables_dir)
    try:
        return store(B.border_survey_agreement(run.enriched), "border-agreement")
    finally:
        run.release()


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.key_violations(plan_building_heights(spark, tables_dir).united)


def assemble_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_building_heights(spark, tables_dir)


def block_model(spark: SparkSession, tables_dir: str, ground: int = 10, roof: int = 95) -> DataFrame:
    return H.block_model(run_building_heights(spark, tables_dir), ground, roof)


# ---------------------------------------------------------------- the building table

def building_heights(spark: SparkSession, tables_dir: str, staging_path: str | None = None) -> DataFrame:
    """One row per building: heights, RMSE, flatness, counts, provenance and validity."""
    return run_building_heights(spark, tables_dir, staging_path)


def building_heights_for_tiles(spark: SparkSession, tables_dir: str, ids: list[str]) -> DataFrame:
    """The building rows of a list of tiles (a retry of failed tiles), equal to the full run's rows."""
    return run_building_heights(spark, tables_dir, tile_ids=ids)


def building_heights_in_extent(spark: SparkSession, tables_dir: str, extent) -> DataFrame:
    """The building rows of the footprints wholly within an extent."""
    return run_building_heights(spark, tables_dir, extent=extent)


def building_heights_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The building table with sketch percentiles (rank error at most 1/10,000 of a building's points).

    For buildings too large to count per distinct height: every aggregate
    is a mergeable sketch or a running sum, so no group is ever held whole.
    """
    return run_building_heights(spark, tables_dir, approx=True)


def building_heights_restamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The building table with fallback rows dated by their older file's header."""
    return run_building_heights(spark, tables_dir, restamp=True)


def building_heights_cross_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The building table where footprints also see same-generation points of neighbouring tiles."""
    return run_building_heights(spark, tables_dir, cross_tile=True)


# ---------------------------------------------------------------- quality

def filter_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.filter_standing(run_building_heights(spark, tables_dir))


def filter_outdated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.filter_outdated(run_building_heights(spark, tables_dir))


def flag_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.flag_missing(run_building_heights(spark, tables_dir))


def classify_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.classify_completeness(run_building_heights(spark, tables_dir))


def classify_height_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.classify_height_band(run_building_heights(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_summary(run_building_heights(spark, tables_dir))


def tile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register footprints and output buildings per tile (ownership reused from the height job)."""
    staged, owned = run_building_heights_with_owned(spark, tables_dir)
    return Q.tile_coverage(owned, staged)


def pack_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.pack_coverage(tile_coverage(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = route_tiles(spark, tables_dir)
    return Q.run_report(routes, C.scan_file_catalog(_t(spark, tables_dir, "point_files")))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of register, owned, per-route, merged, fallback, final and lost buildings."""
    run = plan_building_heights(spark, tables_dir)
    enriched = store(run.enriched, "enriched")
    run.release()
    staged = stage_buildings(spark, B.united_rows(enriched))
    footprints = _t(spark, tables_dir, "footprints")
    owned = run.owned
    by_route = enriched.groupBy("route").agg(F.count("*").alias("n"))
    counts = [
        footprints.agg(F.count("*").alias("n")).select(F.lit("register").alias("name"), "n"),
        owned.agg(F.count("*").alias("n")).select(F.lit("owned").alias("name"), "n"),
        B.merge_border(enriched).agg(F.count("*").alias("n")).select(F.lit("merged").alias("name"), "n"),
        B.fallback_count(enriched).agg(F.count("*").alias("n")).select(F.lit("fallback").alias("name"), "n"),
        staged.agg(F.count("*").alias("n")).select(F.lit("buildings").alias("name"), "n"),
    ]
    routes = spark.createDataFrame([("rest",), ("border_old",), ("border_new",)], "name string")
    counts.append(routes.join(by_route.withColumnRenamed("route", "name"), "name", "left")
                  .select("name", F.coalesce("n", F.lit(0)).alias("n")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    out = store(out.select("name", F.col("n").cast("long")), "reconcile-counts")
    lost = out.where(F.col("name").isin("owned", "buildings")).agg(
        (F.sum(F.when(F.col("name") == "owned", F.col("n"))) - F.sum(F.when(F.col("name") == "buildings", F.col("n"))))
        .alias("n")).select(F.lit("lost").alias("name"), F.col("n").cast("long"))
    return out.unionByName(lost)


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.coverage_gaps(_t(spark, tables_dir, "quality_history"))


def preview_classes(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return Q.preview_classes(Q.classify_completeness(run_building_heights(spark, tables_dir)), n)


def quality_check_run(spark: SparkSession, tables_dir: str, history_path: str, run_ts: datetime) -> DataFrame:
    """Append this run's quality row to the history at ``history_path`` and return it."""
    staged, owned = run_building_heights_with_owned(spark, tables_dir)
    return RF.quality_check_run(spark, staged, owned, history_path, run_ts)


# ---------------------------------------------------------------- raster validation

def _validation_frames(spark, tables_dir, pct=10.0, seed=DEFAULT_SEED, tile=None):
    """Heights of the drawn buildings, the interior sheets, and the sample.

    The draw needs only the ``gid``, so it comes first and no other building is measured.
    """
    inputs = Inputs.from_dir(spark, tables_dir)
    inputs.footprints = inputs.footprints.where(V.drawn(pct, seed))
    buildings = run_building_heights(spark, inputs)
    interior = T.interior_tiles(inputs.survey)
    sample = V.sample_buildings(Q.filter_standing(buildings), interior, pct, seed, tile)
    return buildings, interior, sample


def sample_buildings(spark: SparkSession, tables_dir: str, pct: float = 10.0, seed: str = DEFAULT_SEED,
                     tile: str | None = None) -> DataFrame:
    return _validation_frames(spark, tables_dir, pct, seed, tile)[2]


def validation_sample(spark: SparkSession, tables_dir: str, pct: float = 10.0, seed: str = DEFAULT_SEED) -> DataFrame:
    buildings, _, sample = _validation_frames(spark, tables_dir, pct, seed)
    return V.validation_sample(sample, buildings)


def match_rasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    survey = _t(spark, tables_dir, "survey_tiles")
    return V.match_rasters(T.interior_tiles(survey), _t(spark, tables_dir, "raster_blocks"))


def _zonal(spark, tables_dir, pct=10.0, seed=DEFAULT_SEED):
    buildings, interior, sample = _validation_frames(spark, tables_dir, pct, seed)
    blocks = _t(spark, tables_dir, "raster_blocks")
    matched = V.match_rasters(interior, blocks)
    cells = R.read_raster_cells(V.matched_blocks(blocks, matched))
    zonal = V.zonal_percentiles(sample, buildings, matched, cells)
    zonal = store(zonal, "zonal")
    return buildings, zonal


def zonal_percentiles(spark: SparkSession, tables_dir: str, pct: float = 10.0, seed: str = DEFAULT_SEED) -> DataFrame:
    return _zonal(spark, tables_dir, pct, seed)[1]


def height_diffs(spark: SparkSession, tables_dir: str, pct: float = 10.0, seed: str = DEFAULT_SEED) -> DataFrame:
    """Differences per sampled building, stored once (statistics read them several times)."""
    buildings, zonal = _zonal(spark, tables_dir, pct, seed)
    return store(V.height_diffs(zonal, buildings), "height-diffs")


def diff_rmse(spark: SparkSession, tables_dir: str, pct: float = 10.0, seed: str = DEFAULT_SEED) -> DataFrame:
    return V.diff_rmse(height_diffs(spark, tables_dir, pct, seed))


def diff_summary(spark: SparkSession, tables_dir: str, pct: float = 10.0, seed: str = DEFAULT_SEED) -> DataFrame:
    return V.diff_summary(height_diffs(spark, tables_dir, pct, seed))


def bootstrap_mean_ci(spark: SparkSession, tables_dir: str, level: float = 0.99, reps: int = 1000,
                      seed: str = DEFAULT_SEED) -> DataFrame:
    return V.bootstrap_mean_ci(height_diffs(spark, tables_dir), level, reps, seed)


def remove_outliers(spark: SparkSession, tables_dir: str, k: float = 1.5, out_path: str | None = None) -> DataFrame:
    """Fences and share removed per percentile; the differences within the fences are written."""
    report, kept = V.remove_outliers(height_diffs(spark, tables_dir), k)
    kept.write.mode("errorifexists").parquet(out_path or fresh_dir(spark, "diffs-within-fences"))
    return report


def median_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    buildings, zonal = _zonal(spark, tables_dir)
    prof = V.median_profile(zonal, buildings)
    labels = spark.createDataFrame([(s, lab) for s in ("model", "raster") for lab in V.PCT_LABELS],
                                   "source string, percentile string")
    return labels.join(prof, ["source", "percentile"], "left")


def _write_validation(spark, zonal, diffs, buildings, out_dir):
    sample_fields = V.validation_sample(zonal.select("gid", "tile_id").join(
        buildings.select("gid", "survey_version"), "gid"), buildings).drop("tile_id", "survey_version")
    stats = zonal.join(sample_fields, "gid").join(buildings.select("gid", "survey_version"), "gid")
    E.write_json_object(stats, "gid", os.path.join(out_dir, "reference_stats.json"))
    diffs.write.mode("errorifexists").option("header", True).csv(os.path.join(out_dir, "height_diffs.csv"))


def export_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write reference statistics (JSON) and differences (CSV); return the CSV parsed back."""
    out_dir = out_dir or fresh_dir(spark, "validation")
    buildings, zonal = _zonal(spark, tables_dir)
    diffs = V.height_diffs(zonal, buildings)
    _write_validation(spark, zonal, diffs, buildings, out_dir)
    schema = ("gid bigint, survey_version int, tile_id string, d_p25 double, d_p50 double, d_p75 double, "
              "d_p90 double, d_p95 double, d_p99 double")
    return spark.read.option("header", True).schema(schema).csv(os.path.join(out_dir, "height_diffs.csv"))


def raster_validation(spark: SparkSession, tables_dir: str, pct: float = 10.0, seed: str = DEFAULT_SEED,
                      out_dir: str | None = None) -> DataFrame:
    """Sample, zonal statistics, differences and RMSE per percentile; statistics and differences are written."""
    out_dir = out_dir or fresh_dir(spark, "raster-validation")
    buildings, zonal = _zonal(spark, tables_dir, pct, seed)
    diffs = V.height_diffs(zonal, buildings)
    _write_validation(spark, zonal, diffs, buildings, out_dir)
    return V.diff_rmse(diffs)


# ---------------------------------------------------------------- exports and publishing

def export_buildings_csv(spark: SparkSession, tables_dir: str, export_date: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the dated CSV export without geometry; return it parsed back."""
    out_dir, export_date = out_dir or fresh_dir(spark, "exports"), export_date or _today()
    return E.read_buildings_csv(spark, E.export_buildings_csv(run_building_heights(spark, tables_dir), out_dir, export_date))


def export_snapshot(spark: SparkSession, tables_dir: str, export_date: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write a dated, compressed snapshot of the building table; return it restored."""
    out_dir, export_date = out_dir or fresh_dir(spark, "exports"), export_date or _today()
    path = E.export_snapshot(run_building_heights(spark, tables_dir), out_dir, export_date)
    return E.restore_snapshot(spark, path).select(*B.BUILDING_COLUMNS)


def export_geo(spark: SparkSession, tables_dir: str, export_date: str | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Write newline-delimited GeoJSON per tile; return the written features (tile, JSON text)."""
    out_dir, export_date = out_dir or fresh_dir(spark, "exports"), export_date or _today()
    path = E.export_geo(run_building_heights(spark, tables_dir), out_dir, export_date)
    return spark.read.schema("value string, tile string").text(path).select("tile", F.col("value").alias("feature"))


def checksum_manifest(spark: SparkSession, tables_dir: str, export_date: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Export CSV and snapshot for one date and list the MD5 of every exported file."""
    out_dir, export_date = out_dir or fresh_dir(spark, "exports"), export_date or _today()
    staged = run_building_heights(spark, tables_dir)
    csv_dir = E.export_buildings_csv(staged, out_dir, export_date)
    snap_dir = E.export_snapshot(staged, out_dir, export_date)
    return E.checksum_manifest(spark, out_dir, [csv_dir, snap_dir], f"checksums_{export_date}.csv")


def publish_buildings(spark: SparkSession, tables_dir: str, export_date: str | None = None,
                      production_root: str | None = None, export_dir: str | None = None) -> DataFrame:
    """Promote the staged buildings atomically, then write dated CSV, snapshot and checksums."""
    production_root = production_root or fresh_dir(spark, "production")
    export_dir, export_date = export_dir or fresh_dir(spark, "exports"), export_date or _today()
    staged = run_building_heights(spark, tables_dir)
    E.publish(staged, production_root)
    csv_dir = E.export_buildings_csv(staged, export_dir, export_date)
    snap_dir = E.export_snapshot(staged, export_dir, export_date)
    E.checksum_manifest(spark, export_dir, [csv_dir, snap_dir], f"checksums_{export_date}.csv")
    return E.read_production(spark, production_root).select(*B.BUILDING_COLUMNS)


def refresh_register(spark: SparkSession, tables_dir: str, log_path: str, register_path: str,
                     extract_date: datetime, note: str | None = None) -> DataFrame:
    """Load the register extract of ``tables_dir`` if newer than the log at ``log_path``."""
    return RF.refresh_register(spark, _t(spark, tables_dir, "footprints"), log_path, register_path, extract_date,
                               note)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "os", "datetime", "timezone", "DataFrame", "SparkSession", "F", "B", "C", "H", "Q", "T", "V", "E", "R", "RF",
    "fresh_dir", "read_table", "read_tiled", "store", "Inputs", "plan_building_heights", "run_building_heights",
    "run_building_heights_with_owned", "stage_buildings"}]
