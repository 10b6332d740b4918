"""From measured heights to the building table.

Measured rows (one per building and route) get their survey provenance, are
joined to the register, flagged for validity, and merged: border buildings
take the newer survey's row when all its height percentiles exist and the
whole older row otherwise. The union with interior rows must have one row per
``gid``; anything else means a footprint came through two routes.

The merge, the duplicate removal and the key check all cluster on ``gid``,
so after the one shuffle on ``gid`` Spark reuses that partitioning for the
window, the distinct and the per-key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_midnight
from .grid import broadcast_if_small
from .heights import HEIGHT_COLUMNS, RMSE_COLUMNS
from .tiling import sheet_per_tile

#: Statuses of buildings that did not stand at survey time: permit granted,
#: construction started, never realised, demolished (register terms).
NOT_STANDING = ("Bouwvergunning verleend", "Bouw gestart", "Niet gerealiseerd pand", "Pand gesloopt")

BUILDING_COLUMNS = (
    "gid", "building_id", "record_inactive", "record_correction", "official", "under_investigation",
    "document_number", "document_date", "build_year", "build_date", "valid_from", "valid_to", "geom", "status",
    "municipality", *HEIGHT_COLUMNS, *RMSE_COLUMNS, "roof_flat", "n_ground", "n_roof", "survey_date",
    "survey_version", "height_valid", "tile_id",
)


def with_register_fields(register: DataFrame) -> DataFrame:
    """Add ``municipality`` (first four ID characters) and ``build_date`` (1 January, years above 0)."""
    year = F.col("build_year")
    date = F.when((year > 0) & (year <= 9999),
                  F.make_date(F.when((year > 0) & (year <= 9999), year).otherwise(F.lit(1)), F.lit(1), F.lit(1)))
    return (register.withColumn("municipality", F.substring("building_id", 1, 4))
            .withColumn("build_date", date))


def attach_provenance(measured: DataFrame, survey_tiles: DataFrame, border: DataFrame) -> DataFrame:
    """Add ``survey_date, survey_version`` by tile and route.

    Routes 'rest' and 'border_new' look up the sheet; 'border_old' looks up the
    border table. No row, or a NULL date, leaves both NULL.
    """
    sheets = sheet_per_tile(survey_tiles).withColumn("src", F.lit("sheet"))
    old = border.select("tile_id", "file_date", F.col("survey_version").cast("int")).withColumn("src", F.lit("border"))
    lookup = broadcast_if_small(sheets.unionByName(old))
    src = F.when(F.col("route") == "border_old", "border").otherwise("sheet")
    j = measured.withColumn("src", src).join(lookup, ["tile_id", "src"], "left")
    known = F.col("file_date").isNotNull()
    return (j.withColumn("survey_date", F.when(known, F.col("file_date")))
            .withColumn("survey_version", F.when(known, F.col("survey_version")))
            .drop("src", "file_date"))


def height_valid_flag():
    """False for year 0, construction after the survey date, or no roof points; NULLs alone never make it false."""
    after = utc_midnight("build_date") > F.col("survey_date")
    bad = (F.coalesce(F.col("build_year") == 0, F.lit(False)) | F.coalesce(after, F.lit(False))
           | F.coalesce(F.col("n_roof") == 0, F.lit(False)))
    return ~bad


def enrich_buildings(measured: DataFrame, register: DataFrame) -> DataFrame:
    """Inner join of measured rows (with provenance) to register rows on ``building_id``.

    Adds municipality, build_date and height_valid; keeps ``route`` for the merge.
    """
    reg = with_register_fields(register)
    heights = measured.drop("gid")
    j = reg.join(heights, "building_id")
    return j.withColumn("height_valid", height_valid_flag()).select(*BUILDING_COLUMNS, "route")


def _complete():
    c = F.lit(True)
    for h in HEIGHT_COLUMNS:
        c = c & F.col(h).isNotNull()
    return c


def merge_border(enriched: DataFrame) -> DataFrame:
    """Border buildings: the newer row when all 12 percentiles exist, else the whole older row."""
    border = enriched.where(F.col("route").isin("border_old", "border_new"))
    return _pick_routes(border).drop("route").dropDuplicates()


def _pick_routes(rows: DataFrame) -> DataFrame:
    """Keep interior rows, complete newer rows, and older rows of gids without a complete newer row."""
    complete_new = (F.col("route") == "border_new") & _complete()
    has_new = F.max(complete_new.cast("int")).over(Window.partitionBy("gid"))
    keep = ((F.col("route") == "rest") | complete_new
            | ((F.col("route") == "border_old") & F.col("building_id").isNotNull() & (has_new == 0)))
    return rows.withColumn("_keep", keep).where("_keep").drop("_keep")


def united_rows(enriched: DataFrame) -> DataFrame:
    """Interior rows and merged border rows with a known generation, exact duplicates once."""
    picked = _pick_routes(enriched).drop("route")
    return picked.where(F.col("survey_version").isNotNull()).dropDuplicates()


def key_violations(united: DataFrame) -> DataFrame:
    """``gid, n`` for every gid that occurs more than once, and for NULL gids."""
    counts = united.groupBy("gid").agg(F.count("*").alias("n"))
    return counts.where(F.col("gid").isNull() | (F.col("n") > 1))


def fallback_count(enriched: DataFrame) -> DataFrame:
    """Merged border rows taken from the older survey."""
    border = enriched.where(F.col("route").isin("border_old", "border_new"))
    return _pick_routes(border).where(F.col("route") == "border_old").drop("route").dropDuplicates()


def border_survey_agreement(enriched: DataFrame) -> DataFrame:
    """Per border tile: how far the newer survey's roof heights lie from the older one's.

    Buildings measured on both border routes with a 75th roof percentile on
    each are paired by ``gid``. Per tile: ``n`` such buildings, the mean and
    the exact median of the newer minus the older ``roof_p75``, and how many
    differ by more than 1 m. A large median points at a survey that is
    offset or out of date before its rows are merged.
    """
    from .ranks import exact_quantiles

    new = enriched.where(F.col("route") == "border_new").select("gid", "tile_id", F.col("roof_p75").alias("h_new"))
    old = enriched.where(F.col("route") == "border_old").select("gid", F.col("roof_p75").alias("h_old"))
    d = (new.join(old, "gid").where(F.col("h_new").isNotNull() & F.col("h_old").isNotNull())
         .select("tile_id", (F.col("h_new") - F.col("h_old")).alias("d")))
    simple = d.groupBy("tile_id").agg(F.avg("d").alias("mean_diff"),
                                      F.count_if(F.abs(F.col("d")) > 1.0).cast("long").alias("n_over_1m"))
    med = exact_quantiles(d, ["tile_id"], "d", {"median_diff": 0.5})
    return med.join(simple, "tile_id").select("tile_id", "n", "mean_diff", "median_diff", "n_over_1m")


class KeyViolation(RuntimeError):
    """The building table has NULL or repeated ``gid`` values."""
