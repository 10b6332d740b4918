"""Quality checks on the building table: filters, flags, figures and coverage.

All of them are single passes over the building table (conditional
aggregation instead of one scan per figure) or a per-tile ``groupBy`` whose
partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import utc_date, utc_midnight
from .buildings import NOT_STANDING
from .heights import GROUND_PCTS, ROOF_PCTS

GROUND = [f"ground_p{p:02d}" for p in GROUND_PCTS]
ROOF = [f"roof_p{p:02d}" for p in ROOF_PCTS]

COVERAGE_TYPE = T.ArrayType(T.StructType([
    T.StructField("tile_id", T.StringType()),
    T.StructField("register_cnt", T.IntegerType()),
    T.StructField("built_cnt", T.IntegerType()),
]))


def _build_ts():
    return utc_midnight("build_date")


def filter_standing(buildings: DataFrame, not_standing=NOT_STANDING) -> DataFrame:
    """Buildings built in or before their survey year and not in a non-standing status."""
    return buildings.where(
        (F.year("build_date") <= F.year(utc_date("survey_date")))
        & F.col("status").isNotNull() & ~F.col("status").isin(list(not_standing)))


def filter_outdated(buildings: DataFrame) -> DataFrame:
    """``gid, building_id, build_year, survey_date, tile_id`` of buildings built after their survey year."""
    return (buildings.where(F.year("build_date") > F.year(utc_date("survey_date")))
            .select("gid", "building_id", "build_year", "survey_date", "tile_id"))


def _any_null(cols):
    c = F.lit(False)
    for name in cols:
        c = c | F.col(name).isNull()
    return c


def _all_null(cols):
    c = F.lit(True)
    for name in cols:
        c = c & F.col(name).isNull()
    return c


def flag_missing(buildings: DataFrame) -> DataFrame:
    """``gid, ground_missing, roof_missing, height_missing``: any ground / any roof percentile NULL, and both."""
    g, r = _any_null(GROUND), _any_null(ROOF)
    return buildings.select("gid", g.alias("ground_missing"), r.alias("roof_missing"), (g & r).alias("height_missing"))


def completeness_class():
    g_all, r_all = _all_null(GROUND), _all_null(ROOF)
    g_any, r_any = _any_null(GROUND), _any_null(ROOF)
    return (F.when(~g_any & ~r_any, "has_height")
            .when(g_all & r_all, "no_height")
            .when(g_all & ~r_all, "no_ground")
            .when(r_all & ~g_all, "no_roof"))


def classify_completeness(buildings: DataFrame) -> DataFrame:
    """``gid, completeness``: has_height, no_height, no_ground, no_roof, or NULL for other mixes."""
    return buildings.select("gid", completeness_class().alias("completeness"))


def classify_height_band(buildings: DataFrame) -> DataFrame:
    """``gid, band, outdated, missing``: the 75th roof percentile banded for map styling."""
    before = _build_ts() < F.col("survey_date")
    h = F.col("roof_p75")
    band = (F.when(before & h.isNotNull(),
                   F.when(h < 0, "<0").when(h <= 5, "0-5").when(h <= 8.5, "5-8.5").when(h <= 21, "8.5-21")
                   .otherwise(">21")))
    outdated = F.coalesce(_build_ts() > F.col("survey_date"), F.lit(False))
    return buildings.select("gid", band.alias("band"), outdated.alias("outdated"), h.isNull().alias("missing"))


def _summary_aggs(rows_filter=None):
    """Aggregates of the quality figures; ``rows_filter`` restricts them to the building rows of a union."""
    keep = rows_filter if rows_filter is not None else F.lit(True)
    invalid = F.coalesce(_build_ts() > F.col("survey_date"), F.lit(False))
    return [
        F.count_if(keep).alias("total_cnt"),
        F.count_if(keep & invalid).alias("invalid"),
        F.count_if(keep & (F.col("n_ground") == 0)).alias("no_ground"),
        F.count_if(keep & (F.col("n_roof") == 0)).alias("no_roof"),
    ]


def _summary_columns():
    total = F.col("total_cnt").cast("double")

    def pct(c):
        return F.when(F.col("total_cnt") > 0, F.col(c).cast("double") / total * 100)

    return [
        F.col("total_cnt").cast("long").alias("total_cnt"),
        F.when(F.col("total_cnt") > 0, (total - F.col("invalid")) / total * 100).alias("valid_height_pct"),
        pct("invalid").alias("invalid_height_pct"),
        pct("no_ground").alias("ground_missing_pct"),
        pct("no_roof").alias("roof_missing_pct"),
    ]


def quality_summary(buildings: DataFrame) -> DataFrame:
    """One row: total and the valid / invalid (by dates), no-ground and no-roof percentages."""
    return buildings.agg(*_summary_aggs()).select(*_summary_columns())


def tile_coverage(owned: DataFrame, buildings: DataFrame) -> DataFrame:
    """``tile_id, register_cnt, built_cnt`` per tile owning footprints; built_cnt NULL without output."""
    reg = owned.groupBy("tile_id").agg(F.count("*").alias("register_cnt"))
    built = buildings.groupBy("tile_id").agg(F.count("*").alias("built_cnt"))
    return reg.join(built, "tile_id", "left").select("tile_id", "register_cnt", "built_cnt")


def pack_coverage(coverage: DataFrame) -> DataFrame:
    """One row: the coverage as an array of structs ordered by tile, and as compact JSON."""
    item = F.struct(F.col("tile_id"), F.col("register_cnt").cast("int").alias("register_cnt"),
                    F.col("built_cnt").cast("int").alias("built_cnt"))
    packed = coverage.agg(F.sort_array(F.collect_list(item)).alias("building_cnt"))
    arr = F.coalesce(F.col("building_cnt"), F.array().cast(COVERAGE_TYPE)).cast(COVERAGE_TYPE)
    return packed.select(arr.alias("building_cnt")).select(
        "building_cnt", F.to_json("building_cnt", {"ignoreNullFields": "false"}).alias("building_cnt_json"))


def run_report(routes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``route, processed, skipped``: routes whose tile has a file of the route's generation."""
    gens = catalog.select("tile_id", F.when(F.col("priority") == 0, 3).otherwise(2).alias("gen")).distinct()
    have = gens.withColumn("has_file", F.lit(True))
    j = routes.join(have, (routes["tile_id"] == have["tile_id"]) & (routes["survey_version"] == have["gen"]), "left")
    done = F.coalesce(F.col("has_file"), F.lit(False))
    return j.groupBy("route").agg(F.count_if(done).alias("processed"), F.count_if(~done).alias("skipped"))


def coverage_gaps(history: DataFrame) -> DataFrame:
    """Per run, tiles with fewer output buildings than register footprints (no output counts as 0)."""
    items = history.select("id", "run_ts", F.explode("building_cnt").alias("b"))
    built = F.coalesce(F.col("b.built_cnt"), F.lit(0))
    return items.where(built < F.col("b.register_cnt")).select(
        F.col("id").cast("long"), "run_ts", F.col("b.tile_id").alias("tile_id"),
        F.col("b.register_cnt").cast("int").alias("register_cnt"), built.cast("int").alias("built_cnt"))


def preview_classes(classes: DataFrame, n: int = 50) -> DataFrame:
    """``completeness, gid, rank``: the ``n`` smallest gids of each completeness class.

    Every task keeps only its own ``n`` smallest of each class before the shuffle: Spark limits each group of a
    window by itself if only its first ranks are wanted.
    """
    by_gid = Window.partitionBy("completeness").orderBy("gid")
    return (classes.where(F.col("completeness").isNotNull())
            .select("completeness", "gid", F.row_number().over(by_gid).alias("rank")).where(F.col("rank") <= n))


def quality_row(buildings: DataFrame, coverage: DataFrame, history: DataFrame, run_ts) -> DataFrame:
    """The quality history row of one run: figures, per-tile coverage ordered by tile, the next id.

    Buildings, coverage rows and history ids are tagged and united, so the
    whole row is one aggregation.
    """
    b = buildings.select(F.lit("b").alias("kind"), "build_date", "survey_date", "n_ground", "n_roof",
                         F.lit(None).cast(COVERAGE_TYPE.elementType).alias("item"),
                         F.lit(None).cast("long").alias("hist_id"))
    item = F.struct(F.col("tile_id"), F.col("register_cnt").cast("int").alias("register_cnt"),
                    F.col("built_cnt").cast("int").alias("built_cnt"))
    c = coverage.select(F.lit("c").alias("kind"), F.lit(None).cast("date").alias("build_date"),
                        F.lit(None).cast("timestamp").alias("survey_date"), F.lit(None).cast("long").alias("n_ground"),
                        F.lit(None).cast("long").alias("n_roof"), item.alias("item"),
                        F.lit(None).cast("long").alias("hist_id"))
    h = history.select(F.lit("h").alias("kind"), F.lit(None).cast("date").alias("build_date"),
                       F.lit(None).cast("timestamp").alias("survey_date"), F.lit(None).cast("long").alias("n_ground"),
                       F.lit(None).cast("long").alias("n_roof"),
                       F.lit(None).cast(COVERAGE_TYPE.elementType).alias("item"),
                       F.col("id").cast("long").alias("hist_id"))
    rows = b.unionByName(c).unionByName(h)
    agg = rows.agg(*_summary_aggs(F.col("kind") == "b"),
                   F.sort_array(F.collect_list(F.when(F.col("kind") == "c", F.col("item")))).alias("building_cnt"),
                   (F.coalesce(F.max("hist_id"), F.lit(0)) + 1).alias("id"))
    return agg.select(
        F.col("id").cast("long"), F.lit(run_ts).cast("timestamp").alias("run_ts"),
        *[c.cast("int") if n == "total_cnt" else c.cast("float") for n, c in
          zip(("total_cnt", "valid_height_pct", "invalid_height_pct", "ground_missing_pct", "roof_missing_pct"),
              _summary_columns())],
        F.col("building_cnt").cast(COVERAGE_TYPE).alias("building_cnt"))
