"""Heights of buildings from classified LiDAR points.

The one large-to-large join pairs footprints with the points that fall in
them (or within a radius of a vertex). It is written as a hash equi-join on
grid cells: each footprint's padded box is exploded into the few cells it
covers, each point falls into exactly one cell, and the exact polygon test
runs only on pairs that share a cell and pass a box test. Dense areas spread
over many cell keys, so one huge building does not end up in one task.

Percentiles are exact nearest-rank values from ``percentile_disc``, which
Spark aggregates through a value-to-count map merged across tasks: a
building's memory is bounded by its number of distinct heights (1 cm
steps), not by its number of points, and no point list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from .grid import broadcast_if_small, cell_of, explode_cells, spread

GROUND_PCTS = (0, 10, 20, 30, 40, 50)
ROOF_PCTS = (25, 50, 75, 90, 95, 99)

#: Default point classes: ground is class 2; roofs are class 6 in the newer
#: survey (building) and class 1 in the older one (everything not ground).
GROUND_CLASSES = (2,)
ROOF_CLASSES_BY_GENERATION = {3: (6,), 2: (1,)}

#: Grid cell of the point join, in metres.
POINT_CELL = 25.0


def label_points(points: DataFrame, ground_classes=GROUND_CLASSES, roof_by_generation=None,
                 roof_classes=None) -> DataFrame:
    """``tile_id, survey_version, x, y, z, role``: ground or roof by class and the point's own generation.

    ``roof_classes`` (one list for every generation) overrides the per-generation
    table. Points with no role are dropped; repeated records stay repeated.
    """
    roof_by_generation = ROOF_CLASSES_BY_GENERATION if roof_by_generation is None else roof_by_generation
    cls = F.col("classification")
    if roof_classes is not None:
        is_roof = cls.isin(list(roof_classes))
    else:
        is_roof = F.lit(False)
        for gen, classes in roof_by_generation.items():
            is_roof = is_roof | ((F.col("survey_version") == gen) & cls.isin(list(classes)))
    role = F.when(cls.isin(list(ground_classes)), "ground").when(is_roof, "roof")
    return (points.select("tile_id", "survey_version", "x", "y", "z", role.alias("role"))
            .where(F.col("role").isNotNull()))


def route_footprints(owned: DataFrame, routes: DataFrame, broadcast_routes: bool | None = None) -> DataFrame:
    """Owned footprints times the routes of their tile: ``gid, tile_id, route, survey_version, ...``.

    Routes are at most two per tile; ``broadcast_routes`` says whether their
    size was checked already (None checks it here).
    """
    r = routes.select("tile_id", "route", "survey_version")
    if broadcast_routes is None:
        r = broadcast_if_small(r)
    elif broadcast_routes:
        r = F.broadcast(r)
    return owned.join(r, "tile_id")


#: Largest estimated size of the exploded footprint side that is broadcast to the point scan.
BROADCAST_CELLS_BYTES = 64 * 1024 * 1024


def footprint_cells_fit_broadcast(fp: DataFrame, limit_bytes: int = BROADCAST_CELLS_BYTES,
                                  cache: bool = True) -> bool:
    """Measure the exploded footprint side and say whether it may be broadcast.

    The estimate counts rows and edges (about 100 bytes per row and 40 per
    edge in Spark's row format). Unless it is already stored, the side is
    cached so the join reads the measured rows instead of computing them again.
    """
    if cache:
        fp.cache()
    r = fp.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.size("edges")), F.lit(0)).alias("e")).first()
    return r["n"] * 100 + r["e"] * 40 <= limit_bytes


def footprint_cells_fit_tasks(fp: DataFrame) -> bool:
    """Whether every task of a shuffled join can hold its share of the footprint side, as it could a broadcast.

    Then the points can stream past it. Otherwise both sides are sorted, which holds the points too and spills them.
    """
    tasks = int(fp.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return footprint_cells_fit_broadcast(fp, tasks * BROADCAST_CELLS_BYTES, cache=False)


def footprint_cells(owned: DataFrame, routes: DataFrame, radius: float = 0.5, cell: float = POINT_CELL,
                    broadcast_routes: bool | None = None) -> DataFrame:
    """One row per footprint, route and grid cell its padded box touches, with the edges near that cell row.

    ``core_x``, ``core_y`` and ``core_r2`` are a circle inside the footprint: its points need no further test.
    """
    fp = (route_footprints(owned, routes, broadcast_routes)
          .select("gid", "tile_id", "route", "survey_version", "box_xmin", "box_ymin", "box_xmax", "box_ymax",
                  *[c for c in ("sheets",) if c in owned.columns], G.polygon_edges("geom").alias("edges"),
                  ((F.col("box_xmin") + F.col("box_xmax")) / 2).alias("core_x"), ((F.col("box_ymin") + F.col("box_ymax")) / 2).alias("core_y"))
          .withColumn("core_r2", G.inner_circle("edges", "core_x", "core_y")))
    fp = explode_cells(fp, "box_xmin", "box_ymin", "box_xmax", "box_ymax", cell, pad=radius)
    # each cell row only needs the edges near its own band of y (exact; see edges_in_band)
    band_lo, band_hi = F.col("cell_y") * F.lit(float(cell)), (F.col("cell_y") + 1) * F.lit(float(cell))
    return fp.withColumn("edges", G.edges_in_band("edges", band_lo, band_hi, radius))


def join_points(owned: DataFrame, routes: DataFrame, labelled: DataFrame, radius: float = 0.5,
                cell: float = POINT_CELL, cross_tile: bool = False,
                broadcast_routes: bool | None = None, broadcast_cells: bool | None = None,
                cells: DataFrame | None = None) -> DataFrame:
    """``gid, route, role, x, y, z``: every (footprint, route, point record) that belongs.

    ``owned`` holds ``gid, tile_id, geom`` and the footprint box (``box_*``);
    ``labelled`` comes from :func:`label_points`. A route's footprints meet the
    points of the same tile and generation, or with ``cross_tile`` the points
    of that generation from every tile, or those of its ``sheets`` if it has
    that column. Membership: inside or on the polygon
    (open hole interiors excluded) or within ``radius`` of any vertex.

    The footprint side (``cells``, from :func:`footprint_cells`) is broadcast
    to the point scan only when measured to fit; otherwise both sides are
    shuffled on (tile, generation, cell), and the points are sorted only if a
    task can't hold its footprints.
    """
    fp = cells if cells is not None else footprint_cells(owned, routes, radius, cell, broadcast_routes)
    pts = (labelled.withColumn("cell_x", cell_of("x", cell)).withColumn("cell_y", cell_of("y", cell))
           .select("tile_id", "survey_version", "cell_x", "cell_y", "x", "y", "z", "role"))
    several = "sheets" in fp.columns
    keys = ["survey_version", "cell_x", "cell_y"] if cross_tile or several else ["tile_id", "survey_version", "cell_x", "cell_y"]
    if cross_tile or several:
        pts = pts.withColumnRenamed("tile_id", "sheet")
    if broadcast_cells is None:
        broadcast_cells = footprint_cells_fit_broadcast(fp)
    if broadcast_cells:
        # the points stay where they are read; spread only a badly split input
        pairs = spread(pts, ["x", "y"]).join(F.broadcast(fp), keys)
    else:
        pairs = (fp.hint("shuffle_hash") if footprint_cells_fit_tasks(fp) else fp).join(pts, keys)
    if several and not cross_tile:
        pairs = pairs.where(F.array_contains("sheets", F.col("sheet")))
    r = float(radius)
    in_box = ((F.col("x") >= F.col("box_xmin") - r) & (F.col("x") <= F.col("box_xmax") + r)
              & (F.col("y") >= F.col("box_ymin") - r) & (F.col("y") <= F.col("box_ymax") + r))
    dx, dy = F.col("x") - F.col("core_x"), F.col("y") - F.col("core_y")
    in_core = dx * dx + dy * dy < F.col("core_r2")
    return (pairs.where(in_box).where(in_core | G.point_in_polygon("edges", "x", "y", r))
            .select("gid", "route", "role", "x", "y", "z"))


def height_stats(pairs: DataFrame) -> DataFrame:
    """Per ``(gid, route)``: nearest-rank percentiles, counts and roof RMSE from the pairs.

    ``percentile_disc`` is the nearest-rank percentile (the 1-based element
    ``max(1, ceil(p * n / 100))`` of the sorted values). Spark aggregates it
    through a value-to-count map with partial aggregation before the
    shuffle, so a building costs memory in proportion to its distinct
    heights, never to its point count. The RMSE around each roof percentile
    ``h`` is ``sqrt(var_pop(z) + (mean(z) - h)^2)``, with ``var_pop``
    computed by Spark's numerically stable, mergeable update. One
    aggregation, one shuffle.

    Output columns: ``gid, route, ground_p00..ground_p50, roof_p25..roof_p99,
    rmse_p25..rmse_p99, n_ground, n_roof``. Only buildings with pairs appear.
    """
    # with many buildings in a task, Spark sorts these rows, so they carry one flag instead of the role and tests of it
    rows = pairs.select("gid", "route", "z", F.when(F.col("role") == "ground", False).when(F.col("role") == "roof", True).alias("is_roof"))
    aggs = []
    for role, pcts, chosen in (("ground", GROUND_PCTS, "NOT is_roof"), ("roof", ROOF_PCTS, "is_roof")):
        fractions = ", ".join(repr(p / 100) for p in pcts)
        # one value-to-count map per role serves all of that role's percentiles
        aggs += [F.expr(f"percentile_disc(array({fractions})) WITHIN GROUP (ORDER BY z) FILTER (WHERE {chosen})").alias(f"_{role}"),
                 F.expr(f"count(*) FILTER (WHERE {chosen})").alias(f"n_{role}")]
    roof_z = F.when(F.col("is_roof"), F.col("z"))
    agg = rows.groupBy("gid", "route").agg(*aggs, F.avg(roof_z).alias("_mean"), F.var_pop(roof_z).alias("_var"))
    heights = [F.get(F.col("_ground"), i).alias(f"ground_p{p:02d}") for i, p in enumerate(GROUND_PCTS)]
    heights += [F.get(F.col("_roof"), i).alias(f"roof_p{p:02d}") for i, p in enumerate(ROOF_PCTS)]
    rmse = [F.sqrt(F.col("_var") + F.pow(F.col("_mean") - F.get(F.col("_roof"), i), 2)).alias(f"rmse_p{p:02d}")
            for i, p in enumerate(ROOF_PCTS)]
    return agg.select("gid", "route", *heights, *rmse, F.col("n_ground").cast("long"),
                      F.col("n_roof").cast("long"))


def approx_height_stats(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ``(gid, route)``: percentiles with bounded rank error and exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregation before the shuffle bounds memory whatever a building's size;
    the rank error is at most ``n / accuracy``.
    """
    is_g, is_r = F.col("role") == "ground", F.col("role") == "roof"
    gq = [p / 100 for p in GROUND_PCTS]
    rq = [p / 100 for p in ROOF_PCTS]
    roof_z = F.when(is_r, F.col("z"))
    agg = pairs.groupBy("gid", "route").agg(
        F.percentile_approx(F.when(is_g, F.col("z")), gq, accuracy).alias("g"),
        F.percentile_approx(roof_z, rq, accuracy).alias("r"),
        F.count_if(is_g).alias("n_ground"), F.count_if(is_r).alias("n_roof"),
        F.avg(roof_z).alias("mean"), F.var_pop(roof_z).alias("var"))
    cols = [F.col("gid"), F.col("route")]
    cols += [F.get(F.col("g"), i).alias(f"ground_p{p:02d}") for i, p in enumerate(GROUND_PCTS)]
    cols += [F.get(F.col("r"), i).alias(f"roof_p{p:02d}") for i, p in enumerate(ROOF_PCTS)]
    for i, p in enumerate(ROOF_PCTS):
        cols.append(F.sqrt(F.col("var") + F.pow(F.col("mean") - F.get(F.col("r"), i), 2)).alias(f"rmse_p{p:02d}"))
    return agg.select(*cols, "n_ground", "n_roof")


HEIGHT_COLUMNS = tuple(f"ground_p{p:02d}" for p in GROUND_PCTS) + tuple(f"roof_p{p:02d}" for p in ROOF_PCTS)
RMSE_COLUMNS = tuple(f"rmse_p{p:02d}" for p in ROOF_PCTS)


def measured_rows(owned: DataFrame, routes: DataFrame, stats: DataFrame, extra: tuple[str, ...] = (),
                  broadcast_routes: bool | None = None) -> DataFrame:
    """One row per owned footprint and route, points or not: zero counts and NULL heights without pairs."""
    base = (route_footprints(owned.select("gid", "tile_id", *extra), routes, broadcast_routes)
            .select("gid", "route", "tile_id", *extra))
    out = base.join(stats, ["gid", "route"], "left")
    return (out.withColumn("n_ground", F.coalesce("n_ground", F.lit(0)).cast("long"))
            .withColumn("n_roof", F.coalesce("n_roof", F.lit(0)).cast("long")))


def height_percentiles(measured: DataFrame) -> DataFrame:
    """``gid, route, tile_id``, the 12 height percentiles and both counts."""
    return measured.select("gid", "route", "tile_id", *HEIGHT_COLUMNS, "n_ground", "n_roof")


def roof_rmse(measured: DataFrame) -> DataFrame:
    """``gid, route, rmse_p25..rmse_p99``: RMS deviation of roof points from each roof percentile."""
    return measured.select("gid", "route", *RMSE_COLUMNS)


def roof_flatness(measured: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """``gid, route, roof_flat``: spread between the 90th and 25th roof percentiles within a tolerance."""
    return measured.select("gid", "route", flat_roof(tolerance).alias("roof_flat"))


def flat_roof(tolerance: float = 0.5):
    return F.when(F.col("n_roof") > 0, (F.col("roof_p90") - F.col("roof_p25")) <= F.lit(float(tolerance)))


def block_model(buildings: DataFrame, ground: int = 10, roof: int = 95) -> DataFrame:
    """``gid, geom, base_z, top_z, height``: each footprint extruded between two percentiles."""
    if ground not in GROUND_PCTS or roof not in ROOF_PCTS:
        raise ValueError(f"ground must be one of {GROUND_PCTS} and roof one of {ROOF_PCTS}")
    base, top = F.col(f"ground_p{ground:02d}"), F.col(f"roof_p{roof:02d}")
    return buildings.select("gid", "geom", base.alias("base_z"), top.alias("top_z"), (top - base).alias("height"))
