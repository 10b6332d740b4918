"""Which polygons lie wholly in which areas, for any number of polygons and areas.

Each area is covered by square cells that lie inside it or on its border. A polygon within an area has its first
vertex in one of these cells, so an equi-join on cells finds every candidate, each once. A polygon that fits in an
inner cell needs no further test; the exact one runs for the rest. Cells grow with the area, which bounds their
number, and are sized in powers of two, so that polygons are placed once for each size in use.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G

#: Most cells along the longer side of an area, but for one more at each end.
SPAN = 32

#: Smallest cell, in metres: a few times the size of a house.
LEAST_CELL = 64.0

#: Largest estimated size of the areas' cells, or of their edges, that is broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024

_BOX = ("_xmin", "_ymin", "_xmax", "_ymax")


def extent_area(spark: SparkSession, rings: list[list[tuple[float, float]]]) -> DataFrame:
    """One area, numbered 0, from rings of coordinates."""
    text = json.dumps([[{"x": x, "y": y} for x, y in ring] for ring in rings])
    return spark.range(1).select(F.col("id").alias("area_id"),
                                 F.from_json(F.lit(text), "array<array<struct<x:double,y:double>>>").alias("geom"))


def area_cells(framed: DataFrame) -> DataFrame:
    """``area_id, cell, cell_x, cell_y, inner``: the cells that an area covers or that its border may cross."""
    cells = framed
    for axis in ("x", "y"):
        low, high = (F.floor(F.col(f"_{axis}{end}") / F.col("cell")) for end in ("min", "max"))
        cells = cells.withColumn(f"cell_{axis}", F.explode(F.sequence(low, high)))
    border = G.edges_near_box("area_edges", "cell_x * cell", "cell_y * cell", "(cell_x + 1) * cell", "(cell_y + 1) * cell")
    middle = F.expr(G.crossing_expr("area_edges", "((cell_x + 0.5D) * cell)", "((cell_y + 0.5D) * cell)"))
    return cells.where(border | middle).select("area_id", "cell", "cell_x", "cell_y", (~border).alias("inner"))


def polygons_in_areas(polygons: DataFrame, areas: DataFrame) -> DataFrame:
    """The rows of ``polygons`` with ``area_id`` of each area that their ``geom`` lies wholly within.

    ``areas`` holds ``area_id`` and ``geom``. A point is in an area if it lies in the closed shell and not in the open
    inside of a hole. A polygon in several areas has a row for each, and one without geometry has none. Areas without
    geometry hold nothing. Two areas with the same ``area_id`` raise ValueError.
    """
    box = [c.alias(n) for c, n in zip(G.bounding_box("geom"), _BOX)]
    framed = areas.where("size(geom) > 0 AND size(geom[0]) > 0").select(
        "area_id", *box, G.polygon_edges("geom").alias("area_edges"), G.hole_points("geom").alias("area_holes"))
    side = F.greatest(F.col("_xmax") - F.col("_xmin"), F.col("_ymax") - F.col("_ymin"), F.lit(SPAN * LEAST_CELL))
    framed = framed.withColumn("cell", F.pow(F.lit(2.0), F.ceil(F.log2(side / SPAN))))
    found = framed.agg(F.count("*").alias("n"), F.count_distinct("area_id").alias("ids"), F.collect_set("cell").alias("cells"),
                       F.coalesce(F.sum(F.size("area_edges")), F.lit(0)).alias("edges")).first()
    if found["ids"] < found["n"]:
        raise ValueError("several areas have the same area_id")

    cells, shapes = area_cells(framed), framed.select("area_id", "area_edges", "area_holes")
    if found["n"] * (SPAN + 2) ** 2 * 60 <= BROADCAST_BYTES:
        cells = F.broadcast(cells)
    if found["n"] * 100 + found["edges"] * 40 <= BROADCAST_BYTES:
        shapes = F.broadcast(shapes)

    placed = polygons.where("size(geom) > 0 AND size(geom[0]) > 0").select(
        "*", F.inline(F.array(F.struct(*box, F.expr("geom[0][0]").alias("_first")))))
    placed = placed.withColumn("cell", F.explode(F.array(*[F.lit(c) for c in found["cells"] or [LEAST_CELL]])))
    for axis in ("x", "y"):
        placed = placed.withColumn(f"cell_{axis}", F.floor(F.col(f"_first.{axis}") / F.col("cell")))
    fits = F.expr("inner AND _xmin >= cell_x * cell AND _xmax <= (cell_x + 1) * cell "
                  "AND _ymin >= cell_y * cell AND _ymax <= (cell_y + 1) * cell")
    candidates = placed.join(cells, ["cell", "cell_x", "cell_y"]).join(shapes, "area_id")
    edges = candidates.withColumn("_edges", F.when(~fits, G.polygon_edges("geom")))
    within = G.polygon_within("_edges", "_first", _BOX, "area_edges", "area_holes")
    return edges.where(fits | within).select("area_id", *polygons.columns)
