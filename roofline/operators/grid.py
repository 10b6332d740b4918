"""Grid-cell equi-joins that replace spatial predicates.

Spark has no spatial index, so a bare "box intersects box" or "point in
polygon" join would become a nested loop. Instead each box is exploded into
the grid cells it covers, points fall into exactly one cell, and the join is
an ordinary hash equi-join on the cell key followed by the exact predicate.
Cell size is a parameter: a few times the typical object size keeps the
explosion small while splitting dense areas over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Above this many rows a side is never hinted for broadcast; AQE still decides at run time.
BROADCAST_ROW_LIMIT = 200_000


def cell_of(v: Column | str, cell: float) -> Column:
    """Cell index of a coordinate (floor division by the cell size)."""
    c = F.col(v) if isinstance(v, str) else v
    return F.floor(c / F.lit(float(cell))).cast("long")


def explode_cells(df: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str, cell: float,
                  pad: float = 0.0) -> DataFrame:
    """Add ``cell_x``, ``cell_y``: one row per grid cell the (padded) closed box touches."""
    lo_x, hi_x = cell_of(F.col(xmin) - pad, cell), cell_of(F.col(xmax) + pad, cell)
    lo_y, hi_y = cell_of(F.col(ymin) - pad, cell), cell_of(F.col(ymax) + pad, cell)
    return (
        df.withColumn("cell_x", F.explode(F.sequence(lo_x, hi_x)))
        .withColumn("cell_y", F.explode(F.sequence(lo_y, hi_y)))
    )


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only for a side whose row count is checked to be small.

    Tile and sheet indexes grow with the covered area but stay in the
    thousands for a whole country; anything larger goes through a normal
    shuffle join (and AQE may still broadcast it if it turns out small).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, keys: list[str], min_partitions: int | None = None) -> DataFrame:
    """Hash-repartition, on ``keys``, a frame that has fewer partitions than the cluster has cores.

    Per-row geometry (centroids, edges, cell explosion, point tests) is
    CPU-heavy; a table stored as one large row group would otherwise be
    processed by a single task. Inputs that already arrive in many splits
    are left alone, so at scale this adds no shuffle. Hashing real columns
    (rather than round-robin) needs no sort before the exchange.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target, *keys) if df.rdd.getNumPartitions() < target else df


def box_pairs(left: DataFrame, right: DataFrame, key_l: str, key_r: str, cell: float,
              predicate: Column, out_l: str = "left_key", out_r: str = "right_key") -> DataFrame:
    """Distinct ``(out_l, out_r)`` key pairs of boxes meeting ``predicate``, via grid cells.

    Both sides carry ``xmin, ymin, xmax, ymax``; the predicate refers to them
    through the aliases ``l`` and ``r``. Pairs sharing several cells are kept once.
    """
    lc = explode_cells(left, "xmin", "ymin", "xmax", "ymax", cell).alias("l")
    rc = explode_cells(right, "xmin", "ymin", "xmax", "ymax", cell).alias("r")
    joined = lc.join(rc, (F.col("l.cell_x") == F.col("r.cell_x")) & (F.col("l.cell_y") == F.col("r.cell_y")))
    return (joined.where(predicate)
            .select(F.col(f"l.{key_l}").alias(out_l), F.col(f"r.{key_r}").alias(out_r))
            .dropDuplicates([out_l, out_r]))


def boxes_touch(l: str = "l", r: str = "r") -> Column:
    """Closed boxes share a boundary point while their interiors do not overlap."""
    closed = boxes_intersect(l, r)
    interior = ((F.col(f"{l}.xmin") < F.col(f"{r}.xmax")) & (F.col(f"{r}.xmin") < F.col(f"{l}.xmax"))
                & (F.col(f"{l}.ymin") < F.col(f"{r}.ymax")) & (F.col(f"{r}.ymin") < F.col(f"{l}.ymax")))
    return closed & ~interior


def boxes_intersect(l: str = "l", r: str = "r") -> Column:
    """Closed boxes share at least one point (touching included)."""
    return ((F.col(f"{l}.xmin") <= F.col(f"{r}.xmax")) & (F.col(f"{r}.xmin") <= F.col(f"{l}.xmax"))
            & (F.col(f"{l}.ymin") <= F.col(f"{r}.ymax")) & (F.col(f"{r}.ymin") <= F.col(f"{l}.ymax")))
