"""Exact ranks and quantiles of large groups without holding a group in one task.

Spark's exact ``percentile`` merges a map of every distinct value of a group
in one task, which fails once a group is a large share of the data. Here the
rows are range-partitioned by (group, value) and sorted, each partition
counts its rows per group, a small table of those counts gives every
partition its offset within each group, and a row's rank is its offset plus
its position. A quantile then needs only the two rows at the ranks around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import store
from .grid import broadcast_if_small


def with_group_ranks(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Add ``_rank`` (1-based, ascending ``value_col`` within the group) and ``_n`` (group size).

    Rows with a NULL value are dropped. Equal values get distinct
    consecutive ranks in some order, which no quantile depends on.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.where(F.col(value_col).isNotNull())
    # stored once: a second sort could place equal values, or range bounds, differently
    s = store(keyed.repartitionByRange(parts, *group_cols, value_col)
              .sortWithinPartitions(*group_cols, value_col)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()), "ranked-rows")
    counts = s.groupBy("_pid", *group_cols).agg(F.count("*").alias("_c"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_c").over(whole))
               .select("_pid", *group_cols, "_off", "_first", "_n"))
    # one row per (partition, group): bounded by the shuffle partitions times the groups
    o = broadcast_if_small(offsets.select(*[F.col(c).alias(f"_o_{c}") for c in offsets.columns]))
    cond = F.col("_pid") == F.col("_o__pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = s.join(o, cond)
    return (joined.withColumn("_rank", F.col("_o__off") + F.col("_mono") - F.col("_o__first") + 1)
            .withColumn("_n", F.col("_o__n"))
            .drop("_pid", "_mono", *[f"_o_{c}" for c in offsets.columns]))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles per group: position ``(n - 1) * q`` between neighbouring values.

    Returns ``group_cols``, ``n`` and one column per entry of ``quantiles``.
    """
    ranked = with_group_ranks(df, group_cols, value_col)
    needed = None
    for q in quantiles.values():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(pos) + 1
        hit = (F.col("_rank") == lo) | (F.col("_rank") == lo + 1)
        needed = hit if needed is None else needed | hit
    few = ranked.where(needed)
    aggs = [F.max("_n").alias("n")]
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(pos) + 1
        aggs.append(F.max(F.when(F.col("_rank") == lo, F.col(value_col))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_rank") == lo + 1, F.col(value_col))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_f"))
    agg = few.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols] + [F.col("n").cast("long")]
    for name in quantiles:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return agg.select(*cols)
