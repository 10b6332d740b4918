"""A table that grows by batches and can be stopped at any moment without losing or repeating one.

Each batch writes its rows to a folder of its own. Only then does the log get the keys it covers, with the folder's
name. What a stopped batch leaves behind isn't in the log, so it is never read, and its keys are taken again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.grid import broadcast_if_small
from ..session import path_exists

LOG, RECORDS = "stored-files", "records"


def not_stored(files: DataFrame, target: str) -> DataFrame:
    """The files (by ``path``) that no finished batch has covered."""
    log = f"{target}/{LOG}"
    if not path_exists(files.sparkSession, log):
        return files
    return files.join(files.sparkSession.read.parquet(log).select("path"), "path", "left_anti")


def append_part(rows: DataFrame, files: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store the rows of a batch, then log its files.

    Rows are dealt out by folder in parts of bounded size before a task sorts them. The log gets as few files as its
    size allows; they are combined after the listing is worked out, so that no task has to do all of that alone.
    """
    part = f"batch-{uuid.uuid4().hex}"
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.withColumn("part", F.lit(part)).write.partitionBy("part", *partition_by).mode("append").parquet(f"{target}/{RECORDS}")
    files.select("path", F.lit(part).alias("part")).hint("rebalance").write.mode("append").parquet(f"{target}/{LOG}")


def read_parts(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows of all finished batches, in one scan of their folders; ``schema`` names their columns and types."""
    if not path_exists(spark, f"{target}/{RECORDS}") or not path_exists(spark, f"{target}/{LOG}"):
        return spark.createDataFrame([], schema)
    finished = broadcast_if_small(spark.read.parquet(f"{target}/{LOG}").select("part").distinct())
    stored = spark.read.schema(f"{schema}, part string").parquet(f"{target}/{RECORDS}")
    return stored.join(finished, "part", "left_semi").drop("part")
