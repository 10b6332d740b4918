"""Session helpers: a tuned SparkSession, table loading and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

#: Tables of the building-height job, as stored one Parquet file or folder each.
TABLES = (
    "footprint_tiles",
    "survey_tiles",
    "footprints",
    "points",
    "point_files",
    "raster_blocks",
    "load_log",
    "quality_history",
)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "roofline") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins at run time (small sides become broadcasts, skewed
    partitions are split) and the session time zone is UTC so survey dates and
    construction dates compare the same way everywhere.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # the point-in-polygon stages are CPU-bound on little data: keep small partitions apart
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the job from ``tables_dir`` (``{name}.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and job outputs.

    The cluster names it in ``spark.checkpoint.dir``; every executor and the
    driver can read it. Only a local-mode session without that setting gets a
    fresh folder of its own, which is then also set as the checkpoint folder.
    """
    path = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if path:
        return path.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roofline-"))
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of one job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def store_at(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Like :func:`store`, also returning the folder written (so the run can remove it when done)."""
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (through Hadoop's file system, so shared storage works too)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_tiled(spark: SparkSession, path: str, column: str = "tile_id") -> DataFrame:
    """Read a table stored in one folder per tile; tile names stay text, also if they are all digits."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(StructType([StructField(f.name, StringType() if f.name == column else f.dataType) for f in found])).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever storage Spark reads it from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and return it read back.

    This cuts the lineage like ``checkpoint()``, but computes the rows only
    once (an eager checkpoint computes them for the count and again for the
    write) and stores them compressed with their schema.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
