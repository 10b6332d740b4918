"""Incremental ingestion of newly arrived survey files with Structured Streaming.

The file listing is read as a stream (each batch takes one or more listing
files). Every batch keeps the point files it has not stored before (by
path), attaches tile and generation from the file name, and appends their
records to the point store partitioned by generation and tile. Progress is
checkpointed, and a file counts as stored only once all its records are, so a
batch replayed after a crash neither loses nor repeats a record. Files that
can't be read whole go to a table of rejected files with the reason, and are
tried again whenever a later listing has them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.catalog import SurveyDir, scan_file_catalog
from ..operators.grid import broadcast_if_small
from ..session import path_exists, store
from .parts import LOG, append_part, not_stored, read_parts

#: Point files of the job: the newer survey's tiles and the older survey's merged tiles.
POINT_FILE_DIRS = (
    SurveyDir(3, "/data/survey3/laz", "C_{tile}.LAZ"),
    SurveyDir(2, "/data/survey2/merged", "{tile}.laz"),
)

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("header", T.BinaryType()),
])

#: Folder of the store that lists the files that weren't readable.
REJECTED = "rejected-files"

#: What gives the records of a frame of files, alone or with ``path, reason`` of the files it can't read whole.
RecordReader = Callable[[DataFrame], DataFrame | tuple[DataFrame, DataFrame]]

RECORD_SCHEMA = ("path string, tile_id string, survey_version int, x double, y double, z double, intensity int, "
                 "return_number tinyint, number_of_returns tinyint, classification tinyint, gps_time double")
RECORD_COLUMNS = tuple(c.split()[0] for c in RECORD_SCHEMA.split(", "))


def point_files_of(listing: DataFrame, dirs: tuple[SurveyDir, ...] = POINT_FILE_DIRS) -> DataFrame:
    """``path, tile_id, survey_version`` of listed point files (generation from the directory's rank)."""
    return scan_file_catalog(listing, dirs).select(
        "path", "tile_id", F.col("priority").cast("int").alias("survey_version"))


def records_from_table(points: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Records of the given files taken from a table of all records (joined by path)."""
    def read(files: DataFrame) -> DataFrame:
        return points.join(broadcast_if_small(files.select("path")), "path")
    return read


def records_from_las(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the given uncompressed LAS files, and ``path, reason`` of those that can't be read whole."""
    from ..sources.files import POINT_SCHEMA, list_survey_files, read_las_points, rejected_files

    spark = files.sparkSession
    folders = files.select(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).distinct().collect()  # survey directories
    if not folders:
        return spark.createDataFrame([], POINT_SCHEMA), spark.createDataFrame([], "path string, reason string")
    # stored, so that a file still growing is either read or rejected, by one and the same size
    listing = store(list_survey_files(spark, sorted(r["folder"] for r in folders)).join(files.select("path"), "path", "left_semi"), "new-files")
    missing = files.join(listing, "path", "left_anti").select("path", F.lit("not found").alias("reason"))
    return read_las_points(listing), rejected_files(listing).unionByName(missing)


def _store_batch(read_records: RecordReader, target: str, dirs: tuple[SurveyDir, ...]):
    def store_new(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        listed = point_files_of(batch, dirs).dropDuplicates(["path"]).cache()
        try:
            _append_new(spark, listed, read_records, target)
        finally:
            listed.unpersist()
    return store_new


def _append_new(spark: SparkSession, files: DataFrame, read_records: RecordReader, target: str) -> None:
    """Store the records of the listed files that no finished batch has stored.

    Rejected files never get into the log, so they are tried again.
    """
    files = not_stored(files, target)
    found = read_records(files)
    records, rejected = found if isinstance(found, tuple) else (found, None)
    if rejected is not None:
        rejected.withColumn("rejected_at", F.current_timestamp()).write.mode("append").parquet(f"{target}/{REJECTED}")
        files = files.join(rejected, "path", "left_anti")
    records = records.join(broadcast_if_small(files), "path").select(*RECORD_COLUMNS)
    append_part(records, files, target, ("survey_version", "tile_id"))


def ingest_new_points(spark: SparkSession, listing_dir: str, points: DataFrame | RecordReader,
                      target: str, checkpoint: str, files_per_batch: int | None = None,
                      dirs: tuple[SurveyDir, ...] = POINT_FILE_DIRS) -> None:
    """Run the ingestion stream over everything available now, then stop.

    ``points`` is either a table of all records (with their ``path``) or a
    function returning the records of a frame of new files, such as
    :func:`records_from_las`, which reads only the points of the batch's files
    and names those it can't read (see :func:`read_rejected_files`).
    ``dirs`` name the point-file directories; their rank is the generation.

    A batch takes ``files_per_batch`` listing files. Unless it is given, a
    table is read for all of them at once, since every batch scans the whole
    table; a function gets one at a time, so that a stopped run repeats little.
    """
    from_table = isinstance(points, DataFrame)
    read_records = records_from_table(points) if from_table else points
    listings = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_batch or not from_table:
        listings = listings.option("maxFilesPerTrigger", files_per_batch or 1)
    query = (listings.parquet(listing_dir).writeStream.foreachBatch(_store_batch(read_records, target, dirs))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_point_store(spark: SparkSession, target: str) -> DataFrame:
    """The records of all finished batches; a filter on tile or generation reads only their folders."""
    return read_parts(spark, target, RECORD_SCHEMA).select(*RECORD_COLUMNS)


def read_rejected_files(spark: SparkSession, target: str) -> DataFrame:
    """``path, reason, rejected_at`` of the files that could not be read when last listed and aren't stored since."""
    if not path_exists(spark, f"{target}/{REJECTED}"):
        return spark.createDataFrame([], "path string, reason string, rejected_at timestamp")
    last = spark.read.parquet(f"{target}/{REJECTED}").groupBy("path").agg(
        F.max_by("reason", "rejected_at").alias("reason"), F.max("rejected_at").alias("rejected_at"))
    log = f"{target}/{LOG}"
    return last.join(spark.read.parquet(log), "path", "left_anti") if path_exists(spark, log) else last

