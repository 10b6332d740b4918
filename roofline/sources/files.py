"""Survey files on a shared file system: listing, header bytes and uncompressed LAS points.

The listing uses Spark's ``binaryFile`` source without its ``content``
column, so no file is read to list it; the first header bytes are then read
by the executors, one small read per file. Point records of uncompressed LAS
files (point formats 0 to 3) are read in record ranges: every file is split
into chunks of ``chunk_records`` records, and the chunks are spread over the
cluster, so one large file is read by many tasks. Paths must be visible to
every executor at the same location (a shared POSIX mount).

No GIS tool has opened files written by this module's tests; the layout
follows the published LAS 1.2 header and point record formats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of each file's header kept in the listing (a LAS 1.2 public header is 227 bytes).
HEADER_BYTES = 227

POINT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("intensity", T.IntegerType()),
    T.StructField("return_number", T.ByteType()),
    T.StructField("number_of_returns", T.ByteType()),
    T.StructField("classification", T.ByteType()),
    T.StructField("gps_time", T.DoubleType()),
])


def local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def _read_head(path: str, n: int) -> bytes | None:
    try:
        with open(local_path(path), "rb") as fh:
            return fh.read(n)
    except OSError:
        return None


def list_survey_files(spark: SparkSession, directories: list[str], header_bytes: int = HEADER_BYTES) -> DataFrame:
    """``path, size_bytes, modified_at, header``: the files directly in each directory, with their first bytes."""

    @F.pandas_udf("binary")
    def head(paths: pd.Series) -> pd.Series:
        return pd.Series([_read_head(p, header_bytes) for p in paths])

    listed = spark.read.format("binaryFile").load(directories).select(
        F.regexp_replace("path", "^file:", "").alias("path"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"))
    return listed.withColumn("header", head("path"))


def _u(col: str, offset: int, width: int):
    v = F.lit(0).cast("long")
    for i in range(width):
        v = v + F.conv(F.hex(F.substring(F.col(col), offset + i + 1, 1)), 16, 10).cast("long") * F.lit(1 << (8 * i))
    return v


def las_layouts(files: DataFrame) -> DataFrame:
    """Point layout of each LAS file from its header: offset, format, record length, count, scales and offsets.

    ``scale_offset`` goes on with the greatest and least x, y and z if the header was listed to its end.
    """

    @F.pandas_udf("array<double>")
    def doubles(headers: pd.Series) -> pd.Series:
        out = []
        for h in headers:
            if h is None or len(h) < 179:
                out.append(None)
            else:
                out.append(np.frombuffer(bytes(h)[131:227 if len(h) >= 227 else 179], dtype="<f8").tolist())
        return pd.Series(out)

    signed = F.substring(F.col("header"), 1, 4) == F.lit(bytearray(b"LASF"))
    ok = signed & (F.octet_length("header") >= 179)
    d = doubles("header")
    return files.where(ok).select(
        "path",
        _u("header", 96, 4).alias("data_offset"),
        _u("header", 104, 1).alias("point_format"),
        _u("header", 105, 2).alias("record_length"),
        _u("header", 107, 4).alias("point_count"),
        d.alias("scale_offset"),
    )


def _parse_chunk(path: str, data_offset: int, fmt: int, reclen: int, start: int, n: int, so: list) -> pd.DataFrame:
    with open(local_path(path), "rb") as fh:
        fh.seek(data_offset + start * reclen)
        raw = fh.read(n * reclen)
    n = len(raw) // reclen
    buf = np.frombuffer(raw[: n * reclen], dtype=np.uint8).reshape(n, reclen)
    xyz = buf[:, 0:12].copy().view("<i4").reshape(n, 3).astype(np.float64)
    flags = buf[:, 14]
    gps = buf[:, 20:28].copy().view("<f8").reshape(n) if fmt in (1, 3) else pd.Series([None] * n, dtype=object)
    return pd.DataFrame({
        "path": path,
        "x": xyz[:, 0] * so[0] + so[3],
        "y": xyz[:, 1] * so[1] + so[4],
        "z": xyz[:, 2] * so[2] + so[5],
        "intensity": buf[:, 12:14].copy().view("<u2").reshape(n).astype(np.int32),
        "return_number": (flags & 0x07).astype(np.int8),
        "number_of_returns": ((flags >> 3) & 0x07).astype(np.int8),
        "classification": (buf[:, 15] & 0x1F).astype(np.int8),
        "gps_time": gps,
    })


def rejected_files(files: DataFrame) -> DataFrame:
    """``path, reason``: listed files that :func:`read_las_points` can't read or would read only in part."""
    known = las_layouts(files).join(files.select("path", "size_bytes"), "path")
    reason = (F.when(F.col("point_format") >= 128, "compressed").when(F.col("point_format") > 3, "newer point format")
              .when(F.col("point_count") == 0, "no points")
              .when(F.col("data_offset") + F.col("record_length") * F.col("point_count") > F.col("size_bytes"), "ends early"))
    bad = known.select("path", reason.alias("reason")).where("reason IS NOT NULL")
    return bad.unionByName(files.join(known, "path", "left_anti").select("path", F.lit("no LAS header").alias("reason")))


def _may_meet(box: tuple[float, float, float, float]) -> F.Column:
    """The bounds in the file's header, widened by one coordinate step for rounding, meet the box or aren't known."""
    part = lambda i: F.get("scale_offset", F.lit(i))
    xmin, ymin, xmax, ymax = box
    misses = ((part(6) + part(0) < xmin) | (part(7) - part(0) > xmax) | (part(8) + part(1) < ymin) | (part(9) - part(1) > ymax))
    return ~F.coalesce(misses, F.lit(False))


def read_las_points(files: DataFrame, chunk_records: int = 1_000_000,
                    box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Point records of uncompressed LAS files (formats 0-3), read in parallel record ranges.

    ``files`` comes from :func:`list_survey_files`. Files in :func:`rejected_files`
    give no records; check that list before a run. Coordinates are scaled by the header's scale factors and offsets.
    With a ``box`` (xmin, ymin, xmax, ymax), only records in or on it come back, and files whose header bounds miss it
    aren't opened.
    """
    layout = las_layouts(files).join(rejected_files(files), "path", "left_anti")
    if box is not None:
        layout = layout.where(_may_meet(box))
    chunks = layout.withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("point_count") - 1, F.lit(0)).cast("long"),
        F.lit(int(chunk_records)).cast("long")))).where(F.col("point_count") > 0)
    chunks = chunks.withColumn("n", F.least(F.lit(int(chunk_records)).cast("long"), F.col("point_count") - F.col("start")))
    chunks = chunks.repartition(max(1, chunks.sparkSession.sparkContext.defaultParallelism), "path", "start")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                yield _parse_chunk(r.path, int(r.data_offset), int(r.point_format), int(r.record_length),
                                   int(r.start), int(r.n), list(r.scale_offset))

    points = chunks.mapInPandas(parse, POINT_SCHEMA)
    return points if box is None else points.where(F.col("x").between(box[0], box[2]) & F.col("y").between(box[1], box[3]))
