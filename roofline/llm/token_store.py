"""Token ids in ORC files that training jobs can read by document or by stripe.

Documents are stored in ascending ``doc_id`` order. ORC packs the ids with its integer run-length encoding; its
row indexes and the Bloom filter on ``doc_id`` let a reader skip stripes and row groups, and its stripes can be
read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from roofline.session import fresh_dir, read_table

from .bpe import id_lists, id_slices
from .pieces import TextCoder, read_vocabulary, vocabulary_path

END_ID = 1
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


class LibraryCoder(TextCoder):
    """Encodes pieces by the ``tokenizers`` library.

    Pieces are normalised and split already, so the library's model encodes them without its earlier steps.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__(vocabulary)
        self.model = Tokenizer.from_str(vocabulary.decode()).model

    def piece_ids(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word)]


@lru_cache(maxsize=1)
def library_coder(vocabulary: bytes) -> LibraryCoder:
    """One per Python worker, whatever the number of its tasks."""
    return LibraryCoder(vocabulary)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write ``doc_id`` and ``ids`` to ORC files below ``path``.

    Files and rows ascend by ``doc_id`` (rows without one come first). A null or empty text is stored as the
    end id alone, repeated rows are all stored, and further columns are left out. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = library_coder(shared.value)
        for texts in batches:
            yield id_lists([np.append(coder.encode(t.as_py()), np.int32(end_id)) for t in texts])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", ids_of("text").alias("ids")).write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows, or those of a few documents, for which ORC reads only the stripes that may hold them."""
    rows = spark.read.schema("doc_id bigint, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    return pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in id_slices(lists)], pa.int64())


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored row: ``doc_id``, ``start`` (ids of all rows before it), ``n_tokens`` and ``ids_crc32``.

    Running totals are taken within each file; the few file totals give each file its own start.
    """
    rows = read_tokens(spark, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "block", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    # one row per file; each was written from a range of ids of its own
    files = read_tokens(spark, path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.sum(F.size("ids")).alias("n"), F.count_if(F.col("doc_id").isNull()).alias("unnamed"), F.min("doc_id").alias("first"))
    offsets = files.select("file", F.coalesce(F.sum("n").over(
        Window.orderBy(F.col("unnamed").desc(), "first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    return placed.join(offsets, "file").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, tables_dir: str, path: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token ids (to a fresh shared folder by default) and index the files."""
    path = path or fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, vocabulary_path(tokenizers))
    return token_index(spark, path)
