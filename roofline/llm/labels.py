"""Training rows: labelled documents outside a held-out fold, bounded in number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.operators.grid import broadcast_if_small


def fold(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of labelled documents outside the held-out fold.

    At most ``most`` rows, those whose hashed ids come first, so that the choice is the same in every run. Rows
    without an id or a label are left out; a null text is an empty one.
    """
    known = (labels.where(F.col(label).isNotNull() & (fold(folds=folds) != held_out)).groupBy("doc_id")
             .agg(F.max(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(broadcast_if_small(known), "doc_id")
