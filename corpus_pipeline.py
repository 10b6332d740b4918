"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` names the steps in order. Each takes all documents that the step before it kept and returns what it
keeps, with the columns of ``documents``; the last one adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.llm.bpe import encode
from roofline.llm.decontaminate import find_benchmark
from roofline.llm.line_dedup import dedup_lines
from roofline.llm.ngram_join import similar_groups
from roofline.llm.pieces import vocabulary_path
from roofline.llm.quality_classifier import quality_model, with_statistics
from roofline.operators.grid import broadcast_if_small
from roofline.session import fresh_dir, read_table, store

#: A document goes if the classifier finds low quality likelier than high quality.
LEAST_QUALITY = 0.5


def packed(docs: DataFrame) -> DataFrame:
    """The id and text of each document, and its other columns in one, so that no operator's column replaces them."""
    return docs.select("doc_id", "text", F.struct(F.lit(1).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("row"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[c if c in ("doc_id", "text") else F.col("row").getField(c).alias(c) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier does not reject; empty texts are scored like any other."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return unpacked(with_statistics(packed(docs)).where(model.score() >= LEAST_QUALITY), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them; every document stays, maybe with less text."""
    out = unpacked(dedup_lines(packed(docs)), docs.columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near copies, and everything that has no words or no id."""
    copies = similar_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(broadcast_if_small(store(copies, "near-copies"), 1_000_000), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without any benchmark window."""
    return unpacked(find_benchmark(packed(docs), read_table(spark, sf_dir, "benchmark")).where("n_hit = 0"), docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``decoded``, the text as the tokens spell it; columns of these names are replaced."""
    return encode(docs, vocabulary_path(), decoded="decoded").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-copy join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to a fresh shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
