"""Line deduplication against levelled sorted runs of line hashes.

A store keeps what earlier batches contained as sorted runs: per line key the number of documents and the
largest document id that hold it. A new batch adds one small run. When a level has ``fanout`` runs they are
merged into one run of the next level, so each key is rewritten only a logarithmic number of times. After the
last batch, the keys that enough documents share are joined with the lines of all batches: a line stays in the
largest document id that holds it, which no earlier batch can know. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.operators.grid import broadcast_if_small
from roofline.session import fresh_dir, read_table, store

MIN_CHARS = 20
MIN_DOCS = 3
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The text by which lines are compared: blanks stripped at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _hash(key: Column) -> Column:
    """128 bits of a key, so that distinct lines of a very large corpus don't meet."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``key`` for every distinct line key of a row with at least ``min_chars`` code points."""
    keys = F.filter(F.transform(_lines(), line_key), lambda k: F.length(k) >= min_chars)
    return docs.select("doc_id", F.explode(F.array_distinct(F.transform(keys, _hash))).alias("key"))


class LineRuns:
    """Levelled sorted runs of line hashes below one shared folder.

    ``add`` takes the :func:`line_hashes` of a batch. Each document must come in one batch only; rows that
    repeat a document id within a batch count as one document.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.root = fresh_dir(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.root}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, hashes: DataFrame) -> None:
        """Store a batch as a run of level 0, then merge every level that is full."""
        self._write(hashes.distinct().groupBy("key").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def keys(self) -> DataFrame:
        """Every stored key once: ``key``, ``n_docs``, ``last_doc``."""
        return self._merged([p for level in self.levels for p in level])


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = 5,
                fanout: int = 4) -> DataFrame:
    """Drop lines that many documents share, except in the largest ``doc_id`` that holds them.

    A line goes if its key (:func:`line_key`) has at least ``min_chars`` code points, is in at least
    ``min_docs`` documents, and a larger document id holds it too. Returns all columns of ``docs`` with the
    new ``text``, plus ``n_lines`` and ``n_dropped``; columns of ``docs`` with these two names are replaced.

    Null and empty texts are one empty line and stay (null becomes empty). Rows with the same ``doc_id`` are
    one document. Rows without a ``doc_id`` are never changed and don't count. An empty table stays empty.
    """
    spark = docs.sparkSession
    hashes = store(line_hashes(docs.where("doc_id IS NOT NULL"), min_chars), "line-hashes")
    runs = LineRuns(spark, fanout)
    # consecutive id ranges stand for batches that arrive one after another; together they hold every row
    cuts = sorted(set(hashes.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)))
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = hashes
        if low is not None:
            part = part.where(F.col("doc_id") > int(low))
        if high is not None:
            part = part.where(F.col("doc_id") <= int(high))
        runs.add(part)
    shared = store(runs.keys().where(F.col("n_docs") >= min_docs), "shared-lines")
    drops = (hashes.join(broadcast_if_small(shared), "key").where(F.col("doc_id") != F.col("last_doc"))
             .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias("_drop")))
    kept = F.filter(_lines(), lambda s: ~F.coalesce(F.array_contains(F.col("_drop"), _hash(line_key(s))), F.lit(False)))
    lined = docs.join(broadcast_if_small(store(drops, "line-drops")), F.col("doc_id") == F.col("_doc"), "left")
    lined = lined.withColumn("_kept", F.when(F.col("_drop").isNull(), _lines()).otherwise(kept))
    return (lined.withColumn("n_lines", F.size(_lines()).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn("text", F.array_join("_kept", "\n")).drop("_doc", "_drop", "_kept"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of the remaining text for the whole ``documents`` table."""
    out = dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
