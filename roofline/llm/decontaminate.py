"""Find benchmark passages in documents by a multi-pattern search over words.

Patterns are windows of benchmark words. As in the method of Wu and Manber, a table says for each block of two
words how far the search may jump without missing a pattern, so most document words are never looked up. Where
it may not jump, buckets by the last and the first block select the few patterns that are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import read_table, store

#: Runs of digits, letters and non-ASCII characters, in lower-cased UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
#: Benchmark characters whose patterns are held in memory at once; a larger benchmark is searched in parts.
PART_CHARS = 4_000_000
FOUND = "struct<n_words:bigint, spans:array<struct<a:int, b:int>>, items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text; only A-Z are lower-cased."""
    return WORD.findall((text or "").encode().lower())


class Patterns:
    """The shift table and the buckets of all patterns of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]]] = {}

    def add(self, words: tuple[bytes, ...], item: str | None) -> None:
        b = self.block
        for end in range(b, self.length + 1):
            block, left = words[end - b:end], self.length - end
            self.shift[block] = min(left, self.shift.get(block, left))
        bucket = self.buckets.setdefault(words[-b:], {}).setdefault(words[:b], defaultdict(set))
        bucket[words].update(() if item is None else (item,))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Word span and items of every occurrence, from left to right."""
        n, size, b, shift = len(words), self.length, self.block, self.shift
        far, end = size - b + 1, size
        while end <= n:
            block = tuple(words[end - b:end])
            if jump := shift.get(block, far):
                end += jump
                continue
            start = end - size
            if same_ends := self.buckets[block].get(tuple(words[start:start + b])):
                if (items := same_ends.get(tuple(words[start:end]))) is not None:
                    yield start, end, items
            end += 1


def compile_patterns(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> list[Patterns]:
    """Search tables for (item id, text) pairs: one for whole windows, and one for each length of shorter items."""
    tables: dict[int, Patterns] = {}
    for item, text in items:
        words = words_of(text)
        if size := min(window, len(words)):
            table = tables.setdefault(size, Patterns(size))
            for k in range(len(words) - size + 1):
                table.add(tuple(words[k:k + size]), item)
    return list(tables.values())


def _search(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """``docs`` with the column ``_found`` for one part of the benchmark."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = compile_patterns(shared.value, window)
        for texts in batches:
            rows = []
            for text in texts:
                words, spans, names = words_of(text.as_py()), [], set()
                for table in tables:
                    for a, b, items in table.search(words):
                        names |= items
                        if spans and spans[-1]["a"] <= a <= spans[-1]["b"]:
                            spans[-1]["b"] = max(b, spans[-1]["b"])
                        else:
                            spans.append({"a": a, "b": b})
                rows.append({"n_words": len(words), "spans": spans, "items": list(names)})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))), ("items", pa.list_(pa.string()))]))

    return docs.withColumn("_found", found("text"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_chars: int = PART_CHARS) -> DataFrame:
    """Add to each document ``n_words``, ``n_hit`` (words inside benchmark windows) and ``items`` (sorted ids).

    ``benchmark`` has ``item_id`` and ``text``. An item with fewer words than ``window`` is searched as a whole;
    one without words, or null, is never found. Items may repeat; an item without an id hits but is not listed.
    Null and empty documents have no words. Columns of ``docs`` with the new names are replaced. A benchmark of
    more than ``part_chars`` characters is searched in parts of about that size, one after another.
    """
    listed = benchmark.select(F.col("item_id").cast("string"), "text")
    total = listed.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // part_chars) or 1
    part = lambda k: [tuple(r) for r in listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()]
    if parts == 1:
        both = _search(docs, part(0), window)
    else:
        # every part is searched over all documents; only rows with hits are kept and merged by document and text
        key = [F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text")]
        hits = [store(_search(docs.select("doc_id", "text"), part(k), window).where(F.size("_found.items") + F.size("_found.spans") > 0)
                      .select(*key, "_found").distinct(), "benchmark-hits") for k in range(parts)]
        merged = hits[0]
        for h in hits[1:]:
            merged = merged.unionByName(h)
        merged = merged.groupBy("_doc", "_text").agg(
            F.flatten(F.collect_list("_found.spans")).alias("_spans"), F.flatten(F.collect_list("_found.items")).alias("_items"))
        own = _search(docs, [], window)
        both = own.join(merged, own["doc_id"].eqNullSafe(merged["_doc"]) & F.xxhash64(own["text"]).eqNullSafe(merged["_text"]), "left")
        both = both.withColumn("_found", F.struct(F.col("_found.n_words"), F.coalesce("_spans", "_found.spans").alias("spans"),
                                                  F.coalesce("_items", "_found.items").alias("items"))).drop("_doc", "_text", "_spans", "_items")
    hit = F.aggregate(F.array_sort("_found.spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
                      lambda s, x: F.struct(F.greatest(s["end"], x["b"]).alias("end"),
                                            (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["end"], x["a"]))).alias("n")))["n"]
    return (both.withColumn("n_words", F.col("_found.n_words")).withColumn("n_hit", hit)
            .withColumn("items", F.array_sort(F.array_distinct("_found.items"))).drop("_found"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
