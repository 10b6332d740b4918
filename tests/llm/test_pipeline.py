"""Each stage of the corpus pipeline on its own, on an empty table, and with columns named like the operators' own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from roofline.llm.decontaminate import find_benchmark
from roofline.llm.line_dedup import dedup_lines
from roofline.llm.ngram_join import similar_groups

from .corpus import LONG_LINE, table

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
CLASHING = ("stats", "n_lines", "n_dropped", "row", "n_hit", "component_id")


@pytest.fixture(scope="module")
def docs(spark):
    whole = table(spark, "documents").withColumn("n_chars", F.length("text").cast("bigint"))
    shared = F.when(F.col("doc_id") % 10 == 0, F.concat("text", F.lit(f"\n{LONG_LINE}"))).otherwise(F.col("text"))
    named = {c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in CLASHING}
    return whole.withColumn("text", shared).withColumns(named).cache()


def kept(spark, docs, stage):
    """The stage's rows by id; all columns but text and length are as they were."""
    out = stage(spark, docs, TABLES)
    assert out.columns == docs.columns
    before = {r["doc_id"]: r for r in docs.collect()}
    rows = {r["doc_id"]: r for r in out.collect()}
    for i, r in rows.items():
        assert all(r[c] == before[i][c] for c in docs.columns if c not in ("text", "n_chars"))
    return rows, before


def test_low_quality_goes(spark, docs):
    rows, before = kept(spark, docs, P.drop_low_quality)
    labels = {r["doc_id"]: r["quality"] for r in table(spark, "labels").collect()}
    right = [(i in rows) == bool(q) for i, q in labels.items() if i in before and q is not None]
    assert sum(right) > 0.9 * len(right)


def test_shared_lines_go(spark, docs):
    rows, before = kept(spark, docs, P.drop_shared_lines)
    assert set(rows) == set(before)
    assert {i: r["text"] for i, r in rows.items()} == {r["doc_id"]: r["text"] for r in dedup_lines(docs.select("doc_id", "text")).collect()}
    assert sum(LONG_LINE in (r["text"] or "") for r in rows.values()) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values() if r["text"] is not None)


def test_one_of_each_group_stays(spark, docs):
    rows, before = kept(spark, docs, P.drop_near_copies)
    groups = {r["doc_id"]: r["component_id"] for r in similar_groups(docs.select("doc_id", "text")).collect()}
    assert set(rows) == set(groups.values()) and len(rows) < len(before)


def test_benchmark_passages_go(spark, docs):
    rows, before = kept(spark, docs, P.drop_contaminated)
    found = find_benchmark(docs.select("doc_id", "text"), table(spark, "benchmark"))
    assert set(rows) == {r["doc_id"] for r in found.where("n_hit = 0").collect()} and len(rows) < len(before)


def test_tokens_and_empty_tables(spark, docs):
    out = P.to_tokens(spark, docs, TABLES)
    assert out.columns == [*docs.columns, "ids", "decoded", "n_tokens"] and out.where("n_tokens != size(ids)").isEmpty()
    for _, stage in P.STAGES[1:]:
        assert stage(spark, docs.limit(0), TABLES).count() == 0
