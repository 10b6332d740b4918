"""Held-out accuracy of both classifiers, and texts or labels that teach nothing."""

from roofline.llm import quality_classifier as qc
from roofline.llm import toxicity as tx
from roofline.llm.labels import fold

from .corpus import odd_documents, table


def accuracy(scored, labels, label, threshold):
    both = scored.join(labels, "doc_id").select(((scored.score >= threshold).cast("int") == labels[label]).alias("ok"))
    rows = [r.ok for r in both.collect()]
    return sum(rows) / len(rows)


def test_quality_of_held_out_documents(spark):
    docs, labels = (table(spark, t, "sf0.01") for t in ("documents", "labels"))
    model = qc.quality_model(docs, labels)
    held = labels.where(fold(folds=qc.FOLDS) == qc.HELD_OUT)
    assert accuracy(qc.with_statistics(docs).withColumn("score", model.score()), held, "quality", qc.THRESHOLD) > 0.95
    assert all(0 <= r.score <= 1 for r in qc.with_statistics(odd_documents(spark)).select(model.score().alias("score")).collect())


def test_toxicity_of_held_out_documents(spark):
    docs, labels = (table(spark, t, "sf0.01") for t in ("documents", "labels"))
    model = tx.toxicity_model(docs, labels)
    held = labels.where(fold(folds=tx.FOLDS) == tx.HELD_OUT)
    assert accuracy(model.score(docs), held, "toxic", tx.THRESHOLD) > 0.93
    assert all(0 <= r.score <= 1 for r in model.score(odd_documents(spark)).collect())


def test_no_labels_give_a_constant_score(spark):
    docs, none = odd_documents(spark), table(spark, "labels").where("false")
    assert {r.score for r in tx.toxicity_model(docs, none).score(docs).collect()} == {0.5}
    assert {r.score for r in qc.with_statistics(docs).select(qc.quality_model(docs, none).score().alias("score")).collect()} == {0.5}
