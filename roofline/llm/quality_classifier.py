"""Document quality by a sparse ensemble of rules.

Shallow trees are grown on text statistics. Every path from a root to a node is a rule, a conjunction of
thresholds. A lasso logistic regression gives most rules the weight 0, and the rest is compiled into one Spark
column expression, so scoring needs neither the trees nor Spark ML.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import read_table, store

from .labels import fold, training_rows

FOLDS, HELD_OUT = 4, 2
TRAINING_ROWS = 20_000
THRESHOLD = 0.7
TREES, DEPTH, LASSO = 12, 3, 0.0003

STATISTICS = (
    "n_words", "word_length", "upper_share", "digit_share", "symbol_share", "bar_share", "mark_share", "other_share",
    "distinct_share", "top_word_share", "repeat_next_share", "dup_line_share", "line_words", "packed_share",
)


def _byte_class(chars: str) -> np.ndarray:
    table = np.zeros(256)
    table[list(chars.encode())] = 1
    return table


UPPER = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _byte_class("0123456789")
SYMBOL = _byte_class("#*$%&<>@^~_=+{}[]\\/")
BAR = _byte_class("|")
MARK = _byte_class("!?;:")
HIGH = np.where(np.arange(256) >= 128, 1.0, 0.0)


def statistics_of(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text; all 0 if it has no words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, counts = len(words), Counter(words)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = max(1, sum(map(len, words)))
    lines = [x for x in data.split(b"\n") if x.strip()]
    share = lambda table: float(seen @ table) / letters
    return (
        float(n), letters / n, share(UPPER), share(DIGIT), share(SYMBOL), share(BAR), share(MARK), share(HIGH),
        len(counts) / n ** 0.8, max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), n / len(lines), len(zlib.compress(data, 1)) / len(data),
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``stats``, a struct of ``STATISTICS``."""

    @F.arrow_udf("struct<" + ", ".join(f"{s}:double" for s in STATISTICS) + ">")
    def stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([statistics_of(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], list(STATISTICS))

    return docs.withColumn("stats", stats(text))


Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def tree_rules(debug: str) -> set[tuple[Condition, ...]]:
    """The conjunctions that lead to the nodes of trees, read from Spark's printed form of a forest."""
    rules, path = set(), []
    for line in debug.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth, name, op, value = len(m[1]), STATISTICS[int(m[2])], m[3], float(m[4])
            path = [p for p in path if p[0] < depth] + [(depth, (name, op, value))]
            rules.add(tuple(sorted({c for _, c in path})))
        elif re.match(r" *Tree \d+", line):
            path = []
    return rules


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` compiles them into a column over ``stats``."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether all conditions of a rule hold for ``stats``."""
    out = F.lit(True)
    for name, op, value in rule:
        column = F.col(f"stats.{name}")
        out = out & (column <= value if op == "<=" else column > value)
    return out


def fit_rules(train: DataFrame, trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO) -> RuleModel:
    """Fit the ensemble on ``stats`` and ``label``. With one class only, or no rows, the score is constant."""
    seen = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    n, good = sum(seen.values()), seen.get(1.0, 0)
    if len(seen) < 2:
        return RuleModel(float(np.log((good + 0.5) / (n - good + 0.5))), ())
    vectors = VectorAssembler(inputCols=[f"stats.{s}" for s in STATISTICS], outputCol="v").transform(train).select("v", "label", "stats")
    forest = RandomForestClassifier(featuresCol="v", labelCol="label", numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleModel(float(np.log(good / (n - good))), ())
    flags = train.select("label", *[holds(r).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    data = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="v").transform(flags)
    fitted = LogisticRegression(featuresCol="v", labelCol="label", elasticNetParam=1.0, regParam=lasso, standardization=False,
                                maxIter=60).fit(data)
    return RuleModel(float(fitted.intercept), tuple((float(w), r) for w, r in zip(fitted.coefficients.toArray(), rules) if w))


def quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> RuleModel:
    """Learn ``labels.quality`` from at most ``most`` labelled rows outside the held-out fold."""
    rows = training_rows(docs, labels, "quality", FOLDS, HELD_OUT, most)
    return fit_rules(store(with_statistics(rows).select("label", "stats"), "quality-training"))


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = with_statistics(docs).withColumn("score", model.score())
    return scored.select("doc_id", (fold(folds=FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
