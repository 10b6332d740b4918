"""Toxicity by weak supervision.

Word beginnings that stand out in toxic training texts are dealt into many lexicon voters, joined by a few
pattern voters. A generative model estimates how often each voter speaks up in toxic and in clean texts, and how
voters go together beyond that, without looking at labels. Its posteriors then train a linear classifier over
the single word beginnings, which scores every document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import read_table, store

from .labels import fold, training_rows

FOLDS, HELD_OUT = 5, 0
TRAINING_ROWS = 20_000
THRESHOLD = 0.5
WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6, 7)
VOTERS = 24
STEMS = 400
#: Evidence (log-likelihood ratio) that a word beginning needs; chance alone reaches it about once in a million tries.
EVIDENCE = 24.0


def words_of(text: str | None) -> set[str]:
    """The different words of a text, in lower case."""
    return set(WORD.findall((text or "").lower()))


def stems_of(words: set[str]) -> set[str]:
    """Whole words (ending in a blank) and word beginnings."""
    words = {w for w in words if len(w) >= PREFIXES[0]}
    return {f"{w} " for w in words} | {w[:k] for w in words for k in PREFIXES if len(w) >= k}


class ListedStems:
    """Finds listed stems in texts; words that begin like none of them are passed over."""

    def __init__(self, listed: Iterable[str]):
        self.listed = frozenset(listed)
        self.begins = {s[:PREFIXES[0]] for s in self.listed}

    def of(self, text: str | None) -> list[str]:
        """The listed stems of a text, sorted."""
        return sorted(stems_of({w for w in words_of(text) if w[:PREFIXES[0]] in self.begins}) & self.listed)


def stem_table(train: DataFrame) -> DataFrame:
    """Per stem, the toxic and the clean texts that have it; near copies, known by a min-hash, count once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = text.lower().split()
                family = min((xxhash.xxh3_64_intdigest(" ".join(words[k:k + 3])) for k in range(max(1, len(words) - 2)))) >> 1
                stems = list(stems_of(words_of(text)))
                yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), "family": pa.array([family] * len(stems), pa.int64()),
                                                  "label": pa.array([label] * len(stems), pa.float64())})

    rows = train.select("text", "label").mapInArrow(cut, "stem string, family bigint, label double").distinct()
    return rows.groupBy("stem").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))


def pick_stems(train: DataFrame, most: int = STEMS) -> list[str]:
    """At most ``most`` stems that speak for toxicity, the strongest evidence first."""
    n = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(n) < 2:
        return []
    share = n[1.0] / (n[0.0] + n[1.0])
    t, c = F.col("toxic"), F.col("clean")
    term = lambda x, p: F.when(x > 0, x * F.log(x / ((t + c) * F.lit(p)))).otherwise(0.0)
    found = (stem_table(train).where(t >= 3 * (t + c) * F.lit(share)).withColumn("g", 2 * (term(t, share) + term(c, 1 - share)))
             .where(F.col("g") >= EVIDENCE).orderBy(F.desc("g"), "stem").limit(most))
    return [r["stem"] for r in found.select("stem").collect()]


def with_stems(docs: DataFrame, stems: list[str]) -> DataFrame:
    """Add ``stems``, the listed stems that occur in each text."""

    @F.arrow_udf("array<string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        listed = ListedStems(stems)
        for texts in batches:
            yield pa.array([listed.of(t.as_py()) for t in texts], pa.list_(pa.string()))

    return docs.withColumn("stems", found("text"))


def votes_of(found: list[list[str]], stems: list[str], voters: int = VOTERS) -> np.ndarray:
    """One row per text: whether each lexicon, and each pattern (two and five different stems), speaks up."""
    lexicon = {s: k % voters for k, s in enumerate(stems)}
    votes = np.zeros((len(found), voters + 2))
    for row, own in enumerate(found):
        votes[row, [lexicon[s] for s in own]] = 1
        votes[row, voters:] = len(own) >= 2, len(own) >= 5
    return votes


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The posterior probability of toxicity for each row of votes.

    Expectation maximisation over a hidden class; a voter that correlates with others within the classes has its
    evidence shared with them, so that many voters of one opinion don't count as many opinions.
    """
    post = np.where(votes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        prior = np.clip(post.mean(), 1e-4, 1 - 1e-4)
        hit = ((votes.T @ post) + 0.5) / (post.sum() + 1), ((votes.T @ (1 - post)) + 0.05) / ((1 - post).sum() + 1)
        rest = votes - np.outer(post, hit[0]) - np.outer(1 - post, hit[1])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / len(votes) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, together.sum(axis=1))
        odds = votes @ (weight * np.log(hit[0] / hit[1])) + (1 - votes) @ (weight * np.log((1 - hit[0]) / (1 - hit[1])))
        post = 1 / (1 + np.exp(-np.clip(odds + math.log(prior / (1 - prior)), -30, 30)))
    return post


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over stems."""

    intercept: float
    weights: dict[str, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is toxic; null and empty texts get that of a text without stems."""
        weights, intercept = self.weights, self.intercept

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            listed = ListedStems(weights)
            for texts in batches:
                total = [intercept + sum(weights[s] for s in listed.of(t.as_py())) for t in texts]
                yield pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in total], pa.float64())

        return docs.withColumn("score", scores("text"))


def toxicity_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``most`` labelled rows outside the held-out fold.

    Labels only choose the stems. Without rows of both classes or without any telling stem, every text gets the
    share of toxic rows as its score.
    """
    train = store(training_rows(docs, labels, "toxic", FOLDS, HELD_OUT, most).select("text", "label"), "toxicity-training")
    stems = pick_stems(train)
    if not stems:
        n, toxic = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        return ToxicityModel(math.log((toxic + 0.5) / (n - toxic + 0.5)), {})
    found = [r["stems"] for r in with_stems(train, stems).select("stems").collect()]
    post = label_model(votes_of(found, stems))
    rows = [(own, float(y), float(p if y else 1 - p)) for own, p in zip(found, post) for y in (0, 1)]
    soft = train.sparkSession.createDataFrame(rows, "stems array<string>, label double, weight double").where("weight > 0.001")
    counted = CountVectorizer(inputCol="stems", outputCol="v", binary=True, minDF=1).fit(soft)
    fitted = LogisticRegression(featuresCol="v", labelCol="label", weightCol="weight", regParam=1e-4, standardization=False,
                                maxIter=60).fit(counted.transform(soft))
    return ToxicityModel(float(fitted.intercept), dict(zip(counted.vocabulary, map(float, fitted.coefficients.toArray()))))


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return model.score(docs).select("doc_id", (fold(folds=FOLDS) == HELD_OUT).alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
