"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements and one failure bit per rule;
a policy is a versioned set of rules, so trying another policy or asking what a single rule costs only reads
the bits. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import read_table, store

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

#: Rule name -> condition under which a document fails it; the position in this mapping is the rule's bit.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 5 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
    "shouting": lambda: 2 * F.col("n_upper") > F.col("word_chars"),
}
BASE = ("few_words", "repeated_words")
#: Versioned policies: the rules that a document must pass. Never edit a version; add one.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": tuple(RULES),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice; ``windows`` holds the hash of each start."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.transform(F.array(placed), lambda s: F.array_sort(F.filter(
        F.transform(s, lambda x, k: F.when((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull())))[0]
    # starts ascend, so each window adds the words after the end of the window before it
    walked = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("at"), (a["n"] + F.least(F.lit(WINDOW), i - a["at"])).alias("n")))["n"]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(walked)


def measure(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the measurements that the rules read.

    A null or empty text has no words and measures 0 everywhere. Word windows are compared by a 64-bit hash
    within one document. Repeated rows are measured each on their own; other columns are dropped.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = docs.select("doc_id", text.alias("text")).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    w = F.col("words")
    with_windows = with_words.withColumn("windows", F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>")))
    lines = F.filter(F.split("text", "\n"), lambda s: s.rlike(WORD))
    with_lines = with_windows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_upper"),
        lines.alias("lines"), "windows")
    return with_lines.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_upper")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of :func:`measure` and ``failed``, one bit per failed rule, as a stored table.

    It is written once to the shared work folder, so policies and ablations read bits and never texts.
    """
    bits = [F.when(rule(), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return store(measure(docs).withColumn("failed", failed), "quality-ledger")


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy version."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents failing it, and documents that only it rejects.

    Reads the ledger only. An empty ledger gives zeros.
    """
    mask = mask_of(POLICIES[policy])
    failed = F.col("failed").bitwiseAND(F.lit(mask))
    sums = [c for r in POLICIES[policy] for c in (
        F.count_if(failed.bitwiseAND(F.lit(mask_of((r,)))) != 0).alias(f"{r}_fails"),
        F.count_if(failed == mask_of((r,))).alias(f"{r}_only"))]
    one = rows.agg(*sums)
    return one.select(F.inline(F.array(*[F.struct(
        F.lit(r).alias("rule"), F.col(f"{r}_fails").alias("n_failed"), F.col(f"{r}_only").alias("n_only"))
        for r in POLICIES[policy]])))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of the whole ``documents`` table, with the verdicts of the base and the current policy."""
    return ledger(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed", "n_lines", "n_upper")
