"""Remove passages that an earlier document already has, keeping their original offsets.

A passage is repeated if a document with a smaller id has the same words in a row, wherever it begins or ends in
either text. Every window of ``PASSAGE_WORDS`` words is compared, but few are stored one by one: each window belongs
to the phrase in it with the smallest digest, so equal windows have equal phrases, and neighbouring windows with the
same phrase form a group. Most repeats are found by whole groups. Only where a phrase stands in different
surroundings are the single windows compared too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roofline.operators.grid import broadcast_if_small
from roofline.session import read_table, remove_own_folder, store, store_at

from .pieces import Remembered

#: What stands between blanks is a word. In scripts that put no blanks between words, each character is one.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
WORD = regex.compile(rf"[{_UNSPACED}]|[^\s\x1c-\x1f{_UNSPACED}]+")
UNSPACED = regex.compile(f"[{_UNSPACED}]")
#: Whether each character up to U+3000 is a blank; later ones never are.
BLANK = np.array([chr(c).isspace() for c in range(0x3002)])
PHRASE_WORDS = 8
PASSAGE_WORDS = 25
#: ``n`` windows from ``word`` on, their characters, the digest of their phrase (``a``) and of themselves (``b``).
GROUPS = "doc_id bigint, word int, n int, start int, end int, a bigint, b bigint"
#: One window (``c``) of a group.
WINDOWS = "doc_id bigint, word int, n int, start int, end int, a bigint, b bigint, c bigint"
BROADCAST_ROWS = 1_000_000
#: Bits of the filter of shared phrases, 32 MB for any number of documents, and the parts it is made in.
FILTER_BITS, FILTER_PARTS = 1 << 28, 1 << 10


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64, so that sums of digests meet only if their parts do."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The digest of a word in small letters. Only the few characters that are words by themselves are worth remembering:
#: any other word is digested faster than it is looked up.
digests = Remembered(lambda word: xxhash.xxh3_64_intdigest(word.lower()))


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Where each word of a text starts and ends, and its digest."""
    if not text.isascii() and UNSPACED.search("".join(set(text))):
        found = [(m.start(), m.end(), digests[m.group()]) for m in WORD.finditer(text)]
        starts, ends, words = zip(*found)
        return np.array(starts), np.array(ends), list(words)
    letters = np.frombuffer(text.encode(), np.uint8) if text.isascii() else np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0x3001)
    blank = np.concatenate(([True], BLANK[letters], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2], [*map(xxhash.xxh3_64_intdigest, text.lower().split())]


def _in_a_row(words: np.ndarray, n: int) -> np.ndarray:
    """The digest of every ``n`` words in a row."""
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out += words[k:k + len(out)] * np.uint64(xxhash.xxh3_64_intdigest(str(k)) | 1)
    return _mix(out)


def _smallest(digests: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` digests in a row."""
    out = digests[:len(digests) - n + 1].copy()
    for k in range(1, n):
        np.minimum(out, digests[k:k + len(out)], out=out)
    return out


def window_groups(texts: list[str], passage_words: int, phrase_words: int, wanted: list[list[int]] | None = None) -> list[np.ndarray]:
    """The columns of ``GROUPS`` for some texts, with a text's place in the list as its id.

    With ``wanted``, the first words of some groups of each text, the columns of ``WINDOWS`` for the windows in them.
    """
    starts, ends, words = zip(*map(words_of, texts)) if texts else ((), (), ())
    upto = [0, *np.cumsum([len(w) for w in words])]
    words = [digest for w in words for digest in w]
    if len(words) < passage_words:
        return [np.zeros(0, np.int64)] * (7 if wanted is None else 8)
    begins = np.array(upto)
    text_of = np.repeat(np.arange(len(texts)), np.diff(upto))
    starts, ends, words = np.concatenate(starts), np.concatenate(ends), np.array(words, np.uint64)
    windows = _in_a_row(words, passage_words)
    phrase = _smallest(_in_a_row(words, phrase_words), passage_words - phrase_words + 1)
    at = np.flatnonzero(text_of[:len(windows)] == text_of[passage_words - 1:])  # a window never runs into the next text
    phrase, windows, text = phrase[at], windows[at], text_of[at]
    first = np.flatnonzero(np.append(True, (phrase[1:] != phrase[:-1]) | (text[1:] != text[:-1]))[:len(at)])
    n = np.diff([*first, len(at)])
    text, word = text[first], at[first] - begins[text[first]]
    a = phrase[first].view(np.int64)
    b = (np.add.reduceat(_mix(windows), first) if len(first) else windows).view(np.int64)
    if wanted is None:
        return [text, word, n, starts[at[first]], ends[at[first] + n + passage_words - 2], a, b]
    keys = np.array([k << 32 | w for k, some in enumerate(wanted) for w in some], np.int64)
    take = np.repeat(np.isin(text << 32 | word, keys), n)
    at, group = at[take], np.repeat(np.arange(len(first)), n)[take]
    return [text[group], at - begins[text[group]], np.ones(len(at), np.int64), starts[at], ends[at + passage_words - 1],
            a[group], b[group], windows[take].view(np.int64)]


def _cut(docs: DataFrame, schema: str, passage_words: int, phrase_words: int) -> DataFrame:
    """:func:`window_groups` of a table of ``doc_id``, ``text`` and, for single windows, the wanted groups."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):  # keeps the rows made at once few
                part = batch.slice(at, 200)
                columns = window_groups([t or "" for t in part[1].to_pylist()], passage_words, phrase_words,
                                        part[2].to_pylist() if part.num_columns > 2 else None)
                columns[0] = part[0].to_numpy(zero_copy_only=False)[columns[0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if 0 < k < 5 else pa.int64()) for k, c in enumerate(columns)],
                    ["doc_id", "word", "n", "start", "end", "a", "b", "c"][:len(columns)])

    return docs.mapInArrow(cut, schema)


def _places(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte of the filter that holds each digest, and its bit there."""
    at = digests.to_numpy(zero_copy_only=False).view(np.uint64) // np.uint64((1 << 64) // FILTER_BITS)
    return (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of the filter that hold the digests of this task."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in batches:
        np.bitwise_or.at(bits, *_places(batch["a"]))
    for k, part in enumerate(np.split(bits, FILTER_PARTS)):
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["part", "bits"])


def in_several_documents(groups: DataFrame) -> DataFrame:
    """The groups whose phrase is in several documents, and a few others that a filter of fixed size takes for such.

    So the rest needn't be shuffled or joined, and nothing that grows with the documents is sent to every task.
    """
    shared = groups.groupBy("a").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    part = F.shiftrightunsigned("a", 64 - (FILTER_PARTS.bit_length() - 1)).alias("part")
    bits = np.zeros((FILTER_PARTS, FILTER_BITS // 8 // FILTER_PARTS), np.uint8)
    for row in shared.select("a", part).repartition("part").mapInArrow(_mark, "part int, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    known = groups.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def may_be_shared(digests: pa.Array) -> pa.Array:
        byte, bit = _places(digests)
        return pa.array(known.value[byte] & bit != 0)

    return groups.where(may_be_shared("a"))


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Passages of at least ``passage_words`` words that a document with a smaller id has too.

    Returns ``doc_id``, ``start``, ``end`` (character offsets in its text), ``n_words`` and ``first_doc_id``, the
    smallest document id that holds a part of it. Repeats inside one document only are no repeats here. Null and
    empty texts and rows without an id have none; rows that repeat an id are one document and give their spans once.
    ``phrase_words`` (at most ``passage_words``) changes only the work, not the result.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    groups, path = store_at(_cut(texts, GROUPS, passage_words, phrase_words), "window-groups")
    some = store(in_several_documents(groups), "shared-groups")
    remove_own_folder(docs.sparkSession, path)  # by far the largest table of this run, and nothing reads it again
    # stored, so that the join can split a digest with very many groups
    first = store(some.groupBy("a", "b").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")), "first-groups")
    met = store(some.join(first.drop("last"), ["a", "b"]), "met-groups")

    # a group's first document may still share single windows with earlier groups around the same phrase
    mixed = store(first.groupBy("a").agg(F.count("*").alias("groups"), F.min("first_doc_id").alias("lo"), F.max("last").alias("hi"))
                  .where("groups > 1 AND lo < hi").select("a"), "mixed-phrases")
    wanted = store(met.where("first_doc_id = doc_id").join(broadcast_if_small(mixed, BROADCAST_ROWS), "a", "left_semi")
                   .groupBy("doc_id").agg(F.collect_set("word").alias("wanted")), "wanted-groups")
    windows = store(_cut(texts.join(broadcast_if_small(wanted), "doc_id"), WINDOWS, passage_words, phrase_words), "windows")
    known = store(windows.groupBy("a", "c").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("hi"))
                  .where("first_doc_id < hi").drop("hi"), "first-windows")
    single = store(windows.join(broadcast_if_small(known, BROADCAST_ROWS), ["a", "c"]).where("first_doc_id < doc_id"), "repeated-windows")
    earlier = store(single.groupBy("a", "b").agg(F.min("first_doc_id").alias("earlier")), "earlier-windows")
    whole = met.where("first_doc_id < doc_id").join(broadcast_if_small(earlier, BROADCAST_ROWS), ["a", "b"], "left").withColumn(
        "first_doc_id", F.least("first_doc_id", "earlier"))

    columns = ["doc_id", "word", "n", "start", "end", "first_doc_id"]
    in_doc = Window.partitionBy("doc_id").orderBy("word", "n")
    spans = whole.select(columns).unionByName(single.select(columns)).withColumn("upto", F.col("word") + F.col("n") + passage_words - 1)
    before = F.max("upto").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("begins", F.when(F.col("word") <= before, 0).otherwise(1)).withColumn("run", F.sum("begins").over(in_doc))
    return (runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("upto") - F.min("word")).cast("long").alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id")).drop("run"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without their :func:`repeated_passages`; texts without any stay as they are."""
    spans = passages.groupBy(F.col("doc_id").alias("_doc")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    kept = F.aggregate("_cut", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda s, c: F.struct(
        c["end"].alias("at"), F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, c["start"] - s["at"])).alias("out")))
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").withColumn("_kept", kept)
    rest = F.concat("_kept.out", F.substring("text", F.col("_kept.at") + 1, F.length("text")))
    return joined.withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(rest)).drop("_doc", "_cut", "_kept")


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage to remove from the whole ``documents`` table."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
