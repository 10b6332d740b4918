"""Packing documents into training sequences by patterns of lengths.

Only the histogram of document lengths decides the packing, and it has at most as many entries as a sequence has
tokens. Patterns of a few lengths that fill a sequence exactly are enumerated, and non-negative least squares finds how
often to repeat each so that together they use up the histogram. Repeats are rounded down; the fit is repeated for what
is left, and the last documents go where they fit best. The documents then take the places of their length in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roofline.operators.grid import broadcast_if_small
from roofline.session import read_table, store

from .bpe import id_lists
from .pieces import read_vocabulary, vocabulary_path
from .token_store import END_ID, library_coder

CAPACITY = 4096
#: Lengths that patterns combine with each other one, steps of the least squares fit, and fits before the rest is packed.
COMPANIONS, STEPS, FITS = 3, 200, 3

#: Lengths with their number in one sequence, and the number of sequences filled that way.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def exact_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to four lengths that fill a sequence: per pattern its lengths, and how often it has each.

    Each length is combined with the one that completes it or with common ones, which fill the sequence as far as they can, and completed by one or two lengths.
    """
    room = len(histogram) - 1
    there = histogram > 0
    present = np.flatnonzero(there)
    share = np.cumsum(histogram[present]) / histogram.sum()
    common = np.unique(present[np.searchsorted(share, np.linspace(0.02, 0.98, COMPANIONS))])
    found: set[tuple[tuple[int, int], ...]] = set()
    for a in present.tolist():
        if a == room or histogram[room - a]:
            found.add(tuple(sorted(Counter([a, room - a] if a < room else [a]).items())))
        for b in common.tolist():
            left = room - a - (n := (room - a) // b) * b
            if not n:
                continue
            tail = [left] if left == 0 or histogram[left] else []
            if not tail:  # two lengths make up the rest: the most even pair that there is
                pairs = np.flatnonzero(there[1:left // 2 + 1] & there[left - left // 2:left][::-1])
                tail = [int(pairs[-1]) + 1, left - int(pairs[-1]) - 1] if len(pairs) else []
            if tail:
                parts = Counter({b: n})
                parts.update([a, *filter(None, tail)])
                found.add(tuple(sorted(parts.items())))
    lengths, times = np.zeros((2, len(found), 4), np.int64)
    for k, pattern in enumerate(sorted(found)):
        for j, (length, n) in enumerate(pattern):
            lengths[k, j], times[k, j] = length, n
    return lengths, times


def fitted_repeats(lengths: np.ndarray, times: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeats whose patterns come close to the histogram, by multiplicative least squares steps."""
    used = lambda x: np.bincount(lengths.ravel(), (times * x[:, None]).ravel(), minlength=len(histogram))
    wanted = (times * histogram[lengths]).sum(axis=1)
    repeats = np.full(len(lengths), histogram.sum() / max(1, times.sum()))
    for _ in range(STEPS):
        repeats *= wanted / np.maximum((times * used(repeats)[lengths]).sum(axis=1), 1e-9)
    return repeats


def best_fit(histogram: np.ndarray) -> list[Pattern]:
    """Pack the longest documents first, each into the fullest sequence that has room; like sequences are one entry."""
    room = len(histogram) - 1
    free: dict[int, list[Pattern]] = {}  # sequences by the room that is left
    rooms: list[int] = []

    def put(left: int, pattern: tuple[tuple[int, int], ...], n: int) -> None:
        if left not in free:
            free[left] = []
            insort(rooms, left)
        free[left].append((pattern, n))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        rest = int(histogram[length])
        while rest:
            at = bisect_left(rooms, length)
            left = rooms[at] if at < len(rooms) else room
            each = min(left // length, rest)  # in as many sequences alike as there are, or can be filled
            if at == len(rooms):
                pattern, n = (), rest // each
            else:
                pattern, n = free[left].pop()
                if not free[left]:
                    del free[left], rooms[at]
            taken = min(n, rest // each)
            if n > taken:
                put(left, pattern, n - taken)
            put(left - each * length, (*pattern, (length, each)), taken)
            rest -= taken * each
    return [entry for entries in free.values() for entry in entries]


def pack_lengths(histogram: np.ndarray) -> list[Pattern]:
    """How to fill sequences of ``len(histogram) - 1`` tokens with ``histogram[n]`` documents of each length n."""
    left, out = histogram.astype(np.int64), []
    for _ in range(FITS):
        if not left.any():
            break
        lengths, times = exact_patterns(left)
        if not len(lengths):
            break
        repeats = fitted_repeats(lengths, times, left)
        before = left.sum()
        for k in np.argsort(-repeats, kind="stable"):
            own = times[k] > 0
            if n := min(int(repeats[k]), int((left[lengths[k, own]] // times[k, own]).min())):
                left[lengths[k, own]] -= n * times[k, own]
                out.append((tuple(zip(lengths[k, own].tolist(), times[k, own].tolist())), n))
        if left.sum() > 0.99 * before:
            break
    return out + best_fit(left)


def places(patterns: list[Pattern]) -> np.ndarray:
    """Rows of length, first rank, first sequence, offset and number of sequences: where documents of a length go by
    their rank. They fill one place in each of the sequences, then the next place."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, n in patterns:
        offset = 0
        for length, times in pattern:
            rows.append((length, taken[length], sequence, offset, n))
            taken[length] += n * times
            offset += length * times
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """The pieces of each document, numbered by length within their task."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    names = [f.split()[0] for f in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = library_coder(shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, parts = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(coder.encode(text.as_py()), np.int32(end_id)).astype("<i4", copy=False)
                for k, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc, k, start, len(own), zlib.crc32(own), part, seen[len(own)]))
                    seen[len(own)] += 1
                    if with_ids:
                        parts.append(own)
            if rows:
                columns = [pa.array(c, pa.int32() if n in ("piece", "part") else pa.int64()) for n, c in zip(names, zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns + [id_lists(parts)] * with_ids, names + ["ids"] * with_ids)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens: one row per piece of a document.

    ``doc_id, piece, start, length`` tell which tokens of the document a piece has, ``ids_crc32`` is the unsigned
    CRC-32 of them as little-endian 32-bit integers, and ``sequence_id, offset`` where it lies; sequences are filled
    from 0 without gaps. ``with_ids`` adds the tokens as ``ids``. Every document ends with ``end_id``, so null and
    empty texts take one token. Only documents longer than a sequence are cut. Repeated rows and rows without an id are
    packed like any other, further columns are left out, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = store(token_pieces(docs, vocabulary, capacity, end_id, with_ids), "token-pieces")
    counts = store(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per token of a sequence
        histogram[r.length] = r.n
    shared = spark.sparkContext.broadcast(places(pack_lengths(histogram)))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.arrow_udf("struct<sequence_id:bigint, offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        table, length, rank = shared.value, length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(table[:, 0] << 48 | table[:, 1], length << 48 | rank, side="right") - 1
        _, first, sequence, offset, n = table[at].T
        turn, nth = np.divmod(rank - first, n)
        return pa.StructArray.from_arrays([pa.array(sequence + nth), pa.array(offset + turn * length)], ["sequence_id", "offset"])

    ranked = pieces.join(broadcast_if_small(firsts), ["length", "part"]).withColumn("place", place("length", F.col("first") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *["ids"] * with_ids)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of the whole ``documents`` table lies in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path(tokenizers))
