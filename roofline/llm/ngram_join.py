"""Exact Jaccard join of documents on word n-grams by T-occurrence search.

Two sets that are similar enough share a known number T of n-grams. As in DivideSkip, each document sets its
T - 1 longest inverted lists aside: any partner must then occur in one of its remaining, short lists. These are
merged by a sort across the cluster, and candidates are checked against the long lists.

Large groups of near copies are never expanded into all pairs. First each document meets only its neighbour and
the first document of each list. Lists whose documents are by then in one component are done. Where several
components remain, the sets of the possible partners meet in blocks of bounded size and are searched there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.operators.grid import broadcast_if_small
from roofline.session import read_table, store

from .components import Forest, components

WORDS, PERCENT = 5, 80
#: Counters of the list-length sketch. It only orders n-grams by how common they are; results never depend on it.
SKETCH_BITS = 20
SLICES = 64
PARITY_BITS = 1024
#: Documents and n-grams in a block; a task indexes two blocks at once, in some 300 MB.
BLOCK_DOCS, BLOCK_GRAMS = 2048, 2_000_000
#: N-grams in a block that is compared by parity bits alone, of which each n-gram takes two at most.
WIDE_GRAMS = 100_000_000
BROADCAST_ROWS = 1_000_000
#: Documents whose n-grams a task holds at once.
DOCS_AT_ONCE = 500

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)
#: Lower-cases A-Z and makes all white space blanks.
PLAIN = bytes(b" "[0] if chr(b) in " \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
LETTERS = np.frombuffer(hashlib.shake_256(b"letters").digest(256 * 8), np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(1 << 17, 2 * n), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of a text; A-Z are lower-cased.

    A text with fewer than ``size`` words is one n-gram, and a text without words has none.
    """
    data = np.frombuffer((text or "").encode().translate(PLAIN) + b" ", np.uint8)
    letter = data != 32
    data = data[letter | np.append(False, letter[:-1])]  # only the blank after each word stays
    ends = np.flatnonzero(data == 32)
    if not len(ends):
        return np.zeros(0, np.uint64)
    starts = np.append(0, ends[:-1] + 1)
    last = min(size, len(ends)) - 1
    # a rolling sum over the letters gives the hash of every window of words at once
    sums = np.append(np.uint64(0), np.cumsum(LETTERS[data] * _power(BASE, len(data))))
    starts, ends = starts[:len(ends) - last], ends[last:]
    h = (sums[ends] - sums[starts]) * _power(INVERSE, len(data) + 1)[starts]
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    h = np.sort(h ^ (h >> np.uint64(31)))
    return h[np.append(True, h[1:] != h[:-1])]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``DOCS_AT_ONCE``, so that the rows made of each stay few."""
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_AT_ONCE):
            yield batch.slice(at, DOCS_AT_ONCE)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for doc, text in zip(batch[0], batch[1]):
        yield doc.as_py(), shingle_set(text.as_py(), size)


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket: whether an odd number of n-grams falls into it. Two sets differ in at least as many
    n-grams as their bits. There are at least as many buckets as n-grams, so that sets of any size can be told apart."""
    buckets = max(PARITY_BITS, 1 << max(len(shingles) - 1, 0).bit_length())
    counts = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(np.uint8))


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The parity of the same set over fewer buckets, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


DIGEST = "doc_id bigint, n bigint, a bigint, b bigint, bits binary, wide binary, slice int, counts binary"


def describe(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set size, a digest of the set and its parity bits, few and all; and per task its part of the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in _few(batches):
            rows = []
            for doc, s in _sets(batch, size):
                digest = np.frombuffer(hashlib.blake2b(s.tobytes(), digest_size=16).digest(), np.int64)
                wide = parity(s)
                rows.append((doc, len(s), int(digest[0]), int(digest[1]), folded(wide, PARITY_BITS // 8).tobytes(), wide.tobytes(), None, None))
                np.add.at(sketch, (s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))
            yield _batch(DIGEST, list(zip(*rows)))
        parts = [(None, None, None, None, None, None, k, x.tobytes()) for k, x in enumerate(np.split(sketch, SLICES))]
        yield _batch(DIGEST, list(zip(*parts)))

    return docs.mapInArrow(run, DIGEST)


def _sketch(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' sketches: a table of fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch[0].to_pylist(), batch[1]):
                total[k] = total.get(k, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield _batch("slice int, counts binary", [list(total), [x.tobytes() for x in total.values()]])

    rows = parts.select("slice", "counts").repartition("slice").mapInArrow(add, "slice int, counts binary").collect()
    out = np.zeros((SLICES, (1 << SKETCH_BITS) // SLICES), np.int64)
    for r in rows:
        out[r["slice"]] = np.frombuffer(r["counts"], np.int64)
    return out.ravel()


SHORT = "h bigint, n int, doc bigint"


def without_common(batches: Iterator[pa.RecordBatch], size: int, percent: int, sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The n-grams of each document that stay after its T - 1 most common ones are set aside."""
    seen: set[bytes] = set()
    for batch in _few(batches):
        hs, ns, ids = [np.zeros(0, np.uint64)], [], []
        for doc, s in _sets(batch, size):
            digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
            if not len(s) or digest in seen:  # copies within a task are linked by their digests already
                continue
            if len(seen) > 500_000:
                seen.clear()
            seen.add(digest)
            order = np.lexsort((s, sketch[(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]))
            hs.append(s[order[:len(s) - -(-percent * len(s) // 100) + 1]])
            ns.append(len(s))
            ids.append(doc)
        times = [len(h) for h in hs[1:]]
        yield _batch(SHORT, [np.concatenate(hs).view(np.int64), np.repeat(np.array(ns, np.int32), times), np.repeat(np.array(ids, np.int64), times)])


def short_lists(docs: DataFrame, size: int, percent: int, sketch: np.ndarray) -> DataFrame:
    """``h``, ``n``, ``doc``: what :func:`without_common` leaves of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    return docs.mapInArrow(lambda batches: without_common(batches, size, percent, shared.value), SHORT)


MET = "h bigint, n int, doc bigint, prev bigint, prev_n int, lead bigint, lead_n int"


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lists with several documents, each with the document before it and the first one of its list.

    Rows come sorted by list and set size. A list may go on in the next partition, so the first and the last row
    of a partition always stay.
    """
    carry = None  # the row before this batch, the first row of its list, and whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        h, n, doc = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if carry:
            h, n, doc = (np.append(np.array([c], x.dtype), x) for c, x in zip(carry[0], (h, n, doc)))
        same = h[1:] == h[:-1]
        follows, leads = np.append(False, same), np.append(same, False)
        at = np.maximum.accumulate(np.where(follows, 0, np.arange(len(h))))
        lead, lead_n = doc[at], n[at]
        given = follows | leads
        if carry:
            own = at == 0
            lead[own], lead_n[own] = carry[1]
            given[0] = leads[0] and not carry[2]
        else:
            given[0] = True
        prev, prev_n = np.append(doc[:1], doc[:-1]), np.append(n[:1], n[:-1])
        prev, lead_out = (pa.array(x, mask=~follows) for x in (prev, lead))
        keep = pa.array(given)
        rows = pa.RecordBatch.from_arrays([pa.array(h), pa.array(n), pa.array(doc), prev, pa.array(prev_n), lead_out, pa.array(lead_n)],
                                          [f.split()[0] for f in MET.split(", ")])
        carry = (h[-1], n[-1], doc[-1]), (lead[-1], lead_n[-1]), bool(given[-1]) or (carry is not None and len(h) == 1 and carry[2])
        yield rows.filter(keep)
    if carry and not carry[2]:
        (h, n, doc), _, _ = carry
        yield _batch(MET, [[h], [n], [doc], [None], [n], [None], [n]])


def _most_apart(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The largest symmetric difference of two linked sets of these sizes."""
    return n + m - 2 * -(-percent * (n + m) // (100 + percent))


def _close(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Pairs whose parity bits allow a link."""

    @F.arrow_udf("boolean")
    def near(x: pa.Array, y: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64) for c in (x, y))
        apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
        return pa.array(apart <= _most_apart(n.to_numpy(), m.to_numpy(), percent))

    left = about.select(F.col("doc_id").alias("x"), F.col("bits").alias("bx"), F.col("n").alias("nx"))
    right = about.select(F.col("doc_id").alias("y"), F.col("bits").alias("by"), F.col("n").alias("ny"))
    return pairs.join(left, "x").join(right, "y").where(near("bx", "by", "nx", "ny")).select("x", "y")


def _closer(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Pairs whose parity allows a link over all buckets too, which tells long documents apart."""

    @F.arrow_udf("boolean")
    def near(x: pa.Array, y: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        most = _most_apart(n.to_numpy(), m.to_numpy(), percent)
        apart = []
        for pair in zip(x, y):
            a, b = (np.frombuffer(bits.as_buffer(), np.uint8) for bits in pair)
            width = min(len(a), len(b))
            apart.append(np.bitwise_count(folded(a, width) ^ folded(b, width)).sum(dtype=np.int64))
        return pa.array(np.array(apart, np.int64) <= most)

    few = broadcast_if_small(pairs, BROADCAST_ROWS)
    left = about.join(few, F.col("doc_id") == F.col("x")).select("x", "y", F.col("wide").alias("bx"), F.col("n").alias("nx"))
    right = about.join(few, F.col("doc_id") == F.col("y")).select("x", "y", F.col("wide").alias("by"), F.col("n").alias("ny"))
    return left.join(right, ["x", "y"]).where(near("bx", "by", "nx", "ny")).select("x", "y").distinct()


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The n-gram sets of the documents in ``ids`` (column ``doc``), as sorted 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            rows = [(doc, s.tobytes()) for doc, s in _sets(batch, size)]
            yield _batch("doc bigint, grams binary", list(zip(*rows)))

    few = broadcast_if_small(store(ids.distinct(), "candidates"), BROADCAST_ROWS)
    chosen = docs.join(few, docs["doc_id"] == few["doc"], "left_semi")
    return chosen.mapInArrow(run, "doc bigint, grams binary")


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches the threshold; the smaller set probes the other."""
    if len(x) > len(y):
        x, y = y, x
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    both = int((y[at] == x).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def search_block(ids: list[int], sets: list[np.ndarray], groups: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join different groups within one block of documents, by DivideSkip over its inverted lists.

    For each document, its short lists are merged by counting. Documents that may still reach T are then looked
    up in its long lists. Documents that are connected already are not compared again.
    """
    forest = Forest()
    sizes = np.array([len(s) for s in sets])
    grams, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    inverse = inverse.astype(np.int32)
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(inverse, kind="stable")]
    lengths = np.bincount(inverse, minlength=len(grams))
    begins = np.cumsum(lengths) - lengths
    own = np.split(inverse, np.cumsum(sizes)[:-1])
    for q, lists in enumerate(own):
        root = np.array([forest.find(g) for g in groups])
        least = -(-percent * sizes[q] // 100)
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        aside = int(least / (np.log2(lengths[lists[-1]] + 1) + 1))
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        merged = np.concatenate([holders[begins[k]:begins[k] + lengths[k]] for k in short])
        counts = np.bincount(merged, minlength=len(sets))
        for c in np.flatnonzero((counts >= least - aside) & (root != root[q])):
            if forest.find(groups[c]) == forest.find(groups[q]):
                continue
            both = int(counts[c])
            for k in long:
                part = holders[begins[k]:begins[k] + lengths[k]]
                at = np.searchsorted(part, c)
                both += int(at < len(part) and part[at] == c)
            if 100 * both >= percent * (sizes[q] + sizes[c] - both):
                forest.join(groups[q], groups[c])
                yield ids[q], ids[c]


PARTNERS = "doc bigint, n bigint, g bigint, lead bigint"


def possible_partners(rows: pa.Table, keys: list[str], percent: int) -> Iterator[pa.RecordBatch]:
    """Documents with a possible partner in another component; ``lead`` is the same for partners.

    Only documents of one block, those with equal ``keys``, meet. Rows come sorted by these and by set size ``n``.
    """
    same = np.logical_and.reduce([(x := rows[k].to_numpy())[1:] == x[:-1] for k in keys])
    starts = np.flatnonzero(np.append(True, ~same))
    # parity bits are compared over as many buckets as all documents of a block have
    widths = np.minimum.reduceat(pc.binary_length(rows["bits"]).to_numpy(), starts)
    runs = np.flatnonzero(np.append(True, widths[1:] != widths[:-1]))
    blocks = np.cumsum(np.append(False, ~same))
    for begin, end, width in zip(starts[runs], [*starts[runs[1:]], rows.num_rows], widths[runs]):
        yield from _partners(rows.slice(begin, end - begin), blocks[begin:end], int(width), percent).to_batches()


def _partners(rows: pa.Table, block: np.ndarray, width: int, percent: int) -> pa.Table:
    """All documents are compared at once with the next one, then with the one after it, and so on, as long as that is
    of the same block and of like size."""
    doc, n, g = (rows[c].to_numpy() for c in ("doc", "n", "g"))
    bits = [np.frombuffer(b.as_buffer(), np.uint8) for b in rows["bits"]]
    bits = np.array([folded(b, width) if len(b) > width else b for b in bits]).view(np.uint64)
    found, first = np.zeros(len(n), bool), np.arange(len(n))
    at, step = np.arange(len(n)), 0
    while len(at := at[at < len(n) - (step := step + 1)]):
        at = at[(block[at] == block[at + step]) & (100 * n[at] >= percent * n[at + step])]
        x = at[g[at] != g[at + step]]
        apart = np.bitwise_count(bits[x] ^ bits[x + step]).sum(axis=1, dtype=np.int64)
        x = x[apart <= _most_apart(n[x], n[x + step], percent)]
        found[x] = found[x + step] = True
        x = x[first[x] != first[x + step]]
        if len(x):
            forest, lead = Forest(), np.arange(len(n))
            for pair in zip(first[x].tolist(), first[x + step].tolist()):
                forest.join(*pair)
            lead[list(forest)] = [forest.find(k) for k in list(forest)]
            first = lead[first]
    return pa.table({"doc": doc[found], "n": n[found], "g": g[found], "lead": doc[first[found]]})


def partners_in_lists(keys: list[str], percent: int):
    """:func:`possible_partners` of sorted rows, many blocks at a time; a block may go on in the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            if not rows.num_rows:
                continue
            last = np.logical_and.reduce([(x := rows[k].to_numpy()) == x[-1] for k in keys])
            begun = int(np.argmax(last))
            rest = rows.slice(begun)
            if begun:
                yield from possible_partners(rows.slice(0, begun), keys, percent)
        if rest:
            yield from possible_partners(rest, keys, percent)

    return run


def _families(blocks: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """``doc, n, g, family``: documents with a possible partner in another component; partners are of one family."""
    may = store(blocks.repartition(*keys).sortWithinPartitions(*keys, "n").mapInArrow(partners_in_lists(keys, percent), PARTNERS), "open-documents")
    family = components(may.select("doc", "lead").where("doc != lead").distinct()).toDF("doc", "family")
    return store(may.select("doc", "n", "g").distinct().join(family, "doc", "left")
                 .withColumn("family", F.coalesce("family", "doc")), "families")


def _meetings(members: DataFrame, percent: int, grams: int) -> DataFrame:
    """``family, band, i, j, doc, g``: which documents of a family meet, in blocks of at most so many n-grams.

    Linked sets are of like size: they lie in one band of sizes or in two neighbouring ones, which meet in the upper one.
    """
    own = F.floor(F.log("n") / math.log(101 / percent)).cast("int")
    banded = members.withColumn("own", own).withColumn("band", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    sized = banded.groupBy("family", "band").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n") / grams)).cast("int").alias("blocks"), F.min("g").alias("lo"), F.max("g").alias("hi"),
        F.max("own").alias("top")).where("lo < hi AND top = band").select("family", "band", "blocks")
    return _in_blocks(banded.join(sized, ["family", "band"])).select("family", "band", "i", "j", "doc", "g")


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Each row once for every pair ``i, j`` of its group's ``blocks`` that holds its document's block."""
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    return (rows.withColumn("i", own).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("i", "j"), "j": F.greatest("i", "j")}))


def _rest(met: DataFrame, group: DataFrame, about: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components that still share a list, searched in blocks of bounded size.

    Few parity bits tell most documents of a list apart, but not long ones. These are compared once more by all their
    bits, so that only sets with a likely partner are sent to the search.
    """
    rows = met.select("h", "doc", "prev").join(group, "doc")
    open_lists = rows.groupBy("h").agg(F.min("g").alias("lo"), F.max("g").alias("hi"), F.count("*").alias("docs"),
                                       F.count_if(F.col("prev").isNull()).alias("parts"))
    # up to three documents of one part have all met each other
    open_lists = open_lists.where("lo < hi AND (docs > 3 OR parts > 1)").select(
        "h", F.ceil(F.col("docs") / BLOCK_DOCS).cast("int").alias("blocks"))
    bits = lambda column: about.select(F.col("doc_id").alias("doc"), "n", F.col(column).alias("bits"))
    # the same documents meet in many lists; a family of such lists is searched once
    members = _families(_in_blocks(rows.join(open_lists, "h")).select("h", "i", "j", "doc", "g").join(bits("bits"), "doc"), ["h", "i", "j"], percent)
    members = _families(_meetings(members, percent, WIDE_GRAMS).join(bits("wide"), "doc"), ["family", "band", "i", "j"], percent)
    meeting = _meetings(members, percent, BLOCK_GRAMS)

    def search(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
        found = list(search_block(table["doc"].to_pylist(), sets, table["g"].to_pylist(), percent))
        return pa.table({"x": pa.array([f[0] for f in found], pa.int64()), "y": pa.array([f[1] for f in found], pa.int64())})

    # the sets are large and read once: they go straight to their blocks, if the list of who meets where is small
    few = broadcast_if_small(store(meeting, "meetings"), BROADCAST_ROWS)
    return (_sets_of(docs, few.select("doc"), size).join(few, "doc").groupBy("family", "band", "i", "j")
            .applyInArrow(search, "x bigint, y bigint"))


def similar_groups(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links of similar documents reach.

    Documents link if 100 times the shared n-grams are at least ``percent`` times all n-grams of both. Null, empty
    and blank texts have no n-grams and link with nothing. Rows without an id are left out. Ids should be unique;
    rows that repeat an id stay, and are compared each by its own text. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    told = store(describe(docs, size), "set-digests")
    about = told.where("doc_id IS NOT NULL").drop("slice", "counts")
    lists = store(short_lists(docs, size, percent, _sketch(told.where("doc_id IS NULL"))), "short-lists")
    met = store(lists.repartitionByRange("h", "n", "doc").sortWithinPartitions("h", "n", "doc").mapInArrow(_meet, MET), "met")

    fits = lambda m: 100 * F.col(m) >= percent * F.col("n")
    pairs = (met.where(fits("prev_n")).select(F.col("doc").alias("x"), F.col("prev").alias("y"))
             .union(met.where(fits("lead_n")).select("doc", "lead")).where("x != y").distinct())

    # copies share a digest; the smallest id stands for them all, so that only different sets are compared
    first = about.where("n > 0").groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    stands = store(about.join(first, ["a", "b"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "copies")
    short = stands.select(F.col("doc_id").alias("x"), F.col("first").alias("fx"))
    of_first = lambda some: (some.join(short, "x").select("y", "fx").join(short.toDF("y", "fy"), "y").where("fx != fy")
                             .select(F.least("fx", "fy").alias("x"), F.greatest("fx", "fy").alias("y")).distinct())
    label = lambda roots: stands.join(roots.toDF("first", "root"), "first", "left").select(
        "doc_id", "n", F.coalesce("root", "first").alias("g"))
    pairs = store(of_first(_close(pairs, about, percent)), "close-pairs")
    pairs = store(_closer(pairs, about, percent), "closer-pairs")
    sets = store(_sets_of(docs, pairs.select(F.col("x").alias("doc")).union(pairs.select("y")), size), "candidate-sets")

    @F.arrow_udf("boolean")
    def link(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                         for a, b in zip(x.to_pylist(), y.to_pylist())], pa.bool_())

    few = broadcast_if_small(pairs, BROADCAST_ROWS)
    left = sets.join(few, F.col("doc") == F.col("x")).select("x", "y", F.col("grams").alias("gx"))
    right = sets.join(few, F.col("doc") == F.col("y")).select("x", "y", F.col("grams").alias("gy"))
    links = store(left.join(right, ["x", "y"]).where(link("gx", "gy")).select("x", "y"), "similar-pairs")
    groups = label(components(links))
    more = _rest(met, groups.select(F.col("doc_id").alias("doc"), "g"), about, docs, size, percent)
    final = label(components(links.union(of_first(more))))
    return final.select("doc_id", F.col("n").alias("n_shingles"), F.col("g").alias("component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word n-grams, over the whole ``documents`` table."""
    return similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)
