"""The trie of conversation openings: how many conversations share each opening, and what sharing it saves.

Every conversation becomes a path of turn codes. Sorted by path, the conversations are cut into blocks of bounded
size, whatever they share. A block writes its part of the trie as balanced parentheses in preorder: an opening and a
closing one per node. The matching closing parenthesis delimits a subtree; counting "()" pairs gives its leaves, and
differences of running totals its members and savings. A minimum per stretch of the depth curve, and minima of those
minima, let the search for a closing parenthesis skip what can't hold it.

Only nodes on the first or last path of a block can go on in the next one. Those few are added up across blocks; what
two neighbours both counted is subtracted at their border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofline.operators.grid import broadcast_if_small
from roofline.session import store

#: Bytes of a turn code: 12 of a digest of role and text, then 4 with the length of the text.
CODE = 16
#: A block ends once it has so many turns, and holds at most one more conversation.
BLOCK_TURNS = 200_000
#: Entries of the depth curve behind one minimum.
STRETCH = 64
#: Nodes given out at once, and conversation ids in one piece of a list that several blocks share.
ROWS, ENDS = 10_000, 1_000


def find_close(depth: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one, given the number of open parentheses after each position."""
    levels = [depth]
    while len(levels[-1]) > STRETCH:
        last = levels[-1]
        padded = np.append(last, np.full(-len(last) % STRETCH, last.max()))
        levels.append(padded.reshape(-1, STRETCH).min(axis=1))

    def first(level: int, at: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first entry from ``at`` on, within its stretch, that is as low as the goal; -1 if none is."""
        values, found = levels[level], np.full(len(at), -1)
        for part in np.array_split(np.arange(len(at)), len(at) // 50_000 + 1):
            cells = at[part, None] // STRETCH * STRETCH + np.arange(STRETCH)
            low = (cells >= at[part, None]) & (values[np.minimum(cells, len(values) - 1)] <= goal[part, None]) & (cells < len(values))
            found[part] = np.where(low.any(axis=1), cells[:, 0] + low.argmax(axis=1), -1)
        return found

    goal, at = depth[opens] - 1, opens + 1
    level, hit = np.zeros(len(opens), int), np.full(len(opens), -1)
    for k in range(len(levels)):  # up, until a stretch holds the goal
        open_ = np.flatnonzero(hit < 0)
        hit[open_], level[open_] = first(k, at[open_], goal[open_]), k
        at[open_] = at[open_] // STRETCH + 1
    for k in range(len(levels) - 1, 0, -1):  # and down to the first entry that reaches it
        inner = np.flatnonzero(level >= k)
        hit[inner] = first(k - 1, hit[inner] * STRETCH, goal[inner])
    return hit


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each opening of a path, from the empty one on."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(path) + 1, CODE):
        keys.append(running.digest())
        running.update(path[at:at + CODE])
    return keys


def common_turns(a: bytes, b: bytes) -> int:
    """The number of turns that two paths share at their beginning."""
    if not (n := min(len(a), len(b)) // CODE):
        return 0
    same = (np.frombuffer(a, np.uint64, 2 * n) == np.frombuffer(b, np.uint64, 2 * n)).reshape(-1, 2).all(axis=1)
    return n if same.all() else int(same.argmin())


def text_bytes(path: bytes) -> np.ndarray:
    return np.frombuffer(path, ">u4")[CODE // 4 - 1::CODE // 4].astype(np.int64)


NODE = ("key binary, parent_key binary, conv_id bigint, parent_conv_id bigint, depth int, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, piece bigint, ends binary, part int, block int, edge binary")
TYPES = {"binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
SCHEMA = pa.schema([(f.split()[0], TYPES[f.split()[1]]) for f in NODE.split(", ")])


def _rows(**columns) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    n = len(next(iter(columns.values())))
    filled = {k: c if isinstance(c, pa.Array) else pa.array(c, SCHEMA.field(k).type) for k, c in columns.items()}
    return pa.RecordBatch.from_arrays([filled[f.name] if f.name in filled else pa.nulls(n, f.type) for f in SCHEMA], schema=SCHEMA)


def shared_twice(before: bytes, after: bytes) -> pa.RecordBatch:
    """What two neighbouring blocks both counted, to be taken off: ``before`` is the last path of the one, ``after``
    the first of the other. They share a node per common turn, and a leaf if the first path ends there."""
    n = common_turns(before, after)
    below = np.append(np.cumsum(text_bytes(before[:n * CODE])[::-1])[::-1], 0)
    # a node's own text is saved once more too; the root has none
    own = np.append(below[:1], below[:-1])
    leaf = -int(len(before) == n * CODE)
    return _rows(key=prefix_keys(before[:n * CODE]), n_convs=np.zeros(n + 1, int), n_children=np.append(np.full(n, -1), 0),
                 n_leaves=np.full(n + 1, leaf), saved_tokens=own)


def block_nodes(ids: np.ndarray, paths: list[bytes], part: int, block: int) -> Iterator[pa.RecordBatch]:
    """The nodes of conversations that are sorted by path and id; those that may go on elsewhere carry their key."""
    turns = np.array([len(p) // CODE for p in paths])
    codes = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    start = np.cumsum(turns) - turns
    row, place = np.repeat(np.arange(len(paths)), turns), np.arange(len(codes)) - np.repeat(start, turns)
    # turns shared with the path before
    inner = (row > 0) & (place < turns[row - 1])
    same = np.zeros(len(codes), bool)
    same[inner] = (codes[inner] == codes[(start[row - 1] + place)[inner]]).all(axis=1)
    common = turns.copy()
    np.minimum.at(common, row[~same], place[~same])

    fresh = place >= common[row]  # each is a node, in preorder; the root comes first
    node_row, depth = np.append(0, row[fresh]), np.append(0, place[fresh] + 1)
    size = np.append(0, text_bytes(b"".join(paths))[fresh])
    closed = np.cumsum(np.append(0, turns[:-1]) - common)  # parentheses closed before each path
    closed[0] = 0
    opens = np.arange(len(depth)) + np.append(0, closed[node_row[1:]])
    signs = np.full(2 * len(depth), -1)
    signs[opens] = 1
    close = find_close(np.cumsum(signs), opens)
    end = np.arange(len(depth)) + (close - opens + 1) // 2  # the first node after the subtree

    total = lambda x: np.append(0, np.cumsum(x))
    within = lambda sums: sums[end] - sums[:-1]
    last_node = np.cumsum(np.bincount(node_row, minlength=len(paths))) - 1  # where each path ends
    ending = np.bincount(last_node, minlength=len(depth))
    members = within(total(ending))
    leaves = within(total(close == opens + 1))
    saved = within(total((members - 1) * size))
    smallest, parent = np.zeros(len(depth), np.int64), np.full(len(depth), -1)
    by_depth = np.argsort(depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        # the members of nodes of one depth are separate runs of rows
        first, after = node_row[level], node_row[level] + members[level]
        runs = np.append(ids[first[0]:after[-1]], np.iinfo(np.int64).max)
        smallest[level] = np.minimum.reduceat(runs, np.column_stack([first, after]).ravel() - first[0])[::2]
        if depth[level[0]]:
            parent[level] = above[np.searchsorted(above, level) - 1]
        above = level
    children = np.bincount(parent[1:], minlength=len(depth))

    # nodes of the first and of the last path may go on in another block
    keys: dict[int, bytes] = {}
    for k, path in ((0, paths[0]), (len(paths) - 1, paths[-1])):
        node = last_node[k]
        for key in prefix_keys(path)[::-1]:
            keys[int(node)] = key
            node = parent[node]
    begin = np.cumsum(ending) - ending
    listed = lambda some: ",".join(map(str, some.tolist())).encode()
    digest = lambda k: hashlib.sha256(listed(ids[begin[k]:begin[k] + ending[k]])).hexdigest()
    for at in range(0, len(depth), ROWS):
        own = np.arange(at, min(at + ROWS, len(depth)))
        yield _rows(
            key=[keys.get(k) for k in own.tolist()], parent_key=[keys.get(k) for k in parent[own].tolist()], conv_id=smallest[own],
            parent_conv_id=pa.array(smallest[parent[own]], mask=own == 0), depth=depth[own], n_convs=members[own], n_children=children[own],
            n_leaves=leaves[own], saved_tokens=saved[own],
            ends_sha256=[None if k in keys else digest(k) for k in own.tolist()])
    for k, key in keys.items():
        if pieces := [listed(ids[at:min(at + ENDS, begin[k] + ending[k])]) for at in range(begin[k], begin[k] + ending[k], ENDS)]:
            n = len(pieces)
            yield _rows(key=[key] * n, ends=pieces, piece=np.arange(n), part=[part] * n, block=[block] * n)


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one partition of sorted conversations, and its first and last path."""
    part, block = TaskContext.get().partitionId(), 0
    ids: list[int] = []
    paths: list[bytes] = []
    turns, before, first = 0, None, None

    def finish() -> Iterator[pa.RecordBatch]:
        if before is not None:
            yield shared_twice(before, paths[0])
        yield from block_nodes(np.array(ids, np.int64), paths, part, block)

    for batch in batches:
        for conv, path in zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist()):
            first = path if first is None else first
            ids.append(conv)
            paths.append(path)
            turns += 1 + len(path) // CODE
            if turns >= most:
                yield from finish()
                before, ids, paths, turns, block = path, [], [], 0, block + 1
    if ids:
        yield from finish()
        before = paths[-1]
    if first is not None:
        yield _rows(edge=[first, before], block=[0, 1], part=[part, part])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each key, which come in order."""
    key = running = None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], ["key", "digest"])
    for batch in batches:
        for k, piece in zip(batch["key"], batch["ends"]):
            if k.as_py() != key:
                if running:
                    yield done()
                key, running = k.as_py(), hashlib.sha256()
            else:
                running.update(b",")
            running.update(piece.as_py())
    if running:
        yield done()


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the codes of its turns in order. Texts are hashed where they are read, not shuffled."""
    role, text = (F.encode(F.coalesce(c, F.lit("")), "UTF-8") for c in ("role", "text"))
    digest = F.sha2(F.concat(F.encode(F.concat(F.octet_length(role), F.lit(":")), "UTF-8"), role, text), 256)
    code = F.concat(F.substring(digest, 1, 2 * CODE - 8), F.lpad(F.lower(F.hex(F.octet_length(text))), 8, "0"))
    coded = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                             code.alias("code")).alias("t"))
    if ids is not None:
        coded = coded.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    grouped = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return grouped.select("conv_id", F.unhex(F.array_join("t.code", "")).alias("path"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node at depth d stands for the first d turns, by role and text, of its ``n_convs`` member conversations. It is
    named by ``conv_id``, the smallest member, and ``depth``; ``parent_conv_id`` names the node one turn up (null for
    the root, depth 0). ``n_children`` and ``n_leaves`` (childless nodes of the subtree, the node included) describe its
    shape. ``saved_tokens`` sums, over the subtree, the UTF-8 bytes of each node's last text times its members but one.
    ``ends_sha256`` is the SHA-256 of the ascending, comma-joined ids of the members without further turns.

    ``ids`` may list further conversations, which have no turns. Null turns come first; equal ones are ordered by role
    and then by a hash of the text, and repeated rows are turns like any other. Null roles and texts are empty. Rows
    without a ``conv_id`` are left out, further columns ignored, and without conversations there are no nodes. A task
    holds the codes of one conversation at once (16 bytes per turn), never its texts.
    """
    known = lambda df: None if df is None else df.where("conv_id IS NOT NULL")
    paths = conversation_paths(known(turns), known(ids))
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = store(in_order.mapInArrow(partial(_blocks, most=block_turns), NODE), "trie-blocks")

    # the borders between partitions: two paths for each
    parts = sorted(r.part for r in found.where("edge IS NOT NULL AND block = 0").select("part").collect())
    following = turns.sparkSession.createDataFrame(list(zip(parts, parts[1:])), "part int, following int")
    edges = found.where("edge IS NOT NULL").select("part", "block", "edge")
    borders = (edges.where("block = 1").join(following, "part").select("following", F.col("edge").alias("before"))
               .join(edges.where("block = 0").select(F.col("part").alias("following"), F.col("edge").alias("after")), "following"))

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, after in zip(batch["before"], batch["after"]):
                yield shared_twice(before.as_py(), after.as_py())

    nodes = found.where("n_convs IS NOT NULL")
    shares = nodes.where("key IS NOT NULL").unionByName(borders.mapInArrow(twice, NODE))
    pieces = found.where("ends IS NOT NULL").select("key", "part", "block", "piece", "ends")
    digests = pieces.repartition("key").sortWithinPartitions("key", "part", "block", "piece").mapInArrow(_digests, "key binary, digest string")
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    spine = shares.groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                                       *(F.sum(c).alias(c) for c in counts))
    spine = store(spine.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(b""), 256))), "trie-spine")
    columns = ("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", *counts, "ends_sha256")
    # below a node that several blocks share, its smallest member is known only now
    parents = broadcast_if_small(spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    below = nodes.where("key IS NULL AND parent_key IS NOT NULL").unionByName(spine, allowMissingColumns=True).drop("parent_conv_id")
    return (nodes.where("key IS NULL AND parent_key IS NULL").select(*columns)
            .unionByName(below.join(parents, "parent_key", "left").select(*columns)))
