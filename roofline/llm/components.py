"""Connected components of a link table, in a few joins over links and never in one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roofline.session import store

#: Links that one task shortens at once, in some 50 MB.
TASK_LINKS = 250_000


class Forest(dict):
    """Disjoint sets; the smallest member names each set."""

    def find(self, x: int) -> int:
        while (up := self.setdefault(x, x)) != x:
            self[x] = self.setdefault(up, up)
            x = up
        return x

    def join(self, x: int, y: int) -> bool:
        """Whether the two were in different sets until now."""
        x, y = self.find(x), self.find(y)
        self[max(x, y)] = min(x, y)
        return x != y


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links from each member to the smallest one."""
    forest = Forest()
    for batch in batches:
        for x, y in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            forest.join(x, y)
    pairs = [(x, root) for x in list(forest) if (root := forest.find(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["u", "v"])


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as stored, with their number and a sum of their digests, both taken while they are written."""
    seen = Observation()
    out = store(links.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest")), "links")
    return out, (seen.get["n"], seen.get["digest"])


def components(links: DataFrame) -> DataFrame:
    """``u`` and ``v`` for every linked id ``u`` that is not the smallest id ``v`` of its component.

    ``links`` has two id columns. Partitions first shorten their own links, and then those of as many partitions as
    make up ``TASK_LINKS``. If several tasks were needed for that, every id passes the smallest neighbour on, to its
    larger and to its smaller neighbours in turn, until nothing changes.
    """
    shorten = lambda df: df.mapInArrow(_shorten, "u bigint, v bigint")
    edges, state = _stored(shorten(links))
    tasks = -(-state[0] // TASK_LINKS)
    if tasks:
        edges, state = _stored(shorten(edges.coalesce(tasks)))
    while tasks > 1:
        lowest = edges.union(edges.select("v", "u")).groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        wide = edges.join(lowest, "v").select("u", F.least("v", "m").alias("v")).distinct()
        parent = wide.groupBy("u").agg(F.min("v").alias("m"))
        deep = wide.join(parent, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = state
        edges, state = _stored(deep.union(parent.select("u", "m")).distinct())
        if state == before:
            break
    return edges
