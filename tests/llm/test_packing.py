"""Packed sequences: every token once, no gaps, and hardly more sequences than the tokens need."""

import zlib
from collections import defaultdict

import numpy as np

from roofline.llm import packing as P
from roofline.llm.pieces import read_vocabulary, vocabulary_path
from roofline.llm.token_store import LibraryCoder

from .corpus import odd_documents, table


def check(histogram, spare):
    patterns = P.pack_lengths(histogram)
    used, tokens, room = np.zeros_like(histogram), 0, len(histogram) - 1
    for pattern, n in patterns:
        assert sum(length * times for length, times in pattern) <= room and n > 0
        for length, times in pattern:
            used[length] += times * n
    assert (used == histogram).all()
    least = max(-(-int((histogram * np.arange(room + 1)).sum()) // room), int(histogram[room // 2 + 1:].sum()))
    assert sum(n for _, n in patterns) <= least * (1 + spare) + 1
    return patterns


def test_length_patterns():
    rng = np.random.default_rng(2)
    count = lambda lengths: np.bincount(np.clip(lengths, 1, 4096), minlength=4097)
    check(count(rng.lognormal(5.5, 1, 30_000).astype(int)), 0.001)
    check(count(rng.integers(1, 4097, 200_000)), 0.01)
    check(count(rng.integers(1500, 2600, 5_000)), 0.2)  # two to a sequence at most
    check(count(np.repeat([700, 1999], [50_000, 3])), 0.18)  # 5 of 700 leave room
    check(count(np.array([4096, 1, 1])), 0)
    assert P.pack_lengths(np.zeros(4097, int)) == []
    # a billion documents need no more patterns than a few thousand
    assert len(check(count(rng.lognormal(5.5, 1, 30_000).astype(int)) * 30_000, 0.001)) < 60_000


def test_places_hold_all_tokens(spark):
    coder = LibraryCoder(read_vocabulary(vocabulary_path()))
    for docs, room in ((odd_documents(spark).repartition(3), 4096), (odd_documents(spark).repartition(3), 16), (table(spark, "documents").repartition(5), 4096)):
        rows = P.pack_documents(docs, vocabulary_path(), room, with_ids=True).collect()
        whole, sequences = defaultdict(list), defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
            assert r.start == len(whole[r.doc_id]) == r.piece * room and r.length == len(r.ids)
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            whole[r.doc_id] += r.ids
            sequences[r.sequence_id].append((r.offset, r.length))
        assert whole == {d.doc_id: [*coder.encode(d.text), 1] for d in docs.collect()}
        for places in sequences.values():
            places.sort()
            assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= room
        assert len(sequences) <= 1.02 * sum(r.length for r in rows) / room + 2


def test_empty_table(spark):
    assert P.pack_documents(odd_documents(spark, []), vocabulary_path()).count() == 0
