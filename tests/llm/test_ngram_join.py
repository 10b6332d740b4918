"""The n-gram join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from roofline.llm import ngram_join as nj

from .corpus import odd_documents, table


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def by_hand(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = lower(t).encode().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a, i in enumerate(ids):
        for j in ids[a + 1:]:
            x, y = sets[i], sets[j]
            if x and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    a1, b1 = find(i), find(j)
                    root[max(a1, b1)] = min(a1, b1)
    return {i: (len(sets[i]), find(i)) for i in sets}


def check(docs, size, percent):
    want = by_hand({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}, size, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nj.similar_groups(docs, size, percent).collect()}
    assert got == want


def edited(spark, seed, groups, copies, words, edits):
    """Made-up texts: groups of copies of one text, each with some words replaced."""
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(3000)}" for _ in range(words)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randrange(edits + 1)):
                own[rng.randrange(words)] = f"e{rng.randrange(10 ** 6)}"
            rows.append(" ".join(own))
    rng.shuffle(rows)
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(5)


def test_odd_rows(spark):
    check(odd_documents(spark), 3, 90)


def test_shared_documents(spark):
    check(table(spark, "documents"), 3, 90)


@pytest.mark.parametrize("block", [2048, 20])
def test_near_copies_around_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(nj, "BLOCK_DOCS", block)
    check(edited(spark, 3, 4, 60, 150, 9), 3, 90)


def test_long_documents(spark, monkeypatch):
    """Sets that are larger than the few parity bits can tell apart."""
    monkeypatch.setattr(nj, "BLOCK_DOCS", 8)
    check(edited(spark, 7, 4, 10, 6000, 300), 3, 90)


def test_parity_bits_never_exceed_the_difference():
    """All bits tell unlike sets of any size apart, and folding them keeps the bound."""
    a, b = (np.unique(np.random.default_rng(k).integers(0, 2 ** 63, 9000).astype(np.uint64)) for k in (1, 2))
    for other in (b, np.union1d(a[:8500], b[:400]), a):
        wide = [nj.parity(s) for s in (a, other)]
        apart = [int(np.bitwise_count(np.bitwise_xor(*[nj.folded(w, size) for w in wide])).sum()) for size in (128, len(wide[0]))]
        assert apart[0] <= apart[1] <= len(np.setxor1d(a, other))
    assert np.bitwise_count(nj.parity(a) ^ nj.parity(b)).sum() > nj._most_apart(len(a), len(b), 80)


def test_default_measure(spark):
    check(edited(spark, 5, 10, 20, 100, 6), nj.WORDS, nj.PERCENT)


def test_empty_table(spark):
    assert nj.similar_groups(odd_documents(spark, [])).count() == 0


def test_many_lists_are_compared_in_one_pass():
    """Partners are found within each list, also if it goes on in the next batch, and never between lists."""
    rng = np.random.default_rng(3)
    rows = []
    for h in range(300):
        base = rng.integers(0, 2 ** 63, 200).astype(np.uint64)
        for k in range(1 + h % 5):
            own = base.copy()
            if k % 2:
                own = rng.integers(0, 2 ** 63, 200 + 2000 * (h % 3 == 0 and k == 1)).astype(np.uint64)
            rows.append((h, 10 * h + k, len(own), k, nj.parity(np.sort(own)).tobytes()))
    rows.sort(key=lambda r: (r[0], r[2]))
    kinds = [("h", pa.int64()), ("doc", pa.int64()), ("n", pa.int64()), ("g", pa.int64()), ("bits", pa.binary())]
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), kinds)], [n for n, _ in kinds])
    out = [r for b in nj.partners_in_lists(["h"], 80)(batch.slice(k, 7) for k in range(0, len(rows), 7)) for r in b.to_pylist()]
    assert sorted(r["doc"] for r in out) == sorted(10 * h + k for h in range(300) for k in range(0, 1 + h % 5, 2) if h % 5 >= 2)
    assert all(r["lead"] // 10 == r["doc"] // 10 for r in out)
    assert len({r["lead"] for r in out}) == len({r["doc"] // 10 for r in out})


def test_few_documents_are_held_at_once():
    """However many texts come in one batch, their n-grams go out in small ones."""
    texts = [" ".join(f"w{k * 50 + i}" for i in range(100)) for k in range(3000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": texts})
    sketch = np.zeros(1 << nj.SKETCH_BITS, np.int64)
    out = list(nj.without_common([batch], 3, 90, sketch))
    assert sum(b.num_rows for b in out) == 3000 * 10
    assert max(b.num_rows for b in out) <= 10 * nj.DOCS_AT_ONCE
