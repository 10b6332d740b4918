"""Line deduplication against a plain Python version."""

from collections import defaultdict

from roofline.llm import line_dedup as ld

from .corpus import odd_documents, table

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def by_hand(texts):
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def check(docs):
    want = by_hand({r.doc_id: r.text for r in docs.collect()})
    out = ld.dedup_lines(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out.collect()} == want
    assert set(docs.columns) <= set(out.columns)


def test_odd_rows(spark):
    check(odd_documents(spark))


def test_shared_documents(spark):
    check(table(spark, "documents"))


def test_empty_table(spark):
    assert ld.dedup_lines(odd_documents(spark, [])).count() == 0


def test_rows_without_an_id_stay(spark):
    line = "the same long line in all of them"
    docs = spark.createDataFrame([(None, line), (1, line), (2, line), (3, line), (3, line)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in ld.dedup_lines(docs).collect())
    assert got == [(0, line), (1, ""), (2, ""), (3, line), (3, line)]


def test_runs_merge_into_levels(spark):
    docs = spark.createDataFrame([(i, "one very long shared line\nand another long line " + "x" * (i % 3)) for i in range(9)],
                                 "doc_id long, text string")
    hashes = ld.line_hashes(docs)
    runs = ld.LineRuns(spark, fanout=2)
    for i in range(9):
        runs.add(hashes.where(f"doc_id = {i}"))
    assert [len(level) for level in runs.levels] == [1, 0, 0, 1]
    assert sorted((r.n_docs, r.last_doc) for r in runs.keys().collect()) == [(3, 6), (3, 7), (3, 8), (9, 8)]
