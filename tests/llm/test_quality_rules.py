"""The quality ledger against a plain Python count."""

import re

from roofline.llm import quality_rules as q

from .corpus import odd_documents, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = q.ledger(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(texts[r.doc_id]), r.doc_id


def test_measurements_of_odd_rows(spark):
    check(odd_documents(spark))


def test_measurements_of_the_shared_documents(spark):
    check(table(spark, "documents"))


def test_policies_read_the_bits(spark):
    rows = q.ledger(odd_documents(spark))
    n = {r.rule: (r.n_failed, r.n_only) for r in q.ablations(rows, "base").collect()}
    few = rows.where("n_words < 50").count()
    assert n["few_words"][0] == few
    assert rows.where(q.passes("base")).count() == rows.count() - n["few_words"][0] - n["repeated_words"][1]


def test_empty_table(spark):
    rows = q.ledger(odd_documents(spark, []))
    assert rows.count() == 0
    assert all(r.n_failed == 0 for r in q.ablations(rows, "v1").collect())
