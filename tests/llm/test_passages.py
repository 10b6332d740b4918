"""Benchmark search and passage deduplication against plain Python versions and planted passages."""

import random
import re

from roofline.llm import decontaminate as dc
from roofline.llm import passage_dedup as pd

from .corpus import odd_documents, table


def by_hand(text, items, window=10):
    find = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    words, hit, names = find(text), set(), set()
    for name, item in items:
        own = find(item)
        size = min(window, len(own))
        wanted = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else set()
        for k in range(len(words) - size + 1) if size else ():
            if tuple(words[k:k + size]) in wanted:
                hit.update(range(k, k + size))
                names.add(name)
    return len(words), len(hit), sorted(n for n in names if n is not None)


def check(docs, benchmark, **options):
    items = [tuple(r) for r in benchmark.selectExpr("string(item_id)", "text").collect()]
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in dc.find_benchmark(docs, benchmark, **options).collect()}
    assert got == {i: by_hand(t, items) for i, t in texts.items()}


ODD_ITEMS = [("a", None), ("b", ""), ("c", "w5 W6"), ("d", " ".join(f"w{i}" for i in range(30, 50))), (None, "kept here"),
             ("e", "x y z x y z x y z x y z"), ("e", "x y z x y z x y z x y z"), ("f", "école")]


def test_odd_rows_in_one_and_in_many_parts(spark):
    benchmark = spark.createDataFrame(ODD_ITEMS, "item_id string, text string")
    check(odd_documents(spark), benchmark)
    check(odd_documents(spark), benchmark, part_chars=40)
    check(odd_documents(spark, []), benchmark)
    check(odd_documents(spark), benchmark.where("false"))


def test_shared_documents(spark):
    check(table(spark, "documents"), table(spark, "benchmark"))


def test_planted_passage_goes_and_clean_texts_stay(spark):
    rng = random.Random(8)
    sentence = lambda: " ".join(f"v{rng.randrange(10 ** 5)}" for _ in range(rng.randint(3, 14))).capitalize() + "."
    passage = " ".join(sentence() for _ in range(9))
    texts = [" ".join(sentence() for _ in range(20)) for _ in range(12)]
    for k in (2, 5, 9):
        texts[k] = f"{texts[k][:150]} {passage} {texts[k][150:]}"
    docs = odd_documents(spark, [None, "", *texts])
    found = pd.repeated_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {7, 11} and {r.first_doc_id for r in rows.values()} == {4}
    cut = {r.doc_id: r.text for r in pd.remove_passages(docs, found).collect()}
    whole = {r.doc_id: r.text for r in docs.collect()}
    for i, text in whole.items():
        r = rows.get(i)
        assert cut[i] == (text if r is None else text[:r.start] + text[r.end:])
    assert len(whole[7]) - len(cut[7]) > 0.7 * len(passage)


def test_no_passages_in_an_empty_table(spark):
    assert pd.repeated_passages(odd_documents(spark, [])).count() == 0


def repeated_by_hand(texts, size=25):
    """``(text, first word, words, earliest text)`` of the passages, by comparing all windows."""
    words = [t.lower().split() for t in texts]
    first, out = {}, []
    for i, own in enumerate(words):
        for k in range(len(own) - size + 1):
            first.setdefault(tuple(own[k:k + size]), i)
    for i, own in enumerate(words):
        runs = []
        for k in range(len(own) - size + 1):
            if (j := first[tuple(own[k:k + size])]) < i:
                if runs and k <= runs[-1][1]:
                    runs[-1][1:] = [k + size, min(j, runs[-1][2])]
                else:
                    runs.append([k, k + size, j])
        out += [(i, a, b - a, j) for a, b, j in runs]
    return sorted(out)


def check_passages(spark, texts):
    found = pd.repeated_passages(odd_documents(spark, texts)).collect()
    got = sorted((r.doc_id, len(texts[r.doc_id][:r.start].split()), r.n_words, r.first_doc_id) for r in found)
    assert got == repeated_by_hand(texts)
    assert all(len(texts[r.doc_id][r.start:r.end].split()) == r.n_words for r in found)
    return got


def test_passages_that_begin_and_end_in_mid_sentence(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"v{rng.randrange(10 ** 5)}" for _ in range(n))
    long, texts = prose(300), [prose(80) for _ in range(40)]
    texts[1], texts[4] = f"{prose(7)} {long} {prose(9)}", f"{prose(30)} {long} {prose(2)}"
    for k in range(6, 38, 2):  # any part of a text, from just too short on
        part = texts[k].split()[k:k + 18 + k]
        texts[k + 1] = f"{prose(k)} {' '.join(part)} {prose(11)}"
    texts[39] = f"{texts[8]} {texts[20][100:]} {texts[8]}"
    got = check_passages(spark, texts)
    assert (4, 30, 300, 1) in got and len(got) > 15


def test_passages_of_few_words_and_shared_documents(spark):
    rng = random.Random(4)
    check_passages(spark, [" ".join(rng.choice("ab") for _ in range(rng.randrange(200))) for _ in range(60)])
    rows = table(spark, "documents").select("doc_id", "text").orderBy("doc_id").collect()
    check_passages(spark, [r.text or "" for r in rows])


def test_passages_in_scripts_without_blanks(spark):
    rng = random.Random(5)
    for low, high in ((0x4E00, 0x9FA5), (0x3042, 0x3093), (0x0E01, 0x0E2E)):  # Chinese, Japanese, Thai letters
        prose = lambda n: "".join(chr(rng.randrange(low, high)) for _ in range(n))
        passage = f"{prose(30)}。{prose(30)}"
        texts = [prose(90), f"{prose(40)}{passage}{prose(5)}", f"{prose(8)} word {passage}{prose(50)}", prose(90)]
        row, = pd.repeated_passages(odd_documents(spark, texts)).collect()
        assert (row.doc_id, row.n_words, row.first_doc_id, texts[2][row.start:row.end]) == (2, 61, 1, passage)


def test_only_groups_of_shared_phrases_go_on(spark):
    """The filter loses no phrase of several documents and lets hardly any other pass."""
    groups = spark.range(4000).selectExpr("id AS doc_id", "xxhash64(IF(id % 4 = 0, id % 400, id)) AS a", "id % 4 = 0 AS shared")
    kept = pd.in_several_documents(groups.repartition(7)).collect()
    assert sum(r.shared for r in kept) == 1000
    assert len(kept) < 1010


def test_words_of_any_script_and_blank():
    texts = ["", " ", "one  Two\tthree ", " Éa bΣ　q\x85z\x1cx", "日本 x語 ab", "\U0001f600 a​b c"]
    for text in texts:
        starts, ends, digests = pd.words_of(text)
        found = list(pd.WORD.finditer(text))
        assert [(int(a), int(b)) for a, b in zip(starts, ends)] == [m.span() for m in found]
        assert digests == [pd.digests[m.group()] for m in found]


def test_words_between_blanks_are_digested_without_being_remembered():
    """Texts have no end of different words; capitals that become small by their place in a word do so in each one."""
    pd.digests.clear()
    texts = ["Plain Words AND more", "ΟΔΟΣ Σ ΣΑΣ'Σ. ΑΣ", "“İstanbul” ß ẞ x\x1fΣ", "café CAFÉ"]
    found = [pd.words_of(text)[2] for text in texts]
    assert not pd.digests
    assert found == [[pd.digests[word] for word in text.split()] for text in texts]
    assert found[3][0] == found[3][1]
