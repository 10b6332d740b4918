"""Encoding, the token store and token counts against the libraries' own results."""

import os
import random
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from roofline.llm import bpe, token_counts, token_store
from roofline.llm.pieces import read_vocabulary, vocabulary_path
from roofline.session import fresh_dir

from .corpus import TEXTS, odd_documents, table


def library():
    t = Tokenizer.from_file(vocabulary_path())
    t.no_truncation()
    t.no_padding()
    return t


def coded(texts):
    return [e.ids for e in library().encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_made_up_words_equal_the_library():
    rng = random.Random(4)
    words = ["".join(rng.choices("aaabeehinorst'!.éß", k=rng.randint(1, 16))) for _ in range(20_000)]
    mine = bpe.WordBpe(read_vocabulary(vocabulary_path()))
    assert [list(mine.encode(w)) for w in words] == coded(words)


def test_every_character_equals_the_library():
    """All code points between letters, at a text's ends, and marks in any order."""
    points = [chr(k) for k in range(0x110000) if not 0xD800 <= k < 0xE000]
    rng = random.Random(6)
    marks = [c for c in points if unicodedata.combining(c)] + ["\u1de6", "\u08d2"]
    texts = [" ".join(f"A{c}b" for c in points[at:at + 32]) for at in range(0, len(points), 32)]
    texts += ["".join(rng.choices("HhJTaäİΣς\u212a ", k=2)) + "".join(rng.choices(marks, k=3)) + "x" for _ in range(20_000)]
    want = coded(texts)
    for coder in (bpe.WordBpe, token_store.LibraryCoder):
        mine = coder(read_vocabulary(vocabulary_path()))
        assert [t for t, ids in zip(texts, want) if mine.encode(t).tolist() != ids] == []


def test_ids_and_decoded_text(spark):
    for docs in (odd_documents(spark), table(spark, "documents")):
        path = vocabulary_path()
        got = {r.doc_id: (r.text, r.ids, r.decoded) for r in bpe.decode(bpe.encode(docs, path), path).collect()}
        assert {r.doc_id: (r.text, r.ids, r.decoded) for r in bpe.encode(docs, path, decoded="decoded").collect()} == got
        want = coded([t for t, _, _ in got.values()])
        assert [ids for _, ids, _ in got.values()] == want
        decode = library().decode
        assert [d for _, _, d in got.values()] == [decode(ids, skip_special_tokens=False) for ids in want]


def test_store_round_trip(spark):
    docs = odd_documents(spark).repartition(4)
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(docs, path, vocabulary_path())
    want = [[*ids, token_store.END_ID] for ids in coded(TEXTS)]
    start = 0
    for row, ids in zip(token_store.token_index(spark, path).orderBy("doc_id").collect(), want, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.ids for r in token_store.read_tokens(spark, path, [5]).collect()] == [want[5]]


def test_files_are_ordered_by_document(spark):
    """Start positions follow the documents, whatever the names of the files."""
    path = fresh_dir(spark, "tokens")
    for ids, name in (([7, 8], "a"), ([1, 2], "b"), ([4], "c")):
        token_store.write_tokens(spark.createDataFrame([(i, "one two") for i in ids], "doc_id long, text string").coalesce(1),
                                 f"{path}/{name}=1", vocabulary_path())
    rows = token_store.token_index(spark, f"{path}/*").orderBy("doc_id").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(1, 0), (2, 3), (4, 6), (7, 9), (8, 12)]


def test_section_counts_add_up(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS)
    encoder: tiktoken.Encoding = token_counts.encoding(read_vocabulary(ranks))[0]
    for r in token_counts.count_tokens(odd_documents(spark), ranks).collect():
        text = r.text or ""
        assert sum(s.n_tokens for s in r.sections) == len(encoder.encode_ordinary(text))
        assert "".join(text[s.start:s.end] for s in r.sections) == text
        assert len(r.sections) == text.count("\n") + 1


def test_long_white_space_runs():
    """Two million blanks or line breaks; shorter runs are counted as by the library alone."""
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    encoder, _ = token_counts.encoding(ranks)
    for run in (" " * 30, "\n" * 31, " \n\u2003" * 9, "\x1c" * 40):
        for text in (f"a{run}b", run, f"{run}!", f"a{run}", f"x{run}\ny{run}z"):
            want = encoder.encode_ordinary(text)
            assert token_counts.token_ids(text, encoder, run=20).tolist() == want
    for blank in " \n":
        ids = token_counts.token_ids(f"a{blank * 2_000_000}b", encoder)
        assert encoder.decode(ids.tolist()) == f"a{blank * 2_000_000}b"


def test_crossing_token_counts_where_it_begins(spark):
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    encoder, sizes = token_counts.encoding(ranks)
    text = "é one\n\n\n  two"
    starts, _, counts = token_counts.line_counts(text, encoder, sizes)
    at = [len(encoder.decode_bytes(encoder.encode_ordinary(text)[:k]).decode(errors="ignore")) for k in range(len(encoder.encode_ordinary(text)))]
    assert counts.tolist() == [sum(a <= x < b for x in at) for a, b in zip(starts, [*starts[1:], len(text)])]


def test_empty_tables(spark):
    docs, path = odd_documents(spark, []), fresh_dir(spark, "tokens")
    assert bpe.encode(docs, vocabulary_path()).count() == 0
    token_store.write_tokens(docs, path, vocabulary_path())
    assert token_store.token_index(spark, path).count() == 0


def test_a_task_encodes_a_large_batch_in_small_parts():
    texts = pa.array([str(k) for k in range(2 * bpe.TEXTS_AT_ONCE + 1)])
    parts = list(bpe.few_at_once(iter([texts, texts[:0]])))
    assert [len(p) for p in parts] == [bpe.TEXTS_AT_ONCE, bpe.TEXTS_AT_ONCE, 1]
    assert pa.concat_arrays(parts).equals(texts)


def test_workers_keep_no_texts_after_encoding(spark):
    docs = spark.range(400).selectExpr("concat('made up ', id, ' word', id) AS text").repartition(4)
    vocabulary = read_vocabulary(vocabulary_path())
    bpe.encode(docs, vocabulary_path()).write.format("noop").mode("overwrite").save()

    def remembered(batches):
        for _ in batches:
            coder = bpe.word_bpe(vocabulary)
            yield pa.RecordBatch.from_pydict({"n": [len(coder.chunks) + len(coder.pieces) + len(coder.fits)]})

    assert {r["n"] for r in spark.range(0, 4, 1, 4).mapInArrow(remembered, "n long").collect()} == {0}
