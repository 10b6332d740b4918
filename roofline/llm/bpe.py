"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

The encoding of a word is unique, and so is the last token of each of its prefixes. An automaton over the
vocabulary lists the tokens that end at each position. Of these, only one can follow the encoding of the text
before it: the one for which no merge would ever have crossed the cut. Its start is the back-pointer by which
the ids are read off at the end of the word.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import read_table

from .pieces import REMEMBERED, TextCoder, read_vocabulary, vocabulary_path

WORD_END = "</w>"
#: Texts whose ids and tokens are held at once; they take several times the room of the text.
TEXTS_AT_ONCE = 500
END = "\0"  # stands for the word end inside the automaton; no vocabulary symbol uses it


class WordBpe(TextCoder):
    """Encodes pieces by the last tokens of their prefixes."""

    def __init__(self, vocabulary: bytes):
        super().__init__(vocabulary)
        model = json.loads(vocabulary)["model"]
        self.ids = model["vocab"]
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.rank = {(a, b): k for k, (a, b) in enumerate(model["merges"])}
        self.made = {a + b: (k, a, b) for (a, b), k in self.rank.items()}
        self.fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        whole: dict[str, bool] = {}
        for token in [*(t for t in self.ids if t not in self.made), *self.made]:
            k, a, b = self.made.get(token, (-1, "", ""))
            # a token can only be used if its own text is encoded as this one token
            whole[token] = k < 0 or whole.get(a, False) and whole.get(b, False) and self.compatible(a, b, k)
            if whole[token]:
                text = token.removesuffix(WORD_END) + END * token.endswith(WORD_END)
                self.automaton.add_word(text, (len(text), self.ids[token]))
        self.automaton.make_automaton()

    def forget(self) -> None:
        super().forget()
        self.fits.clear()

    def compatible(self, left: str, right: str, before: int | float = float("inf")) -> bool:
        """Whether no merge of a rank under ``before`` crosses the cut between two tokens.

        The merges that built both tokens are undone from the last to the first. At each moment, the two
        symbols at the cut must not have had a merge that would have come first.
        """
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            (k, _, inner), (m, outer, _) = self.made.get(left, (-1, "", "")), self.made.get(right, (-1, "", ""))
            if k < 0 and m < 0:
                return True
            # of equal merges the left one comes first, so the right one is undone first
            if k > m:
                left, before = inner, k
            else:
                right, before = outer, m + 1

    def piece_ids(self, word: str) -> list[int]:
        word += END
        fits, fit, size = self.fits, self.fits.get, len(word)
        last, back = [-1] * (size + 1), [0] * (size + 1)  # the last token of each prefix, and where it starts
        for end, (length, token) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                if start := end - length:
                    if (before := last[start]) < 0:
                        continue
                    pair = before << 32 | token
                    if (ok := fit(pair)) is None:
                        ok = fits[pair] = self.compatible(self.tokens[before], self.tokens[token])
                    if not ok:
                        continue
                last[end], back[end] = token, start
        ids, end = [], size
        while end:
            ids.append(last[end])
            end = back[end]
        if len(fits) >= REMEMBERED:
            fits.clear()
        return ids[::-1]


@lru_cache(maxsize=1)
def word_bpe(vocabulary: bytes) -> WordBpe:
    """One encoder per Python worker, whatever the number of its tasks."""
    return WordBpe(vocabulary)


def id_lists(parts: list[np.ndarray]) -> pa.Array:
    """One list of ids per part."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts]))


def id_slices(lists: pa.Array) -> list[np.ndarray]:
    """The ids of each list; none for a null."""
    ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def token_texts(vocabulary: bytes) -> dict[int, str]:
    """What each id stands for, special tokens included."""
    spec = json.loads(vocabulary)
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def joined_tokens(ids: np.ndarray, token: dict[int, str]) -> str:
    return " ".join(map(token.__getitem__, ids.tolist()))


def few_at_once(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts in small batches, so that a task never holds the ids and tokens of a large one."""
    for batch in batches:
        for k in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(k, TEXTS_AT_ONCE)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the column ``ids`` (replaced if present) with the token ids of each text; null and empty texts have none.

    With ``decoded``, a column of that name also gets what :func:`decode` makes of the ids, in the same pass. Every
    row is encoded by itself, so repeated rows get the same ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("struct<ids:array<int>, decoded:string>" if decoded else "array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(shared.value)
        for texts in few_at_once(batches):
            parts = [bpe.encode(t.as_py()) for t in texts]
            if decoded:
                spelled = pa.array([joined_tokens(x, bpe.tokens) for x in parts], pa.string())
                yield pa.StructArray.from_arrays([id_lists(parts), spelled], ["ids", "decoded"])
            else:
                yield id_lists(parts)
        # Spark keeps the worker for later tasks, which may do something else and need the room
        bpe.forget()
        pa.default_memory_pool().release_unused()

    if not decoded:
        return docs.withColumn(ids, ids_of(text))
    both = docs.select("*", ids_of(text).alias("_coded"))
    return both.withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded")


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the tokens of ``ids`` joined by blanks, special tokens included.

    The vocabulary has no decoder of its own, so word ends stay visible. Null and empty lists give an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = token_texts(shared.value)
        for lists in batches:
            yield pa.array([joined_tokens(x, token) for x in id_slices(lists)], pa.string())

    return docs.withColumn(text, text_of(ids))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for the whole ``documents`` table."""
    path = vocabulary_path(tokenizers)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    both = encode(docs, path, decoded="decoded")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
