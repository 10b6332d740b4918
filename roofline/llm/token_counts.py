"""Token counts per section of a document.

A document is encoded once as a whole, so counts add up to its true length. Each token has a character span;
spans are joined to the sections by binary search, and a token that crosses a border belongs to the section in
which it begins.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import read_table

from .pieces import read_vocabulary

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern sees it. Its search gives up on runs of about a million, so long ones are cut beforehand.
BLANKS, LONG_RUN = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]", 100_000
SECTIONS = "array<struct<start:int, end:int, n_tokens:bigint>>"


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the number of bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def token_ids(text: str, encoder: tiktoken.Encoding, run: int = LONG_RUN) -> np.ndarray:
    """The ids of a text. The pattern takes a run of white space as one piece, but for its last character if more
    text follows; runs of ``run`` or more are encoded as that piece."""
    ids, at = [], 0
    for found in re.finditer(f"{BLANKS}{{{run},}}", text):
        end = found.end() - (found.end() < len(text))
        ids += [encoder.encode_to_numpy(text[at:found.start()], disallowed_special=()), encoder._encode_single_piece(text[found.start():end])]
        at = end
    return np.concatenate([*ids, encoder.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.int64)


def line_counts(text: str | None, encoder: tiktoken.Encoding, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character start and end of each line (its newline included) and the tokens that begin in it."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    first = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    starts = np.append(0, np.flatnonzero(data[first] == 0x0A) + 1)
    taken = sizes[token_ids(text, encoder)]
    begins = np.searchsorted(first, np.cumsum(taken) - taken, side="right") - 1
    counts = np.bincount(np.searchsorted(starts, begins, side="right") - 1, minlength=len(starts))
    return starts, np.append(starts[1:], len(first)), counts


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``sections`` (replaced if present): each line's character span and token count, in order.

    A null or empty text is one empty section without tokens. Text that looks like a special token is ordinary text.
    Every row is counted by itself, so repeated rows get the same sections.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks))

    @F.arrow_udf(SECTIONS)
    def sections_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, sizes = encoding(shared.value)
        for texts in batches:
            found = [line_counts(t.as_py(), encoder, sizes) for t in texts]
            ends = np.cumsum([0, *(len(x[0]) for x in found)], dtype=np.int32)
            start, end, n = (np.concatenate([np.zeros(0, np.int64), *(x[k] for x in found)]) for k in range(3))
            yield pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [start.astype(np.int32), end.astype(np.int32), n], ["start", "end", "n_tokens"]))

    return docs.withColumn("sections", sections_of("text"))


def section_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """One row per line of the whole ``documents`` table: its span and the tokens attributed to it."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    counted = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return counted.select("doc_id", F.posexplode("sections").alias("section", "s")).select("doc_id", "section", "s.*")
