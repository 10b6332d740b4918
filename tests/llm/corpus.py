"""Small made-up document tables with odd rows, and readers for the shared tables."""

from __future__ import annotations

import os

LONG_LINE = "a line that is long enough to be compared"

#: Made-up texts: null, empty, blank, repeated, very long, odd characters, shared lines.
TEXTS = [
    None, "", "   \n\t\n", "one", "one two", "One two THREE", "one two three",
    "x y z " * 30, "word " * 20_000, f"{LONG_LINE}\nkept here\n {LONG_LINE.upper()} ", f"{LONG_LINE}\nsecond",
    f"start\n{LONG_LINE}\r\nend\n", "# $ % & * | < > ok", "Äpfel ÉCOLE İstanbul ΟΔΥΣΣΕΥΣ ǅ ﬁ 日本語 \u0000   é",
    "tail  \n\n\n", "it's 2024! they'll <|endoftext|> stop<|startoftext|>", f"second\n{LONG_LINE}\nsecond",
    " ".join(f"w{i}" for i in range(120)), " ".join(f"w{i}" for i in range(120)),
]


def odd_documents(spark, texts=None):
    """The made-up texts with extra columns whose names operators might use themselves."""
    rows = [(i, t, None if i % 3 else "en", f"n{i}", i, f"k{i}") for i, t in enumerate(TEXTS if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, words string, n_words int, key string")


def table(spark, name, folder="sf0.001"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))
