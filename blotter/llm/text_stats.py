"""Statistics of whole texts, the inputs of the quality operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import id_and_text

COUNTS = ["n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_ends", "n_echo_words", "n_symbol_words"]
SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)

_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8)
_MARKS = np.frombuffer(b"!?;:,'\"()[]{}~^_=+@/\\-", dtype=np.uint8)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_word_count(codes: np.ndarray) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(codes) < 4:
        return 0
    windows = (codes[:-2] * _MIX + codes[1:-1]) * _MIX + codes[2:]
    _, where, seen = np.unique(windows, return_inverse=True, return_counts=True)
    often = seen[where] > 1
    covered = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        covered[shift:len(codes) - 2 + shift] |= often
    return int(covered.sum())


def repeated_line_count(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def statistics_of(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    of_byte = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).astype(np.uint64)
    n_lines, n_dup_lines = repeated_line_count(raw)
    last = np.fromiter((word[-1] for word in words), dtype=np.uint8, count=len(words))
    return (len(text), len(words), len(text) - int(of_byte[_SPACES].sum()), int(of_byte[_SYMBOLS].sum()),
            n_lines, n_dup_lines, repeated_word_count(codes), len(np.unique(codes)),
            int(of_byte[65:91].sum()), int(of_byte[48:58].sum()), int(of_byte[_MARKS].sum()),
            int(of_byte[46]), int((codes[1:] == codes[:-1]).sum()), int(np.isin(last, _SYMBOLS).sum()))


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = np.array([statistics_of(text) for text in batch["text"]], dtype=np.int64).reshape(-1, len(COUNTS))
        out = pd.DataFrame(rows, columns=COUNTS)
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
        yield out


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts per document; an empty or null text has zeros."""
    return id_and_text(docs, id_col, text_col).mapInPandas(_batches, SCHEMA)


def shares() -> dict[str, Column]:
    """Size-free features computed from the counts; an empty text has zeros."""
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "n_chars"),
        "symbol_word_share": share("n_symbol_words", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "echo_share": share("n_echo_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "distinct_share": share("n_distinct_words", "n_words"),
        "upper_share": share("n_upper", "n_chars"),
        "digit_share": share("n_digits", "n_chars"),
        "mark_share": share("n_marks", "n_chars"),
        "end_share": share("n_ends", "n_words"),
        "line_words": share("n_words", "n_lines"),
    }
