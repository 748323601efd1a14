"""Repeated runs of lines, found by winnowing.

Every text becomes the sequence of its line hashes (lines without a word are
skipped). A run is a few lines in a row, or fewer that hold many words: a long
passage counts even if it is a single line. Of each run the smallest line hash
is selected as fingerprint, so two texts that share a run are sure to share a
fingerprint. Only the runs around repeated fingerprints are compared, each with
the first one like it. A longer match is all the runs in it, so it needs no
extension line by line, and a fingerprint that very many texts share never
leads to pairs of texts. Of equal runs the first one stays; lines that lie in a
later one are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from blotter.llm.common import documents, id_and_text, settled

#: Lines, or else words, from which a run is deleted when it occurs again.
RUN_LINES, RUN_WORDS = 3, 50
_ODD = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(text: str, run_lines: int = RUN_LINES,
                 run_words: int = RUN_WORDS) -> list[tuple[int, list[int], list[int]]]:
    """Selected fingerprints, each with the hashes and the places of the runs that selected it.

    A place is the run's first line, counting lines with a word, times
    ``run_lines``, plus its number of further lines. Runs that are long enough
    without their first line and without their last one add nothing and are
    left out.
    """
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    hashes = np.array([xxh64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines], dtype=np.uint64)
    words = np.cumsum([0, *(len(line.split()) for line in lines)])
    shorter, found = np.zeros(len(lines) + 1, dtype=bool), []
    for size in range(1, min(run_lines, len(lines)) + 1):
        enough = (words[size:] - words[:-size] >= run_words) | (size == run_lines)
        first = np.flatnonzero(enough & ~(shorter[:-1] & shorter[1:]))
        shorter = enough
        if len(first):
            windows = np.lib.stride_tricks.sliding_window_view(hashes, size)[first]
            runs = np.zeros(len(first), dtype=np.uint64)
            for column in windows.T:
                runs = (runs ^ column) * _ODD + np.uint64(1)
            found.append((first + windows.argmin(axis=1), runs.view(np.int64), first * run_lines + size - 1))
    if not found:
        return []
    chosen, runs, places = map(np.concatenate, zip(*found))
    order = np.argsort(chosen, kind="stable")
    chosen, runs, places = chosen[order], runs[order], places[order]
    starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return [(int(hashes[chosen[a]].view(np.int64)), runs[a:b].tolist(), places[a:b].tolist())
            for a, b in zip(starts, np.r_[starts[1:], len(chosen)])]


def _select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc, *found) for doc, text in zip(batch["doc_id"], batch["text"]) for found in fingerprints(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "print", "runs", "places"])


def without_lines(text: str, places: list[int], run_lines: int = RUN_LINES) -> tuple[str, int]:
    """The text without the lines of the runs at the given places, and how many lines that were."""
    gone = {line for at in places for line in range(at // run_lines, at // run_lines + at % run_lines + 1)}
    kept, at = [], 0
    for line in text.split("\n"):
        if line.strip():
            at += 1
            if at - 1 in gone:
                continue
        kept.append(line)
    return "\n".join(kept), len(gone)


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
def _deleted(text: pd.Series, places: pd.Series) -> pd.DataFrame:
    done = [(t, 0) if p is None else without_lines(t or "", p.tolist()) for t, p in zip(text, places)]
    return pd.DataFrame(done, columns=["text", "n_removed"])


def later_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``later``, the places of its runs that occur before it or earlier in it."""
    selected = settled(docs.where("doc_id is not null").mapInPandas(
        _select, "doc_id long, print long, runs array<long>, places array<int>"), "fingerprints")
    repeated = settled(selected.groupBy("print").count().where("count > 1").select("print"), "repeated-prints")
    runs = settled(selected.join(repeated, "print")
                   .select("doc_id", F.inline(F.arrays_zip(F.col("runs").alias("run"), F.col("places").alias("at")))),
                   "runs")
    first = settled(runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                            F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-runs")
    return (runs.join(first, "run").where(F.struct("doc_id", "at") != F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("at").alias("later")))


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with the remaining text, and ``n_removed`` lines.

    A line goes when it lies in a run of at least ``RUN_LINES`` lines or
    ``RUN_WORDS`` words that occurs earlier: in a document with a smaller id,
    or further up. White
    space around lines doesn't count. Null texts stay null. Rows with a null
    id are returned unchanged; repeated rows lose the same lines. A column that
    is already called ``n_removed`` is replaced.
    """
    later = settled(later_runs(id_and_text(docs, id_col, text_col)), "later-runs").select(
        F.col("doc_id").alias("_run_doc_id"), F.col("later").alias("_later_runs"))
    # The list grows with the corpus, so the join is a sort-merge join at any size.
    edited = docs.join(later.hint("merge"), F.col(id_col).cast("long") == F.col("_run_doc_id"), "left").withColumn(
        "_edited", _deleted(F.col(text_col).cast("string"), "_later_runs"))
    return edited.withColumns({text_col: F.col("_edited.text"), "n_removed": F.col("_edited.n_removed")}).drop(
        "_run_doc_id", "_later_runs", "_edited")


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table with repeated runs of lines deleted."""
    return remove_repeated_runs(documents(spark, data_dir)).select("doc_id", "text", "n_removed")
