"""From raw documents to packed training sequences.

Each stage gets what the stage before it kept. The first four return documents
with the columns they came with; the last one returns the packing. In every
stage a null text counts as empty, rows without an id are never dropped, rows
that share an id stay or go together, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.common import documents, settled
from blotter.llm.line_dedup import remove_repeated_runs
from blotter.llm.packing import TOKENIZER, pack
from blotter.llm.quality_classifier import score_quality
from blotter.llm.secret_scan import mask_secrets
from blotter.llm.simhash import near_duplicates
from blotter.llm.tokens import tokenizer_definition


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ids are in ``rejected``; rows with a null id stay."""
    return docs.join(settled(rejected.select("doc_id").distinct(), "rejected").hint("merge"), "doc_id", "left_anti").select(
        *docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are scored as texts without words."""
    scores = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, scores.where("predicted = 0"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur in an earlier document or further up."""
    return remove_repeated_runs(docs).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; null and empty texts form a group."""
    return without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; rows without an id stay as they are."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; an empty one takes up the place of its end mark."""
    return pack(docs, tokenizer_definition(TOKENIZER))


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
