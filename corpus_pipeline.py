"""Corpus preprocessing: quality filtering, deduplication, decontamination, redaction, tokenization.

Each stage consumes the previous stage's output. All stages except the last return exactly their
input columns, regardless of name. Null text is treated as empty, text is never truncated, nulls
in other columns are preserved, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.credentials import redact_credentials
from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.importance import keep_good_documents
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.pieces import encode_documents
from holdfast.llm.queries import read_table
from holdfast.sources.workspace import ScratchSpace, materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents similar to those labelled good. Duplicate rows get the same decision."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the lowest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars` without dropping any rows."""
    return redact_credentials(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `token_ids`, `n_tokens` and `lossless`."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("quality_classifier", select_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with ScratchSpace() as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
