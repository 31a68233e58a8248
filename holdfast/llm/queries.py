"""Queries that run each text operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm import quality_rules
from holdfast.llm.credentials import CREDENTIAL_RULES, find_credentials
from holdfast.llm.decontamination import flag_contamination
from holdfast.llm.importance import resample_by_labels
from holdfast.llm.language_model import score_documents, train_language_model
from holdfast.llm.near_duplicates import find_near_duplicate_groups
from holdfast.llm.pieces import encode_documents
from holdfast.llm.sharding import assign_shards, stored_size
from holdfast.sources.workspace import new_folder

NUM_SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    text = coalesce("text", lit(""))
    doc_sizes = read_table(spark, sf_dir).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    assignments = assign_shards(
        doc_sizes, NUM_SHARDS, col("size"), together=col("text_hash")
    )
    return assignments.drop("text_hash").withColumn(
        "grown_shard", lit(None).cast("int")
    )


def credential_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credential spans, with per-kind counts and a digest of strong matches.

    A strong match is reported in full, so the span of a key-value assignment starts at the key.
    """
    strong_kinds = [rule.name for rule in CREDENTIAL_RULES if not rule.needs]
    kind_order = lit([rule.name for rule in CREDENTIAL_RULES])

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        kind = span["kind"]
        start = when(kind.isin(strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        formatted = concat_ws(":", kind, start, span["end"])
        return struct(
            start, array_position(kind_order, kind), formatted.alias("written")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_entry))["written"], ","
        )

    return find_credentials(read_table(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(array_distinct("spans.credential")).cast("long").alias("n_credentials"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, sf_dir)).drop(
        "n_rows", "row_key"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language model with 10% of the documents held out, then score every document."""
    docs = read_table(spark, sf_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_language_model(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return importance weights and sampling decisions, targeting the documents labelled good."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    return resample_by_labels(docs, read_table(spark, sf_dir, "labels")).drop("text")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialise each document's rule results and apply the minimal and standard policies."""
    results = quality_rules.materialize_rule_results(
        read_table(spark, sf_dir), new_folder(spark, "ledger")
    )
    outcomes = quality_rules.apply_policy(results, quality_rules.STANDARD)
    outcomes = outcomes.withColumn("base_failed", ~quality_rules.MINIMAL.keeps())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return outcomes.select(*leading_cols, *outcomes.drop(*leading_cols).columns)


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_documents(read_table(spark, sf_dir).select("doc_id", "text")).drop(
        "text"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the most severe match in each."""
    return flag_contamination(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
