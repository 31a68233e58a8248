"""Synthetic documents for the tests."""

import random

import duckdb
import pyarrow as pa

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze ña ür ço".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept row row_key node root size shard slot group weight spans score log_weight sampling_key"
    " token_ids n_tokens words lines failures count _salt _word _bits"
).split()


def generate_words(seed, n_words=120):
    """Return a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed, n_words=120):
    return " ".join(generate_words(seed, n_words))


def create_df(spark, rows, ddl="doc_id long, text string"):
    schema = spark.createDataFrame([], ddl).schema
    columns = list(zip(*rows)) or [[] for _ in schema]
    table = pa.table([list(column) for column in columns], names=schema.names)
    return spark.createDataFrame(table, schema)


def create_documents_df(spark, texts):
    return create_df(spark, list(enumerate(texts)))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own {name}' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def sorted_ids(rows):
    return sorted((row.doc_id for row in rows), key=str)


def run_reference_sql(query, data_dir):
    """Run a DuckDB query on the documents in `data_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(query).fetchall())


LONG_TEXT = text("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, LONG_TEXT),
    (5, text("twice")),
    (5, text("twice")),
    (None, text("no id")),
    (6, "x" * 50_000),
    (7, "😀 \x00 é   İ"),
]
EDGE_CASE_IDS = sorted((doc_id for doc_id, _ in EDGE_CASE_ROWS), key=str)
