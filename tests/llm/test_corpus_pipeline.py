import pytest

import corpus_pipeline
from holdfast.llm.pieces import decode_documents
from tests.llm.corpora import create_df, sorted_ids, text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = text("item", 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus directory with clean documents 0 to 39, followed by one test case per stage."""
    texts = [text(seed) for seed in range(40)]
    texts += [text(0), f"{text(1)} one more", f"{text('leak')} {BENCHMARK_ITEM}"]
    # The password and the low-quality documents are synthetic test data.
    texts += [f"{text('secret')} password=madeup12345"]
    texts += [text(seed).replace(" ", " ### ") for seed in range(50, 61)]
    docs = [
        (doc_id, doc_text, None, "web", len(doc_text))
        for doc_id, doc_text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 44)) for doc_id in [*range(20), *range(44, 49)]]
    path = tmp_path_factory.mktemp("corpus")
    create_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark = create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    decoded_texts = {
        row.doc_id: row.text for row in decode_documents(encoded).collect()
    }
    clean_texts = {seed: text(seed) for seed in range(40)}
    assert decoded_texts == clean_texts | {43: f"{text('secret')} password=[REDACTED]"}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_cleaning_stages_preserve_schema_and_row_values(
    spark, folder, odd_docs, no_docs, stage
):
    cleaned_docs = stage(spark, odd_docs, folder)
    assert cleaned_docs.dtypes == odd_docs.dtypes
    assert set(cleaned_docs.collect()) == set(odd_docs.collect())
    assert stage(spark, no_docs, folder).collect() == []


def test_encoding_keeps_every_row(spark, folder, odd_docs, no_docs):
    encoded = corpus_pipeline.encode(spark, odd_docs, folder).drop("token_ids")
    assert sorted_ids(encoded.collect()) == sorted_ids(odd_docs.collect())
    assert corpus_pipeline.encode(spark, no_docs, folder).collect() == []
