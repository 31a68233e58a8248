import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from holdfast.llm.batches import runs, sanitize_text
from holdfast.llm.components import connected_components
from holdfast.llm.groups import (
    salted_left_join,
    with_group_row_number,
    row_key,
    with_group_totals,
    drop_by_row_key,
)
from holdfast.llm.words import tokenize_lowercase
from holdfast.sources.workspace import ScratchSpace
from tests.llm.corpora import create_df, sorted_ids

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@given(
    st.lists(st.text("aAbÉé\x00\x1c \t\n\r\x0b ", max_size=30), min_size=2, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = tokenize_lowercase(pa.array(texts)[1:])
    words_per_doc = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts[1:]
    ]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_doc]
    all_words = [word for words in words_per_doc for word in words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


@given(st.lists(st.integers(0, 30), max_size=20))
def test_runs_batches_all_items_by_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in runs(np.array(sizes, np.int64), 10)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch[:-1]) < 10 for batch in batches)


def test_invalid_utf8_is_sanitized_before_reaching_python(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert invalid_df.select(sanitize_text()).first().text == "a�b"


def test_skewed_group_totals_and_row_numbers_span_partitions(spark, session_settings):
    skewed_df = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", "id")
    with session_settings(FORCE_SHUFFLE_CONF):
        totals = with_group_totals(
            skewed_df, "key", "id", count("*").alias("n"), having="n > 1"
        )
        totals = totals.withColumn("task", spark_partition_id()).collect()
        numbered_rows = with_group_row_number(
            skewed_df, "key", ["id"], "place"
        ).withColumn("task", spark_partition_id())
        numbered_rows = [row for row in numbered_rows.collect() if row.key == 0]
    assert len(totals) == 2000 and {row.n for row in totals} == {2000}
    assert sorted(row.place for row in numbered_rows) == list(range(2000))
    assert (
        len({row.task for row in totals})
        == len({row.task for row in numbered_rows})
        == 8
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, session_settings):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, nullif(id, 2999)) AS key", "id"
    )
    lookup_df = create_df(
        spark, [(0, "hot"), (2500, "a"), (2500, "b"), (None, "c")], "key long, v string"
    )
    with session_settings(FORCE_SHUFFLE_CONF):
        joined = salted_left_join(skewed_df, lookup_df, "key", "id").withColumn(
            "task", spark_partition_id()
        )
        joined = joined.collect()
    assert Counter(row[:3] for row in joined) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert len({row.task for row in joined if row.key == 0}) == 8


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain_nodes = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    with ScratchSpace() as scratch:
        roots = connected_components(
            create_df(spark, edges + edges, "a long, b long"), scratch
        )
        root_by_node = dict(roots.collect())
    assert root_by_node == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(201, 260), 300], 200
    )


def test_drop_by_row_key_matches_on_id_and_text(spark):
    docs = create_df(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, "c"), (2, None), (2, None)]
    )
    keys_to_drop = docs.where("text = 'a'").select(row_key())
    assert sorted_ids(drop_by_row_key(docs, keys_to_drop).collect()) == [1, 2, 2, None]
    duplicate_keys = docs.where("doc_id = 2").select(row_key())
    assert sorted(
        drop_by_row_key(docs, keys_to_drop, duplicate_keys).collect(), key=str
    ) == [
        (1, "b"),
        (2, None),
        (None, "c"),
    ]
