"""Test that skew-aware operators match standard ones and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from holdfast.frames import bloom_prefilter, bloom_anti_join
from holdfast.operators.keys import with_gapless_keys, with_unique_keys
from holdfast.operators.skew import (
    SaltedFrame,
    SkewSplit,
    hot_keys,
    join_lookup,
    top_per_group,
)
from holdfast.operators.timelines import SkewAwareWindow
from holdfast.schema import Field, Table, text
from tests.builders import create_df, collect_sorted_rows, collect_sorted_values

EVENTS = Table("events", (text("key"), Field("seq", "int"), Field("value", "int")))
SKEWED_KEYS = ["hot"] * 6 + ["warm"] * 3


@pytest.fixture
def events():
    rng = random.Random(2)
    return [
        {
            "key": rng.choice([*SKEWED_KEYS, f"cold{seq % 40}"]),
            "seq": seq,
            "value": rng.choice([*[None] * 20, 1, 2, 3]),
        }
        for seq in rng.sample(range(400), 400)
    ]


@pytest.fixture
def skewed(spark, session_settings):
    """Yield a DataFrame of 300,000 rows, a third of which share the same key."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark_conf):
        yield spark.range(0, 300_000, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key"
        )


def get_max_partition_fraction(df):
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*"))).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_hot_keys_returns_only_high_frequency_keys(spark, skewed):
    assert hot_keys(skewed, "key") == (0,)
    assert hot_keys(skewed.selectExpr("nullif(key, 0) AS key"), "key") == (None,)
    assert hot_keys(spark.range(300_000), "id") == ()


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    lookup_df = spark.range(300_000).selectExpr("id AS key", "-id AS found")
    salted = SaltedFrame.of(skewed, "key")
    skew_split = SkewSplit.of(
        skewed.withColumn("seq", monotonically_increasing_id()), "key"
    )
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    for result_df in (
        salted.join(lookup_df).rows(),
        salted.flag_first(["key"], "first").rows(),
        SkewAwareWindow.of(skew_split, ["seq"])
        .with_earlier_count("n", lit(True))
        .rows(),
        with_unique_keys(skewed, "n", 0),
    ):
        assert get_max_partition_fraction(result_df) < 1 / 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(spark, events, how):
    events_df = create_df(spark, EVENTS, events + [{"key": None}] * 5)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold1", 2), (None, 3)], "key string, found int"
    )
    expected_df = events_df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        join_lookup(events_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_flag_first_marks_one_row_per_key_despite_duplicates(spark, events):
    events_df = create_df(spark, EVENTS, (events + [{"key": None, "seq": 0}]) * 3)
    flagged_df = SaltedFrame.of(events_df, "key").flag_first(["seq"], "first").rows()
    assert collect_sorted_rows(flagged_df.drop("first")) == collect_sorted_rows(
        events_df
    )
    earliest_df = events_df.groupBy("key").min("seq")
    assert collect_sorted_rows(
        flagged_df.where("first"), "key", "seq"
    ) == collect_sorted_rows(earliest_df)


@pytest.mark.usefixtures("as_if_large")
def test_skew_aware_window_propagates_values_across_blocks(spark, events):
    value = col("value")
    window = (
        SkewAwareWindow.of(
            SkewSplit.of(create_df(spark, EVENTS, events), "key"), ["seq"]
        )
        .with_previous("previous", value)
        .with_next("next", value)
        .with_earlier_count("earlier", value > 1)
    )

    def compute_expected_row(event):
        key_events = [
            other for other in events if other["key"] == event["key"] and other["value"]
        ]
        key_events.sort(key=lambda other: other["seq"])
        preceding = [
            other["value"] for other in key_events if other["seq"] < event["seq"]
        ]
        following = [
            other["value"] for other in key_events if other["seq"] > event["seq"]
        ]
        return (
            event["seq"],
            [None, *preceding][-1],
            [*following, None][0],
            sum(v > 1 for v in preceding),
        )

    actual = collect_sorted_rows(window.rows(), "seq", "previous", "next", "earlier")
    assert actual == sorted(map(compute_expected_row, events))


def test_top_per_group_includes_full_group_total(spark, events):
    top_df = top_per_group(create_df(spark, EVENTS, events), "key", ["seq"], 2, "seq")
    expected = []
    for key in sorted({event["key"] for event in events}):
        seqs = sorted(event["seq"] for event in events if event["key"] == key)
        expected += [
            (key, rank, seq, sum(seqs)) for rank, seq in enumerate(seqs[:2], 1)
        ]
    assert collect_sorted_rows(top_df, "key", "place", "seq", "total") == expected


@pytest.mark.usefixtures("as_if_large")
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    assert collect_sorted_values(
        bloom_prefilter(spark.range(100), spark.range(3), "id"), "id"
    ) == [0, 1, 2]
    df = spark.range(1_000_000)
    keys_df = spark.range(200_000)
    filtered_df = bloom_prefilter(df, keys_df, "id")
    assert (
        filtered_df.where("id < 200000").count() == 200_000
        and filtered_df.count() < 201_000
    )
    assert filtered_df.count() + bloom_anti_join(df, keys_df, "id").count() == 1_000_000


def test_unique_keys_are_dense_and_independent_of_partitioning(spark):
    def create_keyed_df(num_partitions):
        return with_unique_keys(
            spark.range(50_000).repartition(num_partitions), "key", 2**40, "id"
        )

    keys = collect_sorted_values(create_keyed_df(1), "key")
    assert len(set(keys)) == 50_000 and 2**40 < keys[0] and keys[-1] < 2**40 + 60_000
    assert collect_sorted_rows(create_keyed_df(1)) == collect_sorted_rows(
        create_keyed_df(7)
    )


def test_gapless_keys_follow_sort_order_across_range_partitions(skewed):
    keyed_df = with_gapless_keys(
        skewed.distinct().repartition(5), "place", -10, [desc("key")]
    )
    keys = sorted(
        {0, *(number for number in range(300_000) if number % 3)}, reverse=True
    )
    assert collect_sorted_rows(keyed_df, "place", "key") == list(enumerate(keys, -9))
