import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from acequia.operators import skew
from acequia.runtime import create_literal_df
from tests.brute_force import group_by
from tests.support import assert_rows_equal, get_query_plan, collect_rows, settings


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where 50% of rows share one hot key and 10% have a null key."""
    keys = ["hot"] * 500 + [None] * 100 + [f"k{i % 80}" for i in range(400)]
    return create_literal_df(
        spark,
        [(key, seq, seq % 7) for seq, key in enumerate(keys)],
        "key string, seq int, n int",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, rows, either_size, how):
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("x", 5)],
        "key string, v int",
    )
    assert_rows_equal(
        skew.join_lookup(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_lookup_above_broadcast_threshold_uses_salted_join(rows, as_if_huge):
    assert "_salt" in get_query_plan(
        skew.join_lookup(rows, rows.select("key").distinct(), ["key"])
    )


def test_mismatched_join_key_types_raise(spark, rows):
    with pytest.raises(TypeError, match="same types"):
        skew.join_lookup(rows, spark.range(1).toDF("seq"), ["seq"])


def test_salted_join_spreads_exact_duplicates_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(800, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = skew.salted_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        ).values()
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 400


def test_skew_split_isolates_only_hot_keys(rows, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 125)
    regular_df, skewed_df = skew.split_crowded(rows, ["key"])
    assert_rows_equal(skewed_df.groupBy("key").count(), [("hot", 500)])
    assert regular_df.count() == 500
    assert skew.split_crowded(rows, ["seq"])[1] is None


def test_running_totals_match_cumulative_sum(rows, either_size):
    repartitioned_df = rows.repartition(5, F.hash("seq"))
    expected = []
    for group_rows in group_by(rows.collect(), lambda row: row.key).values():
        prefix_sums = list(accumulate((row.n for row in group_rows), initial=0))
        expected += [
            (*row, preceding_sum, prefix_sums[-1])
            for row, preceding_sum in zip(group_rows, prefix_sums)
        ]
    assert_rows_equal(
        skew.add_running_totals(repartitioned_df, ["key"], "seq", ["n"]), expected
    )


def test_running_totals_without_partition_keys(spark, either_size):
    positions = random.Random(1).sample(range(50), 50)
    df = create_literal_df(spark, [(pos, 1) for pos in positions], "place int, n int")
    assert_rows_equal(
        skew.add_running_totals(df, [], "place", ["n"]),
        [(pos, 1, pos, 50) for pos in positions],
    )
