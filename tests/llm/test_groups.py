"""Tests for Bloom filters, salted joins, blocked pairwise comparisons and connected components."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeloom.llm.bloom import PAGE_BYTES, BloomFilter
from ridgeloom.llm.components import EDGE_SCHEMA, connected_components
from ridgeloom.llm.groups import bounded_sample, join_groups, meet_in_blocks
from ridgeloom.runtime import frame_from_rows
from tests.llm.support import components


@pytest.mark.parametrize(
    "size, most_passed", [(2**27, 0.03), (2**13, 0.03), (2**10, 1.0)]
)
def test_bloom_filter_flags_all_duplicates_with_bounded_false_positive_rate(
    spark, budget, size, most_passed
):
    value_expr = "CASE WHEN id < 4096 THEN 0 WHEN id < 4112 THEN 1 WHEN id < 6000 THEN id DIV 2 ELSE id END"
    keys_df = spark.range(26_000).selectExpr("id", f"{value_expr} AS value")
    key_hash = F.xxhash64("value")
    with budget(size):
        bloom = BloomFilter.of_repeats(keys_df, key_hash)
    candidates_df, unique_df = bloom.split(keys_df, key_hash)
    assert PAGE_BYTES * bloom.table.count() <= size
    assert candidates_df.filter("id < 6000").count() == 6000
    assert candidates_df.count() + unique_df.count() == 26_000
    assert candidates_df.count() - 6000 <= most_passed * 20_000


def test_salted_join_spreads_hot_key_across_partitions(spark, configured):
    members_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    groups_df = members_df.groupBy("key").agg(F.count("*").alias("members"))
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    ):
        joined_rows = (
            join_groups(members_df, groups_df, "key", "id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined_rows) == list(range(30_000))
    assert (
        max(Counter(row.task for row in joined_rows if row.members == 10_000).values())
        < 3000
    )


def test_compares_cross_clique_pairs_exactly_once_in_bounded_blocks(spark):
    rows = [(0, member_id, max(member_id, 150), 1) for member_id in range(200)] + [
        (1, member_id, member_id, 1) for member_id in range(200, 205)
    ]
    rows += [(2, member_id, 300, 1) for member_id in range(300, 400)]

    def compare(left, right):
        block_members = [
            list(zip(block["id"].to_pylist(), block["clique"].to_pylist()))
            for block in (left, right)
            if block
        ]
        pairs = (
            [(a, b) for a in block_members[0] for b in block_members[1]]
            if right
            else combinations(block_members[0], 2)
        )
        cross_clique_pairs = [sorted([a[0], b[0]]) for a, b in pairs if a[1] != b[1]]
        return pa.record_batch(
            {
                "pair": cross_clique_pairs,
                "held": [sum(map(len, block_members))] * len(cross_clique_pairs),
            }
        )

    members_df = frame_from_rows(
        spark, rows, "group bigint, id bigint, clique bigint, weight bigint"
    )
    comparisons = meet_in_blocks(
        members_df, 20, compare, "pair array<bigint>, held bigint"
    ).collect()
    assert sorted(row.pair for row in comparisons) == [
        [a[1], b[1]] for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    ]
    assert max(row.held for row in comparisons) < 70


@pytest.mark.parametrize("size", [2**27, 128 * 300])
def test_connected_components_of_chain_star_and_random_graphs(spark, budget, size):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(600)] + [
        (5000, node) for node in range(4000, 4400)
    ]
    edges += [
        (rng.randrange(-500, -1), rng.randrange(-500, -1)) for _ in range(200)
    ] + [(7000, 7000), (2**62, 7001)]
    with budget(size):
        actual = connected_components(
            frame_from_rows(spark, edges, EDGE_SCHEMA)
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        components({node for edge in edges for node in edge}, edges).items()
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 100).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
