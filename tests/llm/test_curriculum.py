"""Tests for curriculum-based source mixing."""

import random

import numpy as np
import pytest

from ridgeloom.llm.curriculum import (
    Curriculum,
    capped_shares,
    round_robin,
    mix_sources,
    number_stored_rows,
    place_documents,
)
from ridgeloom.llm.groups import materialize
from ridgeloom.llm.queries import CURRICULUM
from tests.llm.support import odd_rows, table
from tests.support import rows, to_pandas

SCHEMA = "doc_id bigint, text string, source string"


def corpus(spark, source_counts):
    rng = random.Random(0)
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return table(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 9), source)
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
    )


def test_allocation_redistributes_excess_within_caps():
    weights = np.array([3.0, 1, 2, 0])
    assert capped_shares(120, weights, np.array([10, 200, 50, 9])).tolist() == [
        10,
        60,
        50,
        0,
    ]
    assert capped_shares(120, weights, np.array([10, 20, 0, 9])).tolist() == [
        10,
        20,
        0,
        0,
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, configured):
    docs_df = corpus(spark, {"b": 1500, None: 900, "Z": 60, "é": 900})
    placements_pdf = to_pandas(place_documents(docs_df, CURRICULUM))
    placements_pdf["taken"] = placements_pdf["size"] * placements_pdf.positions.map(len)
    source_totals = (
        placements_pdf.fillna({"source": "￿"})
        .groupby("source")
        .agg({"size": "sum", "taken": "sum", "target": "max"})
    )
    expected_targets = capped_shares(
        1.5 * source_totals["size"].sum(),
        np.array([3.0, 1, 2, 3]),
        2 * source_totals["size"].to_numpy(),
    )
    np.testing.assert_allclose(source_totals.target, expected_targets)
    assert (
        abs(source_totals.taken - source_totals.target) <= 4.5
    ).all() and placements_pdf.positions.map(len).max() == 2
    assert (
        placements_pdf.positions[placements_pdf.taken > 0]
        .map(min)
        .is_monotonic_increasing
    )
    expected = rows(place_documents(docs_df, CURRICULUM))
    with configured({"spark.sql.shuffle.partitions": 3}):
        assert rows(place_documents(docs_df.repartition(5), CURRICULUM)) == expected


def test_source_proportions_follow_weight_schedules(spark):
    docs_df = corpus(
        spark, {"falling": 3000, "level": 3000, "muted": 3000, "rising": 3000}
    )
    mixed_df = mix_sources(
        docs_df,
        Curriculum(round_robin((2, 0), (1,), (0, 0, 0, 0), (0, 1, 2)), volume=0.6),
    )
    assert mixed_df.columns == docs_df.columns
    word_sources = np.array(
        [row.source for row in mixed_df.collect() for _ in row.text.split()]
    )
    for decile, decile_sources in enumerate(np.array_split(word_sources, 10)):
        proportions = [
            np.mean(decile_sources == source)
            for source in ("falling", "level", "muted", "rising")
        ]
        progress = (decile + 0.5) / 10
        np.testing.assert_allclose(
            proportions, [2 * (1 - progress) / 3, 1 / 3, 0, 2 * progress / 3], atol=0.01
        )


def test_handles_edge_case_rows(spark):
    docs_df = table(
        spark, [(*row, None) for row in odd_rows()] + [(6, "", "only empty")], SCHEMA
    )
    two_epoch_curriculum = Curriculum(round_robin((0, 1, 0)), volume=2, max_epochs=2)
    placements_df = place_documents(docs_df, two_epoch_curriculum).selectExpr(
        "doc_id", "size", "cardinality(positions)"
    )
    assert rows(placements_df) == [
        (None, 4, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 7, 2),
        (4, 7, 2),
        (5, 60_000, 2),
        (6, 0, 0),
    ]
    assert [row[0] for row in rows(mix_sources(docs_df, two_epoch_curriculum))] == [
        None,
        None,
        4,
        4,
        4,
        4,
        5,
        5,
    ]


@pytest.mark.parametrize("size", [2**27, 16])
def test_sequence_numbers_follow_write_order(spark, budget, size):
    materialized_df = materialize(
        spark.range(0, 3000, 1, 5).selectExpr(
            "id AS index", "sha2(string(id % 700), 256) AS path"
        ),
        "mix",
    )
    with budget(size):
        assert rows(number_stored_rows(materialized_df, ["index"])) == [
            (i, i) for i in range(3000)
        ]


def test_sequence_numbers_are_null_for_unmaterialized_rows(spark):
    assert rows(number_stored_rows(spark.range(2), ["id"])) == [(0, None), (1, None)]


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="schedule"):
        place_documents(corpus(spark, {"a": 1}), Curriculum(round_robin((1, -1))))


def test_handles_empty_input(spark):
    assert rows(place_documents(table(spark, [], SCHEMA), CURRICULUM)) == []
