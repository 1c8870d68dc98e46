"""Tests for embedding deduplication against a brute-force reference."""

import numpy as np
import pytest

from ridgeloom.functions.arrays import unit_rows
from ridgeloom.llm import embedding_dedup
from ridgeloom.llm.binary_codes import HammingIndex, learn_rotation
from ridgeloom.llm.embedding_dedup import embedding_duplicates
from tests.llm.support import components, table
from tests.support import rows

SCHEMA = "vec_id bigint, embedding array<float>"


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def get_actual_and_expected_duplicates(spark, vectors):
    vectors = vectors.astype(np.float32)
    unit_vectors = unit_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return (
        np.array(
            rows(
                embedding_duplicates(
                    table(spark, list(enumerate(vectors.tolist())), SCHEMA)
                )
            )
        ),
        adjacency,
    )


def test_rotation_reduces_quantization_error_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.geomspace(4, 0.2, 16)
    rotation = learn_rotation(points, rng)
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    assert np.abs(points @ rotation).sum() > 1.2 * np.abs(points).sum()
    unit_vectors = unit_rows(points + 3)
    bit_means = np.unpackbits(
        HammingIndex.fit(unit_vectors, 0.9, 8, 0.99).encode(unit_vectors), axis=1
    ).mean(axis=0)
    assert np.abs(bit_means - 0.5).max() < 0.12


@pytest.mark.parametrize("offset", [0.0, 1.5])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(1)
    base = unit_rows(rng.standard_normal((1500, 64)) + offset)
    actual, adjacency = get_actual_and_expected_duplicates(
        spark,
        np.vstack([base, rotate_vectors(base, rng.uniform(0.89, 0.92, 1500), rng)]),
    )
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all()
    assert actual[:, 1].sum() >= 0.99 * adjacency.sum() > 1500


def test_dense_clusters_exact_duplicates_and_chains_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    base = unit_rows(rng.standard_normal((300, 32)))
    dense_cluster = rotate_vectors(base[[0] * 400], rng.uniform(0.965, 1.0, 400), rng)
    angles = np.radians(np.arange(0, 200, 15))[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    actual, adjacency = get_actual_and_expected_duplicates(
        spark,
        rng.permutation(
            np.vstack([base, dense_cluster, base[[0, 1] * 150], 3 * chain])
        ),
    )
    roots = components(range(len(adjacency)), np.argwhere(adjacency).tolist())
    assert actual.tolist() == [
        [vec_id, adjacency[vec_id].sum(), root, vec_id == root]
        for vec_id, root in roots.items()
    ]


def test_invalid_vectors_have_no_matches(spark):
    unit_vector = [1.0, 0.0, 0.0]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [1.0, None, 0.0],
        [nan, 0.0, 0.0],
        [inf, 0.0, 0.0],
        [inf, 0.0, 0.0],
    ]
    valid_rows = [
        (10, unit_vector),
        (10, unit_vector),
        (11, [2e-40, 0.0, 0.0]),
        (12, [0.0, 3e38, 0.0]),
        (13, [1.0, 0.0]),
        (14, [5.0, 0.1]),
    ]
    result_df = embedding_duplicates(
        table(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (None, unit_vector)],
            SCHEMA,
        )
    )
    assert rows(result_df) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(10, 2, 10, True)] * 2,
        (11, 2, 10, False),
        (12, 0, 12, True),
        (13, 1, 13, True),
        (14, 1, 13, False),
    ]


def test_handles_empty_input(spark):
    assert rows(embedding_duplicates(table(spark, [], SCHEMA))) == []
