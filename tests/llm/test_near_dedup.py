"""Tests for MinHash deduplication against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeloom.llm import near_dedup
from ridgeloom.llm.near_dedup import drop_near_duplicates, near_duplicates
from ridgeloom.llm.odd_sketch import MinHash
from tests.llm.support import (
    ascii_lower,
    components,
    odd_rows,
    generate_text,
    table,
    split_words,
)
from tests.support import rows


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_near_duplicates(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    roots = components(
        shingle_sets,
        [
            (a, b)
            for a, b in pairs
            if 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


@given(st.lists(st.text("aAbÄä \t\n\x0b ", max_size=40), min_size=1, max_size=6))
@settings(deadline=None)
def test_shingle_set_sizes_match_reference(texts):
    _, offsets = MinHash().shingle_sets(pa.array(texts))
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]


def test_odd_sketches_estimate_high_jaccard_similarity_within_tolerance():
    minhash = MinHash()
    words = generate_text(0, 1004).split()
    lengths = np.arange(750, 1001, 10)
    texts = pa.array(
        [" ".join(words[: length + 4]) for length in lengths] + [generate_text(1, 1000)]
    )
    sketches = minhash.odd_sketches(minhash.samples(*minhash.shingle_sets(texts)))
    hamming_distances = np.bitwise_count(sketches ^ sketches[-2]).sum(axis=1)
    np.testing.assert_allclose(
        minhash.similarity(hamming_distances[:-1]), lengths / 1000, atol=0.07
    )
    assert hamming_distances[:-1].max() < minhash.max_population < hamming_distances[-1]


def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SKETCHES_PER_BLOCK", 40)
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 40_000)
    rng = random.Random(0)
    chain = [generate_text(1, 120)]
    base_words = generate_text(4, 104).split()
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], rng.choice([2, 3, 3, 4]), rng))
    dense_cluster = [
        apply_random_edits(generate_text(2, 150), rng.choice([0, 1, 2, 4, 5, 6]), rng)
        for _ in range(400)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + seed, rng.randint(5, 40))}"
        for seed in range(150)
    ]
    borderline = [
        " ".join(base_words),
        " ".join(base_words[:79]),
        " ".join(base_words[26:]),
        "One two",
        "one\nTWO",
        "one two three",
    ]
    texts = (
        chain
        + dense_cluster
        + shared_prefix_texts
        + borderline
        + ["Ä b", "ä b", "", None]
    )
    docs = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    assert rows(near_duplicates(table(spark, docs))) == reference_near_duplicates(docs)


def test_reports_every_edge_case_row(spark):
    assert rows(
        near_duplicates(
            table(
                spark,
                odd_rows() + [(6, generate_text(5, 59_000)), (None, "no id at all")],
            )
        )
    ) == [
        (None, 1, None, True),
        (None, 1, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 3, 4, True),
        (4, 3, 4, True),
        (5, 59_996, 5, True),
        (6, 58_996, 5, False),
    ]


def test_keeps_one_full_row_per_cluster_with_saturated_bloom_filter(spark, budget):
    docs_df = table(
        spark,
        odd_rows(100)
        + [(100 + i, generate_text(5, 95)) for i in range(300)]
        + [(7, generate_text(7, 50))],
    )
    with budget(512):
        deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in rows(deduped_df)] == [None, 1, 2, 3, 4, 5, 7]


def test_handles_empty_input(spark):
    assert rows(near_duplicates(table(spark, []))) == []
