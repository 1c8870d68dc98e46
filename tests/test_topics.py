"""Tests for word vectors, k-means, related titles and the topic jobs."""

import os
import pickle
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeloom.jobs import resumable
from ridgeloom.jobs.topics import label_new_titles
from ridgeloom.operators import kmeans, related
from ridgeloom.operators.cell_index import InvertedIndex
from ridgeloom.operators.kmeans import cached_points, fit_kmeans
from ridgeloom.operators.related import approximate_neighbours
from ridgeloom.operators.skip_gram import (
    SkipGramSettings,
    fit_word_vectors,
    training_layout,
)
from ridgeloom.operators.top_matches import SearchSettings
from ridgeloom.operators.topics import label_centers
from ridgeloom.operators.words import title_vectors
from ridgeloom.plans import inputs, recommender, topics
from ridgeloom.runtime import CHECKPOINT_SETTING, MEMORY_BUDGET_SETTING, measure_bytes
from ridgeloom.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_table, load, read_parquet_output, to_pandas

MIN_TRAINING_SIZE = 4000


def headlines(data_dir):
    return load(data_dir, "headlines").to_pandas().sort_values("title_id")


def frequent_words(titles):
    counts = Counter(token for title in titles for token in brute_force.tokens(title))
    return {word: count for word, count in counts.items() if count >= 5}


def adjacent_word_similarity_gain(table, titles):
    """Return the mean cosine similarity of adjacent words minus the mean over all word pairs."""
    unit_vectors = dict(zip(table.word, brute_force.directions(np.stack(table.vector))))
    adjacent_pairs = {
        frozenset(pair)
        for words in map(brute_force.tokens, titles)
        for pair in zip(words, words[1:])
    }
    cosines = [
        np.dot(*map(unit_vectors.get, pair))
        for pair in adjacent_pairs
        if len(pair & unit_vectors.keys()) == 2
    ]
    total = sum(unit_vectors.values())
    return np.mean(cosines) - (total @ total - len(unit_vectors)) / (
        len(unit_vectors) * (len(unit_vectors) - 1)
    )


def assert_clustering_converged(table, points, count_column, k):
    """Check cluster sizes and convergence, and return the cost of each cluster."""
    centers = np.stack(table.center)
    labels, distances = brute_force.assign(points, centers)
    assert list(table.cluster_id) == list(range(len(table)))
    assert 0.9 * min(k, len(np.unique(points, axis=0))) <= len(table) <= k
    assert list(table[count_column]) == list(np.bincount(labels, minlength=len(table)))
    _, updated_distances = brute_force.assign(
        points, brute_force.move_centers(points, centers)
    )
    assert updated_distances.sum() > 0.99 * distances.sum() - 1e-9
    return np.bincount(labels, distances, len(table))


def assert_assignments_match_saved_model(assignments, titles, model_dir):
    words = brute_force.to_word_vector_dict(
        read_parquet_output(model_dir / "word_vectors").sort_values("word")
    )
    centers = read_parquet_output(model_dir / "centers").sort_values("cluster_id")
    labels, distances = brute_force.assign(
        brute_force.embed(titles, words), np.stack(centers.center)
    )
    unit_word_vectors = brute_force.directions(np.stack(list(words.values())))
    cosines = brute_force.directions(np.stack(centers.center)) @ unit_word_vectors.T
    topic_names = [
        " ".join(np.array(list(words))[np.argsort(-row.round(9), kind="stable")[:5]])
        for row in cosines
    ]
    assert list(centers.topic) == topic_names
    assert list(assignments.cluster_id) == list(labels)
    assert list(assignments.topic) == [topic_names[label] for label in labels]
    return distances


def topic_word_lift(assignments, titles):
    """Return the rate at which titles contain a word from their topic, divided by the rate with shuffled topics."""

    def match_rate(topic_names):
        pairs = zip(topic_names, map(brute_force.tokens, titles))
        return np.mean(
            [bool(set(name.split(" ")) & set(words)) for name, words in pairs]
        )

    return match_rate(assignments.topic) / match_rate(
        assignments.topic.sample(frac=1, random_state=0)
    )


def test_adjacent_words_have_more_similar_vectors(spark, tables):
    table = to_pandas(topics.word_vectors_fit(spark, tables))
    titles = headlines(tables).title
    vectors = np.stack(table.vector)
    assert dict(zip(table.word, table.occurrences)) == frequent_words(titles)
    assert vectors.shape == (len(frequent_words(titles)), 100)
    assert np.isfinite(vectors).all() and vectors.any(axis=1).all()
    assert adjacent_word_similarity_gain(table, titles) > 0.03


def test_word_vectors_are_deterministic_across_core_counts_and_memory_budgets(
    spark, tables, tmp_path
):
    expected = topics.word_vectors_fit(spark, tables)
    assert training_layout(sum(frequent_words(headlines(tables).title).values()))[1] > 1
    assert_same_table(topics.word_vectors_fit(spark, tables), expected, tolerance=0)

    settings = {
        MEMORY_BUDGET_SETTING: 100,
        CHECKPOINT_SETTING: tmp_path,
        "spark.sql.shuffle.partitions": 3,
    }
    options = " ".join(f"--conf {name}={value}" for name, value in settings.items())
    subprocess.run(
        [
            sys.executable,
            "-m",
            "ridgeloom",
            "query",
            "word_vectors_fit",
            tables,
            "--output",
            tmp_path / "out",
        ],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": f"--master local[2] {options} pyspark-shell"},
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    assert_same_table(spark.read.parquet(str(tmp_path / "out")), expected, tolerance=0)


def test_headlines_after_training_cutoff_do_not_affect_saved_model(
    spark, tables, tmp_path
):
    source_df = read_table(spark, tables, "headlines")
    rewritten = F.when(
        F.col("published_at") < topics.TRAINING_CUTOFF, F.col("title")
    ).otherwise(F.reverse("title"))
    for name, titles in (
        ("a", source_df),
        ("b", source_df.withColumn("title", rewritten).repartition(3)),
    ):
        label_new_titles(titles, topics.TRAINING_CUTOFF, str(tmp_path / name))
    for table in ("word_vectors", "centers"):
        assert_same_table(
            *(spark.read.parquet(str(tmp_path / name / table)) for name in "ab")
        )


def test_title_embeddings_are_unchanged_when_only_frequent_words_are_broadcast(
    spark, tables, budget
):
    expected = topics.embed_titles(spark, tables).toArrow()
    with budget(100_000):
        assert_same_table(topics.embed_titles(spark, tables), expected)


def test_warm_start_is_unchanged_when_memory_budget_is_exceeded(
    spark, odd_tables, budget
):
    expected = topics.title_kmeans_warm_start(spark, odd_tables)
    with budget(8000):
        assert_same_table(topics.title_kmeans_warm_start(spark, odd_tables), expected)


def test_word_vectors_do_not_depend_on_partitioning(spark, odd_tables):
    titles = read_table(spark, odd_tables, "headlines")
    assert_same_table(
        fit_word_vectors(titles.repartition(7)), fit_word_vectors(titles), tolerance=0
    )


def test_single_word_sentences_do_not_update_word_vectors(spark, odd_tables):
    titles = read_table(spark, odd_tables, "headlines")
    one_pass, three_passes = (
        fit_word_vectors(titles, SkipGramSettings(context="word", passes=n))
        for n in (1, 3)
    )
    assert_same_table(one_pass, three_passes, tolerance=0)


def test_label_centers_supports_skip_and_reverse_order(spark):
    words = spark.createDataFrame(
        [(name, [1.0, i / 10]) for i, name in enumerate("abcd")], ["word", "vector"]
    )
    centers = spark.createDataFrame([(0, [1.0, 0.0])], ["cluster_id", "center"])
    assert label_centers(centers, words, k=2).first().topic == "a b"
    assert (
        label_centers(centers, words, k=2, skip=1, best_first=False).first().topic
        == "c b"
    )
    assert label_centers(centers, words.limit(0)).first().words == []


def test_title_kmeans_converges(spark, any_tables):
    table = to_pandas(topics.title_kmeans_fit(spark, any_tables)).sort_values(
        "cluster_id"
    )
    points = brute_force.headline_vectors(any_tables)
    np.testing.assert_allclose(
        table.cost,
        assert_clustering_converged(table, points, "title_count", 100),
        atol=1e-9,
    )
    assert table.cost.sum() < ((points - points.mean(axis=0)) ** 2).sum() / 2


def test_wssse_does_not_increase_with_cluster_count(spark, any_tables):
    sweep = to_pandas(topics.cluster_count_sweep(spark, any_tables)).sort_values(
        ["k", "cluster_id"]
    )
    points = brute_force.headline_vectors(any_tables)
    assert (
        list(sweep.k.unique()) == [25, 50, 100, 200]
        and sweep.wssse.is_monotonic_decreasing
    )
    for k, table in sweep.groupby("k"):
        costs = assert_clustering_converged(table, points, "title_count", k)
        np.testing.assert_allclose(table.wssse, costs.sum(), atol=1e-9)


def test_taste_clusters_list_top_scoring_movies(spark, any_tables, output_of):
    output_dir = output_of(recommender)
    table = to_pandas(recommender.user_taste_clusters(spark, any_tables)).sort_values(
        "cluster_id"
    )
    users, movies = (
        dict(sorted(brute_force.saved_vectors(any_tables, side).items()))
        for side in ("user", "movie")
    )
    points = np.array(list(users.values()))
    np.testing.assert_allclose(
        table.cost,
        assert_clustering_converged(table, points, "user_count", 100),
        atol=1e-9,
    )
    assert table.cost.sum() < ((points - points.mean(axis=0)) ** 2).sum() / 2
    for cluster in table.itertuples():
        assert (
            list(cluster.movie_ids)
            == sorted(movies, key=lambda movie: -(movies[movie] @ cluster.center))[:5]
        )
    members = read_parquet_output(output_dir / "members").sort_values("user_id")
    assert list(members.cluster_id) == list(
        brute_force.assign(points, np.stack(table.center))[0]
    )


def test_kmeans_finds_rare_points_among_many_duplicates(spark):
    points = spark.range(20_000).selectExpr(
        "array(if(id < 12, double(id + 1), 0D), 1D) AS vector"
    )
    fit_k10, fit_k20 = fit_kmeans(cached_points(points), [10, 20])
    assert (len(fit_k10.centers), len(fit_k20.centers)) == (10, 13)
    assert fit_k20.costs.sum() == 0 and fit_k20.counts.sum() == 20_000


def test_kmeans_does_not_depend_on_partitioning(spark, small_tables):
    points = topics.embed_titles(spark, small_tables)
    [first], [second] = (
        fit_kmeans(cached_points(points.repartition(count)), [5]) for count in (1, 7)
    )
    np.testing.assert_allclose(first.centers, second.centers, atol=1e-9)


def test_kmeans_returns_last_fit_at_max_iterations_regardless_of_memory_budget(
    spark, budget, monkeypatch
):
    points = spark.range(5000).selectExpr(
        "array(sin(id), cos(7 * id), sin(id * id)) AS vector"
    )
    history = []
    original_measure = kmeans.measure_centers
    monkeypatch.setattr(
        kmeans,
        "measure_centers",
        lambda *args: history.append(original_measure(*args)) or history[-1],
    )
    [default_fit] = fit_kmeans(
        cached_points(points), [10], max_iterations=5, tolerance=0
    )
    assert (
        len(history) == 5
        and default_fit is history[-1][0]
        and all(fit.counts.sum() == 5000 for [fit] in history)
    )
    with budget(3000):
        [low_memory_fit] = fit_kmeans(
            cached_points(points), [10], max_iterations=5, tolerance=0
        )
    np.testing.assert_allclose(low_memory_fit.centers, default_fit.centers, atol=1e-12)


def reference_kmeans_refit(data_dir, iterations):
    points = brute_force.headline_vectors(data_dir)
    saved = load(data_dir, "topic_centers").to_pandas().sort_values("cluster_id")
    centers = np.stack(saved.center)
    for _ in range(iterations):
        centers = brute_force.move_centers(points, centers)
    return list(saved.cluster_id), centers, *brute_force.assign(points, centers)


def test_warm_start_matches_reference_kmeans(spark, any_tables):
    table = to_pandas(topics.title_kmeans_warm_start(spark, any_tables)).sort_values(
        "cluster_id"
    )
    cluster_ids, centers, labels, distances = reference_kmeans_refit(any_tables, 25)
    assert list(table.cluster_id) == cluster_ids
    assert list(table.title_count) == list(np.bincount(labels, minlength=len(centers)))
    np.testing.assert_allclose(np.stack(table.center), centers, atol=1e-9)
    np.testing.assert_allclose(
        table.cost, np.bincount(labels, distances, len(centers)), atol=1e-9
    )


def test_warm_start_resumes_from_checkpoint_after_interruption(
    spark, tables, tmp_path, monkeypatch
):
    calls = []
    original_measure = resumable.measure_centers

    def fail_on_fourth_call(*args):
        calls.append(len(calls))
        if len(calls) == 4:
            raise InterruptedError
        return original_measure(*args)

    def refit():
        titles = inputs.titles(spark, tables)
        model = inputs.saved_topics(spark, tables)
        return resumable.refit_centers(
            titles, model, str(tmp_path), iterations=4, save_every=2
        )

    monkeypatch.setattr(resumable, "measure_centers", fail_on_fourth_call)
    with pytest.raises(InterruptedError):
        refit()
    resumed = to_pandas(refit()).sort_values("cluster_id")
    assert len(calls) == 4 + 3
    np.testing.assert_allclose(
        np.stack(resumed.center), reference_kmeans_refit(tables, 4)[1], atol=1e-9
    )


def test_vocabulary_broadcast_is_skipped_for_labelling_and_compact_for_embedding(
    spark, monkeypatch
):
    words = spark.range(0, 9000, 1, 1).selectExpr(
        "string(id) AS word", "array_repeat(double(id), 50) AS vector"
    )
    centers = spark.range(1).selectExpr(
        "id AS cluster_id", "array_repeat(1D, 50) AS center"
    )
    titles = spark.range(1).selectExpr("id AS title_id", "'1 4' AS title")
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda x: payloads.append(pickle.dumps(x)) or broadcast(x),
    )
    assert label_centers(centers, words).first().topic == "1 10 100 1000 1001"
    assert max(map(len, payloads)) < 100_000
    assert title_vectors(titles, words, 50).first().vector == [2.5] * 50
    assert max(map(len, payloads)) < 9000 * 50 * 5
    scaled_words = words.selectExpr(
        "word", "transform(vector, value -> value / 3) AS vector"
    )
    assert (
        title_vectors(titles, scaled_words, 50).first().vector
        == [(1 / 3 + 4 / 3) / 2] * 50
    )


def assert_neighbour_recall(matches, ids, vectors):
    """Check that the top-5 neighbours are valid and recall is at least 80%.

    `matches` must have columns for the id, rank, neighbour id and cosine similarity, in that order.
    """
    matches = matches.set_axis(["id", "place", "other", "cosine"], axis=1).sort_values(
        ["id", "place"]
    )
    ids, normed = np.asarray(ids)[vectors.any(axis=1)], brute_force.directions(
        vectors[vectors.any(axis=1)]
    )
    assert list(zip(matches.id, matches.place)) == [
        (id_, rank) for id_ in ids for rank in range(1, 6)
    ]
    assert (
        not matches.duplicated(["id", "other"]).any()
        and (matches.id != matches.other).all()
    )
    cosines = matches.cosine.to_numpy().reshape(-1, 5)
    match_indices = ids.searchsorted(matches.other).reshape(-1, 5)
    np.testing.assert_allclose(
        cosines, np.einsum("ij,ikj->ik", normed, normed[match_indices]), atol=1e-9
    )
    assert (np.diff(cosines) <= 0).all()
    # Each vector matches itself, so the sixth-highest cosine belongs to its fifth-nearest neighbour.
    cutoffs = np.concatenate(
        [
            np.partition(batch @ normed.T, -6)[:, -6].copy()
            for batch in np.array_split(normed, 50)
        ]
    )
    assert (cosines >= cutoffs[:, None] - 1e-6).mean() >= 0.8


def test_related_titles_meet_recall_threshold(spark, any_tables):
    articles = headlines(any_tables).drop_duplicates("title")
    vectors = brute_force.embed(
        articles.title,
        brute_force.to_word_vector_dict(load(any_tables, "word_vectors").to_pandas()),
    )
    assert_neighbour_recall(
        to_pandas(topics.related_titles_approx(spark, any_tables)),
        articles.title_id,
        vectors,
    )


def test_related_titles_do_not_depend_on_memory_budget(spark, tables, budget):
    expected = topics.related_titles_approx(spark, tables).toArrow()
    with budget(8_000_000):
        assert_same_table(topics.related_titles_approx(spark, tables), expected)


def test_related_titles_shuffle_word_ids_and_match_full_vector_search(
    spark, small_tables, monkeypatch
):
    titles, words = (
        read_table(spark, small_tables, name) for name in ("headlines", "word_vectors")
    )
    shuffled = []
    original_search = related.search_groups
    monkeypatch.setattr(
        related,
        "search_groups",
        lambda *args: shuffled.extend(args[:2]) or original_search(*args),
    )
    matches = related.related_articles(titles, words).toArrow()
    assert [measure_bytes(df) < 200 * df.count() for df in shuffled] == [True, True]
    vectors = title_vectors(
        titles.groupBy("title").agg(F.min("title_id").alias("id")), words
    )
    assert_same_table(
        approximate_neighbours(vectors, 100).toDF(*matches.column_names),
        matches,
        tolerance=0,
    )


def test_inverted_index_meets_recall_threshold():
    rng = np.random.default_rng(0)
    vectors = brute_force.directions(
        rng.normal(size=(40, 20)).repeat(200, axis=0) + rng.normal(size=(8000, 20))
    )
    table = pa.table({"match_id": range(len(vectors)), "vector": vectors.tolist()})
    index = InvertedIndex(table, SearchSettings(5, skip_self=True, rough=True))
    matches = pa.Table.from_batches(
        index.best(table.rename_columns(["query_id", "vector"]))
    )
    assert_neighbour_recall(matches.to_pandas(), range(len(vectors)), vectors)


def test_approximate_neighbours_handle_skewed_cell_sizes(spark, monkeypatch):
    monkeypatch.setattr("ridgeloom.operators.related.CELL_SIZE", 64)
    monkeypatch.setattr("ridgeloom.operators.related.GROUP_ROWS", 250)
    rng = np.random.default_rng(0)
    dense_clusters = (
        rng.normal(size=(12, 6)).repeat(50, axis=0) + rng.normal(size=(600, 6)) / 100
    )
    vectors = np.vstack(
        [np.ones((400, 6)), dense_clusters, rng.normal(size=(30, 6)), np.zeros((3, 6))]
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    assert_neighbour_recall(
        to_pandas(approximate_neighbours(df, 6)), range(len(vectors)), vectors
    )


def test_topic_job_output_matches_saved_model(spark, any_tables, output_of):
    titles = headlines(any_tables)
    output_dir = output_of(topics)
    assignments = to_pandas(topics.news_topics_job(spark, any_tables)).sort_values(
        "title_id"
    )
    assert list(assignments.title_id) == list(titles.title_id)
    distances = assert_assignments_match_saved_model(
        assignments, titles.title, output_dir
    )
    np.testing.assert_allclose(assignments.distance2, distances, atol=1e-9)
    assert read_parquet_output(output_dir / "report").wssse[0] == pytest.approx(
        distances.sum()
    )
    assert sorted(read_parquet_output(output_dir / "members").title_id) == list(
        assignments.groupby("cluster_id").head(25).title_id
    )
    if len(titles) >= MIN_TRAINING_SIZE:
        assert assignments.cluster_id.nunique() >= 80
        assert topic_word_lift(assignments, titles.title) >= 1.5


def test_topic_inference_uses_model_trained_on_titles_before_cutoff(
    spark, any_tables, output_of
):
    titles = headlines(any_tables)
    output_dir = output_of(topics)
    assignments = to_pandas(topics.topic_inference_job(spark, any_tables)).sort_values(
        "title_id"
    )
    is_training = titles.published_at < topics.TRAINING_CUTOFF
    vocab = frequent_words(titles.title[is_training])
    new_titles = titles[~is_training]
    assert set(read_parquet_output(output_dir / "word_vectors").word) == vocab.keys()
    assert list(assignments.title_id) == list(new_titles.title_id)
    counts = [
        (len(words), sum(word in vocab for word in words))
        for words in map(brute_force.tokens, new_titles.title)
    ]
    assert list(zip(assignments.token_count, assignments.known_tokens)) == counts
    assert_assignments_match_saved_model(assignments, new_titles.title, output_dir)
    if is_training.sum() >= MIN_TRAINING_SIZE:
        assert topic_word_lift(assignments, new_titles.title) > 1
