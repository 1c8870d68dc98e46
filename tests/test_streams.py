"""Streaming jobs match their batch equivalents regardless of micro-batch boundaries or replays."""

import shutil
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridgeloom.operators.topics import TopicModel
from ridgeloom.plans import streams, streams_sql
from ridgeloom.plans.flights_sql import DELAY_RATE_BY_CATEGORY, FLIGHT_INGEST_REPORT
from ridgeloom.sources.folders import VersionedFolder
from ridgeloom.sources.tables import stream_table
from ridgeloom.streaming.base import UpsertTable
from ridgeloom.streaming.flights import FlightIngest
from ridgeloom.streaming.topics import DriftingCenters
from tests import brute_force
from tests.support import assert_same_table, assert_same_vectors, load, rows, run_sql

SOURCES = {
    "stream_flight_ingest": "flight_lines",
    "stream_delay_scoring": "flight_lines",
    "stream_ratings_upsert": "ratings",
    "stream_rating_rmse": "ratings",
    "stream_recommend_requests": "rec_requests",
    "stream_topic_counts": "headlines",
    "stream_ridge_update": "regression_rows",
    "stream_gram_update": "matrix_rows",
}


@pytest.fixture(autouse=True)
def three_state_stores(configured):
    """Limit shuffle partitions: each run opens one state store per partition, which dominates its runtime."""
    with configured({"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def in_three_runs(spark, odd_tables, tmp_path, monkeypatch):
    """Return a runner that streams a randomly ordered table as three files and yields the query result after each.

    The second run fails right after its first write, forcing Spark to replay that micro-batch.
    """
    original_write = VersionedFolder.write

    def write_then_fail(self, version, df):
        original_write(self, version, df)
        raise InterruptedError

    def run_incrementally(query, source):
        data_dir = shutil.copytree(
            odd_tables,
            tmp_path / "tables",
            ignore=shutil.ignore_patterns(f"{source}.parquet"),
        )
        (data_dir / f"{source}.parquet").mkdir()
        table = load(odd_tables, source)
        for run_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                data_dir / f"{source}.parquet" / f"{run_index}.parquet",
            )
            if run_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(VersionedFolder, "write", write_then_fail)
                    query(spark, str(data_dir), str(tmp_path / "state"))
            yield query(spark, str(data_dir), str(tmp_path / "state")).toArrow()

    return run_incrementally


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_result_across_restarts(in_three_runs, odd_tables, name):
    *_, final_result = in_three_runs(getattr(streams, name), SOURCES[name])
    assert_same_table(
        final_result, run_sql(getattr(streams_sql, name.upper()), odd_tables)
    )


def test_ingest_counts_every_line_once(spark, in_three_runs, odd_tables, tmp_path):
    list(in_three_runs(streams.stream_flight_ingest, "flight_lines"))
    expected = run_sql(FLIGHT_INGEST_REPORT, odd_tables).select(
        ["total_lines", "bad_lines"]
    )
    assert_same_table(
        FlightIngest(spark, str(tmp_path / "state")).counts.read(), expected
    )


def test_category_codes_are_contiguous_and_stable(in_three_runs, odd_tables):
    assigned_codes, sizes = set(), []
    for table in in_three_runs(streams.stream_category_dictionary, "flight_lines"):
        dictionary = table.to_pandas()
        assert all(
            sorted(codes) == list(range(len(codes)))
            for _, codes in dictionary.groupby("feature").code
        )
        assert assigned_codes <= (
            assigned_codes := set(
                zip(dictionary.feature, dictionary.category, dictionary.code)
            )
        )
        sizes.append(len(assigned_codes))
    assert sizes[0] < sizes[-1]
    counts_sql = f"SELECT feature, category, flight_count FROM ({DELAY_RATE_BY_CATEGORY}) WHERE feature NOT LIKE 'do_'"
    assert_same_table(table.drop_columns("code"), run_sql(counts_sql, odd_tables))


def test_streaming_user_factors_match_batch_fit(in_three_runs, odd_tables):
    *_, final_result = in_three_runs(streams.stream_user_factors, "ratings")
    users = final_result.to_pandas()
    ratings = brute_force.split_ratings(odd_tables)
    movies = brute_force.saved_vectors(odd_tables, "movie")
    assert_same_vectors(
        dict(zip(users.user_id, users.features)),
        brute_force.least_squares(ratings, "user_id", movies),
    )
    assert users.rating_count.sum() == ratings.movie_id.isin(movies).sum()


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], buckets=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id AS key", f"{10 - batch_id}L AS value"
            ),
        )
    assert len(table.segments()) <= 4
    assert rows(table.read()) == [(0, 10), (1, 9), (2, 8), (3, 7), (4, 6), (5, 6)]


def test_small_upsert_does_not_rewrite_large_segments_or_other_buckets(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], buckets=4
    )
    table.upsert(0, spark.range(400).selectExpr("id AS key", "0L AS value"))
    initial_segments = set(table.segments())
    for batch_id in (1, 2):
        table.upsert(
            batch_id, spark.range(1).selectExpr("id AS key", f"{batch_id}L AS value")
        )
    [new_segment] = set(table.segments()) ^ initial_segments
    assert new_segment.size == 1 and rows(table.read()) == [
        (0, 2),
        *((key, 0) for key in range(1, 400)),
    ]
    [expired_path] = table.expired(keep_batches=1)
    assert not any(
        expired_path.endswith(segment.folder) for segment in table.segments()
    ) and not table.expired(2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that streams `(title, day)` headlines into two clusters with a ten-day weight half-life."""
    words_df = spark.createDataFrame(
        [("old", [2.0, 0.0]), ("new", [2.0, 2.0]), ("far", [-9.0, 0.0])],
        ["word", "vector"],
    )
    centers_df = spark.createDataFrame(
        [(7, [1.0, 0.0]), (8, [-9.0, 0.0])], ["cluster_id", "center"]
    )
    (tmp_path / "headlines.parquet").mkdir()

    def process_headlines(filename, headlines):
        timestamps = [
            None if day is None else datetime(2022, 1, 1, tzinfo=UTC) + timedelta(day)
            for _, day in headlines
        ]
        columns = {
            "title_id": range(len(timestamps)),
            "title": [title for title, _ in headlines],
            "published_at": timestamps,
        }
        pq.write_table(pa.table(columns), tmp_path / "headlines.parquet" / filename)
        job = DriftingCenters(
            spark,
            str(tmp_path / "state"),
            TopicModel(words_df, centers_df, 2),
            10,
            start_weight=2,
        )
        return rows(job.catch_up(stream_table(spark, str(tmp_path), "headlines")))

    return process_headlines


def test_centers_track_new_headlines_as_old_weights_decay(deliver):
    assert deliver("a", [("old", 0), ("old", 0)])[0] == (
        7,
        [1.5, 0.0],
        4.0,
        2,
        "old new far",
    )
    near_cluster, far_cluster = deliver(
        "b", [("new", 20), ("new", None), ("new", 99_999), ("old", 10), ("old", 10)]
    )
    assert near_cluster == (7, pytest.approx([1.9, 1.2]), 1 + 3 + 1, 7, "new old far")
    assert far_cluster[:4] == (8, [-9.0, 0.0], 0.5, 0)


def test_outlier_timestamps_do_not_block_center_updates(deliver):
    assert deliver("a", [("old", 0)] * 7 + [("old", 900)])[0][1:3] == (
        pytest.approx([1.8, 0]),
        10,
    )
    assert deliver("b", [("new", 10)] * 5)[0][1:3] == (pytest.approx([1.9, 1]), 10)
    assert deliver("c", [("far", 900)])[0][1:3] == (pytest.approx([1.9, 1]), 2.5)
    assert deliver("d", [("new", 10)] * 10)[0][1:3] == (pytest.approx([1.95, 1.5]), 5)


def test_streaming_topic_centers_count_every_headline_once(in_three_runs, odd_tables):
    *_, final_result = in_three_runs(streams.stream_topic_centers, "headlines")
    assert sum(final_result["title_count"].to_pylist()) == len(
        load(odd_tables, "headlines")
    )
    assert np.isfinite(final_result["center"].to_pylist()).all()
