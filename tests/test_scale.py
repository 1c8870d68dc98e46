"""Scalability and fault tolerance: query plans, data skew, size limits, cache loss and task retries."""

import io
import re
import tracemalloc
from contextlib import redirect_stdout
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import whole_groups
from ridgeloom.operators.factor_model import join_actuals
from ridgeloom.operators.gram import gram_matrix
from ridgeloom.operators.lookup import lookup_join
from ridgeloom.operators.partials import cached_blocks, sum_to_array
from ridgeloom.operators.ratings import latest_ratings, valid_ratings
from ridgeloom.operators.top_matches import CandidateIndex, SearchSettings, top_matches
from ridgeloom.plans.registry import all_queries
from ridgeloom.runtime import CHECKPOINT_SETTING, collect_if_small, scratch_folder
from ridgeloom.sources.tables import read_table
from tests.support import assert_same_table, rows

QUERIES = all_queries()
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def get_explain_output(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that runs a query and concatenates the physical plans of its result and checkpoints."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_explain_output(df)) or original_checkpoint(df),
    )
    return lambda name, data_dir: get_explain_output(
        QUERIES[name](spark, data_dir)
    ) + "".join(plans)


@pytest.mark.parametrize(
    "name",
    [
        "genre_candidates",
        "recommend_by_genre",
        "recommend_unseen",
        "similar_movies",
        "label_topics",
        "cluster_wssse",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, odd_tables, name):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        get_explain_output(QUERIES[name](spark, odd_tables)),
    )


@pytest.mark.parametrize("name", ["assign_clusters", "infer_topics"])
def test_title_assignment_uses_one_udf_step_and_no_hash_shuffle(
    spark, odd_tables, name
):
    plan = get_explain_output(QUERIES[name](spark, odd_tables))
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan


def test_cluster_members_applies_group_limit_before_shuffle(spark, odd_tables):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_explain_output(QUERIES["cluster_members"](spark, odd_tables)),
    )


def test_scans_prune_unused_columns(spark, odd_tables):
    assert "struct<rating:double,ts:bigint>" in get_explain_output(
        QUERIES["mean_baseline_rmse"](spark, odd_tables)
    )
    assert "struct<user_id:bigint,movie_id:bigint>" in get_explain_output(
        QUERIES["predict_ratings"](spark, odd_tables)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_over_budget_mitigates_skew_without_losing_rows(
    spark, budget, configured, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN if(id % 2 = 0, 9, NULL) ELSE id END AS key"
    facts_df = spark.range(0, 90_000, 1, 32).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 90_000, 2).selectExpr(
        "int(id) AS key", "id * 2 AS value"
    )
    with budget(1000), configured(FORCE_SHUFFLE_SETTINGS):
        joined_df = lookup_join(facts_df, lookup_df, "key", how)
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
        assert "Broadcast" not in get_explain_output(joined_df) and max(
            partition_sizes
        ) < 0.25 * sum(partition_sizes)
        assert_same_table(joined_df, facts_df.join(lookup_df, "key", how))


def test_streaming_lookup_join_over_budget_mitigates_skew(
    spark, budget, configured, tmp_path
):
    spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id").write.parquet(
        str(tmp_path / "facts")
    )
    facts_df = spark.readStream.schema("key bigint, id bigint").parquet(
        str(tmp_path / "facts")
    )
    partition_sizes = []

    def record_sizes(batch_df, _):
        partition_sizes.extend(
            size for _, size in rows(batch_df.groupBy(F.spark_partition_id()).count())
        )

    with budget(1000), configured(FORCE_SHUFFLE_SETTINGS):
        writer = lookup_join(
            facts_df, spark.range(9000).toDF("key"), "key"
        ).writeStream.foreachBatch(record_sizes)
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "state")
        ).awaitTermination()
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 0.25 * 9000


def test_join_actuals_distributes_hot_key_across_partitions(spark):
    ratings_df = spark.range(900).selectExpr(
        "if(id < 701, 0, id) AS user_id", "1L AS movie_id", "double(id % 2) AS rating"
    )
    joined_df = join_actuals(
        ratings_df.selectExpr("user_id", "movie_id", "3D AS prediction"), ratings_df
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
    assert rows(joined_df.groupBy("rating").count()) == [
        (0, 701 * 351 + 99),
        (1, 701 * 350 + 100),
    ]


def test_gram_matrix_shuffles_ratings_once(plans_of, odd_tables):
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", plans_of("rating_gram_matrix", odd_tables)
    ) == ["user_id"]


@pytest.mark.parametrize("busy_user", ["-1", "NULL"])
def test_skewed_ratings_are_deduplicated_before_partitioning_by_user(
    spark, configured, monkeypatch, busy_user
):
    key_exprs = (
        f"if(id % 3 = 0, {busy_user}, id DIV 10) AS user_id",
        "id % 7 AS movie_id",
    )
    ratings_df = spark.range(90_000).selectExpr(
        *key_exprs, "double(id % 11) AS rating", "id % 1000 AS ts"
    )
    shuffled_dfs = []
    repartition = type(ratings_df).repartition
    monkeypatch.setattr(
        type(ratings_df),
        "repartition",
        lambda *args: shuffled_dfs.append(repartition(*args)) or shuffled_dfs[-1],
    )
    with configured(FORCE_SHUFFLE_SETTINGS):
        assert_same_table(
            latest_ratings(ratings_df, by_user=True), latest_ratings(ratings_df)
        )
        partition_sizes = [
            size
            for _, size in rows(shuffled_dfs[0].groupBy(F.spark_partition_id()).count())
        ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_ranking_evaluation_shuffles_ratings_once_for_all_models(
    spark, plans_of, odd_tables, configured
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        plans = plans_of("top5_ranking_quality", odd_tables)
    shuffled_scans = re.findall(
        r"Exchange hashpartitioning.*?Scan \w+ ?\[(.*?)]", plans, re.DOTALL
    )
    [columns] = [columns for columns in shuffled_scans if "model_name" not in columns]
    assert "rating" in columns and not re.search(
        r"BroadcastHashJoin \[(user|query)_id", plans
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_candidates_are_filtered_by_genre_before_scoring(monkeypatch):
    scored_ids, score_fn = [], CandidateIndex._merits
    monkeypatch.setattr(
        CandidateIndex,
        "_merits",
        lambda self, x: scored_ids.append(self.ids.tolist()) or score_fn(self, x),
    )
    movies = pa.table(
        {
            "match_id": [1, 2, 3],
            "vector": [[1.0], [2.0], [3.0]],
            "text": ["comedy", "drama", "dramedy"],
        }
    )
    queries = pa.table(
        {"query_id": [7, 8], "vector": [[1.0], [1.0]], "needle": ["medy", "western"]}
    )
    [matches] = CandidateIndex(movies, SearchSettings(5)).best(queries)
    assert matches["match_id"].tolist() == [3, 1] and scored_ids == [[1, 3]]


def test_collect_if_small_respects_budget(spark, budget):
    df = spark.range(10).selectExpr(
        "repeat('é', 46) AS text", "array_repeat(1F, 11) AS x", "array('abcd') AS tags"
    )
    with budget(10 * (100 + 96 + 20)):
        assert len(collect_if_small(df)) == 10
    with budget(10 * (100 + 96 + 20) - 1):
        assert collect_if_small(df) is None


@pytest.mark.parametrize("metric", ["dot", "cosine", "euclidean"])
def test_ties_are_broken_by_id_regardless_of_sharding(spark, budget, metric):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3, 37))[np.arange(101) % 3]
    candidates_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), ["match_id", "vector"]
    )
    queries_df = spark.createDataFrame(
        list(enumerate(rng.normal(size=(23, 37)).tolist())), ["query_id", "vector"]
    )
    unsharded_df = top_matches(queries_df, candidates_df, SearchSettings(33, metric))
    assert all(match_id // 3 == rank - 1 for _, rank, match_id, _ in rows(unsharded_df))
    with budget(5000):
        assert_same_table(
            top_matches(queries_df, candidates_df, SearchSettings(33, metric)),
            unsharded_df,
            tolerance=0,
        )


@pytest.mark.parametrize("size", [1, 3, 100])
def test_rebatch_by_key_never_splits_groups(size):
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 5]
    batches = [
        batch["key"].to_pylist()
        for batch in whole_groups(pa.table({"key": keys}).to_batches(2), "key", size)
    ]
    assert sum(batches, []) == keys and sum(len(set(batch)) for batch in batches) == 5


def test_cached_blocks_limits_arrow_batch_size(spark, configured):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with configured({conf_key: 1}):
        spark.conf.unset(conf_key)
        with cached_blocks(
            spark.range(0, 1, 1, 1), lambda _: [(np.zeros(2**18),)] * 12
        ) as blocks:
            counts = sum_to_array(
                blocks.frame,
                lambda batch: np.array([len(batch), len(batch) > 3], float),
                2,
            )
        assert counts.tolist() == [12, 0] and spark.conf.get(conf_key, None) is None


def test_task_retries_do_not_double_count_rows(spark, odd_tables):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = read_table(spark, odd_tables, "matrix_rows").repartition(3)
    expected = gram_matrix(df, 500)
    retried = gram_matrix(df.mapInArrow(fail_first_attempt, df.schema), 500)
    assert (retried.rows_used, retried.rows_rejected) == (
        expected.rows_used,
        expected.rows_rejected,
    )
    assert_same_table(retried.cells, expected.cells)


def test_cluster_requires_shared_checkpoint_directory():
    assert scratch_folder(
        make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(make_fake_cluster_session({}), "x")
