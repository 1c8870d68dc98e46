"""Check every query that has a SQL equivalent against its DuckDB reference result."""

import pytest

from ridgeloom.plans import (
    flights_sql,
    matrices_sql,
    recommender_sql,
    streams_sql,
    topics_sql,
)
from ridgeloom.plans.registry import all_queries
from tests.support import assert_same_table, run_sql

QUERIES = all_queries()
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (recommender_sql, topics_sql, flights_sql, matrices_sql, streams_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Each budget is too small for any of the query's models to fit in memory.
TIGHT_BUDGETS = {
    "rating_split_counts": 50,
    "user_rating_history": 10,
    "saved_model_rmse": 100,
    "rmse_by_genre": 100,
    "recommend_by_genre": 1200,
    "saved_model_serving_job": 1200,
    "recommend_unseen": 900,
    "top5_ranking_quality": 900,
    "similar_movies": 900,
    "word_synonyms": 4000,
    "embed_titles": 4000,
    "cluster_wssse": 4000,
    "infer_topics": 4000,
    "category_dictionary": 100,
    "flight_features": 100,
    "best_split_per_feature": 100,
    "gram_matrix_job": 900_000,
    "rating_gram_matrix": 2000,
    "stream_topic_counts": 8000,
}
NO_COALESCE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("data", ["small_tables", "odd_tables"])
def test_query_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(REFERENCE_SQL[name], data_dir)
    )


@pytest.mark.parametrize(
    "name", sorted(REFERENCE_SQL.keys() - {"ridge_regression_job"})
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_tables, name):
    assert_same_table(
        QUERIES[name](spark, empty_tables), run_sql(REFERENCE_SQL[name], empty_tables)
    )


@pytest.mark.parametrize("name", TIGHT_BUDGETS)
def test_query_matches_reference_sql_when_memory_budget_is_exceeded(
    spark, odd_tables, budget, configured, name
):
    with budget(TIGHT_BUDGETS[name]), configured(NO_COALESCE_OR_BROADCAST_SETTINGS):
        assert_same_table(
            QUERIES[name](spark, odd_tables), run_sql(REFERENCE_SQL[name], odd_tables)
        )
