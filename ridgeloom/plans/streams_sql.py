"""Batch DuckDB SQL reference implementations for testing the final output of the streaming queries."""

from ridgeloom.plans.flights_sql import FLIGHT_BAD_LINES, FLIGHTS_LOAD, SCORED_FLIGHTS
from ridgeloom.plans.matrices_sql import GRAM_MATRIX_JOB, LATEST_RATINGS, ridge_fits
from ridgeloom.plans.recommender_sql import PREDICT_RATINGS, RECOMMEND_BY_GENRE
from ridgeloom.plans.topics_sql import ASSIGN_CLUSTERS, LABEL_TOPICS

STREAM_FLIGHT_INGEST = f"""
SELECT line_id, reason IS NULL AS accepted, reason, dom, carrier, origin, dest, dep_delay
FROM ({FLIGHTS_LOAD}) FULL JOIN ({FLIGHT_BAD_LINES}) USING (line_id)
"""

STREAM_DELAY_SCORING = f"""
SELECT dom, carrier, count(*) AS flight_count, count(*) FILTER (prediction = 1) AS predicted_delayed,
       count(*) FILTER (prediction != label) AS wrong_count, wrong_count / flight_count AS error_rate
FROM ({SCORED_FLIGHTS}) GROUP BY dom, carrier
"""

STREAM_RATINGS_UPSERT = LATEST_RATINGS

STREAM_RATING_RMSE = f"""
SELECT floor(ts / 86400)::BIGINT AS epoch_day, count(*) AS rating_count, count(prediction) AS scored_rows,
       sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM ratings LEFT JOIN ({PREDICT_RATINGS}) USING (user_id, movie_id) WHERE isfinite(rating) GROUP BY epoch_day
"""

STREAM_RECOMMEND_REQUESTS = f"""
WITH lists AS (
    SELECT request_id, list(movie_id ORDER BY place) AS movie_ids, list(title ORDER BY place) AS titles
    FROM ({RECOMMEND_BY_GENRE}) GROUP BY request_id)
SELECT DISTINCT request_id, user_id, coalesce(movie_ids, []) AS movie_ids, coalesce(titles, []) AS titles
FROM rec_requests LEFT JOIN lists USING (request_id)
"""

STREAM_TOPIC_COUNTS = f"""
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_on, cluster_id, topic, count(*) AS title_count
FROM headlines JOIN ({ASSIGN_CLUSTERS}) USING (title_id) JOIN ({LABEL_TOPICS}) USING (cluster_id) GROUP BY ALL
"""

STREAM_RIDGE_UPDATE = (
    f"SELECT term, beta, rows_used, rows_rejected FROM ({ridge_fits(10)})"
)

STREAM_GRAM_UPDATE = f"SELECT * FROM ({GRAM_MATRIX_JOB}) WHERE i <= j"
