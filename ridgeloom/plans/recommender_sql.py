"""Brute-force DuckDB SQL reference implementations for testing the exact recommender queries."""

_VALID = "valid AS (SELECT * FROM ratings WHERE isfinite(rating))"

_SPLITS = """splits AS (
    SELECT *, CASE WHEN ts < 0 OR ts % 10 <= 5 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation' ELSE 'test' END
              AS split_name
    FROM ratings WHERE isfinite(rating))"""

_SPLIT_NAMES = "split_names(split_name) AS (VALUES ('train'), ('validation'), ('test'))"

_MODEL_NAMES = "model_names(model_name) AS (VALUES ('rank8'), ('rank12'))"

_CATALOG = """catalog AS (
    SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)"""

_GENRES = f"""{_CATALOG},
movie_genres AS (
    SELECT DISTINCT movie_id, unnest(string_split(rtrim(genres, '|'), '|')) AS genre
    FROM catalog WHERE genres = '' OR rtrim(genres, '|') != '')"""

_FACTORS = """all_users AS (SELECT model_name, user_id, features::DOUBLE[] AS u FROM user_factors),
all_movies AS (SELECT model_name, movie_id, features::DOUBLE[] AS m FROM movie_factors),
served_users AS (SELECT user_id, u FROM all_users WHERE model_name = 'rank8'),
served_movies AS (SELECT movie_id, m FROM all_movies WHERE model_name = 'rank8')"""

_BASELINE = """fit AS (SELECT count(*) AS fit_rows, avg(rating) AS mean_rating FROM splits WHERE split_name != 'test'),
baseline AS (
    SELECT fit_rows, mean_rating, count(rating) AS test_rows, sqrt(avg((rating - mean_rating) ** 2)) AS baseline_rmse
    FROM fit LEFT JOIN splits ON split_name = 'test' GROUP BY ALL)"""

_MODEL_ERRORS = f"""{_SPLITS}, {_SPLIT_NAMES}, {_MODEL_NAMES}, {_FACTORS},
model_errors AS (
    SELECT model_name, split_name, count(rating) AS row_count, count(list_dot_product(u, m)) AS scored_rows,
           sqrt(avg((list_dot_product(u, m) - rating) ** 2)) AS rmse
    FROM (SELECT * FROM model_names, split_names)
    LEFT JOIN splits USING (split_name)
    LEFT JOIN all_users USING (model_name, user_id)
    LEFT JOIN all_movies USING (model_name, movie_id)
    GROUP BY ALL)"""

RATINGS_FILE_LOAD = r"""
WITH pieces AS (SELECT line_id, string_split(line, '::') AS f FROM dat_lines WHERE file_name = 'ratings.dat'),
typed AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
    FROM pieces
    WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?\d+') AND regexp_full_match(f[2], '[+-]?\d+')
      AND regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND regexp_full_match(f[4], '[+-]?\d+'))
SELECT * FROM typed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND ts IS NOT NULL
"""

MOVIES_FILE_LOAD = r"""
WITH pieces AS (SELECT line_id, string_split(line, '::') AS f FROM dat_lines WHERE file_name = 'movies.dat')
SELECT TRY_CAST(f[1] AS BIGINT) AS movie_id, f[2] AS title, array_to_string(f[3:], '::') AS genres
FROM pieces
WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?\d+') AND movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
"""

RATINGS_SPLIT = f"WITH {_SPLITS} SELECT * FROM splits"

UNION_SPLITS = f"""
WITH {_SPLITS}
SELECT * FROM splits WHERE split_name = 'train' UNION ALL SELECT * FROM splits WHERE split_name = 'validation'
"""

RATING_SPLIT_COUNTS = f"""
WITH {_SPLITS}, {_SPLIT_NAMES},
flagged AS (
    SELECT split_name,
           user_id IN (SELECT user_id FROM splits WHERE split_name = 'train') AS known_user,
           movie_id IN (SELECT movie_id FROM splits WHERE split_name = 'train') AS known_movie
    FROM splits)
SELECT split_name, count(known_user) AS row_count, count(*) FILTER (NOT known_user) AS new_user_rows,
       count(*) FILTER (NOT known_movie) AS new_movie_rows,
       count(*) FILTER (known_user AND known_movie) AS scorable_rows
FROM split_names LEFT JOIN flagged USING (split_name) GROUP BY ALL
"""

DISTINCT_GENRES = f"WITH {_GENRES} SELECT genre, count(*) AS movie_count FROM movie_genres GROUP BY ALL"

GENRE_CANDIDATES = f"""
WITH {_CATALOG}, texts AS (SELECT DISTINCT coalesce(genre, '') AS genre FROM rec_requests)
SELECT genre, movie_id FROM texts JOIN catalog ON contains(lower(coalesce(genres, '')), lower(genre))
"""

USER_RATING_HISTORY = f"""
WITH {_VALID}, {_CATALOG}
SELECT user_id, movie_id, title, rating, ts FROM valid LEFT JOIN catalog USING (movie_id)
WHERE user_id IN (SELECT user_id FROM rec_requests)
"""

MEAN_BASELINE_RMSE = f"WITH {_SPLITS}, {_BASELINE} SELECT * FROM baseline"

PREDICT_RATINGS = f"""
WITH {_FACTORS}
SELECT DISTINCT user_id, movie_id, list_dot_product(u, m) AS prediction
FROM ratings JOIN served_users USING (user_id) JOIN served_movies USING (movie_id)
"""

JOIN_PREDICTIONS = f"""
WITH {_SPLITS}, {_FACTORS}, test AS (SELECT * FROM splits WHERE split_name = 'test'),
predictions AS (
    SELECT user_id, movie_id, list_dot_product(u, m) AS prediction
    FROM test JOIN served_users USING (user_id) JOIN served_movies USING (movie_id))
SELECT user_id, movie_id, prediction, rating FROM predictions JOIN test USING (user_id, movie_id)
"""

SAVED_MODEL_RMSE = f"WITH {_MODEL_ERRORS} SELECT * FROM model_errors"

SELECT_BEST_MODEL = f"""
WITH {_MODEL_ERRORS}, {_BASELINE}
SELECT model_name, v.rmse AS validation_rmse, t.scored_rows AS test_scored, t.rmse AS test_rmse, test_rows,
       baseline_rmse, 100 * (baseline_rmse - t.rmse) / nullif(baseline_rmse, 0) AS improvement_pct
FROM model_errors v JOIN model_errors t USING (model_name), baseline
WHERE v.split_name = 'validation' AND t.split_name = 'test'
ORDER BY v.rmse NULLS LAST, model_name != 'rank8' LIMIT 1
"""

RMSE_BY_GENRE = f"""
WITH {_SPLITS}, {_FACTORS}, {_GENRES}
SELECT genre, count(*) AS test_rows, count(list_dot_product(u, m)) AS scored_rows,
       sqrt(avg((list_dot_product(u, m) - rating) ** 2)) AS rmse
FROM splits JOIN movie_genres USING (movie_id)
LEFT JOIN served_users USING (user_id) LEFT JOIN served_movies USING (movie_id)
WHERE split_name = 'test' GROUP BY ALL
"""

RECOMMEND_BY_GENRE = f"""
WITH {_FACTORS}, {_CATALOG},
scored AS (
    SELECT request_id, user_id, movie_id, title, list_dot_product(u, m) AS score
    FROM (SELECT DISTINCT * FROM rec_requests) JOIN served_users USING (user_id)
    JOIN (catalog JOIN served_movies USING (movie_id))
      ON contains(lower(coalesce(genres, '')), lower(coalesce(genre, ''))))
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id)::INT AS place,
       user_id, movie_id, title, score
FROM scored QUALIFY place <= 5
"""

SAVED_MODEL_SERVING_JOB = f"""
SELECT request_id, 'recommended' AS list_name, place, user_id, movie_id, title, score,
       NULL::DOUBLE AS rating, NULL::BIGINT AS ts
FROM ({RECOMMEND_BY_GENRE})
UNION ALL
SELECT request_id, 'history', row_number() OVER (PARTITION BY request_id ORDER BY ts, movie_id, rating)::INT,
       user_id, movie_id, title, NULL, rating, ts
FROM (SELECT DISTINCT request_id, user_id FROM rec_requests) JOIN ({USER_RATING_HISTORY}) USING (user_id)
"""

RECOMMEND_ALL_USERS = f"""
WITH {_FACTORS}, {_CATALOG},
scored AS (
    SELECT user_id, movie_id, list_dot_product(u, m) AS score
    FROM served_users, served_movies WHERE movie_id IN (SELECT movie_id FROM movies)),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM scored QUALIFY place <= 5)
SELECT user_id, place::INT AS place, movie_id, title, score FROM listed JOIN catalog USING (movie_id)
"""

RECOMMEND_UNSEEN = f"""
WITH {_FACTORS}, {_VALID},
scored AS (
    SELECT user_id, movie_id, list_dot_product(u, m) AS score
    FROM served_users, served_movies WHERE movie_id IN (SELECT movie_id FROM movies))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place, movie_id, score
FROM scored ANTI JOIN valid USING (user_id, movie_id) QUALIFY place <= 5
"""

TOP5_RANKING_QUALITY = f"""
WITH {_SPLITS}, {_FACTORS}, {_MODEL_NAMES},
seen AS (SELECT user_id, movie_id FROM splits WHERE split_name != 'test'),
liked AS (SELECT user_id, movie_id FROM splits WHERE split_name = 'test' AND rating >= 4 EXCEPT SELECT * FROM seen),
fans AS (SELECT * FROM all_users JOIN (SELECT user_id, count(*) AS likes FROM liked GROUP BY ALL) USING (user_id)),
listed AS (
    SELECT model_name, user_id, movie_id
    FROM fans JOIN all_movies USING (model_name) ANTI JOIN seen USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY model_name, user_id ORDER BY list_dot_product(u, m) DESC, movie_id) <= 5),
hits AS (SELECT model_name, user_id, count(*) AS hits FROM listed JOIN liked USING (user_id, movie_id) GROUP BY ALL)
SELECT model_name, count(likes) AS user_count, coalesce(sum(hits), 0)::BIGINT AS hit_count,
       hit_count / nullif(5 * user_count, 0) AS precision_at_5, avg(coalesce(hits, 0) / likes) AS recall_at_5
FROM model_names LEFT JOIN fans USING (model_name) LEFT JOIN hits USING (model_name, user_id) GROUP BY model_name
"""

SIMILAR_MOVIES = f"""
WITH {_FACTORS}, {_CATALOG},
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id,
           coalesce(list_dot_product(a.m, b.m)
                    / nullif(sqrt(list_dot_product(a.m, a.m) * list_dot_product(b.m, b.m)), 0), 0) AS cosine
    FROM served_movies a JOIN served_movies b ON a.movie_id != b.movie_id),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, similar_id) AS place
    FROM pairs QUALIFY place <= 5)
SELECT listed.movie_id, place::INT AS place, similar_id, title AS similar_title, cosine
FROM listed LEFT JOIN catalog ON catalog.movie_id = similar_id
"""
