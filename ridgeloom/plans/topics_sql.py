"""Brute-force DuckDB SQL reference implementations for testing the exact topic queries."""

_TOKENS = "tokenized AS (SELECT title_id, string_split(rtrim(title, ' '), ' ') AS tokens FROM headlines)"

_WORDS = f"""{_TOKENS},
words AS (
    SELECT title_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS word FROM tokenized)"""

_ZEROS = "list_transform(range(100), lambda i: 0::DOUBLE)"

_VECTORS = f"""{_WORDS},
elements AS (
    SELECT title_id, vector IS NOT NULL AS known, unnest(range(100)) AS i,
           unnest(coalesce(vector::DOUBLE[], {_ZEROS})) AS element
    FROM words LEFT JOIN word_vectors USING (word)),
means AS (
    SELECT title_id, i, count(*)::INT AS token_count, (count(*) FILTER (known))::INT AS known_tokens,
           sum(element) / count(*) AS mean
    FROM elements GROUP BY ALL),
vectors AS (SELECT title_id, token_count, known_tokens, list(mean ORDER BY i) AS vector FROM means GROUP BY ALL)"""

_MEMBERS = f"""{_VECTORS},
members AS (
    SELECT title_id, known_tokens / token_count AS known_share, cluster_id,
           list_distance(vector, center) ** 2 AS distance2
    FROM vectors, topic_centers
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY distance2, cluster_id) = 1)"""

_MEASURED_WORDS = """measured AS (
    SELECT word, vector::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length FROM word_vectors)"""

TOKENIZE_TITLES = f"WITH {_TOKENS} SELECT title_id, tokens, len(tokens)::INT AS token_count FROM tokenized"

EXPLODE_WORDS = f"WITH {_WORDS} SELECT * FROM words"

TITLE_VOCABULARY = f"""
WITH {_WORDS}
SELECT word, count(*) AS occurrences, count(DISTINCT title_id) AS title_count
FROM words GROUP BY word HAVING count(*) >= 5
"""

LOOKUP_WORD_VECTORS = f"""
WITH {_WORDS}
SELECT word, occurrences, vector IS NOT NULL AS known, coalesce(vector::DOUBLE[], {_ZEROS}) AS vector
FROM (SELECT word, count(*) AS occurrences FROM words GROUP BY word) LEFT JOIN word_vectors USING (word)
"""

EMBED_TITLES = f"WITH {_VECTORS} SELECT * FROM vectors"

WORD_SYNONYMS = f"""
WITH {_MEASURED_WORDS},
pairs AS (
    SELECT a.word, b.word AS synonym, coalesce(list_dot_product(a.v, b.v) / nullif(a.length * b.length, 0), 0) AS cosine
    FROM measured a JOIN measured b ON a.word != b.word),
best AS (
    SELECT word, min({{'gap': -round(cosine, 9), 'synonym': synonym, 'cosine': cosine}}, 5) AS five
    FROM pairs GROUP BY word)
SELECT word, generate_subscripts(five, 1)::INT AS place, unnest(five).synonym AS synonym, unnest(five).cosine AS cosine
FROM best
"""

ASSIGN_CLUSTERS = f"WITH {_MEMBERS} SELECT title_id, cluster_id, distance2 FROM members"

CLUSTER_WSSSE = f"""
WITH {_MEMBERS}
SELECT cluster_id, count(title_id) AS title_count, coalesce(sum(distance2), 0) AS cost, sum(cost) OVER () AS wssse
FROM topic_centers LEFT JOIN members USING (cluster_id) GROUP BY cluster_id
"""

LABEL_TOPICS = f"""
WITH {_MEASURED_WORDS},
nearest AS (
    SELECT cluster_id, word,
           coalesce(list_dot_product(center, v)
                    / nullif(sqrt(list_dot_product(center, center)) * length, 0), 0) AS cosine,
           row_number() OVER (PARTITION BY cluster_id ORDER BY round(cosine, 9) DESC, word) AS place
    FROM topic_centers, measured QUALIFY place <= 5)
SELECT cluster_id, list(word ORDER BY place) AS words, list(cosine ORDER BY place) AS cosines,
       string_agg(word, ' ' ORDER BY place) AS topic
FROM nearest GROUP BY cluster_id
"""

CLUSTER_MEMBERS = f"""
WITH {_MEMBERS}
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY title_id)::INT AS place, title_id,
       rtrim(title, ' ') AS title
FROM members JOIN headlines USING (title_id) QUALIFY place <= 25
"""

INFER_TOPICS = f"""
WITH {_MEMBERS} SELECT title_id, topic, known_share FROM members JOIN ({LABEL_TOPICS}) USING (cluster_id)
"""
