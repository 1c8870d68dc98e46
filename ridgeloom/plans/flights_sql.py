"""The exact flight queries, restated in DuckDB SQL so that tests can compare the two."""


def _integer(position: int, low: int = -(2**31), high: int = 2**31 - 1) -> str:
    text = f"f[{position}]"
    value = f"TRY_CAST(f[{position}] AS INT)"
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') AND {value} BETWEEN {low} AND {high} THEN {value} END"


def _decimal(position: int, allow_nan: bool = False) -> str:
    text = f"f[{position}]"
    value = f"TRY_CAST(f[{position}] AS DOUBLE)"
    is_number = rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite({value})"
    return f"CASE WHEN {is_number} OR {allow_nan} AND {text} = 'NaN' THEN {value} END"


_FIELDS = {
    "dom": _integer(1, 1, 31),
    "dow": _integer(2, 1, 7),
    "carrier": "f[3]",
    "tail_num": "f[4]",
    "flight_num": _integer(5),
    "origin_id": "f[6]",
    "origin": "f[7]",
    "dest_id": "f[8]",
    "dest": "f[9]",
    "sched_dep": _decimal(10),
    "dep_time": _decimal(11, True),
    "dep_delay": _decimal(12, True),
    "sched_arr": _decimal(13),
    "arr_time": _decimal(14, True),
    "arr_delay": _decimal(15, True),
    "sched_elapsed": _decimal(16),
    "distance": _integer(17),
}

_FLIGHTS = f"""typed AS (
    SELECT line_id, line, len(f)::INT AS field_count, {", ".join(f"{sql} AS {name}" for name, sql in _FIELDS.items())}
    FROM (SELECT *, string_split(line, ',') AS f FROM flight_lines)),
checked AS (
    SELECT *, CASE WHEN field_count < 17 THEN 'short'
                   {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in _FIELDS)} END AS reason
    FROM typed),
flights AS (SELECT * EXCLUDE (line, field_count, reason) FROM checked WHERE reason IS NULL),
labelled AS (SELECT *, (dep_delay > 40 AND NOT isnan(dep_delay))::INT AS label FROM flights)"""

_CATEGORIES = """categories AS (
    SELECT label, unnest(['dom', 'dow', 'carrier', 'origin', 'dest']) AS feature,
           unnest([dom::TEXT, dow::TEXT, carrier, origin, dest]) AS category
    FROM labelled)"""

SCORED_FLIGHTS = f"""
WITH {_FLIGHTS}
SELECT *, CASE WHEN sched_dep <= 1630 AND dom NOT IN (5, 6, 7, 21) THEN 5
               WHEN sched_dep <= 1630 THEN if(carrier IN ('BZ2', 'EZ5'), 8, 9)
               WHEN dom IN (5, 6, 7, 21) THEN 6
               ELSE if(carrier IN ('BZ2', 'EZ5'), 14, 15) END AS leaf_id,
       (leaf_id IN (6, 8, 14))::INT AS prediction
FROM labelled
"""

FLIGHTS_LOAD = f"WITH {_FLIGHTS} SELECT * FROM flights"

FLIGHT_INGEST_REPORT = f"""
WITH {_FLIGHTS}
SELECT count(*) AS total_lines, count(*) - count(reason) AS valid_lines, count(reason) AS bad_lines,
       100 * count(reason) / nullif(count(*), 0) AS bad_pct
FROM checked
"""

FLIGHT_BAD_LINES = f"WITH {_FLIGHTS} SELECT line_id, line, field_count, reason FROM checked WHERE reason IS NOT NULL"

CATEGORY_DICTIONARY = f"""
WITH {_FLIGHTS}, {_CATEGORIES}
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
       count(*) OVER (PARTITION BY feature)::INT AS arity
FROM (SELECT DISTINCT feature, category FROM categories WHERE feature NOT IN ('dom', 'dow'))
"""

FLIGHT_FEATURES = f"""
WITH {_FLIGHTS},
coded AS (
    SELECT line_id, label, dom - 1 AS dom_code, dow - 1 AS dow_code, sched_dep, sched_arr,
           (dense_rank() OVER (ORDER BY carrier) - 1)::INT AS carrier_code, sched_elapsed,
           (dense_rank() OVER (ORDER BY origin) - 1)::INT AS origin_code,
           (dense_rank() OVER (ORDER BY dest) - 1)::INT AS dest_code
    FROM labelled)
SELECT *, [dom_code, dow_code, sched_dep, sched_arr, carrier_code, sched_elapsed, origin_code, dest_code] AS features
FROM coded
"""

DELAY_RATE_BY_CATEGORY = f"""
WITH {_FLIGHTS}, {_CATEGORIES}
SELECT feature, category, count(*) AS flight_count, sum(label)::BIGINT AS delayed_count, avg(label) AS delay_rate
FROM categories GROUP BY ALL
"""

BEST_SPLIT_PER_FEATURE = f"""
WITH {_FLIGHTS}, {_CATEGORIES},
numbers AS (
    SELECT label, unnest(['sched_dep', 'sched_arr', 'sched_elapsed']) AS feature,
           unnest([sched_dep, sched_arr, sched_elapsed]) AS number
    FROM labelled),
counts AS (
    SELECT feature, avg(label) AS position, count(*) AS n, sum(label) AS p FROM categories GROUP BY feature, category
    UNION ALL
    SELECT feature, number, count(*), sum(label) FROM numbers GROUP BY feature, number),
prefixes AS (
    SELECT feature, sum(n) OVER so_far AS ln, sum(p) OVER so_far AS lp, sum(n) OVER whole AS tn, sum(p) OVER whole AS tp
    FROM counts
    WINDOW so_far AS (PARTITION BY feature ORDER BY position), whole AS (PARTITION BY feature))
SELECT feature, count(ln) AS value_count,
       coalesce(max(2 * (tp * (1 - tp / tn) - lp * (1 - lp / ln) - (tp - lp) * (1 - (tp - lp) / (tn - ln))) / tn)
                FILTER (ln < tn), 0) AS gain
FROM unnest(['dom', 'dow', 'carrier', 'origin', 'dest', 'sched_dep', 'sched_arr', 'sched_elapsed']) features(feature)
LEFT JOIN prefixes USING (feature) GROUP BY feature
"""

DELAY_TREE_PREDICT = f"SELECT line_id, leaf_id, prediction FROM ({SCORED_FLIGHTS})"

DELAY_ERROR_RATE = f"""
SELECT if(grouping(carrier) = 1, 'all', 'carrier') AS scope, coalesce(carrier, '') AS carrier,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_pos,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_pos,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_neg,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_neg,
       avg((prediction != label)::INT) AS error_rate
FROM ({SCORED_FLIGHTS}) GROUP BY ROLLUP (carrier)
"""

ROUTE_DELAY_RIDGE = f"""
WITH {_FLIGHTS},
sums AS (
    SELECT origin, dest, count(*) AS flight_count, count(*) + 10 AS n, sum(dep_delay) AS x, sum(arr_delay) AS y,
           (sum(dep_delay * arr_delay) - x * y / n) / (sum(dep_delay * dep_delay) + 10 - x * x / n) AS slope
    FROM flights WHERE NOT isnan(dep_delay) AND NOT isnan(arr_delay) GROUP BY origin, dest)
SELECT origin, dest, flight_count, (y - slope * x) / n AS intercept, slope FROM sums
"""

FLIGHT_ROW_MATRIX = f"""
WITH {_FLIGHTS}
SELECT line_id AS row_id, [1, sched_dep, sched_arr, sched_elapsed, distance, dep_delay] AS x, arr_delay AS y
FROM flights WHERE NOT isnan(dep_delay) AND NOT isnan(arr_delay)
"""
