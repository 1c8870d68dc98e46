"""The exact matrix queries, restated by brute force in DuckDB SQL so that tests can compare the two."""

_FINITE_ELEMENTS = "len(list_filter(x, lambda v: isfinite(v)))"

_EQUATIONS = f"""usable AS (
    SELECT [1, x[1], x[2], x[3], y] AS z FROM regression_rows
    WHERE len(x) = 3 AND {_FINITE_ELEMENTS} = 3 AND isfinite(y)),
equations AS (
    SELECT i::INT AS i, j::INT AS j, coalesce(sum(z[i + 1] * z[j + 1]), 0) AS cell
    FROM (SELECT * FROM range(4) a(i), range(5) b(j)) LEFT JOIN usable ON true GROUP BY ALL)"""


def ridge_fits(*regs: float) -> str:
    """The coefficients under each penalty, by Gauss-Jordan elimination, with row counts and L1 errors."""
    return f"""
WITH RECURSIVE {_EQUATIONS},
eliminated(step, reg, i, j, cell) AS (
    SELECT 0, reg, i, j, cell + if(i = j, reg, 0) FROM equations, (SELECT unnest({list(regs)})::DOUBLE AS reg)
    UNION ALL
    SELECT m.step + 1, m.reg, m.i, m.j, if(m.i = m.step, m.cell / p.cell, m.cell - c.cell * r.cell / p.cell)
    FROM eliminated m
    JOIN eliminated p ON (p.reg, p.i, p.j) = (m.reg, m.step, m.step)
    JOIN eliminated r ON (r.reg, r.i, r.j) = (m.reg, m.step, m.j)
    JOIN eliminated c ON (c.reg, c.i, c.j) = (m.reg, m.i, m.step))
SELECT reg, i AS term, cell AS beta, (SELECT count(*) FROM usable) AS rows_used,
       (SELECT count(*) FROM regression_rows) - (SELECT count(*) FROM usable) AS rows_rejected,
       sum(abs(cell - [3, 25, 10, -4][i + 1])) OVER (PARTITION BY reg) AS l1_error
FROM eliminated WHERE step = 4 AND j = 4
"""


RIDGE_REGRESSION_JOB = (
    f"SELECT * EXCLUDE (reg), l1_error < 0.1 AS accepted FROM ({ridge_fits(0)})"
)

RIDGE_PATH = (
    f"SELECT reg, term, beta, l1_error FROM ({ridge_fits(0.1, 1, 10, 100, 1000)})"
)

NORMAL_EQUATIONS = f"WITH {_EQUATIONS} SELECT * FROM equations"

GRAM_MATRIX_JOB = f"""
WITH elements AS (
    SELECT row_id, unnest(range(500)) AS i, unnest(x) AS element
    FROM matrix_rows WHERE len(x) = 500 AND {_FINITE_ELEMENTS} = 500),
transposed AS (
    SELECT i::INT AS i, list(coalesce(element, 0) ORDER BY row_id) AS elements
    FROM range(500) every(i) LEFT JOIN elements USING (i) GROUP BY i)
SELECT a.i, b.i AS j, list_dot_product(a.elements, b.elements) AS cell FROM transposed a, transposed b
"""

MATRIX_SHAPE_CHECK = f"""
WITH stacked AS (
    SELECT 'regression_rows' AS table_name, 3 AS width, x, y FROM regression_rows
    UNION ALL SELECT 'matrix_rows', 500, x, 0 FROM matrix_rows),
classified AS (
    SELECT table_name, len(x)::INT AS length,
           CASE WHEN x IS NULL THEN 1 WHEN len(x) != width THEN 2 WHEN {_FINITE_ELEMENTS} != width THEN 3
                WHEN isfinite(y) THEN 5 ELSE 4 END AS kind
    FROM stacked)
SELECT table_name, count(kind) AS row_count, min(length) AS min_width, max(length) AS max_width,
       count(*) FILTER (kind = 1) AS null_rows, count(*) FILTER (kind = 2) AS ragged_rows,
       count(*) FILTER (kind = 3) AS non_finite_rows, count(*) FILTER (kind = 4) AS no_target_rows,
       count(*) FILTER (kind = 5) AS usable_rows
FROM (VALUES ('regression_rows'), ('matrix_rows')) names(table_name) LEFT JOIN classified USING (table_name)
GROUP BY table_name
"""

LINEAR_PREDICT = f"""
SELECT row_id,
       CASE WHEN len(x) = 3 AND {_FINITE_ELEMENTS} = 3 THEN 3 + 25 * x[1] + 10 * x[2] - 4 * x[3] END AS prediction,
       CASE WHEN isfinite(y) THEN y - prediction END AS residual
FROM regression_rows
"""

LATEST_RATINGS = """
SELECT * FROM ratings WHERE isfinite(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
"""

RATING_GRAM_MATRIX = f"""
WITH entries AS ({LATEST_RATINGS})
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS user_count, sum(a.rating * b.rating) AS cell
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id <= b.movie_id GROUP BY ALL
"""
