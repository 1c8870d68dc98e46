"""Gram matrices and ridge regression."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ridgeloom.jobs.matrices import fit_regression, multiply_columns
from ridgeloom.operators.gram import gram_matrix
from ridgeloom.operators.partials import sum_to_array
from ridgeloom.operators.ridge import (
    SingularSystemError,
    leave_one_out,
    normal_equations,
)
from ridgeloom.operators.sparse_gram import sparse_gram
from ridgeloom.plans import matrices
from ridgeloom.runtime import frame_from_rows
from ridgeloom.sources.tables import SCHEMAS, read_table
from ridgeloom.sources.text import MalformedInputError
from tests import brute_force
from tests.support import (
    assert_same_table,
    load,
    read_parquet_output,
    shuffled_bytes,
    to_pandas,
)

SCHEMA = "x array<double>, y double"


def observations(spark, x, y):
    return spark.createDataFrame(
        list(zip(np.asarray(x, float).tolist(), map(float, y))), SCHEMA
    )


def as_matrix(cells_df):
    return to_pandas(cells_df).pivot(index="i", columns="j", values="cell").to_numpy()


def load_wide_regression_data(data_dir):
    matrix = brute_force.load_valid_matrix(data_dir)
    return np.column_stack([np.ones(len(matrix)), matrix[:, :-1]]), matrix[:, -1]


def test_least_squares_recovers_true_coefficients(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, (250, 3))
    df = observations(
        spark, x, 3 + x @ [25, 10, -4] + rng.normal(0, 0.04, 250)
    ).repartition(2)
    fit = to_pandas(
        fit_regression(df, 3, 0.0, str(tmp_path / "out"), (3, 25, 10, -4), strict=True)
    )
    assert (
        fit.accepted.all()
        and (fit.l1_error < 0.1).all()
        and set(fit.rows_used) == {250}
    )


def test_intercept_is_regularized(spark):
    assert normal_equations(observations(spark, [[-1], [1]], [2, 2]), 1).solve(
        2.0
    ) == pytest.approx([1, 0])


@pytest.mark.parametrize(
    "x",
    [
        [],
        [[0.1, 0.7]],
        [[i / 7, 3 * i / 7] for i in range(50)],
        [[i, 0] for i in range(9)],
    ],
)
def test_singular_system_raises_unless_regularized(spark, x):
    equations = normal_equations(observations(spark, x, range(len(x))), 2)
    with pytest.raises(SingularSystemError):
        equations.solve(0.0)
    assert np.isfinite(equations.solve(0.1)).all()


def test_badly_scaled_features_are_not_treated_as_singular(spark):
    x = np.random.default_rng(2).normal(size=(40, 2)) * [1e-6, 1e7]
    assert normal_equations(observations(spark, x, 1 + x @ [2e6, 3e-7]), 2).solve(
        0.0
    ) == pytest.approx([1, 2e6, 3e-7])


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(
    spark, odd_tables, tmp_path
):
    regression_df, matrix_df = (
        read_table(spark, odd_tables, name)
        for name in ("regression_rows", "matrix_rows")
    )
    with pytest.raises(MalformedInputError):
        fit_regression(regression_df, 3, 0.0, str(tmp_path / "fit"), strict=True)
    with pytest.raises(MalformedInputError):
        multiply_columns(matrix_df, 500, str(tmp_path / "gram"), strict=True)
    fit_regression(regression_df, 3, 0.0, str(tmp_path / "fit"))
    multiply_columns(matrix_df, 500, str(tmp_path / "gram"))
    defect_counts = (
        read_parquet_output(tmp_path / "fit" / "quarantine")
        .defect.value_counts()
        .to_dict()
    )
    assert defect_counts == {"null": 2, "ragged": 3, "non_finite": 3, "no_target": 3}
    assert read_parquet_output(tmp_path / "fit" / "shape").to_numpy().tolist() == [
        [63, 11, 3]
    ]
    assert read_parquet_output(tmp_path / "gram" / "shape").to_numpy().tolist() == [
        [10, 7, 500]
    ]


@pytest.mark.parametrize(
    ("height", "width", "partitions"),
    [(30, 1, 3), (30, 10, 3), (30, 11, 40), (1000, 500, 25)],
)
def test_gram_matrix_matches_numpy(spark, height, width, partitions):
    matrix = np.random.default_rng(0).normal(size=(height, width))
    gram = gram_matrix(
        observations(spark, matrix, range(height)).repartition(partitions), width
    )
    np.testing.assert_allclose(as_matrix(gram.cells), matrix.T @ matrix, atol=1e-9)


def test_banded_gram_matrix_is_zero_without_valid_rows(spark, budget):
    with budget(100):
        gram = gram_matrix(observations(spark, [[1]], [0]), 6)
    assert as_matrix(gram.cells).tolist() == [[0] * 6] * 6 and (
        gram.rows_used,
        gram.rows_rejected,
    ) == (0, 1)


def test_multilevel_tree_aggregation_sums_all_partitions(spark, monkeypatch):
    monkeypatch.setattr("ridgeloom.operators.partials.FAN_IN", 3)
    monkeypatch.setattr("ridgeloom.operators.partials.CHUNK_SIZE", 4)
    total = sum_to_array(
        spark.range(0, 100, 1, 20),
        lambda batch: batch["id"].to_numpy().sum() * np.arange(10.0),
        10,
    )
    assert list(total) == list(4950 * np.arange(10))


def test_wide_fit_matches_dense_fit(spark, any_tables):
    fit = to_pandas(matrices.ridge_wide_fit(spark, any_tables)).sort_values("term")
    np.testing.assert_allclose(
        fit.beta,
        brute_force.ridge(*load_wide_regression_data(any_tables), 10),
        rtol=0,
        atol=1e-9,
    )


def assert_matches_refitting(report_df, design, targets):
    report = to_pandas(report_df).sort_values("reg")
    for row in report.itertuples():
        refits = (
            brute_force.ridge(design[mask], targets[mask], row.reg)
            for mask in np.eye(len(design)) == 0
        )
        loo_predictions = np.array(
            [features @ beta for features, beta in zip(design, refits)]
        )
        assert row.loo_rmse == pytest.approx(
            brute_force.rmse(loo_predictions, targets), rel=1e-8
        )
        train_predictions = design @ brute_force.ridge(design, targets, row.reg)
        assert row.train_rmse == pytest.approx(
            brute_force.rmse(train_predictions, targets), rel=1e-8
        )
    assert list(np.flatnonzero(report.is_best)) == [report.loo_rmse.argmin()]


def test_leave_one_out_matches_refitting_with_fewer_rows_than_columns(
    spark, odd_tables
):
    assert_matches_refitting(
        matrices.ridge_leave_one_out(spark, odd_tables),
        *load_wide_regression_data(odd_tables),
    )


def test_leave_one_out_matches_refitting_with_more_rows_than_columns(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 12))
    y = rng.normal(size=40)
    report_df = leave_one_out(observations(spark, x, y), 12, [0.1, 10, 1000])
    assert_matches_refitting(report_df, np.column_stack([np.ones(40), x]), y)


@pytest.mark.parametrize("width", [1500, 200_000])
def test_sparse_gram_with_skewed_row_matches_brute_force(spark, width):
    rng = np.random.default_rng(0)
    row_lengths = [1200, *rng.integers(1, 12, 3000)]
    movies = np.concatenate(
        [rng.choice(width, length, replace=False) - 5 for length in row_lengths]
    )
    users = np.repeat(range(len(row_lengths)), row_lengths)
    values = rng.integers(-2, 11, len(movies)) / 2
    entries = pd.DataFrame({"user": users, "movie": movies, "value": values})
    pairs = (
        entries.merge(entries, on="user")
        .query("movie_x <= movie_y")
        .eval("cell = value_x * value_y")
    )
    expected = (
        pairs.groupby(["movie_x", "movie_y"]).cell.agg(["size", "sum"]).reset_index()
    )
    gram_df = sparse_gram(spark.createDataFrame(entries), "user", "movie", "value")
    assert_same_table(gram_df, pa.table(expected.set_axis(gram_df.columns, axis=1)))


@pytest.mark.parametrize("max_task_entries", [10**6, 10])
def test_sparse_gram_keeps_rows_separate_in_multi_partition_task(
    spark, configured, monkeypatch, max_task_entries
):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(60, 9)) * (rng.random((60, 9)) < 0.6)
    users, movies = dense.nonzero()
    entries = pd.DataFrame(
        {"user": 2**62 + users, "movie": movies, "value": dense[users, movies]}
    )
    monkeypatch.setattr("ridgeloom.operators.sparse_gram.BLOCK_ENTRIES", 10)
    monkeypatch.setattr(
        "ridgeloom.operators.sparse_gram.MAX_TASK_ENTRIES", max_task_entries
    )
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}
    with configured(
        arrow_conf | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = sparse_gram(
            spark.createDataFrame(entries), "user", "movie", "value"
        ).toArrow()
    (i, j), nonzero_mask = np.triu_indices(9), (dense != 0).astype(np.int64)
    expected = {
        "i": i,
        "j": j,
        "rows": (nonzero_mask.T @ nonzero_mask)[i, j],
        "cell": (dense.T @ dense)[i, j],
    }
    assert_same_table(actual, pa.table(expected))


def test_upper_triangle_is_shuffled_without_cell_indices(spark):
    entries_df = spark.range(200).selectExpr(
        "0 AS user", "id AS movie", "id / 7 AS value"
    )
    gram_df = sparse_gram(entries_df, "user", "movie", "value")
    assert len(gram_df.collect()) == 20_100
    assert (
        0 < shuffled_bytes(gram_df._jdf.queryExecution().executedPlan()) < 10 * 20_100
    )


@pytest.mark.parametrize("users", [255, 256, 65_536])
def test_upper_triangle_preserves_large_counts_and_zero_sums(spark, monkeypatch, users):
    entries_df = spark.range(2 * users).selectExpr(
        "id DIV 2 AS user", "id % 2 AS movie", "id % 2 AS value"
    )
    monkeypatch.setattr("ridgeloom.operators.sparse_gram.MIN_TASK_ENTRIES", 2 * users)
    actual = sorted(sparse_gram(entries_df, "user", "movie", "value").collect())
    assert actual == [(0, 0, users, 0), (0, 1, users, 0), (1, 1, users, users)]


@pytest.fixture
def gram_of(spark, tmp_path):
    def compute_gram(ratings):
        frame_from_rows(spark, ratings, SCHEMAS["ratings"]).write.parquet(
            f"{tmp_path}/ratings.parquet"
        )
        return sorted(
            map(tuple, matrices.rating_gram_matrix(spark, str(tmp_path)).collect())
        )

    return compute_gram


@pytest.mark.parametrize("size", [10, 10**6])
def test_gram_matrix_uses_latest_valid_rating_per_user_and_movie(gram_of, budget, size):
    duplicates = [
        (1, 1, 2.0, 5),
        (1, 1, 2.0, 5),
        (1, 1, 1.0, 5),
        (1, 1, 5.0, -4),
        (1, 1, 4.0, None),
        (1, 2, 0.0, 1),
    ]
    invalid = [(1, 1, None, 9), (1, 2, np.nan, 9), (3, 3, np.inf, 9)]
    with budget(size):
        assert gram_of([*duplicates, *invalid, (2, 1, 3.0, None)]) == [
            (1, 1, 2, 13),
            (1, 2, 1, 0),
            (2, 2, 1, 0),
        ]


@pytest.mark.parametrize("size", [10, 10**6])
def test_ratings_with_null_user_form_one_matrix_row(gram_of, budget, size):
    ratings = [(None, 1, 2.0, 1), (None, 2, 1.0, 1), (None, 2, 3.0, 2), (1, 1, 1.0, 1)]
    with budget(size):
        assert gram_of(ratings) == [(1, 1, 2, 5), (1, 2, 1, 6), (2, 2, 1, 9)]


def test_dimensionality_reduction_matches_numpy_svd(spark, any_tables, output_of):
    output_dir = output_of(matrices)
    input_rows = load(any_tables, "matrix_rows").to_pandas()
    reduced = to_pandas(matrices.matrix_reduction_job(spark, any_tables)).merge(
        input_rows
    )
    x = np.stack(reduced.x)
    coordinates = np.stack(reduced.coordinates)
    _, singular_values, components = np.linalg.svd(x, full_matrices=False)
    components = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components[:6]]
    )
    np.testing.assert_allclose(coordinates, x @ components.T, atol=1e-8)
    np.testing.assert_allclose(
        reduced.residual2 + (coordinates**2).sum(axis=1), (x**2).sum(axis=1), atol=1e-8
    )
    np.testing.assert_allclose(
        read_parquet_output(output_dir / "directions").eigenvalue,
        singular_values[:6] ** 2,
    )
