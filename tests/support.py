"""Helpers that the tests share: table folders, plain-Python readers and order-free comparison."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridgeloom.sources.tables import SCHEMAS


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def load(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def rows(frame: DataFrame) -> list[tuple]:
    """All rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def shuffled_bytes(plan) -> int:
    """The uncompressed bytes that went into the shuffles of an executed physical plan."""
    kind = plan.getClass().getSimpleName()
    children = plan.children()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    own = (
        plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    )
    return own + sum(
        shuffled_bytes(children.apply(index)) for index in range(children.size())
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(f"{folder}/{name}.parquet").exists():
                connection.register(name, load(folder, name))
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    exact = [
        name
        for name, kind in zip(table.column_names, table.schema.types)
        if not pa.types.is_nested(kind)
    ]
    inexact = [name for name in exact if pa.types.is_floating(table[name].type)]
    keys = {name: table[name] for name in exact if name not in inexact}
    keys |= {name: pc.round(table[name], 7) for name in inexact}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, name
    found, wanted = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            found, wanted, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(found, wanted, err_msg=name)


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """The same columns, types and rows, in any row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def to_pandas(frame: DataFrame) -> pd.DataFrame:
    return frame.toArrow().to_pandas()


def read_parquet_output(path: Path) -> pd.DataFrame:
    return pq.read_table(path).to_pandas()


def assert_same_vectors(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=0, atol=1e-9
    )
