"""Tests for sampling, decision trees and regression on flight data."""

import math

import numpy as np
import pandas as pd
import pytest

from ridgeloom.jobs.delays import train_delay_model
from ridgeloom.operators.categories import Dictionary
from ridgeloom.operators.delays import forecast_later_days, label_flights
from ridgeloom.operators.examples import FeatureLayout
from ridgeloom.operators.splits import best_gini_gains, exact_cuts
from ridgeloom.operators.tree import Node, Tree
from ridgeloom.operators.tree_training import TreeSettings, fit_trees
from ridgeloom.plans import flights, inputs
from ridgeloom.sources.flight_files import parse_flights
from tests import brute_force
from tests.support import assert_same_table, load, read_parquet_output, rows, to_pandas

NUMERIC_FEATURES = ["sched_dep", "sched_arr", "sched_elapsed"]
CATEGORICAL_FEATURES = ["dom", "dow", "carrier", "origin", "dest"]


def gini(rate):
    return 2 * rate * (1 - rate)


def entropy(rate):
    return -sum(prob * np.log2(np.maximum(prob, 1e-300)) for prob in (rate, 1 - rate))


def gain(impurity, labels, left_count, left_positives):
    right_count = len(labels) - left_count
    right_positives = labels.sum() - left_positives
    weighted_impurity = left_count * impurity(
        left_positives / left_count
    ) + right_count * impurity(right_positives / right_count)
    return impurity(labels.mean()) - weighted_impurity / len(labels)


def best_numeric_gain(impurity, examples):
    prefix_sums = (
        examples.groupby(name).label.agg(["size", "sum"]).cumsum().iloc[:-1]
        for name in NUMERIC_FEATURES
    )
    return max(
        gain(impurity, examples.label, *counts.to_numpy().T).max(initial=0)
        for counts in prefix_sums
    )


def assert_valid_tree(nodes, examples, impurity, max_depth):
    """Validate each node's counts and split, and return the ratio of tree error to majority-class baseline error."""
    examples_by_node = brute_force.route(nodes, examples)
    assert sorted(nodes.node_id) == sorted(
        examples_by_node
    ) and nodes.node_id.max() < 2 ** (max_depth + 1)
    for node in nodes.itertuples():
        labels = examples_by_node[node.node_id].label
        assert (node.flight_count, node.delayed_count) == (len(labels), labels.sum())
        assert len(labels) > 0 and (labels == node.prediction).mean() >= 0.5
        if node.feature:
            left_labels = examples_by_node[2 * node.node_id].label
            split_gain = gain(impurity, labels, len(left_labels), left_labels.sum())
            assert split_gain > 0
            assert len(labels) < 500 or split_gain >= 0.9 * best_numeric_gain(
                impurity, examples_by_node[node.node_id]
            )
    return (
        brute_force.classify(nodes, examples) != examples.label
    ).mean() / majority_error(examples.label)


def majority_error(labels):
    return min(labels.mean(), 1 - labels.mean())


def assert_sampling_rate(mask, fraction):
    assert (
        abs(mask.sum() - fraction * len(mask))
        <= 5 * math.sqrt(fraction * (1 - fraction) * len(mask)) + 1
    )


def test_rebalancing_and_train_test_split_sample_independently(spark, tables):
    examples = brute_force.labelled_flights(tables).merge(
        to_pandas(flights.train_test_split(spark, tables))
    )
    sampled = to_pandas(flights.rebalance_classes(spark, tables))
    examples["kept"] = examples.line_id.isin(sampled.line_id)
    assert sampled.line_id.is_unique and len(sampled.merge(examples)) == len(sampled)
    assert examples.kept[examples.label == 1].all()
    for group in [
        examples,
        *(subset for key in ("carrier", "dom") for _, subset in examples.groupby(key)),
    ]:
        assert_sampling_rate(group.kept[group.label == 0], 0.15)
        assert_sampling_rate(group.split_name == "train", 0.7)
    for _, group in examples[examples.kept].groupby("label"):
        assert_sampling_rate(group.split_name == "train", 0.7)


def test_feature_metadata_includes_categorical_cardinalities(spark, odd_tables):
    examples = brute_force.labelled_flights(odd_tables)
    attrs = (
        flights.flight_features(spark, odd_tables)
        .schema["features"]
        .metadata["ml_attr"]["attrs"]["nominal"]
    )
    expected = {
        0: 31,
        1: 7,
        4: examples.carrier.nunique(),
        6: examples.origin.nunique(),
        7: examples.dest.nunique(),
    }
    assert {attr["idx"]: attr["num_vals"] for attr in attrs} == expected


def test_approximate_cut_points_are_within_quantile_tolerance(spark, any_tables):
    cut_points = to_pandas(flights.feature_bins_approx(spark, any_tables)).sort_values(
        "cut_no"
    )
    examples = brute_force.labelled_flights(any_tables)
    assert set(cut_points.feature) == set(NUMERIC_FEATURES)
    for name, group in cut_points.groupby("feature"):
        values = np.sort(examples[name])
        assert list(group.cut_no) == list(range(1, 500))
        assert (
            group.cut_value.is_monotonic_increasing
            and group.cut_value.isin(values).all()
        )
        assert (
            values.searchsorted(group.cut_value, "left") / len(values)
            <= group.cut_no / 500 + 0.001
        ).all()
        assert (
            values.searchsorted(group.cut_value, "right") / len(values)
            >= group.cut_no / 500 - 0.001
        ).all()


def test_exact_cut_points_are_quantiles_or_distinct_values(spark):
    examples = spark.range(100).selectExpr(
        "0 AS label", "id AS wide", "if(id < 97, 0, id) AS narrow"
    )
    cut_points = exact_cuts(examples, ["wide", "narrow"], [4])
    assert (list(cut_points["wide", 4]), list(cut_points["narrow", 4])) == (
        [24, 49, 74],
        [0, 97, 98],
    )


def test_best_categorical_split_matches_exhaustive_search(spark, odd_tables):
    examples = brute_force.labelled_flights(odd_tables)
    counts = examples.groupby("carrier").label.agg(["size", "sum"]).to_numpy()
    subsets = np.arange(1, 2 ** len(counts) - 1)[:, None] >> np.arange(len(counts)) & 1
    df = spark.createDataFrame(examples[["label", "carrier"]])
    assert best_gini_gains(df, ["carrier"], []).first().gain == pytest.approx(
        gain(gini, examples.label, *(subsets @ counts).T).max()
    )


def test_shallow_tree_is_valid_and_beats_baseline(spark, any_tables):
    nodes = to_pandas(flights.delay_tree_fit(spark, any_tables))
    assert (
        assert_valid_tree(nodes, brute_force.labelled_flights(any_tables), gini, 3)
        <= 0.9
    )


def test_rule_predicates_match_leaf_counts(spark, odd_tables):
    rules = to_pandas(flights.delay_tree_rules(spark, odd_tables))
    examples = brute_force.labelled_flights(odd_tables).astype({"dom": str, "dow": str})
    leaf_labels = [examples.query(rule).label for rule in rules.rule]
    assert [(len(labels), labels.sum()) for labels in leaf_labels] == list(
        zip(rules.flight_count, rules.delayed_count)
    )
    assert rules.flight_count.sum() == len(examples)


def test_deep_tree_is_valid_and_predicts_from_node_table(spark, any_tables):
    tree_df = flights.delay_tree_deep_fit(spark, any_tables)
    examples = brute_force.labelled_flights(any_tables)
    nodes = to_pandas(tree_df)
    assert (
        assert_valid_tree(nodes, examples, entropy, 9) <= 0.85
        and nodes.node_id.max() >= 128
    )
    np.testing.assert_allclose(
        nodes.impurity, entropy(nodes.delayed_count / nodes.flight_count), atol=1e-12
    )
    parsed = parse_flights(inputs.flight_lines(spark, any_tables)).rows
    scored = parsed.select(
        "line_id", Tree.from_table(tree_df).prediction().alias("prediction")
    )
    assert rows(scored) == sorted(
        zip(examples.line_id, brute_force.classify(nodes, examples))
    )


def test_tree_does_not_depend_on_memory_budget(spark, odd_tables, budget):
    expected = flights.delay_tree_fit(spark, odd_tables)
    with budget(2000):
        assert_same_table(flights.delay_tree_fit(spark, odd_tables), expected)


def test_categories_are_split_by_positive_rate_and_can_exceed_max_bins(spark):
    examples = spark.range(3000).selectExpr(
        "if(id < 2000, 'hub', string(id % 50)) AS airport",
        "int(if(id < 2000, id % 10 = 0, id % 2 = 0)) AS label",
    )
    layout = FeatureLayout(slots=("airport",), text=("airport",))
    [tree] = fit_trees(
        examples,
        layout,
        Dictionary.fit(examples, layout.text),
        [TreeSettings("gini", 1, max_bins=4)],
    )
    assert set(tree.nodes[1].left_values) == {str(number) for number in range(0, 50, 2)}
    assert tree.training_errors() == 200


def test_rare_category_splits_require_above_chance_gain_and_min_category_rows(spark):
    layout = FeatureLayout(slots=("tail", "hour"), text=("tail",))
    grid = [TreeSettings(max_depth=1), TreeSettings(max_depth=1, min_category_rows=5)]
    for label_expr, expected in (
        ("id > 99 OR id < 20", ["hour", "hour"]),
        ("id % 6 < 2 OR id < 20", ["tail", "hour"]),
    ):
        examples = spark.range(400).selectExpr(
            "string(id DIV 2) AS tail", "id AS hour", f"int({label_expr}) AS label"
        )
        trees = fit_trees(examples, layout, Dictionary.fit(examples, layout.text), grid)
        assert [tree.nodes[1].feature for tree in trees] == expected


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        [Node(1, "x", 0.0), Node(2, prediction=0)],
        [Node(1, prediction=0), Node(2, prediction=0)],
        [Node(1, "x"), Node(2, prediction=0), Node(3, prediction=1)],
        [Node(1)],
    ],
)
def test_rejects_invalid_trees(nodes):
    with pytest.raises(ValueError):
        Tree.of(nodes)


def test_delay_job_predictions_match_saved_tree(spark, any_tables, output_of):
    data_dir = any_tables
    output_dir = output_of(flights)
    result = to_pandas(flights.flight_delay_job(spark, data_dir))
    examples = brute_force.labelled_flights(data_dir).merge(result, validate="1:1")
    sampled = examples[examples.split_name != "unused"]
    test = examples[examples.split_name == "test"]
    assert len(examples) == len(result) and examples.prediction.count() == len(sampled)
    assert sampled.label.sum() == examples.label.sum()
    assert (
        brute_force.classify(read_parquet_output(output_dir / "tree"), sampled)
        == sampled.prediction
    ).all()
    assert_valid_tree(
        read_parquet_output(output_dir / "tree"),
        sampled[sampled.split_name == "train"],
        gini,
        3,
    )
    error_rate = (test.prediction != test.label).mean()
    assert read_parquet_output(output_dir / "report").error_rate[0] == pytest.approx(
        error_rate
    )
    assert error_rate < 0.85 * majority_error(test.label)
    assert read_parquet_output(output_dir / "ingest_report").bad_lines[0] == len(
        load(data_dir, "flight_lines")
    ) - len(examples)
    assert set(
        read_parquet_output(output_dir / "dictionary")
        .query("feature == 'dest'")
        .category
    ) == set(examples.dest)


def test_delay_job_does_not_depend_on_partitioning(spark, odd_tables, tmp_path):
    actual = train_delay_model(
        inputs.flight_lines(spark, odd_tables).repartition(3), str(tmp_path / "out")
    )
    assert_same_table(actual, flights.flight_delay_job(spark, odd_tables))


def test_tuning_report_matches_saved_tree_error_rates(spark, any_tables, output_of):
    data_dir = any_tables
    output_dir = output_of(flights)
    report = to_pandas(flights.delay_tree_tuning(spark, data_dir)).sort_values(
        "grid_pos"
    )
    examples = brute_force.labelled_flights(data_dir).merge(
        read_parquet_output(output_dir / "splits")
    )
    train, test = (examples[examples.split_name == name] for name in ("train", "test"))
    for row, (_, nodes) in zip(
        report.itertuples(),
        read_parquet_output(output_dir / "trees").groupby("grid_pos"),
        strict=True,
    ):
        assert (row.train_rows, row.test_rows, row.test_delayed) == (
            len(train),
            len(test),
            test.label.sum(),
        )
        assert row.node_count == len(nodes) < 2 ** (row.max_depth + 1)
        assert row.train_error == pytest.approx(
            (brute_force.classify(nodes, train) != train.label).mean()
        )
        assert row.test_error == pytest.approx(
            (brute_force.classify(nodes, test) != test.label).mean()
        )
    assert (
        report.train_error[1::2].to_numpy()
        <= report.train_error[::2].to_numpy() + 0.005
    ).all()
    assert list(np.flatnonzero(report.is_best)) == [report.test_error.argmin()]
    assert report.test_error.min() < 0.85 * majority_error(test.label)


def test_forecast_covers_all_holdout_flights_and_beats_chance(spark, any_tables):
    examples = brute_force.labelled_flights(any_tables)
    train = examples[examples.dom <= 21]
    forecast = to_pandas(flights.delay_forecast_later_days(spark, any_tables))
    holdout = examples[examples.dom > 21].merge(forecast, how="outer", validate="1:1")
    seen_in_train = np.all(
        [holdout[name].isin(train[name]) for name in ("carrier", "origin", "dest")],
        axis=0,
    )
    assert len(holdout) == len(forecast) and list(holdout.unseen_category) == list(
        ~seen_in_train
    )
    assert set(holdout.prediction) == {0, 1}
    assert (holdout.prediction == holdout.label).groupby(
        holdout.label
    ).mean().mean() > 0.55


def test_holdout_flights_do_not_leak_into_forecast_training(spark, odd_tables):
    examples = label_flights(parse_flights(inputs.flight_lines(spark, odd_tables)).rows)
    full_df, subset_df = (
        forecast_later_days(df, 21, TreeSettings())
        for df in (examples, examples.where("dom < 27"))
    )
    assert set(rows(subset_df)) < set(rows(full_df))


def assert_matches_dense_indicator_fit(coefficients_df, data_dir):
    examples = brute_force.labelled_flights(data_dir).dropna(subset="dep_delay")
    blocks = {"intercept": pd.DataFrame({"": 1.0}, examples.index)}
    blocks |= {name: examples[name].to_frame("") for name in NUMERIC_FEATURES}
    design = pd.concat(
        blocks
        | {
            name: pd.get_dummies(examples[name].astype(str))
            for name in CATEGORICAL_FEATURES
        },
        axis=1,
    )
    actual = to_pandas(coefficients_df).set_index(["feature", "category"]).beta
    assert len(actual) == design.shape[1]
    expected = brute_force.ridge(
        design.to_numpy(float), examples.dep_delay.to_numpy(), 10
    )
    np.testing.assert_allclose(actual[design.columns], expected, rtol=0, atol=1e-6)


def test_indicator_ridge_matches_dense_fit(spark, any_tables):
    assert_matches_dense_indicator_fit(
        flights.delay_minutes_ridge(spark, any_tables), any_tables
    )


def test_indicator_ridge_matches_dense_fit_when_memory_budget_is_exceeded(
    spark, odd_tables, budget
):
    with budget(20_000):
        assert_matches_dense_indicator_fit(
            flights.delay_minutes_ridge(spark, odd_tables), odd_tables
        )
