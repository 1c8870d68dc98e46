"""Training and tuning of decision trees that predict flight delays."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.operators.categories import Dictionary
from ridgeloom.operators.delays import FEATURES, assign_splits, label_flights
from ridgeloom.operators.tree import NODE_SCHEMA, Tree
from ridgeloom.operators.tree_training import TreeSettings, fit_trees
from ridgeloom.runtime import cached, frame_from_rows, run_in_parallel
from ridgeloom.sources.flight_files import parse_flights
from ridgeloom.sources.folders import require_path_absent
from ridgeloom.sources.tables import write_tables

TUNING_GRID = (
    TreeSettings("gini", 3, 500),
    TreeSettings("gini", 9, 7000),
    TreeSettings("entropy", 3, 500),
    TreeSettings("entropy", 9, 7000),
)
TUNING_SCHEMA = (
    "grid_pos int, impurity string, max_depth int, max_bins int, train_rows bigint, test_rows bigint, "
    "test_delayed bigint, node_count int, train_error double, test_error double, is_best boolean"
)


def fit_delay_tree(lines: DataFrame, settings: TreeSettings = TreeSettings()) -> Tree:
    """Fit a decision tree on all valid flights, without class rebalancing."""
    with cached(label_flights(parse_flights(lines).rows)) as examples:
        [tree] = fit_trees(
            examples, FEATURES, Dictionary.fit(examples, FEATURES.text), [settings]
        )
    return tree


def train_delay_model(
    lines: DataFrame,
    folder: str,
    settings: TreeSettings = TreeSettings(),
    seed: int = 0,
) -> DataFrame:
    """Rebalance and split the valid flights, fit a tree, and return `line_id, label, split_name, prediction`.

    Writes `predictions`, `ingest_report`, the category `dictionary`, the `tree` and a test error `report` to a new
    folder. The test set is also rebalanced, so the reported error is not the error rate over all flights.
    """
    spark = lines.sparkSession
    require_path_absent(spark, folder)
    parsed = parse_flights(lines)
    required_columns = ["line_id", "dep_delay", *FEATURES.slots]
    with cached(parsed.table.select(*required_columns, "reason")) as table:
        parsed = parsed._replace(table=table, typed_columns=required_columns)
        examples = assign_splits(label_flights(parsed.rows), seed)
        dictionary = Dictionary.fit(examples, FEATURES.text)
        fit = partial(
            fit_trees,
            examples.filter("split_name = 'train'"),
            FEATURES,
            dictionary,
            [settings],
        )
        write_metadata = partial(
            write_tables,
            folder,
            ingest_report=parsed.report(),
            dictionary=dictionary.to_table(),
        )
        [tree], _ = run_in_parallel(spark, [fit, write_metadata])

        prediction = F.when(F.col("split_name") != "unused", tree.prediction())
        predictions = examples.select(
            "line_id", "label", "split_name", prediction.alias("prediction")
        )
        report = predictions.filter("split_name = 'test'").selectExpr(
            "count(*) AS test_rows",
            "count_if(prediction != label) AS wrong_rows",
            "try_divide(count_if(prediction != label), count(*)) AS error_rate",
        )
        return write_tables(
            folder, predictions=predictions, tree=tree.to_table(spark), report=report
        )["predictions"]


def compare_trees(
    lines: DataFrame,
    folder: str,
    grid: Sequence[TreeSettings] = TUNING_GRID,
    seed: int = 0,
) -> DataFrame:
    """Fit one tree per `grid` entry on the same rebalanced split, and return their train and test errors.

    Writes `splits` (each flight's split assignment) and `trees` (nodes keyed by `grid_pos`) to a new folder.
    """
    spark = lines.sparkSession
    require_path_absent(spark, folder)
    with cached(
        assign_splits(label_flights(parse_flights(lines).rows), seed)
    ) as examples:
        train_df, test_df = (
            examples.filter(F.col("split_name") == name) for name in ("train", "test")
        )
        trees = fit_trees(
            train_df, FEATURES, Dictionary.fit(examples, FEATURES.text), grid
        )
        nodes = [
            (grid_pos, *node)
            for grid_pos, tree in enumerate(trees)
            for node in tree.nodes.values()
        ]
        write_outputs = partial(
            write_tables,
            folder,
            splits=examples.select("line_id", "label", "split_name"),
            trees=frame_from_rows(spark, nodes, f"grid_pos int, {NODE_SCHEMA}"),
        )
        errors = (
            F.count_if(tree.prediction() != F.col("label")).alias(f"wrong_{i}")
            for i, tree in enumerate(trees)
        )
        counts = test_df.select(F.count("*"), F.count_if(F.col("label") == 1), *errors)
        [(test_rows, test_delayed, *test_errors)], _ = run_in_parallel(
            spark, [counts.collect, write_outputs]
        )

    train_rows = trees[0].nodes[1].flight_count
    report = [
        (
            grid_pos,
            settings.impurity,
            settings.max_depth,
            settings.max_bins,
            train_rows,
            test_rows,
            test_delayed,
            len(tree.nodes),
            tree.training_errors() / train_rows if train_rows else None,
            test_errors[grid_pos] / test_rows if test_rows else None,
            grid_pos == test_errors.index(min(test_errors)),
        )
        for grid_pos, (settings, tree) in enumerate(zip(grid, trees))
    ]
    return frame_from_rows(spark, report, TUNING_SCHEMA)
