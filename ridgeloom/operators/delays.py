"""Flight delay classification: labeling, features, sampling and evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.operators.categories import Dictionary
from ridgeloom.operators.examples import (
    FeatureLayout,
    random_split,
    downsampling_filter,
    threshold_label,
)
from ridgeloom.operators.tree import Tree
from ridgeloom.operators.tree_training import TreeSettings, fit_trees
from ridgeloom.runtime import cached, frame_from_rows

# A flight is delayed if it departs more than this many minutes late.
DELAY_MINUTES = 40
# Fraction of on-time flights kept by downsampling, and fraction of the sampled flights used for training.
ON_TIME_SAMPLE_FRACTION = 0.15
TRAIN_FRACTION = 0.7

FEATURES = FeatureLayout(
    slots=(
        "dom",
        "dow",
        "sched_dep",
        "sched_arr",
        "carrier",
        "sched_elapsed",
        "origin",
        "dest",
    ),
    text=("carrier", "origin", "dest"),
    ranges={"dom": 31, "dow": 7},
)

OUTCOMES = {
    "true_pos": (1, 1),
    "false_pos": (1, 0),
    "false_neg": (0, 1),
    "true_neg": (0, 0),
}


def label_flights(
    flights: DataFrame, delay_minutes: float = DELAY_MINUTES
) -> DataFrame:
    """Return `line_id`, the binary delay `label` and the eight feature columns."""
    return flights.select(
        "line_id",
        threshold_label("dep_delay", delay_minutes).alias("label"),
        *FEATURES.slots,
    )


def assign_splits(examples: DataFrame, seed: int = 0) -> DataFrame:
    """Add `split_name`: 'train' or 'test' for flights kept by downsampling, otherwise 'unused'."""
    is_sampled = downsampling_filter("line_id", ON_TIME_SAMPLE_FRACTION, seed)
    split = F.when(is_sampled, random_split("line_id", TRAIN_FRACTION, seed)).otherwise(
        "unused"
    )
    return examples.withColumn("split_name", split)


def error_rates(examples: DataFrame, tree: Tree) -> DataFrame:
    """Compute a tree's confusion matrix counts and `error_rate` per carrier, plus a total row for all flights."""
    count_exprs = (
        F.expr(f"count_if(prediction = {prediction} AND label = {label}) AS {name}")
        for name, (prediction, label) in OUTCOMES.items()
    )
    by_carrier = (
        examples.withColumn("prediction", tree.prediction())
        .groupBy("carrier")
        .agg(*count_exprs)
    )
    scoped = by_carrier.selectExpr(
        "stack(2, 'carrier', carrier, 'all', '') AS (scope, carrier)", *OUTCOMES
    )
    zero_counts = frame_from_rows(
        examples.sparkSession, [("all", "", 0, 0, 0, 0)], scoped.schema.toDDL()
    )
    totals = (
        scoped.union(zero_counts)
        .groupBy("scope", "carrier")
        .agg(*(F.sum(name).alias(name) for name in OUTCOMES))
    )
    return totals.withColumn(
        "error_rate",
        F.expr(f"try_divide(false_pos + false_neg, {' + '.join(OUTCOMES)})"),
    )


def forecast_later_days(
    examples: DataFrame, last_training_day: int, settings: TreeSettings
) -> DataFrame:
    """Return `line_id, label, unseen_category, prediction` for flights after `last_training_day`.

    The tree is trained only on downsampled flights up to that day. Day of month is excluded from the
    features because its training values never occur in the forecast period.
    """
    layout = FEATURES.without("dom")
    in_training_period = F.col("dom") <= last_training_day
    with cached(examples.filter(in_training_period)) as history_df:
        dictionary = Dictionary.fit(history_df, layout.text)
        train_df = history_df.filter(
            downsampling_filter("line_id", ON_TIME_SAMPLE_FRACTION)
        )
        [tree] = fit_trees(train_df, layout, dictionary, [settings])
    is_unseen = F.expr(" OR ".join(f"{name}_code IS NULL" for name in layout.text))
    test_df = dictionary.encode(examples.filter(~in_training_period))
    return test_df.select(
        "line_id",
        "label",
        is_unseen.alias("unseen_category"),
        tree.prediction().alias("prediction"),
    )
