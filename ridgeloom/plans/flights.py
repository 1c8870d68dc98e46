"""Queries for flight ingestion and delay models."""

from pyspark.sql import DataFrame, SparkSession

from ridgeloom.jobs import ingest
from ridgeloom.jobs.delays import compare_trees, fit_delay_tree, train_delay_model
from ridgeloom.operators import delays, examples, splits
from ridgeloom.operators.categories import Dictionary
from ridgeloom.operators.delays import FEATURES, ON_TIME_SAMPLE_FRACTION, TRAIN_FRACTION
from ridgeloom.operators.indicator_ridge import fit_indicator_ridge
from ridgeloom.operators.ridge import ridge_lines
from ridgeloom.operators.row_matrix import to_row_matrix
from ridgeloom.operators.tree_training import TreeSettings
from ridgeloom.plans.inputs import RIDGE_REG, SERVED_TREE, flight_lines
from ridgeloom.runtime import scratch_folder
from ridgeloom.sources.flight_files import parse_flights

LAST_TRAINING_DAY = 21


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return parse_flights(flight_lines(spark, folder)).rows


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return delays.label_flights(_flights(spark, folder))


def flight_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalance and split the flights, train a delay tree, and return each flight's split and prediction."""
    return train_delay_model(
        flight_lines(spark, folder), scratch_folder(spark, "delay-model")
    )


def flights_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid flight lines into a table of 17 typed fields."""
    return ingest.load_flights(
        flight_lines(spark, folder), scratch_folder(spark, "flights")
    ).rows


def flight_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the total and malformed flight line counts."""
    return parse_flights(flight_lines(spark, folder)).report()


def flight_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined flight lines with their rejection reasons."""
    return ingest.load_flights(
        flight_lines(spark, folder), scratch_folder(spark, "flights")
    ).rejected


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category codes and cardinalities for carriers, origins and destinations."""
    return Dictionary.fit(_flights(spark, folder), FEATURES.text).to_table()


def flight_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's label and eight features, five of which are marked as categorical."""
    labelled_df = _examples(spark, folder)
    assembled_df = examples.assemble_features(
        labelled_df, FEATURES, Dictionary.fit(labelled_df, FEATURES.text)
    )
    feature_cols = (
        f"{name}_code" if name in FEATURES.categorical else name
        for name in FEATURES.slots
    )
    return assembled_df.select("line_id", "label", *feature_cols, "features")


def rebalance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Keep all delayed flights and deterministically downsample the rest to 15 percent."""
    sample_filter = examples.downsampling_filter("line_id", ON_TIME_SAMPLE_FRACTION)
    return _examples(spark, folder).filter(sample_filter).select("line_id", "label")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign flights to a deterministic 70/30 train/test split."""
    return _flights(spark, folder).select(
        "line_id", examples.random_split("line_id", TRAIN_FRACTION).alias("split_name")
    )


def delay_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay rate for every value of each categorical feature."""
    rates_df = splits.label_rates(_examples(spark, folder), FEATURES.categorical)
    return rates_df.toDF(
        "feature", "category", "flight_count", "delayed_count", "delay_rate"
    )


def feature_bins_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the edges of 500 approximate quantile bins for each numeric feature."""
    return splits.approximate_cuts(
        _flights(spark, folder), FEATURES.numeric, TreeSettings().max_bins
    )


def delay_tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a depth-3 Gini tree to all flights and return its splits and leaves."""
    return fit_delay_tree(flight_lines(spark, folder)).to_table(spark).drop("impurity")


def delay_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `delay_tree_fit` tree as one human-readable rule per leaf, with its flight coverage."""
    return fit_delay_tree(flight_lines(spark, folder)).to_rules(spark)


def delay_tree_deep_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a depth-9 entropy tree with 7,000 bins to all flights and return its splits and leaves."""
    return fit_delay_tree(
        flight_lines(spark, folder), TreeSettings("entropy", 9, 7000)
    ).to_table(spark)


def delay_tree_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the errors of a small and a large tree for each impurity measure on the same holdout set."""
    return compare_trees(flight_lines(spark, folder), scratch_folder(spark, "trees"))


def best_split_per_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Gini gain on the delay label for each feature's best single split."""
    return splits.best_gini_gains(
        _examples(spark, folder), FEATURES.categorical, FEATURES.numeric
    )


def delay_tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's leaf and predicted class from the served tree."""
    return SERVED_TREE.classify(_flights(spark, folder)).select(
        "line_id", "leaf_id", "prediction"
    )


def delay_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the served tree's error rate, overall and per carrier."""
    return delays.error_rates(_examples(spark, folder), SERVED_TREE)


def delay_forecast_later_days(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tree on the first three weeks of the month and predict delays for the remaining days."""
    return delays.forecast_later_days(
        _examples(spark, folder), LAST_TRAINING_DAY, TreeSettings()
    )


def delay_minutes_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge regression of departure delay minutes on the schedule and one-hot day, carrier and airport."""
    return fit_indicator_ridge(
        _flights(spark, folder),
        FEATURES.numeric,
        FEATURES.categorical,
        "dep_delay",
        RIDGE_REG,
    )


def route_delay_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge regression of arrival delay on departure delay for each route."""
    fits_df = ridge_lines(
        _flights(spark, folder), ["origin", "dest"], "dep_delay", "arr_delay", RIDGE_REG
    )
    return fits_df.withColumnRenamed("row_count", "flight_count")


def flight_row_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a row matrix of numeric flight features with a leading intercept term and arrival delay as the target."""
    feature_cols = ["sched_dep", "sched_arr", "sched_elapsed", "distance", "dep_delay"]
    return to_row_matrix(_flights(spark, folder), "line_id", feature_cols, "arr_delay")
