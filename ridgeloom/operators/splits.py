"""Candidate split points and Gini gains for binary classification features."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ridgeloom.operators.categories import category_values
from ridgeloom.operators.running import running_totals
from ridgeloom.runtime import checkpoint_frame, frame_from_rows, row_bytes


def label_rates(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return `feature, category, row_count, positives, rate` for every value of the categorical `features`."""
    grouped = category_values(examples, features, keep=["label"]).groupBy(
        "feature", "category"
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.sum("label").alias("positives"),
        F.avg("label").alias("rate"),
    )


def approximate_cuts(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Return approximate equal-frequency bin edges as `feature, cut_no, cut_value`, using mergeable sketches."""
    quantiles = f"array({', '.join(f'{cut / bins!r}D' for cut in range(1, bins))})"
    sketches = (
        f"approx_percentile(double(`{name}`), {quantiles}, {10 * bins}) AS `{name}`"
        for name in features
    )
    cuts = df.selectExpr(*sketches).unpivot([], list(features), "feature", "cuts")
    exploded = cuts.select("feature", F.posexplode("cuts"))
    return exploded.selectExpr("feature", "pos + 1 AS cut_no", "col AS cut_value")


def _ordered_counts(
    examples: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> tuple[DataFrame, dict[str, Row]]:
    """Return label counts and running totals per distinct feature value, plus a summary of each feature.

    Numeric values are sorted in ascending order and categories by positive rate. For two classes
    the best subset of categories is a prefix of that order (Breiman et al., 1984).
    """
    stack_args = [f"'{name}', string(`{name}`), double(NULL)" for name in categorical]
    stack_args += [f"'{name}', string(NULL), double(`{name}`)" for name in numeric]
    values = examples.selectExpr(
        "label",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, category, number)",
    )
    grouped = values.groupBy("feature", "category", "number")
    counts = checkpoint_frame(
        grouped.agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
    )
    totals = counts.groupBy("feature").agg(
        F.count("*").alias("value_count"),
        F.sum("rows").alias("rows"),
        F.sum("positives").alias("positives"),
        F.sum(row_bytes(counts)).alias("size"),
    )
    summary = {row.feature: row for row in totals.collect()}
    cumulative = running_totals(
        counts.withColumn("position", F.expr("coalesce(number, positives / rows)")),
        "feature",
        ["position", "category"],
        {"left_rows": F.col("rows"), "left_positives": F.col("positives")},
        sum(row.size for row in summary.values()),
    )
    return cumulative, summary


def best_gini_gains(
    examples: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Return `feature, value_count, gain`: the exact Gini gain of each feature's best split, or 0 if it has none."""
    cumulative, summary = _ordered_counts(examples, categorical, numeric)
    if not summary:
        zero_gains = [(name, 0, 0.0) for name in (*categorical, *numeric)]
        return frame_from_rows(
            examples.sparkSession,
            zero_gains,
            "feature string, value_count bigint, gain double",
        )
    total = next(iter(summary.values()))
    left_fraction = F.col("left_rows") / total.rows
    left_rate = F.col("left_positives") / F.col("left_rows")
    right_rate = F.try_divide(
        total.positives - F.col("left_positives"), total.rows - F.col("left_rows")
    )
    gain = 2 * left_fraction * (1 - left_fraction) * (left_rate - right_rate) ** 2
    best_gain = F.coalesce(F.max(gain), F.lit(0.0))
    return cumulative.groupBy("feature").agg(
        F.count("*").alias("value_count"), best_gain.alias("gain")
    )


def exact_cuts(
    examples: DataFrame, features: Sequence[str], bin_counts: Iterable[int]
) -> dict[tuple[str, int], np.ndarray]:
    """Return the sorted upper bounds of all bins but the last, keyed by feature and bin count.

    If there are no more distinct values than bins, each value gets its own bin. Otherwise the bounds are
    exact quantiles, so they do not depend on row order or partitioning.
    """
    cuts = {(name, bins): [] for name in features for bins in set(bin_counts)}
    cumulative, summary = (
        _ordered_counts(examples, [], features) if features else (None, {})
    )
    if summary:
        bin_specs = [
            (name, bins, summary[name].value_count, summary[name].rows)
            for name, bins in cuts
        ]
        schema = "feature string, bins bigint, value_count bigint, total bigint"
        candidates = cumulative.join(
            F.broadcast(frame_from_rows(examples.sparkSession, bin_specs, schema)),
            "feature",
        )
        is_bin_edge = "value_count <= bins OR left_rows * bins DIV total > (left_rows - rows) * bins DIV total"
        bounds = (
            candidates.filter("left_rows < total")
            .filter(is_bin_edge)
            .select("feature", "bins", "number")
        )
        for name, bins, edge in bounds.collect():
            cuts[name, bins].append(edge)
    return {key: np.sort(edges) for key, edges in cuts.items()}
