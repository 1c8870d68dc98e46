"""Labelled examples for a classifier: feature arrays, class rebalancing and train/test splits."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.sampling import uniform
from ridgeloom.operators.categories import Dictionary


@dataclass(frozen=True)
class FeatureLayout:
    """The order and types of the features in a feature array.

    `slots` lists all feature names in order. `text` names the categorical features that need dictionary encoding.
    `ranges` gives the cardinality of those that are already 1-based integers. All other features are numeric.
    """

    slots: tuple[str, ...]
    text: tuple[str, ...] = ()
    ranges: Mapping[str, int] = field(default_factory=dict)

    @property
    def categorical(self) -> list[str]:
        """Names of the categorical (unordered) features."""
        return [name for name in self.slots if name in self.text or name in self.ranges]

    @property
    def numeric(self) -> list[str]:
        """Names of the numeric features, which are split on thresholds."""
        return [name for name in self.slots if name not in self.categorical]

    def without(self, feature_name: str) -> "FeatureLayout":
        """Return a copy of the layout with the given feature removed."""
        return replace(
            self,
            slots=tuple(name for name in self.slots if name != feature_name),
            text=tuple(name for name in self.text if name != feature_name),
            ranges={
                name: cardinality
                for name, cardinality in self.ranges.items()
                if name != feature_name
            },
        )


def threshold_label(column: str, threshold: float) -> Column:
    """Return 1 where `column` is strictly above `threshold`, otherwise 0.

    NaN is explicitly mapped to 0 because Spark orders it above every other number.
    """
    return F.when(~F.isnan(column) & (F.col(column) > threshold), 1).otherwise(0)


def assemble_features(
    df: DataFrame, layout: FeatureLayout, dictionary: Dictionary
) -> DataFrame:
    """Add `<name>_code` for each categorical feature, and `features` with `pyspark.ml` cardinality metadata."""
    cardinalities = {**layout.ranges, **dictionary.arities}
    attributes = {"nominal": [], "numeric": []}
    for index, name in enumerate(layout.slots):
        if name in cardinalities:
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": cardinalities[name]}
            )
        else:
            attributes["numeric"].append({"idx": index, "name": name})
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(layout.slots)}}

    encoded = dictionary.encode(df).withColumns(
        {f"{name}_code": F.col(name) - 1 for name in layout.ranges}
    )
    features = F.array(
        *(f"{name}_code" if name in cardinalities else name for name in layout.slots)
    )
    return encoded.select(
        "*", features.cast("array<double>").alias("features", metadata=metadata)
    )


def downsampling_filter(key: str, negative_fraction: float, seed: int = 0) -> Column:
    """Build a filter that keeps all rows with `label` 1 and a deterministic `negative_fraction` of the rest."""
    return (F.col("label") == 1) | (
        uniform(f"rebalance:{seed}", key) < negative_fraction
    )


def random_split(key: str, train_fraction: float, seed: int = 0) -> Column:
    """Assign a deterministic `train_fraction` of the keys to 'train' and the rest to 'test'.

    The assignment is independent of downsampling.
    """
    return F.when(uniform(f"split:{seed}", key) < train_fraction, "train").otherwise(
        "test"
    )
