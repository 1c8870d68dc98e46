"""Dictionary encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.operators.lookup import lookup_join
from ridgeloom.operators.running import running_totals
from ridgeloom.runtime import checkpoint_frame, require_memory_budget, row_bytes


def category_values(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` into `feature, category` rows, casting the values to string."""
    string_df = df.select(*keep, *(F.col(name).cast("string") for name in features))
    return string_df.unpivot(list(keep), list(features), "feature", "category")


@dataclass(frozen=True)
class Dictionary:
    """A lookup table of `feature, category, code` rows. Each feature's codes start at 0, in alphabetical order."""

    codes: DataFrame
    arities: dict[str, int]
    size: int

    @classmethod
    def of_values(cls, categories: DataFrame, features: Sequence[str]) -> "Dictionary":
        """Assign codes to distinct, checkpointed `feature, category` rows, preserving their other columns."""
        summary = (
            categories.groupBy("feature")
            .agg(F.count("*"), F.sum(row_bytes(categories)))
            .collect()
        )
        cardinalities = dict.fromkeys(features, 0) | {
            feature: cardinality for feature, cardinality, _ in summary
        }
        size_bytes = sum(feature_bytes for _, _, feature_bytes in summary)
        indexed = running_totals(
            categories, "feature", ["category"], {"code": F.lit(1)}, size_bytes
        )
        return cls(
            checkpoint_frame(indexed.withColumn("code", F.expr("int(code - 1)"))),
            cardinalities,
            size_bytes,
        )

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Dictionary":
        """Assign codes to the non-null values of all `features` in one pass. Values are compared exactly."""
        return cls.of_values(
            checkpoint_frame(category_values(df, features).dropna().distinct()),
            features,
        )

    def to_table(self) -> DataFrame:
        """Return the dictionary as `feature, category, code, arity` rows."""
        cardinality_map = F.create_map(
            *(F.lit(part) for entry in self.arities.items() for part in entry)
        )
        return self.codes.select(
            "feature",
            "category",
            "code",
            cardinality_map[F.col("feature")].alias("arity"),
        )

    def values(self) -> dict[str, list[str]]:
        """Collect each feature's categories to the driver in code order, for models that need them all in memory."""
        require_memory_budget(
            self.codes.sparkSession, self.size, "The category dictionary"
        )
        entries = sorted(self.codes.select("code", "feature", "category").collect())
        return {
            name: [entry.category for entry in entries if entry.feature == name]
            for name in self.arities
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a `<feature>_code` column for each feature. Unseen categories are encoded as null."""
        for feature in self.arities:
            entries = self.codes.filter(F.col("feature") == feature)
            lookup = entries.select("category", "code").toDF(feature, f"{feature}_code")
            df = lookup_join(df, lookup, feature, "left", self.size)
        return df
