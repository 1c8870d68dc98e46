"""A binary classification tree stored as a table of nodes.

The root is node 1, and node n has children 2n (split condition is true) and 2n + 1. Conditions use raw columns
and values, so a stored tree can score batches and streams without the dictionaries it was trained with.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.evaluation import without_codegen
from ridgeloom.runtime import collect_model, frame_from_rows

NODE_SCHEMA = (
    "node_id int, feature string, threshold double, left_values array<string>, "
    "flight_count bigint, delayed_count bigint, prediction int, impurity double"
)

# The generated code of a larger tree is too long for the JVM to compile.
MAX_COMPILED_NODES = 63


class Node(NamedTuple):
    """A split node or a leaf. Split nodes have a `feature` and either a `threshold` or `left_values`."""

    node_id: int
    feature: str | None = None
    threshold: float | None = None
    left_values: Sequence[str] | None = None
    flight_count: int | None = None
    delayed_count: int | None = None
    prediction: int | None = None
    impurity: float | None = None


def _to_sql_literal(text: str) -> str:
    """Convert any text to a SQL literal. Hex encoding avoids escaping and variable substitution."""
    return f"'{text}'" if text.isalnum() else f"string(X'{text.encode().hex()}')"


@dataclass(frozen=True)
class Tree:
    """A decision tree with its nodes keyed by id."""

    nodes: Mapping[int, Node]

    @classmethod
    def of(cls, nodes: Iterable[Node]) -> "Tree":
        """Build a tree, validating that every path ends in a leaf with a prediction."""
        nodes = sorted(nodes, key=lambda node: node.node_id)
        expected_ids = [1] + [
            2 * node.node_id + side for node in nodes if node.feature for side in (0, 1)
        ]
        if [node.node_id for node in nodes] != expected_ids:
            raise ValueError(
                "A tree needs node 1 and the two children of each split, once each, and no others"
            )
        for node in nodes:
            if node.feature and (node.threshold is None) == (node.left_values is None):
                raise ValueError(
                    f"Split {node.node_id} needs either a threshold or left_values"
                )
            if not node.feature and node.prediction is None:
                raise ValueError(f"Leaf {node.node_id} has no prediction")
        return cls({node.node_id: node for node in nodes})

    @classmethod
    def from_table(cls, table: DataFrame) -> "Tree":
        """Load a node table. The count and impurity columns are optional."""
        node_columns = [name for name in Node._fields if name in table.columns]
        return cls.of(
            Node(**row)
            for row in collect_model(
                table.select(*node_columns), "The tree"
            ).to_pylist()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node."""
        return frame_from_rows(spark, list(self.nodes.values()), NODE_SCHEMA)

    def leaves(self) -> list[Node]:
        """Return the leaf nodes."""
        return [node for node in self.nodes.values() if not node.feature]

    def training_errors(self) -> int:
        """Count the misclassified training rows."""
        return sum(
            min(leaf.delayed_count, leaf.flight_count - leaf.delayed_count)
            for leaf in self.leaves()
        )

    def _descend(self, node_id: int, attribute: str) -> str:
        node = self.nodes[node_id]
        if not node.feature:
            return str(int(getattr(node, attribute)))
        column = "`" + node.feature.replace("`", "``") + "`"
        if node.threshold is not None:
            condition = f"{column} <= double('{float(node.threshold)!r}')"
        elif node.left_values:
            condition = f"string({column}) IN ({', '.join(map(_to_sql_literal, node.left_values))})"
        else:
            condition = "false"
        return f"if({condition}, {self._descend(2 * node_id, attribute)}, {self._descend(2 * node_id + 1, attribute)})"

    def _leaf_value(self, attribute: str) -> Column:
        value = F.expr(self._descend(1, attribute))
        return (
            value if len(self.nodes) <= MAX_COMPILED_NODES else without_codegen(value)
        )

    def prediction(self) -> Column:
        """Return the predicted class as a column. Null or unseen values follow the right branch."""
        return self._leaf_value("prediction")

    def classify(self, df: DataFrame) -> DataFrame:
        """Add each row's `leaf_id` and `prediction`."""
        return df.withColumns(
            {"leaf_id": self._leaf_value("node_id"), "prediction": self.prediction()}
        )

    def to_rules(self, spark: SparkSession) -> DataFrame:
        """Return one row per leaf, with its decision path formatted as a `rule`."""
        rules = [
            (
                leaf.node_id,
                self._rule(leaf.node_id),
                leaf.flight_count,
                leaf.delayed_count,
                leaf.prediction,
            )
            for leaf in self.leaves()
        ]
        schema = "leaf_id int, rule string, flight_count bigint, delayed_count bigint, prediction int"
        return frame_from_rows(spark, rules, schema)

    def _rule(self, node_id: int) -> str:
        if node_id == 1:
            return "always"
        parent = self.nodes[node_id // 2]
        is_right_child = node_id % 2
        if parent.threshold is not None:
            condition = f"{parent.feature} {'>' if is_right_child else '<='} {parent.threshold!r}"
        else:
            condition = f"{parent.feature} {'not in' if is_right_child else 'in'} {list(parent.left_values)!r}"
        return (
            condition
            if parent.node_id == 1
            else f"{self._rule(parent.node_id)} and {condition}"
        )
