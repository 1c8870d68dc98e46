"""Curriculum data mixing with source weights that vary over training.

A schedule is a piecewise linear function defined by a source's weights at evenly spaced knots from the start of
training to the end. Its integral determines the source's target word count, and its shape determines when those words
are consumed. Each source's documents are concatenated in a deterministic shuffled order that repeats every epoch. A
document is scheduled where the cumulative demand for its source reaches its midpoint, and is dropped if that never
happens. Documents are therefore never split, and each source is within half a document of its target.

Document size is the word count, split on ASCII whitespace. Null, empty and blank texts have size 0 and are never
selected. A null source is treated as a separate source. Duplicate rows and rows with a null id each count as a
document. Other columns may have any name, and empty input produces empty output.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeloom.functions.sampling import uniform
from ridgeloom.llm.groups import most_salts, materialize
from ridgeloom.llm.texts import text_or_empty
from ridgeloom.operators.lookup import lookup_join
from ridgeloom.operators.running import running_totals
from ridgeloom.runtime import (
    collect_model,
    frame_from_columns,
    measure_bytes,
    require_memory_budget,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Called with a source's index (sorted by code point, nulls last) and its name.
Schedules = Callable[[int, str | None], Sequence[float]]


@dataclass(frozen=True)
class Curriculum:
    """Mixing config: weight schedules, output size as a multiple of the corpus, and maximum epochs per document."""

    schedules: Schedules
    volume: float = 1.0
    max_epochs: int = 1
    seed: str = "curriculum"


def round_robin(*schedules: Sequence[float]) -> Schedules:
    """Return a provider that assigns the schedules to sources in round-robin order."""
    return lambda source_index, source: schedules[source_index % len(schedules)]


def capped_shares(total: float, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing any excess until no allocation exceeds its cap."""
    allocations = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        allocations[is_active] = (
            (total - allocations[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        over_cap = allocations > caps
        if not over_cap.any():
            break
        allocations[over_cap] = caps[over_cap]
        is_active &= ~over_cap
    return allocations


def _on_common_knots(schedules: list[Sequence[float]]) -> np.ndarray:
    """Interpolate the schedules onto a uniform grid containing all their knots, with one matrix row per schedule."""
    if not all(
        len(weights) and all(0 <= weight < math.inf for weight in weights)
        for weights in schedules
    ):
        raise ValueError(
            "A schedule needs at least one weight, and only finite ones that are not negative"
        )
    knots = np.linspace(
        0, 1, 1 + math.lcm(*(max(1, len(weights) - 1) for weights in schedules))
    )
    rows = [
        np.interp(knots, np.linspace(0, 1, len(weights)), weights)
        for weights in schedules
    ]
    return np.reshape(rows, (len(schedules), len(knots)))


def _integrals(rates: np.ndarray) -> np.ndarray:
    """Return the cumulative trapezoidal integral of each row, assuming unit spacing between knots."""
    return np.pad(((rates[:, :-1] + rates[:, 1:]) / 2).cumsum(axis=1), ((0, 0), (1, 0)))


def _source_plan(
    slices: DataFrame, curriculum: Curriculum
) -> tuple[DataFrame, np.ndarray]:
    """Return the per-source plan (target, plus `rates` and cumulative `demand` at each knot) and the total rates."""
    totals = collect_model(
        slices.groupBy("source").agg(F.sum("words").alias("words")),
        "The list of sources",
    )
    totals = totals.sort_by("source")
    names = totals["source"].to_pylist()
    sizes = totals["words"].to_numpy()
    weights = _on_common_knots(
        [
            curriculum.schedules(source_index, name)
            for source_index, name in enumerate(names)
        ]
    )
    areas = _integrals(weights)[:, -1]
    targets = capped_shares(
        curriculum.volume * sizes.sum(), areas, curriculum.max_epochs * sizes
    )
    rates = weights * (targets / np.where(areas > 0, areas, 1))[:, None]
    require_memory_budget(
        slices.sparkSession,
        2 * (totals.nbytes + rates.nbytes),
        "The plan of the sources",
    )
    plan = frame_from_columns(
        slices.sparkSession,
        [
            names,
            range(len(names)),
            sizes,
            targets,
            rates.tolist(),
            _integrals(rates).tolist(),
        ],
        "name string, source_no int, source_size bigint, target double, rates array<double>, demand array<double>",
    )
    return plan, rates.sum(axis=0, keepdims=True)


def _training_position(word_offset: Column, mix_rates: np.ndarray) -> Column:
    """Return the position in the mix, in words, where cumulative demand for the row's source reaches `word_offset`."""
    knot = F.size(F.filter("demand", lambda demand: demand < word_offset)) - 1
    rate = F.get("rates", knot)
    next_rate = F.get("rates", knot + 1)
    remainder = word_offset - F.get("demand", knot)
    # Solve rate * t + (next_rate - rate) * t^2 / 2 = remainder, in a form that is also valid for a constant rate.
    t = (
        2
        * remainder
        / (
            rate
            + F.sqrt(
                F.greatest(F.lit(0.0), rate * rate + 2 * (next_rate - rate) * remainder)
            )
        )
    )
    rates = F.lit(mix_rates[0].tolist())
    mix_demand = F.lit(_integrals(mix_rates)[0].tolist())
    return F.get(mix_demand, knot) + t * (
        F.get(rates, knot) + t * (F.get(rates, knot + 1) - F.get(rates, knot)) / 2
    )


def _assign_positions(
    docs: DataFrame, curriculum: Curriculum, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    text = text_or_empty(text_col)
    doc_id = F.col(id_col).cast("long")
    with_sizes = docs.select(
        F.struct("*").alias("row"),
        doc_id.alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        uniform(curriculum.seed, doc_id, text).alias("draw"),
    )
    # Partition the shuffled order into slices so no task sorts a whole source. The slice count does not affect results.
    sliced = with_sizes.withColumn(
        "slice", F.floor(F.col("draw") * most_salts(docs.sparkSession))
    )
    slices = materialize(
        sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")),
        "source-slices",
    )
    plan, mix_rates = _source_plan(slices, curriculum)

    def join_plan(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))

    def exclusive_cumsum(
        value_col: str, partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    keys = ["source_no", "slice"]
    offsets = join_plan(slices).select(
        *keys, exclusive_cumsum("words", ["source_no"], ["slice"]).alias("slice_start")
    )
    midpoint = (
        F.col("slice_start")
        + exclusive_cumsum("size", keys, ["draw", "doc_id", "size"])
        + F.col("size") / 2
    )
    joined = (
        join_plan(sliced)
        .join(offsets.hint("shuffle_hash"), keys)
        .withColumn("middle", midpoint)
    )
    midpoints = F.array(
        *(
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(curriculum.max_epochs)
        )
    )
    selected = F.filter(
        midpoints,
        lambda offset: (F.col("size") > 0) & (offset < F.element_at("demand", -1)),
    )
    return joined.withColumn(
        "positions",
        F.transform(selected, lambda offset: _training_position(offset, mix_rates)),
    )


def place_documents(
    docs: DataFrame,
    curriculum: Curriculum,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return `doc_id, source, size, source_size, target, positions` for every row, range-sorted by first position.

    `positions` holds the training position, in words, of each occurrence of the document. Unused rows sort last.
    """
    with_positions = _assign_positions(docs, curriculum, id_col, text_col, source_col)
    ordered = with_positions.orderBy(F.get("positions", 0).asc_nulls_last(), "draw")
    return ordered.select(
        "doc_id", "source", "size", "source_size", "target", "positions"
    )


def mix_sources(
    docs: DataFrame,
    curriculum: Curriculum,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per scheduled occurrence, with all columns of `docs`, range-sorted by training position."""
    with_positions = _assign_positions(docs, curriculum, id_col, text_col, source_col)
    occurrences = with_positions.select(
        "row", "source_no", F.explode("positions").alias("position")
    )
    return occurrences.orderBy("position", "source_no").select("row.*")


def number_stored_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from a Parquet table and add a zero-based `sequence_no` in write order.

    Spark does not guarantee file read order, so this lets downstream steps preserve the order of a stored mix without
    re-sorting it. Only per-file row counts are shuffled. `sequence_no` is null for rows not read directly from files.
    """
    try:
        metadata = table.metadataColumn("_metadata")
        indexed = table.select(
            F.struct(*columns), metadata.file_path, metadata.row_index
        ).toDF("row", "path", "index")
    except AnalysisException:
        return table.select(*columns, F.lit(None).cast("long").alias("sequence_no"))
    files = materialize(
        indexed.groupBy("path").agg(
            F.expr("max(index) + 1 AS rows"), F.lit(0).alias("whole")
        ),
        "files",
    )
    # Part numbers can exceed their zero padding, so sort by path length first.
    with_length = files.withColumn("length", F.length("path"))
    end_offsets = running_totals(
        with_length,
        "whole",
        ["length", "path"],
        {"stop": F.col("rows")},
        measure_bytes(files),
    )
    start_offsets = end_offsets.selectExpr(
        "xxhash64(path) AS file", "stop - rows AS start"
    )
    joined = lookup_join(
        indexed.withColumn("file", F.xxhash64("path")), start_offsets, "file", "left"
    )
    return joined.selectExpr("row.*", "start + index AS sequence_no")
