"""K-means over a `vector` column: initialization, Lloyd iterations and assignment to stored centers.

Each iteration broadcasts the centers and computes per-cluster sums map-side, so the points are never
shuffled and large clusters cause no skew. Multiple sets of centers are evaluated in the same pass.
`pyspark.ml`'s KMeans is not used because it does not accept initial centers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import (
    first_copies,
    mix_bits,
    row_dots,
    slabs,
    sum_by_label,
    to_binaries,
    to_lists,
    to_matrix,
)
from ridgeloom.operators.partials import Blocks, cached_blocks
from ridgeloom.operators.top_matches import SearchSettings, top_matches
from ridgeloom.runtime import (
    broadcasted,
    collect_if_small,
    collect_model,
    frame_from_columns,
    require_memory_budget,
)

# After the first candidate center, each of SEEDING_PASSES passes samples up to OVERSAMPLING * k more.
SEEDING_PASSES = 2
OVERSAMPLING = 3

# A context manager that caches the points, as one matrix per block, for the duration of a fit.
Points = AbstractContextManager[Blocks]


class Clustering(NamedTuple):
    """Cluster centers with the count, sum of squared distances and mean of their assigned points.

    The mean of an empty cluster defaults to its center.
    """

    centers: np.ndarray
    counts: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    def to_table(
        self, spark: SparkSession, cluster_ids: np.ndarray | None = None
    ) -> DataFrame:
        """Return `cluster_id, center, member_count, cost` rows, numbered from 0 unless `cluster_ids` is given."""
        ids, id_type = (
            (range(len(self.centers)), "int")
            if cluster_ids is None
            else (cluster_ids, "bigint")
        )
        schema = f"cluster_id {id_type}, center array<double>, member_count bigint, cost double"
        columns = [
            ids,
            to_lists(self.centers),
            self.counts.astype(np.int64),
            self.costs,
        ]
        return frame_from_columns(spark, columns, schema)


def nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and squared distance to each point's nearest center. Ties go to the lowest index."""
    unique_indices = np.unique(first_copies(centers))
    candidates = centers[unique_indices]
    half_sq_norms = row_dots(candidates, candidates) / 2
    labels = np.empty(len(points), np.int64)
    distances = np.empty(len(points))
    for chunk in slabs(len(points), max(candidates.shape), candidates.shape[1]):
        scores = points[chunk] @ candidates.T
        scores -= half_sq_norms
        labels[chunk] = unique_indices[scores.argmax(axis=1)]
        residuals = points[chunk] - centers[labels[chunk]]
        distances[chunk] = row_dots(residuals, residuals)
    return labels, distances


def cached_points(points: DataFrame) -> Points:
    """Return a context manager that caches the `vector` column as matrix blocks for a single fit."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray]]:
        return ((to_matrix(batch["vector"]),) for batch in batches)

    return cached_blocks(points.select("vector"), to_blocks)


def measure_centers(
    blocks: Blocks, center_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute cluster statistics for each set of centers in a single pass over the points."""
    sizes = [len(centers) for centers in center_sets]
    width = center_sets[0].shape[1]
    with broadcasted(blocks.frame.sparkSession, list(center_sets)) as center_sets_bc:

        def aggregate_block(points: np.ndarray) -> np.ndarray:
            sums = []
            for centers in center_sets_bc.value:
                labels, distances = nearest_centers(points, centers)
                counts, costs = (
                    np.bincount(labels, weights, len(centers))
                    for weights in (None, distances)
                )
                sums.append(
                    np.column_stack(
                        [counts, costs, sum_by_label(labels, points, len(centers))]
                    )
                )
            return np.concatenate(sums)

        totals = blocks.sum(aggregate_block, sum(sizes) * (width + 2)).reshape(
            -1, width + 2
        )

    def build_clustering(centers: np.ndarray, sums: np.ndarray) -> Clustering:
        counts = sums[:, :1]
        return Clustering(
            centers,
            sums[:, 0],
            sums[:, 1],
            np.where(counts > 0, sums[:, 2:] / counts.clip(1), centers),
        )

    return list(
        map(build_clustering, center_sets, np.split(totals, np.cumsum(sizes)[:-1]))
    )


def _draws(points: np.ndarray, seed: int) -> np.ndarray:
    """Hash each point to a value in [0, 1) that depends only on its coordinates and the seed."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**63, size=points.shape[1], dtype=np.uint64
        )
        * 2
        + 1
    )
    return mix_bits(
        (points.astype(np.float32).view(np.uint32) + np.uint64(1)) @ multipliers
    )


def _draw_points(
    blocks: Blocks, centers: np.ndarray | None, count: int, seed: int
) -> np.ndarray:
    """Sample up to `count` new distinct points, weighted by squared distance to the nearest of `centers`.

    Uses weighted reservoir sampling (Efraimidis and Spirakis, 2006): each point gets an exponentially
    distributed key with its weight as the rate, and the points with the smallest keys are selected.
    """
    with broadcasted(blocks.frame.sparkSession, centers) as centers_bc:

        def sample_block(points: np.ndarray) -> pa.RecordBatch:
            weights = (
                np.ones(len(points))
                if centers_bc.value is None
                else nearest_centers(points, centers_bc.value)[1]
            )
            points = points[weights > 0]
            weights = weights[weights > 0]
            keys, indices = np.unique(
                -np.log1p(-_draws(points, seed)) / weights, return_index=True
            )
            return pa.record_batch(
                {"vector": to_binaries(points[indices[:count]]), "wait": keys[:count]}
            )

        samples = blocks.map(sample_block, "vector binary, wait double").groupBy(
            "vector"
        )
        return to_matrix(
            samples.agg(F.min("wait").alias("wait"))
            .orderBy("wait")
            .limit(count)
            .toArrow()["vector"]
        )


def _spread_seeds(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Select initial centers with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    A prefix of the result is also a good initialization for a smaller k.
    """
    rng = np.random.default_rng(seed)
    selected = [weights.argmax()]
    shifted = candidates - candidates[selected[0]]
    distances = norms = row_dots(shifted, shifted)
    while len(selected) < k and (costs := weights * distances).any():
        trials = rng.choice(
            len(candidates), 2 + int(3 * math.log(k)), p=costs / costs.sum()
        )
        trial_distances = np.minimum(
            distances,
            (norms[trials, None] - 2 * shifted[trials] @ shifted.T + norms).clip(0),
        )
        # Round so that floating-point summation order across tasks cannot affect tie-breaking.
        best = (trial_distances @ weights / costs.sum()).round(9).argmin()
        selected.append(trials[best])
        distances = trial_distances[best]
        distances[trials[best]] = 0
    return candidates[selected]


def fit_kmeans(
    points: Points,
    ks: Sequence[int],
    max_iterations: int = 25,
    tolerance: float = 0.003,
    seed: int = 0,
) -> list[Clustering]:
    """Fit k-means for each k in `ks`. A result has fewer than k centers only if there are fewer distinct points.

    Candidate centers are sampled from all points as in k-means|| (Bahmani et al., 2012). The first of the
    `max_iterations` passes weights the candidates and moves them to their cluster means, from which the initial
    centers are selected. A fit converges once both the last cost reduction and the reduction expected from the
    next center update are within the relative `tolerance`.
    """
    if min(ks) < 1 or max_iterations < 2:
        raise ValueError(
            f"K-means needs a positive k and two iterations, got {min(ks)} and {max_iterations}"
        )
    with points as blocks:
        candidates = _draw_points(blocks, None, 1, seed)
        if not len(candidates):
            return [
                Clustering(np.empty((0, 0)), np.empty(0), np.empty(0), np.empty((0, 0)))
                for _ in ks
            ]
        max_centers = max(sum(ks), SEEDING_PASSES * OVERSAMPLING * max(ks))
        require_memory_budget(
            blocks.frame.sparkSession,
            2 * max_centers * candidates.nbytes,
            f"K-means with {sum(ks)} centers",
        )
        for step in range(1, SEEDING_PASSES + 1):
            sampled = _draw_points(
                blocks, candidates, OVERSAMPLING * max(ks), seed + step
            )
            candidates = np.vstack([candidates, *sampled])
        [candidate_stats] = measure_centers(blocks, [candidates])
        initial_centers = _spread_seeds(
            candidate_stats.means, candidate_stats.counts, max(ks), seed
        )

        fits = measure_centers(blocks, [initial_centers[:k] for k in ks])
        active = list(range(len(ks)))
        for _ in range(max_iterations - 2):
            for i, updated in zip(
                list(active), measure_centers(blocks, [fits[i].means for i in active])
            ):
                cost, shifts = updated.costs.sum(), updated.means - updated.centers
                if (
                    max(
                        fits[i].costs.sum() - cost,
                        updated.counts @ row_dots(shifts, shifts),
                    )
                    <= tolerance * cost
                ):
                    active.remove(i)
                fits[i] = updated
            if not active:
                break
        return fits


def _as_arrays(centers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_centers = centers.sort_by("cluster_id")
    return sorted_centers["cluster_id"].to_numpy(), to_matrix(sorted_centers["center"])


def load_centers(centers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect `cluster_id, center` rows into an id array and a matrix of initial centers, sorted by id."""
    table = collect_model(
        centers.select("cluster_id", "center"), "The table of centers"
    )
    if not table:
        raise ValueError("A fit needs at least one center")
    return _as_arrays(table)


def make_center_assigner(
    centers: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build an `assign_to_centers` function that reuses one broadcast across DataFrames, such as micro-batches."""
    table = collect_if_small(centers.select("cluster_id", "center"))

    def assign_sharded(points: DataFrame) -> DataFrame:
        candidates = centers.selectExpr("cluster_id AS match_id", "center AS vector")
        matches = top_matches(
            points.withColumn("query_id", F.col(key)),
            candidates,
            SearchSettings(1, "euclidean"),
        )
        return matches.selectExpr(
            *points.drop("vector").columns,
            "match_id AS cluster_id",
            "abs(score) AS distance2",
        )

    if not table:
        return assign_sharded
    centers_bc = centers.sparkSession.sparkContext.broadcast(_as_arrays(table))

    # Spark fuses this scalar UDF with an upstream UDF that produces the vectors, so they never enter the JVM.
    @F.arrow_udf(
        f"cluster_id {centers.schema['cluster_id'].dataType.simpleString()}, distance2 double"
    )
    def find_nearest(vectors: pa.Array) -> pa.Array:
        ids, matrix = centers_bc.value
        labels, distances = nearest_centers(to_matrix(vectors), matrix)
        return pa.StructArray.from_arrays(
            [ids[labels], distances], ["cluster_id", "distance2"]
        )

    def assign_broadcast(points: DataFrame) -> DataFrame:
        other_cols = points.drop("vector").columns
        return points.select(
            *other_cols, find_nearest("vector").alias("nearest")
        ).select(*other_cols, "nearest.*")

    return assign_broadcast


def assign_to_centers(points: DataFrame, key: str, centers: DataFrame) -> DataFrame:
    """Replace `vector` with the nearest center's `cluster_id` and the squared distance to it, `distance2`.

    Ties go to the lowest `cluster_id`.
    """
    return make_center_assigner(centers, key)(points)
