"""Approximate nearest neighbour search by cosine similarity, using a two-level inverted file (IVF) index.

K-means partitions the unit vectors into coarse cells of roughly fixed size. Each vector is indexed in its nearest
cell and shuffled as a query to its few nearest cells. The task that holds a cell splits it into fine cells, and each
query again probes only the nearest ones. The number of cells to probe (nprobe) is calibrated at both levels: exact
neighbours are computed for a few hundred vectors, and the value that reaches the target recall is used for all.

If a vector can be rebuilt from a compact encoding (the `recipe` column), such as a title's word indices, only the
encoding is stored and shuffled.

Results depend only on the vectors, not on the cluster or the memory budget.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import (
    merged_batches,
    slabs,
    top_k_indices,
    to_binaries,
    to_lists,
    to_matrix,
    unit_rows,
)
from ridgeloom.functions.sampling import bucket, explode_buckets, uniform
from ridgeloom.operators.cell_index import InvertedIndex
from ridgeloom.operators.kmeans import measure_centers
from ridgeloom.operators.partials import cached_blocks
from ridgeloom.operators.top_matches import (
    CandidateIndex,
    SearchSettings,
    merge_matches,
    search_groups,
    top_matches,
    top_matches_for_few_queries,
)
from ridgeloom.operators.words import DIMENSIONS, title_vectors, with_recipes
from ridgeloom.runtime import (
    broadcasted,
    checkpoint_frame,
    require_memory_budget,
    task_count,
)

CELL_SIZE = 2**15
# For parallelism, small tables still get MIN_CELLS cells, or as many as MIN_CELL_SIZE allows.
MIN_CELLS = 8
MIN_CELL_SIZE = 300
# Maximum number of queries, and of candidates, that a task holds at once.
GROUP_ROWS = 2**16
MAX_TASK_VISITS = 80_000
CELL_ITERATIONS = 3
TRAINING_VECTORS_PER_CELL = 100
CALIBRATION_VECTORS = 300
CALIBRATION_BATCH_ROWS = 50_000

# Decodes a column of encoded vectors into a matrix.
VectorDecoder = Callable[[pa.Array], np.ndarray]


def _stored_recipes(vectors: DataFrame) -> DataFrame:
    """Return `id, recipe, fingerprint` for non-zero vectors. The fingerprint is a hash of the normalized vector."""

    @F.arrow_udf("binary")
    def normalize(values: pa.Array) -> pa.Array:
        matrix = to_matrix(values)
        return to_binaries(unit_rows(matrix)).take(
            pa.array(np.arange(len(matrix)), mask=~matrix.any(axis=1))
        )

    normalized = vectors.select("id", "recipe", normalize("vector").alias("unit"))
    fingerprinted = normalized.selectExpr(
        "id", "recipe", "nvl2(unit, xxhash64(unit), NULL) AS fingerprint"
    )
    return checkpoint_frame(fingerprinted).dropna()


def _unit_vectors(encoded: DataFrame, rebuild: VectorDecoder, key: str) -> DataFrame:
    """Return the id aliased to `key` and the decoded `vector`, L2-normalized and packed as bytes."""

    @F.arrow_udf("binary")
    def decode_and_normalize(values: pa.Array) -> pa.Array:
        return to_binaries(unit_rows(rebuild(values)))

    return encoded.select(
        F.col("id").alias(key), decode_and_normalize("recipe").alias("vector")
    )


def _decode_unit_vectors(rebuild: VectorDecoder, rows: pa.Table) -> pa.Table:
    """Replace the `recipe` column with the decoded unit `vector`. Runs on the executors."""
    return rows.drop_columns("recipe").append_column(
        "vector", to_lists(unit_rows(rebuild(rows["recipe"])))
    )


def _sample_vectors(vectors: DataFrame, salt: str, fraction: float) -> DataFrame:
    return vectors.filter(uniform(salt, "id") < fraction)


def _fit_cells(
    encoded: DataFrame, rebuild: VectorDecoder, vector_count: int, seeds: np.ndarray
) -> np.ndarray:
    """Fit centroids with spherical k-means. Random seeds put more cells in dense regions, balancing cell sizes."""
    centroids = np.unique(seeds, axis=0)
    sample = _sample_vectors(
        encoded, "cells", TRAINING_VECTORS_PER_CELL * len(centroids) / vector_count
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray]]:
        return ((unit_rows(rebuild(batch["recipe"])),) for batch in batches)

    with cached_blocks(sample.select("recipe"), to_blocks) as blocks:
        for _ in range(CELL_ITERATIONS):
            centroids = unit_rows(measure_centers(blocks, [centroids])[0].means)
    return centroids


def _nearest_cells(vectors: np.ndarray, cells: np.ndarray, nprobe: int) -> np.ndarray:
    """Return the indices of each vector's `nprobe` nearest cells, with the closest one first."""
    nearest = np.empty((len(vectors), nprobe), np.int32)
    for chunk in slabs(len(vectors), *cells.shape):
        nearest[chunk] = top_k_indices(vectors[chunk] @ cells.T, nprobe)
    return nearest


def _estimate_nprobe(
    encoded: DataFrame,
    rebuild: VectorDecoder,
    sample: pa.Table,
    cells: np.ndarray,
    settings: SearchSettings,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach `recall`, finding the sample's exact neighbours in one pass."""
    sample_queries = sample.rename_columns(["query_id", "vector"])
    with broadcasted(encoded.sparkSession, (sample_queries, cells)) as broadcast:

        def find_exact_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries, centroids = broadcast.value
            cell_ranks = (
                (-to_matrix(queries["vector"]) @ centroids.T)
                .argsort(axis=1)
                .argsort(axis=1)
            )
            for batch in merged_batches(batches, CALIBRATION_BATCH_ROWS):
                index = CandidateIndex(_decode_unit_vectors(rebuild, batch), settings)
                for matches in index.best(queries):
                    neighbours = index.vectors[
                        index.ids.to_numpy().searchsorted(
                            matches["match_id"].to_numpy()
                        )
                    ]
                    neighbour_cells = _nearest_cells(neighbours, centroids, 1)[:, 0]
                    query_indices = (
                        queries["query_id"]
                        .to_numpy()
                        .searchsorted(matches["query_id"].to_numpy())
                    )
                    yield matches.append_column(
                        "visits",
                        pa.array(cell_ranks[query_indices, neighbour_cells] + 1),
                    )

        schema = (
            "query_id bigint, place int, match_id bigint, score double, visits bigint"
        )
        candidates = encoded.selectExpr("id AS match_id", "recipe")
        neighbours = merge_matches(
            candidates.mapInArrow(find_exact_neighbours, schema), settings
        )
        required_probes = neighbours.toArrow()["visits"].to_numpy()
    return int(np.quantile(required_probes, recall, method="higher"))


def _assign_probe_cells(
    encoded: DataFrame, rebuild: VectorDecoder, cells: np.ndarray, nprobe: int
) -> DataFrame:
    with broadcasted(encoded.sparkSession, cells) as broadcast:

        @F.arrow_udf("array<int>")
        def find_probe_cells(values: pa.Array) -> pa.Array:
            return to_lists(
                _nearest_cells(unit_rows(rebuild(values)), broadcast.value, nprobe)
            )

        return checkpoint_frame(encoded.withColumn("cells", find_probe_cells("recipe")))


def _search_cells(
    assignments: DataFrame, rebuild: VectorDecoder, settings: SearchSettings, tasks: int
) -> DataFrame:
    """Search each query's probe cells. Oversized cells are tiled so that no group exceeds `GROUP_ROWS`."""
    queries = assignments.select(
        F.col("id").alias("query_id"), "recipe", F.explode("cells").alias("cell")
    )
    # Keeping k + 1 duplicates of a vector is enough to fill every top-k result they belong in.
    copy_no = F.row_number().over(
        Window.partitionBy("fingerprint", "cell").orderBy("match_id")
    )
    indexed = assignments.selectExpr(
        "id AS match_id", "recipe", "fingerprint", "cells[0] AS cell"
    )
    capped = indexed.withColumn("copy_no", copy_no).filter(
        F.col("copy_no") <= settings.k + 1
    )
    candidates = capped.drop("copy_no", "fingerprint")

    cell_size_expr = f"least(count_if(visit = 0), {settings.k + 1} * approx_count_distinct(fingerprint) FILTER (WHERE visit = 0))"
    # Safe to broadcast: there is one row per cell, and the much larger centroids already fit the memory budget.
    tiling = F.broadcast(
        assignments.select("fingerprint", F.posexplode("cells").alias("visit", "cell"))
        .groupBy("cell")
        .agg(
            F.expr(f"1 + count(*) DIV {GROUP_ROWS} AS blocks"),
            F.expr(f"1 + {cell_size_expr} DIV {GROUP_ROWS} AS shards"),
        )
    )
    query_blocks = queries.join(tiling, "cell").withColumn(
        "block", bucket(F.col("blocks"), "query_id")
    )
    candidate_shards = candidates.join(tiling, "cell").withColumn(
        "shard", bucket(F.col("shards"), "match_id")
    )
    matches = search_groups(
        query_blocks.withColumn("shard", explode_buckets(F.col("shards"))).drop(
            "blocks", "shards"
        ),
        candidate_shards.withColumn("block", explode_buckets(F.col("blocks"))).drop(
            "blocks", "shards"
        ),
        ["cell", "block", "shard"],
        settings,
        tasks,
        partial(_decode_unit_vectors, rebuild),
    )
    return merge_matches(matches, settings)


def approximate_neighbours(
    vectors: DataFrame,
    dimensions: int,
    k: int = 5,
    recall: float = 0.9,
    rebuild: VectorDecoder | None = None,
) -> DataFrame:
    """Return approximate neighbours as `query_id, place, match_id, score` for each non-zero `id, vector` row.

    Scores are exact cosine similarities, and roughly a `recall` fraction of the matches are in the true top `k`.
    If `rebuild` is given, the input must also have a `recipe` column that it decodes to exactly the same vector.
    """
    spark = vectors.sparkSession
    settings = SearchSettings(k, "dot", skip_self=True, rough=True)
    if rebuild is None:
        vectors = vectors.withColumn("recipe", F.col("vector"))
        rebuild = to_matrix
    encoded = _stored_recipes(vectors)
    candidates = _unit_vectors(encoded, rebuild, "match_id")
    vector_count = encoded.count()
    if vector_count <= k + 1:
        return top_matches(
            _unit_vectors(encoded, rebuild, "query_id"), candidates, settings
        )
    cell_count = max(
        min(MIN_CELLS, vector_count // MIN_CELL_SIZE),
        math.ceil(vector_count / CELL_SIZE),
    )
    require_memory_budget(
        spark, 16 * cell_count * dimensions, f"An index of {cell_count} cells"
    )

    sample_size = max(cell_count, CALIBRATION_VECTORS)
    sample = (
        _unit_vectors(
            _sample_vectors(encoded, "seeds", 1.5 * sample_size / vector_count),
            rebuild,
            "id",
        )
        .toArrow()
        .sort_by("id")
    )
    permutation = np.random.default_rng(0).permutation(len(sample))
    centroids = _fit_cells(
        encoded,
        rebuild,
        vector_count,
        to_matrix(sample["vector"])[permutation[:cell_count]],
    )
    calibration_sample = sample.take(np.sort(permutation[:CALIBRATION_VECTORS]))
    nprobe = _estimate_nprobe(
        encoded,
        rebuild,
        calibration_sample,
        centroids,
        settings,
        min(1, recall / InvertedIndex.RECALL),
    )
    tasks = task_count(spark, vector_count * nprobe, MIN_CELL_SIZE, MAX_TASK_VISITS)
    assignments = _assign_probe_cells(encoded, rebuild, centroids, nprobe)
    matches = checkpoint_frame(
        _search_cells(
            assignments, rebuild, replace(settings, index=InvertedIndex), tasks
        )
    )

    # Fall back to exact search for queries with fewer than k matches because their cells were nearly empty.
    complete = matches.filter(F.col("place") == k)
    incomplete = checkpoint_frame(
        encoded.selectExpr("id AS query_id").join(complete, "query_id", "left_anti")
    )
    if incomplete.isEmpty():
        return matches
    queries = _unit_vectors(
        encoded.join(incomplete.toDF("id"), "id", "left_semi"), rebuild, "query_id"
    )
    exact_matches = top_matches_for_few_queries(queries, candidates, settings)
    return matches.join(incomplete, "query_id", "left_anti").unionByName(exact_matches)


def related_articles(
    titles: DataFrame, word_vectors: DataFrame, k: int = 5, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return each article's nearest neighbours as `title_id, place, related_id, cosine`.

    Articles are deduplicated by title text, keeping the lowest id.
    """
    articles = titles.groupBy("title").agg(F.min("title_id").alias("title_id"))
    embeddings, rebuild = with_recipes(
        title_vectors(articles, word_vectors, dimensions), word_vectors, dimensions
    )
    vectors = embeddings.selectExpr("title_id AS id", "vector", "recipe")
    neighbours = approximate_neighbours(vectors, dimensions, k, rebuild=rebuild)
    return neighbours.toDF("title_id", "place", "related_id", "cosine")
