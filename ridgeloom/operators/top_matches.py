"""Exact top-k similarity search of query vectors against candidate vectors.

Each task computes scores in cache-sized chunks of a matrix product and emits at most `k` rows per
query. Candidates that fit the memory budget are broadcast, so the queries are not shuffled. Larger
candidate sets are split into shards, each shard is searched with every block of queries, and the
per-shard results are merged.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgeloom.functions.arrays import (
    first_copies,
    merged_batches,
    row_dots,
    slabs,
    top_k_indices,
    to_matrix,
    unit_rows,
)
from ridgeloom.functions.sampling import bucket, explode_buckets
from ridgeloom.operators.lookup import lookup_join
from ridgeloom.runtime import (
    checkpoint_frame,
    collect_if_small,
    measure_bytes,
    memory_budget,
)

METRICS = ("dot", "cosine", "euclidean")

# Cosine similarities are compared to nine decimals, so that parallel vectors of different lengths tie.
COSINE_SCALE = 1e9

# Queries per search batch. Large batches avoid repeating the substring filter for each distinct `needle`.
BATCH_QUERIES = 50_000

# Candidates per search batch when the queries are broadcast instead.
BATCH_CANDIDATES = 4096

# Maximum candidate bytes in an index that prunes candidates. Fixed so results do not depend on the memory budget.
INDEX_BYTES = 64 * 2**20

# Query columns consumed by the search; all others are passed through.
SEARCH_COLUMNS = ("vector", "needle", "excluded")


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding the `k` highest scores, with ties broken by the lower `match_id`.

    The 'euclidean' score is the negative squared distance. `skip_self` excludes the candidate with the query's id.
    `rough` selects matches in single precision, which is twice as fast; the returned scores are still exact.
    `index` is an optional `CandidateIndex` subclass that avoids scoring every candidate.
    """

    k: int
    metric: str = "dot"
    skip_self: bool = False
    rough: bool = False
    index: "type[CandidateIndex] | None" = None

    def __post_init__(self) -> None:
        if self.k < 1 or self.metric not in METRICS:
            raise ValueError(f"Invalid search: {self}")

    def over(self, candidates: pa.Table) -> "CandidateIndex":
        """Build an index over `candidates` with these settings."""
        return (self.index or CandidateIndex)(candidates, self)


class CandidateIndex:
    """An in-memory index of one task's candidates, sorted by id, for batched queries."""

    def __init__(self, candidates: pa.Table, search: SearchSettings):
        self.search = search
        self.table = candidates.sort_by("match_id").combine_chunks()
        self.ids = self.table["match_id"].combine_chunks()
        self.vectors = self._vectors(self.table)
        self.columns = self.vectors.T.astype(
            np.float32 if search.rough else np.float64, copy=False
        )
        self.half_norms = row_dots(self.vectors, self.vectors) / 2
        # A matrix product can round identical vectors differently, so duplicates reuse the first occurrence's score.
        first_indices = first_copies(self.vectors)
        self.copies = np.flatnonzero(first_indices != np.arange(len(first_indices)))
        self.originals = first_indices[self.copies]

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(rows["vector"])
        return unit_rows(vectors) if self.search.metric == "cosine" else vectors

    def _barred(self, queries: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the query and candidate indices of excluded pairs, as array pairs each sorted by query."""
        exclusions = []
        if self.search.skip_self:
            exclusions.append((np.arange(len(queries)), queries["query_id"]))
        if "excluded" in queries.schema.names:
            exclusions.append(
                (
                    queries["excluded"].value_parent_indices().to_numpy(),
                    queries["excluded"].flatten(),
                )
            )
        index_pairs = [
            (rows, pc.index_in(ids, self.ids).fill_null(-1).to_numpy())
            for rows, ids in exclusions
        ]
        return [
            (rows[columns >= 0], columns[columns >= 0]) for rows, columns in index_pairs
        ]

    def _by_needle(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, "CandidateIndex"]]:
        """Group queries by `needle` and yield each group with an index of the candidates whose text contains it."""
        if "needle" not in queries.schema.names:
            yield queries, self
            return
        sorted_queries = queries.sort_by("needle")
        runs = pc.run_end_encode(sorted_queries["needle"])
        for substring, (start, stop) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            if matching := self.table.filter(
                pc.match_substring(self.table["text"], substring)
            ):
                yield sorted_queries[start:stop], type(self)(matching, self.search)

    def _merits(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a query-by-candidate matrix of ranking scores, which order candidates as the true scores do."""
        vectors = vectors.astype(self.columns.dtype, copy=False)
        if self.search.metric == "cosine":
            rank_scores = (vectors * COSINE_SCALE) @ self.columns
            return np.rint(rank_scores, out=rank_scores)
        rank_scores = vectors @ self.columns
        if self.search.metric == "euclidean":
            rank_scores -= self.half_norms
        rank_scores[:, self.copies] = rank_scores[:, self.originals]
        return rank_scores

    def _winners(self, queries: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each query's top-k candidates, padded with -1 if too few are eligible."""
        top_indices = np.empty(
            (len(vectors), min(self.search.k, len(self.ids))), np.int64
        )
        exclusions = self._barred(queries)
        for chunk in slabs(len(vectors), *self.vectors.shape):
            rank_scores = self._merits(vectors[chunk])
            for rows, columns in exclusions:
                in_chunk = slice(*rows.searchsorted([chunk.start, chunk.stop]))
                rank_scores[rows[in_chunk] - chunk.start, columns[in_chunk]] = -np.inf
            top_indices[chunk] = top_k_indices(rank_scores, top_indices.shape[1])
        return top_indices

    def _scores(self, vectors: np.ndarray, top_indices: np.ndarray) -> np.ndarray:
        """Score each selected pair independently, so that results do not depend on batching or sharding."""
        scores = np.empty(top_indices.shape)
        for chunk in slabs(len(vectors), top_indices.shape[1] * vectors.shape[1]):
            match_vectors = self.vectors.take(top_indices[chunk], axis=0)
            if self.search.metric == "euclidean":
                scores[chunk] = -np.square(match_vectors - vectors[chunk, None]).sum(
                    axis=2
                )
            else:
                scores[chunk] = np.einsum("ijk,ik->ij", match_vectors, vectors[chunk])
        return np.where(top_indices >= 0, scores, -np.inf)

    def _matches(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        vectors = self._vectors(queries)
        top_indices = self._winners(queries, vectors)
        scores = self._scores(vectors, top_indices)
        rows, ranks = np.nonzero(top_indices >= 0)
        order = (
            ranks
            if self.search.metric == "cosine"
            else np.lexsort((top_indices, -scores))[rows, ranks]
        )
        passthrough = queries.select(
            [name for name in queries.schema.names if name not in SEARCH_COLUMNS]
        ).take(rows)
        match_columns = [
            pa.array(ranks + 1, pa.int32()),
            self.ids.take(top_indices[rows, order]),
            scores[rows, order],
        ]
        return pa.record_batch(
            passthrough.columns + match_columns,
            names=[*passthrough.schema.names, "place", "match_id", "score"],
        )

    def best(self, table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Return batches with one row per match: the query's passthrough columns plus `place, match_id, score`."""
        batches = filter(len, table.combine_chunks().to_batches())
        return (
            index._matches(queries)
            for queries, index in chain.from_iterable(map(self._by_needle, batches))
        )


def _result_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    passthrough = StructType(
        [field for field in queries.schema if field.name not in SEARCH_COLUMNS]
    ).toNullable()
    return (
        passthrough.add("place", "integer")
        .add("match_id", candidates.schema["match_id"].dataType)
        .add("score", "double")
    )


def search_groups(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    search: SearchSettings,
    tasks: int,
    expand: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Match queries against the candidates with the same `keys`. The caller must bound the group sizes.

    Rows may have a compact `recipe` instead of a `vector`; `expand` rebuilds the vector after the shuffle.
    """
    schema = _result_schema(
        (queries.drop("recipe") if expand else queries).drop(*keys), candidates
    )
    empty_result = to_arrow_schema(schema).empty_table()
    query_columns = queries.drop(*keys).columns
    candidate_columns = candidates.drop(*keys).columns

    def search_group(group: pa.Table) -> pa.Table:
        group_queries = group.select(query_columns).filter(group["match_id"].is_null())
        group_candidates = group.select(candidate_columns).filter(
            group["match_id"].is_valid()
        )
        if not group_queries.num_rows or not group_candidates.num_rows:
            return empty_result
        if expand:
            group_queries = expand(group_queries)
            group_candidates = expand(group_candidates)
        return pa.Table.from_batches(
            search.over(group_candidates).best(group_queries.sort_by("query_id"))
        )

    combined = queries.unionByName(candidates, allowMissingColumns=True)
    return (
        combined.repartition(tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(search_group, schema)
    )


def merge_matches(matches: DataFrame, search: SearchSettings) -> DataFrame:
    """Merge matches from disjoint candidate sets, keeping the top k per query."""
    rank_score = (
        F.rint(F.col("score") * COSINE_SCALE)
        if search.metric == "cosine"
        else F.col("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(rank_score.desc(), "match_id")
    )
    return matches.withColumn("place", rank).where(F.col("place") <= search.k)


def _with_exclusions(
    queries: DataFrame,
    excluded: DataFrame | None,
    candidates: DataFrame,
    size: int,
    *keys: str,
) -> DataFrame:
    """Attach each query's excluded ids. Only ids in `candidates` are kept, which bounds the list size."""
    if excluded is None:
        return queries
    valid_exclusions = lookup_join(
        excluded, candidates.select("match_id", *keys), "match_id", size=size
    )
    exclusion_lists = valid_exclusions.groupBy("query_id", *keys).agg(
        F.collect_set("match_id").alias("excluded")
    )
    return queries.join(exclusion_lists, ["query_id", *keys], "left")


def _search_broadcast(
    queries: DataFrame,
    candidates_bc: Broadcast,
    search: SearchSettings,
    schema: StructType,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = (
            search.over(candidates_bc.value) if candidates_bc.value.num_rows else None
        )
        for query_batch in merged_batches(batches, BATCH_QUERIES):
            if index:
                yield from index.best(query_batch)

    return queries.mapInArrow(search_partition, schema)


def _search_shards(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchSettings,
    excluded: DataFrame | None,
) -> DataFrame:
    spark = queries.sparkSession
    queries = checkpoint_frame(queries)
    budget = memory_budget(spark)
    size = measure_bytes(candidates)
    num_shards = math.ceil(size / (INDEX_BYTES if search.index else budget))
    excluded_bytes = 0 if excluded is None else measure_bytes(excluded)
    num_blocks = max(
        1, math.ceil((measure_bytes(queries) + excluded_bytes / num_shards) / budget)
    )
    sharded = candidates.withColumn("shard", bucket(num_shards, "match_id"))
    replicated_queries = _with_exclusions(
        queries.withColumn("shard", explode_buckets(num_shards)),
        excluded,
        sharded,
        size,
        "shard",
    )
    matches = search_groups(
        replicated_queries.withColumn("block", bucket(num_blocks, "query_id")),
        sharded.withColumn("block", explode_buckets(num_blocks)),
        ["block", "shard"],
        search,
        tasks=min(
            2 * num_blocks * num_shards, 16 * spark.sparkContext.defaultParallelism
        ),
    )
    return merge_matches(matches, search)


class Matcher:
    """A reusable `top_matches` that shares one broadcast across query tables, such as streaming micro-batches."""

    def __init__(self, candidates: DataFrame, search: SearchSettings):
        spark = candidates.sparkSession
        self.candidates = candidates
        self.search = search
        self.size = measure_bytes(candidates)
        can_broadcast = self.size <= min(
            memory_budget(spark), INDEX_BYTES if search.index else math.inf
        )
        self.shared = (
            spark.sparkContext.broadcast(candidates.toArrow())
            if can_broadcast
            else None
        )

    def __call__(
        self, queries: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        if self.shared is None:
            return _search_shards(queries, self.candidates, self.search, excluded)
        prepared_queries = _with_exclusions(
            queries, excluded, self.candidates, self.size
        )
        return _search_broadcast(
            prepared_queries,
            self.shared,
            self.search,
            _result_schema(queries, self.candidates),
        )


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchSettings,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top-k matches: its passthrough columns plus `place` (1-based), `match_id` and `score`.

    `queries` has a unique `query_id` and a `vector`; `candidates` has a unique `match_id` and a `vector`.
    If the queries have a non-null `needle`, only candidates whose non-null `text` contains it are eligible.
    `excluded` lists `query_id, match_id` pairs to skip. Both filters apply before top-k selection.
    """
    return Matcher(candidates, search)(queries, excluded)


def top_matches_for_few_queries(
    queries: DataFrame, candidates: DataFrame, search: SearchSettings
) -> DataFrame:
    """Compute `top_matches` when there are far fewer queries than candidates.

    Queries that fit the memory budget are broadcast, so the candidates are neither shuffled nor collected.
    """
    local_queries = collect_if_small(queries)
    if local_queries is None:
        return top_matches(queries, candidates, search)
    queries_bc = queries.sparkSession.sparkContext.broadcast(local_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_CANDIDATES):
                yield from search.over(
                    pa.table(batch.slice(start, BATCH_CANDIDATES))
                ).best(queries_bc.value)

    return merge_matches(
        candidates.mapInArrow(search_partition, _result_schema(queries, candidates)),
        search,
    )
