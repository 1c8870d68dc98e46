"""Near-duplicate embedding detection using multi-index Hamming search and exact cosine reranking.

Binary codes in the same bucket are compared in blocks, without their vectors. Only rows with a candidate match are
joined back to their vectors and reranked by cosine similarity in double precision. A pair is counted only in the first
hash table where it collides, and tasks return link counts and a spanning forest instead of the pairs. Identical
vectors are deduplicated first. By the triangle inequality, vectors within half the threshold angle of a hub (a dense
cluster's centroid) form a clique, so their links are counted without pairwise comparisons.

Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite component, have no links and are
kept. Vectors of different dimensions are never linked. Duplicate rows link to each other; different vectors with the
same id may have their links merged. Other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import slabs, to_lists, to_matrix, unit_rows
from ridgeloom.llm.binary_codes import FILTER_BITS, HammingIndex
from ridgeloom.llm.bits import bytes_to_rows, hamming_distances, rows_to_bytes
from ridgeloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from ridgeloom.llm.groups import (
    bounded_sample,
    join_groups,
    meet_in_blocks,
    materialize,
)
from ridgeloom.llm.texts import lengths_to_offsets, run_sums
from ridgeloom.runtime import require_memory_budget

BUCKET_ROWS = 512
BLOCK_ROWS = 1024
MIN_KEY_BITS = 6
# A dense cluster needs this fraction of the sample and at least MIN_CROWD rows, so there are at most 500 clusters.
CROWD_SHARE = 1 / 500
MIN_CROWD = 8


def _units(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors)
    return unit_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a `digest` column with each vector's hash, or null if the vector is invalid or the id is null."""
    for batch in (batch for batch in batches if batch.num_rows):
        values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(
            batch["vector"].value_lengths().fill_null(0).to_numpy()
        )
        is_invalid = (run_sums(~np.isfinite(values), offsets) > 0) | (
            run_sums(values != 0, offsets) == 0
        )
        is_invalid |= batch["vec_id"].is_null().to_numpy(zero_copy_only=False)
        digests = list(map(xxhash.xxh3_128_digest, np.split(values, offsets[1:-1])))
        yield batch.append_column(
            "digest", pa.array(digests, pa.binary(), mask=is_invalid)
        )


def _half_angle_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for floating-point error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _hubs(sample: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of dense clusters, and the sample with each cluster reduced to one representative."""
    is_near = np.vstack(
        [
            sample[chunk] @ sample.T >= _half_angle_cosine(threshold)
            for chunk in slabs(*[len(sample)] * 2)
        ]
    )
    min_cluster_size = max(MIN_CROWD, CROWD_SHARE * len(sample))
    hubs = []
    representatives = []
    unassigned = np.ones(len(sample), bool)
    for row in np.argsort(-is_near.sum(axis=1), kind="stable"):
        if (in_cluster := is_near[row] & unassigned).sum() >= min_cluster_size:
            hubs.append(sample[in_cluster].mean(axis=0))
            representatives.append(row)
            unassigned &= ~in_cluster
    unassigned[representatives] = True
    return unit_rows(np.reshape(hubs, (len(hubs), sample.shape[1]))), sample[unassigned]


def _encode(
    index: HammingIndex,
    hubs: np.ndarray,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        rows: pa.RecordBatch, codes: np.ndarray, keys: np.ndarray, cluster_ids: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            rows["id"],
            rows["copies"],
            rows["vector"].value_lengths(),
            rows_to_bytes(codes),
            to_lists(keys),
        ]
        return pa.record_batch(
            [*columns, cluster_ids], ["id", "copies", "width", "code", "keys", "crowd"]
        )

    for batch in batches:
        matches_dim = batch["vector"].value_lengths().to_numpy() == len(index.mean)
        indexable, mismatched = batch.filter(matches_dim), batch.filter(~matches_dim)
        for rows in (
            indexable[chunk]
            for chunk in slabs(
                indexable.num_rows, index.planes.shape[1], len(index.mean)
            )
        ):
            normalized = _units(rows["vector"])
            codes, is_near = index.encode(normalized), np.pad(
                normalized @ hubs.T >= _half_angle_cosine(threshold), ((0, 0), (0, 1))
            )
            yield build_batch(
                rows,
                codes,
                index.keys(codes),
                pa.array(is_near.argmax(axis=1), mask=~is_near.any(axis=1)),
            )
        if mismatched.num_rows:
            # Vectors of any other dimension share one code and one bucket, where they are compared by brute force.
            codes = index.encode(np.tile(index.mean, (mismatched.num_rows, 1)))
            yield build_batch(
                mismatched,
                codes,
                index.keys(codes)[:, :1],
                pa.nulls(mismatched.num_rows, pa.int64()),
            )


def _candidates(
    index: HammingIndex, left: pa.RecordBatch, right: pa.RecordBatch | None
) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    """Return the rows on each side that have a candidate match, and a boolean mask of the candidate pairs.

    Candidates belong to different cliques, are within the Hamming radius, and do not collide in an earlier table.
    """
    is_self_join, right = right is None, left if right is None else right
    filter_bits = (
        pc.binary_slice(side["code"], 0, FILTER_BITS // 8) for side in (left, right)
    )
    pair_mask = hamming_distances(*filter_bits) <= index.radius
    pair_mask &= left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()
    pair_mask = np.triu(pair_mask, 1) if is_self_join else pair_mask
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    left_keys = index.keys(bytes_to_rows(left["code"], np.uint8)[rows])
    right_keys = index.keys(bytes_to_rows(right["code"], np.uint8)[columns])
    pair_mask = pair_mask[np.ix_(rows, columns)]
    for table_no in range(left["table_no"][0].as_py()):
        pair_mask &= left_keys[:, table_no, None] != right_keys[:, table_no]
    has_candidate = pair_mask.any(axis=1), pair_mask.any(axis=0)
    return (
        left.take(rows[has_candidate[0]]),
        right.take(columns[has_candidate[1]]),
        pair_mask[np.ix_(*has_candidate)],
    )


def _retrieve(
    index: HammingIndex, left: pa.RecordBatch, right: pa.RecordBatch | None
) -> pa.RecordBatch:
    return pa.concat_batches(
        [
            side.select(["group", "id", "table_no"])
            for side in _candidates(index, left, right)[:2]
        ]
    )


def _rerank(
    index: HammingIndex,
    threshold: float,
    left: pa.RecordBatch,
    right: pa.RecordBatch | None,
) -> pa.RecordBatch | None:
    """Verify candidates by cosine; return each linked vector's local link count and smallest connected id."""
    left, right, pair_mask = _candidates(index, left, right)
    if not pair_mask.size:
        return None
    rows, columns = np.nonzero(
        pair_mask & (_units(left["vector"]) @ _units(right["vector"]).T >= threshold)
    )
    endpoints = left["id"].to_numpy()[rows], right["id"].to_numpy()[columns]
    edge_weights = right["copies"].to_numpy()[columns], left["copies"].to_numpy()[rows]
    nodes, roots = local_connected_components(*endpoints)
    degrees = np.bincount(
        nodes.searchsorted(np.concatenate(endpoints)), np.concatenate(edge_weights)
    ).astype(np.int64)
    return pa.record_batch({"id": nodes, "other": roots, "links": degrees})


def _links(
    distinct: DataFrame, threshold: float, recall: float, sample_rows: int
) -> DataFrame:
    """Return edges `id, other, links` connecting all linked vectors. Summing `links` by id gives each link count."""
    spark = distinct.sparkSession
    most_common = (
        distinct.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        return distinct.selectExpr("id", "id AS other", "copies AS links")
    dim, count = most_common
    sample = bounded_sample(
        distinct.filter(F.size("vector") == dim), "id", sample_rows, count
    ).toArrow()
    hubs, train_vectors = _hubs(_units(sample["vector"]), threshold)
    index = HammingIndex.fit(
        train_vectors,
        threshold,
        max(MIN_KEY_BITS, (count // BUCKET_ROWS).bit_length()),
        recall,
    )
    require_memory_budget(spark, index.planes.nbytes + hubs.nbytes, "The Hamming index")
    schema = "id bigint, copies bigint, width int, code binary, keys array<int>, crowd bigint"
    encoded = materialize(
        distinct.mapInArrow(partial(_encode, index, hubs, threshold), schema), "codes"
    )

    by_cluster = encoded.filter(F.col("crowd").isNotNull()).groupBy("crowd")
    clusters = materialize(
        by_cluster.agg(
            F.min("id").alias("eldest"), F.sum("copies").alias("crowd_size")
        ),
        "crowds",
    )
    clique_cols = {"clique": F.coalesce("eldest", "id"), "weight": F.lit(1)}
    with_cliques = encoded.join(F.broadcast(clusters), "crowd", "left").withColumns(
        clique_cols
    )
    entries = with_cliques.select(
        "*", F.posexplode("keys").alias("table_no", "key")
    ).select(
        F.xxhash64("table_no", "key", "width").alias("group"),
        "id",
        "table_no",
        "clique",
        "weight",
        "code",
    )
    candidates = meet_in_blocks(
        entries,
        BLOCK_ROWS,
        partial(_retrieve, index),
        "group bigint, id bigint, table_no int",
    )
    with_vectors = (
        candidates.distinct()
        .join(with_cliques.select("id", "clique", "weight", "code"), "id")
        .join(distinct, "id")
    )
    rerank = partial(_rerank, index, threshold)
    edges = meet_in_blocks(
        materialize(with_vectors, "candidates"),
        BLOCK_ROWS,
        rerank,
        f"{EDGE_SCHEMA}, links bigint",
    )
    return edges.union(
        with_cliques.filter(F.col("crowd").isNotNull()).selectExpr(
            "id", "eldest", "crowd_size - copies"
        )
    )


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.998,
    sample_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `vec_id, n_links, component_id` (the smallest id in the connected component) and `kept` for every row.

    Two vectors are linked only if their cosine similarity is at least `threshold`. The index is trained on at most
    `sample_rows` vectors and covers the full dataset. It uses enough hash tables to reach the target `recall` for
    pairs exactly at the threshold; recall is higher for more similar pairs.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError(
            "The threshold and the recall must lie above 0 and be at most 1"
        )
    vectors = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    hashed = materialize(
        vectors.mapInArrow(
            _add_fingerprints, f"{vectors.schema.toDDL()}, digest binary"
        ),
        "vectors",
    )
    valid = hashed.filter(F.col("digest").isNotNull())
    deduplicated = valid.groupBy("digest").agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("members"),
        F.any_value("vector").alias("vector"),
    )
    distinct = materialize(deduplicated, "vectors")
    edges = _links(
        distinct.selectExpr("id", "members AS copies", "vector"),
        threshold,
        recall,
        sample_rows,
    )
    edges = materialize(edges, "links")

    link_counts = (
        edges.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "id")
    )
    groups = distinct.join(link_counts, "id", "left").selectExpr(
        "digest",
        "members",
        "members - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
    )
    joined = join_groups(
        valid.select("vec_id", "digest"),
        materialize(groups, "classes"),
        "digest",
        "vec_id",
    )
    invalid = hashed.filter(F.col("digest").isNull()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    all_rows = joined.select(*invalid.columns).union(invalid)
    return all_rows.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
