"""Detect near-duplicate documents with MinHash LSH, odd-sketch filtering and exact verification on shingle sets.

All pairs in a bucket are covered without enumerating them:

1. Deduplicate documents with identical shingle sets.
2. Compare each set with one leader, the id that is most often the minimum in its buckets. This links nearly all of a
   large near-duplicate cluster with one comparison per member.
3. Search buckets that still span multiple components in blocks, using only odd sketches. Similar sets form candidate
   clusters.
4. Compare the full sets within each candidate cluster in blocks, again only across components.

Words are split on ASCII whitespace, with A-Z lowercased. Rows with a null id, or with null, empty or blank text, are
never linked and always kept. Duplicate rows get the same result. Different texts with the same id each get a row, and
their edges may be merged. Other columns may have any name, and empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import to_lists
from ridgeloom.llm.bits import bytes_to_rows, hamming_distances, rows_to_bytes
from ridgeloom.llm.bloom import BloomFilter
from ridgeloom.llm.components import EDGE_SCHEMA, connected_components, spanning_links
from ridgeloom.llm.groups import join_groups, meet_in_blocks, materialize
from ridgeloom.llm.odd_sketch import MinHash
from ridgeloom.llm.texts import (
    rebatch_by_bytes,
    even_ranges,
    select_id_and_text,
    text_or_empty,
)

BATCH_BYTES = 2**20
SKETCHES_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 2**19
# Fixed weight added to each set's shingle count, which caps the number of sets per block.
SET_OVERHEAD = 2**10
SHINGLES_PER_PRODUCT = 2**12


def _sketch(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        signatures = minhash.samples(shingles, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "digest": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                ),
                "buckets": to_lists(minhash.buckets(signatures)),
                "sketch": rows_to_bytes(minhash.odd_sketches(signatures)),
            }
        )


def _confirm_with_leaders(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (batch for batch in batches if batch.num_rows):
        sketch_xor = bytes_to_rows(batch["sketch"], np.uint64) ^ bytes_to_rows(
            batch["leader_sketch"], np.uint64
        )
        candidates = batch.filter(
            np.bitwise_count(sketch_xor).sum(axis=1) <= minhash.max_population
        )
        pair_bytes = sum(
            pc.binary_length(candidates[name]).to_numpy()
            for name in ("text", "leader_text")
        )
        for pairs in (
            candidates[rows] for rows in even_ranges(pair_bytes, BATCH_BYTES)
        ):
            texts = pa.concat_arrays(
                [pairs["text"], pairs["leader_text"]]
            ).dictionary_encode()
            shingles, offsets = minhash.shingle_sets(texts.dictionary)
            sets, (doc_idx, leader_idx) = np.split(
                shingles, offsets[1:-1]
            ), texts.indices.to_numpy().reshape(2, -1)
            overlaps = [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(doc_idx, leader_idx)
            ]
            is_match = minhash.links(
                np.array(overlaps),
                np.diff(offsets)[doc_idx],
                np.diff(offsets)[leader_idx],
            )
            yield pa.record_batch({"id": pairs["id"], "other": pairs["leader"]}).filter(
                is_match
            )


def _leader_links(
    memberships: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    votes = (
        memberships.filter("id != leader")
        .repartition("id")
        .groupBy("id", "leader")
        .count()
    )
    assignments = votes.groupBy("id").agg(
        F.min_by("leader", F.struct(-F.col("count"), "leader")).alias("leader")
    )
    leader_docs = candidates.selectExpr(
        "id AS leader", "sketch AS leader_sketch", "text AS leader_text"
    )
    leaders = materialize(
        assignments.groupBy("leader")
        .agg(F.count("*").alias("members"))
        .join(leader_docs, "leader"),
        "leaders",
    )
    pairs = join_groups(assignments.join(candidates, "id"), leaders, "leader", "id")
    return pairs.mapInArrow(partial(_confirm_with_leaders, minhash), EDGE_SCHEMA)


def _candidate_mask(
    minhash: MinHash, max_distance: int, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the cross-component pairs that pass the set size and sketch Hamming distance filters."""
    left_sizes = left["n_shingles"].to_numpy()[:, None]
    right_sizes = right["n_shingles"].to_numpy()
    mask = minhash.links(np.minimum(left_sizes, right_sizes), left_sizes, right_sizes)
    mask &= left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()
    return (
        mask & (hamming_distances(left["sketch"], right["sketch"]) <= max_distance)
        if mask.any()
        else mask
    )


def _shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, n_left: int
) -> np.ndarray:
    """Return the pairwise intersection sizes between the first `n_left` sets and the remaining sets."""
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = shingles.argsort()
    shingles = shingles[order]
    set_ids = set_ids[order]
    shingle_ids = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)
    on_both_sides = (np.bincount(shingle_ids, set_ids < n_left) > 0) & (
        np.bincount(shingle_ids, set_ids >= n_left) > 0
    )
    is_shared = on_both_sides[shingle_ids]
    set_ids = set_ids[is_shared]
    columns = (on_both_sides.cumsum() - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros((n_left, len(offsets) - 1 - n_left), np.int64)
    for start in range(0, n_shared := on_both_sides.sum(), SHINGLES_PER_PRODUCT):
        chunk = slice(*columns.searchsorted([start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (len(offsets) - 1, min(SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return overlaps


def _remaining_links(
    memberships: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return edges connecting all sets that share a bucket and meet the threshold but are in different `components`."""
    max_distance = minhash.max_population

    def compare_sketches(
        left: pa.RecordBatch, right: pa.RecordBatch | None
    ) -> pa.RecordBatch | None:
        right = left if right is None else right
        mask = _candidate_mask(minhash, max_distance, left, right)
        return (
            spanning_links(left["id"].to_numpy(), right["id"].to_numpy(), mask)
            if mask.any()
            else None
        )

    def compare_full_sets(
        left: pa.RecordBatch, right: pa.RecordBatch | None
    ) -> pa.RecordBatch | None:
        right = left if right is None else right
        mask = _candidate_mask(minhash, max_distance, left, right)
        if not mask.any():
            return None
        left = left.filter(mask.any(axis=1))
        right = right.filter(mask.any(axis=0))
        shingles, offsets = minhash.shingle_sets(
            pa.concat_arrays([left["text"], right["text"]])
        )
        left_sizes, right_sizes = np.split(np.diff(offsets), [left.num_rows])
        is_match = minhash.links(
            _shared_shingles(shingles, offsets, left.num_rows),
            left_sizes[:, None],
            right_sizes,
        )
        return spanning_links(left["id"].to_numpy(), right["id"].to_numpy(), is_match)

    sets = candidates.join(components, "id", "left").withColumn(
        "clique", F.coalesce("component", "id")
    )
    members = memberships.select("id", "group").join(
        sets.select("id", "clique", "n_shingles", "sketch"), "id"
    )
    buckets = members.groupBy("group").agg(
        F.count("*").alias("members"), F.expr("min(clique) < max(clique) AS mixed")
    )
    unresolved = join_groups(
        members,
        materialize(buckets.filter("mixed").drop("mixed"), "buckets"),
        "group",
        "id",
    )
    sketches = materialize(
        unresolved.drop("members").withColumn("weight", F.lit(1)), "undecided"
    )
    clusters = connected_components(
        meet_in_blocks(sketches, SKETCHES_PER_BLOCK, compare_sketches, EDGE_SCHEMA)
    )

    cluster_members = sets.drop("component").join(
        clusters.withColumnRenamed("component", "group"), "id"
    )
    full_sets = materialize(
        cluster_members.withColumn("weight", F.col("n_shingles") + SET_OVERHEAD),
        "neighbours",
    )
    return meet_in_blocks(full_sets, SHINGLES_PER_BLOCK, compare_full_sets, EDGE_SCHEMA)


def _set_components(sets: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    exploded = sets.select("id", F.explode("buckets").alias("group"))
    buckets = exploded.groupBy("group").agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )
    memberships = materialize(
        join_groups(
            exploded,
            materialize(buckets.filter("members > 1"), "buckets"),
            "group",
            "id",
        ),
        "entries",
    )

    candidate_sets = materialize(
        sets.drop("buckets").join(memberships.select("id").distinct(), "id"),
        "candidates",
    )
    prefiltered, _ = BloomFilter.of_keys(candidate_sets, F.col("row_key")).split(
        texts, F.col("row_key")
    )
    text_lookup = prefiltered.withColumnRenamed("doc_id", "id").dropDuplicates(
        ["id", "row_key"]
    )
    candidates = materialize(
        candidate_sets.join(text_lookup, ["id", "row_key"]).select(
            "id", "n_shingles", "sketch", "text"
        ),
        "texts",
    )

    components = connected_components(_leader_links(memberships, candidates, minhash))
    return connected_components(
        components.toDF("id", "other").union(
            _remaining_links(memberships, candidates, components, minhash)
        )
    )


def _flag_near_duplicates(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    schema = "doc_id bigint, row_key bigint, n_shingles bigint, digest binary, buckets array<bigint>, sketch binary"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch, minhash), schema), "sketches"
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    representative = F.min(
        F.struct(
            F.col("doc_id").alias("id"), "row_key", "n_shingles", "buckets", "sketch"
        )
    ).alias("first")
    deduplicated = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(F.count("*").alias("members"), representative)
    )
    sets = materialize(deduplicated.select("digest", "members", "first.*"), "sets")
    clustered = sets.join(_set_components(sets, texts, minhash), "id", "left")
    components = materialize(
        clustered.selectExpr(
            "digest", "members", "coalesce(component, id) AS component_id"
        ),
        "classes",
    )

    rows = sketches.drop("buckets", "sketch")
    singletons = rows.filter(~is_eligible).withColumns(
        {"members": F.lit(1), "component_id": F.col("doc_id")}
    )
    all_rows = join_groups(
        rows.filter(is_eligible), components, "digest", "doc_id"
    ).unionByName(singletons)
    return all_rows.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` (the minimum id in the connected component) and `kept` for each row."""
    return _flag_near_duplicates(docs, minhash, id_col, text_col).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    A Bloom filter of the rows to drop lets most other rows bypass the shuffle.
    """
    join_keys = ["doc_id", "row_key"]
    doc_id = F.col(id_col).cast("long")
    duplicates = _flag_near_duplicates(docs, minhash, id_col, text_col).filter(
        "members > 1 OR NOT kept"
    )
    decisions = materialize(
        duplicates.groupBy(*join_keys, "kept").count().filter("count > 1 OR NOT kept"),
        "decisions",
    )
    rows = docs.select(
        F.struct("*"), doc_id, F.xxhash64(doc_id, text_or_empty(text_col))
    ).toDF("row", *join_keys)
    candidates, passthrough = BloomFilter.of_keys(decisions, F.col("row_key")).split(
        rows, F.col("row_key")
    )
    deduplicated = passthrough.select("row").union(
        candidates.join(decisions, join_keys, "left_anti").select("row")
    )
    if not (repeated_keys := decisions.filter("kept")).isEmpty():
        unique_rows = candidates.groupBy(*join_keys).agg(
            F.any_value("row").alias("row")
        )
        deduplicated = deduplicated.union(
            unique_rows.join(repeated_keys, join_keys, "left_semi").select("row")
        )
    return deduplicated.select("row.*")
