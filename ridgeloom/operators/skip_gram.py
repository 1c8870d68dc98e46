"""Skip-gram word vectors with negative sampling (Mikolov et al., 2013), for a vocabulary of any size.

The weights are a distributed table keyed by word and are never collected on one machine. Titles are hash-partitioned
into phases, and each phase into blocks. A block is joined to the weights of its words and trains a local copy of them.
After each phase, the blocks' updates are merged per word in a deterministic order.

Phase and block counts depend only on the token count, so the vectors are reproducible across clusters and runs.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import (
    mix_bits,
    slabs,
    to_binaries,
    to_lists,
    to_matrix,
    whole_groups,
)
from ridgeloom.functions.sampling import bucket
from ridgeloom.functions.text import tokens
from ridgeloom.operators.words import DIMENSIONS, MIN_COUNT, word_counts
from ridgeloom.runtime import checkpoint_frame, scratch_folder, small_batches
from ridgeloom.sources.tables import write_table

MIN_PHASES = 3
# A phase uses MIN_BLOCKS blocks once each has MIN_BLOCK_TOKENS, and adds more only to stay within MAX_BLOCK_TOKENS.
MIN_BLOCKS = 4
MIN_BLOCK_TOKENS = 4_000
MAX_BLOCK_TOKENS = 250_000
# Above this many blocks, phases are added instead, which bounds the updates to merge for the most frequent words.
MAX_BLOCKS = 16_384
STEP_TOKENS = 128
NEGATIVE_SAMPLE_RATIO = 5
MERGE_BATCH_ROWS = 4_000
WEIGHTS_SCHEMA = "id bigint, weights binary"


class SkipGramSettings(NamedTuple):
    """Hyperparameters. `context='word'` treats each token as a sentence, so vectors keep their random initial values."""

    dimensions: int = DIMENSIONS
    window: int = 5
    min_count: int = MIN_COUNT
    passes: int = 1
    step: float = 0.025
    seed: int = 0
    context: str = "title"


def training_layout(token_count: int) -> tuple[int, int]:
    """Return the number of phases per pass and the number of blocks per phase."""
    phases = max(MIN_PHASES, math.ceil(token_count / MAX_BLOCK_TOKENS / MAX_BLOCKS))
    phase_tokens = token_count / phases
    return phases, max(
        1,
        min(MIN_BLOCKS, int(phase_tokens / MIN_BLOCK_TOKENS)),
        math.ceil(phase_tokens / MAX_BLOCK_TOKENS),
    )


def _starting_weights(ids: np.ndarray, settings: SkipGramSettings) -> np.ndarray:
    """Initialize each word with a near-zero word vector, followed by a context vector of roughly unit norm."""
    salts = np.random.default_rng(settings.seed).integers(
        2**63, size=2 * settings.dimensions, dtype=np.uint64
    )
    scales = np.repeat(
        [1 / settings.dimensions, math.sqrt(12 / settings.dimensions)],
        settings.dimensions,
    )
    weights = np.empty((len(ids), len(salts)), np.float32)
    for chunk in slabs(*weights.shape):
        weights[chunk] = (
            mix_bits(ids[chunk].view(np.uint64)[:, None] ^ salts) - 0.5
        ) * scales
    return weights


def _descend(
    weights: np.ndarray,
    words: np.ndarray,
    sentence_ids: np.ndarray,
    window: int,
    rates: tuple,
) -> None:
    """Run mini-batch SGD on `weights` in place, interpolating the learning rate between the two `rates`.

    `words` holds row indices into `weights`. Each mini-batch covers a few sentences and uses in-batch negatives.
    Context words are down-weighted by distance. Logits are offset by the log of the negative sample ratio, so the
    vectors do not have to learn a shared bias direction.
    """
    offsets = np.concatenate([np.arange(-window, 0), np.arange(1, window + 1)])
    offset_weights = 1 - (np.abs(offsets) - 1) / max(window, 1)
    for start in range(0, len(words), STEP_TOKENS):
        low = max(0, start - window)
        stop = min(start + STEP_TOKENS, len(words))
        batch_vocab, local_ids, counts = np.unique(
            words[low : stop + window], return_inverse=True, return_counts=True
        )
        centers = np.arange(start, stop)[:, None]
        contexts = (centers + offsets).clip(0, len(words) - 1)
        is_valid = (contexts == centers + offsets) & (
            sentence_ids[contexts] == sentence_ids[centers]
        )
        pair_ids = (
            local_ids[centers - low] * len(batch_vocab) + local_ids[contexts - low]
        )
        positives = np.bincount(
            pair_ids.ravel(), (is_valid * offset_weights).ravel(), len(batch_vocab) ** 2
        ).astype(np.float32)
        positives = positives.reshape(len(batch_vocab), -1)
        positive_totals = positives.sum(axis=1, keepdims=True)
        negatives = positive_totals * (
            NEGATIVE_SAMPLE_RATIO * counts / counts.sum()
        ).astype(np.float32)

        word_vecs, context_vecs = np.hsplit(weights[batch_vocab], 2)
        errors = (
            positives
            - (positives + negatives)
            * (
                1
                + np.tanh(
                    (word_vecs @ context_vecs.T - math.log(NEGATIVE_SAMPLE_RATIO)) / 2
                )
            )
            / 2
        )
        rate = rates[0] + (rates[1] - rates[0]) * start / len(words)
        # Scale down the update for words that dominate a mini-batch, which would otherwise overshoot.
        weights[batch_vocab] += (
            rate
            / np.maximum(1, rate * positive_totals)
            * np.hstack([errors @ context_vecs, errors.T @ word_vecs])
        )


def _train_block(
    window: int, rates: tuple[float, float], titles: pa.Table, known: pa.Table
) -> pa.Table:
    """Train one block and return each word's weight delta, with `settled` estimating its local convergence."""
    packed_weights = known["weights"]
    sorted_positions = known["id"].to_numpy().argsort(kind="stable").argsort()
    titles = titles.sort_by("draw")
    known = known.drop_columns("weights").sort_by("id")
    sentences = titles["ids"].combine_chunks()
    rows = pc.index_in(sentences.flatten(), known["id"].combine_chunks())
    words = rows.drop_null().to_numpy()
    sentence_ids = sentences.value_parent_indices().filter(rows.is_valid()).to_numpy()
    # Unpack the weights in chunks so that the block needs only one working copy of them.
    weights = np.empty(
        (len(known), to_matrix(packed_weights[:1], np.float32).shape[1]), np.float32
    )
    for chunk in slabs(*weights.shape):
        weights[sorted_positions[chunk]] = to_matrix(packed_weights[chunk], np.float32)
    _descend(weights, words, sentence_ids, window, rates)
    for chunk in slabs(*weights.shape):
        weights[sorted_positions[chunk]] -= to_matrix(packed_weights[chunk], np.float32)
    convergence = np.minimum(
        1.0, np.mean(rates) * np.bincount(words, minlength=len(known))
    )
    deltas = to_binaries(weights) if len(known) else packed_weights
    return pa.table(
        {
            "id": known["id"],
            "weights": deltas,
            "block": known["block"],
            "settled": convergence,
        }
    )


def _merge_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the blocks' deltas to each word's current weights, which must be the word's first row.

    Small deltas are summed. Deltas are averaged when every block has converged on the word.
    """
    for table in whole_groups(
        (batch for batch in batches if batch.num_rows), "id", MERGE_BATCH_ROWS
    ):
        ids, starts = np.unique(table["id"].to_numpy(), return_index=True)
        rows = to_matrix(table["weights"], np.float32)
        divisors = np.maximum(
            1, np.add.reduceat(table["settled"].to_numpy(), starts)
        ).astype(np.float32)
        merged = (
            rows[starts]
            + (np.add.reduceat(rows, starts) - rows[starts]) / divisors[:, None]
        )
        yield pa.record_batch({"id": ids, "weights": to_binaries(merged)})


def _train_phase(
    weights: DataFrame, titles: DataFrame, num_blocks: int, window: int, rates: tuple
) -> DataFrame:
    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_blocks, "block").groupBy("block")

    block_words = titles.select(
        F.col("block").alias("block"), F.explode("ids").alias("id")
    ).distinct()
    cogrouped = group_by_block(titles).cogroup(
        group_by_block(block_words.join(weights, "id"))
    )
    deltas = cogrouped.applyInArrow(
        partial(_train_block, window, rates),
        f"{WEIGHTS_SCHEMA}, block int, settled double",
    )
    combined = weights.withColumns({"block": F.lit(-1), "settled": F.lit(0.0)}).union(
        deltas
    )
    return checkpoint_frame(
        combined.repartition("id")
        .sortWithinPartitions("id", "block")
        .mapInArrow(_merge_changes, WEIGHTS_SCHEMA)
    )


def fit_word_vectors(
    titles: DataFrame, settings: SkipGramSettings = SkipGramSettings()
) -> DataFrame:
    """Train word vectors on `title_id, title` rows.

    Returns `word, occurrences, vector` for every token that occurs at least `min_count` times.
    """
    if settings.context not in ("title", "word"):
        raise ValueError(f"context must be 'title' or 'word', got {settings.context!r}")
    frequent_words = word_counts(titles).filter(
        F.col("occurrences") >= settings.min_count
    )
    vocabulary = checkpoint_frame(frequent_words.withColumn("id", F.xxhash64("word")))
    num_phases, num_blocks = training_layout(
        vocabulary.select(F.sum("occurrences")).collect()[0][0] or 0
    )

    hashed_titles = titles.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "title_id", "title")
    )
    sentences = hashed_titles.select(
        "draw",
        F.transform(tokens("title"), lambda word: F.xxhash64(word)).alias("ids"),
        bucket(num_blocks, "draw", F.lit("block")).alias("block"),
        bucket(num_phases, "draw", F.lit("phase")).alias("phase"),
    )
    sentences = write_table(
        sentences,
        scratch_folder(titles.sparkSession, "sentences"),
        partition_by="phase",
    )

    @F.arrow_udf("binary")
    def init_weights(ids: pa.Array) -> pa.Array:
        return to_binaries(_starting_weights(ids.to_numpy(), settings))

    @F.arrow_udf("array<double>")
    def extract_word_vector(packed: pa.Array) -> pa.Array:
        return to_lists(
            to_matrix(packed, np.float32)[:, : settings.dimensions].astype(np.float64)
        )

    weights = vocabulary.select("id", init_weights("id").alias("weights"))
    window = settings.window if settings.context == "title" else 0
    rates = np.linspace(settings.step, 0, settings.passes * num_phases + 1).tolist()
    with small_batches(titles.sparkSession):
        for iteration, rate_range in enumerate(zip(rates, rates[1:])):
            weights = _train_phase(
                weights,
                sentences.filter(F.col("phase") == iteration % num_phases),
                num_blocks,
                window,
                rate_range,
            )
    return vocabulary.join(weights, "id").select(
        "word", "occurrences", extract_word_vector("weights").alias("vector")
    )
