"""Tokenize `title_id, title` rows and embed them using a `word, vector` lookup table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeloom.functions.arrays import equal_length_groups, to_lists, to_matrix, unpack
from ridgeloom.functions.text import tokens
from ridgeloom.operators.kmeans import cached_points
from ridgeloom.operators.lookup import SAMPLE_FRACTION, lookup_join
from ridgeloom.operators.partials import Blocks, cached_blocks
from ridgeloom.runtime import (
    broadcasted,
    checkpoint_frame,
    collect_if_small,
    memory_budget,
)

# Word vector size, and the minimum number of occurrences for a word to get a vector.
DIMENSIONS = 100
MIN_COUNT = 5
# Words longer than this many bytes are joined regardless of frequency, which bounds the broadcast size.
MAX_COMMON_WORD_LENGTH = 64

Embedder = Callable[[DataFrame], DataFrame]


def title_words(titles: DataFrame) -> DataFrame:
    """Explode titles into one `title_id, token_no, word` row per token."""
    return titles.select(
        "title_id", F.posexplode(tokens("title")).alias("token_no", "word")
    )


def word_counts(titles: DataFrame) -> DataFrame:
    """Return `word, occurrences` for each distinct token."""
    words_df = titles.select(F.explode(tokens("title")).alias("word"))
    return words_df.groupBy("word").agg(F.count("*").alias("occurrences"))


def vocabulary(titles: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return `word, occurrences, title_count` for tokens that occur at least `min_count` times.

    Each title's tokens are concatenated with its distinct tokens, so both counts are plain sums. This avoids
    a `count(DISTINCT title_id)`, which would shuffle every occurrence.
    """
    tokens_df = titles.select(tokens("title").alias("tokens")).selectExpr(
        "size(tokens) AS token_count",
        "concat(tokens, array_distinct(tokens)) AS listed",
    )
    counts_df = (
        tokens_df.select(
            "token_count", F.posexplode("listed").alias("position", "word")
        )
        .groupBy("word")
        .agg(
            F.expr("count_if(position < token_count) AS occurrences"),
            F.expr("count_if(position >= token_count) AS title_count"),
        )
    )
    return counts_df.filter(F.col("occurrences") >= min_count)


def look_up_words(
    words: DataFrame, word_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add a `known` flag and a `vector` for each row's `word`. Out-of-vocabulary words get a zero vector."""
    joined_df = lookup_join(
        words, word_vectors.select("word", "vector"), "word", "left"
    )
    vector = F.coalesce(
        F.col("vector").cast("array<double>"), F.array_repeat(F.lit(0.0), dimensions)
    )
    return joined_df.select(
        *words.columns, F.isnotnull("vector").alias("known"), vector.alias("vector")
    )


def _as_arrays(word_vectors: pa.Table, dimensions: int) -> tuple[pa.Array, np.ndarray]:
    matrix = to_matrix(word_vectors["vector"]).reshape(len(word_vectors), dimensions)
    # Every worker holds a copy, so downcast to float32 when that is lossless, as it is for trained vectors.
    matrix_f32 = matrix.astype(np.float32)
    return word_vectors["word"].combine_chunks(), (
        matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix
    )


def _number_tokens(
    token_lists: pa.Array, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices in `words` of all known tokens, plus the known and total token counts per title."""
    word_indices = pc.index_in(token_lists.flatten(), words)
    title_indices = token_lists.value_parent_indices().filter(word_indices.is_valid())
    known_counts = np.bincount(
        title_indices.to_numpy(), minlength=len(token_lists)
    ).astype(np.int32)
    return (
        word_indices.drop_null().to_numpy(),
        known_counts,
        token_lists.value_lengths().to_numpy(),
    )


def _mean_vectors(
    matrix: np.ndarray,
    indices: np.ndarray,
    known_counts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    means = np.zeros((len(known_counts), matrix.shape[1]))
    for title_indices, token_positions in equal_length_groups(
        known_counts, matrix.shape[1]
    ):
        # Sum in sorted order so the result is bitwise identical regardless of word order.
        vectors = matrix.take(np.sort(indices[token_positions]).T, axis=0).astype(
            np.float64, copy=False
        )
        means[title_indices] = vectors.sum(axis=0) / lengths[title_indices, None]
    return means


def _broadcast_embedder(
    spark: SparkSession, word_vectors: pa.Table, dimensions: int
) -> Embedder:
    vectors_bc = spark.sparkContext.broadcast(_as_arrays(word_vectors, dimensions))

    @F.arrow_udf("int")
    def count_known(token_lists: pa.Array) -> pa.Array:
        return pa.array(_number_tokens(token_lists, vectors_bc.value[0])[1])

    @F.arrow_udf("array<double>")
    def mean_vector(token_lists: pa.Array) -> pa.Array:
        words, matrix = vectors_bc.value
        return to_lists(_mean_vectors(matrix, *_number_tokens(token_lists, words)))

    column_funcs = {
        "token_count": F.size,
        "known_tokens": count_known,
        "vector": mean_vector,
    }
    return lambda titles: titles.withColumns(
        {name: func(tokens("title")) for name, func in column_funcs.items()}
    )


def _common_words(
    titles: DataFrame, word_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Select vectors for the most frequent words in a sample of the titles, up to the memory budget."""
    max_words = memory_budget(titles.sparkSession) // (
        8 * dimensions + MAX_COMMON_WORD_LENGTH
    )
    counts_df = word_counts(titles.sample(SAMPLE_FRACTION, seed=0)).filter(
        F.octet_length("word") <= MAX_COMMON_WORD_LENGTH
    )
    return checkpoint_frame(
        word_vectors.join(
            counts_df.orderBy(F.desc("occurrences")).limit(max_words),
            "word",
            "left_semi",
        )
    )


def _embed_in_two_parts(
    titles: DataFrame, word_vectors: DataFrame, dimensions: int
) -> DataFrame:
    common_vectors_df = _common_words(titles, word_vectors, dimensions)
    rare_tokens_df = title_words(titles).join(
        F.broadcast(common_vectors_df.select("word")), "word", "left_anti"
    )
    sum_exprs = ", ".join(f"sum(vector[{i}])" for i in range(dimensions))
    rare_sums_df = (
        lookup_join(rare_tokens_df, word_vectors, "word")
        .groupBy("title_id")
        .agg(
            F.expr("int(count(*)) AS rare_tokens"),
            F.expr(f"array({sum_exprs}) AS rare_sum"),
        )
    )
    embed_common = _broadcast_embedder(
        titles.sparkSession, common_vectors_df.toArrow(), dimensions
    )
    partials_df = embed_common(titles.join(rare_sums_df, "title_id", "left"))
    combined_mean_expr = (
        "zip_with(vector, rare_sum, (mean, total) -> mean + total / token_count)"
    )
    return partials_df.selectExpr(
        *titles.columns,
        "token_count",
        "known_tokens + coalesce(rare_tokens, 0) AS known_tokens",
        f"coalesce({combined_mean_expr}, vector) AS vector",
    )


def build_title_embedder(
    word_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> Embedder:
    """Build a `title_vectors` transform that can be reused across DataFrames, such as streaming micro-batches.

    If the word vectors fit the memory budget, they are broadcast once and the titles are not shuffled. Otherwise,
    the frequent words are still broadcast, so only the few rare tokens are joined to their vectors.
    """
    word_vectors = word_vectors["word", "vector"]
    collected_vectors = collect_if_small(word_vectors)
    if collected_vectors is None:
        return partial(
            _embed_in_two_parts, word_vectors=word_vectors, dimensions=dimensions
        )
    return _broadcast_embedder(word_vectors.sparkSession, collected_vectors, dimensions)


def title_vectors(
    titles: DataFrame, word_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add `token_count`, `known_tokens` and the mean word `vector`, counting out-of-vocabulary tokens as zeros."""
    return build_title_embedder(word_vectors, dimensions)(titles)


def with_recipes(
    titles: DataFrame, word_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> tuple[DataFrame, Callable[[pa.Array], np.ndarray]]:
    """Encode the vectors from `title_vectors` in a new `recipe` column, and return the DataFrame and a decoder.

    If the word vectors can be broadcast, the encoding is the title's word indices followed by its token count,
    which is much cheaper to store and shuffle. Otherwise it is the vector itself.
    """
    collected_vectors = collect_if_small(word_vectors["word", "vector"])
    if collected_vectors is None:
        return titles.withColumn("recipe", F.col("vector")), to_matrix
    vectors_bc = titles.sparkSession.sparkContext.broadcast(
        _as_arrays(collected_vectors, dimensions)
    )

    @F.arrow_udf("array<int>")
    def encode_tokens(token_lists: pa.Array) -> pa.Array:
        word_indices, known_counts, lengths = _number_tokens(
            token_lists, vectors_bc.value[0]
        )
        offsets = np.append(0, (known_counts + 1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.insert(word_indices, known_counts.cumsum(), lengths)
        )

    def decode_vectors(encoded: pa.Array) -> np.ndarray:
        values = pc.list_flatten(encoded).to_numpy()
        sizes = pc.list_value_length(encoded).to_numpy()
        last_indices = sizes.cumsum() - 1
        return _mean_vectors(
            vectors_bc.value[1],
            np.delete(values, last_indices),
            sizes - 1,
            values[last_indices],
        )

    return titles.withColumn("recipe", encode_tokens(tokens("title"))), decode_vectors


@contextmanager
def cached_title_vectors(
    titles: DataFrame, word_vectors: DataFrame, dimensions: int = DIMENSIONS
) -> Iterator[Blocks]:
    """Yield the vectors from `title_vectors` as cached blocks of points for k-means.

    If the word vectors can be broadcast, only word indices are cached. They take a twentieth of the
    space, and recomputing the title vectors on every pass is faster than reading them from the cache.
    """
    collected_vectors = collect_if_small(word_vectors["word", "vector"])
    if collected_vectors is None:
        with cached_points(title_vectors(titles, word_vectors, dimensions)) as blocks:
            yield blocks
        return

    with broadcasted(
        titles.sparkSession, _as_arrays(collected_vectors, dimensions)
    ) as vectors_bc:

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return (
                _number_tokens(batch["tokens"], vectors_bc.value[0])
                for batch in batches
            )

        with cached_blocks(
            titles.select(tokens("title").alias("tokens")), to_blocks
        ) as blocks:
            yield replace(
                blocks,
                decode=lambda block: (
                    _mean_vectors(vectors_bc.value[1], *unpack(block)),
                ),
            )
