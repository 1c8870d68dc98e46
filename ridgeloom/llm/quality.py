"""Document quality classifier: a factorization machine over hashed words, structural statistics and numeric metadata.

Texts are never truncated. Null text is treated as empty, and null or non-finite metadata as 0. Duplicate rows get
identical scores, and scoring does not require an id. Other columns may have any name, and empty input produces empty
output.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.llm.factorization_machine import FactorizationMachine, SparseRows
from ridgeloom.llm.groups import bounded_sample
from ridgeloom.llm.texts import (
    rebatch_by_bytes,
    lengths_to_offsets,
    raw_bytes,
    text_or_empty,
    word_hashes,
)

WORD_BUCKETS = 2**12
BATCH_BYTES = 2**20
TRAINING_BATCH_ROWS = 128
TRAINING_STEPS = 500
# Word features are regularized more heavily: they are less predictive than structural features and far more numerous.
WORD_PENALTY = 3e-2
SHAPE_PENALTY = 3e-4
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
STATISTIC_COUNT = len(BYTE_CLASSES) + 7
# Each statistic in [0, 1] is encoded as this many piecewise-linear bins, so its effect can be nonlinear.
LEVELS = 8


def _log_scale(values: np.ndarray, max_value: float) -> np.ndarray:
    return np.log1p(values) / np.log1p(max_value)


def _byte_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of bytes in each of BYTE_CLASSES, and its length in bytes."""
    data, offsets = raw_bytes(texts)
    byte_to_class = np.zeros(256, np.int32)
    sizes = np.diff(offsets)
    num_classes = 1 + len(BYTE_CLASSES)
    for class_id, characters in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    flat_indices = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * num_classes, sizes)
        + byte_to_class[data]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]
    return counts / np.maximum(sizes, 1)[:, None], sizes


def features(batch: pa.RecordBatch) -> SparseRows:
    """Extract features from `text, metadata` rows: square-root term frequencies, binned statistics and a bias term."""
    num_rows = batch.num_rows
    words, offsets = word_hashes(batch["text"])
    word_counts = np.diff(offsets)
    row_ids = np.repeat(np.arange(num_rows), word_counts)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    flat_indices, frequencies = np.unique(
        row_ids * WORD_BUCKETS + (words % WORD_BUCKETS).astype(np.int64),
        return_counts=True,
    )
    word_rows, word_columns = np.divmod(flat_indices, WORD_BUCKETS)

    def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(row_ids << 44 | (hashes >> 20).astype(np.int64))
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=num_rows)
            * inv_word_counts
        )

    prev_words = np.roll(words, 1)
    prev_words[offsets[:-1][word_counts > 0]] = 0
    class_fractions, byte_counts = _byte_shares(batch["text"])
    metadata = (
        batch["metadata"].flatten().to_numpy(zero_copy_only=False).reshape(num_rows, -1)
    )
    statistics = np.column_stack(
        [
            np.sqrt(class_fractions),
            _log_scale(word_counts, 2**6),
            _log_scale(word_counts, 2**16),
            _log_scale(byte_counts * inv_word_counts, 2**5),
            _log_scale(
                byte_counts
                / (1 + byte_counts * class_fractions[:, BYTE_CLASSES.index("\n")]),
                2**12,
            ),
            np.bincount(row_ids[words == prev_words], minlength=num_rows)
            * inv_word_counts,
            duplicate_fraction(words),
            duplicate_fraction(words + 3 * prev_words),
            _log_scale(np.abs(np.nan_to_num(metadata, posinf=0, neginf=0)), 2**20),
        ]
    )
    binned = np.clip(statistics[:, :, None] * LEVELS - np.arange(LEVELS), 0, 1).reshape(
        num_rows, -1
    )
    dense_features = np.column_stack([binned / np.sqrt(LEVELS), np.ones(num_rows)])
    dense_rows, dense_columns = np.nonzero(dense_features)
    return SparseRows(
        num_rows,
        np.concatenate([word_rows, dense_rows]),
        np.concatenate([word_columns, WORD_BUCKETS + dense_columns]),
        np.concatenate(
            [
                np.sqrt(frequencies * inv_word_counts[word_rows]),
                dense_features[dense_rows, dense_columns],
            ]
        ),
    )


def _inputs(text_col: str, metadata: Sequence[str]) -> list[Column]:
    metadata_array = F.array(
        *(F.col(name).try_cast("double") for name in metadata)
    ).cast("array<double>")
    return [text_or_empty(text_col).alias("text"), metadata_array.alias("metadata")]


def _to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        x = features(batch)
        order = x.rows.argsort(kind="stable")
        offsets = lengths_to_offsets(np.bincount(x.rows)).astype(np.int32)
        columns = pa.ListArray.from_arrays(offsets, x.columns[order].astype(np.int16))
        values = pa.ListArray.from_arrays(offsets, x.values[order].astype(np.float32))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "columns": columns,
                "values": values,
            }
        )


def _training_batch(examples: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
    rows = np.repeat(
        np.arange(examples.num_rows, dtype=np.int16),
        examples["columns"].value_lengths(),
    )
    columns_and_values = (
        examples[name].flatten().to_numpy() for name in ("columns", "values")
    )
    return (
        SparseRows(examples.num_rows, rows, *columns_and_values),
        examples["label"].to_numpy(),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the numeric metadata columns it uses alongside the text."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 8192,
        rank: int = 8,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> "QualityModel":
        """Train on at most `max_examples` labelled documents, sampled deterministically by id.

        Labels other than 0 and 1, and labels with no matching document, are ignored. If none remain, every score
        is 0.5.
        """
        doc_id = F.col(id_col).cast("long").alias("doc_id")
        train_labels = labels.select(
            doc_id, F.col(label_col).cast("double").alias("label")
        )
        train_labels = bounded_sample(
            train_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)"),
            "doc_id",
            max_examples,
        )
        train_docs = docs.select(doc_id, *_inputs(text_col, metadata)).join(
            F.broadcast(train_labels), "doc_id"
        )
        schema = (
            "draw bigint, label double, columns array<smallint>, values array<float>"
        )
        examples = train_docs.withColumn(
            "draw", F.xxhash64("text", "doc_id", "label")
        ).mapInArrow(_to_examples, schema)
        table = examples.orderBy("draw").limit(max_examples).toArrow().combine_chunks()
        batches = [
            _training_batch(batch)
            for batch in table.to_batches(TRAINING_BATCH_ROWS)
            if batch.num_rows
        ]
        penalties = np.full(
            WORD_BUCKETS + (STATISTIC_COUNT + len(metadata)) * LEVELS + 1, SHAPE_PENALTY
        )
        penalties[:WORD_BUCKETS] = WORD_PENALTY
        return cls(
            FactorizationMachine.fit(batches, penalties, rank, TRAINING_STEPS),
            tuple(metadata),
        )

    def score(self, text_col: str = "text") -> Column:
        """Return a column with the predicted probability that each row's label is 1."""
        model = self.machine

        @F.arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = rebatch_by_bytes(
                [pa.record_batch({"text": texts, "metadata": metadata})], BATCH_BYTES
            )
            return pa.array(
                np.concatenate(
                    [[], *(model.probabilities(features(batch)) for batch in batches)]
                )
            )

        return quality(*_inputs(text_col, self.metadata))

    def keep_good(
        self, docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Filter `docs` to rows scoring at least `min_score`, preserving all columns."""
        return docs.filter(self.score(text_col) >= min_score)
