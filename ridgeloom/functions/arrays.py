"""Conversions between Arrow columns and NumPy matrices, for code that runs inside Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A chunk of this many doubles stays in the CPU cache across repeated scans.
CHUNK_CELLS = 2**17
MAX_COALESCED_BYTES = 64 * 2**20


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length vectors, stored as lists or raw `dtype` bytes, to the rows of a `dtype` matrix."""
    if len(vectors) == 0:
        return np.empty((0, 0), dtype)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        values = np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False)), dtype)
    else:
        if np.ptp(vectors.value_lengths().fill_null(-1).to_numpy()) > 0:
            raise ValueError("Vectors must be non-null and equally long")
        values = (
            vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
        )
    return values.reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_binaries(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert matrix rows to raw bytes, which Spark shuffles without per-element conversion."""
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    row_bytes = matrix.itemsize * matrix.shape[1]
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), [None, data]).cast(
        pa.binary()
    )


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one binary value for a later stage of the same job."""
    return pickle.dumps(arrays, protocol=5)


def unpack(value: pa.BinaryScalar) -> tuple[np.ndarray, ...]:
    """Deserialize the arrays serialized by `pack`."""
    return pickle.loads(value.as_buffer())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero, so their cosine similarity with any vector is 0."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of each row of `left` with the corresponding row of `right`."""
    return np.einsum("ij,ij->i", left, right)


def sum_by_label(labels: np.ndarray, rows: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the rows for each label in [0, num_labels)."""
    width = rows.shape[1]
    sums = np.zeros((num_labels, width))
    order = labels.argsort(kind="stable")
    for group_ids, indices in equal_length_groups(np.bincount(labels), width):
        sums[group_ids] = rows.take(order[indices], axis=0).sum(axis=1)
    return sums


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, highest then leftmost first. Mutates `scores`.

    -inf is never selected; unfilled slots are -1. For small `k`, repeated argmax is faster than partitioning.
    """
    top_indices = np.empty((len(scores), k), np.int32)
    for chunk in slabs(*scores.shape):
        chunk_scores = scores[chunk]
        rows = np.arange(chunk.stop - chunk.start)
        for rank in range(k):
            columns = chunk_scores.argmax(axis=1)
            top_indices[chunk, rank] = np.where(
                chunk_scores[rows, columns] > -np.inf, columns, -1
            )
            chunk_scores[rows, columns] = -np.inf
    return top_indices


def slabs(num_rows: int, num_columns: int, min_rows: int = 1) -> Iterator[slice]:
    """Yield row slices that split a `num_rows` x `num_columns` computation into cache-sized chunks.

    Matrix multiplication rereads the other operand for every chunk, so pass that operand's row count as `min_rows`.
    """
    step = max(1, min_rows, CHUNK_CELLS // max(num_columns, 1))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def merged_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Coalesce consecutive batches into tables of about `target_rows` rows, flushing early at the byte limit."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows = buffered_rows + batch.num_rows
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_rows >= target_rows or buffered_bytes >= MAX_COALESCED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def equal_length_groups(
    lengths: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch the non-empty groups of a flat array by length, so NumPy can vectorize across groups.

    Yields group ids and a matrix of their element indices, in chunks sized for `width` values per element.
    """
    starts = lengths.cumsum() - lengths
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    for group_ids in (
        np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
        if len(order)
        else ()
    ):
        offsets = np.arange(lengths[group_ids[0]])
        for chunk in slabs(len(group_ids), len(offsets) * width):
            yield group_ids[chunk], starts[group_ids[chunk], None] + offsets


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys to floats in [0, 1) using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return ((values ^ (values >> 31)) >> 11) / 2.0**53


def first_copies(matrix: np.ndarray) -> np.ndarray:
    """Return the index of each row's first occurrence in the matrix."""
    as_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    _, first_indices, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `target_rows` rows, never splitting a key across tables."""
    pending = None
    for table in merged_batches(batches, target_rows):
        if pending is not None:
            keys = pending[key].to_numpy()
            last_group_start = keys.searchsorted(keys[-1])
            table = pa.concat_tables([pending.slice(last_group_start), table])
            if last_group_start:
                yield pending.slice(0, last_group_start)
        pending = table
    if pending is not None:
        yield pending
