"""Executor-side bit string helpers: conversion to and from binary columns, and pairwise Hamming distances."""

import numpy as np
import pyarrow as pa

from ridgeloom.functions.arrays import slabs
from ridgeloom.llm.texts import raw_bytes


def rows_to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise the rows of a matrix to a binary column."""
    row_bytes = matrix.itemsize * matrix.shape[1]
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * row_bytes
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, *map(pa.py_buffer, (offsets, matrix.tobytes()))],
    )


def bytes_to_rows(column: pa.Array, dtype: type) -> np.ndarray:
    """Deserialise a non-empty column produced by `rows_to_bytes` into a matrix."""
    return np.require(raw_bytes(column)[0].view(dtype), requirements="A").reshape(
        len(column), -1
    )


def hamming_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise Hamming distances between `left` and `right`. Bit lengths must be multiples of 64."""
    left_words, right_words = (
        bytes_to_rows(column, np.uint64).T.copy() for column in (left, right)
    )
    distances = np.empty((len(left), len(right)), np.uint16)
    for chunk in slabs(len(left), right_words.size):
        popcounts = np.bitwise_count(
            left_words[:, chunk, None] ^ right_words[:, None, :]
        )
        distances[chunk] = popcounts.sum(axis=0, dtype=np.uint16)
    return distances
