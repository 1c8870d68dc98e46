"""Text columns inside tasks: batches of even byte size, word hashes, and cuts that no token crosses."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMO_BYTES = 32 * 2**20
# A row weighs this much more than its text, which bounds the rows of a batch of very short texts.
ROW_BYTES = 256


def text_or_empty(name: str) -> Column:
    """The text column `name`, with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Only `doc_id, text` and the columns to `keep`, so that no other can clash with an operator's own."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *keep,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run `values[offsets[i]:offsets[i + 1]]`. The runs cover `values`, and may be empty."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and their offsets, without a copy of the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `raw_bytes`."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def even_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges whose sizes add up to at most `limit`. A larger item gets a range of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def byte_ranges(texts: pa.Array, limit: int, overhead: int = 1) -> Iterator[slice]:
    """Ranges of `texts` that hold about `limit` bytes each."""
    return even_ranges(pc.binary_length(texts).to_numpy() + overhead, limit)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches whose `text` holds about `limit` bytes."""
    return (
        batch[rows]
        for batch in batches
        for rows in byte_ranges(batch["text"], limit, ROW_BYTES)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers in which every bit depends on all others (SplitMix64)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word between ASCII white space, with A-Z lowered, and the texts' offsets into them."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten().cast(pa.large_binary())
    filled = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()[filled]], lengths_to_offsets(
        run_sums(filled, lists.offsets.to_numpy())
    )


def cut_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before every space that follows a visible character, and their offsets into the pieces.

    Tokenizers attach a space to the word after it, so no token spans such a cut.
    """
    data, offsets = raw_bytes(texts)
    spaces = np.flatnonzero(data == 0x20)
    last, second, third = (data.take(spaces - back, mode="clip") for back in (1, 2, 3))
    # In UTF-8, all white space beyond ASCII begins with one of the bytes C2, E1, E2 and E3.
    visible = (last > 0x20) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[spaces[visible]] = is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    return strings_from_bytes(data, bounds), bounds.searchsorted(offsets)


class BatchMemoizer:
    """Applies a costly batch function once to each distinct string. It forgets all beyond `MEMO_BYTES`."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], result: pa.DataType):
        self._compute = compute
        self._nothing = pa.array([], pa.large_string()), pa.array([], result)
        self._keys, self._values = self._nothing

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > MEMO_BYTES:
            self._keys, self._values = self._nothing
        coded = strings.dictionary_encode()
        # The few strings at hand make the hash table, and the many known ones only probe it.
        matches = pc.index_in(self._keys, coded.dictionary).fill_null(-1).to_numpy()
        places = np.full(len(coded.dictionary), -1)
        places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(unknown := coded.dictionary.filter(places < 0)):
            places[places < 0] = len(self._keys) + np.arange(len(unknown))
            self._keys = pa.concat_arrays([self._keys, unknown])
            self._values = pa.concat_arrays([self._values, self._compute(unknown)])
        return self._values.take(places).take(coded.indices)
