"""Token counting with a public tokenizer, run over Arrow batches that return only the counts.

Rows are rebatched by byte size. Texts are split into chunks at spaces that no token spans, so a long text never
produces one large encoding. Chunk counts are cached per task to avoid re-encoding.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridgeloom.llm.texts import (
    BatchMemoizer,
    rebatch_by_bytes,
    byte_ranges,
    cut_before_spaces,
    select_id_and_text,
    run_sums,
)
from ridgeloom.runtime import require_memory_budget

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
BATCH_BYTES = 4 * 2**20
# The tokenizer libraries use about a kilobyte per encoded chunk, so each call gets much less than a full batch.
TOKENIZER_CALL_BYTES = 2**16
# The symbol that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"
PROBE_TEXT = "It's  a test: 12 3,\tnaïve words \n \n and more   spaces "


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise RuntimeError(
            f"Set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], name)


@dataclass(frozen=True)
class _Encoder:
    """Token-counting functions for the first chunk of a text and for its continuation chunks."""

    opening: Callable[[list[str]], list[int]]
    continuing: Callable[[list[str]], list[int]]
    keeps_words_apart: bool


def _json_encoder(model: bytes) -> _Encoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    return _Encoder(
        get_token_counts,
        get_token_counts,
        pre_tokenizer is not None
        and len(pre_tokenizer.pre_tokenize_str("two words")) == 2,
    )


def _sentencepiece_encoder(model: bytes) -> _Encoder:
    processor = SentencePieceProcessor(model_proto=model)
    prefix_length = len(processor.encode("a"))

    def count_first(texts: list[str]) -> list[int]:
        return list(map(len, processor.encode(texts, num_threads=1)))

    def count_continuation(texts: list[str]) -> list[int]:
        # SentencePiece prepends a space to its input. Add a dummy word to absorb it, then subtract that word's tokens.
        return [
            length - prefix_length
            for length in count_first(["a" + text for text in texts])
        ]

    vocab = processor.id_to_piece(list(range(len(processor))))
    return _Encoder(
        count_first,
        count_continuation,
        not any(SPACE_MARK in token.lstrip(SPACE_MARK) for token in vocab),
    )


def _in_calls(
    count_fn: Callable[[list[str]], list[int]],
) -> Callable[[pa.Array], pa.Array]:
    def count_in_batches(texts: pa.Array) -> pa.Array:
        batch_counts = (
            count_fn(texts[rows].to_pylist())
            for rows in byte_ranges(texts, TOKENIZER_CALL_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(counts, pa.int64()) for counts in batch_counts]
        )

    return count_in_batches


def _make_token_counter(encoder: _Encoder) -> Callable[[pa.Array], pa.Array]:
    """Build a token counter that works chunk by chunk if tokens never span words, and on whole texts otherwise."""
    count_whole = _in_calls(encoder.opening)
    count_continuation = BatchMemoizer(_in_calls(encoder.continuing), pa.int64())
    count_first = BatchMemoizer(count_whole, pa.int64())

    def count_chunked(texts: pa.Array) -> pa.Array:
        chunks, offsets = cut_before_spaces(texts)
        counts = np.empty(len(chunks), np.int64)
        is_first = np.zeros(len(chunks), bool)
        is_first[offsets[:-1][np.diff(offsets) > 0]] = True
        counts[is_first], counts[~is_first] = count_first(
            chunks.filter(is_first)
        ), count_continuation(chunks.filter(~is_first))
        return pa.array(run_sums(counts, offsets))

    probe = pa.array([PROBE_TEXT])
    return (
        count_chunked
        if encoder.keeps_words_apart and count_chunked(probe).equals(count_whole(probe))
        else count_whole
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens` for every row, including duplicates and rows with a null id.

    The tokenizer is a `tokenizers` .json or a SentencePiece .model file, and only needs to exist on the driver.
    No special tokens, truncation or padding are applied; special-token strings in the text get the library's default
    handling. Null or empty text has zero tokens. Other columns are ignored, and empty input produces empty output.
    """
    path = Path(tokenizer_path)
    loaders = {".json": _json_encoder, ".model": _sentencepiece_encoder}
    if path.suffix not in loaders:
        raise ValueError(f"Expected a .json or .model tokenizer, not {path.name}")
    load_encoder = loaders[path.suffix]
    require_memory_budget(docs.sparkSession, path.stat().st_size, "The tokenizer")
    model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            counter = counter or _make_token_counter(load_encoder(model.value))
            byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": counter(batch["text"]),
                }
            )

    texts = select_id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
