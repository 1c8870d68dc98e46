"""Byte-level BPE encoding and decoding in SQL, run by an in-process DuckDB in each partition.

Each word starts as one row per byte. A recursive query joins adjacent rows to the merge table and merges the word's
leftmost lowest-rank pair until no mergeable pair remains. Decoding joins ids to their bytes and concatenates them in
order. Each task encodes a distinct word only once.

Every input row produces one output row, including duplicates and rows with a null id. Null or empty text produces no
token ids. Other columns are ignored, and an empty input produces an empty result.
"""

import base64
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from ridgeloom.llm.texts import (
    BatchMemoizer,
    rebatch_by_bytes,
    byte_ranges,
    cut_before_spaces,
    even_ranges,
    select_id_and_text,
    lengths_to_offsets,
    raw_bytes,
    strings_from_bytes,
)
from ridgeloom.runtime import require_memory_budget

# Pre-tokenization pattern that splits text into words for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches words made only of Latin letters, which SPLIT_PATTERN never splits.
PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"

BATCH_BYTES = 2 * 2**20
QUERY_BYTES = 2**17
DECODE_TOKENS = 2**18
LONG_WORD_BYTES = 96
ID_LISTS = pa.list_(pa.int32())

MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, done) AS (
    SELECT word, start, start + 1, token, false FROM positions
    UNION ALL (
        WITH best AS (
            SELECT a.word, min((m.rank::BIGINT << 32) | b.start) AS choice
            FROM state a
            JOIN state b ON b.start = a.stop AND b.word = a.word
            JOIN merges m ON m.pair = (a.token::BIGINT << 32) | b.token
            WHERE NOT a.done AND NOT b.done
            GROUP BY a.word
        ), chosen AS (
            SELECT word, (choice & 4294967295)::INTEGER AS seam, v.rank, v.length
            FROM best JOIN vocabulary v ON v.rank = (choice >> 32)::INTEGER
        )
        SELECT s.word, s.start, if(s.stop = c.seam, s.start + c.length, s.stop),
               if(s.stop = c.seam, c.rank, s.token), c.seam IS NULL
        FROM state s LEFT JOIN chosen c USING (word)
        WHERE NOT s.done AND s.start IS DISTINCT FROM c.seam
    )
)
SELECT start, token FROM state WHERE done
"""

# One merge per iteration would take quadratic time on a very long word. A merge cannot affect a pair that is
# further away than the longest token, so this query applies the leftmost-minimum rule in every such window at once.
MERGE_DISTANT_PAIRS_SQL = """
WITH RECURSIVE state(word, start, token, done) AS (
    SELECT word, start, token, false FROM positions
    UNION ALL (
        WITH adjacent AS (
            SELECT *, row_number() OVER along AS place, lead(token) OVER along AS follower
            FROM state WHERE NOT done WINDOW along AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            SELECT word, start, token, place, rank, count(rank) OVER (PARTITION BY word) = 0 AS done,
                   rank = min(rank) OVER (along ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS lowest,
                   rank IS DISTINCT FROM lag(rank) OVER along AS opens_run
            FROM adjacent LEFT JOIN merges ON pair = (token::BIGINT << 32) | follower
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), chosen AS (
            SELECT *, max(if(opens_run, place, 0)) OVER along AS run_start,
                   lowest AND (place - run_start) % 2 = 0
                   AND run_start = max(if(opens_run AND lowest, place, 0)) OVER along AS contracts
            FROM ranked WINDOW along AS (PARTITION BY word ORDER BY start)
        )
        SELECT word, start, if(contracts, rank, token), done FROM chosen
        QUALIFY lag(contracts) OVER (PARTITION BY word ORDER BY start) IS NOT TRUE
    )
)
SELECT start, token FROM state WHERE done
"""

CONCAT_TOKEN_BYTES_SQL = """
SELECT part, unhex(string_agg(v.digits, '' ORDER BY place)) AS bytes, count(*) AS tokens
FROM ids JOIN vocabulary v ON v.rank = ids.token
GROUP BY part ORDER BY part
"""


@dataclass(frozen=True)
class Vocabulary:
    """A `rank, bytes` token table, and a `pair, rank` merge table of all pairs that concatenate to another token."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a file of `base64-bytes rank` lines, ranked in the order in which the merges were learned."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.table(
                {
                    "rank": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(ranks, pa.large_binary()),
                }
            ),
            pa.table(
                {
                    "pair": pa.array(merges, pa.int64()),
                    "rank": pa.array(merges.values(), pa.int32()),
                }
            ),
        )


@cache
def _word_pattern() -> regex.Pattern:
    """Compile SPLIT_PATTERN, excluding letters and digits newer than the tokenizer libraries' Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        category_chars = "".join(regex.findall(f"{category}+", all_chars))
        if unsupported := list(
            map(ord, Replace(Regex(f"{category}+"), "").normalize_str(category_chars))
        ):
            runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
            ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            pattern = pattern.replace(category, f"[{category}--[{ranges}]]")
    return regex.compile(pattern, regex.VERSION1)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by `offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class Codec:
    """A per-task BPE encoder and decoder, backed by a DuckDB database holding the vocabulary and merge table."""

    def __init__(self, vocabulary: Vocabulary):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("given_tokens", vocabulary.tokens).register(
            "given_merges", vocabulary.merges
        )
        self._database.execute("""
            CREATE TABLE vocabulary AS
            SELECT rank, hex(bytes) AS digits, octet_length(bytes)::INTEGER AS length FROM given_tokens;
            CREATE TABLE merges AS SELECT * FROM given_merges;
            """)
        self._ranks, self._bytes = (
            vocabulary.tokens[name].combine_chunks() for name in ("rank", "bytes")
        )
        self._byte_ranks = self._whole_ranks(
            pa.array([bytes([byte]) for byte in range(256)])
        )
        self._distant_pairs = MERGE_DISTANT_PAIRS_SQL.format(
            reach=pc.max(pc.binary_length(self._bytes)).as_py()
        )
        self._split = _word_pattern().findall
        self._piece_ids, self._word_ids = BatchMemoizer(
            self._encode_pieces, ID_LISTS
        ), BatchMemoizer(self._encode_words, ID_LISTS)

    def close(self) -> None:
        self._database.close()
        self._piece_ids = self._word_ids = None
        pa.default_memory_pool().release_unused()

    def _whole_ranks(self, words: pa.Array) -> np.ndarray:
        """Return the rank of each word that exactly matches a token, or -1 if there is no match."""
        return (
            self._ranks.take(pc.index_in(words.cast(pa.large_binary()), self._bytes))
            .fill_null(-1)
            .to_numpy()
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = raw_bytes(words)
        lengths = np.diff(offsets)
        word_ranks = self._whole_ranks(words)
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        token_ids = np.full(len(data), -1, np.int32)
        token_ids[offsets[:-1]] = word_ranks
        is_long = lengths > LONG_WORD_BYTES
        for query, word_mask in (
            (MERGE_LEFTMOST_PAIRS_SQL, ~is_long),
            (self._distant_pairs, is_long),
        ):
            starts = np.flatnonzero(
                (word_mask & (word_ranks < 0))[word_indices]
            ).astype(np.int32)
            if len(starts):
                positions = pa.table(
                    {
                        "word": word_indices[starts],
                        "start": starts,
                        "token": self._byte_ranks[data[starts]],
                    }
                )
                merged = (
                    self._database.register("positions", positions)
                    .execute(query)
                    .fetchnumpy()
                )
                token_ids[merged["start"]] = merged["token"]
        token_starts = np.flatnonzero(token_ids >= 0)
        return pa.ListArray.from_arrays(
            token_starts.searchsorted(offsets).astype(np.int32), token_ids[token_starts]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [self._contract(words[chunk]) for chunk in byte_ranges(words, QUERY_BYTES)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode space-delimited pieces, first splitting any that are not plain words, such as those with punctuation."""
        is_word = pc.match_substring_regex(pieces, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        lengths = [
            [len(word.encode()) for word in self._split(piece)]
            for piece in pieces.filter(~is_word).to_pylist()
        ]
        word_counts = np.ones(len(pieces), np.int64)
        word_counts[~is_word] = list(map(len, lengths))
        data, offsets = raw_bytes(pieces)
        word_lengths = np.diff(offsets).repeat(word_counts)
        word_lengths[~is_word.repeat(word_counts)] = list(chain.from_iterable(lengths))
        return _concat_lists(
            self._word_ids(strings_from_bytes(data, lengths_to_offsets(word_lengths))),
            lengths_to_offsets(word_counts),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        # The caches outgrow their buffers with every batch, and the allocator would otherwise retain the old ones.
        pa.default_memory_pool().release_unused()
        pieces, offsets = cut_before_spaces(texts)
        return _concat_lists(self._piece_ids(pieces), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        tokens = id_lists.flatten()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(id_lists), dtype=np.int32), lengths)
        parts = [[] for _ in lengths]
        missing_counts = lengths + id_lists.is_null().to_numpy(zero_copy_only=False)
        for start in range(0, len(tokens), DECODE_TOKENS):
            chunk = slice(start, start + DECODE_TOKENS)
            positions = np.arange(len(row_indices[chunk]), dtype=np.int32)
            self._database.register(
                "ids",
                pa.table(
                    {
                        "part": row_indices[chunk],
                        "place": positions,
                        "token": tokens[chunk],
                    }
                ),
            )
            for row_index, decoded, num_decoded in self._database.execute(
                CONCAT_TOKEN_BYTES_SQL
            ).fetchall():
                parts[row_index].append(decoded)
                missing_counts[row_index] -= num_decoded
        return pa.array(
            map(b"".join, parts), pa.binary(), mask=missing_counts > 0, size=len(parts)
        )


def _map_with_codec(
    df: DataFrame,
    ranks_path: str,
    transform: Callable[[Codec, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    vocabulary = Vocabulary.load(ranks_path)
    require_memory_budget(
        df.sparkSession,
        vocabulary.tokens.nbytes + vocabulary.merges.nbytes,
        "The merge table",
    )
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.merges)
    )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        codec = Codec(Vocabulary(*broadcast_vocabulary.value))
        try:
            yield from transform(codec, chain([first_batch], batches))
        finally:
            codec.close()

    return df.mapInArrow(transform_partition, schema)


def _pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    offsets = 4 * id_lists.offsets.to_numpy()
    ids = id_lists.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode every row to `doc_id, ids`, without special tokens. Only the driver needs access to the ranks file.

    `packed` returns the ids as a binary value of little-endian 32-bit integers, the format data loaders read, instead
    of an array. `round_trip` adds a `decoded` column with the decoded bytes. Columns in `keep` follow `doc_id`.
    """

    def encode_batches(
        codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            ids = codec.encode(batch["text"])
            encoded = batch.drop_columns("text").append_column(
                "ids", _pack_token_ids(ids) if packed else ids
            )
            yield (
                encoded.append_column("decoded", codec.decode(ids))
                if round_trip
                else encoded
            )

    texts_df = select_id_and_text(docs, id_col, text_col, keep)
    added_columns_ddl = f"ids {'binary' if packed else 'array<int>'}" + (
        ", decoded binary" if round_trip else ""
    )
    return _map_with_codec(
        texts_df,
        ranks_path,
        encode_batches,
        f"{texts_df.drop('text').schema.toDDL()}, {added_columns_ddl}",
    )


def decode_ids(
    encoded_df: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode every row to `doc_id, decoded`. `decoded` is null if the list is null or has a null or unknown id."""

    def decode_batches(
        codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in even_ranges(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), DECODE_TOKENS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "decoded": codec.decode(batch["ids"][chunk]),
                    }
                )

    ids_df = encoded_df.select(
        encoded_df[id_col].cast("long").alias("doc_id"),
        encoded_df[ids_col].alias("ids"),
    )
    return _map_with_codec(
        ids_df, ranks_path, decode_batches, "doc_id bigint, decoded binary"
    )
