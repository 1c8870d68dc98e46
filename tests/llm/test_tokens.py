"""Compare token counts and byte-level BPE encoding with the reference tokenizer libraries."""

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridgeloom.llm import texts
from ridgeloom.llm.bpe import SPLIT_PATTERN, Codec, Vocabulary, decode_ids, encode_texts
from ridgeloom.llm.queries import ENCODING_RANKS
from ridgeloom.llm.token_counts import count_tokens, tokenizer_file
from ridgeloom.runtime import frame_from_rows
from tests.llm.support import sort_rows, odd_rows, table
from tests.support import load, rows

TEXT_FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x7f\x85  ᠎  　▁aeÉß漢🙂1٣.,'",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def awkward_rows(count):
    rng = random.Random(0)
    return [
        (100 + index, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))))
        for index in range(count)
    ]


@pytest.fixture(scope="module")
def docs(small_tables):
    sample_texts = load(small_tables, "documents")["text"].to_pylist()[:60]
    return odd_rows(20_000) + awkward_rows(4000) + list(enumerate(sample_texts, 10_000))


@pytest.fixture(scope="module")
def ranks_path():
    return tokenizer_file(ENCODING_RANKS)


@pytest.fixture(scope="module")
def library_ids(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks_path):
    return Codec(Vocabulary.load(ranks_path))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_tokenization(spark, docs, name):
    path = tokenizer_file(name)
    full_texts = [text or "" for _, text in docs]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(full_texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            full_texts, add_special_tokens=False
        )
    expected = [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(docs, full_texts, encoded)
    ]
    assert rows(count_tokens(table(spark, docs), path)) == sort_rows(expected)


def test_rebatch_balances_bytes_and_preserves_all_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 5000, 10, 10, 700, 700, 700, 0)]}
    )
    assert [
        chunk.num_rows for chunk in texts.rebatch_by_bytes([batch, batch[:0]], 2000)
    ] == [1, 1, 3, 2, 1]


def test_memoizer_returns_correct_results_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(texts, "MEMO_BYTES", 40)
    memoizer = texts.BatchMemoizer(
        lambda strings: pa.array(map(len, strings.to_pylist())), pa.int64()
    )
    for strings in (["a", "bb", "a"], ["ccc", "bb"], [], ["dddd", "a", "ccc"]):
        assert memoizer(pa.array(strings, pa.large_string())).to_pylist() == list(
            map(len, strings)
        )


def test_token_ids_match_tiktoken_and_round_trip(spark, docs, ranks_path, library_ids):
    encoded = encode_texts(table(spark, docs), ranks_path)
    assert rows(encoded) == sort_rows(
        (doc_id, library_ids(text or "")) for doc_id, text in docs
    )
    assert rows(decode_ids(encoded, ranks_path)) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in docs
    )


def test_packed_ids_are_little_endian(spark, ranks_path, library_ids):
    encoded = encode_texts(
        table(spark, [(1, "Héllo world"), (2, None)]),
        ranks_path,
        packed=True,
        round_trip=True,
    )
    packed = np.array(library_ids("Héllo world"), "<u4").tobytes()
    assert rows(encoded) == [(1, packed, "Héllo world".encode()), (2, b"", b"")]


@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=1, max_size=20))
@settings(deadline=None, max_examples=25)
def test_encoding_matches_tiktoken_on_random_text(codec, library_ids, strings):
    assert codec.encode(pa.array(strings)).to_pylist() == list(
        map(library_ids, strings)
    )


def test_word_boundaries_match_tiktoken_across_unicode_scripts(codec, library_ids):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    strings = [f"{character}'s 1{character}2" for character in characters]
    assert codec.encode(pa.array(strings)).to_pylist() == list(
        map(library_ids, strings)
    )


def test_very_long_words_match_tiktoken_and_round_trip(codec, library_ids):
    rng = random.Random(1)
    words = [
        "a" * 300_001,
        " " * 5000 + "x",
        "ab" * 3000,
        "=" * 999 + "-" * 777,
        "漢字かな" * 500,
        "0" * 1001,
    ]
    words += [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "aaab", "ethin", ".-=", "01") * 8
    ]
    encoded = codec.encode(pa.array(words))
    assert encoded.to_pylist() == list(map(library_ids, words))
    assert codec.decode(encoded).to_pylist() == [word.encode() for word in words]


def test_decode_returns_null_for_invalid_id_lists(spark, ranks_path):
    id_rows = [(1, None), (2, []), (3, [0, None]), (4, [0, 10**6]), (5, [0, 0])]
    decoded = decode_ids(
        frame_from_rows(spark, id_rows, "doc_id bigint, ids array<int>"), ranks_path
    )
    assert rows(decoded) == [(1, None), (2, b""), (3, None), (4, None), (5, b"!!")]


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert (
        rows(count_tokens(table(spark, []), tokenizer_file("byte_bpe_50k.json"))) == []
    )
    assert (
        rows(decode_ids(encode_texts(table(spark, []), ranks_path), ranks_path)) == []
    )
