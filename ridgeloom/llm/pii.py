"""Detect PII in text using pattern matching and a conditional random field (CRF) over word shapes.

The CRF treats each line as a token sequence and assigns BIO labels for each kind of PII. It detects values that
patterns cannot validate: local phone numbers, obfuscated emails, mistyped card numbers, names after a cue word and
street addresses. Pattern matches take precedence over overlapping CRF spans.

Offsets are in code points, and ends are exclusive. Each input row produces one output row, including duplicates and
rows with a null id. Null or empty text has no spans. Very long text is tagged in sections, but patterns are matched
against the full text. Other columns are ignored, and empty input produces an empty result.
"""

import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeloom.llm.crf import ChainCrf
from ridgeloom.llm.pii_patterns import Span, pattern_spans
from ridgeloom.llm.texts import rebatch_by_bytes, even_ranges, select_id_and_text
from ridgeloom.llm.word_shapes import SHAPE_COUNT, Tokens, tokenize
from ridgeloom.runtime import collect_model

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Context windows: relative positions of the tokens used for shape and word features.
SHAPE_WINDOW = range(-3, 4)
WORD_WINDOW = range(-3, 4)
MIN_WORD_COUNT = 6
SECTION_CHARACTERS = 2**17
BATCH_BYTES = 2**20
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def _features(tokens: Tokens, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """Return one row of feature ids per template, and the total feature count. Out-of-vocabulary words map to 0."""
    indices = vocabulary.searchsorted(tokens.words, "right") - 1
    word_ids = np.where(vocabulary[indices] == tokens.words, indices, 0)
    templates = [(np.zeros_like(word_ids), 1)]
    templates += [
        (np.roll(tokens.shapes, -offset), SHAPE_COUNT) for offset in SHAPE_WINDOW
    ]
    templates += [
        (np.roll(word_ids, -offset), len(vocabulary)) for offset in WORD_WINDOW
    ]
    base_ids = list(accumulate((size for _, size in templates), initial=0))
    return (
        np.array(
            [values + base_id for (values, _), base_id in zip(templates, base_ids)]
        ),
        base_ids[-1],
    )


def _sections(text: str) -> Iterator[tuple[int, str]]:
    """Yield `(offset, section)` chunks of bounded length, preferring to split at a newline, then at a space."""
    start = 0
    while len(text) - start > SECTION_CHARACTERS:
        limit = start + SECTION_CHARACTERS
        stop = (
            text.rfind("\n", start, limit) + 1
            or text.rfind(" ", start, limit) + 1
            or limit
        )
        yield start, text[start:stop]
        start = stop
    yield start, text[start:]


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger with a vocabulary of sorted word hashes. Kind k uses labels 2k + 1 (begin) and 2k + 2 (inside)."""

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    field: ChainCrf

    @classmethod
    def fit(cls, examples: DataFrame) -> "PiiTagger":
        """Train on a small DataFrame of `text, spans`, where each span has `kind, start, end`.

        The data must fit the memory budget. Null texts and incomplete spans are ignored. A tagger trained without
        any spans detects nothing.
        """
        rows = collect_model(
            examples.select("text", "spans").dropna(subset="text"), "The labelled table"
        ).to_pylist()
        valid_spans = [
            [span for span in row["spans"] or () if span and None not in span.values()]
            for row in rows
        ]
        annotations = [
            [(span["kind"], span["start"], span["end"]) for span in spans]
            for spans in valid_spans
        ]
        return cls.from_texts([row["text"] for row in rows], annotations)

    @classmethod
    def from_texts(
        cls, texts: Sequence[str], annotations: Sequence[Sequence[Span]]
    ) -> "PiiTagger":
        kinds = tuple(
            dict.fromkeys(
                [
                    *PATTERN_KINDS,
                    *sorted({span[0] for spans in annotations for span in spans}),
                ]
            )
        )
        tokens = tokenize(texts)
        labels = np.zeros(len(tokens.starts), np.int64)
        for text, text_start, spans in zip(texts, tokens.text_starts, annotations):
            for kind, *bounds in spans:
                span_labels = labels[
                    slice(
                        *tokens.starts.searchsorted(
                            text_start + np.clip(bounds, 0, len(text))
                        )
                    )
                ]
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
        words, counts = np.unique(
            tokens.words[tokens.ends - tokens.starts > 1], return_counts=True
        )
        vocabulary = np.union1d(words[counts >= MIN_WORD_COUNT], np.zeros(1, np.uint64))
        features, n_features = _features(tokens, vocabulary)
        crf = ChainCrf.fit(
            features,
            tokens.in_line,
            labels * tokens.in_line,
            (n_features, 2 * len(kinds) + 1),
        )
        return cls(kinds, vocabulary, crf)

    def _decode(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Return the text index, kind index, start and end of each predicted span."""
        tokens = tokenize(texts)
        labels = self.field.decode(
            _features(tokens, self.vocabulary)[0], tokens.in_line
        )
        kind_ids = (labels - 1) // 2
        continues_span = (
            (labels > 0) & (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        first_idx, last_idx = (
            np.flatnonzero((labels > 0) & ~np.roll(continues_span, shift))
            for shift in (0, -1)
        )
        text_idx = (
            tokens.text_starts.searchsorted(tokens.starts[first_idx], "right") - 1
        )
        bounds = (
            np.array([tokens.starts[first_idx], tokens.ends[last_idx]])
            - tokens.text_starts[text_idx]
        )
        return zip(text_idx.tolist(), kind_ids[first_idx].tolist(), *bounds.tolist())

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans predicted by the CRF for each text."""
        predictions = [[] for _ in texts]
        sections = [
            (spans, *section)
            for spans, text in zip(predictions, texts)
            for section in _sections(text)
        ]
        for batch_slice in even_ranges(
            [len(section) for _, _, section in sections], SECTION_CHARACTERS
        ):
            span_lists, offsets, section_texts = zip(*sections[batch_slice])
            for index, kind_id, start, end in self._decode(section_texts):
                span_lists[index].append(
                    (self.kinds[kind_id], offsets[index] + start, offsets[index] + end)
                )
        return predictions


def _combine_spans(
    text: str, crf_spans: list[Span], kinds: Sequence[str]
) -> list[tuple[str, int, int, bool]]:
    matches = sorted(pattern_spans(text), key=lambda span: span[1])
    starts = [span[1] for span in matches]
    max_ends = list(accumulate((span[2] for span in matches), max, initial=0))
    non_overlapping = [
        span
        for span in crf_spans
        if max_ends[bisect.bisect_left(starts, span[2])] <= span[1]
    ]
    spans = [(*span, True) for span in matches] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame,
    tagger: PiiTagger,
    id_col: str = "doc_id",
    text_col: str = "text",
    redact: bool = False,
) -> DataFrame:
    """Return `doc_id, spans` for each row. Spans have `kind, start, end, by_pattern` and are sorted by kind and start.

    If `redact` is set, also return `text` with each span, or run of overlapping spans, replaced by `[KIND]`.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            texts = batch["text"].to_pylist()
            spans = [
                _combine_spans(text, crf_spans, tagger.kinds)
                for text, crf_spans in zip(texts, tagger.tag(texts))
            ]
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, SPANS_TYPE)}
            )
            yield (
                result.append_column(
                    "text", pa.array(map(_redact_spans, texts, spans), pa.string())
                )
                if redact
                else result
            )

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        process_batches, schema + (", text string" if redact else "")
    )
