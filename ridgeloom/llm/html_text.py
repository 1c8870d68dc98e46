"""Main content extraction from HTML by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability p that each token type is content. Words score -log(1 - p), which
is positive, and tags score log(p), which is negative. A linear scan finds the contiguous span with the highest sum.
Boilerplate marked up as a menu, ad, form or similar is collapsed into a single tag, so it is removed even when it
appears inside the article.

Every input row produces one output row, including duplicates. Null, empty and boilerplate-only pages produce an empty
string. No size limits are applied. Ties between spans go to the first. Other columns may have any name, and empty
input produces empty output.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.llm.groups import bounded_sample
from ridgeloom.llm.html_tokens import (
    ARTICLE,
    BLOCK_ELEMENTS,
    FRAME,
    HEADLINE_WORDS,
    MAIN,
    TEXTS,
    VOID_ELEMENTS,
    WORDS,
    Token,
    tokenize,
)
from ridgeloom.llm.texts import text_or_empty

SKIPPED, INLINE = "#skipped", "#inline"
PLACES = INSIDE, OUTSIDE, UNMARKED = "inside", "outside", "unmarked"
TOKEN_NAMES = BLOCK_ELEMENTS | VOID_ELEMENTS | {"a", *TEXTS, SKIPPED, INLINE}
PROSE_TOKEN_NAMES = frozenset(
    [
        WORDS,
        HEADLINE_WORDS,
        INLINE,
        "blockquote",
        "br",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
        "p",
        "pre",
    ]
)
# Probabilities are clipped to [1 - MAX_CONFIDENCE, MAX_CONFIDENCE]. The prior counts as PRIOR_WEIGHT observations.
MAX_CONFIDENCE = 0.98
PRIOR_WEIGHT = 20
# Probability floor for prose on pages without content markup, since an article may span multiple containers.
BENEFIT_OF_DOUBT = 0.25
HEADLINE_FACTOR = 4

# A token's name and its location (one of PLACES).
Feature = tuple[str, str]


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open bounds of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    current_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, position
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_span = (start, position + 1)
    return best_span


def _find_content_zone(tokens: Sequence[Token]) -> int | None:
    """Return ARTICLE if that zone contains prose, otherwise MAIN if it does, otherwise None."""
    zones = {
        token.zone
        for token in tokens
        if token.name in PROSE_TOKEN_NAMES and token.text.strip()
    }
    return ARTICLE if ARTICLE in zones else MAIN if MAIN in zones else None


def _features(
    tokens: Sequence[Token], content_zone: int | None
) -> Iterator[tuple[Feature, int]]:
    """Return each token's feature and count: 1 for a tag, or the word count for a text token.

    Tokens are INSIDE or OUTSIDE `content_zone`. If it is None, the container that directly holds the most words
    (boosted if it has a headline) is INSIDE, and everything else is UNMARKED.
    """
    counts = [len(token.text.split()) if token.name in TEXTS else 1 for token in tokens]
    if content_zone is None:
        scores = Counter()
        with_headline = {
            token.container for token in tokens if token.name == HEADLINE_WORDS
        }
        for token, count in zip(tokens, counts):
            scores[token.container] += (
                (token.name == WORDS)
                * count
                * HEADLINE_FACTOR ** (token.container in with_headline)
            )
        best_container = max(+scores, key=scores.get, default=None)
        offsets = [token.start for token in tokens if token.container == best_container]
        locations = [
            INSIDE if offsets and offsets[0] <= token.start <= offsets[-1] else UNMARKED
            for token in tokens
        ]
    else:
        locations = [
            INSIDE if token.zone == content_zone else OUTSIDE for token in tokens
        ]
    return zip(
        zip(
            (token.name if token.name in TOKEN_NAMES else INLINE for token in tokens),
            locations,
        ),
        counts,
    )


def _collapse_boilerplate(tokens: Iterable[Token]) -> Iterator[Token]:
    """Collapse each run of frame and aside tokens into one tag, a block boundary if the run has a block element."""
    previous = Token(SKIPPED, FRAME, -1, -1)
    for is_boilerplate, run in groupby(tokens, lambda token: token.zone >= FRAME):
        if is_boilerplate:
            yield previous._replace(
                name=(
                    SKIPPED
                    if any(token.name in BLOCK_ELEMENTS for token in run)
                    else INLINE
                ),
                text="",
            )
        else:
            for previous in run:
                yield previous


def _ends_block(token: Token) -> bool:
    return token.name in BLOCK_ELEMENTS or token.name == SKIPPED


def _feature_weight(
    feature: Feature, content_count: float = 0, boilerplate_count: float = 0
) -> float:
    name, location = feature
    prior = 0.9 if location == INSIDE else 0.05
    min_probability = 1 - MAX_CONFIDENCE
    if location == UNMARKED and name in PROSE_TOKEN_NAMES:
        prior = BENEFIT_OF_DOUBT if name == WORDS else 0.9
        min_probability = BENEFIT_OF_DOUBT
    probability = (content_count + PRIOR_WEIGHT * prior) / (
        content_count + boilerplate_count + PRIOR_WEIGHT
    )
    probability = min(max(probability, min_probability), MAX_CONFIDENCE)
    return -math.log(1 - probability) if name in TEXTS else math.log(probability)


def _assumed_weights() -> dict[Feature, float]:
    return {
        (name, location): _feature_weight((name, location))
        for name in TOKEN_NAMES
        for location in PLACES
    }


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for page, start, end in (
        map(lambda value: value.as_py(), row)
        for batch in batches
        for row in zip(*batch)
    ):
        tokens = list(tokenize(page))
        # Also count each page as if it had no content markup, so the model generalizes to unmarked pages.
        for content_zone in {_find_content_zone(tokens), None}:
            for token, (feature, count) in zip(tokens, _features(tokens, content_zone)):
                counts[*feature, start <= token.start < end] += count
    if counts:
        yield pa.record_batch(
            [*map(list, zip(*counts)), list(counts.values())],
            ["name", "place", "content", "count"],
        )


def label_by_markup(
    pages: DataFrame,
    max_pages: int = 2000,
    id_col: str = "page_id",
    html_col: str = "html",
) -> DataFrame:
    """Return training rows `html, content_start, content_end` for pages with article or main markup.

    Uses a deterministic sample of at most `max_pages` ids.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (value.as_py() for batch in batches for value in batch["html"]):
            tokens = list(tokenize(page))
            content_zone = _find_content_zone(tokens)
            if offsets := [
                token.start
                for token in tokens
                if token.zone == content_zone and token.name in PROSE_TOKEN_NAMES
            ]:
                yield pa.record_batch(
                    {
                        "html": [page],
                        "content_start": offsets[:1],
                        "content_end": [offsets[-1] + 1],
                    }
                )

    input_pages = pages.select(
        F.col(id_col).alias("page_id"), text_or_empty(html_col).alias("html")
    )
    page_ids = bounded_sample(input_pages.select("page_id"), "page_id", max_pages)
    sampled_pages = input_pages.join(F.broadcast(page_ids), "page_id", "left_semi")
    return sampled_pages.mapInArrow(
        label_batches, "html string, content_start bigint, content_end bigint"
    )


@dataclass(frozen=True)
class ContentScorer:
    """Per-feature weights for content extraction. Defaults to the priors when not fitted on labelled pages."""

    weights: dict[Feature, float] = field(default_factory=_assumed_weights)

    @classmethod
    def fit(cls, labelled: DataFrame) -> "ContentScorer":
        """Fit weights from token counts over any number of `html, content_start, content_end` rows.

        Rows with nulls are ignored. The content and boilerplate classes are rebalanced to equal total weight.
        """
        pages = labelled.select("html", "content_start", "content_end").dropna()
        counts_df = pages.mapInArrow(
            _count_features, "name string, place string, content boolean, count bigint"
        )
        counts, totals = Counter(), Counter()
        for name, location, label, count in (
            counts_df.groupBy("name", "place", "content").sum("count").collect()
        ):
            counts[name, location, label] = count
            totals[label] += count
        class_weights = {
            label: totals.total() / 2 / max(1, totals[label]) for label in (True, False)
        }
        return cls(
            {
                feature: _feature_weight(
                    feature,
                    *(
                        counts[*feature, label] * class_weights[label]
                        for label in (True, False)
                    ),
                )
                for feature in _assumed_weights()
            }
        )

    def extract(self, page: str) -> str:
        """Return the top-scoring span, expanded to whole blocks, whitespace-normalized and joined by blank lines."""
        tokens = list(_collapse_boilerplate(tokenize(page)))
        features = _features(tokens, _find_content_zone(tokens))
        start, end = max_sum_subarray(
            self.weights[feature] * count for feature, count in features
        )
        while 0 < start and not _ends_block(tokens[start - 1]):
            start -= 1
        while 0 < end < len(tokens) and not _ends_block(tokens[end]):
            end += 1
        runs = (run for _, run in groupby(tokens[start:end], _ends_block))
        blocks = (
            "".join(" " if token.name == "br" else token.text for token in run).split()
            for run in runs
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    def main_text(self, html_col: str = "html") -> Column:
        """Return a column with the main text extracted from `html_col`."""

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                (self.extract(page.as_py()) for page in pages),
                pa.string(),
                size=len(pages),
            )

        return main_text(text_or_empty(html_col))
