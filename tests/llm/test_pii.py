"""Tests for regex, CRF and combined PII detection. All names, numbers and addresses are fictitious."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeloom.llm.crf import marginals, viterbi
from ridgeloom.llm.pii import PiiTagger, detect_pii
from ridgeloom.llm.pii_examples import EXAMPLES_SCHEMA, example_rows, starter_examples
from ridgeloom.llm.pii_patterns import pattern_spans
from ridgeloom.runtime import frame_from_rows
from tests.llm.support import odd_rows, generate_text, table
from tests.support import load, rows

TEXT_FRAGMENTS = [
    *"a@._+- (1é٣",
    "a@b.c",
    "1.2",
    ".0255",
    ".256",
    "4111 1111",
    "11111111",
    "+49 30",
]


def plain_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                int(c)
                for position, digit in enumerate(extract_digits(value)[::-1])
                for c in str(digit << position % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(starter_examples(spark))


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
@settings(deadline=None, max_examples=1000)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert list(pattern_spans("".join(fragments))) == plain_spans("".join(fragments))


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += 8 * (rng.random(10) < 0.3)
    mask = np.array([0, 1, 1, 0, 1, 1, 1, 1, 1, 0], bool)
    paths = np.array(
        list(product(*(range(3 if is_active else 1) for is_active in mask)))
    )
    path_scores = emissions[np.arange(10), paths].sum(axis=1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert (
        viterbi(emissions, transitions, mask).tolist()
        == paths[path_scores.argmax()].tolist()
    )

    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    one_hot_paths = np.eye(3)[paths]
    label_marginals, transition_counts, log_partition = marginals(
        emissions, transitions, mask
    )
    assert log_partition == pytest.approx(
        np.log(np.exp(path_scores).sum()) - emissions[~mask, 0].sum()
    )
    np.testing.assert_allclose(
        label_marginals, np.einsum("p,pil->il", path_probs, one_hot_paths), atol=1e-12
    )
    np.testing.assert_allclose(
        transition_counts,
        np.einsum(
            "p,pia,pib->ab", path_probs, one_hot_paths[:, :-1], one_hot_paths[:, 1:]
        ),
        atol=1e-12,
    )


def test_exact_match_accuracy_on_held_out_examples(tagger):
    texts, spans = zip(*example_rows(per_form=4, seed=1))
    exact_matches = [
        predicted == [tuple(span.values()) for span in expected]
        for predicted, expected in zip(tagger.tag(texts), spans)
    ]
    assert np.mean(exact_matches) > 0.98


def test_low_false_positive_rate_on_clean_documents(tagger, tables):
    clean_texts = [
        text
        for text in load(tables, "documents")["text"].to_pylist()
        if not re.search("[0-9]{2}|@", text)
    ]
    assert sum(map(bool, tagger.tag(clean_texts))) <= len(clean_texts) / 500


def test_detects_and_redacts_both_regex_and_crf_spans(spark, tagger):
    text = "🙂 Write to ann@example.org or Dr. Lena Vogt, or call (415) 555-0134.\nShe paid 4111 1111 1111 1111 today"
    [(_, spans, redacted)] = detect_pii(
        table(spark, [(1, text)]), tagger, redact=True
    ).collect()
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern) for span in spans
    ] == [
        ("email", "ann@example.org", True),
        ("card", "4111 1111 1111 1111", True),
        ("phone", "(415) 555-0134", False),
        ("name", "Lena Vogt", False),
    ]
    assert (
        redacted
        == "🙂 Write to [EMAIL] or Dr. [NAME], or call [PHONE].\nShe paid [CARD] today"
    )


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark, tagger):
    prefix = generate_text(0, 60_000)
    docs = odd_rows(10) + [
        (6, f"{prefix} 078-05-1120 and 10.0.0.1"),
        (7, "a" * 300_000 + " @ " + "7" * 300_000),
    ]
    actual = rows(detect_pii(table(spark, docs), tagger))
    expected_spans = [
        ("ip", len(prefix) + 17, len(prefix) + 25, True),
        ("ssn", len(prefix) + 1, len(prefix) + 12, False),
    ]
    assert actual == [
        (doc_id, expected_spans if doc_id == 6 else [])
        for doc_id in (None, 1, 2, 3, 4, 4, 5, 6, 7)
    ]


def test_handles_empty_input_and_training_data(spark, tagger):
    assert rows(detect_pii(table(spark, []), tagger)) == []
    untrained_tagger = PiiTagger.fit(
        frame_from_rows(spark, [(None, None)], EXAMPLES_SCHEMA)
    )
    assert untrained_tagger.tag(["Dr. Lena Vogt", ""]) == [[], []]
