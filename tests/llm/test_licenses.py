"""Tests for license scanning against a brute-force search of every word offset."""

import random
import re

import pytest

from ridgeloom.llm.licenses import TEMPLATES, Template, license_spans, scan_licenses
from tests.llm.support import (
    ascii_lower,
    sort_rows,
    odd_rows,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support import rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_base_phrase_occurrences(spark):
    rng = random.Random(0)
    fragments = [
        *PHRASES,
        "Under The",
        "the MIT",
        "License,",
        "CC-BY",
        "nc",
        "version_2.0",
        "apache",
        "é",
        "mİt",
        "\n",
    ]
    docs = [
        (100 + i, " ".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for i in range(600)
    ]
    docs += (
        odd_rows()
        + [(6, generate_text(6, 30_000) + " cc by nc" * 500)]
        + [(7, "CC BY-NC")] * 2
        + [(7, "another text")]
    )
    result_df = scan_licenses(table(spark, docs))
    assert rows(result_df.drop("labels", "score")) == sort_rows(
        reference_license_matches(*row) for row in docs
    )
    assert result_df.where(
        "size(array_except(base_labels, labels)) > 0 OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_matches_edited_notice_as_one_span_and_ignores_scattered_fragments(spark):
    words = TEMPLATES[-1].text.split()
    edited = " ".join([*words[:7], "really", "truly", *words[7:15], *words[16:]])
    scattered = f" {generate_text(1, 30)} ".join(
        " ".join(words[start : start + 7]) for start in range(0, len(words), 7)
    )
    texts = [
        f"{generate_text(0, 10)} {edited} {generate_text(2, 10)}",
        scattered,
        "the GNU General Public License, version 2",
    ]
    assert rows(license_spans(table(spark, list(enumerate(texts))))) == [
        (0, "mit", 10, 11 + len(words), (len(words) - 1) / len(words), 0),
        (2, "gpl-2", 1, 7, 1.0, 1),
    ]


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(Exception, match="at least 3 words"):
        scan_licenses(
            table(spark, [(1, "a b c")]), [Template("short", "two words")]
        ).collect()


def test_handles_empty_input(spark):
    assert rows(scan_licenses(table(spark, []))) == []
