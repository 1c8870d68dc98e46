"""Tests for exact deduplication."""

import hashlib
import re

from ridgeloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import odd_rows, get_executed_plan, table
from tests.support import rows

DUPLICATE_CASES = [
    (10, "a b"),
    (11, "a \t\x0b\x0c\r\nb"),
    (12, "ab"),
    (13, "A b"),
    (14, "a b"),
    (21, "x y"),
    (20, "xy "),
]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    report_df = exact_duplicates(
        table(spark, DUPLICATE_CASES + odd_rows() + [(None, "x\ty")])
    )
    assert rows(report_df.drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 20, 3, False),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (10, 11, 3, False),
        (11, 11, 3, True),
        (12, 11, 3, False),
        (13, 13, 1, True),
        (14, 14, 1, True),
        (20, 20, 3, True),
        (21, 20, 3, False),
    ]
    assert (
        report_df.where("doc_id = 11").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))


def test_keeps_one_full_row_per_text_with_saturated_bloom_filter(spark, budget):
    docs_df = table(
        spark,
        DUPLICATE_CASES + odd_rows() + [(100 + i, "hot text") for i in range(1000)],
    )
    with budget(64):
        deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in rows(deduped_df)] == [None, 3, 4, 5, 11, 13, 14, 20, 100]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduped_df))


def test_handles_empty_input(spark):
    assert (
        rows(exact_duplicates(table(spark, [])))
        == rows(drop_exact_duplicates(table(spark, [])))
        == []
    )
