"""Tests for the built-in corpus queries and the pipeline, run on the standard test tables."""

import hashlib
import html
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect
from pyspark.sql import functions as F

import corpus_pipeline
from ridgeloom.llm import queries, queries_sql
from ridgeloom.llm.groups import materialize
from ridgeloom.llm.pii_patterns import pattern_spans
from tests.llm.support import CONFLICTING_COLUMN_NAMES, odd_rows
from tests.support import assert_same_table, load, to_pandas


def texts_by_id(data_dir):
    return dict(
        zip(
            *load(data_dir, "documents").select(["doc_id", "text"]).to_pydict().values()
        )
    )


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "embedding_duplicates"]
)
def test_deduplication_matches_sql(spark, tables, name):
    with connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.register(table_name, load(tables, table_name))
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, tables), expected)


def test_pii_report_counts_and_hashes_match_pattern_spans(spark, tables):
    texts = texts_by_id(tables)
    report_rows = queries.pii_report(spark, tables).collect()
    assert len(report_rows) == len(texts)
    for row in report_rows:
        spans = list(pattern_spans(texts[row.doc_id]))
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(span[0] for span in spans)
        assert row[1:5] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_main_text_matches_article_content(spark, tables):
    html_by_id = {
        page["page_id"]: page["html"] for page in load(tables, "pages").to_pylist()
    }
    extracted_rows = queries.main_text(spark, tables).collect()
    assert len(extracted_rows) == len(html_by_id)
    for row in extracted_rows:
        article = re.search("<article>(.*)</article>", html_by_id[row.page_id], re.S)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_quality_model_has_high_per_class_recall_on_held_out_documents(spark, tables):
    scored_pdf = to_pandas(queries.quality_scores(spark, tables)).merge(
        load(tables, "labels").to_pandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


def test_queries_return_one_row_per_document(spark, small_tables):
    for query in (
        queries.license_scan,
        queries.token_counts,
        queries.bpe_round_trip,
        queries.source_mix,
    ):
        assert sorted(
            row.doc_id for row in query(spark, small_tables).collect()
        ) == sorted(texts_by_id(small_tables))


def test_each_stage_processes_previous_stage_output(spark, small_tables, tmp_path):
    texts = texts_by_id(small_tables)
    high_quality_ids = [
        row["doc_id"]
        for row in load(small_tables, "labels").to_pylist()
        if row["quality"] == 1
    ]
    original_id = max(high_quality_ids, key=lambda doc_id: len(texts[doc_id]))
    injected_rows = [
        (-1, texts[original_id].replace(" ", "", 3)),
        (9001, texts[original_id] + " and more"),
    ]
    injected_rows += [
        (doc_id and 9100 + doc_id, text) for doc_id, text in odd_rows()
    ] + [(original_id, texts[original_id])]
    injected_table = pa.table(list(map(list, zip(*injected_rows))), ["doc_id", "text"])
    input_table = pa.concat_tables(
        [load(small_tables, "documents"), injected_table], promote_options="default"
    )
    pq.write_table(input_table, tmp_path / "d")
    docs_df = spark.read.parquet(str(tmp_path / "d")).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )

    input_columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, small_tables), name
        )
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    assert {*high_quality_ids, -1, 9001} <= set(id_counts["quality"]) and len(
        set(texts) - set(id_counts["quality"])
    ) > 10
    assert (
        id_counts["exact_dedup"] < id_counts["quality"]
        and id_counts["exact_dedup"][9001]
        and not id_counts["exact_dedup"][-1]
    )
    assert (
        id_counts["near_dedup"] < id_counts["exact_dedup"]
        and not id_counts["near_dedup"][9001]
    )
    assert (
        max(id_counts["near_dedup"].values()) == 1
        and max(id_counts["mix"].values()) == 2
    )
    assert (
        set(id_counts["mix"]) <= set(id_counts["near_dedup"])
        and id_counts["encode"] == id_counts["mix"]
    )
    assert (
        docs_df.select("doc_id", "decoded_sha256")
        .exceptAll(previous_df.select("doc_id", F.sha2("text", 256)))
        .isEmpty()
    )
    written_table = pa.concat_tables(
        pq.read_table(path, columns=["doc_id"])
        for path in sorted(previous_df.inputFiles())
    )
    assert [
        row.doc_id for row in docs_df.orderBy("sequence_no").collect()
    ] == written_table["doc_id"].to_pylist()


def test_pipeline_handles_empty_input(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(load(small_tables, name)[:0], tmp_path / f"{name}.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
        "sequence_no",
    ]
    assert encoded_df.isEmpty()
