"""End-to-end tests for the corpus CLI commands, from Parquet input to written output."""

import pytest

from ridgeloom.cli import main
from ridgeloom.llm.cli import COMMANDS
from ridgeloom.llm.pii_patterns import pattern_spans
from ridgeloom.llm.queries import ENCODING_RANKS
from ridgeloom.llm.token_counts import tokenizer_file
from tests.support import load, read_parquet_output


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark, COMMANDS)


def test_documents_are_deduplicated_mixed_redacted_and_encoded(
    run, small_tables, tmp_path
):
    ranks_path = tokenizer_file(ENCODING_RANKS)
    run("drop-copies", f"{small_tables}/documents.parquet", tmp_path / "distinct")
    run("mix", tmp_path / "distinct", tmp_path / "mixed", "src0=0,src1=1:3")
    run("redact", tmp_path / "mixed", tmp_path / "redacted")
    run("encode", tmp_path / "redacted", ranks_path, tmp_path / "ids")
    run("decode", tmp_path / "ids", ranks_path, tmp_path / "decoded")
    mixed_pdf = read_parquet_output(tmp_path / "mixed")
    decoded_texts = read_parquet_output(tmp_path / "decoded").decoded.str.decode(
        "utf-8"
    )
    assert (
        mixed_pdf.text.is_unique
        and "src0" not in set(mixed_pdf.source)
        and len(decoded_texts) == len(mixed_pdf)
    )
    assert decoded_texts.str.contains(r"\[[A-Z]+\]").any() and not any(
        list(pattern_spans(text)) for text in decoded_texts
    )


def test_extract_text_writes_one_row_per_page(run, small_tables, tmp_path):
    run("extract-text", f"{small_tables}/pages.parquet", tmp_path / "texts")
    texts_pdf = read_parquet_output(tmp_path / "texts")
    assert list(texts_pdf.columns) == ["page_id", "url", "text"] and len(
        texts_pdf
    ) == len(load(small_tables, "pages"))
