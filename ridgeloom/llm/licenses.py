"""Detect license notices by n-gram matching and diagonal voting, using only DataFrame operations.

Each word trigram in a text is hashed and joined to its positions in the templates. Matches from one occurrence share
a diagonal: the text position minus the template position. An inserted or deleted word shifts later matches to an
adjacent diagonal, so nearby diagonals are merged into one span. A span is verified by its coverage, the fraction of
the template's words that it actually matches.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0. Null text is
treated as empty, and long text is not truncated. Duplicate rows share their spans, but each gets a summary row. A null
id is treated like any other id. Other columns are ignored, and empty input produces an empty result.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeloom.functions.sampling import explode_buckets
from ridgeloom.llm.texts import select_id_and_text
from ridgeloom.runtime import require_memory_budget

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Maximum gap between consecutive diagonals that are merged into one span.
MAX_DRIFT = 4
# Upper bound on the size of the broadcast n-gram table, per template character.
BYTES_PER_TEMPLATE_CHARACTER = 128
DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


class Template(NamedTuple):
    """A license phrase of at least three words, its minimum required coverage, and whether it is a base phrase."""

    label: str
    text: str
    min_coverage: float = 1.0
    base: bool = False


# The names of common licenses, and the opening words of their standard notices.
TEMPLATES = (
    Template("mit", "under the MIT license", base=True),
    Template("apache-2", "Apache License, Version 2", base=True),
    Template("cc-by-nc", "CC BY-NC", base=True),
    Template("all-rights-reserved", "All rights reserved"),
    Template("agpl", "GNU Affero General Public License"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        0.85,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    Template(
        "gpl",
        "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        0.9,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.7,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
)


def _grams(texts: DataFrame, *keys: str) -> DataFrame:
    """Return `keys, n_words, position, gram` per word of `text`, or one null-position row if it has no words."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        *keys, F.array_remove(F.split(lowercased, SEPARATOR_PATTERN), "").alias("words")
    )
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    ngram = F.concat_ws(
        " ",
        "word",
        *(
            F.get("words", F.col("position") + offset)
            for offset in range(1, NGRAM_SIZE)
        ),
    )
    return exploded.select(
        *keys,
        F.size("words").cast("long").alias("n_words"),
        "position",
        ngram.alias("gram"),
    )


def _template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    estimated_bytes = BYTES_PER_TEMPLATE_CHARACTER * sum(
        len(template.text) for template in templates
    )
    require_memory_budget(spark, estimated_bytes, "The index of license templates")
    rows = [
        F.struct(*map(F.lit, (index, *template)))
        for index, template in enumerate(templates)
    ]
    df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF("number", *Template._fields)
    )
    too_short_error = F.raise_error(
        F.lit(f"A license template needs at least {NGRAM_SIZE} words")
    )
    length = F.when(F.col("n_words") >= NGRAM_SIZE, F.col("n_words")).otherwise(
        too_short_error
    )
    full_ngrams = _grams(df, "number", "label", "min_coverage", "base").filter(
        F.col("position") + NGRAM_SIZE <= length
    )
    return full_ngrams.select(
        F.xxhash64("gram").alias("gram_hash"),
        F.col("gram").alias("wording"),
        F.col("position").alias("template_position"),
        F.struct(
            "number", "label", "min_coverage", "base", F.col("n_words").alias("length")
        ).alias("template"),
    )


def _spans(
    docs: DataFrame, templates: Sequence[Template], id_col: str, text_col: str
) -> DataFrame:
    """Return all merged spans with a `verified` flag, including at least one row per document."""
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )
    ngrams = _grams(texts, "doc_id", "text_hash").withColumn(
        "gram_hash", F.xxhash64("gram")
    )
    joined = ngrams.join(
        F.broadcast(_template_grams(docs.sparkSession, templates)), "gram_hash", "left"
    )
    # Always keep the first n-gram, so unmatched documents are retained without shuffling or rereading the text.
    is_first = F.coalesce("position", F.lit(0)) == 0
    matches = joined.filter(F.col("wording").isNotNull() | is_first)

    diagonal = (
        (F.col("position") - F.col("template_position")).cast("long").alias("diagonal")
    )
    is_exact_match = F.col("gram") == F.col("wording")
    votes = F.collect_set(F.when(is_exact_match, F.col("template_position"))).alias(
        "votes"
    )
    by_diagonal = matches.groupBy(*DOCUMENT_COLUMNS, "template", diagonal)
    diagonals = by_diagonal.agg(
        votes, F.count_if(is_first).alias("copies")
    ).repartition(*DOCUMENT_COLUMNS)

    window = Window.partitionBy(*DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    is_span_start = F.col("diagonal") - F.lag("diagonal").over(window) > MAX_DRIFT
    numbered = diagonals.withColumn("opens", is_span_start).withColumn(
        "span_no", F.count_if("opens").over(window)
    )
    verbatim_start = F.when(
        F.size("votes") + NGRAM_SIZE - 1 == F.col("template.length"), F.col("diagonal")
    )
    spans = numbered.groupBy(*DOCUMENT_COLUMNS, "template", "span_no").agg(
        F.min(F.col("diagonal") + F.array_min("votes")).alias("start_word"),
        F.max(F.col("diagonal") + F.array_max("votes") + NGRAM_SIZE).alias("end_word"),
        F.array_distinct(F.flatten(F.collect_set("votes"))).alias("voted"),
        F.count(verbatim_start).alias("n_verbatim"),
        F.min(verbatim_start).alias("first_verbatim"),
        F.max(verbatim_start).alias("last_verbatim"),
        F.max("copies").alias("copies"),
    )
    covered = F.array_distinct(
        F.flatten(
            F.transform("voted", lambda pos: F.sequence(pos, pos + NGRAM_SIZE - 1))
        )
    )
    scored_spans = spans.withColumn(
        "coverage", F.size(covered) / F.col("template.length")
    )
    return scored_spans.withColumn(
        "verified", F.col("coverage") >= F.col("template.min_coverage")
    )


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the verified license spans.

    Columns are `doc_id, label, start_word, end_word` (exclusive), `coverage` and `n_verbatim` (exact match count).
    """
    spans = _spans(docs, templates, id_col, text_col).filter("verified")
    return spans.select(
        "doc_id", "template.label", "start_word", "end_word", "coverage", "n_verbatim"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a summary of the license matches for each input row.

    `n_base, first_word, last_word, base_labels` describe exact matches of base phrases. `labels` lists the labels of
    all verified spans, and `score` is their maximum coverage, or 0 if there are none.
    """
    is_base_match = F.col("template.base") & (F.col("n_verbatim") > 0)

    def collect_labels(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("template.label"))))

    by_document = _spans(docs, templates, id_col, text_col).groupBy(*DOCUMENT_COLUMNS)
    summaries = by_document.agg(
        F.sum(F.when(is_base_match, F.col("n_verbatim")).otherwise(0)).alias("n_base"),
        F.min(F.when(is_base_match, F.col("first_verbatim"))).alias("first_word"),
        F.max(F.when(is_base_match, F.col("last_verbatim"))).alias("last_word"),
        collect_labels(is_base_match).alias("base_labels"),
        collect_labels(F.col("verified")).alias("labels"),
        F.max(F.when(F.col("verified"), F.col("coverage")).otherwise(0.0)).alias(
            "score"
        ),
        F.max("copies").alias("copies"),
    )
    return summaries.withColumn("copy", explode_buckets(F.col("copies"))).drop(
        "text_hash", "copies", "copy"
    )
