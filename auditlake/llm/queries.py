"""Compact reports that run the corpus operators on a folder's full ``documents``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    size,
    sort_array,
)

from auditlake.llm import quality
from auditlake.llm.batches import lengths_to_offsets, flatten_list_values
from auditlake.llm.decontamination import flag_contaminated
from auditlake.llm.expressions import (
    array_sum,
    project_struct_once,
    find_all,
    make_struct,
    text_or_empty,
)
from auditlake.llm.html_text import extract_main_text
from auditlake.llm.jaccard import link_near_duplicates
from auditlake.llm.license_templates import BASE_TEMPLATES
from auditlake.llm.licenses import find_licenses
from auditlake.llm.lm_scoring import score_documents
from auditlake.llm.mixing import plan_mix
from auditlake.llm.substrings import remove_repeated_passages
from auditlake.llm.token_files import read_token_files, write_token_files
from auditlake.sources.files import scan_parquet
from auditlake.sources.folders import table_path
from auditlake.sources.scratch import create_scratch_folder

TOKENIZER_NAME, END_ID = "byte_bpe_50k.json", 2


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named table from a corpus folder."""
    return scan_parquet(spark, table_path(folder, name))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    is_too_short, is_repetitive = (
        rule.rejects(quality.DocumentView(metrics)) for rule in quality.BASE_RULES
    )
    assessed = quality.assess_quality(read_table(spark, folder), reported=metrics)
    return assessed.select(
        "doc_id", *metrics, (is_too_short | is_repetitive).alias("base_failed"), "kept"
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset, length and checksum."""
    return export_tokens(read_table(spark, folder))


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    By default, files are written to a scratch folder and the tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(documents, output_dir, tokenizer_file, END_ID)
    return read_token_files(
        spark,
        output_dir,
        _with_crc32,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _with_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids, offsets = flatten_list_values(batch["ids"]).astype(
            "<u4"
        ), lengths_to_offsets(batch["ids"].value_lengths())
        checksums = [
            zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": checksums,
            }
        )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, the count removed as duplicate 50-word passages, and a hash of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, folder), min_words=50)
    n_removed = array_sum(col("removed"), lambda span: span.end - span.start)
    return deduplicated.select(
        "doc_id",
        project_struct_once(
            make_struct(kept=find_all(text_or_empty()), n_removed=n_removed)
        ),
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base license phrase positions, all detected licenses, and the highest notice score."""

    def concat_labels(notices_col: str) -> Column:
        return concat_ws(",", sort_array(array_distinct(f"{notices_col}.label")))

    licenses = find_licenses(read_table(spark, folder))
    return licenses.withColumn(
        "base",
        F.filter("notices", lambda notice: notice.template < len(BASE_TEMPLATES)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").cast("long").alias("first_word"),
        array_max("base.word").cast("long").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and how many benchmark items it matches."""
    return flag_contaminated(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(read_table(spark, folder))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at Jaccard similarity 0.9 on three-word shingles."""
    return link_near_duplicates(
        read_table(spark, folder), shingle_words=3, similarity=0.9
    )


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampling plan, one row per draw, for a corpus-sized data mix with smoothed source weights."""
    return plan_mix(read_table(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web page's main text and its length in characters."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
