"""Queries that run each operator on a full input table with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from snapharbor.llm.decontamination import find_contamination
from snapharbor.llm.jaccard_join import near_duplicate_groups
from snapharbor.llm.license_scan import scan_licenses
from snapharbor.llm.line_dedup import deduplicate_lines
from snapharbor.llm.packing import pack_pieces
from snapharbor.llm.personal_data import RECOGNIZERS, find_pii
from snapharbor.llm.quality import build_quality_report
from snapharbor.llm.substring_dedup import remove_repeated_words
from snapharbor.llm.suffix_dedup import remove_repeated_bytes
from snapharbor.llm.tokenization import tokenize_documents
from snapharbor.llm.url_filter import UrlRule, classify_urls, url_path
from snapharbor.sources.inputs import read_table, read_tables

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences and return per-document counts and a hash of the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the documents' lines, keeping one occurrence from each group of similar lines."""
    return with_fresh_length(
        deduplicate_lines(read_table(spark, data_dir, "documents"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their most restrictive terms, and the highest match coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "terms",
        array_max("matches.coverage").alias("coverage"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and identify the item."""
    return find_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return build_quality_report(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a span hash for the kinds marked ``certain``."""
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(_format_spans(filter_spans(*certain_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    A page's URL path ends in the ``doc_id`` of its document. The page counts as bad if that document is labelled as
    toxic or low quality.
    """
    pages, labels = read_tables(spark, data_dir, "pages", "labels")
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(?:/|\.html)?$", 1).try_cast(
        "long"
    )
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        labels.select("doc_id", "quality", "toxic"), "doc_id"
    )
    return classify_urls(
        pages,
        labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS is_bad"),
        URL_RULES,
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, keeping each chunk's ``ids`` for ``assemble_sequences``."""
    return pack_pieces(_checked_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` like ``packed_pieces``, but drop the token ids and keep only their checksum."""
    return pack_pieces(
        _checked_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def _checked_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """Tokenize ``docs`` and add a checksum of each chunk's ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def with_fresh_length(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after ``text`` has been modified."""
    return docs.withColumn("n_chars", length("text").cast("long"))


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span.start, span.end)
        ),
        ",",
    )
