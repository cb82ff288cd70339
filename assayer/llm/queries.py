"""Queries that run the corpus operators on the stored tables. Each takes ``(spark, sf_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from assayer.execution import new_work_dir
from assayer.llm import (
    decontamination,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    token_counts,
    url_filter,
    warc,
)
from assayer.llm.url_filter import ALLOW, BLOCK, Rule
from assayer.queries.tables import load, load_for_parsing

TOKEN_LIMIT = 512
END_ID = 2
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets, including which are live and which are copied examples.

    A span covers the full match, so the span of an assignment starts at the variable name.
    """
    docs = load_for_parsing(spark, sf_dir, "documents")
    # The corpus has no repositories, so treat each document as one and its source as the owner.
    scanned = secret_scan.scan(docs, repository=col("doc_id"), owner=col("source"))
    kinds = lit([detector.kind for detector in secret_scan.DETECTORS])
    confident_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.tentative
    ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        text = concat_ws(":", kind, start, finding["end"])
        return struct(start, array_position(kinds, kind), text.alias("text"))

    def format_spans(findings: Column) -> Column:
        return concat_ws(",", sort_array(transform(findings, to_span))["text"])

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in confident_kinds
        ),
        sha2(format_spans(filter_findings("kind", *confident_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 6/7 of the documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(
        load_for_parsing(spark, sf_dir, "documents"), held_out
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    counts = token_counts.count_tokens(load_for_parsing(spark, sf_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed."""
    return line_dedup.deduplicate(load_for_parsing(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive and read back each page's record."""
    archive_dir = new_work_dir(spark, "archive")
    warc.write_archive(load(spark, sf_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(load_for_parsing(spark, sf_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token IDs with a checksum."""
    pieces = packing.tokenize_and_split(docs, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packing.pack(pieces, payload="ids_crc32")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on a rule or on the words in its URL."""
    classified = url_filter.classify_urls(
        load_for_parsing(spark, sf_dir, "pages"), URL_RULES
    )
    return classified.withColumn("host_words", concat_ws(" ", "host_words"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its alignment."""
    docs = load_for_parsing(spark, sf_dir, "documents")
    return decontamination.find_leaks(docs, load(spark, sf_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, violated quality rules and ``kept`` flag."""
    assessed = quality.assess(load_for_parsing(spark, sf_dir, "documents"))
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return assessed.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and ``kept`` flag."""
    return near_dedup.assign_components(load_for_parsing(spark, sf_dir, "documents"))
