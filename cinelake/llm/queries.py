"""Predefined queries of the form ``(spark, data_dir) -> DataFrame`` over the corpus tables.

The tables are ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
Tokenizer files are loaded from ``TOKENIZER_DIR``. When an operator outputs text or token ids, its query reports a
digest of them so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.folders import escape_glob
from cinelake.llm.credentials import BASE_DETECTORS, DETECTORS, find_credentials
from cinelake.llm.decontamination import find_contamination
from cinelake.llm.frames import sanitize_text
from cinelake.llm.html_extraction import extract_main_text, train_extractor
from cinelake.llm.licenses import scan_licenses
from cinelake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cinelake.llm.packing import tokenize_and_split, pack_pieces
from cinelake.llm.quality import (
    BASE_POLICY,
    apply_policy,
    fails_any,
    compute_quality_metrics,
)
from cinelake.llm.repeated_passages import remove_repeated_passages
from cinelake.llm.token_counts import count_tokens
from cinelake.sources.tables import table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items and their positions."""
    scanned = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_items"), "leaks"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(_read_documents(spark, data_dir), COUNTING_TOKENIZER)
    return counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_and_split(
        _read_documents(spark, data_dir), PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed when all repeated 400-byte substrings are dropped."""
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (85% Jaccard similarity on five-word shingles) and flag the document to keep per group."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive category."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        "license_category",
        F.size("licenses").cast("long").alias("n_licenses"),
        "licenses",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base detectors' findings.

    A base detector's span covers the full match, so the span of an assignment starts at the variable name.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    all_kinds = F.lit([detector.kind for detector in DETECTORS])

    def to_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(base_kinds), finding.match_start).otherwise(
            finding.start
        )
        rank = F.array_position(all_kinds, finding.kind)
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        sorted_spans = F.sort_array(F.transform(findings, to_span))
        formatted = F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("credentials").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether the current policy keeps it."""
    metrics = compute_quality_metrics(_read_documents(spark, data_dir)).withColumn(
        "base_failed", fails_any(*BASE_POLICY.hard)
    )
    result = apply_policy(metrics).drop("text")
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return result.select(
        *first_cols, *(name for name in result.columns if name not in first_cols)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_bytes() -> Column:
    return F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
