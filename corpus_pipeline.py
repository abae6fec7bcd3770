"""Process raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the last
preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.credentials import find_credentials, redact_credentials
from cinelake.llm.decontamination import find_contamination
from cinelake.llm.frames import stage
from cinelake.llm.near_duplicates import drop_near_duplicates
from cinelake.llm.packing import tokenize_and_split, pack_pieces
from cinelake.llm.quality import apply_policy, compute_quality_metrics
from cinelake.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_corpus_table,
)
from cinelake.session import build_session
from cinelake.workspace import discarding_intermediates


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy, including those with null or empty text."""
    return (
        apply_policy(compute_quality_metrics(_nest_document(docs)))
        .filter("kept")
        .select("doc.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Rows with null text are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(_nest_document(docs), benchmark)
        .filter("NOT contaminated")
        .select("doc.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. All rows are kept; clean rows are unchanged."""
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars",
            F.when(F.size("credentials") > 0, F.length("text")).otherwise(
                doc["n_chars"]
            ),
        )
    return (
        redact_credentials(find_credentials(_nest_document(docs)))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text chunk, with its token ids and position in a sequence. Null text is treated as empty."""
    chunks = tokenize_and_split(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_prose),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the id, text and full row as a ``doc`` struct, so that operators cannot overwrite the input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark, discarding_intermediates(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
