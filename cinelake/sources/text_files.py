"""Readers for text file directories. Files are read in input splits, so large files are processed in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.folders import escape_glob
from cinelake.functions.text import escape_regex
from cinelake.sources.tables import build_file_stream_reader

_BYTE_ORDER_MARK_BYTES = 3


def read_text_folder(
    spark: SparkSession,
    directory: str,
    delimiter: str | None = None,
    names: str = "*",
    stream: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory recursively, splitting each file on ``delimiter``, or into lines by default.

    Operators that take files call :func:`cinelake.operators.files.split_file_contents` to number the chunks.
    A stream reads each file once; use :mod:`cinelake.streaming.tailing` for files that are still being appended to.
    """
    reader = build_file_stream_reader(spark, files_per_batch) if stream else spark.read
    return _select_file_chunks(
        reader.text(
            directory, lineSep=delimiter, pathGlobFilter=names, recursiveFileLookup=True
        ),
        delimiter,
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list each file's ``path``, URI (``address``), ``modified_time`` and ``size`` without reading it."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    listing = files.select(_path(), _decode_file_path(), "modificationTime", "length")
    return listing.toDF("path", "address", "modified_time", "size")


def read_text_files(
    spark: SparkSession, uris: Sequence[str], delimiter: str
) -> DataFrame:
    """Read selected files from :func:`list_files`, with the same output as :func:`read_text_folder`."""
    return _select_file_chunks(
        spark.read.text(list(map(escape_glob, uris)), lineSep=delimiter), delimiter
    )


def count_delimiters(
    spark: SparkSession, uris: Sequence[str], delimiter: str
) -> DataFrame:
    """Count ``delimiters`` per file ``path`` and ``size``. A growing file may be undercounted, never overcounted."""
    delimiter_bytes = len(delimiter.encode())
    if delimiter_bytes <= _BYTE_ORDER_MARK_BYTES:
        raise ValueError("the delimiter must be longer than a byte order mark")
    records = spark.read.text(list(map(escape_glob, uris)), lineSep=delimiter)
    text_bytes = F.sum(F.octet_length(F.replace("value", F.lit(delimiter))))
    delimiter_count = F.floor((F.col("size") - text_bytes) / delimiter_bytes).alias(
        "delimiters"
    )
    return records.groupBy(_path(), F.col("_metadata.file_size").alias("size")).agg(
        delimiter_count
    )


def _select_file_chunks(records: DataFrame, delimiter: str | None) -> DataFrame:
    text = F.make_valid_utf8("value")
    # Split again because the reader can miss a delimiter that follows a partial match across a buffer boundary.
    chunk = F.explode(F.split(text, escape_regex(delimiter))) if delimiter else text
    return records.select(
        _path(),
        F.col("_metadata.file_modification_time").alias("modified_time"),
        F.col("_metadata.file_block_start").alias("split_start"),
        chunk.alias("piece"),
    )


def _decode_file_path() -> Column:
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _path() -> Column:
    return F.regexp_replace(
        _decode_file_path(), r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""
    ).alias("path")
