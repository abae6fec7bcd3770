"""Remove every passage that occurs more than once in a corpus, using a distributed suffix array.

1. Select a representative suffix for each window (see :mod:`cinelake.llm.suffix_sorting`). A suffix with a unique
   prefix hash (``lead``) cannot be part of a repeat, so context bytes are fetched only for the others.
2. Handle skew by lengthening prefixes that are too frequent for one bucket, up to a full window.
3. Range-partition the suffixes by their leading bytes using sampled bounds; sort each bucket with multikey quicksort.
4. Compare windows across bucket boundaries. Only groups of identical full windows can span a boundary.

Hashes are used only for routing. Every repeat is verified against the actual bytes, and there are no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import SPANS_SCHEMA, slice_between_spans, let, merge_spans
from cinelake.llm.frames import row_key, stage, temp_column_name, sanitize_text
from cinelake.llm.suffix_sorting import (
    WORD_BYTES,
    choose_suffixes,
    deduplicate_contexts,
    refine_suffixes,
    find_repeated_windows,
)
from cinelake.llm.workers import map_rows
from cinelake.operators.grouping import lookup_join, top_n_per_group
from cinelake.workspace import repartition_small_input

REPEAT_BYTES = 400
SUFFIXES_PER_BUCKET = 8192

_SUFFIX_SCHEMA = "row binary, start int, end int, behind int, lead long"
_STRIDE_RATIO = 18
_MAX_STRIDE = 4096
_MIN_HOT_PREFIX_COUNT = 512


def remove_repeated_passages(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``removed`` (the merged ``start, end`` spans), ``kept_bytes`` (the remaining bytes) and ``kept_text``, in which
    partially removed characters become U+FFFD. All occurrences are removed, including overlapping ones, and matches
    never cross documents. Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. A task sorts up to about ``2 * bucket_suffixes`` suffixes at a time.
    """
    if length < WORD_BYTES:
        raise ValueError(f"a repeat must be at least {WORD_BYTES} bytes long")
    data = sanitize_text().cast("binary")
    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        row_key().alias("row"), data.alias("data")
    )
    join_key = temp_column_name()
    spans_col = temp_column_name()
    repeats = _find_repeated_spans(texts, length, bucket_suffixes).groupBy(
        F.col("row").alias(join_key)
    )
    repeats = repeats.agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias(spans_col)
    )

    joined = lookup_join(
        docs.withColumn(join_key, row_key()), repeats, join_key, "left"
    )
    joined = joined.withColumn(
        "removed", F.coalesce(spans_col, F.array().cast(SPANS_SCHEMA))
    ).drop(join_key, spans_col)
    segments = slice_between_spans(data, F.col("removed")).cast("array<string>")
    kept_text = F.array_join(
        F.transform(segments, lambda segment: F.make_valid_utf8(segment)), ""
    )
    return joined.withColumns(
        {
            "kept_bytes": F.array_join(segments, "").cast("binary"),
            "kept_text": kept_text,
        }
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Return ``row, start, end`` spans that together cover exactly the repeated windows."""
    stride = min(length * 3 // 4, length - WORD_BYTES + 1, _MAX_STRIDE)
    suffixes = stage(_select_initial_suffixes(texts, length, stride), "suffixes")
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = min(
        bucket_suffixes, max(suffixes.count() // n_partitions, _MIN_HOT_PREFIX_COUNT)
    )
    candidates = stage(
        _with_contexts(stage(_filter_shared_prefixes(suffixes), "shared"), texts),
        "candidates",
    )

    known_repeats = [suffixes.filter("lead IS NULL")]
    to_sort = []
    while (
        stride > 1
        and not (skewed := candidates.filter(F.col("count") > skew_threshold)).isEmpty()
    ):
        to_sort.append(
            candidates.filter(F.col("count") <= skew_threshold).withColumn(
                "tie", F.lit(None)
            )
        )
        stride = -(-stride // _STRIDE_RATIO)
        suffixes = stage(_refine_skewed_suffixes(skewed, length, stride), "suffixes")
        known_repeats.append(suffixes.filter("lead IS NULL"))
        candidates = stage(_filter_shared_prefixes(suffixes), "candidates")
    # Identical full windows may be split across buckets, so salt them with a tie-breaker.
    to_sort.append(
        candidates.withColumn(
            "tie", F.when(F.lit(stride == 1), F.xxhash64("row", "start"))
        )
    )

    spans = stage(
        _find_repeats_by_sorting(
            reduce(DataFrame.unionByName, to_sort), length, bucket_suffixes
        ),
        "repeats",
    )
    edges = spans.filter("edge IS NOT NULL")
    cross_bucket_repeats = lookup_join(
        edges, edges.groupBy("edge").count().filter("count > 1"), "edge", "left_semi"
    )
    repeat_dfs = [*known_repeats, spans.filter("edge IS NULL"), cross_bucket_repeats]
    return reduce(
        DataFrame.union, (df.select("row", "start", "end") for df in repeat_dfs)
    )


def _select_initial_suffixes(texts: DataFrame, length: int, stride: int) -> DataFrame:
    def extract_suffix_metadata(rows: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple]:
        suffixes = chain.from_iterable(
            choose_suffixes(row, data, length, stride) for row, data in rows
        )
        return (
            suffix[:-1]
            for suffix in deduplicate_contexts(suffixes, length - stride + 1)
        )

    return map_rows(texts, extract_suffix_metadata, _SUFFIX_SCHEMA)


def _refine_skewed_suffixes(skewed: DataFrame, length: int, stride: int) -> DataFrame:
    def refine(rows: Iterator[tuple]) -> Iterator[tuple]:
        return deduplicate_contexts(
            refine_suffixes(rows, length, stride), length - stride + 1
        )

    return map_rows(
        skewed.select("row", "start", "behind", "context"),
        refine,
        f"{_SUFFIX_SCHEMA}, context binary",
    )


def _filter_shared_prefixes(suffixes: DataFrame) -> DataFrame:
    """Keep suffixes whose prefix hash occurs more than once, and add its frequency as ``count``."""
    suffixes = suffixes.filter("lead IS NOT NULL")
    return lookup_join(
        suffixes, suffixes.groupBy("lead").count().filter("count > 1"), "lead"
    )


def _with_contexts(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    def with_context(suffix: Column, data: Column) -> Column:
        return suffix.withField(
            "context", F.substring(data, suffix.start + 1, suffix.end - suffix.start)
        )

    enriched = let(
        F.col("data"),
        lambda data: F.transform("suffixes", lambda suffix: with_context(suffix, data)),
    )
    grouped = suffixes.groupBy("row").agg(
        F.collect_set(F.struct(*suffixes.drop("row").columns)).alias("suffixes")
    )
    # Two copies of a duplicated row are enough to mark all of it as repeated.
    return (
        top_n_per_group(texts, ["row"], ["row"], 2)
        .join(grouped, "row")
        .select("row", F.inline(enriched))
    )


def _find_repeats_by_sorting(
    suffixes: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Find repeats within each bucket, and emit the bytes of full windows at bucket boundaries as ``edge``."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        bucket: list[tuple] = []
        for _, key_group in groupby(rows, itemgetter(0, 1)):
            bucket += key_group
            if len(bucket) >= bucket_suffixes:
                yield from _find_bucket_repeats(bucket, length)
                bucket = []
        if bucket:
            yield from _find_bucket_repeats(bucket, length)

    sort_keys = "first_word", "lead", "tie"
    keyed = suffixes.withColumn(
        "first_word", F.substring("context", F.col("behind") + 1, WORD_BYTES)
    )
    partitioned = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    rows = partitioned.select("lead", "tie", "row", "start", "behind", "context")
    return map_rows(
        rows, process_partition, "row binary, start int, end int, edge binary"
    )


def _find_bucket_repeats(bucket: list[tuple], length: int) -> Iterator[tuple]:
    hashes, salts, rows, starts, suffix_offsets, contexts = zip(*bucket)
    for i, start, end in find_repeated_windows(
        contexts, np.array(suffix_offsets), length
    ):
        yield rows[i], starts[i] + start, starts[i] + end, None
    edge_indices = (
        i
        for i, h in enumerate(hashes)
        if salts[i] is not None and h in (hashes[0], hashes[-1])
    )
    for window, i in {contexts[i]: i for i in edge_indices}.items():
        yield rows[i], starts[i], starts[i] + length, window
