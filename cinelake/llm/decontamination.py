"""Detect benchmark contamination: documents with exact or fuzzy matches of test items, in full or in part."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.edit_search import Match, PatternIndex
from cinelake.llm.frames import row_key, stage, temp_column_name, sanitize_text
from cinelake.llm.workers import map_text_batches, cache_per_worker
from cinelake.operators.grouping import lookup_join, with_column_evaluated_once
from cinelake.workspace import repartition_small_input

ERROR_PERCENT = 10
MIN_CHARS = 30
EXCERPT_CHARS = 100
SHARD_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_chars: int = MIN_CHARS,
    excerpt_chars: int | None = EXCERPT_CHARS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``leaks`` array (``item_id, whole, distance, start, end`` per matched item) and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and whitespace, and
    finds every item whose edit distance to a passage is within ``error_percent`` of the item's length. To catch long
    quotations, excerpts of ``excerpt_chars`` characters are searched the same way. They overlap enough that every
    verbatim quotation of that length is found, wherever it starts in the item.

    Items and excerpts that are null or shorter than ``min_chars`` characters are not evidence of a leak and never
    match. Each item id is reported once per document, with its best match. Null text is never contaminated. Document
    ids may be null or duplicated.

    Items and excerpts totalling at most ``shard_bytes`` are broadcast, which avoids a shuffle. Larger sets are split
    into shards of about that size, each needing one pass over the corpus. An index uses about 40 times its shard's
    size in memory.
    """
    if not 0 <= error_percent < 50:
        raise ValueError("error_percent must be from 0 to 49")
    patterns = _patterns(benchmark, excerpt_chars, error_percent, min_chars).filter(
        F.length("text") >= min_chars
    )
    num_shards = -(
        -(patterns.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // shard_bytes
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    shard_matches = (
        _search_patterns(patterns.filter(shard_id == n), error_percent, min_chars)
        for n in range(num_shards)
    )
    if num_shards == 1:
        scanned_df = with_column_evaluated_once(
            repartition_small_input(docs), "leaks", F.sort_array(next(shard_matches))
        )
    else:
        hit_dfs = (
            repartition_small_input(docs).select(
                row_key().alias("row"), F.explode(leaks).alias("leak")
            )
            for leaks in shard_matches
        )
        scanned_df = _with_leaks(
            docs, reduce(DataFrame.union, (stage(hits, "leaks") for hits in hit_dfs))
        )
    return scanned_df.withColumns(
        {
            "leaks": _best_match_per_item(F.col("leaks")),
            "contaminated": F.size("leaks") > 0,
        }
    )


def _patterns(
    benchmark: DataFrame, excerpt_chars: int | None, error_percent: int, min_chars: int
) -> DataFrame:
    """Return the distinct ``item_id, partial, text`` patterns to search for.

    The stride between excerpts equals the edit budget, so a quotation misses at most half a budget of characters from
    the nearest excerpt. If little text remains after normalizing punctuation and whitespace, the budget may not cover
    that difference, so an excerpt is generated at every offset.
    """
    items = benchmark.select(
        "item_id", F.lit(False).alias("partial"), sanitize_text().alias("text")
    )
    if not excerpt_chars:
        return items.distinct()
    last_start = F.length("text") - excerpt_chars + 1
    stride = max(1, excerpt_chars * error_percent // 100)
    max_missing_chars = stride // 2

    def needs_excerpt(start: Column) -> Column:
        normalized = F.trim(
            F.regexp_replace(
                F.substring("text", start, excerpt_chars), r"[^\p{L}\p{N}]+", " "
            )
        )
        min_overlap = F.length(normalized) - max_missing_chars - 1
        is_covered = (min_overlap >= min_chars) & (
            min_overlap * error_percent >= 100 * max_missing_chars
        )
        return ((start - 1) % stride == 0) | (start == last_start) | ~is_covered

    starts = F.filter(F.sequence(F.lit(1), last_start), needs_excerpt)
    excerpts = F.transform(
        F.when(last_start > 1, starts),
        lambda start: F.substring("text", start, excerpt_chars),
    )
    return items.union(
        items.select("item_id", F.lit(True), F.explode(excerpts))
    ).distinct()


def _search_patterns(patterns: DataFrame, error_percent: int, min_chars: int) -> Column:
    """Return a column of each document's matches. ``patterns`` is collected to the driver, so it must be bounded."""
    item_ids, partial_flags, texts = patterns.toArrow().to_pydict().values()
    get_index = cache_per_worker(
        patterns.sparkSession,
        _build_named_index,
        list(zip(item_ids, partial_flags)),
        texts,
        error_percent,
        min_chars,
    )

    def search_batch(documents: pa.Array) -> list[list[tuple]]:
        names, index = get_index()
        return [
            [_resolve_match(match, names) for match in matches]
            for matches in index.search(documents.to_pylist())
        ]

    id_type = patterns.schema["item_id"].dataType.simpleString()
    fields = f"item_id {id_type}, partial boolean, distance int, start long, end long"
    return map_text_batches("text", search_batch, f"array<struct<{fields}>>")


def _build_named_index(
    names: list[tuple], *index_args
) -> tuple[list[tuple], PatternIndex]:
    return names, PatternIndex(*index_args)


def _resolve_match(match: Match, names: list[tuple]) -> tuple:
    return *names[match.pattern], match.distance, match.start, match.end


def _with_leaks(docs: DataFrame, hits: DataFrame) -> DataFrame:
    join_key = temp_column_name()
    leaks_col = temp_column_name()
    leaks_df = hits.groupBy(F.col("row").alias(join_key)).agg(
        F.sort_array(F.collect_set("leak")).alias(leaks_col)
    )
    joined_df = lookup_join(
        docs.withColumn(join_key, row_key()), leaks_df, join_key, "left"
    )
    return joined_df.withColumn("leaks", F.coalesce(leaks_col, F.array())).drop(
        join_key, leaks_col
    )


def _best_match_per_item(sorted_leaks: Column) -> Column:
    def is_first_for_item(leak: Column, index: Column) -> Column:
        return (index == 0) | ~leak.item_id.eqNullSafe(
            F.get(sorted_leaks, index - 1).item_id
        )

    def to_output_struct(leak: Column) -> Column:
        match_fields = (leak[name].alias(name) for name in ("distance", "start", "end"))
        return F.struct(
            leak.item_id.alias("item_id"), (~leak.partial).alias("whole"), *match_fields
        )

    return F.transform(F.filter(sorted_leaks, is_first_for_item), to_output_struct)
