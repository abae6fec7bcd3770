"""Point-in-time matching of captured URLs against the blocklists and allowlists in effect at fetch time.

A list entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``), a ``listed_at``
timestamp and a nullable ``expires_at`` timestamp. A pattern is a host, which also matches its subdomains, with an
optional path, which also matches its subpaths. Scheme, user, port, query, fragment and host case are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import let
from cinelake.llm.frames import stage, temp_column_name, sanitize_text
from cinelake.operators.grouping import (
    assign_range_blocks,
    aggregate_preceding,
    lookup_join,
    top_n_per_group,
)

# In ascending priority, used to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_HOST_AND_PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#\\]*@)?(\[[^\]]*\]|[^/?#:\\\s]*)(?::[0-9]*)?([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to ``list_name, pattern, action, valid_from, valid_to`` rows with normalized patterns.

    An entry is valid from ``listed_at``, inclusive, until it expires or is superseded by another for the same list and
    pattern; ``valid_to`` is null if neither happens. Entries missing a host, a timestamp or a known action are dropped,
    duplicates are removed, and a null list name is treated as the empty string.
    """
    valid_entries = entries.select(
        sanitize_text("list_name").alias("list_name"),
        _build_pattern(*_split_url(F.col("pattern"))).alias("pattern"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strength"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp").alias("expires_at"),
    ).filter(
        "strength > 0 AND valid_from IS NOT NULL AND left(pattern, 1) NOT IN ('', '/')"
    )
    precedence = [F.desc("strength"), F.desc_nulls_first("expires_at")]
    changes = top_n_per_group(
        valid_entries, ["list_name", "pattern", "valid_from"], precedence, 1
    )

    keys = ["pattern", "list_name"]
    newest_first = ["age"]
    blocks = assign_range_blocks(
        changes.withColumn("age", -F.unix_micros("valid_from")), keys, newest_first
    )
    with_replaced_at = aggregate_preceding(
        blocks, keys, newest_first, replaced_at=(F.min, F.col("valid_from"))
    )
    action = F.get(F.lit(list(ACTIONS)), F.col("strength").cast("int") - 1).alias(
        "action"
    )
    valid_to = F.least("replaced_at", "expires_at").alias("valid_to")
    intervals = with_replaced_at.select(
        "list_name", "pattern", action, "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the matching ``entry``: a row of :func:`build_validity_intervals`, or null if none matches.

    Entries valid at capture time are ranked by most host labels, then most path segments, then block before allow,
    then list name ascending. A capture without a URL or a timestamp matches nothing. Ids are not used, and duplicate
    captures get the same result.
    """
    intervals = stage(build_validity_intervals(entries), "intervals")
    join_key = temp_column_name()
    keyed = captures.withColumn(
        join_key,
        F.struct(
            F.col(url_col).alias("url"), F.col(time_col).cast("timestamp").alias("time")
        ),
    )

    host_depth, path_depth = (F.size(parts) for parts in _split_url(F.col("pattern")))
    max_depths = intervals.agg(
        F.zeroifnull(F.max(host_depth)), F.zeroifnull(F.max(path_depth))
    ).first()
    probes = keyed.select(
        join_key,
        F.explode(_covering_patterns(F.col(join_key).url, *max_depths)).alias(
            "pattern"
        ),
    )
    probes = lookup_join(
        probes, intervals.select("pattern", "list_name").distinct(), "pattern"
    ).distinct()
    matches = _as_of_join(
        stage(
            probes.withColumn("time", F.col(join_key).time).dropna(subset="time"),
            "probes",
        ),
        intervals,
        join_key,
    )

    precedence = [
        host_depth.desc(),
        path_depth.desc(),
        F.desc("entry.action"),
        "list_name",
    ]
    match_col = temp_column_name()
    best_matches = top_n_per_group(matches, [join_key], precedence, 1).select(
        join_key, F.col("entry").alias(match_col)
    )
    output_cols = {
        "entry": F.col(match_col),
        "blocked": F.col(match_col).action.eqNullSafe("block"),
    }
    return (
        lookup_join(keyed, best_matches, join_key, "left")
        .withColumns(output_cols)
        .drop(join_key, match_col)
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame, probe_key: str) -> DataFrame:
    """Join each probe to the ``entry`` valid at its timestamp for its pattern and list, dropping unmatched probes.

    Both sides are unioned into one sorted timeline and split into evenly sized ranges. This spreads a skewed host
    across many tasks and avoids a cross product of its probes with a long entry history.
    """
    keys = ["pattern", "list_name"]
    order = ["time", "tie"]
    starts = intervals.select(
        *keys, F.col("valid_from").alias("time"), F.struct("*").alias("entry")
    )
    # Interval starts have a null tiebreaker, so they sort before probes with the same timestamp.
    timeline = starts.unionByName(
        probes.withColumn("tie", F.xxhash64(probe_key)), allowMissingColumns=True
    )
    timed_entry = F.when(F.col("entry").isNotNull(), F.struct("time", "entry"))
    filled = aggregate_preceding(
        assign_range_blocks(timeline, keys, order),
        keys,
        order,
        latest=(F.max, timed_entry),
    )
    matches = filled.filter("entry IS NULL AND latest IS NOT NULL").withColumn(
        "entry", F.col("latest.entry")
    )
    return matches.filter("entry.valid_to IS NULL OR time < entry.valid_to")


def _split_url(url: Column) -> tuple[Column, Column]:
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    labels = F.array_remove(F.array_remove(F.split(F.lower(host), "[.]"), ""), "*")
    return labels, F.array_remove(F.split(path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Generate all patterns that match a URL, up to the maximum host and path depths found on any list."""

    def build_patterns(labels: Column, segments: Column) -> Column:
        host_depths = F.sequence(
            F.lit(1), F.greatest(F.least(F.size(labels), F.lit(max_labels)), F.lit(1))
        )
        path_depths = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )
        suffixes = F.transform(
            host_depths, lambda depth: F.slice(labels, -depth, depth)
        )
        prefixes = F.transform(path_depths, lambda depth: F.slice(segments, 1, depth))
        return F.flatten(
            F.transform(
                suffixes,
                lambda host: F.transform(
                    prefixes, lambda path: _build_pattern(host, path)
                ),
            )
        )

    all_labels, all_segments = _split_url(sanitize_text(url))
    return let(
        all_labels,
        lambda labels: let(
            all_segments, lambda segments: build_patterns(labels, segments)
        ),
    )
