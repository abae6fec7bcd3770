"""Exact set-overlap join: find the items that have several groups in common.

Each item has a fixed-size bitmap of its groups. Two members of a small group become a candidate pair only if their
bitmaps allow for enough common groups (Sandes et al., "Bitmap filter", 2020).

A group with more than ``crowd_size`` members is a large group (``is_crowd``). Each item stores its large groups in a
short signature, and intersecting two signatures gives the large groups a pair shares. Pairs that co-occur only in large
groups are never fully expanded into rows:

- Items with identical signatures form an equivalence class and are interchangeable, so only a few representatives
  are compared.
- A pair that shares ``n`` subjects shares one that is not among the ``n - 1`` largest of either item, so those are
  not searched (prefix filtering; Chaudhuri et al., 2006).
- The remaining members of a large group are split into blocks, and each pair of blocks is aggregated within a task.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators import crowd_tiles
from cinelake.operators.grouping import (
    explode_both_directions,
    lookup_join,
    filter_not_null,
    top_n_per_group,
)
from cinelake.workspace import materialize, repartition_small_input

cloudpickle.register_pickle_by_value(crowd_tiles)

# Maximum number of large groups per signature. Any overflow is searched like small groups, to keep signatures short.
SIGNATURE_LENGTH = 32
BLOCK_ITEMS = 1024

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]


@dataclass(frozen=True)
class Overlaps:
    """Result of an overlap search.

    ``pairs`` holds ``item, other, shared, in_crowds`` in both directions for every qualifying pair that co-occurs
    outside the signatures. Both counts are numbers of subjects.

    ``peers`` is None if there are no large groups. Otherwise it holds each large-group member's ``item, signature``,
    its equivalence class's representative (``leader``) and size (``crew``), and a one-based rank (``place``) for the
    few lowest item IDs in each class.
    """

    pairs: DataFrame
    peers: DataFrame | None


def find_overlaps(
    memberships: DataFrame, least: int, num_representatives: int, crowd_size: int
) -> Overlaps:
    """Find the pairs of items that co-occur in groups of at least ``least`` distinct subjects.

    ``memberships`` has distinct rows of ``item`` and ``subject``. Any additional columns split a subject into groups.
    """
    has_subgroups = len(memberships.columns) > 2
    members = _with_bitmaps(_encode_groups(memberships, crowd_size), least)
    large_group_members = members.filter("is_crowd")
    if large_group_members.isEmpty():
        peers = None
        candidates = _join_candidate_pairs(members, members, least).filter(
            F.col("a.item") < F.col("b.item")
        )
        matches = candidates.select(
            "a.item",
            F.col("b.item").alias("other"),
            F.lit(0).alias("in_crowds"),
            "a.subject",
        )
    else:
        peers = materialize(
            _build_signatures(large_group_members, num_representatives), "peers"
        )
        members_with_signatures = lookup_join(
            members, peers.select("item", "signature"), "item", "left"
        )
        matches = _find_small_group_matches(
            materialize(members_with_signatures, "members"), least
        )

    non_signature_count = (
        F.count_distinct("subject") if has_subgroups else F.count("subject")
    )
    pair_counts = matches.groupBy("item", "other", "in_crowds").agg(
        (F.col("in_crowds") + non_signature_count).alias("shared")
    )
    pairs = pair_counts.filter(F.col("shared") >= least).select(
        explode_both_directions("item", "other"), "shared", "in_crowds"
    )
    return Overlaps(pairs, peers)


def find_co_listed_movies(
    members: DataFrame, count: int = 10, least: int = 2, crowd_size: int = 500
) -> DataFrame:
    """For each movie, return the ``count`` movies sharing the most user-made lists with it, and their Jaccard index."""
    memberships = (
        filter_not_null(members, "movieid", "doulist_url")
        .select("movieid", "doulist_url")
        .distinct()
    )
    memberships = materialize(memberships.toDF("item", "subject"), "memberships")
    # Ties between equivalent movies are broken by lowest ID. Keep one extra to account for the movie itself.
    overlaps = find_overlaps(memberships, least, count + 1, crowd_size)
    top_pairs = top_n_per_group(
        overlaps.pairs.drop("in_crowds"), ["item"], [F.desc("shared"), "other"], count
    )
    if overlaps.peers is not None:
        candidates = top_pairs.drop("rank").unionByName(
            _top_overlaps_in_large_groups(overlaps.peers, count + 1, least)
        )
        candidates = candidates.groupBy("item", "other").agg(
            F.max("shared").alias("shared")
        )
        top_pairs = top_n_per_group(
            candidates, ["item"], [F.desc("shared"), "other"], count
        )
    list_counts = memberships.groupBy("item").count()
    pairs_with_counts = lookup_join(
        top_pairs.join(list_counts.toDF("item", "own"), "item"),
        list_counts.toDF("other", "others"),
        "other",
    )
    return pairs_with_counts.select(
        F.col("item").alias("movieid"),
        "rank",
        F.col("other").alias("other_movieid"),
        F.col("shared").alias("shared_lists"),
        (F.col("shared") / (F.col("own") + F.col("others") - F.col("shared"))).alias(
            "jaccard"
        ),
    )


def build_overlap_edges(
    memberships: DataFrame, least: int, crowd_size: int
) -> DataFrame:
    """Build a compact ``item, other, partners`` edge list for all pairs with at least ``least`` common subjects.

    The edges have the same connected components as the full set of pairs, and an item's ``partners`` sum to its degree.
    """
    overlaps = find_overlaps(memberships, least, 1, crowd_size)
    direct_edges = overlaps.pairs.filter(F.col("in_crowds") < least).select(
        "item", "other", F.lit(1).alias("partners")
    )
    if overlaps.peers is None:
        return direct_edges
    representatives = _explode_prefix_groups(
        overlaps.peers.filter("place = 1"), F.lit(least)
    )
    counts = _join_blocks(
        representatives,
        representatives,
        lambda tile: crowd_tiles.count_neighbours(tile, least),
        "partners",
    )
    counts = materialize(
        counts.groupBy("leader", "other").agg(F.sum("partners").alias("partners")),
        "crews",
    )
    # A class with any neighbours also matches itself, so subtract 1 to exclude each member's self-match.
    degrees = counts.groupBy("leader").agg((F.sum("partners") - 1).alias("partners"))
    member_edges = lookup_join(overlaps.peers, degrees, "leader").select(
        "item", "leader", "partners"
    )
    return direct_edges.union(member_edges).union(
        counts.select("leader", "other", F.lit(0))
    )


def _top_overlaps_in_large_groups(
    peers: DataFrame, count: int, least: int
) -> DataFrame:
    """Find each item's top ``count`` matches by shared large groups, then drop self-matches.

    A first pass over one block per large group gives a lower bound on the top-N cutoff, which prunes the full search.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        return crowd_tiles.find_top_neighbours(tile, count, least)

    def find_top_matches(probes: DataFrame, all_blocks: bool) -> DataFrame:
        matches = _join_blocks(probes, members, search_tile, "shared", all_blocks)
        # Unlike distinct(), filtering on dense_rank drops all but the top rows before the shuffle.
        rank = F.dense_rank().over(
            Window.partitionBy("leader").orderBy(F.desc("shared"), "other")
        )
        return materialize(
            matches.withColumn("rank", rank).filter(F.col("rank") <= count).distinct(),
            "partners",
        )

    members = _explode_prefix_groups(filter_not_null(peers, "place"), F.lit(least))
    representatives = peers.filter("place = 1")
    lower_bounds = find_top_matches(
        _explode_prefix_groups(representatives, F.lit(least)), all_blocks=False
    ).filter(F.col("rank") == count)
    pruned_probes = _explode_prefix_groups(
        representatives.join(lower_bounds, "leader", "left"),
        F.coalesce("shared", F.lit(least)),
    )
    neighbours = lookup_join(
        peers, find_top_matches(pruned_probes, all_blocks=True), "leader"
    )
    return neighbours.filter("item != other").select("item", "other", "shared")


def _explode_prefix_groups(peers: DataFrame, least: Column) -> DataFrame:
    """Emit a row for each ``group`` whose subject could have the lowest weight among ``least`` common subjects."""
    entries = peers.select(
        "item", "crew", "signature", least.alias("least"), F.inline("signature")
    )
    is_in_prefix = F.array_position(
        F.array_distinct("signature.subject"), F.col("subject")
    ) >= F.col("least")
    signature_cols = F.col("signature.group").alias("groups"), F.col(
        "signature.subject"
    ).alias("subjects")
    return entries.filter(is_in_prefix).select("group", "item", "crew", *signature_cols)


def _join_blocks(
    probes: DataFrame,
    members: DataFrame,
    tile_fn: Callable[[pa.Table], pa.Table],
    measure: str,
    all_blocks: bool = True,
) -> DataFrame:
    """Within each group, pair each probe block with every member block (or just one) and apply ``tile_fn``."""
    combined = probes.withColumn("is_probe", F.lit(True)).union(
        members.withColumn("is_probe", F.lit(False))
    )
    is_probe = F.col("is_probe")
    num_probe_blocks, num_member_blocks = (
        F.ceil(F.count_if(side) / BLOCK_ITEMS) for side in (is_probe, ~is_probe)
    )
    grid_shapes = combined.groupBy("group").agg(
        (num_probe_blocks if all_blocks else num_member_blocks).alias("rows"),
        num_member_blocks.alias("columns"),
    )
    block_id = F.pmod(
        F.xxhash64("item"), F.when(is_probe, F.col("rows")).otherwise(F.col("columns"))
    )
    opposite_block_ids = F.sequence(
        F.lit(0), F.when(is_probe, F.col("columns")).otherwise(F.col("rows")) - 1
    )
    replicated = lookup_join(
        combined, grid_shapes.filter("rows > 0"), "group"
    ).withColumn("met", F.explode(opposite_block_ids) if all_blocks else block_id)
    tile_id = F.when(is_probe, F.array(block_id, "met")).otherwise(
        F.array("met", block_id)
    )
    tiles = replicated.select(*combined.columns, tile_id.alias("tile")).groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(tile_fn, f"leader string, other string, {measure} bigint")


def _encode_groups(memberships: DataFrame, crowd_size: int) -> DataFrame:
    """Encode groups and subjects as numeric IDs, weight each subject by size, and drop single-member groups."""
    keyed_memberships = memberships.select(
        "item", F.struct(*memberships.drop("item").columns).alias("name")
    )
    groups = (
        keyed_memberships.groupBy("name")
        .count()
        .filter("count > 1")
        .withColumn("group", F.monotonically_increasing_id())
    )
    subject_window = Window.partitionBy("name.subject")
    group_lookup = materialize(groups, "groups").select(
        "name",
        "group",
        F.min("group").over(subject_window).alias("subject"),
        F.sum("count").over(subject_window).alias("weight"),
        (F.col("count") > crowd_size).alias("is_crowd"),
        F.ceil(F.col("count") / BLOCK_ITEMS).alias("salts"),
    )
    return materialize(
        lookup_join(keyed_memberships, group_lookup, "name").drop("name"), "members"
    )


def _with_bitmaps(members: DataFrame, least: int) -> DataFrame:
    """Add each item's group bitmap and ``hidden``, the number of its groups lost to hash collisions."""
    bit = F.pmod(F.hash("group"), 64 * len(_BITMAP_COLUMNS))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)
    members_with_masks = members.withColumns(
        {"word": F.shiftright(bit, 6), "mask": mask}
    )
    word_aggs = [
        F.expr(f"bit_or(IF(word = {i}, mask, 0)) AS {name}")
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    bitmaps = (
        members_with_masks.groupBy("item")
        .agg(F.count("*").alias("groups"), *word_aggs)
        .filter(F.col("groups") >= least)
    )
    collisions = F.col("groups") - F.expr(
        " + ".join(f"bit_count({name})" for name in _BITMAP_COLUMNS)
    )
    return materialize(
        lookup_join(
            members, bitmaps.withColumn("hidden", collisions).drop("groups"), "item"
        ),
        "members",
    )


def _join_candidate_pairs(left: DataFrame, right: DataFrame, least: int) -> DataFrame:
    """Join members ``a`` and ``b`` of the same group, keeping pairs that may have ``least`` groups in common."""
    common_bits = F.expr(
        " + ".join(f"bit_count(a.{name} & b.{name})" for name in _BITMAP_COLUMNS)
    )
    replicated = repartition_small_input(left).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted = right.withColumn("salt", F.pmod(F.xxhash64("item"), "salts"))
    joined = replicated.alias("a").join(salted.alias("b"), ["group", "salt"])
    return joined.filter(common_bits + F.least("a.hidden", "b.hidden") >= least)


def _build_signatures(
    large_group_members: DataFrame, num_representatives: int
) -> DataFrame:
    """Return each item's signature (by descending weight), equivalence class and, for representatives, rank."""
    sort_cols = ["weight", "subject", "group"]
    top_groups = top_n_per_group(
        large_group_members,
        ["item"],
        [F.desc(name) for name in sort_cols],
        SIGNATURE_LENGTH,
    )
    signatures = top_groups.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols)), asc=False).alias("signature")
    )
    signatures = materialize(signatures, "signatures")
    ranks = top_n_per_group(
        signatures, ["signature"], ["item"], num_representatives
    ).select("item", F.col("rank").alias("place"))
    classes = signatures.groupBy("signature").agg(
        F.min("item").alias("leader"), F.count("*").alias("crew")
    )
    return lookup_join(signatures, classes, "signature").join(ranks, "item", "left")


def _find_small_group_matches(members: DataFrame, least: int) -> DataFrame:
    """Return one row per co-occurrence of two items, with a null subject if their signatures already count it."""
    is_in_signature = F.coalesce(
        F.array_contains("signature.group", F.col("group")), F.lit(False)
    )
    item, other = F.col("a.item"), F.col("b.item")
    common_subjects = F.coalesce(
        F.array_distinct(F.array_intersect("a.signature", "b.signature")["subject"]),
        F.array(),
    )

    def find_matches(
        left_filter: Column, right_filter: Column, pair_filter: Column
    ) -> DataFrame:
        candidates = _join_candidate_pairs(
            members.filter(left_filter), members.filter(right_filter), least
        ).filter(pair_filter)
        return candidates.select(
            F.least(item, other).alias("item"),
            F.greatest(item, other).alias("other"),
            F.size(common_subjects).alias("in_crowds"),
            F.when(
                ~F.array_contains(common_subjects, F.col("a.subject")),
                F.col("a.subject"),
            ).alias("subject"),
        )

    overflow_matches = find_matches(
        ~is_in_signature & F.col("is_crowd"), is_in_signature, item != other
    )
    return find_matches(~is_in_signature, ~is_in_signature, item < other).unionByName(
        overflow_matches
    )
