"""Group documents whose sets of word shingles are alike, by SuperMinHash, banding, verification and union-find.

No bucket is expanded into pairs:

1. Documents with equal sets become one node.
2. Each member of a band's bucket is compared with the bucket's most central member. That settles a bucket whose other
   members end up in one group, however large it is.
3. In the remaining buckets, members with too many shingles of their own are proven to link with nobody.
4. The rest are compared in tiles of bounded size, which give only links that join two groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import (
    row_key,
    stage,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from cinelake.llm.super_minhash import (
    compute_band_keys,
    choose_band_shape,
    hash_shingles,
    extract_shingles,
    compute_signatures,
)
from cinelake.llm.workers import to_utf8_bytes, map_rows, map_text_batches
from cinelake.operators.graph import find_component_roots
from cinelake.operators.grouping import lookup_join, top_n_per_group
from cinelake.workspace import repartition_small_input

BLOCK_SHINGLES = 250_000

# Each member weighs this many shingles more than it has, which bounds the number of members in a block too.
_MEMBER_WEIGHT = 250
_COLUMN_BATCH_SIZE = 2048
_DIGEST_COLUMNS = ("digest_low", "digest_high")
_EDGE_SCHEMA = "source long, target long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``width``-word shingles are linked if they share ``percent`` of their union.

    Banding overlooks a pair that just reaches this with a chance of at most ``miss``, and closer pairs far less often.
    """

    percent: int = 80
    width: int = 5
    miss: float = 1e-7

    def holds(self, shared, union):
        """The test, on numbers, arrays or columns."""
        return 100 * shared >= self.percent * union

    def links(self, first: bytes, second: bytes) -> bool:
        """The test on the shingles themselves, not on their hashes."""
        ours = extract_shingles(first, self.width)
        theirs = extract_shingles(second, self.width)
        shared = len(ours & theirs)
        return self.holds(shared, len(ours) + len(theirs) - shared)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """For each row only ``doc_id, n_shingles, component_id`` (the least id that links reach) and ``kept``.

    A text without words has no shingles and is linked with nothing. Rows are grouped by their texts, so repeated rows
    get equal results and a repeated id joins no groups. A null id names a group only if all its ids are null.
    """
    groups = _assign_groups(docs, similarity, block_shingles)
    component = F.col("head.doc_id")
    kept = component.eqNullSafe(F.col("doc_id"))
    return groups.select(
        "doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row of each of :func:`near_duplicate_groups`, with the least id; of repeated rows, one too."""
    key = temp_column_name()
    dropped = (
        _assign_groups(docs, similarity, block_shingles)
        .filter("row != head.row")
        .select(F.col("row").alias(key))
    )
    distinct = top_n_per_group(
        docs.select(row_key().alias(key), F.struct("*").alias("doc")), [key], [key], 1
    )
    return distinct.join(dropped, key, "left_anti").select("doc.*")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Each document's ``row`` key, ``doc_id`` and ``n_shingles``, with the id and key of its group's ``head``."""
    bands, slots = choose_band_shape(similarity.percent / 100, similarity.miss)

    def sketch(texts: pa.Array) -> list[tuple]:
        sets = [hash_shingles(text, similarity.width) for text in to_utf8_bytes(texts)]
        keys = compute_band_keys(compute_signatures(sets, bands * slots), bands)
        return [
            (len(hashes), xxhash.xxh3_128_digest(hashes), buckets)
            for hashes, buckets in zip(sets, keys)
        ]

    texts = repartition_small_input(docs.select("doc_id", "text")).withColumn(
        "row", row_key()
    )
    fields = map_text_batches(
        "text", sketch, "n_shingles long, fingerprint binary, buckets array<long>"
    )
    sketches = stage(with_struct_fields(texts, fields).drop("text"), "sketches")
    order = [F.asc_nulls_last("doc_id"), "row"]
    nodes = top_n_per_group(
        sketches.filter("n_shingles > 0"), ["fingerprint"], order, 1
    )
    # These numbers differ from run to run. They are stored before any use, and no result depends on them.
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()), "sets")

    nodes = _with_roots(
        nodes, _find_component_roots(nodes, texts, similarity, block_shingles)
    )
    itself = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "row")
    heads = lookup_join(
        nodes, nodes.groupBy("root").agg(F.min(itself).alias("head")), "root"
    ).select("fingerprint", "head")
    return lookup_join(sketches, heads, "fingerprint", "left").withColumn(
        "head", F.coalesce("head", itself)
    )


def _find_component_roots(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """The ``root`` of each ``node`` that has a link."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    members = lookup_join(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    members = stage(
        members.withColumn("company", F.sum("count").over(Window.partitionBy("node"))),
        "buckets",
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node", "n_shingles")).alias("leader")
    )
    followers = stage(
        lookup_join(members, leaders, "bucket").filter("node != leader.node"),
        "followers",
    )

    wanted = nodes.join(members, "node", "left_semi").select("row", "node")
    contents = lookup_join(texts, wanted, "row").select(
        "node", sanitize_text().cast("binary").alias("content")
    )
    contents = stage(contents.distinct(), "candidates")
    roots = find_component_roots(
        stage(_build_leader_edges(followers, contents, similarity), "links")
    )

    unsettled = stage(
        _filter_multi_group_buckets(
            _with_roots(followers.select("bucket", "node", "n_shingles"), roots)
        ),
        "open",
    )
    if unsettled.isEmpty():
        return roots
    contested = stage(_prune_candidates(unsettled, contents, similarity), "linkable")
    tiles = lookup_join(
        _dealt_into_tiles(contested, block_shingles), contents, "node"
    ).groupBy("bucket", "low", "high")
    bridges = stage(
        tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity), _EDGE_SCHEMA
        ),
        "bridges",
    )
    return roots if bridges.isEmpty() else find_component_roots(bridges.union(roots))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_leader_edges(
    followers: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def confirmed(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        return (
            (node, leader)
            for node, leader, ours, theirs in rows
            if similarity.links(ours, theirs)
        )

    sizes = "n_shingles", "leader.n_shingles"
    pairs = followers.filter(similarity.holds(F.least(*sizes), F.greatest(*sizes)))
    pairs = (
        pairs.select("node", F.col("leader.node").alias("leader"))
        .distinct()
        .join(contents, "node")
    )
    pairs = lookup_join(pairs, contents.toDF("leader", "leader_content"), "leader")
    return map_rows(
        pairs.select("node", "leader", "content", "leader_content"),
        confirmed,
        _EDGE_SCHEMA,
    )


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, each with the ``least_shingles`` of any member there."""
    buckets = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_mixed"),
        F.min("n_shingles").alias("least_shingles"),
    )
    return lookup_join(members, buckets.filter("is_mixed").drop("is_mixed"), "bucket")


def _prune_candidates(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The members that would be similar enough to a partner who had all the shingles that they share with anyone."""

    def hashes(texts: pa.Array) -> list[np.ndarray]:
        return [
            hash_shingles(text, similarity.width).view(np.int64)
            for text in to_utf8_bytes(texts)
        ]

    shingle = F.explode_outer(
        map_text_batches(F.col("content").cast("string"), hashes, "array<long>")
    ).alias("shingle")
    holders = contents.join(members, "node", "left_semi").select("node", shingle)
    holders = holders.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    private = (
        holders.filter("holders = 1").groupBy("node").agg(F.count("*").alias("private"))
    )
    shared = F.col("n_shingles") - F.zeroifnull("private")
    union = F.col("n_shingles") + F.greatest(F.col("least_shingles") - shared, F.lit(0))
    return (
        members.join(private, "node", "left")
        .filter(similarity.holds(shared, union))
        .drop("private")
    )


def _dealt_into_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Send each member to the tiles ``low, high`` in which its block meets a block of its bucket.

    Buckets with a single group are skipped, and those with the same members are done once. In a large bucket, the
    largest group has blocks of its own, which need not meet each other.
    """
    groups = members.groupBy("bucket", "root").agg(
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
        *(
            F.bit_xor(F.xxhash64("node", F.lit(half))).alias(half)
            for half in _DIGEST_COLUMNS
        ),
    )
    is_large = F.sum("weight") > block_shingles
    largest = F.max(F.struct("weight", "root"))["root"]
    core_weight = F.when(is_large, F.max("weight")).otherwise(0)
    shapes = groups.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        *(F.bit_xor(half).alias(half) for half in _DIGEST_COLUMNS),
        F.when(is_large, largest).alias("core"),
        F.ceil(core_weight / block_shingles).alias("core_blocks"),
        F.ceil((F.sum("weight") - core_weight) / block_shingles).alias("rest_blocks"),
    )
    shapes = top_n_per_group(
        shapes.filter("groups > 1"), _DIGEST_COLUMNS, ["bucket"], 1
    )
    in_core = F.col("root") == F.col("core")
    rest = F.col("rest_blocks")
    draw = F.xxhash64("node")
    block = F.when(in_core, rest + F.pmod(draw, "core_blocks")).otherwise(
        F.pmod(draw, rest)
    )
    met = F.explode(
        F.sequence(
            F.lit(0), F.when(in_core, rest).otherwise(rest + F.col("core_blocks")) - 1
        )
    )
    dealt = lookup_join(members, shapes, "bucket").select(
        "bucket", "node", "root", block.alias("block"), met.alias("met")
    )
    tile = F.least("block", "met").alias("low"), F.greatest("block", "met").alias(
        "high"
    )
    return dealt.select("bucket", *tile, "node", "root")


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Links between roots that connect the members of a tile as far as all their links would."""
    texts = tile["content"].to_pylist()
    groups = tile["root"].to_numpy().copy()
    sets = [hash_shingles(text, similarity.width) for text in texts]
    sizes = np.array(list(map(len, sets)))
    shared = _intersection_sizes(sets)
    sources, targets = [], []
    for member, size in enumerate(sizes):
        is_partner = similarity.holds(shared[member], size + sizes - shared[member]) & (
            groups != groups[member]
        )
        for partner in np.flatnonzero(is_partner):
            if groups[partner] != groups[member] and similarity.links(
                texts[member], texts[partner]
            ):
                sources.append(groups[member])
                targets.append(groups[partner])
                groups[groups == groups[partner]] = groups[member]
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """For any two different sets, by multiplying the matrix of who has which of the elements that occur twice."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    counts = np.unique_counts(elements).counts
    owners = owners[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    done = 0
    for first in range(0, len(counts), _COLUMN_BATCH_SIZE):
        part = counts[first : first + _COLUMN_BATCH_SIZE]
        has = np.zeros((len(sets), len(part)), np.float32)
        has[owners[done : done + part.sum()], np.repeat(np.arange(len(part)), part)] = 1
        shared += (has @ has.T).astype(np.int32)
        done += part.sum()
    return shared
