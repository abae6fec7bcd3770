"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

A single bin-packing plan covers the whole corpus, so partitioning wastes no capacity. The plan is built from the
histogram of piece lengths, which has at most ``capacity`` rows. Each piece is then assigned a slot by its rank among
pieces of the same length. Pieces that fill an entire sequence are not shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.bin_completion import SEARCH_STEPS, PackingPlan, bin_count, plan_bins
from cinelake.llm.frames import stage, sanitize_text
from cinelake.llm.pretokens import ID_BYTES
from cinelake.llm.token_counts import broadcast_token_lookup
from cinelake.llm.workers import to_utf8_bytes, batch_texts
from cinelake.workspace import repartition_small_input

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns only ``doc_id, piece, start, length, ids``, with token ids as little-endian 32-bit integers. A null or empty
    text yields one piece containing ``end_id``. Each row is a separate document, even if its id is null or duplicated.
    """
    get_lookup = broadcast_token_lookup(docs, tokenizer, with_ids=True)
    end_token_bytes = end_id.to_bytes(ID_BYTES, "little")
    column_types = {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }

    def generate_pieces(texts: pa.Array) -> Iterator[tuple]:
        for row_index, ids in enumerate(get_lookup().encode(to_utf8_bytes(texts))):
            ids += end_token_bytes
            for piece_index, stop in enumerate(
                reversed(range(len(ids) // ID_BYTES, 0, -capacity))
            ):
                start = max(stop - capacity, 0)
                yield row_index, piece_index, start, stop - start, ids[
                    start * ID_BYTES : stop * ID_BYTES
                ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for batch_slice in batch_texts(batch["text"]):
                row_indices, *columns = zip(
                    *generate_pieces(batch["text"][batch_slice])
                )
                arrays = map(pa.array, columns, column_types.values())
                yield pa.record_batch(
                    [batch["doc_id"][batch_slice].take(list(row_indices)), *arrays],
                    names=["doc_id", *column_types],
                )

    texts = repartition_small_input(docs.select("doc_id", "text")).withColumn(
        "text", sanitize_text()
    )
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, search_steps: int = SEARCH_STEPS
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset``, contiguous from 0, to rows with a ``doc_id``, ``piece`` and ``length``.

    Every row gets its own slot, including duplicates, and which pieces share a sequence does not depend on
    partitioning. Rows whose length is null or outside 1 to ``capacity`` get a null ``sequence_id`` and ``offset``.
    ``search_steps`` limits the search for a plan that improves on best-fit packing.
    """
    indexed_pieces = pieces.select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("number"),
    )
    staged_pieces = stage(indexed_pieces, "pieces")
    short_pieces = staged_pieces.filter(~F.col("length").eqNullSafe(capacity))
    # Lengths may be heavily skewed. With sqrt(n) salts for n pieces, no window partition grows much past sqrt(n) rows.
    salt = F.pmod(
        F.xxhash64("row.doc_id", "row.piece"),
        F.lit(math.isqrt(staged_pieces.count()) + 1),
    ).alias("salt")
    salted_counts = stage(short_pieces.groupBy("length", salt).count(), "lengths")
    histogram = (
        salted_counts.filter(F.col("length").between(1, capacity))
        .groupBy("length")
        .agg(F.sum("count"))
    )
    plan = plan_bins(dict(histogram.collect()), capacity, search_steps)
    # Safe to broadcast: a plan has at most two packing patterns per length and one per search step, at any corpus size.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_placement_table(plan))
    ).withColumnRenamed("length", "holds")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy(
                "row.doc_id", "row.piece", "number"
            )
        )
        - 1
    )
    ranked = (
        short_pieces.withColumn("salt", salt)
        .join(
            salted_counts.select("length", "salt", rank_offset.alias("before")),
            ["length", "salt"],
            "left",
        )
        .withColumn("rank", F.col("before") + local_rank)
    )
    packed_short_pieces = _with_placement(
        ranked.join(
            placements,
            F.expr("length = holds AND rank >= first_rank AND rank < end_rank"),
            "left",
        ),
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )
    packed_full_pieces = _with_placement(
        staged_pieces.filter(F.col("length") == capacity),
        F.col("number") + bin_count(plan),
        F.lit(0),
    )
    return packed_short_pieces.union(packed_full_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length`` and ``pieces`` (``offset, doc_id, piece``)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.array_join(F.col("parts.ids").cast("array<string>"), "")
            .cast("binary")
            .alias("ids"),
            "length",
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _with_placement(df: DataFrame, sequence_id: Column, offset: Column) -> DataFrame:
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return df.select(row.alias("row")).select("row.*")


def _build_placement_table(plan: PackingPlan) -> pa.Table:
    """Build a lookup table from piece rank ranges to sequences and offsets, with one row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], pa.int64())
            for index, name in enumerate(_PLACEMENT_COLUMNS)
        }
    )
