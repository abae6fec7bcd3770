import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm import queries
from cinelake.llm.bin_completion import (
    best_fit_decreasing,
    bin_count,
    bin_count_lower_bound,
    plan_bins,
)
from cinelake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    read_source_texts,
    load_reference_encoder,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import to_pandas, collect_sorted_rows


def compute_min_bins(lengths, capacity):
    """Return the optimal bin count by dynamic programming over subsets, breaking ties by the smallest last-bin load."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        prev_states = (
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in prev_states
            )
        )
    return best[-1][0]


def count_planned_chunks(plan):
    counts = Counter()
    for pattern, num_bins in plan:
        counts.update(
            {length: num_bins * count for length, count in Counter(pattern).items()}
        )
    return counts


def assert_gapless(packed_pdf, capacity):
    assert packed_pdf.sequence_id.notna().all()
    for _, chunks in packed_pdf.sort_values("offset").groupby("sequence_id"):
        *offsets, total = accumulate(chunks.length, initial=0)
        assert chunks.offset.tolist() == offsets and total <= capacity


def test_small_plans_are_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(8), 0
    for _ in range(250):
        lengths = [
            rng.randint(4, rng.choice([12, 12, 24])) for _ in range(rng.randint(6, 11))
        ]
        histogram = Counter(lengths)
        plan, best_fit_plan = plan_bins(histogram, 24), best_fit_decreasing(
            histogram, 24
        )
        assert (
            count_planned_chunks(plan)
            == count_planned_chunks(best_fit_plan)
            == histogram
        )
        assert max(sum(pattern) for pattern, _ in plan + best_fit_plan) <= 24
        assert (
            bin_count_lower_bound(histogram, 24)
            <= bin_count(plan)
            == compute_min_bins(lengths, 24)
        )
        num_improved += bin_count(plan) < bin_count(best_fit_plan)
    assert num_improved >= 5


def test_planning_cost_is_independent_of_chunk_counts():
    histogram = dict.fromkeys([51, 27, 26], 6 * 10**10) | {23: 12 * 10**10}
    plan = plan_bins(histogram, 100)
    assert (bin_count(best_fit_decreasing(histogram, 100)), bin_count(plan)) == (
        11 * 10**10,
        9 * 10**10,
    )
    assert count_planned_chunks(plan) == histogram and plan_bins({}, 100) == []


def test_packing_round_trips_documents_with_edge_case_rows(spark):
    rng = random.Random(9)
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    input_rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (2, ""),
        (3, "a" + " a" * 14),
        (4, "a" + " a" * 15),
    ]
    input_rows += [
        (doc_id, generate_prose(rng, rng.randrange(9))) for doc_id in range(5, 60)
    ] + [(60, generate_prose(rng, 3000) + "<|endoftext|>")]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA), "ids", "length"
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, queries.PACKING_TOKENIZER, 16, end_id=2), 16
    )
    assert_gapless(to_pandas(packed_df), 16)

    actual, expected = Counter(), Counter()
    for sequence in assemble_sequences(packed_df).collect():
        token_chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"),
            [chunk.offset for chunk in sequence.pieces[1:]],
        )
        actual.update(
            (chunk.doc_id, chunk.piece, *token_ids.tolist())
            for chunk, token_ids in zip(sequence.pieces, token_chunks)
        )
    for doc_id, text in input_rows:
        token_ids = np.array([*encode(text or ""), 2])
        token_chunks = np.split(
            token_ids, range((len(token_ids) - 1) % 16 + 1, len(token_ids), 16)
        )
        expected.update(
            (doc_id, chunk_index, *chunk.tolist())
            for chunk_index, chunk in enumerate(token_chunks)
        )
    assert actual == expected
    assert pack_pieces(
        tokenize_and_split(docs_df.limit(0), queries.PACKING_TOKENIZER, 16, end_id=2),
        16,
    ).isEmpty()


def test_chunk_placement_is_independent_of_partitioning_and_extra_columns(
    spark, like_a_cluster
):
    rng = random.Random(10)
    lengths = [rng.choice([7, rng.randint(1, 29)]) for _ in range(900)] + [0, 31, None]
    chunks_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    ).withColumn("piece", F.lit(0))
    baseline_df = pack_pieces(chunks_df, 30)
    placement_cols = ["doc_id", "sequence_id", "offset"]
    repartitioned_df = pack_pieces(
        add_conflicting_columns(
            chunks_df.repartition(5), "offset", "salt", "rank", "row", "count"
        ),
        30,
    )
    assert collect_sorted_rows(baseline_df, *placement_cols) == collect_sorted_rows(
        repartitioned_df, *placement_cols
    )
    assert collect_sorted_rows(baseline_df.where("sequence_id IS NULL"), "length") == [
        (None,),
        (0,),
        (31,),
    ]
    assert_gapless(to_pandas(baseline_df.dropna()), 30)
    assert_columns_preserved(repartitioned_df, "salt", "rank", "row", "count")


def test_source_documents_are_packed_losslessly_and_near_optimally(spark, data_dir):
    packed_pdf = to_pandas(queries.packed_sequences(spark, data_dir))
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 2], "<u4")
        for doc_id, text in read_source_texts(data_dir).items()
    }
    assert packed_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (packed_pdf[packed_pdf.piece > 0].length == 1024).all()
    for chunk in packed_pdf.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    assert_gapless(packed_pdf, 1024)
    assert (
        packed_pdf.sequence_id.nunique()
        <= 1.002 * bin_count_lower_bound(Counter(packed_pdf.length), 1024) + 1
    )
