import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import near_duplicates, queries, queries_sql
from cinelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cinelake.llm.super_minhash import choose_band_shape, compute_signatures
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    brute_force_duplicate_groups,
    make_documents_df,
    generate_prose,
    shingle_set,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def test_early_termination_matches_minimum_over_full_permutations():
    elements = np.random.default_rng(15).integers(2**64, size=600, dtype=np.uint64)
    singleton_signatures = compute_signatures(np.split(elements, len(elements)), 32)
    assert (np.sort(singleton_signatures >> 32) == np.arange(32)).all()
    sizes = [1, 2, 7, 50, 600]
    set_signatures = compute_signatures([elements[:size] for size in [0, *sizes]], 32)[
        1:
    ]
    assert (
        set_signatures == [singleton_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(16).integers(2**64, size=(2000, 20), dtype=np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :15]), 64)
        == compute_signatures(list(unions[:, 5:]), 64)
    ).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.6 * 0.25 / 64
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_satisfy_false_negative_bound(similarity):
    num_bands, rows_per_band = choose_band_shape(similarity, 1e-7)
    assert (1 - similarity**rows_per_band) ** num_bands <= 1e-7


def test_groups_match_brute_force_around_the_threshold(spark, like_a_cluster):
    rng = random.Random(17)
    texts = [generate_prose(rng, 70) for _ in range(3)]
    for _ in range(220):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(0, 70, 6)] = rng.choice(["x", "X", "É", "é"])
        texts.append(rng.choice(" \t\n").join(words))
    passage = generate_prose(rng, 60)
    boundary_words = generate_prose(rng, 24).split()
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(1, 14))}" for _ in range(60)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
        None,
        "",
        " ",
        "a b",
        "A  b",
        "a b c",
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(85), block_shingles=6000
    )
    group_ids = brute_force_duplicate_groups(texts, 85)
    assert collect_sorted_rows(groups_df) == [
        (i, len(shingle_set(texts[i])), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


def test_large_group_only_compares_members_to_representative(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_dealt_into_tiles", None)
    text_col = F.concat_ws(
        " ",
        F.lit(generate_prose(random.Random(18), 60)),
        F.when(F.col("id") % 2 == 1, F.col("id")),
    )
    groups_df = find_near_duplicate_groups(
        spark.range(5, 8005).select(F.col("id").alias("doc_id"), text_col.alias("text"))
    )
    assert collect_sorted_rows(groups_df.groupBy("component_id", "kept").count()) == [
        (5, False, 7999),
        (5, True, 1),
    ]


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = generate_prose(random.Random(19), 50_000)
    input_rows = [
        (None, long_text),
        (7, f"{long_text} end"),
        (7, f"{long_text} end"),
        (8, long_text),
    ]
    input_rows += [(None, "no id"), (1, None), (2, ""), (2, "b")]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA),
        "row",
        "rank",
        "doc",
        "node",
        "kept",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        (1, None),
        (2, ""),
        (2, "b"),
        (7, f"{long_text} end"),
    ]
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_null_and_duplicate_ids_do_not_merge_groups(spark):
    input_rows = [
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (None, "b"),
        (3, "c"),
        (2, "c"),
        (None, None),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(spark.createDataFrame(input_rows, DOCUMENT_SCHEMA))
    ) == [
        (None, 0, None, True),
        (None, 1, None, True),
        (None, 1, 3, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
        *[(3, 1, 3, True)] * 2,
    ]


def test_source_document_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        data_dir,
        queries_sql.SHINGLE_COMPONENTS,
    )
