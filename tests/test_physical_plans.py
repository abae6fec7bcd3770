"""Check that scans prune columns and push down filters, and that expensive work runs once and outside Python."""

import re

import pytest

from cinelake.plans import audience, changes, gc_logs, keywords, reviews
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        reviews.parse_reviews,
        reviews.scan_review_files,
        gc_logs.job_gc_log_scan,
        keywords.tokenize,
    ],
    ids=lambda query: query.__name__,
)
def test_parsing_avoids_python_udfs_and_hash_shuffles(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_each_cdc_message_is_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(changes.decode_payload(spark, data_dir)).count(
            "from_json(StructField(values"
        )
        == 1
    )


def test_each_text_is_tokenized_once(spark, data_dir):
    assert (
        get_physical_plan(keywords.term_counts(spark, data_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_keyword_extraction_does_not_shuffle_text_columns(
    spark, data_dir, like_a_cluster, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = get_physical_plan(
        keywords.union_keyword_scopes(spark, data_dir), "formatted"
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert shuffle_inputs and not any(
        re.search("text#|terms#|content#", columns) for columns in shuffle_inputs
    )


def test_comment_report_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = get_physical_plan(audience.comment_date_percentiles(spark, data_dir))
    assert "ReadSchema: struct<movieid:string,comment_time:date>" in plan
    assert "PushedFilters: [IsNotNull(movieid), IsNotNull(comment_time)]" in plan
