"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.stores`."""

from cinelake.schemas import (
    AUDIT_COLUMNS,
    RELATED_MOVIE_SLOTS,
    REPLICATED_TABLES,
    TableSpec,
)

RELATED_MOVIE_IDS = "[{}]".format(
    ", ".join(
        f"regexp_extract(also_like_{slot}_url, '/subject/([0-9]+)/', 1)"
        for slot in RELATED_MOVIE_SLOTS
    )
)


def _build_validation_query(spec: TableSpec) -> str:
    text_column, max_length = spec.main_text
    audit_columns = ", ".join(AUDIT_COLUMNS)
    return f"""
    SELECT '{spec.name}' AS table_name, count(*) AS row_count,
           count(*) FILTER (coalesce(movieid, '') = '') AS no_movieid,
           count(*) FILTER (movieid <> '' AND movieid NOT IN (SELECT coalesce(movieid, '') FROM movie_detail))
               AS unknown_movie,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id, {audit_columns}) FROM {spec.name})) AS repeats,
           count(*) FILTER (length({text_column}) > {max_length}) AS too_wide
    FROM {spec.name}
    """


TABLE_SIZES = """
SELECT 'review_store' AS table_name, count(*) AS row_count, count(DISTINCT split_part(row_key, '-', 1)) AS movies
FROM review_store
""" + "\n".join(
    f"UNION ALL SELECT '{spec.name}', count(*), count(DISTINCT movieid) FROM {spec.name}"
    for spec in REPLICATED_TABLES
)

EXPORTED_COMMENTS = "SELECT id, movieid, user_name, user_url, comment, comment_rate, comment_time FROM movie_essay"

VALIDATION = " UNION ALL ".join(map(_build_validation_query, REPLICATED_TABLES))

METADATA_COVERAGE = r"""
WITH bodies AS (
    SELECT split_part(row_key, '-', 1) AS movieid, substr(row_key, length(movieid) + 2) AS reviewid, true AS has_body
    FROM review_store),
described AS (
    SELECT DISTINCT movieid,
           regexp_extract(film_critics_url, '^https://film\.example\.com/review/([0-9]+)/', 1) AS reviewid,
           true AS has_metadata
    FROM film_critics WHERE movieid IS NOT NULL AND reviewid <> '')
SELECT movieid, count(*) FILTER (has_body AND has_metadata) AS matched,
       count(*) FILTER (has_metadata IS NULL) AS body_only, count(*) FILTER (has_body IS NULL) AS metadata_only
FROM bodies FULL JOIN described USING (movieid, reviewid) GROUP BY ALL
"""

UNCATALOGUED_MOVIES = f"""
SELECT movieid, count(*) FILTER (kind = 'comment') AS comments, count(*) FILTER (kind = 'review') AS reviews,
       count(*) FILTER (kind = 'list') AS list_entries, count(*) FILTER (kind = 'link') AS links
FROM (SELECT movieid, 'comment' AS kind FROM movie_essay
      UNION ALL SELECT split_part(row_key, '-', 1), 'review' FROM review_store
      UNION ALL SELECT movieid, 'list' FROM doulist_movie_detail
      UNION ALL SELECT unnest({RELATED_MOVIE_IDS}), 'link' FROM movie_detail)
ANTI JOIN movie_detail USING (movieid) WHERE regexp_full_match(movieid, '[0-9]{{5,}}') GROUP BY ALL
"""
