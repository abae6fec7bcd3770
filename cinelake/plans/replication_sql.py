"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.replication`."""

from cinelake import schemas
from cinelake.plans.changes_sql import (
    LOADABLE_CHANGES,
    PARSED_MESSAGES,
    PENDING_MESSAGES,
    POSITION_COLUMNS,
    STORED_ROWS,
    decode_changes_sql,
)
from cinelake.schemas import TableSpec

_LOAD_TIMESTAMP = "TIMESTAMP '2024-03-10 02:00:00'"
_COLUMN_OVERRIDES = {
    "created_time": _LOAD_TIMESTAMP,
    "updated_time": "NULL::TIMESTAMP",
    "like_num": "NULL::INTEGER",
}
_NEWEST_FIRST = "topic DESC, msg_partition DESC, msg_offset DESC"
_PENDING_CHANGES = f"SELECT * FROM ({LOADABLE_CHANGES}) SEMI JOIN ({PENDING_MESSAGES}) USING ({POSITION_COLUMNS})"


def _latest_changes_sql(spec: TableSpec, changes_query: str) -> str:
    columns = (
        (
            f"{_COLUMN_OVERRIDES[name]} AS {name}"
            if name in spec.not_copied
            else f'"{name}"'
        )
        for name in spec.columns
    )
    return f"""
    SELECT {", ".join(columns)}, {POSITION_COLUMNS} FROM ({decode_changes_sql(spec, changes_query)}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_NEWEST_FIRST}) = 1
    """


def _upsert_sql(spec: TableSpec, changes_query: str = LOADABLE_CHANGES) -> str:
    return f"""
    WITH winners AS (SELECT * EXCLUDE ({POSITION_COLUMNS}) FROM ({_latest_changes_sql(spec, changes_query)}))
    SELECT * FROM winners UNION ALL SELECT * FROM {spec.name} ANTI JOIN winners USING (id)
    """


def _test_database_table_sql(spec: TableSpec) -> str:
    changes_query = (
        f"SELECT * FROM ({PARSED_MESSAGES}) WHERE db_name = 'test' AND has_row"
    )
    return f"SELECT * EXCLUDE ({POSITION_COLUMNS}) FROM ({_latest_changes_sql(spec, changes_query)})"


MERGED_LISTS = _upsert_sql(schemas.MOVIE_LISTS)
MERGED_LIST_MEMBERS = _upsert_sql(schemas.LIST_MEMBERS)
MERGED_METADATA = _upsert_sql(schemas.REVIEW_METADATA)
MERGED_VIEWING_LOG = _upsert_sql(schemas.VIEWING_LOG)
MERGED_CATALOGUE = _upsert_sql(schemas.CATALOGUE)
MERGED_COMMENTS = _upsert_sql(schemas.COMMENTS)
COMMENTS_AFTER_PENDING = _upsert_sql(schemas.COMMENTS, _PENDING_CHANGES)
LATEST_COMMENT_CHANGES = _latest_changes_sql(schemas.COMMENTS, LOADABLE_CHANGES)
TEST_METRICS = _test_database_table_sql(schemas.INGEST_METRICS)
SMOKE_ROWS = _test_database_table_sql(schemas.SMOKE_TABLE)

REPLICATED_ROWS = f"""
WITH winners AS (
    SELECT table_name, id, field_values[list_position(field_names, 'movieid')] AS movieid, msg_offset
    FROM ({_PENDING_CHANGES}) QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY {_NEWEST_FIRST}) = 1)
SELECT table_name, id, CASE WHEN w.id IS NULL THEN s.movieid ELSE w.movieid END AS movieid,
       CASE WHEN w.id IS NULL THEN s.created_time ELSE {_LOAD_TIMESTAMP} END AS created_time,
       CASE WHEN w.id IS NULL THEN 'kept' WHEN s.id IS NULL THEN 'added' ELSE 'replaced' END AS action, msg_offset
FROM ({STORED_ROWS}) s FULL JOIN winners w USING (table_name, id)
"""

UPDATED_LEDGER = """
WITH reached AS (
    SELECT 'replication' AS group_id, topic || '-' || msg_partition AS ledger_key, max(msg_offset) + 1 AS upcoming
    FROM cdc_messages GROUP BY ALL)
SELECT group_id, ledger_key,
       CASE WHEN upcoming IS NULL
              OR regexp_full_match(next_offset, '[0-9]{1,18}') AND try_cast(next_offset AS BIGINT) > upcoming
            THEN next_offset ELSE upcoming::VARCHAR END AS next_offset
FROM saved_offsets FULL JOIN reached USING (group_id, ledger_key)
"""

MOVIE_RATINGS = f"""
SELECT movieid, count(*) AS comments, count(stars) AS rated, avg(stars) AS mean_stars
FROM (SELECT movieid, list_position(['1', '2', '3', '4', '5'], comment_rate) AS stars FROM ({MERGED_COMMENTS}))
WHERE movieid IS NOT NULL GROUP BY ALL
"""

BACKLOG_BATCHES = f"""
WITH queued AS (
    SELECT {POSITION_COLUMNS}, row_number() OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS place
    FROM ({PENDING_MESSAGES}))
SELECT (1 + (place - 1) // (SELECT greatest(480, (max(place) + 7) // 8) FROM queued))::INTEGER AS batch, topic,
       msg_partition, count(*) AS messages, count(outcome) AS loaded, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS next_offset
FROM queued LEFT JOIN ({LOADABLE_CHANGES}) USING ({POSITION_COLUMNS}) GROUP BY ALL
"""
