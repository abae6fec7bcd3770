"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.changes`."""

from cinelake.schemas import (
    CATALOGUE,
    COMMENTS,
    REPLICATED_TABLES,
    REVIEW_METADATA,
    TableSpec,
)

POSITION_COLUMNS = "topic, msg_partition, msg_offset"
_TABLE_NAMES = ", ".join(f"'{spec.name}'" for spec in REPLICATED_TABLES)


def _parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def _field_sql(column: str) -> str:
    return f"field_values[list_position(field_names, '{column.replace('_', '')}')]"


def _typed_field_sql(column: str, data_type: str) -> str:
    expr = _field_sql(column)
    return {
        "string": expr,
        "double": f"try_cast({expr} AS DOUBLE)",
        "int": _parse_integer_sql(expr, "INTEGER"),
        "bigint": _parse_integer_sql(expr),
        "date": f"DATE '1970-01-01' + {_parse_integer_sql(expr, 'INTEGER')}",
        "timestamp_ntz": f"timezone('Asia/Shanghai', timezone('UTC', epoch_ms({_parse_integer_sql(expr)})))",
    }[data_type]


def decode_changes_sql(spec: TableSpec, changes: str) -> str:
    """Build a query that decodes one table's rows from the parsed ``changes`` into typed columns."""
    columns = ", ".join(
        f'{_typed_field_sql(name, data_type)} AS "{name}"'
        for name, data_type in spec.payload_columns.items()
    )
    return f"SELECT {POSITION_COLUMNS}, msg_time, {columns} FROM ({changes}) WHERE table_name = '{spec.name}'"


STORED_ROWS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, id, movieid, created_time FROM {spec.name}"
    for spec in REPLICATED_TABLES
)

PARSED_MESSAGES = """
WITH parsed AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body FROM cdc_messages),
named AS (
    SELECT *, CASE WHEN json_type(body, '$.schema.name') = 'VARCHAR'
                   THEN string_split(body ->> '$.schema.name', '.') END AS parts
    FROM parsed),
unwrapped AS (
    SELECT *, CASE WHEN parts[-1] = 'Envelope' THEN body -> '$.payload.after' ELSE body -> '$.payload' END AS new_row
    FROM named)
SELECT *, parts[-3] AS db_name, CASE WHEN len(parts) >= 3 THEN parts[-2] END AS table_name,
       coalesce(json_type(new_row) = 'OBJECT', false) AS has_row,
       [replace(lower(name), '_', '') FOR name IN json_keys(new_row)] AS field_names,
       json_extract_string(new_row, '$.*') AS field_values
FROM unwrapped
"""

_ROUTED_MESSAGES = f"""
SELECT *, CASE WHEN outcome = 'load' THEN {_parse_integer_sql(_field_sql("id"))} END AS id
FROM (SELECT DISTINCT ON ({POSITION_COLUMNS}) *,
        CASE WHEN msg_value IS NULL THEN 'tombstone'
             WHEN table_name IS NULL THEN 'malformed'
             WHEN db_name <> 'films' OR table_name IN ('trick_url', 'steaming_record') THEN 'filtered'
             WHEN table_name NOT IN ({_TABLE_NAMES}) THEN 'unknown_table'
             WHEN NOT has_row THEN 'no_row'
             WHEN {_parse_integer_sql(_field_sql("id"))} IS NULL THEN 'bad_key'
             ELSE 'load' END AS outcome
      FROM ({PARSED_MESSAGES}))
"""
LOADABLE_CHANGES = f"SELECT * FROM ({_ROUTED_MESSAGES}) WHERE outcome = 'load'"

SUBSCRIBED_MESSAGES = f"""
SELECT * FROM cdc_messages WHERE topic IN (SELECT 'src-db1.films.' || unnest([{_TABLE_NAMES}]))
"""

PENDING_MESSAGES = """
SELECT DISTINCT m.* FROM cdc_messages m
LEFT JOIN (SELECT * FROM saved_offsets
           WHERE group_id = 'replication' AND regexp_full_match(next_offset, '[0-9]{1,18}')) s
       ON s.ledger_key = m.topic || '-' || m.msg_partition
WHERE s.next_offset IS NULL OR m.msg_offset >= try_cast(s.next_offset AS BIGINT)
"""

NON_TOMBSTONE_MESSAGES = "SELECT * FROM cdc_messages WHERE msg_value IS NOT NULL"

RAW_PAYLOADS = f"""
SELECT {POSITION_COLUMNS}, db_name, table_name,
       CASE WHEN json_type(body, '$.payload') = 'OBJECT' THEN body ->> '$.payload' END AS payload_json
FROM ({PARSED_MESSAGES}) WHERE table_name IS NOT NULL
"""

CAPTURED_MESSAGES = f"""
SELECT {POSITION_COLUMNS}, db_name, table_name FROM ({PARSED_MESSAGES})
WHERE db_name = 'films' AND table_name NOT IN ('trick_url', 'steaming_record')
"""

ROUTES = f"SELECT {POSITION_COLUMNS}, db_name, table_name, outcome, id FROM ({_ROUTED_MESSAGES})"

UNWRAPPED_EVENTS = f"""
SELECT DISTINCT {POSITION_COLUMNS}, body ->> '$.payload.source.db' AS db_name, body ->> '$.payload.source.table' AS table_name,
       body ->> '$.payload.op' AS op,
       timezone('UTC', epoch_ms({_parse_integer_sql("(body ->> '$.payload.ts_ms')")})) AS event_time,
       new_row ->> '$.id' AS row_id, new_row::VARCHAR AS row_json
FROM ({PARSED_MESSAGES}) WHERE len(parts) > 1 AND parts[-1] = 'Envelope' AND has_row
"""

DECODED_METADATA = f"SELECT * EXCLUDE (msg_time) FROM ({decode_changes_sql(REVIEW_METADATA, LOADABLE_CHANGES)})"

COMMENT_DAYS = f"""
SELECT {POSITION_COLUMNS}, {_typed_field_sql("comment_time", "int")} AS days, {_typed_field_sql("comment_time", "date")} AS comment_time
FROM ({LOADABLE_CHANGES}) JOIN (SELECT {POSITION_COLUMNS} FROM cdc_messages) USING ({POSITION_COLUMNS}) WHERE table_name = '{COMMENTS.name}'
"""

LOCAL_TIMES = f"SELECT {POSITION_COLUMNS}, msg_time, timezone('Asia/Shanghai', msg_time) AS local_time FROM cdc_messages"

COMPACTED_LOG = f"""
WITH live AS (SELECT DISTINCT {POSITION_COLUMNS}, msg_key, msg_value FROM cdc_messages WHERE msg_value IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY topic, msg_key) AS versions FROM live WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY msg_partition DESC, msg_offset DESC) = 1
UNION ALL SELECT *, 1 FROM live WHERE msg_key IS NULL
"""

_LEDGER_ENTRIES = """
SELECT group_id, ledger_key,
       CASE WHEN sound THEN regexp_replace(ledger_key, '-[0-9]+$', '') END AS topic,
       CASE WHEN sound THEN string_split(ledger_key, '-')[-1]::INTEGER END AS msg_partition,
       CASE WHEN sound THEN next_offset::BIGINT END AS next_offset
FROM (SELECT *, regexp_matches(ledger_key, '-[0-9]{1,9}$') AND regexp_full_match(next_offset, '[0-9]{1,18}') AS sound
      FROM saved_offsets)
"""

RESUME_OFFSETS = f"""
SELECT group_id, ledger_key, topic, msg_partition, next_offset,
       min(msg_offset) FILTER (msg_offset >= next_offset) AS resume_offset
FROM ({_LEDGER_ENTRIES}) LEFT JOIN cdc_messages USING (topic, msg_partition) GROUP BY ALL
"""

CONSUMER_LAG = f"""
SELECT group_id, ledger_key, topic, msg_partition,
       CASE WHEN topic IS NULL THEN 'malformed' WHEN last_offset IS NULL THEN 'unknown_partition'
            WHEN next_offset > last_offset + 1 THEN 'out_of_range' WHEN waiting > 0 THEN 'behind'
            ELSE 'current' END AS status,
       CASE WHEN topic IS NOT NULL THEN waiting END AS pending, oldest_pending
FROM (SELECT group_id, ledger_key, topic, msg_partition, next_offset, max(msg_offset) AS last_offset,
             count(DISTINCT msg_offset) FILTER (msg_offset >= next_offset) AS waiting,
             min(msg_time) FILTER (msg_offset >= next_offset) AS oldest_pending
      FROM ({_LEDGER_ENTRIES}) LEFT JOIN cdc_messages USING (topic, msg_partition) GROUP BY ALL)
"""

LOST_ROWS = f"""
SELECT table_name, id, count(*) AS changes, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM ({LOADABLE_CHANGES}) ANTI JOIN ({PENDING_MESSAGES}) USING ({POSITION_COLUMNS}) ANTI JOIN ({STORED_ROWS}) USING (table_name, id)
GROUP BY ALL
"""

UNAPPLIED_DELETES = f"""
WITH keyed AS (
    SELECT *, CASE WHEN json_valid(msg_key) THEN msg_key::JSON ->> '$.payload.id' END AS id_text
    FROM ({SUBSCRIBED_MESSAGES})),
last AS (
    SELECT string_split(topic, '.')[-1] AS table_name, {_parse_integer_sql("id_text")} AS id, msg_value, msg_time FROM keyed
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY msg_partition DESC, msg_offset DESC) = 1)
SELECT table_name, id, movieid, msg_time AS deleted_time
FROM last JOIN ({STORED_ROWS}) USING (table_name, id) WHERE msg_value IS NULL
"""

_DECLARED_FIELDS = ", ".join(
    f"('{spec.name}', {[name.replace('_', '') for name in spec.columns]})"
    for spec in REPLICATED_TABLES
)
SCHEMA_DRIFT = f"""
WITH names AS (
    SELECT table_name, msg_time, field_names, declared, unnest(list_distinct(field_names || declared)) AS field_name
    FROM ({LOADABLE_CHANGES}) JOIN (VALUES {_DECLARED_FIELDS}) specs(table_name, declared) USING (table_name))
SELECT table_name, field_name, CASE WHEN list_contains(declared, field_name) THEN 'missing' ELSE 'unknown' END AS drift,
       count(*) AS messages, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM names WHERE list_contains(declared, field_name) <> list_contains(field_names, field_name) GROUP BY ALL
"""

RATING_HISTORY = f"""
WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR site_rate IS DISTINCT FROM lag(site_rate) OVER w AS starts
    FROM ({decode_changes_sql(CATALOGUE, LOADABLE_CHANGES)}) WINDOW w AS (PARTITION BY id ORDER BY {POSITION_COLUMNS})),
numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY {POSITION_COLUMNS}))::INTEGER AS version FROM marked),
counted AS (SELECT *, count(*) OVER (PARTITION BY id, version) AS changes FROM numbered)
SELECT id, version, movieid, site_rate, msg_time AS valid_from,
       lead(msg_time) OVER (PARTITION BY id ORDER BY version) AS valid_to, changes
FROM counted WHERE starts
"""

TABLE_COUNTS = f"""
SELECT to_timestamp(floor(epoch(msg_time) / 6) * 6) AS interval_start, db_name, table_name, count(*) AS changes
FROM ({PARSED_MESSAGES}) WHERE table_name IS NOT NULL GROUP BY ALL
"""
