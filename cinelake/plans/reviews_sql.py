"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.reviews`."""

URL_PREFIX = "https://film.example.com/review/"
_FRAME_POSITION_COLUMNS = "msg_partition, msg_offset, pos"

# Regexes for valid and truncated UTF-8 sequences in hex. Each truncated sequence becomes one replacement character.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].)"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.)"
_UTF8_VALID_SEQUENCE = f"(?:[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE})+"
_UTF8_ANY_SEQUENCE = f"{_UTF8_VALID_SEQUENCE}|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|.."

TEXT_MESSAGES = f"""
SELECT * REPLACE (CASE WHEN msg_value IS NOT NULL THEN coalesce(array_to_string(
    [CASE WHEN regexp_full_match(bytes, '{_UTF8_VALID_SEQUENCE}') THEN decode(unhex(bytes)) ELSE chr(65533) END
     FOR bytes IN regexp_extract_all(hex(msg_value), '{_UTF8_ANY_SEQUENCE}')], ''), '') END AS msg_value)
FROM review_messages
"""


def _parse_frames_sql(source_query: str, text_column: str) -> str:
    """Build SQL that parses non-blank frames and reports each one's first error, skipping length and movie ID checks."""
    return rf"""
    WITH pieces AS (
        SELECT * EXCLUDE (parts), (generate_subscripts(parts, 1) - 1)::INTEGER AS pos, unnest(parts) AS frame
        FROM (SELECT * EXCLUDE ({text_column}), string_split({text_column}, '---==---') AS parts FROM ({source_query}))),
    located AS (
        SELECT *, strpos(frame, '{URL_PREFIX}') AS url_at, substr(frame, url_at + {len(URL_PREFIX)}) AS rest,
               strpos(rest, ':::') AS separator_at
        FROM pieces WHERE regexp_matches(frame, '[^\x00-\x20]'))
    SELECT *, (length(frame) + len(regexp_extract_all(frame, '[\x{{10000}}-\x{{10FFFF}}]')))::INTEGER AS units,
           left(frame, url_at - 1) AS header, left(rest, separator_at - 2) AS reviewid,
           regexp_replace(substr(rest, separator_at + 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content,
           CASE WHEN url_at = 0 THEN 'no_url' WHEN separator_at = 0 THEN 'no_separator'
                WHEN separator_at < 3 THEN 'no_reviewid' END AS fault
    FROM located
    """


_MESSAGE_FRAMES = f"""
SELECT *, CASE WHEN contains(header, '/reviews/')
               THEN regexp_extract(substr(header, strpos(header, '/reviews/')), '[0-9]{{5,}}') ELSE '' END AS movieid,
       CASE WHEN units <= 90 THEN 'short' WHEN fault IS NOT NULL THEN fault WHEN movieid = '' THEN 'no_movieid'
       END AS reason
FROM ({_parse_frames_sql(TEXT_MESSAGES, "msg_value")})
"""
_FILE_FRAMES = _parse_frames_sql(
    "SELECT * FROM text_files WHERE contains(path, '/reviews/')", "content"
)

PREVIEW = f"SELECT msg_partition, msg_offset, msg_key, msg_value AS value_text FROM ({TEXT_MESSAGES})"
LONG_FRAMES = f"SELECT {_FRAME_POSITION_COLUMNS}, units, frame FROM ({_MESSAGE_FRAMES}) WHERE units > 90"
REJECTED_FRAMES = f"SELECT {_FRAME_POSITION_COLUMNS}, reason, units, frame FROM ({_MESSAGE_FRAMES}) WHERE reason IS NOT NULL"
MESSAGE_REVIEWS = f"SELECT {_FRAME_POSITION_COLUMNS}, msg_time, movieid, reviewid, content FROM ({_MESSAGE_FRAMES}) WHERE reason IS NULL"
REVIEWS_PER_MESSAGE = f"SELECT msg_partition, msg_offset, count(*) AS reviews FROM ({MESSAGE_REVIEWS}) GROUP BY ALL"

FRAME_FIELDS = f"""
SELECT {_FRAME_POSITION_COLUMNS}, movieid, reviewid, content FROM ({_MESSAGE_FRAMES}) WHERE fault IS NULL AND movieid <> ''
"""

FILE_REVIEWS = f"""
SELECT path, pos, regexp_extract(string_split(path, '/')[-1], '[0-9]{{5,}}') AS movieid, reviewid, content
FROM ({_FILE_FRAMES}) WHERE fault IS NULL AND movieid <> ''
"""

PUBLISHED_FRAMES = (
    f"SELECT path AS msg_key, pos, path || frame AS msg_value FROM ({_FILE_FRAMES})"
)

REVERSED_ROW_KEYS = """
SELECT row_key, split_part(row_key, '-', 1) AS movieid,
       CASE WHEN contains(row_key, '-') THEN substr(row_key, strpos(row_key, '-') + 1) END AS reviewid,
       reverse(movieid) || coalesce('-' || reviewid, '') AS spread_key, content
FROM review_store
"""
SPLIT_KEYS = f"SELECT row_key, movieid, reviewid FROM ({REVERSED_ROW_KEYS})"
STORED_BODIES = f"SELECT movieid, content FROM ({REVERSED_ROW_KEYS})"

LATEST_REVIEW_DELIVERIES = f"""
SELECT movieid || '-' || reviewid AS row_key, last(content ORDER BY {_FRAME_POSITION_COLUMNS}) AS content, count(*) AS deliveries,
       count(DISTINCT content) AS versions, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM ({MESSAGE_REVIEWS}) GROUP BY 1
"""
LATEST_REVIEW_CONTENT = f"SELECT row_key, content FROM ({LATEST_REVIEW_DELIVERIES})"

STORE_AFTER_TOPIC_LOAD = f"""
WITH latest AS (SELECT row_key, content, deliveries FROM ({LATEST_REVIEW_DELIVERIES}))
SELECT * FROM latest UNION ALL SELECT *, 0 FROM review_store ANTI JOIN latest USING (row_key)
"""

STORE_AFTER_FILE_LOAD = f"""
WITH latest AS (
    SELECT movieid || '-' || reviewid AS row_key, r.content, path AS source_path
    FROM ({FILE_REVIEWS}) r JOIN text_files USING (path)
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY modified_time DESC, path DESC, pos DESC) = 1)
SELECT * FROM latest UNION ALL SELECT *, NULL FROM review_store ANTI JOIN latest USING (row_key)
"""
