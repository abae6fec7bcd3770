"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.review_feed`."""

from cinelake.plans.changes_sql import LOADABLE_CHANGES, decode_changes_sql
from cinelake.plans.keywords_sql import (
    CURRENT_CATALOGUE,
    counts,
    term_occurrences_sql,
    review_texts_sql,
)
from cinelake.plans.reviews_sql import (
    LATEST_REVIEW_DELIVERIES,
    MESSAGE_REVIEWS,
    STORE_AFTER_TOPIC_LOAD,
    URL_PREFIX,
)
from cinelake.schemas import REVIEW_METADATA

FORMATTED_TIMES = """
SELECT msg_partition, msg_offset, strftime(clock, '%Y-%m-%d %H:%M:%S') AS moment, strftime(clock, '%Y-%m-%d') AS day,
       strftime(clock, '%m-%d') AS month_day
FROM (SELECT *, timezone('UTC', msg_time) AS clock FROM review_messages)
"""

LATE_MESSAGES = """
SELECT msg_partition, msg_offset, msg_time,
       max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time,
       (epoch_us(high_time) - epoch_us(msg_time)) / 1e6 AS late_seconds
FROM review_messages QUALIFY late_seconds > 18
"""

WINDOW_COUNTS = f"""
SELECT movieid, to_timestamp(floor(epoch(msg_time) / 18) * 18) AS start_time,
       to_timestamp(floor(epoch(msg_time) / 18) * 18 + 18) AS end_time, count(*) AS reviews
FROM ({MESSAGE_REVIEWS}) GROUP BY ALL
"""

WINDOW_RECORDS = f"""
SELECT movieid || strftime(timezone('UTC', end_time), '%Y-%m-%d %H:%M:%S') AS id, start_time, end_time,
       reviews AS record_count, 'MEDM' AS record_type, movieid AS batch_record_id, end_time AS created_time,
       NULL::TIMESTAMPTZ AS updated_time
FROM ({WINDOW_COUNTS})
"""

RUNNING_TOTALS = f"""
SELECT *, (sum(reviews) OVER (ORDER BY interval_start))::BIGINT AS running_total
FROM (SELECT to_timestamp(floor(epoch(msg_time) / 6) * 6) AS interval_start, count(*) AS reviews
      FROM ({MESSAGE_REVIEWS}) GROUP BY ALL)
"""

REVISIONS = f"""
SELECT row_key, deliveries, versions, first_time, last_time,
       CASE WHEN s.row_key IS NULL THEN 'new' WHEN s.content = d.content THEN 'unchanged' ELSE 'edited' END AS status
FROM ({LATEST_REVIEW_DELIVERIES}) d LEFT JOIN review_store s USING (row_key)
"""

TRENDING_MOVIES = f"""
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY reviews DESC, movieid))::INTEGER AS rank,
       movieid, movie_name, reviews
FROM (SELECT to_timestamp((floor(epoch(msg_time) / 60) - back) * 60) AS window_start, movieid,
             count(DISTINCT reviewid) AS reviews
      FROM ({MESSAGE_REVIEWS}), range(5) minutes(back) GROUP BY ALL)
LEFT JOIN ({CURRENT_CATALOGUE}) USING (movieid) QUALIFY rank <= 10
"""

CRAWL_SESSIONS = f"""
WITH gaps AS (
    SELECT movieid, msg_time,
           epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (PARTITION BY movieid ORDER BY msg_time) AS gap
    FROM ({MESSAGE_REVIEWS})),
numbered AS (
    SELECT *, count(*) FILTER (gap > 120000000) OVER (PARTITION BY movieid ORDER BY msg_time) AS session FROM gaps)
SELECT movieid, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS reviews
FROM numbered GROUP BY movieid, session
"""

METADATA_PAIRS = f"""
SELECT r.msg_partition AS review_partition, r.msg_offset AS review_offset, pos, topic AS change_topic,
       c.msg_partition AS change_partition, c.msg_offset AS change_offset, movieid, reviewid, title, comment_rate,
       length(content)::INTEGER AS content_chars
FROM ({MESSAGE_REVIEWS}) r JOIN ({decode_changes_sql(REVIEW_METADATA, LOADABLE_CHANGES)}) c USING (movieid)
WHERE starts_with(film_critics_url, '{URL_PREFIX}' || reviewid || '/')
  AND abs(epoch_us(r.msg_time) - epoch_us(c.msg_time)) <= 600000000
"""

CURRENT_TERM_COUNTS = counts(review_texts_sql(STORE_AFTER_TOPIC_LOAD))

_FEED_TEXTS = f"SELECT content AS text FROM ({MESSAGE_REVIEWS})"
FEED_TERM_COUNTS = f"SELECT term, count(*) AS tf FROM ({term_occurrences_sql(_FEED_TEXTS)}) GROUP BY ALL"
