"""DuckDB reference SQL for :mod:`cinelake.plans.audience`, including exact versions of its approximate queries."""

from cinelake.plans.catalogue_sql import STARS, connected_components_sql
from cinelake.plans.keywords_sql import CURRENT_CATALOGUE, split_list_sql

_DATED_COMMENTS = (
    "SELECT * FROM movie_essay WHERE movieid IS NOT NULL AND comment_time IS NOT NULL"
)
_GENRES = f"SELECT movieid, unnest({split_list_sql('genres')}) AS genre FROM ({CURRENT_CATALOGUE})"

COMMENT_DATE_PERCENTILES = f"""
SELECT movieid, percent, min(comment_time) AS reached_date, min(by_then) AS comments_by_then,
       (min(comment_time) - min(first_day))::INTEGER AS days_from_first
FROM (SELECT *, count(*) OVER (movie ORDER BY comment_time) AS by_then, count(*) OVER movie AS total,
             min(comment_time) OVER movie AS first_day
      FROM ({_DATED_COMMENTS}) WINDOW movie AS (PARTITION BY movieid)),
     (SELECT unnest([10, 20, 30, 40, 50, 60, 100]) AS percent)
WHERE 100 * by_then >= percent * total GROUP BY movieid, percent
"""

BURSTS = f"""
WITH days AS (
    SELECT movieid, comment_time AS burst_date, count(*) AS comments, count(DISTINCT user_url) AS accounts,
           count(*) FILTER (comment_rate IN ('1', '5')) / count(*) AS extreme_share
    FROM ({_DATED_COMMENTS}) GROUP BY ALL),
compared AS (
    SELECT movieid, burst_date, comments,
           (SELECT coalesce(sum(comments), 0)::BIGINT FROM days earlier
            WHERE earlier.movieid = days.movieid AND days.burst_date - earlier.burst_date BETWEEN 1 AND 28
           ) AS prior_comments,
           accounts, extreme_share
    FROM days WHERE comments >= 5)
SELECT * FROM compared WHERE 28 * comments > 5 * prior_comments
"""

GENRE_YEAR_SUMMARY = f"""
WITH tagged AS (
    SELECT id, user_url, {STARS} AS stars, genre, year(comment_time)::INTEGER AS comment_year
    FROM ({_DATED_COMMENTS}) JOIN ({_GENRES}) USING (movieid))
SELECT level, genre, comment_year, count(*) AS comments, count(DISTINCT user_url) AS accounts, avg(stars) AS mean_stars
FROM (SELECT 'genre_year' AS level, * FROM tagged
      UNION SELECT 'genre', id, user_url, stars, genre, 0 FROM tagged
      UNION SELECT 'year', id, user_url, stars, '', comment_year FROM tagged
      UNION SELECT 'all', id, user_url, stars, '', 0 FROM tagged)
GROUP BY ALL
"""

RATING_BIAS = f"""
WITH rated AS (
    SELECT user_url, comment_time, site_rate, 2 * {STARS} - site_rate AS gap
    FROM movie_essay e JOIN ({CURRENT_CATALOGUE}) USING (movieid)
    WHERE gap IS NOT NULL AND user_url IS NOT NULL AND site_rate > 0 AND site_rate <= 10
    QUALIFY row_number() OVER (PARTITION BY user_url, movieid ORDER BY e.id DESC) = 1)
SELECT user_url, count(*) AS ratings, round(avg(gap), 9) AS mean_gap, round(avg(abs(gap)), 9) AS mean_abs_gap,
       avg((site_rate < 5)::INTEGER) AS bad_share, max(that_day) AS busiest_day_ratings
FROM (SELECT *, count(comment_time) OVER (PARTITION BY user_url, comment_time) AS that_day FROM rated)
GROUP BY ALL HAVING ratings >= 5
"""

_CO_RATER_EDGES = f"""
WITH votes AS (SELECT * FROM ({_DATED_COMMENTS}) WHERE comment_rate IN ('1', '5'))
SELECT a.user_url AS node, b.user_url AS partner FROM votes a JOIN votes b USING (movieid, comment_time, comment_rate)
WHERE a.user_url <> b.user_url GROUP BY 1, 2 HAVING count(DISTINCT movieid) >= 3
"""

RINGS = f"""
SELECT node AS user_url, component AS ring, component_size AS ring_size, count(*) AS partners
FROM ({connected_components_sql(f"SELECT node FROM ({_CO_RATER_EDGES})", _CO_RATER_EDGES)}) JOIN ({_CO_RATER_EDGES}) USING (node) GROUP BY ALL
"""

EXACT_YEARLY_AUDIENCE = f"""
WITH written AS (
    SELECT movieid, user_url, year(comment_time)::INTEGER AS comment_year,
           min(comment_year) OVER (PARTITION BY movieid, user_url) AS first_year
    FROM ({_DATED_COMMENTS}) WHERE user_url IS NOT NULL)
SELECT movieid, comment_year, count(*) AS comments, count(DISTINCT user_url) AS accounts,
       (sum(count(DISTINCT user_url) FILTER (comment_year = first_year))
        OVER (PARTITION BY movieid ORDER BY comment_year))::BIGINT AS accounts_so_far
FROM written GROUP BY movieid, comment_year
"""

EXACT_GENRE_OVERLAP = f"""
WITH audiences AS (
    SELECT genre, list(DISTINCT user_url) AS accounts FROM movie_essay JOIN ({_GENRES}) USING (movieid)
    WHERE user_url IS NOT NULL GROUP BY ALL)
SELECT a.genre AS genre_a, b.genre AS genre_b, len(list_intersect(a.accounts, b.accounts)) AS shared_accounts,
       len(list_distinct(a.accounts || b.accounts)) AS either_accounts
FROM audiences a JOIN audiences b ON a.genre < b.genre
"""
