"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.catalogue`."""

from cinelake.plans.keywords_sql import (
    COMMENT_KEYWORDS,
    CURRENT_CATALOGUE,
    split_list_sql,
)
from cinelake.plans.stores_sql import RELATED_MOVIE_IDS

STARS = "list_position(['1', '2', '3', '4', '5'], comment_rate)"
_VALID_SITE_RATING = "CASE WHEN site_rate > 0 AND site_rate <= 10 THEN site_rate END"
_RELEASE_YEAR = "try_cast(regexp_extract(release_date, '^[0-9]{4}') AS INTEGER)"
_WATCHED = (
    "SELECT movieid FROM movie_base_info WHERE isviewed = '1' AND movieid IS NOT NULL"
)


def connected_components_sql(nodes: str, edges: str) -> str:
    """Build a query for ``node, component, component_size`` using minimum-label propagation."""
    return f"""
    WITH RECURSIVE given(source, target) AS ({edges}),
    edges AS MATERIALIZED (FROM given UNION SELECT target, source FROM given),
    reached(node, label) AS (
        SELECT node, node FROM ({nodes}) nodes(node)
        UNION SELECT target, label FROM reached JOIN edges ON source = node WHERE label < target)
    SELECT node, min(label) AS component, count(*) OVER (PARTITION BY min(label)) AS component_size
    FROM reached GROUP BY node
    """


MOVIE_PROFILES = f"""
SELECT movieid, site_rate, {_RELEASE_YEAR} AS release_year, {split_list_sql("director")} AS directors,
       coalesce(comments, 0) AS comments, comment_stars, coalesce(reviews, 0) AS reviews, review_stars,
       coalesce(useful_votes, 0)::BIGINT AS useful_votes, coalesce(lists, 0) AS lists,
       coalesce(keywords, []) AS keywords
FROM ({CURRENT_CATALOGUE})
LEFT JOIN (SELECT movieid, count(*) AS comments, avg({STARS}) AS comment_stars FROM movie_essay GROUP BY ALL)
    USING (movieid)
LEFT JOIN (SELECT movieid, count(*) AS reviews, avg(comment_rate) FILTER (comment_rate BETWEEN 1 AND 5) AS review_stars,
                  sum(useful_num) AS useful_votes
           FROM film_critics GROUP BY ALL) USING (movieid)
LEFT JOIN (SELECT movieid, count(DISTINCT doulist_url) AS lists FROM doulist_movie_detail GROUP BY ALL) USING (movieid)
LEFT JOIN (SELECT movieid, list(term ORDER BY rank) AS keywords FROM ({COMMENT_KEYWORDS}) WHERE rank <= 10 GROUP BY ALL)
    USING (movieid)
"""

_MEMBERS = """
SELECT DISTINCT doulist_url, movieid FROM doulist_movie_detail WHERE doulist_url IS NOT NULL AND movieid IS NOT NULL
"""

LIST_STATISTICS = f"""
SELECT doulist_url, doulist_name, movie_num AS claimed_movies, count(movieid) AS movies, count(rate) AS rated_movies,
       avg(rate) AS mean_rate, count(*) FILTER (movieid IN ({_WATCHED})) AS watched_movies
FROM (SELECT doulist_url FROM doulist UNION SELECT doulist_url FROM doulist_movie_detail)
LEFT JOIN (SELECT doulist_url, doulist_name, movie_num FROM doulist
           QUALIFY row_number() OVER (PARTITION BY doulist_url ORDER BY id DESC) = 1) USING (doulist_url)
LEFT JOIN ({_MEMBERS}) USING (doulist_url)
LEFT JOIN (SELECT movieid, {_VALID_SITE_RATING} AS rate FROM ({CURRENT_CATALOGUE})) USING (movieid)
WHERE doulist_url IS NOT NULL GROUP BY 1, 2, 3
"""

LIST_CO_OCCURRENCE = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY movieid) AS lists FROM ({_MEMBERS})),
pairs AS (
    SELECT a.movieid, b.movieid AS other_movieid, a.lists + b.lists AS lists, count(*) AS shared_lists
    FROM members a JOIN members b ON a.doulist_url = b.doulist_url AND a.movieid <> b.movieid
    GROUP BY ALL HAVING shared_lists >= 2)
SELECT movieid, (row_number() OVER (PARTITION BY movieid ORDER BY shared_lists DESC, other_movieid))::INTEGER AS rank,
       other_movieid, shared_lists, shared_lists / (lists - shared_lists) AS jaccard
FROM pairs QUALIFY rank <= 10
"""

WATCHED_PEOPLE = f"""
WITH seen AS (SELECT *, {_VALID_SITE_RATING} AS rate FROM ({CURRENT_CATALOGUE}) WHERE movieid IN ({_WATCHED})),
credits AS (
    SELECT 'director' AS role, unnest({split_list_sql("director")}) AS person, movieid, rate FROM seen
    UNION ALL SELECT 'writer', unnest({split_list_sql("writers")}), movieid, rate FROM seen
    UNION ALL SELECT 'actor', unnest({split_list_sql("stars")}), movieid, rate FROM seen)
SELECT role, person, count(*) AS movies, (rank() OVER (PARTITION BY role ORDER BY count(*) DESC))::INTEGER AS rank,
       first(movieid ORDER BY rate DESC, movieid) FILTER (rate IS NOT NULL) AS best_movieid
FROM credits GROUP BY role, person
"""

YEARLY_RANKINGS = f"""
SELECT release_year, chart,
       (row_number() OVER (PARTITION BY release_year, chart
                           ORDER BY CASE chart WHEN 'best' THEN -site_rate ELSE site_rate END, rate_num DESC, movieid)
       )::INTEGER AS rank,
       movieid, movie_name, site_rate, movieid IN ({_WATCHED}) AS watched
FROM (SELECT *, {_RELEASE_YEAR} AS release_year,
             CASE WHEN {_VALID_SITE_RATING} >= 8 THEN 'best' WHEN {_VALID_SITE_RATING} < 5 THEN 'worst' END AS chart
      FROM ({CURRENT_CATALOGUE}) WHERE rate_num >= 100)
WHERE release_year IS NOT NULL AND chart IS NOT NULL QUALIFY rank <= 10
"""

MOVIES = f"SELECT movieid FROM ({CURRENT_CATALOGUE})"

RELATED_LINKS = f"""
SELECT DISTINCT * FROM (SELECT movieid AS source, unnest({RELATED_MOVIE_IDS}) AS target FROM ({CURRENT_CATALOGUE}))
WHERE target <> source AND target <> '' AND target IN ({MOVIES})
"""

MOVIE_COMPONENTS = f"SELECT node AS movieid, component, component_size FROM ({connected_components_sql(MOVIES, RELATED_LINKS)})"

FAVOURITE_DISTANCES = f"""
WITH RECURSIVE links AS MATERIALIZED ({RELATED_LINKS}),
reached(movieid, hops, nearest_favourite) USING KEY (movieid) AS (
    SELECT DISTINCT movieid, 0, movieid FROM movie_base_info
    WHERE isviewed = '1' AND personal_rate IN (4, 5) AND movieid IN ({MOVIES})
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_favourite) FROM reached JOIN links ON source = movieid
    WHERE target NOT IN (SELECT movieid FROM recurring.reached) GROUP BY target)
SELECT * FROM ({MOVIES}) LEFT JOIN reached USING (movieid)
"""
