"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.keywords`."""

from collections.abc import Callable

from cinelake.plans.replication_sql import COMMENTS_AFTER_PENDING
from cinelake.plans.reviews_sql import STORE_AFTER_TOPIC_LOAD

_STOP_WORDS = "SELECT word AS term FROM word_lists WHERE list_name = 'stop'"
# Pad runs of Han characters with spaces to separate them from adjacent letters and digits.
_SCRIPT_RUNS = r"""regexp_extract_all(
    regexp_replace(lower(coalesce(text, '')), '(\p{Han}+)', ' \1 ', 'g'), '\p{Han}+|[\p{L}\p{Nd}]+')"""
_IS_HAN = r"regexp_matches(run, '^\p{Han}')"

CURRENT_CATALOGUE = """
SELECT * FROM movie_detail WHERE movieid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY id DESC) = 1
"""


def split_list_sql(expr: str) -> str:
    """Build an expression that splits a ``/``-separated string into distinct, non-empty entries, preserving order."""
    trimmed = f"[trim(entry, ' ') FOR entry IN string_split(coalesce({expr}, ''), '/')]"
    return f"list_filter({trimmed}, lambda name, place: name <> '' AND list_position({trimmed}, name) = place)"


def review_texts_sql(store: str = "FROM review_store") -> str:
    """Build a query that selects ``text_id, movieid, text`` from a review store."""
    return f"SELECT row_key AS text_id, split_part(row_key, '-', 1) AS movieid, content AS text FROM ({store})"


def _comment_texts_sql(comments: str = "FROM movie_essay") -> str:
    return f"SELECT id AS text_id, movieid, comment AS text FROM ({comments}) WHERE movieid IS NOT NULL"


def _tokenize_bigrams_sql(texts: str) -> str:
    run_terms = f"CASE WHEN {_IS_HAN} THEN [substr(run, i, 2) FOR i IN range(1, length(run))] ELSE [run] END"
    return f"SELECT * EXCLUDE (text), flatten([{run_terms} FOR run IN {_SCRIPT_RUNS} IF length(run) > 1]) AS terms FROM ({texts})"


def _tokenize_dictionary_sql(texts: str) -> str:
    return f"""
    WITH RECURSIVE texts AS ({texts}),
    dictionary AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'dictionary' AND word <> ''),
    runs AS (
        SELECT text_id, generate_subscripts(parts, 1) AS run_id, unnest(parts) AS run
        FROM (SELECT text_id, {_SCRIPT_RUNS} AS parts FROM texts)),
    places AS (SELECT *, unnest(range(1, length(run) + 1)) AS place FROM runs WHERE {_IS_HAN}),
    pieces AS (
        SELECT text_id, run_id, place, substr(run, place, size) AS word
        FROM places, (SELECT length(word) AS size FROM dictionary UNION SELECT 1)),
    longest AS MATERIALIZED (
        SELECT text_id, run_id, place, max(word) AS term FROM pieces
        WHERE length(word) = 1 OR word IN (FROM dictionary) GROUP BY ALL),
    walk AS (
        SELECT * FROM longest WHERE place = 1
        UNION ALL
        SELECT l.* FROM walk w JOIN longest l
        ON l.text_id = w.text_id AND l.run_id = w.run_id AND l.place = w.place + length(w.term)),
    found AS (
        SELECT text_id, list(term ORDER BY run_id, place) AS terms
        FROM (FROM walk UNION ALL SELECT text_id, run_id, 1, run FROM runs WHERE NOT {_IS_HAN})
        WHERE length(term) > 1 GROUP BY ALL)
    SELECT texts.* EXCLUDE (text), coalesce(terms, []) AS terms FROM texts LEFT JOIN found USING (text_id)
    """


def term_occurrences_sql(
    texts: str, tokenizer: Callable[[str], str] = _tokenize_bigrams_sql
) -> str:
    """Build a query that returns one row per term occurrence, excluding stop words."""
    terms = f"SELECT * EXCLUDE (terms), unnest(terms) AS term FROM ({tokenizer(texts)})"
    return f"FROM ({terms}) ANTI JOIN ({_STOP_WORDS}) USING (term)"


def counts(texts: str, tokenizer: Callable[[str], str] = _tokenize_bigrams_sql) -> str:
    """Build a query that computes term frequencies per movie."""
    return f"SELECT movieid, term, count(*) AS tf FROM ({term_occurrences_sql(texts, tokenizer)}) GROUP BY ALL"


def _tfidf_sql(term_counts: str) -> str:
    return f"""
    SELECT movieid, term, tf, count(*) OVER (PARTITION BY term) AS df,
           round(tf * (ln((count(DISTINCT movieid) OVER () + 1) / (df + 1)) + 1), 6) AS score
    FROM ({term_counts})
    """


def _top_terms_sql(term_counts: str, columns: str = "term, score") -> str:
    return f"""
    SELECT movieid, (row_number() OVER (PARTITION BY movieid ORDER BY score DESC, term))::INTEGER AS rank, {columns}
    FROM ({_tfidf_sql(term_counts)}) QUALIFY rank <= 20
    """


def _scope_counts_sql(
    reviews: str, comments: str, tokenizer: Callable[[str], str] = _tokenize_bigrams_sql
) -> str:
    return f"""
    WITH sides AS MATERIALIZED (
        SELECT 'review' AS scope, * FROM ({counts(reviews, tokenizer)})
        UNION ALL SELECT 'comment', * FROM ({counts(comments, tokenizer)}))
    FROM sides UNION ALL
    SELECT 'join', movieid, term, sum(tf)::BIGINT FROM sides
    WHERE movieid IN (SELECT movieid FROM ({reviews}) INTERSECT SELECT movieid FROM ({comments})) GROUP BY ALL
    """


def _scope_keywords_sql(scope_counts: str) -> str:
    scope_queries = {
        scope: f"FROM counted WHERE scope = '{scope}'"
        for scope in ("review", "comment", "join")
    }
    ranked = " UNION ALL ".join(
        f"SELECT '{scope}' AS scope, * FROM ({_top_terms_sql(query)})"
        for scope, query in scope_queries.items()
    )
    return f"WITH counted AS MATERIALIZED ({scope_counts}) {ranked}"


def _format_keywords_sql(keywords: str) -> str:
    return f"""
    SELECT movieid, '[' || string_agg(printf('%s/%.6f', term, score), ', ' ORDER BY rank) || ']' AS keywords,
           count(*)::INTEGER AS entries
    FROM ({keywords}) GROUP BY ALL
    """


COMMENT_TERMS = _tokenize_bigrams_sql("SELECT id, comment AS text FROM movie_essay")
REVIEW_WORDS = f"SELECT text_id AS row_key, terms FROM ({_tokenize_dictionary_sql(review_texts_sql())})"
COMMENT_SCORES = _tfidf_sql(counts(_comment_texts_sql()))
COMMENT_KEYWORDS = _top_terms_sql(counts(_comment_texts_sql()))
REVIEW_KEYWORDS = _top_terms_sql(counts(review_texts_sql()))
FORMATTED_KEYWORDS = _format_keywords_sql(REVIEW_KEYWORDS)
SCOPE_COUNTS = _scope_counts_sql(review_texts_sql(), _comment_texts_sql())
MOVIE_KEYWORDS = _scope_keywords_sql(SCOPE_COUNTS)
DICTIONARY_KEYWORDS = _scope_keywords_sql(
    _scope_counts_sql(
        review_texts_sql(), _comment_texts_sql(), _tokenize_dictionary_sql
    )
)
KEYWORDS_AFTER_FEEDS = _scope_keywords_sql(
    _scope_counts_sql(
        review_texts_sql(STORE_AFTER_TOPIC_LOAD),
        _comment_texts_sql(COMMENTS_AFTER_PENDING),
    )
)

FORMATTED_KEYWORDS_BY_SCOPE = f"""
SELECT 'review' AS scope, * FROM ({FORMATTED_KEYWORDS}) UNION ALL SELECT 'comment', * FROM ({_format_keywords_sql(COMMENT_KEYWORDS)})
"""

TERMS_WITHOUT_STOP_WORDS = f"""
FROM (SELECT text_id AS row_key, (generate_subscripts(terms, 1) - 1)::INTEGER AS pos, unnest(terms) AS term
      FROM ({_tokenize_bigrams_sql(review_texts_sql())}))
ANTI JOIN ({_STOP_WORDS}) USING (term)
"""

REVIEW_TERM_COUNTS = f"""
SELECT movieid, term, count(*) AS tf, count(DISTINCT text_id) AS reviews FROM ({term_occurrences_sql(review_texts_sql())})
WHERE term NOT IN ('amp', 'br', 'null') GROUP BY ALL
"""

_TITLES = "SELECT movieid, title AS text FROM film_critics WHERE movieid IS NOT NULL"
TITLE_WEIGHTED_KEYWORDS = _top_terms_sql(
    counts(
        f"{_TITLES} UNION ALL {_TITLES} UNION ALL SELECT movieid, text FROM ({review_texts_sql()})"
    ),
    "term, tf, score",
)

_MONTHLY_TEXTS = """
SELECT movieid, date_trunc('month', comment_time)::DATE AS month_start, comment AS text FROM movie_essay
WHERE movieid IS NOT NULL AND comment_time IS NOT NULL
"""
MONTHLY_WORD_CLOUDS = f"""
SELECT movieid, month_start, (row_number() OVER (cloud ORDER BY tf DESC, term))::INTEGER AS rank, term, tf,
       tf / sum(tf) OVER cloud AS share
FROM (SELECT movieid, month_start, term, count(*) AS tf FROM ({term_occurrences_sql(_MONTHLY_TEXTS)}) GROUP BY ALL)
WINDOW cloud AS (PARTITION BY movieid, month_start) QUALIFY rank <= 20
"""

TAG_COMPARISON = f"""
SELECT movieid, len(tags)::INTEGER AS tag_count, [term FOR term IN terms IF list_contains(tags, term)] AS confirmed,
       [term FOR term IN terms IF NOT list_contains(tags, term)] AS suggested,
       len(confirmed) / nullif(tag_count, 0) AS coverage
FROM (SELECT movieid, list(term ORDER BY rank) AS terms FROM ({DICTIONARY_KEYWORDS}) WHERE scope = 'join' GROUP BY ALL)
JOIN (SELECT movieid, {split_list_sql("lower(tags)")} AS tags FROM ({CURRENT_CATALOGUE})) USING (movieid)
"""

_ALL_TEXTS = f"SELECT movieid, text FROM ({review_texts_sql()}) UNION ALL SELECT movieid, text FROM ({_comment_texts_sql()})"
STOP_WORD_CANDIDATES = f"""
WITH counted AS ({counts(_ALL_TEXTS)})
SELECT term, count(*) AS movies, sum(tf)::BIGINT AS occurrences,
       count(*) / (SELECT count(DISTINCT movieid) FROM counted) AS movie_share
FROM counted GROUP BY term HAVING movie_share >= 0.5
"""

NEW_WORDS = r"""
WITH runs AS (SELECT unnest(regexp_extract_all(content, '\p{Han}+')) AS run FROM review_store),
counted AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest([substr(run, i, size) FOR i IN range(1, length(run) - size + 2)]) AS word
          FROM runs, range(1, 5) sizes(size))
    GROUP BY word),
cuts AS (SELECT *, unnest(range(1, length(word))) AS cut FROM counted ANTI JOIN word_lists USING (word) WHERE n >= 5)
SELECT c.word, c.n AS occurrences, min(c.n * (SELECT sum(length(run)) FROM runs) / (l.n * r.n)) AS cohesion
FROM cuts c JOIN counted l ON l.word = left(c.word, cut) JOIN counted r ON r.word = substr(c.word, cut + 1)
GROUP BY 1, 2 HAVING cohesion >= 50
"""

KEYWORD_COSINE_SIMILARITIES = f"""
WITH weights AS (
    SELECT movieid, term, score / sqrt(sum(score * score) OVER (PARTITION BY movieid)) AS weight
    FROM ({COMMENT_KEYWORDS}))
SELECT a.movieid, b.movieid AS similar_movieid, sum(a.weight * b.weight) AS similarity
FROM weights a JOIN weights b ON a.term = b.term AND a.movieid <> b.movieid GROUP BY ALL
"""

REVIEW_DOCUMENTS = f"""
SELECT movieid, count(*) AS reviews, coalesce(string_agg(text, '' ORDER BY text_id), '') AS content
FROM ({review_texts_sql()}) GROUP BY ALL
"""

COMMENT_DOCUMENTS = f"""
SELECT movieid, count(*) AS comments, coalesce(string_agg(text, '' ORDER BY text_id), '') AS content
FROM ({_comment_texts_sql()}) GROUP BY ALL
"""

JOINED_DOCUMENTS = f"""
SELECT movieid, length(r.content) AS review_chars, length(c.content) AS comment_chars, r.content || c.content AS content
FROM ({REVIEW_DOCUMENTS}) r JOIN ({COMMENT_DOCUMENTS}) c USING (movieid)
"""
