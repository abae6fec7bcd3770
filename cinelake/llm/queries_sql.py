"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_PATTERN}'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT ours, theirs FROM common JOIN sizes a ON a.doc_id = ours JOIN sizes b ON b.doc_id = theirs
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, theirs FROM reached JOIN links ON other = ours
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{_WORD_PATTERN}') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT doc_id, place, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed QUALIFY place <= n - 7
),
repeated AS (SELECT doc_id, place FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
        len([1 FOR word IN words IF regexp_full_match(word, '\p{{Lu}}{{2}}\P{{Ll}}*')]) AS n_capital_words,
        len([1 FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
        len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•‣◦]')]) AS n_bullet_lines,
        len([1 FOR line IN lines IF regexp_matches(line, '([.]{{3}}|…)\r? *$')]) AS n_ellipsis_lines,
        len(regexp_extract_all(whole, '\x{{FFFD}}')) AS n_broken_chars,
        len([1 FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_echo_words
    FROM texts LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, [
        n_words < 20, 100 * n_repeat_words > 30 * n_words, 4 * n_symbols > n_words, 2 * n_capital_words > n_words,
        5 * n_letterless_words > 2 * n_words, word_chars NOT BETWEEN 2 * n_words AND 15 * n_words,
        10 * n_dup_lines > 3 * n_lines, 10 * n_bullet_lines > 9 * n_lines, 10 * n_ellipsis_lines > 3 * n_lines,
        100 * n_broken_chars > word_chars, 10 * n_echo_words > 3 * n_words
    ] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] OR fails[2] AS base_failed,
    NOT (list_bool_or(fails[1:6]) OR fails[10] OR fails[11] OR list_sum(fails[7:9]::INT[]) > 1) AS kept,
    n_lines, n_capital_words, n_letterless_words, n_bullet_lines, n_ellipsis_lines, n_broken_chars, n_echo_words,
    list_sum([fails[bit + 1]::BIGINT << bit FOR bit IN range(len(fails))])::BIGINT AS failed_rules, 2 AS policy_version
FROM judged
"""
