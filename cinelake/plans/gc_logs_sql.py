"""DuckDB SQL equivalents of the queries in :mod:`cinelake.plans.gc_logs`."""

EVENTS = r"""
WITH logs AS (
    SELECT path, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM text_files WHERE suffix(path, '_gc.log')),
lines AS (
    SELECT path, generate_subscripts(parts, 1)::INTEGER AS line,
           regexp_extract_all(unnest(parts), 'user=\d+\.\d+ sys=\d+\.\d+, real=\d+\.\d+') AS timings
    FROM logs),
timings AS (
    SELECT path, line, generate_subscripts(timings, 1)::INTEGER AS occurrence,
           regexp_extract_all(unnest(timings), '[\d.]+')::DOUBLE[] AS seconds
    FROM lines)
SELECT path, line, occurrence, seconds[1] AS user_s, seconds[2] AS sys_s, seconds[3] AS real_s FROM timings
"""

FLAGGED_EVENTS = (
    f"SELECT *, user_s > 0.5 OR sys_s > 0.5 OR real_s > 0.5 AS is_slow FROM ({EVENTS})"
)

MAX_GC_TIMES = f"""
SELECT path, line, occurrence, greatest(user_s, sys_s, real_s) AS longest_s, is_slow FROM ({FLAGGED_EVENTS})
"""
