"""DuckDB reference queries for independently validating :mod:`webentities.plans.history`."""

PARSED_COUNTS = r"""
SELECT try_cast(folder[15:] AS BIGINT) AS run_epoch, nullif(parts.host, 'null') AS host,
       parts.token AS token, parts.label AS label, try_cast(parts.n AS BIGINT) AS n
FROM (
    SELECT folder, regexp_extract(
        line_text,
        '(?s)^\(\(([^,]+),\((.+),([A-Z]+)\)\),([0-9]{1,10})\)$',
        ['host', 'token', 'label', 'n']
    ) AS parts
    FROM count_lines
    WHERE regexp_full_match(folder, 'count-per-site[0-9]{1,18}')
)
WHERE parts.n <> ''
"""

_RUN_SUMS = f"SELECT run_epoch, host, token, label, sum(n) AS n FROM ({PARSED_COUNTS}) GROUP BY ALL"

COUNT_HISTORY = f"""
SELECT host, token, label, sum(n)::BIGINT AS n_total, count(*) AS n_runs,
       min(run_epoch) AS first_run, max(run_epoch) AS last_run,
       arg_max(n, run_epoch)::BIGINT AS last_n
FROM ({_RUN_SUMS})
GROUP BY ALL
"""

LATEST_CHANGES = f"""
WITH sums AS (
    SELECT host, token, label,
           coalesce(sum(n) FILTER (age = 2), 0)::BIGINT AS n_old,
           coalesce(sum(n) FILTER (age = 1), 0)::BIGINT AS n_new
    FROM (SELECT *, dense_rank() OVER (ORDER BY run_epoch DESC) AS age FROM ({_RUN_SUMS}))
    GROUP BY host, token, label
)
SELECT *, CASE
    WHEN n_old = 0 THEN 'new' WHEN n_new = 0 THEN 'gone' WHEN n_new > n_old THEN 'up' ELSE 'down'
END AS trend
FROM sums
WHERE n_old <> n_new
"""
