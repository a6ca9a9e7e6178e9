"""DuckDB reference queries for independently validating :mod:`webentities.plans.counts`."""

SITE_COUNTS = (
    "SELECT host, token, label, count(*) AS n FROM entity_mentions GROUP BY ALL"
)

RATINGS = f"SELECT * FROM ({SITE_COUNTS}) WHERE host IS NOT NULL"

SITE_COUNT_LINES = f"""
SELECT *, format('(({{}},({{}},{{}})),{{}})', coalesce(host, 'null'), token, label, n) AS line_text
FROM ({SITE_COUNTS})
"""

GLOBAL_COUNT_LINES = """
SELECT token, label, count(*) AS n, format('(({},{}),{})', token, label, count(*)) AS line_text
FROM entity_mentions
GROUP BY token, label
"""

KEY_COUNTS = """
SELECT *, row_number() OVER (ORDER BY n, entity_key) AS sort_no
FROM (SELECT token || ':' || label AS entity_key, count(*) AS n FROM entity_mentions GROUP BY ALL)
"""

TOP_ENTITIES = f"""
SELECT host, row_number() OVER (PARTITION BY host ORDER BY n DESC, token, label)::INT AS place,
       token, label, n
FROM ({RATINGS})
QUALIFY place <= 10
"""

TOP_SITES = f"""
SELECT token, label,
       row_number() OVER (PARTITION BY token, label ORDER BY n DESC, host)::INT AS place,
       host, n, n / sum(n) OVER (PARTITION BY token, label) AS mention_share
FROM ({RATINGS})
QUALIFY place <= 5
"""

LABEL_TOTALS = """
SELECT ['site_label', 'site', 'label', 'total'][grouping(host, label) + 1] AS grain, host, label,
       count(*) AS n_mentions,
       count(DISTINCT entity) AS n_entities,
       count(DISTINCT capture_id) AS n_captures
FROM (SELECT *, [token, label] AS entity FROM entity_mentions)
GROUP BY CUBE (host, label)
HAVING count(*) > 0
"""

DISTINCTIVE_ENTITIES = f"""
WITH ratings AS ({RATINGS}),
reach AS (SELECT *, count(*) OVER (PARTITION BY token, label) AS n_sites FROM ratings),
scored AS (
    SELECT *, n * ln((SELECT count(DISTINCT host) FROM ratings) / n_sites) AS score FROM reach
)
SELECT host,
       row_number() OVER (PARTITION BY host ORDER BY round(score, 6) DESC, token, label)::INT
           AS place,
       token, label, n, n_sites, score
FROM scored
QUALIFY place <= 10
"""

COOCCURRING_ENTITIES = """
WITH named AS (
    SELECT DISTINCT capture_id, token, label
    FROM entity_mentions
    WHERE label IN ('PERSON', 'ORGANIZATION', 'LOCATION')
),
sized AS (SELECT *, count(*) OVER (PARTITION BY token, label) AS n FROM named)
SELECT a.token AS token_a, a.label AS label_a, b.token AS token_b, b.label AS label_b,
       count(*) AS n_captures, count(*) / (max(a.n) + max(b.n) - count(*)) AS jaccard
FROM sized a
JOIN sized b ON a.capture_id = b.capture_id AND [a.token, a.label] < [b.token, b.label]
GROUP BY ALL
HAVING count(*) >= 3
"""
