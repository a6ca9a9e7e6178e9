"""DuckDB reference queries for independently validating the results of :mod:`webentities.plans.tagging`."""

_TOKENIZE_TEMPLATE = r"""
SELECT * EXCLUDE (tokens, piece_no),
       (generate_subscripts(tokens, 1) - 1)::INT AS tok_no, unnest(tokens) AS token
FROM (
    SELECT *, (row_number() OVER (PARTITION BY {id} ORDER BY piece_no) - 1)::INT AS sent_no
    FROM (
        SELECT {id}, generate_subscripts(pieces, 1) AS piece_no,
               regexp_extract_all(
                   unnest(pieces),
                   '[0-9]([.,:/-]?[0-9])*|\pL([''-]?[\pL\pM0-9])*|[^ \t\r\xa0]'
               ) AS tokens
        FROM (
            SELECT {id}, string_split(
                regexp_replace(text, '([.!?])[ \t\r\xa0]', '\1' || chr(10), 'g'), chr(10)
            ) AS pieces
            FROM {table}
        )
    )
    WHERE len(tokens) > 0
)
"""

TEXT_TOKENS = _TOKENIZE_TEMPLATE.format(table="page_texts", id="text_id")

PATTERN_MENTIONS = f"""
WITH kinds AS (
    SELECT *,
           regexp_full_match(token, '[0-9][0-9.,]*') AS is_amount,
           token IN ('$', '€', '£') AS is_currency,
           token IN ('%', 'percent') AS is_percent
    FROM ({TEXT_TOKENS})
),
days AS (SELECT DATE '2024-01-01' + day_no::INT AS day FROM range(366) AS calendar(day_no)),
day_words AS (SELECT monthname(day) AS word FROM days UNION SELECT dayname(day) FROM days)
SELECT text_id, sent_no, tok_no, token,
       CASE
           WHEN is_currency AND lead(is_amount) OVER sentence THEN 'MONEY'
           WHEN is_amount AND lag(is_currency) OVER sentence THEN 'MONEY'
           WHEN is_amount AND lead(is_percent) OVER sentence THEN 'PERCENT'
           WHEN is_percent AND lag(is_amount) OVER sentence THEN 'PERCENT'
           WHEN regexp_full_match(token, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') THEN 'DATE'
           WHEN word IS NOT NULL THEN 'DATE'
           WHEN regexp_full_match(token, '[0-9][0-9]?:[0-9][0-9](:[0-9][0-9])?') THEN 'TIME'
       END AS label
FROM kinds LEFT JOIN day_words ON token = word
WINDOW sentence AS (PARTITION BY text_id, sent_no ORDER BY tok_no)
QUALIFY label IS NOT NULL
"""

GAZETTEER_MENTIONS = f"""
WITH winners AS (
    SELECT token AS entry, first(label ORDER BY priority NULLS LAST, label) AS listed
    FROM gazetteer
    WHERE token IS NOT NULL AND label IS NOT NULL
    GROUP BY token
)
SELECT text_id, sent_no, tok_no, token, coalesce(as_written.listed, lowered.listed) AS label
FROM ({TEXT_TOKENS})
LEFT JOIN winners as_written ON as_written.entry = token
LEFT JOIN winners lowered ON lowered.entry = lower(token)
WHERE label <> 'O'
"""

CAPITALISED_NAME_COUNTS = rf"""
SELECT source, token, 'NAME' AS label, count(*) AS n
FROM ({_TOKENIZE_TEMPLATE.format(table="documents", id="doc_id")})
JOIN documents USING (doc_id)
WHERE tok_no > 0 AND regexp_matches(token, '^\p{{Lu}}')
GROUP BY source, token
"""

ENTITY_SPANS = """
WITH marked AS (
    SELECT *, tok_no - 1 IS DISTINCT FROM lag(tok_no) OVER alike AS starts
    FROM (SELECT DISTINCT * FROM entity_mentions)
    WINDOW alike AS (PARTITION BY capture_id, host, sent_no, label ORDER BY tok_no)
),
placed AS (
    SELECT *, max(tok_no) FILTER (starts) OVER alike AS first_tok_no
    FROM marked
    WINDOW alike AS (PARTITION BY capture_id, host, sent_no, label ORDER BY tok_no)
)
SELECT capture_id, sent_no, first_tok_no, host, label,
       count(*)::INT AS n_tokens, string_agg(token, ' ' ORDER BY tok_no) AS span_text
FROM placed
GROUP BY ALL
"""

SITE_NAME_COUNTS = f"""
SELECT host, span_text AS name, label, n_tokens, count(*) AS n
FROM ({ENTITY_SPANS})
GROUP BY ALL
"""
