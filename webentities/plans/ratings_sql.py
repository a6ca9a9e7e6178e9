"""DuckDB reference queries for independently validating :mod:`webentities.plans.ratings`."""

from webentities.plans.counts_sql import RATINGS

SITE_INDEX = f"""
SELECT DISTINCT host, (dense_rank() OVER (ORDER BY host) - 1)::INT AS host_id FROM ({RATINGS})
"""

ENTITY_INDEX = f"""
SELECT DISTINCT token, label, (dense_rank() OVER (ORDER BY token, label) - 1)::INT AS entity_id
FROM ({RATINGS})
"""

ENCODED_RATINGS = f"""
SELECT (dense_rank() OVER (ORDER BY host) - 1)::INT AS host_id,
       (dense_rank() OVER (ORDER BY token, label) - 1)::INT AS entity_id,
       n::DOUBLE AS rating
FROM ({RATINGS})
"""

WEEKLY_ENTITY_INDEX = """
SELECT token, label,
       (row_number() OVER (ORDER BY first_week, token, label) - 1)::INT AS entity_id, first_week
FROM (
    SELECT token, label,
           date_trunc('week', make_timestamp(min(epoch_us(loaded_at))))::DATE AS first_week
    FROM entity_mentions
    WHERE host IS NOT NULL
    GROUP BY token, label
)
"""
