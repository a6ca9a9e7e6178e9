"""DuckDB reference queries for independently validating :mod:`webentities.plans.saved_model`."""

from webentities.plans.counts_sql import RATINGS

_PREDICTION = "list_dot_product(sites.features, entities.features)"

SCORED_RATINGS = f"""
SELECT host, token, label, n, {_PREDICTION} AS prediction, n - prediction AS residual
FROM ({RATINGS})
JOIN site_factors sites USING (host)
JOIN entity_factors entities USING (token, label)
"""

MODEL_COVERAGE = f"""
SELECT label, count(*) AS n_ratings, count(error) AS n_scored,
       count(*) FILTER (lacks_site) AS n_unknown_site,
       count(*) FILTER (lacks_entity) AS n_unknown_entity,
       avg(error * error) AS mse
FROM (
    SELECT label, n - {_PREDICTION} AS error,
           sites.features IS NULL AS lacks_site, entities.features IS NULL AS lacks_entity
    FROM ({RATINGS})
    LEFT JOIN site_factors sites USING (host)
    LEFT JOIN entity_factors entities USING (token, label)
)
GROUP BY ROLLUP (label)
"""
