"""Tests that jobs with a SQL equivalent return the same rows as that query in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from webentities.plans import (
    counts,
    counts_sql,
    history,
    history_sql,
    ratings,
    ratings_sql,
    saved_model,
    saved_model_sql,
    tagging,
    tagging_sql,
    training,
    training_sql,
)

STATEMENTS = {
    tagging.text_tokens: tagging_sql.TEXT_TOKENS,
    tagging.pattern_mentions: tagging_sql.PATTERN_MENTIONS,
    tagging.gazetteer_mentions: tagging_sql.GAZETTEER_MENTIONS,
    tagging.custom_tagger_mentions: tagging_sql.CAPITALISED_NAME_COUNTS,
    tagging.entity_spans: tagging_sql.ENTITY_SPANS,
    tagging.site_name_counts: tagging_sql.SITE_NAME_COUNTS,
    training.token_features: training_sql.CONTEXT_FEATURES,
    training.token_cluster_features: training_sql.CLUSTER_FEATURES,
    training.tagger_feature_index: training_sql.FEATURE_INDEX,
    counts.mentions_to_site_counts: counts_sql.SITE_COUNT_LINES,
    counts.global_entity_counts: counts_sql.GLOBAL_COUNT_LINES,
    counts.entity_key_counts: counts_sql.KEY_COUNTS,
    counts.site_counts_json: counts_sql.SITE_COUNTS,
    counts.top_entities_per_site: counts_sql.TOP_ENTITIES,
    counts.top_sites_per_entity: counts_sql.TOP_SITES,
    counts.site_label_totals: counts_sql.LABEL_TOTALS,
    counts.distinctive_site_entities: counts_sql.DISTINCTIVE_ENTITIES,
    counts.entity_cooccurrence: counts_sql.COOCCURRING_ENTITIES,
    history.saved_counts_load: history_sql.PARSED_COUNTS,
    history.saved_counts_merge: history_sql.COUNT_HISTORY,
    history.saved_counts_changes: history_sql.LATEST_CHANGES,
    ratings.site_index: ratings_sql.SITE_INDEX,
    ratings.entity_index: ratings_sql.ENTITY_INDEX,
    ratings.encoded_ratings: ratings_sql.ENCODED_RATINGS,
    ratings.entity_index_extension: ratings_sql.WEEKLY_ENTITY_INDEX,
    saved_model.saved_model_predictions: saved_model_sql.SCORED_RATINGS,
    saved_model.saved_model_errors: saved_model_sql.MODEL_COVERAGE,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), STATEMENTS[job], data_dir)
