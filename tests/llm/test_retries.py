"""Tests that results are unchanged when tasks fail midway and are retried, as after executor loss."""

import pytest
from pyspark.sql.functions import col, length, xxhash64

from tests.support import assert_same_rows, collect_rows
from tests.test_retries import fail_first_attempt
from webentities.llm import jobs, masked_lm
from webentities.llm.jaccard_join import near_duplicate_groups
from webentities.llm.sharding import assign_shards
from webentities.llm.substring_dedup import remove_repeats


def sharded(documents):
    return assign_shards(documents, 4, xxhash64("text"), col("doc_id"), length("text"))


def scored(documents):
    return masked_lm.score(documents, masked_lm.fit(documents))


@pytest.mark.parametrize(
    "operator",
    [remove_repeats, near_duplicate_groups, jobs.training_mixture, sharded, scored],
)
def test_retried_tasks_produce_same_rows(spark, corpus_dir, operator):
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert_same_rows(
        operator(fail_first_attempt(documents)), collect_rows(operator(documents))
    )
