"""Tests for shard balance, row ordering and slot assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows
from webentities.llm import jobs, sharding
from webentities.llm.sharding import assign_shards, write_shards


def shard_records(spark, records, n_shards):
    df = with_conflicting_columns(
        spark.createDataFrame(records, "key bigint, id bigint, size bigint"),
        "shard",
        "range",
    )
    return assign_shards(df, n_shards, col("key"), col("id"), col("size"))


def assert_slots_have_no_gaps(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(rows, n_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    mean_size = shard_sizes.total() / n_shards
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(shard_sizes[shard] - mean_size) <= max_row_size + mean_size / 64
        for shard in range(n_shards)
    )


def test_job_assigns_shard_and_slot_to_every_document(spark, corpus, corpus_dir):
    rows = jobs.document_shards(spark, corpus_dir).collect()
    texts = [(text or "").encode() for text in corpus]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert_slots_have_no_gaps(rows)


def test_job_balances_bytes_and_colocates_duplicates(spark, larger_dir):
    rows = jobs.document_shards(spark, larger_dir).collect()
    assert_balanced(rows, 16)
    size_by_key = Counter()
    max_row_size = max(row.size for row in rows)
    for row in rows:
        size_by_key[row.text_crc32] += row.size
    small_key_shards = {
        (row.text_crc32, row.shard)
        for row in rows
        if size_by_key[row.text_crc32] <= max_row_size
    }
    assert len(small_key_shards) == len(dict(small_key_shards))


def test_hot_key_is_split_across_shards_in_order(spark):
    rng = random.Random(0)
    keys = [7] * 10_000 + [rng.randrange(-(2**63), 2**63) for _ in range(20_000)]
    records = [(key, n, rng.randrange(1, 20)) for n, key in enumerate(keys)]
    rows = shard_records(spark, records, 10).orderBy("shard", "slot").collect()
    assert [row[:3] for row in rows] == sorted(records)
    assert len({row.shard for row in rows if row.key == 7}) >= 4
    assert_balanced(rows, 10)
    assert_slots_have_no_gaps(rows)


def test_oversized_ranges_from_small_sample_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 2)
    sort_keys_df = spark.range(50_000).selectExpr(
        "id key", "id tiebreak", "1L size", "1L largest", "1L n_rows"
    )
    ranges = sharding._fit_ranges(sort_keys_df, 2)
    assert ranges.sizes.sum() == 50_000 and ranges.sizes.max() <= 2 * 50_000 / 256


def test_handles_nulls_and_many_duplicate_rows(spark):
    records = (
        [(None, None, None)] * 3000
        + [(0, n, 1) for n in range(-3000, 3000)]
        + [(2**63 - 1, 2**63 - 1, 1)] * 500
    )
    rows = shard_records(spark, records, 3).collect()
    assert len(rows) == len(records) and {row.range for row in rows} == {"mine"}
    assert_slots_have_no_gaps(rows)


def test_fewer_rows_than_shards(spark):
    assert_same_rows(
        shard_records(spark, [(1, 1, 5), (2, 2, 5)], 4).select("shard", "slot"),
        [(1, 0), (3, 0)],
    )


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(
        shard_records(spark, [(n * 7 % 400, n, 1) for n in range(400)], 4),
        str(tmp_path / "out"),
    )
    for shard in range(4):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
