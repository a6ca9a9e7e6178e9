"""Tests for ID assignment, hash collision audits and the rating graph."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, lit

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, table_rows
from webentities.functions.hashes import pair_hash, string_hash
from webentities.operators import graph
from webentities.operators.index import RatingIndex, build_index
from webentities.operators.ranking import number_rows
from webentities.plans import ratings

RATING_SCHEMA = "host string, token string, label string, n bigint"


def expected_ratings(data_dir):
    return brute_force.ratings(table_rows(data_dir, "entity_mentions"))


def hash_keys(data_dir):
    site_hashes = {
        host: brute_force.string_hash(host) for host, _ in expected_ratings(data_dir)
    }
    return site_hashes, {
        entity: brute_force.pair_hash(*entity)
        for _, entity in expected_ratings(data_dir)
    }


def test_row_numbers_are_contiguous_across_range_partitions(unmerged):
    shuffled = unmerged.range(5000).select((col("id") * 7919 % 5000).alias("value"))
    numbered = number_rows(shuffled, [desc("value")], "no", start=10)
    assert numbered.size == 5000
    assert_same_rows(numbered.rows, [(value, 5009 - value) for value in range(5000)])


def test_build_index_raises_on_int32_overflow(spark):
    with pytest.raises(OverflowError):
        build_index(spark.range(3), ["id"], "no", start=2**31 - 2)


def test_check_encoding_detects_site_id_collisions(spark):
    counts = spark.createDataFrame(
        [("Aa", "x", "DATE", 1), ("BB", "x", "DATE", 2)], RATING_SCHEMA
    )
    exact_index = RatingIndex.of(counts)
    exact_index.check_encoding(counts, exact_index.encode(counts))
    hashed_index = RatingIndex(
        exact_index.sites.withColumn("host_id", string_hash(col("host"))),
        exact_index.entities,
    )
    with pytest.raises(ValueError, match="doubled"):
        hashed_index.check_encoding(counts, hashed_index.encode(counts))


def test_entity_index_extension_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_rows(
        ratings.entity_index_extension(spark, odd_dir, str(tmp_path))
    )
    assert_same_rows(
        ratings.entity_index_extension(spark, odd_dir, str(tmp_path)), first_run
    )


def test_known_hash_codes(spark):
    codes = [string_hash(lit(text)) for text in ("", "Aa", "polygenelubricants", "😀")]
    row = spark.range(1).select(*codes, pair_hash(lit("$"), lit("MONEY"))).first()
    assert tuple(row) == (0, 2112, -(2**31), 1772899, 519375955)


def test_hash_collisions(spark, data_dir):
    site_hashes, entity_hashes = hash_keys(data_dir)
    hashed_rows = [("site", host, None, key) for host, key in site_hashes.items()]
    hashed_rows += [("entity", *entity, key) for entity, key in entity_hashes.items()]
    hash_counts = Counter((row[0], row[3]) for row in hashed_rows)
    expected = [
        (*row, hash_counts[row[0], row[3]])
        for row in hashed_rows
        if hash_counts[row[0], row[3]] > 1
    ]
    assert_same_rows(ratings.hash_collision_audit(spark, data_dir), expected)


def test_hash_keys_shared_by_sites_and_entities(spark, larger_dir):
    site_hashes, entity_hashes = hash_keys(larger_dir)
    expected = [
        (host, *entity, key)
        for host, key in site_hashes.items()
        for entity in entity_hashes
        if entity_hashes[entity] == key
    ]
    assert_same_rows(ratings.shared_hash_keys(spark, larger_dir), expected)


def test_dense_core(spark, data_dir):
    core, previous_size = expected_ratings(data_dir), None
    while len(core) != previous_size:
        previous_size, degrees = len(core), Counter(
            node for pair in core for node in pair
        )
        core = {
            pair: n
            for pair, n in core.items()
            if min(degrees[node] for node in pair) >= 10
        }
    assert_same_rows(
        ratings.rating_dense_core(spark, data_dir),
        [(h, *e, n) for (h, e), n in core.items()],
    )


def test_k_core_prunes_until_convergence(spark):
    core_edges = [(host, token, "X", 1) for host in "ab" for token in ("0", "y")]
    tail_edges = [
        (f"tail{i}", str(i + step), "X", 1) for i in range(6) for step in (0, 1)
    ]
    assert_same_rows(
        graph.k_core(spark.createDataFrame(core_edges + tail_edges, RATING_SCHEMA), 2),
        core_edges,
    )


def test_k_core_scans_fewer_ratings_after_pruning(spark, monkeypatch):
    input_sizes = []
    original_without = graph._Degrees.without
    monkeypatch.setattr(
        graph._Degrees,
        "without",
        lambda *args: input_sizes.append(args[1].count()) or original_without(*args),
    )
    core_edges = [(host, token, "X", 1) for host in "ab" for token in ("0", "y")]
    tail_edges = [
        ("tail", "0", "X", 1),
        *(("tail", f"rare{i}", "X", 1) for i in range(100)),
    ]
    assert_same_rows(
        graph.k_core(spark.createDataFrame(core_edges + tail_edges, RATING_SCHEMA), 2),
        core_edges,
    )
    assert input_sizes == [105, 5]


def test_connected_components(spark, data_dir):
    neighbors = defaultdict(set)
    for host, entity in expected_ratings(data_dir):
        neighbors[host].add(entity)
        neighbors[entity].add(host)
    expected = []
    while neighbors:
        members, frontier = set(), {next(iter(neighbors))}
        while frontier:
            members |= frontier
            frontier = set().union(*map(neighbors.pop, frontier)) - members
        hosts = [node for node in members if isinstance(node, str)]
        expected += [
            (host, min(hosts), len(hosts), len(members) - len(hosts)) for host in hosts
        ]
    assert_same_rows(ratings.rating_components(spark, data_dir), expected)


def test_long_chain_forms_single_component(spark):
    hosts = [f"{i:03}" for i in random.Random(2).sample(range(300), 300)]
    chain = [
        (host, str(i + step), "X", 1) for i, host in enumerate(hosts) for step in (0, 1)
    ]
    components = graph.site_components(spark.createDataFrame(chain, RATING_SCHEMA))
    assert_same_rows(components, [(host, "000", 300, 301) for host in hosts])
