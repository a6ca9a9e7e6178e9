"""Tests for saved-model recommendations, nearest neighbors, clustering and fold-in against brute-force scoring."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, read_saved_lines, table_rows
from webentities.operators.affinity import similarity
from webentities.operators.affinity.matching import TopKSearch, to_keyed_vectors
from webentities.operators.affinity.products import TileSearch
from webentities.operators.counts import ENTITY_KEYS, SITE_KEYS
from webentities.plans import saved_model
from webentities.sources.tables import load


def load_vectors(data_dir, table):
    return {
        tuple(row.values())[:-1]: np.array(row["features"])
        for row in table_rows(data_dir, table)
    }


def load_mentioned_pairs(data_dir):
    return {
        ((host,), entity)
        for host, entity in brute_force.ratings(table_rows(data_dir, "entity_mentions"))
    }


def expected_top_k(queries, items, seen, k=10):
    item_keys, expected = sorted(items), []
    matrix = np.array([items[key] for key in item_keys])
    for query, vector in queries.items():
        scores = matrix @ vector
        order = [
            i
            for i in np.argsort(-scores, kind="stable")
            if (query, item_keys[i]) not in seen
        ]
        expected += [
            (*query, position, *item_keys[i], scores[i])
            for position, i in enumerate(order[:k], start=1)
        ]
    return expected


def assert_nearest_neighbor_recall(result, sites):
    unit_vectors = {
        host: vector / np.linalg.norm(vector)
        for (host,), vector in sites.items()
        if vector.any()
    }
    matrix = np.array(list(unit_vectors.values()))
    neighbors_by_host = defaultdict(list)
    hits = 0
    for host, *neighbor in sorted(collect_rows(result)):
        neighbors_by_host[host].append(neighbor)
    assert neighbors_by_host.keys() <= unit_vectors.keys()
    for host, neighbors in neighbors_by_host.items():
        positions, neighbor_hosts, cosines = map(list, zip(*neighbors))
        assert (
            positions == list(range(1, len(set(neighbor_hosts) - {host}) + 1))
            and len(positions) <= 5
        )
        assert cosines == sorted(cosines, reverse=True)
        assert cosines == pytest.approx(
            [unit_vectors[host] @ unit_vectors[other] for other in neighbor_hosts]
        )
        fifth_best = np.sort(matrix @ unit_vectors[host])[-6]
        hits += sum(cosine >= fifth_best - 1e-6 for cosine in cosines)
    assert hits >= 0.9 * 5 * len(unit_vectors)


def test_saved_predictions_are_sorted_ascending_across_files(
    unmerged, sample_dir, tmp_path
):
    result = saved_model.saved_model_predictions(
        unmerged, sample_dir, str(tmp_path)
    ).collect()
    saved = [
        float(line[:-1].rpartition(",")[2])
        for line in read_saved_lines(tmp_path, "predictions")
    ]
    assert saved == sorted(row.prediction for row in result)


def test_recommends_entities_for_sites(spark, data_dir):
    sites = load_vectors(data_dir, "site_factors")
    entities = load_vectors(data_dir, "entity_factors")
    expected = expected_top_k(sites, entities, load_mentioned_pairs(data_dir))
    assert_same_rows(saved_model.saved_model_recommendations(spark, data_dir), expected)


def test_recommends_sites_for_entities(spark, data_dir):
    sites = load_vectors(data_dir, "site_factors")
    entities = load_vectors(data_dir, "entity_factors")
    expected = expected_top_k(
        entities, sites, {pair[::-1] for pair in load_mentioned_pairs(data_dir)}
    )
    assert_same_rows(saved_model.saved_model_likely_sites(spark, data_dir), expected)


@pytest.mark.parametrize("block_size", [7, 40])
def test_search_is_exact_when_items_exceed_broadcast_block_size(
    spark, odd_dir, block_size, visitors
):
    mentions = load(spark, odd_dir, "entity_mentions")
    seen = mentions.select(
        struct(*SITE_KEYS).alias("query"), struct(*ENTITY_KEYS).alias("item")
    )
    queries = to_keyed_vectors(load(spark, odd_dir, "site_factors"), SITE_KEYS)
    items = to_keyed_vectors(load(spark, odd_dir, "entity_factors"), ENTITY_KEYS)
    top_k = TopKSearch(k=10, rank=10, block_size=block_size).best_unseen(
        queries, items, seen
    )
    expected = expected_top_k(
        load_vectors(odd_dir, "site_factors"),
        load_vectors(odd_dir, "entity_factors"),
        load_mentioned_pairs(odd_dir),
    )
    assert_same_rows(top_k.select("query.*", "place", "item.*", "score"), expected)
    assert all(any(row.features) for rows in visitors for row in rows)


@pytest.mark.parametrize("rank", [1, 10])
def test_tile_search_prunes_low_norm_items_and_stays_exact(monkeypatch, rank):
    rng = np.random.default_rng(5)
    n_products = []
    original_best_columns = TileSearch._best_columns
    # Use integer values so that many scores tie exactly.
    query_matrix = rng.integers(-3, 4, (200, rank)).astype(float)
    item_matrix = (rng.normal(size=(3000, rank)) * rng.pareto(1.5, (3000, 1))).round()
    items_by_norm = np.argsort(-np.linalg.norm(item_matrix, axis=1))
    query_matrix[0], exclusions = 0, [
        items_by_norm[:n].tolist()
        for n in [0, 125, 2000, 2995, 3000, *rng.integers(20, size=195)]
    ]

    def spy_best_columns(search, queries, items, *args):
        n_products.append(len(queries) * len(items))
        return original_best_columns(search, queries, items, *args)

    def to_arrow_table(matrix, **columns):
        return pa.table(
            {
                "key": [{"no": i} for i in range(len(matrix))],
                "features": matrix.tolist(),
                **columns,
            }
        )

    monkeypatch.setattr(TileSearch, "_best_columns", spy_best_columns)
    top_k = TileSearch(10, rank, None).best(
        to_arrow_table(query_matrix, skip=exclusions),
        to_arrow_table(item_matrix, item_no=range(3000)),
    )
    seen = {
        ((query,), (item,)) for query, items in enumerate(exclusions) for item in items
    }
    expected = expected_top_k(
        *(
            {(i,): row for i, row in enumerate(matrix)}
            for matrix in (query_matrix, item_matrix)
        ),
        seen,
    )
    assert_same_rows(
        collect_rows(top_k.flatten().select(["query.no", "place", "item.no", "score"])),
        expected,
    )
    assert sum(n_products) < 0.4 * 200 * 3000


def test_fold_in_adds_new_sites_and_preserves_existing_factors(
    spark, data_dir, tmp_path
):
    sites = load_vectors(data_dir, "site_factors")
    entities = load_vectors(data_dir, "entity_factors")
    ratings = brute_force.ratings(table_rows(data_dir, "entity_mentions"))
    new_site_ratings = {
        (host, entity): n
        for (host, entity), n in ratings.items()
        if (host,) not in sites and entity in entities
    }
    new_factors = brute_force.solve_factors(new_site_ratings, 0, entities)
    rating_counts = Counter(host for host, _ in new_site_ratings)
    expected = [
        (host, i, value, rating_counts[host])
        for host, vector in new_factors.items()
        for i, value in enumerate(vector)
    ]
    assert_same_rows(
        saved_model.fold_in_new_sites(spark, data_dir, str(tmp_path)), expected
    )
    saved_factors = load_vectors(str(tmp_path), "site_factors")
    assert saved_factors.keys() == sites.keys() | {(host,) for host in new_factors}
    assert all((saved_factors[site] == vector).all() for site, vector in sites.items())


def brute_force_nearest_neighbors(entities):
    by_label, expected = defaultdict(dict), []
    for (token, label), vector in sorted(entities.items()):
        if vector.any():
            by_label[label][token] = vector
    for label, vectors in by_label.items():
        tokens, matrix = list(vectors), np.array(list(vectors.values()))
        norms = np.linalg.norm(matrix, axis=1)
        for query_idx, cosines in enumerate(matrix @ matrix.T / np.outer(norms, norms)):
            order = [
                i
                for i in np.argsort(-cosines.round(9), kind="stable")[:6]
                if i != query_idx
            ][:5]
            expected += [
                (tokens[query_idx], label, position, tokens[i], cosines[i])
                for position, i in enumerate(order, 1)
            ]
    return expected


@pytest.fixture
def visitors(monkeypatch):
    """Capture the query rows passed to each ``TopKSearch.within_cells`` call."""
    captured_queries = []
    original_within_cells = TopKSearch.within_cells

    def spy_within_cells(search, queries, items):
        captured_queries.append(queries.collect())
        return original_within_cells(search, queries, items)

    monkeypatch.setattr(TopKSearch, "within_cells", spy_within_cells)
    return captured_queries


def test_similar_entities(spark, data_dir):
    expected = brute_force_nearest_neighbors(load_vectors(data_dir, "entity_factors"))
    assert_same_rows(saved_model.similar_entities(spark, data_dir), expected)
    assert_same_rows(
        similarity.nearest_entities(
            load(spark, data_dir, "entity_factors"), 5, cell_size=20
        ),
        expected,
    )


def test_entity_search_prunes_most_cells_and_stays_exact(spark, visitors):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(30, 10)), 100, axis=0) + rng.normal(
        0, 0.2, (3000, 10)
    )
    tokens = [f"e{i:04d}" for i in range(3000)]
    entities = spark.createDataFrame(
        pa.table({"token": tokens, "label": ["X"] * 3000, "features": matrix.tolist()})
    )
    expected = brute_force_nearest_neighbors(
        {(token, "X"): row for token, row in zip(tokens, matrix)}
    )
    assert_same_rows(similarity.nearest_entities(entities, 5, cell_size=50), expected)
    assert sum(map(len, visitors)) < 0.15 * 3000 * 60


def test_similar_sites(spark, data_dir):
    assert_nearest_neighbor_recall(
        saved_model.similar_sites_approx(spark, data_dir),
        load_vectors(data_dir, "site_factors"),
    )


def test_similar_sites_recall_on_random_vectors_with_duplicates(spark):
    matrix = np.random.default_rng(4).normal(size=(4500, 10))
    matrix[:1500] = matrix[0]
    hosts = [f"{i}.test" for i in range(len(matrix))]
    sites = spark.createDataFrame(
        pa.table({"host": hosts, "features": matrix.tolist()})
    )
    assert_nearest_neighbor_recall(
        similarity.nearest_sites(sites, 5),
        {(host,): row for host, row in zip(hosts, matrix)},
    )


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir", "odd_dir"])
def test_site_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sites = load_vectors(data_dir, "site_factors")
    hosts, cluster_ids, distances = map(
        np.array, zip(*collect_rows(saved_model.site_clusters(spark, data_dir)))
    )
    assert sorted((host,) for host in hosts) == sorted(sites) and set(
        cluster_ids
    ) <= set(range(10))
    matrix = np.array([sites[host,] for host in hosts])
    centroid_distances = {
        cluster_id: (
            (matrix - matrix[cluster_ids == cluster_id].mean(axis=0)) ** 2
        ).sum(axis=1)
        for cluster_id in set(cluster_ids)
    }
    assert distances == pytest.approx(
        [centroid_distances[cluster_id][i] for i, cluster_id in enumerate(cluster_ids)]
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    assert distances.sum() <= 0.6 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    assert len(
        {(*vector, cluster_id) for vector, cluster_id in zip(matrix, cluster_ids)}
    ) == len(np.unique(matrix, axis=0))
