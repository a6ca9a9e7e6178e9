"""Tests for lattice decoding, and for embedding deduplication against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.llm.graphs import min_reachable_nodes
from tests.support import assert_same_rows, table_rows
from webentities.llm import embedding_dedup, jobs
from webentities.llm.embedding_dedup import near_duplicate_vectors
from webentities.llm.lattice import ROOTS, LatticeTables, nearest_points


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosines(vectors, cosines, rng):
    """Generate random unit vectors with the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def all_pairs_result(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = min_reachable_nodes(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 2, (500, 8))
    nearest = nearest_points(points)
    assert (
        len(ROOTS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_tables_meet_recall_with_small_cells_across_corpus_sizes(n_vectors):
    rng = np.random.default_rng(1)
    tables = LatticeTables.for_corpus(n_vectors, 0.9, 0.99)
    anchors = normalize_vectors(rng.normal(size=(1000, 64)))
    neighbours = vectors_at_cosines(anchors, 0.9, rng)
    cells = [
        np.stack([tables.cells(side, i) for i in range(tables.n_tables)])
        for side in (anchors, neighbours)
    ]
    assert (cells[0][..., None] == cells[1][..., None, :]).any(
        axis=(0, 2, 3)
    ).mean() >= 0.97
    cell_sizes = np.unique(cells[0][:, :, 0], return_counts=True)[1]
    assert (
        cell_sizes * (cell_sizes - 1)
    ).sum() / tables.n_tables / 1000**2 * n_vectors < 2000


def test_links_pairs_at_threshold_but_never_below(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            anchors,
            3 * vectors_at_cosines(anchors, [0.9000001] * 500 + [0.8999999] * 500, rng),
        ]
    )
    result = near_duplicate_vectors(make_embeddings_df(spark, list(vectors))).orderBy(
        "vec_id"
    )
    n_links = result.toArrow()["n_links"].to_numpy()
    assert (
        n_links.max() == 1
        and n_links[:500].mean() >= 0.97
        and not n_links[500:1000].any()
    )


def test_clusters_and_duplicates_match_all_pairs_with_small_tiles(spark):
    rng = np.random.default_rng(3)
    centres = normalize_vectors(rng.normal(size=(4, 16)))
    centres = np.vstack(
        [centres, vectors_at_cosines(centres, [0.88, 0.9, 0.91, 0.97], rng)]
    )
    clusters = [
        vectors_at_cosines(np.repeat(centres, 25, axis=0), cosine, rng)
        for cosine in (1.0, 0.9995, 0.95)
    ]
    vectors = rng.permutation(np.vstack(clusters))
    result = near_duplicate_vectors(
        make_embeddings_df(spark, list(vectors)), recall=1 - 1e-9, tile_side=32
    )
    assert_same_rows(result, all_pairs_result(vectors))


def test_large_near_duplicate_group_is_reduced_to_few_leaders(spark, monkeypatch):
    leader_counts = []
    original_compared = embedding_dedup._compared

    def record_leader_count(leaders, *args):
        leader_counts.append(leaders.count())
        return original_compared(leaders, *args)

    monkeypatch.setattr(embedding_dedup, "_compared", record_leader_count)
    rng = np.random.default_rng(4)
    vectors = vectors_at_cosines(
        np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 10_000, axis=0),
        0.999,
        rng,
    )
    result = near_duplicate_vectors(make_embeddings_df(spark, list(vectors)))
    assert_same_rows(result.select("n_links", "component_id").distinct(), [(9999, 0)])
    assert leader_counts[0] < 100


def test_links_between_large_groups_near_threshold_are_counted_in_bounded_tiles(
    spark, monkeypatch
):
    max_tile_sizes = []
    original_map_tiles = embedding_dedup._map_tiles

    def record_max_tile_size(df, *args):
        max_tile_sizes.append(
            max(
                row["count"]
                for row in df.groupBy("cell", "low", "high").count().collect()
            )
        )
        return original_map_tiles(df, *args)

    monkeypatch.setattr(embedding_dedup, "_map_tiles", record_max_tile_size)
    rng = np.random.default_rng(5)
    centre = normalize_vectors(rng.normal(size=(1, 64)))
    vectors = vectors_at_cosines(
        np.repeat(
            np.vstack([centre, vectors_at_cosines(centre, 0.901, rng)]), 2000, axis=0
        ),
        0.999,
        rng,
    )
    n_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    result = near_duplicate_vectors(
        make_embeddings_df(spark, list(vectors)), recall=1 - 1e-9, tile_side=256
    )
    assert_same_rows(
        result, [(i, int(n_links[i]), 0, i == 0) for i in range(len(vectors))]
    )
    assert 2500 < n_links.mean() < 3500 and max(max_tile_sizes) < 3 * 256


def test_clusters_linked_only_by_boundary_members_are_merged_at_default_recall(spark):
    rng = np.random.default_rng(6)
    max_angle = math.acos(0.9)
    n_groups = 2000
    anchors = normalize_vectors(rng.normal(size=(20_000, 64)))
    orthogonal = vectors_at_cosines(anchors, 0.0, rng)
    # Two leaders with cosine similarity 0.79. One member of each lies between them, just close enough to link.
    angles = max_angle * np.array([0, 1.479, 0.24, 1.239])
    groups = np.stack(
        [math.cos(angle) * anchors + math.sin(angle) * orthogonal for angle in angles]
    )
    fine_tables = LatticeTables.for_corpus(4 * n_groups, 0.9, 0.99).finer(
        embedding_dedup._CLUSTER_EXTRA_BLOCKS
    )
    cells = np.stack([fine_tables.cells(vectors, 0)[:, 0] for vectors in groups])
    clustered = groups[:, (cells[:2] == cells[2:]).all(axis=0)][:, :n_groups]

    result = (
        near_duplicate_vectors(
            make_embeddings_df(spark, list(clustered.reshape(4 * n_groups, 64)))
        )
        .orderBy("vec_id")
        .toArrow()
    )
    n_links, components = (
        result[name].to_numpy().reshape(4, n_groups)
        for name in ("n_links", "component_id")
    )
    is_merged = components[0] == components[1]
    assert is_merged.mean() >= 0.99
    assert (n_links[:2] == 1).all() and (n_links[2:] == 1 + is_merged).all()


def test_degenerate_vectors_have_no_links(spark):
    edge_cases = [
        None,
        [],
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
        [1.0],
    ]
    vectors = [
        *edge_cases,
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, 1.0],
        [3, 1, 0],
        [3, 0, 1],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [*range(13), 12, None, 20, 21]),
        "cell",
        "bundle",
        "kept",
    )
    expected = [(i, 0, i, True) for i in range(10)] + [
        (i, 2, 10, i == 10) for i in (10, 11, 12)
    ]
    assert_same_rows(
        near_duplicate_vectors(df), expected + [(20, 1, 20, True), (21, 1, 20, False)]
    )
    assert near_duplicate_vectors(df.limit(0)).isEmpty()


def test_job_matches_all_pairs(spark, sample_dir):
    rows = sorted(table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = all_pairs_result(np.array([row["embedding"] for row in rows]))
    assert_same_rows(jobs.embedding_dedup(spark, sample_dir), expected)
