"""Compare NN-descent and similarity grouping with brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.functions.matrices import as_lists, normalize_rows
from ledgerloom.operators import similar_vectors, vector_search
from ledgerloom.operators.neighbor_descent import build_neighbor_graph
from ledgerloom.operators.similar_vectors import (
    assign_similarity_groups,
    choose_lsh_parameters,
)
from ledgerloom.plans import indexing
from tests.support import collect_rows
from tests.test_estimates import get_unit_vectors


def flat(dimensions):
    return lambda rng, n: rng.normal(size=(n, dimensions)) @ rng.normal(
        size=(dimensions, 64)
    )


def generate_clustered_points(num_clusters, cluster_std):
    def generate_points(rng, n):
        centroids = rng.normal(size=(num_clusters, 64))[
            rng.integers(num_clusters, size=n)
        ]
        return centroids + rng.normal(0, cluster_std, (n, 64))

    return generate_points


DISTRIBUTIONS = {
    "even": lambda rng, n: rng.normal(size=(n, 64)),
    "cube": lambda rng, n: rng.random((n, 64)),
    "heavy_tails": lambda rng, n: rng.standard_t(2, (n, 64)),
    "fading_axes": lambda rng, n: rng.normal(size=(n, 64)) / np.sqrt(np.arange(1, 65)),
    "4_dimensions": flat(4),
    "12_dimensions": flat(12),
    "32_dimensions": flat(32),
    "tiny_clusters": generate_clustered_points(300, 0.2),
    "blurred_clusters": generate_clustered_points(20, 1.5),
    "a_third_copies": lambda rng, n: flat(20)(rng, n)[np.maximum(np.arange(n), n // 3)],
}


def create_entries_df(spark, points):
    columns = {
        "entry_id": np.arange(len(points)),
        "embedding": as_lists(points.astype("f4")),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(4)


def compute_pairwise_cosines(points):
    unit_vectors = normalize_rows(points.astype("f4").astype(float))
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def compute_recall(graph, points, k=24):
    edges = graph.links.orderBy("entry_id", "hit_rank").toArrow()
    cosines = compute_pairwise_cosines(points)
    entry_ids, _, neighbor_ids, scores = (
        column.to_numpy().reshape(-1, k) for column in edges.columns
    )
    assert (entry_ids.T == np.arange(len(points))).all()
    assert (np.diff(np.sort(neighbor_ids)) > 0).all() and (np.diff(scores) <= 0).all()
    assert np.allclose(scores, cosines[entry_ids, neighbor_ids], rtol=0, atol=1e-9)
    return (scores >= np.partition(cosines, -k)[:, [-k]] - 1e-9).mean()


@pytest.mark.concurrent
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_nn_descent_reaches_target_recall_on_every_distribution(spark, shape):
    points = DISTRIBUTIONS[shape](np.random.default_rng(0), 3000)
    graph = build_neighbor_graph(create_entries_df(spark, points))
    recall = compute_recall(graph, points)
    assert recall >= 0.9 and recall == pytest.approx(graph.recall, abs=0.02)


def test_nn_descent_scores_smaller_fraction_of_pairs_as_input_grows(spark):
    def compute_scored_fraction(size):
        points = flat(12)(np.random.default_rng(0), size)
        return (
            build_neighbor_graph(create_entries_df(spark, points)).scored_pairs
            / size**2
        )

    small_input_fraction = compute_scored_fraction(1500)
    large_input_fraction = compute_scored_fraction(12_000)
    assert large_input_fraction < small_input_fraction / 3


@pytest.mark.concurrent
@pytest.mark.parametrize("size, target", [(300, 1.0), (2, 0.9), (20, 0.9)])
def test_graph_is_exact_for_full_target_recall_or_tiny_table(spark, size, target):
    points = np.random.default_rng(0).normal(size=(size, 64))
    graph = build_neighbor_graph(create_entries_df(spark, points), target_recall=target)
    assert compute_recall(graph, points, min(24, size - 1)) == 1


def assert_valid_groups(rows, ids, points, min_recall):
    """Assert that groups are connected and cover all identical and most similar vector pairs."""
    rows_by_id = {row["entry_id"]: row for row in rows}
    assert len(rows) == len(ids)
    group_ids = np.array([rows_by_id[entry_id]["group_id"] for entry_id in ids])
    same_group = group_ids[:, None] == group_ids
    is_similar = compute_pairwise_cosines(points) >= 0.95
    assert [rows_by_id[entry_id]["group_size"] for entry_id in ids] == same_group.sum(
        axis=1
    ).tolist()
    component_ids, (src, dst) = np.array(ids), np.nonzero(same_group & is_similar)
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    assert (component_ids == group_ids).all()
    vector_ids = np.unique(points, axis=0, return_inverse=True)[1]
    assert same_group[vector_ids[:, None] == vector_ids].all()
    is_pair_grouped = same_group[is_similar & (vector_ids[:, None] != vector_ids)]
    assert is_pair_grouped.sum() >= int(min_recall * len(is_pair_grouped))


@pytest.mark.parametrize("name", ["large_sample", "odd"])
def test_indexed_entries_form_valid_similarity_groups(spark, request, name):
    tables = request.getfixturevalue(name)
    row_index_by_id, unit_vectors = get_unit_vectors(tables)
    rows = collect_rows(indexing.group_similar_entries(spark, tables.path))
    assert_valid_groups(rows, list(row_index_by_id), unit_vectors, 0.98)


def test_borderline_pairs_are_grouped_only_above_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    anchors, directions = (
        normalize_rows(rng.normal(size=(1500, 64))) for _ in range(2)
    )
    directions = normalize_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.resize([0.9501, 0.9501, 0.9499], (1500, 1))
    points = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * directions]
    )
    rows = collect_rows(assign_similarity_groups(create_entries_df(spark, points)))
    assert_valid_groups(rows, list(range(len(points))), points, 0.97)


def test_splitting_skewed_buckets_preserves_groups(spark, monkeypatch):
    rng = np.random.default_rng(0)
    angles = np.linspace(0, 3, 15)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 62)])
    cluster = 1 + np.repeat([0.01, 0.3], 300)[:, None] * rng.normal(size=(600, 64))
    points = np.vstack([cluster, chain, chain, flat(5)(rng, 300)])
    baseline_rows = collect_rows(
        assign_similarity_groups(create_entries_df(spark, points)).orderBy("entry_id")
    )
    assert_valid_groups(baseline_rows, list(range(len(points))), points, 0.98)
    monkeypatch.setattr(similar_vectors, "SLICE_ROWS", 40)
    monkeypatch.setattr(vector_search, "TILE_ROWS", 200)
    assert (
        collect_rows(
            assign_similarity_groups(create_entries_df(spark, points)).orderBy(
                "entry_id"
            )
        )
        == baseline_rows
    )


def test_lsh_buckets_stay_small_as_table_grows():
    sample = normalize_rows(np.random.default_rng(0).normal(size=(300, 64)))
    for num_rows in (10**4, 10**7, 10**10):
        num_tables, num_hyperplanes = choose_lsh_parameters(
            sample, num_rows, 0.95, 0.99
        )
        assert num_rows / 2**num_hyperplanes < 1000 and num_tables < 200
