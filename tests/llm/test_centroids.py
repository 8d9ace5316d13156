import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.centroids import cluster_vectors, nearest_centroids
from tests.llm.corpora import read_table_rows
from tests.support import assert_same_rows, select_columns, collect_rows

INT64_MAX = 2**63 - 1


def find_nearest_centroid(point, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def brute_force_kmeans(rows, k=16, rounds=3, dimension=64):
    quantized_rows = [
        (
            vec_id,
            [min(max(math.floor(64 * x), -INT64_MAX - 1), INT64_MAX) for x in vector],
        )
        for vec_id, vector in rows
        if len(vector or []) == dimension
        and None not in vector
        and all(map(math.isfinite, vector))
    ]
    hash_ordered_rows = sorted(
        quantized_rows,
        key=lambda row: (row[0] is None, sha256(b"1:%r" % row[0]).hexdigest()),
    )
    centroids = [point for _, point in hash_ordered_rows[:k]]
    for _ in range(rounds):
        labels = [
            find_nearest_centroid(point, centroids)[0] for _, point in quantized_rows
        ]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(quantized_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(coords) // len(members) for coords in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(point, centroids))
        for vec_id, point in quantized_rows
    ]
    return centroids, [
        dict(zip(("vec_id", "cluster", "distance"), row)) for row in assignments
    ]


def create_vectors_df(spark, rows):
    """Create an embeddings DataFrame with extra columns that collide with operator column names."""
    schema = "vec_id long, embedding array<float>, cluster string, found string"
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([1, 9, 2**27]),
)
def test_nearest_centroids_matches_brute_force(seed, dimension, k, magnitude):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-magnitude, magnitude + 1, (n, dimension)) for n in (40, k)
    )
    nearest, distances, _ = nearest_centroids(points, centroids)
    expected = [
        find_nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(nearest.tolist(), distances.tolist())) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.sampled_from([2**29, 2**32, 2**54, INT64_MAX - 2]),
)
def test_nearest_centroids_resolves_near_ties_at_mixed_magnitudes(
    seed, dimension, magnitude
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.choice([-magnitude, 0, 0, magnitude], (n, dimension))
        + rng.integers(-2, 3, (n, dimension))
        for n in (40, 12)
    )
    nearest, distances, _ = nearest_centroids(points, centroids)
    expected = [
        find_nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(nearest.tolist(), distances.tolist())) == expected


@pytest.mark.parametrize("pattern", [[1] * 8, [1, -1] * 4], ids=["means", "deviations"])
def test_each_bound_prunes_distance_computations(pattern):
    rng = np.random.default_rng(2)
    centroids = np.outer(rng.permutation(200) * 50, pattern)
    points = centroids + rng.integers(-3, 4, centroids.shape)
    nearest, _, comparison_counts = nearest_centroids(points, centroids)
    assert nearest.tolist() == list(range(200))
    assert comparison_counts.mean() < 8


@pytest.mark.concurrent
@pytest.mark.parametrize("k, rounds", [(1, 1), (5, 0), (5, 4), (200, 2)])
def test_handles_invalid_vectors_duplicates_and_ties(spark, k, rounds):
    vectors = (np.random.default_rng(3).integers(-6, 7, (60, 3)) / 128).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [None, 1.0, 1.0],
        [math.nan] * 3,
        [1.0, 1.0, -math.inf],
    ]
    rows = [
        *enumerate(vectors + [vectors[0]] * 30 + invalid_vectors),
        (7, vectors[7]),
        (None, [0.5, -0.0, 9.0]),
    ]
    centroids, expected = brute_force_kmeans(rows, k, rounds, 3)
    assignments_df, clusters = cluster_vectors(
        create_vectors_df(spark, rows), k, rounds, 3
    )
    assert_same_rows(assignments_df.drop("compared"), expected)
    clusters = collect_rows(clusters.orderBy("cluster"))
    assert [cluster["centroid"] for cluster in clusters] == centroids
    for cluster in clusters:
        distances = [
            row["distance"] for row in expected if row["cluster"] == cluster["cluster"]
        ]
        assert select_columns(cluster, "size inertia") == {
            "size": len(distances),
            "inertia": sum(distances),
        }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_valid_vectors_returns_empty_results(spark, rows):
    assert [
        collect_rows(df) for df in cluster_vectors(create_vectors_df(spark, rows))
    ] == [[], []]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "power, k, rounds", [(20, 4, 3), (25, 1, 1), (40, 4, 3), (127, 2, 1)]
)
def test_distances_are_null_on_overflow(spark, power, k, rounds):
    def to_long_or_null(value):
        return value if value <= INT64_MAX else None

    large_value = 2.0**power
    vectors = (np.random.default_rng(4).integers(-60, 61, (40, 3)) / 128).tolist()
    rows = list(
        enumerate([*vectors, *[[large_value, 0.5, 0.0]] * 3, [1.0, -large_value, 0.0]])
    )
    centroids, expected = brute_force_kmeans(rows, k, rounds, 3)
    assignments_df, clusters_df = cluster_vectors(
        create_vectors_df(spark, rows), k, rounds, 3
    )
    expected_with_nulls = [
        row | {"distance": to_long_or_null(row["distance"])} for row in expected
    ]
    assert_same_rows(assignments_df.drop("compared"), expected_with_nulls)
    for cluster, centroid in zip(
        collect_rows(clusters_df.orderBy("cluster")), centroids, strict=True
    ):
        inertia = sum(
            row["distance"] for row in expected if row["cluster"] == cluster["cluster"]
        )
        assert select_columns(cluster, "centroid inertia") == {
            "centroid": centroid,
            "inertia": to_long_or_null(inertia),
        }


def test_query_matches_brute_force_on_sample(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample, "embeddings")
    ]
    centroids, expected = brute_force_kmeans(rows)
    for row in expected:
        distances = (
            other["distance"]
            for other in expected
            if other["cluster"] == row["cluster"]
        )
        serialized_centroid = ",".join(map(str, centroids[row["cluster"]]))
        row["cluster_inertia"] = sum(distances)
        row["inertia"] = sum(other["distance"] for other in expected)
        row["centroid_sha256"] = sha256(serialized_centroid.encode()).hexdigest()
    assert_same_rows(queries.embedding_clusters(spark, sample.path), expected)
