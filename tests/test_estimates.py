"""Check that approximate jobs match brute-force results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from ledgerloom.plans import annotation, indexing, registry, sales, search
from ledgerloom.sources.outputs import OutputFolder
from tests.expected import annotation as expected_annotation
from tests.expected import registry as expected_registry
from tests.expected import sales as expected_sales
from tests.expected import search as expected_search
from tests.support import Tables, group_rows, make_timestamp, get_key, collect_rows


def assert_is_quantile(value, values, quantile):
    values = sorted(values)
    ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
    assert any(
        abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1 for rank in ranks
    )


def get_unit_vectors(tables):
    entries = expected_search.filter_valid_embeddings(
        tables.search_entries, allow_zero=False
    )
    matrix = np.array([entry["embedding"] for entry in entries])
    index_by_id = {entry["entry_id"]: index for index, entry in enumerate(entries)}
    return index_by_id, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def write_vector_tables(folder, entry_vectors, query_vectors=()):
    common_fields = {
        "business_id": "acme",
        "indexed_at": make_timestamp(),
        "batch_id": 1,
    }
    return Tables.write(
        folder,
        search_entries=[
            {"entry_id": n, "embedding": list(v), **common_fields}
            for n, v in enumerate(entry_vectors)
        ],
        search_requests=[
            {"request_id": n, "embedding": list(v)} for n, v in enumerate(query_vectors)
        ],
    )


@pytest.fixture(params=["large_sample", "odd", "unclustered"])
def vectors(request, spark, tmp_path):
    if request.param != "unclustered":
        return request.getfixturevalue(request.param)
    points = np.random.default_rng(0).normal(size=(1550, 64))
    return write_vector_tables(tmp_path / "input", points[50:], points[:50])


def test_latency_percentiles(spark, tables):
    latencies = expected_registry.compute_latencies(tables)
    rows = collect_rows(registry.approx_processing_latency(spark, tables.path))
    assert sorted(
        get_key(row, "subscription_type data_type") for row in rows
    ) == sorted(latencies)
    for row in rows:
        seconds = latencies[get_key(row, "subscription_type data_type")]
        assert row["files"] == len(seconds)
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}_seconds"], seconds, percentile / 100)


def test_sales_profile(spark, tables):
    by_business = group_rows(expected_sales.clean_sales_rows(tables), "business_id")
    rows = collect_rows(sales.approx_sales_profile(spark, tables.path))
    assert len(rows) == len(by_business)
    for row in rows:
        sales_rows = by_business[(row["business_id"],)]
        assert row["row_count"] == len(sales_rows)
        assert row["customers"] == pytest.approx(
            len(group_rows(sales_rows, "customer_id")), rel=0.05, abs=2
        )
        assert row["products"] == pytest.approx(
            len(group_rows(sales_rows, "product")), rel=0.05, abs=2
        )
        assert_is_quantile(
            row["median_total"], [sale["total_sales"] for sale in sales_rows], 0.5
        )
        assert_is_quantile(
            row["p99_total"], [sale["total_sales"] for sale in sales_rows], 0.99
        )


def assert_frequent_words(spark, tables):
    estimates = group_rows(
        collect_rows(annotation.approx_frequent_words(spark, tables.path)),
        "business_id",
    )
    for business, chunks in group_rows(tables.tagged_chunks, "business_id").items():
        counts = expected_annotation.count_words(chunks)
        words, max_error = {
            row["word"] for row in estimates[business]
        }, counts.total() // 1000
        assert len(words) == len(estimates[business]) == min(50, len(counts))
        max_omitted_count = max(
            (counts[word] for word in counts.keys() - words), default=0
        )
        for row in estimates[business]:
            assert row["total_tokens"] == counts.total()
            assert abs(row["estimated_count"] - counts[row["word"]]) <= max_error
            assert max_omitted_count <= counts[row["word"]] + 2 * max_error


def test_frequent_words(spark, tables):
    assert_frequent_words(spark, tables)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, tmp_path):
    samples = {
        "skewed": np.random.default_rng(0).zipf(1.1, 80_000),
        "flat": np.arange(40_000),
    }
    chunks = [
        {
            "business_id": business,
            "tokens": [{"word": f"word{n}"} for n in chunk_word_ids],
        }
        for business, word_ids in samples.items()
        for chunk_word_ids in np.split(word_ids, 100)
    ]
    chunks_with_ids = (
        chunk | {"chunk_id": n, "batch_id": 1, "upload_timestamp": make_timestamp()}
        for n, chunk in enumerate(chunks)
    )
    assert_frequent_words(spark, Tables.write(tmp_path, tagged_chunks=chunks_with_ids))


def test_approximate_search_meets_recall_threshold(spark, vectors):
    entries = expected_search.filter_valid_embeddings(vectors.search_entries)
    matrix = np.array([entry["embedding"] for entry in entries])
    hits = group_rows(
        collect_rows(search.knn_approx(spark, vectors.path)), "request_id"
    )
    requests = expected_search.filter_valid_embeddings(vectors.search_requests)
    true_positives = 0
    assert len(hits) == len(requests)
    for request in requests:
        scores = dict(
            zip((entry["entry_id"] for entry in entries), matrix @ request["embedding"])
        )
        ranked_hits = sorted(
            hits[(request["request_id"],)],
            key=lambda hit: (-hit["score"], hit["entry_id"]),
        )
        assert [hit["hit_rank"] for hit in ranked_hits] == list(range(1, 11))
        assert [hit["score"] for hit in ranked_hits] == pytest.approx(
            [scores[hit["entry_id"]] for hit in ranked_hits]
        )
        true_positives += sum(
            hit["score"] >= sorted(scores.values())[-10] - 1e-9 for hit in ranked_hits
        )
    assert true_positives >= 0.97 * 10 * len(requests)


def test_approximate_search_reuses_existing_index(spark, odd, tmp_path, output_dir):
    indexing.build_vector_index(spark, odd.path, output_dir)
    without_entries = Tables.write(
        tmp_path / "input", search_requests=odd.search_requests
    )
    assert search.knn_approx(spark, without_entries.path, output_dir).count() > 0


def assert_graph_recall(spark, tables):
    index_by_id, unit_vectors = get_unit_vectors(tables)
    edges_by_entry = group_rows(
        collect_rows(indexing.approx_neighbor_graph(spark, tables.path)), "entry_id"
    )
    assert len(edges_by_entry) == len(unit_vectors)
    true_positives = 0
    for (entry_id,), edges in edges_by_entry.items():
        similarities = unit_vectors @ unit_vectors[index_by_id[entry_id]]
        similarities[index_by_id[entry_id]] = -np.inf
        edges.sort(key=lambda edge: (-edge["score"], edge["neighbor_id"]))
        assert [edge["hit_rank"] for edge in edges] == list(range(1, len(edges) + 1))
        assert len(group_rows(edges, "neighbor_id")) == len(edges) <= 24
        scores = np.array([edge["score"] for edge in edges])
        assert np.allclose(
            scores, similarities[[index_by_id[edge["neighbor_id"]] for edge in edges]]
        )
        true_positives += (scores >= np.sort(similarities)[-24] - 1e-9).sum()
    assert true_positives >= 0.9 * 24 * len(unit_vectors)


def test_neighbor_graph(spark, vectors):
    assert_graph_recall(spark, vectors)


@pytest.mark.parametrize("dimensions", [8, 16])
def test_neighbor_graph_with_low_rank_embeddings(spark, tmp_path, dimensions):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(5000, dimensions)) @ rng.normal(size=(dimensions, 64))
    assert_graph_recall(spark, write_vector_tables(tmp_path, embeddings))


def assert_stable_cells(spark, tables, output_dir, cell_count, **options):
    index_by_id, unit_vectors = get_unit_vectors(tables)
    rows = collect_rows(
        indexing.partition_vector_index(spark, tables.path, output_dir, **options)
    )
    rows.sort(key=lambda row: index_by_id[row["entry_id"]])
    assert [row["entry_id"] for row in rows] == list(index_by_id)
    cells = np.array([row["cell_id"] for row in rows])
    assert set(cells) == set(range(cell_count))
    centroids = np.array(
        [unit_vectors[cells == cell].mean(axis=0) for cell in range(cell_count)]
    )
    distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(unit_vectors)), cells]
    assert np.allclose(
        [row["distance"] for row in rows], assigned_distances, rtol=0, atol=1e-6
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).mean() >= 0.98
    assert len({(*vector, cell) for vector, cell in zip(unit_vectors, cells)}) == len(
        np.unique(unit_vectors, axis=0)
    )
    centroid_rows = collect_rows(
        OutputFolder(spark, output_dir).read("cell_centres").orderBy("cell_id")
    )
    assert np.allclose([row["centre"] for row in centroid_rows], centroids)


def test_cell_assignments_converge(spark, vectors, output_dir):
    assert_stable_cells(spark, vectors, output_dir, 32)


def test_cell_assignments_converge_with_small_k(spark, large_sample, output_dir):
    assert_stable_cells(spark, large_sample, output_dir, 4, k=4)


def test_cell_count_is_capped_by_distinct_unit_vectors(spark, tmp_path, output_dir):
    directions = np.arange(3 * 64).reshape(3, 64) % 7
    scaled_vectors = [
        direction * factor
        for direction in directions
        for factor in (1.0, 1.0, 3.0, 0.5)
    ]
    assert_stable_cells(
        spark, write_vector_tables(tmp_path / "input", scaled_vectors), output_dir, 3
    )
