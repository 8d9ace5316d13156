from datetime import datetime, time, timezone

import pytest

from ledgerloom.plans import search
from tests.expected import sales as expected_sales
from tests.expected import search as expected_search
from tests.support import group_rows, collect_rows


def test_retrieves_passages_and_sales_per_request(spark, tables):
    hits = group_rows(expected_search.fuse_search_results(tables), "request_id")
    sales_by_business = group_rows(
        expected_sales.upsert_sales_records(tables), "business_id"
    )
    contexts = group_rows(
        collect_rows(search.retrieve_context(spark, tables.path)), "request_id"
    )
    assert len(contexts) == len(tables.search_requests)
    for request in tables.search_requests:
        (context,) = contexts[(request["request_id"],)]
        top_entry_ids = [hit["entry_id"] for hit in hits[(request["request_id"],)][:5]]
        assert [passage["entry_id"] for passage in context["passages"]] == top_entry_ids
        for rank, passage in enumerate(context["passages"], 1):
            assert f"[{rank}] {' '.join(passage['text'].split())}" in context["prompt"]

        is_sales_request = (request["data_type"] or "sales").lower() == "sales"
        expects_sales = is_sales_request and request["business_id"] is not None
        assert ("sales" in context["retrievers"]) == expects_sales
        sale_totals = [
            sale["total_sales"]
            for sale in sales_by_business[(request["business_id"],)]
            for day_start in [datetime.combine(sale["sale_date"], time(), timezone.utc)]
            if expects_sales
            and expected_search.in_scope(request, request | {"indexed_at": day_start})
        ]
        assert context["sales_records"] == len(sale_totals)
        assert context["sales_revenue"] == pytest.approx(sum(sale_totals), abs=0.01)
        assert (
            bool(context["products"])
            == ("\nSales: " in context["prompt"])
            == bool(sale_totals)
        )
        assert context["prompt"].endswith(
            " ".join((request["query_text"] or "").split())
        )


def test_passage_and_product_limits_are_configurable(spark, sample):
    rows = collect_rows(
        search.retrieve_context(spark, sample.path, passages=12, products=2)
    )
    assert [
        max(len(row[name]) for row in rows) for name in ("passages", "products")
    ] == [12, 2]
