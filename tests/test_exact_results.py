"""Compare each deterministic batch job to its brute-force reference on sample and edge-case data."""

import pytest

from ledgerloom.plans import (
    annotation,
    indexing,
    queues,
    registry,
    router,
    sales,
    search,
    store,
    text,
    workers,
)
from tests.expected import annotation as expected_annotation
from tests.expected import files as expected_files
from tests.expected import messages as expected_messages
from tests.expected import registry as expected_registry
from tests.expected import sales as expected_sales
from tests.expected import search as expected_search
from tests.expected import text as expected_text
from tests.support import assert_job_matches, assert_same_rows, result_of

JOBS = {
    expected_messages: [
        router.parse_upload_events,
        router.extract_file_metadata,
        router.split_region_tier,
        router.route_uploads,
        queues.validate_work_messages,
        queues.dead_letter_messages,
    ],
    expected_registry: [
        registry.upsert_file_registry,
        registry.apply_status_updates,
        registry.audit_status_transitions,
        registry.files_by_region_tier,
        registry.files_by_business_type,
        registry.expire_registry_rows,
        registry.find_stalled_files,
    ],
    expected_files: [
        store.list_storage_prefixes,
        store.reconcile_store_registry,
        store.read_sales_csv,
        store.decode_text_files,
        store.map_column_aliases,
        store.load_inventory_files,
        store.load_marketing_files,
        workers.run_worker_queue,
        workers.load_sales_files,
        workers.ingest_uploads_end_to_end,
        workers.try_batch_tier,
    ],
    expected_sales: [
        sales.clean_sales_rows,
        sales.rejected_sales_rows,
        sales.load_sales_records,
        sales.upsert_sales_records,
        sales.sales_load_outcomes,
        sales.sales_quality_report,
        sales.sales_control_totals,
    ],
    expected_text: [
        text.clean_corpus,
        text.clean_corpus_masked,
        text.strip_markup,
        text.pages_to_text,
        text.filter_symbols,
        text.normalize_currency_units,
        text.expand_abbreviations,
        text.count_vocabulary_rewrites,
        text.tidy_figures_marks,
        text.words_to_numbers,
        text.polish_sentences,
        text.extract_amounts,
        text.mask_pii,
        text.audit_pii,
        text.redact_sensitive_text,
        text.suggest_spellings,
        text.correct_spelling,
        queues.redact_message_attributes,
    ],
    expected_annotation: [
        annotation.chunk_notes,
        annotation.chunk_subwords,
        annotation.split_sentences,
        annotation.extract_rule_entities,
        annotation.score_sentiment,
        annotation.flag_noise_tokens,
        annotation.keyword_metadata,
        annotation.file_keyword_metadata,
        annotation.noise_profiles,
    ],
    expected_search: [
        indexing.attach_embeddings,
        indexing.embedding_work_list,
        indexing.build_search_documents,
        indexing.validate_search_entries,
        indexing.build_text_index,
        search.knn_inner_product,
        search.knn_cosine_scoped,
        search.search_full_text,
        search.search_text_index,
        search.search_phrases,
        search.search_facets,
        search.search_ranked_keywords,
        search.fuse_search_results,
        search.extend_search_index,
        search.business_top_keywords,
        search.entity_sentiment_trend,
    ],
}

CASES = [
    pytest.param(job, models, id=job.__name__)
    for models, jobs in JOBS.items()
    for job in jobs
]


@pytest.mark.concurrent
@pytest.mark.parametrize("job, models", CASES)
def test_matches_reference_on_sample_data(spark, sample, job, models):
    assert_same_rows(
        result_of(spark, sample, job), getattr(models, job.__name__)(sample)
    )
    assert result_of(spark, sample, job)


@pytest.mark.concurrent
@pytest.mark.parametrize("job, models", CASES)
def test_matches_reference_on_edge_cases(spark, odd, job, models):
    assert_job_matches(spark, odd, job, models)
