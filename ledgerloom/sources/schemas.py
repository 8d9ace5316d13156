"""Explicit schemas for the input tables. Neither batch nor streaming reads use schema inference."""

RANKED_KEYWORDS = "array<struct<keyword: string, score: double>>"
TOKENS = "array<struct<word: string, pos: string>>"
ENTITIES = (
    "array<struct<text: string, label: string, first_token: int, last_token: int>>"
)

TABLE_SCHEMAS = {
    "upload_messages": """
        delivery_id bigint, message_id string, received_at timestamp,
        message_attributes array<struct<attr_name: string, attr_value: string>>, body string""",
    "work_messages": """
        delivery_id bigint, message_id string, queue_name string, received_at timestamp,
        body string""",
    "stored_objects": """
        object_id bigint, bucket_name string, s3_key string, last_modified timestamp,
        size_bytes bigint, content binary""",
    "file_registry": """
        business_id string, upload_timestamp timestamp, data_type string, business_region string,
        subscription_type string, file_name string, file_size bigint, file_format string,
        s3_key string, bucket_name string, status string, ttl bigint""",
    "status_updates": """
        update_id bigint, business_id string, upload_timestamp timestamp, new_status string,
        updated_at timestamp""",
    "raw_sales_rows": """
        business_id string, upload_timestamp timestamp, row_no bigint, file_name string,
        sale_date string, category string, product string, price string, quantity string,
        total_sales string, customer_id string, payment_method string""",
    "business_notes": """
        doc_id bigint, business_id string, business_region string, subscription_type string,
        data_type string, upload_timestamp timestamp, text string""",
    "tagged_chunks": f"""
        chunk_id bigint, business_id string, upload_timestamp timestamp, batch_id int,
        sentences array<string>, tokens {TOKENS}, entities {ENTITIES},
        reviewed_sentiment string""",
    "text_vectors": """
        response_id bigint, text_hash string, embedded_at timestamp, embedding array<float>""",
    "search_entries": f"""
        entry_id bigint, business_id string, business_region string, subscription_type string,
        data_type string, file_format string, indexed_at timestamp, batch_id int,
        sentences array<string>, sentiment_analysis struct<sentiment: string, polarity: double>,
        indexed_metadata struct<
            entities: array<string>, locations: array<string>, dates: array<string>,
            numbers: array<string>, keywords: array<string>, all_terms: array<string>,
            ranked_keywords: {RANKED_KEYWORDS}>,
        embedding array<float>""",
    "search_requests": """
        request_id bigint, business_id string, business_region string, data_type string,
        from_time timestamp, to_time timestamp, query_text string, min_score double,
        embedding array<float>""",
    "word_lexicon": """
        term string, frequency bigint, is_stopword boolean, polarity double, is_piece boolean""",
    "imported_texts": """
        object_id bigint, bucket_name string, s3_key string, last_modified timestamp,
        size_bytes bigint, content binary""",
    "language_samples": "sample_id bigint, language string, text string",
    "pages": "page_id bigint, url string, html string",
}

# A JSON record in the router's output, including the ``route`` partition column.
ROUTED_MESSAGE_SCHEMA = """
    company string, event_time timestamp, data_type string, business_region string,
    subscription string, file_name string, file_size bigint, file_format string, s3_key string,
    bucket string, status string, revision bigint, route string"""

# Columns a stream requires to process a row.
REQUIRED_COLUMNS = {
    "upload_messages": ["delivery_id", "received_at"],
    "work_messages": ["delivery_id", "queue_name", "received_at"],
    "status_updates": [
        "update_id",
        "business_id",
        "upload_timestamp",
        "new_status",
        "updated_at",
    ],
    "raw_sales_rows": ["business_id", "upload_timestamp", "row_no", "file_name"],
    "business_notes": ["doc_id", "business_id", "upload_timestamp"],
    "tagged_chunks": ["chunk_id", "business_id", "upload_timestamp", "batch_id"],
    "search_entries": ["entry_id", "business_id", "indexed_at"],
}
