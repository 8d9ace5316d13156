import math
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

from ledgerloom.conventions import SNAPSHOT_TIME
from tests.expected.annotation import (
    UPLOAD_KEY,
    digest,
    build_chunk_metadata,
    runs,
    compute_sentiment,
    text_of,
)
from tests.support import group_rows, get_key, select_columns, get_latest_by_key


def is_finite(value):
    return value is not None and math.isfinite(value)


def get_vector_error(vector):
    if not vector:
        return "missing"
    if not all(map(is_finite, vector)):
        return "invalid_values"
    return (
        "wrong_dimension"
        if len(vector) != 64
        else None if any(vector) else "zero_vector"
    )


def filter_valid_embeddings(rows, allow_zero=True):
    allowed_errors = (None, "zero_vector") if allow_zero else (None,)
    return [row for row in rows if get_vector_error(row["embedding"]) in allowed_errors]


@cache
def terms_of(text):
    return runs(text, "LMN")


def get_metadata_items(entry, name):
    return [
        item
        for item in (entry["indexed_metadata"] or {}).get(name) or []
        if item is not None
    ]


def in_scope(request, entry):
    start, end = get_key(request, "from_time to_time")
    return (
        all(
            request[name] in (None, entry[name])
            for name in ("business_id", "business_region", "data_type")
        )
        and (start is None or start <= entry["indexed_at"])
        and (end is None or entry["indexed_at"] < end)
    )


def rank_top_hits(request, hits, order, k=10):
    ranked = sorted(hits, key=lambda hit: (order(hit), hit["entry_id"]))[:k]
    return [
        {"request_id": request["request_id"], "hit_rank": rank, **hit}
        for rank, hit in enumerate(ranked, 1)
    ]


def find_nearest_neighbors(tables, cosine=False, scoped=False, k=10):
    def compute_similarity(left, right):
        norm_product = math.hypot(*left) * math.hypot(*right) if cosine else 1
        return math.fsum(a * b for a, b in zip(left, right)) / norm_product

    entries = filter_valid_embeddings(tables.search_entries, not cosine)
    for request in filter_valid_embeddings(tables.search_requests, not cosine):
        hits = (
            {
                "entry_id": entry["entry_id"],
                "score": compute_similarity(request["embedding"], entry["embedding"]),
            }
            for entry in entries
            if not scoped or in_scope(request, entry)
        )
        yield from rank_top_hits(request, hits, lambda hit: -hit["score"], k)


def knn_inner_product(tables):
    return find_nearest_neighbors(tables)


def knn_cosine_scoped(tables):
    return find_nearest_neighbors(tables, cosine=True, scoped=True)


def attach_embeddings(tables):
    latest_responses = get_latest_by_key(
        tables.text_vectors, "text_hash", "embedded_at response_id"
    )
    for chunk in tables.tagged_chunks:
        response = latest_responses.get(
            (digest(text_of(chunk)),), {"response_id": None, "embedding": None}
        )
        is_valid = bool(filter_valid_embeddings([response]))
        yield {
            "chunk_id": chunk["chunk_id"],
            "text_hash": digest(text_of(chunk)),
            "response_id": response["response_id"],
            "verdict": "ok" if is_valid else get_vector_error(response["embedding"]),
            "embedding": response["embedding"] if is_valid else None,
        }


def get_embedded_chunks(tables):
    return [
        chunk | embedding_row
        for chunk, embedding_row in zip(tables.tagged_chunks, attach_embeddings(tables))
    ]


def embedding_work_list(tables):
    non_empty_chunks = filter(text_of, get_embedded_chunks(tables))
    for (text_hash,), chunks in group_rows(non_empty_chunks, "text_hash").items():
        yield {
            "text_hash": text_hash,
            "n_chars": len(text_of(chunks[0])),
            "chunks": len(chunks),
            "businesses": len(group_rows(chunks, "business_id")),
            "first_chunk_id": min(chunk["chunk_id"] for chunk in chunks),
            "needs_embedding": chunks[0]["verdict"] != "ok",
        }


def build_search_documents(tables):
    registry_by_upload = group_rows(tables.file_registry, UPLOAD_KEY)
    columns = (
        "chunk_id business_id business_region subscription_type data_type file_format batch_id "
        "sentences text_hash polarity sentiment all_terms ranked_keywords embedding"
    )
    for chunk in filter_valid_embeddings(get_embedded_chunks(tables)):
        for file in registry_by_upload[get_key(chunk, UPLOAD_KEY)]:
            document = (
                file
                | chunk
                | compute_sentiment(tables, text_of(chunk))
                | build_chunk_metadata(tables, chunk)
            )
            yield select_columns(document, columns) | {"indexed_at": SNAPSHOT_TIME}


def validate_search_entries(tables):
    for entry in tables.search_entries:
        vector = entry["embedding"]
        if error := get_vector_error(vector):
            dimension = None if vector is None else len(vector)
            yield select_columns(entry, "entry_id business_id") | {
                "problem": error,
                "dimension": dimension,
            }


def compute_document_frequencies(tables):
    return Counter(
        term for e in tables.search_entries for term in set(terms_of(text_of(e)))
    )


def build_text_index(tables):
    doc_freqs = compute_document_frequencies(tables)
    for entry in tables.search_entries:
        terms = terms_of(text_of(entry))
        for term, count in Counter(terms).items():
            yield {
                "term": term,
                "entry_id": entry["entry_id"],
                "term_count": count,
                "positions": [
                    pos for pos, token in enumerate(terms, 1) if token == term
                ],
                "entry_length": len(terms),
                "entries_with_term": doc_freqs[term],
            }


def search_full_text(tables):
    doc_freqs = compute_document_frequencies(tables)
    entry_term_freqs = [
        (entry, Counter(terms_of(text_of(entry)))) for entry in tables.search_entries
    ]
    doc_lengths = [
        term_freqs.total() for _, term_freqs in entry_term_freqs if term_freqs
    ]
    avg_doc_length = sum(doc_lengths) / len(doc_lengths)

    def compute_bm25(term, term_freqs):
        idf = math.log(
            1 + (len(doc_lengths) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * term_freqs[term]
            / (
                term_freqs[term]
                + 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            )
        )

    for request in tables.search_requests:
        query_terms = set(terms_of(request["query_text"]))
        hits = (
            {
                "entry_id": entry["entry_id"],
                "score": sum(compute_bm25(term, term_freqs) for term in query_terms),
            }
            for entry, term_freqs in entry_term_freqs
            if in_scope(request, entry) and query_terms & term_freqs.keys()
        )
        yield from rank_top_hits(request, hits, lambda hit: -round(hit["score"], 9))


search_text_index = search_full_text


def search_phrases(tables):
    def compute_sort_key(query, terms):
        def get_ngrams(words):
            offsets = range(len(words) + 1)
            return {tuple(words[start:end]) for end in offsets for start in range(end)}

        matched_terms = set(query) & set(terms)
        padded_text = f" {' '.join(terms)} "
        phrase_length = max(
            len(ngram)
            for ngram in get_ngrams(query)
            if f" {' '.join(ngram)} " in padded_text
        )
        positions = [pos for pos, term in enumerate(terms) if term in matched_terms]
        spans = (
            b - a + 1
            for a in positions
            for b in positions
            if matched_terms <= set(terms[a : b + 1])
        )
        return -phrase_length, -len(matched_terms), min(spans)

    entries = tables.search_entries
    sentences = {
        entry["entry_id"]: [*map(terms_of, entry["sentences"] or [])]
        for entry in entries
    }
    for request in tables.search_requests:
        query, hits = terms_of(request["query_text"]), []
        for entry in (entry for entry in entries if in_scope(request, entry)):
            entry_sentences = enumerate(sentences[entry["entry_id"]], 1)
            candidates = [
                (*compute_sort_key(query, terms), i)
                for i, terms in entry_sentences
                if set(query) & set(terms)
            ]
            for neg_phrase_length, neg_match_count, span, sentence_no in sorted(
                candidates
            )[:1]:
                hit = select_columns(entry, "entry_id") | {
                    "sentence_no": sentence_no,
                    "phrase_length": -neg_phrase_length,
                }
                hit |= dict(
                    matched_terms=-neg_match_count,
                    span=span,
                    whole_phrase=-neg_phrase_length == len(query),
                )
                hits.append(hit)
        yield from rank_top_hits(
            request,
            hits,
            lambda hit: (-hit["phrase_length"], -hit["matched_terms"], hit["span"]),
        )


def search_facets(tables):
    for request in tables.search_requests:
        query_terms = set(terms_of(request["query_text"]))
        counts = Counter()
        for entry in tables.search_entries:
            if in_scope(request, entry) and (
                not query_terms or query_terms & set(terms_of(text_of(entry)))
            ):
                counts.update(
                    select_columns(
                        entry, "business_region subscription_type data_type"
                    ).items()
                )
                counts[
                    "sentiment", (entry["sentiment_analysis"] or {}).get("sentiment")
                ] += 1
                counts.update(
                    {
                        ("location", location)
                        for location in get_metadata_items(entry, "locations")
                    }
                )
        for (facet, value), count in counts.items():
            if value is not None:
                yield select_columns(request, "request_id") | dict(
                    facet=facet, facet_value=value, entries=count
                )


def search_ranked_keywords(tables):
    for request in tables.search_requests:
        query_terms, hits = set(terms_of(request["query_text"])), []
        min_score = -math.inf if request["min_score"] is None else request["min_score"]
        for entry in (e for e in tables.search_entries if in_scope(request, e)):
            scores = [
                keyword["score"]
                for keyword in get_metadata_items(entry, "ranked_keywords")
                if keyword["score"] is not None
                and keyword["score"] >= min_score
                and query_terms.intersection(terms_of(keyword["keyword"]))
            ]
            if scores:
                match_stats = {"score": max(scores), "matched_keywords": len(scores)}
                hits.append(select_columns(entry, "entry_id") | match_stats)
        yield from rank_top_hits(
            request, hits, lambda hit: (-hit["score"], -hit["matched_keywords"])
        )


def fuse_search_results(tables):
    texts = {entry["entry_id"]: text_of(entry) for entry in tables.search_entries}
    retrieved_hits = (
        hit | {"retriever": retriever, "text": texts[hit["entry_id"]]}
        for retriever in (knn_cosine_scoped, search_full_text, search_ranked_keywords)
        for hit in retriever(tables)
    )
    for hits in group_rows(retrieved_hits, "request_id").values():
        fused_hits = []
        for duplicates in group_rows(hits, "text").values():
            ranks = [
                min(h["hit_rank"] for h in group)
                for group in group_rows(duplicates, "retriever").values()
            ]
            min_entry_id = min(hit["entry_id"] for hit in duplicates)
            rrf_score = sum(1 / (60 + rank) for rank in ranks)
            fused_hits.append(
                {"entry_id": min_entry_id, "score": rrf_score, "retrievers": len(ranks)}
            )
        yield from rank_top_hits(
            hits[0], fused_hits, lambda hit: -round(hit["score"], 12)
        )


def extend_search_index(tables):
    existing_entries = [
        entry | {"entry_id": (0, entry["entry_id"])} for entry in tables.search_entries
    ]
    new_entries = [
        document | {"entry_id": (1, document["chunk_id"]), "indexed_metadata": document}
        for document in build_search_documents(tables)
    ]
    extended_tables = SimpleNamespace(
        search_entries=existing_entries + new_entries,
        search_requests=tables.search_requests,
    )
    for hit in fuse_search_results(extended_tables):
        origin, doc_id = hit["entry_id"]
        labeled_hit = hit | {"origin": ("entry", "chunk")[origin], "doc_id": doc_id}
        yield select_columns(
            labeled_hit, "request_id hit_rank origin doc_id score retrievers"
        )


def business_top_keywords(tables):
    for (business_id,), entries in group_rows(
        tables.search_entries, "business_id"
    ).items():
        scores = defaultdict(dict)
        for entry in entries:
            for word, score in (
                pair.values() for pair in get_metadata_items(entry, "ranked_keywords")
            ):
                if word is not None and is_finite(score):
                    max_scores = scores[word.lower()]
                    max_scores[entry["entry_id"]] = max(
                        score, max_scores.get(entry["entry_id"], score)
                    )
        weights = {
            word: sum(max_scores.values()) for word, max_scores in scores.items()
        }
        top_keywords = sorted(
            weights, key=lambda word: (-round(weights[word], 6), word)
        )[:20]
        for rank, word in enumerate(top_keywords, 1):
            totals = {"entries": len(scores[word]), "weight": weights[word]}
            yield {
                "business_id": business_id,
                "keyword_rank": rank,
                "keyword": word,
            } | totals


def entity_sentiment_trend(tables):
    mentions = (
        {
            "business_id": entry["business_id"],
            "entity": name,
            "month_start": entry["indexed_at"].date().replace(day=1),
            **(entry["sentiment_analysis"] or {"sentiment": None, "polarity": None}),
        }
        for entry in tables.search_entries
        for name in set(get_metadata_items(entry, "entities"))
    )
    for group in group_rows(mentions, "business_id entity month_start").values():
        polarities = [
            mention["polarity"] for mention in group if is_finite(mention["polarity"])
        ]
        yield select_columns(group[0], "business_id entity month_start") | {
            "mentions": len(group),
            "positive": sum(mention["sentiment"] == "Positive" for mention in group),
            "negative": sum(mention["sentiment"] == "Negative" for mention in group),
            "mean_polarity": sum(polarities) / len(polarities) if polarities else None,
        }
