import hashlib
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import groupby

from ledgerloom.conventions import SNAPSHOT_TIME
from tests.expected.dictionaries import ENTITY_SCORES, TAG_SCORES
from tests.expected.text import DATE, EMAIL, NUMBER_PATTERN, IFSC
from tests.support import group_rows, get_key, select_columns

UPLOAD_KEY = "business_id upload_timestamp"


def sliding_windows(tokens, size=512, overlap=50):
    return [
        tokens[start : start + size] for start in range(0, len(tokens), size - overlap)
    ]


def split_into_sentences(text):
    parts = (part.strip() for part in re.split(r"(?<=[.!?])\s+", text))
    return [part for part in parts if len(part) > 1]


def text_of(row):
    return " ".join(
        sentence for sentence in row["sentences"] or [] if sentence is not None
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs(text, categories):
    groups = groupby(text or "", key=lambda c: unicodedata.category(c)[0] in categories)
    return ["".join(run).lower() for is_match, run in groups if is_match]


def get_non_null_items(row, column, field):
    return [item for item in row[column] or [] if item and item[field] is not None]


def normalize_word(word):
    return "".join(
        c for c in word.strip() if c.isalnum() or c.isspace() or c == "_"
    ).lower()


@cache
def lexicon_of(tables):
    return {entry["term"]: entry for entry in tables.word_lexicon}


def noise_reason(tables, norm):
    reasons = {
        "stopword": lexicon_of(tables).get(norm, {}).get("is_stopword"),
        "short": len(norm) < 3,
        "repeated": any(len(list(run)) > 2 for _, run in groupby(norm)),
        "digits": norm.isdecimal(),
    }
    return next((reason for reason, applies in reasons.items() if applies), None)


def compute_sentiment(tables, text):
    polarities = (
        lexicon_of(tables).get(word, {}).get("polarity") for word in runs(text, "L")
    )
    scores = [Fraction(str(score)) for score in polarities if score is not None]
    mean = sum(scores) / max(len(scores), Fraction(1))
    label = (
        "Neutral"
        if abs(mean) <= Fraction(1, 5)
        else "Positive" if mean > 0 else "Negative"
    )
    return {"scored_words": len(scores), "polarity": float(mean), "sentiment": label}


def get_tagged_words(chunk):
    tagged_words = (
        (token["word"], (token["pos"] or "").upper())
        for token in get_non_null_items(chunk, "tokens", "word")
    )
    return [
        (word.strip(), *TAG_SCORES[tag])
        for word, tag in tagged_words
        if tag in TAG_SCORES
    ]


def build_chunk_metadata(tables, chunk):
    entities = [
        (entity["text"].strip(), *ENTITY_SCORES.get(entity["label"], ("entities", 0.5)))
        for entity in get_non_null_items(chunk, "entities", "text")
    ]
    first_by_norm = {}
    for candidate in entities + get_tagged_words(chunk):
        first_by_norm.setdefault(normalize_word(candidate[0]), candidate)
    keywords = [
        candidate
        for norm, candidate in first_by_norm.items()
        if not noise_reason(tables, norm)
    ]
    return {
        **{
            name: sorted(word for word, group, _ in keywords if group == name)
            for name in ("entities", "locations", "dates", "numbers", "keywords")
        },
        "all_terms": sorted(word for word, _, _ in keywords),
        "ranked_keywords": [
            {"keyword": word, "score": score}
            for word, _, score in sorted(keywords, key=lambda candidate: -candidate[2])
        ],
    }


def count_words(chunks):
    sorted_chunks = sorted(
        chunks, key=lambda chunk: get_key(chunk, "upload_timestamp batch_id chunk_id")
    )
    return Counter(
        token["word"].lower()
        for chunk in sorted_chunks
        for token in get_non_null_items(chunk, "tokens", "word")
        if len(token["word"]) > 2 and token["pos"] != "PUNCT"
    )


def noise_words(chunks):
    counts = count_words(chunks)
    entity_names = {
        "".join(re.findall(r"[\w\s]", entity["text"].lower()))
        for chunk in chunks
        for entity in get_non_null_items(chunk, "entities", "text")
    }
    return sorted(set(sorted(counts, key=counts.get, reverse=True)[:50]) - entity_names)


def chunk_notes(tables, size=512, overlap=50):
    for note in tables.business_notes:
        for batch_id, window in enumerate(
            sliding_windows((note["text"] or "").split(), size, overlap), 1
        ):
            yield {
                "doc_id": note["doc_id"],
                "batch_id": batch_id,
                "token_count": len(window),
                "chunk_text": " ".join(window),
            }


@cache
def pieces_of(tables, word, mark=""):
    prefixes = (mark + word[:length] for length in range(1, len(word) + 1))
    matches = [
        prefix
        for prefix in prefixes
        if lexicon_of(tables).get(prefix, {}).get("is_piece")
    ]
    if not matches or len(word) > 100:
        return [None]
    remainder = (mark + word)[len(matches[-1]) :]
    tail = pieces_of(tables, remainder, "##") if remainder else []
    return tail if tail == [None] else [matches[-1], *tail]


def split_subword_windows(tables, text):
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    unaccented = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    words = re.findall(r"[^\W_]+|\S", unaccented)
    pieces = [piece for word in words for piece in pieces_of(tables, word)]
    for batch_id, window in enumerate(sliding_windows(pieces), 1):
        yield {
            "batch_id": batch_id,
            "piece_count": len(window),
            "unknown_pieces": window.count(None),
            "chunk_text": " ".join(filter(None, window)).replace(" ##", ""),
        }


def chunk_subwords(tables):
    for note in tables.business_notes:
        for window in split_subword_windows(tables, note["text"]):
            yield select_columns(note, "doc_id") | window


def split_sentences(tables):
    for note in tables.business_notes:
        for sentence_no, sentence in enumerate(
            split_into_sentences(note["text"] or ""), 1
        ):
            yield {
                "doc_id": note["doc_id"],
                "sentence_no": sentence_no,
                "sentence": sentence,
            }


def extract_rule_entities(tables):
    patterns = {
        "IFSC": IFSC,
        "TRANSACTION_ID": r"\bTXN\d{6,}\b",
        "DATE": DATE,
        "MONEY": rf"[₹$]\s?{NUMBER_PATTERN}",
        "EMAIL": EMAIL,
    }
    for note in tables.business_notes:
        for label, pattern in patterns.items():
            for match in re.finditer(pattern, note["text"] or ""):
                yield {
                    "doc_id": note["doc_id"],
                    "label": label,
                    "start_pos": match.start() + 1,
                    "entity_text": match[0].rstrip("."),
                }


def score_sentiment(tables):
    for chunk in tables.tagged_chunks:
        yield {
            "chunk_id": chunk["chunk_id"],
            **compute_sentiment(tables, text_of(chunk)),
        }


def flag_noise_tokens(tables):
    occurrences = (
        {"norm": normalize_word(token["word"]), "chunk_id": chunk["chunk_id"]}
        for chunk in tables.tagged_chunks
        for token in get_non_null_items(chunk, "tokens", "word")
    )
    for (norm,), group in group_rows(occurrences, "norm").items():
        yield {
            "norm": norm,
            "occurrences": len(group),
            "chunks": len(group_rows(group, "chunk_id")),
            "noise_reason": noise_reason(tables, norm),
        }


def keyword_metadata(tables):
    for chunk in tables.tagged_chunks:
        yield {"chunk_id": chunk["chunk_id"], **build_chunk_metadata(tables, chunk)}


def file_keyword_metadata(tables):
    for chunks in group_rows(tables.tagged_chunks, UPLOAD_KEY).values():
        entity_norms = {
            normalize_word(e["text"])
            for chunk in chunks
            for e in get_non_null_items(chunk, "entities", "text")
        }
        first_by_norm = {norm: (norm, "entities", 0.9) for norm in entity_norms}
        for candidate in get_tagged_words(
            min(chunks, key=lambda c: get_key(c, "batch_id chunk_id"))
        ):
            first_by_norm.setdefault(normalize_word(candidate[0]), candidate)
        for norm in first_by_norm.keys() - noise_words(chunks):
            if not noise_reason(tables, norm):
                keyword_fields = zip(
                    ("keyword", "keyword_group", "score"), first_by_norm[norm]
                )
                yield select_columns(chunks[0], UPLOAD_KEY) | dict(keyword_fields)


def noise_profiles(tables):
    for (business_id,), chunks in group_rows(
        tables.tagged_chunks, "business_id"
    ).items():
        yield dict(
            business_id=business_id,
            last_updated=SNAPSHOT_TIME,
            noise_words=noise_words(chunks),
        )
