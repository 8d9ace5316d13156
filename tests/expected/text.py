import html
import re
import sys
import unicodedata
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import groupby, takewhile

from tests.expected.dictionaries import (
    ABBREVIATIONS,
    CURRENCIES,
    MULTIPLIER_ZEROS,
    SENSITIVE_KEYS,
    SMALL_WORDS,
    UNITS,
)
from tests.support import group_rows

EMAIL = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"
DATE = r"\b\d{1,2}[/-]\d{1,2}[/-]\d{2,4}\b"
IFSC = r"\b[A-Z]{4}0[A-Z0-9]{6}\b"
NUMBER_PATTERN = r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?"

# Reference masking and redaction patterns, written for Python's Unicode-aware regex engine.
MASK_PATTERNS = {
    "PAN": r"(?i)\b[A-Z]{5}\d{4}[A-Z]\b",
    "AADHAAR": r"\b\d{4}\s?\d{4}\s?\d{4}\b",
    "TXN_ID": r"(?i)\bTXN\w+\b",
    "REF_NO": r"(?i)\bRef[:-]?\s?(?=[A-Z]*[0-9])[A-Z0-9]{6,}\b",
    "IFSC": IFSC,
    "ACCOUNT_NO": r"\b\d{9,18}\b",
    "DATE": DATE,
    "PHONE": r"\+?\d{1,3}[-.\s]??\d{2,5}[-.\s]??\d{2,5}[-.\s]??\d{2,9}",
    "EMAIL": EMAIL,
    "URL": r"(?i)(https?://|www\.)\S+",
}
REDACTION_PATTERNS = [
    r"\d{3}-\d{2}-\d{4}",
    r"\d{4}([-\s]?\d{4}){3}",
    r"\(?\d{3}\)?[-\s.]?\d{3}[-\s.]?\d{4}",
    r"(0[1-9]|1[0-2])[-/.](0[1-9]|[12][0-9]|3[01])[-/.](19|20)\d\d",
    r"((25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)",
    EMAIL,
    r"\A([A-Za-z0-9+/]{4}){4,}([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\Z",
    r"[a-zA-Z0-9]{32}",
]
PLACEHOLDER_PATTERN = f"<(?:{'|'.join(MASK_PATTERNS)})>"


def unescape_html(text):
    """Unescape HTML, allowing character references that exceed Python's default int digit limit."""
    original_limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        return html.unescape(text)
    finally:
        sys.set_int_max_str_digits(original_limit)


def strip_html(text):
    markup_pattern = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>|<(?a:[a-z/!?])[^>]*>"
    return unicodedata.normalize(
        "NFKC", re.sub(markup_pattern, "", unescape_html(text))
    )


def without_markup(text):
    text = strip_html(text)
    for rtf_pattern in (
        r"\\[a-z]+\d*|\{\\\*\\[^}]+\}|[{}]",
        r"uc0u\d+",
        r"\bu\d{4}",
        r"(?i)\AHelvetica;[\s;]*",
    ):
        text = re.sub(rtf_pattern, "", text)
    return text


def without_symbols(text):
    return "".join(
        c for c in text if c.isalnum() or c.isspace() or c in "_.,!?$₹:;'-/\"@"
    )


def replace_terms(text, replacements, protected_pattern=r"(?!)"):
    for word, replacement in replacements.items():
        optional_dot = r"(?:\.(?=\w))?" if word in ("rs", "ac", "account") else ""
        matches = list(re.finditer(rf"\b(?ai:{word})\b{optional_dot}", text))
        protected_spans = (
            [range(*match.span()) for match in re.finditer(protected_pattern, text)]
            if matches
            else []
        )
        for match in reversed(matches):
            if not any(
                match.start() < span.stop and span.start < match.end()
                for span in protected_spans
            ):
                text = text[: match.start()] + replacement + text[match.end() :]
    return text


def tidied(text):
    text = re.sub(DATE, "<DATE>", text)
    text = re.sub(r"\b(\d{5,})[\s,]+\d{1,3}(,\d{2,3})+,\d{3}\s*₹?", r"₹\1", text)
    text = re.sub(r"₹\s?\d{1,3}(,\d{2,3}){2,}", "", text)
    text = "".join(c if c in "!?.," else "".join(run) for c, run in groupby(text))
    allowed_symbols = ".,!?$₹:;'-/\"@<>%()+"
    text = "".join(
        c
        for c in text
        if c.isascii() and c.isalnum() or c.isspace() or c in allowed_symbols
    )
    spaced_tokens = (
        (
            f"{token[:-1]} {token[-1]}"
            if token[-1] in ":!?" and token[-2:-1].isalnum()
            else token
        )
        for token in text.split()
    )
    return re.sub(
        "(?i)(permanent account number) number",
        lambda m: m[1].lower(),
        " ".join(spaced_tokens),
    )


def parse_number_phrase(words):
    exponents = [MULTIPLIER_ZEROS.get(word, 0) for word in words]
    if not any(exponents):
        return sum(SMALL_WORDS[word] for word in words)
    pivot = exponents.index(max(exponents))
    coefficient = parse_number_phrase(words[:pivot]) if pivot else 1
    return coefficient * 10 ** exponents[pivot] + parse_number_phrase(
        words[pivot + 1 :]
    )


def in_digits(text):
    tokens = text.split()
    normalized = [token.strip(",.!?;:'\"").lower() for token in tokens] + [""]
    result, i = [], 0
    while i < len(tokens):
        number_match = re.fullmatch(r"([₹$]?)([0-9]+(?:\.[0-9]+)?)", normalized[i])
        number_words = list(
            takewhile(
                lambda w: w in SMALL_WORDS or w in MULTIPLIER_ZEROS, normalized[i:]
            )
        )
        if number_match and normalized[i + 1] in MULTIPLIER_ZEROS:
            value = int(
                Fraction(number_match[2]) * 10 ** MULTIPLIER_ZEROS[normalized[i + 1]]
            )
            replacement = f"{number_match[1]}{value}"
            consumed = 2
        elif len(number_words) > 1 and set(number_words) & set(MULTIPLIER_ZEROS):
            replacement = parse_number_phrase(number_words)
            consumed = len(number_words)
        else:
            replacement = SMALL_WORDS.get(tokens[i].lower(), tokens[i])
            consumed = 1
        result.append(str(replacement))
        i += consumed
    return " ".join(result)


def polished(text):
    merged_tokens = []
    for _, (token, *_) in groupby(text.split(), key=str.lower):
        if merged_tokens and (token[0] in '?!:;,.)"' or merged_tokens[-1][-1] in '("'):
            merged_tokens[-1] += token
        else:
            merged_tokens.append(token)
    return " ".join(
        token.capitalize() if previous[-1] in ".!?" else token.lower()
        for previous, token in zip([".", *merged_tokens], merged_tokens)
    )


def mask_text(text):
    counts = {}
    for pii_type, pattern in MASK_PATTERNS.items():
        prefix = "Ref: " if pii_type == "REF_NO" else ""
        text, counts[pii_type] = re.subn(pattern, f"{prefix}<{pii_type}>", text)
    return text, counts


def redact_text(text):
    counts = []
    for pattern in REDACTION_PATTERNS:
        text, count = re.subn(pattern, "<REDACTED>", text)
        counts.append(count)
    return text, counts


STAGES = {
    "markup": without_markup,
    "symbols": without_symbols,
    "currency": lambda text: replace_terms(text, CURRENCIES),
    "abbreviations": lambda text: replace_terms(text, ABBREVIATIONS, EMAIL),
    "units": lambda text: replace_terms(text, UNITS),
    "tidy": tidied,
    "numbers": in_digits,
    "polish": polished,
}


@cache
def cleaned(text):
    changed_stages = []
    for name, stage in STAGES.items():
        previous_text, text = text, stage(text)
        changed_stages += [name] * (previous_text != text)
    return text, changed_stages


def cleaned_and_masked(text):
    """Clean text and mask PII, protecting placeholders with sentinels that no stage modifies."""
    sentinels = {
        f"<{pii_type}>": f"<{'z' * (n + 1)}>"
        for n, pii_type in enumerate(MASK_PATTERNS)
    }
    for name, stage in STAGES.items():
        text = stage(text)
        if name == "symbols":
            text = mask_text(text)[0]
        if name != "markup":
            text = re.sub(PLACEHOLDER_PATTERN, lambda match: sentinels[match[0]], text)
    for placeholder, sentinel in sentinels.items():
        text = text.replace(sentinel, placeholder)
    return text


def transform_notes(tables, **columns):
    for note in tables.business_notes:
        text = note["text"]
        values = {
            name: None if text is None else transform(text)
            for name, transform in columns.items()
        }
        yield {"doc_id": note["doc_id"], **values}


def clean_corpus(tables):
    return transform_notes(
        tables,
        clean_text=lambda text: cleaned(text)[0],
        changed_stages=lambda text: cleaned(text)[1],
        chars_before=len,
        chars_after=lambda text: len(cleaned(text)[0]),
    )


def clean_corpus_masked(tables):
    return transform_notes(
        tables,
        masked_text=cleaned_and_masked,
        placeholders=lambda text: len(
            re.findall(PLACEHOLDER_PATTERN, cleaned_and_masked(text))
        ),
    )


def strip_markup(tables):
    return transform_notes(tables, plain_text=without_markup)


def pages_to_text(tables):
    for page in tables.pages:
        text = page["html"] and " ".join(strip_html(page["html"]).split())
        n_chars = None if text is None else len(text)
        yield {"page_id": page["page_id"], "plain_text": text, "n_chars": n_chars}


def filter_symbols(tables):
    emoji_pattern = re.compile("[^\x00-\uffff]+")
    return transform_notes(
        tables,
        stripped_text=without_symbols,
        marked_text=lambda text: emoji_pattern.sub("<EMOJI>", text),
        emoji_runs=lambda text: len(emoji_pattern.findall(text)),
    )


def normalize_currency_units(tables):
    return transform_notes(
        tables, normalized_text=lambda text: replace_terms(text, CURRENCIES | UNITS)
    )


def expand_abbreviations(tables):
    return transform_notes(tables, expanded_text=STAGES["abbreviations"])


def count_vocabulary_rewrites(tables):
    occurrences = []
    for note in tables.business_notes:
        text = note["text"] or ""
        email_spans = [range(*match.span()) for match in re.finditer(EMAIL, text)]
        for match in re.finditer(r"(?i)s/o\b|\w+", text):
            term, last_index = match[0].lower(), match.end() - 1
            kind = (
                "currency" if term in CURRENCIES else "unit" if term in UNITS else None
            )
            if ABBREVIATIONS.get(term, term) != term and not any(
                last_index in span for span in email_spans
            ):
                kind = "abbreviation"
            if kind:
                occurrences.append({**note, "term": term, "kind": kind})
    for (business_id, term, kind), group in group_rows(
        occurrences, "business_id term kind"
    ).items():
        n_notes = len({row["doc_id"] for row in group})
        yield dict(
            business_id=business_id,
            term=term,
            kind=kind,
            occurrences=len(group),
            notes=n_notes,
        )


def tidy_figures_marks(tables):
    return transform_notes(tables, tidy_text=tidied)


def words_to_numbers(tables):
    return transform_notes(tables, numeric_text=in_digits)


def polish_sentences(tables):
    return transform_notes(tables, polished_text=polished)


def extract_amounts(tables):
    for note in tables.business_notes:
        text = in_digits(replace_terms(note["text"] or "", CURRENCIES))
        for mention_no, mention in enumerate(
            re.findall(rf"[₹$]\.? ?{NUMBER_PATTERN}|{NUMBER_PATTERN} ?[₹$]", text), 1
        ):
            yield {
                "doc_id": note["doc_id"],
                "mention_no": mention_no,
                "business_id": note["business_id"],
                "currency": "INR" if "₹" in mention else "USD",
                "amount": float(mention.strip("₹$. ").replace(",", "")),
            }


def mask_pii(tables):
    return transform_notes(tables, masked_text=lambda text: mask_text(text)[0])


def audit_pii(tables):
    for (business_id, data_type), notes in group_rows(
        tables.business_notes, "business_id data_type"
    ).items():
        counts_per_note = [mask_text(note["text"] or "")[1] for note in notes]
        for pii_type in MASK_PATTERNS:
            if match_counts := [
                counts[pii_type] for counts in counts_per_note if counts[pii_type]
            ]:
                yield {
                    "business_id": business_id,
                    "data_type": data_type,
                    "kind": pii_type,
                    "matches": sum(match_counts),
                    "notes": len(match_counts),
                    "note_share": len(match_counts) / len(notes),
                }


def redact_sensitive_text(tables):
    return transform_notes(
        tables,
        redacted_text=lambda text: redact_text(text)[0],
        pattern_counts=lambda text: redact_text(text)[1],
    )


def redact_message_attributes(tables):
    for message in tables.upload_messages:
        for attr_no, attribute in enumerate(message["message_attributes"] or [], 1):
            if attribute:
                name, value = attribute.values()
                redacted_value = value and redact_text(value)[0]
                redacted_by = (
                    "key"
                    if name in SENSITIVE_KEYS
                    else "pattern" if redacted_value != value else None
                )
                yield {
                    "delivery_id": message["delivery_id"],
                    "attr_no": attr_no,
                    "attr_name": name,
                    "attr_value": (
                        "<REDACTED>" if redacted_by == "key" else redacted_value
                    ),
                    "redacted_by": redacted_by,
                }


def letter_bitmask(word):
    """Encode the word's set of letters as a bitmask. A single edit changes at most two bits."""
    return sum({1 << ord(letter) % 30 for letter in word})


def is_within_edit_distance(word, term, max_edits):
    """Return whether the optimal string alignment distance is at most ``max_edits``."""
    if abs(len(word) - len(term)) > max_edits or not max_edits:
        return word == term
    if not word or not term:
        return True
    if word[0] == term[0]:
        return is_within_edit_distance(word[1:], term[1:], max_edits)
    edit_offsets = [(1, 1), (1, 0), (0, 1)] + [(2, 2)] * (word[:2] == term[1::-1])
    return any(
        is_within_edit_distance(word[i:], term[j:], max_edits - 1)
        for i, j in edit_offsets
    )


@cache
def suggest_spellings(tables):
    frequencies = {
        e["term"]: e["frequency"]
        for e in tables.word_lexicon
        if e["frequency"] is not None
    }
    ranked_terms = [
        (term, letter_bitmask(term))
        for term in sorted(frequencies, key=lambda t: (-frequencies[t], t))
    ]
    word_counts = Counter(
        word.lower()
        for note in tables.business_notes
        for word in re.findall(r"\w+", note["text"] or "")
        if len(word) > 2 and word.isalpha()
    )
    rows = []
    for word in word_counts.keys() - frequencies.keys():
        word_mask = letter_bitmask(word)
        candidates = [
            term
            for term, term_mask in ranked_terms
            if (word_mask ^ term_mask).bit_count() <= 4
        ]
        matches = (
            (term, n)
            for n in (1, 2)
            for term in candidates
            if is_within_edit_distance(word, term, n)
        )
        term, distance = next(matches, (None, None))
        rows.append(
            dict(
                word=word,
                occurrences=word_counts[word],
                suggestion=term,
                distance=distance,
            )
        )
    return rows


def correct_spelling(tables):
    suggestions = {row["word"]: row["suggestion"] for row in suggest_spellings(tables)}

    def get_correction(word):
        return (
            suggestions.get(word.lower()) if len(word) > 2 and word.isalpha() else None
        )

    def apply_corrections(text):
        corrected = re.sub(
            r"\s+|(\w+)",
            lambda m: f" {get_correction(m[1]) or m[1]}" if m[1] else "",
            text,
        )
        return corrected.removeprefix(" ")

    return transform_notes(
        tables,
        corrected_text=apply_corrections,
        corrections=lambda text: sum(
            bool(get_correction(word)) for word in re.findall(r"\w+", text)
        ),
    )
