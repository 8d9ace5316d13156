"""Patterns and placeholders for masking PII and redacting secrets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from ledgerloom.functions.characters import (
    DIGIT,
    NOT_SPACE,
    SPACE,
    WORD,
    WORD_END,
    WORD_START,
    replace_in_order,
    rewrite_matches,
)
from ledgerloom.functions.columns import constant_map
from ledgerloom.functions.patterns import DATE, EMAIL, IFSC

REDACTED = "<REDACTED>"


def _to_unicode_pattern(pattern: str) -> str:
    """Replace ``\\d`` and ``\\s`` with their Unicode-aware character classes."""
    return pattern.replace(r"\d", DIGIT).replace(r"\s", SPACE)


def _word(first: str, pattern: str) -> str:
    """Build a case-insensitive whole-word regex, with a lookahead on ``first`` to fail fast."""
    return _to_unicode_pattern(f"(?i)(?={first}){WORD_START}{pattern}{WORD_END}")


# Personal and financial identifiers, as PII type -> (pattern, replacement). Specific number formats
# must come before PHONE, whose pattern would match any of them.
PII_RULES = {
    "PAN": (_word(r"[A-Z]{5}\d", r"[A-Z]{5}\d{4}[A-Z]"), "<PAN>"),
    "AADHAAR": (_word(r"\d", r"\d{4}\s?\d{4}\s?\d{4}"), "<AADHAAR>"),
    "TXN_ID": (_word("T", f"TXN{WORD}++"), "<TXN_ID>"),
    "REF_NO": (
        _word("R", r"Ref[:-]?\s?(?=[A-Z]*+[0-9])[A-Z0-9]{6,}+"),
        "Ref: <REF_NO>",
    ),
    "IFSC": (IFSC, "<IFSC>"),
    "ACCOUNT_NO": (_word(r"\d", r"\d{9,18}"), "<ACCOUNT_NO>"),
    "DATE": (DATE, "<DATE>"),
    "PHONE": (
        _to_unicode_pattern(r"\+?\d{1,3}[-.\s]??\d{2,5}[-.\s]??\d{2,5}[-.\s]??\d{2,9}"),
        "<PHONE>",
    ),
    "EMAIL": (EMAIL, "<EMAIL>"),
    "URL": (rf"(?i:https?://|www\.){NOT_SPACE}++", "<URL>"),
}

# Patterns that must be redacted from logs, in the order they are applied.
SECRET_PATTERNS = {
    "social_security_number": _to_unicode_pattern(r"\d{3}-\d{2}-\d{4}"),
    "card": _to_unicode_pattern(r"\d{4}(?:[-\s]?\d{4}){3}"),
    "phone": _to_unicode_pattern(r"\(?\d{3}\)?[-\s.]?\d{3}[-\s.]?\d{4}"),
    "birth_date": _to_unicode_pattern(
        r"(0[1-9]|1[0-2])[-/.](0[1-9]|[12][0-9]|3[01])[-/.](19|20)\d\d"
    ),
    "ip_address": (
        r"(?=[0-9])((25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)\.){3}"
        r"(25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"
    ),
    "email": EMAIL,
    "base64": r"\A(?:[A-Za-z0-9+/]{4}){4,}+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z",
    "key": "[a-zA-Z0-9]{32}",
}

# Attribute names whose values are always treated as secret. Matching is case-sensitive.
SENSITIVE_KEYS = [
    "username",
    "password",
    "Authorization",
    "authorization",
    "api_key",
    "X-API-KEY",
    "email",
    "first_name",
    "firstname",
    "name",
    "full_name",
    "fullname",
    "last_name",
    "lastname",
    "phone_number",
    "gift_card_number",
    "giftcard_number",
    "credit_card_number",
    "creditcard",
]

PLACEHOLDER = f"<(?:{'|'.join(PII_RULES)})>"


def mask_pii(text: Column) -> Column:
    """Replace personal and financial identifiers with typed placeholders."""
    return replace_in_order(text, PII_RULES.values())


def redact_secrets(text: Column) -> Column:
    return replace_in_order(
        text, ((pattern, REDACTED) for pattern in SECRET_PATTERNS.values())
    )


def restore_placeholders(text: Column) -> Column:
    """Restore the casing and underscores that text cleaning removed from placeholders."""
    placeholder_map = constant_map(
        {
            f"<{pii_type.lower().replace('_', '')}>": f"<{pii_type}>"
            for pii_type in PII_RULES
        }
    )
    return rewrite_matches(text, "<[a-z]++>", lambda cleaned: placeholder_map[cleaned])


def count_placeholders(text: Column) -> Column:
    return regexp_count(text, lit(PLACEHOLDER))
