"""PII and secret detection using regex patterns, checksums and context keywords."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from ipaddress import AddressValueError, IPv6Address
from itertools import takewhile
from typing import NamedTuple

import regex

from ledgerloom.llm.names import CALENDAR_WORDS, FAMILY, NAME_PARTICLES, TITLES

SECRET, EMAIL, IBAN, CARD, SSN, PHONE = "secret email iban card ssn phone".split()
PAN, AADHAAR = "pan", "aadhaar"
IP_ADDRESS, IPV6_ADDRESS, MAC_ADDRESS, STREET_ADDRESS = (
    "ip_address ipv6_address mac_address street_address".split()
)
# Entity kinds whose canonical value ignores grouping and separators.
GROUPED_KINDS = (IBAN, CARD, SSN, AADHAAR, PHONE, MAC_ADDRESS)

# Street types. English ones follow the name, French and Spanish ones precede it (with optional
# particles in between), and German ones are suffixes.
_ENGLISH_STREETS = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Marg|Road|Rd|Street|St|Terrace"
_FRENCH_STREETS = "allée|avenue|boulevard|chemin|impasse|quai|rue"
_SPANISH_STREETS = "avenida|calle|paseo|plaza"
_PARTICLES = "de|del|des|du|la|las|los"
GERMAN_STREETS = "allee|gasse|platz|strasse|straße|weg"
STREET_WORDS = frozenset(
    "|".join(
        [_ENGLISH_STREETS.lower(), _FRENCH_STREETS, _SPANISH_STREETS, _PARTICLES]
    ).split("|")
)


class Mention(NamedTuple):
    """An entity's character span. All mentions of an entity share the same canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def verhoeff_remainder(digits: str) -> int:
    """Return the Verhoeff checksum: the position-permuted digits' product in dihedral group D5."""
    product = 0
    for position, digit in enumerate(map(int, reversed(digits))):
        for _ in range(position % 8):
            digit = (1, 5, 7, 6, 2, 8, 3, 0, 9, 4)[digit]
        rotation = product + digit if product < 5 else product - digit
        product = rotation % 5 + 5 * ((product < 5) != (digit < 5))
    return product


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


_SECRET_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "xoxp-")
_CUES: dict[str, Callable[[str], object]] = {
    "prefix": lambda text: any(prefix in text for prefix in _SECRET_PREFIXES),
    "setting": lambda text: "=" in text or ":" in text,
    "credential": lambda text: "eyJ" in text
    or "Bearer " in text
    or "PRIVATE KEY" in text,
    "at": lambda text: "@" in text,
    "colons": re.compile(r":[0-9a-fA-F]{0,4}:").search,
    "digit": re.compile(r"\d").search,
}

_HEX = "[0-9a-fA-F]"
_PROPER_NOUN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_STREET_NAME = (
    rf"(?:(?:{_PARTICLES})\ ){{0,2}}{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN}){{0,2}}"
)
_HOUSE_NUMBER = r"[1-9](?<![\w.,:/-].)[0-9]{0,4}[A-Za-z]?\b"

# Entries are (kind, cue, pattern). A pattern runs only if its cue is present, and its single
# capture group is the span to replace. Accepted matches are masked before later patterns run.
_PATTERNS = [
    (SECRET, "credential", r"PRIVATE\ KEY-----\s*+([A-Za-z0-9+/=\s]{16,}+)-----END"),
    (SECRET, "credential", r"(?a)(?<![\w-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})"),
    (SECRET, "credential", r"(?a)\bBearer\ (?=\S{0,256}\d)([\w.~+/-]{15,}\w)"),
    (SECRET, "at", r"://[^\s:/@\0]{0,64}:([^\s/@\0]{1,256})@"),
    (EMAIL, "at", r"(?<![\w.+-])([\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"),
    (
        SECRET,
        "prefix",
        rf"\b(?:{'|'.join(_SECRET_PREFIXES)})([A-Za-z0-9_-]{{15,}}[A-Za-z0-9])",
    ),
    (
        SECRET,
        "setting",
        r"""(?i)(?:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?\ ?
            (?:=\ ?["']? | :\ ?(?:["']|(?=\S{0,256}\d)))
            ([^\s"',;\0]{3,4096}[^\W_])""",
    ),
    (
        IBAN,
        "digit",
        r"\b([A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?:\ [A-Z\d]{4}){2,7}(?:\ \d{1,3})?))\b",
    ),
    (
        CARD,
        "digit",
        r"(?<![\w+])(\d{13,19} | \d{4}(?:[ -]\d{4}){3} | \d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    ),
    (
        MAC_ADDRESS,
        "digit",
        rf"(?<![\w:-])({_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}})(?![:-]?\w)",
    ),
    (
        IPV6_ADDRESS,
        "colons",
        rf"(?<![\w:])((?:{_HEX}{{0,4}}:){{2,7}}{_HEX}{{1,4}})(?![:.]?\w)",
    ),
    (SSN, "digit", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?!-?\w)"),
    (PAN, "digit", r"\b([A-Z]{5}\d{4}[A-Z])\b"),
    (
        AADHAAR,
        "digit",
        r"(\d(?<![\w+.].)(?<!\d[ -].)\d{3}(?:(?:[ -]\d{4}){2}|\d{8}))(?!\w|[ -]\d)",
    ),
    (IP_ADDRESS, "digit", r"(?<!\w)(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)"),
    (
        PHONE,
        "digit",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?((?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)",
    ),
    (PHONE, "digit", r"(?<!\w)\+\d{1,3}?(\d{7,10})(?!\w)"),
    (PHONE, "digit", r"(?<!\w)\+\d{1,3}[ .-](\(?\d(?:\)?[ .-]?\d){6,11})(?!\w)"),
    (
        STREET_ADDRESS,
        "digit",
        rf"""({_HOUSE_NUMBER},?\ (?:(?:{_PROPER_NOUN}\ ){{1,3}}(?:{_ENGLISH_STREETS})
            | (?i:{_FRENCH_STREETS})\ {_STREET_NAME}))\b""",
    ),
    (
        STREET_ADDRESS,
        "digit",
        rf"""\b((?:{_PROPER_NOUN}(?:{GERMAN_STREETS}) | (?i:{_SPANISH_STREETS})\ {_STREET_NAME},?)
            \ {_HOUSE_NUMBER})(?![.,:/-]\d)""",
    ),
]
_RULES = [
    (kind, cue, re.compile(pattern, re.VERBOSE)) for kind, cue, pattern in _PATTERNS
]

_VALIDATORS: dict[str, Callable[[str], bool]] = {
    IBAN: lambda value: iban_remainder(value) == 1,
    CARD: lambda value: value[0] in "23456" and luhn_remainder(value) == 0,
    IP_ADDRESS: lambda value: all(int(octet) < 256 for octet in value.split(".")),
    # A match with fewer groups is more likely a slice or a scoped name in source code.
    IPV6_ADDRESS: lambda value: len(value.replace(":", " ").split()) >= 3,
}

_NAME = r"\b\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]{1,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+)?\b"
_CAPITALISED = regex.compile(_NAME)
_WITHIN_NAME = rf" (?:\p{{Lu}}\. ?|(?:{'|'.join(NAME_PARTICLES)}) ){{0,3}}"
_CAPITALISED_RUN = regex.compile(rf"({_NAME}\.?)(?:{_WITHIN_NAME}({_NAME})){{1,5}}")


def find_mentions(text: str, given_names: Mapping[str, str]) -> list[Mention]:
    """Return all non-overlapping entity mentions in the text, sorted by position."""
    mentions = []

    def record_and_mask(kind: str, match: re.Match) -> str:
        value = _canonicalize(kind, match[1])
        if kind in _VALIDATORS and not _VALIDATORS[kind](value):
            return match[0]
        mentions.append(Mention(*match.span(1), kind, value))
        return "\0" * len(match[0])

    cues = {cue for cue, has_cue in _CUES.items() if has_cue(text)}
    for kind, cue, pattern in _RULES:
        if cue in cues:
            text = pattern.sub(partial(record_and_mask, kind), text)
    return sorted([*mentions, *_find_names(text, given_names)])


def _canonicalize(kind: str, raw_value: str) -> str:
    if kind == SECRET:
        return raw_value
    if kind == IPV6_ADDRESS:
        try:
            return IPv6Address(raw_value).compressed
        except AddressValueError:
            return ""
    normalized = "".join(
        str(int(char)) if char.isdecimal() else char for char in raw_value.lower()
    )
    return (
        "".join(filter(str.isalnum, normalized))
        if kind in GROUPED_KINDS
        else normalized
    )


def _find_names(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Find person names that start with a title or a known given name.

    Every capitalized occurrence of a detected name's words is a mention. A name may span initials
    and particles, but these are not reported.
    """
    kinds = {}
    for match in _CAPITALISED_RUN.finditer(text, overlapped=True):
        first, second, *rest = map(str.lower, [match[1], *match.captures(2)])
        if (
            first == second
            or second in TITLES
            or not (first in given_names or first in TITLES)
        ):
            continue
        rest = list(
            takewhile(lambda word: word not in TITLES.keys() | CALENDAR_WORDS, rest)
        )
        if first in given_names:
            kinds[first] = given_names[first]
        elif rest:
            kinds[second] = given_names.get(second, TITLES[first])
        if first in TITLES or second not in CALENDAR_WORDS:
            for word in [second, *rest]:
                kinds.setdefault(word, given_names.get(word, FAMILY))
    for word in _CAPITALISED.finditer(text) if kinds else ():
        if (name := word[0].lower()) in kinds:
            yield Mention(*word.span(), kinds[name], name)
