"""Keyed, format-preserving surrogate values for detected entities."""

from __future__ import annotations

import hmac
import re
from ipaddress import IPv6Address
from random import Random
from string import digits
from unicodedata import category, normalize

from ledgerloom.llm import entities
from ledgerloom.llm.names import (
    CONSONANTS_AND_VOWELS,
    generate_surrogate_name,
    detect_script,
)

# After this many collisions a format is considered exhausted, and candidates may exceed its length.
_ATTEMPTS_PER_FORMAT = 16
_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
_HEX_LETTERS = "abcdef"
_HEXADECIMAL = re.compile("[0-9a-fA-F]+")
_WORD = re.compile(r"\w+")
_STREET_NAME_AND_SUFFIX = re.compile(rf"(\w+?)({entities.GERMAN_STREETS}|)")
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


def candidate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate of the same kind and format that is unpredictable without ``key``."""
    rng = _keyed_rng(key, f"{kind} {attempt} {value}")
    extra_digits = "".join(rng.choices(digits, k=attempt // _ATTEMPTS_PER_FORMAT))
    match kind:
        case entities.EMAIL:
            # Addresses that share a domain get the same surrogate domain.
            local_part, domain = value.split("@")
            domain_name, tld = domain.rsplit(".", 1)
            domain_name = _randomize_characters(domain_name, _keyed_rng(key, domain))
            return f"{_randomize_characters(local_part, rng)}{extra_digits}@{domain_name}.{tld}"
        case entities.CARD:
            payload = value[0] + _randomize_characters(value[1:-1], rng) + extra_digits
            return f"{payload}{-entities.luhn_remainder(payload + '0') % 10}"
        case entities.IBAN:
            country = value[:2]
            account = _randomize_characters(value[4:], rng) + extra_digits
            return f"{country}{98 - entities.iban_remainder(country + '00' + account):02d}{account}"
        case entities.SSN:
            area, group, serial = (rng.randrange(1, end) for end in (666, 100, 10_000))
            return f"{area:03d}{group:02d}{serial:04d}{extra_digits}"
        case entities.PAN:
            # Preserve the fourth letter, which encodes the holder type.
            return (
                _randomize_characters(value[:3], rng)
                + value[3]
                + _randomize_characters(value[4:], rng)
                + extra_digits
            )
        case entities.AADHAAR:
            payload = (
                rng.choice(digits[2:])
                + _randomize_characters(value[1:-1], rng)
                + extra_digits
            )
            return min(
                (payload + check_digit for check_digit in digits),
                key=entities.verhoeff_remainder,
            )
        case entities.PHONE:
            first_digit = value[0] if value[0] == "0" else rng.choice(digits[2:])
            return first_digit + _randomize_characters(value[1:], rng) + extra_digits
        case entities.IP_ADDRESS:
            widths = [
                rng.randint(1, 3) if extra_digits else len(octet)
                for octet in value.split(".")
            ]
            return (
                ".".join(str(rng.choice(_OCTETS_BY_WIDTH[width])) for width in widths)
                + extra_digits[1:]
            )
        case entities.IPV6_ADDRESS:
            if extra_digits:
                return IPv6Address(rng.getrandbits(128)).compressed
            return _WORD.sub(lambda group: _number_surrogate(group[0], rng), value)
        case entities.MAC_ADDRESS:
            return _randomize_characters(value, rng, is_hexadecimal=True) + extra_digits
        case entities.STREET_ADDRESS:
            return _WORD.sub(
                lambda word: _street_word_surrogate(word[0], key, rng, extra_digits),
                value,
            )
        case entities.SECRET:
            return (
                _randomize_characters(value, rng, bool(_HEXADECIMAL.fullmatch(value)))
                + extra_digits
            )
    if detect_script(value[0]) not in CONSONANTS_AND_VOWELS:
        # Preserve the suffix of longer names, since it marks gender in most languages.
        stem = value[: max(len(value) - 2, 3)]
        return (
            _randomize_characters(stem + value[0] * len(extra_digits), rng)
            + value[len(stem) :]
        )
    return generate_surrogate_name(kind, value, attempt, rng)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format the surrogate to match the mention's grouping, case and digit script."""
    if kind == entities.SECRET:
        return surrogate
    if kind == entities.STREET_ADDRESS:
        words = iter(_WORD.findall(surrogate))
        return _WORD.sub(lambda word: _match_case(word[0], next(words)), mention)
    if (
        kind == entities.IPV6_ADDRESS
        and mention.lower() == IPv6Address(mention).exploded
    ):
        surrogate = IPv6Address(surrogate).exploded
    if kind in entities.GROUPED_KINDS:
        remaining = iter(surrogate)
        surrogate = "".join(
            [
                *(next(remaining) if char.isalnum() else char for char in mention),
                *remaining,
            ]
        )
    zero_code_point = next(
        (ord(char) - int(char) for char in mention if char.isdecimal()), ord("0")
    )
    surrogate = surrogate.translate(
        {ord(digit): zero_code_point + int(digit) for digit in digits}
    )
    return _match_case(mention, surrogate)


def _match_case(mention: str, surrogate: str) -> str:
    if mention.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if mention[0].isupper() else surrogate


def _street_word_surrogate(
    word: str, key: bytes, rng: Random, extra_digits: str
) -> str:
    """Replace an address word, preserving street types and mapping street names consistently."""
    if word in entities.STREET_WORDS:
        return word
    if word[0].isdecimal():
        return _number_surrogate("1" * len(extra_digits) + word, rng)
    name, suffix = _STREET_NAME_AND_SUFFIX.fullmatch(word).groups()
    ascii_name = "".join(normalize("NFD", letter)[0] for letter in name).encode(
        "ascii", "replace"
    )
    return (
        _randomize_characters(
            ascii_name.decode().replace("?", "s"), _keyed_rng(key, f"street {name}")
        )
        + suffix
    )


def _number_surrogate(number: str, rng: Random) -> str:
    """Randomize digits and letters, avoiding a leading zero. "0" is returned unchanged."""
    if number == "0":
        return number
    first_char = rng.choice(digits[1:] if number[0].isdecimal() else _HEX_LETTERS)
    return first_char + _randomize_characters(number[1:], rng, is_hexadecimal=True)


def _keyed_rng(key: bytes, message: str) -> Random:
    return Random(hmac.digest(key, message.encode(), "sha256"))


def _randomize_characters(value: str, rng: Random, is_hexadecimal: bool = False) -> str:
    return "".join(
        rng.choice(_replacement_alphabet(char, is_hexadecimal)) for char in value
    )


def _replacement_alphabet(char: str, is_hexadecimal: bool) -> str:
    """Return the replacement characters with the same class, case and script as ``char``."""
    if char.isdecimal():
        return digits
    if not char.isalpha():
        return char
    if char.isascii():
        alphabet = _VOWELS if char.lower() in _VOWELS else _CONSONANTS
        alphabet = _HEX_LETTERS if is_hexadecimal else alphabet
        return alphabet.upper() if char.isupper() else alphabet
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    category_and_script = category(char), detect_script(char)
    return "".join(
        other
        for other in block
        if (category(other), detect_script(other)) == category_and_script
    )
