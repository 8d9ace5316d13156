"""Text deobfuscation for homoglyphs, accents, leetspeak, separators and repeated letters."""

from __future__ import annotations

import re
import unicodedata
from itertools import groupby

import numpy as np

SENTENCE_END = "."

# Pairs of a Cyrillic, Greek or phonetic letter and the Latin letter it resembles.
_HOMOGLYPHS = """
    аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj ԁd ԛq ԝw
    αa βb εe ηn ιi κk νv οo ρp τt υu χx ωw ıi ɑa ɡg
"""
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
_CAPITAL_HOMOGLYPHS = "ΖZ ΗH ΜM ΝN ΥY"
# Leetspeak digits and symbols with the letters they represent. "1" can mean either "i" or "l".
_LEET_DIGITS = "0o 3e 4a 5s 7t 8b 9g"
_LEET_SYMBOLS = str.maketrans("@$!", "as1")

_CHAR_REPLACEMENTS = dict(_HOMOGLYPHS.split() + _LEET_DIGITS.split())
# Symbols count as letters only within a word. Longer runs and a trailing "!" are punctuation.
_LEET_SYMBOLS_IN_WORDS = re.compile(
    r"(?=[@$!])(?:(?<=\w)(?:[@$]{1,2}(?![@$])|!(?=\w))|(?<![@$\w])[@$](?=[^\W\d]))"
)
_CAPITAL_REPLACEMENTS = dict(_CAPITAL_HOMOGLYPHS.split())
_WORD = re.compile(r"\w+")
_LATIN = re.compile("[A-Za-z]")
_ACCENTS = range(0x300, 0x370)
_SPELLED_OUT = re.compile(r"\b[^\W_]([.*_-])[^\W_](?:\1[^\W_](?![^\W_])){2,}+")
_SENTENCE_BOUNDARY = re.compile(r"""[.!?।]["')’”]*+\s|。""")
_MAX_CHAR_REPEATS = 200
_REPEATED_CHARS = re.compile(r"([^ ])\1\1++")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        char = chr(code_point)
        category = unicodedata.category(char)
        fallback = char if category[0] in "LMN" else " "
        is_ignorable = category == "Cf" or code_point in _ACCENTS
        self[code_point] = (
            None if is_ignorable else _CHAR_REPLACEMENTS.get(char, fallback)
        )
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable({ord("\x03"): SENTENCE_END})


def deobfuscate(text: str) -> str:
    """Normalize to plain lowercase, drop invisible characters and turn punctuation into spaces.

    Four or more single letters joined by the same separator are merged into one word. Characters
    that could be either "i" or "l" become "1", and a ``SENTENCE_END`` token separates sentences.
    """
    text = unicodedata.normalize("NFKD", text)
    if any(capital in text for capital in _CAPITAL_REPLACEMENTS):
        text = _WORD.sub(_replace_capital_homoglyphs, text)
    text = text.replace("I", "1").lower()
    if "@" in text or "$" in text or "!" in text:
        text = _LEET_SYMBOLS_IN_WORDS.sub(
            lambda match: match[0].translate(_LEET_SYMBOLS), text
        )
    text = _SPELLED_OUT.sub(lambda match: match[0][::2], text)
    return _SENTENCE_BOUNDARY.sub(" \x03 ", text).translate(_TRANSLATION_TABLE)


def fold_text(text: str) -> str:
    """Deobfuscate text, resolve "1" to "i" and collapse characters repeated three or more times."""
    return _REPEATED_CHARS.sub(
        r"\1", deobfuscate(text).replace("1", "i").replace(SENTENCE_END, " ")
    )


def build_skeleton(deobfuscated: str) -> tuple[str, np.ndarray]:
    """Return the form shared by a text's spelling variants, with each character's source offset.

    "i", "l" and "1" map to one letter, and each run of a repeated character collapses to one.
    """
    code_points = np.frombuffer(
        deobfuscated.replace("l", "i").replace("1", "i").encode("utf-32-le"), "<u4"
    )
    run_starts = np.flatnonzero(
        np.concatenate([[True], code_points[1:] != code_points[:-1]])
    )
    return code_points[run_starts].tobytes().decode("utf-32-le"), run_starts


def build_spelling_pattern(term: str) -> str:
    """Build a regex for a deobfuscated term that lets any letter repeat three or more times."""

    def build_run_pattern(letter: str, length: int) -> str:
        char_pattern = {"i": "[i1]", "l": "[l1]", "1": "[il1]"}.get(
            letter, re.escape(letter)
        )
        return (
            " +"
            if letter == " "
            else f"(?:{char_pattern}{{{length}}}|{char_pattern}{{3,{_MAX_CHAR_REPEATS}}})"
        )

    return "".join(
        build_run_pattern(letter, len(list(run))) for letter, run in groupby(term)
    )


def _replace_capital_homoglyphs(word: re.Match) -> str:
    """Replace capital homoglyphs, skipping all-Greek words so they fold the same in either case."""
    if not _LATIN.search(word[0]):
        return word[0]
    return "".join(_CAPITAL_REPLACEMENTS.get(letter, letter) for letter in word[0])
