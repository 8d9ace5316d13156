"""Regex patterns for identifiers, dates and numbers, shared by several text rules.

Quantifiers are possessive wherever that yields the same matches, because Java recurses once for
each repetition it may need to backtrack over, which would overflow the stack on long texts.
"""

from ledgerloom.functions.characters import DIGIT, WORD_END, WORD_START

_LOCAL_PART_CHAR = "[a-zA-Z0-9_.+-]"
REST_OF_EMAIL = rf"{_LOCAL_PART_CHAR}*+@[a-zA-Z0-9-]++\.[a-zA-Z0-9.-]++"

# Anchor each address to the start of a run of local-part characters or the end of the previous
# match. This keeps matching linear on long runs without an at sign, such as Base64.
EMAIL = rf"{_LOCAL_PART_CHAR}(?:(?<!{_LOCAL_PART_CHAR}.)|(?<=\G.)){REST_OF_EMAIL}"
ADJACENT_EMAILS = f"(?<!{_LOCAL_PART_CHAR})(?:{_LOCAL_PART_CHAR}{REST_OF_EMAIL})++"

DATE = f"(?={DIGIT}){WORD_START}{DIGIT}{{1,2}}[/-]{DIGIT}{{1,2}}[/-]{DIGIT}{{2,4}}{WORD_END}"
IFSC = f"(?=[A-Z]){WORD_START}[A-Z]{{4}}0[A-Z0-9]{{6}}{WORD_END}"

GROUPED_DIGITS = "[0-9]++(?:,[0-9]++)*+"
DECIMAL_NUMBER = rf"{GROUPED_DIGITS}(?:\.[0-9]++)?+"
