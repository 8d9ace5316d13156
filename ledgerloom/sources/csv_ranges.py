"""Split a CSV file of any size at record boundaries without any task reading the whole file.

The file is scanned in line-aligned byte ranges. Whether a range starts at a new record or inside a
quoted field depends on the preceding ranges. Each range is therefore parsed under both assumptions,
and a sequential pass over the small per-range summaries selects the correct parse candidates.
"""

from __future__ import annotations

import codecs
import re
from typing import BinaryIO

from ledgerloom.functions.csv_text import QUOTED_CELL_PATTERN, RECORD_PATTERN

# Maximum size of a single value in a Spark row.
MAX_VALUE_BYTES = 2**31 - 2**20

_PARSE_CANDIDATE_SCHEMA = (
    "struct<records: bigint, starts: array<bigint>, ends_open: boolean>"
)
OUTLINE_SCHEMA = f"struct<is_sound: boolean, closes: boolean, readings: array<array<{_PARSE_CANDIDATE_SCHEMA}>>>"
SPLITS_SCHEMA = "array<struct<spans: array<array<bigint>>, rows_before: bigint>>"

_QUOTED = re.compile(QUOTED_CELL_PATTERN.encode())
_RECORD = re.compile(RECORD_PATTERN.encode())
_UNTERMINATED_RECORD = re.compile(
    RECORD_PATTERN.replace(
        QUOTED_CELL_PATTERN, rf'{QUOTED_CELL_PATTERN[:-1]}(?:"|\Z)'
    ).encode()
)


def outline_range(file: BinaryIO, start: int, end: int) -> dict:
    """Summarise the lines that start in a byte range, independently of the preceding ranges.

    ``closes`` is true if a quoted field open at the start of the range would end within it.
    ``readings`` holds the parse candidates, indexed first by whether the range starts inside a
    quoted field, then by whether a later range closes a quote opened in this one.
    """
    file.seek(max(start - 1, 0))
    if start:
        file.readline(end - start + 1)
    offset = file.tell()
    lines = file.read(end - offset)
    if lines and not lines.endswith(b"\n"):
        lines += file.readline(MAX_VALUE_BYTES)
    if not offset and lines.startswith(codecs.BOM_UTF8):
        offset = len(codecs.BOM_UTF8)
        lines = lines.removeprefix(codecs.BOM_UTF8)
    return {
        "is_sound": lines.decode(errors="ignore").encode() == lines,
        "closes": bool(_QUOTED.match(b'"' + lines)),
        "readings": [
            _get_parse_candidates(lines, offset, 0),
            _get_parse_candidates(b'"' + lines, offset - 1, 1),
        ],
    }


def pieces_of(outlines: list[dict], size: int) -> list[tuple[list[list[int]], int]]:
    """Return each split's byte spans and preceding data row count, given ordered range summaries.

    Every split starts with the file's header. A file that is not valid UTF-8, or has a record too
    large for a Spark row, yields a single empty split so the whole file is reported as unreadable.
    """
    last_closing_idx = max(
        (idx for idx, outline in enumerate(outlines) if outline["closes"]), default=0
    )
    split_points, record_starts, record_count, in_quotes = [], [], 0, False
    for idx, outline in enumerate(outlines):
        candidate = outline["readings"][in_quotes][idx < last_closing_idx]
        if candidate["records"] and record_count > 1:
            split_points.append((candidate["starts"][0], record_count - 1))
        record_starts = [*record_starts, *candidate["starts"]][:2]
        record_count = record_count + candidate["records"]
        in_quotes = candidate["ends_open"]
    split_ends = [*(start for start, _ in split_points), size]
    splits = [([[0, split_ends[0]]], 0)] + [
        ([[0, record_starts[1]], [start, end]], rows_before)
        for (start, rows_before), end in zip(split_points, split_ends[1:])
    ]
    max_split_bytes = max(
        sum(end - start for start, end in spans) for spans, _ in splits
    )
    is_valid_utf8 = all(outline["is_sound"] for outline in outlines)
    return splits if is_valid_utf8 and max_split_bytes <= MAX_VALUE_BYTES else [([], 0)]


def _get_parse_candidates(
    lines: bytes, offset: int, continued_records: int
) -> list[dict]:
    """Summarise records starting in ``lines``, with an unclosed quote as literal, then as opening."""

    def scan_records(pattern: re.Pattern) -> dict:
        spans = [match.span() for match in pattern.finditer(lines)]
        return {
            "records": len(spans) - continued_records,
            "starts": [
                offset + start
                for start, _ in spans[continued_records : continued_records + 2]
            ],
            "ends_open": bool(spans) and spans[-1][1] == len(lines),
        }

    speculative_parse = scan_records(_UNTERMINATED_RECORD)
    return [
        (
            scan_records(_RECORD) | {"ends_open": False}
            if speculative_parse["ends_open"]
            else speculative_parse
        ),
        speculative_parse,
    ]
