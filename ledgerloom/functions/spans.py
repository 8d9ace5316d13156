"""Remove delimited spans, such as tags and comments, from text that is split into parts.

The output for a part depends on which span is open at its start and which spans a later part would
close. Each part is therefore first summarized for every possible start state. A pass over a file's
small summaries then resolves both dependencies.
"""

from __future__ import annotations

import re
from collections.abc import Container, Sequence

SPAN_SUMMARY_SCHEMA = "array<struct<still_open: int, unclosed: array<int>>>"
SPAN_CONTEXT_SCHEMA = "array<struct<open_at_start: int, closed_later: array<int>>>"


class Spans:
    """Span matcher. Each span type is an opening pattern followed by a sequence of closing patterns.

    Types are given in order of precedence, and a span matches only if all its closers are found.
    A state is the index of a sequence of pending closers, with 0 meaning no open span. Openers and
    closers must not cross part boundaries.
    """

    def __init__(self, span_types: Sequence[Sequence[str]], filler: str = ""):
        compiled = [
            tuple(re.compile(p, re.I | re.ASCII) for p in span) for span in span_types
        ]
        pending = (span[i:] for span in compiled for i in range(1, len(span)))
        self._states = [(), *dict.fromkeys(pending)]
        self._openers = [(span[0], self._states.index(span[1:])) for span in compiled]
        self._any_opener = re.compile(
            "|".join(span[0] for span in span_types), re.I | re.ASCII
        )
        self._filler = filler

    def outline(self, text: str) -> list[tuple[int, list[int]]]:
        """Summarize a part as ``(still_open, unclosed)`` for each possible start state.

        ``still_open`` is the end state of the initially open span, or 0 if it closes. ``unclosed``
        lists the states of spans that open in this part without closing.
        """
        return [self._scan(text, state, ())[:2] for state in range(len(self._states))]

    def surroundings(self, summaries: list[list[dict]]) -> list[tuple[int, list[int]]]:
        """Return each part's ``(open_at_start, closed_later)`` from a file's ordered summaries."""
        closed_later: list[list[int]] = [[]]
        for summary in summaries[:0:-1]:
            resolved = (0, *closed_later[-1])
            closed_later.append(
                [i for i, row in enumerate(summary) if row["still_open"] in resolved]
            )
        contexts, state = [], 0
        for summary, closable in zip(summaries, reversed(closed_later)):
            contexts.append((state, closable))
            opened = (s for s in summary[state]["unclosed"] if s in closable)
            state = summary[state]["still_open"] or next(opened, 0)
        return contexts

    def remove(
        self, text: str, open_at_start: int, closed_later: Container[int]
    ) -> str:
        """Remove spans from a part, inserting the filler where each span opens."""
        return self._filler.join(self._scan(text, open_at_start, closed_later)[2])

    def _scan(
        self, text: str, state: int, closed_later: Container[int]
    ) -> tuple[int, list[int], list[str]]:
        exhausted = set()

        def consume_closers(state: int, pos: int) -> tuple[int, int]:
            for i, closer in enumerate(self._states[state]):
                match = closer not in exhausted and closer.search(text, pos)
                if not match:
                    exhausted.add(closer)
                    return self._states.index(self._states[state][i:]), len(text)
                pos = match.end()
            return 0, pos

        still_open, start = consume_closers(state, 0)
        segments, unclosed, pos = [], {}, start
        while candidate := self._any_opener.search(text, pos):
            pos = candidate.start() + 1
            for opener, open_state in self._openers:
                if opener_match := opener.match(text, candidate.start()):
                    end_state, end = consume_closers(open_state, opener_match.end())
                    if not end_state or end_state in closed_later:
                        segments.append(text[start : candidate.start()])
                        start = pos = end
                        break
                    unclosed[end_state] = None
        return still_open, list(unclosed), [*segments, text[start:]]
