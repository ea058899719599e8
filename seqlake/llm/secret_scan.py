"""Detect credentials in text using known patterns and entropy.

Three regexes produce the base spans. In addition, a sliding window scans every long run of one
character class and reports spans whose Shannon entropy is close to that of random characters from
that class, unless they are allow-listed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seqlake.llm.frames import annotate

BASE_KINDS = ("assign", "access", "hex")

# High-entropy false positives: UUIDs, integrity digests, documentation placeholders,
# alphabet and digit sequences, and multi-word identifiers or paths.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(?:1|256|384|512)-.*",
    r"(?i)^.*(?:example|placeholder|changeme|dummy).*",
    r"(?i)abcdefgh[a-z]*|0?123456789?0?",
    r"(?:^|(?<=[-_/+=]))(?:[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]*+(?=[-_/+=]|$)",
)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE_CHARACTER = "[A-Za-z0-9+/_=-]"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding ``window`` size and entropy threshold in bits per character."""

    name: str
    characters: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("hex", "[0-9A-Fa-f]", 24, 3.35),
    CharacterClass("base32", "[A-Z0-9]", 20, 3.6),
    CharacterClass("base64", "[A-Za-z0-9+/_-]", 20, 3.9),
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets, checking the character ``classes`` from narrowest to widest.

    A window is suppressed if matches of the ``allow_list`` patterns in its candidate string cover
    at least half of it. Base spans are never suppressed.
    """

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a ``secrets`` column of (kind, start, end) spans, ordered by start and kind.

        Offsets are in code points. The kinds are `BASE_KINDS`, then ``entropy_<class>`` for
        high-entropy spans not contained in a single earlier span. Null or empty texts have no
        spans. Each row is scanned independently and in full. An existing ``secrets`` column is
        replaced; other columns are preserved.
        """
        schema = "secrets array<struct<kind:string,start:long,end:long>>"
        return annotate(docs, self._scan_texts, schema, "text")

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace secret spans in ``text`` with ``mask``, merging overlaps. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> list[pa.Array]:
            pairs = zip(texts.to_pylist(), self._spans_of_all(texts), strict=True)
            redacted = [
                text and _mask_spans(text, spans, mask) for text, spans in pairs
            ]
            return [pa.array(redacted, pa.string())]

        return annotate(docs, redact_batch, "text string", "text")

    def _scan_texts(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(self._spans_of_all(texts), pa.list_(_SPAN_TYPE))]

    def _spans_of_all(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, converting only texts that may match to Python strings."""
        candidate = re.compile(self._candidate_pattern())
        prefilter = f"(?i:{_ASSIGNMENT_PATTERN.pattern})|{_ACCESS_KEY_PATTERN.pattern}|{_HEX_PATTERN.pattern}|{candidate.pattern}"
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter).fill_null(False)
        ):
            text = texts[row].as_py()
            entropy_spans = (
                span
                for match in candidate.finditer(text)
                for span in self._random(match)
            )
            spans_by_row[row] = _combine_spans(
                list(_find_pattern_spans(text)), list(entropy_spans)
            )
        return spans_by_row

    def _candidate_pattern(self) -> str:
        return f"{_CANDIDATE_CHARACTER}{{{min(charset.window for charset in self.classes)},}}"

    def _random(self, candidate: re.Match) -> Iterator[Span]:
        """Yield the high-entropy spans of a candidate string for each character class."""
        prefix_sums = None
        for charset in self.classes:
            for run in re.finditer(
                f"{charset.characters}{{{charset.window},}}", candidate[0]
            ):
                entropies = enumerate(
                    window_entropies(run[0], charset.window), run.start()
                )
                starts = np.fromiter(
                    (i for i, bits in entropies if bits >= charset.min_bits), int
                )
                if not len(starts):
                    continue
                if prefix_sums is None:
                    prefix_sums = self._allowed_before(candidate[0])
                n_allowed = prefix_sums[starts + charset.window] - prefix_sums[starts]
                for bounds in _merge_windows(
                    starts[2 * n_allowed < charset.window], charset.window, *run.span()
                ):
                    yield f"entropy_{charset.name}", *(
                        candidate.start() + pos for pos in bounds
                    )

    def _allowed_before(self, candidate: str) -> np.ndarray:
        """Return the number of allow-listed characters before each position."""
        is_allowed = np.zeros(len(candidate) + 1, bool)
        for pattern in self.allow_list:
            for match in re.finditer(pattern, candidate):
                is_allowed[match.start() + 1 : match.end() + 1] = True
        return is_allowed.cumsum()


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield each sliding window's Shannon entropy in bits per character, updated incrementally.

    The entropy is log2(window) - sum(count * log2(count)) / window.
    """
    n_log_n = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        if end >= window:
            yield (n_log_n[window] - total) / window
            outgoing = text[end - window]
            total -= n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] - 1]
            counts[outgoing] -= 1


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", *match.span()
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def _merge_windows(
    starts: np.ndarray, window: int, run_start: int, run_end: int
) -> Iterator[tuple[int, int]]:
    """Merge windows into spans, including adjacent gaps that are too short to score."""
    for group in np.split(starts, np.flatnonzero(np.diff(starts) >= 2 * window) + 1):
        if len(group):
            start = int(group[0])
            end = int(group[-1]) + window
            yield run_start if start - run_start < window else start, (
                run_end if run_end - end < window else end
            )


def _combine_spans(base_spans: list[Span], entropy_spans: list[Span]) -> list[Span]:
    """Return all spans sorted by start, dropping entropy spans contained in an earlier span."""
    spans, max_end = [], 0
    for span in sorted(base_spans + entropy_spans, key=lambda span: span[1]):
        kind, _, end = span
        if kind in BASE_KINDS or end > max_end:
            spans.append(span)
        max_end = max(max_end, end)
    return spans


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            parts += text[max_end:start], mask
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]
