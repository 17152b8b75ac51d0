"""Detect short licence notices in documents using fuzzy matching.

A phrase that allows k edits is split into k + 1 seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds all seeds in a single pass over the text, and fuzzy matching checks only the words around each hit.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from routeloom.llm.documents import apply_text_udf


class LicenseNotice(NamedTuple):
    """A licence label, the phrase to match, and the maximum character insertions, deletions and substitutions."""

    label: str
    phrase: str
    max_edits: int


# Names and opening words of common licences. Shorter phrases tolerate fewer edits.
LICENSE_NOTICES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("gpl", "gnu gpl", 0),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc", "creative commons", 2),
    LicenseNotice("cc-by", "cc by 4.0", 0),
    LicenseNotice("cc-by-nc", "cc by-nc", 0),
    LicenseNotice("cc-by-nd", "cc by-nd", 0),
    LicenseNotice("cc-by-sa", "cc by-sa", 0),
    LicenseNotice("public-domain", "public domain", 1),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_NUMERIC_FIELDS = "edits", "first_word", "last_word", "start", "end"
_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        *((name, pa.int64()) for name in _NUMERIC_FIELDS),
    ]
)
_RESULT_TYPE = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))])


def _normalize_text(text: bytes) -> str:
    """Lowercase ASCII letters and join the words with single spaces, adding a leading and a trailing space."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = [
            notice._replace(phrase=_normalize_text(notice.phrase.encode())[1:-1])
            for notice in notices
        ]
        if not notices or not all(
            0 <= notice.max_edits < len(notice.phrase) for notice in self._notices
        ):
            raise ValueError(
                "Give at least one notice, each with more characters than it may have edits"
            )
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self._notices
        ]

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to its (notice index, end offset in the phrase) pairs."""
        seed_index = defaultdict(list)
        for notice_idx, (_, phrase, max_edits) in enumerate(self._notices):
            for start, end in pairwise(
                len(phrase) * part // (max_edits + 1) for part in range(max_edits + 2)
            ):
                seed_index[phrase[start:end]].append((notice_idx, end))
        automaton = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            automaton.add_word(seed, entries)
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan_one(text) for text in texts.to_pylist()], _RESULT_TYPE
        )

    def _scan_one(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        raw_matches = sorted(set(self._verified(normalized)))
        return normalized.count(" ") - 1, (
            self._located(raw_matches, normalized, text) if raw_matches else []
        )

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (edits, start, end, notice index) for each whole-word span within a phrase's edit limit."""
        hits = {
            (notice_idx, last + 1 - end)
            for last, entries in self._seeds.iter(normalized)
            for notice_idx, end in entries
        }
        for notice_idx, expected_start in hits:
            _, phrase, max_edits = self._notices[notice_idx]
            word_boundaries = (
                [
                    i
                    for i in range(
                        max(pos - max_edits, 0),
                        min(pos + max_edits + 1, len(normalized)),
                    )
                    if normalized[i] == " "
                ]
                for pos in (expected_start - 1, expected_start + len(phrase))
            )
            for left_boundary, end in product(*word_boundaries):
                span, patterns = (
                    normalized[left_boundary + 1 : end],
                    self._patterns[notice_idx],
                )
                if patterns[-1].fullmatch(span):
                    yield next(
                        edits for edits, p in enumerate(patterns) if p.fullmatch(span)
                    ), left_boundary + 1, end, notice_idx

    def _located(
        self, raw_matches: list[tuple[int, int, int, int]], normalized: str, text: bytes
    ) -> list[tuple]:
        """Map matches to word and character offsets in the original text, dropping fuzzy ones that overlap a better one."""
        word_starts = list(
            accumulate(
                (len(word) + 1 for word in normalized[1:-1].split(" ")), initial=1
            )
        )
        spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        matches, matched_words = [], set()
        for edits, start, end, notice_idx in raw_matches:
            first, last = (
                bisect_right(word_starts, start) - 1,
                bisect_right(word_starts, end) - 1,
            )
            candidate_words = {
                (notice_idx, word_idx) for word_idx in range(first, last + 1)
            }
            if not edits or matched_words.isdisjoint(candidate_words):
                matched_words |= candidate_words
                label, phrase, _ = self._notices[notice_idx]
                matches.append(
                    (label, phrase, edits, first, last, spans[first][0], spans[last][1])
                )
        return sorted(matches, key=lambda match: (match[3], match))


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and licence ``matches`` ordered by position.

    Texts and phrases are normalised to space-separated words with ASCII letters lowercased, so punctuation and
    line breaks do not count as edits. A match covers whole words. It has a ``label``, ``phrase``, ``edits``,
    zero-based ``first_word`` and ``last_word``, and character offsets ``start`` and ``end`` (exclusive) in the
    original text. All exact matches are reported; a fuzzy match is dropped if it overlaps a closer or earlier
    match of the same phrase.

    Null or empty text has no words and no matches. Each row is scanned independently and in full, so null and
    duplicate ids pass through. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    scan = apply_text_udf(
        _LicenseScanner(notices).scan,
        text_col,
        from_arrow_type(_RESULT_TYPE).simpleString(),
    )
    return docs.select(id_col, scan.alias("scan")).select(id_col, "scan.*")
