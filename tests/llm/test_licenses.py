"""The licence scan against a brute-force edit distance. The misspelt notices are made up for the tests."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from routeloom.llm import queries
from routeloom.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tests.support import collect_by_key

BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force(text: str, notice: LicenseNotice) -> list[tuple]:
    words = tokenize(text)
    spans = (
        (first, last)
        for first in range(len(words))
        for last in range(first, min(first + 8, len(words)))
    )
    matches = []
    distances = (
        (edit_distance(" ".join(words[a : b + 1]), notice.phrase), a, b)
        for a, b in spans
    )
    for edits, first, last in sorted(distances):
        if edits <= notice.max_edits and (
            not edits or all(last < a or b < first for _, _, a, b in matches)
        ):
            matches.append((notice.label, edits, first, last))
    return matches


def add_typos(phrase: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:position]
            + rng.choice(["", "x", "e", " ", "é"])
            + phrase[position + rng.randrange(2) :]
        )
    return phrase


def test_finds_all_notices_within_max_edit_distance(spark):
    rng = random.Random(1)
    notices = [
        LicenseNotice(label, phrase, max_edits)
        for max_edits, (phrase, label) in enumerate(BASE_LICENSE_PHRASES.items(), 1)
    ]

    def text(seed: int) -> str:
        phrases = (
            add_typos(rng.choice(notices).phrase, rng.randrange(5), rng)
            for _ in range(3)
        )
        return rng.choice([" ", ", ", f" {generate_text(seed, 2)} "]).join(phrases)

    rows = [(i, text(i)) for i in range(200)]
    matches_by_doc = collect_by_key(
        scan_licenses(documents(spark, rows), notices).drop("n_words")
    )
    assert {
        match.edits for matches in matches_by_doc.values() for match in matches
    } == {0, 1, 2, 3}
    for doc_id, text in rows:
        actual = [
            (match.label, match.edits, match.first_word, match.last_word)
            for match in matches_by_doc[doc_id]
        ]
        assert sorted(actual) == sorted(
            match for notice in notices for match in brute_force(text, notice)
        ), text


def test_match_offsets_refer_to_original_text(spark):
    text = "🛫 Ünder the GNU Lesser\n  General-Public LICENSE; also: (Apachee Licence). Submit license forms."
    (matches,) = scan_licenses(documents(spark, [(1, text)])).select("matches").first()
    assert [
        (match.label, match.edits, text[match.start : match.end]) for match in matches
    ] == [
        ("lgpl", 0, "Lesser\n  General-Public LICENSE"),
        ("gpl", 0, "General-Public LICENSE"),
        ("apache", 2, "Apachee Licence"),
    ]


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [
        *make_edge_case_rows(),
        (8, f"{generate_text(8, 50_000)} MIT License"),
        (9, "mit license " * 3000),
    ]
    scanned_rows = scan_licenses(documents(spark, rows)).collect()
    expected = [
        (doc_id, len(tokenize(text)), {8: 1, 9: 3000}.get(doc_id, 0))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.n_words, len(row.matches)) for row in scanned_rows
    ) == Counter(expected)


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_notice_phrase_must_be_longer_than_max_edits(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseNotice("short", "ab", 2)])


def test_query_reports_exact_and_fuzzy_matches_separately(spark, data_dir, tmp_path):
    rows = stored(data_dir, "documents", "doc_id", "text")
    rows += [(-1, "MIT license, apache licence, mit_license"), (-2, None)]
    documents(spark, [*rows, (-3, "the MIT licence")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_key(queries.license_notices(spark, str(tmp_path)))
    for doc_id, text in rows:
        words = tokenize(text)
        candidates = product(range(len(words)), BASE_LICENSE_PHRASES)
        exact_matches = [
            (start, BASE_LICENSE_PHRASES[phrase])
            for start, phrase in candidates
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in exact_matches]
        labels = sorted({label for _, label in exact_matches})
        expected = (
            len(words),
            len(exact_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert actual[doc_id][:5] == expected and set(labels) <= set(
            actual[doc_id][5].split(",")
        )
    assert actual[-1][4:] == ("mit", "apache,mit", 1.0)
    assert actual[-2][4:] == ("", "", 0.0)
    assert actual[-3][4:] == ("", "mit", pytest.approx(10 / 11))
