"""Tests for detecting credentials and their components. All credentials here are fake."""

import random

import pytest

from starloom.llm import queries
from starloom.llm.secret_scan import STRONG_KINDS, scan_secrets
from tests.llm.brute_force import find_strong_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, digest, documents, collect_sorted_by_doc_id

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0ForTheTest/" * 2 + "Zz9+"


def _find_secrets(spark, *texts: str, **options) -> list[list[tuple[str, str]]]:
    rows = collect_sorted_by_doc_id(scan_secrets(documents(spark, texts), **options))
    return [
        [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans]
        for row in rows
    ]


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        *(
            "token",
            "TOKEN",
            "Api_Key",
            "apikey",
            "passwd",
            "paſſword",
            "secret",
            "=",
            ":",
            " ",
        ),
        *('"', "'", "abc", "abcdef", "0123456789ab", "AKIA", "MADEUP00"),
        *("😀", "é", "\n", "\n\n", "."),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        *("".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(1500)),
    ]
    rows = collect_sorted_by_doc_id(scan_secrets(documents(spark, texts)))
    actual = [
        [tuple(span) for span in row.spans if span.kind in STRONG_KINDS] for row in rows
    ]
    assert actual == [find_strong_secrets(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(STRONG_KINDS)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    assert _find_secrets(
        spark, "😀 \"Api_Key\" : 'madeup'", "password=short", f"token={FAKE_ACCESS_KEY}"
    ) == [
        [("assign", "Api_Key\" : 'madeup")],
        [],
        [("assign", f"token={FAKE_ACCESS_KEY}"), ("access", FAKE_ACCESS_KEY)],
    ]


def test_reports_weak_matches_only_with_complementary_match(spark):
    assert _find_secrets(
        spark,
        f"see {FAKE_SECRET_KEY} and pin=4711",
        "user=ann at https://db.example.com",
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}",
        "user=ann\npwd=x1y2",
        "postgres://ann:x1y2@db.example.com/shop",
        "10.0.0.1:22 password: made-up",
    ) == [
        [],
        [],
        [("access", FAKE_ACCESS_KEY), ("random", FAKE_SECRET_KEY)],
        [("account", "ann"), ("passphrase", "x1y2")],
        [
            ("endpoint", "postgres://ann:x1y2@db.example.com/shop"),
            ("url_password", "x1y2"),
        ],
        [("endpoint", "10.0.0.1:22"), ("assign", "password: made-up")],
    ]


def test_does_not_link_matches_across_scopes(spark):
    separators = ["\n\n", "\r\n \r\n", "\n[other]\n"]
    assert _find_secrets(spark, *(f"user=ann{sep}pwd=x1y2" for sep in separators)) == [
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("reach", [7, 40])
def test_links_matches_within_max_distance_at_any_offset(spark, reach):
    cases = [(offset, gap) for offset in range(45) for gap in (1, reach, reach + 1)]
    orders = [(FAKE_ACCESS_KEY, FAKE_SECRET_KEY), (FAKE_SECRET_KEY, FAKE_ACCESS_KEY)]
    texts = [
        f"{'😀' * offset}{a}{' ' * gap}{b}" for a, b in orders for offset, gap in cases
    ]
    span_counts = [len(spans) for spans in _find_secrets(spark, *texts, reach=reach)]
    assert span_counts == [2 if gap <= reach else 1 for _, gap in cases] * 2


def test_reports_all_matches_in_large_scope(spark):
    (spans,) = _find_secrets(spark, "user=ann pwd=x1y2 " * 20_000)
    assert len(spans) == 40_000


def test_query_counts_and_hashes_strong_spans(spark, sample_dir, sample_texts):
    for row in queries.secret_spans(spark, sample_dir).collect():
        spans = find_strong_secrets(sample_texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == digest(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in STRONG_KINDS
        )
