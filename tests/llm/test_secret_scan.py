"""Tests for secret spans against Python regexes, and for ownership-based classification. All credentials are fake."""

from __future__ import annotations

import random
import re

from strata.llm import queries
from strata.llm.secret_scan import BASE_RULES, find_secrets
from tests.llm.corpus import numbered, edge_case_rows, sha256
from tests.support import assert_rows_equal

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def find_base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def test_sample_spans_match_reference_regexes(spark, corpus_dir, sample_rows):
    doc_spans = [(doc_id, find_base_spans(text)) for doc_id, text, _ in sample_rows]
    expected = [
        (
            doc_id,
            *(spans.count(kind) for kind, *_ in SECRET_PATTERNS),
            sha256(spans),
            spans,
        )
        for doc_id, spans in doc_spans
    ]
    assert_rows_equal(
        queries.secret_findings(spark, corpus_dir).drop("n_live", "n_example"), expected
    )


def test_edge_case_spans_match_reference_regexes(documents, no_broadcast):
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "passwd'",
        "=",
        " : ",
        '"',
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "é😀",
        "\n",
    ]
    rng = random.Random(0)
    rows = edge_case_rows() + numbered(
        "".join(rng.choices(fragments, k=60)) for _ in range(200)
    )
    rows += numbered(
        [
            "token=token =abcdefg",
            "secret=abcde",
            "secret=abcdef",
            "token=abcdef " * 5000,
            "f" * 23,
        ]
    )
    scanned_df = find_secrets(documents(rows), "source", "doc_id", BASE_RULES)
    spans_expr = "array_join(transform(findings, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", spans_expr),
        [(doc_id, find_base_spans(text)) for doc_id, text, _ in rows],
    )


def test_ownership_distinguishes_examples_from_live_secrets(documents):
    shared_secret = "Zq8Lm3Xv7Bn1Kc5Td9Rf2Hw"
    single_owner_secret = "Pa4Gs6Jy0Ue8Vi2No7Cx5Mb"
    rows = [
        (1, f"use {shared_secret} or token={shared_secret}", "ann"),
        (2, shared_secret, None),
        (3, f"use {single_owner_secret}", "bob"),
        (4, f"api_key: {single_owner_secret}", "bob"),
        (5, "password = changeme db://me:hunter22@host", "cat"),
    ]
    findings_df = find_secrets(documents(rows), "source", "doc_id").selectExpr(
        "doc_id", "inline(findings)"
    )
    expected = [
        (1, "assign", 31, 60, 37, 2, 2, "example"),
        (3, "opaque", 4, 27, 4, 1, 2, "live"),
        (4, "assign", 0, 32, 9, 1, 2, "live"),
        (5, "assign", 0, 19, 11, 1, 1, "placeholder"),
        (5, "url", 22, 36, 28, 1, 1, "live"),
    ]
    assert_rows_equal(findings_df, expected)


def test_single_owner_secret_in_many_repositories_is_classified_as_example(documents):
    docs_df = documents([(n, "token=k3j4h5g6f7", "ann") for n in range(3)])
    verdicts_df = find_secrets(
        docs_df, "source", "doc_id", max_repositories=2
    ).selectExpr("findings[0].verdict")
    assert_rows_equal(verdicts_df, [("example",)] * 3)
