"""Tests for secret scanning. All credentials are fake and grant no access."""

import random
import re

from logfold.llm.secrets import scan_secrets
from tests.comparing import rows
from tests.llm.corpus import documents, generate_text

ACCESS_KEY = "AKIA" + "TEST" * 4
OPAQUE_KEY = "madeUp_0123456789_forTests"

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_SECRET_RULES = (
    ("assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *(
            "token",
            "Api_Key",
            "PASSWD",
            "ſecret",
            "=",
            ": ",
            '"',
            " ",
            "\n",
            "😀",
            "abc",
        ),
        *("token=", "0123456789ab", "AKIA", ACCESS_KEY, "f" * 24),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        f"{generate_text(1, 30_000)} {ACCESS_KEY}",
    ]
    texts += ["secret=not-real " * 5000, "a" * 200_000]

    results = rows(scan_secrets(documents(spark, enumerate(texts))).documents)
    spans = [
        [finding[:3] for finding in findings if finding[0] != "opaque"]
        for _, findings in results
    ]
    assert spans == list(map(certain_spans, texts))


def test_assignment_span_includes_key_but_secret_is_identified_by_value(spark):
    texts = [f'😀 token = "{ACCESS_KEY}"', f"PASSWORD:{ACCESS_KEY}", "password = short"]
    scan = scan_secrets(documents(spark, enumerate(texts)))

    findings_df = scan.documents.selectExpr("doc_id", "inline(findings)")
    assert rows(
        findings_df.select("doc_id", "start", "secret_start", "end", "kind")
    ) == [
        (0, 2, 11, 31, "assign"),
        (0, 11, 11, 31, "access"),
        (1, 0, 9, 29, "assign"),
        (1, 9, 9, 29, "access"),
    ]
    assert rows(scan.secrets.select("occurrences", "repositories")) == [(4, 2)]


def test_owner_count_distinguishes_examples_from_likely_live_credentials(spark):
    records = [
        (doc_id, f"{ACCESS_KEY} {OPAQUE_KEY}", f"owner {doc_id % 3}")
        for doc_id in range(6)
    ]
    records += [
        (doc_id, f"password=not-real {OPAQUE_KEY}2", None) for doc_id in range(10, 40)
    ]
    records += [(None, "token=one-place", source) for source in "abcabc"]
    scan = scan_secrets(documents(spark, records))

    assert rows(scan.secrets.drop("secret")) == [
        (6, 3, 3, "live"),
        *[(6, 6, 3, "example")] * 2,
        *[(30, 30, 1, "live")] * 2,
    ]
    actual = rows(scan.documents.select("doc_id", "findings.kind", "findings.verdict"))
    assert actual == [
        *[(None, ("assign",), ("live",))] * 6,
        *((doc_id, ("access",), ("example",)) for doc_id in range(6)),
        *((doc_id, ("assign", "opaque"), ("live", "live")) for doc_id in range(10, 40)),
    ]


def test_empty_input_returns_no_findings(spark):
    scan = scan_secrets(documents(spark, []))
    assert scan.documents.count() == scan.secrets.count() == 0
