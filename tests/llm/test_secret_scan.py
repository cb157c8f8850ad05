"""Tests for secret scanning against a Python regex reference. All keys, passwords and addresses are fake."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import pytest
import regex

from casemart.llm.secret_scan import DETECTORS, SECRET, scan_secrets
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from tests.support import collect_by_key

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "Made/Up+Key0" * 3 + "Fake"
HEX = "0123456789abcdef" * 2
BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# Maps each input text to its expected weak findings.
LINKED_SECRET_CASES = {
    f"{KEY} stands alone": [],
    f"\U0001f642 {ACCESS} goes with {KEY}": [("linked_secret", KEY)],
    f"{ACCESS}{' ' * 256}{KEY}": [("linked_secret", KEY)],
    f"{ACCESS}{' ' * 257}{KEY}": [],
    f"{KEY}{' ' * 256}{ACCESS}": [("linked_secret", KEY)],
    f"{ACCESS}\n \n{KEY}": [],
    "[one]\nuser = ann\n[two]\npassword = abc": [],
    "user=ann\npassword=abc": [
        ("linked_identifier", "user=ann"),
        ("linked_secret", "password=abc"),
    ],
    "user=ann at https://example.invalid/": [],
    f"password=abc {HEX}": [],
    f"host: db.invalid:5432 token={HEX}": [
        ("linked_endpoint", "host: db.invalid:5432")
    ],
    f"https://example.invalid/commit/{HEX}": [],
    f"{ACCESS} s3://bucket.invalid {ACCESS}": [
        ("linked_endpoint", "s3://bucket.invalid")
    ],
    "postgres://ann:p:w@db.invalid/main": [
        ("linked_identifier", "ann"),
        ("linked_secret", "p:w"),
        ("linked_endpoint", "db.invalid/main"),
    ],
    "https://example.invalid:8080/a@b or ssh://ann@example.invalid": [],
}


def find_base_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def jumbled():
    rng = random.Random(1)
    parts = [
        ACCESS,
        ACCESS[:15],
        HEX,
        HEX[1:],
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "token",
    ]
    parts += [
        "=",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\t",
        "\n\n",
        "short",
        "long-enough",
        "é",
        "\U0001f642",
    ]
    texts = [
        "".join(rng.choices(parts, k=count))
        for count in [*range(60), *[25] * 200, 20_000]
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(rng),
        (None, HEX),
        (7, HEX),
        (7, HEX),
    ]


@pytest.mark.parametrize("rows", [jumbled, list])
def test_strong_findings_are_leftmost_matches(spark, computed, rows):
    result = computed(lambda rows: scan_secrets(documents(spark, rows())).collect())
    strong = (
        (row.doc_id, tuple((f.kind, f.start, f.end) for f in row.findings if f.strong))
        for row in result
    )
    assert Counter(strong) == Counter(
        (doc_id, find_base_spans(text)) for doc_id, text in rows()
    )


def test_weak_findings_require_nearby_complementary_match(spark):
    texts = list(LINKED_SECRET_CASES)
    findings = collect_by_key(scan_secrets(documents(spark, enumerate(texts))))
    assert LINKED_SECRET_CASES == {
        text: [(f.kind, text[f.start : f.end]) for f in findings[n] if not f.strong]
        for n, text in enumerate(texts)
    }


def test_keyword_prefilter_drops_no_matches(spark):
    texts = [
        ACCESS,
        HEX,
        KEY,
        "TOKEN = a",
        "login:b",
        "Host=c",
        "s3://d",
        "ftp://e:f@g",
        *LINKED_SECRET_CASES,
    ]
    docs = documents(spark, enumerate(texts))
    strong_detectors = [replace(d, strong_from=1) for d in DETECTORS]
    result = collect_by_key(scan_secrets(docs, strong_detectors))
    assert result == collect_by_key(
        scan_secrets(docs, [replace(d, cues=()) for d in strong_detectors])
    )
    assert {finding.kind for findings in result.values() for finding in findings} == {
        d.kind for d in DETECTORS
    }


def linked_by_every_pair(text):
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    matches = [
        (
            *match.span(),
            detector.role,
            len(match[detector.group]) >= (detector.strong_from or len(text) + 1),
        )
        for detector in DETECTORS
        for match in regex.finditer(detector.pattern, text, regex.ASCII)
    ]
    return sorted(
        (start, end, f"linked_{role}")
        for start, end, role, is_strong in matches
        if not is_strong
        and any(
            0 <= max(other_start - end, start - other_end) <= 256
            and not any(
                min(start, other_start) < offset <= max(start, other_start)
                for offset in paragraph_breaks
            )
            for other_start, other_end, other_role, other_is_strong in matches
            if other_role != role and (other_is_strong or SECRET in (role, other_role))
        )
    )


def test_linking_matches_all_pairs_reference(spark):
    rng = random.Random(2)
    parts = [
        ACCESS,
        KEY,
        HEX,
        "user=ann",
        "password=abc",
        "host: db.invalid",
        "s3://x.invalid",
        "ftp://a:b@c.invalid",
    ]
    separators = [
        " ",
        "\n",
        "\n\n",
        *(f" {'é' * count} " for count in (90, 200, 254, 255)),
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(n % 12))
        for n in range(400)
    ]
    findings = collect_by_key(scan_secrets(documents(spark, enumerate(texts))))
    weak = [
        sorted((f.start, f.end, f.kind) for f in findings[n] if not f.strong)
        for n in range(len(texts))
    ]
    assert weak == list(map(linked_by_every_pair, texts)) and sum(map(len, weak)) > 500


def test_job_counts_and_hashes_base_findings(results, sample):
    result = collect_by_key(results["secret_findings"])
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    assert len(result) == len(rows) and any(row[-1] for row in result.values())
    for doc_id, text in rows:
        spans = [f"{kind}:{start}:{end}" for kind, start, end in find_base_spans(text)]
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        )
        assert result[doc_id][:4] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(result[doc_id][4].split(","))
