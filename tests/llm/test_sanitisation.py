"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import re
from collections import Counter
from random import Random

import pytest

from pedalflow.llm.sanitisation import DisclosureLimits, find_sensitive_terms, sanitise
from tests.llm.support import (
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIERS_ONLY = DisclosureLimits(generalise_from=2, remove_from=2)


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[pii_type]


def compute_reference_spans(text):
    matches = (
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (*match.span(), pii_type)
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[0]))


def test_identifier_spans_match_reference_patterns(spark):
    rng = Random(1)
    fragments = [
        *"a_@.-+ ()1\n\U0001f6b2",
        "a@b.c",
        "10.0.0.255",
        "1.2.3.256",
        "000000000001",
        "4111 1111-1111 1111",
    ]
    fragments += [
        "+1 (555) 010-9999",
        "+30569309025904",
        "99999999999.1.1.1",
        "1.1.1.1@x.yz",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(1500)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts, 100),
        *[(None, "é a@b.c_d@e.f")] * 2,
    ]
    actual = sanitise(make_documents_df(spark, rows), IDENTIFIERS_ONLY).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in actual
    ) == Counter((doc_id, compute_reference_spans(text)) for doc_id, text in rows)


def test_handles_long_runs_many_matches_and_empty_input(spark):
    rows = [
        (1, "1" * 300_000 + ".1 @"),
        (2, "1 " * 200_000),
        (3, "a@b" + ".c" * 100_000),
        (4, "é a@b.c " * 30_000),
    ]
    actual = {
        row.doc_id: row.text
        for row in sanitise(make_documents_df(spark, rows)).collect()
    }
    assert actual == dict(rows[:2]) | {3: "[EMAIL]", 4: "é [EMAIL] " * 30_000}
    assert sanitise(make_documents_df(spark, [])).isEmpty()


def test_term_identifier_cooccurrence_is_document_level(spark):
    body = generate_prose(1, 60)
    rows = [(-n, f"{body} room") for n in range(1, 2500)]
    rows += [(n, f"jq@example.org {body}{'!' * n} Quillon") for n in range(3)]
    rows += [
        (3, "Quillon"),
        *[(4, "Vantry, room 12, 4111 1111 1111 1111")] * 2,
        (5, f"Marlowe {body} 10.0.0.1"),
    ]
    sanitised_texts = dict(
        count_rows_by_value(
            sanitise(make_documents_df(spark, rows)), "doc_id", "text"
        ).keys()
    )
    assert sanitised_texts == dict(rows) | {
        **{n: f"[EMAIL] {body}{'!' * n} [TERM]" for n in range(3)},
        3: "[TERM]",
        4: "[TERM], room 12, [CARD]",
        5: f"[TERM] {body} [IP]",
    }


def test_sensitive_terms_are_redacted_in_documents_without_identifiers(spark):
    rows = [(-n, f"the {generate_prose(n, 20)}") for n in range(2500)]
    rows += [(1000 + n, f"the Quillon wrote{n} from jq@example.org") for n in range(60)]
    rows += [(2000 + n, f"Harbourside called{n} +1 555 010 9999 the") for n in range(3)]
    rows += [
        (3000, "Ask QUILLON about the Quillons."),
        (3001, "onlyonce 10.0.0.1, 1.2.3.4@example.org"),
    ]
    rows += [
        (3002, "Vantry 10.0.0.2"),
        (3003, "10.0.0.2 Vantry"),
        (3004, "Vantry alone"),
    ]
    docs = make_documents_df(spark, rows)

    def compute_disclosure(joint_count, term_count):
        return 1 + math.log(joint_count / (term_count + 1)) / math.log(
            (len(rows) + 1) / joint_count
        )

    terms = {
        row.term: (row.disclosure, row.kind)
        for row in find_sensitive_terms(docs).collect()
    }
    assert terms == {
        "quillon": (pytest.approx(compute_disclosure(60, 61)), "removed"),
        "from": (pytest.approx(compute_disclosure(60, 60)), "removed"),
        "harbourside": (pytest.approx(compute_disclosure(3, 3)), "generalised"),
    }
    sanitised_texts = dict(count_rows_by_value(sanitise(docs), "doc_id", "text").keys())
    assert sanitised_texts[2000] == "[TERM] called0 [PHONE] the"
    assert sanitised_texts[3000] == "Ask  about the Quillons."
    assert sanitised_texts[3001] == "[TERM] [IP], [EMAIL]"
    assert (sanitised_texts[3002], sanitised_texts[3004]) == (
        "[TERM] [IP]",
        "Vantry alone",
    )
    assert all(sanitised_texts[doc_id] == text for doc_id, text in rows[:2500])
