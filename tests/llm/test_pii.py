"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

import math
import random

import pytest

from tests.helpers import collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, edge_case_rows, random_text
from trialsift.llm import pii

CARD = "4111 1111-1111 1111"
FRAGMENTS = [
    *"0129+-. ()@a_é😀",
    "255",
    "256",
    "1.2.3.4",
    "a@b.c",
    CARD,
    "+1 (555) 010-0199",
]


def base_spans(row):
    spans = [
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.kind != pii.TERM_KIND
    ]
    return sorted(spans, key=lambda span: pii.KINDS.index(span[0]))


def test_patterns_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "00000000000255.1.1.1",
        "99999999999.1.1.1",
    ]
    rows = [*enumerate(texts), *edge_case_rows("a@b.c")]
    actual = pii.find_spans(create_documents_df(spark, rows)).collect()
    assert sorted(repr((row.doc_id, base_spans(row))) for row in actual) == sorted(
        repr((doc_id, brute_force.find_pii_spans(text))) for doc_id, text in rows
    )


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "a@b.c " * 20_000,
    ]
    actual = (
        pii.find_spans(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(base_spans(row)) for row in actual] == [0, 0, 0, 1, 20_000]


def test_sanitizes_terms_by_disclosure_score(spark, either_join):
    def build_letter(i, name, town, flat_number, email):
        return f"Dear {name} of {town}, flat {flat_number}: the note {i} to {email}."

    other_rows = [
        (i, f"Dear reader of the note, flat to {random_text(i, 3)} n{i}")
        for i in range(10, 105)
    ]
    other_rows += [
        (200, "Zemlin 77"),
        (201, "Alone with rare@example.org"),
        *[(202, "Zemlin 77")] * 50,
    ]
    pii_rows = [
        (i, build_letter(i, "Quill", "Zemlin", 77, "Q@example.org"))
        for i in (1, 2, 3, 3)
    ]
    docs = create_documents_df(spark, pii_rows + other_rows)

    spans = pii.find_spans(docs).filter("doc_id = 1").first().spans
    # Of the 100 distinct texts, three contain the email and the name, and four contain the town.
    partial_disclosure = pytest.approx(math.log(100 / 4) / math.log(100 / 3))
    assert [(span.kind, span.disclosure) for span in spans] == [
        ("term", 1),
        ("term", partial_disclosure),
        ("term", partial_disclosure),
        ("email", None),
    ]

    masked_pii_rows = [
        (i, build_letter(i, "", "[NAME]", "[NUMBER]", "[EMAIL]")) for i in (1, 2, 3, 3)
    ]
    masked_other_rows = [
        (i, text.replace("rare@example.org", "[EMAIL]")) for i, text in other_rows
    ]
    assert collect_row_counts(pii.sanitize(docs)) == collect_row_counts(
        create_documents_df(spark, masked_pii_rows + masked_other_rows)
    )


def test_disclosure_matches_brute_force(spark):
    rng = random.Random(1)

    def build_text(person_ids):
        nicknames = [
            f"nick{rng.choice([person_id] * 9 + [person_id + 1])}"
            for person_id in person_ids
        ]
        emails = [f"p{person_id}@example.org" for person_id in person_ids]
        return " ".join([random_text(rng.random(), 15), *nicknames, *emails])

    texts = [
        build_text(rng.sample(range(60), rng.choice([0, 0, 1, 2]))) for _ in range(400)
    ]
    expected = brute_force.revealing_terms(texts, 0.8, 2)
    assert sum(map(len, expected.values())) > 100
    for doc_id, spans in pii.find_spans(
        create_documents_df(spark, enumerate(texts * 2)), 0.8
    ).collect():
        text = texts[doc_id % len(texts)]
        actual = {
            text[span.start : span.end]: span.disclosure
            for span in spans
            if span.disclosure
        }
        expected_standalone = {
            term: score
            for term, score in expected[text].items()
            if term in text.split()
        }
        assert actual == pytest.approx(expected_standalone)


def test_overlapping_spans_are_fully_masked(spark):
    rows = [
        (1, f"\ufeff😀 {CARD} +1 555 010 0199 10.0.0.1@example.org\ufeff"),
        (2, "+10.20.30.40"),
    ]
    masked_rows = [(1, "\ufeff😀 [CARD] +1 555 010 0199 [EMAIL]\ufeff"), (2, "[PHONE]")]
    actual = pii.sanitize(
        create_documents_df(spark, rows + edge_case_rows("at 1.2.3.4"))
    )
    assert collect_row_counts(actual) == collect_row_counts(
        create_documents_df(spark, masked_rows + edge_case_rows("at [IP]"))
    )


def test_empty_input(spark):
    assert pii.sanitize(create_documents_df(spark, [])).isEmpty()
