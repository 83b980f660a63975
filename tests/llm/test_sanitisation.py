"""Tests for pattern-based PII detection and for redaction of terms by disclosure risk.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from tallygrid.llm.sanitisation import (
    SanitisationPolicy,
    compute_disclosure_risks,
    personal_data_spans,
    sanitise,
    with_sanitised_text,
)
from tests.llm.texts import documents, sorted_tuples, make_edge_case_rows, prose

FRAGMENTS = [
    *"a0 .-+@()_é\n",
    "12",
    "255",
    "256",
    "007",
    "x.org",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "1.2.3.4",
]


def find_reference_matches(text: str) -> list[tuple]:
    def reverse_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def is_valid_card(value: str) -> bool:
        doubled = [2 * digit - 9 * (digit > 4) for digit in reverse_digits(value)[1::2]]
        return (
            13 <= len(reverse_digits(value)) <= 19
            and sum(reverse_digits(value)[::2] + doubled) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(reverse_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == find_reference_matches(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_identifiers(text)


def test_long_character_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    assert (
        find_identifiers(f"{'a' * 300_000}@ {'1' * 300_000}.2.3.4 {'@' * 100_000}")
        == []
    )
    assert time.process_time() - start_time < 5


def corpus() -> list[tuple]:
    """Return rows with known co-occurrences between terms and an email address.

    Zorblat occurs only with the address, Quillhaven also occurs once without it,
    and the other co-occurring words are common throughout the corpus.
    """
    return [
        (1, "😀 write to Zorblat at zb@example.org in Quillhaven"),
        (2, f"in Quillhaven write ZB@example.org to zorblat {prose(40, 2)} Zorblat"),
        (3, "Quillhaven has a harbour"),
        (4, "Loneword 10.0.0.1"),
        (4, "Loneword 10.0.0.1"),
        *((doc_id, f"write to at in {prose(40, 2)}") for doc_id in range(10, 205)),
    ]


def test_disclosure_risk_is_pmi_divided_by_information_content(spark):
    risks = compute_disclosure_risks(
        documents(spark, corpus()), SanitisationPolicy(generalise_at=0.5)
    )
    quillhaven_risk = math.log((2 / 200) / (2 / 200 * 3 / 200)) / -math.log(2 / 200)
    assert sorted(row.disclosure for row in risks.collect()) == pytest.approx(
        [quillhaven_risk, quillhaven_risk, 1, 1]
    )


def test_high_risk_terms_are_generalised_or_removed(spark):
    results = {
        row.row.doc_id: row
        for row in with_sanitised_text(documents(spark, corpus())).collect()
    }
    assert results[1].text == "😀 write to  at [EMAIL] in [NAME]"
    assert list(map(tuple, results[1].spans)) == [
        ("email", 22, 36),
        ("generalised", 40, 50),
        ("removed", 11, 18),
    ]
    assert results[2].text == f"in [NAME] write [EMAIL] to  {prose(40, 2)} "
    assert results[3].text == "Quillhaven has a harbour"
    assert results[4].text == "Loneword [IP]"


def test_single_text_triggers_redaction_when_recurrence_is_not_required(spark):
    result = sanitise(
        documents(spark, corpus()), SanitisationPolicy(needs_recurrence=False)
    )
    assert sorted_tuples(
        result.where("doc_id > 2").select("doc_id", "text")
    ) == sorted_tuples(
        (doc_id, " [IP]" if doc_id == 4 else text) for doc_id, text in corpus()[2:]
    )


def test_handles_named_entities_overlapping_spans_and_edge_case_rows(spark):
    input_rows = [
        (1, "Ann Example: +4111 1111 1111 116, 1.2.3.4@example.org; Ann Examples"),
        (None, "ann example"),
    ]
    expected_rows = [
        (1, "[NAME]: [PHONE][CARD], [EMAIL][IP]; Ann Examples"),
        (None, "[NAME]"),
    ]
    result = sanitise(
        documents(spark, input_rows + make_edge_case_rows()),
        SanitisationPolicy(protected_names=("Ann Example",)),
    )
    assert result.columns == documents(spark, []).columns
    assert sorted_tuples(result) == sorted_tuples(
        documents(spark, expected_rows + make_edge_case_rows())
    )


def test_entity_in_every_document_has_no_disclosure_risk(spark):
    rows = [(doc_id, f"mail a@example.org number{doc_id}") for doc_id in range(3)]
    assert compute_disclosure_risks(documents(spark, rows)).collect() == []


def test_spans_match_reference_on_generated_corpus(spark, medium_shop):
    texts = dict(
        spark.read.parquet(f"{medium_shop}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = personal_data_spans(spark, medium_shop).collect()
    assert len(result) == len(texts) and any("removed" in row.spans for row in result)
    for row in result:
        spans = find_reference_matches(texts[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(
            serialised_spans
        )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text intentionally contains invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, CAST(x'636166e920' AS STRING) || 'a@example.org' AS text"
    )
    assert sanitise(docs).first().text == "caf\N{REPLACEMENT CHARACTER} [EMAIL]"


def test_empty_table(spark):
    assert sanitise(documents(spark, [])).collect() == []
