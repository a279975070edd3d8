"""Test detection and redaction of plain and obfuscated PII. All identifiers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareweather.llm import queries
from fareweather.llm.disguises import PII_PREFILTER_PATTERN
from fareweather.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (1é😀\u200b＠",
    *("@b.c", "256", "0025", ".1.2", "4111111111111111", "555 0100 12"),
    *(" at ", " dot ", "[at]", " AT ", "one ", "triple two ", "O"),
]


def is_valid_match(pii_type, value):
    digits = [int(char) for char in value if char.isdigit()]
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    if pii_type == "card":
        luhn_terms = (
            digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
        )
        return (
            14 <= len(digits) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_pii_prefilter(text):
    return pc.match_substring_regex(pa.array([text]), PII_PREFILTER_PATTERN)[0].as_py()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert matches_pii_prefilter(text) or not spans


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "ann [at] mail [dot] example"),
        ("email", "ann(at)mail.example"),
        ("email", "ann dot lee at mail dot example"),
        ("email", "ann AT mail.example"),
        ("email", "ann at mail(dot)example"),
        ("email", "ann_at_mail_dot_example"),
        ("email", "аnn＠mаil．exаmple"),
        ("email", "an\u200bn@\u200bmail.example"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "4lll 1111 1111 111I"),
        ("card", "four triple one 1111 1111 double one one one"),
        ("phone", "plus one two oh two five five five zero one four three"),
        ("phone", "+1 2O2 555 O143"),
        ("phone", "+٤٩ drei null fünf fünf fünf null eins zwei"),
    ],
)
def test_obfuscated_span_offsets_match_original_text(kind, written):
    prefix = "😀 ﬁne\u200b, été: "
    expected = (kind, len(prefix), len(prefix) + len(written), True)
    assert find_spans(f"{prefix}{written}; bye") == [expected]
    assert matches_pii_prefilter(written)


@pytest.mark.parametrize(
    "text",
    [
        "Meet at noon. Then go.",
        "Look at mail.example",
        "one or two, three",
        "version 1.2.3 is out",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_phone_span_excludes_trailing_number_word():
    assert find_spans("+1 202 555 0143 un jour") == [("phone", 0, 15, False)]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", " at a", "one ", "l", "[", "＠"]
)
def test_repetitive_input_avoids_quadratic_runtime(unit):
    assert find_spans(unit * 100_000 + " x@mail.example")[-1].kind == "email"


def test_query_counts_and_hashes_plain_spans(spark, medium_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.personal_data_spans(spark, medium_dir))
    }
    for row in read_table_rows(medium_dir, "documents"):
        spans = find_reference_spans(row["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual.pop(row["doc_id"]) == (*counts, digest, serialized_spans, 0)
    assert not actual


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = "É 10.0.0.1@mail.example, bo [at] mail.example or +1 202 555 0143."
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, (8, text)])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*EDGE_CASE_TEXTS, (8, "É [EMAIL], [EMAIL] or [PHONE].")]
    assert collect_rows(redacted_df.select("doc_id", "text")) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = find_personal_data(documents(spark, EDGE_CASE_TEXTS))
    assert collect_rows(result_df) == [(doc_id, []) for doc_id, _ in EDGE_CASE_TEXTS]
    assert collect_rows(find_personal_data(documents(spark, []))) == []
