"""Detect and redact plain or obfuscated PII: email and IP addresses, card and phone numbers.

The detectors run on both the original and the normalised text. Matches in the normalised text are
mapped back to their original offsets. Every scan is linear in the length of the text.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fareweather.frames import named
from fareweather.llm.disguises import PII_PREFILTER_PATTERN, NormalisedText
from fareweather.llm.texts import iter_text_blocks

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_SPANS_SCHEMA = "doc_id long, spans array<struct<kind string, start long, end long, disguised boolean>>"
_SCANNING_BLOCK_BYTES = 2 << 20


class Span(NamedTuple):
    """A PII match's type, code point offsets (end exclusive) and whether it was obfuscated."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id and the PII ``spans`` for each (doc_id, text) row, without a shuffle.

    The full text is scanned. Spans are sorted by start, then by type in ``PII_TYPES`` order, and
    spans of different types may overlap. Null or empty text has no spans. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input produces an empty result.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, size=_SCANNING_BLOCK_BYTES):
            spans_by_row = {
                row: find_spans(text)
                for row, text in _find_candidate_rows(block["text"])
            }
            span_lists = [spans_by_row.get(row, []) for row in range(len(block))]
            spans = pa.array(span_lists, pa.list_(_SPAN_TYPE))
            yield pa.record_batch({"doc_id": block["doc_id"], "spans": spans})

    return docs.select(named(doc_id="bigint(doc_id)", text="string(text)")).mapInArrow(
        scan_batches, _SPANS_SCHEMA
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's type. All rows, other
    characters and other columns are preserved, and null text stays null.
    """

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, size=_SCANNING_BLOCK_BYTES):
            texts = block["text"].to_pylist()
            for row, text in _find_candidate_rows(block["text"]):
                texts[row] = redact(text, find_spans(text))
            column_index = block.schema.get_field_index("text")
            yield block.set_column(
                column_index, "text", pa.array(texts, block["text"].type)
            )

    return docs.mapInArrow(redact_batches, docs.schema)


def find_spans(text: str) -> list[Span]:
    """Return all plain PII spans, plus obfuscated spans not covered by one of the same type."""
    spans = [
        Span(pii_type, start, end, False)
        for pii_type, start, end in _detect_identifiers(text)
    ]
    normalised = NormalisedText(text)
    if normalised.text != text:
        spans += [
            Span(pii_type, *normalised.source_span(start, end), True)
            for pii_type, start, end in _detect_identifiers(normalised.text)
        ]
    spans.sort(
        key=lambda span: (span.start, PII_TYPES.index(span.kind), span.disguised)
    )
    deduplicated = []
    max_end_by_type = dict.fromkeys(PII_TYPES, 0)
    for span in spans:
        if not span.disguised or span.end > max_end_by_type[span.kind]:
            deduplicated.append(span)
            max_end_by_type[span.kind] = max(max_end_by_type[span.kind], span.end)
    return deduplicated


def redact(text: str, spans: list[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder. Spans must be sorted by start."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _find_candidate_rows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (index, text) for rows that may contain PII, using a single native Arrow scan."""
    is_candidate = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(
        False
    )
    row_indices = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


_NUMERIC_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def _detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type that pass its validator.

    Email addresses are matched backwards from the @, because a forward search would retry at every
    position in a long word.
    """
    position = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = position + len(
            text[position : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        position = domain.end() if start < domain.start() else domain.start()
    for pii_type, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield pii_type, match.start(), match.end()
