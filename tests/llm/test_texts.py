"""Test the vectorized text helpers against a pure Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fareweather.llm.texts import (
    ALPHANUMERIC_WORD_TABLE,
    LOWERCASE_TOKEN_TABLE,
    TokenizedTexts,
    iter_text_blocks,
)

TEXTS = st.lists(st.none() | st.text("aB1é \n\x00-\u2003", max_size=40), max_size=6)
WORD_PATTERNS = {
    LOWERCASE_TOKEN_TABLE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_WORD_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_regex_and_hash_consistently_without_collisions(texts):
    for table, pattern in WORD_PATTERNS.items():
        expected = [
            re.findall(pattern, (text or "").replace("B", "b")) for text in texts
        ]
        tokenized = TokenizedTexts(
            pa.array(["cut off", *texts], pa.string())[1:], table
        )
        actual = tokenized.strings().to_pylist()
        hashes = tokenized.hashes().tolist()
        assert actual == sum(expected, [])
        assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
        assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_text_blocks_preserve_row_boundaries_and_order():
    texts = ["a" * 30, None, "", "b" * 5, "c" * 100, "d"]
    batch = pa.record_batch({"text": texts})
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([batch[:0], batch], size=20)
    ]
    assert sum(blocks, []) == texts and len(blocks) == 3
