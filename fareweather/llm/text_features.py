"""Structural text features that are independent of language and topic."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareweather.llm.texts import (
    LOWERCASE_TOKEN_TABLE,
    TokenizedTexts,
    concat_utf8,
    mark_run_starts,
    segment_sums,
)

# ASCII character classes used for the character ratio features.
CHARACTER_KINDS = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "white_space": string.whitespace,
    "full_stop": ".",
    "pause": ",;:",
    "outcry": "!?",
    "bracket": "()[]{}<>",
    "symbol": "#$%&*+=@\\^_|~",
}

FEATURES = (
    *(f"{char_class}_share" for char_class in CHARACTER_KINDS),
    "words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "lines",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)

_SHORT_WORD_BYTES = 3
_SENTENCE_ENDS = tuple('.!?"”。')
_KIND_OF_BYTE = np.array(
    [[chr(code) in chars for chars in CHARACTER_KINDS.values()] for code in range(256)]
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per full text. Null or empty text produces all zeros."""
    words = TokenizedTexts(texts, LOWERCASE_TOKEN_TABLE)
    columns = [
        *_compute_character_ratios(texts).T,
        *_compute_word_features(words),
        *_compute_line_features(texts, words.counts),
    ]
    return np.column_stack(columns)


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = concat_utf8(texts)
    byte_values = np.frombuffer(data, np.uint8)
    byte_counts = np.array(
        [
            np.bincount(byte_values[start : end - 1], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    text_lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return byte_counts @ _KIND_OF_BYTE / np.maximum(text_lengths, 1)[:, None]


def _compute_word_features(words: TokenizedTexts) -> list[np.ndarray]:
    num_texts = len(words.counts)
    denominator = np.maximum(words.counts, 1)
    row_bits = np.uint64(num_texts.bit_length())
    hash_bits = np.uint64(64) - row_bits
    keys = (words.rows().astype(np.uint64) << hash_bits) | (words.hashes() >> row_bits)
    consecutive_repeats = segment_sums(~mark_run_starts(keys), words.bounds)
    keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(keys))
    row_indices = (keys[run_starts] >> hash_bits).astype(np.intp)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, row_indices, np.diff(run_starts, append=len(keys)))
    return [
        words.counts,
        segment_sums(words.sizes, words.bounds) / denominator,
        segment_sums(words.sizes <= _SHORT_WORD_BYTES, words.bounds) / denominator,
        np.bincount(row_indices, minlength=num_texts) / denominator,
        top_word_counts / denominator,
        consecutive_repeats / denominator,
    ]


def _compute_line_features(
    texts: pa.Array, word_counts: np.ndarray
) -> list[np.ndarray]:
    counts = np.zeros((len(texts), 3))
    for row_counts, text in zip(counts, texts.fill_null("").to_pylist()):
        lines = list(filter(None, map(str.strip, text.split("\n"))))
        num_punctuated = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        row_counts[:] = len(lines), len(lines) - len(set(lines)), num_punctuated
    lines, num_duplicates, num_punctuated = counts.T
    denominator = np.maximum(lines, 1)
    return [
        lines,
        word_counts / denominator,
        num_duplicates / denominator,
        num_punctuated / denominator,
    ]
