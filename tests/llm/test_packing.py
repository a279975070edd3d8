"""Test lossless sequence packing and compare packing plans with bounds and a best-fit baseline."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareweather.llm import queries
from fareweather.llm.packing import assemble_sequences, pack_pieces
from fareweather.llm.packing_plan import plan_slots
from fareweather.llm.tokens import Encoder, tokenize_and_chunk, default_tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    read_table_rows,
    add_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "",
    "It's ΟΔΟΣ İstanbul e\u0301 \u0301a\u00a0b\u2003c\x1fd\x85e",
    "a<|endoftext|>b <|startoftext|> 12,5% 😀\r\n\x00 'll",
    "\u00a0",
]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) rows are contiguous and return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity and sorted(
        end_offsets
    ) == list(range(len(end_offsets)))
    return len(end_offsets)


def count_planned_sequences(lengths, capacity):
    placements = [
        (
            s.first_sequence + n // s.copies,
            s.first_offset + n % s.copies * s.length,
            s.length,
        )
        for s in plan_slots(Counter(lengths), capacity)
        for n in range(s.end_rank - s.first_rank)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    return validate_and_count_sequences(placements, capacity)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_assigns_each_piece_exactly_once(lengths):
    assert count_planned_sequences(lengths, 30) <= 2 * sum(lengths) / 30 + 1


def test_exact_complements_outperform_best_fit_on_its_worst_case():
    """Best-fit decreasing needs 1,100 sequences for this input."""
    assert count_planned_sequences([51, 27, 26, 23, 23] * 600, 100) == 900


def test_residuals_fill_gaps_without_exact_complement():
    assert count_planned_sequences([53] * 10 + [10] * 40, 100) == 10


def test_plan_for_trillions_of_pieces_is_small_with_minimal_padding():
    rng = random.Random(1)
    counts = {
        n: int(1e10 * math.exp(-n / 900) * rng.uniform(1, 2)) for n in range(1, 4097)
    }
    slots = plan_slots(counts, 4096)
    num_sequences = max(
        s.first_sequence + (s.end_rank - s.first_rank) // s.copies for s in slots
    )
    assert len(slots) < 50_000
    assert num_sequences * 4096 <= 1.0001 * sum(
        length * count for length, count in counts.items()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("fareweather.llm.tokens._MAX_CACHED_BYTES", 0)
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (TOKENIZER_EDGE_CASES, [""], TOKENIZER_EDGE_CASES[::-1]):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [encode_text(tokenizer, text) for text in texts]


def test_query_chunks_and_packs_all_documents_with_minimal_padding(spark, medium_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        ids = np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (row["doc_id"], piece, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    actual = collect_rows(queries.packed_pieces(spark, medium_dir))
    assert sorted(row[:5] for row in actual) == sorted(expected)
    num_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in actual], 4096
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in actual) / 4096) + 1


def test_edge_case_rows_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        (7, "and so on, " * 3000),
        *((n, "hot") for n in range(10, 90)),
    ]
    pieces_df = add_conflicting_columns(
        tokenize_and_chunk(documents(spark, texts), capacity=512)
    )
    packed_df = pack_pieces(pieces_df, capacity=512, ranked_at_once=10)
    assert (
        packed_df.columns[-2:] == ["sequence_id", "offset"]
        and "number" in packed_df.columns
    )
    placements = collect_rows(
        packed_df.select("doc_id", "piece", "sequence_id", "offset", "length")
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert validate_and_count_sequences([row[2:] for row in placements], 512) == len(
        sequences
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in sorted(
        placements, key=lambda row: row[1]
    ):
        actual[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
    for doc_id, text in texts:
        expected[doc_id] += [*encode_text(tokenizer, text), 1]
    assert actual == expected


def test_empty_input_returns_no_pieces(spark):
    assert collect_rows(pack_pieces(tokenize_and_chunk(documents(spark, [])))) == []


def test_raises_on_oversized_or_null_length_pieces(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 8)]
    pieces_df = create_df(spark, rows, "doc_id long, piece int, length int")
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, capacity=8)
