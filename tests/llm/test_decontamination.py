"""Tests for suffix arrays and benchmark overlap, checked against brute-force implementations."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from fareweather.llm import queries
from fareweather.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    longest_matches,
)
from fareweather.llm.suffix_array import END, SENTINEL, SuffixArray
from fareweather.session import session_settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_definition,
    documents,
    create_df,
    generate_random_words,
    add_conflicting_columns,
)

OVERLAP_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return add_conflicting_columns(create_df(spark, items, "item_id long, text string"))


def compute_sliding_window_overlap(text, items, window_size):
    words = text.split()
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([SENTINEL, 1, 1, 1, 2]), max_size=60),
    st.lists(st.integers(1, 2)),
)
def test_suffix_array_finds_longest_matches_and_all_occurrences(shard, pattern):
    index = SuffixArray(np.array([*shard, SENTINEL]))
    starts = np.arange(len(pattern))
    patterns = np.array([*pattern, END])
    sizes = np.minimum(len(pattern) - starts, 3)
    matches = index.longest_matches(patterns, starts)
    results = zip(*matches, *index.occurrences(patterns, starts, sizes))
    for start, (length, position, rank, count) in enumerate(results):
        prefix_lengths = [
            len(commonprefix([shard[offset:], pattern[start:]]))
            for offset in range(len(shard) + 1)
        ]
        assert length == max(prefix_lengths) == prefix_lengths[position]
        expected_positions = [
            offset for offset, size in enumerate(prefix_lengths) if size >= sizes[start]
        ]
        assert sorted(index.suffixes[rank : rank + count]) == expected_positions


@pytest.mark.parametrize("part_bytes", [200, 10**6])
def test_overlap_matches_sliding_window_regardless_of_chunk_size(spark, part_bytes):
    rng = random.Random(2)
    texts = [
        (n, " ".join(rng.choices("abcde", k=rng.randrange(150)))) for n in range(40)
    ]
    items = [(n * 4, " ".join(rng.choices("abcd", k=n + 3))) for n in range(14)]
    items += [(77, items[5][1]), (78, ""), (79, "a " * 40)]
    texts += [texts[0], (40, "a " * 500)]
    result_df = benchmark_overlap(
        documents(spark, texts),
        benchmark(spark, items),
        window=6,
        part_bytes=part_bytes,
    )
    expected = [
        (doc_id, *compute_sliding_window_overlap(text, items, 6))
        for doc_id, text in texts
    ]
    assert_same_rows(result_df.select(*OVERLAP_COLUMNS), expected)


def test_query_matches_sql_definition(spark, medium_dir):
    assert_matches_sql_definition(spark, queries.benchmark_contamination, medium_dir)


def test_drops_only_documents_with_at_least_five_percent_overlap(spark):
    item_words = generate_random_words(13, 1)
    filler_words = generate_random_words(248, 2)
    texts = [
        (1, " ".join(filler_words[1:] + item_words)),
        (2, " ".join(filler_words + item_words)),
        (3, " ".join(item_words[:7])),
        (4, " ".join(item_words[7:])),
        (None, "-".join(item_words).upper()),
        (5, None),
    ]
    docs_df = documents(spark, texts)
    clean_df = drop_contaminated(
        docs_df.coalesce(1), benchmark(spark, [(1, ", ".join(item_words))])
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id"), [(2,), (3,), (4,), (5,)])


def test_longest_matches_include_document_and_offset(spark):
    docs_df = documents(spark, [(1, "x a b y"), (2, "z z b c d"), (3, None)])
    result_df = longest_matches(docs_df, benchmark(spark, [(9, "a b c new")]))
    assert_same_rows(
        result_df, [("9", 0, 2, 1, 1), ("9", 1, 2, 2, 2), ("9", 2, 1, 2, 3)]
    )


def test_item_id_in_multiple_chunks_has_one_longest_match_per_suffix(spark):
    items = [(9, f"a {word}") for word in generate_random_words(8, 1)] + [(9, "a b")]
    result_df = longest_matches(
        documents(spark, [(1, "x a b")]), benchmark(spark, items), 50
    )
    assert_same_rows(result_df, [("9", 0, 2, 1, 1), ("9", 1, 1, 1, 2)])


def test_duplicate_texts_do_not_skew_partitions_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("fareweather.frames.MAX_BROADCAST_ROWS", 0)
    texts = [(n, "a clean text" if n % 5 else "a leaked text") for n in range(500)]
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        clean_df = drop_contaminated(
            documents(spark, texts), benchmark(spark, [(1, "leaked")])
        )
        partition_sizes = np.bincount(
            [
                partition_id
                for (partition_id,) in clean_df.select(spark_partition_id()).collect()
            ]
        )
    assert partition_sizes.sum() == 400
    assert partition_sizes.max() < 200


def test_overlap_handles_edge_cases(spark):
    items = [(1, "so on and"), (1, "so on and"), (2, None), (None, "same row")]
    result_df = benchmark_overlap(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, items)
    )
    clean_word_counts = {1: 0, 2: 0, 3: 0, 4: 1, None: 6, 6: 1}
    expected = [
        (doc_id, num_words, 0, [], False)
        for doc_id, num_words in clean_word_counts.items()
    ]
    expected += [*[(5, 3, 2, [], True)] * 2, (7, 450_000, 449_997, ["1"], True)]
    assert_same_rows(result_df.select(*OVERLAP_COLUMNS), expected)


def test_overlap_handles_empty_input(spark):
    result_df = benchmark_overlap(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_rows(result_df.select(*OVERLAP_COLUMNS)) == [(1, 2, 0, [], False)]
    assert (
        collect_rows(
            benchmark_overlap(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )
