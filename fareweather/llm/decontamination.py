"""Detect benchmark contamination in training text using suffix arrays over document shards.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The documents are never shuffled.
Instead, the benchmark is split into parts by byte size and broadcast, with one pass per part.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from fareweather.frames import (
    broadcast_if_small,
    extend,
    join_null_safe,
    materialize,
    named,
    union_all,
)
from fareweather.llm.suffix_array import END, SENTINEL, SuffixArray
from fareweather.llm.texts import (
    ALPHANUMERIC_WORD_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    to_list_array,
    concat_ranges,
    sorted_unique,
    iter_text_blocks,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
PART_BYTES = 4 << 20
SHARD_BYTES = 2 << 20

_OVERLAPS_SCHEMA = (
    "doc_id long, text_hash long, n_words long, "
    "spans array<struct<start: long, end: long>>, item_ids array<string>"
)
_MATCHES_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, doc_start long"
)

# The join key includes the id as well as the text hash, so duplicate texts do not cause skew.
_ROW_KEY = ["doc_id", "text_hash"]

# Count the words covered by at least one span. Spans may overlap.
_COVERED_WORDS_EXPR = """aggregate(
    spans, named_struct('words', 0L, 'reach', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0),
        'reach', greatest(span.end, seen.reach)),
    seen -> seen.words)"""


def benchmark_overlap(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Measure each (doc_id, text) row's verbatim overlap with an (item_id, text) benchmark.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Each output
    row has ``n_words``; ``spans``, the end-exclusive word ranges covered by matching windows;
    ``n_hit``, the number of words covered; the sorted ``item_ids`` of those windows, as strings;
    ``text_hash``; and ``contaminated``, which is true if ``n_hit`` is positive and at least
    ``min_hit_percent`` percent of ``n_words``.

    Null texts in either input have no words. Long texts are searched in full. Duplicate documents
    and documents with a null id each produce a row. Item ids are deduplicated, and an item with a
    null id contributes matches but is not listed. Other columns are ignored. An empty benchmark
    matches nothing, and an empty ``docs_df`` produces an empty result.
    """
    texts_df = docs_df.select(
        named(doc_id="bigint(doc_id)", text_hash="xxhash64(text)", text="string(text)")
    )
    parts = _broadcast_benchmark_parts(benchmark, part_bytes)

    def find_part_overlaps(part: Broadcast) -> DataFrame:
        return texts_df.mapInArrow(
            partial(_find_overlaps, part, window), _OVERLAPS_SCHEMA
        )

    overlaps_df = find_part_overlaps(next(parts))
    for part in parts:
        overlaps_df = materialize(
            _merge_overlaps(overlaps_df, find_part_overlaps(part))
        )
        part.destroy()
    coverage_df = overlaps_df.withColumns(
        {
            "spans": expr("array_sort(spans)"),
            "item_ids": expr("array_sort(array_distinct(array_compact(item_ids)))"),
        }
    ).withColumn("n_hit", expr(_COVERED_WORDS_EXPR))
    return extend(
        coverage_df,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **overlap_kwargs: int
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    contaminated_df = benchmark_overlap(docs_df, benchmark, **overlap_kwargs).filter(
        "contaminated"
    )
    keys_df = materialize(contaminated_df.select(_ROW_KEY).distinct())
    same_id = docs_df["doc_id"].cast("bigint").eqNullSafe(keys_df["doc_id"])
    same_text = xxhash64(docs_df["text"]) == keys_df["text_hash"]
    return docs_df.join(
        broadcast_if_small(keys_df, keys_df.count()), same_id & same_text, "anti"
    )


def longest_matches(
    docs_df: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Find the longest verbatim match in the documents for each suffix of each benchmark item.

    Returns item_id, item_start, length, and one match location as doc_id and doc_start. Offsets and
    lengths are in words. Suffixes whose first word never occurs are omitted. Useful for choosing a
    window size.
    """
    texts_df = docs_df.select(named(doc_id="bigint(doc_id)", text="string(text)"))
    part_dfs = []
    for part in _broadcast_benchmark_parts(benchmark, part_bytes):
        matches_df = texts_df.mapInArrow(
            partial(_find_longest_matches, part), _MATCHES_SCHEMA
        )
        part_dfs.append(materialize(_get_longest_match_per_suffix(matches_df)))
        part.destroy()
    return _get_longest_match_per_suffix(union_all(part_dfs))


class _BenchmarkItems:
    """Benchmark items encoded as one array of token ids, with the start offset of each suffix."""

    def __init__(self, items: pa.Table) -> None:
        tokens = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_WORD_TABLE)
        encoded = tokens.strings().dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.sizes = tokens.counts
        self.owners = tokens.rows()
        self.skipped = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        self.starts = np.arange(len(self.owners)) + self.owners
        self.words = np.full(len(self.starts) + len(items), END, np.int32)
        self.words[self.starts] = encoded.indices.to_numpy() + 1


class _Shard:
    """A block of documents encoded with the benchmark vocabulary and indexed by a suffix array."""

    def __init__(self, texts: pa.Array, items: _BenchmarkItems) -> None:
        tokens = TokenizedTexts(texts, ALPHANUMERIC_WORD_TABLE)
        token_ids = (
            pc.index_in(tokens.strings(), items.vocabulary).fill_null(-1).to_numpy() + 1
        )
        self.counts = tokens.counts
        self.bounds = counts_to_offsets(tokens.counts + 1)
        self.index = SuffixArray(np.insert(token_ids, tokens.bounds[1:], SENTINEL))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the items in one or more parts of about ``part_bytes``, one part at a time.

    Items are hash-partitioned on the whole row, so repeated ids or texts do not skew part sizes.
    """
    items_df = benchmark.select(
        named(item_id="string(item_id)", text="coalesce(string(text), '')")
    )
    total_bytes = items_df.selectExpr("sum(octet_length(text) + 8)").first()[0] or 1
    num_parts = math.ceil(total_bytes / part_bytes)
    for part_index in range(num_parts):
        part_df = items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_parts}) = {part_index}"
        )
        yield items_df.sparkSession.sparkContext.broadcast(part_df.distinct().toArrow())


def _get_longest_match_per_suffix(matches_df: DataFrame) -> DataFrame:
    longest_match = expr("max(struct(length, doc_id, doc_start)) AS best")
    suffix_key = ["item_id", "item_start"]
    return (
        matches_df.groupBy(suffix_key).agg(longest_match).select(*suffix_key, "best.*")
    )


def _merge_overlaps(overlaps_df: DataFrame, new_overlaps_df: DataFrame) -> DataFrame:
    hits_df = new_overlaps_df.filter("size(spans) > 0").dropDuplicates(_ROW_KEY)
    hits_df = hits_df.select(*_ROW_KEY, *named(more_spans="spans", more_ids="item_ids"))
    return join_null_safe(overlaps_df, hits_df, _ROW_KEY, "left").select(
        *_ROW_KEY,
        "n_words",
        *named(
            spans="concat(spans, coalesce(more_spans, array()))",
            item_ids="concat(item_ids, coalesce(more_ids, array()))",
        ),
    )


def _find_overlaps(
    part: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = _BenchmarkItems(part.value)
    window_sizes = np.minimum(items.sizes, window)[items.owners]
    for block in iter_text_blocks(batches, size=SHARD_BYTES):
        shard = _Shard(block["text"], items)
        lengths, _ = shard.index.longest_matches(items.words, items.starts)
        hits = np.flatnonzero(lengths >= window_sizes)
        ranks, counts = shard.index.occurrences(
            items.words, items.starts[hits], window_sizes[hits]
        )

        # Deduplicate windows shared by several suffixes so that each is located only once.
        _, unique_indices, hit_window_ids = np.unique(
            ranks * (window + 1) + window_sizes[hits],
            return_index=True,
            return_inverse=True,
        )
        positions = shard.index.suffixes[
            concat_ranges(ranks[unique_indices], counts[unique_indices])
        ]
        window_ids = np.repeat(np.arange(len(unique_indices)), counts[unique_indices])
        rows, item_indices = _join_rows_to_items(
            shard.rows_at(positions), window_ids, hit_window_ids, items.owners[hits]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_words": shard.counts,
                "spans": _merge_spans(
                    shard,
                    positions,
                    positions + window_sizes[hits][unique_indices][window_ids],
                ),
                "item_ids": to_list_array(
                    items.ids.take(item_indices),
                    np.bincount(rows, minlength=len(block)),
                ),
            }
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_unique((left << 32) + right), 1 << 32)


def _join_rows_to_items(
    rows: np.ndarray,
    row_windows: np.ndarray,
    item_windows: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join (row, window) and (window, item) pairs into sorted, distinct (row, item) pairs."""
    rows, row_windows = _distinct_pairs(rows, row_windows)
    item_windows, item_indices = _distinct_pairs(item_windows, item_indices)
    starts = np.searchsorted(item_windows, row_windows)
    counts = np.searchsorted(item_windows, row_windows, "right") - starts
    return _distinct_pairs(
        np.repeat(rows, counts), item_indices[concat_ranges(starts, counts)]
    )


def _merge_spans(shard: _Shard, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent spans in a shard and group them by document."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = shard.rows_at(starts)
    spans = [starts - shard.bounds[rows], ends - shard.bounds[rows]]
    return to_list_array(
        pa.StructArray.from_arrays(spans, ["start", "end"]),
        np.bincount(rows, minlength=len(shard.counts)),
    )


def _find_longest_matches(
    part: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a suffix's match whenever it is longer than any in this task's earlier shards."""
    items = _BenchmarkItems(part.value)
    max_lengths = np.zeros_like(items.starts)
    for block in iter_text_blocks(batches, size=SHARD_BYTES):
        shard = _Shard(block["text"], items)
        lengths, positions = shard.index.longest_matches(items.words, items.starts)
        improved = np.flatnonzero(lengths > max_lengths)
        max_lengths[improved] = lengths[improved]
        rows = shard.rows_at(positions[improved])
        yield pa.record_batch(
            {
                "item_id": items.ids.take(items.owners[improved]),
                "item_start": items.skipped[improved],
                "length": lengths[improved],
                "doc_id": block["doc_id"].take(rows),
                "doc_start": positions[improved] - shard.bounds[rows],
            }
        )
