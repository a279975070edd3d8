"""Shingle sets, MinHash signatures and pairwise verification within a bounded tile of documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from fareweather.llm.texts import (
    LOWERCASE_TOKEN_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    to_list_array,
    mix64,
    sorted_unique,
    iter_text_blocks,
)

_SHINGLE_BATCH_SIZE = 1024
_COUNTING_BLOCK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive
    words) is at least ``threshold``. The number of bands, each of ``band_rows`` MinHash values, is
    chosen so that a pair exactly at the threshold shares no bucket with probability at most
    ``miss_rate``. The signature filter has the same false negative bound. More similar pairs are
    missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the miss rate in (0, 1)"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that similarity checks can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within the miss rate."""
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return the highest cutoff on matching signature values that respects the miss rate."""
        if self.threshold == 1:
            return self.hashes
        k = np.arange(self.hashes)
        pmf_ratios = (self.hashes - k) / (k + 1) * self.threshold / (1 - self.threshold)
        log_pmf = self.hashes * math.log1p(-self.threshold) + np.cumsum(
            np.log([1, *pmf_ratios])
        )
        return int(np.searchsorted(np.cumsum(np.exp(log_pmf)), self.miss_rate))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = TokenizedTexts(texts, LOWERCASE_TOKEN_TABLE)
        padding = self.shingle_words - 1
        starts = words.bounds + padding * np.arange(len(words.bounds))
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[np.arange(words.bounds[-1]) + padding * words.rows()] = words.hashes()
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(self.shingle_words):
            shingles *= _HASH_MULTIPLIER
            shingles += padded[offset : offset + len(shingles)]
        shingles = mix64(shingles)
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return [
            sorted_unique(shingles[start : start + n])
            for start, n in zip(starts, counts)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add universal hash functions."""
        seeds = mix64(
            np.arange(1, self.hashes + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        )[:, None]
        factors = seeds.astype(np.uint32) | 1
        addends = (seeds >> np.uint64(32)).astype(np.uint32)
        signatures = np.full(
            (len(sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashed = factors * shingles[start : start + _SHINGLE_BATCH_SIZE].astype(
                    np.uint32
                )
                hashed += addends
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return signatures

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each text to its shingle count, 128-bit set fingerprint and one bucket per band."""
        for block in iter_text_blocks(batches):
            sets = self.shingle_sets(block["text"])
            signatures = self.signatures(sets).reshape(
                len(sets), self.bands, self.band_rows
            )
            buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
            for row in range(self.band_rows):
                buckets = mix64(buckets + signatures[:, :, row])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": np.array([len(hashes) for hashes in sets], np.int64),
                    "hash_sum": np.array([hashes.sum() for hashes in sets]).view(
                        np.int64
                    ),
                    "square_sum": np.array([hashes @ hashes for hashes in sets]).view(
                        np.int64
                    ),
                    "buckets": to_list_array(
                        buckets.view(np.int64).ravel(), np.full(len(sets), self.bands)
                    ),
                }
            )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize each text's signature (low byte of each value) and full shingle set."""
        for block in iter_text_blocks(batches):
            sets = self.shingle_sets(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "signature": [
                        sig.tobytes() for sig in self.signatures(sets).astype(np.uint8)
                    ],
                    "shingles": [hashes.tobytes() for hashes in sets],
                }
            )

    def families(self, signatures: np.ndarray) -> np.ndarray:
        """Label each row of a bounded sample with the first row of its near-duplicate cluster.

        In each band, a row is merged with the first row of its bucket if enough of their signature
        values match.
        """
        roots = np.arange(len(signatures))
        min_matches = self.least_agreement()
        for band in np.split(signatures, self.bands, axis=1):
            _, first_rows, buckets = np.unique(
                band, axis=0, return_index=True, return_inverse=True
            )
            hubs = first_rows[buckets.ravel()]
            rows = np.flatnonzero(roots != roots[hubs])
            for row in rows[
                (signatures[rows] == signatures[hubs[rows]]).sum(axis=1) >= min_matches
            ]:
                min_root, max_root = sorted(roots[[row, hubs[row]]])
                roots[roots == max_root] = min_root
        return roots

    def link_tile(self, tile: pa.Table, across_blocks: bool) -> pa.Table:
        """Cluster the near duplicates in a tile and return (node, parent) edges to their roots.

        Skips pairs that are already connected and, with ``across_blocks``, pairs in the same block.
        The rest are filtered by signature and then verified by exact Jaccard similarity, so there
        are no false positives. Returns at most one edge per row.
        """
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        signatures = _decode_binary_column(tile["signature"], np.uint8)[0].reshape(
            len(tile), -1
        )
        shingles, sizes = _decode_binary_column(tile["shingles"], np.uint64)
        encoded = pa.array(shingles).dictionary_encode()
        sets = np.split(
            encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
        )
        in_current_set = np.zeros(len(encoded.dictionary), np.int32)
        threshold = self.exact_threshold
        min_matches = self.least_agreement()
        roots = nodes.copy()

        for row in range(1, len(tile)):
            is_candidate = roots[:row] != roots[row]
            if across_blocks:
                is_candidate &= blocks[:row] != blocks[row]
            candidates = np.flatnonzero(is_candidate)
            match_counts = (signatures[candidates] == signatures[row]).sum(
                axis=1, dtype=np.int32
            )
            candidates = candidates[match_counts >= min_matches]
            if not len(candidates):
                continue
            in_current_set[sets[row]] = 1
            hits = in_current_set[
                np.concatenate([sets[i] for i in candidates.tolist()])
            ]
            in_current_set[sets[row]] = 0
            intersection = np.add.reduceat(
                hits, counts_to_offsets(sizes[candidates])[:-1]
            ).astype(np.int64)
            union = sizes[candidates] + sizes[row] - intersection
            linked = roots[
                [
                    row,
                    *candidates[
                        intersection * threshold.denominator
                        >= union * threshold.numerator
                    ],
                ]
            ]
            roots[np.isin(roots, linked)] = linked.min()
        return pa.table({"node": nodes, "parent": roots}).filter(nodes != roots)


def shingle_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct shingles with their ``owner``, or null if in several sets."""
    for block in iter_text_blocks(batches, "shingles", _COUNTING_BLOCK_BYTES):
        shingles, sizes = _decode_binary_column(block["shingles"], np.int64)
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        owners = np.repeat(block["owner"].to_numpy(), sizes)[first_indices]
        yield pa.record_batch(
            {"shingle": distinct, "owner": pa.array(owners, mask=counts > 1)}
        )


def _decode_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of ``dtype`` and the element count of each row."""
    values = column.to_pylist()
    counts = np.array([len(value) for value in values]) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(values), dtype), counts
