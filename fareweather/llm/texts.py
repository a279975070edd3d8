"""Vectorised handling of the Arrow batches of text that a task receives."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = ord(" ")
WIDE_PUNCTUATION = "“”‘’„«»…—–¡¿ "

# The low 0 to 8 bytes of a 64-bit number.
BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into non-empty blocks of about ``size`` bytes. No text is ever cut."""
    for batch in batches:
        weights = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        numbers = (np.cumsum(weights) - weights) // size
        for first, last in pairwise(
            [*np.flatnonzero(mark_run_starts(numbers)), len(batch)]
        ):
            yield batch.slice(first, last - first)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first of each run of equal values."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every start and count."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum whole numbers between consecutive bounds; an empty run sums to 0."""
    return np.diff(counts_to_offsets(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Deal values out to consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 of all texts, each followed by a space, and their bounds. Null is empty."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    bounds = counts_to_offsets(pc.binary_length(spaced).to_numpy())
    return spaced.buffers()[2].to_pybytes()[: bounds[-1]] if len(texts) else b"", bounds


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View each position's next eight bytes as a little-endian number, padded with zeros."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def build_translation_table(
    is_word_byte: Callable[[bytes], bool], lower: bool = True
) -> bytes:
    """Return a translation that blanks the ASCII bytes outside words and may lower-case A-Z."""
    table = bytes(
        code if code > 127 or is_word_byte(bytes([code])) else SPACE
        for code in range(256)
    )
    return table.lower() if lower else table


TOKEN_TABLE = build_translation_table(lambda byte: not byte.isspace(), lower=False)
LOWERCASE_TOKEN_TABLE = build_translation_table(lambda byte: not byte.isspace())
ALPHANUMERIC_WORD_TABLE = build_translation_table(bytes.isalnum)
ALPHABETIC_WORD_TABLE = build_translation_table(bytes.isalpha)


class TokenizedTexts:
    """The words of a block of texts, as ranges of one buffer, by a ``word_table``."""

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        data, self.text_bounds = concat_utf8(texts)
        self.data = data.translate(table)
        self._inside = np.frombuffer(self.data, np.uint8) != SPACE
        edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = edges[::2]
        self.sizes = edges[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return all words in order."""
        data = np.frombuffer(self.data, np.uint8)[self._inside]
        offsets = counts_to_offsets(self.sizes).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self.sizes), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every byte of each word."""
        chunks = sliding_uint64_view(self.data)
        heads = chunks[self.starts] & BYTE_MASKS[np.minimum(self.sizes, 8)]
        hashes = mix64(heads) + self.sizes.astype(np.uint64)
        long = np.flatnonzero(self.sizes > 8)
        if len(long):
            further = (self.sizes[long] - 1) // 8
            owners = np.repeat(long, further)
            skipped = 8 * concat_ranges(np.ones_like(further), further)
            masks = BYTE_MASKS[np.minimum(self.sizes[owners] - skipped, 8)]
            tails = mix64(
                chunks[self.starts[owners] + skipped] & masks
            ) + skipped.astype(np.uint64)
            hashes[long] += np.add.reduceat(
                mix64(tails), counts_to_offsets(further)[:-1]
            )
        return mix64(hashes)
