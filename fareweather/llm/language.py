"""Language identification with bit-sliced Bloom filters of byte n-grams.

Every language has a Bloom filter, and all filters share one table: bit ``l`` of a cell belongs to
language ``l``. A single AND over an n-gram's cells therefore gives the bitmask of all languages
that contain it. A text's hits are counted per language and corrected for expected false positives,
and the language with the highest count is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from fareweather.frames import extend, create_local_dataframe, named, temporary_table
from fareweather.llm.texts import (
    ALPHABETIC_WORD_TABLE,
    BYTE_MASKS,
    SPACE,
    sliding_uint64_view,
    concat_utf8,
    mix64,
    iter_text_blocks,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

GRAM_BYTES = (3, 5)
# Texts can quote other languages, so an n-gram is added to a language's filter only if its
# frequency there is at least this fraction of its highest frequency in any language.
MIN_RELATIVE_RATE = 0.05
# This many cells per n-gram keeps a filter's false positive rate below 5%.
CELLS_PER_GRAM = 8
MIN_CELL_BITS = 22
MAX_TABLE_BYTES = 128 << 20
# Odd multipliers for the filters' multiply-shift hash functions.
_HASH_MULTIPLIERS = mix64(np.arange(1, 3, dtype=np.uint64)) | np.uint64(1)

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_COUNTING_BLOCK_BYTES = 4 << 20
_SCORING_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for the sorted ``languages``, with one row of ``cells`` per eight languages."""

    languages: tuple[str, ...]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each language's filter."""
        set_bit_counts = [
            np.bincount(lane, minlength=256) @ _BITS_OF_BYTE for lane in self.cells
        ]
        fill_ratios = (
            np.ravel(set_bit_counts)[: len(self.languages)] / self.cells.shape[1]
        )
        return fill_ratios ** len(_HASH_MULTIPLIERS)

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and its number of hits in each filter."""
        mask_counts = np.zeros((len(self.cells), len(texts) * 256), np.int64)
        for ngrams, counts in _extract_ngrams(texts):
            offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            cell_indices = _hash_to_cells(ngrams, self.cells.shape[1].bit_length() - 1)
            for lane, lane_counts in zip(self.cells, mask_counts):
                masks = np.bitwise_and.reduce(lane.take(cell_indices), axis=0)
                lane_counts += np.bincount(offsets + masks, minlength=len(lane_counts))
        mask_counts = mask_counts.reshape(len(self.cells), len(texts), 256)
        hits = np.hstack(mask_counts @ _BITS_OF_BYTE)[:, : len(self.languages)]
        return mask_counts[0].sum(axis=1), hits


def compute_cell_bits(num_ngrams: int, num_lanes: int) -> int:
    """Return the address bits needed for ``num_ngrams`` n-grams, capped by ``MAX_TABLE_BYTES``."""
    required_bits = max((num_ngrams * CELLS_PER_GRAM - 1).bit_length(), MIN_CELL_BITS)
    return min(required_bits, (MAX_TABLE_BYTES // num_lanes).bit_length() - 1)


def fit_language_filters(
    docs_df: DataFrame, cell_bits: int | None = None
) -> LanguageFilters:
    """Build a Bloom filter of ``2 ** cell_bits`` cells per language from all (text, lang) rows.

    By default, the filters are sized for the language with the most distinct n-grams, so that a
    large corpus does not saturate them. Once the table reaches ``MAX_TABLE_BYTES``, every n-gram is
    still inserted; only the false positive rate rises, which scoring corrects for.

    Rows with a null in either column are ignored, and rows are not deduplicated. Empty input
    produces filters with no languages. Raises ValueError for more than ``MAX_LANGUAGES`` languages,
    which bounds the table size regardless of corpus size.
    """
    labelled_df = docs_df.select(
        named(lang="string(lang)", text="string(text)")
    ).dropna()
    ngrams_df = labelled_df.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    with temporary_table(
        ngrams_df.groupBy("lang", "gram").agg(*named(n="sum(n)"))
    ) as counts_df:
        stats_df = counts_df.groupBy("lang").agg(
            *named(total="sum(n)", grams="count(*)")
        )
        stats = sorted(stats_df.take(MAX_LANGUAGES + 1))
        if len(stats) > MAX_LANGUAGES:
            raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
        num_lanes = max(len(stats) + 7, 8) // 8
        if cell_bits is None:
            cell_bits = compute_cell_bits(
                max((row.grams for row in stats), default=0), num_lanes
            )
        languages_df = create_local_dataframe(
            docs_df.sparkSession,
            [(row.lang, row.total, index) for index, row in enumerate(stats)],
            {"lang": "string", "total": "bigint", "number": "bigint"},
        )
        rates_df = extend(
            counts_df.join(broadcast(languages_df), "lang"),
            relative="n / total / max(n / total) OVER (PARTITION BY gram)",
        )
        frequent_df = rates_df.filter(f"relative >= {MIN_RELATIVE_RATE}").select(
            "gram", "number"
        )
        bits_df = frequent_df.mapInArrow(
            partial(_compute_table_bits, cell_bits), "word long, bits long"
        )
        words = bits_df.groupBy("word").agg(*named(bits="bit_or(bits)")).toArrow()
    cells = np.zeros((num_lanes, 1 << cell_bits), np.uint8)
    cells.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return LanguageFilters(tuple(row.lang for row in stats), cells)


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return doc_id, lang_pred and score for each (doc_id, text) row, using the full text.

    ``score`` is the softmax confidence of the predicted language, up to 1. Ties go to the first
    language in sort order. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the filters contain no languages. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    fp_rates = np.minimum(filters.false_positive_rates(), 0.99)
    labels = np.array([*filters.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, size=_SCORING_BLOCK_BYTES):
            predictions = np.full(len(block), -1)
            scores = np.zeros(len(block))
            rows = np.flatnonzero(block["has_letter"].to_numpy(zero_copy_only=False))
            if len(rows) and len(fp_rates):
                ngram_counts, hits = filters.hits(block["text"].take(rows))
                corrected_hits = (hits - ngram_counts[:, None] * fp_rates) / (
                    1 - fp_rates
                )
                predictions[rows] = corrected_hits.argmax(axis=1)
                # Scale each margin by the sampling noise expected for the text's n-gram count.
                margins = corrected_hits.max(axis=1, keepdims=True) - corrected_hits
                scores[rows] = 1 / np.exp(
                    -2 * margins / np.sqrt(ngram_counts[:, None] + 1)
                ).sum(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": labels[predictions],
                    "score": scores,
                }
            )

    texts_df = docs_df.select(
        named(doc_id="bigint(doc_id)", text="coalesce(string(text), '')")
    )
    texts_df = texts_df.withColumn("has_letter", col("text").rlike(r"\p{L}"))
    return texts_df.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of the lowercased texts and their count per text, for each n-gram size.

    An n-gram's bytes are packed into one integer. N-grams may span words, which are separated by
    single spaces.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), " "
    )
    data, offsets = concat_utf8(padded)
    letters = np.frombuffer(data.translate(ALPHABETIC_WORD_TABLE), np.uint8)
    keep_mask = letters != SPACE
    keep_mask[1:] |= letters[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    windows = sliding_uint64_view(letters[keep_mask].tobytes())
    ends = np.cumsum(lengths)
    for size in GRAM_BYTES:
        in_bounds = np.ones(len(windows), bool)
        in_bounds[np.maximum(ends[:, None] - np.arange(1, size), 0)] = False
        yield (windows & BYTE_MASKS[size])[in_bounds], np.maximum(lengths - size + 1, 0)


def _hash_to_cells(ngrams: np.ndarray, cell_bits: int) -> np.ndarray:
    hashes = _HASH_MULTIPLIERS[:, None] * ngrams
    hashes >>= np.uint64(64 - cell_bits)
    return hashes.view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for block in iter_text_blocks([lang_batch], size=_COUNTING_BLOCK_BYTES):
                for ngrams, _ in _extract_ngrams(block["text"]):
                    values, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(values)),
                            "gram": values,
                            "n": counts,
                        }
                    )


def _compute_table_bits(
    cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the 64-bit word indices and bitmasks to set for each (gram, language index) row."""
    for batch in batches:
        lanes, bits = np.divmod(batch["number"].to_numpy(), 8)
        cells = _hash_to_cells(batch["gram"].to_numpy().view(np.uint64), cell_bits)
        word_indices, shifts = np.divmod(
            (((lanes << cell_bits) + cells) * 8 + bits).ravel(), 64
        )
        yield pa.record_batch({"word": word_indices, "bits": np.left_shift(1, shifts)})
