"""Toxicity cue extraction, feature selection and noisy-OR model fitting.

A cue is either a whole word followed by a space, or a stem (a byte prefix of longer words). Each
distinct word in a text that matches a cue is one occurrence, and makes the text toxic with a
probability equal to the cue's strength. A single insult is therefore not diluted in a long
document. Words that also have benign uses get a low strength, and contribute more when their count
or density in a text is high.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareweather.llm.texts import (
    ALPHABETIC_WORD_TABLE,
    WIDE_PUNCTUATION,
    TokenizedTexts,
    sorted_unique,
)

STEM_BYTES = (4, 5, 6, 7, 8)

# Additional noisy-OR causes, each with its own strength. An entry is (minimum number of distinct
# cue words, minimum ratio of distinct cue words to all words in the text).
CONCENTRATIONS = (
    (2, 0.0),
    (3, 0.0),
    (2, 1 / 200),
    (1, 1 / 200),
    (1, 1 / 100),
    (1, 1 / 50),
)

# Minimum log-likelihood gain required of a cue, given the cues already selected.
_MIN_GAIN = 8.0
_MIN_GAIN_PER_TEXT = 0.1
_CANDIDATE_STRENGTHS = np.array([0.3, 0.5, 0.7, 0.85, 0.95, 0.99, 0.999])
_EM_STEPS = 50


class Vocabulary:
    """The dictionary-encoded words of a block of texts."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = TokenizedTexts(texts, ALPHABETIC_WORD_TABLE)
        encoded = tokens.strings().dictionary_encode()
        self._sizes = tokens.counts
        self._rows = tokens.rows()
        self._numbers = encoded.indices.to_numpy()
        trimmed = pc.utf8_trim(encoded.dictionary, WIDE_PUNCTUATION)
        self._lengths = pc.binary_length(trimmed).to_numpy()
        self._whole = pc.binary_join_element_wise(trimmed, "", " ").cast(pa.binary())

    def occurrences(self, cues: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and cause index of each occurrence.

        Causes are indexed with the ``cues`` first, followed by the ``CONCENTRATIONS``.
        """
        cue_array = pa.array(cues, pa.binary())
        matches = []
        word_ids = np.arange(len(self._whole))
        is_cue = np.zeros(len(self._whole), bool)
        for size in sorted({0 if cue.endswith(b" ") else len(cue) for cue in cues}):
            forms, has_form = self._forms(size)
            cue_ids = pc.index_in(forms, cue_array).fill_null(-1).to_numpy()
            is_cue |= (is_match := has_form & (cue_ids >= 0))
            rows, matched_words = self._distinct_pairs(is_match, word_ids)
            matches.append([rows, cue_ids[matched_words]])
        counts = np.bincount(
            self._distinct_pairs(is_cue, word_ids)[0], minlength=len(self._sizes)
        )
        for cause_id, (min_count, min_ratio) in enumerate(
            CONCENTRATIONS, start=len(cues)
        ):
            rows = np.flatnonzero(
                counts >= np.maximum(min_count, min_ratio * self._sizes)
            )
            matches.append([rows, np.full(len(rows), cause_id)])
        rows, cause_ids = np.hstack(matches)
        return rows, cause_ids

    def cue_counts(
        self, is_toxic: np.ndarray, weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield weighted counts of all texts and of toxic texts containing each candidate cue."""
        for size in (0, *STEM_BYTES):
            forms, has_form = self._forms(size)
            cues = forms.dictionary_encode()
            rows, cue_ids = self._distinct_pairs(has_form, cues.indices.to_numpy())
            counts = np.bincount(cue_ids, weights[rows], len(cues.dictionary)).astype(
                float
            )
            toxic_counts = np.bincount(
                cue_ids, (weights * is_toxic)[rows], len(counts)
            ).astype(float)
            batch = pa.record_batch(
                {"cue": cues.dictionary, "n": counts, "toxic": toxic_counts}
            )
            yield batch.filter(counts > 0)

    def _forms(self, size: int) -> tuple[pa.Array, np.ndarray]:
        """Return each distinct word's ``size``-byte stem (whole word if 0) and a validity mask."""
        return (
            pc.binary_slice(self._whole, 0, size) if size else self._whole
        ), self._lengths > size

    def _distinct_pairs(
        self, word_mask: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return distinct (text index, word key) pairs for the words selected by ``word_mask``."""
        positions = np.flatnonzero(word_mask[self._numbers])
        pairs = (self._rows[positions] << 32) + keys[self._numbers[positions]]
        return np.divmod(sorted_unique(pairs), 1 << 32)


class TrainingSample(NamedTuple):
    """Cause occurrences in labelled texts.

    Near-duplicates with the same label share a total ``weight`` of 1. Less similar variants of a
    text keep their own weights, but many of them still have the same ``least_shingle``.
    """

    rows: np.ndarray
    causes: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray
    least_shingle: np.ndarray


def select_cues(
    batches: Iterable[tuple[Sequence[bytes], TrainingSample]],
) -> tuple[bytes, ...]:
    """Greedily select cues from candidates ranked best first, skipping redundant ones.

    Each batch holds a subset of the candidates and their occurrences in the same texts, in the
    same order. A cue is selected if it sufficiently improves the likelihood of the labels over the
    cues already selected. Because insults tend to co-occur, a high-precision cue is also selected
    without that gain, provided it is not a prefix or extension of a selected cue and its matches
    do not just come from variants of one toxic text.
    """
    selected, p_benign = [], None
    for candidates, sample in batches:
        if p_benign is None:
            p_benign = np.full(len(sample.toxic), 0.98)
        total_toxic_weight = sample.weight[sample.toxic].sum()
        ends = np.bincount(sample.causes, minlength=len(candidates)).cumsum()
        for cue, rows in zip(
            candidates, np.split(sample.rows[sample.causes.argsort()], ends)
        ):
            text_ids, counts = np.unique(rows, return_counts=True)
            is_toxic = sample.toxic[text_ids]
            weights = sample.weight[text_ids]
            toxic_weight = weights[is_toxic].sum()
            new_p_benign = (
                p_benign[text_ids] * (1 - _CANDIDATE_STRENGTHS[:, None]) ** counts
            )
            gains = (weights * np.log((1 - new_p_benign) / (1 - p_benign[text_ids])))[
                :, is_toxic
            ].sum(axis=1)
            gains += (weights * counts)[~is_toxic].sum() * np.log1p(
                -_CANDIDATE_STRENGTHS
            )
            qualifies_by_precision = (
                toxic_weight >= max(0.85 * weights.sum(), 0.01 * total_toxic_weight)
                and len(np.unique(sample.least_shingle[text_ids[is_toxic]]))
                >= 0.75 * toxic_weight
                and not any(
                    cue.startswith(other) or other.startswith(cue) for other in selected
                )
            )
            if (
                qualifies_by_precision
                or gains.max() >= _MIN_GAIN + _MIN_GAIN_PER_TEXT * toxic_weight
            ):
                selected.append(cue)
                p_benign[text_ids] = new_p_benign[gains.argmax()]
    return tuple(selected)


def fit_noisy_or(num_causes: int, sample: TrainingSample) -> tuple[np.ndarray, float]:
    """Return the fitted cue and concentration strengths, and the leak probability.

    Pass the number of cues as ``num_causes``; the concentrations are added here. Strengths are
    fitted by expectation maximisation, each regularised towards the cue's own precision. The leak
    is the probability that a text with no cues is toxic.
    """
    rows, causes, is_toxic, weights, _ = sample
    num_causes += len(CONCENTRATIONS)
    toxic_weights = weights * is_toxic
    has_no_cue = np.bincount(rows, minlength=len(is_toxic)) == 0
    leak = float(
        (toxic_weights[has_no_cue].sum() + 0.5) / (weights[has_no_cue].sum() + 1)
    )
    trials = np.bincount(causes, weights[rows], num_causes)
    strengths = precision = (
        np.bincount(causes, toxic_weights[rows], num_causes) + 0.5
    ) / (trials + 1)
    for _ in range(_EM_STEPS):
        posterior_scale = toxic_weights / noisy_or(
            rows, strengths[causes], leak, len(is_toxic)
        )
        strengths = (
            strengths * np.bincount(causes, posterior_scale[rows], num_causes)
            + precision
        ) / (trials + 1)
    return strengths, leak


def noisy_or(
    rows: np.ndarray, strengths: np.ndarray, leak: float, num_texts: int
) -> np.ndarray:
    """Return each text's toxicity probability as the noisy-OR of its occurrences and the leak."""
    return 1 - (1 - leak) * np.exp(np.bincount(rows, np.log1p(-strengths), num_texts))
