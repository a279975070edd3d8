"""Toxicity scoring for text deobfuscated by a noisy-channel decoder.

The decoded text is scored by a noisy-OR model over word and stem features (cues), which can be
trained on labelled documents in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from fareweather.frames import (
    broadcast_if_small,
    extend,
    create_local_dataframe,
    named,
    temporary_table,
)
from fareweather.llm.cues import (
    TrainingSample,
    Vocabulary,
    select_cues,
    fit_noisy_or,
    noisy_or,
)
from fareweather.llm.minhash import MinHash
from fareweather.llm.noisy_channel import (
    SYMBOLS,
    Decoder,
    fit_character_model,
    count_corpus_character_ngrams,
    count_character_ngrams,
)
from fareweather.llm.texts import to_list_array, iter_text_blocks
from fareweather.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 20_000
FEATURES_PER_BATCH = 4096
THRESHOLD = 0.7

# Obfuscated words are usually offensive, so the decoder's language model boosts the toxic features.
# This is their combined weight relative to all words in the corpus.
FEATURE_SHARE = 0.05

_COUNT_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model plus noisy-OR features, strengths and leak probability."""

    surprise: np.ndarray
    cues: tuple[bytes, ...]
    strengths: np.ndarray
    leak: float

    def scores(self, decoded_texts: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        row_indices, feature_indices = Vocabulary(decoded_texts).occurrences(self.cues)
        return noisy_or(
            row_indices, self.strengths[feature_indices], self.leak, len(decoded_texts)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    cues_per_batch: int = FEATURES_PER_BATCH,
) -> ToxicityModel:
    """Fit the character model on all texts and the noisy-OR model on (doc_id, toxic) labels.

    Features are selected from at most ``max_rows`` labelled documents, with each near-duplicate
    cluster counted once per label. Spark counts and ranks all their words and stems, and every one
    with enough evidence is evaluated. ``cues_per_batch`` limits how many features have their
    occurrences collected at a time and does not affect the result.
    Null labels are ignored. Without labels, every text scores 0.5.
    """
    if cues_per_batch < 1:
        raise ValueError("A batch must hold at least one cue")
    ngram_counts = count_corpus_character_ngrams(docs)
    base_model_bc = docs.sparkSession.sparkContext.broadcast(
        fit_character_model(ngram_counts)
    )
    sample = sample_labelled_docs(docs, labels, "toxic", max_rows)
    with temporary_table(
        sample.mapInArrow(partial(_deobfuscate_batches, base_model_bc), sample.schema)
    ) as decoded_docs:
        weighted_docs = _with_weights(decoded_docs)
        with temporary_table(
            _aggregate_feature_counts(weighted_docs)
        ) as feature_counts:
            batches = _select_candidate_features(feature_counts, cues_per_batch)
            features = select_cues(
                (cues, _collect_feature_occurrences(weighted_docs, cues))
                for cues in batches
            )
        strengths, leak = fit_noisy_or(
            len(features), _collect_feature_occurrences(weighted_docs, features)
        )
    base_model_bc.destroy()
    return ToxicityModel(
        fit_character_model(_boost_feature_counts(ngram_counts, features)),
        features,
        strengths,
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, score and predicted for each (doc_id, text) row, without a shuffle.

    The full text is deobfuscated and scored, and ``predicted`` is 1 at or above ``threshold``. Null
    or empty text scores the same as text with no matching features. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, scores in _score_blocks(model, batches):
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    texts = docs.select(named(doc_id="bigint(doc_id)", text="string(text)"))
    scores = texts.mapInArrow(score_batches, "doc_id long, score double")
    return extend(scores, predicted=f"int(score >= {threshold})")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags, leaving other rows and all columns unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, scores in _score_blocks(model, batches):
            yield block.filter(scores < threshold)

    return docs.mapInArrow(filter_batches, docs.schema)


def deobfuscate_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Lowercase and deobfuscate ``text`` as for scoring. Nulls become empty strings."""
    char_model_bc = docs.sparkSession.sparkContext.broadcast(model.surprise)
    return docs.mapInArrow(
        partial(_deobfuscate_batches, char_model_bc, cues=model.cues), docs.schema
    )


def _score_blocks(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    decoder = Decoder(model.surprise, model.cues)
    for block in iter_text_blocks(batches):
        yield block, model.scores(decoder.restore(block["text"]))


def _deobfuscate_batches(
    surprise: Broadcast, batches: Iterator[pa.RecordBatch], cues: tuple[bytes, ...] = ()
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(surprise.value, cues)
    for block in iter_text_blocks(batches):
        decoded_texts = decoder.restore(block["text"]).cast(block["text"].type)
        yield block.set_column(
            block.schema.get_field_index("text"), "text", decoded_texts
        )


def _with_weights(decoded_docs: DataFrame) -> DataFrame:
    """Add a ``weight`` to the bounded sample, summing to 1 per near-duplicate cluster and label."""
    minhash = MinHash()
    schema = "doc_id long, label int, signature binary"
    signature_table = (
        decoded_docs.mapInArrow(partial(_compute_minhash_signatures, minhash), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    signatures = np.frombuffer(
        b"".join(signature_table["signature"].to_pylist()), np.uint8
    )
    group_ids = 2 * minhash.families(signatures.reshape(-1, minhash.hashes))
    group_ids += signature_table["label"].to_numpy()
    rows = zip(
        signature_table["doc_id"].to_pylist(),
        (1 / np.bincount(group_ids)[group_ids]).tolist(),
    )
    weights = create_local_dataframe(
        decoded_docs.sparkSession, rows, {"doc_id": "bigint", "weight": "double"}
    )
    return decoded_docs.join(
        broadcast_if_small(weights, len(signature_table)), "doc_id"
    )


def _compute_minhash_signatures(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        low_bytes = minhash.signatures(minhash.shingle_sets(block["text"])).astype(
            np.uint8
        )
        signatures = pa.array([signature.tobytes() for signature in low_bytes])
        yield block.select(["doc_id", "label"]).append_column("signature", signatures)


def _aggregate_feature_counts(weighted_docs: DataFrame) -> DataFrame:
    """Return (cue, n, toxic) for words and stems with a weighted document count above 1."""
    partial_counts = weighted_docs.mapInArrow(
        _count_features, "cue binary, n double, toxic double"
    )
    # Round so that floating-point summation order cannot affect ties.
    agg_exprs = named(n="round(sum(n), 6)", toxic="round(sum(toxic), 6)")
    return partial_counts.groupBy("cue").agg(*agg_exprs).filter("n > 1")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, size=_COUNT_BLOCK_BYTES):
        is_toxic = block["label"].to_numpy() == 1
        weights = block["weight"].to_numpy()
        yield from Vocabulary(block["text"]).cue_counts(is_toxic, weights)


def _select_candidate_features(
    feature_counts: DataFrame, batch_size: int
) -> Iterator[tuple[bytes, ...]]:
    """Yield batches of all features significantly associated with toxicity, strongest first.

    Evidence is the log-likelihood ratio against the base rate across all features. The cutoff is
    ln(number of features), roughly what chance alone reaches under multiple testing.
    """
    base_rate_expr = "round((sum(toxic) + 5e-1) / (sum(n) + 1), 12)"
    num_features, base_rate = feature_counts.selectExpr(
        "count(*)", base_rate_expr
    ).first()
    if not num_features:
        return
    llr_expr = (
        f"toxic * ln(toxic / n / {base_rate}D)"
        f" + if(toxic < n, (n - toxic) * ln((n - toxic) / n / {1 - base_rate}D), 0)"
    )
    scored = extend(
        feature_counts.filter(f"toxic > n * {max(base_rate, 0.3)}D"), evidence=llr_expr
    )
    remaining = candidates = scored.filter(f"evidence > ln({num_features})").select(
        *named(weakness="-evidence", shortness="-length(cue)"), "cue"
    )
    while batch := remaining.orderBy(*candidates.columns).take(batch_size):
        yield tuple(bytes(row.cue) for row in batch)
        last_key = [
            lit(value).alias(name) for name, value in batch[-1].asDict().items()
        ]
        remaining = candidates.filter(struct(*candidates.columns) > struct(*last_key))


def _collect_feature_occurrences(
    weighted_docs: DataFrame, cues: tuple[bytes, ...]
) -> TrainingSample:
    """Collect feature occurrences from the bounded sample, indexing rows in ``doc_id`` order."""
    schema = (
        "doc_id long, label int, weight double, cues array<int>, least_shingle long"
    )
    matches = (
        weighted_docs.mapInArrow(partial(_match_features, cues), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    _, labels, weights, feature_lists, min_shingles = (
        column.combine_chunks() for column in matches.columns
    )
    row_indices = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    return TrainingSample(
        row_indices,
        feature_indices,
        labels.to_numpy() == 1,
        weights.to_numpy(),
        min_shingles.to_numpy(),
    )


def _match_features(
    cues: tuple[bytes, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        row_indices, feature_indices = Vocabulary(block["text"]).occurrences(cues)
        features_by_row = feature_indices[
            np.argsort(row_indices, kind="stable")
        ].astype(np.int32)
        feature_lists = to_list_array(
            features_by_row, np.bincount(row_indices, minlength=len(block))
        )
        min_shingles = np.array(
            [shingles[:1].sum() for shingles in MinHash().shingle_sets(block["text"])]
        )
        matches = block.select(["doc_id", "label", "weight"]).append_column(
            "cues", feature_lists
        )
        yield matches.append_column(
            "least_shingle", pa.array(min_shingles.view(np.int64))
        )


def _boost_feature_counts(
    ngram_counts: np.ndarray, cues: tuple[bytes, ...]
) -> np.ndarray:
    """Boost the features' n-gram counts so the decoder favours them for ambiguous spellings."""
    feature_texts = pa.array([cue.decode(errors="ignore") for cue in cues], pa.string())
    word_count = ngram_counts[::SYMBOLS].sum()
    return ngram_counts + FEATURE_SHARE * word_count / max(
        len(cues), 1
    ) * count_character_ngrams(feature_texts)
