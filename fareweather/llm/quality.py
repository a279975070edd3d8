"""Text quality scoring with an additive model over structural text features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareweather.frames import extend, named
from fareweather.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from fareweather.llm.text_features import FEATURES, extract_text_features
from fareweather.llm.texts import to_list_array, iter_text_blocks
from fareweather.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 30_000
THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on at most ``max_rows`` documents with (doc_id, quality) labels.

    Features are extracted on the executors, so no text is collected to the driver. Null labels are
    ignored. Without labels, every text scores 0.5. Model feature indices refer to ``FEATURES``.
    """
    sample_df = sample_labelled_docs(docs, labels, "quality", max_rows)
    features_df = sample_df.mapInArrow(
        _extract_features, "doc_id long, label int, features array<double>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, score and predicted for each (doc_id, text) row, without a shuffle.

    ``score`` is the probability of good quality, computed from the full text. ``predicted`` is 1
    when ``score >= threshold``. Null text is scored as empty. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            scores = model.probabilities(extract_text_features(block["text"]))
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    texts_df = docs.select(named(doc_id="bigint(doc_id)", text="string(text)"))
    scores_df = texts_df.mapInArrow(score_batches, "doc_id long, score double")
    return extend(scores_df, predicted=f"int(score >= {threshold})")


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        features = to_list_array(
            extract_text_features(block["text"]).ravel(),
            np.full(len(block), len(FEATURES)),
        )
        yield block.select(["doc_id", "label"]).append_column("features", features)
