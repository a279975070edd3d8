"""Train/holdout splitting and sampling of labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from fareweather.frames import broadcast_if_small, extend, named

# Hold out a third of the documents for model evaluation, based on a checksum of the id.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Exclude rows that belong to held-out documents."""
    return df.filter(f"NOT {HELD_OUT}")


def with_held_out(scores: DataFrame) -> DataFrame:
    """Add ``held_out`` after ``doc_id``. Rows with a null id are not held out."""
    other_columns = [name for name in scores.columns if name != "doc_id"]
    return extend(scores, held_out=HELD_OUT).select(
        "doc_id", "held_out", *other_columns
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most ``max_rows`` documents labelled 0 or 1.

    Ids are sampled by hash, so the sample does not depend on partitioning, and only the sampled
    texts are shuffled. If an id has multiple labels or texts, the maximum is used. Texts are
    deduplicated per label so that a heavily duplicated document cannot dominate the sample.
    """
    doc_labels = labels.select("doc_id", col(label_column).cast("int").alias("label"))
    doc_labels = doc_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = doc_labels.groupBy("doc_id").agg(*named(label="max(label)"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", *named(text="coalesce(string(text), '')"))
    sample = texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
    sample = sample.groupBy("doc_id", "label").agg(*named(text="max(text)"))
    return sample.groupBy("text", "label").agg(*named(doc_id="bigint(min(doc_id))"))
