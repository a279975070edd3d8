"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's output. ``sf_dir`` is the
data directory containing ``documents``, ``labels`` and ``benchmark``. Every stage except the last
preserves its input columns, including any extra ones. Null or empty text passes every filter and
is packed as an empty document. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fareweather.llm.decontamination import drop_contaminated
from fareweather.llm.near_duplicates import drop_near_duplicates
from fareweather.llm.packing import pack_pieces
from fareweather.llm.personal_data import redact_personal_data
from fareweather.llm.tables import read_table, stored
from fareweather.llm.tokens import tokenize_and_chunk
from fareweather.llm.toxicity import drop_toxic, fit_toxicity_model
from fareweather.llm.training import filter_training_rows


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the rows it flags."""
    labels = filter_training_rows(read_table(spark, sf_dir, "labels"))
    return drop_toxic(
        docs, fit_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the benchmark verbatim."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids, checksum and packed sequence position."""
    return pack_pieces(tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
