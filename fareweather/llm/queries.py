"""Queries that apply each corpus operator to the full tables in a data directory.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality, toxic: binary labels for a subset of the documents
``benchmark``   item_id, text: evaluation items that must be excluded from training data
``pages``       page_id, url, html
``embeddings``  vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession

from fareweather.frames import extend, named
from fareweather.llm import (
    decontamination,
    language,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    tokens,
    toxicity,
    url_filter,
    vector_search,
)
from fareweather.llm.minhash import MinHash
from fareweather.llm.tables import read_table
from fareweather.llm.training import filter_training_rows, with_held_out
from fareweather.llm.url_filter import ALLOW, BLOCK, Rule

DUPLICATE_SIMILARITY = 0.85
QUERY_EVERY = 100

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate clusters and flag the one to keep in each cluster."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs, MinHash(DUPLICATE_SIMILARITY))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    texts_df = main_text.extract_main_text(pages, main_text.fit_content_model(pages))
    return extend(texts_df, n_chars="bigint(length(text))")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    filters = language.fit_language_filters(filter_training_rows(docs))
    return with_held_out(language.identify_languages(docs, filters))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 10 by inner product, using every 100th vector as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.top_k_inner_product(
        vectors.filter(f"vec_id % {QUERY_EVERY} = 0"), vectors
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, filter_training_rows(read_table(spark, data_dir, "labels"))
    )
    return with_held_out(quality.score_quality(docs, model))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    overlap_df = decontamination.benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_columns = named(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, replacing each chunk's token ids with a checksum."""
    chunks_df = tokens.tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(extend(chunks_df, ids_crc32="crc32(ids)").drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, filter_training_rows(read_table(spark, data_dir, "labels"))
    )
    return with_held_out(toxicity.score_toxicity(docs, model))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's unobfuscated PII spans, and list all of its spans."""

    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    count_exprs = {
        f"n_{pii_type}": f"bigint(size(filter(plain, s -> s.kind = '{pii_type}')))"
        for pii_type in personal_data.PII_TYPES
    }
    return extend(spans_df, plain="filter(spans, s -> NOT s.disguised)").select(
        "doc_id",
        *named(
            **count_exprs,
            base_sha256=f"sha2({format_spans_sql('plain')}, 256)",
            spans=format_spans_sql("spans"),
            n_disguised="bigint(size(spans) - size(plain))",
        ),
    )
