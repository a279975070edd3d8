"""Tests for language, quality and toxicity models: held-out accuracy, training data, edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fareweather.llm import queries
from fareweather.llm.additive_model import BoostingConfig, fit_additive_model
from fareweather.llm.language import (
    MAX_TABLE_BYTES,
    compute_cell_bits,
    fit_language_filters,
    identify_languages,
)
from fareweather.llm.quality import fit_quality_model, score_quality
from fareweather.llm.text_features import FEATURES, extract_text_features
from fareweather.llm.toxicity import fit_toxicity_model, score_toxicity
from fareweather.llm.training import sample_labelled_docs, filter_training_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_random_words,
    read_table_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SCORERS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    predictions = collect_rows(queries.document_languages(spark, medium_dir))
    assert sorted(row[0] for row in predictions) == sorted(true_langs)
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, _, score in predictions
    )
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )


@pytest.mark.parametrize(
    ("query", "column", "least_recalls"),
    [
        (queries.quality_scores, "quality", (0.99, 0.99)),
        (queries.toxicity_scores, "toxic", (0.99, 0.9)),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, large_dir, query, column, least_recalls
):
    """In this dataset, some offensive words also occur in non-toxic documents."""
    predictions = {row[0]: row for row in collect_rows(query(spark, large_dir))}
    held_out = [
        row
        for row in read_table_rows(large_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    assert all(0 <= score <= 1 for _, _, score, _ in predictions.values())
    for label, min_recall in enumerate(least_recalls):
        is_correct = [
            predictions[row["doc_id"]][3] == label
            for row in held_out
            if row[column] == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_training_split_excludes_held_out_rows(spark):
    ids_df = create_df(spark, [(doc_id,) for doc_id in range(-20, 20)], "doc_id long")
    assert_same_rows(
        filter_training_rows(ids_df),
        [(n,) for n in range(-20, 20) if not is_held_out(n)],
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)] * 2)
    labels_df = create_df(
        spark, [(doc_id, doc_id % 3, None) for doc_id in range(50)] * 2, LABELS_SCHEMA
    )
    sample = collect_rows(sample_labelled_docs(docs_df, labels_df, "quality", 10))
    assert len(sample) == 10 and {label for _, label, _ in sample} == {0, 1}
    resampled_df = sample_labelled_docs(
        docs_df.coalesce(1), labels_df.repartition(7), "quality", 10
    )
    assert_same_rows(resampled_df, sample)


@pytest.mark.parametrize("words", [10, 20_000])
def test_filters_scale_with_corpus_to_bound_false_positive_rate(
    spark, monkeypatch, words
):
    monkeypatch.setattr("fareweather.llm.language.MIN_CELL_BITS", 8)
    train_rows = [("xx", " ".join(generate_random_words(words, 1)))]
    filters = fit_language_filters(
        create_df(spark, train_rows, "lang string, text string")
    )
    assert 0.01 < filters.false_positive_rates()[0] < 0.05


@pytest.mark.parametrize("lanes", [1, 3, 32])
def test_filter_table_size_is_capped(lanes):
    assert (
        MAX_TABLE_BYTES / 2
        < lanes << compute_cell_bits(10**12, lanes)
        <= MAX_TABLE_BYTES
    )


def test_language_id_handles_many_languages_with_saturated_filters(spark):
    """Without false-positive correction, the language with the most n-grams would dominate."""
    rng = random.Random(3)

    def generate_text(lang_index, num_words):
        letters = (
            [chr(0x430 + 3 * lang_index + n) for n in range(3)]
            if lang_index
            else "abcdefghij"
        )
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(num_words))

    train_rows = [(f"l{n:02}", generate_text(n, 4 if n else 1500)) for n in range(11)]
    filters = fit_language_filters(
        create_df(spark, train_rows, "lang string, text string"), cell_bits=13
    )
    assert filters.false_positive_rates()[0] > 0.7
    test_df = documents(spark, [(n, generate_text(n, 300)) for n in range(11)])
    result_df = identify_languages(test_df, filters).select("doc_id", "lang_pred")
    assert_same_rows(result_df, [(n, f"l{n:02}") for n in range(11)])


def test_language_id_handles_edge_cases_and_ties(spark):
    train_rows = [
        ("b", "the same"),
        ("a", "the same"),
        (None, "row"),
        ("c", None),
        ("d", ""),
    ]
    filters = fit_language_filters(
        create_df(spark, train_rows, "lang string, text string")
    )
    result_df = identify_languages(documents(spark, EDGE_CASE_TEXTS), filters)
    expected = [(n, "und", 0.0) for n in (1, 2, 3, 4)] + [
        (n, "a", 0.5) for n in (5, 5, None, 6, 7)
    ]
    assert_same_rows(result_df, expected)


def test_language_id_handles_empty_input(spark):
    filters = fit_language_filters(create_df(spark, [], "lang string, text string"))
    assert collect_rows(identify_languages(documents(spark, [(1, "a")]), filters)) == [
        (1, "und", 0.0)
    ]
    assert collect_rows(identify_languages(documents(spark, []), filters)) == []


@pytest.mark.parametrize(("fit", "score"), SCORERS)
def test_scoring_handles_edge_cases(spark, fit, score):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    labels = [
        (1, 0, 0),
        (2, None, None),
        (5, 1, 1),
        (5, 0, 0),
        (None, 1, 1),
        (7, 0, 0),
        (99, 1, 1),
    ]
    predictions = collect_rows(
        score(
            docs_df,
            fit(
                docs_df,
                add_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
            ),
        )
    )
    assert [row[0] for row in predictions] == [doc_id for doc_id, _ in EDGE_CASE_TEXTS]
    assert all(0 <= row[1] <= 1 for row in predictions)
    assert predictions[0][1:] == predictions[1][1:] and predictions[4] == predictions[5]


@pytest.mark.parametrize(("fit", "score"), SCORERS)
def test_scoring_handles_empty_input(spark, fit, score):
    model = fit(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert score(documents(spark, [(1, "any text")]), model).first().score == 0.5
    assert collect_rows(score(documents(spark, []), model)) == []


def test_text_features_match_hand_computed_values():
    (row,) = extract_text_features(pa.array(["Go go home.\nbuy $$$\nbuy $$$"]))
    expected = {
        "upper_case_share": 1 / 27,
        "symbol_share": 6 / 27,
        "words": 7,
        "mean_word_length": 3,
        "distinct_word_share": 4 / 7,
        "top_word_share": 2 / 7,
        "echoed_word_share": 1 / 7,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: row[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_additive_model_learns_xor_only_with_pairwise_interaction():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=pairs, cycles=10)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    assert fit_and_evaluate(pairs=0)[1] < 0.6
    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.9
