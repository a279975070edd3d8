"""Test the corpus pipeline with injected cases. The toxic text and email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fareweather.llm.__main__ import main
from fareweather.llm.tables import stored
from fareweather.llm.tokens import default_tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpus import create_df, generate_random_words, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, num_words=80):
    return " ".join(generate_random_words(num_words, seed))


CLEAN_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100)]
TOXIC_DOCS = [(doc_id, f"{generate_text(doc_id)} idiot") for doc_id in range(100, 130)]
INJECTED_DOCS_BY_STAGE = {
    "toxicity": [*TOXIC_DOCS, (200, f"{generate_text(200)} 1d10t")],
    "near_duplicates": [
        (201, generate_text(1)),
        (202, generate_text(2, 70)),
        CLEAN_DOCS[3],
    ],
    "decontamination": [(203, f"{generate_text(203)} {generate_text(900, 20)}")],
    "personal_data": [],
}
EDGE_CASE_DOCS = [
    (204, None),
    (205, ""),
    (None, "no id"),
    (206, generate_text(206, 3000)),
    (207, "to a@mail.example"),
]


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    labels = [
        (doc_id, 1, int((doc_id, text) in TOXIC_DOCS))
        for doc_id, text in CLEAN_DOCS + TOXIC_DOCS
    ]
    tables = {
        "documents": add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)),
        "labels": create_df(
            spark, labels if texts else [], "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_df(
            spark, [(1, generate_text(900, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def sorted_ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_each_stage_removes_only_its_injected_documents(spark, tmp_path):
    remaining_docs = [
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
        *sum(INJECTED_DOCS_BY_STAGE.values(), []),
    ]
    data_dir = write_tables(spark, tmp_path, remaining_docs)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(INJECTED_DOCS_BY_STAGE)
    for name, stage in filter_stages:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        for row in INJECTED_DOCS_BY_STAGE[name]:
            remaining_docs.remove(row)
        assert docs_df.dtypes == input_df.dtypes
        assert sorted_ids(collect_rows(docs_df.select("doc_id"))) == sorted_ids(
            remaining_docs
        ), name
    assert collect_rows(docs_df.filter("doc_id = 207").select("text", "n_chars")) == [
        ("to [EMAIL]", 10)
    ]

    pieces = collect_rows(
        pack_stage(spark, docs_df, data_dir).select("doc_id", "piece", "ids")
    )
    assert sorted_ids(piece for piece in pieces if piece[1] == 0) == sorted_ids(
        remaining_docs
    )
    (ids,) = (ids for doc_id, _, ids in pieces if doc_id == 207)
    redacted_ids = (
        Tokenizer.from_file(default_tokenizer_path()).encode("to [EMAIL]").ids
    )
    assert np.frombuffer(ids, "<u4").tolist() == [*redacted_ids, 1]


@pytest.mark.parametrize(("texts", "kept"), [([], []), ([(2, "a b"), (1, "A B")], [1])])
def test_pipeline_runs_end_to_end(spark, tmp_path, texts, kept):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))
    assert sorted_ids(collect_rows(packed_df)) == kept


def test_cli_runs_single_operator(spark, tmp_path):
    main(
        [
            "personal_data_spans",
            write_tables(spark, tmp_path, EDGE_CASE_DOCS[-1:]),
            f"{tmp_path}/found",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/found").first().spans == "email:3:17"
