"""Test the pipeline end to end. The low-quality text, benchmark leak and PII are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from questlens.llm.pieces import decode_pieces
from questlens.llm.queries import PIECE_MODEL, get_tokenizer_path
from questlens.workspace import materialize
from tests.llm.helpers import collect_by_key, make_df, prose

ITEM = prose(20, 100)
ADDRESS = "jo.doe@mail.example.com"
TEXTS = {
    1: prose(200, 1),
    2: prose(200, 1),
    3: f"{prose(200, 1)} and more",
    4: "too short",
    5: None,
    6: "over and over again " * 30,
    7: f"{prose(80, 7)} {ITEM} {prose(80, 8)}",
    8: f"{prose(80, 9)} {ADDRESS} 10.1.2.3",
    9: prose(30_000, 10),
}


def write_documents_table(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    conflicting_cols = dict.fromkeys(
        ["kept", "component_id", "item_id", "n_pseudonyms"], lit("mine")
    )
    tables = {
        "documents": make_df(spark, rows + rows[-1:], schema).withColumns(
            conflicting_cols
        ),
        "labels": make_df(
            spark, [(doc_id, 1) for doc_id in texts], "doc_id long, quality int"
        ),
        "benchmark": make_df(
            spark, [(0, ITEM)] if texts else [], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = original_df = write_documents_table(spark, tmp_path, TEXTS)
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        stage_input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage == [
        [1, 2, 3, 7, 8, 9, 9],
        [1, 7, 8, 9],
        [1, 8, 9],
        [1, 8, 9],
        [1, 8, 9],
    ]

    scrubbed = collect_by_key(stage_input_df)
    decoded = collect_by_key(decode_pieces(docs_df, get_tokenizer_path(PIECE_MODEL)))
    for doc_id, row in scrubbed.items():
        assert (row["n_chars"], row["n_pseudonyms"]) == (len(row["text"]), "mine")
        assert decoded[doc_id]["text"] == row["text"]
        assert (row["text"] == TEXTS[doc_id]) == (doc_id != 8)
    assert ADDRESS not in scrubbed[8]["text"]


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, texts):
    write_documents_table(spark, tmp_path, texts)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
