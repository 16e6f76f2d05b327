"""Test the GRU network and language identification on synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from questlens.llm.gru import (
    GruNetwork,
    predict_label_probabilities,
    compute_loss_and_gradient,
    init_network,
)
from questlens.llm.language_id import identify_languages, train_language_model
from questlens.llm.queries import predicted_languages
from tests.llm.helpers import collect_by_key, documents, make_df, prose, read_table_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "abcdefg", "bb": "aeöüßxy"}


def generate_text(language, n_words, seed=0):
    return prose(n_words, seed, letters=ALPHABETS[language])


def make_training_rows():
    rows = [
        (n, generate_text(lang, 40, n), lang) for n in range(30) for lang in ALPHABETS
    ]
    return [
        *rows,
        (None, "x", "aa"),
        (70, None, "cc"),
        (71, "123", "cc"),
        (72, "no label", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, make_training_rows(), DOCUMENTS_SCHEMA), steps=40
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GruNetwork(
        *(3 * weights.astype(np.float64) for weights in init_network(3, 2, rng))
    )
    windows = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=(6, 5))
    _, gradient = compute_loss_and_gradient(network, windows, labels)
    for name, weights in network._asdict().items():
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradient(
                network._replace(**{name: weights + step}), windows, labels
            )[0]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * perturbation).sum(), rel=1e-5
        )


def test_score_is_mean_byte_probability_excluding_padding(spark, model):
    text_bytes = f"{generate_text('aa', 60)} {generate_text('bb', 70)}".encode()
    windows = np.split(
        np.frombuffer(text_bytes, np.uint8)[:, None], range(256, len(text_bytes), 256)
    )
    expected = np.concatenate(
        [predict_label_probabilities(model.network, window) for window in windows]
    )
    row = identify_languages(documents(spark, [text_bytes.decode()]), model).first()
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(expected[:, 1].mean(), rel=1e-5),
    )
    assert row.agreement == pytest.approx(
        len(generate_text("bb", 70).encode()) / len(text_bytes), abs=0.05
    )


def test_handles_edge_case_and_long_texts(spark, model):
    texts = [
        None,
        "",
        "12 + 3 🙂",
        "ß",
        f"{generate_text('aa', 20_000)} {generate_text('bb', 60_000)}",
    ]
    rows = collect_by_key(identify_languages(documents(spark, texts), model))
    assert model.languages == ["aa", "bb"]
    assert [rows[n]["lang_pred"] for n in range(5)] == ["und", "und", "und", "bb", "bb"]
    assert [rows[n]["score"] for n in range(3)] == [0.0] * 3


def test_prediction_depends_only_on_text(spark, model):
    docs_df = make_df(
        spark, [(None, generate_text("aa", 9), "bb")] * 2, DOCUMENTS_SCHEMA
    ).withColumn("score", lit(7))
    first, second = identify_languages(docs_df, model).collect()
    assert first == second and first.lang_pred == "aa"
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_language_model(
        make_df(spark, make_training_rows()[::-1], DOCUMENTS_SCHEMA), steps=40
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_predicts_undetermined_when_trained_without_labels(spark):
    unlabelled_df = make_df(spark, [(1, "words", None)], DOCUMENTS_SCHEMA)
    result = identify_languages(unlabelled_df, train_language_model(unlabelled_df))
    assert result.first().lang_pred == "und"


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = collect_by_key(predicted_languages(spark, sample_dir))
    is_correct = []
    for document in read_table_rows(sample_dir):
        row = rows[document["doc_id"]]
        assert row["held_out"] == (
            zlib.crc32(str(document["doc_id"]).encode()) % 4 == 2
        )
        assert 0 <= row["score"] <= 1
        if row["held_out"]:
            is_correct.append(row["lang_pred"] == document["lang"])
    assert np.mean(is_correct) >= 0.98
