"""Language identification with a byte-level recurrent network, pooling predictions per document."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    substring,
    when,
    xxhash64,
)

from questlens.llm.batches import (
    limit_batch_bytes,
    flatten_text_bytes,
    positions_within_runs,
)
from questlens.llm.corpus import select_texts
from questlens.llm.gru import (
    PADDING,
    GruNetwork,
    fit,
    predict_label_probabilities,
    init_network,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_LANGUAGES = 1000
_TRAINING_WINDOW = 40
_TRAINING_LANES = 128
_LEARNING_RATE = 0.03
_MIXED_SHARE = 0.25
_WINDOW, _SCORES_AT_ONCE = 256, 1 << 20
_BATCH_BYTES = 16 << 20


class LanguageModel(NamedTuple):
    """A trained network and the language for each of its label indices."""

    languages: list[str]
    network: GruNetwork


def train_language_model(
    documents: DataFrame,
    max_documents: int = 8000,
    excerpt_chars: int = 1000,
    hidden: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of a sample of at most `max_documents` rows.

    The sample is stratified equally across languages, and each row contributes `excerpt_chars`
    characters from a hash-derived offset. Rows with a null language or no letters are excluded; if
    none remain, the model has no languages. Increase `hidden` units and `steps` for many or closely
    related languages.
    """
    rng = np.random.default_rng(seed)
    samples = _sample_by_language(documents, max_documents, excerpt_chars, seed)
    network = init_network(hidden, len(samples), rng)
    streams = [np.frombuffer(text.encode(), np.uint8) for text in samples.values()]

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(streams), size=_TRAINING_LANES)
        starts = rng.integers([len(streams[label]) for label in labels])
        spans = starts[:, None] + np.arange(_TRAINING_WINDOW)
        windows = [
            streams[label].take(span, mode="wrap") for label, span in zip(labels, spans)
        ]
        return np.stack(windows, axis=1), labels

    def sample_batch() -> list[np.ndarray]:
        """Sample a batch, splicing some windows so the network learns to track code-switching."""
        switch_points = rng.integers(
            int(_TRAINING_WINDOW / _MIXED_SHARE), size=_TRAINING_LANES
        )
        before_switch = np.arange(_TRAINING_WINDOW)[:, None] < switch_points
        return [
            np.where(before_switch, *pair)
            for pair in zip(sample_windows(), sample_windows())
        ]

    if streams:
        learning_rates = np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist()
        fit(network, (sample_batch() for _ in learning_rates), learning_rates)
    return LanguageModel(list(samples), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language and return `lang_pred`, `score` and `agreement`.

    The full text is classified in consecutive 256-byte windows. The prediction is the language with
    the highest mean probability over all bytes, with ties broken by name, and `score` is that mean.
    `agreement` is the fraction of bytes assigned that language, and is low for mixed-language text.

    Null text and text without letters get 'und' with score 0, as does every row if the model has no
    languages. Rows are processed independently, including duplicates and rows with a null id. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    label_names = np.array([*model.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            mean_probs, vote_fractions = _pool_predictions(model, batch["text"])
            predictions = np.where(
                mean_probs.any(axis=1), mean_probs.argmax(axis=1), -1
            )
            rows = np.arange(len(predictions))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(label_names[predictions], batch["text"].type),
                    "score": np.minimum(mean_probs[rows, predictions], 1.0),
                    "agreement": vote_fractions[rows, predictions],
                }
            )

    text = col("text")
    texts = select_texts(documents).withColumn(
        "text", when(text.rlike(_LETTER_PATTERN), text).otherwise("")
    )
    schema = "doc_id long, lang_pred string, score double, agreement double"
    return texts.mapInArrow(predict_batches, schema)


def _sample_by_language(
    documents: DataFrame, max_documents: int, excerpt_chars: int, seed: int
) -> dict[str, str]:
    """Sample and concatenate excerpts per language. The result is independent of row order."""
    labeled_docs = documents.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    counts = dict(
        labeled_docs.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {_MAX_LANGUAGES} different values.")
    if not counts:
        return {}

    lang_count = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("lang")
    ]
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    start = pmod(row_hash, greatest(length("text") - excerpt_chars, lit(0)) + 1) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), excerpt_chars))
    sample = (
        labeled_docs.filter(
            pmod(xxhash64(row_hash), lang_count) < max_documents / len(counts)
        )
        .select(row_hash.alias("draw"), "lang", excerpt.alias("excerpt"))
        .orderBy("draw", "lang")
        .take(max_documents)
    )
    excerpts = {}
    for row in sample:
        excerpts.setdefault(row.lang, []).append(f"{row.excerpt} ")
    return {language: "".join(excerpts[language]) for language in sorted(excerpts)}


def _pool_predictions(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean probability and the fraction of byte votes per text and language.

    Both arrays have a trailing column of zeros for 'und'.
    """
    data, offsets = flatten_text_bytes(texts)
    lengths = np.diff(offsets)
    n_languages = len(model.languages)
    prob_sums, votes = np.zeros((2, len(lengths), n_languages + 1))
    if not n_languages:
        return prob_sums, votes

    n_windows = -(-lengths // _WINDOW)
    window_rows = np.repeat(np.arange(len(lengths)), n_windows)
    window_starts = offsets[window_rows] + _WINDOW * positions_within_runs(n_windows)
    batch_size = max(_SCORES_AT_ONCE // (_WINDOW * n_languages), 64)
    for start in range(0, len(window_rows), batch_size):
        rows = window_rows[start : start + batch_size]
        positions = (
            window_starts[start : start + batch_size] + np.arange(_WINDOW)[:, None]
        )
        in_bounds = positions < offsets[rows + 1]
        windows = np.where(
            in_bounds, data.take(positions, mode="clip"), np.int16(PADDING)
        )
        probabilities = predict_label_probabilities(model.network, windows)
        is_top_label = probabilities == probabilities.max(axis=1, keepdims=True)
        for sums, values in ((prob_sums, probabilities), (votes, is_top_label)):
            np.add.at(
                sums[:, :-1],
                rows,
                (values * in_bounds[:, None]).sum(0, dtype=np.float32).T,
            )
    denominators = np.maximum(lengths, 1)[:, None]
    return prob_sums / denominators, votes / denominators
