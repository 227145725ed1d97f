import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from areascore.llm import gru, queries
from areascore.llm.corpus import read_table
from areascore.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    train_language_model,
)
from tests.llm.corpora import create_corpus_df, edge_case_texts
from tests.support import sample_dir

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "bcd", "cde"], "down": ["cba", "dcb", "edc"]}
FAST_TRAINING = TrainingConfig(
    max_documents=60, window_bytes=24, units=8, steps=120, learning_rate=0.05
)


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_language_text(lang, 20, n), lang)
        for n, lang in enumerate(["up"] * 190 + ["down"] * 10)
    ]
    edge_cases = [
        (300, None, "up"),
        (301, "123", "digits"),
        (302, "abc", None),
        (None, "abc", "no id"),
    ]
    return create_corpus_df(spark, [*rows, *edge_cases, rows[0]], ", lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(rng.normal(0, 0.5, w.shape) for w in gru.init_network(3, 4, rng))
    )
    network.embedding[:, [gru.PADDING, gru.N_SYMBOLS + gru.PADDING]] = 0
    windows = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, (6, 5))
    windows[4:, 0] = gru.PADDING
    state = rng.normal(0, 0.5, (2, 5, 4))
    _, gradients, _ = gru.loss_and_gradients(network, windows, labels, state)
    for weights, gradient in zip(network, gradients):
        for index in map(tuple, rng.permutation(np.argwhere(gradient))[:25]):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weights[index] += delta
                losses.append(
                    gru.loss_and_gradients(network, windows, labels, state)[0]
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def reference_logits(network, text):
    """Compute logits over the full text, one byte and one direction at a time."""
    logits = np.zeros((len(text), network.output.shape[1]))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.embedding.shape[-1])
        for position in positions:
            input_proj = network.embedding[
                :, direction * gru.N_SYMBOLS + text[position]
            ]
            hidden_proj = state @ network.recurrent[:, direction]
            update_gate, reset_gate = np.clip(
                (input_proj[:2] + hidden_proj[:2]) / 4 + 0.5, 0, 1
            )
            candidate = input_proj[2] + reset_gate * hidden_proj[2]
            state = (1 - update_gate) * state + update_gate * candidate / (
                1 + abs(candidate)
            )
            logits[position] += network.output[direction] @ state
    return logits


def test_windowed_and_padded_logits_match_reference(model, monkeypatch):
    monkeypatch.setattr(gru, "TEXTS_AT_ONCE", 2)
    texts = [
        f"{generate_language_text('up', n)}{generate_language_text('down', n)}".encode()
        for n in (1, 9, 0, 4, 2)
    ]
    padded = [[*text, *[gru.PADDING] * (-len(text) % 5)] for text in texts]
    window_offsets = np.cumsum([0, *map(len, padded)]) // 5
    windows = np.array(sum(padded, [])).reshape(-1, 5)
    logits = np.multiply(*gru.compute_logits(model.network, windows, window_offsets))
    for text, offset in zip(texts, window_offsets):
        text_logits = logits[offset:].transpose(0, 2, 1).reshape(-1, 2)[: len(text)]
        assert text_logits == pytest.approx(
            reference_logits(model.network, text), abs=0.02
        )


def test_prediction_uses_byte_sequence_and_full_text(spark, model):
    mostly_down = f"{generate_language_text('up', 5_000)} {generate_language_text('down', 20_000)}"
    texts = [
        generate_language_text("up", 3),
        generate_language_text("down", 3),
        mostly_down,
    ]
    predictions = sorted(
        model.predict(create_corpus_df(spark, enumerate(texts))).collect()
    )
    assert model.languages == ("down", "up")
    assert [row.lang_pred for row in predictions] == ["up", "down", "down"]
    assert predictions[2].score == pytest.approx(0.8, abs=0.03)


def test_spans_label_every_byte(spark, model):
    text = f"{generate_language_text('up', 60)} {generate_language_text('down', 60)}"
    spans = sorted(
        model.spans(create_corpus_df(spark, [(0, ""), (1, text), (2, None)])).collect()
    )
    labels = [span.lang for span in spans for _ in range(span.n_bytes)]
    assert len(labels) == len(text)
    assert labels[:240].count("up") > 230 and labels[240:].count("down") > 230


def test_predict_handles_edge_case_texts(spark, model):
    rows = [*enumerate(edge_case_texts()), (3, "One"), (None, "no id")]
    predictions = sorted(model.predict(create_corpus_df(spark, rows)).collect())
    assert len(predictions) == len(rows) - 1
    assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [0, 1, 2, 7]
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )
    assert model.predict(create_corpus_df(spark, [])).collect() == []


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    docs = create_corpus_df(
        spark, enumerate([generate_language_text("up", 9), "語" * 40, "1 2 3", None])
    )
    assert [row.doc_id for row in drop_unidentified(docs, model, 0.7).collect()] == [0]


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(5), FAST_TRAINING)
    assert all(map(np.array_equal, retrained.network, model.network))


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = create_corpus_df(spark, [(1, "some text", None)], ", lang string")
    assert train_language_model(docs).predict(docs).collect() == [(1, "und", 0.0)]
    assert drop_unidentified(docs, train_language_model(docs), 0.4).count() == 1


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(
        model, network=model.network._replace(output=0 * model.network.output)
    )
    assert uniform_model.predict(create_corpus_df(spark, [(1, "abc")])).collect() == [
        (1, "down", 0.5)
    ]


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    predictions_df = queries.predicted_languages(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )
