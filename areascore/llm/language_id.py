"""Language identification using a byte-level bidirectional recurrent network.

The network (:mod:`areascore.llm.gru`) is trained on a bounded sample of labelled documents. At
inference, it processes each full text in both directions and outputs language probabilities for
every byte. Document scores are mean-pooled over all bytes, with byte bigrams unseen in training
heavily down-weighted. Prediction runs in a single pass without a shuffle.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.llm import gru
from areascore.llm.corpus import (
    sizes_to_offsets,
    materialize_text_pass,
    iter_text_chunks,
    select_texts,
    exclude_documents,
)
from areascore.llm.words import to_byte_buffer
from areascore.runtime.reporting import log_metrics

UNDETERMINED = "und"
# Per-window probabilities of resampling the language and resetting the hidden state in training.
SWITCH_CHANCE, START_CHANCE = 0.5, 0.25
LETTER = r"\p{L}"
UNKNOWN_WEIGHT = np.float32(0.01)
MAX_LANGUAGES = 1000
WINDOWS_PER_BATCH = 512
# Logit budget (bytes * languages) per inference batch. The longest text in a batch determines the
# number of time steps, so smaller batches would be slower.
LOGITS_PER_BATCH = 2**26


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    Training uses at most ``max_documents`` documents, roughly balanced across languages, and
    samples ``windows_per_document`` windows at random offsets in each. A window starts from the
    previous window's hidden state (usually the same language) or the zero state of a text boundary.
    """

    max_documents: int = 4000
    windows_per_document: int = 8
    window_bytes: int = 64
    units: int = 16
    steps: int = 240
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. With no training data, it has no ``languages`` or ``network``."""

    languages: tuple[str, ...]
    network: gru.Network | None
    window_bytes: int
    known_pairs: np.ndarray | None = None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most probable language ``lang_pred`` and its ``score``.

        Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if
        the model has no languages. Texts in an unseen script score near 0. Ties resolve to the
        first language. See :mod:`areascore.llm.corpus` for how malformed rows are handled.
        """
        schema = "doc_id long, lang_pred string, score double"
        return select_texts(docs).mapInArrow(self._pooled, schema)

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return same-language byte spans: ``doc_id``, ``first_byte``, ``n_bytes`` and ``lang``."""
        schema = "doc_id long, first_byte long, n_bytes long, lang string"
        return select_texts(docs).mapInArrow(self._runs, schema)

    def _pooled(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_names = pa.array([UNDETERMINED, *self.languages])
        for chunk in self._chunks(batches):
            data, offsets = to_byte_buffer(chunk["text"])
            sums = np.zeros((len(chunk), len(label_names)))
            for doc_indices, windows, probabilities in self._read(data, offsets):
                weights = np.where(self._is_known(windows), 1, UNKNOWN_WEIGHT)
                window_sums = np.einsum(
                    "wcp,wp->wc", probabilities, weights * (windows != gru.PADDING)
                )
                np.add.at(sums[:, 1:], doc_indices, window_sums)
            sums[~pc.match_substring_regex(chunk["text"], LETTER).to_numpy(False)] = 0
            scores = np.minimum(sums.max(axis=1) / np.maximum(np.diff(offsets), 1), 1)
            preds = label_names.take(sums.argmax(axis=1))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": preds, "score": scores}
            )

    def _runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in self._chunks(batches):
            data, offsets = to_byte_buffer(chunk["text"])
            label_batches = [
                probabilities.argmax(axis=1)[windows != gru.PADDING].astype(np.int16)
                for _, windows, probabilities in self._read(data, offsets)
            ]
            if not label_batches:
                continue
            labels = np.concatenate(label_batches)
            bounds = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
            doc_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "first_byte": bounds[:-1] - offsets[doc_indices],
                    "n_bytes": np.diff(bounds),
                    "lang": pa.array(self.languages).take(labels[bounds[:-1]]),
                }
            )

    def _chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_text_chunks(
            batches, LOGITS_PER_BATCH // max(len(self.languages), 4)
        )

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run inference and yield batches of document indices, byte windows and probabilities."""
        if self.network is None:
            return
        bounds = sizes_to_offsets(-(-np.diff(offsets) // self.window_bytes))
        doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        windows = np.full((bounds[-1], self.window_bytes), gru.PADDING, np.int16)
        for start, text in zip(bounds.tolist(), np.split(data, offsets[1:-1])):
            windows[start:].ravel()[: len(text)] = text
        logits, scale = gru.compute_logits(self.network, windows, bounds)
        for start in range(0, len(doc_indices), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            yield doc_indices[batch], windows[batch], gru.softmax(logits[batch] * scale)

    def _is_known(self, windows: np.ndarray) -> np.ndarray:
        """Flag bytes ending a bigram seen in training; a window's first byte may follow any byte."""
        bigram_seen = self.known_pairs[windows[:, :-1], windows[:, 1:]]
        return np.column_stack(
            [self.known_pairs.any(axis=0)[windows[:, 0]], bigram_seen]
        )


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns. Training is deterministic.

    Rows with no language label or no letters are ignored, and excerpts are deduplicated.
    """
    sample = _balanced_sample(labelled_docs, config)
    encoded = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded.dictionary.to_pylist())
    labels = encoded.indices.to_numpy()
    if not languages:
        return LanguageModel((), None, config.window_bytes)
    data, offsets = to_byte_buffer(sample["excerpt"].combine_chunks())
    known_pairs = np.zeros((gru.N_SYMBOLS, gru.N_SYMBOLS), bool)
    known_pairs[np.roll(data, 1), data] = True
    network = _fit(data, offsets, np.bincount(labels), config)
    return LanguageModel(languages, network, config.window_bytes, known_pairs)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Drop documents whose language is undetermined or whose score is below ``min_score``.

    If the model has no languages, fall back to dropping only texts without letters.
    """
    if not model.languages:
        log_metrics(
            "language_id",
            level=logging.WARNING,
            problem="no labelled text to learn from",
        )
        return exclude_documents(
            docs, select_texts(docs).filter(~F.col("text").rlike(LETTER))
        )
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    return exclude_documents(
        docs, materialize_text_pass(model.predict(docs).filter(is_rejected))
    )


def _fit(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, rules: TrainingConfig
) -> gru.Network:
    """Train the network on excerpts sorted by language, given the per-language ``counts``."""
    batch_size = rules.batch_windows
    width = rules.window_bytes
    rng = np.random.default_rng(rules.seed)
    network = gru.init_network(len(counts), rules.units, rng)
    optimizer = gru.AdamOptimizer(network)
    state = gru.zero_state(network, batch_size)
    labels = rng.integers(len(counts), size=batch_size)
    for step in range(rules.steps):
        switch_mask = rng.random(batch_size) < SWITCH_CHANCE
        labels = np.where(
            switch_mask, rng.integers(len(counts), size=batch_size), labels
        )
        rows = sizes_to_offsets(counts)[labels] + rng.integers(counts[labels])
        start, end = offsets[rows], offsets[rows + 1]
        window_starts = rng.integers(
            start, np.maximum(end - width, start), endpoint=True
        )
        indices = window_starts + np.arange(width)[:, None]
        windows = np.where(
            indices < end, data.take(indices, mode="clip"), np.int16(gru.PADDING)
        )
        state[:, rng.random(batch_size) < START_CHANCE] = 0
        targets = np.broadcast_to(labels, windows.shape)
        _, gradients, state = gru.loss_and_gradients(network, windows, targets, state)
        optimizer.step(gradients, rules.learning_rate * (1 - step / rules.steps))
    return network


def _balanced_sample(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample at most ``max_documents`` texts by language; return sorted ``(lang, excerpt)`` rows."""
    docs = select_texts(labelled_docs, F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    counts = dict(docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    count_map = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    n_windows = config.windows_per_document
    # Expected rank of the document in a random ordering of its language's documents.
    rank = (doc_hash / 2.0**64 + 0.5) * (
        count_map.cast("map<string, long>")[F.col("lang")] - 1
    )
    max_start = F.greatest(F.length("text") - config.window_bytes, F.lit(0))
    starts = (
        F.pmod(F.xxhash64(doc_hash, F.lit(n)), max_start + 1) for n in range(n_windows)
    )
    substrings = (
        F.substring("text", start.cast("int") + 1, config.window_bytes)
        for start in starts
    )
    sampled_docs = docs.filter(rank < config.max_documents / max(len(counts), 1))
    windows = sampled_docs.select(
        "lang", rank.alias("place"), F.array(*substrings).alias("all")
    )
    limited = windows.orderBy("place", "lang", "all").limit(config.max_documents)
    excerpts = limited.select("lang", F.explode("all").alias("excerpt"))
    sample = excerpts.filter(F.col("excerpt").rlike(LETTER)).distinct().toArrow()
    return sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
