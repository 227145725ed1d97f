import math
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from areascore.llm import seating
from areascore.llm.gibbs import SamplerConfig
from areascore.llm.pitman_yor import train_pitman_yor
from areascore.llm.routing import Route
from areascore.llm.stirling import log_stirling, next_log_stirling_row
from areascore.llm.words import split_words
from tests.llm.corpora import create_corpus_df, edge_case_texts, generate_text, words_of
from tests.support import assert_rows_equal

SAMPLING = SamplerConfig(strength=5.0, sweeps=3, samples=2, chunk_bytes=20_000)
PHRASE = "the quick brown fox jumps over the lazy dog"
TRAINING_ROWS = [
    *enumerate(
        [
            *edge_case_texts()[:-1],
            *(f"{generate_text(60, n)} {PHRASE}" for n in range(150)),
        ]
    )
]
TRAINING_ROWS += [TRAINING_ROWS[20]] * 60
HELD_OUT_ROWS = [
    (500, f"{PHRASE} {generate_text(9, 500)}"),
    (501, "never seen"),
    (502, edge_case_texts()[-1]),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pitman_yor(
        create_corpus_df(spark, [*TRAINING_ROWS, (None, "no id")]), SAMPLING
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    return model.score(create_corpus_df(spark, TRAINING_ROWS + HELD_OUT_ROWS)).collect()


@cache
def key_of(word):
    return split_words(pa.array([word])).hashes().view(np.int64).item()


def extract_bigrams(text):
    tokens = [key_of(word) for word in words_of(text)]
    return list(zip([0, *tokens], [*tokens, 0]))


def reference_predictor(model):
    """Return the textbook predictor, built from raw and sampled table counts, and the vocabulary."""
    bigram_counts = Counter(
        bigram for _, text in TRAINING_ROWS for bigram in extract_bigrams(text)
    )
    extra_tables = Counter()
    context_counts = Counter(context for context, _ in bigram_counts.elements())
    for row in model.extra_tables.collect():
        extra_tables[row.context, row.word] += row.extra / SAMPLING.samples
    seatings = {row.word: row.seatings for row in model.words.collect()}
    d, strength = SAMPLING.discount, SAMPLING.strength

    def predict_proba(context, word):
        discounted = bigram_counts[context, word] - d * (
            min(bigram_counts[context, word], 1) + extra_tables[context, word]
        )
        total = 0
        for sample, root in enumerate(model.totals):
            customers, tables, _ = seatings.get(word, [0] * 6)[
                3 * sample : 3 * sample + 3
            ]
            base_mass = (strength + d * root.tables) / (len(seatings) + 1)
            parent_prob = (customers - d * tables + base_mass) / (
                strength + root.customers
            )
            context_tables = seatings.get(context, [0] * 6)[3 * sample + 2]
            total += (discounted + (strength + d * context_tables) * parent_prob) / (
                strength + context_counts[context]
            )
        return total / SAMPLING.samples

    return predict_proba, list(seatings)


def exact_table_count_distribution(dishes, parent_probs, discount, strength):
    """Compute the joint table count distribution by enumerating Chinese restaurant process seatings."""
    states, customer_counts = {(0,) * len(parent_probs): 1.0}, Counter()
    for dish in dishes:
        next_states = defaultdict(float)
        for tables, weight in states.items():
            next_states[tables] += weight * (
                customer_counts[dish] - discount * tables[dish]
            )
            with_new_table = tuple(
                count + (index == dish) for index, count in enumerate(tables)
            )
            next_states[with_new_table] += (
                weight * (strength + discount * sum(tables)) * parent_probs[dish]
            )
        states, customer_counts[dish] = next_states, customer_counts[dish] + 1
    return {tables: weight / sum(states.values()) for tables, weight in states.items()}


def test_gibbs_sampler_converges_to_exact_posterior():
    rng = np.random.default_rng(0)
    n_chains = 20_000
    parent_probs = np.array([0.6, 0.3])
    tables = np.ones((n_chains, 2), np.int64)
    customers = np.tile([5, 3], n_chains)
    for _ in range(12):
        weight_seeds = rng.integers(2**62, size=n_chains)
        table_seeds = rng.integers(2**62, size=2 * n_chains)
        weights = (
            seating.sample_new_table_weights(
                tables.sum(axis=1), 0.7, 1.5, weight_seeds
            )[:, None]
            * parent_probs
        )
        tables = seating.sample_table_counts(
            customers, weights.ravel(), 0.7, table_seeds
        ).reshape(-1, 2)
    state_counts = Counter(map(tuple, tables.tolist()))
    for state, probability in exact_table_count_distribution(
        [0] * 5 + [1] * 3, parent_probs, 0.7, 1.5
    ).items():
        assert state_counts[state] / n_chains == pytest.approx(probability, abs=0.01)


@cache
def stirling_row(customers, discount):
    row = np.zeros(1)
    while len(row) < customers:
        row = next_log_stirling_row(row, discount)
    return row


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.8, 0.95])
@pytest.mark.parametrize("customers", [257, 3000])
def test_log_stirling_matches_recurrence(customers, discount):
    row = stirling_row(customers, discount)
    tables = np.arange(1, customers + 1)
    log_values, log_ratios = log_stirling(
        np.full(customers, customers), tables, discount
    )
    assert log_values == pytest.approx(row - math.lgamma(customers), rel=0, abs=1e-7)
    assert log_ratios == pytest.approx(np.diff(row, append=-np.inf), rel=0, abs=1e-7)


@pytest.mark.parametrize("discount", [0.1, 0.8])
@pytest.mark.parametrize("weight", [1e-9, 0.01, 0.6, 3.0, 60.0, 5000.0, 1e9])
def test_table_counts_match_exact_distribution_for_large_customer_counts(
    weight, discount
):
    n_draws = 6000
    log_masses = stirling_row(400, discount) + np.arange(400) * math.log(weight)
    exact_cdf = np.exp(log_masses - np.logaddexp.reduce(log_masses)).cumsum()
    customers_and_weights = np.full(n_draws, 400), np.full(n_draws, weight)
    samples = seating.sample_table_counts(
        *customers_and_weights, discount, np.arange(n_draws)
    )
    empirical_cdf = np.bincount(samples - 1, minlength=400).cumsum() / n_draws
    # Kolmogorov-Smirnov critical value at significance level 0.001.
    assert np.abs(empirical_cdf - exact_cdf).max() < 1.95 / math.sqrt(n_draws)


@pytest.mark.parametrize("weight", [0.4, 40.0, 4e6])
def test_extra_tables_are_poisson_distributed_for_huge_customer_counts(weight):
    customers_and_weights = np.full(4000, 10**12), np.full(4000, weight)
    extra_tables = (
        seating.sample_table_counts(*customers_and_weights, 0.8, np.arange(4000)) - 1
    )
    rate = weight / 0.8
    assert extra_tables.mean() == pytest.approx(
        rate, rel=1e-3, abs=4 * math.sqrt(rate / 4000)
    )
    assert extra_tables.var() == pytest.approx(rate, rel=0.1)


@pytest.mark.parametrize("wanted", [1, 64, 1024, 1025, 120_000, 13_000_000])
def test_route_fan_out_is_bounded_for_any_shard_count(wanted):
    route = Route.to(wanted, 1024)
    fan_outs, remainders = np.divmod(route.ranges, (1, *route.ranges[:-1]))
    assert fan_outs.max() <= 1024 and not remainders.any()
    assert len(fan_outs) == max(math.ceil(math.log2(wanted) / 10), 1)
    assert wanted <= route.n_shards <= 1.01 * wanted


def test_context_table_counts_match_root_customer_counts(model):
    bigrams = {bigram for _, text in TRAINING_ROWS for bigram in extract_bigrams(text)}
    tables_by_word, tables_by_context = (
        Counter(bigram[i] for bigram in [*bigrams, *bigrams]) for i in (1, 0)
    )
    for row in model.extra_tables.collect():
        tables_by_word[row.word] += row.extra
        tables_by_context[row.context] += row.extra
    assert tables_by_word.total() > 2 * len(bigrams)
    for word, count, seatings in model.words.collect():
        assert (sum(seatings[0::3]), sum(seatings[2::3])) == (
            tables_by_word[word],
            tables_by_context[word],
        )
        assert 1 <= seatings[1] <= seatings[0] <= count


def test_predictive_probabilities_sum_to_one(model):
    predict_proba, vocab = reference_predictor(model)
    for context in [0, vocab[1], vocab[-1], 12345]:
        assert sum(
            predict_proba(context, word) for word in [*vocab, 999]
        ) == pytest.approx(1)


def test_scores_match_reference(model, scores):
    predict_proba, vocab = reference_predictor(model)
    word_counts = Counter(
        word for _, text in TRAINING_ROWS for _, word in extract_bigrams(text)
    )
    assert model.n_tokens == word_counts.total()
    expected = []
    for doc_id, text in TRAINING_ROWS + HELD_OUT_ROWS:
        bigram_counts = Counter(extract_bigrams(text))
        n_known = sum(
            n for (_, word), n in bigram_counts.items() if word in word_counts
        )
        total = model.n_tokens + len(vocab) + 1
        base_score = sum(
            n * math.log10((word_counts[word] + 1) / total)
            for (_, word), n in bigram_counts.items()
        )
        score = sum(
            n * math.log10(predict_proba(*bigram))
            for bigram, n in bigram_counts.items()
        )
        expected.append(
            (
                doc_id,
                bigram_counts.total(),
                n_known,
                base_score,
                score,
                10 ** (-score / bigram_counts.total()),
            )
        )
    assert_rows_equal(scores, expected)


def test_bigram_model_beats_unigram_baseline_on_held_out_text(scores):
    (held_out,) = (row for row in scores if row.doc_id == 500)
    assert held_out.score > held_out.base_score + 5


def test_model_is_independent_of_chunk_size_and_partitioning(spark, model):
    docs = create_corpus_df(spark, TRAINING_ROWS).repartition(2)
    retrained = train_pitman_yor(docs, replace(SAMPLING, chunk_bytes=2**20))
    assert retrained.totals == model.totals
    assert_rows_equal(retrained.words, model.words)


def test_multi_hop_routing_preserves_model_and_scores(spark, model, scores):
    multi_hop_model = train_pitman_yor(
        create_corpus_df(spark, TRAINING_ROWS), replace(SAMPLING, fan_out=2)
    )
    assert len(Route.to(multi_hop_model.n_shards, 2).ranges) > 2
    assert multi_hop_model.totals == model.totals
    assert_rows_equal(multi_hop_model.words, model.words)
    expected = [row for row in scores if row.doc_id != HELD_OUT_ROWS[-1][0]]
    assert_rows_equal(
        multi_hop_model.score(
            create_corpus_df(spark, TRAINING_ROWS + HELD_OUT_ROWS[:-1])
        ),
        expected,
    )


def test_training_and_scoring_handle_empty_corpus(spark):
    empty_model = train_pitman_yor(
        create_corpus_df(spark, []), SamplerConfig(sweeps=1, samples=1)
    )
    assert empty_model.score(create_corpus_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert empty_model.score(create_corpus_df(spark, [])).collect() == []
