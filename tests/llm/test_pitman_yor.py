"""Test the Pitman-Yor sampler against exact distributions, and model scores against a reference Gibbs sampler."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import assert_same_rows, get_executed_plan, get_operator_row_counts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    write_documents,
    ascii_lower,
    read_document_rows,
    split_words,
)
from wattmill.llm import language_model, queries
from wattmill.llm.pitman_yor import Prior, fit
from wattmill.llm.seating import sample_table_counts, log_stirling
from wattmill.llm.staging import stage

END = " "


def tokens(text):
    return [*split_words(ascii_lower(text)), END]


def pairs(text):
    return list(zip([END, *tokens(text)], tokens(text), strict=False))


class Restaurant:
    """Reference Chinese restaurant process that adds or removes one customer at a time."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.chance = rng
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, word):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return [
            *(size - self.discount for size in self.tables[word]),
            (self.strength + self.discount * self.n_tables) * parent_prob,
        ]

    def probability(self, word):
        return sum(self.weights(word)) / (self.strength + self.n_customers)

    def change(self, word, delta):
        sizes = self.tables[word]
        weights = self.weights(word) if delta > 0 else sizes
        (table,) = self.chance.choices(range(len(weights)), weights)
        updated_sizes = [
            size + delta * (n == table) for n, size in enumerate([*sizes, 0])
        ]
        self.tables[word] = [size for size in updated_sizes if size]
        self.n_customers += delta
        if len(self.tables[word]) != len(sizes):
            self.n_tables += delta
            if not isinstance(self.parent, float):
                self.parent.change(word, delta)


def compute_reference_scores(training_texts, texts, prior):
    bigrams = [pair for text in training_texts for pair in pairs(text)]
    rng = random.Random(0)
    root = Restaurant(
        prior.parent_discount,
        prior.parent_strength,
        1 / (len({word for _, word in bigrams}) + 1),
        rng,
    )
    restaurants = defaultdict(
        lambda: Restaurant(prior.discount, prior.strength, root, rng)
    )
    mean_probs = Counter()
    for sweep in range(30):
        for context, word in bigrams:
            for delta in (-1, 1)[sweep == 0 :]:
                restaurants[context].change(word, delta)
        for context, word in (
            {pair for text in texts for pair in pairs(text)} if sweep >= 10 else ()
        ):
            mean_probs[context, word] += restaurants[context].probability(word) / 20
    return [sum(math.log10(mean_probs[pair]) for pair in pairs(text)) for text in texts]


def make_markov_text(seed):
    """Generate synthetic text from a Markov chain in which each word has one high-probability successor."""
    rng, words = random.Random(seed), [1]
    for _ in range(60):
        words.append(
            words[-1] * 7 % 200 if rng.random() < 0.5 else int(200 ** rng.random())
        )
    return " ".join(f"w{word}" for word in words)


def test_stirling_numbers_give_normalized_table_count_distribution():
    discount, strength, customers = 0.7, 2.0, 40
    log_table_weights = np.cumsum(np.log(strength + discount * np.arange(customers)))
    log_pmf = (
        log_stirling(discount, customers)[customers, 1:]
        + log_table_weights
        - np.log(strength + np.arange(customers)).sum()
    )
    assert np.exp(log_pmf).sum() == pytest.approx(1)


@pytest.mark.parametrize("customers", [2, 30, 512, 900])
@pytest.mark.parametrize("pull", [0.01, 2.0, 150.0, 20_000.0])
def test_sampled_table_counts_match_exact_distribution(customers, pull):
    support = np.arange(1, customers + 1)
    logits = log_stirling(0.8, customers)[customers, 1:] + support * np.log(pull)
    pmf = np.exp(logits - np.logaddexp.reduce(logits))
    expected_std = math.sqrt(pmf @ (support - pmf @ support) ** 2)
    samples = sample_table_counts(
        np.full(4_000, customers), pull, 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        pmf @ support, abs=0.02 + 0.15 * expected_std
    )
    assert samples.std() == pytest.approx(expected_std, abs=0.03, rel=0.15)


def test_scores_match_sequential_gibbs_sampler(documents):
    training_texts = [make_markov_text(n) for n in range(50)]
    held_out_texts = [f"{make_markov_text(n)} novel" for n in range(50, 60)]
    texts = [*training_texts[:10], *held_out_texts]
    prior = Prior(0.6, 2.0, 0.5, 5.0)
    model = fit(
        documents(enumerate(training_texts)),
        prior,
        burn_in=3,
        samples=4,
        shard_bytes=4_000,
    )
    scores = (
        model.score(documents(enumerate(texts)), shard_bytes=500)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        compute_reference_scores(training_texts, texts, prior), rel=0.02
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, documents, typical, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *read_document_rows(typical), (-10, "Again " * 100_000)]
    is_held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in tokens(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        baseline_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                baseline_score,
            )
        )

    results = queries.language_model_scores(
        spark, write_documents(documents(rows), tmp_path)
    ).collect()
    assert_same_rows([row[:6] for row in results], expected)
    assert all(-math.inf < row.score < 0 for row in results)
    assert (
        np.mean([row.score > row.base_score for row in results if row.held_out]) > 0.9
    )


def test_partial_sums_are_aggregated_in_spark(documents, monkeypatch):
    staged_dfs = []
    docs = documents((n, make_markov_text(n)) for n in range(5))
    monkeypatch.setattr(
        language_model, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    scores = fit(docs, burn_in=0, samples=1).score(docs)
    assert "sum(score" in get_executed_plan(staged_dfs[-1])
    assert_same_rows(
        scores.select("doc_id", "n_tokens", "n_known"), [(n, 62, 62) for n in range(5)]
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 1_000])
def test_emits_two_partial_sums_per_document_regardless_of_shard_count(
    documents, monkeypatch, shard_bytes
):
    staged_dfs = []
    docs = documents(
        (n, " ".join(f"w{n}x{position}" for position in range(n % 60)))
        for n in range(240)
    )
    model = fit(docs, burn_in=0, samples=1, shard_bytes=2_000)
    monkeypatch.setattr(
        language_model, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    scores = model.score(docs, shard_bytes).select("doc_id", "n_tokens", "n_known")
    [n_cogroup_rows] = get_operator_row_counts(
        staged_dfs[-1], "FlatMapCoGroupsInArrow", "pythonNumRowsReceived"
    )
    assert 20 < model.layout.shards < n_cogroup_rows < 240
    assert get_operator_row_counts(
        staged_dfs[-1], "FlatMapGroupsInArrow", "pythonNumRowsReceived"
    ) == [2 * 240]
    assert_same_rows(scores, [(n, n % 60 + 1, n % 60 + 1) for n in range(240)])


def test_prior_rejects_invalid_discount():
    with pytest.raises(ValueError, match="discounts"):
        Prior(discount=1.0)
