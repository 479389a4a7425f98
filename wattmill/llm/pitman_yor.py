"""Fit a hierarchical Pitman-Yor bigram model to a full corpus using distributed Gibbs sampling.

Each context is modelled as a Chinese restaurant process (CRP) over the words that follow it. Every table in a
context CRP adds a customer to a shared parent CRP, whose base distribution is uniform over the vocabulary plus one
unknown word. A Gibbs sweep has two steps, each preceded by a shuffle:

- The *pair* shards resample the table counts of the context CRPs.
- The *word* shards aggregate those counts, resample the parent CRP, and return the weights for the next sweep.

Pairs seen once always have exactly one table, so only repeated pairs are resampled. Counts are never pruned, and
the driver collects only four totals per shard per sweep.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattmill.llm.batches import chunks, find_runs
from wattmill.llm.bigrams import (
    CHUNK_BYTES,
    HEAD_WORDS,
    ShardLayout,
    TokenBatch,
    apply_in_slices,
    lookup_indices,
    pair_hash,
    plan_shard_layout,
    find_run_ends,
    stable_argsort,
    diff_cumulative,
    sum_by_key,
)
from wattmill.llm.corpus import sanitized_text
from wattmill.llm.language_model import (
    CORE_LIFTS,
    CORE_WORDS,
    HEAD_TERMS,
    LIFTS,
    SHARD_BYTES,
    TERMS,
    LanguageModel,
)
from wattmill.llm.parcels import SCHEMA, RecordType, apply_per_shard, stage_by_shard
from wattmill.llm.seating import sample_table_counts
from wattmill.llm.staging import release_shuffles, stage
from wattmill.sources.storage import scratch_folder

_CHUNK_PAIRS = RecordType("chunk pairs", context="u8", word="u8", count="u4")
_PAIRS = RecordType("pairs", context="u8", word="u8", count="i8")
_PAIR_STATE = RecordType("seating", context="u8", word="u8", count="i8", table_sum="i8")
# Per-word token and distinct neighbour counts, plus running sums over the samples: the tables in the word's
# context CRP, and its customers and tables in the parent CRP.
_WORD_STATE = RecordType(
    "words",
    word="u8",
    count="i8",
    followers="i8",
    contexts="i8",
    table_sum="i8",
    parent_customers="i8",
    parent_tables="i8",
)
# A shard's table counts in excess of one per pair, with the word as context (as_context) and as next word (as_dish).
_EXTRA_TABLES = RecordType(
    "extra", word="u8", sender="i4", as_context="i8", as_dish="i8"
)
_WORD_WEIGHTS = RecordType("offers", word="u8", appetite="f4", mass="f4")
_TOTALS = RecordType("totals", tokens="i8", words="i8", customers="i8", tables="i8")
_WORD_REQUESTS = RecordType("questions", word="u8", sender="i4")
_WORD_RESPONSES = RecordType("answers", word="u8", escape="f4", probability="f4")


@dataclass(frozen=True)
class Prior:
    """Hyperparameters of the context and parent CRPs. Discounts must be in (0, 1) and strengths must be positive."""

    discount: float = 0.8
    strength: float = 20.0
    parent_discount: float = 0.65
    parent_strength: float = 100.0

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and 0 < self.parent_discount < 1
            and min(self.strength, self.parent_strength) > 0
        ):
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths must be positive"
            )


class _Totals(NamedTuple):
    """Corpus token count and vocabulary size, and the parent CRP's customer and table counts."""

    tokens: int = 0
    words: int = 0
    customers: float = 0
    tables: float = 0

    def base_mass(self, prior: Prior) -> float:
        """Return the mass that the uniform base distribution adds to each word in the parent CRP."""
        return (prior.parent_strength + prior.parent_discount * self.tables) / (
            self.words + 1
        )

    def total_mass(self, prior: Prior) -> float:
        """Return the sum of all word weights in the parent CRP."""
        return prior.parent_strength + self.customers


class _Sweep(NamedTuple):
    """Sweep parameters passed to each shard. Sweep 0 initialises table counts to one, as in Kneser-Ney smoothing."""

    number: int
    is_sample: bool
    before: _Totals
    layout: ShardLayout
    prior: Prior
    seed: int

    def random(self, *stream: int) -> np.random.Generator:
        """Return a seeded generator so that task retries are deterministic."""
        return np.random.default_rng([self.seed, self.number, *stream])


def fit(
    docs: DataFrame,
    prior: Prior = Prior(),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Fit a language model on all tokens in the documents.

    After ``burn_in`` sweeps, each CRP's predictive probabilities are averaged over ``samples`` further sweeps. In
    the parent CRP, sweeps are weighted by customer count. Few sweeps are needed because each resamples whole table
    counts rather than individual customers. Null text counts as one boundary token, and rows are not deduplicated.
    With empty input, every word is out of vocabulary.

    Args:
        shard_bytes: Bytes of text per shard, which bounds task memory usage.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "at least one sample is needed, after no or more sweeps of burn-in"
        )
    spark = docs.sparkSession
    texts = docs.select(sanitized_text())
    layout = plan_shard_layout(texts, shard_bytes)
    with scratch_folder(spark, "pairs") as scratch_dir, ExitStack() as state_cleanup:
        partial_counts = texts.mapInArrow(partial(_count_pairs, layout=layout), SCHEMA)
        pairs = stage_by_shard(
            apply_per_shard(partial(_merge_pairs, layout=layout), partial_counts),
            layout.shards,
            scratch_dir,
        )
        release_shuffles(spark)
        state, history = pairs, [_Totals()]
        for sweep_idx in range(1 + burn_in + samples):
            sweep = _Sweep(
                sweep_idx, sweep_idx > burn_in, history[-1], layout, prior, seed
            )
            if sweep_idx:
                resampled = apply_per_shard(
                    partial(_resample_context_tables, sweep=sweep),
                    _PAIR_STATE.of(state),
                    _WORD_WEIGHTS.of(state),
                )
            else:
                resampled = _PAIR_STATE.of(pairs).union(_EXTRA_TABLES.of(pairs))
            next_state = apply_per_shard(
                partial(_resample_parent_tables, sweep=sweep),
                resampled,
                _WORD_STATE.of(state),
            )
            # Delete the previous sweep's state as soon as the new state is written.
            with state_cleanup.pop_all():
                state = stage(
                    next_state,
                    state_cleanup.enter_context(scratch_folder(spark, "seating")),
                )
            shard_totals = vars(_TOTALS.read(_TOTALS.of(state).toArrow()))
            history.append(
                _Totals(
                    **{name: int(values.sum()) for name, values in shard_totals.items()}
                )
            )
        release_shuffles(spark)

        *_, customers, tables = np.mean(history[-samples:], axis=0)
        mean = history[-1]._replace(customers=customers, tables=tables)
        requests = _PAIRS.of(pairs).mapInArrow(
            partial(_request_word_probabilities, layout=layout), SCHEMA
        )
        responses = apply_per_shard(
            partial(_average_words, mean=mean, prior=prior, samples=samples),
            _WORD_STATE.of(state),
            requests,
        )
        average_pairs = partial(_average_pairs, prior=prior, samples=samples)
        averaged = apply_per_shard(
            average_pairs, _PAIR_STATE.of(state), responses, resident=_PAIRS.of(pairs)
        )
        weights = stage_by_shard(averaged, layout.shards)
    release_shuffles(spark)
    return LanguageModel(
        weights,
        layout,
        mean.tokens,
        mean.words,
        np.log10(mean.base_mass(prior) / mean.total_mass(prior)),
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, CHUNK_BYTES):
        context, word, count = _count_distinct_pairs(layout.tokens(chunk["text"]))
        shard = layout.pair_home(context, word)
        yield from _CHUNK_PAIRS.send(
            shard, context=context, word=word, count=count
        ).to_batches()


def _count_distinct_pairs(
    tokens: TokenBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's context, word and count. Packing both codes into an int64 lets one sort group and order them."""
    pairs = np.left_shift(tokens.codes, 32, dtype=np.int64)
    pairs |= tokens.context_codes
    pairs.sort()
    run_ends = find_run_ends(pairs)
    context = apply_in_slices(
        lambda idx: tokens.vocabulary[pairs[idx] & (2**32 - 1)], run_ends
    )
    word = apply_in_slices(lambda idx: tokens.vocabulary[pairs[idx] >> 32], run_ends)
    return context, word, diff_cumulative(run_ends, start=-1)


def _merge_pairs(
    shard: int, parcels: pa.Table, layout: ShardLayout
) -> Iterator[pa.Table]:
    """Aggregate a shard's pair counts, initialise one table per pair, and send partial counts to the word shards."""
    partial_counts = _CHUNK_PAIRS.read(parcels)
    unique_idx, count = sum_by_key(
        pair_hash(partial_counts.context, partial_counts.word), partial_counts.count
    )
    word_order = stable_argsort(partial_counts.word[unique_idx])
    unique_idx = unique_idx[word_order]
    count = count[word_order]
    context = partial_counts.context[unique_idx]
    word = partial_counts.word[unique_idx]
    del partial_counts, unique_idx, word_order
    yield _PAIRS.send(shard, context=context, word=word, count=count)

    initial_sums = {"table_sum": 0, "parent_customers": 0, "parent_tables": 0}
    unique_idx, n_contexts = find_runs(word)
    n_tokens = np.add.reduceat(count, unique_idx)
    yield _WORD_STATE.send(
        layout.home(word[unique_idx]),
        word=word[unique_idx],
        count=n_tokens,
        followers=0,
        contexts=n_contexts,
        **initial_sums
    )
    context_words, n_followers = np.unique(context, return_counts=True)
    yield _WORD_STATE.send(
        layout.home(context_words),
        word=context_words,
        count=0,
        followers=n_followers,
        contexts=0,
        **initial_sums
    )

    repeated_idx = np.flatnonzero(count > 1)
    context = context[repeated_idx]
    word = word[repeated_idx]
    count = count[repeated_idx]
    yield _PAIR_STATE.send(shard, context=context, word=word, count=count, table_sum=0)
    distinct_words = _get_distinct_words(context, word)
    yield _EXTRA_TABLES.send(
        layout.home(distinct_words),
        word=distinct_words,
        sender=shard,
        as_context=0,
        as_dish=0,
    )


def _get_distinct_words(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Return the distinct words that appear in either position of the given pairs."""
    words = np.concatenate([context, word[find_run_ends(word)]])
    words.sort()
    return words[find_run_ends(words)]


def _resample_context_tables(
    shard: int, parcels: pa.Table, sweep: _Sweep
) -> Iterator[pa.Table]:
    pair_state = _PAIR_STATE.read(parcels)
    weights = _WORD_WEIGHTS.read(parcels)
    context_idx, word_idx = np.split(
        lookup_indices(
            np.concatenate([pair_state.context, pair_state.word]), weights.word
        ),
        2,
    )
    parent_prob = weights.mass[word_idx].astype(float) / sweep.before.total_mass(
        sweep.prior
    )
    table_weight = sweep.prior.discount * weights.appetite[context_idx] * parent_prob
    tables = sample_table_counts(
        pair_state.count, table_weight, sweep.prior.discount, sweep.random(1, shard)
    )
    pair_state.table_sum += sweep.is_sample * tables
    yield _PAIR_STATE.send(shard, **vars(pair_state))
    # Each word in the pair state has exactly one weights row, so the row indices serve as grouping keys.
    extra_by_context, extra_by_word = (
        np.bincount(idx, tables - 1, len(weights.word))
        for idx in (context_idx, word_idx)
    )
    yield _EXTRA_TABLES.send(
        sweep.layout.home(weights.word),
        word=weights.word,
        sender=shard,
        as_context=extra_by_context,
        as_dish=extra_by_word,
    )


def _resample_parent_tables(
    shard: int, parcels: pa.Table, sweep: _Sweep
) -> Iterator[pa.Table]:
    prior = sweep.prior
    prev_totals = sweep.before
    rng = sweep.random(2, shard)
    word_state = vars(_WORD_STATE.read(parcels))
    word = word_state.pop("word")
    # The first sweep receives partial counts from the pair shards. Later sweeps receive them already aggregated.
    if not sweep.number:
        unique_idx, *sums = sum_by_key(word, *word_state.values())
        word = word[unique_idx]
        word_state = dict(zip(word_state, sums, strict=True))

    extra_tables = _EXTRA_TABLES.read(parcels)
    word_idx = lookup_indices(extra_tables.word, word)
    context_tables = word_state["followers"] + np.bincount(
        word_idx, extra_tables.as_context, len(word)
    ).astype(np.int64)
    customers = word_state["contexts"] + np.bincount(
        word_idx, extra_tables.as_dish, len(word)
    ).astype(np.int64)
    parent_gamma = sweep.random(3).gamma(
        prior.parent_strength / prior.parent_discount + prev_totals.tables
    )
    table_weight = (
        prior.parent_discount * parent_gamma / (prev_totals.words + 1)
        if sweep.number
        else 0.0
    )
    tables = sample_table_counts(customers, table_weight, prior.parent_discount, rng)
    for name, sampled in (
        ("table_sum", context_tables),
        ("parent_customers", customers),
        ("parent_tables", tables),
    ):
        word_state[name] += sweep.is_sample * sampled

    context_gamma = rng.gamma(prior.strength / prior.discount + context_tables)
    base_mass = prev_totals.base_mass(prior) if sweep.number else prior.parent_discount
    mass = rng.gamma(customers - prior.parent_discount * tables + base_mass)
    yield _WORD_WEIGHTS.send(
        extra_tables.sender,
        word=extra_tables.word,
        appetite=context_gamma[word_idx],
        mass=mass[word_idx],
    )
    yield _WORD_STATE.send(shard, word=word, **word_state)
    yield _TOTALS.send(
        shard,
        tokens=word_state["count"].sum(),
        words=len(word),
        customers=customers.sum(),
        tables=tables.sum(),
    )
    yield _PAIR_STATE.among(parcels)


def _request_word_probabilities(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, shard in enumerate(batch["shard"].to_pylist()):
            pairs = _PAIRS.read(pa.table(batch.slice(row_idx, 1)))
            words = _get_distinct_words(pairs.context, pairs.word)
            yield from _WORD_REQUESTS.send(
                layout.home(words), word=words, sender=shard
            ).to_batches()


def _average_words(
    shard: int, parcels: pa.Table, mean: _Totals, prior: Prior, samples: int
) -> Iterator[pa.Table]:
    """Compute each word's parent probability and its backoff weight as a context, averaged over the samples."""
    word_state = _WORD_STATE.read(parcels)
    requests = _WORD_REQUESTS.read(parcels)
    discounted_count = (
        word_state.parent_customers - prior.parent_discount * word_state.parent_tables
    ) / samples
    probability = (discounted_count + mean.base_mass(prior)) / mean.total_mass(prior)
    backoff_weight = prior.strength + prior.discount * word_state.table_sum / samples
    word_idx = lookup_indices(requests.word, word_state.word)
    yield _WORD_RESPONSES.send(
        requests.sender,
        word=requests.word,
        escape=backoff_weight[word_idx],
        probability=probability[word_idx],
    )
    term = np.log10(probability * backoff_weight / (prior.strength + word_state.count))
    for record_type, mask in (
        (HEAD_TERMS, word_state.word <= HEAD_WORDS),
        (TERMS, word_state.word > HEAD_WORDS),
    ):
        yield record_type.send(
            shard,
            word=word_state.word[mask],
            count=word_state.count[mask],
            term=term[mask],
        )


def _average_pairs(
    shard: int, parcels: pa.Table, prior: Prior, samples: int
) -> Iterator[pa.Table]:
    def compute_lift(
        count: np.ndarray, tables: np.ndarray, backoff_mass: np.ndarray
    ) -> np.ndarray:
        return np.log10(1 + (count - prior.discount * tables) / backoff_mass).astype(
            np.float32
        )

    pairs = _PAIRS.read(parcels)
    responses = _WORD_RESPONSES.read(parcels)
    tables = np.ones(len(pairs.count))
    tables[pairs.count > 1] = _PAIR_STATE.read(parcels).table_sum / samples
    backoff_weight = responses.escape[lookup_indices(pairs.context, responses.word)]
    run_starts, n_contexts = find_runs(pairs.word)
    backoff_mass = backoff_weight * np.repeat(
        responses.probability[lookup_indices(pairs.word[run_starts], responses.word)],
        n_contexts,
    )
    lift = apply_in_slices(compute_lift, pairs.count, tables, backoff_mass)
    in_core = (pairs.context < CORE_WORDS) & (pairs.word < CORE_WORDS)
    for record_type, mask in ((CORE_LIFTS, in_core), (LIFTS, ~in_core)):
        yield record_type.send(
            shard, context=pairs.context[mask], word=pairs.word[mask], lift=lift[mask]
        )
    yield TERMS.among(parcels)
    yield HEAD_TERMS.among(parcels)
