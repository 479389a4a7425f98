"""Document scoring with a sharded bigram language model.

A token's log probability has three parts: the word's log probability in the parent (unigram) distribution, the
backoff weight of its context, and a *lift* if the bigram was seen in training. Every word is the context of the next
token, so the first two are stored together as the word's *term*.

The terms of the head words and the lifts among the `CORE_WORDS` most frequent words have a fixed size and are
broadcast, so hot bigrams are scored without a shuffle. All other tokens are shuffled to their shard, and their
weights are shuffled back to the originating block of texts. The per-token cost of both shuffles is independent of the
shard count. Each text gets two partial sums, one from the broadcast and one from the shards, which Spark aggregates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattmill.llm.batches import (
    chunks,
    list_values,
    segment_offsets,
    release_memory,
    to_list_array,
)
from wattmill.llm.bigrams import (
    CHUNK_BYTES,
    HEAD_WORDS,
    ShardLayout,
    TokenBatch,
    apply_in_slices,
    pair_hash,
)
from wattmill.llm.corpus import doc_id, sanitized_text
from wattmill.llm.parcels import SCHEMA, RecordType
from wattmill.llm.staging import stage
from wattmill.operators.skew import salted_join

CORE_WORDS = 1024
SHARD_BYTES = 16 * 2**20

TERMS = RecordType("terms", word="u8", count="i8", term="f8")
HEAD_TERMS = RecordType("head terms", word="u8", count="i8", term="f8")
LIFTS = RecordType("lifts", context="u8", word="u8", lift="f4")
CORE_LIFTS = RecordType("core lifts", context="u8", word="u8", lift="f4")

_TOKENS = RecordType("tokens", text="i4", context="u8", word="u8")
_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(("id", "digest", "count", "n_tokens", "n_known"), pa.int64())
    | dict.fromkeys(("log_counts", "score"), pa.float64())
)
_SUMS_TYPE = "id bigint, digest bigint, count bigint, n_tokens bigint, n_known bigint, log_counts double, score double"
# A shard's lookup results for a block: the lifts of observed bigrams, and the counts and terms of non-head words.
# Each value is paired with the index of its text within the block.
_WEIGHT_FIELDS = {
    "pair_texts": pa.int32(),
    "lifts": pa.float32(),
    "word_texts": pa.int32(),
    "counts": pa.int64(),
    "terms": pa.float64(),
}
_LOOKUP_RESULTS_SCHEMA = pa.schema(
    {"block": pa.int64(), "sums": pa.list_(pa.struct(_SUMS_SCHEMA))}
    | {name: pa.list_(data_type) for name, data_type in _WEIGHT_FIELDS.items()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted bigram language model.

    Attributes:
        weights: The terms and lifts, as a staged table of serialized records (parcels).
        n_tokens: Number of training tokens.
        n_words: Number of distinct training tokens.
        unknown: The log10 probability of an out-of-vocabulary word in the parent distribution.
    """

    weights: DataFrame
    layout: ShardLayout
    n_tokens: int
    n_words: int
    unknown: float

    def score(self, docs: DataFrame, shard_bytes: int = 4 * SHARD_BYTES) -> DataFrame:
        """Score each text, including its end-of-text token. A null or empty text consists of only that token.

        Args:
            shard_bytes: Bytes of input text per lookup task. Above this, a shard is served by multiple tasks.

        Returns:
            One row per input row: ``doc_id``; ``n_tokens``; ``n_known`` (seen in training); ``unigram_score``, the
            log10 probability under an add-one smoothed unigram baseline; ``score``, the log10 probability under
            this model, which treats all unknown words as one symbol; and ``perplexity``.
        """
        key_columns = [
            coalesce("doc_id", lit(0)).alias("id"),
            xxhash64(isnull("doc_id"), "text").alias("digest"),
        ]
        texts = docs.select(doc_id(), sanitized_text()).select("*", *key_columns)
        doc_sizes = stage(
            texts.withColumn("size", octet_length("text") + 1).drop("text")
        )
        tasks_per_shard = math.ceil(
            (doc_sizes.select(F.sum("size")).first()[0] or 1)
            / (shard_bytes * self.layout.shards)
        )

        route_batches = partial(
            _route_tokens,
            layout=self.layout,
            head=self._broadcast_head(),
            lanes=tasks_per_shard,
        )
        shard_weights = self.weights.where(col("kind").isin(TERMS.name, LIFTS.name))
        if tasks_per_shard > 1:
            first_replica = col("shard") * tasks_per_shard
            shard_weights = shard_weights.withColumn(
                "shard",
                explode(sequence(first_replica, first_replica + (tasks_per_shard - 1))),
            )
        # Sort so that a retried task produces the same blocks and assigns each text the same index.
        sorted_texts = texts.drop("doc_id").sortWithinPartitions("id", "digest")
        requests = sorted_texts.mapInArrow(
            route_batches, f"{SCHEMA}, block bigint, sums array<struct<{_SUMS_TYPE}>>"
        )
        cogrouped = shard_weights.groupBy("shard").cogroup(requests.groupBy("shard"))
        lookup_results = cogrouped.applyInArrow(
            partial(_lookup_token_weights, unknown=self.unknown),
            from_arrow_schema(_LOOKUP_RESULTS_SCHEMA),
        )
        partial_sums = lookup_results.groupBy("block").applyInArrow(
            _sum_block, _SUMS_TYPE
        )
        sums = stage(
            partial_sums.groupBy("id", "digest").agg(
                *(F.sum(name).alias(name) for name in _SUMS_SCHEMA.names[2:])
            )
        )
        # Duplicate rows share a key and were summed together, so divide by ``count`` to get per-row values.
        per_row_sums = sums.select(
            "id",
            "digest",
            expr("n_tokens div count").alias("n_tokens"),
            expr("n_known div count").alias("n_known"),
            *(
                (col(name) / col("count")).alias(name)
                for name in ("log_counts", "score")
            ),
        )
        unigram_score = col("log_counts") - col("n_tokens") * math.log10(
            self.n_tokens + self.n_words + 1
        )
        indexed_docs = doc_sizes.withColumn("row", col("_metadata.row_index"))
        return salted_join(
            indexed_docs, per_row_sums, ["id", "digest"], "row", sizes=sums
        ).select(
            "doc_id",
            "n_tokens",
            "n_known",
            unigram_score.alias("unigram_score"),
            "score",
            F.pow(lit(10.0), -col("score") / col("n_tokens")).alias("perplexity"),
        )

    def _broadcast_head(self) -> Broadcast:
        head_weights = self.weights.where(
            col("kind").isin(HEAD_TERMS.name, CORE_LIFTS.name)
        ).toArrow()
        head = HEAD_TERMS.read(head_weights)
        core = CORE_LIFTS.read(head_weights)
        counts = np.zeros(HEAD_WORDS + 1, np.int64)
        terms = np.full(HEAD_WORDS + 1, self.unknown)
        counts[head.word], terms[head.word] = head.count, head.term
        lifts = np.zeros((CORE_WORDS, CORE_WORDS), np.float32)
        lifts[core.context, core.word] = core.lift
        return self.weights.sparkSession.sparkContext.broadcast((counts, terms, lifts))


def _route_tokens(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, head: Broadcast, lanes: int
) -> Iterator[pa.RecordBatch]:
    """Sum the broadcast weights for each text and route the remaining tokens to their shards."""
    for block_id, chunk in enumerate(
        chunks(batches, CHUNK_BYTES), TaskContext.get().partitionId() << 32
    ):
        release_memory()
        tokens = layout.tokens(chunk["text"])
        ids = chunk["id"].to_numpy()
        digests = chunk["digest"].to_numpy()
        sums = _sum_head_weights(tokens, *head.value)
        sums |= {
            "id": ids,
            "digest": digests,
            "count": np.ones_like(ids),
            "n_tokens": tokens.counts,
        }
        head_sums = to_list_array(
            pa.record_batch(sums, _SUMS_SCHEMA).to_struct_array(), [len(ids)]
        )
        # These sums need no lookup, so they can pass through any shard.
        passthrough_shard = (ids ^ digests).sum() % (layout.shards * lanes)
        null_payload = {
            "kind": pa.nulls(1, pa.string()),
            "parcel": pa.nulls(1, pa.binary()),
        }
        yield pa.record_batch(
            {
                "shard": [passthrough_shard],
                **null_payload,
                "block": [block_id],
                "sums": head_sums,
            }
        )

        text_indices, context, word = _select_non_core_tokens(tokens)
        shard = layout.pair_home(context, word) * lanes + int(passthrough_shard % lanes)
        requests = _TOKENS.send(shard, text=text_indices, context=context, word=word)
        requests = requests.append_column("block", pa.repeat(block_id, len(requests)))
        yield from requests.append_column(
            "sums", pa.nulls(len(requests), head_sums.type)
        ).to_batches()


def _sum_head_weights(
    tokens: TokenBatch, counts: np.ndarray, terms: np.ndarray, lifts: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the weights of head words and core bigrams per text, looking up each distinct word only once."""
    in_head = tokens.vocabulary <= HEAD_WORDS
    in_core = tokens.vocabulary < CORE_WORDS
    rank = np.where(in_head, tokens.vocabulary, 0).astype(np.int32)
    counts, terms, core_rank = (
        in_head * counts[rank],
        in_head * terms[rank],
        in_core * rank,
    )

    def score_bigrams(context: np.ndarray, word: np.ndarray) -> np.ndarray:
        lift = lifts.take(core_rank.take(context) * CORE_WORDS + core_rank.take(word))
        return terms.take(word) + lift * (in_core.take(context) & in_core.take(word))

    starts = segment_offsets(tokens.counts)[:-1]
    return {
        "n_known": np.add.reduceat((counts > 0)[tokens.codes], starts, dtype=np.int64),
        "log_counts": np.add.reduceat(np.log10(counts + 1)[tokens.codes], starts),
        "score": np.add.reduceat(
            apply_in_slices(score_bigrams, tokens.context_codes, tokens.codes), starts
        ),
    }


def _select_non_core_tokens(
    tokens: TokenBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, context and word of each token whose lift is not broadcast."""
    contexts = tokens.context_codes
    n_core = np.count_nonzero(tokens.vocabulary < CORE_WORDS)
    non_core = np.flatnonzero((contexts >= n_core) | (tokens.codes >= n_core))
    text_indices = np.repeat(
        np.arange(len(tokens.counts), dtype=np.int32), tokens.counts
    )
    return (
        text_indices[non_core],
        tokens.vocabulary[contexts[non_core]],
        tokens.vocabulary[tokens.codes[non_core]],
    )


def _lookup_token_weights(
    weights: pa.Table, arrived: pa.Table, unknown: float
) -> pa.Table:
    """Look up the token weights for each request row routed to a shard."""
    release_memory()
    words = TERMS.read(weights)
    pairs = LIFTS.read(weights)
    word_index = pd.Index(words.word)
    pair_index = pd.Index(pair_hash(pairs.context, pairs.word))
    # Missing keys get index -1, which selects the default appended here.
    counts = np.append(words.count, 0)
    terms = np.append(words.term, unknown)
    result_batches = []
    for row_index in range(len(arrived)):
        row = arrived.slice(row_index, 1)
        tokens = _TOKENS.read(row.drop_columns(["block", "sums"]))
        pair_positions = pair_index.get_indexer(pair_hash(tokens.context, tokens.word))
        matched = np.flatnonzero(pair_positions >= 0)
        in_tail = np.flatnonzero(tokens.word > HEAD_WORDS)
        word_positions = word_index.get_indexer(tokens.word[in_tail])
        weight_arrays = (
            tokens.text[matched],
            pairs.lift[pair_positions[matched]],
            tokens.text[in_tail],
            counts[word_positions],
            terms[word_positions],
        )
        columns = [
            row["block"],
            row["sums"],
            *(to_list_array(values, [len(values)]) for values in weight_arrays),
        ]
        result_batches += pa.table(columns, schema=_LOOKUP_RESULTS_SCHEMA).to_batches()
    return pa.Table.from_batches(result_batches, _LOOKUP_RESULTS_SCHEMA)


def _sum_block(answers: pa.Table) -> pa.Table:
    """Return two rows of partial sums per text in a block: one from the broadcast and one from the shard lookups."""
    release_memory()
    head_sums = pa.Table.from_struct_array(pc.list_flatten(answers["sums"]))
    pair_texts, lifts, word_texts, counts, terms = (
        list_values(answers[name]) for name in _WEIGHT_FIELDS
    )
    shard_sums = _sum_tokens(word_texts, len(head_sums), counts, terms)
    shard_sums["score"] = shard_sums["score"] + np.bincount(
        pair_texts, lifts, len(head_sums)
    )
    zeros = np.zeros(len(head_sums), np.int64)
    shard_sums |= {
        "id": head_sums["id"],
        "digest": head_sums["digest"],
        "count": zeros,
        "n_tokens": zeros,
    }
    return pa.concat_tables([head_sums, pa.table(shard_sums, schema=_SUMS_SCHEMA)])


def _sum_tokens(
    text: np.ndarray, n_texts: int, counts: np.ndarray, scores: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "n_known": np.bincount(text[counts > 0], minlength=n_texts),
        "log_counts": np.bincount(text, np.log10(counts + 1), n_texts),
        "score": np.bincount(text, scores, n_texts),
    }
