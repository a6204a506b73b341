"""Score documents with a hidden Markov language model that is trained on the corpus itself.

Every training word has its own emission probability in every state. The vocabulary grows with the corpus,
so emission counts are stored in a table, hash-partitioned by word into *shards*. Texts are grouped into
*blocks* of bounded size, which dictionary-encode their words as *symbols*. Each iteration sends a block
only the counts for its own words. Blocks and their requests never change, so they are bucketed and each
iteration shuffles only counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F

from closecall.llm.arrays import (
    to_list_array,
    compress_matrix,
    decompressed,
    lengths_to_offsets,
    concat_ranges,
)
from closecall.llm.frames import bucketed, checkpoint_and_release_shuffles
from closecall.llm.hmm import Hmm, compute_expected_counts, compute_log10_likelihoods
from closecall.llm.parcels import (
    PARCELS,
    ShuffleRoute,
    deliver_messages,
    pack_messages,
    plan_route,
)
from closecall.llm.words import split_batches_by_bytes, split_words

_BLOCKS = (
    "doc_ids array<long>, trained array<boolean>, lengths array<long>, words array<string>, counts array<long>, "
    "symbols binary"
)
# A shard's count matrix has one column per word: its corpus count, then its expected count in each state.
_SHARDS = "shard long, counts binary, totals array<long>"
_SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_HEAD_WORD_BYTES = 64
_BLOCK_BYTES = 2**24
_SHARD_REQUESTS = 2**20

# Target number of requests per shard bucket, and Spark's default maximum bucket count.
_BUCKET_REQUESTS = 2**19
_MOST_BUCKETS = 100_000

# Shard id reserved for the start and transition counts. Word shards are numbered after it.
_CHAIN = 0

# Expected counts are summed in fixed point at this resolution, so the order of addition does not matter.
_COUNT_UNIT = 2.0**-12


@dataclass(frozen=True)
class LanguageModelSpec:
    """Model size and training parameters.

    A shard holds up to about ``n_symbols`` words. ``head_words`` limits how many words are looked up with
    a broadcast join; the rest use a regular join. Neither affects the results. Training splits texts into
    chunks of ``run_tokens`` tokens to bound memory, and uses every chunk. Scoring never splits a text.
    """

    n_states: int = 8
    n_symbols: int = 2**13
    iterations: int = 6
    smoothing: float = 0.1
    head_words: int = 2**18
    run_tokens: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_states, self.n_symbols, self.run_tokens) < 1
            or self.smoothing <= 0
        ):
            raise ValueError(
                "n_states, n_symbols, run_tokens and smoothing must be positive"
            )


class _Totals(NamedTuple):
    """Model counts whose size is independent of the vocabulary; ``emitted`` is the token count per state."""

    n_tokens: int
    n_types: int
    emitted: np.ndarray
    start: np.ndarray
    transitions: np.ndarray


def score_documents(
    docs: DataFrame, is_training: Column, spec: LanguageModelSpec = LanguageModelSpec()
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) where ``is_training`` is true, and score all rows.

    Tokens are the ASCII-lowercased words followed by an end token. Returns doc_id, trained, n_tokens,
    n_known (seen in training), and two log10 probabilities: ``base_score`` under the additively
    smoothed unigram model, and ``score`` under the hidden Markov model.

    A null or empty text has only the end token, and a null ``is_training`` is treated as false. Without
    training rows, every token maps to the unknown token and both scores are 0. Duplicate rows are counted
    and scored separately, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("trained"),
    )
    blocks = checkpoint_and_release_shuffles(
        texts.mapInArrow(_blocks, _BLOCKS).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    counts = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, n)"
    ).groupBy("word")
    counts = checkpoint_and_release_shuffles(
        counts.agg(F.sum("n").alias("n"), F.count("*").alias("n_blocks")).where("n > 0")
    )
    n_tokens, n_types, n_requests = (
        n or 0 for n in counts.selectExpr("sum(n)", "count(*)", "sum(n_blocks)").first()
    )

    n_shards = max(
        math.ceil(n_types / spec.n_symbols), math.ceil(n_requests / _SHARD_REQUESTS), 1
    )
    n_blocks = blocks.count()
    block_buckets, shard_buckets = _compute_bucket_counts(
        docs.sparkSession, n_blocks, n_shards, n_requests
    )
    vocabulary = counts.select(
        "word", "n", (1 + F.pmod(F.xxhash64("word"), F.lit(n_shards))).alias("shard")
    )
    slot = F.row_number().over(Window.partitionBy("shard").orderBy("word")) - 1
    vocabulary = vocabulary.repartition(shard_buckets, "shard").withColumn("slot", slot)
    vocabulary = bucketed(vocabulary, "shard", shard_buckets)
    requests = bucketed(
        _requests(blocks, vocabulary, spec.head_words, shard_buckets),
        "shard",
        shard_buckets,
    )
    blocks = bucketed(blocks.drop("words", "counts"), "block", block_buckets)
    route_to_blocks = plan_route(n_shards, n_blocks)
    route_to_shards = plan_route(n_blocks, n_shards)

    # Start with high self-transition probabilities so states converge quickly on languages and topics.
    n = spec.n_states
    shards = checkpoint_and_release_shuffles(_first_shards(vocabulary, spec))
    totals = _Totals(
        n_tokens, n_types, _sum_shard_totals(shards, n)[0], np.ones(n), np.eye(n) + 1e-4
    )
    for _ in range(spec.iterations):
        cogrouped_blocks = _cogroup_blocks_with_messages(
            blocks, requests, shards, route_to_blocks
        )
        shards = checkpoint_and_release_shuffles(
            _next_shards(cogrouped_blocks, shards, route_to_shards, totals, spec)
        )
        state_totals = _sum_shard_totals(shards, n)
        totals = _Totals(
            n_tokens,
            n_types,
            state_totals[0],
            state_totals[1] + spec.smoothing,
            state_totals[2:] + spec.smoothing,
        )
    cogrouped_blocks = _cogroup_blocks_with_messages(
        blocks, requests, shards, route_to_blocks
    )
    return cogrouped_blocks.applyInArrow(
        lambda block, messages: _score_block(block, messages, totals, spec), _SCORES
    )


def _compute_bucket_counts(
    spark: SparkSession, n_blocks: int, n_shards: int, n_requests: int
) -> tuple[int, int]:
    """Return the bucket counts for blocks and shards. Each bucket is one task, so both scale with the corpus."""
    # Extra buckets reduce the chance that several blocks hash to the same task.
    block_buckets = max(
        2 * n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    shard_buckets = max(
        math.ceil(n_requests / _BUCKET_REQUESTS),
        min(n_shards, spark.sparkContext.defaultParallelism),
    )
    return min(block_buckets, _MOST_BUCKETS), min(shard_buckets, _MOST_BUCKETS)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in split_batches_by_bytes(batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BLOCK_BYTES:
            yield _block(pa.Table.from_batches(buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield _block(pa.Table.from_batches(buffer))


def _block(texts: pa.Table) -> pa.RecordBatch:
    """Encode whole texts as one block row with per-word training counts. The empty string is the end token."""
    doc_ids, text, is_training = (column.combine_chunks() for column in texts.columns)
    tokens, offsets = split_words(pc.ascii_lower(text))
    encoded = tokens.dictionary_encode()
    lengths = np.diff(offsets) + 1
    words = pa.concat_arrays([encoded.dictionary, pa.array([""])])
    symbols = np.insert(encoded.indices.to_numpy(), offsets[1:], len(words) - 1)
    counts = np.bincount(
        symbols[np.repeat(np.asarray(is_training), lengths)], minlength=len(words)
    )
    list_columns = {
        "doc_ids": doc_ids,
        "trained": is_training,
        "lengths": lengths,
        "words": words,
        "counts": counts,
    }
    row = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in list_columns.items()
    }
    return pa.record_batch(row | {"symbols": [compress_matrix(symbols[None])]})


def _requests(
    blocks: DataFrame, vocabulary: DataFrame, head_words: int, n_buckets: int
) -> DataFrame:
    """Build one row per shard, whose ``wanted`` matrix has a (block, symbol, slot) column per requested word."""
    short_words = vocabulary.where(F.octet_length("word") <= _HEAD_WORD_BYTES)
    fits_broadcast = F.sum("count").over(Window.orderBy(F.desc("n"))) <= head_words
    min_frequency = (
        short_words.groupBy("n")
        .count()
        .withColumn("fits", fits_broadcast)
        .where("fits")
        .agg(F.min("n"))
        .first()[0]
    )
    frequent_words = F.broadcast(short_words.where(F.col("n") >= F.lit(min_frequency)))
    words = blocks.select("block", F.posexplode("words").alias("symbol", "word"))
    matched = words.join(frequent_words, "word").unionByName(
        words.join(frequent_words, "word", "left_anti").join(vocabulary, "word")
    )
    # Requests are much larger as rows than when packed, so split each bucket across several tasks.
    by_shard = (
        matched.select("shard", "block", "symbol", "slot")
        .repartition(4 * n_buckets, "shard")
        .groupBy("shard")
    )
    return by_shard.applyInArrow(_pack_requests, "shard long, wanted binary")


def _pack_requests(requests: pa.Table) -> pa.Table:
    shard, block, symbol, slot = (column.to_numpy() for column in requests.columns)
    request_matrix = np.vstack([block, symbol, slot]).take(
        np.lexsort([symbol, block]), axis=1
    )
    return pa.table({"shard": shard[:1], "wanted": [compress_matrix(request_matrix)]})


def _first_shards(vocabulary: DataFrame, spec: LanguageModelSpec) -> DataFrame:
    """Initialize shards by splitting each word's count across states, with deterministic per-word log-normal noise."""

    def draw_uniform(draw: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(spec.seed), F.lit(draw), "word"), F.lit(2**32))
            + 0.5
        ) / 2**32

    def init_shard(words: pa.Table) -> pa.Table:
        shard_ids, _, n, *draws = (
            column.to_numpy() for column in words.sort_by("slot").columns
        )
        noise = np.exp(
            np.sqrt(-2 * np.log(draws[::2])) * np.cos(2 * np.pi * np.array(draws[1::2]))
        )
        return _build_shard(shard_ids[0], n, _to_fixed_point(n * noise / spec.n_states))

    draws = [
        draw_uniform(draw).alias(f"draw_{draw}") for draw in range(2 * spec.n_states)
    ]
    # Sort before adding the draw columns so they do not have to go through the sort.
    sorted_vocabulary = vocabulary.sortWithinPartitions("shard")
    return (
        sorted_vocabulary.select("shard", "slot", "n", *draws)
        .groupBy("shard")
        .applyInArrow(init_shard, _SHARDS)
    )


def _next_shards(
    cogrouped_blocks: PandasCogroupedOps,
    shards: DataFrame,
    route: ShuffleRoute,
    totals: _Totals,
    spec: LanguageModelSpec,
) -> DataFrame:
    """Run one Baum-Welch iteration: compute expected counts per block, then aggregate them by shard."""

    def aggregate_shard_counts(shard: pa.Table, messages: pa.Table) -> pa.Table:
        shard_id = messages["receiver"][0].as_py()
        n = (
            np.zeros(1 + spec.n_states, np.int64)
            if shard_id == _CHAIN
            else decompressed(shard["counts"][0].as_py())[0]
        )
        expected = np.zeros((spec.n_states, len(n)), np.int64)
        for message in map(decompressed, messages["content"].to_pylist()):
            # A relayed message combines several blocks, so it can contain duplicate slots.
            flat_indices = message[0] + len(n) * np.arange(spec.n_states)[:, None]
            np.add.at(expected.ravel(), flat_indices.ravel(), message[1:].ravel())
        return _build_shard(shard_id, n, expected)

    block_counts = cogrouped_blocks.applyInArrow(
        lambda block, messages: _compute_block_expected_counts(
            block, messages, route, totals, spec
        ),
        PARCELS,
    )
    received = deliver_messages(block_counts, route).groupBy("receiver")
    return (
        shards.drop("totals")
        .groupBy("shard")
        .cogroup(received)
        .applyInArrow(aggregate_shard_counts, _SHARDS)
    )


def _build_shard(shard_id: int, n: np.ndarray, expected: np.ndarray) -> pa.Table:
    totals = (
        np.pad(expected.T, ((1, 0), (0, 0))).ravel()
        if shard_id == _CHAIN
        else expected.sum(axis=1)
    )
    return pa.table(
        {
            "shard": np.int64([shard_id]),
            "counts": [compress_matrix(np.vstack([n, expected]))],
            "totals": [totals],
        }
    )


def _sum_shard_totals(shards: DataFrame, n_states: int) -> np.ndarray:
    """Sum shard totals into one column per state. Rows are token counts, start counts, then transitions by source state."""
    state_totals = np.zeros((2 + n_states, n_states))
    for position, fixed_point_sum in (
        shards.select(F.posexplode("totals")).groupBy("pos").sum("col").collect()
    ):
        state_totals.flat[position] = fixed_point_sum * _COUNT_UNIT
    return state_totals


def _cogroup_blocks_with_messages(
    blocks: DataFrame, requests: DataFrame, shards: DataFrame, route: ShuffleRoute
) -> PandasCogroupedOps:
    """Cogroup each block with the messages holding the symbol, shard, slot and counts of its requested words."""

    def build_messages(shard: pa.Table, requests: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        counts = decompressed(shard["counts"][0].as_py())
        receivers, symbols, slots = decompressed(requests["wanted"][0].as_py())
        payload = np.empty((3 + len(counts), len(slots)), np.int64)
        payload[0], payload[1], payload[2] = symbols, shard_id, slots
        counts.take(slots, axis=1, out=payload[3:], mode="clip")
        return pack_messages(shard_id, receivers, payload, route)

    shards_with_requests = (
        shards.where(F.col("shard") != _CHAIN)
        .drop("totals")
        .groupBy("shard")
        .cogroup(requests.groupBy("shard"))
    )
    received = deliver_messages(
        shards_with_requests.applyInArrow(build_messages, PARCELS), route
    ).groupBy("receiver")
    return blocks.groupBy("block").cogroup(received)


def _compute_block_expected_counts(
    block: pa.Table,
    messages: pa.Table,
    route: ShuffleRoute,
    totals: _Totals,
    spec: LanguageModelSpec,
) -> pa.Table:
    """Compute expected counts for a block's training texts and return (slot, counts) messages for the shards."""
    symbols, lengths, is_training = _unpack_block_texts(block)
    model, symbol_to_row, (shards, slots) = _build_training_model(
        messages, symbols.max() + 1, totals, spec
    )
    symbols = symbol_to_row.take(symbols)[np.repeat(is_training, lengths)]
    lengths = lengths[is_training]
    n_chunks = -(-lengths // spec.run_tokens)
    chunk_starts = (
        np.repeat(lengths_to_offsets(lengths)[:-1], n_chunks)
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * spec.run_tokens
    )
    start, transitions, emissions = compute_expected_counts(
        model, symbols, np.append(chunk_starts, len(symbols))
    )
    n = 1 + spec.n_states
    payload = np.empty((n, n + len(slots)), np.int64)
    payload[0, :n], payload[1:, :n] = np.arange(n), _to_fixed_point(
        np.vstack([start, transitions]).T
    )
    payload[0, n:], payload[1:, n:] = slots, _to_fixed_point(emissions.T)
    return pack_messages(
        block["block"][0].as_py(), np.append([_CHAIN] * n, shards), payload, route
    )


def _build_training_model(
    messages: pa.Table, n_symbols: int, totals: _Totals, spec: LanguageModelSpec
) -> tuple[Hmm, np.ndarray, np.ndarray]:
    """Return the model for the words in ``messages``, each symbol's emission row, and each row's shard and slot.

    Rows follow message order, so each message's counts are read and written contiguously and fit in the CPU cache.
    """
    emissions = np.empty((n_symbols, spec.n_states), np.float32)
    symbol_to_row = np.zeros(n_symbols, np.int32)
    shard_slots = np.empty((2, n_symbols), np.int64)
    end = 0
    for message in map(decompressed, messages.sort_by("sender")["content"].to_pylist()):
        start, end = end, end + message.shape[1]
        emissions[start:end], symbol_to_row[message[0]] = _compute_emission_probs(
            message[3:], totals, spec
        ), np.arange(start, end)
        shard_slots[:, start:end] = message[1:3]
    return _build_hmm(emissions[:end], totals), symbol_to_row, shard_slots[:, :end]


def _score_block(
    block: pa.Table, messages: pa.Table, totals: _Totals, spec: LanguageModelSpec
) -> pa.Table:
    symbols, lengths, is_training = _unpack_block_texts(block)
    counts = _gather_symbol_counts(
        symbols, map(decompressed, messages["content"].to_pylist()), spec
    )
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": is_training,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (counts[0] > 0)[symbols], offsets[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(lengths), totals.n_tokens),
            "base_score": np.add.reduceat(
                np.log10(_compute_unigram_probs(counts[0], totals, spec))[symbols],
                offsets[:-1],
            ),
            "score": compute_log10_likelihoods(
                _build_hmm(_compute_emission_probs(counts, totals, spec), totals),
                symbols,
                offsets,
            ),
        }
    )


def _unpack_block_texts(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's concatenated symbols, text lengths and per-text training flags."""
    lengths, is_training = (
        np.asarray(block[name][0].values) for name in ("lengths", "trained")
    )
    return decompressed(block["symbols"][0].as_py())[0], lengths, is_training


def _gather_symbol_counts(
    symbols: np.ndarray, messages: Iterable[np.ndarray], spec: LanguageModelSpec
) -> np.ndarray:
    """Gather a block's symbol counts in the shard layout. Symbols unseen in training have count 0."""
    counts = np.zeros((1 + spec.n_states, symbols.max() + 1), np.int64, order="F")
    for message in messages:
        counts[:, message[0]] = message[3:]
    return counts


def _compute_unigram_probs(
    n: np.ndarray, totals: _Totals, spec: LanguageModelSpec
) -> np.ndarray:
    return (n + spec.smoothing) / (
        totals.n_tokens + spec.smoothing * (totals.n_types + 1)
    )


def _compute_emission_probs(
    counts: np.ndarray, totals: _Totals, spec: LanguageModelSpec
) -> np.ndarray:
    """Compute emission probabilities, with one row per word in ``counts``.

    Each state's probabilities sum to 1 over all training words plus the unknown token. A word's pseudocount
    is split across states in proportion to their token counts, and each state is smoothed towards the unigram model.
    """
    prior = spec.smoothing * (totals.n_types + 1)
    state_weights = totals.emitted / (totals.emitted.sum() or 1)
    emissions = (
        counts[1:].T * _COUNT_UNIT
        + spec.smoothing * state_weights
        + prior * _compute_unigram_probs(counts[0], totals, spec)[:, None]
    )
    return emissions / (totals.emitted + prior * state_weights + prior)


def _build_hmm(emissions: np.ndarray, totals: _Totals) -> Hmm:
    start = totals.start
    transitions = totals.transitions
    return Hmm(
        start / start.sum(), transitions / transitions.sum(1, keepdims=True), emissions
    )


def _to_fixed_point(counts: np.ndarray) -> np.ndarray:
    return np.rint(counts / _COUNT_UNIT).astype(np.int64)
