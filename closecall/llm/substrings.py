"""Exact substring deduplication against earlier documents, using one FM-index per shard.

Searching every document in every shard would take quadratic time, so text is partitioned by content.
A window's *anchor* is the minimum hash of its half-length word n-grams (winnowing; Schleimer et al.,
2003). Identical windows have the same anchor, and each anchor maps to one *route*, or shard key. Text
whose anchor occurs only once cannot be a duplicate and is not sent to a shard. Hashes are used only for
routing; the index compares the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from closecall.llm.fm_index import FmIndex
from closecall.llm.frames import checkpoint_and_release_shuffles, row_key
from closecall.llm.words import split_batches_by_bytes, hash_ngrams, split_words

# Sentinel routes: route each window by its own hash, or skip it. Regular routes are non-negative.
_BY_WINDOW, _NOWHERE = -1, -2

_REGION_WORDS = 1024
_PASSAGE_WINDOWS = 4096
_STRETCH_WINDOWS = 64

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 2**19,
    few: int = 16,
    many: int = 4096,
) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) each window of ``min_words`` words also found under a smaller doc_id.

    Returns doc_id, text, n_words, n_removed and spans, the disjoint ranges of removed word positions.
    Words are removed with their trailing whitespace; the rest of the text is unchanged. Windows are
    matched against the original input, and duplicates within a single document are kept.

    The remaining arguments tune sharding and never affect the result. An anchor with up to ``few``
    occurrences is routed by one of the regions containing it, so duplicates are shuffled as long
    passages. With up to ``many``, it is routed by its own hash. Above that, each window is routed by
    the hash of its words. Passages are deduplicated before the shuffle, so no route exceeds a shard.

    Null texts stay null and have zero words. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Each input row produces one output row,
    and other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("a window needs a word")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    passages = checkpoint_and_release_shuffles(
        _route_candidate_passages(texts.dropna(subset="doc_id"), min_words, few, many)
    )
    n_words = passages.agg(F.sum("n_words")).first()[0] or 0

    distinct_passages = passages.groupBy("content", "route", "passage").agg(
        F.min("key.doc_id").alias("first"), F.max("key.doc_id").alias("last")
    )
    shard_id = F.pmod(F.xxhash64("route"), F.lit(1 + n_words // shard_words))
    matches = (
        distinct_passages.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, min_words),
            "content binary, first long, for_first boolean, low long, high long",
        )
    )
    doc_matches = passages.select("key", "content", "start").join(
        checkpoint_and_release_shuffles(matches), "content"
    )
    span = F.struct(
        (F.col("start") + F.col("low")).alias("start"),
        (F.col("start") + F.col("high")).alias("end"),
    )
    spans = (
        doc_matches.filter("for_first = (key.doc_id = first)")
        .groupBy("key")
        .agg(F.collect_set(span).alias("spans"))
    )
    texts_with_spans = texts.withColumn("key", row_key()).join(spans, "key", "left")
    return texts_with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans_from_batches,
        "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>",
    )


def _route_candidate_passages(
    texts: DataFrame, min_words: int, few: int, many: int
) -> DataFrame:
    """Return runs of potentially duplicated windows, split wherever the route changes."""
    occurrences = texts.mapInArrow(
        partial(_extract_anchor_batches, min_words=min_words),
        "doc_id long, region int, anchors array<long>",
    )
    occurrences = checkpoint_and_release_shuffles(occurrences).select(
        "doc_id", "region", F.explode("anchors").alias("anchor")
    )
    frequency = F.count("*")
    route = F.when(frequency <= few, F.min(F.hash("doc_id", "region"))).when(
        frequency <= many, F.hash("anchor")
    )
    route = F.coalesce(F.abs(route.cast("long")), F.lit(_BY_WINDOW))
    routes = (
        occurrences.groupBy("anchor")
        .agg(frequency.alias("n"), route.alias("route"))
        .filter("n > 1")
        .drop("n")
    )
    doc_routes = occurrences.join(
        checkpoint_and_release_shuffles(routes), "anchor"
    ).groupBy("doc_id")
    doc_routes = checkpoint_and_release_shuffles(
        doc_routes.agg(F.collect_set(F.struct("anchor", "route")).alias("routes"))
    )
    routed_docs = texts.join(doc_routes, "doc_id").select(
        row_key().alias("key"), "text", "routes.anchor", "routes.route"
    )
    passages = routed_docs.mapInArrow(
        partial(_extract_passage_batches, min_words=min_words),
        "key struct<doc_id: long, digest: long>, start long, n_words long, route long, passage string",
    )
    return passages.withColumn("content", F.unhex(F.sha2("passage", 256)))


def _compute_windows(
    words: pa.Array, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, batch-relative start position and anchor of each sliding window in a batch."""
    n_windows = np.maximum(np.diff(offsets) - min_words + 1, 0)
    ngram_size = (min_words + 1) // 2
    anchors = hash_ngrams(words, ngram_size).view(np.int64)
    for _ in range(min_words - ngram_size):
        anchors = np.minimum(anchors[:-1], anchors[1:])
    positions = concat_ranges(offsets[:-1], n_windows)
    return (
        np.repeat(np.arange(len(n_windows)), n_windows),
        positions,
        anchors[positions],
    )


def _extract_anchor_batches(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words, offsets = split_words(batch["text"])
        row_idx, positions, anchors = _compute_windows(words, offsets, min_words)
        run_starts = find_run_offsets(row_idx, anchors)[:-1]
        row_idx, regions = (
            row_idx[run_starts],
            (positions - offsets[row_idx])[run_starts] // _REGION_WORDS,
        )
        region_offsets = find_run_offsets(row_idx, regions)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx[region_offsets[:-1]]),
                "region": regions[region_offsets[:-1]].astype(np.int32),
                "anchors": to_list_array(anchors[run_starts], region_offsets),
            }
        )


def _extract_passage_batches(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words, offsets = split_words(batch["text"])
        row_idx, positions, anchors = _compute_windows(words, offsets, min_words)
        routes = (
            batch["route"]
            .flatten()
            .take(pc.index_in(anchors, batch["anchor"].flatten()))
        )
        routes = routes.fill_null(_NOWHERE).to_numpy()
        if (routes == _BY_WINDOW).any():
            window_hashes = (hash_ngrams(words, min_words) >> np.uint64(1)).view(
                np.int64
            )
            routes = np.where(routes == _BY_WINDOW, window_hashes[positions], routes)
        starts = positions - offsets[row_idx]
        run_offsets = find_run_offsets(row_idx, routes, starts // _PASSAGE_WINDOWS)
        is_routed = routes[run_offsets[:-1]] != _NOWHERE
        run_starts = run_offsets[:-1][is_routed]
        n_words = np.diff(run_offsets)[is_routed] + min_words - 1
        passage_words = to_list_array(
            words.take(concat_ranges(positions[run_starts], n_words)),
            lengths_to_offsets(n_words),
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx[run_starts]),
                "start": starts[run_starts],
                "n_words": n_words,
                "route": routes[run_starts],
                "passage": pc.binary_join(passage_words, " "),
            }
        )


def _search_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Index a shard and find each passage's duplicate spans, separately for its first and later documents."""
    words, offsets = split_words(shard["passage"].combine_chunks())
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, offsets[1:], 0
    )
    starts = offsets[:-1] + np.arange(len(shard))
    n_words = np.diff(offsets)
    first_ids = shard["first"].to_numpy()
    last_ids = shard["last"].to_numpy()
    doc_ids, doc_ranks = np.unique(first_ids, return_inverse=True)
    index = FmIndex(symbols, np.repeat(doc_ranks.astype(np.int32), n_words + 1))

    passage_idx = np.concatenate(
        [np.arange(len(shard)), np.flatnonzero(last_ids > first_ids)]
    )
    query_doc_ids = np.concatenate([first_ids, last_ids[last_ids > first_ids]])
    n_chunks = (n_words[passage_idx] - min_words) // _STRETCH_WINDOWS + 1
    passage_idx = np.repeat(passage_idx, n_chunks)
    query_doc_ids = np.repeat(query_doc_ids, n_chunks)
    low = (
        starts[passage_idx]
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * _STRETCH_WINDOWS
    )
    high = np.minimum(
        low + _STRETCH_WINDOWS + min_words - 1, (starts + n_words)[passage_idx]
    )
    chunk_idx, low, high = index.earlier_matches(
        symbols, low, high, np.searchsorted(doc_ids, query_doc_ids), min_words
    )

    match_tables = []
    for for_first in (True, False):
        mask = (query_doc_ids == first_ids[passage_idx])[chunk_idx] == for_first
        span_starts, span_ends = _merge_ranges(low[mask], high[mask])
        matched_rows = np.searchsorted(starts, span_starts, side="right") - 1
        columns = {
            "content": shard["content"].take(matched_rows),
            "first": first_ids[matched_rows],
            "for_first": np.full(len(matched_rows), for_first),
            "low": span_starts - starts[matched_rows],
            "high": span_ends - starts[matched_rows],
        }
        match_tables.append(pa.table(columns))
    return pa.concat_tables(match_tables)


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        flat_spans, offsets = (
            batch["spans"].flatten(),
            lengths_to_offsets(list_lengths(batch["spans"]))[1:-1],
        )
        starts, ends = (
            np.split(flat_spans.field(name).to_numpy(), offsets)
            for name in ("start", "end")
        )
        texts = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        deduped_texts, n_words, spans = zip(*map(_remove_spans, texts, starts, ends))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in doc_spans)
                        for doc_spans in spans
                    ],
                    pa.int64(),
                ),
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            }
        )


def _remove_spans(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes | None, int, list[tuple]]:
    """Return the text with the given word ranges removed, its original word count, and the merged ranges."""
    data = np.frombuffer(b" " + (text or b""), np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    is_word_start = is_whitespace[:-1] & ~is_whitespace[1:]
    if not len(starts):
        return text, np.count_nonzero(is_word_start), []
    starts, ends = _merge_ranges(starts, ends)
    word_offsets = np.append(np.flatnonzero(is_word_start), len(text))
    deduped_text = b"".join(
        text[low:high]
        for low, high in zip(
            [0, *word_offsets[ends]], [*word_offsets[starts], len(text)]
        )
    )
    return (
        deduped_text,
        len(word_offsets) - 1,
        list(zip(starts.tolist(), ends.tolist())),
    )
