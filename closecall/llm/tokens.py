"""Tokenize documents and split the token ids into pieces of bounded length."""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closecall.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    flat,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from closecall.llm.frames import broadcast_by_value
from closecall.llm.words import split_batches_by_bytes, split_words

_REMEMBERED_WORDS = 2**20
_REMEMBERED_BYTES = 2**26
_STRINGS_PER_CALL = 1024
_BATCH_BYTES = 2**24


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        ids = self._id_lists(texts.fill_null(""))
        return flat(ids), lengths_to_offsets(list_lengths(ids))

    def _id_lists(self, strings: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            chunk = (
                strings.slice(start, _STRINGS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.uint32())).combine_chunks()


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, keeping a bounded word cache across batches."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = self._id_lists(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(_separate_punctuation(texts))
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._ids, self._id_lists(encoded.dictionary[n_cached:])]
        )
        ids = ids_by_word.take(encoded.indices[n_cached:])

        # Frequent words tend to appear first, so keep the oldest cache entries and evict the newest.
        cache_size = min(len(ids_by_word), _REMEMBERED_WORDS)
        while (
            encoded.dictionary[:cache_size].nbytes + ids_by_word[:cache_size].nbytes
            > _REMEMBERED_BYTES
        ):
            cache_size //= 2
        self._words, self._ids = (
            encoded.dictionary[:cache_size],
            ids_by_word[:cache_size],
        )
        return flat(ids), lengths_to_offsets(list_lengths(ids))[offsets]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    wordwise: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into rows of (doc_id, piece, start, length, ids).

    Each document is encoded without special tokens and terminated with ``eos_id``. Documents longer
    than ``max_tokens`` are split into full pieces plus a remainder. ``ids`` holds little-endian
    unsigned 32-bit integers.

    Set ``wordwise`` if the tokenizer drops whitespace, never merges across it, and never merges a
    letter with a following comma or period. This produces the same ids several times faster.

    A null or empty text yields only ``eos_id``. Duplicate rows yield duplicate pieces, a null doc_id
    is passed through, other columns are ignored, and empty input yields empty output.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for a token")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values, so the word cache persists across tasks.
    encoder = broadcast_by_value(
        docs.sparkSession, (WordEncoder if wordwise else TextEncoder)(tokenizer)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches_by_bytes(batches, n_bytes=_BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_tokens)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                n_tokens[row_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and a following comma or period, so each word is cached once."""
    data, offsets = get_bytes_and_offsets(texts.fill_null(""))
    positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    previous_lower = data[positions - 1] | 32
    positions = positions[(previous_lower >= ord("a")) & (previous_lower <= ord("z"))]
    return to_binary_array(
        np.insert(data, positions, 32), offsets + np.searchsorted(positions, offsets)
    ).view(pa.string())
