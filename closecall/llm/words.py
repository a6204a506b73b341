"""Word splitting and hashing for batches of text. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closecall.llm.arrays import list_lengths, lengths_to_offsets, find_run_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``n_bytes`` of ``column``, exceeding it by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        boundaries = find_run_offsets(lengths_to_offsets(sizes)[:-1] // n_bytes)
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)
    # The worker outlives the task and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and each text's offset. Null texts yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(list_lengths(word_lists))


def xxh64(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def hash_ngrams(words: pa.Array, n: int) -> np.ndarray:
    """Return a 64-bit hash of each complete n-gram of ``words``."""
    encoded = words.dictionary_encode()
    word_hashes = xxh64(encoded.dictionary)[encoded.indices.to_numpy()]
    ngram_hashes = np.zeros(max(0, len(word_hashes) - n + 1), np.uint64)
    for shift in range(n):
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
    return ngram_hashes
