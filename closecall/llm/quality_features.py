"""Features that distinguish prose from low-quality text in any language with whitespace-delimited words."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closecall.llm.arrays import get_bytes_and_offsets, list_lengths
from closecall.llm.words import split_batches_by_bytes, split_words

FEATURES = (
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "blanks",
    "symbol_words",
    "long_words",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
)

_UPPER, _DIGIT, _MARK, _SYMBOL, _BREAK, _BLANK, _LETTER = range(7)
_LONG_WORD_BYTES = 24

# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios.
_PRIOR_BYTES = 32
_PRIOR_WORDS = 6
_PRIOR_LINES = 2


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, each a ratio in [0, 1] over the full text. Null counts as empty."""
    batches = split_batches_by_bytes([pa.record_batch({"text": texts.fill_null("")})])
    return np.vstack([np.empty((0, len(FEATURES))), *_extract_batch_features(batches)])


def _extract_batch_features(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        texts = batch["text"]
        yield np.column_stack(
            [
                _compute_byte_ratios(texts),
                *_compute_word_ratios(texts),
                _compute_duplicate_line_ratio(texts),
            ]
        )


def _compute_byte_ratios(texts: pa.Array) -> np.ndarray:
    byte_classes = np.full(256, _SYMBOL, np.int32)
    byte_classes[128:] = byte_classes[ord("a") : ord("z") + 1] = _LETTER
    byte_classes[ord("A") : ord("Z") + 1] = _UPPER
    byte_classes[ord("0") : ord("9") + 1] = _DIGIT
    byte_classes[list(b".,;:!?'\"()-")] = _MARK
    byte_classes[list(b" \t\v\f\r")] = _BLANK
    byte_classes[ord("\n")] = _BREAK
    data, offsets = get_bytes_and_offsets(texts)
    bins = np.repeat(
        np.arange(len(texts), dtype=np.int32) * 8, np.diff(offsets)
    ) + byte_classes.take(data)
    counts = np.bincount(bins, minlength=len(texts) * 8).reshape(-1, 8)
    return counts[:, :_LETTER] / (np.diff(offsets)[:, None] + _PRIOR_BYTES)


def _compute_word_ratios(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    has_alnum = pc.match_substring_regex(encoded.dictionary, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    is_long = pc.binary_length(encoded.dictionary).to_numpy() > _LONG_WORD_BYTES
    repeats_previous = (codes[1:] == codes[:-1]) & (row_idx[1:] == row_idx[:-1])
    in_same_row = row_idx[2:] == row_idx[:-2]
    trigrams = [
        column[in_same_row]
        for column in (row_idx[2:], codes[:-2], codes[1:-1], codes[2:])
    ]
    rows_by_feature = [
        row_idx[~has_alnum[codes]],
        row_idx[is_long[codes]],
        row_idx[1:][repeats_previous],
        _find_duplicate_entry_rows(*trigrams),
    ]
    return [
        np.bincount(rows, minlength=len(texts)) / (np.diff(offsets) + _PRIOR_WORDS)
        for rows in rows_by_feature
    ]


def _compute_duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    row_idx = np.repeat(np.arange(len(texts)), list_lengths(lines))
    has_content = pc.binary_length(lines.flatten()).to_numpy() > 1
    duplicate_rows = _find_duplicate_entry_rows(
        row_idx[has_content],
        lines.flatten().dictionary_encode().indices.to_numpy()[has_content],
    )
    return np.bincount(duplicate_rows, minlength=len(texts)) / (
        list_lengths(lines) + _PRIOR_LINES
    )


def _find_duplicate_entry_rows(row_idx: np.ndarray, *codes: np.ndarray) -> np.ndarray:
    """Return the row index of each entry whose 40-bit hash matches an earlier entry in the same row."""
    hashes = np.zeros(len(row_idx), np.uint64)
    for column in codes:
        hashes = (hashes + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    keys = np.sort(row_idx << 40 | (hashes >> np.uint64(24)).view(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40
