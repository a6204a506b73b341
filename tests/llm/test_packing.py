import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closecall.llm import tokens
from closecall.llm.packing import (
    assemble_sequences,
    generate_bin_patterns,
    solve_subset_sum,
    pack_pieces,
)
from closecall.llm.tokens import WordEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 90))
def test_subset_sum_is_optimal(available, capacity):
    sums = (
        np.dot(list(available), counts)
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    subset = solve_subset_sum(available, capacity)
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@settings(deadline=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_bin_patterns_use_each_piece_once_at_any_scale(histogram, factor):
    histogram, used = {length: n * factor for length, n in histogram.items()}, Counter()
    for pattern, n_bins in generate_bin_patterns(histogram, 40):
        assert sum(pattern.elements()) <= 40
        used.update({length: n * n_bins for length, n in pattern.items()})
    assert used == histogram


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert sum(n_bins for _, n_bins in generate_bin_patterns({3: 2, 2: 4}, 7)) == 2


def test_word_encoder_matches_tokenizer_despite_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rng = random.Random(1)
    alphabet = [
        *"aeZ1'.,-  \n\t\x0b\x1c\x85 ́Σİ😀漢",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    encoder = WordEncoder(tokenizer)
    for _ in range(5):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    "name, wordwise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_tokens_round_trip_through_packed_sequences(spark, name, wordwise):
    rng = random.Random(2)
    capacity = 64
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(rng, 20_000)]
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(200)]
    rows = [*enumerate(texts), (None, "unnamed"), *[(20, texts[20])] * 2]
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, i // capacity, i, ids[i : i + capacity])
            for i in range(0, len(ids), capacity)
        )

    pieces = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), capacity, 1, wordwise
    )
    packed = pack_pieces(with_conflicting_columns(pieces), capacity)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    actual = Counter()
    spans_by_sequence = defaultdict(list)
    for row in packed.collect():
        actual[
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        ] += 1
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert actual == expected
    for sequence_id, spans in spans_by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, len(sequences[sequence_id])] == [
            0,
            *accumulate(lengths),
        ] and sum(lengths) <= capacity
    assert len(sequences) <= 1.01 * sum(map(len, sequences.values())) / capacity


def test_duplicate_pieces_are_assigned_to_different_sequences(spark):
    pieces = spark.range(600).selectExpr(
        "id DIV 3 AS doc_id", "0 AS piece", "10 AS length"
    )
    assignments = pack_pieces(pieces, 60).select("doc_id", "sequence_id").collect()
    assert (
        len(set(assignments)) == 600
        and len({row.sequence_id for row in assignments}) == 100
    )


@pytest.mark.parametrize("length", [None, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1..8"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_no_documents(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), get_tokenizer_path(), 8, 1, True
            ),
            8,
        ).collect()
        == []
    )
