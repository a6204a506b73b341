import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecall.llm.fm_index import FmIndex, build_suffix_array
from closecall.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words

OWNED_PASSAGES = st.tuples(
    st.integers(0, 5), st.lists(st.integers(1, 3), min_size=1, max_size=40)
)


def reference_duplicate_positions(sequences, n):
    """For each (id, sequence), return the positions covered by an n-gram that also occurs under a smaller id."""
    min_doc_ids = {}
    for doc_id, tokens in sorted(
        ((i, tokens) for i, tokens in sequences if i is not None),
        key=lambda row: row[0],
    ):
        for start in range(len(tokens) - n + 1):
            min_doc_ids.setdefault(tuple(tokens[start : start + n]), doc_id)
    return [
        {
            position
            for start in range(len(tokens) - n + 1)
            if doc_id is not None
            and min_doc_ids[tuple(tokens[start : start + n])] < doc_id
            for position in range(start, start + n)
        }
        for doc_id, tokens in sequences
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=200))
def test_suffixes_are_sorted(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None)
@given(st.lists(OWNED_PASSAGES, min_size=1, max_size=8), st.integers(1, 5))
def test_backward_search_matches_reference_duplicate_positions(passages, n):
    symbols = np.concatenate([[*tokens, 0] for _, tokens in passages])
    doc_ids, sizes = np.array(
        [[doc_id, len(tokens) + 1] for doc_id, tokens in passages]
    ).T
    starts = np.cumsum(sizes) - sizes
    matches = FmIndex(symbols, np.repeat(doc_ids, sizes)).earlier_matches(
        symbols, starts, starts + sizes - 1, doc_ids, n
    )
    actual = [set() for _ in passages]
    for passage, low, high in matches.T:
        actual[passage] |= set(range(low - starts[passage], high - starts[passage]))
    assert actual == reference_duplicate_positions(passages, n)


@pytest.mark.parametrize(
    "n, sharding",
    [(13, {}), (13, {"shard_words": 2000, "few": 3, "many": 12}), (4, {"few": 1})],
)
def test_removal_matches_brute_force_across_sharding_configs(spark, n, sharding):
    rng = random.Random(n)
    common = generate_text(rng, 40)
    rare = [generate_text(rng, size) for size in (12, 13, 14, 70, 200)]
    long = generate_text(rng, 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        long,
        f"start {long}",
        "ha " * 300,
        "ha " * 20,
        f"{rare[0]} x\n{rare[0]} x",
    ]
    for _ in range(50):
        parts = [
            generate_text(rng, rng.randint(0, 30)),
            common,
            rng.choice(rare),
            generate_text(rng, rng.randint(0, 30)),
        ]
        texts.append(rng.choice([" ", "\n\n", "\t"]).join(rng.sample(parts, 3)))
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[-1],
        (rows[-2][0], rare[3]),
        (None, common),
        (1000, texts[-3]),
        (1001, texts[-3]),
    ]
    expected = Counter()
    for (doc_id, text), removed in zip(
        rows, reference_duplicate_positions([(i, words(text)) for i, text in rows], n)
    ):
        remaining_words = tuple(
            word for position, word in enumerate(words(text)) if position not in removed
        )
        expected[
            doc_id,
            len(words(text)),
            len(removed),
            remaining_words,
            tuple(sorted(removed)),
        ] += 1

    actual = Counter()
    for row in remove_duplicate_substrings(
        documents(spark, rows), n, **sharding
    ).collect():
        removed = tuple(position for span in row.spans for position in range(*span))
        actual[
            row.doc_id, row.n_words, row.n_removed, tuple(words(row.text)), removed
        ] += 1
    assert actual == expected


def test_preserves_whitespace_outside_removed_span(spark):
    rows = [(1, "a b c"), (2, " Ü\n\na  b c\tend \n"), (3, None)]
    assert dict(
        remove_duplicate_substrings(documents(spark, rows), 3)
        .select("doc_id", "text")
        .collect()
    ) == {
        1: "a b c",
        2: " Ü\n\nend \n",
        3: None,
    }


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_input_without_ngrams_is_unchanged(spark, rows):
    assert (
        sorted(
            row[:2]
            for row in remove_duplicate_substrings(documents(spark, rows)).collect()
        )
        == rows
    )
