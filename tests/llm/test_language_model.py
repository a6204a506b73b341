import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from closecall.llm import language_model, parcels
from closecall.llm.hmm import Hmm, compute_expected_counts, compute_log10_likelihoods
from closecall.llm.language_model import LanguageModelSpec, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    words,
)

TRAIN_FILTER = "doc_id % 5 != 0"


def make_bilingual_corpus():
    rng = random.Random(1)
    texts = [
        generate_text(rng, 120, rng.choice(["ba de ki", "lo mu ra"]))
        for _ in range(150)
    ]
    return [
        *enumerate(
            [
                *texts,
                generate_text(rng, 20_000, "ba de ki"),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        ),
        (1, texts[1]),
        (None, "new"),
    ]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    model = Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[0], [1, 3, 0, 2, 2], [2, 1], [3, 3, 1, 0, 1]]
    likelihoods = []
    counts = Hmm(*(np.zeros_like(param) for param in model))
    for sequence in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * model.emissions[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            counts.start[path[0]] += prob / likelihoods[-1]
            for transition in pairwise(path):
                counts.transitions[transition] += prob / likelihoods[-1]
            np.add.at(counts.emissions, (sequence, list(path)), prob / likelihoods[-1])

    batch = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    assert compute_log10_likelihoods(model, *batch) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    assert compute_expected_counts(model, *batch).stacked() == pytest.approx(
        counts.stacked(), rel=1e-4
    )


def test_expected_counts_use_less_memory_than_full_state_matrix():
    rng = np.random.default_rng(2)
    model = Hmm(
        rng.dirichlet([1] * 8), rng.dirichlet([1] * 8, 8), rng.dirichlet([1] * 50, 8).T
    )
    sequence = rng.integers(0, 50, 100)
    n_copies = 50_000
    symbols = np.tile(sequence, n_copies)
    tracemalloc.start()
    counts = compute_expected_counts(
        model, symbols, np.arange(n_copies + 1) * len(sequence)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(symbols) * 8 * 4
    per_sequence_counts = compute_expected_counts(
        model, sequence, np.array([0, len(sequence)])
    )
    assert counts.stacked() == pytest.approx(
        n_copies * per_sequence_counts.stacked(), rel=1e-3
    )


@pytest.mark.parametrize("head_words", [0, 40, 10_000])
def test_single_state_matches_unigram_model_for_any_broadcast_size(spark, head_words):
    rows = make_bilingual_corpus()
    tokenized_docs = [
        (doc_id, [*words(lower_ascii(text)), ""]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id % 5
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    spec = LanguageModelSpec(
        n_states=1, n_symbols=12, iterations=1, head_words=head_words
    )

    actual = score_documents(
        documents(spark, rows), F.expr(TRAIN_FILTER), spec
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        tokens = dict(tokenized_docs)[row.doc_id]
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
            rel=1e-10,
        )
        assert row.score == pytest.approx(row.base_score, rel=1e-3)


def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark):
    scored = score_documents(
        documents(spark, make_bilingual_corpus()), F.expr(TRAIN_FILTER)
    ).filter("NOT trained")
    gain = scored.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
    assert 0.8 * math.log10(2) < gain < 1.3 * math.log10(2)


def test_rare_words_have_separate_emission_probabilities(spark):
    # Synthetic texts with two equally rare words, each specific to one language.
    texts = ["ba de ki " * 20 + "badeki", "lo mu ra " * 20 + "lomura"]
    rows = [
        *((1, text) for text in texts * 10),
        (5, texts[0]),
        (10, texts[0].replace("badeki", "lomura")),
    ]
    scored = score_documents(
        documents(spark, rows),
        F.expr(TRAIN_FILTER),
        LanguageModelSpec(n_symbols=8, iterations=2),
    )
    original, swapped = sorted(scored.filter("NOT trained").collect())
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > swapped.score + 1


def test_limited_fan_out_preserves_scores_with_one_request_row_per_shard(
    spark, monkeypatch
):
    docs = documents(spark, make_bilingual_corpus()).repartition(9)
    spec = LanguageModelSpec(n_symbols=4, iterations=1)
    expected = score_documents(docs, F.expr(TRAIN_FILTER), spec).collect()
    captured_requests = []
    build_requests = language_model._requests
    monkeypatch.setattr(
        language_model,
        "_requests",
        lambda *args: captured_requests.append(build_requests(*args))
        or captured_requests[0],
    )
    monkeypatch.setattr(parcels, "_FAN_OUT", 4)
    assert Counter(
        score_documents(docs, F.expr(TRAIN_FILTER), spec).collect()
    ) == Counter(expected)
    shards = [row.shard for row in captured_requests[0].collect()]
    assert len(shards) == len(set(shards)) > 4


def shuffle_keys(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return Counter(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def test_iteration_shuffles_counts_but_not_texts_or_requests(spark, monkeypatch):
    step_outputs = []
    tables_before = spark.catalog.listTables()

    def make_spy(step):
        return lambda *args: step_outputs.append(step(*args)) or step_outputs[-1]

    for name in ("_first_shards", "_next_shards"):
        monkeypatch.setattr(
            language_model, name, make_spy(getattr(language_model, name))
        )
    spec = LanguageModelSpec(n_symbols=4, iterations=1)
    step_outputs.append(
        score_documents(
            documents(spark, make_bilingual_corpus()), F.expr(TRAIN_FILTER), spec
        )
    )
    assert list(map(shuffle_keys, step_outputs)) == [
        {},
        {"shard": 2, "receiver": 2},
        {"shard": 1, "receiver": 1},
    ]
    assert spark.catalog.listTables() == tables_before


def test_bucketing_preserves_scores_of_null_empty_and_duplicate_rows(
    spark, monkeypatch
):
    docs = documents(spark, make_bilingual_corpus())
    spec = LanguageModelSpec(n_symbols=4, iterations=1)
    bucketed_scores = score_documents(docs, F.expr(TRAIN_FILTER), spec).collect()
    monkeypatch.setattr(
        language_model,
        "bucketed",
        lambda rows, *_: language_model.checkpoint_and_release_shuffles(rows),
    )
    assert Counter(
        score_documents(docs, F.expr(TRAIN_FILTER), spec).collect()
    ) == Counter(bucketed_scores)


def test_bucket_counts_scale_with_corpus_size(spark):
    small, large = (
        language_model._compute_bucket_counts(spark, n, 5 * n, 2**18 * n)
        for n in (100, 1000)
    )
    assert large == tuple(10 * n for n in small)


@pytest.mark.parametrize("rows", [[], [(5, "never seen"), (10, None)]])
def test_empty_training_set_yields_zero_scores(spark, rows):
    actual = score_documents(
        documents(spark, rows), F.expr(TRAIN_FILTER), LanguageModelSpec(iterations=1)
    ).collect()
    assert [row[3:] for row in actual] == [pytest.approx((0, 0, 0, 0))] * len(rows)
