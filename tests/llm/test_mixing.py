import math
import random
from collections import Counter

import pytest

from closecall.llm.mixing import (
    cyclic_weights,
    mix_sources,
    build_mixing_plan,
    named_weights,
    compute_source_targets,
)
from closecall.session import setting
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, uses_python_udf, words


def reference_targets(sizes, weights, budget=1.0, max_repeats=3):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, remaining_budget = {
        source: 0.0 for source in sizes if not weights[source]
    }, budget * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        caps = {source: max_repeats * sizes[source] for source in uncapped_sources}
        capped_targets = {
            source: cap for source, cap in caps.items() if allocations[source] > cap
        }
        targets |= capped_targets or allocations
        remaining_budget -= sum(capped_targets.values())
    return targets


def test_sources_are_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 600
        + ["Z"] * 12
        + ["a"] * 150
        + ["é"] * 60
        + ["😀"] * 90
        + [None] * 40
    )
    rows = [
        (i, "w " * rng.choice([7, 7, 7, rng.randint(1, 300)]), source)
        for i, source in enumerate(sources)
    ]
    rows += [(2000 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (3000, None, "wordless")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(zip(["Z", "a", "hot", "wordless", "é", "😀", None], [5, 2, 1] * 3))
    targets = reference_targets(sizes, weights)
    assert targets["Z"] == 3 * sizes["Z"]

    plan = build_mixing_plan(documents(spark, rows), cyclic_weights([5, 2, 1]))
    actual = plan.collect()
    assert not uses_python_udf(plan)
    assert sorted((row.doc_id, row.size) for row in actual) == [
        (i, len(words(text))) for i, text, _ in rows
    ]
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        sampling_rate = target / sizes[source] if sizes[source] else 0
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    single_partition_plan = build_mixing_plan(
        documents(spark, rows[::-1]).coalesce(1), cyclic_weights([5, 2, 1])
    )
    assert set(single_partition_plan.collect()) == set(actual)


@pytest.mark.parametrize("budget", [0.2, 1.0, 2.5, 10.0])
def test_source_targets_match_reference(spark, budget):
    rng = random.Random(2)
    rows = [
        (
            f"s{i}",
            rng.choice([0, 10, 10, rng.randint(1, 10_000)]),
            float(rng.randint(0, 5)),
        )
        for i in range(40)
    ]
    expected = reference_targets(
        {row[0]: row[1] for row in rows}, {row[0]: row[2] for row in rows}, budget
    )
    actual = compute_source_targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double"),
        budget,
        3,
    )
    assert dict(actual.select("source", "target").collect()) == pytest.approx(expected)


def test_cyclic_weights_follow_source_order_across_range_partitions(spark):
    rng = random.Random(3)
    hosts = [*sorted(f"host{i}.example" for i in range(3000)), None]
    sizes = {host: rng.choice([1, 2, 30, 200]) for host in hosts}
    rows = [(i, "w " * size, host) for i, (host, size) in enumerate(sizes.items())]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        plan = build_mixing_plan(documents(spark, rows), cyclic_weights([5, 2, 1]))
    expected = reference_targets(sizes, dict(zip(hosts, [5, 2, 1] * len(hosts))))
    assert dict(plan.select("source", "target").collect()) == pytest.approx(expected)


def test_upsampling_copies_full_rows_including_duplicates_and_null_keys(spark):
    long_text = "w " * 200_000
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (None, "c d", "up"),
        (1, "e", None),
        (2, long_text, "out"),
    ]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, named_weights({"up": 1, None: 1}))
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in mixed.collect()) == {
        rows[0]: 6,
        rows[2]: 3,
        rows[3]: 3,
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), cyclic_weights([1])).collect() == []
