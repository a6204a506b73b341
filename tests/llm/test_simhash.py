import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from closecall.llm.components import connected_components
from closecall.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_links,
    assign_simhash_groups,
)
from closecall.session import materialize, setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    uses_broadcast,
    documents,
    lower_ascii,
    generate_text,
    reference_connected_components,
    words,
)


def reference_simhash(text):
    tokens = words(lower_ascii(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "ONE", generate_text(rng, 30_000)]
    for _ in range(8):
        base = generate_text(rng, 400).split()
        for _ in range(8):
            texts.append(" ".join(base))
            base[rng.randrange(400)] = "edit"
    fingerprints = [reference_simhash(text) for text in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in links)
    expected = reference_connected_components(range(len(texts)), links)

    actual = assign_simhash_groups(documents(spark, list(enumerate(texts)))).collect()
    assert sorted(
        (i, fingerprint % 2**64, group) for i, fingerprint, group in actual
    ) == [(i, fingerprints[i], expected[i]) for i in range(len(texts))]


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_signatures_preserve_connectivity_with_skewed_segments(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre in [0, *(rng.getrandbits(64) for _ in range(5))]:
        for bits in (range(64), range(20), range(44, 64)):
            fingerprints |= {
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
                for _ in range(25)
            }
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    links = [
        (signed[a], signed[b])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    expected = {
        node: root
        for node, root in reference_connected_components(signed.values(), links).items()
        if node != root
    }

    df = spark.createDataFrame(
        [(value,) for value in signed.values()], "fingerprint long"
    )
    assert (
        dict(
            connected_components(
                build_fingerprint_links(df, max_distance, block_size=8)
            ).collect()
        )
        == expected
    )


def test_connected_components_of_long_chain_and_star_across_partitions(spark):
    chain = random.Random(2).sample(range(1, 1500), 1499)
    links = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7, 7),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        links_df = spark.createDataFrame(links, "node long, parent long").repartition(7)
        actual = dict(connected_components(links_df).collect())
    assert actual == {
        **dict.fromkeys(range(2, 1500), 1),
        **dict.fromkeys([*range(2001, 2500), 5000], 2000),
    }


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rng = random.Random(3)
    a, b, c = (generate_text(rng, 50) for _ in range(3))
    docs = documents(
        spark,
        [
            (2, a),
            (2, a),
            (5, a),
            (None, a),
            (5, b),
            (None, c),
            (None, c),
            (9, None),
            (8, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(2, a), (5, b), (None, c), (8, "")]
    )


def test_variants_are_not_broadcast_despite_small_file_size(spark):
    fingerprints = materialize(
        spark.range(2000).selectExpr("xxhash64(id) AS fingerprint")
    )
    assert not uses_broadcast(build_fingerprint_links(fingerprints, 3))


def test_documents_and_their_groups_are_not_broadcast(spark):
    rng = random.Random(4)
    assert not uses_broadcast(
        assign_simhash_groups(
            documents(spark, [(i, generate_text(rng, 20)) for i in range(20)])
        )
    )


def test_no_documents(spark):
    assert assign_simhash_groups(documents(spark, [])).collect() == []
