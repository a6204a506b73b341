"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs
by at most one bit. Such segments are equal or share a variant in which one bit is a wildcard.

All tables here grow with the corpus, so they use sort-merge joins and are never broadcast. Spark would
estimate their size from files, where a few bytes explode into dozens of variants, and collect millions
of rows on the driver.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.llm.arrays import (
    to_list_array,
    flat,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from closecall.llm.components import (
    LINK_SCHEMA,
    connected_components,
    reduce_to_spanning_links,
)
from closecall.llm.frames import checkpoint_and_release_shuffles, row_key
from closecall.llm.words import split_batches_by_bytes, split_words, xxh64

_SEED = 42


def assign_simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates in ``docs`` (doc_id, text), returning doc_id, fingerprint and component_id per row.

    The fingerprint is the bitwise majority (ties are 0) of the XXH64 hashes of all word shingles in the
    ASCII-lowercased text. A text shorter than ``shingle_words`` forms a single shingle. Null and blank
    texts have fingerprint 0 and are linked like any other. ``component_id`` is the smallest non-null id
    in the connected component formed by linking fingerprints within Hamming distance ``max_distance``.

    Duplicate rows and ids are preserved, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    grouped = _group_rows_by_fingerprint(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``assign_simhash_groups`` group, with all its columns.

    Null ids sort last. If several rows tie on id and text, exactly one is kept.
    """
    grouped = _group_rows_by_fingerprint(docs, shingle_words, max_distance)
    canonical_keys = (
        grouped.filter(F.col("key") == F.col("first")).select("key").hint("merge")
    )
    canonical_docs = docs.select(
        row_key().alias("key"), F.struct("*").alias("row")
    ).join(canonical_keys, "key", "left_semi")
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    return (
        canonical_docs.withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )


def build_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Build links (node, parent) connecting all distinct ``fingerprint`` values within ``max_distance``.

    Variants are generated from distinct segment values, so at most two rows share a variant.
    Fingerprints with the same segment value are split into blocks of about ``block_size``. Block pairs
    are repartitioned across tasks for verification, and each task emits only spanning links.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie in 0..63")
    segments = np.array_split(np.int64(1) << np.arange(64), max_distance // 2 + 1)
    segment_bits = F.array(*(F.lit(segment) for segment in segments))
    masks = F.lit(np.array([np.bitwise_or.reduce(segment) for segment in segments]))
    segmented = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("segment", "mask")
    ).select(
        "fingerprint",
        "segment",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
    )
    value_counts = checkpoint_and_release_shuffles(
        segmented.groupBy("segment", "value").agg(F.count("*").alias("n"))
    )

    variants = value_counts.select(
        "segment", "value", F.explode(segment_bits[F.col("segment")]).alias("wildcard")
    )
    variants = variants.withColumn(
        "variant", F.col("value").bitwiseAND(F.bitwise_not("wildcard"))
    )
    bit_unset = variants.filter("value = variant").withColumnRenamed("value", "low")
    bit_set = variants.filter("value != variant").withColumnRenamed("value", "high")
    adjacent_pairs = bit_unset.join(
        bit_set.hint("merge"), ["segment", "wildcard", "variant"]
    ).select("segment", "low", "high")
    equal_pairs = value_counts.filter("n > 1").selectExpr(
        "segment", "value AS low", "value AS high"
    )

    block_id = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / block_size)).alias(
        "block"
    )
    blocks = segmented.join(value_counts.hint("merge"), ["segment", "value"]).groupBy(
        "segment", "value", block_id
    )
    blocks = blocks.agg(F.collect_list("fingerprint")).hint("merge")
    block_pairs = (
        adjacent_pairs.unionByName(equal_pairs)
        .join(blocks.toDF("segment", "low", "low_block", "lows"), ["segment", "low"])
        .join(
            blocks.toDF("segment", "high", "high_block", "highs"), ["segment", "high"]
        )
        .filter("low != high OR low_block <= high_block")
        .repartition("segment", "low", "high", "low_block", "high_block")
    )
    return block_pairs.select("lows", "highs").mapInArrow(
        lambda batches: reduce_to_spanning_links(
            _verify_candidate_pairs(batches, max_distance)
        ),
        LINK_SCHEMA,
    )


def _group_rows_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its group's canonical row as ``first``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    doc_fingerprints = docs.select(row_key().alias("key"), "text").mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        "key struct<doc_id: long, digest: long>, fingerprint long",
    )
    doc_fingerprints = checkpoint_and_release_shuffles(doc_fingerprints)
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = checkpoint_and_release_shuffles(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    components = connected_components(
        build_fingerprint_links(distinct_fingerprints, max_distance)
    ).hint("merge")
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    # Checkpoint first: Spark can split a skewed join partition only if the other side is a plain table.
    canonical_keys = checkpoint_and_release_shuffles(
        labelled.groupBy("component").agg(F.min("rank")["key"].alias("first"))
    )
    groups = labelled.join(canonical_keys.hint("merge"), "component").select(
        "fingerprint", "first"
    )
    return doc_fingerprints.join(groups.hint("merge"), "fingerprint")


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    for batch in split_batches_by_bytes(batches):
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        n_words = np.diff(offsets)
        width = np.minimum(n_words, shingle_words)
        n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
        widths = np.repeat(width, n_shingles)
        shingle_tokens = words.take(
            concat_ranges(concat_ranges(offsets[:-1], n_shingles), widths)
        )
        hashes = xxh64(
            pc.binary_join(
                to_list_array(shingle_tokens, lengths_to_offsets(widths)), " "
            ),
            _SEED,
        )

        # Count byte values per text: this takes 8 passes, versus 64 for counting individual bits.
        bin_offsets = np.repeat(np.arange(len(batch)) * 256, n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=len(batch) * 256)
            .reshape(-1, 256)
            .astype(float)
            @ byte_bits
            for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        majority = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": majority.view("<i8").ravel()}
        )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        block_columns = (
            np.split(flat(column), lengths_to_offsets(list_lengths(column))[1:-1])
            for column in batch.columns
        )
        for left_block, right_block in zip(*block_columns):
            distances = np.bitwise_count(
                (left_block[:, None] ^ right_block).view(np.uint64)
            )
            left_idx, right_idx = np.nonzero(distances <= max_distance)
            yield left_block[left_idx], right_block[right_idx]
