"""Pack pieces into sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from the length histogram, which has
at most ``capacity`` entries for any corpus. Spark then assigns the pieces to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.frames import checkpoint_and_release_shuffles, add_prefix_sum

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "n_bins",
    "first_sequence",
    "first_offset",
)
_SALT_BUCKETS = 1024


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` must be between 1 and ``capacity``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Pieces of equal length are
    ordered deterministically by a hash of ``key_cols`` and assigned round-robin to a pattern's
    sequences, which separates duplicates whenever the pattern has enough sequences. Each duplicate row
    gets its own slot. Null keys are allowed; a null or out-of-range length raises ``ValueError``. All
    other columns are preserved; empty input gives empty output.
    """
    rows = pieces.select(
        F.struct(*key_cols).alias("key"),
        F.col("length").cast("long"),
        F.struct("*").alias("row"),
    )
    rows = checkpoint_and_release_shuffles(rows)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must lie in 1..{capacity}")
    slots = pa.Table.from_pylist(
        [
            dict(zip(_SLOT_COLUMNS, slot))
            for slot in _generate_slots(histogram, capacity)
        ],
        pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS]),
    )

    hashed = rows.withColumn("draw", F.xxhash64("key"))
    hashed = hashed.withColumns(
        {"salt": F.pmod("draw", F.lit(_SALT_BUCKETS)), "one": F.lit(1).cast("long")}
    )
    ranked = add_prefix_sum(hashed, "one", "length", ["salt"], ["draw", "key"])
    assignments = ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length"
    )
    assignments = assignments.filter("before >= first_rank AND before < end_rank")
    row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (before - first_rank) % n_bins")
        )
        .withField(
            "offset", F.expr("first_offset + (before - first_rank) DIV n_bins * length")
        )
    )
    return assignments.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence: sequence_id, doc_ids, offsets, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def generate_bin_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (piece counts by length, number of bins) until ``histogram`` is exhausted.

    Each bin takes the longest remaining piece plus the combination that leaves the least slack. That
    pattern stays optimal while enough pieces remain, so all its bins are emitted at once. Every pattern at
    least halves some length's count, so there are at most ``capacity`` times a count's bit length of them.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        n_bins = min(remaining[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * n_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Select the pieces from ``available`` (length: count) with the largest total length within ``capacity``.

    Bit ``s`` of the bitset is set if the sum ``s`` is reachable. Earlier lengths are preferred,
    so longest-first order saves the short pieces for filling gaps in later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            n = min(batch_size, remaining)
            steps.append((length, n, reachable))
            reachable |= (reachable << n * length) & capacity_mask
            remaining = remaining - n
            batch_size = batch_size * 2
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, n, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += n
            total -= n * length
    return selected


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` tuple per pattern and length, mapping piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_bins in generate_bin_patterns(histogram, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, n_bins, sequence_id, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins
