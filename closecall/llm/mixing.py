"""Mix sources to target weights by systematic sampling. Everything runs as DataFrame expressions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.llm.frames import (
    checkpoint_and_release_shuffles,
    row_key,
    add_prefix_sum,
)
from closecall.llm.words import WORD_PATTERN

# Maps a source's name and its position among all sources to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Expected copies are summed in fixed point, so summation order cannot shift a sampling boundary.
_COPIES_TYPE = "decimal(26, 12)"
_SALT_BUCKETS = 1024


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    return lambda source, position: F.lit([float(weight) for weight in cycle])[
        (position % len(cycle)).cast("int")
    ]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Look up weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    return lambda source, position: F.coalesce(
        *(
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(0.0)
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` word count to ``sources`` (source_size, weight), which has one row per source.

    Allocates ``budget`` times the total word count by weight. Each source is capped at ``max_repeats``
    times its size, and the excess is redistributed to the others by weight. Each iteration runs one
    aggregation over the sources and halves either the excess or the uncapped weight, so few are needed.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        remaining = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        n_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped <= prev_n_capped or next_words_per_weight is None:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped


def build_mixing_plan(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (doc_id, text, source) is sampled into the mix.

    Returns doc_id, source, size (in words), source_size, target and copies. A document's expected copy
    count is target / source_size. These counts are accumulated per source from a seeded offset, and a
    document is sampled once for each integer its interval crosses. The cumulative sum is ordered by
    size, which keeps each source's deviation from its target within the size of its longest document.
    No single task processes a whole source or the full source list, so each host can be its own source.

    Null text has size 0, null is treated as a regular source, and a source with no words gets no
    copies. Duplicate rows count as separate documents. Size ties are broken by a seeded hash, so results
    are deterministic regardless of partitioning. Other columns are ignored; empty input gives empty output.
    """
    plan = _build_keyed_plan(docs, weight_fn, budget, max_repeats, seed)
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``build_mixing_plan``, preserving all columns."""
    join_keys = ["key", "origin"]
    plan = _build_keyed_plan(docs, weight_fn, budget, max_repeats, seed)
    copy_counts = plan.groupBy(*join_keys).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n_rows")
    )
    rows = docs.select(
        row_key().alias("key"),
        F.struct("source").alias("origin"),
        F.struct("*").alias("row"),
    )

    # Distribute copies evenly across rows with the same id, text and source.
    duplicate_window = Window.partitionBy(*join_keys).orderBy(
        F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    sampled = rows.join(copy_counts.filter("copies > 0"), join_keys).withColumn(
        "repeat", F.row_number().over(duplicate_window)
    )
    row_copies = F.expr("(copies + n_rows - repeat) DIV n_rows").cast("int")
    return sampled.select(
        "row", F.explode(F.array_repeat(F.lit(0), row_copies))
    ).select("row.*")


def _add_source_index(sources: DataFrame) -> DataFrame:
    """Add ``before``, each source's zero-based index in code point order, nulls last."""
    sort_keys = ["unnamed", "source"]
    partitioned = sources.withColumn(
        "unnamed", F.col("source").isNull()
    ).repartitionByRange(*sort_keys)
    # Range partition boundaries are sampled, so checkpoint to keep them stable across both downstream reads.
    partitioned = checkpoint_and_release_shuffles(
        partitioned.withColumns(
            {"range": F.spark_partition_id(), "one": F.lit(1).cast("long")}
        )
    )
    return add_prefix_sum(
        partitioned.withColumn("all", F.col("one")), "one", "all", ["range"], sort_keys
    )


def _build_keyed_plan(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_repeats < 0:
        raise ValueError("budget and max_repeats must not be negative")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    # Wrap the source in a struct to get a null-safe join key.
    doc_sizes = docs.select(
        row_key().alias("key"),
        F.struct("source").alias("origin"),
        word_count.alias("size"),
    )
    doc_sizes = checkpoint_and_release_shuffles(doc_sizes)

    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    sources = _add_source_index(sources).select(
        *sources.columns, weight_fn(F.col("source"), F.col("before")).alias("weight")
    )
    targets = compute_source_targets(
        checkpoint_and_release_shuffles(sources), budget, max_repeats
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**30)) / 2**30
    targets = targets.withColumns(
        {
            "expected": expected_copies.cast(_COPIES_TYPE),
            "offset": offset.cast(_COPIES_TYPE),
        }
    )

    key_hash = F.xxhash64(F.lit(seed), "key")
    salted = doc_sizes.join(targets, "origin").withColumns(
        {
            "band": F.floor(F.sqrt("size")),
            "salt": F.pmod(key_hash, F.lit(_SALT_BUCKETS)),
            "draw": key_hash,
        }
    )
    cumulative = add_prefix_sum(
        salted, "expected", "origin", ["band", "size", "salt"], ["draw", "key"]
    )
    start = F.col("before") + F.col("offset")
    return cumulative.withColumn(
        "copies", (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    )
