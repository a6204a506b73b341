"""Per-key operations that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.reuse import compute_once


def get_top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, as ordered by ``version_cols``."""
    return get_top_n_per_key(
        df, key, [F.desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")


def skew_join(
    skewed_df: DataFrame, other_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` so that Spark can split a hot key of ``skewed_df`` across tasks.

    Skew join optimization only applies when both sides are shuffled for the join, so any existing
    partitioning of ``other_df`` by the join key must be hidden from the optimizer.
    """
    return skewed_df.join(other_df.withColumn(key, compute_once(F.col(key))), key, how)


def classify_upsert_actions(
    target: DataFrame, updates: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Label each row of ``updates`` with the ``action`` an upsert into ``target`` would take.

    The action is ``inserted``, ``updated`` or ``unchanged``, with changes detected on ``value_cols``.
    The ``old`` struct holds the existing target row, if any.
    """
    existing = target.select(*key, F.struct(*target.drop(*key).columns).alias("old"))
    is_unchanged = F.expr(" AND ".join(f"{name} <=> old.{name}" for name in value_cols))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return updates.join(existing.hint("merge"), list(key), "left").withColumn(
        "action", action
    )


def union_retained_rows(
    actions: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union ``actions`` with the unmatched ``target`` rows, which get the action ``kept``."""
    retained = target.join(actions, list(key), "left_anti").select(
        "*",
        F.struct(*target.drop(*key).columns).alias("old"),
        F.lit("kept").alias("action"),
    )
    return actions.unionByName(retained)


def filter_changed_rows(actions: DataFrame) -> DataFrame:
    """Return the inserted and updated rows from the output of ``classify_upsert_actions``."""
    return actions.filter("action IN ('inserted', 'updated')").drop("old", "action")
