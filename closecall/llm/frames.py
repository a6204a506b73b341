"""DataFrame helpers shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecall.session import materialize, new_shared_folder, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, so executors do not need to import its class."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size whose class is defined in this subpackage."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Checkpoint ``df`` bucketed by ``key``, so that grouping by that key needs no shuffle.

    Each task writes one file per bucket it has rows for, so input partitions should span few keys or buckets.
    Spark only reads bucketing metadata from the catalog, so a table is registered and then dropped
    immediately, which leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"closecall_{uuid.uuid4().hex}"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, format="parquet", path=new_shared_folder(spark)
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often ``func`` or its lambdas use it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key() -> Column:
    """Build a document join key that handles null IDs and IDs shared by different texts."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")
    )


def add_prefix_sum(
    df: DataFrame,
    value: str,
    group_col: str,
    block_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a ``before`` column with the exclusive prefix sum of ``value`` within each group.

    Rows are ordered by ``block_cols``, coarsest first, and then by ``order_cols``. Each window partition
    covers only one finest-level block, or the block totals within one coarser block, so a very large
    group is spread across many tasks. The group and block columns must not be null.
    """
    keys = [group_col, *block_cols]
    value_type = df.schema[value].dataType
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(value).over(window), F.lit(0)).cast(value_type)
    if not block_cols:
        return df.withColumn("before", local_sum)
    totals_df = df.groupBy(*keys).agg(F.sum(value).cast(value_type).alias(value))
    offsets_df = add_prefix_sum(
        totals_df, value, group_col, block_cols[:-1], block_cols[-1:]
    ).select(*keys, "before")
    return df.join(offsets_df, keys).withColumn(
        "before", (F.col("before") + local_sum).cast(value_type)
    )
