"""Spark session helpers for shared scratch storage, concurrent actions and partition sizing."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_BROADCAST_BYTES = 2**23

# An input is considered small if each task gets at most _SMALL_TASK_BYTES.
_TASKS_PER_CORE = 3
_LEAST_TASK_BYTES = 2**15
_SMALL_TASK_BYTES = 2**21

# Target input bytes per task for large inputs. Spark reports a huge size for sources of unknown size.
_PORTION_BYTES = 2**22
_UNKNOWN_BYTES = 2**60
_MOST_PORTIONS = 2**17

# Target bytes per task when scanning many small files.
_SCAN_BYTES = 2**24


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closecall-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession) -> str:
    """Return a unique folder path for this application under the checkpoint root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_root(spark).rstrip('/')}/closecall/{app_id}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss.

    Parquet allows column pruning and predicate pushdown, and gives joins accurate size statistics.
    """
    spark = df.sparkSession
    path = new_shared_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def alongside(spark: SparkSession, n_actions: int) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs up to ``n_actions`` at once in background threads.

    Actions inherit the caller's job group. On exit, wait for all of them and raise if any failed.
    """
    futures = []
    with ThreadPoolExecutor(n_actions) as pool:

        def submit(action: Callable[..., Any], *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with alongside(spark, len(actions)) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` across all cores before compute-heavy work.

    Spark sizes partitions by bytes, so a few megabytes of pages or training rows would run in only
    one or two tasks. Large inputs already use all cores and are returned unchanged.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    n_tasks = min(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        1 + input_bytes // _LEAST_TASK_BYTES,
    )
    return (
        df
        if n_tasks == 1 or input_bytes > n_tasks * _SMALL_TASK_BYTES
        else _repartition_fixed(df, [key], n_tasks)
    )


def repartition_by_size(
    df: DataFrame, *key: str, portions_per_task: int = 1
) -> DataFrame:
    """Repartition a large input by ``key``, scaling the partition count with the input size.

    Spark only coalesces shuffle partitions, leaving about one per core, so a straggler holds up the
    whole stage. Inputs of small or unknown size are returned unchanged.
    """
    size = estimate_input_bytes(df)
    min_tasks = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    if not min_tasks * _SMALL_TASK_BYTES < size < _UNKNOWN_BYTES:
        return df
    return _repartition_fixed(
        df,
        key,
        max(
            min_tasks, min(size // (portions_per_task * _PORTION_BYTES), _MOST_PORTIONS)
        ),
    )


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Apply ``spread`` to small inputs and ``repartition_by_size`` to large ones. Repeat calls add no shuffle."""
    return repartition_by_size(spread(df, key), key)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files to a task count based on the core count and input size.

    Spark adds an open cost of several megabytes per file, so each task would otherwise read only a few.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(
            _TASKS_PER_CORE * n_cores,
            min(estimate_input_bytes(df) // _SCAN_BYTES, _MOST_PORTIONS),
        )
    )


def fan_out(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to at least the shuffle partition count before exploding rows.

    Spark would otherwise coalesce the partitions based on their size before the expansion.
    """
    spark = df.sparkSession
    return _repartition_fixed(
        df,
        [key],
        max(_get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the sources of ``df`` are small; larger tables use a shuffle join."""
    return df.hint("broadcast") if estimate_input_bytes(df) <= _BROADCAST_BYTES else df


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the files or other sources that ``df`` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _repartition_fixed(df: DataFrame, key: Sequence[str], n_tasks: int) -> DataFrame:
    # Avoid the session's shuffle partition count: Spark would drop the repartition as a repeat of an earlier shuffle.
    return df.repartition(
        n_tasks + (n_tasks == _get_shuffle_partitions(df.sparkSession)), *key
    )
