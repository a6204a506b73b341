"""Parquet tables that support replace and upsert, and stay readable if a write is interrupted.

Each write is a regular Spark write to a new numbered subfolder, and is committed once Spark creates
its ``_SUCCESS`` marker. Upserts write only the changed rows, and reads return the latest rows per
key. Upserts are periodically compacted into the affected partitions, leaving the other partitions
untouched. Files are never overwritten or deleted, so previously read DataFrames stay valid. Each
table supports only one writer at a time.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecall.session import repartition_by_size
from closecall.sources.folders import SUCCESS_MARKER_OPTIONS, Folder

MAX_UPSERTS = 16
N_BUCKETS = 256

_log = logging.getLogger(__name__)


class TableLayout(NamedTuple):
    """A table's upsert key, version columns and partitioning.

    ``key`` identifies a row or a group of rows; without one, the table is append-only. With ``version``
    columns, the highest version of each key wins regardless of write order, so late-arriving rows can
    be upserted without reading existing data. Compaction partitions by the month of ``time`` if set,
    otherwise by a hash of ``bucket``. If the table has a key, it must include that column.
    """

    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    time: str | None = None
    bucket: str | None = None


class Commit(NamedTuple):
    """A committed write to a table."""

    number: int
    kind: str
    label: str
    path: str


class StoredTable:
    """A Parquet table stored as a sequence of commits under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ) -> None:
        self.spark = spark
        self.key = list(layout.key)
        self.version = list(layout.version)
        self._time = layout.time
        self._bucket = layout.bucket
        self._folder = Folder(spark, path)
        self._schema: StructType | None = None
        self._finished: list[Commit] = []
        self._partitions: dict[int, str] = {}
        self._loose: list[Commit] = []

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes())

    def last_write(self) -> Commit:
        """Return the latest commit. A compaction inherits the label of the preceding commit."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return self._finished[-1]

    def is_compacted(self) -> bool:
        """Return whether the table has compacted partitions that reads can prune."""
        return self.exists() and bool(self._partitions)

    def labels(self) -> dict[str, Commit]:
        """Return the labelled commits from the last ``replace`` onward, excluding compactions."""
        commits = [commit for commit in self._writes() if commit.kind != "compact"]
        last_replace = max(
            (commit.number for commit in commits if commit.kind == "replace"), default=0
        )
        return {
            commit.label: commit
            for commit in commits
            if commit.label and commit.number >= last_replace
        }

    def live_folders(self) -> list[str]:
        """Return the folders in the current snapshot. All others are obsolete and can be expired."""
        self._writes()
        return [*self._partitions.values(), *_commit_paths(self._loose)]

    def read(
        self,
        scope: DataFrame | None = None,
        periods: DataFrame | None = None,
        days: set[date] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to those matching the key columns in ``scope``.

        ``periods`` holds inclusive (start, end) pairs, where a null end is unbounded. Partitions outside
        the scope or all periods are pruned, but rows outside the periods may still be returned. Pass
        the scope's ``days``, if known, to avoid the extra scans of ``scope`` needed to find them.
        """
        self.last_write()
        upsert_paths = _commit_paths(
            [commit for commit in self._loose if commit.kind == "upsert"]
        )
        base_paths = self._partitions_for(scope, periods, days) + _commit_paths(
            self._loose[: len(self._loose) - len(upsert_paths)]
        )
        if (
            not self.key
            or not upsert_paths
            or len(base_paths + upsert_paths) == 1
            and not self.version
        ):
            return _drop_tombstones(self._scan(base_paths + upsert_paths, scope, days))
        if scope is not None or not base_paths:
            return _drop_tombstones(
                self._newest(self._scan(base_paths + upsert_paths, scope, days))
            )

        # On a full read, most base rows are unaffected by later upserts, so only rank the upserted keys.
        base_df = self._scan(base_paths)
        candidates_df = self._scan(upsert_paths)
        upserted_keys = candidates_df.select(self.key)
        if self.version:
            candidates_df = candidates_df.unionByName(
                base_df.join(upserted_keys, self.key, "left_semi")
            )
        return _drop_tombstones(
            self._newest(candidates_df).unionByName(
                base_df.join(upserted_keys, self.key, "left_anti")
            )
        )

    def days_among(self, days: set[date]) -> set[date]:
        """Return the subset of ``days`` with any stored row, including superseded rows and tombstones.

        Filtering on the exact dates as well as their range lets Parquet skip row groups with no match.
        """
        self.last_write()
        if not days:
            return set()
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
        df = self._scan(
            self._partitions_for(None, None, days) + _commit_paths(self._loose)
        )
        df = df.filter(in_date_range(self._time, days)).filter(
            f"{self._time} IN ({date_literals})"
        )
        return {day for (day,) in df.select(self._time).distinct().collect()}

    def keys_upserted_after(self, commit_number: int) -> DataFrame | None:
        """Return the keys upserted after ``commit_number``, or None if a later commit is a replace or is missing."""
        commits = [commit for commit in self._writes() if commit.number > commit_number]
        if commit_number + len(commits) != self.last_write().number or "replace" in {
            commit.kind for commit in commits
        }:
            return None
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        return self._scan(_commit_paths(upserts)).select(self.key).distinct()

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write("replace", label, df)

    def upsert(
        self, df: DataFrame, label: str = "", cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key and return the written rows.

        Existing rows for keys in ``cleared`` are deleted even if ``df`` has no replacements. An upsert
        with a ``label`` is idempotent until the table is replaced, so it is safe to retry.
        """
        if existing_commit := self.labels().get(label):
            return _drop_tombstones(self._scan([existing_commit.path]))
        written_df = self._write("upsert", label, df, cleared)
        if self.exists() and len(self._loose) > MAX_UPSERTS:
            self.compact()
        return written_df

    def compact(self) -> None:
        """Merge the commits since the last compaction into new copies of the affected partitions."""
        last_commit = self.last_write()
        if not self._loose:
            return
        pending_paths = _commit_paths(self._loose)
        partition_expr = self._part()
        affected_ids = [
            part_id
            for (part_id,) in self._scan(pending_paths)
            .select(partition_expr)
            .distinct()
            .collect()
        ]
        df = self._scan(
            [
                self._partitions[part_id]
                for part_id in affected_ids
                if part_id in self._partitions
            ]
            + pending_paths
        )
        if self.key:
            # Tombstones mark emptied partitions and stop late-arriving older versions from restoring deleted keys.
            keep_tombstone = F.lit(bool(self.version)) | (
                F.col("_write") >= self._loose[0].number
            )
            df = self._newest(df).filter(~F.col("_cleared") | keep_tombstone)
        sort_cols = list(
            dict.fromkeys(filter(None, ("_part", self._time, self._bucket, *self.key)))
        )
        df = df.withColumns(
            {"_part": partition_expr, "_write": F.lit(last_commit.number + 1)}
        )
        df = (
            df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            if sort_cols[1:]
            else df
        )
        path = self._new_path(last_commit.number + 1, "compact", last_commit.label)
        df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy("_part").parquet(path)
        _log.info("compacted %d partitions into %s", len(affected_ids), path)

    def _part(self) -> Column:
        """Return the partition ID expression. Without a time, bucket or key, each compaction adds a partition."""
        if self._time:
            return _year_month(self._time)
        if self._bucket:
            return F.pmod(F.xxhash64(self._bucket), F.lit(N_BUCKETS))
        return F.lit(0 if self.key else self._finished[-1].number)

    def _partitions_for(
        self, scope: DataFrame | None, periods: DataFrame | None, days: set[date] | None
    ) -> list[str]:
        """Return the partition paths left after pruning. Only distinct buckets and months are collected."""
        part_ids = set(self._partitions)
        if days is not None:
            part_ids &= {100 * day.year + day.month for day in days}
        elif (
            part_ids
            and scope is not None
            and (self._time or self._bucket) in scope.columns
        ):
            part_ids &= {
                part_id
                for (part_id,) in scope.select(self._part()).distinct().collect()
            }
        if part_ids and periods is not None:
            month_ranges = (
                periods.select(*map(_year_month, periods.columns)).distinct().collect()
            )
            part_ids = {
                month
                for month in part_ids
                for start, end in month_ranges
                if start <= month <= (end or month)
            }
        return [self._partitions[part_id] for part_id in sorted(part_ids)]

    def _new_path(self, commit_number: int, kind: str, label: str) -> str:
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"a label becomes part of a folder name and cannot be {label!r}"
            )
        return f"{self._folder.path}/{commit_number:08d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"

    def _write(
        self, kind: str, label: str, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        commit_number = max((commit.number + 1 for commit in self._writes()), default=0)
        path = self._new_path(commit_number, kind, label)
        output_df = df.selectExpr(
            "*", "false AS _cleared", f"{commit_number} AS _write"
        )
        if cleared is not None:
            tombstones = cleared.selectExpr(
                "*", "true AS _cleared", f"{commit_number} AS _write"
            )
            output_df = output_df.unionByName(tombstones, allowMissingColumns=True)
        output_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
        _log.info("wrote %s", path)
        self._schema = output_df.schema
        return _drop_tombstones(self._scan([path]))

    def _scan(
        self,
        paths: list[str],
        scope: DataFrame | None = None,
        days: set[date] | None = None,
    ) -> DataFrame:
        if not paths:
            return self._scan(
                _commit_paths(
                    [commit for commit in self._finished if commit.kind != "compact"]
                )[-1:]
            ).limit(0)
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*paths)
        self._schema = self._schema or df.schema
        if scope is None:
            return df
        if days is not None:
            df = df.filter(in_date_range(self._time, days))
        elif self._time in scope.columns:
            df = df.filter(
                F.col(self._time).between(*get_time_bounds(scope, self._time))
            )
        return df.join(scope, scope.columns, "left_semi").selectExpr(
            *self._schema.names
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_first = [F.desc(name) for name in (*self.version, "_write")]
        rank = F.rank().over(Window.partitionBy(self.key).orderBy(latest_first))
        return (
            repartition_by_size(df, *self.key, portions_per_task=4)
            .withColumn("_age", rank)
            .filter("_age = 1")
            .drop("_age")
        )

    def _writes(self) -> list[Commit]:
        """Refresh and return all commits. After the initial listing, only check for the next commit number."""
        while True:
            prefix = (
                f"{self._finished[-1].number + 1:08d}" if self._finished else "[0-9]*"
            )
            markers = self._folder.find(f"{prefix}_*/_SUCCESS")
            if not markers:
                return self._finished
            for name in map(posixpath.dirname, markers):
                commit_number, kind, label = name.rpartition("_")[0].split("_", 2)
                self._record(
                    Commit(
                        int(commit_number), kind, label, f"{self._folder.path}/{name}"
                    )
                )

    def _record(self, commit: Commit) -> None:
        """Record a commit and update the live partitions and uncompacted commits."""
        self._finished.append(commit)
        if commit.kind == "upsert":
            self._loose.append(commit)
        elif commit.kind == "replace":
            self._partitions, self._loose = {}, [commit]
        else:
            self._loose = []
            for name in Folder(self.spark, commit.path).find("_part=*"):
                self._partitions[int(name.removeprefix("_part="))] = (
                    f"{commit.path}/{name}"
                )


class MergeOnReadTable(StoredTable):
    """A versioned table with one row per key, whose upserts may contain duplicates and multiple versions.

    Upserts need no shuffle, because ``deduplicate`` selects each key's current row on read or compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, layout)
        self._in_force = deduplicate

    def _newest(self, df: DataFrame) -> DataFrame:
        return self._in_force(df)


def get_time_bounds(df: DataFrame, time: str) -> tuple[Column, Column]:
    """Return the min and max of column ``time`` as literals that Spark can push down to a Parquet scan."""
    bounds = df.selectExpr(f"string(min({time}))", f"string(max({time}))").first()
    min_time, max_time = (
        F.lit(bound).cast(df.schema[time].dataType) for bound in bounds
    )
    return min_time, max_time


def in_date_range(time: str, days: set[date]) -> Column:
    """Build a filter for ``time`` between the min and max of ``days``, inclusive, that supports pushdown."""
    return (
        F.expr(f"{time} >= DATE '{min(days)}' AND {time} <= DATE '{max(days)}'")
        if days
        else F.lit(False)
    )


def _year_month(time: str) -> Column:
    """Return the year and month as an integer such as 202404, or 0 for null."""
    return F.expr(
        f"coalesce(try_cast(replace(left(string({time}), 7), '-') AS int), 0)"
    )


def _commit_paths(commits: list[Commit]) -> list[str]:
    return [commit.path for commit in commits]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _cleared").drop("_cleared", "_write")
