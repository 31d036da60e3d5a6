"""Parquet tables with atomic commits.

Spark's own overwrite removes the old files before the new ones exist, and cannot read the table it is
replacing. Every change here therefore uses write-audit-publish: write the rows to a new folder, validate
the constraints, then publish a numbered manifest listing the table's folders (or individual files, for a
partially rewritten folder). Readers see the previous version until the manifest exists, even if the job fails.

    TABLE/versions/0000000007.json
    TABLE/data/load=.../ref_year=2026/part-....parquet
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from seriesmill.filesystem import (
    ScratchFolder,
    exists,
    list_names,
    publish_text,
    read_text,
)
from seriesmill.operators.joins import broadcast_if_small, is_small, prefilter_for_join
from seriesmill.operators.rows import first_per_key, empty_dataframe
from seriesmill.sinks.constraints import (
    Audit,
    ConstraintViolation,
    count_duplicate_keys,
    null_counters,
)
from seriesmill.sinks.datasets import limit_sort_size, cluster_for_write


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and layout. `not null` constraints are enforced on every write.

    `enforce_key` also checks key uniqueness in the written rows, at the cost of reading the keys back.
    `dated_by` names a date column determined by the key, so inserts only check existing rows on matching dates.
    `is_sparse` marks a table that keeps few rows from a large input; writes are rebalanced to avoid small files.
    """

    name: str
    schema: str
    key: Sequence[str]
    partition_by: str | None = None
    enforce_key: bool = False
    dated_by: str | None = None
    is_sparse: bool = False


class InsertCounts(NamedTuple):
    n_inserted: int
    n_ignored: int


class _TableVersion(NamedTuple):
    number: int
    folders: list[str]


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_data_folder(part: str) -> str:
    """Return the data folder of a manifest entry, which is either a folder or a single file."""
    return part.partition("/part-")[0]


def _get_partition_path(part: str) -> str:
    """Return the partition path of a manifest entry, or an empty string if the table is unpartitioned."""
    return _get_data_folder(part).partition("/")[2]


class Table:
    """A versioned, single-writer table. A conflicting concurrent write fails without changing the table."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self._data = f"{path}/data"
        self._versions = f"{path}/versions"

    def version(self) -> int:
        """Return the latest version number, or 0 if the table does not exist.

        Uses binary search instead of listing the manifests, since a stream publishes one per micro-batch.
        """

        def is_missing(version: int) -> bool:
            return not exists(
                self.spark, f"{self._versions}/{_version_file_name(version)}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def is_empty(self) -> bool:
        return not self._current().folders

    def create(self) -> "Table":
        """Create an empty table with the declared schema if it does not exist."""
        current = self._current()
        if not current.number:
            self._publish(current, [])
        return self

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._scan(self._within(current.folders, partitions))

    def partitions_of(self, rows: DataFrame) -> list | None:
        """Collect the distinct partition values (low cardinality: years or days), or return None if unpartitioned."""
        if not self.spec.partition_by:
            return None
        return [
            row[0] for row in rows.select(self.spec.partition_by).distinct().collect()
        ]

    def replace(self, rows: DataFrame, partitions: Collection | None = None) -> Audit:
        """Overwrite the given partitions, or the whole table by default.

        Raises `ConstraintViolation` and keeps the existing rows if the new ones violate a constraint.
        """
        current = self._current()
        written, audit = self._write(rows, self.spec.enforce_key)
        self._swap(current, self._within(current.folders, partitions), written)
        return audit

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the row count. The caller must ensure that their keys are new."""
        return self._append(self._current(), rows)

    def insert_absent(self, incoming: DataFrame, order: Sequence[str]) -> InsertCounts:
        """Insert the first row by `order` for each key not yet in the table. Existing rows are never updated.

        `incoming` is evaluated several times, so materialize it if it is expensive to compute.
        """
        current = self._current()
        key = list(self.spec.key)
        date_col = self.spec.dated_by
        partition_counts = dict(
            incoming.groupBy(self.spec.partition_by or lit(None)).count().collect()
        )
        new_rows = first_per_key(
            incoming.select(*dict.fromkeys([*self.schema.names, *order])), key, order
        )
        if folders := self._within(
            current.folders, partition_counts if self.spec.partition_by else None
        ):
            existing = self._scan(folders)
            if date_col:
                existing = prefilter_for_join(
                    existing,
                    incoming.select(*dict.fromkeys([*key, date_col])),
                    date_col,
                )
            new_rows = new_rows.join(existing, key, "left_anti")
        n_inserted = self._append(current, new_rows) if partition_counts else 0
        return InsertCounts(n_inserted, sum(partition_counts.values()) - n_inserted)

    def upsert(self, rows: DataFrame, obsolete: DataFrame | None = None) -> int:
        """Upsert `rows` by key, delete the `obsolete` rows and return the number of rows upserted.

        `rows` is evaluated once, during the write. The affected partitions are scanned for matching keys,
        and only files that contain an updated or deleted key are rewritten.
        """
        current = self._current()
        written, audit = self._write(rows, self.spec.enforce_key)
        changes, partitions = self._scan(written), set(
            map(_get_partition_path, written)
        )
        if obsolete is not None and current.folders:
            changes = changes.union(self._conform(obsolete))
            partitions |= set(
                map(
                    _get_partition_path,
                    self._within(current.folders, self.partitions_of(obsolete)),
                )
            )
        candidates = [
            folder
            for folder in current.folders
            if _get_partition_path(folder) in partitions
        ]
        keys = changes.select(*self.spec.key)
        remaining = (
            self._without_keys(candidates, keys, rebalance=not is_small(audit.n_rows))
            if candidates
            else []
        )
        self._swap(current, candidates, written + remaining)
        return audit.n_rows

    def compact(self) -> int:
        """Compact each partition that spans multiple loads and return the number of rows rewritten."""
        current = self._current()
        n_loads = Counter(
            map(_get_partition_path, set(map(_get_data_folder, current.folders)))
        )
        fragmented = [
            folder
            for folder in current.folders
            if n_loads[_get_partition_path(folder)] > 1
        ]
        if not fragmented:
            return 0
        written, audit = self._write(self._scan(fragmented))
        self._swap(current, fragmented, written)
        return audit.n_rows

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, for cleanup by a retention policy."""
        referenced = set(map(_get_data_folder, self._current().folders))
        all_folders = (
            folder
            for load in list_names(self.spark, self._data)
            for folder in self._folders_of(load)
        )
        return [
            f"{self._data}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _current(self) -> _TableVersion:
        version = self.version()
        if not version:
            return _TableVersion(0, [])
        manifest = json.loads(
            read_text(self.spark, f"{self._versions}/{_version_file_name(version)}")
        )
        if manifest["schema"] != self.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {manifest['schema']}, not {self.schema.simpleString()}"
            )
        return _TableVersion(version, manifest["folders"])

    def _publish(self, base_version: _TableVersion, folders: list[str]) -> None:
        manifest = json.dumps(
            {"schema": self.schema.simpleString(), "folders": folders}, indent=1
        )
        publish_text(
            self.spark,
            self._versions,
            _version_file_name(base_version.number + 1),
            manifest,
        )

    def _swap(
        self, base_version: _TableVersion, removed: Collection[str], added: list[str]
    ) -> None:
        if removed or added:
            self._publish(
                base_version,
                sorted(set(base_version.folders).difference(removed).union(added)),
            )

    def _within(self, folders: list[str], partitions: Collection | None) -> list[str]:
        if partitions is None:
            return folders
        partition_paths = {f"{self.spec.partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in folders
            if _get_partition_path(folder) in partition_paths
        ]

    def _folders_of(self, load: str) -> list[str]:
        if not self.spec.partition_by:
            return [load]
        return [
            f"{load}/{partition}"
            for partition in list_names(self.spark, f"{self._data}/{load}")
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.spec.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders)).select(
            *self.schema.names
        )

    def _without_keys(
        self, paths: list[str], keys: DataFrame, rebalance: bool
    ) -> list[str]:
        """Remove the rows matching `keys` and return the resulting paths. Only files with a match are rewritten."""
        keys = broadcast_if_small(keys)
        file_col = regexp_extract("_metadata.file_path", ".*/(load=.*)", 1).alias(
            "file"
        )
        matched = (
            self._scan(paths)
            .select(*self.spec.key, file_col)
            .join(keys, keys.columns, "left_semi")
        )
        stale = {row.file for row in matched.select("file").distinct().collect()}
        if not stale:
            return paths
        affected = set(map(_get_data_folder, stale)).intersection(paths)
        files = {
            f"{folder}/{name}"
            for folder in affected
            for name in list_names(self.spark, f"{self._data}/{folder}")
        }
        # A broadcast join preserves the clustering of the remaining rows, so they need no shuffle in that case.
        rewritten, _ = self._write(
            self._scan(sorted(stale)).join(keys, keys.columns, "left_anti"),
            rebalance=rebalance,
        )
        return [*(files.union(paths) - affected - stale), *rewritten]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self.schema
            )
        )

    def _append(self, current: _TableVersion, rows: DataFrame) -> int:
        written, audit = self._write(rows, self.spec.enforce_key)
        self._swap(current, [], written)
        return audit.n_rows

    def _write(
        self, rows: DataFrame, check_key: bool = False, rebalance: bool = True
    ) -> tuple[list[str], Audit]:
        """Write the rows to a new, unpublished folder and audit them."""
        rows = self._conform(rows)
        partition_by = [self.spec.partition_by] if self.spec.partition_by else []
        if partition_by:
            rows = cluster_for_write(
                rows, self.spec.partition_by, self.spec.key, rebalance
            )
        elif self.spec.is_sparse:
            rows = rows.hint("rebalance")
        required = [field.name for field in self.schema if not field.nullable]
        metrics = Observation()
        load_folder = ScratchFolder(self.spark, self._data, "load=")
        try:
            with limit_sort_size(self.spark) if partition_by else nullcontext():
                rows.observe(metrics, *null_counters(required)).write.partitionBy(
                    *partition_by
                ).parquet(load_folder.path)
            written = self._folders_of(load_folder.name)
            n_duplicate_keys = (
                count_duplicate_keys(self._scan(written), self.spec.key)
                if check_key
                else 0
            )
            audit = Audit.of(metrics.get, n_duplicate_keys)
            if not audit.passed:
                raise ConstraintViolation(self.spec.name, self.spec.key, audit)
        except Exception:
            load_folder.remove()
            raise
        if not audit.n_rows:
            load_folder.remove()
            return [], audit
        return written, audit
