"""Keyed Parquet tables with atomic writes.

Plain Parquet has no MERGE, and overwriting a folder deletes it before the new rows are durable.
Each write therefore puts the affected partitions in a new folder, then commits a journal record
with the current location of every partition. A write that fails before the commit leaves the table
unchanged, and unaffected partitions are not copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.files import Folder
from tillbook.operators.joins import having_match, anti_join
from tillbook.operators.merge import MergeRule, ReplaceRows
from tillbook.periods import Period
from tillbook.session import checkpoint_rows
from tillbook.sinks.journal import Journal
from tillbook.sinks.layout import TableSpec

_PARTITION_COLUMN = "table_partition"
_MAX_APPENDS_PER_PARTITION = 16
# The journal records whether a write completed, so Spark's _SUCCESS file isn't needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

Progress = Mapping[str, Any] | None
# Once this progress marker is committed, only writes with the same owner are accepted.
OWNER_KEY = "owner"


class OwnedTableError(RuntimeError):
    """Raised when a job tries to write to a table that a stream owns and updates incrementally."""


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict[str, Any] | None = None
    partitioning: str | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Table:
    """A target table that supports one writer at a time and any number of readers.

    Every write accepts ``progress``: named markers, such as the last response loaded, that are
    committed atomically with the rows so that a restarted job neither skips nor reprocesses input.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._journal = Journal(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._current().number > 0

    def progress(self, name: str) -> Any:
        """Return the latest value of the progress marker ``name``, or None."""
        return self._current().progress.get(name)

    def read(self) -> DataFrame:
        version = self._current()
        return self._scan(version, version.partitions)

    def read_days(self, period: Period) -> DataFrame:
        """Read the rows within ``period`` from a calendar-partitioned table."""
        version = self._current_by_partition()
        rows = self._scan(version, self._overlapping(version, period))
        return rows.filter(period.holds(self.spec.partitioning.day()))

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``rows`` map to."""
        return self._scan(self._current_by_partition(), self._partitions_of(rows))

    def not_stored(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. The input is evaluated twice."""
        version = self._current_by_partition()
        if not version.partitions:
            return rows
        existing_df = self._scan(version, self._touched(version, rows))
        return anti_join(rows, existing_df, self.spec.key, unique=True)

    def create(self, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        version = self._current()
        if not version.number:
            self._commit(version, StructType.fromDDL(schema).jsonValue(), {}, None)

    def replace(self, rows: DataFrame, progress: Progress = None) -> None:
        """Overwrite the entire table with ``rows``."""
        version = self._current()
        self._publish(version, rows, version.partitions, progress)

    def replace_days(
        self, rows: DataFrame, period: Period, progress: Progress = None
    ) -> None:
        """Replace all existing rows within ``period`` with ``rows``."""
        version = self._current_by_partition()
        affected = self._overlapping(version, period)
        if version.number:
            outside_period = ~period.holds(self.spec.partitioning.day())
            rows = rows.unionByName(
                self._scan(version, affected).filter(outside_period),
                allowMissingColumns=True,
            )
        self._publish(version, rows, affected, progress)

    def swap(
        self, old_df: DataFrame, new_df: DataFrame, progress: Progress = None
    ) -> None:
        """Delete rows matching ``old_df`` by key and add ``new_df``. Both are evaluated twice."""
        version = self._current_by_partition()
        affected = self._partitions_of(old_df.unionByName(new_df))
        retained_df = anti_join(
            self._scan(version, affected), old_df, self.spec.key, unique=True
        )
        self._publish(version, retained_df.unionByName(new_df), affected, progress)

    def append(self, rows: DataFrame, progress: Progress = None) -> None:
        """Append ``rows`` and compact any partitions fragmented by repeated appends."""
        version = self._current_by_partition()
        fragmented = [
            name
            for name, folders in version.partitions.items()
            if len(folders) >= _MAX_APPENDS_PER_PARTITION
        ]
        if fragmented:
            rows = rows.unionByName(self._scan(version, fragmented))
        self._publish(version, rows, fragmented, progress)

    def upsert(
        self,
        rows: DataFrame,
        rule: MergeRule = ReplaceRows(),
        progress: Progress = None,
        *,
        staged: bool = False,
        arranged: bool = False,
    ) -> None:
        """Merge ``rows``, one per key, into the partitions that contain or will receive their keys.

        The input is evaluated several times, so it is checkpointed unless already ``staged``.
        If it was ``arranged`` by ``TableSpec.arrange``, the table's initial load skips the shuffle.
        """
        version = self._current_by_partition()
        if not version.number:
            self._publish(version, rule.insert(rows), (), progress, arranged=arranged)
            return
        rows = rows if staged else checkpoint_rows(rows)
        affected = self._touched(version, rows)
        if affected:
            merged_df = rule.merge(self._scan(version, affected), rows, self.spec.key)
            self._publish(version, merged_df, affected, progress)
        elif progress:
            self._commit(version, version.schema, version.partitions, progress)

    def release(self) -> None:
        """Clear a stream's ownership of the table. The stream can't be resumed afterwards."""
        version = self._current()
        if OWNER_KEY in version.progress:
            owner_keys = OWNER_KEY, version.progress[OWNER_KEY]
            state = {
                key: value
                for key, value in version.progress.items()
                if key not in owner_keys
            }
            self._commit(
                replace(version, progress=state),
                version.schema,
                version.partitions,
                None,
            )

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or failed writes, deletable once the table is idle."""
        active = {
            folder
            for folders in self._current().partitions.values()
            for folder in folders
        }
        write_dirs = (
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        )
        all_folders = (
            folder for path in write_dirs for folder in self._written(path).values()
        )
        unused = [
            f"{self.path}/{folder}" for folder in all_folders if folder not in active
        ]
        return sorted(
            unused + (self._homes().unused_folders() if self.spec.keys_can_move else [])
        )

    def _current(self) -> _Version:
        number, record = self._journal.latest()
        return _Version(number, **record)

    def _current_by_partition(self) -> _Version:
        """Return the current version after checking that its partitioning matches the spec."""
        version = self._current()
        if version.number and version.partitioning != str(self.spec.partitioning):
            raise ValueError(
                f"{self.path} is cut by {version.partitioning}; "
                f"replace it by its own rows to cut it by {self.spec.partitioning}"
            )
        return version

    def _scan(self, version: _Version, partitions: Collection[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(version.schema)
        folders = [
            folder for name in partitions for folder in version.partitions.get(name, ())
        ]
        if not folders:
            nulls = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).limit(0).select(*nulls)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _overlapping(self, version: _Version, period: Period) -> list[str]:
        partitioning = self.spec.partitioning
        return [
            name for name in version.partitions if partitioning.overlaps(name, period)
        ]

    def _touched(self, version: _Version, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` map to, plus those currently holding their keys."""
        targets = self._partitions_of(rows)
        others = {
            name: dirs
            for name, dirs in version.partitions.items()
            if name not in targets
        }
        if not (self.spec.keys_can_move and targets and others):
            return targets
        index_df = self._listed(version, others)
        locators_df = rows.select(self.spec.located())
        candidates = self._partitions_of(
            having_match(index_df, locators_df, ["locator"])
        )
        if not candidates:
            return targets
        # A hash is much cheaper to shuffle than the key, and a collision only costs a rewrite.
        key_hash = f"xxhash64({', '.join(self.spec.key)})"
        matched_df = having_match(
            self._scan(version, candidates), rows, [key_hash], unique=True
        )
        return targets + self._partitions_of(matched_df)

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        return [
            name for (name,) in rows.select(self.spec.partition()).distinct().collect()
        ]

    def _homes(self) -> Table:
        """Return the narrow index table that maps locators to partitions."""
        spec = TableSpec("homes", partitioning=self.spec.partitioning)
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def _listed(
        self, version: _Version, partitions: Mapping[str, list[str]]
    ) -> DataFrame:
        """Return the locator index for ``partitions``, refreshing only those that have changed."""
        index_table = self._homes()
        index_version = index_table._current()
        indexed = index_version.progress.get("folders", {})
        changed = {
            name: dirs for name, dirs in partitions.items() if indexed.get(name) != dirs
        }
        if changed:
            column = self.spec.partitioning.column
            entries_df = (
                self._scan(version, changed)
                .groupBy(self.spec.located(), self.spec.partition())
                .agg(F.min(column).alias(column))
                .filter("locator IS NOT NULL")
                .select("locator", column)
            )
            index_table._publish(
                index_version, entries_df, changed, {"folders": indexed | changed}
            )
        return index_table._scan(index_table._current(), partitions)

    def _publish(
        self,
        version: _Version,
        rows: DataFrame,
        replaced: Collection[str],
        progress: Progress,
        *,
        arranged: bool = False,
    ) -> None:
        self._require_right_to_write(version, progress)
        if _PARTITION_COLUMN in rows.columns:
            raise ValueError(f"the column name {_PARTITION_COLUMN!r} is reserved")
        write_dir = f"data/{uuid.uuid4().hex}"
        output_df = rows.withColumn(_PARTITION_COLUMN, self.spec.partition())
        if self.spec.rebalance and not arranged:
            # Write one file per small partition and split large partitions across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.path}/{write_dir}")

        manifest = {
            name: dirs
            for name, dirs in version.partitions.items()
            if name not in replaced
        }
        for name, folder in self._written(write_dir).items():
            manifest[name] = [*manifest.get(name, ()), folder]
        self._commit(version, rows.schema.jsonValue(), manifest, progress)

    def _require_right_to_write(self, version: _Version, progress: Progress) -> None:
        owner = version.progress.get(OWNER_KEY)
        if owner and owner != (progress or {}).get(OWNER_KEY):
            raise OwnedTableError(
                f"{self.path} belongs to stream {owner!r}, which would count these rows again; "
                "release the table to go back to loading it"
            )

    def _written(self, write_dir: str) -> dict[str, str]:
        """Map each partition written under ``write_dir`` to its folder."""
        prefix = f"{_PARTITION_COLUMN}="
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return {
            n.removeprefix(prefix): f"{write_dir}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _commit(
        self,
        version: _Version,
        schema: dict[str, Any],
        partitions: dict[str, list[str]],
        progress: Progress,
    ) -> None:
        self._require_right_to_write(version, progress)
        merged_progress = {**version.progress, **(progress or {})}
        record = {
            "progress": merged_progress,
            "partitioning": str(self.spec.partitioning),
            "partitions": partitions,
            "schema": schema,
        }
        self._journal.add(record, after=version.number)
