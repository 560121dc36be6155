"""Parquet tables used as micro-batch sinks.

Each table has a bounded number of partitions, usually spatial, and each batch writes only to its own
subdirectory of the affected partitions. A batch retried after a failure overwrites those directories,
so writes are idempotent. Read and write costs scale with the data a batch touches, not with table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.groups import latest
from gridloom.sources import folders

BATCHES_PER_SNAPSHOT = 32
SINGLE_PARTITION = "'all'"

# Filters a table to a subset of its keys.
Scope = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table, sorted within files to enable data skipping on the sort columns.

    ``part`` is a SQL expression for a row's partition value, which may contain only letters, digits and underscores.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_cols: Sequence[str],
        part: str = SINGLE_PARTITION,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._sorted_by = sort_cols
        self._part = part
        folders.create(spark, path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        output_df = rows.selectExpr(
            "*", f"{self._part} AS part", f"{batch_id}L AS batch"
        )
        if self._part != SINGLE_PARTITION:
            output_df = output_df.hint("rebalance", "part")
        writer = output_df.sortWithinPartitions(
            "part", "batch", *self._sorted_by
        ).write.partitionBy("part", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )

    def parts(self, batch_id: int | None = None) -> set[str]:
        """Return the partitions written by a batch, or all partitions if ``batch_id`` is None."""
        if batch_id is None:
            return {
                name.removeprefix("part=")
                for name in folders.list_entry_names(self._spark, self._path)
            }
        return {
            part
            for part, _ in folders.list_partition_values(
                self._spark, self._path, part="*", batch=batch_id
            )
        }

    def batch_ids(self, part: str) -> list[int]:
        """Return the IDs of the batches that wrote to a partition."""
        return [
            int(batch)
            for _, batch in folders.list_partition_values(
                self._spark, self._path, part=part, batch="*"
            )
        ]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) with their ``batch`` column, skipping file listing for the rest."""
        return self._read(
            f"part={part}"
            for part in (self.parts() if parts is None else self.parts() & set(parts))
        )

    def read_batches(self, batches: Iterable[tuple[str, int]]) -> DataFrame:
        """Read the rows for the given (partition, batch ID) pairs."""
        return self._read(f"part={part}/batch={batch_id}" for part, batch_id in batches)

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by a batch."""
        return self.read_batches((part, batch_id) for part in self.parts(batch_id))

    def _read(self, names: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, part string, batch long"
        ).option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/{name}" for name in names)).drop("part")


class UpsertTable:
    """A table with one row per key, stored as a per-batch changelog with periodic snapshots of each partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: str = SINGLE_PARTITION,
    ):
        self.key = list(key)
        self._changes, self._snapshots = (
            AppendTable(
                spark, f"{path}/{name}", f"{schema}, deleted boolean", key, part
            )
            for name in ("changes", "snapshots")
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows, deleting those whose ``deleted`` column is true. Call only once per batch."""
        self._changes.write(rows, batch_id)
        changed_parts = self._changes.parts(batch_id)
        if to_snapshot := [
            part
            for part in changed_parts
            if len(self._history(part, batch_id)[1]) >= BATCHES_PER_SNAPSHOT
        ]:
            self._snapshots.write(self.read(batch_id, to_snapshot), batch_id)

    def replace(
        self, parts: Iterable[str] | None, scope: Scope, rows: DataFrame, batch_id: int
    ) -> None:
        """Replace the rows in ``scope``, which must lie within ``parts``, with ``rows``. Only the diff is written."""
        existing = self.read(batch_id - 1, parts, scope)
        values = f"struct({', '.join(name for name in existing.columns if name not in self.key)})"
        old = existing.selectExpr(*self.key, f"{values} AS old")
        new = rows.selectExpr(*self.key, f"{values} AS new")
        changes = old.join(new, self.key, "full").where("NOT old <=> new")
        self.upsert(
            changes.selectExpr(*self.key, "new.*", "new IS NULL AS deleted"), batch_id
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Read the changelog rows written by a batch."""
        return self._changes.written_by(batch_id)

    def _history(
        self, part: str, as_of: float
    ) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """Return a partition's latest committed snapshot, if any, and the changelog batches after it.

        A snapshot is considered committed only once a later change exists.
        """
        change_ids = [
            batch_id for batch_id in self._changes.batch_ids(part) if batch_id <= as_of
        ]
        last_id = max(change_ids, default=-1)
        snapshot_id = max(
            (
                batch_id
                for batch_id in self._snapshots.batch_ids(part)
                if batch_id < last_id
            ),
            default=-1,
        )
        return [(part, snapshot_id)] * (snapshot_id >= 0), [
            (part, batch_id) for batch_id in change_ids if batch_id > snapshot_id
        ]

    def read(
        self,
        as_of: float = float("inf"),
        parts: Iterable[str] | None = None,
        scope: Scope = lambda rows: rows,
    ) -> DataFrame:
        """Read the given partitions (default: all) as of a batch ID, inclusive (default: the latest)."""
        histories = [
            self._history(part, as_of)
            for part in (self._changes.parts() if parts is None else parts)
        ]
        snapshots = self._snapshots.read_batches(
            batch for snapshot, _ in histories for batch in snapshot
        )
        changes = self._changes.read_batches(
            batch for _, changelog in histories for batch in changelog
        )
        rows = latest(scope(snapshots.union(changes)), self.key, "batch")
        return rows.where("deleted IS NOT TRUE").drop("deleted", "batch")
