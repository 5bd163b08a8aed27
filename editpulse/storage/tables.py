"""Parquet tables with versioned, atomic commits, for jobs that must recover after a restart.

Plain Parquet does not support merges, so each commit is written to its own folder and becomes
visible only when marked complete: readers never see a partial commit. Each version is committed at
most once, which makes micro-batch replays idempotent.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructField, StructType

from editpulse.operators.frames import union_with_label
from editpulse.operators.joins import build_id_range_filter, join_on
from editpulse.operators.windows import latest_per_key
from editpulse.storage.location import Location, StagingFolder

# Compact a table once it would exceed this many folders, to keep reads cheap.
MAX_FOLDERS = 32

_DELETED = "_deleted"


class _CommitRange(NamedTuple):
    """A folder containing commits ``first`` through ``last``, inclusive."""

    first: int
    last: int
    folder: Location


def _list_commit_ranges(location: Location) -> list[_CommitRange]:
    folders = location.children("commits-")
    return [
        _CommitRange(*map(int, folder.name.split("-")[1:3]), folder)
        for folder in folders
    ]


def _get_active_commit_ranges(location: Location) -> list[_CommitRange]:
    """Return the minimal set of complete ranges covering all commits, oldest first."""
    ranges = []
    for candidate in sorted(
        _list_commit_ranges(location), key=lambda r: (r.first, -r.last)
    ):
        if (
            not ranges or candidate.first > ranges[-1].last
        ) and candidate.folder.is_complete():
            ranges.append(candidate)
    return ranges


class AppendTable:
    """A table containing the union of its commits. Concurrent writers are not supported.

    Files are sorted by ``sort_by`` so that filters on that column can skip most Parquet pages.
    """

    def __init__(
        self, location: Location, schema: StructType, sort_by: str | None = None
    ):
        self.location = location
        self._schema = schema
        self._sort_by = sort_by
        self._own_folders: list[StagingFolder] = []

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return max(
            (r.last for r in _get_active_commit_ranges(self.location)), default=-1
        )

    def knows_changes(self, after: int) -> bool:
        """Return whether a version exists and was not replaced or compacted with later ones."""
        return any(r.last == after for r in _get_active_commit_ranges(self.location))

    def read(self) -> DataFrame:
        return self._combine(_get_active_commit_ranges(self.location))

    def read_where(self, condition: Column) -> DataFrame:
        """Read the rows matching a condition, pushing the predicate down to every folder scan."""
        return self.read().filter(condition)

    def changes(self, after: int) -> DataFrame:
        """Return a superset of the rows added or removed after a version.

        The result is only valid if ``knows_changes(after)`` is true.
        """
        return self._scan(
            [r for r in _get_active_commit_ranges(self.location) if r.last > after]
        )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows as ``version`` (default: the next). A no-op if it is already committed."""
        self._commit(rows, version)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table's contents in a new commit."""
        self._commit(rows, version, supersede=True)

    def _commit(
        self, rows: DataFrame, version: int | None, supersede: bool = False
    ) -> None:
        ranges = _get_active_commit_ranges(self.location)
        next_version = ranges[-1].last + 1 if ranges else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        if supersede:
            self._remove_unused(ranges)
        elif len(ranges) >= MAX_FOLDERS:
            self._remove_unused(ranges)
            self._compact(ranges)
        self._write(rows, 0 if supersede else next_version, version)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = StagingFolder(self.location, f"commits-{first:08d}-{last:08d}")
        output_df = self._arrange(rows.select(*self._schema.names), is_base=first == 0)
        output_df.write.parquet(str(folder), compression="zstd")
        folder.mark_complete()
        self._own_folders.append(folder)

    def _arrange(self, rows: DataFrame, is_base: bool) -> DataFrame:
        """Apply the file layout for a write. The base folder contains the first commit."""
        return rows.sortWithinPartitions(self._sort_by) if self._sort_by else rows

    def _compact(self, ranges: list[_CommitRange]) -> None:
        """Compact folders into one, skipping the oldest while each exceeds all later ones combined.

        This bounds write amplification: a row is rewritten only as often as its folder doubles in
        size, regardless of how many commits follow.
        """
        sizes = [r.folder.size() for r in ranges]
        start = 0
        while start < len(ranges) // 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self._write(self._combine(ranges[start:]), ranges[start].first, ranges[-1].last)

    def _remove_unused(self, ranges: list[_CommitRange]) -> None:
        """Delete folders created by this writer that a previous commit has superseded."""
        active_names = {r.folder.name for r in ranges}
        for folder in self._own_folders:
            if folder.name not in active_names:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in active_names
        ]

    def _scan(self, ranges: Sequence[_CommitRange]) -> DataFrame:
        reader = self.location.spark.read.schema(self._schema)
        return reader.parquet(*(str(r.folder) for r in ranges))

    def _combine(self, ranges: Sequence[_CommitRange]) -> DataFrame:
        return self._scan(ranges)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per null-safe key. Commits contain only changed rows.

    If the first key column is an integer, each file covers a range of its values, so a batch lookup
    reads only the ranges that overlap the batch.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        sort_by: str | None = None,
    ):
        storage_schema = StructType([*schema, StructField(_DELETED, BooleanType())])
        super().__init__(location, storage_schema, sort_by)
        self.keys = list(keys)
        self._ranged = isinstance(schema[keys[0]].dataType, IntegralType)

    def read(self) -> DataFrame:
        return super().read().filter(~F.col(_DELETED)).drop(_DELETED)

    def read_where(self, condition: Column) -> DataFrame:
        ranges = _get_active_commit_ranges(self.location)
        if len(ranges) < 2:
            return super().read_where(condition)
        matched = self._numbered(ranges).filter(condition & ~F.col(_DELETED))
        deltas = self._near(self._numbered(ranges[1:]), matched)
        delta_keys = deltas.select(*self.keys, F.col("_version").alias("_rival"))
        is_stale = F.col("_rival") > F.col("_version")
        current = join_on(
            matched,
            delta_keys,
            self.keys,
            "left_anti",
            null_safe=True,
            condition=is_stale,
        )
        return current.drop("_version", _DELETED)

    def changes(self, after: int) -> DataFrame:
        return self._versions_of(super().changes(after))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        super().replace(rows.withColumn(_DELETED, F.lit(False)), version)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        *,
        delete_when: Column | None = None,
        sequence: str | None = None,
    ) -> None:
        """Upsert rows (at most one per key), deleting the keys of those matching ``delete_when``.

        With a ``sequence`` column, a row is applied only if the stored sequence is lower or null.
        Tombstones retain their sequence, so a late, older change cannot restore a deleted row.
        """
        if sequence:
            stored = self._versions_of(rows).select(
                *self.keys, F.col(sequence).alias("_stored")
            )
            is_stale = F.col("_stored") >= F.col(sequence)
            rows = join_on(
                rows, stored, self.keys, "left_anti", null_safe=True, condition=is_stale
            )
        is_deleted = F.lit(False) if delete_when is None else delete_when
        self._commit(rows.withColumn(_DELETED, is_deleted), version)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        super()._write(rows.withMetadata(_DELETED, {"keys": self.keys}), first, last)

    def _arrange(self, rows: DataFrame, is_base: bool) -> DataFrame:
        if not self._ranged:
            return super()._arrange(rows, is_base)
        if is_base:
            rows = rows.repartitionByRange(self.keys[0])
        return rows.sortWithinPartitions(self._sort_by or self.keys[0], self.keys[0])

    def _versions_of(self, rows: DataFrame) -> DataFrame:
        """Return all stored row versions, current or superseded, for the keys in ``rows``."""
        stored = self._near(self._scan(_get_active_commit_ranges(self.location)), rows)
        return join_on(stored, rows, self.keys, "left_semi", null_safe=True)

    def _near(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """Prune a scan to the ranges of the first key column that overlap ``rows``."""
        return (
            stored.filter(build_id_range_filter(rows.select(self.keys[0]))[0])
            if self._ranged
            else stored
        )

    def _numbered(self, ranges: Sequence[_CommitRange]) -> DataFrame:
        return union_with_label({r.last: self._scan([r]) for r in ranges}, "_version")

    def _combine(self, ranges: Sequence[_CommitRange]) -> DataFrame:
        """Merge commit ranges, keeping the latest row per key.

        The oldest folder is usually the largest, so it is only filtered with an anti join.
        """
        if len(ranges) < 2:
            return self._scan(ranges)
        oldest = self._scan(ranges[:1])
        deltas = self._scan(ranges[1:])
        unchanged = join_on(oldest, deltas, self.keys, "left_anti", null_safe=True)
        if len(ranges) > 2:
            versioned = self._numbered(ranges[1:])
            deltas = latest_per_key(versioned, self.keys, "_version").drop("_version")
        return unchanged.unionByName(deltas)


def read_stored_table(location: Location) -> DataFrame:
    """Read the current rows of an append or keyed table. Safe to call during a write."""
    ranges = _get_active_commit_ranges(location)
    if not ranges:
        raise FileNotFoundError(f"There is no stored table in {location}")
    schema = location.spark.read.parquet(str(ranges[-1].folder)).schema
    if _DELETED not in schema.names:
        return AppendTable(location, schema).read()
    return KeyedTable(location, schema[:-1], schema[_DELETED].metadata["keys"]).read()


def list_superseded_folders(location: Location) -> list[Location]:
    """List the folders that later commits have superseded and that new readers no longer open.

    A writer deletes only the folders it created, so those from previous runs are left behind.
    """
    complete_folders = [
        r.folder for r in _list_commit_ranges(location) if r.folder.is_complete()
    ]
    active_names = {r.folder.name for r in _get_active_commit_ranges(location)}
    return [folder for folder in complete_folders if folder.name not in active_names]
