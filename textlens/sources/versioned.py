"""A versioned Parquet table with atomic, idempotent commits.

Plain Parquet cannot be updated in place: a job that fails midway leaves a mix of old and new
files. Instead, each commit writes the affected partitions to a new folder, followed by a small
manifest that maps partitions to folders and lists the applied changes. Readers use the latest
manifest, so they never see a partial commit. Concurrent writers are not supported.

Upserts also record per-partition row counts in the manifest, so the next job can size its tasks
without scanning the table first.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat_ws,
    floor,
    lit,
    pmod,
    size,
    when,
)
from pyspark.sql.types import StructType

from textlens.filesystem import Location, ManagedFolder, partition_name
from textlens.operators.joins import measured, get_table_size
from textlens.operators.partitioning import repartition_balanced
from textlens.scratch import is_materialized, materialize, scratch_scope
from textlens.sources.stored import empty_table

# Files submitted around the same time have nearby IDs, so they share a table partition.
_FILES_PER_RANGE = 1_000_000
_MAX_PARTS = 64

# Row counts for up to this many partitions are collected on write; more require a separate pass.
_MAX_TALLIED_PARTS = 10_000

# Data folders written by this process, keyed by table, so a restarted service cleans them up too.
_own_folders: defaultdict[str, list[ManagedFolder]] = defaultdict(list)


def file_range() -> Column:
    """Return the partition expression for tables partitioned by ``file_id`` range."""
    return pmod(floor(col("file_id") / _FILES_PER_RANGE), lit(_MAX_PARTS))


class Part(NamedTuple):
    """A partition's value and row count."""

    label: str
    rows: int


class _PartRowCounter:
    """Collects per-partition row counts while ``rows`` is written."""

    def __init__(self, rows: DataFrame, partition_col: Column):
        # Observations do not support grouping, but approx_top_k is exact if it tracks every value.
        max_tracked = lit(_MAX_TALLIED_PARTS)
        top_k = call_function("approx_top_k", partition_col, max_tracked, max_tracked)
        exact_counts = when(size(collect_set(partition_col)) <= max_tracked, top_k)
        self._observation = Observation()
        self.rows = rows.observe(self._observation, exact_counts.alias("counts"))

    def parts(self) -> dict[str, Part]:
        """Return all partitions by name, or an empty dict if exact counts are unavailable."""
        return _index_parts_by_name(self._observation.get.get("counts") or [])


def _index_parts_by_name(counts: Iterable[tuple[str, int]]) -> dict[str, Part]:
    return {
        partition_name("part", label): Part(label, count) for label, count in counts
    }


class VersionedTable:
    """A table split by ``part_by`` into a bounded number of partitions, each rewritten as a unit.

    ``remember`` limits how many change names are retained for idempotency checks. A streaming
    query needs only one, since it can only replay its latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part_by: Sequence[Column | str],
        remember: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._remember = remember
        self._part = concat_ws("-", *part_by) if part_by else lit("all")
        self._version = 0
        self._tallied: WeakKeyDictionary[DataFrame, dict[str, Part]] = (
            WeakKeyDictionary()
        )
        self._own_folders = _own_folders[Location(spark, path).qualified()]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        paths = [
            f"{self._path}/{folder}/{part}"
            for part, folder in self._manifest()["parts"].items()
            if parts is None or part in parts
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def parts(self) -> set[str]:
        return set(self._manifest()["parts"])

    def is_new(self) -> bool:
        return not self._manifest()["changes"]

    def has_applied(self, change_name: str) -> bool:
        return change_name in self._manifest()["changes"]

    def parts_of(self, rows: DataFrame) -> dict[str, Part]:
        """Return the per-partition row counts of ``rows``, keyed by partition name."""
        return self._tallied.get(rows) or _index_parts_by_name(
            rows.groupBy(self._part).count().collect()
        )

    def row_counts(self, parts: Collection[str]) -> dict[str, int]:
        """Return row counts for ``parts``, scanning only those with no count in the manifest."""
        manifest = self._manifest()
        counts = manifest.get("rows", {})
        if missing := (manifest["parts"].keys() - counts.keys()).intersection(parts):
            counts |= {
                name: part.rows
                for name, part in self.parts_of(self.read(missing)).items()
            }
        return {name: counts.get(name, 0) for name in parts}

    def replace(
        self, rows: DataFrame, change_name: str, parts: Collection[str] | None = None
    ) -> None:
        """Overwrite the partitions in ``rows`` and drop the rest of ``parts`` (default: all)."""
        if not self.has_applied(change_name):
            self._commit(
                self._with_part(rows).hint("rebalance", "part"), change_name, parts
            )

    @scratch_scope()
    def upsert(
        self,
        rows: DataFrame,
        change_name: str,
        key: Sequence[str],
        merge_exprs: Sequence[Column],
    ) -> set[str]:
        """Upsert ``rows``, which must be unique by key, and return the affected partitions.

        ``merge_exprs`` has one aggregate per non-key column to combine the existing and new rows.
        """
        applied_changes = self._manifest()["changes"]
        if change_name in applied_changes:
            return set(applied_changes[change_name])
        rows = self._staged(rows)
        parts = self.parts_of(rows)
        existing_counts = self.row_counts(parts)
        sizes = {
            part.label: part.rows + existing_counts[name]
            for name, part in parts.items()
        }
        combined = self._with_part(self.read(parts).unionByName(rows))
        # One shuffle co-locates equal keys, clusters rows by partition and splits large partitions.
        merged = (
            repartition_balanced(combined, "part", key, sizes)
            .groupBy("_task", "part", *key)
            .agg(*merge_exprs)
        )
        row_counter = _PartRowCounter(merged.select(combined.columns), col("part"))
        self._commit(row_counter.rows, change_name, parts, row_counter)
        return set(parts)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders for a retention job to delete while the table is idle."""
        referenced = set(self._manifest()["parts"].values())
        names = Location(self._spark, self._path).children()
        return [f"{self._path}/{name}" for name in names if name not in referenced]

    def _staged(self, rows: DataFrame) -> DataFrame:
        """Materialize new rows and cache their partition counts so ``parts_of`` avoids a rescan."""
        if is_materialized(rows):
            return rows
        row_counter = _PartRowCounter(rows, self._part)
        materialized = materialize(row_counter.rows)
        self._tallied[materialized] = row_counter.parts()
        return materialized

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self._schema)).withColumn("part", self._part)

    def _manifest(self) -> dict:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        step = 1
        while step:
            if self._manifest_file(self._version + step).exists():
                self._version += step
                step *= 2
            else:
                step //= 2
        if not self._version:
            return {"parts": {}, "changes": {}}
        return self._manifest_file(self._version).read_json()

    def _manifest_file(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/_versions/{version}.json")

    def _commit(
        self,
        rows: DataFrame,
        change_name: str,
        replaced_parts: Collection[str] | None,
        row_counter: _PartRowCounter | None = None,
    ) -> None:
        prev_manifest = self._manifest()
        folder = ManagedFolder(self._spark, self._path, "data")
        self._own_folders.append(folder)
        rows.write.partitionBy("part").parquet(folder.path)

        replaced_parts = set(
            prev_manifest["parts"] if replaced_parts is None else replaced_parts
        )
        parts = {
            part: name
            for part, name in prev_manifest["parts"].items()
            if part not in replaced_parts
        }
        parts |= dict.fromkeys(folder.children(), folder.name)
        unchanged_parts = {part for part, name in parts.items() if name != folder.name}
        counts = {
            part: n
            for part, n in prev_manifest.get("rows", {}).items()
            if part in unchanged_parts
        }
        if row_counter:
            counts |= {name: part.rows for name, part in row_counter.parts().items()}
        changes = [
            *prev_manifest["changes"].items(),
            (change_name, sorted(replaced_parts)),
        ]
        if self._remember:
            changes = changes[-self._remember :]
        manifest = {"parts": parts, "rows": counts, "changes": dict(changes)}
        self._manifest_file(self._version + 1).create_json(manifest)
        # Retain the previous version, which may still have active readers.
        self._remove_own_folders(
            keep={*parts.values(), *prev_manifest["parts"].values()}
        )

    def _remove_own_folders(self, keep: set[str]) -> None:
        for folder in self._own_folders:
            if folder.name not in keep:
                folder.remove()
        self._own_folders[:] = [
            folder for folder in self._own_folders if folder.name in keep
        ]


class TieredTable:
    """An append-only table whose amortized write cost scales with new rows, not table size.

    Uses size-tiered compaction: new rows form their own partition, or are merged with an existing
    one of similar size. A row is only rewritten when its partition roughly doubles, and the number
    of partitions never exceeds the bit length of the row count. ``combine`` may reduce rows across
    partitions, e.g. to the latest record per key; it is applied on compaction and on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._table = VersionedTable(
            spark, path, f"{schema}, tier int", ["tier"], remember=1
        )
        self._schema = StructType.fromDDL(schema)
        self._combine = combine

    @scratch_scope()
    def add(self, rows: DataFrame, change_name: str) -> None:
        """Append ``rows``, unless ``change_name`` matches the latest commit."""
        if self._table.has_applied(change_name):
            return
        rows = measured(self._combine(rows.to(self._schema)))
        row_count = get_table_size(rows).rows
        existing_parts = self._table.parts()
        compacted_parts = set()
        while (
            part := partition_name("part", row_count.bit_length())
        ) in existing_parts - compacted_parts:
            compacted_parts.add(part)
            row_count += self._table.read([part]).count()
        if compacted_parts:
            rows = self._combine(
                rows.unionByName(self._table.read(compacted_parts).drop("tier"))
            )
        self._table.replace(
            rows.withColumn("tier", lit(row_count.bit_length())),
            change_name,
            compacted_parts,
        )

    def read(self) -> DataFrame:
        return self._combine(self._table.read().drop("tier"))
