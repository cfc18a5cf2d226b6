"""Keyed, merge-on-read Parquet tables that support upserts and deletes without a full rewrite.

A store is a folder of tables that are updated atomically. A commit adds one Parquet part to each
table it changes, and then publishes a small manifest that lists the parts. Readers use the latest
manifest, so an interrupted job leaves the previous version intact. Files are never overwritten,
and a writer deletes only parts that it wrote itself. Concurrent writers are not supported.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, struct
from pyspark.sql.types import StructType

from shelfscope.plans.joins import (
    LookupTable,
    get_broadcast_limit,
    estimate_total_bytes,
)
from shelfscope.plans.ranking import first_per_group
from shelfscope.sources import filesystem

MAX_PARTS = 16
RETAINED_VERSIONS = 32


def _total_key_bytes(parts: Sequence[dict]) -> int:
    return sum(part["key_bytes"] for part in parts)


class Store:
    """Versioned tables under ``path``. Writers specify each table's key columns in ``keys``."""

    def __init__(self, spark: SparkSession, path: str, **keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = keys
        self._log = filesystem.join_path(path, "manifests")
        self._own_parts: dict[str, filesystem.UniqueFolder] = {}
        self.reload()

    def reload(self) -> None:
        """Load the latest committed manifest."""
        empty_manifest = {"version": 0, "batch_id": None, "tables": {}}
        self._manifest = next(self._newest_manifests(1), empty_manifest)

    def _newest_manifests(self, count: int) -> Iterator[dict]:
        names = [
            n
            for n in filesystem.list_names(self.spark, self._log)
            if n.endswith(".json")
        ]
        for name in names[-count:]:
            yield json.loads(
                filesystem.read_text(self.spark, filesystem.join_path(self._log, name))
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def has(self, table: str) -> bool:
        """Return whether a commit has written to ``table``."""
        return table in self._manifest["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed and must not be reapplied."""
        return (
            self._manifest["batch_id"] is not None
            and batch_id <= self._manifest["batch_id"]
        )

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of a table, unaffected by later commits.

        Only the delta parts are ranked by version. The base part, which holds most of the data, is
        anti-joined against their keys, and its unchanged rows are never shuffled.
        """
        if not self.has(table):
            raise FileNotFoundError(
                f"the store at {self.path} has no table {table} yet"
            )
        return self._merged(self._manifest["tables"][table])

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator["Commit"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        pending = Commit(self)
        yield pending
        manifest = {
            "version": self.version + 1,
            "batch_id": self._manifest["batch_id"] if batch_id is None else batch_id,
            "tables": {
                name: self._compacted(name, t) for name, t in pending.tables.items()
            },
        }
        name = f"{manifest['version']:012d}.json"
        filesystem.publish_text(self.spark, self._log, name, json.dumps(manifest))
        self._manifest = manifest

    def obsolete_parts(self, kept_versions: int = RETAINED_VERSIONS) -> list[str]:
        """List the part folders, relative to the store, that no retained version references.

        These were replaced by compaction or never committed. In-progress commits are excluded.
        """
        manifests = list(self._newest_manifests(max(kept_versions, 1)))
        entries = [
            entry for manifest in manifests for entry in manifest["tables"].values()
        ]
        referenced = {part["path"] for entry in entries for part in entry["parts"]}
        return [
            f"{table}/{name}"
            for latest in manifests[-1:]
            for table in latest["tables"]
            for name in filesystem.list_names(
                self.spark, filesystem.join_path(self.path, table)
            )
            if f"{table}/{name}" not in referenced
            and name < f"{latest['version'] + 1:012d}"
        ]

    def vacuum(self, kept_versions: int = RETAINED_VERSIONS) -> None:
        """Delete the :meth:`obsolete_parts` written by this instance."""
        for path in self._own_parts.keys() & self.obsolete_parts(kept_versions):
            self._own_parts.pop(path).remove()

    def _scan(self, entry: dict, parts: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"]).add("_deleted", "boolean")
        paths = [filesystem.join_path(self.path, part["path"]) for part in parts]
        return self.spark.read.schema(schema.add("_version", "integer")).parquet(*paths)

    def _newest_changes(self, entry: dict) -> DataFrame:
        changes = self._scan(entry, entry["parts"][1:])
        return first_per_group(changes, entry["key"], [desc("_version")])

    def _merged(self, entry: dict) -> DataFrame:
        base_part, *delta_parts = entry["parts"]
        rows = self._scan(entry, [base_part])
        if delta_parts:
            # Wrap the join key in a struct to make the join null-safe.
            key = struct(*entry["key"]).alias("_key_values")
            base = rows.select("*", key)
            delta_keys = self._scan(entry, delta_parts).select(key)
            if _total_key_bytes(delta_parts) <= get_broadcast_limit(self.spark):
                unchanged = base.join(broadcast(delta_keys), "_key_values", "left_anti")
            else:
                unchanged = LookupTable(delta_keys, "_key_values", load=1).join_few(
                    base, "left_anti"
                )
            rows = unchanged.drop("_key_values").unionByName(
                self._newest_changes(entry)
            )
        return rows.filter(~col("_deleted")).drop("_deleted", "_version")

    def _write_part(self, table: str, rows: DataFrame, is_deleted: Column) -> dict:
        """Write a part and record its key size so readers can decide whether to broadcast."""
        folder = filesystem.UniqueFolder(
            self.spark, self.path, f"{table}/{self.version + 1:012d}"
        )
        observation = Observation()
        key_bytes = estimate_total_bytes(rows.select(self.keys[table]))
        versioned = rows.withColumns(
            {"_deleted": is_deleted, "_version": lit(self.version + 1)}
        )
        observed = versioned.observe(observation, key_bytes.alias("key_bytes"))
        observed.write.parquet(folder.path)
        self._own_parts[folder.name] = folder
        return {"path": folder.name, **observation.get}

    def _compacted(self, table: str, entry: dict) -> dict:
        """Compact a table with more than ``MAX_PARTS`` parts to keep reads cheap.

        The base part is rewritten only once the delta parts reach half its size.
        """
        if len(entry["parts"]) <= MAX_PARTS:
            return entry
        base_part, *delta_parts = entry["parts"]
        if 2 * _total_key_bytes(delta_parts) < _total_key_bytes([base_part]):
            merged_delta = self._write_part(
                table, self._newest_changes(entry), col("_deleted")
            )
            return {**entry, "parts": [base_part, merged_delta]}
        rows = self._merged(entry).sortWithinPartitions(*entry["key"])
        return {**entry, "parts": [self._write_part(table, rows, lit(False))]}


class Commit:
    """The staged writes of an open commit. Each table may be written at most once."""

    def __init__(self, store: Store):
        self._store = store
        self.tables = dict(store._manifest["tables"])

    def upsert(
        self, table: str, rows: DataFrame, delete_where: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows`` (one per key), deleting the keys of rows that match ``delete_where``.

        A table's first write sets its schema; columns added later are not visible to readers.
        Returns a scan of ``rows`` as written, including tombstones.
        """
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        part = self._store._write_part(table, rows, is_deleted)
        new_entry = {
            "schema": rows.schema.jsonValue(),
            "key": list(self._store.keys[table]),
            "parts": [],
        }
        entry = self.tables.get(table, new_entry)
        self.tables[table] = {**entry, "parts": [*entry["parts"], part]}
        part_path = filesystem.join_path(self._store.path, part["path"])
        return self._store.spark.read.schema(rows.schema).parquet(part_path)

    def read(self, table: str) -> DataFrame:
        """Read a table, including the writes staged in this commit."""
        return self._store._merged(self.tables[table])
