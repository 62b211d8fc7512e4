"""Versioned Parquet storage with atomic multi-table commits.

A commit writes its rows to new folders and then publishes a small manifest listing the folders of every
table. Readers use the latest manifest, so a job that fails mid-commit leaves the last version intact.
Nothing is overwritten. A long-running writer can expire its own old versions; those of earlier runs are retained.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.errors import InputError
from linkloom.plans.small_tables import create_literal_table
from linkloom.sources.filesystem import FileSystem

# When a table would exceed this many folders, its appended folders are compacted into one.
MOST_FOLDERS = 64


class VersionedStore:
    """Snapshot of the store at `path`, as of when this instance was opened or last committed.

    Assumes a single writer: a commit fails if another writer has committed since the store was opened.
    If `kept_versions` is set, files written by this instance are deleted once unreferenced for that many commits.
    """

    def __init__(
        self, spark: SparkSession, path: str, kept_versions: int | None = None
    ) -> None:
        self._kept_versions = kept_versions
        self._own_in_use: set[str] = set()
        self._superseded: deque[set[str]] = deque()
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        manifest_path = self._files.last_matching(f"{self.path}/versions/*.json")
        empty_manifest = {"version": 0, "tables": {}, "notes": {}}
        self._manifest = (
            json.loads(self._files.read_text(manifest_path))
            if manifest_path
            else empty_manifest
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata recorded by commits alongside the tables, such as job progress."""
        return self._manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def read(self, name: str) -> DataFrame:
        """Read a table at the current version."""
        if name not in self:
            raise InputError(f"the store at {self.path} has no table {name!r} yet")
        table = self._manifest["tables"][name]
        return self._read(StructType.fromJson(table["schema"]), table["folders"])

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table at the current version, or return an empty DataFrame with `schema` if it does not exist."""
        return (
            self.read(name)
            if name in self
            else create_literal_table(self.spark, [], schema)
        )

    def extended(self, name: str, df: DataFrame) -> DataFrame:
        """Return the union of the table and `df`, or just `df` if the table does not exist. Nothing is written."""
        return self.read(name).unionByName(df) if name in self else df

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        drop: Collection[str] = (),
    ) -> None:
        """Atomically commit a new version that replaces, appends to or drops tables and updates `notes`."""
        version = self.version + 1
        tables = {
            name: table
            for name, table in self._manifest["tables"].items()
            if name not in drop
        }
        changes = [(name, df, []) for name, df in (replace or {}).items()]
        changes += [
            (name, df, tables.get(name, {}).get("folders", []))
            for name, df in (append or {}).items()
        ]
        for name, df, existing_folders in changes:
            if len(existing_folders) >= MOST_FOLDERS:
                df, existing_folders = (
                    self._read(df.schema, existing_folders[1:]).unionByName(df),
                    existing_folders[:1],
                )
            folder = f"{name}/{version:010d}-{uuid.uuid4().hex[:12]}"
            df.write.parquet(f"{self.path}/{folder}")
            self._own_in_use.add(folder)
            tables[name] = {
                "schema": df.schema.jsonValue(),
                "folders": [*existing_folders, folder],
            }
        manifest = {
            "version": version,
            "tables": tables,
            "notes": {**self.notes, **(notes or {})},
        }
        manifest_file = f"versions/{version:010d}.json"
        self._files.publish_text(f"{self.path}/{manifest_file}", json.dumps(manifest))
        self._manifest = manifest
        if self._kept_versions is not None:
            self._retire(
                self._own_in_use.difference(
                    *[table["folders"] for table in tables.values()]
                )
            )
            self._own_in_use.add(manifest_file)

    def _retire(self, superseded: set[str]) -> None:
        self._own_in_use -= superseded
        self._superseded.append(superseded)
        if len(self._superseded) > self._kept_versions:
            for expired_path in self._superseded.popleft():
                self._files.remove(f"{self.path}/{expired_path}")

    def _read(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )
