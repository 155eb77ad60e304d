"""Publish multiple Parquet tables atomically.

Parquet has no transactions, so a store relies on this directory layout::

    <root>/<table>/<write id>/[part=<name>/]   plain, immutable Parquet files
    <root>/_versions/0000000/007.json          manifest of each table's directories in version 7

A job stages new directories, validates them and then commits one small manifest. Readers open the
latest version, so they never see staged data or partial updates, and a failed job needs no
cleanup. A store supports one writer at a time. The library never deletes anything from it.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.errors import PublishConflictError, SourceError
from tripmart.functions import ColumnOrName, as_column
from tripmart.session import create_local_df
from tripmart.storage.filesystem import SharedPath
from tripmart.storage.scratch import create_scratch_folder

SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_.-]{0,99}\z"


def partition_name(value: ColumnOrName) -> Column:
    """Return a value's partition name: its string form, or a hash if that is not path-safe."""
    text = as_column(value).cast("string")
    digest = F.concat(F.lit("~"), F.coalesce(F.sha2(text, 256), F.lit("null")))
    return F.when(text.rlike(SAFE_NAME_PATTERN), text).otherwise(digest)


@dataclass(frozen=True)
class Table:
    """A stored table made up of named, individually replaceable partitions, one directory each."""

    store: "Store"
    schema: StructType
    parts: Mapping[str, str]

    def read(self) -> DataFrame:
        """Read all partitions into a DataFrame."""
        spark = self.store.spark
        if not self.parts:
            return create_local_df(spark, [], self.schema)
        paths = [f"{self.store.root}/{directory}" for directory in self.parts.values()]
        return spark.read.schema(self.schema).parquet(*paths)

    def only(self, names: Iterable[str]) -> "Table":
        """Return a copy with only the named partitions, ignoring any that do not exist."""
        return replace(
            self, parts={name: self.parts[name] for name in names if name in self.parts}
        )

    def without(self, names: Iterable[str]) -> "Table":
        """Return a copy without the named partitions."""
        return self.only(sorted(self.parts.keys() - set(names)))

    def shared_parts(self, other: "Table") -> list[str]:
        """List partitions that have the same directory, and thus the same rows, in both tables."""
        if other.store.root != self.store.root:
            return []
        return [
            name for name, path in self.parts.items() if other.parts.get(name) == path
        ]

    def updated(self, updates: "Table") -> "Table":
        """Return a copy with the partitions of ``updates`` added, replacing any of the same name."""
        if updates.schema.simpleString() != self.schema.simpleString():
            raise PublishConflictError(
                f"cannot add {updates.schema.simpleString()} to {self.schema.simpleString()}"
            )
        return replace(self, parts={**self.parts, **updates.parts})


@dataclass(frozen=True)
class Version:
    """A snapshot of a store. ``notes`` holds job metadata for resuming or auditing a run."""

    store: "Store"
    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        if name not in self.tables:
            raise SourceError(f"no table {name} is published in {self.store.root}")
        return self.tables[name].read()

    def create_views(self) -> None:
        """Register every table as a temporary view under its name, for use in ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def table_or_empty(self, name: str, schema: StructType) -> Table:
        """Return the published table, or an empty one for the initial load."""
        return self.tables.get(name) or Table(self.store, schema, {})

    def publish(
        self,
        tables: Mapping[str, Table],
        notes: Mapping[str, Any] | None = None,
        *,
        replace_all: bool = False,
    ) -> "Version":
        """Commit staged tables as the next version.

        Existing tables and notes that are not passed carry over, unless ``replace_all`` is set.
        """
        base = Version(self.store) if replace_all else self
        next_version = Version(
            self.store,
            self.number + 1,
            {**base.tables, **tables},
            {**base.notes, **(notes or {})},
        )
        self.store.record(next_version)
        return next_version


class Store:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = SharedPath(spark, f"{self.root}/_versions")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def stage(
        self, name: str, df: DataFrame, partition_by: ColumnOrName | None = None
    ) -> Table:
        """Write ``df`` without publishing it, as one partition or one per ``partition_by`` value."""
        write_dir = f"{name}/{uuid4().hex}"
        path = f"{self.root}/{write_dir}"
        if partition_by is None:
            df.write.parquet(path)
            return Table(self, df.schema, {"all": write_dir})
        df.withColumn("part", partition_name(partition_by)).write.partitionBy(
            "part"
        ).parquet(path)
        partitions = {
            entry.removeprefix("part="): f"{write_dir}/{entry}"
            for entry in SharedPath(self.spark, path).names()
            if entry.startswith("part=")
        }
        return Table(self, df.schema, partitions)

    def latest(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        for prefix in reversed(
            [name for name in self._versions.names() if name.isdigit()]
        ):
            if filenames := (self._versions / prefix).names():
                return self.version(int(prefix + filenames[-1].removesuffix(".json")))
        return Version(self)

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        manifest = json.loads(self._version_file(number).read_text())
        tables = {
            name: Table(self, StructType.fromJson(table["schema"]), table["parts"])
            for name, table in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["notes"])

    def record(self, version: Version) -> None:
        """Commit a version's manifest with an atomic rename, never overwriting an existing one."""
        tables = {
            name: {"schema": table.schema.jsonValue(), "parts": table.parts}
            for name, table in version.tables.items()
        }
        temp_file = self._versions / f"{uuid4().hex}.draft"
        temp_file.create_text(
            json.dumps({"tables": tables, "notes": version.notes}, indent=1)
        )
        try:
            temp_file.rename(self._version_file(version.number))
        except FileExistsError as error:
            raise PublishConflictError(
                f"another job has published to {self.root} meanwhile"
            ) from error

    def unused_folders(self) -> list[str]:
        """List directories unreferenced by the latest version, for a retention policy to expire."""
        tables = self.latest().tables
        used_dirs = {path for table in tables.values() for path in table.parts.values()}
        partitioned_dirs = {
            path.partition("/part=")[0] for path in used_dirs
        } - used_dirs
        root = SharedPath(self.spark, self.root)
        write_dirs = {
            f"{name}/{entry}" for name in tables for entry in (root / name).names()
        }
        partitions = {
            f"{write_dir}/{entry}"
            for write_dir in partitioned_dirs
            for entry in (root / write_dir).names()
            if entry.startswith("part=")
        }
        return [
            f"{self.root}/{path}"
            for path in sorted((write_dirs - partitioned_dirs | partitions) - used_dirs)
        ]

    def _version_file(self, number: int) -> SharedPath:
        """Return the manifest path. Grouping by 1,000 keeps listings short for long-lived streams."""
        prefix, suffix = divmod(number, 1_000)
        return self._versions / f"{prefix:07d}/{suffix:03d}.json"
