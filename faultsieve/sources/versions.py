"""Versioned outputs with atomic commits.

Each attempt writes to its own directory and adds a commit marker as the last step. Readers see only committed versions,
so a job can be interrupted at any point and rerun. Directories are never renamed, overwritten or deleted, and the same
guarantees hold on object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultsieve.sources.storage import HadoopFileSystem, escape_glob

COMMIT_MARKER = "_COMMITTED"
VERSION_GLOB = f"v{'[0-9]' * 8}-*"


@dataclass(frozen=True)
class Version:
    """The output directory of one write attempt. ``notes`` is metadata stored as JSON in the commit marker."""

    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedDirectory:
    """The committed versions of one output."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._files = HadoopFileSystem(spark)
        self.root = root

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        dirs = [
            marker.rpartition("/")[0]
            for marker in self._files.glob(self.root, f"{VERSION_GLOB}/{COMMIT_MARKER}")
        ]
        paths = {int(path.rpartition("/v")[2].partition("-")[0]): path for path in dirs}
        if (number := max(paths, default=None)) is None:
            return None
        return Version(
            number,
            paths[number],
            json.loads(self._files.read_bytes(f"{paths[number]}/{COMMIT_MARKER}")),
        )

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = latest.number + 1 if (latest := self.latest()) else 0
        version = Version(number, f"{self.root}/v{number:08d}-{uuid.uuid4().hex[:12]}")
        yield version
        self._files.write_text(
            f"{version.path}/{COMMIT_MARKER}", json.dumps(version.notes)
        )


class VersionedTable:
    """A Parquet table where each write creates a new version."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._versions = VersionedDirectory(spark, root)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest = self._versions.latest()
        return self._spark.read.schema(self._schema).parquet(
            *([escape_glob(latest.path)] if latest else [])
        )

    def replace(self, df: DataFrame) -> None:
        with self._versions.publish() as version:
            df.write.parquet(version.path)
