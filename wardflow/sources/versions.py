"""Versioned output directories that are committed by renaming.

Each write is staged in a new directory under `_history/<name>` next to the output, with the manifest written
last. Only then is it swapped with the current version. The output path therefore holds exactly one complete
version, and partial writes are never visible.
"""

import json
import re
from collections.abc import Callable, Mapping
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from wardflow.sources.files import HadoopPath

_VERSION = re.compile(r"v[0-9]+-[0-9a-f]+")

# Directories created by this process. Only these are ever deleted.
_made_here: set[str] = set()


class MissingOutputError(FileNotFoundError):
    """Raised when a table or model required by a step has not been built."""


def generate_version_name(version: int) -> str:
    """Generate a unique directory name for a version."""
    return f"v{version:06d}-{uuid4().hex[:12]}"


class VersionedFolder:
    """A versioned directory for one table or model. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @cached_property
    def history(self) -> str:
        """The directory that holds staged and superseded versions."""
        parent, name = HadoopPath(self.spark, self.path).qualified().rsplit("/", 1)
        return f"{parent}/_history/{name}"

    @cached_property
    def _manifest_file(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_manifest.json")

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self._manifest_file.exists()

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return self.manifest()["version"] if self.exists() else 0

    def manifest(self) -> dict:
        """Read the current manifest: the `version` number, its `name` and any metadata added by the writer."""
        if not self.exists():
            raise MissingOutputError(f"Nothing has been built at {self.path}")
        return json.loads(self._manifest_file.read_text())

    def superseded(self) -> list[str]:
        """List the paths of superseded and uncommitted versions so that their owner can delete them."""
        names = HadoopPath(self.spark, self.history).names()
        return sorted(
            f"{self.history}/{name}" for name in names if _VERSION.fullmatch(name)
        )

    def discard_own_superseded(self) -> list[str]:
        """Delete the superseded versions written by this process and return the paths of those that remain."""
        for version_dir in _made_here.intersection(self.superseded()):
            HadoopPath(self.spark, version_dir).remove()
        return self.superseded()

    def _replace(self, write_fn: Callable[[str], None], metadata: Mapping) -> None:
        if not self.exists() and HadoopPath(self.spark, self.path).names():
            raise FileExistsError(
                f"{self.path} holds files that were not saved by this library"
            )
        next_version = self.version() + 1
        version_name = generate_version_name(next_version)
        _made_here.add(f"{self.history}/{version_name}")
        write_fn(f"{self.history}/{version_name}")
        self._commit({**metadata, "version": next_version, "name": version_name})

    def _commit(self, manifest: dict) -> None:
        staging_dir = f"{self.history}/{manifest['name']}"
        current_dir = HadoopPath(self.spark, self.path)
        HadoopPath(self.spark, f"{staging_dir}/_manifest.json").create(
            json.dumps(manifest)
        )
        if current_dir.exists():
            current_dir.move_to(
                f"{self.history}/{self.manifest()['name'] if self.exists() else generate_version_name(0)}"
            )
        HadoopPath(self.spark, staging_dir).move_to(self.path)
