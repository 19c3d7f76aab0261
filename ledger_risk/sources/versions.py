"""Versioned storage for incrementally updated tables.

Each version has its own directory, such as ``v00000003-1f0c9a2e``. A version is committed once its
``_COMPLETE`` marker exists, so partially written batches are never visible to readers. Nothing is
renamed or deleted. Concurrent writers to a location are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledger_risk.sources import filesystem
from ledger_risk.sources.outputs import COMPLETE_MARKER

_VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """The number and directory of a committed version."""

    number: int
    folder: str


@dataclass(frozen=True)
class VersionStore:
    """An append-only store of numbered versions at one location."""

    spark: SparkSession
    location: str

    def __iter__(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for name in filesystem.iter_dirs_containing(
            self.spark, self.location, COMPLETE_MARKER
        ):
            if match := _VERSION_NAME.fullmatch(name):
                yield Version(int(match[1]), f"{self.location}/{name}")

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(iter(self), None)

    def current_folder(self) -> str:
        """Return the latest committed version's directory, or raise if there is none."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"Nothing complete is stored at {self.location}")
        return current.folder

    @contextmanager
    def publish(self, version_number: int | None = None) -> Iterator[str]:
        """Yield a new version directory and commit it only if the block succeeds."""
        if version_number is None:
            current = self.current()
            version_number = current.number + 1 if current else 0
        version_dir = f"{self.location}/v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        yield version_dir
        filesystem.create_text_file(self.spark, f"{version_dir}/{COMPLETE_MARKER}", "")
