"""Table versioning with manifests that map each partition to its data directories.

Every write goes to a new directory, ``_writes/_write=<id>``, which is invisible to readers until a manifest,
``_versions/<number>.json``, references it. Creating the manifest is the only visible step, and nothing is renamed,
overwritten or deleted. Writes are therefore safe to interrupt, even on an object store, and running queries keep a
consistent snapshot. Commits use optimistic concurrency: when writers race for a version number, one succeeds and the
others reapply their changes on top of its version.
"""

from __future__ import annotations

import json
import posixpath
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from wardlake.storage import Folder

VERSIONS = "_versions"
WRITES = "_writes"
WRITE = "_write"
# Write directory for data that predates the first version: the table root.
HOME = ""
# Spark's directory name for a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# Maps a relative partition path, such as ``day=2026-01-05`` (empty if unpartitioned), to its write directories.
Partitions = Mapping[str, list[str]]

_commit_lock = threading.RLock()


class Version(NamedTuple):
    """A snapshot of each partition's write directories. ``notes`` holds commit metadata for this version only."""

    number: int
    partitions: Partitions
    notes: Mapping[str, object]


class ConcurrentWriteError(RuntimeError):
    """Raised when a table or its source is modified during a rewrite. Nothing is committed."""


def list_partitions(folder: Folder, prefix: str = "") -> Iterator[str]:
    """Recursively yield the partition paths under ``folder`` that contain data files."""
    entries = folder.entries(prefix)
    if any(
        entry.is_file and not entry.base_name.startswith((".", "_"))
        for entry in entries
    ):
        yield prefix
    for entry in entries:
        if "=" in entry.base_name and not entry.is_file:
            yield from list_partitions(folder, posixpath.join(prefix, entry.base_name))


def parse_partition_values(partition: str) -> tuple[str | None, ...]:
    """Parse a partition path into one string per partition column, or ``None`` for a null value."""
    encoded_values = (
        segment.partition("=")[2] for segment in partition.split("/") if segment
    )
    return tuple(
        None if value == NULL_FOLDER else unquote(value) for value in encoded_values
    )


@dataclass(frozen=True)
class VersionHistory:
    """The version history of the table in ``folder``.

    Commits are thread-safe. They are also safe across applications on a mounted file system that supports hard links.
    """

    folder: Folder

    def numbers(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self.folder.names(VERSIONS)]

    def version(self, number: int) -> Version:
        return Version(
            number, **json.loads(self.folder.read(f"{VERSIONS}/{number:012d}.json"))
        )

    def newest(self) -> Version | None:
        return self.version(numbers[-1]) if (numbers := self.numbers()) else None

    def _add(self, version: Version) -> Version:
        manifest = json.dumps(
            {"partitions": version.partitions, "notes": version.notes}
        )
        self.folder.write(
            f"{VERSIONS}/{version.number:012d}.json", manifest.encode(), exclusive=True
        )
        return version

    def start(self) -> Version:
        """Return the latest version, creating version 0 from any existing data if the table is unversioned."""
        with _commit_lock, suppress(FileExistsError):
            return self.newest() or self._add(
                Version(
                    0,
                    {partition: [HOME] for partition in list_partitions(self.folder)},
                    {},
                )
            )
        return self.newest()

    def commit(
        self,
        update_partitions: Callable[[Partitions], Partitions],
        notes: Mapping[str, object],
    ) -> Version:
        """Commit a new version by applying ``update_partitions`` to the latest one, reapplying it after a conflict."""
        with _commit_lock:
            current_version = self.start()
            while True:
                next_version = Version(
                    current_version.number + 1,
                    update_partitions(current_version.partitions),
                    notes,
                )
                with suppress(FileExistsError):
                    return self._add(next_version)
                current_version = self.version(next_version.number)

    def restore(self, number: int) -> Version:
        """Commit a new version with the contents of an earlier one. Fail if any of its directories have expired."""
        snapshot = self.version(number)
        paths = (
            posixpath.join(write_dir, partition)
            for partition, write_dirs in snapshot.partitions.items()
            for write_dir in write_dirs
        )
        if missing_paths := [path for path in paths if not self.folder.names(path)]:
            raise FileNotFoundError(
                f"Version {number} needs {self.folder.location(missing_paths[0])}, which is gone"
            )
        return self.commit(lambda _: snapshot.partitions, snapshot.notes)
