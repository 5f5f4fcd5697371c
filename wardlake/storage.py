"""File-level access to shared storage, for outputs that need an exact file name and inputs read by byte range."""

from __future__ import annotations

import errno
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Error codes returned by mounted file systems that do not support hard links.
HARD_LINK_UNSUPPORTED_ERRNOS = {errno.EPERM, errno.ENOSYS, errno.ENOTSUP}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path using Spark's default file system, so Spark and Arrow resolve it to the same location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a location. Paths are treated literally and never URL-decoded."""
    scheme, separator, remainder = location.partition("://")
    if location.startswith(("/", "file:")) or not separator:
        return fs.LocalFileSystem(), location.removeprefix("file:").removeprefix("//")
    authority, _, path = remainder.partition("/")
    base_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, posixpath.join(root, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def open_content(
    location: str | None, payload: bytes | pa.Buffer | None
) -> pa.NativeFile:
    """Open the file at ``location``, or the row's inline ``payload`` if there is no location."""
    return open_file(location) if location else pa.BufferReader(payload)


def _linked(source: str, target: str) -> bool:
    try:
        os.link(source, target)
    except OSError as error:
        if error.errno not in HARD_LINK_UNSUPPORTED_ERRNOS:
            raise
        return False
    return True


def _move_if_absent(filesystem: fs.FileSystem, source: str, target: str) -> None:
    """Move a file unless the target exists, using an atomic hard link or falling back to a non-atomic check and move."""
    if isinstance(filesystem, fs.LocalFileSystem) and _linked(source, target):
        filesystem.delete_file(source)
    elif filesystem.get_file_info(target).type == fs.FileType.NotFound:
        filesystem.move(source, target)
    else:
        raise FileExistsError(target)


@dataclass(frozen=True)
class Folder:
    """A folder on shared storage whose files are addressed by relative path. Serializable for use in Spark tasks."""

    root: str

    def location(self, relative_path: str) -> str:
        segments = [segment for segment in relative_path.split("/") if segment]
        if ".." in segments:
            raise ValueError(f"{relative_path!r} leads out of its folder")
        return posixpath.join(self.root, *segments)

    def read(self, relative_path: str) -> bytes:
        with open_file(self.location(relative_path)) as source:
            return source.read()

    @contextmanager
    def create(
        self, relative_path: str, exclusive: bool = False
    ) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file.

        If ``exclusive`` is set and the target exists at rename time, leave it unchanged and raise ``FileExistsError``.
        """
        filesystem, path = resolve_filesystem(self.location(relative_path))
        parent = posixpath.dirname(path)
        filesystem.create_dir(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.unfinished"
        sink = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with sink:
                yield sink
            if exclusive:
                _move_if_absent(filesystem, temp_path, path)
            else:
                filesystem.move(temp_path, path)
        except Exception:
            filesystem.delete_file(temp_path)
            raise

    def write(
        self, relative_path: str, content: bytes, exclusive: bool = False
    ) -> None:
        with self.create(relative_path, exclusive) as sink:
            sink.write(content)

    def has(self, relative_path: str = "") -> bool:
        filesystem, path = resolve_filesystem(self.location(relative_path))
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def entries(self, relative_path: str = "") -> list[fs.FileInfo]:
        """List a subfolder's direct children, regardless of name or size. Return an empty list if it does not exist."""
        filesystem, path = resolve_filesystem(self.location(relative_path))
        selector = fs.FileSelector(path, allow_not_found=True)
        try:
            return filesystem.get_file_info(selector)
        except FileNotFoundError:
            # Retry once: Arrow raises this if a concurrent writer creates the folder during the lookup.
            return filesystem.get_file_info(selector)

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted entry names in a lake-managed folder, excluding temporary and marker files."""
        return sorted(
            entry.base_name
            for entry in self.entries(relative_path)
            if not entry.base_name.startswith((".", "_"))
        )
