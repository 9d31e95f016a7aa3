"""Executor-side access to a directory of plain files.

Names that file systems reject are truncated and tagged with a hash, and the original name is saved
in a hidden sidecar file. Writes, reads and listings all use the original name.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from foliovec.storage import hadoop

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_NAME_BYTES = 255
_KEPT_NAME_BYTES = 100
_DIGEST_PATTERN = re.compile("~([0-9a-f]{32})(?=~)")
_SIDECAR_PATTERN = re.compile(r"\.[0-9a-f]{32}\.name")


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    modified_ns: int
    is_file: bool
    size: int | None


def is_safe_relative_path(path: str) -> bool:
    """Return whether `path` is a relative path with no empty, `.` or `..` segments."""
    return all(segment not in ("", ".", "..") for segment in path.split("/"))


def stored_name(name: str) -> str:
    """Return `name` if file systems accept it, otherwise `<prefix>~<digest>~<suffix>`."""
    if len(encoded := name.encode()) <= _MAX_NAME_BYTES and "\0" not in name:
        return name
    affixes = encoded[:_KEPT_NAME_BYTES], encoded[-_KEPT_NAME_BYTES:]
    return f"~{_digest(name)}~".join(
        affix.decode(errors="ignore") for affix in affixes
    ).replace("\0", "")


def _digest(name: str) -> str:
    return sha256(name.encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Folder:
    """A directory on a shared mount, HDFS or an object store. Names are never treated as globs."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve `path` the way Spark would."""
        return cls(hadoop.qualify_path(spark, os.fspath(path)))

    @cached_property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        scheme, _, location = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + location.strip("/")
        scheme = _ARROW_SCHEMES.get(scheme, scheme)
        return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")

    @cached_property
    def _known_folders(self) -> set[str]:
        return set()

    def exists(self) -> bool:
        """Return whether the directory exists, even if it is empty."""
        filesystem, root = self._mount
        return filesystem.get_file_info(root).type == fs.FileType.Directory

    def entries(self, prefix: str = "") -> Iterator[DirectoryEntry]:
        """List the direct children of the directory, or of a `prefix` that ends in '/'."""
        for entry in self._stored_entries(prefix):
            if not _SIDECAR_PATTERN.fullmatch(entry.name):
                sidecars = (
                    self.read(f"{prefix}.{digest}.name")
                    for digest in _DIGEST_PATTERN.findall(entry.name)
                )
                candidates = (
                    sidecar.decode(errors="replace") for sidecar in sidecars if sidecar
                )
                original_names = (
                    name for name in candidates if stored_name(name) == entry.name
                )
                yield entry._replace(name=next(original_names, entry.name))

    def open(self, path: str) -> pa.NativeFile | None:
        """Open a file, or return None if the directory has no file at exactly this path."""
        filesystem, target_path = self._locate(path)
        if (
            is_safe_relative_path(path)
            and filesystem.get_file_info(target_path).is_file
        ):
            return filesystem.open_input_file(target_path)
        return None

    def read(self, path: str) -> bytes | None:
        """Return a file's bytes, or None if there is no such file."""
        if (stream := self.open(path)) is None:
            return None
        with stream:
            return stream.read()

    def write(self, path: str, content: bytes) -> None:
        """Write a file atomically, so a failed task never exposes partial content."""
        if not is_safe_relative_path(path):
            raise ValueError(f"{path!r} is not a file name inside {self.uri}")
        segments = path.split("/")
        for depth, name in enumerate(segments):
            if stored_name(name) != name:
                self._publish(
                    "/".join([*segments[:depth], f".{_digest(name)}.name"]),
                    name.encode(),
                )
        self._publish(path, content)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        filesystem, root = self._mount
        return filesystem, "/".join([root, *map(stored_name, path.split("/"))])

    def _stored_entries(self, prefix: str) -> Iterator[DirectoryEntry]:
        """Yield raw entries. Local mounts are listed lazily; Arrow can only list others eagerly."""
        filesystem, folder = self._locate(prefix)
        if filesystem.type_name != "local":
            selector = fs.FileSelector(folder.rstrip("/"), allow_not_found=True)
            for entry in filesystem.get_file_info(selector):
                yield DirectoryEntry(
                    entry.base_name, entry.mtime_ns or 0, entry.is_file, entry.size
                )
        elif os.path.isdir(folder):
            with os.scandir(folder) as listing:
                for entry in listing:
                    with suppress(FileNotFoundError):
                        status = entry.stat()
                        yield DirectoryEntry(
                            entry.name,
                            status.st_mtime_ns,
                            entry.is_file(),
                            status.st_size,
                        )

    def _publish(self, path: str, content: bytes) -> None:
        filesystem, target_path = self._locate(path)
        staging_path = target_path
        # Object store writes are atomic on close; local and HDFS writes need a rename.
        if filesystem.type_name in ("local", "hdfs"):
            parent = target_path.rpartition("/")[0]
            if parent not in self._known_folders:
                filesystem.create_dir(parent)
                self._known_folders.add(parent)
            staging_path = f"{parent}/.{uuid.uuid4().hex}.part"
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            stream.write(content)
        if staging_path != target_path:
            filesystem.move(staging_path, target_path)
