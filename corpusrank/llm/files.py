"""Files on the store that all executors share, opened from within tasks."""

from __future__ import annotations

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and its path there; a bare path is on a mounted shared folder."""
    return fs.FileSystem.from_uri(uri)
