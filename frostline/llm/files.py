"""Files that tasks write and read themselves, on any file system that Arrow can open."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a plain path, ``file:``, ``hdfs:``, ``s3:`` ...) and the path on it."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)
