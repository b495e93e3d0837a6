"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import os

import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(path: str) -> pa.NativeFile:
    """A new file for writing; missing folders are made."""
    system, name = locate(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    return system.open_output_stream(name, compression=None)


def view(path: str) -> pa.NativeFile:
    """A file for reading: memory-mapped on a mounted file system, ranged reads elsewhere."""
    system, name = locate(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(name)
    return system.open_input_file(name)


def discard(path: str) -> None:
    """Remove a file that this task made and could not finish."""
    system, name = locate(path)
    if system.get_file_info(name).type == fs.FileType.File:
        system.delete_file(name)
