"""Binary files that tasks write to and read from the cluster's shared folder.

Paths may name any file system that Arrow knows (local or mounted folders, HDFS,
object stores).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path if re.match(r"\w+:", path) else f"file://{path}"))


def create(path: str) -> pa.NativeFile:
    """Open a new file to write, with the folders above it."""
    store, name = _place(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def read(path: str) -> pa.NativeFile:
    """Open a file to read anywhere in it."""
    store, name = _place(path)
    return store.open_input_file(name)
