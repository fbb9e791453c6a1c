"""Files in the shared folder, written and read by tasks."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def open_output(path: str) -> pa.NativeFile:
    system, inner = located(path)
    system.create_dir(inner.rpartition("/")[0])
    return system.open_output_stream(inner, compression=None)


def open_input(path: str) -> pa.NativeFile:
    """A file that can be read from any position."""
    system, inner = located(path)
    return system.open_input_file(inner)
