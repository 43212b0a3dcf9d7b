"""NumPy arrays in the shared folder, memory-mapped by the tasks that read them.

Tasks on one machine share the mapped pages, and nothing is copied through the
driver. In a store without local paths (HDFS or object storage) an array is
fetched once per task into an unnamed temporary file and mapped from there.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def save_array(uri: str, array: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated task may write it again."""
    store, path = _open(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
    store.move(part, path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The array at ``uri``; empty if nothing was saved there."""
    store, path = _open(uri)
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_stream(path, compression=None) as source, tempfile.TemporaryFile() as copy:
        while chunk := source.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, dtype, "r")
