"""Numpy arrays in the shared checkpoint folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow.fs as pafs


def _place(uri: str) -> tuple[pafs.FileSystem | None, str]:
    """The file system and path of a folder URI; no file system for a mounted folder."""
    if uri.startswith("file:"):
        return None, "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return None, uri
    return pafs.FileSystem.from_uri(uri)


def write_array(folder: str, values: np.ndarray) -> str:
    """Write ``values`` under a new name in ``folder`` and return the name.

    A repeated task writes another file; only names that Spark returns are ever read.
    """
    files, path = _place(folder)
    name = f"{uuid.uuid4().hex}.{values.dtype.str[1:]}"
    if files is None:
        os.makedirs(path, exist_ok=True)
        values.tofile(f"{path}/{name}")
    else:
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/{name}") as out:
            out.write(values.tobytes())
    return name


@lru_cache(maxsize=4096)
def read_array(folder: str, name: str) -> np.ndarray:
    """Memory-map an array; from a remote store through an unnamed local copy."""
    files, path = _place(folder)
    kind = np.dtype(name.rpartition(".")[2])
    if files is None:
        if not os.path.getsize(f"{path}/{name}"):
            return np.empty(0, kind)
        return np.memmap(f"{path}/{name}", kind, "r")
    with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{path}/{name}") as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r") if copy.tell() else np.empty(0, kind)
