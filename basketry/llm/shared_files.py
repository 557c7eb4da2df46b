"""Open files of the shared storage inside tasks, by URI."""

from __future__ import annotations

import re

from pyarrow import NativeFile, fs

# Hadoop's names of storages that go by another name here.
RENAMED = {"s3a": "s3", "s3n": "s3"}
KNOWN = {"file", "hdfs", "viewfs", "s3", "gs", "gcs", "abfs", "abfss"}


def storage_uri(uri: str) -> str:
    """``uri`` with the storage's name as tasks know it; raises ValueError for storages they can't open."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return uri
    scheme = RENAMED.get(scheme.lower(), scheme.lower())
    if scheme not in KNOWN:
        raise ValueError(f"tasks can't open files of {scheme}: storage; use one of {', '.join(sorted(KNOWN | RENAMED.keys()))}")
    return f"{scheme}:{rest}"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; Hadoop writes local URIs with a single slash."""
    uri = re.sub("^file:/+", "/", storage_uri(uri))
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def open_to_read(uri: str) -> NativeFile:
    """Open a file for reads at any offset."""
    files, path = _located(uri)
    return files.open_input_file(path)


def open_to_write(uri: str) -> NativeFile:
    """Create a file; its folder is created where the storage has folders."""
    files, path = _located(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    # Compression by file name is left to the caller.
    return files.open_output_stream(path, compression=None)
