"""Files that tasks open by themselves, on whatever file system holds them."""

from __future__ import annotations

from functools import cache

from pyarrow import fs

from pipewatch.session import local_path

#: Schemes that Spark and Arrow name differently.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss"}


@cache
def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI as Spark writes it, and the path on it."""
    local = local_path(uri)
    if local is not None:
        return fs.LocalFileSystem(), local
    scheme, rest = uri.split("://", 1)
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest}")
