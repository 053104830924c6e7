"""Folders of files that Python workers open themselves."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs as pafs

# Hadoop's names for object stores that PyArrow opens under another one.
SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs"}


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and the folder's path on it; raises ``pyarrow.ArrowInvalid`` for unknown schemes."""
    scheme, colon, path = uri.rstrip("/").partition(":")
    if not colon or scheme == "file":
        return pafs.LocalFileSystem(), "/" + (path if colon else scheme).lstrip("/")
    return pafs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{quote(path)}")
