"""Write files directly from tasks to shared storage, for formats that Spark has no writer for.

Each task attempt uses unique file names and returns them as rows. Spark commits the rows of one
attempt per task to a manifest, and readers open only the files it lists. A lost executor may leave
orphaned files, but readers never see missing, partially written or duplicate data.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def manifest_path(directory: str) -> str:
    """Return the path of the manifest that lists a directory's files."""
    return f"{directory.rstrip('/')}/manifest"


def new_file_name(index: int, extension: str) -> str:
    """Return a unique file name for the current task. Names sort by partition id, then index."""
    return f"part-{TaskContext.get().partitionId():08d}-{index:06d}-{uuid.uuid4().hex}.{extension}"


def create_file(directory: str, file_name: str) -> pa.NativeFile:
    """Open a new file for writing in ``directory``, a local path or a URI that Arrow supports."""
    filesystem, path = _located(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{file_name}", compression=None)


def open_file(directory: str, file_name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _located(directory)
    return filesystem.open_input_file(f"{path}/{file_name}")


def _located(directory: str) -> tuple[fs.FileSystem, str]:
    if scheme := urlsplit(directory).scheme:
        uri = _ARROW_SCHEMES.get(scheme, scheme) + directory[len(scheme) :]
        return fs.FileSystem.from_uri(uri.rstrip("/").replace(" ", "%20"))
    return fs.LocalFileSystem(), os.path.abspath(directory)
