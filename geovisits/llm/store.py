"""Files that tasks write to and read from shared storage.

A task that is tried again, or runs twice, writes files of its own each
time: names are never reused, and only the files that a finished task
reports are used later.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI (``hdfs://``, ``s3://``, ``file:``) or local path."""
    if folder.startswith("file:"):
        folder = re.sub("^file:/*", "file:///", folder)
    elif "://" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)


def write_file(folder: str, suffix: str, data: bytes | memoryview) -> str:
    """Write a new file and return its name."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    with files.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return name
