"""Binary files that tasks write to and read from the cluster's shared storage.

Spark has writers for tables but none for files of one's own format. Tasks therefore write such files through
Arrow's file systems (local and network mounts, HDFS, S3, GCS). A file's name is unique to the task attempt, and only
names that a successful task returned are ever read, so a lost executor or a repeated task leaves an orphan file at
worst, never a wrong or doubled result.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as ``file:/shared/x``, ``hdfs://host/x`` or ``/shared/x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def attempt_name(partition: int, suffix: str) -> str:
    return f"part-{partition:06d}-{uuid.uuid4().hex}{suffix}"


def create(folder: str, name: str):
    """Open a new file for writing; returns (its URI, the stream)."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_for_reading(uri: str):
    """Random-access stream of a file."""
    system, path = locate(uri)
    return system.open_input_file(path)
