"""Small driver-side helpers for locations: workspaces, committed versions and listings.

Everything here handles names of folders, never table contents.  Locations are URIs or
local paths; ``pyarrow.fs`` resolves local disks, HDFS and object stores alike.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyarrow import fs as pafs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Folders that this process made, each under a name no one else uses.
_made: set[str] = set()


def resolve(location: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a URI or a local path (``file:/x`` included)."""
    if location.startswith("file:"):
        rest = location[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return pafs.LocalFileSystem(), rest
    if "://" in location:
        return pafs.FileSystem.from_uri(location)
    return pafs.LocalFileSystem(), location


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def exists(location: str) -> bool:
    fs, path = resolve(location)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def is_committed(location: str) -> bool:
    """A Spark write is complete once its job commit has written ``_SUCCESS``."""
    return exists(join(location, SUCCESS_MARKER))


def list_dirs(location: str) -> list[str]:
    fs, path = resolve(location)
    info = fs.get_file_info(path)
    if info.type != pafs.FileType.Directory:
        return []
    entries = fs.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(e.base_name for e in entries if e.type == pafs.FileType.Directory)


def make_dirs(location: str) -> None:
    fs, path = resolve(location)
    fs.create_dir(path, recursive=True)


def write_text(location: str, text: str) -> None:
    fs, path = resolve(location)
    with fs.open_output_stream(path, compression=None) as out:
        out.write(text.encode("utf-8"))


def read_text(location: str) -> str:
    fs, path = resolve(location)
    with fs.open_input_stream(path, compression=None) as source:
        return source.read().decode("utf-8")


def made(location: str) -> str:
    """Note that this process makes the fresh folder ``location``, and return it."""
    _made.add(location)
    return location


def remove_made(location: str) -> bool:
    """Remove a folder if it lies in one that this process made; others are left alone."""
    parts = location.split("/")
    if not any("/".join(parts[:n]) in _made for n in range(1, len(parts) + 1)) or not exists(location):
        return False
    fs, path = resolve(location)
    fs.delete_dir(path)
    return True


def new_version() -> str:
    """Sortable, unique name for a new snapshot folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def latest_committed(table_root: str) -> str | None:
    """Newest committed snapshot under a versioned table root, or None.

    Snapshots are written to fresh folders and become visible only when committed, so a
    reader sees either the previous snapshot or the new one, never a mix.
    """
    for name in reversed(list_dirs(table_root)):
        candidate = join(table_root, name)
        if is_committed(candidate):
            return candidate
    return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    location = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not location:
        location = sc.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return location


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return made(join(shared_dir(spark), "genolake", f"{purpose}-{new_version()}"))
