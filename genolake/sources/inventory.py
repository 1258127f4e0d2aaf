"""The listing of files held in the local collection."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genolake import storage
from genolake.sources.catalog import check_columns

_ENTRIES = pa.schema(
    [
        ("rel_path", pa.string()),
        ("file_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
        ("is_folder", pa.bool_()),
    ]
)
_ENTRY_COLUMNS = (
    "rel_path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, is_folder boolean"
)


def held_from_table(listing: DataFrame) -> DataFrame:
    """``(path, file_name, size_bytes, modified_at)`` rows of an existing listing table."""
    check_columns(listing, ("path", "file_name", "size_bytes"), "held file listing")
    cols = ["path", "file_name", "size_bytes"]
    if "modified_at" in listing.columns:
        cols.append("modified_at")
    return listing.select(*cols)


def _list_folders(root: str, batch_rows: int = 65536):
    """Executor side: the direct entries of each folder of the batch, named below ``root``."""
    fs, base = storage.resolve(root)

    def listed(batches):
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                entries = fs.get_file_info(
                    pafs.FileSelector(storage.join(base, folder) if folder else base, allow_not_found=True)
                )
                for at in range(0, len(entries), batch_rows):
                    some = entries[at:at + batch_rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([f"{folder}/{e.base_name}" if folder else e.base_name for e in some], pa.string()),
                            pa.array([e.base_name for e in some], pa.string()),
                            pa.array([e.size for e in some], pa.int64()),
                            pa.array([None if e.mtime_ns is None else e.mtime_ns // 1000 for e in some], pa.timestamp("us")),
                            pa.array([e.type == pafs.FileType.Directory for e in some], pa.bool_()),
                        ],
                        schema=_ENTRIES,
                    )

    return listed


def walk_collection(spark: SparkSession, root: str, parallelism: int | None = None) -> DataFrame:
    """``(rel_path, file_name, size_bytes, modified_at)`` of every file below ``root``.

    The tree is walked level by level: all folders of one depth are listed by executor
    tasks, and the folders found there make the next level.  A species folder with many
    subfolders is thus shared among tasks, and no listing passes through the driver.
    """
    tasks = parallelism or spark.sparkContext.defaultParallelism
    level, files = spark.createDataFrame([("",)], "folder string"), None
    while files is None or not level.isEmpty():
        found = level.repartition(tasks).mapInArrow(_list_folders(root), _ENTRY_COLUMNS).checkpoint(eager=True)
        here = found.where("not is_folder").drop("is_folder")
        files = here if files is None else files.unionByName(here)
        level = found.where("is_folder").select(F.col("rel_path").alias("folder"))
    return files


def list_collection(
    spark: SparkSession, root: str, parallelism: int | None = None, shown_root: str | None = None
) -> DataFrame:
    """Every file below ``root``, at any depth, empty files and dot-folders included.

    Paths start with ``shown_root``, by default ``root`` itself, for a collection that is
    mounted elsewhere than its listing says.  Unlike the ``binaryFile`` source this keeps
    empty files, does not skip folders whose names start with ``_`` or ``.``, takes names
    as they are and never reads file contents.
    """
    prefix = (root if shown_root is None else shown_root).rstrip("/") + "/"
    return walk_collection(spark, root, parallelism).select(
        F.concat(F.lit(prefix), "rel_path").alias("path"), "file_name", "size_bytes", "modified_at"
    )
