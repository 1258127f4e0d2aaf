"""Partitioned tables whose parts can be replaced one at a time.

A table is a folder of batches, ``batch=<name>/<column>=<value>/...``. Committed batches add
rows. To replace parts, their new rows are written as a batch that nobody reads yet, and a
log entry then says at once that this batch counts and the old folders of the parts don't.
Parts that did not change keep their files. Whatever is stopped before the entry leaves the
table as it was; whatever is stopped after it leaves folders that are not read any more.

A collection has a part for each of very many species, most of them small, so what a single
part costs decides. Tasks therefore write the files themselves, one for each part and task:
a partitioned Spark write sets permissions of every file and folder on its way from a
temporary place to the final one, which takes many times longer than a small file does.
They also note each file in a list beside the batch. ``scan_parts`` deals that list to tasks
which open the files, so nothing lists very many folders or plans a scan of each small file.
"""

from __future__ import annotations

import json
import math
import re
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genolake import storage

_LOG = "_replaced"
_REPLACING = "batch=replacing-"
_NULL = "__HIVE_DEFAULT_PARTITION__"
# Folder of a batch that lists its files: the part's value, the path below the table, bytes of rows.
_LIST, _LISTED = "_files", "part string, file string, bytes bigint"
# Bytes of rows that one task reads, as far as files are not larger.
SCAN_BYTES = 256 << 20
# Characters that a folder of a part names by their code, as Spark does.
_ESCAPED = re.compile(r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]""")
# Bytes of rows in a row group, so that a reader never holds many large genomes at once.
GROUP_BYTES = 64 << 20
# Rows sent to a writing task at once: Spark measures a batch anew for each row that it adds.
BATCH_ROWS = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Tasks that list folders. Spark's own number suits stores with a slow listing, not many small parts.
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _at_most(spark: SparkSession, setting: str, most: int):
    """Lower a numeric ``setting`` of the session to ``most`` for a while."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(most, int(before)) if int(before) > 0 else most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _log(root: str) -> dict[str, list[str]]:
    entry = storage.latest_committed(storage.join(root, _LOG))
    return {"replaced": [], "counted": []} if entry is None else json.loads(storage.read_text(storage.join(entry, "entry.json")))


def batches(root: str) -> list[str]:
    """Names of the batches that count, whole or in part."""
    counted = _log(root)["counted"]
    return [
        name for name in storage.list_dirs(root)
        if name.startswith("batch=") and (name in counted or not name.startswith(_REPLACING)) and storage.is_committed(storage.join(root, name))
    ]


def folders(root: str, whole: bool = True) -> list[str]:
    """Folders below ``root`` that hold the table. Batches of which no part was replaced are
    given as a ``whole``, unless all parts are asked for."""
    replaced = set(_log(root)["replaced"])
    touched = {name.split("/")[0] for name in replaced}
    found = []
    for batch in batches(root):
        if whole and batch not in touched:
            found.append(batch)
        else:
            parts = [f"{batch}/{part}" for part in storage.list_dirs(storage.join(root, batch)) if "=" in part]
            found += [part for part in parts if part not in replaced]
    return found


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """The rows of the table, or None if nothing was ever written."""
    if not batches(root):
        return None
    found = folders(root)
    reader = spark.read.schema(schema).option("basePath", root)
    if not found:  # every part was emptied
        return spark.createDataFrame([], reader.parquet(storage.join(root, batches(root)[0])).schema)
    with _at_most(spark, _LISTING_SETTING, 4 * spark.sparkContext.defaultParallelism):
        return reader.parquet(*[storage.join(root, name) for name in found])


def _files(spark: SparkSession, root: str) -> DataFrame | None:
    """The files that hold the table, or None if a batch has no list of them."""
    lists = [storage.join(root, batch, _LIST) for batch in batches(root)]
    if not lists or not all(map(storage.is_committed, lists)):
        return None
    files = spark.read.schema(_LISTED).parquet(*lists)
    if replaced := _log(root)["replaced"]:
        gone = spark.createDataFrame([(name,) for name in replaced], "folder string")
        files = files.join(gone, F.substring_index("file", "/", 2) == F.col("folder"), "left_anti")
    return files


def _reader(root: str, column: str, schema: StructType):
    """Task side: the rows of each listed file, in batches of about GROUP_BYTES."""
    fs, base = storage.resolve(root)
    arrow = to_arrow_schema(schema)

    def rows_of(part: str | None, stored: pq.ParquetFile, group: int) -> pa.Table:
        held = stored.read_row_group(group, [name for name in arrow.names if name != column], use_threads=False)
        n = stored.metadata.row_group(group).num_rows
        given = {column: pa.array([part] * n, pa.string())} | dict(zip(held.column_names, held.columns))
        return pa.table([given[f.name].cast(f.type) if f.name in given else pa.nulls(n, f.type) for f in arrow], schema=arrow)

    def read(batches):
        waiting: list[pa.Table] = []
        size = 0
        for batch in batches:
            for part, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with fs.open_input_file(storage.join(base, name)) as source:
                    stored = pq.ParquetFile(source)
                    for group in range(stored.num_row_groups):
                        waiting.append(rows_of(part, stored, group))
                        size += waiting[-1].nbytes
                        if size >= GROUP_BYTES:
                            yield from pa.concat_tables(waiting).combine_chunks().to_batches()
                            waiting, size = [], 0
        if waiting:
            yield from pa.concat_tables(waiting).combine_chunks().to_batches()

    return read


def scan_parts(spark: SparkSession, root: str, schema: str, column: str, only: DataFrame | None = None) -> DataFrame | None:
    """The columns of ``schema``, read for all rows of the table or for the parts whose value is
    in ``only`` (a table with ``column``); None if nothing was ever written.

    Columns that are not used later are read all the same, so ``schema`` should not name them.
    """
    files = _files(spark, root)
    if files is None:  # nothing was written, or before files were listed
        rows = read_parts(spark, root, schema)
        if rows is None or only is None:
            return rows
        wanted = only.select(F.col(column).alias("wanted")).distinct()
        return rows.join(F.broadcast(wanted), F.col(column).eqNullSafe(F.col("wanted")), "left_semi")
    if only is not None:
        wanted = only.select(F.col(column).alias("wanted")).distinct()
        files = files.join(wanted, F.col("part").eqNullSafe(F.col("wanted")), "left_semi")
    total = files.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(4 * spark.sparkContext.defaultParallelism, math.ceil(total / SCAN_BYTES))
    columns = StructType.fromDDL(schema)
    return files.select("part", "file").repartition(tasks).mapInArrow(_reader(root, column, columns), columns)


def _folder(column: str, value) -> str:
    text = "" if value is None else str(value)
    return f"{column}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', text) or _NULL}"


def _stretches(values: list):
    """(value, start, end) of each stretch of equal ``values``."""
    start = 0
    for value, same in groupby(values):
        end = start + sum(1 for _ in same)
        yield value, start, end
        start = end


def _writer(location: str, column: str):
    """Write rows that come sorted by ``column``, one file for each of its values, and list the
    files. A task that runs again replaces its files."""
    fs, base = storage.resolve(location)
    batch_name = location.rsplit("/", 1)[-1]

    def write(batches):
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        folder = out = None
        waiting: list[pa.RecordBatch] = []
        listed: list[list] = []

        def flush():
            if waiting:
                out.write_table(pa.Table.from_batches(waiting), row_group_size=sum(b.num_rows for b in waiting))
                waiting.clear()

        def finish():
            flush()
            if out is not None:
                out.close()
                fs.move(f"{folder}/.{name}", f"{folder}/{name}")

        for batch in batches:
            values, rows = batch.column(column), batch.drop_columns([column])
            for value, start, end in _stretches(values.to_pylist()):
                here = storage.join(base, _folder(column, value))
                if here != folder:
                    finish()
                    folder = here
                    fs.create_dir(folder, recursive=True)
                    out = pq.ParquetWriter(f"{folder}/.{name}", rows.schema, filesystem=fs, compression="snappy")
                    listed.append([None if value in (None, "") else str(value), f"{batch_name}/{_folder(column, value)}/{name}", 0])
                waiting.append(rows.slice(start, end - start))
                listed[-1][2] += waiting[-1].nbytes
                if sum(b.nbytes for b in waiting) >= GROUP_BYTES:
                    flush()
        finish()
        if listed:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*listed), (pa.string(), pa.string(), pa.int64()))], ["part", "file", "bytes"])

    return write


def write_batch(rows: DataFrame, root: str, name: str, column: str) -> str:
    """Write ``rows`` in parts by ``column`` as batch ``name``; returns its folder's name."""
    batch = f"batch={name}-{storage.new_version()}"
    location = storage.made(storage.join(root, batch))
    storage.make_dirs(location)
    with _at_most(rows.sparkSession, _BATCH_SETTING, BATCH_ROWS):
        written = rows.sortWithinPartitions(column).mapInArrow(_writer(location, column), _LISTED)
        written.write.parquet(storage.join(location, _LIST))
    storage.write_text(storage.join(location, storage.SUCCESS_MARKER), "")
    return batch


def replace_parts(root: str, column: str, values: list[str | None], rows: DataFrame) -> None:
    """Replace the parts of ``values`` by ``rows``, all of which belong to them.

    Old folders are removed after the new ones count, as far as this process made them;
    others are only not read any more.
    """
    old_log = _log(root)
    wanted = set(values)

    def value(folder: str) -> str | None:
        text = folder.split(f"/{column}=", 1)[1]
        return None if text == _NULL else unquote(text)

    old = [folder for folder in folders(root, whole=False) if value(folder) in wanted]
    new = write_batch(rows, root, _REPLACING.removeprefix("batch=").rstrip("-"), column)
    kept = [name for name in old_log["replaced"] if storage.exists(storage.join(root, name))]
    entry = storage.made(storage.join(root, _LOG, storage.new_version()))
    storage.make_dirs(entry)
    storage.write_text(storage.join(entry, "entry.json"), json.dumps({"replaced": kept + old, "counted": [*old_log["counted"], new]}))
    storage.write_text(storage.join(entry, storage.SUCCESS_MARKER), "")
    for name in kept + old:
        storage.remove_made(storage.join(root, name))
