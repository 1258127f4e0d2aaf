"""Export of stored genomes as a folder tree of named FASTA files.

Files are written by executor tasks.  Each file is written under a hidden temporary
name in its species folder and takes its final name only when complete.  An existing
file with the same bytes is left as it is (so a retried task or a second export is
harmless); an existing file with different bytes is never overwritten and is reported
as a clash.

Local disks and HDFS refuse a path component longer than 255 bytes, and descriptive
genome names built from long organism names can exceed that.  Such a file is stored
under a shortened name (its leading characters, a digest of the whole name and the
same extension), which keeps the accession at its start and differs for different
names; the report keeps the full name and gives the stored path beside it, and is kept
in the exported tree as its index.  Tasks follow the splits of the payload store as it is
read; the genome bytes are not shuffled.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from genolake import storage

# The longest path component, in bytes, that local file systems and HDFS accept.
MAX_NAME_BYTES = 255
# Folder below the exported tree whose tables say under which path each genome is stored.
INDEX = "_index"

EXPORTED = StructType(
    [
        StructField("rel_path", StringType()),
        StructField("accession", StringType()),
        StructField("size_bytes", LongType()),
        StructField("status", StringType()),
        StructField("stored_path", StringType()),
    ]
)
_EXPORTED_ARROW = pa.schema(
    [
        ("rel_path", pa.string()),
        ("accession", pa.string()),
        ("size_bytes", pa.int64()),
        ("status", pa.string()),
        ("stored_path", pa.string()),
    ]
)


def stored_name(name: str, limit: int = MAX_NAME_BYTES) -> str:
    """``name`` when its UTF-8 form fits ``limit`` bytes; otherwise its leading
    characters, ``~``, 16 hex digits of the SHA-256 of the whole name and the same
    extension, together within the limit."""
    raw = name.encode("utf-8")
    if len(raw) <= limit:
        return name
    stem, dot, ext = name.rpartition(".")
    if not dot or "/" in ext:
        stem, ext = name, ""
    tail = "~" + hashlib.sha256(raw).hexdigest()[:16] + ("." + ext if ext else "")
    room = max(0, limit - len(tail.encode("utf-8")))
    head = stem.encode("utf-8")[:room].decode("utf-8", "ignore")
    return head + tail


def _writer(root: str):
    fs, base = storage.resolve(root)

    def same_bytes(path: str, data: bytes) -> bool:
        info = fs.get_file_info(path)
        if info.size != len(data):
            return False
        with fs.open_input_stream(path, compression=None) as src:
            return src.read() == data

    def write(batches):
        for batch in batches:
            out = {n: [] for n in _EXPORTED_ARROW.names}
            for species, acc, name, data in zip(
                batch.column("scientific_name").to_pylist(),
                batch.column("accession").to_pylist(),
                batch.column("file_name").to_pylist(),
                batch.column("fasta").to_pylist(),
            ):
                rel = f"{species}/{name}"
                stored = f"{stored_name(species)}/{stored_name(name)}"
                folder = storage.join(base, stored_name(species))
                final = storage.join(base, stored)
                fs.create_dir(folder, recursive=True)
                if fs.get_file_info(final).type == pafs.FileType.File:
                    status = "unchanged" if same_bytes(final, data) else "clash"
                else:
                    temp = storage.join(folder, f".{uuid.uuid4().hex}.part")
                    with fs.open_output_stream(temp, compression=None) as dst:
                        dst.write(data)
                    fs.move(temp, final)
                    status = "written"
                out["rel_path"].append(rel)
                out["accession"].append(acc)
                out["size_bytes"].append(len(data))
                out["status"].append(status)
                out["stored_path"].append(stored)
            yield pa.RecordBatch.from_pydict(out, schema=_EXPORTED_ARROW)

    return write


def export_fasta_tree(payloads: DataFrame, root: str) -> DataFrame:
    """Write one FASTA file per stored genome at ``<root>/<species>/<file_name>``.

    Returns ``(rel_path, accession, size_bytes, status, stored_path)`` with status
    ``written``, ``unchanged`` or ``clash``; ``stored_path`` differs from ``rel_path``
    only for a name too long for one path component.  The returned DataFrame runs the export when evaluated;
    write it out or cache it before using it twice.
    """
    rows = payloads.select("scientific_name", "accession", "file_name", "fasta")
    return rows.mapInArrow(_writer(root), EXPORTED)


def export_with_index(payloads: DataFrame, root: str) -> DataFrame:
    """Run ``export_fasta_tree`` and keep its report in the tree, where a reader who has only
    the exported folder finds the stored path of every genome.  Each export adds a table."""
    index = storage.join(root, INDEX, storage.new_version())
    export_fasta_tree(payloads, root).write.parquet(index)
    return payloads.sparkSession.read.schema(EXPORTED).parquet(index)
