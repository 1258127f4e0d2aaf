"""Checking and unpacking gzip genome payloads on executors.

Spark has no gzip function for binary columns, so these steps run as Arrow-batched
Python over the ``content`` column.  Input batches are bounded by
``spark.sql.execution.arrow.maxBytesPerBatch``; output batches are cut by bytes too,
because an unpacked genome is several times larger than its payload.  A payload is
``ok`` only if it is complete gzip data: every member whole, nothing but zero padding after it.
Plain text, truncated data and empty payloads are ``corrupt``; none stops the job.
"""

from __future__ import annotations

import zlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

OK, CORRUPT = "ok", "corrupt"
# Most bytes unpacked in one step, and bytes of input given to it: what follows a member in
# its slice is copied, so slices are short.
_CHUNK, _SLICE = 1 << 22, 1 << 16


def gunzip(data: bytes | None, keep: bool = True) -> bytes | None:
    """All members of gzip data decompressed, or None unless it is complete gzip data.

    With ``keep=False`` the output is checked and dropped chunk by chunk, so checking a
    large genome needs little memory; an empty bytes object then stands for success.
    """
    if not data:
        return None
    view, at, out = memoryview(data), 0, []
    try:
        while at < len(view):
            member = zlib.decompressobj(wbits=31)
            while not member.eof:
                if at == len(view):
                    return None
                rest = view[at:at + _SLICE]
                at += len(rest)
                while True:
                    piece = member.decompress(rest, _CHUNK)
                    if keep:
                        out.append(piece)
                    rest = member.unconsumed_tail
                    if member.eof or not rest and len(piece) < _CHUNK:
                        break
            at -= len(member.unused_data)
            while at < len(view) and view[at] == 0:  # zero padding after a member is allowed
                at += 1
    except zlib.error:
        return None
    return b"".join(out) if keep else b""


def is_complete_gzip(content: pd.Series) -> pd.Series:
    """Vectorised over an Arrow batch: True where the payload is complete gzip data."""
    return content.map(lambda b: gunzip(b, keep=False) is not None).astype(bool)


gzip_ok = F.pandas_udf(is_complete_gzip, BooleanType())

DECOMPRESSED = StructType(
    [
        StructField("accession", StringType()),
        StructField("file_name", StringType()),
        StructField("status", StringType()),
        StructField("fasta", BinaryType()),
        StructField("fasta_bytes", LongType()),
    ]
)


def _unpack(keep: list[str], schema: pa.Schema, batch_bytes: int):
    def unpack(batches):
        rows = {n: [] for n in schema.names}
        held = 0
        for batch in batches:
            kept = {name: batch.column(name).to_pylist() for name in keep}
            for i, (acc, content) in enumerate(
                zip(batch.column("accession").to_pylist(), batch.column("content").to_pylist())
            ):
                fasta = gunzip(content)
                for name in keep:
                    rows[name].append(kept[name][i])
                rows["accession"].append(acc)
                rows["file_name"].append(None if acc is None else acc + ".fasta")
                rows["status"].append(OK if fasta is not None else CORRUPT)
                rows["fasta"].append(fasta)
                rows["fasta_bytes"].append(None if fasta is None else len(fasta))
                held += len(fasta or b"")
                if held >= batch_bytes:
                    yield pa.RecordBatch.from_pydict(rows, schema=schema)
                    rows = {n: [] for n in schema.names}
                    held = 0
        if rows["accession"]:
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    return unpack


def decompress(fetched: DataFrame, keep=(), batch_bytes: int = 64 << 20) -> DataFrame:
    """Unpack fetched payloads: ``(accession, file_name, status, fasta, fasta_bytes)``,
    after any ``keep`` columns carried through from ``fetched``.

    ``file_name`` is ``<accession>.fasta``; ``fasta`` and ``fasta_bytes`` are NULL for a
    corrupt payload, which stays in the fetched table and remains new for the next run.
    """
    keep = [c for c in keep if c not in DECOMPRESSED.names]
    out = StructType([fetched.schema[c] for c in keep] + list(DECOMPRESSED.fields))
    arrow = pa.schema([(f.name, _arrow_type(f)) for f in out.fields])
    return fetched.select(*keep, "accession", "content").mapInArrow(
        _unpack(keep, arrow, batch_bytes), out
    )


_ARROW_TYPES = {
    StringType: pa.string(),
    BinaryType: pa.large_binary(),
    LongType: pa.int64(),
    BooleanType: pa.bool_(),
}


def _arrow_type(field: StructField) -> pa.DataType:
    """Arrow type of an output column; binary columns use 64-bit offsets, since a batch
    of genomes can pass 2 GiB."""
    known = _ARROW_TYPES.get(type(field.dataType))
    if known is not None:
        return known
    return to_arrow_schema(StructType([field])).field(0).type
