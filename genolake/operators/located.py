"""Joining keys to a table of large values without moving the values.

A table of genome files is read where it lies: what is asked for is sent to it. One list of
keys is broadcast while it is small. A longer one is first told by file: which file holds a
key comes from a join that reads nothing but keys. The files are then read in groups, each
against the keys of its own files, so every broadcast is bounded, every file is read once
and no value crosses an exchange, however many keys there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.operators.sizing import ROW_OVERHEAD, measured_bytes

# Keys that one group of files is read against.
KEY_BYTES = 256 << 20


def _file_of(table: DataFrame) -> DataFrame | None:
    """``table`` with the file of each row, or None if it isn't read from files."""
    try:
        return table.select("*", F.col("_metadata.file_path").alias("_file"))
    except AnalysisException:
        return None


def _groups(sizes: list[tuple[str, int]], limit: int) -> list[tuple[list[str], int]]:
    """Files in groups of at most ``limit`` bytes of keys, as (files, passes); a file with
    more keys than that is a group of its own, read in several passes."""
    groups: list[tuple[list[str], int]] = []
    room = 0
    for name, size in sorted(sizes):
        if size > limit:
            groups.append(([name], -(-size // limit)))
            room = 0
        elif size > room:
            groups.append(([name], 1))
            room = limit - size
        else:
            groups[-1][0].append(name)
            room -= size
    return groups


def at_rest(table: DataFrame, keys: DataFrame, on: str, columns: list[str], limit: int = KEY_BYTES) -> DataFrame:
    """Inner join of ``table`` (its ``columns``) with ``keys`` on column ``on``.

    ``keys`` is read several times, so it should be a saved table. Only a ``table`` that is
    not read from files is left to the planner's join when the keys exceed ``limit`` bytes.
    """
    if measured_bytes(keys) <= limit:
        return table.select(*columns).join(F.broadcast(keys), on)
    filed = _file_of(table)
    if filed is None:
        return table.select(*columns).join(keys, on)
    located = filed.select(on, "_file").join(keys, on).checkpoint(eager=True)
    texts = [f.name for f in keys.schema.fields if f.dataType.typeName() in ("string", "binary")]
    size = sum((F.coalesce(F.octet_length(name), F.lit(0)) for name in texts), F.lit(ROW_OVERHEAD + 8 * len(keys.columns)))
    sizes = located.groupBy("_file").agg(F.sum(size.cast("bigint")).alias("size"))
    parts = []
    for files, passes in _groups([tuple(r) for r in sizes.collect()], limit):  # one row per file
        for n in range(passes):
            here = F.col("_file").isin(files)
            if passes > 1:
                here = here & (F.pmod(F.xxhash64(on), F.lit(passes)) == n)
            parts.append(filed.where(here).select(*columns).join(F.broadcast(located.where(here).drop("_file")), on))
    if not parts:
        return table.select(*columns).join(F.broadcast(keys.limit(0)), on)
    return reduce(DataFrame.unionByName, parts)
