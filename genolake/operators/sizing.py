"""Measured sizes of key-only DataFrames, so a broadcast rests on a proven bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-row cost of a broadcast hash relation beyond the key and value bytes themselves.
ROW_OVERHEAD = 48


def measured_bytes(keys: DataFrame) -> int:
    """An upper estimate of the bytes a key-only DataFrame takes once broadcast.

    Text columns count their UTF-8 length, other columns eight bytes, and every row a
    fixed overhead; one aggregate over the rows computes it.
    """
    per_row = F.lit(ROW_OVERHEAD)
    for f in keys.schema.fields:
        if f.dataType.typeName() in ("string", "binary"):
            per_row = per_row + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        else:
            per_row = per_row + F.lit(8)
    total = keys.agg(F.sum(per_row.cast("bigint")).alias("b")).first().b
    return int(total or 0)


def broadcast_if_small(keys: DataFrame, limit: int | None) -> DataFrame:
    """``keys`` marked for broadcast when it measures at most ``limit`` bytes; otherwise
    unchanged, and the planner chooses the join."""
    if limit and measured_bytes(keys) <= limit:
        return F.broadcast(keys)
    return keys
