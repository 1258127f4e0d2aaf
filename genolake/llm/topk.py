"""Exact nearest vectors by inner product with bit-sliced indexes.

Components are quantised to integers. A block of vectors is held as bitmaps: one for each
component and binary digit, with a bit per vector. A query's scores for the whole block
come from adding these slices with bitmap arithmetic, and its best rows are selected on
the sums' bitmaps from the most significant one downwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genolake.llm.intermediate import saved

# Vectors in one bit-sliced block, and queries that meet it in one task.
BLOCK_ROWS, QUERY_ROWS = 16_384, 4096
# Largest quantised component; greater ones count as this. Sums take as many bits as they need.
LARGEST = 1 << 61


def quantised(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component; null unless all are finite numbers."""
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.lit(float(scale)) * x.cast("double")))))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), whole)


class BitSlicedBlock:
    """``vectors``: integers, one row each. ``ids`` ascending."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, (rows, self.dims) = ids, vectors.shape
        self.digits = int(np.abs(vectors).max()).bit_length() + 1
        self.half = 1 << self.digits - 1
        shifted = np.zeros((-(-rows // 64) * 64, self.dims), np.int64)
        shifted[:rows] = vectors + self.half
        slices = np.stack([
            np.packbits((shifted >> b & 1).astype(np.uint8), axis=0, bitorder="little").T for b in range(self.digits)
        ], axis=1)  # component, digit, byte
        plain = np.ascontiguousarray(slices).view(np.uint64).reshape(self.dims * self.digits, -1)
        self.slices = np.concatenate([plain, ~plain])  # the complements serve negative weights
        self.valid = np.packbits(np.arange(len(shifted)) < rows, bitorder="little").view(np.uint64)

    def sums(self, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of every row's inner product with ``weights``, lowest first, and a number
        to be added to what they say."""
        size = np.abs(weights)
        component, power = np.nonzero(size[:, None] >> np.arange(int(size.max()).bit_length() or 1) & 1)
        digit = np.arange(self.digits)
        rows = (np.where(weights < 0, self.dims, 0) + np.arange(self.dims))[component, None] * self.digits + digit
        place = (power[:, None] + digit).ravel()
        order = np.argsort(place, kind="stable")
        rows, place = rows.ravel()[order], place[order]
        less = np.where(weights < 0, self.half - 1, self.half)
        columns = np.split(rows, np.searchsorted(place, np.arange(1, place[-1] + 1))) if len(place) else []
        carried, out = [], []
        while columns or carried:
            addends = self.slices[columns.pop(0)] if columns else np.zeros((0, len(self.valid)), np.uint64)
            addends, carried = np.concatenate([addends, *carried]), []
            while len(addends) > 1:  # three bitmaps of a place become one, and one for the next place
                n = max(1, len(addends) // 3)
                a, b = addends[:n], addends[n:2 * n]
                c = addends[2 * n:3 * n] if len(addends) > 2 else np.zeros_like(a)
                odd = a ^ b
                carried.append(a & b | odd & c)
                addends = np.concatenate([odd ^ c, addends[3 * n:]])
            out.append(addends[0] if len(addends) else np.zeros_like(self.valid))
            if not columns and carried and not any(x.any() for x in carried):
                break
        return out, -sum(a * b for a, b in zip(size.tolist(), less.tolist(), strict=True))

    def best(self, query: int, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(id, score) of the ``k`` highest scores, the query's own row left out; equal
        scores at the boundary go to the smallest ids."""
        slices, base = self.sums(weights)
        open_rows = self.valid & ~self._rows_of(query)
        taken, left = np.zeros_like(open_rows), k
        for bits in reversed(slices):
            high = open_rows & bits
            n = int(np.bitwise_count(high).sum())
            if n > left:
                open_rows = high
            else:
                taken, left, open_rows = taken | high, left - n, open_rows & ~bits
        rows = np.concatenate([_set_bits(taken), _set_bits(open_rows)[:left]])
        words, shifts = rows >> 6, (rows & 63).astype(np.uint64)
        kind = np.int64 if len(slices) < 62 and abs(base) < 1 << 62 else object
        scores = sum((bits[words] >> shifts & np.uint64(1)).astype(kind) << i for i, bits in enumerate(slices)) + base
        scores = [max(-1 << 63, min((1 << 63) - 1, x)) for x in np.broadcast_to(scores, rows.shape).tolist()]
        return list(zip(self.ids[rows].tolist(), scores, strict=True))

    def _rows_of(self, vec_id: int) -> np.ndarray:
        bits = np.zeros(len(self.valid) * 64, bool)
        bits[np.searchsorted(self.ids, vec_id):np.searchsorted(self.ids, vec_id, "right")] = True
        return np.packbits(bits, bitorder="little").view(np.uint64)


def _set_bits(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` highest-scoring rows for every query: query_id, rank (from 1), vec_id, score.

    Queries are the rows for which ``is_query`` holds; candidates are all rows but those
    with the query's id. The score is the inner product of the components as
    floor(scale * x); equal scores are ranked by vec_id. Queries with fewer candidates get
    all. Rows without id, without components, or with null or non-finite components take no
    part, and only vectors of the same length are compared. Scores beyond 64 bits count as the
    largest or smallest number of 64 bits. An empty table gives no rows.

    Candidates are dealt into blocks and queries into groups; each pair of them is one
    task of bounded size, whatever the number of rows.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"), quantised(F.col(vector_col), scale).alias("vector"),
        is_query.alias("is_query"),
    ).where("vec_id is not null and vector is not null")
    rows = saved(rows.withColumn("dims", F.size("vector")), "vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count(F.when(F.col("is_query"), 1)).alias("queries")).first()
    blocks, groups = max(1, -(-sizes.rows // BLOCK_ROWS)), max(1, -(-sizes.queries // QUERY_ROWS))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    candidates = rows.select("vec_id", "vector", "dims", dealt(blocks).alias("block"), every(groups).alias("part"))
    queries = rows.where("is_query").select("vec_id", "vector", "dims", every(blocks).alias("block"), dealt(groups).alias("part"))

    def searched(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if block.num_rows and asked.num_rows:
            block = block.sort_by("vec_id")
            matrix = [np.array(t["vector"].to_pylist(), np.int64) for t in (block, asked)]
            index = BitSlicedBlock(block["vec_id"].to_numpy(), matrix[0])
            for query, weights in zip(asked["vec_id"].to_pylist(), matrix[1], strict=True):
                found += [(query, *x) for x in index.best(query, weights, k)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["dims", "block", "part"]
    local = saved(
        candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(searched, "query_id bigint, vec_id bigint, score bigint"),
        "nearest",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
