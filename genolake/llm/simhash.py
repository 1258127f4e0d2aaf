"""Near copies by SimHash: fingerprints that differ in few bits.

Fingerprints are joined with each other over binary tries. A pair that differs in at most
``max_bits`` bits agrees wholly in one of ``max_bits + 1`` bands of the 64 bits, so each
fingerprint goes into one trie per band, below the node that its band's bits lead to. The
tries below equal nodes are then walked together, pair of nodes by pair of nodes, adding
up the bits in which the two paths differ and leaving a pair once they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.llm.components import components
from genolake.llm.intermediate import saved

BITS = 64
# Words of a text hashed at once, so that a very long text needs little memory.
BLOCK_WORDS = 1 << 16
# Distinct fingerprints below one trie node beyond which the node is split by further bits.
NODE_ROWS = 1 << 20
# Times that a node can be split so; three leave less than 2**20 fingerprints below it.
SPLITS = 3
# Fingerprints and node pairs held at once while tries are walked.
CHUNK_ROWS = 1 << 18
CHUNK_PAIRS = 1 << 20


def simhash(text: bytes | None, words: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in more than half of the XXH64
    hashes (seed 42) of its shingles of ``words`` words. A-Z count as lower case; a text
    with fewer words is one shingle, one with none has fingerprint zero."""
    import xxhash

    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK_WORDS):
        block = tokens[at:at + BLOCK_WORDS + words - 1]
        joined = b" ".join(block)
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        width = min(words, len(block))
        spans = zip(starts[:len(block) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def _bands(fixed: int, parts: int) -> list[int]:
    """``fixed`` with each of ``parts`` equal shares of the other bits added in turn."""
    free = [i for i in range(BITS) if not fixed >> i & 1]
    edges = [len(free) * k // parts for k in range(parts + 1)]
    return [fixed | sum(1 << i for i in free[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _below_nodes(prints: DataFrame, max_bits: int) -> DataFrame:
    """(mask, node, fingerprint): the trie nodes under which fingerprints must be compared.

    A node is the value of the bits in ``mask``. Nodes with more than NODE_ROWS rows are
    split by further bits in the same way: below them too, a pair within the budget agrees
    in one of the bands that the other bits are cut into."""
    parts = max_bits + 1
    masks = _bands(0, parts)
    rows = prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    rows = rows.withColumn("node", F.col("fingerprint").bitwiseAND(F.col("mask")))
    done = None
    for _ in range(SPLITS):
        full = saved(rows.groupBy("mask", "node").count().where(F.col("count") > NODE_ROWS).drop("count"), "full-nodes")
        if full.isEmpty():
            break
        ready = rows.join(full, ["mask", "node"], "left_anti")
        done = ready if done is None else done.unionByName(ready)
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in _bands(m, parts)]))])
        rows = rows.join(full, ["mask", "node"]).select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("node", F.col("fingerprint").bitwiseAND(F.col("mask")))
        masks = [f for m in masks for f in _bands(m, parts)]
    return rows if done is None else done.unionByName(rows)


def _leaf_pairs(a_lo, a_hi, b_lo, b_hi) -> tuple[np.ndarray, np.ndarray]:
    """All (row below a, row below b) of node pairs given by their ranges of rows."""
    wide, sizes = b_hi - b_lo, (a_hi - a_lo) * (b_hi - b_lo)
    pair = np.repeat(np.arange(len(sizes)), sizes)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return a_lo[pair] + k // wide[pair], b_lo[pair] + k % wide[pair]


def close_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Pairs of rows (i, j) whose values differ in at most ``max_bits`` bits, within each
    range [start, end) of rows. ``values``: unsigned, ascending within a range.

    A trie node is a range of rows that share their leading bits. Node pairs are walked
    level by level in blocks of bounded size; pairs of small nodes are compared directly."""
    zero = np.zeros(len(starts), np.int64)
    todo = [(BITS - 1, starts, ends, starts, ends, zero)]
    while todo:
        bit, a_lo, a_hi, b_lo, b_hi, used = todo.pop()
        if len(a_lo) > CHUNK_PAIRS:
            half = len(a_lo) // 2
            for s in (slice(half, None), slice(half)):
                todo.append((bit, a_lo[s], a_hi[s], b_lo[s], b_hi[s], used[s]))
            continue
        small = ((a_hi - a_lo) * (b_hi - b_lo) <= 16) | (bit < 0)
        if small.any():
            i, j = _leaf_pairs(a_lo[small], a_hi[small], b_lo[small], b_hi[small])
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            yield i[near], j[near]
            a_lo, a_hi, b_lo, b_hi, used = (x[~small] for x in (a_lo, a_hi, b_lo, b_hi, used))
        if not len(a_lo):
            continue
        ones = np.concatenate([[0], np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        same = a_lo == b_lo  # a node with itself: its two children meet only once
        children = [
            (a_lo, a_mid, b_lo, b_mid, used), (a_mid, a_hi, b_mid, b_hi, used), (a_lo, a_mid, b_mid, b_hi, used + 1),
            tuple(x[~same] for x in (a_mid, a_hi, b_lo, b_mid, used + 1)),
        ]
        a_lo, a_hi, b_lo, b_hi, used = (np.concatenate(x) for x in zip(*children, strict=True))
        live = (a_lo < a_hi) & (b_lo < b_hi) & (used <= max_bits)
        todo.append((bit - 1, a_lo[live], a_hi[live], b_lo[live], b_hi[live], used[live]))


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (each row's smallest known relative) after linking rows i and j."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]


def _links(max_bits: int):
    """Walks the tries of a partition sorted by node; one link for each row and node at most."""

    def walked(mask: np.ndarray, node: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((value, node, mask))
        mask, node, value = mask[order], node[order], value[order]
        edge = np.flatnonzero((np.diff(mask) != 0) | (np.diff(node) != 0)) + 1
        starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(value)]])
        several = ends - starts > 1
        root = np.arange(len(value))
        for i, j in close_pairs(value, starts[several], ends[several], max_bits):
            root = _joined(root, i, j)
        linked = np.flatnonzero(root != np.arange(len(value)))
        ends = [pa.array(value[x].view(np.int64)) for x in (linked, root[linked])]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        rows = 0
        for batch in batches:
            mask, node, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append((mask, node, value.view(np.uint64)))
            rows += len(mask)
            if rows < CHUNK_ROWS:
                continue
            mask, node, value = (np.concatenate(x) for x in zip(*held, strict=True))
            last = (mask == mask[-1]) & (node == node[-1])  # may go on in the next batch
            if not last.all():
                yield walked(mask[~last], node[~last], value[~last])
            held, rows = [(mask[last], node[last], value[last])], int(last.sum())
        if rows:
            yield walked(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed 64-bit), component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included. Null, empty and white-space texts have fingerprint zero and are linked like
    any other. Repeated rows are returned as often as given. A row without doc_id gets its
    component's smallest doc_id, null if there is none. Other columns are ignored.

    Equal fingerprints count once before tries are walked, and each node yields a forest of
    links, not all pairs, so a large group of copies costs no more than its rows.
    """
    prints = saved(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    below = _below_nodes(distinct.select("fingerprint"), max_bits)
    below = below.select("mask", "node", "fingerprint").repartition("mask", "node").sortWithinPartitions("mask", "node")
    stars = components(saved(below.mapInArrow(_links(max_bits), "a bigint, b bigint"), "near-pairs"))

    roots = stars.select("root").distinct()
    members = stars.select(F.col("node").alias("fingerprint"), "root").unionByName(
        roots.select(F.col("root").alias("fingerprint"), "root"))
    firsts = members.join(distinct, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(firsts, "root").select("fingerprint", "component_id")
    named = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
