"""Exact de-duplication: one owner for each group of equal texts.

Texts go to partitions by length and content hash. There, whole byte strings are inserted
into compressed radix (Patricia) tries whose terminal nodes keep the smallest identifier
seen, so texts count as equal only if every byte is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import saved
from genolake.operators.sizing import broadcast_if_small

# Bytes of text a trie holds before its largest subtree is passed on.
TRIE_BYTES = 64 << 20
# Bytes up to which identifiers of dropped rows are broadcast to the texts.
ID_BROADCAST_BYTES = 64 << 20
# Bytes of text in one output batch.
BATCH_BYTES = 8 << 20

_OWNER = "text binary, n_bytes bigint, hash bigint, keep_id bigint, group_size bigint"


def normalized(text: Column) -> Column:
    """A text as it is compared: null is empty, each run of ASCII white space one space."""
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    # Few texts have runs; the others are spared the regular expression.
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " +", " ")).otherwise(spaced)


class _Node:
    __slots__ = ("label", "children", "owner", "count")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.count = label, {}, None, 0


def _shared(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix of ``a`` and ``b[at:]``, by halving."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings with the smallest identifier and the number of rows of each."""

    def __init__(self):
        self.root, self.held = _Node(b""), 0

    def insert(self, key: bytes, owner: int | None, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.held += len(key) - at
            elif not key.startswith(child.label, at):
                cut = _shared(child.label, key, at)
                upper = node.children[key[at]] = _Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        node.count += count
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def drain(self, first: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove and yield (text, owner, count) of the subtree that starts with byte
        ``first``, or of the whole trie."""
        if first is None:
            todo, self.root, self.held = [(b"", self.root)], _Node(b""), 0
        else:
            todo = [(b"", self.root.children.pop(first))]
        while todo:
            above, node = todo.pop()
            text = above + node.label
            if first is not None:
                self.held -= len(node.label)
            if node.count:
                yield text, node.owner, node.count
            todo.extend((text, child) for child in node.children.values())

    def largest(self) -> int:
        """First byte of the subtree that holds the most text."""

        def size(node: _Node) -> int:
            total, todo = 0, [node]
            while todo:
                node = todo.pop()
                total += len(node.label)
                todo.extend(node.children.values())
            return total

        return max(self.root.children, key=lambda b: size(self.root.children[b]))


def _batches(owners: Iterator[tuple[bytes, int, int | None, int]]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from (text, hash, owner, count)."""
    rows: list[tuple] = []
    size = 0
    for text, key, owner, count in owners:
        rows.append((text, len(text), key, owner, count))
        size += len(text) + 32
        if size > BATCH_BYTES:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary(), *[pa.int64()] * 4]
    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["text", "n_bytes", "hash", "keep_id", "group_size"])


def _content_hash(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)


def _local_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners among the rows of one input partition. When the trie is full its largest
    subtree goes on to the exchange, where equal texts meet again."""

    def owners():
        trie = PatriciaTrie()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                trie.insert(text.as_py(), doc_id)
                while trie.held > TRIE_BYTES:
                    yield from trie.drain(trie.largest())
        yield from trie.drain()

    return _batches((text, _content_hash(text), owner, count) for text, owner, count in owners())


def _final_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners of a partition sorted by length and hash: one small trie for each pair."""

    def owners():
        trie, at = PatriciaTrie(), None
        for batch in batches:
            _, sizes, hashes, ids, counts = (c if i == 0 else c.to_pylist() for i, c in enumerate(batch.columns))
            for text, key, owner, count in zip(batch.column(0), zip(sizes, hashes, strict=True), ids, counts, strict=True):
                if key != at:
                    yield from trie.drain()
                    at = key
                trie.insert(text.as_py(), owner, count)
        yield from trie.drain()

    rows = ((hashlib.sha256(text).hexdigest(), owner, count) for text, owner, count in owners())
    while some := list(islice(rows, 4096)):
        columns = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["text_sha256", "keep_id", "group_size"])


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: text_sha256 (of the normalized text), keep_id, group_size."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), normalized(F.col(text_col)).cast("binary"))
    local = rows.mapInArrow(_local_owners, _OWNER)
    dealt = local.repartition("n_bytes", "hash").sortWithinPartitions("n_bytes", "hash")
    return saved(dealt.mapInArrow(_final_owners, "text_sha256 string, keep_id bigint, group_size bigint"), "text-owners")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after each run of ASCII white space has become one
    space; null counts as empty. Of equal texts the row with the smallest doc_id is kept,
    and of repeated rows with that doc_id only one. If no row of a group has a doc_id,
    keep_id is null and one row is kept. Other columns are ignored.

    Copies inside an input partition become one row before the exchange, so of a text that
    a third of all rows share, each input partition sends one copy.
    """
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.sha2(normalized(F.col(text_col)).cast("binary"), 256).alias("text_sha256"),
    ).groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"))
    joined = rows.join(text_owners(docs, id_col, text_col), "text_sha256")
    each = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return each.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose identifier is in ``dropped`` (doc_id). Rows without an
    identifier stay."""
    ids = dropped.select(F.col("doc_id").alias("dropped_id")).where("dropped_id is not null").distinct()
    same = F.col(f"row.`{id_col}`") == F.col("gone.dropped_id")
    return docs.alias("row").join(broadcast_if_small(ids, ID_BROADCAST_BYTES).alias("gone"), same, "left_anti")


def first_of_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Where an identifier alone does not tell rows apart, because it is null or repeated,
    rows are matched by identifier and text, and one of each is kept."""
    found = saved(exact_duplicates(docs, id_col, text_col), "duplicates")
    unclear = found.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    clear = docs.where(docs[id_col].isNotNull())
    clear = without_ids(clear, found.where("not kept").select("doc_id").unionByName(unclear), id_col)
    kept = found.where("kept").join(unclear.withColumnRenamed("doc_id", "unclear_id"), F.expr("doc_id <=> unclear_id"), "left_semi")
    if kept.isEmpty():
        return clear
    kept = kept.select(F.struct("doc_id", "text_sha256").alias("kept_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(id_col).cast("bigint").alias("doc_id"), F.sha2(normalized(F.col(text_col)).cast("binary"), 256).alias("text_sha256"),
    ).alias("key"))
    same = F.col("key").eqNullSafe(F.col("kept_key"))
    rest = rows.join(broadcast_if_small(kept, ID_BROADCAST_BYTES), same, "left_semi").dropDuplicates(["key"])
    return clear.unionByName(rest.select("row.*"))
