"""Filling training sequences of a fixed length with tokenized documents.

Sequences are planned by minimum bin slack over the lengths that are left: the longest
piece opens a sequence, and a subset-sum over the other lengths finds the combination that
fills it best. What is planned is how many sequences take which lengths, so the plan has
no more lengths than a sequence has tokens, whatever the number of documents. Pieces are
numbered within their length and take the places that the plan has for those numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genolake.llm.intermediate import saved
from genolake.operators.sizing import broadcast_if_small

# Words whose ids a task remembers.
CACHED_WORDS = 600_000
# Bytes up to which the numbers of pieces by task and length are broadcast.
OFFSET_BROADCAST_BYTES = 64 << 20
# Output rows and bytes of ids in one batch.
BATCH_ROWS, BATCH_BYTES = 4096, 8 << 20


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space and never joins words.

    Each distinct word is encoded once and remembered, which is several times faster than
    encoding whole texts and gives the same ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a run of letters
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Learn words of letters alone, many at a time: each has one ending token."""
        for at in range(0, len(words), 1000):
            some = words[at:at + 1000]
            ids = self._ids(" ".join(some))
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(ends) != len(some):  # a letter that the tokenizer takes apart
                self.known.update((w.encode(), self._ids(w).tobytes()) for w in some)
                continue
            data, ends = ids.tobytes(), ends.tolist()
            self.known.update((w.encode(), data[i:j]) for w, i, j in zip(some, [0, *ends], ends, strict=False))

    def _learn(self, words: list[bytes]) -> None:
        """Learn words; those that differ by case or by one comma or full stop are encoded once."""
        alike: list[tuple[bytes, bytes, bytes]] = []
        for word in words:
            letters, mark = (word[:-1], word[-1:]) if word[-1:] in (b",", b".") else (word, b"")
            text = letters.decode()
            if text.isalpha() and "\u0130" not in text and "\u03a3" not in text:
                alike.append((word, text.lower().encode(), mark))
            else:
                self.known[word] = self._ids(word.decode()).tobytes()
        self._learn_letters([w.decode() for w in {a[1] for a in alike}.difference(self.known)])
        for mark in {a[2] for a in alike}.difference(self.known):
            self.known[mark] = self._ids(mark.decode()).tobytes()
        for word, letters, mark in alike:
            self.known[word] = self.known[letters] + self.known[mark]

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = text.split()
        if new := set(words).difference(self.known):
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, the end id included.

    ``task`` and ``nth`` number the pieces of a length within the task that made them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, end = WordEncoder(definition), np.uint32(end_id).tobytes()
        made = [0] * (capacity + 1)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), capacity * 4)):
                    part = ids[at:at + capacity * 4]
                    yield doc_id, piece, at // 4, len(part) // 4, part, made[len(part) // 4]
                    made[len(part) // 4] += 1

    names = ["doc_id", "piece", "start", "length", "ids", "nth"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for row in pieces(batches):
            rows.append(row)
            size += len(row[4])
            if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, nth bigint"
    return texts.mapInArrow(run, schema).withColumn("task", F.spark_partition_id())


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths, with how many of each, that fill one sequence best: the longest that is
    left, and of the others a subset whose sum comes closest to the rest of the capacity.

    Sums that can be reached are the set bits of an integer; taking a length shifts it."""
    lengths = sorted(counts, reverse=True)
    chosen, room = {lengths[0]: 1}, capacity - lengths[0]
    reached, steps = 1, []
    for length in lengths:
        left, some = min(counts[length] - (length == lengths[0]), room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(some, left)
            steps.append((length, take, reached))
            reached |= reached << take * length & (2 << room) - 1
            left, some = left - take, some * 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces by length: (length, first, last, copies, sequence, offset).

    Pieces numbered first..last of a length fill sequences from ``sequence`` on, ``copies``
    in each, side by side from ``offset``."""
    left, used = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0)
    places, sequence = [], 0
    while left:
        chosen = fullest(left, capacity)
        times, offset = min(left[n] // c for n, c in chosen.items()), 0
        for length, copies in chosen.items():
            taken = copies * times
            places.append((length, used[length], used[length] + taken - 1, copies, sequence, offset))
            used[length] += taken
            left[length] -= taken
            offset += copies * length
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    Every row of ``docs`` is tokenized whole and ends with ``end_id``; a null or empty text
    is that id alone. Only documents longer than ``capacity`` are cut, into pieces of
    ``capacity`` ids and a shorter last one. ``ids`` are little-endian unsigned 32-bit
    numbers. Pieces of a sequence lie side by side from offset 0. Repeated rows are packed
    as often as given and null doc_ids stay null. Other columns are ignored.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # At most one row for each length up to the capacity comes to the driver.
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        plan(counts, capacity) or [(0, 0, -1, 1, 0, 0)],
        "at_length bigint, first bigint, last bigint, copies bigint, sequence bigint, place bigint",
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(broadcast_if_small(offsets, OFFSET_BROADCAST_BYTES), ["task", "length"])
    numbered = numbered.withColumn("number", F.col("earlier") + F.col("nth"))
    placed = numbered.join(
        F.broadcast(places), (F.col("length") == F.col("at_length")) & F.col("number").between(F.col("first"), F.col("last"))
    )
    within = F.col("number") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("sequence") + F.floor(within / F.col("copies"))).alias("sequence_id"),
        (F.col("place") + within % F.col("copies") * F.col("length")).alias("offset"),
    )
