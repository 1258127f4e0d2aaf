"""Cutting out runs of words that an earlier document already has.

Fixed blocks are the anchors. A document is indexed by its non-overlapping blocks, each half
as long as the windows that count, so every window holds a whole one. All documents probe
that index with the block that starts at each of their words. Around each hit the windows
are then compared with those of the smallest document that has them, which extends the hit
to the longest exact repeat; all else is never compared.

Probes are not rows. A task packs what some thousand documents ask into one row for each
shard of the index, and an answer names places in that pack. What a pack repeats is settled
within it, so a line that every document holds is asked once per pack and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import discard, saved
from genolake.operators.sizing import broadcast_if_small

# Words in a pack, at most a document more, and bytes of text for each shard of the index.
PACK_WORDS, SHARD_BYTES = 1 << 20, 8 << 20
# Distinct words whose hashes a task keeps, and bytes of text taken apart at once.
KEPT_WORDS, PART_BYTES = 1 << 19, 1 << 20
# Bytes up to which found places are broadcast to the texts.
PLACES_BROADCAST_BYTES = 32 << 20

_WHITE = b" \t\n\x0b\x0c\r"
_PACK = "shard bigint, pack bigint, keys binary, marks binary, places binary, docs binary"


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """Runs of bytes other than ASCII white space, in lists."""
    at = 0
    while at < len(text):
        end = at + PART_BYTES
        while end < len(text) and text[end] not in _WHITE:
            end += 1
        yield text[at:end].split()
        at = end


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _hashed(text: bytes, hashes: _Hashes) -> np.ndarray:
    parts = [np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)) for words in words_of(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, where as many follow."""
    n = max(0, len(words) - length + 1)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = found * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    return found ^ found >> np.uint64(29)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first, group): places sorted by key, where each key starts in that order, and
    the number of each sorted place's key."""
    order = np.argsort(keys)
    new = np.concatenate([[True], np.diff(keys[order]) != 0])[:len(keys)]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key, from bits that the lower half of the key doesn't tell."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _packs(shards: int, key_type: str, select: Callable):
    """Rows for the exchange from documents (k1, k2, owner, text, flags). ``select`` takes the
    word hashes of a pack, the document of each word, and the documents' owners and flags; it
    gives (places, keys, marks) to ask for and places that are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        held: list[tuple] = []
        size = 0

        def packed() -> pa.RecordBatch:
            sizes = np.array([len(h[0]) for h in held])
            docs = np.array([(h[1], h[2]) for h in held], np.int64)
            places, keys, marks, settled = select(np.concatenate([h[0] for h in held]), sizes, [h[3] for h in held], [h[4] for h in held])
            shard = _shards_of(keys, shards)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1))
            pack = int(_windows(docs.view(np.uint64).ravel(), docs.size).view(np.int64)[0])
            rows = [(pack % shards, pack, None, None, settled.astype("<u4").tobytes(), np.column_stack([docs, sizes]).astype("<i8").tobytes())]
            for at in np.flatnonzero(np.diff(edges)).tolist():
                some = order[edges[at]:edges[at + 1]]
                rows.append((at, pack, keys[some].astype(key_type).tobytes(), marks[some].tobytes(), places[some].astype("<u4").tobytes(), None))
            kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["shard", "pack", "keys", "marks", "places", "docs"])

        for batch in batches:
            k1, k2, owners, flags = (batch.column(i).to_pylist() for i in (0, 1, 2, 4))
            for i, text in enumerate(batch.column(3)):
                words = _hashed(text.as_py(), hashes)
                held.append((words, k1[i], k2[i], owners[i], flags[i]))
                size += len(words)
                if size >= PACK_WORDS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    return run


def _answers(key_type: str, mark_type: str, decide: Callable):
    """(pack, places, docs) for packs sorted by shard: the places whose keys ``decide`` picks
    from all keys and marks of a shard. One shard is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answered(rows: list[tuple]) -> pa.RecordBatch:
            out = [(pack, places, docs) for pack, _, _, places, docs in rows if docs is not None]
            asked = [r for r in rows if r[4] is None]
            if asked:
                keys = np.concatenate([np.frombuffer(r[1], key_type) for r in asked])
                marks = np.concatenate([np.frombuffer(r[2], mark_type) for r in asked])
                chosen, at = decide(keys, marks), 0
                for pack, own, _, places, _ in asked:
                    n = len(own) // np.dtype(key_type).itemsize
                    found = np.frombuffer(places, "<u4")[chosen[at:at + n]]
                    at += n
                    if len(found):
                        out.append((pack, found.tobytes(), None))
            columns = zip(*out, strict=True) if out else ([], [], [])
            kinds = (pa.int64(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["pack", "places", "docs"])

        held: list[tuple] = []
        last = None
        for batch in batches:
            for shard, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if shard != last and held:
                    yield answered(held)
                    held = []
                last = shard
                held.append(tuple(row))
        if held:
            yield answered(held)

    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(k1, k2, flags) of each document with found places, from all answers of a pack; flags
    are bits, one for each word."""
    for batch in batches:
        rows = []
        for answers, docs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if docs is None:
                raise RuntimeError("a pack was asked for that no task holds: the documents changed between attempts")
            docs = np.frombuffer(docs, "<i8").reshape(-1, 3)
            ends = np.cumsum(docs[:, 2])
            found = np.zeros(int(ends[-1]), bool)
            for places in answers:
                found[np.frombuffer(places, "<u4")] = True
            for (k1, k2, n), end in zip(docs.tolist(), ends.tolist(), strict=True):
                if found[end - n:end].any():
                    rows.append((k1, k2, np.packbits(found[end - n:end]).tobytes()))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["k1", "k2", "flags"])


def _exchanged(docs: DataFrame, shards: int, key_type: str, mark_type: str, select: Callable, decide: Callable) -> DataFrame:
    """(k1, k2, flags) of the documents in which ``select`` and ``decide`` find places."""
    packs = docs.select("k1", "k2", "owner", "text", "flags").mapInArrow(_packs(shards, key_type, select), _PACK)
    met = packs.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _answers(key_type, mark_type, decide), "pack bigint, places binary, docs binary")
    answers = met.groupBy("pack").agg(F.collect_list("places").alias("answers"), F.max("docs").alias("docs"))
    found = answers.select("answers", "docs").mapInArrow(_unpacked, "k1 bigint, k2 bigint, flags binary")
    return saved(found.groupBy("k1", "k2").agg(F.first("flags").alias("flags")), "places")


def _blocks(length: int):
    """Asks for the block at each word; what is aligned in its document is in the index."""

    def select(words, sizes, owners, flags):
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = _windows(words, length)
        places = np.arange(len(keys))
        inside = places + length <= start[:len(keys)] + np.repeat(sizes, sizes)[:len(keys)]
        places, keys = places[inside], keys[inside]
        aligned = (places - start[places]) % length == 0
        if not len(keys):
            return places, keys, aligned, places
        order, first, group = _grouped(keys)
        indexed = np.maximum.reduceat(aligned[order], first)
        repeated = np.diff(np.append(first, len(keys))) > 1
        # Blocks that the pack repeats are hits at once; other packs must only know of one.
        return places[order[first]], keys[order[first]], indexed, places[order[repeated[group]]]

    return select


def _met_blocks(keys: np.ndarray, aligned: np.ndarray) -> np.ndarray:
    """Keys that stand in several packs, and in the index of one of them."""
    order, first, group = _grouped(keys)
    met = (np.diff(np.append(first, len(keys))) > 1) & np.maximum.reduceat(aligned[order], first)
    chosen = np.zeros(len(keys), bool)
    chosen[order] = met[group]
    return chosen


def _candidates(length: int, block: int):
    """Asks for the windows that hold a hit."""

    def select(words, sizes, owners, flags):
        end = np.repeat(np.cumsum(sizes), sizes)
        hits = np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8), count=n) for f, n in zip(flags, sizes.tolist(), strict=True)])
        before = np.concatenate([[0], np.cumsum(hits)])
        keys = _windows(words, length)
        places = np.arange(len(keys))
        held = before[places + length - block + 1] > before[places]
        chosen = held & (places + length <= end[:len(keys)])
        places, keys = places[chosen], keys[chosen]
        owner = np.repeat(np.array(owners, np.int64), sizes)[places]
        if not len(keys):
            return places, keys, owner, places
        order, first, group = _grouped(keys)
        least = np.minimum.reduceat(owner[order], first)[group]
        later = owner[order] > least
        asked = order[~later]
        return places[asked], keys[asked], owner[asked], places[order[later]]

    return select


def _later(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Keys that a smaller owner has too."""
    order, first, group = _grouped(keys)
    chosen = np.zeros(len(keys), bool)
    chosen[order] = owners[order] > np.minimum.reduceat(owners[order], first)[group]
    return chosen


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, flags, copied in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                parts = list(words_of(text.as_py()))
                n = sum(map(len, parts))
                if copied and n >= length:
                    rows.append((n, n, b""))
                    continue
                if flags is None:
                    rows.append((n, 0, b" ".join(w for p in parts for w in p)))
                    continue
                starts = np.unpackbits(np.frombuffer(flags, np.uint8), count=n).astype(np.int64)
                met = np.concatenate([np.zeros(length, np.int64), np.cumsum(starts)])
                gone = met[length:] > met[:-length]
                left, at = [], 0
                for part in parts:
                    left += [w for w, g in zip(part, gone[at:at + len(part)].tolist(), strict=True) if not g]
                    at += len(part)
                rows.append((n, int(gone.sum()), b" ".join(left)))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.int64(), pa.int64(), pa.binary())
            n_words, n_removed, kept = (pa.array(c, t) for c, t in zip(columns, kinds, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), n_words, n_removed, kept.cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return run


def without_earlier_phrases(docs: DataFrame, words: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, kept.

    Words are what ASCII white space separates, unchanged. Every word is removed that is in
    a run of ``words`` words which also starts in a document with a smaller doc_id; all texts
    are judged as given, and runs never cross documents. ``kept`` are the other words, joined
    by one space. Null and empty texts have no words. A null doc_id counts as greater than any
    other, so such rows lose what others have and take nothing away, and repeated rows take
    nothing from each other. Empty tables give no rows; other columns are ignored.

    Equal windows are told by 64-bit hashes together with the shard they fall into and the
    hash of a block inside them.
    """
    block = (words + 1) // 2
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    last = F.lit(2**63 - 1)
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), data.alias("text"), F.xxhash64(data).alias("k1"), F.xxhash64(F.lit(1), data).alias("k2"))
    texts = saved(rows.groupBy("k1", "k2").agg(
        F.min(F.coalesce("doc_id", last)).alias("owner"), F.max(F.coalesce("doc_id", last)).alias("newest"),
        F.first(F.length("text")).alias("n_bytes")), "text-owners")
    shards = 1 + (texts.agg(F.sum("n_bytes")).first()[0] or 0) // SHARD_BYTES

    every = rows.select("k1", "k2", "text", F.lit(0).cast("bigint").alias("owner"), F.lit(None).cast("binary").alias("flags"))
    hits = _exchanged(every, shards, "<u4", "?", _blocks(block), _met_blocks)
    asked = saved(hits.join(texts, ["k1", "k2"]).select("k1", "k2", "owner", "flags"), "hits")
    near = rows.withColumn("own", F.coalesce("doc_id", last)).join(
        broadcast_if_small(asked.withColumnRenamed("owner", "own"), PLACES_BROADCAST_BYTES), ["k1", "k2", "own"])
    later = _exchanged(near.withColumnRenamed("own", "owner"), shards, "<u8", "<i8", _candidates(words, block), _later)
    discard(hits)

    copied = texts.where("owner < newest").select("k1", "k2", "owner")
    marked = saved(later.join(copied, ["k1", "k2"], "full"), "removed")
    joined = rows.join(broadcast_if_small(marked, PLACES_BROADCAST_BYTES), ["k1", "k2"], "left").select(
        "doc_id", "text", "flags", F.coalesce(F.coalesce("doc_id", last) > F.col("owner"), F.lit(False)).alias("copied"))
    left = saved(joined.mapInArrow(_cut(words), "doc_id bigint, n_words bigint, n_removed bigint, kept string"), "distinct-phrases")
    discard(texts, asked, later, marked)
    return left
