"""Cutting out long passages that occur more than once.

A byte is removed if some string of ``length`` bytes that covers it also starts elsewhere.
Strings are compared by a family of suffix arrays: each new batch of text gets its own
array, which is scanned against the arrays that exist, and arrays of similar size are
merged, so that there are never more than a logarithm of the text's size. As only matches
of ``length`` bytes count, suffixes are ordered by the name of their first ``length``
bytes, a 64-bit hash built by prefix doubling; names of different batches can be compared.

Text is sampled first, so that only what may repeat is indexed. Every string of ``length``
bytes has an anchor: the place in it whose next bytes hash lowest. Equal strings have equal
anchors, so strings that have one anchor are kept together as a segment, and segments meet
in the task to which the bytes after the anchor lead. Where these bytes stand in very many
different segments, the names of the segments' strings are dealt over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import discard, saved

# Bytes of text searched for anchors at once, few enough that their arrays stay in the
# processor's cache; a place among them takes PLACE_BITS bits.
BLOCK_BYTES, PLACE_BITS = 1 << 18, 20
# Starts of strings in one batch of the index, and starts after which a finished index is dropped.
BATCH_STARTS, INDEX_STARTS = 1 << 16, 1 << 19
# Starts in different segments with the same bytes after the anchor that one task compares.
MIDDLE_STARTS = 1 << 17

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _ODD
    values ^= values >> np.uint64(29)
    values *= _ODD
    values ^= values >> np.uint64(32)
    return values


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each place of ``data`` on, as numbers; zeros follow the end."""
    padded = data + bytes(15 - (len(data) + 7) % 8)
    out = np.empty(len(padded) - 7, np.uint64)
    for i in range(8):
        part = np.frombuffer(padded, "<u8", (len(padded) - i) // 8, i)
        out[i::8] = part[:len(out[i::8])]
    return out[:len(data)]


def names(data: bytes, length: int) -> np.ndarray:
    """Name of the ``length`` bytes (8 or more) from each place on where as many follow."""
    name, width = _mixed(_words(data)[:max(0, len(data) - 7)]), 8
    while width < length:
        step = min(width, length - width)
        name, width = _mixed(name[:-step] * np.uint64(3) ^ name[step:]) if len(name) > step else name[:0], width + step
    return name


def anchors(data: bytes, length: int, context: int) -> np.ndarray:
    """For each string of ``length`` bytes in ``data``, by its start, the anchor: the first
    place of lowest hash that has ``context`` bytes of the string after it."""
    window, n = length - context + 1, len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    places = np.arange(n + window - 1, dtype=np.uint64)
    keys = _mixed(_words(data)[:len(places)]) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places
    keys = np.concatenate([keys, np.full(-len(keys) % window, np.iinfo(np.uint64).max)]).reshape(-1, window)
    after = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(keys, axis=1).ravel()
    lowest = np.minimum(after[:n], before[window - 1:window - 1 + n])
    return (lowest & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def _segments(length: int, context: int):
    """Segments of texts: place of the first start, number of starts, hash of the bytes after
    the anchor, hash of the whole segment."""
    import xxhash

    def found(held: list[tuple]) -> pa.RecordBatch:
        data = b"".join(h[3] for h in held)
        sizes = np.array([len(h[3]) for h in held])
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(held)), sizes)[:max(0, len(data) - length + 1)]
        start = np.arange(len(owner))
        anchor = anchors(data, length, context)
        inside = start + length <= ends[owner]
        start, owner, anchor = start[inside], owner[inside], anchor[inside]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(owner) != 0)])[:len(start)])
        count = np.diff(np.append(first, len(start)))
        at, owner, anchor = start[first], owner[first], anchor[first]
        grams = [xxhash.xxh64_intdigest(data[a:a + context]) for a in anchor.tolist()]
        whole = [xxhash.xxh64_intdigest(data[a:b], 1) for a, b in zip(at.tolist(), (at + count + length - 1).tolist(), strict=True)]
        keys = np.array([h[:3] for h in held], np.int64).reshape(-1, 3)[owner]
        own = at - (ends - sizes)[owner] + keys[:, 2]
        columns = [keys[:, 0], keys[:, 1], own, count, np.array(grams, np.uint64).view(np.int64), np.array(whole, np.uint64).view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["k1", "k2", "start", "starts", "gram", "segment"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for k1, k2, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                text, step = text.as_py(), BLOCK_BYTES - length + 1
                for at in range(0, len(text) - length + 1, step):
                    part = text[at:at + BLOCK_BYTES]
                    if size + len(part) > 2 * BLOCK_BYTES - 1:
                        yield found(held)
                        held, size = [], 0
                    held.append((k1, k2, at, part))
                    size += len(part)
        if held:
            yield found(held)

    return run


class SuffixArrays:
    """Sorted arrays of names, each at least twice as long as the next one."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, new: np.ndarray) -> None:
        """Index a batch of names; marks those that occur twice, here or in earlier batches."""
        first = len(self.repeated)
        self.repeated = np.concatenate([self.repeated, np.zeros(len(new), bool)])
        order = np.argsort(new, kind="stable")
        array = new[order], order + first
        same = array[0][1:] == array[0][:-1]
        self.repeated[array[1][1:][same]] = self.repeated[array[1][:-1][same]] = True
        for names_, rows in self.levels:
            low, high = np.searchsorted(names_, array[0]), np.searchsorted(names_, array[0], "right")
            self.repeated[array[1][low < high]] = True
            self.repeated[rows[np.unique(low[low < high])]] = True
        while self.levels and len(self.levels[-1][0]) < 2 * len(array[0]):
            longer = self.levels.pop()
            both = [np.concatenate(x) for x in zip(longer, array, strict=True)]
            order = np.argsort(both[0], kind="stable")
            array = both[0][order], both[1][order]
        self.levels.append(array)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of set flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _compared(length: int):
    """Repeated starts within segments (gram, segment, data), sorted by gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, indexed, waiting, starts, last = SuffixArrays(), [], [], 0, None

        def add() -> None:
            nonlocal waiting, starts
            new = [names(data, length) for _, _, data in waiting]
            indexed.extend((g, s, len(n)) for (g, s, _), n in zip(waiting, new, strict=True))
            if new:
                index.add(np.concatenate(new))
            waiting, starts = [], 0

        def results() -> pa.RecordBatch:
            rows, at = [], 0
            for gram, segment, n in indexed:
                for first, end in zip(*_runs(index.repeated[at:at + n]), strict=True):
                    rows.append((gram, segment, int(first), int(end)))
                at += n
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["gram", "segment", "first", "last"])

        for batch in batches:
            for gram, segment, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                if gram != last and len(index.repeated) + starts > INDEX_STARTS:
                    add()
                    yield results()
                    index, indexed = SuffixArrays(), []
                waiting.append((gram, segment, data.as_py()))
                starts, last = starts + len(waiting[-1][2]) - length + 1, gram
                if starts > BATCH_STARTS:
                    add()
        add()
        yield results()

    return run


def _repeated_names(contents: DataFrame, length: int) -> DataFrame:
    """What ``_compared`` finds in ``contents`` (gram, segment, data), by counting each name
    wherever it stands. No task holds more than one segment's names at a time."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [names(data.as_py(), length) for data in batch.column(2)]
            if found:
                rows = pa.array(np.repeat(np.arange(len(found)), [len(n) for n in found]))
                places = np.concatenate([np.arange(len(n)) for n in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(places), pa.array(np.concatenate(found).view(np.int64))],
                    ["gram", "segment", "place", "name"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for gram, segment, places in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                flags = np.zeros(max(places) + 1, bool)
                flags[places] = True
                rows += [(gram, segment, int(a), int(b)) for a, b in zip(*_runs(flags), strict=True)]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["gram", "segment", "first", "last"])

    places = saved(contents.mapInArrow(named, "gram bigint, segment bigint, place bigint, name bigint"), "names")
    # A segment may have been sent twice, so places are compared and not counted.
    one = F.xxhash64("segment", "place")
    repeated = places.groupBy("name").agg(F.min(one).alias("low"), F.max(one).alias("high")).where("low <> high").select("name")
    found = places.join(repeated, "name", "left_semi").groupBy("gram", "segment").agg(F.collect_set("place").alias("places"))
    return found.mapInArrow(joined, "gram bigint, segment bigint, first bigint, last bigint")


def _listed(rows: DataFrame, *columns: str) -> DataFrame:
    """(k1, k2, listed): the rows of each text as one string, numbers and rows apart by spaces."""
    one = F.concat_ws(" ", *[F.col(c).cast("string") for c in columns])
    return rows.groupBy("k1", "k2").agg(F.array_join(F.collect_set(one), " ").alias("listed"))


def _numbers(listed: str | None, columns: int) -> np.ndarray:
    return np.array((listed or "").split(), np.int64).reshape(-1, columns)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(k1, k2, listed) for ``texts`` (k1, k2, text): byte ranges "from to" that repeated
    strings of ``length`` bytes cover, overlapping ones included."""
    context = min(length, max(8, length // 3))
    segments = saved(texts.mapInArrow(
        _segments(length, context), "k1 bigint, k2 bigint, start bigint, starts bigint, gram bigint, segment bigint"), "segments")
    # Equal strings have equal bytes after their anchors, so most segments can be dropped at once.
    met = segments.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    every, segments = segments, saved(segments.join(met, "gram", "left_semi"), "segments-met")
    discard(every)
    # Equal segments count once from here on, however many there are.
    kinds = saved(segments.groupBy("gram", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("k1", "k2", "start")).alias("one"), F.first("starts").alias("starts")), "segment-kinds")
    several = saved(kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("starts").alias("starts")).where("kinds > 1"), "middles")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of equal texts in a task one is enough
        for batch in batches:
            rows = []
            for key, text, listed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                data = text.as_py()
                rows += [(g, s, data[a:a + n + length - 1]) for a, n, g, s in _numbers(listed, 4).tolist()]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["gram", "segment", "data"])

    def contents(grams: DataFrame) -> DataFrame:
        asked = _listed(kinds.join(grams, "gram", "left_semi").select("one.*", "starts", "gram", "segment"), "start", "starts", "gram", "segment")
        sent = texts.join(asked, ["k1", "k2"])
        sent = sent.select(F.concat_ws(" ", F.col("k1").cast("string"), F.col("k2").cast("string")), "text", "listed")
        return sent.mapInArrow(cut, "gram bigint, segment bigint, data binary")

    few, many = several.where(F.col("starts") <= MIDDLE_STARTS), several.where(F.col("starts") > MIDDLE_STARTS)
    sent = contents(few).repartition("gram").sortWithinPartitions("gram", "segment")
    partly = saved(sent.mapInArrow(_once(_compared(length)), "gram bigint, segment bigint, first bigint, last bigint"), "repeats")
    if not many.isEmpty():
        partly = partly.unionByName(saved(_repeated_names(contents(many), length), "repeats"))
    wholly = kinds.where("n > 1").select("gram", "segment", F.lit(0).cast("bigint").alias("first"), (F.col("starts") - 1).alias("last"))
    single = partly.join(kinds.where("n = 1").select("gram", "segment"), ["gram", "segment"], "left_semi")
    covered = segments.join(wholly.unionByName(single), ["gram", "segment"]).select(
        "k1", "k2", (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + length).alias("to"))
    spans = saved(_listed(covered, "from", "to"), "spans")
    discard(segments, kinds, several)
    return spans


def _once(run):
    """``run`` over rows sorted by (gram, segment) without repeated ones."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            new = [a != b for a, b in zip(keys, [last, *keys], strict=False)]
            last = keys[-1] if keys else last
            yield batch.filter(pa.array(new, pa.bool_()))

    return lambda batches: run(distinct(batches))


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept.

    Texts are UTF-8 bytes and null is empty. Every byte is removed that is covered by a
    string of ``length`` bytes which also starts anywhere else, in the same text or another;
    all texts are judged as given, and matches never cross texts. ``kept`` are the other
    bytes in order, which may cut a character in two. Repeated rows are copies of each
    other, so of texts of ``length`` bytes or more nothing is kept. Null ids stay null.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), data.alias("text"),
        F.xxhash64(data).alias("k1"), F.xxhash64(F.lit(1), data).alias("k2"))
    spans = repeated_spans(rows.select("k1", "k2", "text"), length)
    joined = rows.join(spans, ["k1", "k2"], "left")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, listed in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                text, kept, at, spans_, gone = text.as_py(), [], 0, 0, 0
                for start, end in sorted(_numbers(listed, 2).tolist()):
                    if start > at or not spans_:
                        kept.append(text[at:start])
                        spans_, gone, at = spans_ + 1, gone + end - start, end
                    elif end > at:
                        gone, at = gone + end - at, end
                out.append((len(text), gone, spans_, b"".join([*kept, text[at:]])))
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return saved(joined.select("doc_id", "text", "listed").mapInArrow(removed, schema), "unique-texts")
