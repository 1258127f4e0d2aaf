"""Drawing documents that resemble a target text, by importance resampling.

Every run of consecutive words is a feature and falls into a bucket by its CRC-32. A bucket
that is commoner in the target than in the corpus raises the weight of the documents that
use it, and documents are drawn by weight and a fixed share of chance.

The vocabulary has a head and a tail. CRC states of frequent words, and of frequent runs,
are worked out once and sent to every task; a run that starts with a known one goes on from
its state. All other features take the CRC of their own bytes. Both ways give the same
number, so the totals of the buckets are exact whatever the head holds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genolake.llm.intermediate import saved

# Features in the head, and the longest ones it takes: 64 Ki features of 64 bytes are 4 MiB.
HEAD_FEATURES, HEAD_BYTES = 1 << 16, 64
# Distinct features that a task counts before it passes the frequent ones on. A feature
# passes with more than one in HEAD_SHARE of what was counted, so no more than that pass.
COUNTED_FEATURES, HEAD_SHARE = 1 << 20, 1 << 16
# Bytes of text taken apart at once.
PART_BYTES = 1 << 20

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """Words of UTF-8 ``text`` in lists: runs of ASCII letters and digits and of all other
    characters beyond ASCII, with A to Z in lower case."""
    at = 0
    while at < len(text):
        part = text[at:at + PART_BYTES].lower().translate(_PLAIN)
        if at + len(part) < len(text):
            end = part.rfind(b" ") + 1
            if not end:  # one word fills the part: take it whole
                rest = text[at:].lower().translate(_PLAIN)
                end = rest.find(b" ") + 1 or len(rest)
                part = rest
            part = part[:end]
        at += len(part)
        yield part.split()


def _runs(parts: Iterator[list[bytes]], longest: int) -> Iterator[tuple[int, list[tuple[bytes, ...]]]]:
    """(number of words, runs of 2 to ``longest`` words that end in them) for each list."""
    before: list[bytes] = []
    for words in parts:
        both = before + words
        runs = []
        for n in range(2, longest + 1):
            start = max(0, len(before) - n + 1)
            end = max(start, len(both) - n + 1)
            runs += zip(*[both[start + i:end + i] for i in range(n)], strict=True)
        before = both[len(both) - longest + 1:] if longest > 1 else []
        yield len(words), runs


class Crcs(dict):
    """CRC-32 of features: of known ones from the table, of others from their bytes."""

    def __missing__(self, feature):
        if isinstance(feature, bytes):
            return zlib.crc32(feature)
        known = dict.get(self, feature[:-1] if len(feature) > 2 else feature[0])
        if known is None:
            return zlib.crc32(b" ".join(feature))
        return zlib.crc32(b" " + feature[-1], known)


def _features(text: bytes, longest: int, crcs: Crcs) -> tuple[int, np.ndarray]:
    """Number of words, and CRC-32 of every feature of a text."""
    found, n_words = [], 0
    for words in words_of(text):
        found.append(np.fromiter(map(crcs.__getitem__, words), np.int64, len(words)))
        n_words += len(words)
    if longest > 1:
        for _, runs in _runs(words_of(text), longest):
            found.append(np.fromiter(map(crcs.__getitem__, runs), np.int64, len(runs)))
    return n_words, np.concatenate(found) if found else np.zeros(0, np.int64)


def frequent_features(texts: DataFrame, longest: int) -> dict:
    """CRC states of the features that are frequent in ``texts`` (text binary), by counts over all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def frequent() -> pa.RecordBatch:
            least = sum(counts.values()) / HEAD_SHARE
            kept = [(f if isinstance(f, bytes) else b" ".join(f), n) for f, n in counts.items() if n > least]
            kept = [(f, n) for f, n in kept if len(f) <= HEAD_BYTES]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], ["feature", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in words_of(text.as_py()):
                    counts.update(words)
                if longest > 1:
                    for _, runs in _runs(words_of(text.as_py()), longest):
                        counts.update(runs)
                if len(counts) > COUNTED_FEATURES:
                    yield frequent()
        yield frequent()

    found = texts.mapInArrow(counted, "feature binary, n bigint").groupBy("feature").agg(F.sum("n").alias("n"))
    head = {}
    for row in found.orderBy(F.desc("n"), "feature").limit(HEAD_FEATURES).collect():
        words = tuple(bytes(row.feature).split(b" "))
        head[words if len(words) > 1 else words[0]] = zlib.crc32(row.feature)
    return head


def bucket_totals(texts: DataFrame, longest: int, buckets: int, head) -> np.ndarray:
    """How often each bucket is met in all ``texts`` (text binary). ``head`` is a broadcast
    table of CRC states."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, crcs = np.zeros(buckets, np.int64), Crcs(head.value)
        for batch in batches:
            for text in batch.column(0):
                found += np.bincount(_features(text.as_py(), longest, crcs)[1] % buckets, minlength=buckets)
        met = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(found[met])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    rows = texts.mapInArrow(totals, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row per bucket
        out[row.bucket] = row.n
    return out


def _weights(docs: DataFrame, gains: np.ndarray, longest: int, head) -> DataFrame:
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crcs = Crcs(head.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words, found = _features(text.as_py(), longest, crcs)
                rows.append((n_words, len(found), int(gains[found % len(gains)].sum()) // max(1, len(found))))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _noise(doc_id: Column, seed: int) -> Column:
    """A Gumbel deviate in thousandths, fixed by seed and identifier."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
    least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score, rank.

    Features are runs of 1 to ``longest`` words. The gain of a bucket is 1000 times the
    logarithm of its share in ``target`` (same text column) over its share in ``docs``, both
    with one added to each bucket; weight is the mean gain of a document's features, and score
    adds the chance. All are rounded down. Of the N documents with ``least_words`` words or
    more, the ``percent`` * N / 100 best scores are drawn and ranked from 1, ties by smaller
    doc_id; rank is null for the others. Null and empty texts have no features and weight 0.
    Rows without doc_id count in the totals but have no score and are not drawn. Repeated
    rows each take part. Empty tables give no rows. Other columns are ignored.

    What reaches the driver has a fixed bound: the head, one number per bucket, and one
    count per distinct score, which lie within some ten thousand.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), data.alias("text"))
    head = spark.sparkContext.broadcast(frequent_features(rows.select("text"), longest))
    own = bucket_totals(rows.select("text"), longest, buckets, head)
    wanted = bucket_totals(target.select(data.alias("text")), longest, buckets, head)
    gains = np.floor(1000.0 * np.log(
        (wanted + 1.0) * float(own.sum() + buckets) / ((own + 1.0) * float(wanted.sum() + buckets)))).astype(np.int64)
    scored = saved(_weights(rows, gains, longest, head).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scored")

    counts = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("n"))
    counts = sorted(((r.score, r.n) for r in counts.collect() if r.score is not None), reverse=True)
    wanted_rows = sum(n for _, n in counts) * percent // 100
    above, before = [], 0
    for score, n in counts:
        if before >= wanted_rows:
            break
        above.append((score, before))
        before += n
    lowest = above[-1][0] if above else None
    near = (F.col("n_words") >= least_words) & (F.col("score") >= F.lit(lowest).cast("bigint"))
    near = F.coalesce(near, F.lit(False))
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    firsts = spark.createDataFrame(above, "score bigint, before bigint")
    drawn = scored.where(near).withColumn("place", place).join(F.broadcast(firsts), "score")
    rank = F.col("before") + F.col("place")
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = drawn.select(*columns, F.when(rank <= wanted_rows, rank).alias("rank"))
    return drawn.unionByName(scored.where(~near).select(*columns, F.lit(None).cast("bigint").alias("rank")))
