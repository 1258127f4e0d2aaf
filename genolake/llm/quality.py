"""Text quality by a word model of trusted text.

An interpolated Kneser-Ney model with modified discounts predicts each word from the one
before it. Words and pairs of words are counted over all trusted text and stay in tables
dealt by n-gram, so the model grows with its text. It is kept in back-off form: every n-gram
has one weight, and a text's log probability is the sum of the weights of the n-grams it
holds. The commonest n-grams are added up where the text is read; a fixed number of weights is
sent there. The others are scored by a join of the texts' counted n-grams with the weights.
Documents whose perplexity is high for their language are rejected.

Names of n-grams are random numbers that don't compress, so they are counted, weighed and
joined in parts, by the name of their first word. Only one part's exchanges are on disk at a
time; the texts are read once more for each part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import discard, saved
from genolake.operators.sizing import broadcast_if_small

# Bytes up to which the ids of trusted documents are broadcast.
TRUSTED_BROADCAST_BYTES = 64 << 20
# Bytes of text split into words at once, and pairs of words that a task counts together.
BLOCK_BYTES, HELD_PAIRS = 1 << 20, 1 << 21

# Parts that n-grams are dealt to, a power of two. More parts take less disk and more time.
PARTS = 2
# Weights that are sent to the texts, for all parts, and bits of a part's filter that tells most
# n-grams that the model lacks. Both sizes are fixed: a larger model sends more n-grams to the join.
COMMON_GRAMS, FILTER_BITS = 1 << 19, 1 << 26

_SPACE = re.compile(rb"[ \t\n\r\x0b\f]")
# An odd number with its inverse, and a number for each byte; names of words follow from them.
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_HASHES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 64, 256, np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Numbers and pieces of the texts, about BLOCK_BYTES at once; no word is cut."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while at < len(text):
            space = _SPACE.search(text, at + BLOCK_BYTES)
            end = space.start() if space else len(text)
            rows.append(row)
            pieces.append(text[at:end])
            size, at = size + end - at, end
            if size >= BLOCK_BYTES:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield rows, pieces


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` (bytes) starts, and a hash of it: a polynomial over random
    numbers for its bytes, taken for all words at once from running sums."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[data], [True]])))
    start, end = edges[::2], edges[1::2]
    up, down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_HASHES[data] * down)])
    return start, (sums[end] - sums[start]) * up[start]


def text_words(texts: list[bytes], langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit names of the words of all texts and the number of each word's text.

    An empty word stands before and after each text that has words. Languages share no names."""
    import xxhash

    seeds = {lang: xxhash.xxh64_intdigest(lang) for lang in set(langs)}
    seeds = np.array([seeds[lang] for lang in langs], np.uint64)
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for rows, pieces in _blocks(texts):
        start, hashes = _word_hashes(np.frombuffer(b" ".join(pieces), np.uint8))
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        found.append(hashes)
        owners.append(np.array(rows)[np.searchsorted(ends, start, "right")])
    owner = np.concatenate(owners)
    sizes = np.bincount(owner, minlength=len(texts))
    text = np.repeat(np.arange(len(texts)), np.where(sizes > 0, sizes + 2, 0))
    words = np.zeros(len(text), np.uint64)
    words[np.arange(len(owner)) + 2 * np.cumsum(sizes > 0)[owner] - 1] = np.concatenate(found)
    return _pairs(seeds[text], words), text


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of pairs of words: the XXH64 that ``F.xxhash64`` gives for the two names."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    name = np.full(len(first), 42, np.uint64)
    for word in (first, second):
        name = name + p5 + np.uint64(8) ^ _turned(word * p2, 31) * p1
        name = _turned(name, 27) * p1 + p4
        name = (name ^ name >> np.uint64(33)) * p2
        name = (name ^ name >> np.uint64(29)) * p3
        name ^= name >> np.uint64(32)
    return name


def _in_part(first: np.ndarray, part: int) -> np.ndarray:
    return first & np.uint64(PARTS - 1) == np.uint64(part)


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.astype(np.uint64).view(np.int64))


def pair_counts(docs: DataFrame, part: int | None = None) -> DataFrame:
    """(lang, first, second, n) over all texts of ``docs`` (lang, text as bytes), for one part
    of the first words or all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        langs: dict[str, int] = {}
        size = 0

        def sums() -> pa.RecordBatch:
            first, second, lang = map(np.concatenate, zip(*held, strict=True))
            _, at, n = np.unique(_pairs(first, second), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(langs), pa.string()).take(pa.array(lang[at])), _signed(first[at]), _signed(second[at]), pa.array(n.astype(np.int64))],
                ["lang", "first", "second", "n"])

        for batch in batches:
            own = batch.column(0).to_pylist()
            words, text = text_words([t or b"" for t in batch.column(1).to_pylist()], own)
            asked = text[1:] == text[:-1]
            if part is not None:
                asked &= _in_part(words[:-1], part)
            lang = np.array([langs.setdefault(x, len(langs)) for x in own], np.int32)
            held.append((words[:-1][asked], words[1:][asked], lang[text[:-1][asked]]))
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                yield sums()
                held, size = [], 0
        if held:
            yield sums()

    found = docs.mapInArrow(counted, "lang string, first bigint, second bigint, n bigint")
    return found.groupBy("lang", "first", "second").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame, n: str) -> DataFrame:
    """(lang, off): what is taken from counts of one, two and more."""
    few = counts.groupBy("lang").agg(*[F.count(F.when(F.col(n) == i, 1)).alias(f"n{i}") for i in (1, 2, 3, 4)])
    y = F.when(F.col("n1") > 0, F.col("n1") / (F.col("n1") + 2 * F.col("n2"))).otherwise(0.5)

    def off(i: int) -> Column:
        exact = F.when(F.col(f"n{i}") > 0, i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}")).otherwise(i - 1 + y)
        return F.greatest(F.lit(0.05), F.least(F.lit(i - 0.05), exact))

    return few.select("lang", F.array(off(1), off(2), off(3)).alias("off"))


def _off(n: str, off: str = "off") -> Column:
    return F.get(off, F.least(F.col(n), F.lit(3)).cast("int") - 1)


def word_model(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the weights of n-grams follow from: a row for each word and one for each language."""
    def end(word: str, *values) -> Column:
        names = ("before", "held", "after", "once", "twice", "often")
        return F.struct(F.col(word).alias("word"), *[F.lit(v).cast("bigint").alias(x) for x, v in zip(names, values, strict=True)])

    n = F.col("n")
    ends = pairs.select("lang", F.inline(F.array(
        end("second", 1, n, 0, 0, 0, 0),
        end("first", 0, 0, n, n == 1, n == 2, n > 2))))
    sums = [F.sum(c).alias(c) for c in ends.columns[2:]]
    words = saved(ends.groupBy("lang", "word").agg(*sums), "words")
    # A word's probability by itself follows from the number of different words before it.
    whole = words.join(F.broadcast(_discounts(words, "before")), "lang").groupBy("lang").agg(
        F.first("off").alias("before_off"), F.sum("before").alias("all"),
        (F.sum(_off("before")) / F.sum("before") / (F.count("*") + 1)).alias("rest"))
    languages = whole.join(_discounts(pairs, "n"), "lang").withColumn("unknown", F.log("rest"))
    return words, saved(languages, "languages")


def gram_weights(pairs: DataFrame, words: DataFrame, languages: DataFrame, part: int | None = None) -> DataFrame:
    """Weights (gram, weight, held) of the words and ``pairs`` of one part, or of all."""
    alone = (F.col("before") - _off("before", "before_off")) / F.col("all") + F.col("rest")
    # The part of the words after it that goes to those not seen there.
    spared = sum(F.col(c) * F.get("off", F.lit(i)) for i, c in enumerate(("once", "twice", "often"))) / F.col("after")
    words = words.join(F.broadcast(languages), "lang").select("word", "held", "rest", "after", "off", alone.alias("alone"), spared.alias("spared"))
    own = words if part is None else words.where(F.pmod("word", F.lit(PARTS)) == part)
    share = (F.col("n") - _off("n")) / F.col("after") / F.col("spared")
    follows = pairs.select("first", "second", "n").join(own.select(F.col("word").alias("first"), "after", "spared", "off"), "first")
    follows = follows.select("second", F.xxhash64("first", "second").alias("gram"), share.alias("share"), "n")
    follows = follows.join(words.select(F.col("word").alias("second"), "alone"), "second")
    return own.select(F.col("word").alias("gram"), F.log(F.col("alone") / F.col("rest") * F.col("spared")).alias("weight"), "held").unionByName(
        follows.select("gram", F.log(F.col("share") / F.col("alone") + 1).alias("weight"), F.col("n").alias("held")))


def model(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weights (gram, weight, held) of words and pairs, and (lang, unknown), the logarithm of
    an unknown word's probability.

    A text's log probability is ``unknown`` for each of its words and its end, plus the
    weights of all its words, its end and its pairs. ``held`` is how often the text counted
    for the model holds the n-gram."""
    words, languages = word_model(pairs)
    return gram_weights(pairs, words, languages), languages.select("lang", "unknown")


class CommonGrams:
    """The weights of the commonest n-grams of a part, and filters of all its n-grams and of
    those that the model's text holds more than once."""

    def __init__(self, *arrays: np.ndarray):
        self.grams, self.weights, self.held, self.known, self.repeated = arrays

    @staticmethod
    def of(weights: DataFrame) -> tuple[np.ndarray, ...]:
        """What the tasks need to know of a part's ``weights``."""
        # Counts are binned by their logarithm, so that few bins reach the driver.
        bins = weights.groupBy(F.floor(F.log2("held") * 8).alias("bin")).count().collect()
        least, room = None, COMMON_GRAMS // PARTS
        for size, n in sorted(map(tuple, bins), reverse=True):
            if n > room:
                break
            least, room = size, room - n
        common = weights.where(F.floor(F.log2("held") * 8) >= F.lit(least)).select("gram", "weight", "held").toArrow()
        order = np.argsort(common["gram"].to_numpy())
        arrays = [common[c].to_numpy()[order] for c in ("gram", "weight", "held")]
        # The lowest bits tell the part.
        place = F.pmod(F.shiftright("gram", 8), F.lit(FILTER_BITS))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
        met = weights.groupBy(F.floor(place / 64).cast("int").alias("word")).agg(
            F.bit_or(bit).alias("known"), F.bit_or(F.when(F.col("held") > 1, bit).otherwise(0)).alias("repeated")).toArrow()
        for name in ("known", "repeated"):
            bits = np.zeros(FILTER_BITS // 64, np.int64)
            bits[met["word"].to_numpy()] = met[name].to_numpy()
            arrays.append(bits)
        return tuple(arrays)

    def split(self, grams: np.ndarray, n: np.ndarray, trusted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each of ``grams`` gains if it is a common one, and which others may gain.

        In a trusted text an n-gram gains only if other texts of the model hold it too."""
        at = np.minimum(np.searchsorted(self.grams, grams), max(0, len(self.grams) - 1))
        common = self.grams[at] == grams if len(self.grams) else np.zeros(len(grams), bool)
        gain, at = np.zeros(len(grams)), at[common]
        gain[common] = np.where(trusted[common] & (n[common] >= self.held[at]), 0.0, self.weights[at] * n[common])
        place = grams >> 8 & (64 * len(self.known) - 1)
        bits = np.where(trusted, self.repeated[place >> 6], self.known[place >> 6])
        return gain, ~common & (bits >> (place & 63) & 1 == 1)


def text_grams(texts: DataFrame, common, part: int) -> DataFrame:
    """(key, trusted, gram, n, gain) for one part of the n-grams of ``texts`` (key, trusted,
    lang, text as bytes).

    One row of each text has the ``gain`` from n-grams in ``common`` (broadcast, see
    ``CommonGrams.of``); the others say how often it holds each n-gram that the model may know."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = CommonGrams(*common.value)
        for batch in batches:
            keys, trusted = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            words, text = text_words([t or b"" for t in batch.column(3).to_pylist()], batch.column(2).to_pylist())
            inside = np.flatnonzero(text[1:] == text[:-1])
            single, double = inside[_in_part(words[inside + 1], part)], inside[_in_part(words[inside], part)]
            grams = np.concatenate([words[single + 1], _pairs(words[double], words[double + 1])])
            text = np.concatenate([text[single], text[double]])
            # Names that differ from text to text tell how often a text holds each n-gram.
            salt = np.arange(len(keys), dtype=np.uint64)
            _, at, n = np.unique(grams ^ _pairs(salt, salt)[text], return_index=True, return_counts=True)
            order = np.argsort(at)  # rows of a text side by side take less room
            at, n = at[order], n[order]
            grams, text = grams[at].view(np.int64), text[at]
            gain, others = sent.split(grams, n, trusted[text])
            taken = np.concatenate([np.arange(len(keys)), text[others]])
            gains = np.concatenate([np.bincount(text, gain, len(keys)), np.zeros(others.sum())])
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[taken]), pa.array(trusted[taken]),
                pa.array(np.concatenate([keys, grams[others]])),  # the row of the gain goes where its key leads
                pa.array(np.concatenate([np.zeros(len(keys), np.int32), n[others].astype(np.int32)])),
                pa.array(gains, mask=np.arange(len(taken)) >= len(keys)),
            ], ["key", "trusted", "gram", "n", "gain"])

    return texts.mapInArrow(counted, "key bigint, trusted boolean, gram bigint, n int, gain double")


def judge(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, margin: float = 1.05, prior: float = 30.0,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang, perplexity, threshold, kept.

    Each language's model is counted from all documents whose id is in ``trusted_ids``
    (doc_id). A document is kept unless its perplexity exceeds ``margin`` times the
    ``quantile`` of the trusted documents' in its language. For a trusted document, n-grams
    that no other one holds count as unseen, so that it is measured like any other text.
    Perplexity is per word; ``prior`` words of average trusted text are counted in, so that
    a few unusual words do not condemn a short text. Null and empty texts thus get the
    average and are kept.

    A null language is a language of its own. Documents in a language without trusted text
    are kept, with null perplexity and threshold. Repeated rows are judged alike.
    """
    ids = broadcast_if_small(trusted_ids.select(F.col("doc_id").cast("bigint")).distinct().withColumn("marked", F.lit(True)), TRUSTED_BROADCAST_BYTES)
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).join(ids, "doc_id", "left").withColumn("trusted", F.col("marked").isNotNull())
    # Scores belong to a document and its text, so that repeated ids and rows do no harm.
    rows = rows.withColumn("key", F.xxhash64("doc_id", "lang", "text"))
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    sizes = saved(rows.select("key", "doc_id", "lang", "trusted", (words + (words > 0).cast("int")).alias("words")), "text-sizes")
    texts = rows.select("key", "trusted", "lang", F.col("text").cast("binary").alias("text"))
    marked = texts.where("trusted").select("lang", "text")
    pairs = [saved(pair_counts(marked, part), "pair-counts") for part in range(PARTS)]
    words, languages = word_model(reduce(DataFrame.unionByName, pairs))
    own = F.col("weight").isNull() | F.col("trusted") & (F.col("n") >= F.col("held"))
    gain = F.coalesce("gain", F.when(own, 0.0).otherwise(F.col("n") * F.col("weight")))
    gains = []
    for part in range(PARTS):
        weights = saved(gram_weights(pairs[part], words, languages, part), "weights")
        discard(pairs[part])
        common = docs.sparkSession.sparkContext.broadcast(CommonGrams.of(weights))
        found = text_grams(texts, common, part).join(weights, "gram", "left")
        gains.append(saved(found.groupBy("key").agg(F.sum(gain).alias("gain")), "gains"))
        common.unpersist()
        discard(weights)
    discard(words)
    copies = sizes.groupBy("key").agg(F.count("*").alias("copies"))
    gains = reduce(DataFrame.unionByName, gains).groupBy("key").agg(F.sum("gain").alias("gain"))
    gains = gains.join(copies, "key").select("key", (F.col("gain") / F.col("copies")).alias("gain"))
    loss = -(F.col("words") * F.col("unknown") + F.coalesce("gain", F.lit(0.0)))
    scored = saved(sizes.join(gains, "key", "left").join(F.broadcast(languages), "lang", "left").select(
        "doc_id", "lang", "trusted", "words", loss.alias("loss")), "losses")
    trusted = scored.where("trusted")
    average = trusted.groupBy("lang").agg((F.sum("loss") / F.sum("words")).alias("average"))
    perplexity = F.exp((F.col("loss") + F.lit(prior) * F.col("average")) / (F.col("words") + F.lit(prior)))
    limits = trusted.join(average, "lang").groupBy("lang").agg(
        F.first("average").alias("average"),
        (F.percentile_approx(perplexity, F.lit(quantile), F.lit(10_000)) * margin).alias("threshold"))
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "lang", perplexity.alias("perplexity"), "threshold",
        F.coalesce(perplexity <= F.col("threshold"), F.lit(True)).alias("kept"))
