"""Grouping of spelling variants: words that differ by one letter, led by the common form.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
As multisets of letters, near words of equal length differ in two places, and near words
whose lengths differ by one differ in one place. Signatures find them exactly (PartEnum):
the letters are dealt into groups, so the differences lie in one or two groups, and a word
has one signature for each choice of groups to leave out. Near words agree in one of them.
An edit also leaves one half of a word as it is, so each signature holds a half as well,
which keeps words apart that share letters only. What agrees is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import discard, saved

# Groups of letters for words of equal length and for those whose lengths differ by one.
REPLACED_GROUPS, INSERTED_GROUPS = 4, 3
# Distinct words that a task counts before it passes them on, and bytes of text taken apart at once.
COUNTED_WORDS, PART_BYTES = 1 << 18, 1 << 20
# Words signed at once, which keeps their arrays small.
SIGNED_WORDS = 4096

# Letters by how common they are in European languages, so that each group gets its share.
_COMMON = "entaiohrsulcdfgbmzwyqxvpkj"

# In UTF-8, U+00C0 to U+00FF start with C3; these are the characters with another first byte.
_FOREIGN = re.compile(rb"[\xC2\xC4-\xF4][\x80-\xBF]+")
_BREAKS = bytes(b for b in range(128) if not chr(b).isalpha())
_PLAIN = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))


def letter_runs(text: bytes) -> Iterator[list[bytes]]:
    """Runs of the letters A to Z, a to z and U+00C0 to U+00FF in UTF-8 ``text``, in lists;
    only A to Z become lower case."""
    at = 0
    while at < len(text):
        end = at + PART_BYTES
        while end < len(text) and (text[end] >= 128 or chr(text[end]).isalpha()):
            end += 1  # cut no run and no character
        yield _FOREIGN.sub(b" ", text[at:end]).lower().translate(_PLAIN).split()
        at = end


def _counted(least_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def long_enough() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) - w.count(b"\xC3") >= least_letters]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.binary()).cast(pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in letter_runs(text.as_py()):
                    counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    yield long_enough()
        yield long_enough()

    return run


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered over all 64-bit numbers, different ones apart."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def _letter_groups(groups: int) -> np.ndarray:
    """Group of each letter by code point: common letters in turn, the others by their code."""
    dealt = np.arange(256) % groups
    for place, letter in enumerate(_COMMON):
        dealt[ord(letter)] = place % groups
    return dealt


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the word, signature, size) for each signature; size is the word's length in
    those that join words whose lengths differ by one, else 0."""
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(letters)) - np.repeat(first[:-1], sizes)
    values = _mixed(np.arange(1, 257, dtype=np.uint64))[letters]
    powers = np.cumprod(np.full(int(sizes.max()), 0xD6E8FEB86659FD93, np.uint64))
    zero = np.zeros(1, np.uint64)
    from_start = np.concatenate([zero, np.cumsum(values * powers[place])])
    from_end = np.concatenate([zero, np.cumsum(values * powers[np.repeat(sizes, sizes) - 1 - place])])
    whole = np.add.reduceat(values, first[:-1])
    out = []
    # Words of equal length; the shorter one of two; the longer one, split as the shorter is.
    for kind, groups, shorter in ((0, REPLACED_GROUPS, sizes), (1, INSERTED_GROUPS, sizes), (1, INSERTED_GROUPS, sizes - 1)):
        dealt = _letter_groups(groups)[letters]
        sums = [np.add.reduceat(np.where(dealt == g, values, np.uint64(0)), first[:-1]) for g in range(groups)]
        half = shorter // 2
        halves = (from_start[first[:-1] + half] - from_start[first[:-1]],
                  from_end[first[1:]] - from_end[first[1:] - (shorter - half)])
        for left_out in combinations(range(groups), 2 - kind):
            kept = whole - sum(sums[g] for g in left_out)
            for side, same in enumerate(halves):
                choice = np.uint64(((kind * 2 + side) * groups + left_out[0]) * groups + left_out[-1])
                key = _mixed(_mixed(_mixed(kept) + same) + (shorter.astype(np.uint64) << np.uint64(8)) + choice)
                out.append((np.arange(len(words)), key.view(np.int64), sizes * kind))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SIGNED_WORDS):
            part = batch.slice(at, SIGNED_WORDS)
            rows, keys, sizes = signatures(part.column(0).to_pylist())
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), part.column(0).take(taken), part.column(1).take(taken), pa.array(sizes.astype(np.int32))],
                ["signature", "word", "n", "size"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct ``words`` (word, n) that one inserted,
    deleted or replaced letter makes equal, in both directions."""
    signed = words.mapInArrow(_signed, "signature bigint, word string, n bigint, size int")
    # The planner takes the signatures for as small as the compressed words and would broadcast them.
    a, b = signed.alias("a"), signed.hint("merge").alias("b")
    ordered = F.expr("a.size < b.size or (a.size = 0 and b.size = 0 and a.word < b.word)")
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & ordered & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = pairs.select(F.explode(F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
    )).alias("pair"))
    return pairs.select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word that the forms lead to. Each round
    doubles the steps taken; a form is several times commoner than its word, so few are needed."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(roots)
        roots = stepped.select("word", "root")
        roots._saved_path = stepped._saved_path
        if stepped.where("moved").isEmpty():
            return roots


def variants(
    docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10, text_col: str = "text",
) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower case, of
    ``least_letters`` letters or more, met ``least_count`` times or more over all texts (n).
    Of the ``n_near`` words that are one letter away, the commonest (of equals the first by
    code point) is the form if it is met ``ratio`` times as often or more (``form_n``), else
    form is null. ``root`` is where the forms lead, the word itself if it has none. Null and
    empty texts hold no words, repeated rows count again, an empty table gives no rows, and
    other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_counted(least_letters), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(counts.where(F.col("n") >= least_count), "words")
    links = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    linked = saved(words.join(links, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(-F.col("best.rank") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("led")), "near-words")
    discard(words)
    roots = _roots(linked.where("led is not null").select("word", "led.form"))
    return linked.join(roots.hint("merge"), "word", "left").select(
        "word", "led.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "led.form_n")
