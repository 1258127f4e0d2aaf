"""Importance resampling against brute force. All texts are made up."""

import hashlib
import math
import random
import re
import zlib

import pytest

from genolake.llm import resampling

SCHEMA = "doc_id long, text string, score string, weight long, n long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, percent, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    own, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((own, [r[1] for r in rows]), (wanted, target)):
        for text in texts:
            for f in features(text, longest)[1]:
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(own, wanted, strict=True)]
    out, drawn = [], []
    for r in rows:
        words, found = features(r[1], longest)
        weight = sum(gain[bucket(f)] for f in found) // max(1, len(found))
        score = None
        if r[0] is not None:
            h = int(hashlib.sha256(f"2024:{r[0]}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if len(words) >= 20:
                drawn.append((-score, r[0]))
        out.append((r[0], len(found), weight, score))
    drawn = sorted(drawn)[:percent * len(drawn) // 100]
    return out, [(n + 1, i, -s) for n, (s, i) in enumerate(drawn)]


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 50), (3, 100)])
def test_documents_like_the_target_are_drawn(spark, monkeypatch, longest, percent):
    monkeypatch.setattr(resampling, "HEAD_FEATURES", 30)
    monkeypatch.setattr(resampling, "PART_BYTES", 64)
    rng = random.Random(3)
    words = [f"W{i}" for i in range(60)] + ["Ünï", "ÀB-c", "it's", "x" * 200]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 60))), "s", 1, 1) for i in range(120)]
    rows += [(500, None, None, None, None), (501, "", "", 1, 1), (502, " .,", "", 1, 1), (None, rows[4][1], "", 1, 1), rows[7], rows[7]]
    target = [" ".join(rng.choice(words[:9]) for _ in range(40)) for _ in range(5)] + [None]
    found = resampling.resample(
        spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=percent, longest=longest, buckets=1000).collect()
    out, drawn = expected(rows, target, longest, percent, 1000)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in found), key=key) == sorted(out, key=key)
    assert sorted((r["rank"], r.doc_id, r.score) for r in found if r["rank"]) == drawn


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", "", 1, 1)], SCHEMA)
    assert resampling.resample(none, some).collect() == []
    assert [r["rank"] for r in resampling.resample(some, none).collect()] == [None]
