"""Runs of words that earlier documents have, against brute force. All texts are made up."""

import random

import pytest

from genolake.llm import phrases

SCHEMA = "doc_id long, text string, owner long, k1 string, flags string"


def made_rows():
    rng = random.Random(11)
    words = ["w%d" % i for i in range(400)] + ["é", "ÄÖ", "x," * 30]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, line = text(40), text(14)
    texts = [text(rng.randint(1, 120)) for _ in range(30)]
    texts += [f"{text(9)} {shared} {text(7)}" for _ in range(5)] + [f"{text(i)}\n{line}\t {text(20)}" for i in range(12)]
    texts += [shared, shared, line, " ".join(["one"] * 50), " ".join(["one"] * 30), texts[2], texts[2] + " more", texts[4].replace(" ", "  \n")]
    texts += [None, "", " \t", "alone"]
    rng.shuffle(texts)
    made = [(i * 3, t, 1, "x", None) for i, t in enumerate(texts)]
    return [*made, made[5], made[7], (made[8][0], made[9][1], None, None, None), (None, shared, None, None, None), (None, text(30), 1, "", "")]


def expected(rows, length):
    last = 2**63
    split = [(r[1] or "").split() for r in rows]
    first = {}
    for r, words in zip(rows, split, strict=True):
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, last), last if r[0] is None else r[0])
    out = []
    for r, words in zip(rows, split, strict=True):
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < (last if r[0] is None else r[0]):
                gone.update(range(i, i + length))
        out.append((r[0] is None, r[0] or 0, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("pack,length", [(1 << 20, 13), (200, 13), (50, 6)])
def test_phrases_of_earlier_documents_go(spark, monkeypatch, pack, length):
    monkeypatch.setattr(phrases, "PACK_WORDS", pack)
    monkeypatch.setattr(phrases, "SHARD_BYTES", pack * 10)
    rows = made_rows()
    found = phrases.without_earlier_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), length).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in found) == expected(rows, length)


def test_long_text_is_taken_apart_whole(monkeypatch):
    text = ("ab c  déf\n" * 50 + "g" * 40).encode()
    monkeypatch.setattr(phrases, "PART_BYTES", 7)
    assert [w for part in phrases.words_of(text) for w in part] == text.split()


def test_no_documents(spark):
    assert phrases.without_earlier_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
