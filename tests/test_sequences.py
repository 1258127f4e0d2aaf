"""Species and markers told from bases, against plain Python."""

import itertools
import random

PAIRS = str.maketrans("ACGT", "TGCA")


def words(texts, length):
    """Distinct words of made-up sequences; a word is the smaller one of its two strands."""
    found = {t[i:i + length] for t in texts for i in range(len(t) - length + 1)}
    return {min(w, w[::-1].translate(PAIRS)) for w in found if set(w) <= set("ACGT")}


def fasta(texts, width=11):
    lines = ("\n".join(t[i:i + width] for i in range(0, len(t), width)) for t in texts)
    return "".join(f">{n}\n{body}\n" for n, body in enumerate(lines)).encode()


def made_up(rng, letters="ACGT"):
    return ["".join(rng.choices(letters, k=rng.choice((0, 5, 40, 90)))) for _ in range(3)]


def test_catalog_changes(spark):
    from genolake.operators.catalog import catalog_changes

    schema = "accession string, b string, a int"
    before = spark.createDataFrame([("same", None, 1), ("gone", "x", 1), ("two", "x", None), ("one", "x ", 2)], schema)
    after = spark.createDataFrame([("same", None, 1), ("new", "x", 1), ("two", None, 1), ("one", "x", 2)], schema)
    got = {r.accession: (r.change, r.changed_columns) for r in catalog_changes(before, after).collect()}
    assert got == {"gone": ("dropped", None), "new": ("added", None), "two": ("changed", ["a", "b"]), "one": ("changed", ["b"])}
