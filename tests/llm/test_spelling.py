"""Spelling variants against brute force. All words are made up."""

import random
import re
from collections import Counter

from genolake.llm import spelling

SCHEMA = "doc_id long, text string, word string, form string, n long"


def edited(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("abcéÀ")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def test_variants_lead_to_the_common_form(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdeéÀñ") for _ in range(rng.randint(5, 14))) for _ in range(25)]
    words = base * 40 + base[:3] * 600
    for word in base:
        once = edited(rng, word)
        words += [once] * rng.randint(1, 4) + [edited(rng, word)] * 2 + [edited(rng, once)] * rng.randint(1, 3)
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "1", "€", "\n"]).join(w if rng.random() < 0.8 else w.replace("a", "A") for w in words[i:i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "…", "a" * 300 + " " + "a" * 300 + " " + "a" * 299 + " " + "a" * 299]
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    links = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {}
    for word, others in links.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    assert sum(f is not None for f in form.values()) > 20
    found = spelling.variants(spark.createDataFrame([(i, t, "", "", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)).collect()
    assert len(found) == len(counts)
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (
            counts[r.word], len(links[r.word]), form[r.word], counts.get(form[r.word]), root)


def test_no_documents(spark):
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signatures_are_not_broadcast(spark, capsys):
    words = spark.range(2).selectExpr("if(id = 0, 'abcdefg', 'abcdefgh') as word", "if(id = 0, 30L, 2L) as n")
    pairs = spelling.near_words(words)
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {tuple(r) for r in pairs.collect()} == {("abcdefg", "abcdefgh", 2), ("abcdefgh", "abcdefg", 30)}
