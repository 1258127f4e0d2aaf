"""Corpus jobs against brute force, on small rows that hold the odd cases: null and empty
texts, texts of white space, repeated rows, null identifiers and clashing column names.
All texts and conversations here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from genolake.llm import chat, exact, mixing, packing, quality, simhash, substrings, topk, urls, webtext

SCHEMA = "doc_id long, text string, lang string, source string, hash long, kept string"


def texts():
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 200))) for _ in range(40)]
    made += [made[0], made[1].replace(" ", "\n\t"), made[2] + " x", made[3] + made[4], made[5] * 3]
    return made + [None, "", " ", "  \n", "ÄÖ é", "Word", "word"]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "en", "web", 1, "x") for i, t in enumerate(texts())]
    return [*made, made[3], (None, made[6][1], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(value):
    return re.sub(r"[\x20\x09-\x0D]+", " ", value or "")


def test_exact_duplicates(docs, rows):
    found = exact.exact_duplicates(docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault(hashlib.sha256(plain(r[1]).encode()).hexdigest(), []).append(r[0])
    assert sorted((r.text_sha256, r.doc_id is None, r.doc_id or 0) for r in found) == sorted(
        (k, i is None, i or 0) for k, ids in groups.items() for i in ids)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups)


def test_first_of_equal_texts_keeps_columns_and_one_row_of_each(docs, rows):
    kept = exact.first_of_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(plain(r.text) for r in kept.collect()) == sorted({plain(r[1]) for r in rows})


def test_documents_may_have_a_column_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a", 7), (2, "a", 1), (3, "b", 2)], "doc_id long, text string, dropped_id long")
    assert sorted(r.doc_id for r in exact.first_of_equal_texts(docs).collect()) == [1, 3]


def test_trie_separates_texts_and_spills_subtrees():
    trie = exact.PatriciaTrie()
    for i, key in enumerate([b"abc", b"abd", b"ab", b"", b"abc", b"b"]):
        trie.insert(key, 9 - i)
    first = list(trie.drain(trie.largest()))
    assert sorted(first) == [(b"ab", 7, 1), (b"abc", 5, 2), (b"abd", 8, 1)]
    assert sorted(trie.drain()) == [(b"", 6, 1), (b"b", 4, 1)] and trie.held == 0


def test_near_duplicates(docs, rows):
    prints = [simhash.simhash((r[1] or "").encode()) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    ids = {k: min((r[0] for r, x in zip(rows, root, strict=True) if x == k and r[0] is not None), default=None) for k in set(root)}
    found = simhash.near_duplicates(docs).collect()
    key = lambda t: tuple((x is None, x or 0) for x in t)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=key) == sorted(
        ((r[0], p, ids[k]) for r, p, k in zip(rows, prints, root, strict=True)), key=key)


def test_trie_walk_finds_every_close_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *[base ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for b, c in rng.integers(0, 64, (9, 2))]]))
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(values, np.array([0]), np.array([len(values)]), 3) for i, j in zip(a, b, strict=True)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 3}


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack(docs, path, capacity=64).collect()
    expected = []
    for r in rows:
        ids = np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(r[0] or -1, k, a, zlib.crc32(ids[a:a + 64].tobytes())) for k, a in enumerate(range(0, len(ids), 64))]
    assert sorted((r.doc_id or -1, r.piece, r.start, zlib.crc32(r.ids)) for r in found) == sorted(expected)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 1


@pytest.mark.parametrize("most", [substrings.MIDDLE_STARTS, 100, 0])
def test_repeated_passages(docs, rows, monkeypatch, most):
    monkeypatch.setattr(substrings, "MIDDLE_STARTS", most)
    data, length = [(r[1] or "").encode() for r in rows], 60
    seen = {}
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    expected = []
    for t in data:
        gone = [any(seen[t[s:s + length]] > 1 for s in range(max(0, i - length + 1), min(i, len(t) - length) + 1)) for i in range(len(t))]
        expected.append((len(t), sum(gone), sum(a and not b for a, b in zip(gone, [False, *gone], strict=False)),
                         bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    found = substrings.without_repeats(docs, length).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(np.float32(x)) for x in rng.normal(size=4)] for _ in range(60)] + [[0.5, 0.5, 0.5, 0.5]] * 20
    # Components far beyond the others, whose products pass 64 bits when summed.
    vectors += [[4096.5, -3000.0, 1e6, 2.0], [1e6, 1e6, -1e6, 0.1]]
    made = list(enumerate(vectors)) + [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, []), (None, vectors[0])]
    df = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    found = topk.nearest(df, F.col("vec_id") % 10 == 0, k=5).collect()
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    expected = []
    for q in range(0, 82, 10):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(82) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("common", [1 << 19, 20, 0])
def test_scores_do_not_depend_on_what_is_sent_to_the_texts(spark, docs, monkeypatch, common):
    found = lambda: sorted((r.doc_id or -1, round(r.perplexity or 0, 6), r.kept) for r in quality.judge(docs, spark.range(0, 40, 2).withColumnRenamed("id", "doc_id")).collect())
    expected = found()
    monkeypatch.setattr(quality, "COMMON_GRAMS", common)
    monkeypatch.setattr(quality, "FILTER_BITS", 64)
    assert found() == expected


def test_perplexity_follows_from_the_plain_model(spark):
    """Against interpolated Kneser-Ney counted in plain Python; the words are made up."""
    rng = random.Random(8)
    texts = [" ".join(rng.choice("a b c d e f g h".split()) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    trusted = [["", *t.split(), ""] for t in texts[:20]]
    pairs = {}
    for words in trusted:
        for pair in zip(words, words[1:]):
            pairs[pair] = pairs.get(pair, 0) + 1
    before = {}
    for _, b in pairs:
        before[b] = before.get(b, 0) + 1

    def discounts(counts):
        n = [sum(c == i for c in counts) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        return [max(0.05, min(i - 0.05, i - (i + 1) * y * n[i + 1] / n[i] if n[i] else i - 1 + y)) for i in (1, 2, 3)]

    one, two = discounts(before.values()), discounts(pairs.values())
    unknown = sum(one[min(c, 3) - 1] for c in before.values()) / sum(before.values()) / (len(before) + 1)

    def chance(a, b):
        alone = unknown + ((before[b] - one[min(before[b], 3) - 1]) / sum(before.values()) if b in before else 0)
        after = [c for (x, _), c in pairs.items() if x == a]
        own = pairs.get((a, b), 0)
        return ((own - two[min(own, 3) - 1]) if own else 0) / sum(after) + sum(two[min(c, 3) - 1] for c in after) / sum(after) * alone

    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.perplexity for r in quality.judge(df, spark.range(20).withColumnRenamed("id", "doc_id"), prior=0.0).collect()}
    for i in range(20, 40):
        words = ["", *texts[i].split(), ""]
        loss = -sum(np.log(chance(a, b)) for a, b in zip(words, words[1:]))
        assert found[i] == pytest.approx(np.exp(loss / (len(words) - 1)), rel=1e-6)


def test_quality_rejects_odd_text_and_keeps_clean(spark):
    rng = random.Random(1)
    words = ["the", "of", "and", "water", "river", "stone", "green", "light", "under", "morning"]
    clean = [" ".join(rng.choice(words) for _ in range(80)) + "." for _ in range(120)]
    odd = ["".join(rng.choice("#%&$|<>{}") for _ in range(300)) for _ in range(10)]
    made = [(i, t, "en") for i, t in enumerate(clean + odd)] + [(500, None, "en"), (501, "", None), (502, "unlabelled", "xx"), (None, clean[0], "en")]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = quality.judge(df, spark.range(60).withColumnRenamed("id", "doc_id")).collect()
    assert len(found) == len(made)
    rejected = {r.doc_id for r in found if not r.kept}
    assert rejected == set(range(120, 130))  # the clean half without labels was held out


def test_quality_rejects_well_spelt_words_in_odd_order(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    clean = []
    for _ in range(120):  # each word is followed by one of three
        at, text = rng.randrange(60), []
        for _ in range(150):
            text.append(words[at])
            at = (at * 7 + rng.choice((1, 5, 11))) % 60
        clean.append(" ".join(text))
    shuffled = [" ".join(rng.sample(t.split(), 150)) for t in clean[:10]]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(clean + shuffled)], "doc_id long, text string, lang string")
    found = quality.judge(df, spark.range(60).withColumnRenamed("id", "doc_id")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(120, 130))


def test_language_model_sums_to_one(spark):
    df = spark.createDataFrame([("en", t.encode()) for t in ("a b a c", "b a b", "c c a", "a b", "d")], "lang string, text binary")
    pairs = quality.pair_counts(df)
    weights, unknown = quality.model(pairs)
    weight, unknown = {r.gram: r.weight for r in weights.collect()}, unknown.first().unknown
    less, counts = quality._discounts(pairs, "n").first().off, pairs.withColumn("pair", F.xxhash64("first", "second")).collect()
    spared = {}
    for word in {r.first for r in counts}:
        n = [r.n for r in counts if r.first == word]
        spared[word] = sum(less[min(x, 3) - 1] for x in n) / sum(n)
    followed = {(r.first, r.second): weight[r.pair] for r in counts}
    for before, part in spared.items():
        known = [np.exp(unknown + weight[w] + followed.get((before, w), 0.0)) * part / spared[w] for w in spared]
        assert sum(known) + np.exp(unknown) * part == pytest.approx(1)


def test_words_are_named_alike_wherever_they_stand(monkeypatch):
    made = [(t or "").encode() for t in texts()]
    for size in (1 << 20, 50):  # whole texts at once, and a few words
        monkeypatch.setattr(quality, "BLOCK_BYTES", size)
        names, text = quality.text_words(made, ["en"] * len(made))
        known = {}
        for i, t in enumerate(made):
            words = [b"", *t.split(), b""] if t.split() else []
            own = names[text == i].tolist()
            assert len(own) == len(words)
            assert all(known.setdefault(w, n) == n for w, n in zip(words, own))
        assert len(set(known.values())) == len(known)


def test_parts_of_the_language_model_make_up_the_whole(spark):
    df = spark.createDataFrame([("en", t.encode()) for t in ("a b a c", "b a b", "c c a", "a b", "d e f g")], "lang string, text binary")
    pairs = quality.pair_counts(df)
    words, languages = quality.word_model(pairs)
    whole = sorted(map(tuple, quality.gram_weights(pairs, words, languages).collect()))
    parts = [quality.gram_weights(quality.pair_counts(df, i), words, languages, i).collect() for i in range(quality.PARTS)]
    assert max(map(len, parts)) < len(whole)
    assert sorted(tuple(r) for part in parts for r in part) == whole


def test_mixing_meets_targets(spark, docs, rows):
    made = [(i, "word " * (1 + i % 3), "ab"[i % 5 == 0], "xyz"[i % 3]) for i in range(600)]
    df = spark.createDataFrame(made, "doc_id long, text string, source string, lang string")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": 0.0}
    found = mixing.mix(df, {"source": F.col("source"), "lang": F.col("lang")}, targets, scarce=0.0)
    due = found.groupBy("row.source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()
    assert due[0].t == pytest.approx(due[1].t, rel=1e-2)
    due = [r.t for r in found.groupBy("row.lang").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()]
    assert max(due) == pytest.approx(min(due), rel=1e-2)
    everything = mixing.mix(docs, {"source": F.col("source")}, {"source": 1.0})
    assert everything.count() == len(rows) and everything.select("row.*").columns == docs.columns


def test_mixing_meets_targets_of_a_small_source(spark):
    df = spark.createDataFrame([(i, "word", "ab"[i % 25 < 2]) for i in range(500)], "doc_id long, text string, source string")
    found = mixing.mix(df, {"source": F.col("source")}, {"source": {"a": 0.5, "b": 0.5}})
    due = {r.source: r.t for r in found.groupBy("row.source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    assert due["a"] == pytest.approx(due["b"], rel=1e-2)


def test_chat_log_is_folded_and_reads_back(spark):
    log = [
        (1, 1, 1, "open", "user", "hi </s>"), (1, 2, 2, "open", "assistant", "a"), (1, 3, 2, "delta", None, "b"),
        (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "[INST] c <|im_end|>\n"), (1, 6, 2, "delta", None, r"<\|x"),
        (1, 7, 3, "open", "user", "more"), (1, 8, 1, "edit", None, "hello"), (1, 9, 4, "open", "assistant", "d\\ne"),
        (2, 1, 1, "open", "assistant", r"<\\/s> <"), (2, 2, 2, "open", "assistant", "|[/INST]"), (3, 1, 1, "open", None, None),
    ]
    df = spark.createDataFrame(log, "conv_id long, seq long, message long, event string, role string, text string")
    formatted = chat.format_log(df)
    read = {r.conv_id: r for r in formatted.select(
        "conv_id", "formatted", chat.parsed_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "hello"), ("assistant", "d\\ne")]
    assert read[1].loss == "d\\ne" and read[2].loss == r"<\\/s> <|[/INST]" and [tuple(t) for t in read[3].turns] == [("", "")]
    assert not re.search(r"</?s>|\[/?INST\]", "".join(r.formatted for r in read.values()))


def test_urls(spark):
    made = [(1, "HTTP://A.Example.NET/en/1?x"), (2, "http://example.net/de/"), (3, "https://b.org/fr/x#y"), (4, "no address"), (5, None), (6, "http://c.org/x"), (7, "http://notnet/x")]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    found = {r.page_id: tuple(r)[1:] for r in urls.judge(spark.createDataFrame(made, "page_id long, url string"), rules).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[2][2:] == ("net/", "block")
    assert found[3][2:] == ("org/fr/", "allow") and found[4] == found[5] == ("", "", None, "allow") and found[7][2] is None


def test_url_templates_learn_from_labels(spark):
    made = [(i, f"http://h.com/{'casino' if i % 2 else 'news'}/{i}") for i in range(40)]
    labels = spark.createDataFrame([("h.com", f"/casino/{i}", False) for i in range(9)] + [("h.com", f"/news/{i}", True) for i in range(9)], "host string, path string, good boolean")
    found = urls.judge(spark.createDataFrame(made, "page_id long, url string"), [("x.y", "/", "block")], labels).collect()
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in found)


@pytest.mark.parametrize("others", [0, 30])
def test_url_sections_keep_their_own_labels(spark, others):
    made = [(i, f"http://h.com/s{i % 60}x/{i}") for i in range(240)]
    marked = [("h.com", f"/s7x/{i}", False) for i in range(9)] + [("h.com", f"/s{10 + k}x/{i}", True) for k in range(others) for i in range(9)]
    labels = spark.createDataFrame(marked, "host string, path string, good boolean")
    found = urls.judge(spark.createDataFrame(made, "page_id long, url string"), [("x.y", "/", "block")], labels).collect()
    assert {r.page_id % 60 for r in found if r.verdict == "block"} == {7}


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='cookie notice'>ok?</div><article><h1>A &amp; b</h1>"
            "<p>one <b>t</b>wo\n three<p>four<div class=comments>me too</div></article><footer>f</footer><script>'<p>'</script>")
    made = [(1, "http://a.b/1", page), (2, "http://a.b/2", page.replace("four", "five")), (3, None, None), (4, "x", ""), (5, "http://c.d", "<div>a < b</div>")]
    found = {r.page_id: r.text for r in webtext.extract(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & b one two three four", 2: "A & b one two three five", 3: "", 4: "", 5: "a < b"}


def test_page_text_in_elements_with_telling_classes(spark):
    made = [
        (1, "http://a.b/1", "<body class='no-sidebar'><article class='post comments-open'><div class='article-header'><h1>Head</h1></div>"
         "<p>one<div class='share'>tell friends</div></article><div class='comments'><article>me too</article></div></body>"),
        (2, "http://c.d/1", "<div class='page no-sidebar'><p>a long text of the page<div class='ad'>buy</div></div><p>x"),
    ]
    found = {r.page_id: r.text for r in webtext.extract(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {1: "Head one", 2: "a long text of the page"}


def test_page_text_without_article_elements(spark):
    """A made-up site: its menu is a plain list, its text lies in two sections and a table."""
    def page(n):
        return (f"<form><input><div><ul><li>Home<li>Contact us</ul><div><section><h1>Head {n}</h1></section><section><p>long text number {n}"
                f"<select><option>pick</select></section><table><tr><td>cell {n}</table></div><div>All rights reserved</div></div></form>")

    made = [(n, f"http://a.b/{n}", page(n)) for n in range(6)] + [(9, "http://c.d", page(9)), (10, "http://e.f/1", "<p>same"), (11, "http://e.f/2", "<p>same")]
    rows = spark.createDataFrame(made, "page_id long, url string, html string").withColumn("text", F.lit(1)).withColumn("region", F.lit(2))
    found = {r.page_id: r.text for r in webtext.extract(rows.repartition(3)).collect()}
    assert all(found[n] == f"Head {n} long text number {n} cell {n}" for n in range(6))
    # One page alone does not show what its site repeats, and equal pages are not all template.
    assert found[9] == "Home Contact us Head 9 long text number 9 cell 9 All rights reserved" and found[10] == found[11] == "same"


def test_page_text_with_forms(spark):
    body = "<form class=site><label>Find</label><textarea>x</textarea><article><h1>H</h1><p>text<form>Your name<button>go</button></form></article></form>"
    rows = spark.createDataFrame([(1, "http://a.b/1", f"<body>{body}"), (2, "http://c.d/1", f"<body>{body[17:-7]}")], "page_id long, url string, html string")
    assert {r.text.replace(" Your name", "") for r in webtext.extract(rows).collect()} == {"H text"}


def test_urls_learn_from_the_text_of_pages(spark):
    """Made-up pages: one section of a site holds only signs and repeated words."""
    prose = "Every morning the old ferry left its harbour before most people in town had opened their windows or lit a single fire at home"
    made = [(n, f"http://h.com/{'deals' if n % 3 == 0 else 'news'}/item-{'abcdefghij'[n % 10]}{n}", ["buy now " * 30, "<p>" + prose, prose + "<br>"][n % 3]) for n in range(60)]
    made += [(100, "http://h.com/deals/empty", ""), (101, "http://h.com/deals/null", None), (102, None, "%% $$ ##"), (103, "http://other.com/deals/x", prose)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").withColumn("host", F.lit("x")).withColumn("good", F.lit(1))
    found = urls.judge(pages, [("x.y", "/", "block")], urls.labelled_by_text(pages), least_good=0.5).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {n for n in range(60) if n % 3 == 0} | {100, 101, 102}


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        exact.exact_duplicates(empty), exact.first_of_equal_texts(empty), simhash.near_duplicates(empty), packing.pack(empty, path),
        substrings.without_repeats(empty), quality.judge(empty, empty), mixing.mix(empty, {"lang": F.col("lang")}, {"lang": 1.0}),
        webtext.extract(pages), urls.judge(pages, [("net", "/", "block")]),
        topk.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert result.count() == 0
