"""The text operators against plain versions, on small invented rows with odd ones among them."""

import random
import re

import pytest
import xxhash

from tenderlens.llm import leaks, licenses, lines, passages, quality, simhash, text_tree

SCHEMA = "doc_id long, text string, lang string, hash string, spans int, words string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeioumnrst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = [sentence(rng, 30) for _ in range(4)]
    out = {}
    for i in range(60):
        parts = [sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 5))]
        if i % 3 == 0:
            words = rng.choice(shared).split()
            if i % 2:
                words[rng.randrange(30)] = "changed"
            parts.insert(rng.randint(0, len(parts)), " ".join(words))
        out[i] = "\n".join(parts)
    out |= {60: None, 61: "", 62: "  \n\n ", 63: "Ünïcode — ñandú x", 64: out[3], 65: "same " * 400, 66: sentence(rng, 20_000)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, "h", 1, "w") for i, text in texts.items()]
    rows += [rows[7], (None, texts[5], "en", "h", 1, "w")]  # a repeated row, and one without an id
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {r.doc_id: r for r in rows if r.doc_id is not None}


def test_passages(docs, nothing, texts):
    rows = passages.remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts) + 2
    assert next(r for r in rows if r.doc_id is None).n_removed == 0
    seen, got = {}, by_id(rows)
    for i in sorted(texts):
        words, gone = (texts[i] or "").encode().split(), set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_passages_around_a_common_phrase(spark):
    rng = random.Random(2)
    shared = sentence(rng, 40)
    texts = [(i, " ".join(f"{sentence(rng, 6)} one of the" for _ in range(20)) + (f" {shared}" if i % 9 == 0 else "")) for i in range(90)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")

    def covered(**settings):
        return {(r.doc_id, n) for r in passages.repeated_spans(rows, **settings).collect() for n in range(r.first, r.last + 1)}

    split = covered(bucket_bytes=4000)
    assert split == covered() and {i for i, _ in split} == set(range(9, 90, 9))


def test_lines(docs, nothing, texts):
    rows = lines.remove_repeated_lines(docs, carry=("lang",)).collect()
    assert len(rows) == len(texts) + 2
    got, earlier = by_id(rows), []
    for i in sorted(texts):
        split, gone = (texts[i] or "").split("\n"), []
        for n, line in enumerate(split):
            words = line.encode().split()
            if not words:
                continue
            near = [o for o in earlier if o == words or len(words) >= lines.NEAR_WORDS <= len(o) and lines.alike(o, words)]
            if near:
                gone.append(n)
            earlier.append(words)
        assert got[i].removed_lines == gone
        assert got[i].text == "\n".join(line for n, line in enumerate(split) if n not in gone)
    assert lines.remove_repeated_lines(nothing).count() == 0


def test_short_lines_are_compared_too(spark):
    rows = spark.createDataFrame([(1, "Home\n\nRead more\nx"), (2, "Read  more\n\n \nHome\ny\nHome")], "doc_id long, text string")
    got = by_id(lines.remove_repeated_lines(rows).collect())
    assert got[1].removed_lines == [] and got[2].removed_lines == [0, 3, 5] and got[2].text == "\n \ny"


@pytest.mark.parametrize("a, b, expected", [
    ("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a b", True), ("a b c", "b c a", True),
    ("a b c d", "a x c y", False), ("a b c d", "a b", False), ("", "a", True), ("a b c", "x a b", True)])
def test_alike(a, b, expected):
    assert lines.alike(a.split(), b.split()) is expected
    assert lines.alike(b.split(), a.split()) is expected


def test_simhash_groups(docs, nothing, texts):
    got = by_id(simhash.group_near_duplicates(docs).collect())

    def plain(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash.group_near_duplicates(nothing).count() == 0


def test_crowded_keys_are_split_and_still_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(1)
    values = sorted({rng.getrandbits(64) & 0x3FF | 7 << 40 for _ in range(300)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(prints, 4).collect()
    parent = {v: v for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 4
        parent[find(a)] = find(b)
    assert len({find(v) for v in values}) == 1


def test_threshold_allocation():
    assert simhash.allocate([[5, 50], [1, 2], [5, 50]], 1) == [0, 1, 0]
    assert simhash.allocate([[9, 10], [1, 2]], 0) == [-1, 1]


def test_leaks(spark, docs, nothing):
    rng = random.Random(9)
    item = sentence(rng, 30)
    words = item.split()
    words[4], words[17] = "other", "words"
    texts = [(1, f"{sentence(rng, 9)}. {item.upper()}!"), (2, sentence(rng, 50)), (3, " ".join(words)), (4, " ".join(item.split()[:6])), (5, None)]
    found = leaks.contaminated_documents(spark.createDataFrame(texts, "doc_id long, text string"),
                                         spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    got = by_id(found.collect())
    assert set(got) == {1, 3} and got[1].item_ids == [7]
    assert (got[1].first_word, got[1].last_word, got[1].equal_words, got[3].equal_words) == (9, 38, 30, 28)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert leaks.leaked_passages(docs, empty).count() == leaks.leaked_passages(nothing, empty).count() == 0


def test_licenses(spark, nothing):
    texts = {1: "CC-BY cc by, All Rights  Reserved", 2: "Released under the famous MIT License.", 3: None, 4: "", 5: "general public\nlicense",
             6: "this work is licensed under the gnu general license version 3", 7: "all right reserved K"}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x")], "doc_id long, text string, label string")
    got = by_id(licenses.license_report(rows).collect())
    assert got[1][1:7] == (7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved")
    assert got[2].labels == "mit" and got[2].n_base == 0 and 0.5 < got[2].score <= 1
    assert got[3][1:] == got[4][1:] == (0, 0, None, None, "", "", 0.0)
    assert got[5].base_labels == "gpl" and got[6].labels == "gpl-3" and got[7].labels == ""
    assert licenses.license_report(nothing).count() == 0


def test_trees(spark):
    from pyspark.sql import functions as F

    a = "One. Two three.\nFour five. Six.\n\nSeven. Eight."
    pairs = [(a, a), (a, a.replace("Six", "6")), (a, a.replace("Eight", "8")), (a, ""), (None, ""), (a, a + "\n")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        text_tree.tree(F.col("a")).alias("x"), text_tree.tree(F.col("b")).alias("y")).select(
        text_tree.root(F.col("x")).alias("a"), text_tree.root(F.col("y")).alias("b"),
        text_tree.likeness(F.col("x"), F.col("y")).alias("near"), text_tree.first_edit(F.col("x"), F.col("y")).alias("edit")).collect()
    assert [r.a == r.b for r in rows] == [True, False, False, False, True, False]
    assert rows[0].near == rows[4].near == 1 and rows[3].near == 0 and 0.5 < rows[1].near < 1
    assert rows[0].edit is None and tuple(rows[1].edit) == (0, 1) and tuple(rows[2].edit) == (1, 0)


def test_quality_keeps_good_text_and_rejects_noise(spark, nothing):
    rng = random.Random(3)
    vocabulary = [sentence(rng, 1) for _ in range(300)]
    good = [(i, " ".join(rng.choices(vocabulary, k=80)), "en") for i in range(200)]
    # Noise made up for the test: symbols, and one word over and over.
    bad = [(1000 + i, " ".join(w.upper() + "#$%" for w in rng.choices(vocabulary, k=80)), "en") for i in range(10)]
    bad += [(2000 + i, f"{vocabulary[i]} " * 80, "en") for i in range(10)]
    odd = [(3000, None, "en"), (3001, "", None), (3002, "text in a language without examples", "xx"), (None, good[0][1], "en")]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)] + [(1000, 0, 0), (1001, None, None)], "doc_id long, quality int, toxic int")
    rows = quality.judge_quality(spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string"), labels).collect()
    kept = {r.doc_id for r in rows if r.keep}
    assert len(rows) == 224 and not kept & {i for i, *_ in bad}
    assert len(kept & set(range(200))) >= 196 and {3000, 3001, 3002} <= kept
    assert quality.judge_quality(nothing, labels).count() == 0


def test_quality_rejects_unseen_toxic_documents(spark):
    rng = random.Random(6)
    vocabulary = [sentence(rng, 1) for _ in range(300)]
    insults = ["blockhead", "dunderhead", "nincompoop"]  # made up for the test, as are the texts

    def text(toxic):
        words = rng.choices(vocabulary, k=150)
        for insult in rng.choices(insults, k=4 * toxic):
            words[rng.randrange(150)] = insult
        return " ".join(words)

    toxic = {i: i % 4 == 0 for i in range(400)}
    rows = spark.createDataFrame([(i, text(bad), "en") for i, bad in toxic.items()], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(200)], "doc_id long, quality int, toxic int")
    unseen = [r for r in quality.judge_quality(rows, labels).collect() if r.doc_id >= 200]
    assert sum(not r.keep for r in unseen if toxic[r.doc_id]) >= 45
    assert sum(r.keep for r in unseen if not toxic[r.doc_id]) >= 147


def test_gram_costs_are_probabilities(spark):
    counts = spark.createDataFrame([("en", g, n) for g, n in (("aaab", 3), ("aaac", 1), ("baab", 2), ("caaa", 1), ("abca", 4))], "lang string, gram string, n long")
    letters = [chr(c) for c in range(97, 123)]
    asked = spark.createDataFrame([("en", "aaa" + c) for c in letters], "lang string, gram string")
    total = sum(2.718281828459045 ** -r.cost for r in quality.gram_costs(asked, counts).collect())
    assert 0.9 < total <= 1.0 + 1e-9


def test_quality_of_little_text(spark):
    """A language whose trusted text has no character group seen just once or twice."""
    docs = spark.createDataFrame([(1, "dog cat dog cat dog cat dog", "en"), (2, "dog", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert all(r.keep for r in quality.judge_quality(docs, labels).collect())


def test_quality_in_small_chunks(spark, docs, monkeypatch):
    """Neighbours dealt to several tasks, and rows without an id, are judged as they are together."""
    labels = spark.createDataFrame([(i, 1, int(i % 7 == 0)) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    key = lambda r: (r.doc_id is None, r.doc_id or 0)
    whole = sorted(quality.judge_quality(docs, labels).collect(), key=key)
    monkeypatch.setattr(quality, "CHUNK", 2_000)
    parts = sorted(quality.judge_quality(docs, labels).collect(), key=key)
    assert [(r.doc_id, r.keep) for r in parts] == [(r.doc_id, r.keep) for r in whole]
    assert all(a.perplexity == pytest.approx(b.perplexity) for a, b in zip(parts, whole) if a.perplexity)
