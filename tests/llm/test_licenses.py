"""Licence notices against a plain search, on made-up texts."""

import random
import re

from tenderlens.llm.licenses import NOTICES, PHRASES, license_report


def plain_words(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def test_phrases_and_notices(spark):
    draw = random.Random(9)
    filler = "cc by general public license all rights reserved under the licensed mit version of work é 2 0".split()
    texts = {i: " ".join(draw.choices(filler, k=draw.randint(0, 60))) for i in range(80)}
    altered = {}
    for k, (notice, label) in enumerate(NOTICES.items()):
        words = notice.split()
        changed = words[:]
        changed.insert(len(words) // 2, "really")
        for j, version in enumerate((words, changed)):
            altered[100 + 10 * k + j] = label
            texts[100 + 10 * k + j] = "Zebra quokka, " + " ".join(version).upper() + "! lemur"
    texts |= {300: "Look under the hood, under the bonnet, under the seat.", 301: "under the " * 400, 302: None, 303: "",
              304: "license mit the under released", 305: "word " * 5_000 + "CC-BY"}
    rows = [(i, text, "x") for i, text in texts.items()] + [(0, texts[0], "y")]
    got = {r.doc_id: r for r in license_report(spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(3)).collect()}
    for i, text in texts.items():
        words = plain_words(text)
        starts = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row, at = got[i], [a for a, _ in starts]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(starts), min(at, default=None), max(at, default=None))
        base = {label for _, label in starts}
        assert row.base_labels == ",".join(sorted(base)) and base <= set(filter(None, row.labels.split(",")))
        assert 0 <= row.score <= 1
    assert all(label in got[i].labels.split(",") and got[i].score > 0.7 for i, label in altered.items())
    assert all(got[i].labels == "" and got[i].score == 0 for i in (300, 301, 302, 303, 304))
