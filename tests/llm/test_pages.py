"""Web archives, address rules and the piece codec, on small invented rows with odd ones among them."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tenderlens.llm import archives, pieces, url_rules
from tenderlens.llm.queries import piece_model


def test_archives_round_trip(spark, out_dir):
    page = "<p>" + "näme " * 40 + "</p>"
    rows = [(5, "http://a/x y\r\nz", page), (3, "http://b", page), (9, None, page), (4, "u", None), (6, "u", "short"), (7, "u", "short"),
            (8, "u", "x" * 300_000), (None, "u", page), (3, "http://b", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = archives.write_archives(pages, f"{out_dir}/warc")
    for size in (200, 5_000, 1 << 20):
        got = sorted(archives.read_archives(files, size).drop("url").collect(), key=lambda r: (r.page_id is None, r.page_id or 0))
        assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
            (3, "response", None), (3, "response", None), (4, "response", None), (5, "revisit", 3), (6, "response", None),
            (7, "response", None), (8, "response", None), (9, "revisit", 3), (None, "response", None)]
        texts = {i: (t or "").encode() for i, _, t in rows}
        assert all((r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), hashlib.sha256(texts[r.page_id]).hexdigest()) for r in got)
        assert all(bytes(r.payload) == texts[r.page_id] for r in got if r.record_type == "response")
    assert archives.read_archives(files, 200).select(F.spark_partition_id()).distinct().count() > 1  # several tasks read
    listed = archives.list_archives(spark, f"{out_dir}/warc")
    assert archives.read_archives(listed).count() == len(rows)
    assert archives.read_archives(archives.write_archives(pages.limit(0), f"{out_dir}/none")).count() == 0


def test_a_changed_payload_is_reported(spark, out_dir):
    digest = hashlib.sha256(b"as written").hexdigest()
    with open(f"{out_dir}/a.warc.gz", "wb") as file:
        for page_id, payload in ((1, b"as written"), (2, b"as wr1tten")):  # the second is corrupted for the test
            file.write(archives.record(page_id, "http://a", payload, digest, len(payload), None, "1970-01-01T00:00:00Z"))
    got = {r.page_id: r for r in archives.read_archives(archives.list_archives(spark, out_dir)).collect()}
    assert got[1].intact and got[1].payload_digest == digest
    assert got[2].intact is False and got[2].payload_digest == hashlib.sha256(b"as wr1tten").hexdigest()


def test_url_parts_and_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = {1: "HTTP://WWW.Example.com/en/1?q=http://x.net/es/", 2: "https://a.example.com/en/2#t", 3: "http://myexample.com/en/3", 4: "http://x.net/es/",
            5: "http://x.net/fr/", 6: None, 7: "no address", 8: "http://example.com", 9: "http://spam.org/buy/now", 10: "http://good.org/read"}
    labelled = [("http://spam.org/buy/%d" % i, True) for i in range(9)] + [("http://good.org/read/%d" % i, False) for i in range(9)] + [(None, None)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, rule string")
    examples = spark.createDataFrame(labelled, "url string, unwanted boolean")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, examples, rules, 2, 0.8).collect()}
    assert got == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/2", "example.com/en/", "block"),
        3: ("myexample.com", "/en/3", "com/", "allow"), 4: ("x.net", "/es/", "net/es/", "block"), 5: ("x.net", "/fr/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("example.com", "", None, "allow"),
        9: ("spam.org", "/buy/now", None, "block"), 10: ("good.org", "/read", None, "allow")}
    assert url_rules.judge_urls(pages.limit(0), examples.limit(0), rules).count() == 0


@pytest.mark.parametrize("count", [600, 6000])
def test_mined_verdicts_hold_for_other_addresses_at_any_size(spark, count):
    rng = random.Random(count)

    def example():
        folder = rng.choice(["casino", "news", "wiki", "blog"])
        # Half of the addresses have a folder of their own, which says nothing.
        own = "/" + "".join(rng.choices("abcdefghij", k=3)) if rng.random() < 0.5 else ""
        return f"http://site.org/{folder}{own}", rng.random() < (0.9 if folder == "casino" else 0.1)

    examples = spark.createDataFrame([example() for _ in range(count)], "url string, unwanted boolean")
    others = [example()[0] for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(others)), "page_id long, url string")
    blocked = {r.page_id for r in url_rules.judge_urls(pages, examples, {}).collect() if r.verdict == "block"}
    assert blocked == {i for i, url in enumerate(others) if "casino" in url}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_pieces_match_the_library_and_decode(spark):
    import sentencepiece

    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["Hello  world ", "  x", "a\nb\tc ", "日本語テキスト 𝒳 ﬁ", "x" * 500 + " " * 9 + "def f():\n        return 1", "   ", "", None,
             "internationalization 1234567 ....!!!! -------- ====== aaaaaaaaaaaaaaaaaaaaa", "L'été où çà, señor; Straßenbahn"] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for row in pieces.decode(pieces.encode(docs, model), model).collect():
        assert row.piece_ids == library.encode(texts[row.doc_id] or "")
        assert row.decoded == (texts[row.doc_id] or "")
    assert pieces.encode(docs.limit(0), model).count() == 0
