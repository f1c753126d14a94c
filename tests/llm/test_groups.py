"""Vector clusters and word differences between sources against plain versions, on small invented rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from tenderlens.llm import centroids, divergence


def test_clusters(spark):
    draw = np.random.default_rng(4)
    vectors = {i: (draw.standard_normal(6) * 0.4 + i % 5).tolist() for i in range(300)}
    vectors |= {301: vectors[7], 302: vectors[7], 303: [0.0] * 6, 304: [-1e-9] * 6}
    odd = [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (404, [float("nan")] * 6), (405, [float("inf")] * 6)]
    rows = [(i, v, i) for i, v in [*vectors.items(), *odd, (None, vectors[3]), (9, vectors[9])]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(4)
    kept = [*vectors.items(), (None, vectors[3]), (9, vectors[9])]
    ids = [i for i, _ in kept]
    x = np.floor(256 * np.array([v for _, v in kept], np.float32).astype(float)).astype(int)
    named = [i for i, key in enumerate(ids) if key is not None]
    start = sorted(named, key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:7]
    c = x[start]
    for left in range(4, -1, -1):
        distance = ((x[:, None] - c) ** 2).sum(-1)
        own = distance.argmin(1)
        if left:
            c = np.array([x[own == j].sum(0) // (own == j).sum() if (own == j).any() else c[j] for j in range(7)])
    want = sorted((-1 if i is None else i, int(own[at]), int(distance[at, own[at]]),
                   int(distance.min(1)[own == own[at]].sum()), int(distance.min(1).sum()),
                   hashlib.sha256(",".join(map(str, c[own[at]].tolist())).encode()).hexdigest()) for at, i in enumerate(ids))
    got = centroids.cluster(centroids.scaled_vectors(frame, 6), k=7, passes=4, width=4).collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, *r[1:]) for r in got) == want
    assert centroids.cluster(centroids.scaled_vectors(frame, 9)).collect() == []
    assert len(centroids.cluster(centroids.scaled_vectors(frame.where("vec_id < 3"), 6)).collect()) == 3


def plain_audit(rows, min_docs, top):
    words = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, docs = {}, {}
    for lang, source, text in rows:
        found = [w.translate(lower) for w in words.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(set(found))
    out, apart = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        own = {source: c for (of, source), c in counts.items() if of == lang}
        share = lambda c: [1 + 10 ** 9 * (c[w] + 2) // (sum(c[w] for w in kept) + 2 * len(kept)) for w in kept]
        shares, whole = {source: share(c) for source, c in own.items()}, share(sum(own.values(), Counter()))
        for source, p in shares.items():
            pairs = [(-sum(map(apart, p, q)), other.encode()) for other, q in shares.items() if other != source]
            terms = [(-apart(a, b), w.encode()) for w, a, b in zip(kept, p, whole) if own[source][w] and a > b]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out |= {(lang, source, part, item.decode(), -value, at) for at, (value, item) in enumerate(found, 1)}
    return out


def test_source_differences(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SEGMENT", 16)  # many segments and blocks
    monkeypatch.setattr(divergence, "BLOCK", 2)
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdéñß", k=draw.randint(1, 4))) for _ in range(120)]
    rows = []
    for i in range(400):
        source = draw.choice(["hot", "hot", "hot", "a", "b", "B", "é", None, ""])
        text = " ".join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(vocabulary, range(1, 121), k=draw.randint(0, 30)))
        rows.append((draw.choice(["en", "en", "de", None]), source, text + draw.choice([" 12x3", "", "_", "\n"])))
    rows += [rows[0], ("en", "silent", None), ("fr", "only", "un mot"), ("fr", "other", ""), ("it", "alone", "ciao " * 5_000)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "lang string, source string, text string, term string").repartition(4)
    got = divergence.audit_sources(frame, 3, 5).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_audit(rows, 3, 5)
    assert divergence.audit_sources(frame.limit(0)).collect() == []


def test_shares_of_huge_counts():
    """Counts whose product with the unit no longer fits 64 bits."""
    import pyarrow as pa

    many = 10 ** 13
    rows = pa.table({"source": ["a", "b"], "block": [0, 0], "total": [many + 7, 3 * many], "terms": [3, 3],
                     "found": [[{"place": 1, "n": many}], [{"place": 0, "n": 5}, {"place": 2, "n": many}]]})
    got = divergence._compare(tuple(map(pa.scalar, ("en", 0, 0, 0))), rows).to_pylist()
    share = lambda n, total: 1 + 10 ** 9 * (n + 2) // total
    want = sum((p - q) ** 2 // (p + q) for p, q in (
        (share(a, many + 7), share(b, 3 * many)) for a, b in ((0, 5), (many, 0), (0, many))))
    assert got == [{"lang": "en", "source": "a", "item": "b", "value": want}]
