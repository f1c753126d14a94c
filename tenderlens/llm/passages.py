"""Removal of word passages that an earlier document already holds.

Every run of ``window`` consecutive words is compared with the runs of all
other documents. Consecutive windows that share a minimiser (the smallest hash
among their short word groups) travel as one packed string to the minimiser's
bucket, where sorting brings equal windows together. Buckets that a common
word group would overfill are split by the minimiser among longer groups.

Repeats inside one task's slice of texts are settled before the shuffle, so of
a passage that very many documents share, each slice sends one copy only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.words import SPACED, as_bytes, read_words, rolling, slices, sliding_minimum

_SENT = "bucket long, settled boolean, runs int, packed binary"
_SPANS = "doc_id long, first int, last int"
#: Text bytes a bucket should hold; the number of buckets follows from the input.
BUCKET_BYTES = 24 << 20
#: A bucket with more than one window for this many of its bytes is split; on average a window takes about twice as much.
WINDOW_BYTES = 8


def _repeated(hashes, checks, docs) -> np.ndarray:
    """Which windows also stand in a document with a smaller id."""
    order = np.argsort(hashes)
    same = (hashes[order][1:] == hashes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    begins = np.flatnonzero(np.concatenate(([True], ~same)))
    smallest = np.minimum.reduceat(docs[order], begins)
    out = np.empty(len(order), bool)
    out[order] = docs[order] > np.repeat(smallest, np.diff(begins, append=len(order)))
    return out


def _runs(breaks: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of chosen positions; a run also ends before a position in ``breaks``."""
    begins = chosen & (breaks | ~np.concatenate(([False], chosen[:-1])))
    ends = chosen & np.concatenate(((breaks | ~chosen)[1:], [True]))
    return np.flatnonzero(begins), np.flatnonzero(ends)


def _pack(docs, starts, counts, text: bytes) -> bytes:
    parts = (docs.astype("<i8").tobytes(), starts.astype("<i4").tobytes(), counts.astype("<i4").tobytes(), text)
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def _unpack(packed: bytes, runs: int):
    data = zstandard.ZstdDecompressor().decompress(packed)
    return (np.frombuffer(data, "<i8", runs), np.frombuffer(data, "<i4", runs, 8 * runs),
            np.frombuffer(data, "<i4", runs, 12 * runs), data[16 * runs:])


def _windows(ids: np.ndarray, texts: list[bytes], window: int, group: int, parts: np.ndarray):
    """The windows of some texts: words, places of the windows, their documents, which are settled, minimiser and bucket."""
    words = read_words(texts, SPACED)
    at = np.flatnonzero(words.text[:max(0, len(words) - window + 1)] == words.text[window - 1:])
    docs = ids[words.text[at]]
    if not len(at):
        return words, at, docs, np.zeros(0, bool), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    settled = _repeated(rolling(words.hashes, window)[at], rolling(words.hashes, window, 2)[at], docs)
    minimiser = sliding_minimum(rolling(words.hashes, group, 3), window - group + 1)[at]
    bucket = (minimiser % np.uint64(len(parts))).astype(np.int64)
    if (parts[bucket] > 1).any():
        # Windows around a common word group still differ in their longer groups.
        longer = min(2 * group, window)
        second = sliding_minimum(rolling(words.hashes, longer, 4), window - longer + 1)[at]
        bucket += len(parts) * (second % parts[bucket].astype(np.uint64)).astype(np.int64)
    return words, at, docs, settled, minimiser, bucket


def _weigh(window: int, group: int, buckets: int):
    """Task function: how many windows go to each bucket."""

    def weigh(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), as_bytes(batch.column(1))
            for start, stop in slices(texts):
                *_, settled, _, bucket = _windows(ids[start:stop], texts[start:stop], window, group, np.ones(buckets, np.int32))
                found, counts = np.unique(bucket[~settled], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["bucket", "windows"])

    return weigh


def _send(window: int, group: int, shared):
    """Task function: texts to packed runs of windows, keyed by their minimiser's bucket."""

    def rows_of(ids: np.ndarray, texts: list[bytes]):
        words, at, docs, settled, minimiser, bucket = _windows(ids, texts, window, group, shared.value)
        if not len(at):
            return
        place = at - words.first[words.text[at]]
        new_text = np.concatenate(([True], np.diff(at) != 1))
        first, last = _runs(new_text, settled)
        if len(first):
            yield int(bucket[0]), True, len(first), _pack(docs[first], place[first], place[last] - place[first] + window, b"")
        moved = new_text | np.concatenate(([True], (minimiser[1:] != minimiser[:-1]) | (bucket[1:] != bucket[:-1])))
        first, last = _runs(moved, ~settled)
        bucket = bucket[first]
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(part):
                a, b = first[part], last[part]
                froms, tos = words.starts[at[a]].tolist(), words.ends[at[b] + window - 1].tolist()
                text = b"\n".join([words.data[x:y] for x, y in zip(froms, tos)])
                yield int(bucket[part[0]]), False, len(part), _pack(docs[a], place[a], b - a + window, text)

    def send(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), as_bytes(batch.column(1))
            for start, stop in slices(texts):
                rows = list(zip(*rows_of(ids[start:stop], texts[start:stop])))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.bool_()),
                         pa.array(rows[2], pa.int32()), pa.array(rows[3], pa.binary())],
                        ["bucket", "settled", "runs", "packed"])

    return send


def _compare(window: int):
    """Task function: the packed runs of one bucket to the word spans that repeat an earlier document."""

    def compare(table: pa.Table) -> pa.Table:
        spans, sent = [], []
        for settled, runs, packed in zip(*(table.column(c).to_pylist() for c in ("settled", "runs", "packed"))):
            docs, starts, counts, text = _unpack(packed, runs)
            if settled:
                spans.append((docs, starts, starts + counts - 1))
                continue
            hashes = read_words([text], SPACED).hashes
            windows = counts - window + 1
            begins = np.cumsum(counts) - counts
            step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            at = np.repeat(begins, windows) + step
            sent.append((rolling(hashes, window)[at], rolling(hashes, window, 2)[at],
                         np.repeat(docs, windows), np.repeat(starts, windows) + step))
        if sent:
            hashes, checks, docs, places = (np.concatenate(x) for x in zip(*sent))
            del sent
            chosen = _repeated(hashes, checks, docs)
            breaks = np.concatenate(([True], (np.diff(docs) != 0) | (np.diff(places) != 1)))
            first, last = _runs(breaks, chosen)
            spans.append((docs[first], places[first], places[last] + window - 1))
        docs, first, last = (np.concatenate(x) for x in zip(*spans)) if spans else ([], [], [])
        return pa.table({"doc_id": pa.array(docs, pa.int64()), "first": pa.array(first, pa.int32()),
                         "last": pa.array(last, pa.int32())})

    return compare


def repeated_spans(docs: DataFrame, window: int = 13, group: int = 3,
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Word spans (doc_id, first, last) whose windows also start in a document with a smaller id.

    Spans may overlap. Rows without an id take no part; rows that share an id
    count as one document, so they are never repeats of each other.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Overlapping windows make the packed strings about three times as long as the texts.
    buckets = 1 + 3 * size // bucket_bytes
    heavy = docs.mapInArrow(_weigh(window, group, buckets), "bucket long, windows long").groupBy("bucket").agg(
        F.ceil(F.sum("windows") * WINDOW_BYTES / bucket_bytes).alias("parts")).where("parts > 1").toArrow()
    parts = np.ones(buckets, np.int32)  # at 100 TB of text, 50 MB
    parts[heavy.column(0).to_numpy()] = heavy.column(1).to_numpy()
    sent = docs.mapInArrow(_send(window, group, docs.sparkSession.sparkContext.broadcast(parts)), _SENT)
    return sent.groupBy("bucket").applyInArrow(_compare(window), _SPANS)


def _cut(batches):
    """Task function: leave out the words in the given spans."""
    for batch in batches:
        ids, spans = batch.column(0), batch.column(2).to_pylist()
        words, removed, kept = [], [], []
        for text, cuts in zip(as_bytes(batch.column(1)), spans):
            parts = text.split()
            words.append(len(parts))
            if cuts:
                keep = np.ones(len(parts), bool)
                for cut in cuts:
                    keep[cut["first"]:cut["last"] + 1] = False
                parts = [parts[i] for i in np.flatnonzero(keep).tolist()]
            removed.append(words[-1] - len(parts))
            kept.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Each document without the words of passages that a document with a smaller id also holds.

    Returns doc_id, n_words, n_removed and kept_text (the kept words joined by
    one space). Words are runs of anything but ASCII white space. A passage
    counts from ``window`` words on and is judged on the given texts, not on
    what is left of them. Null and empty texts have no words; a row without an
    id keeps all its words; repeated rows all get the same result; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string")
