"""Removal of lines that repeat an earlier line, word for word or with one word changed.

Two lines are alike if leaving out at most one word of each makes them equal.
So every line is given the hashes of itself without one word (its deletion
neighbourhood), and lines that share a hash are alike: of each such group only
the earliest line has to be known, never all pairs.

A changed word leaves the first or the last part of a line as it is. Only lines
that share such a part with another line therefore get a neighbourhood, and
only for the words outside the shared part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.store import pack_text, send_few_texts, unpack_text, written
from tenderlens.llm.words import SPACED, as_bytes, read_words, slices

#: From this length on, one changed word leaves two lines alike.
NEAR_WORDS = 10
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_LINES = "doc_id long, line int, hash long, check long, parts array<struct<key:long,kept:int,front:boolean>>"


class _Sums:
    """Order-dependent sums over word hashes, from which any part of any line is hashed at once."""

    def __init__(self, lines: list[bytes], base: int = _BASES[0]):
        words = read_words(lines, SPACED)
        self.first, self.last = words.first[:-1], words.first[1:]
        self.size = self.last - self.first
        place = np.arange(len(words)) - np.repeat(self.first, self.size)
        longest = int(self.size.max()) if len(lines) else 0
        powers = np.cumprod(np.full(longest + 1, base, np.uint64))
        self.back = np.cumprod(np.full(longest + 1, pow(base, -1, 1 << 64), np.uint64))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[place])))

    def whole(self) -> np.ndarray:
        return self.sums[self.last] - self.sums[self.first]

    def front(self, at, count):
        return self.sums[self.first[at] + count] - self.sums[self.first[at]]

    def end(self, at, count):
        value = self.sums[self.last[at]] - self.sums[self.last[at] - count]
        return np.where(count < self.size[at], value * self.back[np.maximum(self.size[at] - count - 1, 0)], value)

    def without(self, at, word):
        """Hash of lines ``at`` without their word number ``word``."""
        first, last = self.first[at], self.last[at]
        return self.sums[first + word] - self.sums[first] + (self.sums[last] - self.sums[first + word + 1]) * self.back[0]


def _lines(text: bytes) -> list[bytes]:
    return text.split(b"\n")


def _describe(batches):
    """Task function: every line's hashes and those of its first and last parts."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), as_bytes(batch.column(1))
        for start, stop in slices(texts):
            split = [_lines(text) for text in texts[start:stop]]
            lines = [line for some in split for line in some]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            sums, second = _Sums(lines), _Sums(lines, _BASES[1])
            at = np.flatnonzero(sums.size)
            owner = np.repeat(np.arange(len(split)), counts)
            number = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
            near = np.flatnonzero(sums.size >= NEAR_WORDS)
            # Lines of n and n + 1 words must have a length of part in common.
            kept = sums.size[near] // 4 * 2
            also = sums.size[near] % 4 == 0
            near, kept = np.concatenate((near, near[also])), np.concatenate((kept, kept[also] - 2))
            keys = np.concatenate((sums.front(near, kept), ~sums.end(near, kept)))
            front = np.repeat([True, False], len(near))
            near, kept = np.tile(near, 2), np.tile(kept, 2)
            order = np.argsort(near, kind="stable")
            parts = pa.StructArray.from_arrays(
                [pa.array(keys[order].view(np.int64)), pa.array(kept[order].astype(np.int32)), pa.array(front[order])], ["key", "kept", "front"])
            ends = np.searchsorted(near[order], at, "right")
            offsets = np.concatenate(([0], ends)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[start:stop][owner[at]]), pa.array(number[at].astype(np.int32)), pa.array(sums.whole()[at].view(np.int64)),
                 pa.array(second.whole()[at].view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), parts)],
                ["doc_id", "line", "hash", "check", "parts"])


def _neighbourhoods(batches):
    """Task function: chosen lines with their hashes without one word."""
    for batch in batches:
        for doc_id, packed, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
            split = _lines(unpack_text(packed))
            wanted = [w for w in wanted if w["line"] < len(split)]
            lines = [split[w["line"]] for w in wanted]
            if not lines:
                continue
            sums = _Sums(lines)
            kept, front = np.array([w["kept"] for w in wanted]), np.array([w["front"] for w in wanted])
            fits = kept < sums.size
            many = np.where(fits, sums.size - kept, 0)
            at = np.repeat(np.arange(len(lines)), many)
            word = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.where(front, kept, 0)[at]
            # The same words left out behind another kept part are another matter.
            mark = (kept * 2 + front).astype(np.uint64) * np.uint64(_BASES[1])
            keys = np.concatenate((sums.without(at, word) + mark[at], sums.whole() + mark)).view(np.int64)
            at = np.concatenate((at, np.arange(len(lines))))
            order = np.argsort(at, kind="stable")
            offsets = np.concatenate(([0], np.cumsum(many + 1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id] * len(lines), pa.int64()), pa.array([w["line"] for w in wanted], pa.int32()),
                 pa.array(lines, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order]))],
                ["doc_id", "line", "words", "keys"])


def alike(a: list[bytes], b: list[bytes]) -> bool:
    """Whether leaving out at most one word of each line makes them equal."""
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    # The first difference costs a word on one side; what follows may cost one on the other.
    return any(_one_less(x[1:], y) for x, y in ((a, b), (b, a)) if x)


def _one_less(short: list[bytes], long: list[bytes]) -> bool:
    """Whether ``long`` is ``short``, or becomes it by leaving out one word."""
    if short == long:
        return True
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), min(len(short), len(long)))
    return short[at:] == long[at + 1:]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, earlier): lines that repeat an earlier one; ``earlier`` is its text where the two may differ in a word."""
    packed = pack_text(docs)
    lines = written(docs.mapInArrow(_describe, _LINES), "lines")
    where = F.struct("doc_id", "line")
    first = written(lines.groupBy("hash", "check").agg(F.min(F.struct("doc_id", "line", "parts")).alias("first")), "first-lines")
    copies = lines.select("hash", "check", "doc_id", "line").join(
        first.select("hash", "check", F.struct("first.doc_id", "first.line").alias("at")), ["hash", "check"]) \
        .where(where != F.col("at")).select("doc_id", "line", F.lit(None).cast("binary").alias("earlier"))

    parts = first.select("first.doc_id", "first.line", F.explode("first.parts").alias("part")).select("doc_id", "line", "part.*")
    shared = parts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = parts.join(shared, "key").groupBy("doc_id").agg(F.collect_list(F.struct("line", "kept", "front")).alias("wanted"))
    near = written(packed.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        _neighbourhoods, "doc_id long, line int, words binary, keys array<long>"), "near-lines")
    keyed = near.select("doc_id", "line", F.explode("keys").alias("key"))
    earliest = keyed.groupBy("key").agg(F.min(where).alias("at"), F.count("*").alias("n")).where("n > 1").select("key", "at")
    found = keyed.join(earliest, "key").where(where > F.col("at")).groupBy("doc_id", "line").agg(F.min("at").alias("at"))
    texts = near.groupBy(F.col("doc_id").alias("d"), F.col("line").alias("l")).agg(F.first("words").alias("earlier"))
    changed = found.join(texts, (F.col("at.doc_id") == F.col("d")) & (F.col("at.line") == F.col("l"))).select("doc_id", "line", "earlier")
    return copies.unionByName(changed)


def _cut(batches):
    """Task function: leave out repeated lines, after a last look at those that differ in a word."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for packed, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = _lines(unpack_text(packed))
            gone = {f["line"] for f in found or () if f["line"] < len(lines) and (
                f["earlier"] is None or alike(f["earlier"].split(), lines[f["line"]].split()))}
            counts.append(len(lines))
            removed.append(sorted(gone))
            kept.append(b"\n".join([line for i, line in enumerate(lines) if i not in gone]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int32()), pa.array(removed, pa.list_(pa.int32())),
             pa.array(kept, pa.binary()).cast(pa.string()), *batch.columns[3:]],
            ["doc_id", "n_lines", "removed_lines", "text", *batch.schema.names[3:]])


def remove_repeated_lines(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document without lines that repeat an earlier line of any document.

    Returns doc_id, n_lines, removed_lines (line numbers from 0), text and the
    columns named in ``carry``; others are ignored. The earliest line is the
    one with the smallest doc_id and, within it, the smallest number. Lines are
    compared by their words, so those without any stay; from NEAR_WORDS words on, a line also repeats an earlier one if one word was replaced, added,
    left out or moved a little. All lines are judged on the given texts. Null
    and empty texts give an empty text; a row without an id stays as it is;
    rows that share an id are read as one document, so repeated rows lose the
    same lines.
    """
    send_few_texts(docs.sparkSession)
    own = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    found = repeated_lines(docs.select(*own).where("doc_id is not null")).groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "earlier")).alias("found"))
    whole = pack_text(docs.select(*own, *carry)).join(found, "doc_id", "left").select("doc_id", "text", "found", *carry)
    schema = T.StructType.fromDDL("doc_id long, n_lines int, removed_lines array<int>, text string")
    return whole.mapInArrow(_cut, T.StructType([*schema, *whole.schema[3:]]))
