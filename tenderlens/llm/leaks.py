"""Benchmark passages in training texts, found by spaced seeds.

A seed mask names the word positions that must agree and the ones that may
differ, so a copy with some words replaced still shares a seed with its
source. Each shared seed fixes how the two texts line up; the words around it
are then compared one by one, and the best stretch must be long and alike
enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.store import send_few_texts
from tenderlens.llm.words import FOLDED, as_bytes, read_words, slices

#: 1: the word must agree, 0: it may differ. Five of the positions count in each mask.
MASKS = ("11111", "1101011", "1100111", "1011101")
#: Benchmark text searched for at once; a larger benchmark takes more than one pass over the documents.
BLOCK_BYTES = 16 << 20
_TABLE_BITS = 22


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    count = len(hashes) - len(mask) + 1
    out = np.zeros(max(count, 0), np.uint64)
    for at, bit in enumerate(mask):
        if bit == "1" and count > 0:
            out = out * np.uint64(0x9E3779B97F4A7C15) + (hashes[at:at + count] ^ (hashes[at:at + count] >> np.uint64(29)))
    return out


def _index(items: np.ndarray, texts: list[bytes]) -> dict:
    """Sorted seed hashes of benchmark items with their places, and a bit table that rules out most others."""
    words = read_words(texts, FOLDED)
    seeds = []
    for mask in MASKS:
        values = _seeds(words.hashes, mask)
        at = np.flatnonzero(words.text[:len(values)] == words.text[len(words) - len(values):])
        values, at = values[at], at[np.argsort(values[at], kind="stable")]
        values = np.sort(values)
        maybe = np.zeros(1 << _TABLE_BITS, bool)
        maybe[values >> np.uint64(64 - _TABLE_BITS)] = True
        seeds.append((values, at, maybe))
    return {"items": items, "hashes": words.hashes, "text": words.text, "first": words.first, "seeds": seeds}


def best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """The stretch (from, to, equal words) with the best score of 1 for equal and -3 for differing words."""
    score = np.concatenate(([0], np.cumsum(np.where(equal, 1, -3))))
    gain = score - np.minimum.accumulate(score)
    stop = int(gain.argmax())
    start = int(score[:stop + 1].argmin()) if stop else 0
    return start, stop, int(equal[start:stop].sum())


def _find(index, min_words: int, min_equal: float):
    """Task function: documents to (doc_id, item_id, first_word, last_word, equal_words)."""

    def of(ids, texts, known):
        words = read_words(texts, FOLDED)
        pairs = []
        for mask, (values, places, maybe) in zip(MASKS, known["seeds"]):
            seeds = _seeds(words.hashes, mask)
            if not len(values) or not len(seeds):
                continue
            at = np.flatnonzero(maybe[seeds >> np.uint64(64 - _TABLE_BITS)])
            low = np.searchsorted(values, seeds[at])
            many = np.searchsorted(values, seeds[at], "right") - low
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            place = places[np.repeat(low, many) + step]
            # A line-up is the item and where its first word would stand in the text.
            begin = np.repeat(at, many) - (place - known["first"][known["text"][place]])
            pairs.append(np.stack((words.text[np.repeat(at, many)], known["text"][place], begin)))
        if not pairs:
            return
        for text, item, begin in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
            source = known["hashes"][known["first"][item]:known["first"][item + 1]]
            low, high = max(begin, words.first[text]), min(begin + len(source), words.first[text + 1])
            a, b, equal = best_stretch(words.hashes[low:high] == source[low - begin:high - begin])
            if equal >= min(min_words, len(source)) and equal >= min_equal * (b - a):
                start = int(low - words.first[text])
                yield ids[text], known["items"][item], start + a, start + b - 1, equal

    def find(batches):
        known = index.value
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), as_bytes(batch.column(1))
            for start, stop in slices(texts):
                rows = list(zip(*of(ids[start:stop], texts[start:stop], known)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows],
                                                     ["doc_id", "item_id", "first_word", "last_word", "equal_words"])

    return find


def leaked_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 10, min_equal: float = 0.8) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) that stand in ``docs``: (doc_id, item_id, first_word, last_word, equal_words).

    A passage counts from ``min_words`` equal words on (or a whole item, when
    that is shorter) if at least the share ``min_equal`` of its words agree.
    Words are runs of letters and digits, ASCII case ignored, numbered from 0.
    Items of fewer than five words hold no seed and are never found. Null and
    empty texts hold nothing; repeated rows report alike; rows without an id
    report a null doc_id.

    The documents are read once for each ``BLOCK_BYTES`` of benchmark text and
    never shuffled; only such a block is sent to the tasks.
    """
    spark = docs.sparkSession
    send_few_texts(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, out = 1 + size // BLOCK_BYTES, None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(_index(part.column(0).to_pylist(), as_bytes(part.column(1).combine_chunks())))
        found = docs.mapInArrow(_find(index, min_words, min_equal),
                                "doc_id long, item_id long, first_word long, last_word long, equal_words long")
        out = found if out is None else out.union(found)
    return out


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document that holds benchmark passages: doc_id, item_ids, first_word, last_word, equal_words (its longest)."""
    return leaked_passages(docs, benchmark).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"), F.max("equal_words").alias("equal_words"))
