"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

The 64 bits are split into groups of correlated bits. If two fingerprints
differ in at most ``d`` bits and the groups' own thresholds add up to
``d - groups + 1``, some group differs within its threshold, so only
fingerprints that agree there need comparing. Thresholds may differ between
groups (and -1 leaves a group out); they are chosen for the fewest expected
comparisons from the counts of all fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.components import connected_components
from tenderlens.llm.store import written
from tenderlens.llm.words import as_bytes

BITS = 64
#: Fingerprints of one key that a task compares with each other; larger keys are split into blocks.
BLOCK = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    cuts = zip((ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in cuts], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint long) of each row; null texts count as empty."""

    def of(batches):
        for batch in batches:
            values = [fingerprint(text, shingle) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fingerprint long")


def bit_groups(prints: DataFrame, groups: int) -> list[list[int]]:
    """Split the bits into equal groups, strongly correlated bits together."""

    def together(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 1 << 16):
                bits = np.unpackbits(values[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little").astype(np.float32)
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(together, "cell long, n double").groupBy("cell").agg(F.sum("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # 4096 rows, whatever the input
        both[cell] = n
    both = both.reshape(BITS, BITS) / max(1.0, prints.count())
    ones = np.diag(both)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    correlation = np.abs(both - np.outer(ones, ones)) / np.outer(spread, spread)
    free, out = set(range(BITS)), []
    for _ in range(groups):
        group = [max(sorted(free), key=lambda bit: correlation[bit, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < BITS // groups:
            group.append(max(sorted(free), key=lambda bit: correlation[bit, group].sum()))
            free.discard(group[-1])
        out.append(sorted(group))
    for bit in free:
        out[bit % groups].append(bit)
    return out


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _masks(group: list[int], threshold: int) -> list[int]:
    """Masks that leave out each choice of ``threshold`` bits: two values within it agree under one of them."""
    return [_mask(set(group) - set(out)) for out in combinations(group, threshold)] if threshold >= 0 else []


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 on, one per group, that add up to ``total`` at the least summed cost.

    ``costs[g][t]`` is the cost of threshold ``t`` in group ``g``; -1 costs nothing.
    """
    best = {0: (0.0, [])}
    for row in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for threshold, more in enumerate([0.0, *row], -1):
                option = (cost + more, [*chosen, threshold])
                if done + threshold not in after or option < after[done + threshold]:
                    after[done + threshold] = option
        best = after
    return best[total][1]


def search_plan(prints: DataFrame, distance: int, groups: int) -> tuple[list[int], DataFrame | None]:
    """Masks to look under, and the keys that hold more than ``BLOCK`` fingerprints with their number of blocks.

    The counts come from all fingerprints: 2^(64 / groups) cells for each group at most.
    """
    layout = bit_groups(prints, groups)
    spark = prints.sparkSession
    cells = prints.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("g"), F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(g)))).alias("v"))
        for i, g in enumerate(layout)])).alias("x")).groupBy("x.g", "x.v").agg(F.count("*").alias("n")).toArrow()
    group, value, count = (cells.column(i).to_numpy() for i in range(3))

    def folded(i: int, mask: int):
        values, at = np.unique(value[group == i] & np.int64(_signed(mask)), return_inverse=True)
        return values, np.bincount(at, count[group == i].astype(float), minlength=len(values))

    total, costs = distance - groups + 1, []
    rows = float(count[group == 0].sum())
    for i, bits in enumerate(layout):
        # A key costs about as much to move as a hundred comparisons.
        costs.append([sum((n * n).sum() / 2 + 100 * rows for n in (folded(i, m)[1] for m in _masks(bits, t)))
                      for t in range(total + 2 if total < 2 else total + 1)])
    thresholds = allocate(costs, total)
    masks, crowded = [], []
    for i, (bits, threshold) in enumerate(zip(layout, thresholds)):
        for mask in _masks(bits, threshold):
            values, n = folded(i, mask)
            crowded += [(len(masks), int(v), int(-(-c // BLOCK))) for v, c in zip(values[n > BLOCK], n[n > BLOCK])]
            masks.append(_signed(mask))
    return masks, spark.createDataFrame(crowded, "mask int, key long, blocks int") if crowded else None


def _link(distance: int):
    """Task function: rows sorted by key to links that join each key's near fingerprints.

    Links that would close a circle within a key are left out, so a crowd of
    near copies gives about as many links as it has members.
    """

    def links(keys, prints):
        size = len(keys)
        root = np.arange(size)
        left, right = [], []
        alive = np.arange(size - 1)
        step = 1
        while len(alive):
            alive = alive[alive + step < size]
            alive = alive[keys[alive] == keys[alive + step]]
            near = alive[np.bitwise_count(prints[alive] ^ prints[alive + step]) <= distance]
            near = near[root[near] != root[near + step]]
            for a in near.tolist():
                x, y = a, a + step
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    left.append(a)
                    right.append(a + step)
            if len(near):
                while (root[root] != root).any():
                    root = root[root]
            step += 1
        return pa.RecordBatch.from_arrays([pa.array(prints[left]), pa.array(prints[right])], ["a", "b"]) if left else None

    def link(batches):
        rest = None
        for batch in batches:
            table = np.stack([batch.column(i).to_numpy() for i in range(2)])
            table = table if rest is None else np.concatenate((rest, table), axis=1)
            cut = np.searchsorted(-(table[0] != table[0, -1]).astype(int), 0)  # where the last key begins
            rest = table[:, cut:]
            if cut and (out := links(table[0, :cut], table[1, :cut])):
                yield out
        if rest is not None and (out := links(rest[0], rest[1])):
            yield out

    return link


def near_links(prints: DataFrame, distance: int, groups: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits, directly or over others."""
    masks, crowded = search_plan(prints, distance, groups)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"))
    if crowded is None:
        keyed = keyed.withColumn("block", F.lit(0))
    else:
        # Every two blocks of a crowded key meet in one place of their own.
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        keyed = keyed.join(F.broadcast(crowded), ["mask", "key"], "left").fillna(1, ["blocks"]) \
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
            .withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
    place = F.xxhash64("mask", "key", "block").alias("place")
    return keyed.select(place, "fingerprint").repartition("place").sortWithinPartitions("place") \
        .mapInArrow(_link(distance), "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that a document reaches over links, its
    own included. ``fingerprint`` is the 64-bit SimHash over runs of ``shingle``
    words (A-Z lower-cased, words divided by ASCII white space). Texts with
    fewer words count as one run; null and empty texts have fingerprint 0 and
    are linked like any other. Repeated rows stay and share their component; a
    row without an id is grouped by its text and never names a component unless
    no member has an id. Other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, distance))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    first = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = placed.join(first, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
