"""How far the sources of a language differ in their words, and by which words.

Every source's term counts form a segment tree over the language's term
numbers. Equal subtrees are one shared node, whichever source or place they
come from. Two sources are compared by walking both trees together from the
top: a pair of nodes that turns up several times in a comparison is followed
once, with a weight, so its leaves are priced once. Term numbers are cut into
segments that tasks handle apart, and sources into blocks, so no task holds a
whole vocabulary or all sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.store import written
from tenderlens.llm.words import as_bytes, byte_values, read_words, slices

#: Words as runs of letters and non-ASCII characters, ASCII case ignored.
LETTERS = byte_values(bytes(c for c in range(128) if not chr(c).isalpha()), fold_case=True)
#: Shares are counted in units of one in UNIT.
UNIT = 1_000_000_000
#: Terms of a segment (a power of two), and sources of a block.
SEGMENT, BLOCK = 1 << 13, 32
#: Text bytes handled at once.
SLICE = 8 << 20


def _count(batches):
    """Task function: occurrences and documents of each term of each (lang, source)."""
    for batch in batches:
        texts = as_bytes(batch.column(2))
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for start, stop in slices(texts, SLICE):
            words, number = read_words(texts[start:stop], LETTERS), {}
            if not len(words):
                continue
            group = np.array([number.setdefault(key, len(number)) for key in keys[start:stop]])[words.text]
            order = np.lexsort((words.text, words.hashes, group))
            hashes, groups, text = words.hashes[order], group[order], words.text[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (groups[1:] != groups[:-1])
            first = np.flatnonzero(new)
            apart = new.copy()
            apart[1:] |= text[1:] != text[:-1]
            places = order[first]
            terms = [words.data[a:b] for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist())]
            names = [pa.array(part, pa.string()) for part in zip(*number)]
            at = pa.array(groups[first])
            yield pa.RecordBatch.from_arrays(
                [names[0].take(at), names[1].take(at), pa.array(map(bytes.lower, terms), pa.binary()).cast(pa.string()),
                 pa.array(np.diff(first, append=len(order))), pa.array(np.add.reduceat(apart, first, dtype=np.int64))],
                ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents it stands in."""
    found = docs.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def numbered_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, n, segment, place) of the terms in at least ``min_docs`` documents of a language.

    A term's number is its segment and its place there; a hash deals terms to segments.
    """
    kept = written(counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    segments = kept.groupBy("lang").agg(F.ceil(F.count("*") / (0.9 * SEGMENT)).alias("segments"))
    # One row for each language.
    dealt = kept.join(F.broadcast(segments), "lang").withColumn("segment", F.expr("pmod(xxhash64(term), segments)").cast("int"))
    return dealt.withColumn("place", F.row_number().over(Window.partitionBy("lang", "segment").orderBy("term")) - 1).drop("segments")


def _shared_trees(leaves: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
    """Segment trees over the rows of ``leaves``: different leaf values, (left, right) of each level's nodes from the top, roots."""
    values, nodes = np.unique(leaves, return_inverse=True)
    nodes, levels, many = nodes.reshape(leaves.shape), [], len(values)
    while nodes.shape[1] > 1:
        codes, parents = np.unique(nodes[:, ::2] * many + nodes[:, 1::2], return_inverse=True)
        levels.append(np.divmod(codes, many))
        nodes, many = parents.reshape(len(leaves), -1), len(codes)
    return values, levels[::-1], nodes[:, 0]


def _leaf_pairs(levels: list, a: int, b: int, leaves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of leaf values that two trees have at the same place, and how often each turns up."""
    a, b, weight = np.array([a]), np.array([b]), np.array([1])
    for depth, (left, right) in enumerate(levels, 1):
        many = len(levels[depth][0]) if depth < len(levels) else leaves
        codes = np.concatenate((left[a] * many + left[b], right[a] * many + right[b]))
        codes, which = np.unique(codes, return_inverse=True)
        weight = np.bincount(which, np.concatenate((weight, weight))).astype(np.int64)
        a, b = np.divmod(codes, many)
    return a, b, weight


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """One segment of one pair of source blocks: what its terms add to the difference of each two sources."""
    lang, _, low, high = (part.as_py() for part in key)
    column = lambda name: rows.column(name).to_pylist()
    sources, blocks, totals, terms = column("source"), column("block"), column("total"), rows.column("terms")[0].as_py()
    leaves = np.full((len(sources), 1 << max(terms - 1, 0).bit_length()), -1)
    leaves[:, :terms] = 0
    for row, found in enumerate(column("found")):
        for term in found or ():
            leaves[row, term["place"]] = term["n"]
    values, levels, roots = _shared_trees(leaves)
    # Python's whole numbers: a count times UNIT may be too long for numpy.
    shares = [np.array([1 + UNIT * (n + 2) // total if n >= 0 else 0 for n in values.tolist()]) for total in totals] if terms else []
    out = []
    for i, first in enumerate(sources):
        for j, second in enumerate(sources):
            if first < second and (blocks[i], blocks[j]) in {(low, high), (high, low)}:
                value = 0
                if terms:
                    a, b, weight = _leaf_pairs(levels, roots[i], roots[j], len(values))
                    p, q = shares[i][a], shares[j][b]
                    value = int(((p - q) ** 2 // np.maximum(p + q, 1) * weight).sum())
                out.append((first, second, value))
    names, others, worth = zip(*out) if out else ((), (), ())
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array(names, pa.string()),
                     "item": pa.array(others, pa.string()), "value": pa.array(worth, pa.int64())})


def source_pairs(groups: DataFrame, terms: DataFrame, found: DataFrame) -> DataFrame:
    """(lang, source, item, value): the difference of each source from each other one of its language."""
    sizes = terms.groupBy("lang", "segment").agg(F.count("*").alias("terms"))
    places = found.groupBy("lang", "source", "segment").agg(F.collect_list(F.struct("place", "n")).alias("found"))
    # A source without terms in a segment takes part too, and a language without terms has one empty segment.
    rows = groups.join(sizes, "lang", "left").withColumn("segment", F.coalesce("segment", F.lit(0))) \
        .withColumn("terms", F.coalesce("terms", F.lit(0))).join(places, ["lang", "source", "segment"], "left")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    sums = rows.select("lang", "segment", "low", "high", "source", "block", "total", "terms", "found") \
        .groupBy("lang", "segment", "low", "high").applyInArrow(_compare, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sums = written(sums, "source-differences")
    return sums.union(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language in ``docs``.

    Part ``pair`` ranks the other sources of the language by how far their
    words differ, part ``term`` the ``top`` terms that the source uses more than
    its language does. Shares are smoothed by two occurrences a term; only terms
    in ``min_docs`` documents of the language count. The difference of shares p
    and q is (p - q)^2 / (p + q), in whole numbers.

    A null text, language or source is read as ''. Sources without any term
    take part; a source alone in its language has no pairs. Repeated rows count
    as often as they stand there. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(term_counts(docs), "term-counts")
    terms = written(numbered_terms(counts, min_docs), "numbered-terms")
    found = written(counts.drop("docs").join(terms.withColumnRenamed("n", "lang_n"), ["lang", "term"]), "found-terms")
    smoothed = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), (2 * F.count("*")).alias("more"))
    own = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(smoothed, "lang", "left") \
        .withColumn("block", F.floor((F.row_number().over(by_name) - 1) / BLOCK).cast("int"))
    groups = written(groups.select(
        "lang", "source", "block", (F.max("block").over(Window.partitionBy("lang")) + 1).alias("blocks"),
        (F.coalesce("total", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("total"),
        (F.col("lang_total") + F.col("more")).alias("lang_total")), "sources")
    share = lambda n, total: F.expr(f"1 + ({UNIT}BD * ({n} + 2)) div cast({total} as decimal(19, 0))")
    differing = found.join(groups, ["lang", "source"]).withColumn("p", share("n", "total")).withColumn("q", share("lang_n", "lang_total")) \
        .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                               F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    pairs = source_pairs(groups.drop("lang_total"), terms, found).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(differing.withColumn("rank", rank).where(F.col("rank") <= top))
