"""Quality filter: perplexity under a character model of trusted text, and words that toxic text explains better.

The model is an interpolated modified Kneser-Ney model over the characters of
words, one for each language. Its counts live in tables: scoring joins the
character groups that a chunk of documents contains with those tables, so no
task and no broadcast ever holds the whole model. A document is rejected if
its perplexity lies above a quantile of its language's trusted documents. The
order of words plays no part, except that a word may repeat the one before it.

A few insults hardly change the perplexity of a long text. A second model of
the same kind therefore counts toxic text, and a document is also rejected if
its most suspicious words are far likelier under that model.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.store import pack_text, send_few_texts, unpack_text, unpacked_size, written
from tenderlens.llm.words import SPACED, as_bytes, read_words, slices

ORDER = 4
#: So many words of a document, those that toxic text explains better by most, make its toxicity.
WORST = 3
#: Toxicity that is never too much: each of these words is e^4 times likelier in toxic text.
LEAST_TOXIC = 4.0 * WORST
#: 2^NEIGHBOURS ids lie together and share most of their character groups; one task scores at most CHUNK bytes of them.
NEIGHBOURS, CHUNK = 13, 32 << 20
#: Text bytes handled at once; the arrays made of them take some eighty times as much memory.
SLICE = 1 << 19
#: Different character groups that a task holds before it passes them on.
HELD = 1 << 18
_BEGIN, _END, _AGAIN = 2, 3, 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grams:
    """All character groups of some texts: each character of a word, and its end, behind the ORDER - 1 before it."""

    keys: np.ndarray  # hash of each group
    ends: np.ndarray  # place of its last character in ``letters``
    letters: np.ndarray
    sizes: np.ndarray  # groups of each word
    text: np.ndarray  # text of each word

    def spelled(self, some: np.ndarray) -> np.ndarray:
        """Characters of some of the groups, one group in a row."""
        return self.letters[self.ends[some][:, None] + np.arange(1 - ORDER, 1)]


def gram_keys(letters: np.ndarray) -> np.ndarray:
    """Hash of each row of ORDER characters."""
    value = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        value = (value + column.astype(np.uint64)) * _STEP
        value ^= value >> np.uint64(29)
    return value


def read_grams(texts: list[bytes]) -> Grams:
    """The character groups of some texts. A word that repeats the one before it ends in a mark: good text rarely needs it."""
    words = read_words(texts, SPACED)
    again = np.zeros(len(words), np.int64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    codes = np.frombuffer(words.data.decode().encode("utf-32-le"), np.uint32)
    # Characters before each byte.
    before = np.concatenate(([0], np.cumsum((np.frombuffer(words.data, np.uint8) & 0xC0) != 0x80)))
    starts, lengths = before[words.starts], before[words.ends] - before[words.starts]
    sizes = lengths + again + 1
    first = np.cumsum(sizes + ORDER - 1) - sizes
    letters = np.full(int((sizes + ORDER - 1).sum()), _BEGIN, np.uint32)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters[np.repeat(first, lengths) + within] = codes[np.repeat(starts, lengths) + within]
    letters[(first + lengths)[again == 1]] = _AGAIN
    letters[first + sizes - 1] = _END
    ends = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    grams = Grams(np.zeros(0, np.uint64), ends, letters, sizes, words.text)
    # Hashes of all places at once: as gram_keys, but without a row for each group.
    value = np.zeros(len(ends), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        value = (value + letters[ends - back].astype(np.uint64)) * _STEP
        value ^= value >> np.uint64(29)
    grams.keys = value
    return grams


class Tally:
    """Counts of character groups, for each of several labels, while a task reads its texts."""

    def __init__(self, names: list[str], kinds: list[pa.DataType]):
        self.names, self.kinds, self.labels = names, kinds, {}
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.held = 0

    def add(self, label: tuple, grams: Grams):
        keys, first, counts = np.unique(grams.keys, return_index=True, return_counts=True)
        owner = np.full(len(keys), self.labels.setdefault(label, len(self.labels)))
        self.parts.append((owner, keys, counts, grams.spelled(first)))
        self.held += len(keys)
        if self.held > HELD:
            self.merge()

    def merge(self):
        owner, keys, counts, letters = (np.concatenate(part) for part in zip(*self.parts))
        order = np.lexsort((keys, owner))
        owner, keys = owner[order], keys[order]
        first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1]))))
        self.parts = [(owner[first], keys[first], np.add.reduceat(counts[order], first), letters[order[first]])]
        self.held = len(first)

    def passed_on(self):
        """The counts so far as one batch; starts afresh."""
        if not self.held:
            return
        self.merge()
        (owner, _, counts, letters), = self.parts
        spelled = np.ascontiguousarray(letters, "<u4").tobytes().decode("utf-32-le")
        labels = [pa.array(part, kind).take(pa.array(owner)) for part, kind in zip(zip(*self.labels), self.kinds)]
        yield pa.RecordBatch.from_arrays(
            [*labels, pa.array([spelled[i:i + ORDER] for i in range(0, len(spelled), ORDER)], pa.string()), pa.array(counts)], [*self.names, "gram", "n"])
        self.parts, self.labels, self.held = [], {}, 0


def examples(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) of the documents labelled toxic, or good and not toxic; each once."""
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    return labels.where(F.col("doc_id").isNotNull() & (toxic | (F.col("quality") == 1))).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(toxic).alias("toxic"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                       F.col("text").cast("string").alias("text"))


def _by_key(keys: list) -> dict:
    """Positions of each key."""
    out = defaultdict(list)
    for at, key in enumerate(keys):
        out[key].append(at)
    return out


def _tally(batches, names: list[str], kinds: list[pa.DataType], texts_of):
    """Task function: how often each character group stands under each label; the text is the last column."""
    tally = Tally(names, kinds)
    for batch in batches:
        labels = list(zip(*(batch.column(i).to_pylist() for i in range(len(names)))))
        texts = texts_of(batch.column(len(names)))
        for start, stop in slices(texts, SLICE):
            for label, at in _by_key(labels[start:stop]).items():
                tally.add(label, read_grams([texts[start + i] for i in at]))
            if tally.held > HELD:
                yield from tally.passed_on()
    yield from tally.passed_on()


def count_grams(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, lang, gram, n) over all toxic and all trusted documents."""
    chosen = pack_text(_texts(docs)).join(examples(labels), "doc_id").select("toxic", "lang", "text")
    count = lambda batches: _tally(batches, ["toxic", "lang"], [pa.bool_(), pa.string()], lambda packed: list(map(unpack_text, packed.to_pylist())))
    return chosen.mapInArrow(count, "toxic boolean, lang string, gram string, n long") \
        .groupBy("toxic", "lang", "gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """(toxic, lang, gram, share) and (toxic, lang, history, rest): discounted shares, and what each history leaves to shorter ones."""
    model = ["toxic", "lang"]
    few = [F.count_if(F.col("n") == i).cast("double") for i in (1, 2, 3, 4)]
    steps = counts.groupBy(model).agg(*[x.alias(f"n{i}") for i, x in enumerate(few, 1)])
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    # Too little text to estimate a discount: take the usual three quarters.
    part = lambda i: F.try_divide(F.when(F.col(f"n{i + 1}") > 0, F.col(f"n{i + 1}")), F.col(f"n{i}"))
    discounts = steps.select(*model, *[
        F.when(part(i).isNull(), 0.75).otherwise(F.greatest(F.lit(0.1), i - (i + 1) * y * part(i))).alias(f"d{i}") for i in (1, 2, 3)])
    history = F.substring("gram", 1, order - 1)
    rows = counts.join(F.broadcast(discounts), model).withColumn("history", history).withColumn(
        "off", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
    totals = rows.groupBy(*model, "history").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
    shares = rows.join(totals, [*model, "history"]).select(*model, "gram", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"))
    return shares, totals.select(*model, "history", "rest")


def gram_costs(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, gram, cost, excess): negative log probability of each asked group's last character after the others.

    ``excess`` is how much more that is than under the model of toxic text.
    Counts without a column ``toxic`` are of trusted text.
    Every order's counts, and the probabilities up to it, are written once, so
    that no step repeats the ones before it.
    """
    orders = {ORDER: counts if "toxic" in counts.columns else counts.withColumn("toxic", F.lit(False))}
    for order in range(ORDER, 1, -1):
        # A shorter group counts the different characters seen before it, not its occurrences.
        orders[order - 1] = written(orders[order].groupBy("toxic", "lang", F.substring("gram", 2, order - 1).alias("gram")).agg(
            F.count("*").alias("n")), "gram-counts")
    out = asked.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("toxic"), "lang", "gram",
                       F.lit(1 / 1000).alias("p"))  # any character, where nothing else is known
    for order in range(1, ORDER + 1):
        shares, rests = _discounted(orders[order], order)
        tail = F.substring("gram", ORDER - order + 1, order)
        out = written(out.withColumn("tail", tail).withColumn("history", F.substring("tail", 1, order - 1))
                      .join(shares.withColumnRenamed("gram", "tail"), ["toxic", "lang", "tail"], "left")
                      .join(rests, ["toxic", "lang", "history"], "left")
                      .select("toxic", "lang", "gram", (F.coalesce("share", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("p")).alias("p")), "gram-chances")
    cost = lambda toxic: F.max(F.when(F.col("toxic") == toxic, -F.log("p")))
    return out.groupBy("lang", "gram").agg(cost(False).alias("cost"), (cost(False) - cost(True)).alias("excess"))


def _worst(values: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Sum of the WORST largest positive values of each text; ``text`` is sorted."""
    out, left = np.zeros(count), np.maximum(values, 0)
    some, first = np.unique(text, return_index=True)
    for _ in range(WORST if len(some) else 0):
        most = np.zeros(count)
        most[some] = np.maximum.reduceat(left, first)
        out += most
        at = np.flatnonzero(left == most[text])
        left[at[np.unique(text[at], return_index=True)[1]]] = 0
    return out


def _score(docs: pa.Table, costs: pa.Table) -> pa.Table:
    """One chunk's documents with the costs of all character groups in them to perplexities and toxicities."""
    known = {}
    langs = np.array(costs.column("lang").to_pylist(), object)
    letters = np.frombuffer("".join(costs.column("gram").to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
    keys, cost, excess = gram_keys(letters), costs.column("cost").to_numpy(), costs.column("excess").to_numpy()
    for lang in set(langs.tolist()):
        own = np.flatnonzero(langs == lang)
        own = own[np.argsort(keys[own])]
        known[lang] = keys[own], cost[own], excess[own]
    packed = docs.column("text").to_pylist()
    out, toxicity = np.full(len(packed), np.nan), np.zeros(len(packed))
    for lang, own in _by_key(docs.column("lang").to_pylist()).items():
        for at in _loads(packed, own):
            grams = read_grams([unpack_text(packed[i]) for i in at])
            if not len(grams.sizes):
                continue
            keys, cost, excess = known[lang]
            found = np.searchsorted(keys, grams.keys)
            first = np.cumsum(grams.sizes) - grams.sizes
            with np.errstate(invalid="ignore"):
                out[at] = np.exp(np.bincount(grams.text, np.add.reduceat(cost[found], first), len(at))
                                 / np.bincount(grams.text, grams.sizes, len(at)))
            toxicity[at] = _worst(np.add.reduceat(excess[found], first), grams.text, len(at))
    return pa.table({"doc_id": docs.column("doc_id"), "lang": docs.column("lang"),
                     "perplexity": pa.array(out, pa.float64(), from_pandas=True), "toxicity": pa.array(toxicity)})


def _loads(packed: list[bytes], own: list[int]):
    """Rows whose unpacked texts hold at most SLICE bytes together, or one row."""
    some, size = [], 0
    for i in own:
        length = unpacked_size(packed[i])
        if some and size + length > SLICE:
            yield some
            some, size = [], 0
        some.append(i)
        size += length
    if some:
        yield some


def perplexities(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, toxicity) of each document; the perplexity of a text without words is null."""
    send_few_texts(docs.sparkSession)
    texts = _texts(docs).withColumn("near", F.coalesce(F.shiftright("doc_id", NEIGHBOURS), F.lit(0)))
    # Neighbours with too much text for one task are dealt to several.
    parts = texts.groupBy("near").agg(F.ceil(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / CHUNK + 0.01).alias("parts"))
    texts = texts.join(written(parts, "chunk-sizes"), "near").select(
        "near", F.expr("pmod(xxhash64(doc_id, text), parts)").cast("int").alias("part"), "lang", "text", "doc_id")
    counts = written(count_grams(docs, labels), "gram-counts")
    ask = lambda batches: _tally(batches, ["near", "part", "lang"], [pa.int64(), pa.int32(), pa.string()], as_bytes)
    asked = written(texts.drop("doc_id").mapInArrow(ask, "near long, part int, lang string, gram string, n long").drop("n").distinct(), "asked-grams")
    wanted = written(asked.select("lang", "gram").distinct(), "wanted-grams")
    costs = written(gram_costs(wanted, counts), "gram-costs")
    return pack_text(texts).groupBy("near", "part").cogroup(asked.join(costs, ["lang", "gram"]).groupBy("near", "part")).applyInArrow(
        _score, "doc_id long, lang string, perplexity double, toxicity double")


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, slack: float = 1.1) -> DataFrame:
    """(doc_id, lang, perplexity, limit, keep, toxicity, toxicity_limit) of each document.

    ``limit`` is the given quantile of the perplexities of the language's
    trusted documents, times ``slack``. ``toxicity`` says how much likelier the
    document's WORST words are in toxic than in trusted text (the sum of the
    logarithms); its limit is the same quantile, or LEAST_TOXIC if that is more.
    Texts without words, and languages without trusted text, are kept; without
    toxic text in a language only the perplexity counts. A null language is a
    language of its own. ``labels`` has doc_id, quality and toxic (1 or 0);
    documents of quality 1 that are not toxic are trusted. Repeated rows are
    judged alike; a row without an id is judged but is never an example.
    """
    scored = written(perplexities(docs, labels), "perplexities")
    trusted = ~F.col("toxic")
    level = lambda column: F.percentile_approx(F.when(trusted, F.col(column)), F.lit(quantile), F.lit(10000))
    limits = scored.join(examples(labels), "doc_id").groupBy("lang").agg(
        (level("perplexity") * slack).alias("limit"),
        F.when(F.max("toxic") & F.max(trusted), F.greatest(level("toxicity"), F.lit(LEAST_TOXIC))).alias("toxicity_limit"))
    # One row for each language.
    within = [F.coalesce(F.col(value) <= F.col(limit), F.lit(True)) for value, limit in (("perplexity", "limit"), ("toxicity", "toxicity_limit"))]
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "lang", "perplexity", "limit", (within[0] & within[1]).alias("keep"), "toxicity", "toxicity_limit")
