"""The main text of web pages, chosen block by block by a recurrent network.

A page is read as the sequence of its text blocks. Each block is known by the
names on its tag path (tags, classes, ids, roles), by its words, both hashed
into trained vectors, and by its size and share of links. A bidirectional LSTM
in numpy reads the whole sequence, so a block is judged by what stands before
and after it: a paragraph between comments is a comment. The network is
trained on example pages (``layouts``) before the pages are read.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.layouts import MARK, example_pages
from tenderlens.llm.words import FOLDED, as_bytes, read_words, slices

#: Elements that run on inside a block of text; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template title".split())
#: An opening tag of the key's kind ends an open element of these kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}
CELLS = ("td", "th")
PATH_NAMES, WORD_NAMES, WIDTH, HIDDEN = 4096, 2048, 24, 24
#: Characters of pages read at once in a task.
SLICE = 4 << 20
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=1 << 16)
def _path_codes(tag: str, names: str) -> tuple[int, ...]:
    """Places of a tag and of the words in its class, id and role among the path vectors."""
    words = [f"<{tag}>", *(name.lower() for name in _NAME.findall(names))]
    return tuple(sorted({crc32(word.encode()) % PATH_NAMES for word in words}))


class _Blocks(HTMLParser):
    """Collects (text, link characters, path codes) of each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[int, ...]]] = []
        self.blocks: list[tuple[str, int, tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0
        self.path: tuple[int, ...] | None = None

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.path))
        self.parts, self.linked, self.path = [], 0, None

    def close_to(self, at: int):
        for tag, _ in self.open[at:]:
            self.links -= tag == "a"
            self.unseen -= tag in UNSEEN
        del self.open[at:]

    def last(self, tags, within: int = 0) -> int:
        return next((i for i in range(len(self.open) - 1, within - 1, -1) if self.open[i][0] in tags), -1)

    def handle_starttag(self, tag, attrs):
        if tag in INLINE and tag not in VOID:
            self.links += tag == "a"
        elif tag in VOID:
            self.parts.append(" ")
            if tag == "hr":
                self.end_block()
            return
        elif tag in CELLS:
            self.parts.append(" ")  # the cells of a row are one block
            if (at := self.last(CELLS, self.last(("table",)) + 1)) >= 0:
                self.close_to(at)
        else:
            self.end_block()
            # A new block ends an open paragraph, an item the item before it in the same list.
            ends, within = ENDS.get(tag), self.last(("ul", "ol", "dl", "table", "select")) + 1
            at = self.last(("p",)) if ends is None else self.last(ends, within)
            if at >= 0:
                self.close_to(at)
            self.unseen += tag in UNSEEN
        self.open.append((tag, _path_codes(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))))

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in CELLS:
            self.end_block()
        if (at := self.last((tag,))) >= 0:
            self.close_to(at)

    def handle_data(self, data):
        if self.unseen:
            return
        self.parts.append(data)
        if self.links:
            self.linked += len(data)
        if self.path is None and not data.isspace():
            self.path = tuple({code for _, codes in self.open for code in codes})


def read_blocks(html: str) -> list[tuple[str, int, tuple[int, ...]]]:
    """Text, number of linked characters and path codes of each block of a page."""
    reader = _Blocks()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


class Inputs:
    """What the network reads of some pages: codes and words of all blocks in a row, and each page's blocks."""

    def __init__(self, pages: list[list[tuple[str, int, tuple[int, ...]]]]):
        blocks = [block for page in pages for block in page]
        self.sizes = np.array([len(page) for page in pages], np.int64)
        self.path_sizes = np.array([len(path) for *_, path in blocks], np.int64)
        self.path = np.fromiter((code for *_, path in blocks for code in path), np.int64, int(self.path_sizes.sum()))
        words = read_words([text.encode("utf-8", "replace") for text, *_ in blocks], FOLDED)
        self.word_sizes = np.diff(words.first) if len(blocks) else np.zeros(0, np.int64)
        self.words = (words.hashes % np.uint64(WORD_NAMES)).astype(np.int64)
        length = np.array([len(text) for text, *_ in blocks], np.float32)
        linked = np.array([linked for _, linked, _ in blocks], np.float32)
        ends = np.array([text[-1] in ".!?…:\"”" for text, *_ in blocks], np.float32)
        self.figures = np.column_stack((np.log1p(length) / 4, linked / np.maximum(length, 1), ends, self.word_sizes < 5)).astype(np.float32) \
            if blocks else np.zeros((0, 4), np.float32)
        # Words count by their mean, the names on a path by their sum.
        self.heard = (1 / np.maximum(self.word_sizes, 1)).astype(np.float32)[:, None]

    def __len__(self) -> int:
        return len(self.figures)


def _sums(table: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the table rows of each block's codes; zero for a block without any."""
    out = np.zeros((len(sizes), table.shape[1]), table.dtype)
    some = sizes > 0
    if some.any():
        out[some] = np.add.reduceat(table[codes], (np.cumsum(sizes) - sizes)[some])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM over the blocks of pages; says for each block whether it is main text."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        inputs = 2 * WIDTH + 4
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"path": normal(PATH_NAMES, WIDTH) * 5, "words": normal(WORD_NAMES, WIDTH) * 10,
                        "out": normal(2 * HIDDEN + inputs, 1), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": normal(inputs, 4 * HIDDEN), f"own_{way}": normal(HIDDEN, 4 * HIDDEN),
                             f"bias_{way}": np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)}

    def _run(self, x: np.ndarray, there: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        """States of one direction; x is (time, page, inputs), ``there`` marks real blocks."""
        w, h = self.weights, np.zeros((x.shape[1], HIDDEN), np.float32)
        c, out = h, np.zeros((*x.shape[:2], HIDDEN), np.float32)
        gates = x @ w[f"in_{way}"] + w[f"bias_{way}"]
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            z = gates[t] + h @ w[f"own_{way}"]
            i, f, o = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
            g, m = np.tanh(z[:, 3 * HIDDEN:]), there[t][:, None]
            new = f * c + i * g
            if steps is not None:
                steps.append((t, i, f, o, g, c, new, h, m))
            c, h = c + m * (new - c), h + m * (o * np.tanh(new) - h)
            out[t] = h
        return out

    def _back(self, x, slope, way: str, steps: list, grads: dict) -> np.ndarray:
        """Gradients of one direction from those of its states; returns those of its inputs."""
        own, dgates = self.weights[f"own_{way}"], np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        grads[f"own_{way}"] = np.zeros_like(own)
        for t, i, f, o, g, c, new, h, m in reversed(steps):
            dh = dh + slope[t]
            tanh = np.tanh(new)
            dnew = m * (dh * o * (1 - tanh ** 2) + dc)
            dz = np.hstack((dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tanh * o * (1 - o), dnew * i * (1 - g ** 2)))
            grads[f"own_{way}"] += h.T @ dz
            dgates[t] = dz
            dh, dc = (1 - m) * dh + dz @ own.T, (1 - m) * dc + dnew * f
        flat = dgates.reshape(-1, 4 * HIDDEN)
        grads[f"in_{way}"], grads[f"bias_{way}"] = x.reshape(-1, x.shape[2]).T @ flat, flat.sum(0)
        return dgates @ self.weights[f"in_{way}"].T

    def _forward(self, pages: Inputs, steps: dict | None = None) -> tuple:
        w = self.weights
        words = pages.heard * _sums(w["words"], pages.words, pages.word_sizes)
        flat = np.hstack((_sums(w["path"], pages.path, pages.path_sizes), words, pages.figures))
        page = np.repeat(np.arange(len(pages.sizes)), pages.sizes)
        time = np.arange(len(pages)) - np.repeat(np.cumsum(pages.sizes) - pages.sizes, pages.sizes)
        x = np.zeros((pages.sizes.max(initial=0), len(pages.sizes), flat.shape[1]), np.float32)
        x[time, page] = flat
        there = np.zeros(x.shape[:2], np.float32)
        there[time, page] = 1
        states = [self._run(x, there, way, None if steps is None else steps.setdefault(way, [])) for way in "fb"]
        seen = np.concatenate([*states, x], axis=2)[time, page]
        return x, time, page, seen, _sigmoid(seen @ w["out"] + w["bias"])[:, 0]

    def chances(self, pages: Inputs) -> np.ndarray:
        """Chance of each block to be main text."""
        return self._forward(pages)[-1] if len(pages) else np.zeros(0, np.float32)

    def gradients(self, pages: Inputs, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        steps: dict[str, list] = {}
        x, time, page, seen, chance = self._forward(pages, steps)
        error = ((chance - labels) / len(labels)).astype(np.float32)[:, None]
        grads = {"out": seen.T @ error, "bias": error.sum(0)}
        dseen = np.zeros((*x.shape[:2], seen.shape[1]), np.float32)
        dseen[time, page] = error @ self.weights["out"].T
        dx = dseen[:, :, 2 * HIDDEN:]
        for at, way in enumerate("fb"):
            dx = dx + self._back(x, dseen[:, :, at * HIDDEN:(at + 1) * HIDDEN], way, steps[way], grads)
        dflat = dx[time, page]
        for name, codes, sizes, part in (("path", pages.path, pages.path_sizes, dflat[:, :WIDTH]),
                                         ("words", pages.words, pages.word_sizes, pages.heard * dflat[:, WIDTH:2 * WIDTH])):
            shares = np.repeat(part, sizes, axis=0)
            grads[name] = np.column_stack([np.bincount(codes, column, len(self.weights[name])) for column in shares.T]).astype(np.float32)
        return grads


def train_labeller(pages: list[str], rounds: int = 4, batch: int = 32, rate: float = 0.01, seed: int = 1) -> Labeller:
    """Fit a labeller to example pages whose main text blocks contain MARK."""
    model, draw = Labeller(seed), np.random.default_rng(seed)
    examples = []
    for html in pages:
        blocks = read_blocks(html)
        if blocks:
            examples.append(([(text.replace(MARK, ""), *rest) for text, *rest in blocks], [MARK in text for text, *_ in blocks]))
    slow = {name: np.zeros_like(w) for name, w in model.weights.items()}
    size, step, steps = {name: np.zeros_like(w) for name, w in model.weights.items()}, 0, rounds * -(-len(examples) // batch)
    for _ in range(rounds):
        order = draw.permutation(len(examples))
        for at in range(0, len(order), batch):
            some = [examples[i] for i in order[at:at + batch]]
            inputs = Inputs([blocks for blocks, _ in some])
            # Hiding the words of half the blocks keeps the network from learning invented words by heart.
            inputs.heard *= draw.random(inputs.heard.shape) < 0.5
            grads = model.gradients(inputs, np.concatenate([labels for _, labels in some]))
            step += 1
            for name, grad in grads.items():  # Adam, with a rate that falls to zero
                slow[name] += 0.1 * (grad - slow[name])
                size[name] += 0.01 * (grad ** 2 - size[name])
                model.weights[name] -= rate * (1 - step / (steps + 1)) * (slow[name] / (1 - 0.9 ** step)) / (np.sqrt(size[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


@lru_cache(maxsize=1)
def default_labeller(examples: int = 2400) -> Labeller:
    """The labeller fitted to so many example pages; the same in every run."""
    return train_labeller(example_pages(examples))


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """Main text of each page, its blocks joined by an empty line."""
    blocks = [read_blocks(html) for html in pages]
    out = [""] * len(pages)
    # Pages of like length are read together, so that few steps are padding.
    order = sorted(range(len(pages)), key=lambda i: len(blocks[i]))
    while order:
        longest = max(1, len(blocks[order[-1]]))
        many = max(1, min(len(order), (1 << 15) // longest))
        some, order = order[-many:], order[:-many]
        main, at = model.chances(Inputs([blocks[i] for i in some])) > 0.5, 0
        for i in some:
            out[i] = "\n\n".join(text for (text, *_), keep in zip(blocks[i], main[at:at + len(blocks[i])]) if keep)
            at += len(blocks[i])
    return out


def extract_text(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of each of ``pages`` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments
    and everything that isn't shown are left out. References are decoded and
    white space in a block becomes one space. A null or empty html, and a page
    without main text, give an empty text; repeated rows and rows without an id
    are read like any other.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_labeller())

    def read(batches):
        for batch in batches:
            packed = as_bytes(batch.column(2))
            for start, stop in slices(packed, SLICE):
                texts = main_texts([html.decode() for html in packed[start:stop]], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start),
                     pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        read, "page_id long, url string, text string, n_chars long")
