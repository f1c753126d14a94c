"""Encoding texts into vocabulary pieces and back, many words at a time.

Words of equal length are encoded together. For every end position the hashes
of the substrings that end there probe the sorted piece keys, and the best
piece for each word is stored as its back pointer (Viterbi).

For a unigram model the best path has the highest summed score. A byte-pair
model merges greedily instead; there, two neighbouring pieces are possible only
if no merge across their border would have come first, and just one path keeps
to that, so the same search finds exactly the merged pieces.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.store import send_few_texts
from tenderlens.llm.words import as_bytes, slices

SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A character without a piece; it is written as the pieces of its bytes.
_OTHER = -2
_NORMAL, _USER, _BYTE = 1, 4, 6
#: Characters of words kept with their pieces in a task before it starts afresh.
_KEPT_LETTERS = 4_000_000
#: Text bytes split into words at once.
SLICE = 2 << 20
#: Longer words are searched alone, so many places at a time.
LONG, PLACES = 24, 1 << 14


def _hash(codes: np.ndarray) -> np.uint64:
    value = np.zeros((), np.uint64)
    for code in codes:
        value = value * _STEP + np.uint64(code + 1)
    return value


@dataclass
class Vocabulary:
    """Pieces of a model with what the search needs to know about them."""

    pieces: list[str]
    scores: np.ndarray
    greedy: bool  # byte-pair model
    bytes_at: np.ndarray  # piece of each byte value
    unknown: int
    prefix: bool
    keys: np.ndarray = None  # sorted hashes of pieces, and their ids
    ids: np.ndarray = None
    likely: np.ndarray = None  # whether a piece's hash begins with these bits
    hashes: np.ndarray = None
    powers: np.ndarray = None  # step to the power of each piece's length
    left: np.ndarray = None  # the two pieces that a piece was merged from; -1 for single characters
    right: np.ndarray = None
    joined: np.ndarray = None  # pairs of neighbouring characters within pieces
    longest: int = 0
    seen: tuple = field(default=None, repr=False)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with the given hashes, -1 where there is none."""
        out = np.full(len(hashes), -1)
        some = np.flatnonzero(self.likely[hashes >> np.uint64(43)])  # most substrings are no pieces
        probes = hashes[some]
        at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
        out[some] = np.where(self.keys[at] == probes, self.ids[at], -1)
        return out


def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a serialized piece model that leaves texts as they are but for spaces."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("models that normalize texts are not supported")
    pieces = [p.piece for p in proto.pieces]
    scores = np.array([p.score for p in proto.pieces], np.float64)
    kinds = np.array([p.type for p in proto.pieces])
    bytes_at = np.full(256, -1)
    for i in np.flatnonzero(kinds == _BYTE):
        bytes_at[int(pieces[i][3:5], 16)] = i
    vocabulary = Vocabulary(pieces, scores, proto.trainer_spec.model_type == 2, bytes_at, int(np.flatnonzero(kinds == 2)[0]),
                            proto.normalizer_spec.add_dummy_prefix)
    usable = np.flatnonzero((kinds == _NORMAL) | (kinds == _USER))
    hashes = np.zeros(len(pieces), np.uint64)
    lengths = np.array([len(p) for p in pieces])
    powers = np.cumprod(np.full(lengths.max() + 1, _STEP)) * np.uint64(pow(int(_STEP), -1, 1 << 64))
    with np.errstate(over="ignore"):
        hashes[usable] = [_hash([ord(c) for c in pieces[i]]) for i in usable]
    vocabulary.hashes, vocabulary.powers, vocabulary.longest = hashes, powers[lengths], int(lengths[usable].max())
    vocabulary.left = vocabulary.right = np.full(len(pieces), -1)
    if vocabulary.greedy:
        at = {pieces[i]: int(i) for i in usable}
        vocabulary.left, vocabulary.right = vocabulary.left.copy(), vocabulary.right.copy()
        reached = []
        for i in usable:
            halves = _last_merge(pieces[i], at, scores)
            if halves:
                vocabulary.left[i], vocabulary.right[i] = halves
            if halves or len(pieces[i]) == 1:
                reached.append(i)
        usable = np.array(reached)
    vocabulary.joined = np.unique(np.array([ord(a) << 32 | ord(b) for i in usable for a, b in zip(pieces[i], pieces[i][1:])], np.int64))
    order = usable[np.argsort(hashes[usable])]
    vocabulary.keys, vocabulary.ids = hashes[order], order
    vocabulary.likely = np.zeros(1 << 21, bool)
    vocabulary.likely[vocabulary.keys >> np.uint64(43)] = True
    return vocabulary


def _last_merge(piece: str, at: dict[str, int], scores: np.ndarray) -> tuple[int, int] | None:
    """The two pieces whose merge makes up ``piece`` in the end, or None if merging never gets there."""
    parts, halves = list(piece), None
    while len(parts) > 1:
        options = [(-scores[at[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in at]
        if not options:
            return None
        i = min(options)[1]
        halves = at.get(parts[i]), at.get(parts[i + 1])
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return halves if halves and None not in halves else None


def _keep_apart(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging leaves the pieces ``a`` and ``b`` side by side.

    Both are taken apart again, the younger of the two first. A merge across
    the border that was possible before a piece came to be, and had a better
    score, would have prevented that piece.
    """
    out, active = np.ones(len(a), bool), np.arange(len(a))
    a, b = a.copy(), b.copy()
    bar = np.full(len(a), -np.inf)  # score of the merge undone last
    wins = np.zeros(len(a), bool)  # whether an equal score across the border would have come first
    while len(active):
        across = v.find(v.hashes[a] * v.powers[b] + v.hashes[b])
        score = np.where(across >= 0, v.scores[across], -np.inf)
        crossed = (across >= 0) & ((score > bar) | (wins & (score == bar)))
        out[active[crossed]] = False
        age_a = np.where(v.left[a] >= 0, v.scores[a], np.inf)
        age_b = np.where(v.left[b] >= 0, v.scores[b], np.inf)
        go = ~crossed & ~(np.isinf(age_a) & np.isinf(age_b))
        undo_b = age_b <= age_a  # of equal merges the left one came first, so the right one is younger
        bar = np.where(undo_b, age_b, age_a)[go]
        a, b, wins = np.where(undo_b, a, v.right[a])[go], np.where(undo_b, v.left[b], b)[go], undo_b[go]
        active = active[go]
    return out


def _may_follow(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_keep_apart`` with a memory of pairs asked before."""
    if v.seen is None:
        v.seen = np.full(1 << 21, -1, np.int64), np.zeros(1 << 21, bool)
    pair = a.astype(np.int64) << 32 | b
    slot = ((pair.astype(np.uint64) * _STEP) >> np.uint64(43)).astype(np.int64)
    known = v.seen[0][slot] == pair
    out = v.seen[1][slot]
    if not known.all():
        new, back = np.unique(pair[~known], return_inverse=True)
        answer = _keep_apart(v, new >> 32, new & 0xFFFFFFFF)
        out[~known] = answer[back]
        v.seen[0][slot[~known]], v.seen[1][slot[~known]] = pair[~known], answer[back]
    return out


def encode_words(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and how many each word has."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    long = np.flatnonzero(lengths > LONG)
    if len(long):
        # No piece reaches across a pair of characters that stands in none.
        parts = [_cut_apart(v, words[i]) for i in long]
        some = [words[i] for i in np.flatnonzero(lengths <= LONG)]
        ids, counts = _encode_parts(v, some + [part for word in parts for part in word])
        owners = np.concatenate((np.flatnonzero(lengths <= LONG), np.repeat(long, [len(word) for word in parts])))
        sums = np.bincount(owners, counts, len(words)).astype(np.int64)
        first = np.cumsum(counts) - counts
        begins = np.zeros(len(words), np.int64)
        begins[owners[::-1]] = first[::-1]  # a word begins with its first part
        return gather(ids, begins, sums), sums
    return _encode_parts(v, words)


def _cut_apart(v: Vocabulary, word: str) -> list[str]:
    """Parts of a word that are encoded apart from each other."""
    codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.int64)
    pairs = codes[:-1] << 32 | codes[1:]
    at = np.minimum(np.searchsorted(v.joined, pairs), len(v.joined) - 1) if len(v.joined) else np.zeros(len(pairs), int)
    cuts = np.flatnonzero(v.joined[at] != pairs) + 1 if len(v.joined) else np.arange(1, len(codes))
    return [word[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)])]


def _encode_parts(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    ids, counts = [], np.zeros(len(words), np.int64)
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        size = int(lengths[group[0]]) if len(group) else 0
        if size > LONG:
            for i in group:
                found = _encode_long(v, np.frombuffer(words[i].encode("utf-32-le"), "<u4"))
                ids.append(found)
                counts[i] = len(found)
            continue
        rows = max(1, (1 << 18) // max(size, 1))
        for at in range(0, len(group) if size else 0, rows):
            some = group[at:at + rows]
            codes = np.frombuffer("".join([words[i] for i in some]).encode("utf-32-le"), "<u4").reshape(len(some), size)
            found, counts[some] = _encode_equal(v, codes)
            ids.append(found)
    first = np.cumsum(counts[order]) - counts[order]
    begins = np.empty(len(words), np.int64)
    begins[order] = first
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    return gather(flat, begins, counts), counts


def _encode_long(v: Vocabulary, codes: np.ndarray) -> np.ndarray:
    """Viterbi over one long word: the pieces at many places, and which may follow which, are looked up together."""
    size, wide = len(codes), codes.astype(np.uint64) + np.uint64(1)
    best, last, back = [0.0] + [-np.inf] * size, [-1] * (size + 1), [0] * (size + 1)
    for low in range(0, size, PLACES):
        high, begin = min(low + PLACES, size), max(0, low - v.longest)
        starts, ends, pieces = [], [], []
        hashes = np.zeros(high - begin + 1, np.uint64)
        for length in range(1, min(v.longest, high - begin) + 1):
            hashes = hashes[:-1] * _STEP + wide[begin + length - 1:high]
            found = v.find(hashes)
            if length == 1:
                found = np.where(found < 0, _OTHER, found)
            at = np.flatnonzero(found != -1)
            at = at[at + begin + length > low]
            starts.append(at + begin)
            ends.append(at + begin + length)
            pieces.append(found[at])
        start, end, piece = (np.concatenate(x) for x in (starts, ends, pieces))
        order = np.argsort(end, kind="stable")  # of equal ends the shorter piece comes first
        start, end, piece = start[order], end[order], piece[order]
        # Pieces that end at each place; before ``low`` that is known.
        many = np.bincount(end, minlength=high + 1)
        many[begin:low + 1] = 1
        first = np.cumsum(many) - many
        ending = np.concatenate((np.array(last[begin:low + 1]), piece)) if low + 1 > begin else piece
        first -= first[begin]
        before = np.repeat(first[start], many[start]) + np.arange(many[start].sum()) - np.repeat(np.cumsum(many[start]) - many[start], many[start])
        fits = np.ones(len(before), bool)
        if v.greedy:
            a, b = ending[before], np.repeat(piece, many[start])
            both = (a >= 0) & (b >= 0)
            fits[both] = _may_follow(v, a[both], b[both])
        offset = np.cumsum(many[start]) - many[start]
        chosen = dict.fromkeys(range(begin, low + 1), 0)
        fits, scores = fits.tolist(), np.where(piece >= 0, v.scores[piece], -1e6).tolist()
        number = 0
        for k, (s, e, p, o) in enumerate(zip(start.tolist(), end.tolist(), piece.tolist(), offset.tolist())):
            number = number + 1 if k and e == held else 0
            held = e
            if s in chosen and fits[o + chosen[s]] and best[s] + scores[k] > best[e]:
                best[e], last[e], back[e], chosen[e] = best[s] + scores[k], p, s, number
    out, at = [], size
    while at:
        out.append((last[at], codes[at - 1]))
        at = back[at]
    piece, code = (np.array(x) for x in zip(*reversed(out)))
    return _with_bytes(v, np.zeros(len(piece), np.int64), piece, code.astype(np.int64) + 1, 1)[0]


def gather(flat: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with the given beginnings and lengths, one after the other."""
    return flat[np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]


def _encode_equal(v: Vocabulary, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over words of one length: back pointers from the best last piece at every end position."""
    rows, size = codes.shape
    codes = codes.astype(np.uint64) + np.uint64(1)
    last = np.full((size + 1, rows), -1)
    best = np.full((size + 1, rows), -np.inf)
    best[0] = 0
    steps = np.zeros((size + 1, rows), np.int64)
    every = np.arange(rows)
    for end in range(1, size + 1):
        hashes, power = np.zeros(rows, np.uint64), np.uint64(1)
        for length in range(1, min(end, v.longest) + 1):
            start = end - length
            hashes = hashes + codes[:, start] * power
            power = np.multiply(power, _STEP, dtype=np.uint64) if length < v.longest else power
            piece = v.find(hashes)
            if length == 1:
                piece = np.where(piece < 0, _OTHER, piece)
            at = every[(piece != -1) & (best[start] > -np.inf)]
            if v.greedy and start:
                before, now = last[start, at], piece[at]
                both = (before >= 0) & (now >= 0)
                fits = np.ones(len(at), bool)
                fits[both] = _may_follow(v, before[both], now[both])
                at = at[fits]
            score = best[start, at] + np.where(piece[at] >= 0, v.scores[piece[at]], -1e6)
            better = score > best[end, at]
            at, score = at[better], score[better]
            best[end, at], last[end, at], steps[end, at] = score, piece[at], length
    # Walk back from the ends, all words at once.
    place, out = np.full(rows, size), []
    while (place > 0).any():
        on = every[place > 0]
        piece = last[place[on], on]
        out.append((on, place[on], piece, codes[on, place[on] - 1]))
        place[on] -= steps[place[on], on]
    word, end, piece, code = (np.concatenate(x) for x in zip(*out))
    order = np.lexsort((end, word))
    word, piece, code = word[order], piece[order], code[order]
    return _with_bytes(v, word, piece, code, rows)


def _with_bytes(v: Vocabulary, word, piece, code, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their bytes."""
    other = np.flatnonzero(piece == _OTHER)
    if len(other):
        spelled = [v.bytes_at[list(chr(int(c) - 1).encode())] for c in code[other]]
        spelled = [s if (s >= 0).all() else np.array([v.unknown]) for s in spelled]
        many = np.ones(len(piece), np.int64)
        many[other] = [len(s) for s in spelled]
        word, longer = np.repeat(word, many), np.repeat(piece, many)
        longer[longer == _OTHER] = np.concatenate(spelled)
        piece = longer
    return piece, np.bincount(word, minlength=rows)


def split_words(text: str, prefix: bool) -> list[str]:
    """Cut a text before each run of spaces; no piece reaches across such a cut."""
    if not text:
        return []
    text = (SPACE if prefix else "") + text.replace(" ", SPACE)
    if SPACE * 2 not in text:
        first, *rest = text.split(SPACE)
        return ([first] if first else []) + [SPACE + word for word in rest]
    words = []
    for word in text.split(SPACE):
        words.append(SPACE + word)
    words[0] = words[0][1:]
    out, held = [], ""
    for word in words:
        held += word
        if word != SPACE:
            out.append(held)
            held = ""
    return [word for word in [*out, held] if word]


def _numbering() -> defaultdict[str, int]:
    """Gives each new word the next number."""
    number = defaultdict()
    number.default_factory = number.__len__
    return number


def _encoded(batches, v: Vocabulary):
    """Task function: batches of (doc_id, text) with their piece ids."""
    number, letters = _numbering(), 0
    flat, begins, counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for start, stop in slices(texts, SLICE):
            if letters > _KEPT_LETTERS:
                number, letters = _numbering(), 0
                flat, begins, counts = flat[:0].copy(), begins[:0].copy(), counts[:0].copy()
            known, used = len(number), []
            for text in texts[start:stop]:
                words = split_words(text.decode(), v.prefix)
                used.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            new = list(islice(number, known, None))
            letters += sum(map(len, new))
            ids, sizes = encode_words(v, new)
            begins = np.concatenate((begins, len(flat) + np.cumsum(sizes) - sizes))
            flat, counts = np.concatenate((flat, ids.astype(np.int32))), np.concatenate((counts, sizes))
            per_doc = [int(counts[u].sum()) for u in used]
            used = np.concatenate(used)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *per_doc]), pa.int32()), pa.array(gather(flat, begins[used], counts[used])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start), lists], ["doc_id", "text", "piece_ids"])


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text, piece_ids) of each document.

    ``model`` holds the bytes of a piece model; the vocabulary made from it is
    sent to the tasks. Null and empty texts have no pieces; repeated rows and
    rows without an id are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _encoded(batches, shared.value), "doc_id long, text string, piece_ids array<int>")


@dataclass
class Speller:
    """The bytes of every piece, in a row."""

    letters: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    prefix: bool

    def text(self, ids: np.ndarray) -> str:
        spelled = gather(self.letters, self.begins[ids], self.sizes[ids]).tobytes()
        return (spelled[1:] if self.prefix and spelled[:1] == b" " else spelled).decode(errors="replace")


def speller(v: Vocabulary) -> Speller:
    """What decoding needs of a vocabulary."""
    spelled = [p.replace(SPACE, " ").encode() for p in v.pieces]
    for value, piece in enumerate(v.bytes_at):
        if piece >= 0:
            spelled[piece] = bytes([value])
    sizes = np.array([len(s) for s in spelled])
    return Speller(np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(sizes) - sizes, sizes, v.prefix)


def _texts(lists: pa.Array, spell: Speller) -> list[str]:
    return [spell.text(row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)) for row in lists]


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that each row's ``piece_ids`` spell; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(speller(load_vocabulary(model)))

    def of(batches):
        for batch in batches:
            texts = _texts(batch.column(batch.schema.get_field_index("piece_ids")), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(of, encoded.withColumn("decoded", F.lit("")).schema)


def encode_and_check(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, restored): the pieces of each document, and whether decoding them gives its text back.

    The same task encodes and decodes, so a text passes through it once. Odd
    rows are treated as by ``encode``; an empty text is restored. The space
    mark itself is decoded as a space.
    """
    send_few_texts(docs.sparkSession)
    v = load_vocabulary(model)
    shared = docs.sparkSession.sparkContext.broadcast((v, speller(v)))

    def of(batches):
        v, spell = shared.value
        for batch in _encoded(batches, v):
            ids = batch.column(2)
            given = (text.decode().replace(SPACE, " ") for text in as_bytes(batch.column(1)))
            restored = [text == back for text, back in zip(given, _texts(ids, spell))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids.value_lengths(), ids, pa.array(restored, pa.bool_())], ["doc_id", "n_pieces", "piece_ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, n_pieces int, piece_ids array<int>, restored boolean")
