"""Fingerprints of texts as Merkle trees over sections, paragraphs and sentences.

Each node's digest covers its children's digests, and the pieces cover every
character, so equal roots mean equal texts. Two trees are compared from the
top: a branch with equal digests needs no further look, so the differing
branches lead to the edited places. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cuts fall behind the separators, so the pieces still hold every character.
_SECTION = r"(?<=\n\n)(?=[^\n])"
_PARAGRAPH = r"(?<=\n)(?=[\s\S])"
_SENTENCE = r"(?<=[^\p{L}\p{N}\s] )(?=[\s\S])"


def _over(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def tree(text: Column) -> Column:
    """Leaf digests of a text by section, paragraph and sentence; a null text counts as empty."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    return F.transform(F.split(whole, _SECTION), lambda section: F.transform(
        F.split(section, _PARAGRAPH), lambda paragraph: F.transform(
            F.split(paragraph, _SENTENCE), lambda sentence: F.sha2(sentence, 256))))


def root(leaves: Column) -> Column:
    """Digest of a whole tree, as 64 hexadecimal digits."""
    return _over(F.transform(leaves, lambda section: _over(F.transform(section, _over))))


def likeness(a: Column, b: Column) -> Column:
    """Share of different sentences that two trees have in common (Dice), from 0 to 1."""
    left, right = (F.array_distinct(F.flatten(F.flatten(x))) for x in (a, b))
    return 2.0 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def first_edit(a: Column, b: Column) -> Column:
    """The first differing branch of two trees as (section, paragraph) from 0, or null if there is none."""
    def places(x: Column, y: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)

    def differs(x: Column, y: Column):
        return lambda at: ~F.get(x, at).eqNullSafe(F.get(y, at))

    section = F.get(F.filter(places(a, b), differs(a, b)), F.lit(0))
    nothing = F.array().cast("array<array<string>>")
    return F.when(section.isNotNull(), F.get(F.transform(F.array(section), lambda at: F.get(F.transform(
        F.array(F.struct(F.coalesce(F.get(a, at), nothing).alias("x"), F.coalesce(F.get(b, at), nothing).alias("y"))),
        lambda pair: F.struct(at.alias("section"), F.get(F.filter(
            places(pair["x"], pair["y"]), differs(pair["x"], pair["y"])), F.lit(0)).alias("paragraph"))), F.lit(0))), F.lit(0)))
