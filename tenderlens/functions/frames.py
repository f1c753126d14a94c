"""Helpers that combine small aggregate frames without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.session import materialize

# Groups of at most this many rows are sent to every task.
MAX_SENT_GROUPS = 200_000


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge several one-row aggregates into one row.

    The frames are stacked by column name and reduced with ``first`` ignoring
    nulls, so no join (and no cartesian product) is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = []
    for frame in frames:
        cols.extend(c for c in frame.columns if c not in cols)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def top_ranked(df: DataFrame, value_col: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose descending rank of ``value_col`` is at most ``k`` (ties kept), with the rank.

    The k-th largest value comes from a distributed top-k (each partition keeps
    k rows); only rows at or above it are ranked, so the window sees about k
    rows instead of the whole frame. A row's rank is one plus the number of
    rows with a larger value, and all of those pass the same filter.
    """
    kth = df.where(F.col(value_col).isNotNull()).orderBy(F.desc(value_col)).limit(k) \
        .agg(F.min(value_col).alias("_kth")).first()["_kth"]
    if kth is None:
        return df.limit(0).withColumn(rank_name, F.lit(None).cast("int"))
    candidates = df.where(F.col(value_col) >= F.lit(kth))
    ranked = candidates.withColumn(rank_name, F.rank().over(Window.orderBy(F.desc(value_col))))
    return ranked.where(F.col(rank_name) <= k)


def select_present(df: DataFrame, columns) -> DataFrame:
    """Project the listed columns that exist, in the listed order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def skew_safe_left_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left outer join written as inner join ∪ unmatched left rows.

    Adaptive execution splits a skewed key only on the left side of a left
    outer join; an inner join can be split on either side, so a key holding a
    large share of the right rows (e.g. one tender with most contracts) is
    spread over many tasks. The unmatched rows come from a left anti join,
    with the right-hand columns as nulls.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    matched = left.join(right, keys, "inner")
    extra = [f for f in right.schema.fields if f.name not in keys]
    unmatched = left.join(right.select(*keys), keys, "left_anti").select(
        *[F.col(c) for c in left.columns], *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unmatched.select(*matched.columns))


def join_groups(rows: DataFrame, groups: DataFrame, keys) -> DataFrame:
    """Add each group's columns to its rows (left join).

    The aggregate is computed once and counted: a small one goes to every task,
    so that the rows aren't shuffled by a few frequent keys; a large one is
    joined as Spark decides.
    """
    groups = materialize(groups)
    small = groups.count() <= MAX_SENT_GROUPS
    return rows.join(F.broadcast(groups) if small else groups, keys, "left")
