"""Exact quantiles that never gather a whole group into one task.

Spark's ``percentile``/``median`` aggregates buffer every value of a group in
one task, which fails when one market cell or the whole table is huge. Here
each requested order statistic is found by narrowing a value interval:

1. one aggregation gives each group's count, minimum and maximum;
2. each pass buckets the rows inside the current interval into equal-width
   buckets (a partial aggregation, so skewed groups are combined map-side) and
   keeps the bucket that holds the wanted rank;
3. once the interval holds at most ``exact_limit`` rows, those rows are ranked
   with a window whose partitions are bounded by that limit.

When the first aggregation shows that no group exceeds ``exact_limit`` rows,
a single exact ``percentile`` aggregate is used instead (its per-group buffer
is then bounded by the limit).

Quantiles are linearly interpolated between the two neighbouring order
statistics: position p·(n−1), as in pandas, NumPy and ``percentile_cont``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.session import materialize

_GROUP = "_qgroup"


def _group_key(by) -> F.Column:
    if not by:
        return F.struct(F.lit(0).alias("_all"))
    return F.struct(*[F.col(c) for c in by])


def exact_quantiles(df: DataFrame, value_col: str, probs, names, by=(),
                    exact_limit: int = 200_000, buckets: int = 4096, count_name: str | None = None) -> DataFrame:
    """Per group of ``by`` (or globally), the interpolated quantiles ``probs``.

    Returns one row per group with the group columns, optionally the count of
    non-null values as ``count_name``, and one double column per name.
    Groups whose values are all null are absent.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    base = (df.select(_group_key(by).alias(_GROUP), F.col(value_col).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull()))

    stats = base.groupBy(_GROUP).agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"),
                                     F.max("_v").alias("_hi"))
    # A whole table has one row of these, which needs no more than one task in every pass.
    stats = (stats if by else stats.coalesce(1)).persist()
    largest = stats.agg(F.max("_n")).first()[0]
    if largest is not None and largest <= exact_limit:
        stats.unpersist()
        # Every group holds at most exact_limit values, so one exact percentile
        # aggregate (which buffers a group's values) is bounded.
        direct = base.groupBy(_GROUP).agg(F.count("*").alias("_n"),
                                          F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("_q"))
        cols = [F.col(f"{_GROUP}.{c}").alias(c) for c in by]
        if count_name:
            cols.append(F.col("_n").alias(count_name))
        cols += [F.col("_q")[i].alias(name) for i, name in enumerate(names)]
        return direct.select(*cols)
    target_structs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        k0 = F.floor(pos).cast("long")
        k1 = F.least(k0 + 1, F.col("_n") - 1)
        target_structs.append(F.struct(F.lit(2 * i).alias("tid"), k0.alias("k")))
        target_structs.append(F.struct(F.lit(2 * i + 1).alias("tid"), k1.alias("k")))
    state = (stats.select(_GROUP, "_lo", "_hi", "_n", F.explode(F.array(*target_structs)).alias("t"))
             .select(_GROUP, F.col("t.tid").alias("_tid"), F.col("t.k").alias("_k"),
                     "_lo", "_hi", F.lit(0).cast("long").alias("_below"),
                     F.col("_n").alias("_cnt"),
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("_val")))
    # One aggregation deep: persisting is enough (Spark rebuilds lost blocks);
    # refinement passes below cut their growing lineage with a checkpoint.
    state = state.persist()

    while True:
        wide = state.where(F.col("_val").isNull() & (F.col("_cnt") > exact_limit))
        if wide.isEmpty():
            break
        rest = state.where(F.col("_val").isNotNull() | (F.col("_cnt") <= exact_limit))
        # Only groups of more than exact_limit rows are left, so they are few.
        rows = base.join(F.broadcast(wide), _GROUP).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        width = F.col("_hi") - F.col("_lo")
        bucket = F.least(F.floor((F.col("_v") - F.col("_lo")) / width * buckets),
                         F.lit(buckets - 1)).cast("int")
        hist = (rows.groupBy(_GROUP, "_tid", "_k", "_below", bucket.alias("_b"))
                .agg(F.count("*").alias("_c"), F.min("_v").alias("_bmin"),
                     F.max("_v").alias("_bmax")))
        w = (Window.partitionBy(_GROUP, "_tid").orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        hist = hist.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
        chosen = (hist.where((F.col("_cum") - F.col("_c") <= F.col("_k")) & (F.col("_k") < F.col("_cum")))
                  .select(_GROUP, "_tid", "_k", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                          (F.col("_cum") - F.col("_c")).alias("_below"), F.col("_c").alias("_cnt"),
                          F.when(F.col("_bmin") == F.col("_bmax"), F.col("_bmin")).alias("_val")))
        state = materialize(rest.unionByName(chosen))

    open_ = state.where(F.col("_val").isNull())
    # Without groups there are two ranks for each quantile; joined unsent, every part of the table would be read for each part of them.
    rows = base.join(open_ if by else F.broadcast(open_), _GROUP).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    rank = F.row_number().over(Window.partitionBy(_GROUP, "_tid").orderBy("_v"))
    picked = (rows.withColumn("_rn", rank)
              .where(F.col("_rn") == F.col("_k") - F.col("_below") + 1)
              .select(_GROUP, "_tid", F.col("_v").alias("_val")))
    values = state.where(F.col("_val").isNotNull()).select(_GROUP, "_tid", "_val").unionByName(picked)

    aggs = []
    for i, name in enumerate(names):
        v0 = F.max(F.when(F.col("_tid") == 2 * i, F.col("_val")))
        v1 = F.max(F.when(F.col("_tid") == 2 * i + 1, F.col("_val")))
        aggs.extend([v0.alias(f"_a{i}"), v1.alias(f"_b{i}")])
    per_group = values.groupBy(_GROUP).agg(*aggs)
    out = per_group.join(stats.select(_GROUP, "_n"), _GROUP)
    cols = [F.col(f"{_GROUP}.{c}").alias(c) for c in by]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("_n") - 1)
        # The same arithmetic as the percentile aggregate, so both paths give the same bits.
        low, high = F.col(f"_a{i}"), F.col(f"_b{i}")
        between = (F.floor(pos) + 1 - pos) * low + (pos - F.floor(pos)) * high
        cols.append(F.when(low == high, low).when(pos == F.floor(pos), low).otherwise(between).alias(name))
    return out.select(*cols)


def exact_quantile_values(df: DataFrame, value_col: str, probs, **kwargs) -> list:
    """Global quantiles as Python floats (one small row reaches the driver)."""
    names = [f"q{i}" for i in range(len(probs))]
    rows = exact_quantiles(df, value_col, probs, names, **kwargs).collect()
    if not rows:
        return [None] * len(probs)
    return [rows[0][n] for n in names]
