"""Exact k-means (Lloyd) whose tasks each hold some columns of the vectors.

Vectors are cut into column blocks. In a pass, a task computes squared
distances between its columns and the same columns of every centroid; the
partial distances of a vector's blocks are then summed by key, and the nearest
centroid follows. Its number goes back to the blocks, where each column block
sums its members and moves its own part of the centroids. Blocks keep their
partitioning, so a pass moves distances and numbers but never the vectors.
All arithmetic is on integers, so the order of rows changes nothing.
"""

from __future__ import annotations

import hashlib
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.store import written

#: Vectors that travel together; bounds the rows of distances in a task at once.
CHUNK = 4096
#: Larger components could overflow a squared distance.
LARGEST = 1 << 26
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def scaled_vectors(vectors: DataFrame, dimensions: int, scale: int = 256) -> DataFrame:
    """(vec_id, components): every complete vector as integers, floor(scale * x).

    Vectors that are null, of another length, or hold a null, infinite or
    undefined component are left out. Repeated rows and rows without an id stay.
    """
    parts = F.col("embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.coalesce((F.size(parts) == dimensions) & F.forall(parts, finite), F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("components"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids hash lowest under a seed; of equal ids those with smaller components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").orderBy(order, "components").limit(k).select("components").collect()
    return np.array([row[0] for row in rows], np.int64)


def column_blocks(vectors: DataFrame, width: int) -> RDD:
    """((chunk, block), (ids, columns)) of all vectors; a chunk's first block carries the ids."""
    def cut(batches):
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                some = batch.slice(at, CHUNK)
                values = some.column(1).flatten().to_numpy().reshape(some.num_rows, -1)
                if np.abs(values).max() > LARGEST:
                    raise ValueError(f"a scaled component lies beyond {LARGEST}")
                blocks = range(0, values.shape[1], width)
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([part << 32 | number] * len(blocks), pa.int64()),
                    "block": pa.array(range(len(blocks)), pa.int32()),
                    "ids": pa.array([some.column(0).to_pylist() if b == 0 else None for b in blocks], pa.list_(pa.int64())),
                    "columns": pa.array([np.ascontiguousarray(values[:, b:b + width]).tobytes() for b in blocks], pa.binary()),
                    "vectors": pa.array([some.num_rows] * len(blocks), pa.int32())})
                number += 1

    blocks = written(vectors.mapInArrow(cut, "chunk long, block int, ids array<long>, columns binary, vectors int"), "column-blocks")
    return blocks.rdd.map(lambda row: (
        (row.chunk, row.block), (row.ids, np.frombuffer(row.columns, np.int64).reshape(row.vectors, -1))))


def _nearest(blocks: RDD, slices: dict[int, np.ndarray], parts: int) -> RDD:
    """(chunk, (ids, cluster, distance)) under the given centroids; ties go to the smaller number."""
    def partial(item):
        (chunk, block), (ids, x) = item
        c = slices[block]
        return chunk, (ids, (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1))

    def choose(found):
        ids, distances = found
        return ids, distances.argmin(1).astype(np.int32), distances.min(1)

    return blocks.map(partial).reduceByKey(lambda a, b: (a[0] or b[0], a[1] + b[1]), parts).mapValues(choose)


def _moved(blocks: RDD, nearest: RDD, slices: dict[int, np.ndarray], parts: int) -> dict[int, np.ndarray]:
    """Each column block's part of the centroids after moving them to the floored mean of their members."""
    def totals(item):
        (_, block), ((_, x), cluster) = item
        sums = np.zeros_like(slices[block])
        np.add.at(sums, cluster, x)
        return block, np.column_stack((sums, np.bincount(cluster, minlength=len(sums))))

    def mean(item):
        block, sums = item
        return block, np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), slices[block])

    numbers = nearest.flatMap(lambda item: [((item[0], block), item[1][1]) for block in slices]).partitionBy(parts)
    return dict(blocks.join(numbers, parts).map(totals).reduceByKey(add).map(mean).collect())


def cluster(vectors: DataFrame, k: int = 40, passes: int = 5, seed: int = 2, width: int = 16) -> DataFrame:
    """Assign each of ``vectors`` (vec_id, components) to one of k clusters.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (sums
    of distances over the cluster and over all) and centroid_sha256, the digest
    of the cluster's centroid. With fewer than k vectors each is a centroid; an
    empty table gives an empty result. A cluster that loses all members stays
    where it is. The driver holds k centroids, never vectors or assignments.
    """
    spark = vectors.sparkSession
    vectors = written(vectors, "scaled-vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], _RESULT)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = column_blocks(vectors, width).partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK)
    slices = {i: centroids[:, at:at + width] for i, at in enumerate(range(0, centroids.shape[1], width))}
    for _ in range(passes):
        moved = _moved(blocks, _nearest(blocks, slices, parts), slices, parts)
        still = all(np.array_equal(moved[i], slices[i]) for i in slices)
        slices = moved
        if still:
            break
    rows = _nearest(blocks, slices, parts).map(lambda item: (item[1][0], item[1][1].tolist(), item[1][2].tolist()))
    found = written(spark.createDataFrame(rows, "vec_id array<long>, cluster array<int>, distance array<long>").select(
        F.inline(F.arrays_zip("vec_id", "cluster", "distance"))), "assigned-vectors")
    blocks.unpersist()
    final = np.hstack([slices[i] for i in sorted(slices)]).tolist()
    inertias = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    report = spark.createDataFrame(
        [(i, inertias.get(i, 0), sum(inertias.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(final)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return found.join(F.broadcast(report), "cluster").select(*[field.split()[0] for field in _RESULT.split(", ")])
