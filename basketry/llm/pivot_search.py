"""Exact search for the largest inner products with a pivot-distance index.

Vectors get one more coordinate that makes them all equally long, so that the
largest inner product is the smallest distance.  Each vector is keyed by its
nearest pivot and its distance from it; ranges of that distance form rings.
By the triangle inequality a query at distance d from a pivot is at least
d - high or low - d away from all vectors of the ring (low, high).  A query
visits its most promising rings first and stops when no ring left can beat
the results it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import stored, table


class Index(NamedTuple):
    """Pivots (with the added coordinate), ring edges per pivot, and the
    largest squared length of a vector."""

    pivots: np.ndarray
    edges: np.ndarray
    longest: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, short ones filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    sizes = np.asarray(column.value_lengths().fill_null(0))
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that brings all to the same length."""
    v = vectors.astype(float)
    return np.column_stack((v, np.sqrt(np.maximum(longest - (v * v).sum(1), 0))))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def fit_index(sample: np.ndarray, longest: float, pivots: int, rings: int) -> Index:
    """Pivots by farthest-first choice and two rounds of averaging, and ring
    edges at equal shares of the sample."""
    points = _lifted(sample, longest)
    chosen = [0]
    nearest = _distances(points, points[:1])[:, 0]
    while len(chosen) < min(pivots, len(points)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1:]])[:, 0])
    centres = points[chosen]
    for _ in range(2):
        owner = _distances(points, centres).argmin(1)
        centres = np.array([points[owner == i].mean(0) if (owner == i).any() else c for i, c in enumerate(centres)])
    distance = _distances(points, centres)
    owner = distance.argmin(1)
    edges = np.array([np.quantile(distance[owner == i, i], np.arange(1, rings) / rings) if (owner == i).any()
                      else np.zeros(rings - 1) for i in range(len(centres))])
    return Index(centres, edges, longest)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query_id, vec_id, score) of each query in one block,
    ties to the smaller vec_id; a vector with the query's own id is skipped."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2 ** 53
    scores = (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64) if exact else queries @ vectors.T
    out = []
    for query, row in zip(query_ids.tolist(), scores):
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            own = row[others]
            others = others[own >= np.partition(own, len(own) - k)[len(own) - k]]
        top = others[np.argsort(-row[others], kind="stable")[:k]]
        out += zip([query] * len(top), ids[top].tolist(), row[top].tolist())
    return out


def top_inner_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       pivots: int = 16, rings: int = 4, sample: int = 4096, block: int = 4096) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products.

    Both tables hold vec_id and embedding; components are turned into
    floor(scale * x).  Vectors that are null or hold a null or non-finite
    component take no part; missing trailing components count as zero.  Ties
    go to the smaller vec_id, and rows with a query's own id are no
    candidates for it.  Pivots and ring edges are fitted on at most
    ``sample`` vectors; every vector is indexed and the result is exact.

    Rings are cut into blocks of about ``block`` vectors by a hash, so a hot
    ring spreads over many blocks, and queries travel to a ring in blocks too.
    Returns query_id, rank (from 1), vec_id and score.
    """
    def whole(frame: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return frame.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))

    base = stored(spark, whole(vectors), "vectors")
    squared = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, width = base.agg(F.max(squared), F.max(F.size("v"))).first()
    schema = "query_id long, vec_id long, score long"
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    picked = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").toArrow()
    index = fit_index(_matrix(picked.column("v").combine_chunks(), width), longest, pivots, rings)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = _distances(_lifted(_matrix(batch.column("v"), width), index.longest), index.pivots)
            pivot = distance.argmin(1)
            nearest = distance[np.arange(len(pivot)), pivot]
            ring = pivot * rings + (nearest[:, None] > index.edges[pivot]).sum(1)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "v": batch.column("v"),
                                   "ring": pa.array(ring.astype(np.int32)), "distance": pa.array(nearest)})

    placed = stored(spark, base.mapInArrow(keyed, "vec_id long, v array<long>, ring int, distance double"), "rings")
    # One row per ring: at most pivots * rings.
    directory = placed.groupBy("ring").agg(F.count(F.lit(1)).alias("n"), F.min("distance").alias("low"),
                                           F.max("distance").alias("high")).orderBy("ring")
    bounds = directory.toPandas()
    parts = directory.select("ring", F.ceil(F.col("n") / block).alias("parts"))
    blocks = stored(spark, placed.join(F.broadcast(parts), "ring")
                    .groupBy("ring", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"))
                    .agg(F.collect_list("vec_id").alias("ids"), F.collect_list("v").alias("vectors"))
                    .drop("part"), "ring-blocks")
    ring_ids, low, high = (bounds[c].to_numpy() for c in ("ring", "low", "high"))

    def visits(first: int, last: int | None):
        """Rings ``first`` to ``last`` in each query's order of promise, if they can still matter."""
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                q = _matrix(batch.column("v"), width).astype(float)
                length = (q * q).sum(1)[:, None]
                from_pivot = _distances(np.column_stack((q, np.zeros(len(q)))), index.pivots)[:, ring_ids // rings]
                gap = np.maximum(np.maximum(from_pivot - high, low - from_pivot), 0)
                # Rounding of the distances is covered by a small allowance.
                most = (length + index.longest - gap * gap) / 2 + 1e-6 * (length + index.longest) + 1
                order = np.argsort(-most, axis=1, kind="stable")[:, first:last]
                floor = batch.column("floor").to_numpy(zero_copy_only=False)
                open_ = np.take_along_axis(most, order, 1) >= np.where(np.isnan(floor), -np.inf, floor)[:, None]
                row, place = np.nonzero(open_)
                yield pa.record_batch({"ring": pa.array(ring_ids[order[row, place]].astype(np.int32)),
                                       "vec_id": batch.column("vec_id").take(pa.array(row)),
                                       "v": batch.column("v").take(pa.array(row))})
        return chosen

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids, queries_ = (row.column(c).flatten() for c in ("ids", "query_ids"))
                found = best_of_block(_matrix(row.column("queries").flatten(), width), queries_.to_numpy(),
                                      _matrix(row.column("vectors").flatten(), width), ids.to_numpy(), k)
                columns = list(zip(*found)) or [[], [], []]
                yield pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    asked = stored(spark, whole(queries).dropDuplicates(["vec_id"]), "queries")
    n_parts = max(1, -(-asked.count() // 256))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.createDataFrame([], schema)
    for first, last in ((0, 1), (1, 6), (6, None)):
        floors = best.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
        groups = (asked.join(floors, "vec_id", "left").mapInArrow(visits(first, last), "ring int, vec_id long, v array<long>")
                  .groupBy("ring", F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).alias("part"))
                  .agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("v").alias("queries")).drop("part"))
        found = groups.join(blocks, "ring").select("query_ids", "queries", "ids", "vectors").mapInArrow(searched, schema)
        best = stored(spark, best.union(found).withColumn("rank", F.row_number().over(by_query))
                      .where(F.col("rank") <= k).drop("rank"), "best")
    return best.select("query_id", F.row_number().over(by_query).cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every fiftieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return top_inner_products(spark, vectors, vectors.where("vec_id % 50 = 0"))
