"""Exact nearest neighbours by inner product, selected through score histograms.

Every query is scored against every vector, but no list of scores is kept.
Each task counts its scores in a histogram per query; the sums over all tasks
show in which range the k-th highest score lies, and the next pass counts
that range more finely, until it is one score wide. A last pass keeps what
reaches it. Queries go out in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the executors at once.
QUERY_BLOCK = 8192
#: Ranges that a histogram divides the scores of a query into.
BINS = 256
#: Queries whose histograms are summed together.
GROUP = 16
#: Vectors scored at once: bounds the memory of a task.
SCORED_AT_ONCE = 2048
#: Vectors with a quantised component from here on are searched apart, so that few of them don't slow down the rest.
LARGE = 1 << 24
#: Scores beyond this, either way, count as this.
HIGHEST = 1 << 61


def quantised(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """The vectors as rows of ``floor(scale * component)``, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[row, place] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def wrapped(values: np.ndarray) -> np.ndarray:
    """Whole numbers of any size as 64-bit integers, modulo 2**64."""
    rest = np.fmod(values, 2.0**64)
    return np.where(rest >= 2.0**63, rest - 2.0**64, np.where(rest < -2.0**63, rest + 2.0**64, rest)).astype(np.int64)


def wide_product(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The matrix product in 64-bit integers, held at ``HIGHEST``.

    Integer sums are right modulo 2**64 whatever overflows on the way; the
    product in doubles tells which results lie beyond.
    """
    near = rows @ columns
    exact = np.clip(wrapped(rows) @ wrapped(columns), -HIGHEST, HIGHEST)
    return np.where(np.abs(near) < 2.0 * HIGHEST, exact, np.where(near > 0, HIGHEST, -HIGHEST))


def nearest(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0) -> DataFrame:
    """The ``k`` highest-scoring vectors for each query, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding``; the score of two vectors is
    the inner product of ``floor(scale * component)``, exactly. Returns
    ``query_id, rank, vec_id, score``; fewer than ``k`` rows if there are
    fewer other vectors.

    Vectors that are null, or hold a null, NaN or infinite component, take no
    part, nor do rows without an id. Scores beyond 2**61 count as 2**61.
    Vectors of different lengths are compared as if filled up with zeros.
    Repeated rows are neighbours each; as queries they count once, and rows
    with the query's own id are never its neighbours.
    """
    spark = vectors.sparkSession
    size = lambda x: F.abs(x.cast("double") * scale)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (size(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    queries = usable.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    is_large = F.exists("embedding", lambda x: size(x) >= LARGE)
    found = usable.groupBy(is_large.alias("large")).agg(
        F.max(F.size("embedding")).alias("width"), F.max(F.array_max(F.transform("embedding", size))).alias("largest")).collect()
    width = max((r["width"] for r in found), default=0)
    largest = {r["large"]: float(np.ceil(r["largest"] or 0)) + 1 for r in found}
    results = []
    for rows_large in largest:
        for asked_large in largest:
            asked = queries.where(is_large == asked_large)
            blocks = -(-asked.count() // QUERY_BLOCK)
            results += [_block(spark, usable.where(is_large == rows_large), asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i),
                               width, largest[rows_large], k, scale) for i in range(blocks)]
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _block(spark, usable: DataFrame, queries: DataFrame, width: int, largest: float, k: int, scale: float) -> DataFrame:
    """Scores that can be among the ``k`` highest for one block of queries; no component of ``usable`` exceeds ``largest``."""
    asked = queries.toArrow()
    ids = asked["vec_id"].to_numpy()
    matrix = quantised(asked["embedding"].combine_chunks(), width, scale)
    bound = np.abs(matrix).sum(axis=1) * largest * (1 + 2.0**-40)
    reach = np.ceil(np.minimum(bound, HIGHEST)).astype(np.int64)  # no score lies beyond it
    wide = reach.max(initial=0) >= 1 << 53
    exact = np.float32 if reach.max(initial=0) < 1 << 24 else np.float64
    order = np.argsort(ids)
    shared = spark.sparkContext.broadcast((ids, order, ids[order], np.ascontiguousarray(matrix.T.astype(exact))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of vectors, their scores with all queries, and which of these are a query's own."""
        ids, order, ascending, matrix = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_AT_ONCE):
                part = batch.slice(at, SCORED_AT_ONCE)
                own = part["vec_id"].to_numpy()
                rows = quantised(part["embedding"], width, scale).astype(matrix.dtype)
                scores = wide_product(rows, matrix) if wide else rows @ matrix
                place = np.minimum(np.searchsorted(ascending, own), len(ids) - 1)
                row = np.flatnonzero(ascending[place] == own)
                yield own, scores, (row, order[place[row]])

    def histograms(low: np.ndarray, size: np.ndarray, step: np.ndarray) -> np.ndarray:
        """For each query, how many scores from ``low`` up to ``low + size`` lie in each of ``BINS`` steps."""
        bounds = spark.sparkContext.broadcast((low, size, step))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, size, step = bounds.value
            total = np.zeros(len(low) * (BINS + 1), dtype=np.int64)
            base = np.arange(len(low)) * (BINS + 1)
            for _, scores, own in scored(batches):
                beyond = scores - low.astype(scores.dtype)
                bins = np.where((beyond >= 0) & (beyond < size), beyond // step, BINS).astype(np.int64)
                bins[own] = BINS
                total += np.bincount((bins + base).ravel(), minlength=len(total))
            counts = total.reshape(-1, BINS + 1)[:, :BINS]
            groups = range(0, len(low), GROUP)
            yield pa.RecordBatch.from_pydict({"first": list(groups), "counts": [counts[i:i + GROUP].tobytes() for i in groups]})

        def add(parts: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(counts, dtype=np.int64) for counts in parts["counts"].to_pylist())
            return pa.table({"first": parts["first"][:1], "counts": [total.tobytes()]})

        summed = usable.mapInArrow(count, "first long, counts binary").groupBy("first").applyInArrow(add, "first long, counts binary")
        parts = sorted((r["first"], r["counts"]) for r in summed.collect())
        return np.frombuffer(b"".join(c for _, c in parts), dtype=np.int64).reshape(-1, BINS)

    # The k-th highest score of a query lies from ``low`` up to ``low + size``; ``above`` scores lie higher.
    low, size, above = -reach, 2 * reach + 1, np.zeros(len(ids), dtype=np.int64)
    while len(ids) and size.max() > 1:
        step = -(-size // BINS)
        counts = histograms(low, size, step)
        from_top = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] + above[:, None]
        reached = from_top >= k
        bin_ = np.where(reached.any(axis=1), BINS - 1 - np.argmax(reached[:, ::-1], axis=1), 0)
        rows = np.arange(len(ids))
        above = np.where(bin_ + 1 < BINS, from_top[rows, np.minimum(bin_ + 1, BINS - 1)], above)
        # The last bin ends with the range. With fewer than k scores in all, the lowest possible one is the limit.
        low, size = low + bin_ * step, np.where(reached.any(axis=1), np.minimum(step, size - bin_ * step), 1)
    limit = spark.sparkContext.broadcast(low)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = limit.value
        for own, scores, mine in scored(batches):
            reaches = scores >= low.astype(scores.dtype)
            reaches[mine] = False
            # Of the scores at the limit, only the k smallest ids of a batch can be needed.
            by_id = np.argsort(own, kind="stable")
            tied = (reaches & (scores == low.astype(scores.dtype)))[by_id]
            reaches[by_id] &= ~(tied & (np.cumsum(tied, axis=0) > k))
            vector, query = np.nonzero(reaches)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids_of[query], pa.int64()), pa.array(own[vector], pa.int64()),
                 pa.array(scores[vector, query].astype(np.int64))], ["query_id", "vec_id", "score"])

    ids_of = ids
    return usable.mapInArrow(keep, "query_id long, vec_id long, score long")
