"""Gradient-boosted regression trees for many rows.

Every feature value is replaced by a small bin number once. Rows with the same
bins take the same way through every tree, so they are kept as one, with their
number and their summed residuals. To grow a level of
a tree, the tasks sum the residuals of their rows by node and bin; the size of
these sums doesn't depend on the number of rows. Only values other than zero
are kept and summed; the rest follows from the totals, so that wide one-hot
features cost nothing. Values that occur in few combinations are summed by
combination first, so that a row counts once for all of them. The sums are of whole numbers, so the order and layout
of the rows don't change the model. Few different rows are learned from in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import shared_dir

# Functions that run in tasks are sent along, since workers may not find this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows from which the bins' limits are taken, about.
SAMPLED_ROWS = 20_000
#: Different rows that are kept together, and the number up to which one task learns from all.
CHUNK_ROWS, TASK_ROWS = 1 << 17, 1 << 20
#: Combinations of bins up to which columns are joined.
JOINED_BINS = 1 << 10
#: Trees after which the rows' residuals are written to the shared folder, so that none depend on a long history.
KEPT_TREES = 25
#: Rows of zero residual that every leaf's mean counts in addition, against leaves that follow few rows.
PRIOR_ROWS = 1.0


@dataclass
class Bins:
    """Numbers for the values of all features, in a row: feature f has those from ``first[f]`` on."""

    limits: list[np.ndarray]  # per feature; a value is in the first bin whose limit it doesn't exceed

    def __post_init__(self):
        sizes = np.array([len(limit) + 1 for limit in self.limits])
        self.first = np.cumsum(sizes) - sizes
        self.total = int(sizes.sum())
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.limit = np.concatenate([np.append(limit, np.inf) for limit in self.limits])
        self.zero = self.first + np.array([np.searchsorted(limit, 0.0) for limit in self.limits])

    @classmethod
    def of(cls, sample: np.ndarray, most: int) -> Bins:
        """At most ``most`` bins for each column of ``sample``, of near-equal numbers of rows."""
        limits = []
        for column in sample.T:
            values = np.unique(column)
            if len(values) > most:
                values = np.unique(np.quantile(column, np.arange(1, most) / most, method="lower"))
                limits.append(values)
            else:
                limits.append((values[1:] + values[:-1]) / 2)
        return cls(limits)

    def rows(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bins of all values other than zero, row after row, and each row's number of them."""
        row, column = np.nonzero(x)
        found = np.empty(x.shape, dtype=np.int32)
        for f, limit in enumerate(self.limits):
            found[:, f] = np.searchsorted(limit, x[:, f]) + self.first[f]
        return found[row, column], np.bincount(row, minlength=len(x))

    def columns(self, found: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What :meth:`rows` returns as a matrix, one row a column; the rest is filled with ``total``."""
        bins = np.full((count.max(initial=0), len(count)), self.total, dtype=np.int32)
        bins[np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count), np.repeat(np.arange(len(count)), count)] = found
        return bins


def best_splits(bins: Bins, n: np.ndarray, total: np.ndarray, count: np.ndarray, summed: np.ndarray) -> tuple[np.ndarray, ...]:
    """The bin after which each node is best divided (-1: not at all), and the rows and sums on its left.

    ``n`` and ``total`` are the nodes' rows and summed residuals; ``count`` and
    ``summed`` the same by node and bin, without values of zero.
    """
    left = []
    for whole, part in ((n, count), (total, summed)):
        part = part.copy()
        part[:, bins.zero] += whole[:, None] - np.add.reduceat(part, bins.first, axis=1)
        running = np.cumsum(part, axis=1)
        left.append(running - (running - part)[:, bins.first][:, bins.feature])
    gain = (left[1]**2 / (left[0] + PRIOR_ROWS) + (total[:, None] - left[1])**2 / (n[:, None] - left[0] + PRIOR_ROWS)
            - (total**2 / (n + PRIOR_ROWS))[:, None])
    gain[(left[0] < 1) | (left[0] >= n[:, None])] = 0
    best = gain.argmax(axis=1)
    node = np.arange(len(n))
    useful = gain[node, best] > 0
    return np.where(useful, best, -1), np.where(useful, left[0][node, best], n), np.where(useful, left[1][node, best], total)


@dataclass
class Chunk:
    """Different rows with their numbers and summed residuals, and the nodes that they have reached in a tree.

    Each column has a number for every row; the column's table has the bins that a number stands for.
    """

    columns: list[tuple[np.ndarray, np.ndarray]]
    n: np.ndarray
    rest: np.ndarray  # in units of which whole ones are summed

    def __post_init__(self):
        self.whole = np.rint(self.rest)
        self.level, self.node, self.places = 0, np.zeros(len(self.n), dtype=np.int64), None

    def node_places(self) -> list[np.ndarray]:
        """For each column, a number for every row's node and number in one."""
        if self.places is None:
            self.places = [self.node * table.shape[1] + number for number, table in self.columns]
        return self.places


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of small whole numbers, and the place of each value among them."""
    found = np.bincount(values) > 0
    return np.flatnonzero(found), (np.cumsum(found) - 1)[values]


def join_columns(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The columns of a chunk; those of ``rows`` with at most ``JOINED_BINS`` combinations become one."""
    joined = []
    for row in rows:
        different, number = numbered(row)
        table = different[None]
        for i, (other, others) in enumerate(joined):
            if others.shape[1] * len(different) <= JOINED_BINS**2:
                pairs, both = numbered(other * len(different) + number)
                if len(pairs) <= JOINED_BINS:
                    first, second = np.divmod(pairs, len(different))
                    joined[i] = both, np.vstack([others[:, first], table[:, second]])
                    break
        else:
            joined.append((number, table))
    return [(number.astype(np.min_scalar_type(table.shape[1])), table) for number, table in joined]


def reached(bins: Bins, chunk: Chunk, splits: list[np.ndarray]) -> np.ndarray:
    """Each row's node after all ``splits``, which the chunk keeps."""
    for best in splits[chunk.level:]:
        # A row goes right by its feature's bin; one without a value there goes where zero goes.
        feature = np.where(best < 0, -1, bins.feature[best])
        zero_right = ((best >= 0) & (bins.zero[feature] > best)).astype(np.int8)
        change = np.zeros((len(best), bins.total + 1), dtype=np.int8)
        change[:, :-1] = np.where(bins.feature == feature[:, None], (np.arange(bins.total) > best[:, None]) - zero_right[:, None], 0)
        right = zero_right[chunk.node]
        for place, (_, table) in zip(chunk.node_places(), chunk.columns):
            moved = sum(change[:, found] for found in table)
            if moved.any():
                right += moved.ravel()[place]
        chunk.level, chunk.node, chunk.places = chunk.level + 1, 2 * chunk.node + right, None
    return chunk.node


def node_sums(bins: Bins, chunks: Iterable[Chunk], splits: list[np.ndarray]) -> np.ndarray:
    """Rows and summed residuals by node and bin; the first node's last place has those of all rows."""
    width, nodes = bins.total + 1, 1 << len(splits)
    sums = np.zeros((2, nodes * width))
    whole = np.zeros(2)
    for chunk in chunks:
        reached(bins, chunk, splits)
        for place, (_, table) in zip(chunk.node_places(), chunk.columns):
            places = [(np.arange(nodes)[:, None] * width + found).ravel() for found in table]
            for total, weight in zip(sums, (chunk.n, chunk.whole)):
                joined = np.bincount(place, weight, nodes * table.shape[1])
                for found in places:
                    total += np.bincount(found, joined, nodes * width)
        whole += chunk.n.sum(), chunk.whole.sum()
    sums[:, width - 1] = whole
    return sums


def without(bins: Bins, chunk: Chunk, splits: list[np.ndarray], leaves: np.ndarray) -> Chunk:
    """A chunk whose residuals are less by what a tree adds to the predictions, in the same units."""
    return Chunk(chunk.columns, chunk.n, chunk.rest - chunk.n * leaves[reached(bins, chunk, splits)])


class LocalRows:
    """Rows in the memory of one task."""

    def __init__(self, bins: Bins, chunks: list[Chunk], unit: float):
        self.bins, self.chunks, self.unit = bins, chunks, unit

    def sums(self, splits: list[np.ndarray]) -> np.ndarray:
        return node_sums(self.bins, self.chunks, splits)

    def learn(self, splits: list[np.ndarray], leaves: np.ndarray) -> None:
        self.chunks = [without(self.bins, chunk, splits, leaves / self.unit) for chunk in self.chunks]


class SpreadRows:
    """Rows in the memory of all executors."""

    def __init__(self, bins: Bins, chunks: RDD, unit: float):
        self.bins, self.unit, self.trees, self.old = bins, unit, 0, None
        self.chunks = chunks.persist(StorageLevel.MEMORY_AND_DISK)

    def sums(self, splits: list[np.ndarray]) -> np.ndarray:
        bins = self.bins
        found = sum(self.chunks.mapPartitions(lambda chunks: [node_sums(bins, chunks, splits)]).collect())
        if self.old is not None:
            self.old.unpersist()
            self.old = None
        return found

    def learn(self, splits: list[np.ndarray], leaves: np.ndarray) -> None:
        bins, leaves = self.bins, leaves / self.unit
        self.old, self.trees = self.chunks, self.trees + 1
        self.chunks = self.old.map(lambda chunk: without(bins, chunk, splits, leaves)).persist(StorageLevel.MEMORY_AND_DISK)
        if self.trees % KEPT_TREES == 0:
            self.chunks.checkpoint()

    def release(self) -> None:
        for chunks in (self.chunks, self.old):
            if chunks is not None:
                chunks.unpersist()


def grow(bins: Bins, data: LocalRows | SpreadRows, rounds: int, depth: int, step: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The trees: the bin after which each inner node is divided, and what each leaf adds."""
    for _ in range(rounds):
        splits = []
        for level in range(depth):
            sums = data.sums(splits).reshape(2, 1 << level, -1)
            if not level:
                n, total = sums[:, :, -1]
            best, n_left, total_left = best_splits(bins, n, total, *sums[:, :, :-1])
            splits.append(best)
            n, total = np.stack([n_left, n - n_left], axis=1).ravel(), np.stack([total_left, total - total_left], axis=1).ravel()
        leaves = step * data.unit * total / (n + PRIOR_ROWS)
        data.learn(splits, leaves)
        yield np.concatenate(splits), leaves


def predictions(x: np.ndarray, trees: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    """What each tree in turn adds to the prediction of every row of ``x``."""
    row = np.arange(len(x)) * x.shape[1]
    flat = x.ravel()
    for feature, limit, leaves in zip(trees["feature"], trees["limit"], trees["leaves"]):
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(len(leaves).bit_length() - 1):
            node = 2 * node + 1 + ~(flat[row + feature[node]] <= limit[node])
        yield leaves[node - len(feature)]


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class BoostedTreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted boosted trees; each has all nodes down to its depth, those of one level after another."""

    trees = Param(Params._dummy(), "trees", "start value, and per tree: feature and limit of inner nodes, leaf values")

    def _arrays(self) -> dict[str, np.ndarray]:
        found = self.getOrDefault(self.trees)
        return {name: np.array(found[name], dtype=kind) for name, kind in (("feature", np.int64), ("limit", float), ("leaves", float))}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start, shared = self.getOrDefault(self.trees)["start"], self._arrays()

        @F.pandas_udf("double")
        def predict(vectors: pd.Series) -> pd.Series:
            x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))
            return pd.Series(sum(predictions(x, shared), np.full(len(x), start)))

        return dataset.withColumn(self.getOrDefault(self.predictionCol), predict(vector_to_array(self.getOrDefault(self.featuresCol))))

    def squared_errors(self, rows: DataFrame, label: str) -> list[float]:
        """Mean squared error on ``rows`` after each number of trees."""
        start, shared = self.getOrDefault(self.trees)["start"], self._arrays()

        def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(len(shared["leaves"])), 0
            for batch in batches:
                rest = batch["y"].to_numpy() - start
                n += len(rest)
                for i, added in enumerate(predictions(matrix(batch["x"]), shared)):
                    rest = rest - added
                    total[i] += rest @ rest
            yield pa.RecordBatch.from_pydict({"n": [n] * len(total), "tree": np.arange(len(total)), "error": total})

        per_task = _plain(rows, self.getOrDefault(self.featuresCol), label).mapInArrow(errors, "n long, tree long, error double")
        summed = per_task.groupBy("tree").agg((F.sum("error") / F.sum("n")).alias("error")).orderBy("tree")
        return [r["error"] for r in summed.collect()]


def _plain(rows: DataFrame, features: str, label: str) -> DataFrame:
    return rows.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize, HasSeed,
                   DefaultParamsReadable, DefaultParamsWritable):
    """Boosted trees with squared loss: ``maxIter`` trees of ``maxDepth`` levels, with ``maxBins`` bins a feature."""

    maxDepth = Param(Params._dummy(), "maxDepth", "levels of a tree", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins of a feature's values", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction",
                 maxIter: int = 100, maxDepth: int = 6, stepSize: float = 0.3, maxBins: int = 32, seed: int = 1):
        super().__init__()
        self._setDefault(maxIter=100, maxDepth=6, stepSize=0.3, maxBins=32, seed=1)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        value = lambda name: self.getOrDefault(name)
        rows = _plain(dataset, value("featuresCol"), value("labelCol"))
        n, mean, largest = rows.agg(F.count("*"), F.avg("y"), F.max(F.abs("y"))).first()
        if not n:
            raise ValueError("there are no rows to learn from")
        # Which rows are sampled depends on what they hold, not on how they are stored.
        dealt = F.pmod(F.xxhash64(F.lit(value("seed")), *dataset.columns), F.lit(max(1, n // SAMPLED_ROWS)))
        sample = _plain(dataset.where(dealt == 0), value("featuresCol"), value("labelCol")).select("x").toArrow()["x"].combine_chunks()
        bins = Bins.of(matrix(sample if len(sample) else rows.select("x").limit(SAMPLED_ROWS).toArrow()["x"].combine_chunks()), value("maxBins"))
        # Sums of n residuals of any likely size stay exact.
        unit = 2.0 ** (np.ceil(np.log2(max(largest, 1e-300))) + np.ceil(np.log2(n + 1)) - 49)
        rounds, depth, step = value("maxIter"), value("maxDepth"), value("stepSize")

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, count = bins.rows(matrix(batch["x"]))
                ends = np.append(0, np.cumsum(count)).astype(np.int32) * kind.itemsize
                binned = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(found.astype(kind))])
                yield pa.RecordBatch.from_pydict({"bins": binned, "rest": np.rint((batch["y"].to_numpy() - mean) / unit)})

        def joined(groups: Iterable[tuple[bytes, int, float]]) -> Iterator[Chunk]:
            """Chunks of ``CHUNK_ROWS`` different rows, but for the last."""
            groups = iter(groups)
            while held := [*islice(groups, CHUNK_ROWS)]:
                binned, n, rest = zip(*held)
                count = np.fromiter(map(len, binned), dtype=np.int64, count=len(binned)) // kind.itemsize
                rows = bins.columns(np.frombuffer(b"".join(binned), kind), count)
                yield Chunk(join_columns(rows), np.array(n, dtype=float), np.array(rest))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = [*joined(r for b in batches for r in zip(*(column.to_pylist() for column in b.columns)))]
            for splits, leaves in grow(bins, LocalRows(bins, chunks, unit), rounds, depth, step):
                yield pa.RecordBatch.from_pydict({"splits": [splits], "leaves": [leaves]})

        kind = np.dtype(np.uint16 if bins.total < 1 << 16 else np.int32)
        # The residuals are whole multiples of the unit here, so their sums are exact in any order.
        grouped = (rows.mapInArrow(encode, "bins binary, rest double").groupBy("bins")
                   .agg(F.count("*").alias("n"), F.sum("rest").alias("rest")).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            if grouped.count() <= TASK_ROWS:
                learned = grouped.repartition(1).mapInArrow(learn, "splits array<long>, leaves array<double>").toArrow().to_pydict()
            else:
                shared_dir(dataset.sparkSession)  # makes sure that there is a folder for checkpoints
                tasks = dataset.sparkSession.sparkContext.defaultParallelism
                data = SpreadRows(bins, grouped.repartition(tasks).rdd.mapPartitions(joined), unit)
                try:
                    found = [*grow(bins, data, rounds, depth, step)]
                finally:
                    data.release()
                learned = {"splits": [splits for splits, _ in found], "leaves": [leaves.tolist() for _, leaves in found]}
        finally:
            grouped.unpersist()
        splits = np.array(learned["splits"], dtype=np.int64).reshape(rounds, -1)
        trees = {"start": mean, "feature": np.where(splits < 0, 0, bins.feature[splits]).tolist(),
                 "limit": np.where(splits < 0, np.inf, bins.limit[splits]).tolist(), "leaves": learned["leaves"]}
        return self._copyValues(BoostedTreesModel()._set(trees=trees))
