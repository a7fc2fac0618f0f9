"""Demand segments: k-means, nearest-centre assignment, silhouette, choice of k."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = "segment"


def fit_kmeans(vectors: DataFrame, k: int, seed: int = 1, features: str = "features") -> KMeansModel:
    """Euclidean k-means: k-means|| start, at most 20 iterations, tolerance 1e-4.

    The fit gets the bare vectors, which it keeps ready for all its passes. It
    would not do so for a table that is cached itself, and decode that every time.
    """
    return KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, initMode="k-means||",
                  featuresCol=features, predictionCol=SEGMENT).fit(vectors.select(features))


def assign(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """Label each row with its nearest centre (ties to the smaller index)."""
    return model.setPredictionCol(SEGMENT).transform(vectors)


def silhouette(assigned: DataFrame, features: str = "features") -> float | None:
    """Mean silhouette with squared Euclidean distance; None with one segment.

    MLlib's evaluator aggregates per-segment sums and broadcasts them, so the
    cost is two passes whatever the number of rows.
    """
    segments = assigned.where(F.col(SEGMENT).isNotNull()).select(SEGMENT).distinct().limit(2).count()
    if segments < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol=SEGMENT,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(assigned))


@dataclass
class KChoice:
    k: int
    silhouette: float | None
    chosen: bool
    model: KMeansModel


def silhouette_of_fit(model: KMeansModel, vectors: DataFrame, features: str = "features") -> float | None:
    """Silhouette of a model's assignment of the rows it was fitted on.

    The fit's summary already holds the segment sizes, so no extra pass is
    needed to see whether at least two segments hold rows.
    """
    if sum(1 for n in model.summary.clusterSizes if n > 0) < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol=SEGMENT,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(assign(model, vectors)))


def select_k(vectors: DataFrame, ks: tuple[int, ...] = (2, 3, 4), seed: int = 1) -> list[KChoice]:
    """Fit each k, score its assignment, and mark the best (ties to the larger k).

    The candidate fits are independent distributed jobs, so they run
    concurrently from a small thread pool.
    """
    def one(k: int) -> KChoice:
        model = fit_kmeans(vectors, k, seed)
        return KChoice(k, silhouette_of_fit(model, vectors), False, model)

    with ThreadPoolExecutor(max(len(ks), 1)) as pool:
        scored = list(pool.map(one, ks))
    best = max(scored, key=lambda c: (c.silhouette if c.silhouette is not None else float("-inf"), c.k))
    best.chosen = True
    return scored


def fitted_centres(spark, model: KMeansModel) -> DataFrame:
    """One row per centre of a fresh fit: segment, centre and the rows nearest to it.

    The sizes come from the fit's own summary (its last assignment of the
    fitting rows), so no further pass over the data is needed.
    """
    rows = [(i, [float(x) for x in c], int(n))
            for i, (c, n) in enumerate(zip(model.clusterCenters(), model.summary.clusterSizes))]
    return spark.createDataFrame(rows, "segment int, center array<double>, size bigint")
