"""Candidate regressors, R², the champion rule and grid search per segment."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.boosting import BoostedTrees

FOREST = "forest"
BOOSTED = "boosted"
PREDICTION = "prediction"
FOLDS = 3

# Search grids, in the order that breaks ties (earlier point wins).
FOREST_GRID: tuple[tuple[int, int], ...] = ((10, 5), (10, 10), (20, 5), (20, 10))  # (trees, depth)
BOOSTED_GRID: tuple[tuple[int, int], ...] = ((2, 10), (2, 100), (5, 10), (5, 100))  # (depth, rounds)


def forest(label: str, seed: int = 1, num_trees: int = 20, max_depth: int = 5) -> RandomForestRegressor:
    """Random forest: bootstrap samples, a third of the features per split, 32 bins."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol=PREDICTION,
                                 numTrees=num_trees, maxDepth=max_depth, maxBins=32,
                                 impurity="variance", bootstrap=True,
                                 featureSubsetStrategy="onethird", seed=seed)


def boosted(label: str, seed: int = 1, max_depth: int = 6, rounds: int = 100,
            step: float = 0.3) -> BoostedTrees:
    """Gradient-boosted trees with squared loss."""
    return BoostedTrees(featuresCol="features", labelCol=label, predictionCol=PREDICTION,
                        maxIter=rounds, maxDepth=max_depth, stepSize=step, maxBins=32, seed=seed)


def r2_expr(n: Column, sse: Column, sst: Column) -> Column:
    """1 - SSres/SStot, NULL for fewer than two rows or a constant label."""
    return F.when((n < 2) | (sst == 0) | sst.isNull(), F.lit(None).cast("double")).otherwise(1 - sse / sst)


def r2_by_segment(df: DataFrame, label: str, prediction: str, segment: str = "segment") -> DataFrame:
    """R² per segment and once overall (segment NULL), in one rollup pass."""
    y, p = F.col(label), F.col(prediction)
    agg = df.rollup(segment).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(F.col(segment).cast("int").alias(segment), "n",
                      r2_expr(F.col("n"), F.col("sse"), F.col("sst")).alias("r2"))


def r2_of(df: DataFrame, label: str, prediction: str = PREDICTION) -> float | None:
    """R² of one set of rows, as a number (None when undefined)."""
    y, p = F.col(label), F.col(prediction)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
                 (F.var_pop(y) * F.count(F.lit(1))).alias("sst")).collect()[0]
    if row["n"] is None or row["n"] < 2 or not row["sst"]:
        return None
    return 1.0 - row["sse"] / row["sst"]


def _usable(x: float | None) -> bool:
    return x is not None and not math.isnan(x)


def choose(scores: dict[str, float | None]) -> str:
    """The best candidate: starting with the first, a later one only if both scores are numbers and its own is strictly higher."""
    chosen, *others = scores
    for name in others:
        if _usable(scores[chosen]) and _usable(scores[name]) and scores[name] > scores[chosen]:
            chosen = name
    return chosen


def champion(forest_r2: float | None, boosted_r2: float | None) -> tuple[str, float | None]:
    """Boosted only when both scores are numbers and boosted is strictly higher."""
    scores = {FOREST: forest_r2, BOOSTED: boosted_r2}
    return choose(scores), scores[choose(scores)]


def linear(label: str) -> LinearRegression:
    """Linear least squares."""
    return LinearRegression(featuresCol="features", labelCol=label, predictionCol=PREDICTION)


def fit_candidate(estimator: Estimator | Model, train: DataFrame, label: str) -> Model:
    """Fit any regressor on the feature vectors and label of ``train``; one that is fitted already stays as it is."""
    if isinstance(estimator, Model):
        return estimator
    columns = {"featuresCol": "features", "labelCol": label}
    return estimator.fit(train, {estimator.getParam(p): c for p, c in columns.items() if estimator.hasParam(p)})


def with_prediction(model: Model, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the prediction of any fitted regressor as column ``name``."""
    if model.hasParam("predictionCol"):
        return model.copy({model.getParam("predictionCol"): name}).transform(rows)
    return model.transform(rows).withColumnRenamed(PREDICTION, name)


@dataclass
class GridResult:
    params: tuple[int, int]
    cv_r2: float
    chosen: bool


def cross_validate(estimator: Estimator, param_maps: list[dict], train: DataFrame, label: str,
                   fold_col: str = "fold", parallelism: int = 4) -> tuple[Model, list[float]]:
    """3-fold CV on R² with folds from a fixed column; returns the refitted best model.

    The best point is the first one with the highest mean R², so the order of
    ``param_maps`` breaks ties.
    """
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=param_maps,
                        evaluator=RegressionEvaluator(labelCol=label, predictionCol=PREDICTION,
                                                      metricName="r2"),
                        numFolds=FOLDS, foldCol=fold_col, parallelism=parallelism)
    fitted = cv.fit(train)
    return fitted.bestModel, [float(m) for m in fitted.avgMetrics]


def tune_forest(train: DataFrame, label: str, seed: int = 1, fold_col: str = "fold") -> list[GridResult]:
    """Cross-validated score of every forest grid point (trees x depth)."""
    est = forest(label, seed)
    maps = [{est.numTrees: t, est.maxDepth: d} for t, d in FOREST_GRID]
    _, metrics = cross_validate(est, maps, train, label, fold_col)
    return _grid(FOREST_GRID, metrics)


def tune_boosted(train: DataFrame, label: str, seed: int = 1, fold_col: str = "fold") -> list[GridResult]:
    """Cross-validated score of every boosted grid point (depth x rounds).

    A fit of fewer rounds is the beginning of a longer one, so each depth is
    fitted once per fold, with the most rounds, and scored after each number of them.
    """
    depths = dict.fromkeys(d for d, _ in BOOSTED_GRID)
    most = max(r for _, r in BOOSTED_GRID)

    def errors(depth: int, fold: int) -> list[float]:
        model = boosted(label, seed, depth, most).fit(train.where(F.col(fold_col) != fold))
        held = train.where(F.col(fold_col) == fold)
        spread = held.agg(F.var_pop(label)).first()[0]
        return [1 - e / spread if spread else math.nan for e in model.squared_errors(held, label)]

    with ThreadPoolExecutor(len(depths) * FOLDS) as pool:
        jobs = {(d, f): pool.submit(errors, d, f) for d in depths for f in range(FOLDS)}
        scores = {k: job.result() for k, job in jobs.items()}
    return _grid(BOOSTED_GRID, [sum(scores[d, f][r - 1] for f in range(FOLDS)) / FOLDS for d, r in BOOSTED_GRID])


def _grid(grid: tuple[tuple[int, int], ...], metrics: list[float]) -> list[GridResult]:
    def rank(i: int) -> tuple[float, int]:
        m = metrics[i]
        return (m if not math.isnan(m) else float("-inf"), -i)

    best = max(range(len(grid)), key=rank)
    return [GridResult(p, m, i == best) for i, (p, m) in enumerate(zip(grid, metrics))]
