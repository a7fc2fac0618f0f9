"""Boosted trees: the same model in one task as over many, and what it learns."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shelfcast.operators import boosting
from shelfcast.operators.boosting import BoostedTrees, BoostedTreesModel


@pytest.fixture(scope="module")
def rows(spark):
    draws = np.random.default_rng(3)
    x = np.column_stack([np.eye(4)[draws.integers(0, 4, 1500)], draws.standard_normal((1500, 2))])
    y = 10 * x[:, 1] + np.where(x[:, 4] > 0.5, 3 * x[:, 5], -2)
    table = spark.createDataFrame([(i, v.tolist(), float(t)) for i, (v, t) in enumerate(zip(x, y))], "id long, x array<double>, label double")
    return table.select("id", array_to_vector("x").alias("features"), "label").cache()


def settings(**other):
    return BoostedTrees(**{"maxIter": 12, "maxDepth": 3} | other)


def test_many_tasks_learn_the_same_trees_as_one(spark, rows, monkeypatch):
    one = settings().fit(rows)
    monkeypatch.setattr(boosting, "TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "CHUNK_ROWS", 64)
    monkeypatch.setattr(boosting, "KEPT_TREES", 5)
    many = settings().fit(rows.repartition(7))
    a, b = (m.getOrDefault(m.trees) for m in (one, many))
    assert a["feature"] == b["feature"] and a["limit"] == b["limit"] and np.allclose(a["leaves"], b["leaves"])


def test_first_tree_divides_as_an_exhaustive_search_does(rows):
    model = settings(maxIter=1, maxDepth=1, stepSize=1.0, maxBins=2000).fit(rows)
    data = rows.collect()
    x, y = np.array([r.features.toArray() for r in data]), np.array([r.label for r in data])
    rest, best = y - y.mean(), (0.0,)
    for f in range(x.shape[1]):
        for limit in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= limit
            gain = sum(rest[side].sum() ** 2 / (side.sum() + boosting.PRIOR_ROWS) for side in (left, ~left))
            best = max(best, (gain, f, limit), key=lambda found: found[0])
    left = x[:, best[1]] <= best[2]
    expected = y.mean() + np.where(left, rest[left].sum() / (left.sum() + 1), rest[~left].sum() / ((~left).sum() + 1))
    got = {r.id: r.prediction for r in model.transform(rows).collect()}
    assert np.allclose([got[r.id] for r in data], expected)


def test_saved_model_scores_the_same_and_errors_fall(rows, tmp_path):
    model = settings().fit(rows)
    model.write().save(str(tmp_path / "model"))
    loaded = BoostedTreesModel.load(str(tmp_path / "model"))
    assert sorted(model.transform(rows).select("id", "prediction").collect()) == sorted(loaded.transform(rows).select("id", "prediction").collect())
    errors = model.squared_errors(rows, "label")
    assert len(errors) == 12 and errors == sorted(errors, reverse=True)
    last = model.transform(rows).agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    assert errors[-1] == pytest.approx(last)


def test_no_rows_are_refused(rows):
    with pytest.raises(ValueError, match="no rows"):
        settings().fit(rows.where("id < 0"))


def test_rows_with_the_same_bins_are_learned_from_as_one(spark, monkeypatch):
    rows = spark.range(3000).select(F.array((F.col("id") % 4).cast("double"), (F.col("id") % 3).cast("double")).alias("x"),
                                    (F.col("id") % 4 * 5 + F.col("id") % 7).cast("double").alias("label"))
    rows = rows.select(array_to_vector("x").alias("features"), "label")
    expected = settings().fit(rows)

    def spread(*_):
        raise AssertionError("3000 rows of 12 kinds were spread over many tasks")

    monkeypatch.setattr(boosting, "TASK_ROWS", 12)
    monkeypatch.setattr(boosting, "SpreadRows", spread)
    found = settings().fit(rows.repartition(5))
    assert found.getOrDefault(found.trees) == expected.getOrDefault(expected.trees)
    by_kind = {tuple(r["features"]): r["label"] for r in rows.groupBy("features").agg(F.avg("label").alias("label")).collect()}
    assert all(abs(r.prediction - by_kind[tuple(r.features)]) < 0.5 for r in found.transform(rows).collect())


def test_columns_of_few_combinations_are_summed_as_one():
    draws = np.random.default_rng(5)
    shop, price = draws.integers(0, 40, 20_000), draws.integers(0, 900, 20_000)
    rows = np.stack([shop, 40 + shop % 7, 47 + price, 947 + shop % 3])
    joined = boosting.join_columns(rows)
    assert [table.shape for _, table in joined] == [(3, 40), (1, 900)]
    assert np.array_equal(np.vstack([table[:, number] for number, table in joined]), rows[[0, 1, 3, 2]])
