"""How the segments' centres are fitted."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from shelfcast.operators import segmentation as SG


def test_a_fit_on_cached_rows_keeps_its_own_vectors(spark, monkeypatch):
    rows = spark.createDataFrame([(i, Vectors.dense([i % 2 * 9.0, i % 3])) for i in range(30)], ["id", "features"])
    given, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, table: given.append(table) or fit(self, table))
    model = SG.fit_kmeans(rows.cache(), 2)
    assert not given[0].storageLevel.useMemory
    assert sorted(model.summary.clusterSizes) == [15, 15]
