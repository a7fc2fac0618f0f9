"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL.

A text's features are its words, its word pairs, and pairs of word shapes
(runs of small letters, capitals and digits shortened to one sign each), all
hashed into one weight table; each counts by its share of the text. Learners
in several tasks each follow the regularised leader over their part of the
labelled texts, and their weights are averaged. Scoring is a sparse dot
product per text, in whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import hash_spans, in_pieces, mix, space_words, text_bytes

#: Size of the weight table; its last entry is the bias.
BUCKETS = 1 << 18
#: Most labelled texts to learn from, chosen by a hash of their id.
MAX_EXAMPLES = 20_000
LEARNERS = 6
EPOCHS = 3
#: FTRL-proximal settings: step size, its offset, and the two regularisation strengths.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
#: A weight's share of the score is multiplied by this, so that few examples suffice to move it.
GAIN = 16.0

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48
_SHAPE[128:] = 97
_RUNS = np.isin(_SHAPE, [97, 65, 48])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in a row, and the offsets at which each text's begin."""
    data, offsets = text_bytes(texts)
    start, end = space_words(data)
    first = np.searchsorted(start, offsets)  # of each text's words
    words = hash_spans(data, start, end)

    shape = _SHAPE[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (shape[1:] != shape[:-1]) | ~_RUNS[data[1:]]
    place = np.concatenate([[0], np.cumsum(keep)])
    shapes = hash_spans(shape[keep], place[start], place[end])

    # A text's last word is paired with a constant, so each word has three features.
    last = np.zeros(len(words), dtype=bool)
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    following = lambda x: np.where(last, np.uint64(7), np.concatenate([x[1:], x[:1]]))
    features = np.empty((len(words), 3), dtype=np.uint64)
    features[:, 0] = words
    features[:, 1] = mix(words * np.uint64(3) + following(words))
    features[:, 2] = mix(shapes * np.uint64(5) + following(shapes))
    return (features.ravel() % np.uint64(BUCKETS - 1)).astype(np.int32), first * 3


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after passing ``EPOCHS`` times over (features, values, label) triples."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    leader = lambda z, n: -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2) * (np.abs(z) > L1)
    for _ in range(EPOCHS):
        for index, value, label in examples:
            zi, ni = z[index], n[index]
            wi = leader(zi, ni)
            error = 1 / (1 + np.exp(-np.clip(wi @ value, -35, 35))) - label
            gradient = error * value
            step = (np.sqrt(ni + gradient**2) - np.sqrt(ni)) / ALPHA
            z[index], n[index] = zi + gradient - step * wi, ni + gradient**2
    return leader(z, n)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in in_pieces(batches):
        features, offsets = text_features(batch["text"])
        for a, b, label in zip(offsets, offsets[1:], batch["label"].to_pylist()):
            index, count = np.unique(features[a:b], return_counts=True)
            value = count * (GAIN / max(1, b - a))
            examples.append((np.append(index, BUCKETS - 1), np.append(value, 1.0), label))
    if examples:
        weights = follow_the_leader(examples) * len(examples)
        used = np.flatnonzero(weights)
        # The place after the last weight carries the number of examples.
        yield pa.RecordBatch.from_pydict({"place": np.append(used, BUCKETS), "weight": np.append(weights[used], len(examples))})


def train(labelled: DataFrame) -> np.ndarray:
    """The weight table learned from ``doc_id, text, label`` (1 good, 0 bad).

    Without any labelled text all weights are 0, so every text scores 0.5.
    """
    learned = (labelled.repartition(LEARNERS, F.xxhash64("doc_id")).sortWithinPartitions(F.xxhash64("doc_id", "text"))
               .mapInArrow(_learn, "place long, weight double").groupBy("place").agg(F.sum("weight").alias("weight")).toArrow())
    table = np.zeros(BUCKETS + 1)
    table[learned["place"].to_numpy()] = learned["weight"].to_numpy()
    return (table[:-1] / max(1.0, table[-1])).astype(np.float32)


def score(documents: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1; higher for better texts) from the column ``text``.

    Null and empty texts get the score of the bias alone. Columns in ``keep``
    pass through, by default all; one named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in in_pieces(batches, "_text"):
            features, offsets = text_features(batch["_text"])
            sums = np.concatenate([[0.0], np.cumsum(table[features], dtype=np.float64)])
            mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets))
            logit = np.clip(mean * GAIN + table[-1], -35, 35)
            yield batch.drop_columns(["_text"]).append_column("score", pa.array(1 / (1 + np.exp(-logit))))

    kept = (documents if keep is None else documents.select(*keep)).drop("score")
    return documents.select(*kept.columns, F.col("text").alias("_text")).mapInArrow(apply, kept.schema.add("score", "double"))


def in_fold(doc_id: str = "doc_id"):
    """Whether a row is held out from learning: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def examples(documents: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Labelled texts outside the held-out fold: at most ``limit``, by a hash of their id.

    An id with several labels counts as good if at least half of them say so.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold())
    chosen = (known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
