"""Importance resampling: draws the documents whose words are like those of a target collection.

Words and word pairs are hashed by CRC-32 into buckets. A bucket that the
target uses more than the documents do speaks for a document. The most
frequent words and pairs, which make up most of any text, are looked up in a
table sent to all tasks; the long tail is hashed where it occurs. Both give
the same buckets, so bucket totals are exact whatever the table holds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ranks import with_rank
from shelfcast.llm.words import in_pieces, letter_words
from shelfcast.session import shared_dir

#: Frequent words, and frequent pairs, in the table sent to all tasks.
HEAD = 1 << 15


class Buckets:
    """Buckets of words (``longest`` 1) or of words and pairs of neighbours (2)."""

    def __init__(self, size: int, longest: int, words: list[bytes] = (), pairs: list[tuple[bytes, bytes]] = ()):
        if longest not in (1, 2):
            raise ValueError(f"features are runs of 1 or 2 words, not {longest}")
        self.size, self.longest = size, longest
        self.state = {w: crc32(w) for w in words}  # of a frequent word; a pair's hash goes on from it
        self.pair = {(a, b): crc32(b" " + b, crc32(a)) % size for a, b in pairs}

    def _word_state(self, word: bytes) -> int:
        known = self.state.get(word)
        return crc32(word) if known is None else known

    def _pair_bucket(self, pair: tuple[bytes, bytes], state: int) -> int:
        known = self.pair.get(pair)
        return crc32(b" " + pair[1], state) % self.size if known is None else known

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all features, and the number of the text that each is in."""
        n = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        words = list(chain.from_iterable(texts))
        text = np.repeat(np.arange(len(texts)), n)
        states = np.fromiter(map(self._word_state, words), dtype=np.int64, count=len(words))
        if self.longest == 1 or len(words) < 2:
            return states % self.size, text
        pairs = np.fromiter(map(self._pair_bucket, pairwise(words), states.tolist()), dtype=np.int64, count=len(words) - 1)
        inside = text[1:] == text[:-1]
        return np.concatenate([states % self.size, pairs[inside]]), np.concatenate([text, text[1:][inside]])


def frequent(documents: DataFrame, longest: int, most: int = HEAD) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """The most frequent words and pairs of ``documents``: at most ``most`` of each.

    A task names what makes up at least one in ``most`` of its words; whatever
    does so overall is named by some task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = [letter_words(t) for t in batch["text"].to_pylist()]
            least = max(2, sum(map(len, texts)) // most)
            counts = Counter(chain.from_iterable(texts))
            if longest == 2:
                counts.update(chain.from_iterable(map(pairwise, texts)))
            found = [(f, n) for f, n in counts.items() if n >= least]
            first, second = ([f[i] if isinstance(f, tuple) else (f, None)[i] for f, _ in found] for i in (0, 1))
            yield pa.RecordBatch.from_pydict({"a": pa.array(first, pa.binary()), "b": pa.array(second, pa.binary()),
                                              "n": pa.array([n for _, n in found], pa.int64())})

    counted = documents.select("text").mapInArrow(count, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    top = lambda kind: counted.where(kind).orderBy(F.desc("n"), "a", "b").limit(most).select("a", "b").toArrow().to_pydict()
    words, pairs = top("b is null"), top("b is not null") if longest == 2 else {"a": [], "b": []}
    return words["a"], list(zip(pairs["a"], pairs["b"]))


def bucket_totals(texts: DataFrame, buckets: Buckets) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shared.value.size, dtype=np.int64)
        for batch in in_pieces(batches):
            found, _ = shared.value.of([letter_words(t) for t in batch["text"].to_pylist()])
            total += np.bincount(found, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets.size, dtype=np.int64)
    total[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds: 1000 times the log of its share in the target over that in the corpus, floored."""
    size, t_all, s_all = len(corpus), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for t, s in zip(target.tolist(), corpus.tolist())], dtype=np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             size: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` hundredths of the documents without replacement, likelier the more they are like ``target``.

    Both tables have ``text``; ``documents`` also ``doc_id``. Features are
    words and, if ``longest`` is 2, pairs of neighbouring words, in ``size``
    buckets. A document's ``weight`` is the floored mean of its features'
    gains. Its ``score`` adds random noise of a Gumbel distribution that
    depends on ``seed`` and ``doc_id`` alone; the highest scores of documents
    with at least ``least_words`` words are drawn, ties to the smaller id.

    Returns ``doc_id, n_features, weight, score, rank`` for each row;
    ``rank`` is null if it isn't drawn. Null and empty texts have no features
    and weight 0. A null id draws as an empty one and comes before others in a
    tie. Repeated rows are drawn each on its own. An empty target has no
    features: the least frequent buckets weigh most. Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)  # makes sure that there is a folder for checkpoints
    buckets = Buckets(size, longest, *frequent(documents, longest))
    gains = bucket_gains(bucket_totals(target, buckets), bucket_totals(documents, buckets))
    shared = spark.sparkContext.broadcast((buckets, gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, gains = shared.value
        for batch in in_pieces(batches):
            texts = [letter_words(t) for t in batch["text"].to_pylist()]
            found, text = buckets.of(texts)
            n, total = np.bincount(text, minlength=len(texts)), np.zeros(len(texts), dtype=np.int64)
            np.add.at(total, text, gains[found])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), pa.array(n), pa.array(total // np.maximum(n, 1)),
            ], ["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select("doc_id", "text").mapInArrow(
        weigh, documents.select("doc_id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long"))
    weighed = weighed.checkpoint()  # read twice: to find ranges for the sort, and to sort
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn_from = F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_from + 0.5) / 4294967296.0)))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                            (F.col("n_words") < least_words).alias("short"))
    ranked = with_rank(scored, [F.col("short"), F.desc("score"), F.col("doc_id")])
    drawn = ranked.where("not short").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
