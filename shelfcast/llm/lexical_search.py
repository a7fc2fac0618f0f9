"""Ranks documents for each of a set of queries by the words that they share.

Each task puts its documents, reduced to the words of the queries, into a
prefix tree: the words of a document in the order of their frequency are its
path, and documents with the same frequent words share the upper part of it.
A node knows, for every word below it, the most often that any document there
has it, and the least length penalty. The score of such an imagined document
is a bound for all real ones below the node. The search goes down the tree
and leaves out every query whose bound doesn't reach its k-th best score so
far. Copies share a whole path, so a large group of them costs one step.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.words import in_pieces, letter_words

#: Text of the queries that are searched for at once.
QUERY_BYTES = 1 << 22
#: Documents in one tree, and those that are scored without another division.
TREE_DOCUMENTS, LEAF = 1 << 13, 16
#: A score is ``SCALE * tf div (1000 * tf + 12 * m)`` times the word's weight.
SCALE = 1_000_000_000
LAST_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Words of a block of queries, numbered from the most frequent in the documents down, and where they stand."""

    ids: pa.Array
    number: dict[bytes, int]
    first: np.ndarray  # of each word's entries in the next two
    query: np.ndarray
    weight: np.ndarray
    documents: int
    words: int

    @classmethod
    def of(cls, ids: pa.Array, texts: list[Counter], df: dict[bytes, int], documents: int, words: int) -> Queries:
        by_frequency = sorted(set(chain.from_iterable(texts)), key=lambda w: (-df.get(w, 0), w))
        number = {w: i for i, w in enumerate(by_frequency)}
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df.get(w, 0) + 1))) for w in by_frequency]
        entries = sorted((number[w], q, n * weight[number[w]]) for q, text in enumerate(texts) for w, n in text.items())
        word, query, gain = np.array(entries, dtype=np.int64).reshape(-1, 3).T
        return cls(ids, number, np.searchsorted(word, np.arange(len(number) + 1)), query, gain, documents, words)

    def entries(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Of the documents that hold a query's word: (row, word, tf) in order, then ``m`` and the id of each."""
        texts = [letter_words(t) for t in batch["text"].to_pylist()]
        n_words = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        words = np.fromiter(map(self.number.get, chain.from_iterable(texts), repeat(-1)), dtype=np.int64, count=int(n_words.sum()))
        place = np.repeat(np.arange(len(texts)), n_words) * len(self.number) + words
        place, tf = np.unique(place[words >= 0], return_counts=True)
        rows, row = np.unique(place // max(1, len(self.number)), return_inverse=True)
        m = 75 + 25 * n_words * self.documents // max(1, self.words)
        ids = batch["doc_id"].fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        return row, place % max(1, len(self.number)), tf, m[rows], ids[rows]

    def scores(self, row: np.ndarray, word: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores of ``len(m)`` documents for all queries, from the entries (row, word, tf)."""
        share = SCALE * tf // (1000 * tf + 12 * m[row])
        count = self.first[word + 1] - self.first[word]
        entry = np.repeat(self.first[word] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        out = np.zeros(len(m) * len(self.ids), dtype=np.int64)
        np.add.at(out, np.repeat(row * len(self.ids), count) + self.query[entry], np.repeat(share, count) * self.weight[entry])
        return out.reshape(len(m), len(self.ids))


class Best:
    """The ``k`` highest-scoring documents for each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least, self.waiting = k, np.ones(queries, dtype=np.int64), 0
        self.found = [np.zeros((3, 0), dtype=np.int64)]  # query, score, document

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        row, query = np.nonzero(scores >= self.least)
        self.found.append(np.stack([query, scores[row, query], documents[row]]))
        self.waiting += len(row)
        if self.waiting > self.k * len(self.least):
            self.keep_best()

    def keep_best(self) -> np.ndarray:
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], np.arange(len(self.least) + 1))
        found_all = np.flatnonzero(np.diff(first) >= self.k)
        self.least[found_all] = found[1, first[found_all] + self.k - 1]
        found = found[:, np.arange(found.shape[1]) - first[found[0]] < self.k]
        self.found, self.waiting = [found], 0
        return found


class DocumentTree:
    """A prefix tree over documents: a node is a run of those that share a path, in the order of all paths."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]]):
        before = np.cumsum([0, *(len(p[3]) for p in parts)])
        row = np.concatenate([p[0] + n for p, n in zip(parts, before)])
        word, tf, m, documents = (np.concatenate([p[i] for p in parts]) for i in range(1, 5))
        first = np.searchsorted(row, np.arange(len(m) + 1))
        paths = [word[a:b].astype(">u4").tobytes() for a, b in zip(first, first[1:])]
        order = np.array(sorted(range(len(m)), key=paths.__getitem__), dtype=np.int64)
        length = np.diff(first)[order]
        entry = np.repeat(first[order] - (np.cumsum(length) - length), length) + np.arange(len(row))
        self.word, self.tf, self.m, self.documents = word[entry], tf[entry], m[order], documents[order]
        self.first = np.append(0, np.cumsum(length))

    def children(self, begin: int, end: int, depth: int) -> tuple[np.ndarray, int]:
        """Where the children of a node begin, and the depth at which they part: the first at which its paths differ."""
        while True:
            at = self.first[begin:end] + depth
            here = np.where(at < self.first[begin + 1:end + 1], self.word[np.minimum(at, len(self.word) - 1)], -1)
            parts = np.flatnonzero(here[1:] != here[:-1]) + 1
            if len(parts) or here[0] < 0:
                return begin + np.append(0, parts), depth
            depth += 1

    def bounds(self, queries: Queries, starts: np.ndarray, end: int) -> np.ndarray:
        """The most that any document of each node can score: from the tf maxima and the least ``m`` below it."""
        sizes = np.diff(np.append(starts, end))
        a, b = self.first[starts[0]], self.first[end]
        node = np.repeat(np.repeat(np.arange(len(starts)), sizes), np.diff(self.first[starts[0]:end + 1]))
        key = node * len(queries.number) + self.word[a:b]
        order = np.argsort(key, kind="stable")
        used, at = np.unique(key[order], return_index=True)
        most = np.maximum.reduceat(self.tf[a:b][order], at) if len(at) else at
        return queries.scores(used // len(queries.number), used % len(queries.number), most,
                              np.minimum.reduceat(self.m[starts[0]:end], starts - starts[0]))

    def search(self, queries: Queries, best: Best) -> None:
        """Depth first, the most promising child first, past every node that no query can gain from."""
        stack = [(0, len(self.m), 0, None)] if len(self.m) else []
        while stack:
            begin, end, depth, bound = stack.pop()
            if bound is not None and not (bound >= best.least).any():
                continue
            starts, depth = self.children(begin, end, depth) if end - begin > LEAF else (None, depth)
            if starts is None or len(starts) == 1:  # few documents, or all with one path
                for at in range(begin, end, 256):
                    to = min(end, at + 256)
                    a, b = self.first[at], self.first[to]
                    row = np.repeat(np.arange(to - at), np.diff(self.first[at:to + 1]))
                    best.add(queries.scores(row, self.word[a:b], self.tf[a:b], self.m[at:to]), self.documents[at:to])
                continue
            ends = np.append(starts[1:], end)
            for at in range(0, len(starts), 256):
                part = starts[at:at + 256]
                bounds = self.bounds(queries, part, int(ends[at:at + 256][-1]))
                for i in np.argsort((bounds - best.least).max(axis=1), kind="stable"):
                    stack.append((int(part[i]), int(ends[at + i]), depth, bounds[i]))


def count_words(documents: DataFrame, wanted: set[bytes]) -> tuple[dict[bytes, int], int, int]:
    """How many documents hold each wanted word, how many have words at all, and all their words."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, texts, words = Counter(), 0, 0
        for batch in in_pieces(batches):
            for text in batch["text"].to_pylist():
                found = letter_words(text)
                texts, words = texts + bool(found), words + len(found)
                df.update(shared.value.intersection(found))
        yield pa.RecordBatch.from_pydict({"word": pa.array([*df, None], pa.binary()), "texts": pa.array([*df.values(), texts], pa.int64()),
                                          "words": pa.array([0] * len(df) + [words], pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word binary, texts long, words long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("words").alias("words")).toArrow().to_pydict()
    df = dict(zip(counted["word"], counted["texts"]))
    return df, df.pop(None, 0), sum(counted["words"])


def best_matches(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    ``documents`` has an integer ``doc_id`` and ``text``, ``items`` has
    ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A to Z folded. A word weighs ``floor(1000 * ln((2N + 2) /
    (2df + 1)))``, where df of the N documents with words have it. Each time it
    stands in the item it adds its weight times ``1e9 * tf div (1000 * tf + 12
    * m)`` for the tf times that it stands in the document; ``m`` is 75 plus 25
    times the document's length over the mean one. Only scores above 0 count.
    Ties go to the smaller ``doc_id``, null last.

    Null and empty texts have no words and match nothing. Items with one id
    are one item that holds all their different texts; null is an id. Repeated
    documents are ranked each on its own. Other columns are ignored. Items are
    searched in blocks of bounded size, each against all documents.
    """
    texts = items.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    in_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (candidates(documents, texts.where(in_block == block), k) for block in range(blocks)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def candidates(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """For each item the ``k`` best documents of each task: ``item_id, doc_id, score``."""
    asked = items.orderBy("item_id").toArrow()
    words = [Counter(letter_words(t)) for t in asked["text"].to_pylist()]
    df, n_texts, n_words = count_words(documents, set(chain.from_iterable(words)))
    ids = pa.array(asked["item_id"].to_pylist(), asked.schema.field("item_id").type)
    shared = documents.sparkSession.sparkContext.broadcast(Queries.of(ids, words, df, n_texts, n_words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        best, waiting, size = Best(len(queries.ids), k), [], 0
        for batch in in_pieces(batches):
            waiting.append(queries.entries(batch))
            size += batch.num_rows
            if size >= TREE_DOCUMENTS:
                DocumentTree(waiting).search(queries, best)
                waiting, size = [], 0
        if waiting:
            DocumentTree(waiting).search(queries, best)
        query, score, document = best.keep_best()
        yield pa.RecordBatch.from_arrays([
            queries.ids.take(pa.array(query)), pa.array(document, mask=document == LAST_ID), pa.array(score)], ["item_id", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, items.select("item_id").schema.add("doc_id", "long").add("score", "long"))
