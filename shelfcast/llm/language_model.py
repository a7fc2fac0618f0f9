"""Scores texts by a language model learned from part of them, beside a word-count baseline.

Words are counted over all training texts. The subwords of the counted words
give the vocabulary of an attention model. It learns from all training texts,
each read whole: in every round several tasks train it further on their share
of the texts, and their weights are averaged. Every text is then scored whole. The counts of the most frequent
words are sent to the executors; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.attention import RANKS, STRIDE, WINDOW, AttentionModel, windows
from shelfcast.llm.words import in_pieces
from shelfcast.session import shared_dir

#: Words whose counts are sent to the executors.
FREQUENT_WORDS = 200_000
#: Parts into which the training texts are divided; the weights of all tasks are averaged after each.
ROUNDS = 4
#: Subwords that a task learns from in a round, about: the tasks grow in number with the corpus.
LEARNER_SUBWORDS = 2_000_000
#: Windows in a training step.
STEP_WINDOWS = 256
#: Each task passes over few texts repeatedly, until about this number of steps is reached in all.
LEAST_STEPS = 1000
#: Weights are summed as multiples of this, so that their mean doesn't depend on the order of the tasks.
WEIGHT_UNIT = 2.0**-20
#: The end of a text among the words.
END = b""
#: Text whose words are divided into subwords together, and the number of texts scored at once.
PIECE_BYTES, SCORED_TEXTS = 1 << 22, 400
#: Words that are divided into subwords at once: what the tokenizer returns takes a hundred times their size.
CODED_WORDS = 10_000
#: Text whose windows are shuffled together for training.
LEARNED_BYTES = 1 << 21


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


@lru_cache(maxsize=1)
def parsed(tokenizer: str) -> Tokenizer:
    """The tokenizer from the content of its file, parsed once in a process."""
    return Tokenizer.from_str(tokenizer)


def subword_ids(coder: Tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all words in a row, and each word's number of them."""
    ids, lengths = [np.zeros(0, dtype=np.int64)], np.zeros(len(words), dtype=np.int64)
    for at in range(0, len(words), CODED_WORDS):
        coded = coder.encode_batch_fast([" " + w.decode() for w in words[at:at + CODED_WORDS]], add_special_tokens=False)
        parts = [c.ids for c in coded]
        lengths[at:at + CODED_WORDS] = list(map(len, parts))
        ids.append(np.fromiter(chain.from_iterable(parts), dtype=np.int64))
    return np.concatenate(ids), lengths


class Subwords:
    """Ranks of subwords by ``total``, the number of times that each stands in a corpus."""

    def __init__(self, tokenizer: str, total: np.ndarray):
        self.tokenizer = tokenizer
        by_count = np.argsort(-total, kind="stable")
        self.rank = np.full(len(total), RANKS - 1, dtype=np.int32)
        self.rank[by_count[:RANKS - 2]] = np.arange(RANKS - 2)
        other = self.rank == RANKS - 1
        share = (total[other] + 1) / (total[other] + 1).sum()
        self.given_rank = np.zeros(len(total), dtype=np.float32)  # log-probability of a subword, given its rank
        self.given_rank[other] = np.log(share)

    def sequences(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ranks of all texts in a row, where each text's begin and end, and what their subwords add to its score."""
        different = list(set(chain.from_iterable(texts)) - {END})
        place = {w: i for i, w in enumerate([*different, END])}
        ids, lengths = subword_ids(parsed(self.tokenizer), different)
        ranks = np.append(self.rank[ids], RANKS - 2)
        rest = np.append(self.given_rank[ids], 0)
        lengths = np.append(lengths, 1)
        begin = np.cumsum(lengths) - lengths
        n_words = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        word = np.fromiter(map(place.__getitem__, chain.from_iterable(texts)), dtype=np.int64, count=int(n_words.sum()))
        size = lengths[word]
        stop = np.cumsum(size)
        at = np.arange(stop[-1]) + np.repeat(begin[word] - (stop - size), size)
        end = stop[np.cumsum(n_words) - 1]
        first = np.append(0, end[:-1])
        return ranks[at], first, end, np.add.reduceat(rest[at], first)


def model_scores(model: AttentionModel, ranks: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text ``ranks[first:end]``."""
    x, y, scored = windows(ranks, first, end)
    by_window = np.zeros(len(x))
    for i in range(0, len(x), 512):
        part = model.scores(x[i:i + 512], y[i:i + 512])
        by_window[i:i + 512] = np.where(scored[i:i + 512, WINDOW - STRIDE:], part, 0).sum(axis=1)
    steps = -(-(end - first) // STRIDE)
    return np.add.reduceat(by_window, np.cumsum(steps) - steps)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and its number ``n`` over the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", PIECE_BYTES):
            counts = Counter(chain.from_iterable(map(text_words, batch["text"].to_pylist())))
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_subwords(counts: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each subword stands in the corpus with the word ``counts``, by its id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = parsed(tokenizer)
        total = np.zeros(coder.get_vocab_size(), dtype=np.int64)
        for batch in batches:
            ids, lengths = subword_ids(coder, batch["word"].to_pylist())
            np.add.at(total, ids, np.repeat(batch["n"].to_numpy(), lengths))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    words = counts.where(F.col("word") != F.lit(END))
    summed = words.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(parsed(tokenizer).get_vocab_size(), dtype=np.int64)
    total[summed["id"].to_numpy()] = summed["n"].to_numpy()
    return total


def train(training: DataFrame, subwords: Subwords, n_subwords: int) -> AttentionModel:
    """The attention model after learning from every text of ``training``; they hold about ``n_subwords`` in all."""
    model = AttentionModel()
    steps_a_pass = max(1, -(-n_subwords // (STEP_WINDOWS * WINDOW)))
    learners = max(1, -(-n_subwords // (ROUNDS * LEARNER_SUBWORDS)))
    passes = -(-LEAST_STEPS // steps_a_pass)
    expected = passes * steps_a_pass / (ROUNDS * learners)  # steps of a task in a round
    names, sizes = list(model.p), [v.size for v in model.p.values()]
    key = F.xxhash64("doc_id", "text")

    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng, seen = np.random.default_rng(11), 0

            def steps() -> Iterator[tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
                nonlocal seen
                pieces = in_pieces(batches, "text", LEARNED_BYTES)
                coded = (subwords.sequences([text_words(t) for t in piece["text"].to_pylist()])[:3] for piece in pieces)
                for part in coded if passes == 1 else list(coded) * passes:
                    x, y, scored = windows(*part, stride=WINDOW)
                    for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // STEP_WINDOWS)):
                        yield (turn + min(1.0, seen / expected)) / ROUNDS, x[rows], y[rows], scored[rows]
                        seen += 1

            weights = np.concatenate([v.ravel() for v in model.fit(steps()).p.values()])
            if seen:
                # The place after the last weight carries the number of steps.
                summed = np.append(np.rint(weights / WEIGHT_UNIT).astype(np.int64), 1) * seen
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(summed)), "weight": summed})

        part = training.select("doc_id", "text").where(F.pmod(key, F.lit(ROUNDS)) == turn)
        learned = (part.repartition(learners, key).sortWithinPartitions(key).select("text")
                   .mapInArrow(learn, "place long, weight long").groupBy("place").agg(F.sum("weight").alias("weight")).toArrow())
        if learned.num_rows:
            table = np.zeros(sum(sizes) + 1)
            table[learned["place"].to_numpy()] = learned["weight"].to_numpy()
            mean = np.split((table[:-1] / table[-1] * WEIGHT_UNIT).astype(np.float32), np.cumsum(sizes)[:-1])
            model.p = {name: v.reshape(model.p[name].shape) for name, v in zip(names, mean)}
    return model


def score_texts(documents: DataFrame, is_training: Column, tokenizer: str) -> DataFrame:
    """Log10 probability of every text under the model and under word counts.

    Learns from the rows for which ``is_training`` holds. ``tokenizer`` is the
    content of a tokenizer file. Returns ``doc_id, n_tokens, n_known,
    train_tokens, base_score, score``, one row for each of ``documents``. The
    baseline gives a word the probability (c + 1) / (N + V + 1), from its count
    c, all N and the V different ones. A null text is an empty one: its end is
    its only token. Without training rows nothing is known, and the model is
    untrained. Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)  # makes sure that there is a folder for checkpoints
    training = documents.where(is_training)
    counts = count_words(training).checkpoint()
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    in_corpus = count_subwords(counts, tokenizer)
    subwords = Subwords(tokenizer, in_corpus)
    model = train(training, subwords, int(in_corpus.sum()))

    shared = spark.sparkContext.broadcast((frequent, tokenizer, subwords.rank, subwords.given_rank, model.p))
    floor = np.log10(total + different + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, code, rank, given_rank, parameters = shared.value
        subwords, model = Subwords.__new__(Subwords), AttentionModel.__new__(AttentionModel)
        subwords.tokenizer, subwords.rank, subwords.given_rank, model.p = code, rank, given_rank, parameters
        row = TaskContext.get().partitionId() << 33
        for part in in_pieces(batches, "text", PIECE_BYTES):
            texts = [text_words(t) for t in part["text"].to_pylist()]
            ranks, first, end, log_p = subwords.sequences(texts)
            for i in range(0, len(texts), SCORED_TEXTS):
                log_p[i:i + SCORED_TEXTS] += model_scores(model, ranks, first[i:i + SCORED_TEXTS], end[i:i + SCORED_TEXTS])
            known = [np.fromiter((frequent.get(w, 0) for w in t), dtype=np.int64, count=len(t)) for t in texts]
            base = [float(np.log10(c[c > 0] + 1.0).sum()) - len(c) * floor for c in known]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + len(texts)), pa.int64()), part["doc_id"], pa.array(map(len, texts), pa.int64()),
                pa.array([np.count_nonzero(c) for c in known], pa.int64()), pa.array(base), pa.array(log_p / np.log(10)),
                pa.array([[t[i] for i in np.flatnonzero(c == 0)] for t, c in zip(texts, known)], pa.list_(pa.binary())),
            ], ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "others"])
            row += len(texts)

    schema = f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, others array<binary>"
    scored = documents.select("doc_id", "text").mapInArrow(score, schema).checkpoint()
    others = scored.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "score")
