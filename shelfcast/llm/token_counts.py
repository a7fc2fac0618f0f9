"""Token counts of texts under a unigram vocabulary, without tokenising every word again.

The different words of a batch are walked in sorted order, which is the order
of a trie. The best score and token count up to each character are kept for
the current path, so a prefix that words share is worked out once. What stands
at a word's end is stored, and texts add up their words' counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import in_pieces

#: What a vocabulary writes for the blank before a word.
WORD_START = "▁"
#: Score of a byte of a character that no piece holds; each such byte is one token.
BYTE_SCORE = -20.0
#: Text whose words are counted together; more shares more work and takes more memory.
PIECE_BYTES = 1 << 24


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from the most frequent down: the n-th has weight 1/n."""
    total = math.log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return {piece: -math.log(n) - total for n, piece in reversed(list(enumerate(pieces, 1))) if piece}


def count_tokens(words: set[str], scores: dict[str, float]) -> dict[str, int]:
    """For each word, the number of pieces in its most probable division; ties go to fewer pieces."""
    sizes: dict[str, set[int]] = {}  # lengths of the pieces that end in the same two characters
    for piece in scores:
        sizes.setdefault(piece[-2:], set()).add(len(piece))
    counts: dict[str, int] = {}
    path, best = "", [(0.0, 0)]  # best[i]: score and minus the token count of the first i characters
    for word in sorted(words):
        full = WORD_START + word
        shared = 0
        for a, b in zip(path, full):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(full) + 1):
            n_bytes = len(full[end - 1].encode("utf-8", "replace"))
            score, n = best[end - 1]
            top = (score + n_bytes * BYTE_SCORE, n - n_bytes)
            for size in (*sizes.get(full[end - 1], ()), *(sizes.get(full[end - 2:end], ()) if end > 1 else ())):
                piece = scores.get(full[end - size:end]) if size <= end else None
                if piece is not None:
                    score, n = best[end - size]
                    if (score + piece, n - 1) > top:
                        top = (score + piece, n - 1)
            best.append(top)
        path = full
        counts[word] = -best[-1][1]
    return counts


def with_token_counts(texts: DataFrame, scores: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """``texts`` with ``n_tokens`` (long), the number of tokens of the column ``text``.

    Words are what white space separates. Null and empty texts have no
    tokens. Columns in ``keep`` pass through, by default all; one named
    ``n_tokens`` is replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(scores)
    kept = (texts if keep is None else texts.select(*keep)).drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "_text", PIECE_BYTES):
            words = [(text or "").split() for text in batch["_text"].to_pylist()]
            counts = count_tokens(set().union(*words), shared.value)
            total = pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64())
            yield batch.drop_columns(["_text"]).append_column("n_tokens", total)

    return texts.select(*kept.columns, F.col("text").alias("_text")).mapInArrow(count, kept.schema.add("n_tokens", "long"))
