"""Word rules shared by the text operators.

Only the letters A to Z are folded to lower case: other alphabets keep their
case, so a word is the same sequence of bytes wherever it is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

#: What separates words made of digits, letters and all non-ASCII characters, in folded text.
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Byte to lower-case byte, for A to Z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: For ``bytes.translate``: A to Z become a to z, and all ASCII but letters and digits becomes blanks.
_LETTERS = bytes(32 if b < 128 and not chr(b).isalnum() else b + 32 * (65 <= b <= 90) for b in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def fold_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and everything else unchanged.

    ``lower`` does the same to texts that are ASCII throughout, several times faster.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def letter_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all non-ASCII characters, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that any slice of them is uniform."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 12
_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(_INVERSE, _BLOCK + 1)


def _power_at(i: np.ndarray, table: np.ndarray, base: np.uint64) -> np.ndarray:
    """``base ** i`` modulo 2**64 for many ``i``, from tables of low and high powers."""
    high = _powers(table[_BLOCK], int(i.max(initial=0) // _BLOCK) + 1)
    return table[i % _BLOCK] * high[i // _BLOCK]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, equal for equal bytes anywhere.

    A polynomial over the whole buffer is summed once; each span's value is a
    difference of two sums, divided by the power at its start.
    """
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    weights = np.resize(_UP[:_BLOCK], len(data))
    if len(data) > _BLOCK:
        high = _powers(_UP[_BLOCK], len(data) // _BLOCK + 1)
        weights = weights * np.repeat(high, _BLOCK)[:len(data)]
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights, out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_at(start, _DOWN, _INVERSE) + (end - start).astype(np.uint64))


def in_pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``size`` bytes of text each, or one row."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a blank after each, and the offsets of the texts in it."""
    joined = [t.encode("utf-8", "replace") + b" " for t in texts.fill_null("").to_pylist()]
    offsets = np.zeros(len(joined) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in joined], out=offsets[1:])
    return np.frombuffer(b"".join(joined), dtype=np.uint8), offsets


def space_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes between ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
