"""Pack documents into bins of a fixed length without putting rivals together.

Rows are dealt to tasks and ordered by a hash, so that rows stored together,
often of one source, are spread over all chunks. Each task reads its rows in
chunks and packs every chunk on its own, so memory is bounded. Inside a chunk, open bins are kept
in order of the room left. Each carries two bitmaps, of the sources and of
the duplicate clusters in it. A piece goes into the bin with the least room
that holds it and has neither its source nor its cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows packed together.
CHUNK_ROWS = 2048


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """The bin and the offset in it of every piece; longer pieces are placed first.

    A null source or cluster is nobody's rival.
    """
    bit = {x: 1 << i for i, x in enumerate(dict.fromkeys(x for x in sources if x is not None))}
    group = {x: 1 << i for i, x in enumerate(dict.fromkeys(x for x in clusters if x is not None))}
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[list[int]] = []  # per bin: bitmap of sources, bitmap of clusters
    placed = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        source, cluster = bit.get(sources[i], 0), group.get(clusters[i], 0)
        at = bisect_left(room, (lengths[i], -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(held)
            held.append([0, 0])
        held[number][0] |= source
        held[number][1] |= cluster
        placed[i] = number, capacity - left
        insort(room, (left - lengths[i], number))
    return placed


def pack(df: DataFrame, length: Column, source: Column, cluster: Column, capacity: int, key: Column | None = None) -> DataFrame:
    """Place every row of ``df`` into bins of ``capacity``.

    Returns the row as the struct ``row``, with ``bin_id``, ``piece`` (from 0),
    ``piece_start`` and ``piece_length`` (which part of the row it is) and
    ``bin_offset`` (where it stands in the bin). A row longer than a bin is cut
    into full bins and a rest, so the pieces of a row always add up to it. A
    null or negative length counts as 0; such a row still takes a place in a
    bin. Rows that share a ``source`` or a ``cluster`` never share a bin.
    Columns of ``df`` may have any names. Rows are spread by a hash of ``key``,
    best an id, beside their length, source and cluster.
    """
    rows = df.select(F.struct("*").alias("row"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("length"),
                     source.cast("string").alias("source"), cluster.cast("string").alias("cluster"),
                     F.xxhash64(length, source, cluster, *([] if key is None else [key])).alias("place"))
    rows = rows.repartition("place").sortWithinPartitions("place").drop("place")
    added = ["bin_id", "piece", "piece_start", "piece_length", "bin_offset"]
    schema = T.StructType([rows.schema["row"], *(T.StructField(n, T.LongType()) for n in added)])

    def pack_chunk(chunk: pa.Table, first_bin: int) -> tuple[pa.RecordBatch | None, int]:
        length = chunk["length"].to_numpy()
        pieces = np.maximum(1, -(-length // capacity))
        row = np.repeat(np.arange(len(length)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        size = np.minimum(capacity, length[row] - start)
        take = lambda name: chunk[name].take(pa.array(row)).to_pylist()
        placed = np.array(best_fit(size.tolist(), take("source"), take("cluster"), capacity), dtype=np.int64).reshape(-1, 2)
        columns = [placed[:, 0] + first_bin, piece, start, size, placed[:, 1]]
        rows_out = chunk["row"].take(pa.array(row)).combine_chunks()
        rows_out = rows_out if isinstance(rows_out, pa.Array) else pa.concat_arrays(rows_out.chunks)
        batch = pa.RecordBatch.from_arrays([rows_out, *(pa.array(c, pa.int64()) for c in columns)], ["row", *added])
        return batch, first_bin + int(placed[:, 0].max(initial=-1)) + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = TaskContext.get().partitionId() << 33
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                waiting.append(batch.slice(at, CHUNK_ROWS))
                if sum(b.num_rows for b in waiting) >= CHUNK_ROWS:
                    packed, next_bin = pack_chunk(pa.Table.from_batches(waiting), next_bin)
                    waiting = []
                    yield packed
        if waiting and sum(b.num_rows for b in waiting):
            yield pack_chunk(pa.Table.from_batches(waiting), next_bin)[0]

    return rows.mapInArrow(pack_partition, schema)
