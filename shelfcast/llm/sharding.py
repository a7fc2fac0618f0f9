"""Shards of near-equal size that keep equal texts together.

Texts are put into a fixed number of atoms by their hash, so equal texts
always share an atom and an atom is never cut. Over the ordered atom sizes,
the smallest capacity is found for which a greedy pass needs no more shards
than asked for; the shards are cut there. An atom above the capacity gets a
shard of its own, and the others share the rest evenly. Only the atom sizes (one number per
atom, whatever the number of rows) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Number of atoms: a cut can miss the ideal place by one atom, a 65,536th of the data.
ATOMS = 1 << 16
#: Cells per shard for numbering rows; each cell is numbered on its own.
CELLS = 4096


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """First atom of every shard after the first, when each is filled up to ``capacity``; larger atoms stand alone."""
    cuts, held = [], 0
    for i, size in enumerate(sizes):
        if size and held and held + size > capacity:
            cuts.append(i)
            held = 0
        held += size
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts of ``sizes`` into ``shards`` runs whose largest sum is as small as possible.

    The same holds for the runs beside atoms too large for an even share.
    There are fewer runs only if fewer of the ``sizes`` are above 0.
    """
    low, high = 0, sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    cuts = greedy_cuts(sizes, high)
    while len(cuts) < shards - 1:  # equal sizes can leave shards over: halve the largest runs
        runs = [sizes[a:b] for a, b in zip([0, *cuts], [*cuts, len(sizes)])]
        total, at = max((sum(run) if sum(map(bool, run)) > 1 else 0, i) for i, run in enumerate(runs))
        if not total:
            break
        cuts.insert(at, [0, *cuts][at] + minimax_cuts(runs[at], 2)[0])
    return cuts


def shard_by_size(df: DataFrame, group: str, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` to every row of ``df``.

    ``size`` is a row's weight (a null counts as nothing). Rows equal in
    ``group`` share a shard; nulls count as equal. ``slot`` numbers the rows
    of a shard from 0 without gaps, by ``order`` inside cells of its hash. An
    empty table gives an empty result; with fewer different groups than
    shards, some shards stay empty. A column of ``df`` named ``shard`` or
    ``slot`` is replaced.
    """
    rows = (df.drop("shard", "slot")
            .withColumn("_atom", F.pmod(F.xxhash64(F.lit(0), group), F.lit(ATOMS)).cast("int"))
            .withColumn("_cell", F.pmod(F.xxhash64(F.lit(0), *order), F.lit(CELLS)).cast("int")))
    held = {r["_atom"]: r["held"] for r in rows.groupBy("_atom").agg(F.sum(size).alias("held")).collect()}
    cuts = minimax_cuts([held.get(i) or 0 for i in range(ATOMS)], shards)
    placed = rows.withColumn("shard", sum(((F.col("_atom") >= c).cast("int") for c in cuts), F.lit(0)))

    # A row's slot: the number of rows in the cells before its own, plus its place inside the cell.
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "_cell").agg(F.count("*").alias("_n")).withColumn(
        "_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("shard", "_cell").orderBy(*order)
    return (placed.withColumn("_place", F.row_number().over(within) - 1)
            .join(cells, ["shard", "_cell"])
            .withColumn("slot", F.col("_first") + F.col("_place"))
            .drop("_atom", "_cell", "_first", "_place"))
