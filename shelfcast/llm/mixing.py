"""Mixes sources to target weights: how much of each document a training mix takes.

Every source gets a budget of words. Its documents are put into a random but
fixed order, by a hash, and taken from the front, over and over, until the
budget is spent; the last one is cut. The order is divided into ranges of the
hash, and the words before each range are summed up first, so that even a
source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.ranks import with_rank
from shelfcast.session import shared_dir

#: Ranges into which the hashes of a source are divided, as a power of two.
RANGE_BITS = 16
#: White space between words.
SPACE = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``name, source_size, target`` from the words ``source_size`` of each source.

    Sources in the order of their names, the empty one last, get the
    ``weights`` in turn. They share all words by weight, but none gets more
    than ``most`` times its own; what that leaves over is shared by the others
    in the same way.
    """
    placed = with_rank(sizes, [F.col("name") == "", F.col("name")], "place")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights)).cast("int"))
    known = placed.select("name", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit")).checkpoint()
    total = known.agg(F.sum("source_size")).first()[0] or 0
    share, before = 0.0, None
    while share != before:  # it only grows, and with it the number of full sources
        before = share
        full = F.col("limit") <= F.col("weight") * share
        taken, open_weight = known.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        share = (total - (taken or 0)) / open_weight if open_weight else share
    return known.select("name", "source_size", F.least(F.col("weight") * share, F.col("limit").cast("double")).alias("target"))


def mix_sources(documents: DataFrame, size: Column, source: Column, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often a mix of all words, shared among sources by ``weights``, takes each document.

    ``documents`` has ``doc_id`` and should be narrow. Returns a row for each
    of its rows: ``row`` (a struct of its columns), ``size``, ``source_size``,
    ``target`` (the source's words in the mix), ``copies`` (how often the
    whole document is taken) and ``part`` (the first words of one more copy,
    0 if there is none). A source's taken words are its target, rounded down.

    The order within a source depends on ids and sizes alone. A null ``size``
    counts as 0, and null is a source of its own. Sources without words get
    none. Repeated rows are taken each on its own.
    """
    shared_dir(documents.sparkSession)  # makes sure that there is a folder for checkpoints
    name = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))  # empty for null
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), name.alias("name"),
                            F.xxhash64("doc_id").alias("key")).withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS)).checkpoint()
    ranges = rows.groupBy("name", "range").agg(F.sum("size").alias("words")).checkpoint()
    sources = budgets(ranges.groupBy("name").agg(F.sum("words").alias("source_size")), weights, most)
    before = F.sum("words").over(Window.partitionBy("name").orderBy("range")) - F.col("words")
    starts = ranges.select("name", "range", before.alias("start")).join(sources, "name")

    in_range = Window.partitionBy("name", "range").orderBy("key", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("earlier", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
              .join(starts, ["name", "range"]).withColumn("budget", F.floor("target")))
    has_words = F.col("source_size") > 0
    left = F.expr("budget % source_size - start - earlier")
    return placed.select("row", "size", "source_size", "target",
                         F.when(has_words, F.expr("budget div source_size")).otherwise(0).alias("copies"),
                         F.when(has_words, F.greatest(F.lit(0), F.least(left, "size"))).otherwise(0).alias("part"))


def mixed_texts(text: Column, copies: Column, part: Column) -> Column:
    """The texts that a mix takes of one document: whole ones, then its first ``part`` words."""
    words = F.split(text, f"(?<=[^\\x20\\x09-\\x0D])(?={SPACE})")  # each with the white space before it
    begin = F.when(part > 0, F.array(F.array_join(F.slice(words, F.lit(1), part.cast("int")), ""))).otherwise(F.array())
    return F.concat(F.array_repeat(text, copies.cast("int")), begin)
