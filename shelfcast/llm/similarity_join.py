"""Exact set-similarity join of texts on word n-grams, by partitioning the universe.

Two sets of similar size whose Jaccard similarity reaches the threshold differ
in at most H elements. When all elements are hashed into H + 1 segments, the
sets must agree on one whole segment, so each set is indexed by its segments.
Segments that hold nothing rare would put many unlike sets together: they are
left out, and a set is instead indexed by the one-deletion neighbourhoods of
as many others, which cost more keys but find the same partners (see
``segment_keys``). Sizes are divided into bands, each with its own H; a set
also takes part in the bands of smaller sets that could be its partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.components import connected_components
from shelfcast.llm.words import FOLD, hash_spans, in_pieces, mix, space_words, text_bytes
from shelfcast.session import shared_dir

#: A band's sizes go up to so many times its smallest.
BAND_RATIO = 1.25
#: An element counts as common when one in so many texts has it.
COMMON = 500
#: Hash values told apart for that; a power of two.
PLACES = 1 << 22
#: Up to so many wanted sets, their ids are sent to the texts instead of moving all texts to them.
FEW_SETS = 1 << 17


def bands(largest: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """(smallest size, largest size of a partner, H) of each band up to ``largest``."""
    found, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO) - 1)
        found.append((low, high * 100 // percent, high * (100 - percent) // percent))
        low = high + 1
    return tuple(found)


def segment_keys(elements: np.ndarray, percent: int, rare: np.ndarray, kind: int = 1) -> np.ndarray:
    """Keys of a set of 64-bit hashes; any two sets that reach the threshold share one.

    ``rare`` tells which elements are rare; any rule serves that is the same for
    all sets. Take a pair that differs in at most H places over H + 1 segments.
    If it agrees on a segment with a rare element, that segment's key is shared.
    Else it agrees on k segments without any, each other segment differs, and
    fewer than k of them in more than one place. So among any k others, one
    differs in a single place: the neighbourhoods of the first k segments with
    two rare elements give a shared key. Sets that have fewer of those than
    segments without rare elements are also compared with each other by keys
    for which every element counts as rare, and at last by one common key.
    """
    keys = [np.zeros(0, dtype=np.uint64)]
    size, poor = len(elements), False
    for number, (low, high, h) in enumerate(bands(1 << size.bit_length(), percent)):
        if not low <= size <= high:
            continue
        salt = np.uint64(number << 34 | kind << 32)
        if h < 2:
            whole = elements.sum(dtype=np.uint64)
            keys.append(mix((np.append(whole - elements, whole) if h else whole[None]) + salt))
            continue
        segment = ((elements >> np.uint64(33)) * np.uint64(h + 1)) >> np.uint64(31)
        order = np.argsort(segment)
        segment, ordered = segment[order], elements[order]
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        total = np.add.reduceat(ordered, first)
        n_rare = np.add.reduceat(rare[order].astype(np.int64), first)
        telling = n_rare > 0
        keys.append(mix(total + segment[first] + salt)[telling])
        missing = h + 1 - np.count_nonzero(telling)
        if missing:
            rich = n_rare > 1
            near = rich & (np.cumsum(rich) <= missing)
            if np.count_nonzero(near) < missing:
                poor = True
                near = rich
            place = np.repeat(np.arange(len(first)), np.diff(np.append(first, size)))
            keys.append(mix(total[place] - ordered + segment + salt)[near[place]])
    if poor:
        everything = np.ones(size, dtype=bool)
        keys.append(np.full(1, 3, dtype=np.uint64) if kind == 2 else segment_keys(elements, percent, everything, 2))
    return np.unique(np.concatenate(keys))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """For each text, the different hashes of its runs of ``n`` words (all of them, if fewer)."""
    data = FOLD[data]
    start, end = space_words(data)
    first = np.searchsorted(start, offsets)
    words = hash_spans(data, start, end)
    runs = words.copy()
    for i in range(1, n):
        runs[:-i] = mix(runs[:-i] * np.uint64(3) + words[i:])
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= n:
            sets.append(np.unique(runs[a:b - n + 1]))
        elif b > a:
            short = words[a:a + 1]
            for i in range(a + 1, b):
                short = mix(short * np.uint64(3) + words[i])
            sets.append(mix(short + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def parity_bits(elements: np.ndarray) -> np.ndarray:
    """Words with two to four bits for each element; two sets differ in at least as many elements as their words in bits.

    The number of words is a power of two, four at least. The exclusive or of
    both halves is what half as many words would hold.
    """
    places = max(256, 2 << len(elements).bit_length())
    odd = np.bincount((elements >> np.uint64(5)).astype(np.int64) & (places - 1), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _text_sets(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    return shingle_sets(*text_bytes(batch["text"]), n)


def _set_id(elements: np.ndarray) -> int | None:
    """One number for equal sets; null for the empty one."""
    return int(mix(elements.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0]) if len(elements) else None


def sketches(documents: DataFrame, n: int) -> DataFrame:
    """``doc_id, text_key, set_id, n_shingles, bits, place``: a row for each document, then common places.

    A row with a ``place`` has nothing else: it names one of ``PLACES`` hash
    values of elements that many texts share. What is in one of ``COMMON``
    texts overall is in as many of at least one task's.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(PLACES, dtype=np.int32), 0
        names = ["doc_id", "text_key", "set_id", "n_shingles", "bits", "place"]
        for batch in in_pieces(batches):
            sets = _text_sets(batch, n)
            total += np.bincount(np.concatenate(sets).astype(np.int64) & (PLACES - 1), minlength=PLACES)
            texts += batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64())), pa.nulls(len(sets), pa.int64())], names)
        if texts:
            common = pa.array(np.flatnonzero(total >= max(8, texts // COMMON)))
            empty = [pa.nulls(len(common), kind) for kind in (batch["doc_id"].type, pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*empty, common], names)

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sketch, documents.select("doc_id").schema.add("text_key", "long").add("set_id", "long").add("n_shingles", "long")
        .add("bits", T.ArrayType(T.LongType())).add("place", "long"))


def common_places(known: DataFrame) -> np.ndarray:
    """The common places that :func:`sketches` found, as a packed table: of bounded size."""
    found = known.where("place is not null").select("place").distinct().toArrow()
    common = np.zeros(PLACES, dtype=bool)
    common[found["place"].to_numpy()] = True
    return np.packbits(common)


def set_keys(documents: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """``key, node`` for every key of every set; equal sets are one node."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(shared.value).astype(bool)
        for batch in in_pieces(batches):
            sets = {_set_id(s): s for s in _text_sets(batch, n) if len(s)}
            keys = [segment_keys(s, percent, ~is_common[s.astype(np.int64) & (PLACES - 1)]).view(np.int64) for s in sets.values()]
            nodes = np.repeat(np.array([*sets], dtype=np.int64), [len(k) for k in keys])
            yield pa.RecordBatch.from_pydict({"key": np.concatenate([*keys, np.zeros(0, dtype=np.int64)]), "node": nodes})

    return documents.select("text").mapInArrow(index, "key long, node long")


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts.

    Two documents are linked if the Jaccard similarity of their sets of
    ``n``-word runs is at least ``percent`` hundredths; a text of fewer words
    is one run. Words are separated by ASCII white space, with A to Z folded.
    Returns ``doc_id, text_key, set_id, n_shingles, component_id`` for each row of
    ``documents``: ``component_id`` is the smallest ``doc_id`` reachable by
    links; ``text_key`` is a hash of the text, and ``set_id`` is equal for equal sets. Null texts and texts
    without words have an empty set, no ``set_id`` and no links. Repeated rows
    and ids are fine: links are between texts. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)  # makes sure that there is a folder for checkpoints
    found = sketches(documents, n).checkpoint()
    known = found.where("place is null").drop("place")

    # The keys are dealt out once, by key. A key that only one node has finds nothing.
    same_key = Window.partitionBy("key")
    keys = set_keys(documents, n, percent, common_places(found)).repartition("key").distinct()
    members = (keys.withColumns({"n": F.count("*").over(same_key), "leader": F.min("node").over(same_key)})
               .where("n > 1").drop("n").checkpoint())
    nodes = known.where("set_id is not null").groupBy(F.col("set_id").alias("node")).agg(
        F.min("doc_id").alias("holder"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    traits = nodes.join(members.select("node").distinct(), "node").checkpoint()
    holders, traits = traits.select("node", "holder"), traits.drop("holder")

    # First each key's nodes are compared with its smallest one only, then those not connected by that.
    left, right = (traits.select(*[F.col(c).alias(f"{c}_{side}") for c in traits.columns]) for side in "ab")
    star = members.where("leader != node").select(F.col("leader").alias("node_a"), F.col("node").alias("node_b")).distinct()
    near = star.join(left, "node_a").join(right, "node_b").where(may_reach(percent))
    links = similar_pairs(near, documents, holders, n, percent).checkpoint()
    labelled = members.drop("leader").join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    # Related texts share many keys: of those with the same nodes, told by their number and two hashes, one is enough.
    alike = {"n": F.count("*"), "nodes": F.bit_xor("node"), "hashes": F.bit_xor(F.xxhash64("node"))}
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *[c.alias(k) for k, c in alike.items()])
             .where("low != high").groupBy(*alike).agg(F.min("key").alias("key")))
    apart = labelled.join(mixed.select("key"), "key").join(traits, "node")
    left, right = (apart.select("key", *[F.col(c).alias(f"{c}_{side}") for c in apart.columns if c != "key"]) for side in "ab")
    unlike = (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
    rest = left.alias("l").join(right.alias("r"), (F.col("l.key") == F.col("r.key")) & unlike & may_reach(percent))
    parts = connected_components(links.unionByName(similar_pairs(rest, documents, holders, n, percent)))

    grouped = known.drop("bits").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    lowest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return grouped.join(lowest, "component", "left").select(
        "doc_id", "text_key", "set_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id"))


def may_reach(percent: int) -> Column:
    """Whether two sets can reach the threshold, by their sizes and parity bits; never wrongly false."""
    def halved(bits: Column, other: Column) -> Column:
        half = (F.size(bits) / 2).cast("int")
        return F.when(F.size(bits) > F.size(other), F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), Column.bitwiseXOR)).otherwise(bits)

    a, b, bits_a, bits_b = (F.col(c) for c in ("size_a", "size_b", "bits_a", "bits_b"))
    for _ in range((100 // percent).bit_length()):  # sets of such sizes have at most so many times twice the words
        bits_a, bits_b = halved(bits_a, bits_b), halved(bits_b, bits_a)
    differ = F.aggregate(F.zip_with(bits_a, bits_b, Column.bitwiseXOR), F.lit(0), lambda total, word: total + F.bit_count(word))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differ * (100 + percent) <= (a + b) * (100 - percent))


def sets_of(documents: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``node, elements`` for each wanted ``node``, from the text of its ``holder``."""
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            sets = _text_sets(batch, n)
            yield pa.RecordBatch.from_arrays([
                batch["node"], pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "set_id", "elements"])

    if wanted.count() <= FEW_SETS:
        wanted = F.broadcast(wanted)
    # An id may stand for several texts; only the one with the node's set is it.
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("holder"))).select("node", "text")
    return (texts.mapInArrow(elements, "node long, set_id long, elements array<long>")
            .where("node = set_id").groupBy("node").agg(F.first("elements").alias("elements")))


def similar_pairs(pairs: DataFrame, documents: DataFrame, holders: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``node_a, node_b`` that reach the threshold, as ``a, b``.

    Only the sets of nodes in ``pairs`` are made, from the texts of their ``holders``.
    """
    pairs = pairs.select("node_a", "node_b").distinct().checkpoint()
    paired = pairs.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct()
    sets = sets_of(documents, holders.join(paired, "node").checkpoint(), n).checkpoint()
    both = F.size(F.array_intersect("elements_a", "elements_b"))
    either = F.size("elements_a") + F.size("elements_b") - both
    left, right = (sets.select(F.col("node").alias(f"node_{s}"), F.col("elements").alias(f"elements_{s}")) for s in "ab")
    return (pairs.join(left, "node_a").join(right, "node_b")
            .where(both * 100 >= either * percent).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
