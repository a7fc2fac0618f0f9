"""Find passages of benchmark items in documents.

An item is cut into windows of consecutive words, and a window into shingles
of up to three words. One pass over the documents keeps the places of the
shingles that any window has. A window can only occur where its rarest
shingle does, so it is looked up by that one alone; its place gives where the
window would start, and all its shingles must then stand at their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import NON_WORD, fold_ascii
from shelfcast.session import shared_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Shingles sent to the executors at once (some 50 bytes each); more are looked up in further passes.
SHINGLES_A_PASS = 500_000


def _shingle(at: Column, n: int) -> Column:
    """The ``n`` words from position ``at``, joined by blanks; null beyond the end."""
    return F.concat(*[x for i in range(n) for x in (F.lit(" "), F.get("words", at + i))][1:])


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The different windows of all items: ``passage``, its ``words`` and the ``items`` that hold it."""
    words = F.filter(F.split(fold_ascii(F.col("text")), NON_WORD), lambda w: w != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return (items.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.array_join(F.slice("words", F.col("start"), window), " ").alias("passage"))
            .groupBy("passage").agg(F.collect_set("item").alias("items"))
            .withColumn("words", F.split("passage", " ")))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: how many words lie in benchmark windows, and of which items.

    Returns ``doc_id, n_words, n_hit, items`` and ``text_key`` (a hash of the
    text), one row for each row of ``documents``. Words are runs of digits,
    letters and non-ASCII characters, with A to Z folded; an item shorter
    than ``window`` is one window. Null and empty texts have no words;
    items without words, or with a null id, are found in nothing. Repeated
    rows get equal results. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)  # makes sure that there is a folder for checkpoints
    windows = benchmark_windows(benchmark, window)
    span = F.least(F.lit(SHINGLE_WORDS), F.size("words"))
    offsets = F.sequence(F.lit(0), F.size("words") - span)
    parts = (windows.select("*", span.alias("span"), F.explode(offsets).alias("offset"))
             .select("passage", "items", "span", "offset", F.size("words").alias("length"),
                     F.array_join(F.slice("words", F.col("offset") + 1, F.col("span")), " ").alias("shingle")))
    places = _places(documents, parts.select("span", "shingle").distinct()).checkpoint()
    found = places.where("shingle is not null").drop("n_words").distinct()

    # A window with a shingle that no document has cannot occur.
    occurs = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest")
    probes = (parts.join(occurs, "shingle", "left").groupBy("passage", "length").agg(rarest, F.count("*").alias("n_parts"))
              .where("rarest.n > 0").select("passage", "length", "n_parts", "rarest.offset", "rarest.shingle"))
    start = (F.col("at") - F.col("offset")).alias("start")
    candidates = (found.join(probes, "shingle").select("doc", "passage", "length", "n_parts", "n_last", start)
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_last"))))
    expected = candidates.join(parts.select("passage", "offset", "shingle"), "passage").withColumn(
        "at", F.col("start") + F.col("offset"))
    hits = (expected.join(found.select("doc", "at", "shingle"), ["doc", "at", "shingle"])
            .groupBy("doc", "passage", "start", "length", "n_parts").agg(F.count("*").alias("n_found"))
            .where("n_found = n_parts").join(windows.select("passage", "items"), "passage"))

    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
    by_text = hits.groupBy("doc").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (places.where("n_words is not null").select("doc", "n_words").join(by_text, "doc", "left")
            .select("doc.doc_id", "doc.text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _places(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where ``wanted`` shingles stand in documents, and one row for each document.

    Columns: ``doc`` (its id and text hash), ``at``, ``shingle`` and ``n_last`` (end of
    the last word) for a shingle; ``doc`` and ``n_words`` for a document.
    """
    words = F.split(fold_ascii(F.coalesce("text", F.lit(""))), NON_WORD)
    # Splitting leaves an empty string before a leading and after a trailing separator.
    first, last = F.get("words", F.lit(0)) == "", F.element_at("words", -1) == ""
    n_words = F.size("words") - first.cast("int") - (last & (F.size("words") > 1)).cast("int")
    texts = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc"), words.alias("words"))
    at = texts.select("doc", "words", F.posexplode_outer("words").alias("at", "_word"))
    lengths = wanted.groupBy("span").agg(F.count("*").alias("n")).collect()
    result = None
    for span, n in sorted(lengths) or [(SHINGLE_WORDS, 0)]:
        blocks = max(1, -(-n // SHINGLES_A_PASS))
        for block in range(blocks):
            these = wanted.where((F.col("span") == span) & (F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block))
            own = F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(span)])
            sought = F.xxhash64(*[F.get(F.split("shingle", " "), F.lit(i)) for i in range(span)])
            joined = at.withColumn("_own", own).join(
                F.broadcast(these.select("shingle", sought.alias("_sought"))),
                (F.col("_own") == F.col("_sought")) & (_shingle(F.col("at"), span) == F.col("shingle")), "left")
            is_head = (F.col("at") == 0) & F.lit(result is None)
            rows = joined.where(is_head | F.col("shingle").isNotNull()).select(
                "doc", "at", "shingle", F.size("words").alias("n_last"), F.when(is_head, n_words).cast("long").alias("n_words"))
            result = rows if result is None else result.unionByName(rows)
    return result
