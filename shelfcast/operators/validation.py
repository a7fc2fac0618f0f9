"""File-level validation of incoming CSV batches.

Input is a file manifest (file_id, batch_id, file_name, size_bytes) and the
files' lines (file_id, line_no, line). Each file is judged alone; a bad file
never stops the batch.

Per-file facts come from one partial aggregation over the data lines,
grouped by file, field count and open quote, so a file holding most of a
batch never lands whole in one task. Only those small per-file results are
joined to the headers.

Line rules: one trailing carriage return is removed; fields split on commas
outside double quotes and lose their quotes; data lines are the non-empty
lines after line 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import text as TX
from shelfcast.sources.contract import FileContract
from shelfcast.spec import MISSING_TOKENS

ACCEPTED = "accepted"
REJECTED = "rejected"
# Checks in the order they run; the first failure is a file's reason.
REASONS: tuple[str, ...] = ("name", "empty", "column_count", "header", "all_null_column", "malformed")


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed and their fields parsed."""
    text = TX.strip_one_cr(F.col("line"))
    return lines.select("file_id", "line_no", text.alias("text")).withColumn(
        "fields", TX.csv_fields(F.col("text")))


def headers(lines: DataFrame) -> DataFrame:
    """Line 1 of every file with at least one line: text, fields and field count."""
    first = normalized_lines(lines.where(F.col("line_no") == 1))
    return first.select("file_id", F.col("text").alias("header"), F.col("fields").alias("header_fields"),
                        F.size("fields").cast("int").alias("n_columns"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after line 1, normalized."""
    return normalized_lines(lines.where(F.col("line_no") > 1)).where(F.col("text") != F.lit(""))


def is_present(field: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """A field that exists and is neither empty nor a missing token."""
    return field.isNotNull() & (field != F.lit("")) & ~field.isin(*tokens)


def file_name_check(manifest: DataFrame, contract: FileContract) -> DataFrame:
    """Whether each whole file name follows the contract's name rule."""
    return manifest.select("file_id", "file_name",
                           F.col("file_name").rlike(contract.name_pattern).alias("name_ok"))


def column_count_check(lines: DataFrame, contract: FileContract) -> DataFrame:
    """Field count of line 1 of each non-empty file and whether it matches the contract."""
    return headers(lines).select("file_id", "n_columns",
                                 (F.col("n_columns") == contract.column_count).alias("count_ok"))


def line_statistics(lines: DataFrame, width: int, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Per file: data rows, presence of a value at each of ``width`` positions,
    and counts of lines by field count and open quote (for the load check).

    Two aggregation levels: (file, field count, open quote) then file. Both
    are partial aggregates, so no group is ever materialised.
    """
    dl = data_lines(lines).withColumn("n_fields", F.size("fields")).withColumn(
        "open_quote", TX.has_open_quote(F.col("text")))
    presence = [F.max(is_present(F.get(F.col("fields"), i), tokens).cast("int")).alias(f"p{i}")
                for i in range(width)]
    by_shape = dl.groupBy("file_id", "n_fields", "open_quote").agg(F.count(F.lit(1)).alias("n"), *presence)
    return by_shape


def all_null_column_check(lines: DataFrame, contract: FileContract,
                          tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """For files whose header has the contract's width: header names with no value in any data row."""
    width = contract.column_count
    hdr = headers(lines).where(F.col("n_columns") == width)
    shapes = line_statistics(lines, width, tokens)
    per_file = shapes.groupBy("file_id").agg(F.sum("n").alias("data_rows"),
                                             *[F.max(f"p{i}").alias(f"p{i}") for i in range(width)])
    joined = hdr.join(per_file, "file_id", "left")
    flags = F.array(*[F.coalesce(F.col(f"p{i}"), F.lit(0)) for i in range(width)])
    named = F.arrays_zip(F.col("header_fields").alias("name"), flags.alias("present"))
    null_columns = F.transform(F.filter(named, lambda x: x["present"] == 0), lambda x: x["name"])
    return joined.select(
        "file_id", F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"),
        null_columns.alias("null_columns"), (F.size(null_columns) == 0).alias("all_null_ok"))


def load_failure_check(lines: DataFrame) -> DataFrame:
    """Data lines with more fields than the header or an open quote, per file."""
    hdr = headers(lines).select("file_id", "n_columns")
    shapes = line_statistics(lines, 0)
    joined = hdr.join(shapes, "file_id", "left")
    bad = (F.col("n_fields") > F.col("n_columns")) | F.col("open_quote")
    per_file = joined.groupBy("file_id").agg(
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("long").alias("bad_lines"))
    return per_file.select("file_id", "bad_lines", (F.col("bad_lines") == 0).alias("load_ok"))


def file_verdicts(manifest: DataFrame, lines: DataFrame, contract: FileContract,
                  tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One verdict per file: accepted, or rejected with the first failed check."""
    width = contract.column_count
    expected = F.array(*[F.lit(n) for n in sorted(contract.names)])
    hdr = headers(lines)
    shapes = line_statistics(lines, width, tokens)
    per_file = (shapes.join(hdr.select("file_id", "n_columns"), "file_id", "inner")
                .groupBy("file_id").agg(
                    F.sum(F.when((F.col("n_fields") > F.col("n_columns")) | F.col("open_quote"),
                                 F.col("n"))).alias("bad_lines"),
                    *[F.max(f"p{i}").alias(f"p{i}") for i in range(width)]))
    facts = hdr.join(per_file, "file_id", "left").select(
        "file_id",
        (F.col("n_columns") == width).alias("count_ok"),
        (F.array_sort(F.col("header_fields")) == expected).alias("header_ok"),
        F.aggregate(F.array(*[F.coalesce(F.col(f"p{i}"), F.lit(0)) for i in range(width)]),
                    F.lit(1), lambda acc, x: F.least(acc, x)).alias("all_present"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).alias("bad_lines"),
    )
    m = manifest.select("file_id", "batch_id", "file_name", "size_bytes").join(facts, "file_id", "left")
    reason = (F.when(~F.col("file_name").rlike(contract.name_pattern), F.lit("name"))
              .when(F.col("size_bytes") == 0, F.lit("empty"))
              .when(~F.coalesce(F.col("count_ok"), F.lit(False)), F.lit("column_count"))
              .when(~F.col("header_ok"), F.lit("header"))
              .when(F.col("all_present") == 0, F.lit("all_null_column"))
              .when(F.col("bad_lines") > 0, F.lit("malformed")))
    return m.select("file_id", "batch_id", "file_name",
                    F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
                    reason.alias("reason"))


def map_to_contract(lines: DataFrame, hdr: DataFrame, contract: FileContract) -> DataFrame:
    """Data lines with each contract column taken from the field under its header name.

    ``hdr`` holds one row per file; the join brings each line its file's
    column positions. They go to every task, so that the lines stay where they
    were read, in even parts, whatever the sizes of the files.
    """
    positions = hdr.select("file_id", *[
        (F.array_position(F.col("header_fields"), F.lit(n)) - 1).cast("int").alias(f"_pos{i}")
        for i, n in enumerate(contract.names)])
    dl = data_lines(lines).join(F.broadcast(positions), "file_id", "inner")
    return dl.select("file_id", "line_no", *[
        F.get(F.col("fields"), F.col(f"_pos{i}")).alias(n) for i, n in enumerate(contract.names)])


def union_files_by_name(manifest: DataFrame, lines: DataFrame, contract: FileContract) -> DataFrame:
    """Data rows of all loadable files as contract-column text, matched by header name."""
    loadable = load_failure_check(lines).where("load_ok").select("file_id")
    files = manifest.select("file_id").join(loadable, "file_id", "inner")
    hdr = headers(lines).join(files, "file_id", "inner")
    return map_to_contract(lines, hdr, contract)


def typed_rows(text_rows: DataFrame, contract: FileContract,
               tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Contract-typed rows: missing tokens become NULL, numbers parse strictly."""
    cols = []
    for name, vt in contract.columns:
        value = TX.null_if_missing(F.col(name), tokens)
        cols.append(TX.parse_typed(value, vt).alias(name))
    return text_rows.select("file_id", "line_no", *cols)


def accepted_rows(manifest: DataFrame, lines: DataFrame, verdicts: DataFrame,
                  contract: FileContract, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Typed data rows of every accepted file."""
    accepted = verdicts.where(F.col("status") == ACCEPTED).select("file_id")
    hdr = headers(lines).join(accepted, "file_id", "inner")
    return typed_rows(map_to_contract(lines, hdr, contract), contract, tokens)


def quarantine_rows(lines: DataFrame, verdicts: DataFrame, run_id: str) -> DataFrame:
    """Every line of every rejected file with the file's reason; empty files give one row."""
    rejected = verdicts.where(F.col("status") == REJECTED).select("file_id", "file_name", "reason")
    # One row per file goes to every task; the lines stay in the even parts in which they were read.
    held = lines.select("file_id", "line_no", "line").join(F.broadcast(rejected), "file_id")
    empty = (rejected.join(lines.select("file_id").distinct(), "file_id", "left_anti")
             .withColumns({"line_no": F.lit(None).cast("int"), "line": F.lit(None).cast("string")}))
    return held.unionByName(empty).select(
        F.lit(run_id).alias("run_id"), "file_id", "file_name", "line_no", "line", "reason")


def batch_summary(manifest: DataFrame, lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Files, lines and data rows per batch and outcome."""
    text = TX.strip_one_cr(F.col("line"))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (text != F.lit(""))).alias("data_rows"))
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED))
    return (verdicts.join(per_file, "file_id", "left")
            .groupBy("batch_id", outcome.alias("reason"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("data_rows"), F.lit(0)).cast("long").alias("data_rows")))


def file_scan(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest with each file's line count and header (NULL for an empty file)."""
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    first = lines.where(F.col("line_no") == 1).select("file_id", TX.strip_one_cr(F.col("line")).alias("header"))
    return (manifest.select("file_id", "file_name", "size_bytes")
            .join(per_file, "file_id", "left").join(first, "file_id", "left")
            .select("file_id", "file_name", "size_bytes",
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("int").alias("n_lines"), "header"))
