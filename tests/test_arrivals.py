"""The lasting table of accepted rows: the same whatever the runs, and without repeats."""

import dataclasses

from pyspark.sql import functions as F

from shelfcast.plans import arrivals, ingest
from shelfcast.session import new_run_area


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_any_split_into_runs_gives_the_rows_of_files_that_repeat_nothing(spark, sf001):
    inp = ingest.batch_input(spark, sf001)
    lines = {}
    for r in inp.lines.collect():
        lines.setdefault(r.file_id, []).append((r.line_no, r.line))
    accepted = {r.file_id for r in ingest.file_verdicts(spark, sf001).where("status = 'accepted'").collect()}
    order = sorted(inp.manifest.collect(), key=lambda r: (r.modified_at, r.file_id))
    first, repeat_of = {}, {}
    for r in order:
        if r.file_id in accepted:
            source = first.setdefault(tuple(sorted(lines[r.file_id])), r.file_id)
            if source != r.file_id:
                repeat_of[r.file_id] = source
    staged = ingest.validated_ingest(spark, sf001)
    want = _rows(staged.where(~F.col("file_id").isin([-1, *repeat_of])))

    schema = ingest.staged_schema(inp.contract)
    for cuts in ([len(order)], [3, 4, len(order)]):
        table = arrivals.GrowingTable(new_run_area(spark, "arrivals_test"), schema)
        for cut in cuts:
            seen = [r.file_id for r in order[:cut]]
            part = dataclasses.replace(inp, manifest=inp.manifest.where(F.col("file_id").isin(seen)))
            assert table.take_in(part) is not None
            assert table.take_in(part) is None
        assert _rows(table.read(spark)) == want
        files = {r.file_id: r for r in table.files(spark).collect()}
        assert {i: r.repeat_of for i, r in files.items() if r.status == "repeat"} == repeat_of
        assert {i for i, r in files.items() if r.status == "rejected" and r.reason} == set(files) - accepted
        kept = table.quarantine(spark).where("line_no is not null")
        assert kept.count() == sum(len(lines.get(i, [])) for i in set(files) - accepted)


def test_a_copy_counts_once_and_a_stopped_run_not_at_all(spark, sf001):
    inp = ingest.batch_input(spark, sf001)
    good = ingest.file_verdicts(spark, sf001).where("status = 'accepted'").agg(F.min("file_id")).first()[0]
    file, text = inp.manifest.where(F.col("file_id") == good), inp.lines.where(F.col("file_id") == good)

    def copy(number, changed=""):
        """The file again under another id, with ``changed`` put after its last line."""
        last = text.agg(F.max("line_no")).first()[0]
        line = F.when(F.col("line_no") == last, F.concat("line", F.lit(changed))).otherwise(F.col("line"))
        return (file.withColumns({"file_id": F.lit(number).cast("long"), "size_bytes": F.col("size_bytes") + len(changed)}),
                text.withColumns({"file_id": F.lit(number).cast("long"), "line": line}))

    copies = [copy(-1), copy(-2), copy(-3, "x")]
    manifest, lines = file, text
    for m, l in copies:
        manifest, lines = manifest.unionByName(m), lines.unionByName(l)
    table = arrivals.GrowingTable(new_run_area(spark, "arrivals_test"), ingest.staged_schema(inp.contract))
    # A run that stopped before its rows were complete.
    file.write.parquet(f"{table.place}/run=0/files")
    table.take_in(ingest.BatchInput(manifest, lines, inp.contract))
    files = {r.file_id: (r.status, r.repeat_of) for r in table.files(spark).collect()}
    assert files == {-3: ("accepted", None), -2: ("accepted", None), -1: ("repeat", -2), good: ("repeat", -2)}
    assert {r.file_id for r in table.read(spark).select("file_id").distinct().collect()} == {-3, -2}
