"""File verdicts on hand-built batches covering every rejection reason."""

from shelfcast.operators import validation as V
from shelfcast.sources.contract import FileContract
from shelfcast.spec import RETAIL_RECORD_COLUMNS

CONTRACT = FileContract(RETAIL_RECORD_COLUMNS, "Store_Sales", 8, 6, 11)
NAMES = [n for n, _ in RETAIL_RECORD_COLUMNS]
HEADER = ",".join(NAMES)
ROW = "FD1,9.3,Low Fat,0.1,Dairy,100.5,ST1,1999,Small,Tier 1,Grocery Store"
GOOD = "Store_Sales_20240105_101500.csv"


def batch(spark, files):
    manifest, lines = [], []
    for fid, (name, body) in enumerate(files):
        text = "".join(x + "\n" for x in body)
        manifest.append((fid, 1, name, len(text.encode())))
        lines += [(fid, i + 1, x) for i, x in enumerate(body)]
    return (spark.createDataFrame(manifest, "file_id long, batch_id long, file_name string, size_bytes long"),
            spark.createDataFrame(lines, "file_id long, line_no int, line string"))


def test_verdicts_cover_every_reason(spark):
    reordered = NAMES[::-1]
    files = [
        (GOOD, [HEADER, ROW]),                                        # 0 accepted
        ("Store_Sales_99999999_999999.csv", [HEADER, ROW]),           # 1 accepted
        ("data.csv", [HEADER, ROW]),                                  # 2 name
        ("Store_Sales_20240105_101500.csv.bak", [HEADER, ROW]),       # 3 name
        ("Sales_Store_20240105_101500.csv", [HEADER, ROW]),           # 4 name
        ("Store_Sales_20240105.csv", [HEADER, ROW]),                  # 5 name
        (GOOD, []),                                                   # 6 empty
        (GOOD, [",".join(NAMES[:10]), ROW]),                          # 7 column_count
        (GOOD, [",".join(reordered), ",".join(ROW.split(",")[::-1])]),  # 8 accepted, reordered
        (GOOD, [HEADER.replace("Item_MRP", "Item_MPR"), ROW]),        # 9 header
        (GOOD, [HEADER, ROW.replace("Dairy", "NA"), ROW.replace("Dairy", "")]),  # 10 all_null_column
        (GOOD, [HEADER]),                                             # 11 all_null_column (header only)
        (GOOD, [HEADER, ROW, ROW + ",extra"]),                        # 12 malformed
        (GOOD, [HEADER + "\r", ROW + "\r", ""]),                      # 13 accepted, CRLF and blank line
        (GOOD, [HEADER, ROW, 'FD2,"unclosed']),                       # 14 malformed (open quote)
    ]
    manifest, lines = batch(spark, files)
    got = {r["file_id"]: r["reason"] for r in V.file_verdicts(manifest, lines, CONTRACT).collect()}
    expected = {0: None, 1: None, 2: "name", 3: "name", 4: "name", 5: "name", 6: "empty",
                7: "column_count", 8: None, 9: "header", 10: "all_null_column", 11: "all_null_column",
                12: "malformed", 13: None, 14: "malformed"}
    assert got == expected


def test_accepted_rows_align_by_header_name_and_quarantine_keeps_all_lines(spark):
    files = [(GOOD, [",".join(NAMES[::-1]), ",".join(ROW.split(",")[::-1]), ROW.replace("9.3", "NA")[::-1]]),
             ("bad.csv", ["x", "y"]), (GOOD, [])]
    manifest, lines = batch(spark, files)
    verdicts = V.file_verdicts(manifest, lines, CONTRACT)
    rows = V.accepted_rows(manifest, lines, verdicts, CONTRACT).orderBy("line_no").collect()
    assert rows[0]["Item_Identifier"] == "FD1" and rows[0]["Item_Weight"] == 9.3
    assert rows[0]["Outlet_Establishment_Year"] == 1999 and rows[0]["Outlet_Type"] == "Grocery Store"
    q = V.quarantine_rows(lines, verdicts, "run-1").collect()
    assert sorted((r["file_id"], r["line_no"]) for r in q if r["file_id"] == 1) == [(1, 1), (1, 2)]
    empty = [r for r in q if r["file_id"] == 2]
    assert len(empty) == 1 and empty[0]["line_no"] is None and empty[0]["reason"] == "empty"
