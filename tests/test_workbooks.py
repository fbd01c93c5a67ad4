"""Workbook decoding on executors, over workbooks built here from made-up cells."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from salesforge.operators import workbooks as wb
from salesforge.sources.workbooks import WorkbookDecodeError, list_sheets, scan_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _sheet(rows: list[str]) -> str:
    return f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(rows)}</sheetData></worksheet>'


def _xlsx(sheets: dict[str, str], shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="worksheet"/>' for i in range(1, len(sheets) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for i, body in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", body)
    return buf.getvalue()


HEADER = [
    "Transaction ID", "Transaction Date", "Product ID", "Distributor ID", "Salesperson ID", "Quantity",
    " Unit Price NGN", "Discount Pct", "Discount Amount NGN", "REVENUE NGN", "COGS NGN", "Gross Profit NGN",
    "Payment Method", "Delivery Status", "Transaction Status", "Notes",
]


def _inline(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _files(spark):
    cols = [chr(65 + i) for i in range(16)]
    header = "<row r=\"1\">" + "".join(_inline(f"{c}1", h) for c, h in zip(cols, HEADER)) + "</row>"
    # Made-up sale line: shared-string id, a date cell, a sparse gap (no distributor), a boolean note.
    line = (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" s="1"><v>45455</v></c>'
        + _inline("C3", "P-1")
        + _inline("E3", "S-1")
        + '<c r="F3"><v>3</v></c><c r="G3"><v>12.5</v></c><c r="H3"><v>1</v></c>'
        '<c r="I3"><v>0</v></c><c r="J3"><v>0</v></c><c r="K3"><v>10</v></c><c r="L3"><v>0</v></c>'
        + _inline("M3", "Cash")
        + _inline("N3", "Delivered")
        + _inline("O3", " rETURNED\t")
        + '<c r="P3" t="b"><v>1</v></c></row>'
    )
    book_a = _xlsx(
        {"Cover": _sheet([_inline("A1", "made-up cover")]), "Transactions": _sheet([header, line]), "Products": _sheet([]),
         "Extra": _sheet(['<row r="2"><c r="C2" s="2"><v>45000</v></c></row>'])},
        ["TX-1"],
    )
    book_b = _xlsx({"Transactions": _sheet([header]), "Products": _sheet([header])}, [])
    rows = [("file:/made-up/a.xlsx", datetime(2024, 1, 2), len(book_a), book_a),
            ("file:/made-up/b.xlsx", datetime(2024, 1, 1), len(book_b), book_b)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, length long, content binary")


def test_scan_cells_types_and_sparse_rows(spark):
    rows = {(r.path, r.sheet, r.row_no): r for r in scan_workbooks(_files(spark)).collect()}
    line = rows[("file:/made-up/a.xlsx", "Transactions", 3)]
    assert line.sheet_index == 2
    assert line.cells[:6] == ["TX-1", "2024-06-12", "P-1", None, "S-1", "3"]
    assert line.cells[15] == "true"
    assert rows[("file:/made-up/a.xlsx", "Extra", 2)].cells == [None, None, "2023-03-15"]
    assert not any(k[1] == "Cover" for k in rows)
    assert ("file:/made-up/b.xlsx", "Transactions", 1) not in rows  # first sheet of b is skipped


def test_missing_sheets_and_profile(spark):
    files = _files(spark)
    missing = {(r.path, r.sheet) for r in wb.missing_sheets(files).collect()}
    assert ("file:/made-up/a.xlsx", "Distributors") in missing
    assert ("file:/made-up/b.xlsx", "Transactions") in missing  # only present as the skipped first sheet
    assert ("file:/made-up/a.xlsx", "Products") not in missing
    profile = {(r.path, r.sheet): (r.data_rows, r.column_count) for r in wb.sheet_profile(files).collect()}
    assert profile[("file:/made-up/a.xlsx", "Transactions")] == (1, 16)
    assert profile[("file:/made-up/a.xlsx", "Products")] == (0, 0)
    assert len(list_sheets(files).collect()) == 6


def test_workbook_transactions_cleans_records(spark):
    r = wb.workbook_transactions(_files(spark)).where("path = 'file:/made-up/a.xlsx'").first()
    assert (r.row_no, r.transaction_id, str(r.transaction_date), r.quantity) == (3, "TX-1", "2024-06-12", 3)
    assert (r.transaction_status, r.is_returned, r.has_missing_distributor) == ("Returned", True, True)
    assert (r.discount_amount_ngn, r.revenue_ngn, r.gross_profit_ngn) == (0.38, 37.12, 27.12)


def test_missing_required_column_names_the_file(spark):
    files = _files(spark)
    short = _xlsx({"Cover": _sheet([]), "Transactions": _sheet(['<row r="1">' + _inline("A1", "Transaction ID") + "</row>",
                                                                 '<row r="2">' + _inline("A2", "x") + "</row>"])}, [])
    bad = spark.createDataFrame([("file:/made-up/short.xlsx", datetime(2024, 1, 3), len(short), short)], files.schema)
    with pytest.raises(Exception, match="short.xlsx"):
        wb.workbook_transactions(bad).collect()


def test_undecodable_file_fails_naming_it(spark):
    files = _files(spark)
    bad = spark.createDataFrame([("file:/made-up/broken.xlsx", datetime(2024, 1, 3), 3, b"not a zip")], files.schema)
    with pytest.raises(Exception, match="broken.xlsx"):
        scan_workbooks(bad).collect()
    assert issubclass(WorkbookDecodeError, ValueError)


def _tx_book(ids: list[str | None]) -> bytes:
    cols = [chr(65 + i) for i in range(16)]
    header = '<row r="1">' + "".join(_inline(f"{c}1", h) for c, h in zip(cols, HEADER)) + "</row>"
    rows = [header]
    for n, tid in enumerate(ids, start=2):
        cells = "" if tid is None else _inline(f"A{n}", tid)
        rows.append(f'<row r="{n}">{cells}<c r="F{n}"><v>{n}</v></c></row>')
    return _xlsx({"Cover": _sheet([]), "Transactions": _sheet(rows)}, [])


def test_backfill_keeps_ids_of_the_oldest_file_and_resumes(spark):
    from salesforge.operators.workbooks import workbook_transactions
    from salesforge.plans.backfill import backfill_workbooks
    from salesforge.sources.store import Store

    # Made-up files: "old" is older than "new" although its path sorts later.
    books = [
        ("file:/made-up/z-old.xlsx", datetime(2024, 1, 1), ["A", "B", "B", None]),
        ("file:/made-up/a-new.xlsx", datetime(2024, 2, 1), ["B", "C", None, "C"]),
        ("file:/made-up/m-same-time.xlsx", datetime(2024, 2, 1), ["C", "D"]),
    ]
    files = spark.createDataFrame(
        [(p, t, 0, _tx_book(ids)) for p, t, ids in books],
        "path string, modificationTime timestamp_ntz, length long, content binary",
    )
    store = Store.scratch(spark)
    backfill_workbooks(store, files, workbook_transactions, files_per_commit=1, stop_after_commits=1)
    final = backfill_workbooks(store, files, workbook_transactions, files_per_commit=1)
    got = sorted(((r.path.rsplit("/", 1)[1], r.transaction_id) for r in final.collect()), key=str)
    assert got == sorted(
        [("z-old.xlsx", "A"), ("z-old.xlsx", "B"), ("z-old.xlsx", "B"), ("z-old.xlsx", None),
         ("a-new.xlsx", "C"), ("a-new.xlsx", "C"), ("m-same-time.xlsx", "D")],
        key=str,
    )


def test_headers_that_normalise_alike_collide(spark):
    names = ["Unit Price", " unit_price ", "Région!", None, "Notes"]  # made-up headers
    scan = spark.createDataFrame([("a", "S", 2, 1, names), ("b", "S", 2, 1, ["Unit Price"])], "path string, sheet string, sheet_index int, row_no int, cells array<string>")
    found = {(r.path, r.column_no): (r.normalised, r.collision) for r in wb.header_map(scan).collect()}
    assert found == {
        ("a", 1): ("unit_price", True), ("a", 2): ("unit_price", True), ("a", 3): ("rgion", False), ("a", 5): ("notes", False), ("b", 1): ("unit_price", False)
    }
