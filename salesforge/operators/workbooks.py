"""Workbook-level views of the decoded exports: missing sheets, sheet
profiles, header maps and the cleaned transactions of every workbook."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.text import normalise_header_col
from salesforge.operators.cleaning import CLEANERS, clean_transaction_columns
from salesforge.schemas import EXPECTED_SHEETS, RAW_SCHEMAS, SHEET_TABLES
from salesforge.sources.workbooks import list_sheets, scan_workbooks

log = logging.getLogger(__name__)


def missing_sheets(files: DataFrame, expected: tuple[str, ...] = EXPECTED_SHEETS) -> DataFrame:
    """(path, sheet) for every expected sheet name (exact) that no sheet
    after the first carries.  Per file the names present are a small set,
    so the difference is an array operation, not a join."""
    present = list_sheets(files).groupBy("path").agg(
        F.collect_set(F.when(F.col("sheet_index") >= 2, F.col("sheet"))).alias("present")
    )
    wanted = F.array(*[F.lit(s) for s in expected])
    return present.select("path", F.explode(F.array_except(wanted, F.col("present"))).alias("sheet"))


def warn_missing_sheets(missing: DataFrame) -> None:
    """Log one warning per file with missing sheets."""
    listed = (
        missing.groupBy("path")
        .agg(F.sort_array(F.collect_list("sheet")).alias("sheets"))
        .orderBy("path")
        .toLocalIterator()
    )
    for row in listed:
        log.warning("workbook %s lacks expected sheets: %s", row["path"], ", ".join(row["sheets"]))


def sheet_profile(files: DataFrame) -> DataFrame:
    """Per sheet after the first: data rows (non-empty rows after the
    header) and the widest row's last column; empty sheets give 0 and 0."""
    sheets = list_sheets(files).where(F.col("sheet_index") >= 2)
    rows = scan_workbooks(files).groupBy("path", "sheet_index").agg(
        F.count_if(F.col("row_no") > 1).alias("data_rows"),
        F.max(F.size("cells")).alias("column_count"),
    )
    return sheets.join(rows, ["path", "sheet_index"], "left").select(
        "path",
        "sheet",
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(F.col("column_count"), F.lit(0)).cast("int").alias("column_count"),
    )


def header_map(scan: DataFrame) -> DataFrame:
    """Every present header cell (row 1) of every sheet after the first, with
    its normalised name and whether another header of the sheet normalises
    to the same name."""
    headers = scan.where(F.col("row_no") == 1).select(
        "path", "sheet", F.posexplode("cells").alias("pos", "raw_header")
    )
    named = headers.where(F.col("raw_header").isNotNull()).select(
        "path",
        "sheet",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        "raw_header",
        normalise_header_col(F.col("raw_header")).alias("normalised"),
    )
    same = Window.partitionBy("path", "sheet", "normalised")
    return named.withColumn("collision", F.count(F.lit(1)).over(same) > 1)


def sheet_records(scan: DataFrame, sheet: str) -> DataFrame:
    """The records of one kind of sheet in all decoded workbooks: ``_path``,
    ``_row_no`` and the sheet's declared columns (no extracted_at), typed.
    Headers are matched by normalised name in any order; a file lacking a
    column, or its whole header row, fails the job, naming file and sheet."""
    fields = [f for f in RAW_SCHEMAS[SHEET_TABLES[sheet]].fields if f.name != "extracted_at"]
    rows = scan.where((F.col("sheet") == sheet) & (F.col("sheet_index") >= 2))
    # The header row travels to every record of its sheet through a window
    # over the decoded rows, so each file is decoded once (a self-join would
    # decode it for each side).  A sheet's rows all come from one file.
    own = Window.partitionBy("path", "sheet_index")
    header = F.first(F.when(F.col("row_no") == 1, F.col("cells")), ignorenulls=True).over(own)
    headers = F.transform("_header", lambda h: normalise_header_col(h))
    wanted = F.array(*[F.lit(f.name) for f in fields])
    lacking = F.array_except(wanted, F.coalesce(F.col("_headers"), F.array().cast("array<string>")))
    # The header is checked on every row, the header row included, by a filter:
    # it holds for sheets without records and for columns nobody selects.
    failure = F.raise_error(
        F.concat(F.lit("workbook "), F.col("path"), F.lit(" lacks column "), F.array_join(lacking, ", "), F.lit(f" in sheet {sheet}"))
    )
    records = (
        rows.withColumn("_header", header)
        .withColumn("_headers", headers)
        .where(F.when(F.size(lacking) > 0, failure.cast("boolean")).otherwise(F.col("row_no") > 1))
    )

    def typed(field) -> F.Column:
        text = F.try_element_at(F.col("cells"), F.array_position(F.col("_headers"), F.lit(field.name)).cast("int"))
        kind = field.dataType.simpleString()
        if kind == "bigint":  # yes/no cells are decoded as true and false
            return F.when(text == "true", 1).when(text == "false", 0).otherwise(text.cast("double")).cast("bigint")
        if kind == "double":
            return text.cast("double")
        if kind == "timestamp_ntz":
            return F.to_date(text).cast("timestamp_ntz")
        return text

    return records.select(
        F.col("path").alias("_path"), F.col("row_no").cast("int").alias("_row_no"), *[typed(f).alias(f.name) for f in fields]
    )


def clean_records(scan: DataFrame, sheet: str, run_ts: datetime | None = None) -> DataFrame:
    """The records of one kind of sheet, cleaned like the exported table:
    path, row_no and the table's cleaned columns."""
    raw, table = sheet_records(scan, sheet), SHEET_TABLES[sheet]
    if table == "fct_transactions":
        clean = clean_transaction_columns(raw, run_ts)
    else:
        clean = CLEANERS[table](raw, run_ts, keep=("_path", "_row_no"))
    return clean.select(F.col("_path").alias("path"), F.col("_row_no").alias("row_no"), *[c for c in clean.columns if not c.startswith("_")])


def workbook_transactions(files: DataFrame, run_ts: datetime | None = None, scan: DataFrame | None = None) -> DataFrame:
    """The Transactions sheets of all workbooks as one cleaned table: path,
    row_no and the cleaned transaction columns (no extracted_at)."""
    return clean_records(scan if scan is not None else scan_workbooks(files), "Transactions", run_ts)
