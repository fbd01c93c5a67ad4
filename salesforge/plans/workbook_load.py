"""From a folder of exported workbooks to the star schema and checked reports.

All files are decoded once; the six raw tables are made from the decoded rows.
Workbooks overlap, so a key may come in several files: a dimension keeps the
records of the newest file that has it, a fact those of the oldest, as if the
files had been loaded one by one.  Every stored record names its file and row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.operators import cleaning, workbooks
from salesforge.plans.backfill import earliest_batch_rows
from salesforge.plans.layers import build_models, build_staging
from salesforge.plans.loading import RAW, load_incremental
from salesforge.plans.refresh import run_checks
from salesforge.schemas import SHEET_TABLES, STAR_SCHEMA
from salesforge.session import written_once
from salesforge.sources.store import Store
from salesforge.sources.workbooks import scan_workbooks

SHEET_OF = {table: sheet for sheet, table in SHEET_TABLES.items()}


def load_workbooks(store: Store, files: DataFrame, run_ts: datetime | None = None) -> dict[str, DataFrame]:
    """Load all six sheets of every workbook in ``files`` (path,
    modificationTime, content) into the raw layer.  Returns the stored tables:
    their cleaned columns, source_path and source_row.

    Files with missing sheets, missing distributors and unexpected statuses are
    logged.  A sheet lacking a column fails the load before any table changes.
    A dimension without any record keeps its stored rows, if it has some."""
    ts = run_ts if run_ts is not None else datetime.now(timezone.utc)
    store.ensure_namespace(RAW)
    workbooks.warn_missing_sheets(workbooks.missing_sheets(files))
    scan = written_once(scan_workbooks(files), "decoded-workbooks")
    age = files.select("path", F.col("modificationTime").alias("_mtime"))
    batches = {}
    for spec in STAR_SCHEMA:
        records = workbooks.clean_records(scan, SHEET_OF[spec.name], ts).join(age, "path")
        chosen = earliest_batch_rows(records, spec.key, ["_mtime", "path"], latest=spec.mode == "replace").drop("_mtime")
        batches[spec.name] = written_once(chosen.withColumnsRenamed({"path": "source_path", "row_no": "source_row"}), spec.name)
    cleaning.warn_transactions(batches["fct_transactions"])
    stored = {}
    for spec in STAR_SCHEMA:
        batch = batches[spec.name]
        if spec.mode != "replace":
            stored[spec.name], _ = load_incremental(store, spec.name, batch, spec.key)
        elif store.exists(RAW, spec.name) and batch.isEmpty():
            stored[spec.name] = store.read(RAW, spec.name)
        else:
            stored[spec.name] = store.overwrite(RAW, spec.name, batch)
    return stored


def record_sources(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per record of the loaded tables: table_name, path, row_no (its
    file and spreadsheet row) and record_key, its key as text."""
    parts = [
        stored[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            F.col("source_path").alias("path"),
            F.col("source_row").alias("row_no"),
            F.col(spec.key).cast("string").alias("record_key"),
        )
        for spec in STAR_SCHEMA
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows


def refresh_from_workbooks(store: Store, files: DataFrame, run_ts: datetime | None = None, fail_on_error: bool = True) -> DataFrame:
    """The full run: load the workbooks, rebuild every model and return the
    report of the declared checks.  If one fails, the run raises
    ``DataQualityError`` with that report after everything is published.
    Running again on the same files adds no fact rows."""
    ts = run_ts if run_ts is not None else datetime.now(timezone.utc)
    load_workbooks(store, files, ts)
    build_models(store, build_staging(store), ts)
    return run_checks(store, fail_on_error)
