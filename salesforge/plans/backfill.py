"""Resumable insert-only backfills.

Both backfills load ordered batches (export days, or workbook files by
modification time) into an insert-only table where a row lands only if its
id appeared in no earlier batch.  Commits group several consecutive batches
into one Spark job: inside a commit the earliest batch of each id wins (a
grouped minimum, then a join back, so a hot id is reduced map-side) and
ids already stored are removed by an anti-join.  That is exactly the result
of loading the batches one by one.

Progress is a small log table next to the target.  A restart reads the log
and continues after the last committed batch; if a stop fell between the
data write and the log write, the replayed commit finds its ids stored and
appends nothing, so no row lands twice.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions.dates import utc_date
from salesforge.plans.loading import RAW, new_rows, stored_keys
from salesforge.sources.store import Store

log = logging.getLogger(__name__)


def earliest_batch_rows(rows: DataFrame, key: str, order: list[str], latest: bool = False) -> DataFrame:
    """Rows whose batch (the ``order`` columns) is the earliest batch holding
    their key, or the ``latest``; NULL keys form one group.  Every row of that
    batch stays."""
    first = rows.groupBy(key).agg((F.max if latest else F.min)(F.struct(*order)).alias("_first"))
    first = first.select(F.col(key).alias("_k"), *[F.col(f"_first.{c}").alias(f"_first_{c}") for c in order])
    cond = rows[key].eqNullSafe(first["_k"])
    for c in order:
        cond = cond & (rows[c] == first[f"_first_{c}"])
    return rows.join(first, cond, "left_semi")


def _log_table(target: str) -> str:
    return f"{target}__load_log"


def last_loaded_day(store: Store, table: str) -> date | None:
    """The last export day that a replay has loaded into raw.``table``."""
    logged = store.read_or_none(RAW, _log_table(table))
    return logged.agg(F.max("last_export_day")).first()[0] if logged is not None else None


def midnight(day: date) -> Column:
    """The start of a UTC day.  Comparing the stored timestamp with it, not a
    day derived from each row, lets the filter reach the Parquet scan."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


def replay_daily_batches(
    store: Store,
    clean: DataFrame,
    table: str = "fct_transactions",
    key: str = "transaction_id",
    days_per_commit: int = 92,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Load ``clean`` as daily batches by UTC export day into raw.``table``,
    resuming after the last logged day.  ``stop_after_commits`` stops early
    (as a failure would) to exercise restarts.  Returns the stored table."""
    store.ensure_namespace(RAW)
    log_name = _log_table(table)
    day = utc_date(F.col("extracted_at"))
    last_day = last_loaded_day(store, table)
    pending = clean.withColumn("_export_day", day)
    if last_day is not None:
        pending = pending.where(F.col("extracted_at") >= midnight(last_day + timedelta(days=1)))
    span = pending.agg(F.min("_export_day"), F.max("_export_day")).first()
    lo, hi = span[0], span[1]
    commits = 0
    while lo is not None and lo <= hi:
        upto = lo + timedelta(days=days_per_commit - 1)
        exported = F.col("extracted_at")
        window = pending.where((exported >= midnight(lo)) & (exported < midnight(upto + timedelta(days=1))))
        landing = earliest_batch_rows(window, key, ["_export_day"])
        landing = new_rows(landing, stored_keys(store, table, key), key).drop("_export_day")
        store.append(RAW, table, landing)
        entry = store.spark.createDataFrame(
            [(table, min(upto, hi), datetime.now(timezone.utc))],
            "table_name string, last_export_day date, committed_at timestamp",
        )
        store.append(RAW, log_name, entry)
        log.info("raw.%s: export days %s..%s committed", table, lo, min(upto, hi))
        commits += 1
        lo = upto + timedelta(days=1)
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
    if store.exists(RAW, table):
        return store.read(RAW, table)
    return store.spark.createDataFrame([], clean.schema)


def withdraw_days(
    store: Store, clean: DataFrame, first_day: date, last_day: date, table: str = "fct_transactions", key: str = "transaction_id"
) -> DataFrame:
    """Take the export days from ``first_day`` to ``last_day`` out of raw.``table``,
    as if :func:`replay_daily_batches` had never met them; returns the table.

    An id first exported on one of them comes back with its rows of the next
    export day that has it, out of ``clean``; days not loaded yet are left to
    later loads.  The new table replaces the old one in one step.  Withdrawing
    the same days again writes nothing."""
    stored, exported = store.read(RAW, table), F.col("extracted_at")
    withdrawn = (exported >= midnight(first_day)) & (exported < midnight(last_day + timedelta(days=1)))
    gone = stored.where(withdrawn).select(F.col(key).alias("_gone")).distinct()
    if gone.isEmpty():
        return stored
    loaded = last_loaded_day(store, table)
    later = clean.where((exported >= midnight(last_day + timedelta(days=1))) & (exported < midnight(loaded + timedelta(days=1))))
    later = later.withColumn("_export_day", utc_date(exported)).join(gone, F.col(key).eqNullSafe(F.col("_gone")), "left_semi")
    refill = earliest_batch_rows(later, key, ["_export_day"]).drop("_export_day")
    return store.overwrite(RAW, table, stored.where(~withdrawn | exported.isNull()).unionByName(refill))


def backfill_workbooks(
    store: Store,
    files: DataFrame,
    records_of,
    table: str = "workbook_transactions",
    key: str = "transaction_id",
    files_per_commit: int = 16,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Load workbook files oldest first (modificationTime, then path) into
    raw.``table``; ``records_of(files)`` turns a file listing into records
    with a ``path`` column.  Files already in the log are skipped."""
    store.ensure_namespace(RAW)
    log_name = _log_table(table)
    listing = files.select("path", "modificationTime")
    logged = store.read_or_none(RAW, log_name)
    if logged is not None:
        listing = listing.join(logged.select("path"), "path", "left_anti")
    commits = 0
    while True:
        chosen = listing.orderBy("modificationTime", "path").limit(files_per_commit).collect()
        if not chosen:
            break
        paths = [r["path"] for r in chosen]
        group = files.where(F.col("path").isin(paths))
        order = group.select("path", F.col("modificationTime").alias("_mtime"))
        records = records_of(group).join(order, "path")
        landing = earliest_batch_rows(records, key, ["_mtime", "path"])
        landing = new_rows(landing, stored_keys(store, table, key), key).drop("_mtime")
        store.append(RAW, table, landing)
        entry = store.spark.createDataFrame(
            [(r["path"], r["modificationTime"], datetime.now(timezone.utc)) for r in chosen],
            "path string, modificationTime timestamp_ntz, committed_at timestamp",
        )
        store.append(RAW, log_name, entry)
        listing = listing.where(~F.col("path").isin(paths))
        log.info("raw.%s: %d workbook files committed", table, len(paths))
        commits += 1
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
    return store.read(RAW, table)
