"""Bringing the summary marts up to date after a load.

Totals by distributor and by product add up, so a mart needs only the sales
stored since its last update.  A small table, marts.summary_updates, records the
last export day that each version of a mart covers, and the version of the sales
table that it read.  The record is written before the mart, so a run that stops
between the two, a mart that another job has replaced, or sales that were
rewritten are noticed: that mart is then built anew from all sales.

The sales must have been loaded export day by export day.  Updates take the dimensions as they were at the last full build; after a change
of a dimension, build the marts in full.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.operators import marts
from salesforge.operators.staging import STAGING_MODELS
from salesforge.plans.backfill import last_loaded_day, midnight
from salesforge.plans.layers import MARTS
from salesforge.plans.loading import RAW
from salesforge.session import written_once
from salesforge.sources.store import Store

SUMMARIES = {"distributor_summary": "distributor_id", "product_summary": "product_id"}
UPDATES = "summary_updates"


def _covered_day(store: Store, mart: str) -> date | None:
    """The last export day in the stored mart; None if that isn't known."""
    latest, updates = store.version("marts", mart), store.read_or_none("marts", UPDATES)
    if latest is None or updates is None:
        return None
    sales = store.version(RAW, "fct_transactions")["number"]
    own = updates.where((F.col("mart") == mart) & (F.col("version") == latest["number"]) & (F.col("sales_version") == sales))
    return own.agg(F.max_by("last_export_day", "updated_at")).first()[0]


def _replace(store: Store, mart: str, rows: DataFrame, day: date) -> None:
    latest = store.version("marts", mart)
    sales = store.version(RAW, "fct_transactions")["number"]
    entry = [(mart, latest["number"] + 1 if latest else 1, sales, day, datetime.now(timezone.utc))]
    columns = "mart string, version long, sales_version long, last_export_day date, updated_at timestamp"
    store.append("marts", UPDATES, store.spark.createDataFrame(entry, columns))
    store.overwrite("marts", mart, rows)


def update_summaries(store: Store, run_ts: datetime | None = None) -> DataFrame:
    """Add the sales that were stored since the last update to both summary
    marts.  Returns a row for each mart row that they belong to: mart,
    record_key, and its transactions and kept revenue before and after.  A mart
    that is built anew reports no rows."""
    store.ensure_namespace("marts")
    day, changes = last_loaded_day(store, "fct_transactions"), []
    if day is None:
        raise LookupError(f"no export day has been loaded into {store.namespace(RAW)}.fct_transactions")
    for mart, key in SUMMARIES.items():
        covered = _covered_day(store, mart)
        if covered is not None and covered >= day:
            continue
        sales = store.read(RAW, "fct_transactions")
        if covered is not None:
            sales = sales.where(F.col("extracted_at") >= midnight(covered + timedelta(days=1)))
        inputs, model = MARTS[mart]
        tables = {i: sales if i == "stg_transactions" else store.read(RAW, STAGING_MODELS[i][0]) for i in inputs}
        new = model(run_ts, *[STAGING_MODELS[i][1](tables[i]) for i in inputs])
        if covered is None:
            _replace(store, mart, new, day)
            continue
        stored = store.read("marts", mart)
        merged = written_once(marts.add_sales(mart, stored, new, run_ts), "updated-mart")
        _replace(store, mart, merged.select(*stored.columns), day)
        changes.append(
            merged.where("_touched").select(
                F.lit(mart).alias("mart"),
                F.col(key).alias("record_key"),
                F.col("_lines_before").alias("transactions_before"),
                F.col("total_transactions").alias("transactions_after"),
                F.col("_revenue_before").alias("revenue_before_ngn"),
                F.col("total_revenue_ngn").alias("revenue_after_ngn"),
            )
        )
    columns = "mart string, record_key string, transactions_before bigint, transactions_after bigint, revenue_before_ngn decimal(28,2), revenue_after_ngn decimal(28,2)"
    result = store.spark.createDataFrame([], columns)
    for part in changes:
        result = result.union(part)
    return result
