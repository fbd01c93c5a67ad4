"""Streaming loads and aggregates over the transactions export.

Exports land as Parquet files in a folder; the file source reads them in
modification-time order, so the stream follows export order.  Every query
keeps its progress in a checkpoint under the shared folder, so a restarted
query resumes where it stopped:

* first arrivals: each micro-batch keeps the earliest row per id and
  appends the ids the sink does not hold yet (``foreachBatch`` with an
  anti-join against the sink), so a replayed batch appends nothing twice;
* region-month revenue and quality counters: unwatermarked aggregations in
  the state store, so late rows of any age update their group;
* daily revenue: an event-time watermark finalises each day and drops rows
  later than it.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesforge.functions.dates import month_start
from salesforge.operators.cleaning import clean_transactions, is_unexpected_status
from salesforge.operators.staging import stg_transactions
from salesforge.plans.backfill import earliest_batch_rows
from salesforge.plans.loading import RAW, new_rows, stored_keys
from salesforge.schemas import RAW_SCHEMAS
from salesforge.session import unique_dir
from salesforge.sources.store import Store

log = logging.getLogger(__name__)


def read_exports(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 64) -> DataFrame:
    """The export folder as a stream of raw transaction rows, oldest file
    first; None reads all waiting files in one micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS["fct_transactions"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _checkpoint(spark: SparkSession, checkpoint: str | None, name: str) -> str:
    return checkpoint or unique_dir(spark, f"stream-{name}")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def load_first_arrivals(
    store: Store,
    stream: DataFrame,
    table: str = "fct_transactions_stream",
    checkpoint: str | None = None,
    run_ts: datetime | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the first arrival of each transaction id in the append-only
    raw.``table``: per micro-batch the earliest row per id (copies equal in
    id and export time are identical, one is kept), minus ids the sink holds."""
    store.ensure_namespace(RAW)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean = clean_transactions(batch, run_ts).drop("loaded_at")
        first = earliest_batch_rows(clean, "transaction_id", ["extracted_at"]).dropDuplicates(
            ["transaction_id"]
        )
        store.append(RAW, table, new_rows(first, stored_keys(store, table, "transaction_id"), "transaction_id"))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", _checkpoint(store.spark, checkpoint, "first-arrivals"))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def _publish_complete(store: Store, layer: str, table: str, aggregate: DataFrame, checkpoint: str, wait: bool) -> StreamingQuery:
    """Run a complete-mode aggregate, replacing the published table with the
    state after every micro-batch."""
    store.ensure_namespace(layer)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(layer, table, batch)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def region_month_revenue(stream: DataFrame, distributors: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Streaming aggregate: kept revenue and joined lines per distributor
    region and sale month.  No watermark: a late row of any age updates its
    month.  ``distributors`` is the static staged dimension."""
    staged = stg_transactions(clean_transactions(stream, run_ts))
    kept = staged.where(~F.col("is_returned") & F.col("transaction_date").isNotNull())
    joined = kept.join(distributors.select("distributor_id", "region"), "distributor_id")
    return joined.groupBy("region", month_start(F.col("transaction_date")).alias("month_start")).agg(
        F.sum("revenue_ngn").cast("decimal(28,2)").alias("revenue_ngn"),
        F.count(F.lit(1)).alias("transactions"),
    )


def quality_counters(stream: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Streaming aggregate: one row of running data-quality counters."""
    clean = clean_transactions(stream, run_ts)
    return clean.agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if(F.col("distributor_id").isNull()).alias("missing_distributor_rows"),
        F.count_if(F.col("is_returned")).alias("returned_rows"),
        F.count_if(is_unexpected_status(F.col("transaction_status"))).alias("unexpected_status_rows"),
        F.max("extracted_at").alias("max_extracted_at"),
    )


def daily_category_revenue(
    stream: DataFrame, products: DataFrame, lateness: str = "3 days", run_ts: datetime | None = None
) -> DataFrame:
    """Streaming aggregate: kept revenue per category and sale day.  The
    watermark trails the latest sale day seen by ``lateness``; a day is
    emitted once the watermark passes it and rows later than that are dropped."""
    staged = stg_transactions(clean_transactions(stream, run_ts))
    kept = staged.where(~F.col("is_returned") & F.col("transaction_date").isNotNull()).withColumn(
        "sale_ts", F.col("transaction_date").cast("timestamp")
    )
    timed = kept.withWatermark("sale_ts", lateness)
    joined = timed.join(products.select("product_id", "category"), "product_id")
    daily = joined.groupBy(F.window("sale_ts", "1 day").alias("day"), "category").agg(
        F.sum("revenue_ngn").cast("decimal(28,2)").alias("revenue_ngn"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return daily.select(
        "category",
        F.to_date(F.col("day.start")).alias("sale_date"),
        "revenue_ngn",
        "transactions",
    )


def publish_region_month_revenue(store, stream, distributors, checkpoint=None, run_ts=None, wait=True):
    """Keep marts.stream_region_month_revenue up to date from the stream."""
    agg = region_month_revenue(stream, distributors, run_ts)
    ckpt = _checkpoint(store.spark, checkpoint, "region-month")
    return _publish_complete(store, "marts", "stream_region_month_revenue", agg, ckpt, wait)


def publish_quality_counters(store, stream, checkpoint=None, run_ts=None, wait=True):
    """Keep marts.stream_quality_counters up to date from the stream."""
    agg = quality_counters(stream, run_ts)
    ckpt = _checkpoint(store.spark, checkpoint, "quality-counters")
    return _publish_complete(store, "marts", "stream_quality_counters", agg, ckpt, wait)


def publish_daily_category_revenue(store, stream, products, lateness="3 days", checkpoint=None, run_ts=None, wait=True):
    """Append finalised days to marts.stream_daily_category_revenue (a
    Parquet file sink: exactly once across restarts)."""
    store.ensure_namespace("marts")
    daily = daily_category_revenue(stream, products, lateness, run_ts)
    query = (
        daily.writeStream.outputMode("append")
        .format("parquet")
        .option("path", store.path("marts", "stream_daily_category_revenue"))
        .option("checkpointLocation", _checkpoint(store.spark, checkpoint, "daily-category"))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)
