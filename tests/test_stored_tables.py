"""Table versions, resizing and building single models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesforge import jobs
from salesforge.plans import backfill, layers, loading
from salesforge.sources.store import Store


def _rows(df):
    return sorted(map(str, df.collect()))


def test_resizing_keeps_every_row_and_later_loads_know_them(spark, sf0001):
    clean = jobs.clean_sheet(spark, sf0001, "fct_transactions", jobs.now_utc())
    store = Store.scratch(spark)
    before = backfill.replay_daily_batches(store, clean, days_per_commit=100)
    rows, files = _rows(before), len(before.inputFiles())
    after = store.resize("raw", "fct_transactions", file_bytes=200_000)
    assert _rows(after) == rows == _rows(before)  # who had the old table open still reads it
    assert len(after.inputFiles()) == store.buckets("raw", "fct_transactions") < files
    _, audit = loading.load_incremental(Store(spark, store.root), "fct_transactions", clean, "transaction_id")
    assert audit.rows_new == 0
    assert _rows(store.resize("raw", "fct_transactions")) == rows


def test_a_stopped_rewrite_leaves_the_old_table(spark, monkeypatch):
    store = Store.scratch(spark)
    store.overwrite("marts", "made_up", spark.range(5))
    monkeypatch.setattr(Store, "_publish", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError, match="stopped"):
        store.resize("marts", "made_up")
    assert Store(spark, store.root).read("marts", "made_up").count() == 5


def test_a_resized_table_without_key_takes_more_rows(spark):
    store = Store.scratch(spark)
    store.append("marts", "made_up", spark.range(5))
    store.resize("marts", "made_up")
    assert store.append("marts", "made_up", spark.range(3)).count() == 8


def test_old_versions_are_removed_but_for_the_last(spark):
    store = Store.scratch(spark)
    for n in range(5):
        store.overwrite("marts", "made_up", spark.range(n))
    assert len(os.listdir(store.path("marts", "made_up"))) == 2 and store.read("marts", "made_up").count() == 4


def test_reading_leaves_a_current_catalog_entry_alone(spark, monkeypatch):
    store = Store.scratch(spark)
    store.overwrite("marts", "made_up", spark.range(5))
    monkeypatch.setattr(Store, "_declare", lambda *a: pytest.fail("declared again"))
    assert store.read("marts", "made_up").count() == 5


def test_one_model_is_built_and_others_stay(spark, sf0001):
    store, ts = Store.scratch(spark), jobs.now_utc()
    jobs._load_raw(spark, sf0001, jobs.TABLE_SPECS, ts, store)
    with pytest.raises(LookupError, match="made_up"):
        layers.build_model(store, "made_up")
    layers.build_staging(store)
    versions = {(layer, t): store.version(layer, t) for layer, t in [("raw", t) for t in jobs.TABLE_SPECS] + [("staging", "stg_products"), ("staging", "stg_date_table")]}
    built = layers.build_model(store, "sales_performance", ts)
    assert {k: store.version(*k) for k in versions} == versions
    assert store.version("staging", "stg_transactions")["number"] == 2
    assert _rows(built) == _rows(layers.build_model(store, "sales_performance", ts)) == _rows(jobs.sales_performance(spark, sf0001, ts))
    assert layers.build_model(store, "top_products").count() == 5
    with pytest.raises(LookupError, match="raw.fct_transactions"):
        layers.build_model(Store.scratch(spark), "top_products")


def test_built_model_counts_the_first_version_of_a_sale(spark, sf0001):
    first = backfill.replay_daily_batches(Store.scratch(spark), jobs.clean_sheet(spark, sf0001, "fct_transactions", jobs.now_utc()))
    kept = first.where(~F.col("is_returned") & F.col("salesperson_id").isNotNull())
    expected = {(r[0], r[1], r[2]): r[3] for r in kept.groupBy("salesperson_id", F.year("transaction_date"), F.month("transaction_date")).count().collect()}
    for r in jobs.build_one_model(spark, sf0001).collect():
        assert (r.total_transactions or 0) == expected.get((r.salesperson_id, r.year, r.month), 0)
