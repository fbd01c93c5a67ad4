"""Insert-only loads, dimension replacement and resumable replays."""

from __future__ import annotations

import contextlib
import io
import os

import duckdb
from pyspark.sql import functions as F

from salesforge import jobs
from salesforge.plans import backfill, loading
from salesforge.sources.store import Store

SCHEMA = "k string, v long"


def test_incremental_append_keeps_stored_rows_and_batch_repeats(spark):
    store = Store.scratch(spark)
    loading.load_incremental(store, "t", spark.createDataFrame([("a", 1), (None, 0)], SCHEMA), "k")
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 3), (None, 5)], SCHEMA)
    stored, audit = loading.load_incremental(store, "t", batch, "k")
    assert (audit.rows_in, audit.rows_existing, audit.rows_new) == (4, 2, 2)
    assert sorted(stored.collect(), key=str) == sorted(
        [("a", 1), (None, 0), ("b", 2), ("b", 3)], key=str
    )
    again, audit2 = loading.load_incremental(store, "t", batch, "k")
    assert audit2.rows_new == 0 and again.count() == 4


def test_replace_keeps_table_on_empty_input(spark):
    store = Store.scratch(spark)
    assert loading.load_replace(store, "dim", spark.createDataFrame([], SCHEMA)) is None
    loading.load_replace(store, "dim", spark.createDataFrame([("x", 1), ("x", 1)], SCHEMA))
    kept = loading.load_replace(store, "dim", spark.createDataFrame([], SCHEMA))
    assert kept.count() == 2


def test_star_schema_reload_changes_nothing(spark, sf0001):
    store = Store.scratch(spark)
    cleaned = {t: jobs.clean_sheet(spark, sf0001, t, jobs.now_utc()) for t in jobs.TABLE_SPECS}
    first = {r.table_name: r.rows_stored for r in loading.load_star_schema(store, cleaned).collect()}
    second = {r.table_name: r.rows_stored for r in loading.load_star_schema(store, cleaned).collect()}
    assert first == second and len(first) == 6


def _first_day_rows(source_dir: str) -> list[tuple]:
    """Brute force: rows whose UTC export day is the earliest day of their id."""
    path = os.path.join(source_dir, "fct_transactions.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"""
        WITH t AS (SELECT *, CAST(extracted_at AS DATE) AS d FROM read_parquet('{path}'))
        SELECT transaction_id, extracted_at FROM t
        WHERE d = (SELECT min(d) FROM t u WHERE u.transaction_id IS NOT DISTINCT FROM t.transaction_id)
        """
    ).fetchall()


def _key_rows(rows):
    return sorted((r[0], r[1].replace(tzinfo=None) if r[1].tzinfo else r[1]) for r in rows)


def test_daily_replay_matches_brute_force_and_resumes(spark, sf0001):
    clean = jobs.clean_sheet(spark, sf0001, "fct_transactions", jobs.now_utc())
    store = Store.scratch(spark)
    backfill.replay_daily_batches(store, clean, days_per_commit=40, stop_after_commits=3)
    partial = store.read("raw", "fct_transactions").count()
    final = backfill.replay_daily_batches(store, clean, days_per_commit=40)
    rows = final.select("transaction_id", "extracted_at").collect()
    assert 0 < partial < len(rows)
    assert _key_rows(rows) == _key_rows(_first_day_rows(sf0001))
    one_shot = backfill.replay_daily_batches(Store.scratch(spark), clean, days_per_commit=800)
    assert one_shot.count() == len(rows)


def test_earliest_batch_rows_keeps_all_rows_of_first_batch(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3), (None, 4), ("b", 5)], "k string, day long"
    )
    got = backfill.earliest_batch_rows(df, "k", ["day"]).collect()
    assert sorted(got, key=str) == sorted([("a", 1), ("a", 1), (None, 3), (None, 3), ("b", 5)], key=str)


def test_bucket_layout_is_kept_across_sessions_settings(spark):
    store = Store.scratch(spark)
    store.bucket_count = 5
    loading.load_incremental(store, "fct_transactions", spark.createDataFrame(
        [(f"t{i}", i) for i in range(40)], "transaction_id string, v long"), "transaction_id")
    reopened = Store(spark, store.root, bucket_count=11)
    assert reopened.buckets("raw", "fct_transactions") == 5
    batch = spark.createDataFrame([(f"t{i}", 0) for i in range(30, 60)], "transaction_id string, v long")
    stored, audit = loading.load_incremental(reopened, "fct_transactions", batch, "transaction_id")
    assert (audit.rows_existing, audit.rows_new, stored.count()) == (10, 20, 60)
    keys = loading.stored_keys(reopened, "fct_transactions", "transaction_id")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            loading.new_rows(batch, keys, "transaction_id").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    plan = out.getvalue()
    # The stored keys are read bucket by bucket; only the batch is shuffled.
    assert "Bucketed: true" in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_empty_first_batch_creates_an_empty_insert_only_table(spark):
    store = Store.scratch(spark)
    empty = spark.createDataFrame([], "transaction_id string, v long")
    stored, audit = loading.load_incremental(store, "fct_transactions", empty, "transaction_id")
    assert (stored.count(), audit.rows_in) == (0, 0)
    batch = spark.createDataFrame([("a", 1), (None, 2)], "transaction_id string, v long")
    stored, audit = loading.load_incremental(Store(spark, store.root), "fct_transactions", batch, "transaction_id")
    assert (stored.count(), audit.rows_existing) == (2, 0)
