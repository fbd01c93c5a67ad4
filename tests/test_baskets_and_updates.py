"""Baskets and assortment gaps recomputed row by row; withdrawn exports and
updated marts against loads and builds from scratch."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesforge import jobs
from salesforge.functions.dates import utc_date
from salesforge.plans import backfill, layers, mart_updates
from salesforge.sources.store import Store


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def bought(spark, source):
    return [r for r in jobs.staged_frame(spark, source, "stg_transactions").collect() if not r.is_returned]


@pytest.mark.parametrize("least", [1, 2])
def test_pairs_are_counted_by_basket(spark, source, bought, least):
    held = defaultdict(set)
    for r in bought:
        if None not in (r.distributor_id, r.product_id, r.transaction_date):
            held[r.distributor_id, r.transaction_date].add(r.product_id)
    single = Counter(p for products in held.values() for p in products)
    pairs = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    expected = {
        (a, b): (n, single[a], single[b], pytest.approx(n * len(held) / (single[a] * single[b]))) for (a, b), n in pairs.items() if n >= least
    }
    found = jobs.products_bought_together(spark, source, least).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)


def test_gaps_are_what_most_peers_buy(spark, source, bought):
    region = {r.distributor_id: r.region for r in jobs.staged_frame(spark, source, "stg_distributors").collect()}
    name = {r.product_id: r.product_name for r in jobs.staged_frame(spark, source, "stg_products").collect()}
    own = defaultdict(set)
    for r in bought:
        if r.distributor_id in region and r.product_id in name:
            own[r.distributor_id].add(r.product_id)
    expected = set()
    for d in filter(None, region):
        peers = Counter(p for other in region if other != d and region[other] == region[d] for p in own[other])
        gaps = sorted((-n, p) for p, n in peers.items() if p not in own[d])[:5]
        expected |= {(d, i, p, name[p], -n) for i, (n, p) in enumerate(gaps, 1)}
    found = jobs.assortment_gaps(spark, source).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_withdrawn_exports_were_never_loaded(spark, source):
    clean = jobs.clean_sheet(spark, source, "fct_transactions", jobs.now_utc())
    day = utc_date(F.col("extracted_at"))
    first, last = clean.agg(F.min(day), F.max(day)).first()
    begin, end = first + (last - first) / 4, first + (last - first) / 2
    loaded = last - timedelta(days=2)  # the last two days are still to come

    def rows(df):
        return sorted(map(str, df.drop("loaded_at").collect()))

    store, others = Store.scratch(spark), Store.scratch(spark)
    backfill.replay_daily_batches(store, clean.where(day <= loaded))
    backfill.replay_daily_batches(others, clean.where((day <= loaded) & ~day.between(begin, end)))
    assert rows(backfill.withdraw_days(store, clean, begin, end)) == rows(others.read("raw", "fct_transactions"))
    number = store.version("raw", "fct_transactions")["number"]
    backfill.withdraw_days(store, clean, begin, end)
    assert store.version("raw", "fct_transactions")["number"] == number
    later = clean.where(~day.between(begin, end))
    assert rows(backfill.replay_daily_batches(store, later)) == rows(backfill.replay_daily_batches(others, later))


def test_updated_marts_equal_marts_built_from_scratch(spark, source):
    ts, store = jobs.now_utc(), Store.scratch(spark)
    clean = jobs.clean_sheet(spark, source, "fct_transactions", ts)
    day = utc_date(F.col("extracted_at"))
    first, last = clean.agg(F.min(day), F.max(day)).first()
    middle = first + (last - first) * 3 / 4
    jobs._load_raw(spark, source, ["dim_products", "dim_distributors"], ts, store)

    def marts(built=None):
        read = built or {m: store.read("marts", m) for m in mart_updates.SUMMARIES}
        return {m: {tuple(r) for r in df.drop("_modelled_at").collect()} for m, df in read.items()}

    backfill.replay_daily_batches(store, clean.where(day <= middle))
    assert mart_updates.update_summaries(store, ts).isEmpty()
    before = marts()
    backfill.replay_daily_batches(store, clean)
    changes = {(r.mart, r.record_key): tuple(r[2:]) for r in mart_updates.update_summaries(store, ts).collect()}
    after = marts()
    assert mart_updates.update_summaries(store, ts).isEmpty()

    new = store.read("raw", "fct_transactions").where(day > middle).collect()
    touched = {("distributor_summary", r.distributor_id) for r in new} | {("product_summary", r.product_id) for r in new}
    assert set(changes) == touched and touched

    def totals(state):
        return {("distributor_summary", r[0]): (r[4], r[7]) for r in state["distributor_summary"]} | {
            ("product_summary", r[0]): (r[3], r[4]) for r in state["product_summary"]
        }

    old, now = totals(before), totals(after)
    for key, (lines, lines_after, revenue, revenue_after) in changes.items():
        assert (lines, revenue) == old.get(key, (None, None)) and (lines_after, revenue_after) == now[key]
    assert {k: v for k, v in now.items() if k not in touched} == {k: v for k, v in old.items() if k not in touched}
    staging = layers.build_staging(store, ("stg_transactions", "stg_distributors", "stg_products"))
    assert marts(layers.build_marts(store, staging, ts, tuple(mart_updates.SUMMARIES))) == after

    # Sales that were taken out leave the marts, which are then built anew.
    backfill.withdraw_days(store, clean, first, date(middle.year, middle.month, middle.day))
    assert mart_updates.update_summaries(store, ts).isEmpty()
    assert sum(r[3] for r in marts()["product_summary"]) < sum(r[3] for r in after["product_summary"])
