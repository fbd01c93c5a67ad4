"""Approximate answers and the forecast against brute-force versions at sf0.01."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salesforge import jobs
from salesforge.operators import approximate, forecast


def _staged(spark, sf, model):
    return jobs.staged_frame(spark, sf, model)


def test_distinct_products_within_five_percent(spark, sf001):
    x = _staged(spark, sf001, "stg_transactions")
    est = {r.distributor_id: r for r in approximate.approx_distinct_products(x).collect()}
    exact = x.where("distributor_id IS NOT NULL").groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("product_id").alias("n")
    )
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        assert est[r.distributor_id].lines == r.lines
        assert abs(est[r.distributor_id].distinct_products_est - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_error(spark, sf001):
    x, p = _staged(spark, sf001, "stg_transactions"), _staged(spark, sf001, "stg_products")
    got = {r.category: r for r in approximate.approx_revenue_quantiles(x, p).collect()}
    kept = x.where("NOT is_returned AND revenue_ngn IS NOT NULL").join(p.select("product_id", "category"), "product_id")
    values = {}
    for r in kept.select("category", F.col("revenue_ngn").cast("double").alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for cat, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[cat].lines == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            ranks = [i + 1 for i, w in enumerate(vs) if w == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_products_within_bounds(spark, sf001):
    x, p = _staged(spark, sf001, "stg_transactions"), _staged(spark, sf001, "stg_products")
    got = approximate.approx_top_products(x, p).collect()
    exact = {r.product_id: float(r.total_revenue_ngn) for r in
             jobs.reports.top_products(k=10**6).run(spark, transactions=x, products=p).collect()
             if r.total_revenue_ngn is not None}
    kth = sorted(exact.values(), reverse=True)[4]
    assert len(got) == 5 and len({r.product_id for r in got}) == 5
    for r in got:
        assert exact[r.product_id] >= 0.99 * kth
        assert abs(r.est_revenue_ngn - exact[r.product_id]) <= 0.01 * exact[r.product_id]


def test_forecast_matches_least_squares(spark, sf001):
    x, p = _staged(spark, sf001, "stg_transactions"), _staged(spark, sf001, "stg_products")
    history = forecast.monthly_category_revenue(x, p).collect()
    got = forecast.category_revenue_forecast(x, p, horizon=2).collect()
    by_cat = {}
    for r in history:
        by_cat.setdefault(r.category, []).append((r.month_start.year * 12 + r.month_start.month - 1, r.revenue_ngn))
    for r in got:
        pts = sorted(by_cat[r.category])
        slope, intercept = np.polyfit([a for a, _ in pts], [b for _, b in pts], 1)
        xi = r.forecast_month.year * 12 + r.forecast_month.month - 1
        assert np.isclose(r.forecast_revenue_ngn, intercept + slope * xi, rtol=1e-6)
    assert len(got) == 2 * len(by_cat)
