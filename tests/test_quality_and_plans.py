"""Checks catch injected faults; report plans prune, push filters and stay in the JVM."""

from __future__ import annotations

import contextlib
import io
from datetime import date
from decimal import Decimal

from salesforge import jobs
from salesforge.operators import quality


def _models(spark, bad: bool):
    tx = spark.createDataFrame(
        [("t1", "P1", "S1", Decimal("1.00"), "Completed"),
         ("t1" if bad else "t2", "P9" if bad else "P1", None if bad else "S1", Decimal("2.00"), "On-Hold" if bad else None)],
        "transaction_id string, product_id string, salesperson_id string, revenue_ngn decimal(18,2), transaction_status string",
    )
    products = spark.createDataFrame([("P1", "c", True)], "product_id string, category string, is_active boolean")
    reps = spark.createDataFrame([("S1",)], "salesperson_id string")
    targets = spark.createDataFrame([("r1", "S1", Decimal("1.00"))], "record_id string, salesperson_id string, achievement_pct decimal(8,2)")
    return {"stg_transactions": tx, "stg_products": products, "stg_salespersons": reps, "stg_monthly_targets": targets}


def test_each_check_kind_catches_an_injected_violation(spark):
    for bad in (False, True):
        m = _models(spark, bad)
        unique = quality.repeated_values(m["stg_transactions"], "transaction_id").count()
        orphans = quality.orphans(m["stg_transactions"], "product_id", m["stg_products"], "product_id").count()
        nulls = m["stg_transactions"].where("salesperson_id IS NULL").count()
        accepted = quality.unaccepted_values({"stg_transactions": m["stg_transactions"]}).count()
        assert (unique, orphans, nulls, accepted) == ((1, 1, 1, 1) if bad else (0, 0, 0, 0))


def test_violation_detail_lists_each_broken_check(spark):
    m = _models(spark, True)
    tx = m["stg_transactions"].selectExpr("*", "CAST(NULL AS TIMESTAMP) AS extracted_at")
    got = sorted((r.transaction_id, r.check, r.column_name) for r in
                 quality.violations_detail(tx, m["stg_products"], m["stg_salespersons"]).collect())
    assert got == sorted([
        ("t1", "unique", "transaction_id"), ("t1", "unique", "transaction_id"),
        ("t1", "not_null", "salesperson_id"), ("t1", "relationships", "product_id"),
        ("t1", "accepted_values", "transaction_status"),
    ])


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_plans_push_date_filters_and_avoid_python(spark, sf0001):
    plan = _plan(jobs.top_products(spark, sf0001))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(transaction_date,2024-01-01)" in plan
    for job in (jobs.top_products, jobs.rolling_revenue, jobs.region_mom_growth, jobs.distributor_return_rate):
        p = _plan(job(spark, sf0001))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
        assert "SinglePartition" not in p


def test_cleaners_keep_every_row(spark, sf0001):
    for table in jobs.TABLE_SPECS:
        raw = jobs.read_sheet(spark, sf0001, table)
        assert jobs.clean_sheet(spark, sf0001, table, jobs.now_utc()).count() == raw.count()


def test_reports_do_not_depend_on_partitioning(spark, sf0001):
    from salesforge.operators import reports
    x = jobs.staged_frame(spark, sf0001, "stg_transactions")
    p = jobs.staged_frame(spark, sf0001, "stg_products")
    a = reports.rolling_revenue().run(spark, transactions=x, products=p).collect()
    b = reports.rolling_revenue().run(spark, transactions=x.repartition(7, "transaction_id"), products=p.repartition(3)).collect()
    assert a == b
    assert all(r.month_start is None or r.month_start >= date(2023, 1, 1) for r in a)
