"""Hand-computed edge cases of the marts and reports on small made-up rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from salesforge.operators import marts, reports

TX = (
    "transaction_id string, transaction_date date, product_id string, distributor_id string, "
    "salesperson_id string, quantity int, revenue_ngn decimal(18,2), gross_profit_ngn decimal(18,2), "
    "transaction_status string, has_missing_distributor boolean, is_returned boolean"
)
PRODUCTS = "product_id string, product_name string, category string"
DISTRIBUTORS = "distributor_id string, distributor_name string, region string, outlet_type string"


def _tx(spark, rows):
    return spark.createDataFrame(rows, TX)


def test_top_products_pending_counts_and_null_revenue_ranks_first(spark):
    d = date(2024, 3, 1)
    tx = _tx(spark, [
        ("t1", d, "A", "D1", "S", 1, Decimal("10.00"), Decimal("1"), "Pending", False, False),
        ("t2", d, "A", "D1", "S", 1, Decimal("99.00"), Decimal("1"), "Returned", False, True),
        ("t3", d, "B", "D1", "S", 1, None, None, "Completed", False, False),
        ("t4", d, "C", "D1", "S", 2, Decimal("5.00"), Decimal("1"), "Completed", False, False),
        ("t5", date(2023, 3, 1), "C", "D1", "S", 2, Decimal("500.00"), Decimal("1"), "Completed", False, False),
        ("t6", d, "UNKNOWN", "D1", "S", 2, Decimal("900.00"), Decimal("1"), "Completed", False, False),
    ])
    products = spark.createDataFrame([("A", "a", "x"), ("B", "b", "x"), ("C", "c", "y"), ("C", "c", "y")], PRODUCTS)
    rows = reports.top_products().run(spark, transactions=tx, products=products).collect()
    assert [(r.product_id, r.total_revenue_ngn, r.total_transactions) for r in rows] == [
        ("B", None, 1),
        ("A", Decimal("10.00"), 1),
        ("C", Decimal("10.00"), 2),
    ]


def test_region_growth_uses_previous_present_month(spark):
    rows = []
    for i, (m, rev) in enumerate([(6, "100"), (8, "150"), (9, "120")]):
        rows.append((f"t{i}", date(2024, m, 5), "P", "D1", "S", 1, Decimal(rev), Decimal("0"), "Completed", False, False))
    rows.append(("z0", date(2024, 6, 5), "P", "D2", "S", 1, Decimal("0"), Decimal("0"), "Completed", False, False))
    rows.append(("z1", date(2024, 7, 5), "P", "D2", "S", 1, Decimal("100"), Decimal("0"), "Completed", False, False))
    dims = spark.createDataFrame([("D1", "d1", "North", "Retail"), ("D2", "d2", "South", "Retail")], DISTRIBUTORS)
    got = reports.region_mom_growth().run(spark, transactions=_tx(spark, rows), distributors=dims).collect()
    assert [(r.region, r.month_start, r.mom_growth_pct) for r in got] == [("North", date(2024, 8, 1), Decimal("50.00"))]


def test_return_rate_rounds_half_up_exactly(spark):
    rows = [(f"t{i}", date(2024, 1, 1), "P", "D1", "S", 1, Decimal("1"), Decimal("0"), "x", False, i < 23) for i in range(160)]
    rows.append(("m", date(2024, 1, 1), "P", None, "S", 1, Decimal("1"), Decimal("0"), "x", True, True))
    dims = spark.createDataFrame([("D1", "d1", "North", "Retail")], DISTRIBUTORS)
    got = reports.distributor_return_rate().run(spark, transactions=_tx(spark, rows), distributors=dims).collect()
    assert [(r.distributor_id, r.total_transactions, r.return_rate_pct) for r in got] == [("D1", 160, Decimal("14.38"))]


def test_rolling_frames_count_rows_not_months(spark):
    rows = [
        (f"t{m}", date(2024, m, 2), "P", "D", "S", 1, Decimal(v), Decimal("0"), "Completed", False, False)
        for m, v in [(1, "100"), (2, "200"), (4, "400"), (5, "100")]
    ]
    products = spark.createDataFrame([("P", "p", "cat")], PRODUCTS)
    got = reports.rolling_revenue().run(spark, transactions=_tx(spark, rows), products=products).collect()
    assert [r.rolling_3m_revenue_ngn for r in got] == [Decimal(x) for x in ("100.00", "300.00", "700.00", "700.00")]
    assert [r.rolling_3m_avg_revenue_ngn for r in got] == [Decimal(x) for x in ("100.00", "150.00", "233.33", "233.33")]


def test_achievement_mean_is_unweighted(spark):
    targets = spark.createDataFrame(
        [("r1", "S", Decimal("50.00"), Decimal("50"), Decimal("100")),
         ("r2", "S", Decimal("150.00"), Decimal("300"), Decimal("200")),
         ("r3", "S", None, Decimal("10"), Decimal("0"))],
        "record_id string, salesperson_id string, achievement_pct decimal(8,2), "
        "actual_revenue_ngn decimal(18,2), target_revenue_ngn decimal(18,2)",
    )
    reps = spark.createDataFrame([("S", "s", "North", "A")], "salesperson_id string, salesperson_name string, region string, team string")
    r = reports.salesperson_achievement().run(spark, targets=targets, salespersons=reps).first()
    assert (r.months_recorded, r.avg_achievement_pct, r.min_achievement_pct, r.max_achievement_pct) == (
        3, Decimal("100.00"), Decimal("50.00"), Decimal("150.00"))


def test_distributor_summary_only_returns_and_missing_group(spark):
    rows = [
        ("t1", date(2024, 1, 1), "P", "D1", "S", 1, Decimal("5"), Decimal("1"), "Returned", False, True),
        ("t2", date(2024, 1, 1), "P", None, "S", 2, Decimal("7"), Decimal("1"), "Completed", True, False),
    ]
    dims = spark.createDataFrame([("D1", "d1", "North", "Retail")], DISTRIBUTORS)
    products = spark.createDataFrame([("P", "p", "cat"), ("P", "p", "cat")], PRODUCTS)
    got = {r.distributor_id: r for r in marts.distributor_summary(_tx(spark, rows), dims, products).collect()}
    assert got["D1"].return_rate_pct == Decimal("100.00") and got["D1"].total_revenue_ngn is None
    assert got["D1"].total_transactions == 2
    assert got[None].total_revenue_ngn == Decimal("14.00") and got[None].total_units_sold == 4


def test_margin_rounds_exactly(spark):
    rows = [("t1", date(2024, 1, 1), "P", "D", "S", 1, Decimal("10000000000.00"), Decimal("1234499960.00"), "Completed", False, False)]
    dims = spark.createDataFrame([("D", "d", "North", "Retail")], DISTRIBUTORS)
    products = spark.createDataFrame([("P", "p", "cat")], PRODUCTS)
    r = marts.product_summary(_tx(spark, rows), dims, products).first()
    assert r.gross_margin_pct == Decimal("12.34")
