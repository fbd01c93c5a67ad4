"""Restated revenue, buying rhythm, causes of change and curation, each
recomputed row by row from the typed tables."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date

import pytest

from salesforge import jobs
from salesforge.functions.text import strip_unicode
from salesforge.operators.quality import ACCEPTED_STATUSES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def sales(spark, source):
    return jobs._typed_sales(spark, source).collect()


def _month(d: date) -> date:
    return d.replace(day=1)


def test_restatement_knows_the_latest_version_at_each_month_end(spark, source, sales):
    exported = sorted({_month(r.extracted_at.date()) for r in sales})
    months = [date(y, m, 1) for y in range(exported[0].year, exported[-1].year + 1) for m in range(1, 13) if exported[0] <= date(y, m, 1) <= exported[-1]]
    first = {}
    for r in sales:
        if r.transaction_date:
            key = _month(r.transaction_date)
            first[key] = min(first.get(key, date.max), _month(r.extracted_at.date()))
    expected = {}
    for end in months:
        known = {}
        for r in sales:
            if _month(r.extracted_at.date()) <= end and (r.transaction_id not in known or r.extracted_at > known[r.transaction_id].extracted_at):
                known[r.transaction_id] = r
        counts, revenue = defaultdict(int), defaultdict(int)
        for r in known.values():
            if r.transaction_date and not r.is_returned:
                counts[_month(r.transaction_date)] += 1
                revenue[_month(r.transaction_date)] += r.revenue_ngn or 0
        for sale_month, start in first.items():
            if start <= end:
                before = expected.get((sale_month, months[months.index(end) - 1])) if start < end else None
                change = revenue[sale_month] - before[1] if before else None
                expected[sale_month, end] = (counts[sale_month], revenue[sale_month], change)
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.revenue_restatement(spark, source).collect()}
    assert found == expected


def test_quiet_distributors_have_their_longest_gap_now(spark, source, sales):
    days = defaultdict(set)
    for r in sales:
        if r.distributor_id is not None and r.transaction_date and not r.is_returned:
            days[r.distributor_id].add(r.transaction_date)
    latest = max(max(d) for d in days.values())
    known = {r.distributor_id: r for r in jobs.staged_frame(spark, source, "stg_distributors").collect()}
    expected = {}
    for i in {*days, *known}:
        own = sorted(days.get(i, ()))
        longest = max(((b - a).days for a, b in zip(own, own[1:])), default=None)
        silent = (latest - own[-1]).days if own else None
        name, region = (known[i].distributor_name, known[i].region) if i in known else (None, None)
        expected[i] = (name, region, len(own), own[-1] if own else None, longest, silent, None not in (longest, silent) and silent > longest)
    found = jobs.quiet_distributors(spark, source).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_causes_add_up_to_the_change(spark, source, sales):
    sold = defaultdict(lambda: [0.0, 0.0, 0, 0])
    for r in sales:
        if not r.is_returned and r.revenue_ngn is not None and r.transaction_date and r.transaction_date.year in (2023, 2024):
            own, now = sold[r.product_id], r.transaction_date.year - 2023
            own[now] += float(r.revenue_ngn)
            own[2 + now] += r.quantity or 0
    groups = defaultdict(list)
    for p in jobs.staged_frame(spark, source, "stg_products").collect():
        if p.product_id in sold:
            groups[p.category].append(sold[p.product_id])
    expected = {}
    for category, rows in groups.items():
        on = [r for r in rows if r[2] > 0 and r[3] > 0]
        R0, R1, Q0, Q1 = (sum(r[i] for r in on) for i in range(4))
        S = sum(r[3] * r[0] / r[2] for r in on)
        split = ((Q1 - Q0) * R0 / Q0, S - Q1 * R0 / Q0, R1 - S) if on else (0, 0, 0)
        expected[category] = (sum(r[0] for r in rows), sum(r[1] for r in rows), sum(r[1] for r in rows) - R1, R0 - sum(r[0] for r in rows), *split)
    found = {r[0]: tuple(r[1:]) for r in jobs.price_volume_mix(spark, source).collect()}
    assert found.keys() == expected.keys()
    for category, values in found.items():
        assert values == pytest.approx(expected[category], abs=0.011)
        assert sum(values[2:]) == pytest.approx(values[1] - values[0], abs=0.05)


def test_price_volume_and_mix_by_hand(spark):
    """Made up: A sells 10 at 2, then 20 at 3; B sells 10 at 4, then 10 at 4; C is new."""
    from salesforge.operators.analyses import price_volume_mix

    rows = [("A", 2023, 10, 20), ("A", 2024, 20, 60), ("B", 2023, 10, 40), ("B", 2024, 10, 40), ("C", 2024, 1, 7)]
    sales = spark.createDataFrame([(p, date(y, 5, 1), q, r, False) for p, y, q, r in rows], "product_id string, transaction_date date, quantity int, revenue_ngn int, is_returned boolean")
    products = spark.createDataFrame([(p, "x") for p in "ABC"], "product_id string, category string")
    # volume: 10 more units at 3 each; mix: 2*20 + 4*10 = 80 instead of 30*3 = 90; price: 100 - 80
    assert tuple(price_volume_mix(sales, products).first()) == ("x", 60.0, 107.0, 7.0, 0.0, 30.0, -10.0, 20.0)


def test_curated_rows_break_no_check_and_others_name_theirs(spark, source, sales):
    spelled = spark.createDataFrame([(r.product_id,) for r in jobs.staged_frame(spark, source, "stg_products").distinct().collect()], "i string")
    meant = defaultdict(set)
    for i, s in spelled.select("i", strip_unicode(spelled["i"])).collect():
        meant[s.lower()].add(i)
    products = set().union(*meant.values())
    sold = spark.createDataFrame([(i,) for i in {r.product_id for r in sales}], "i string")
    stripped = {i: s for i, s in sold.select("i", strip_unicode(sold["i"])).collect()}
    reps = {r.salesperson_id for r in jobs.staged_frame(spark, source, "stg_salespersons").collect()}
    latest = {}
    for r in sales:
        if r.transaction_id not in latest or r.extracted_at > latest[r.transaction_id].extracted_at:
            latest[r.transaction_id] = r
    expected = {}
    for i, r in latest.items():
        product, found = r.product_id, meant.get((stripped[r.product_id] or "").lower(), ())
        if product is not None and product not in products and len(found) == 1:
            (product,) = found
        checks = [f"not_null:{c}" for c, v in (("product_id", product), ("revenue_ngn", r.revenue_ngn), ("salesperson_id", r.salesperson_id)) if v is None]
        checks += ["relationships:product_id"] * (product is not None and product not in products)
        checks += ["relationships:salesperson_id"] * (r.salesperson_id is not None and r.salesperson_id not in reps)
        checks += ["accepted_values:transaction_status"] * (r.transaction_status is not None and r.transaction_status not in ACCEPTED_STATUSES)
        expected[i] = (r.extracted_at, product, product != r.product_id, r.revenue_ngn, r.is_returned, sorted(checks))
    rows = jobs.curated_transactions(spark, source).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected and len(rows) == len(expected)
    curated, held = spark.table("marts.curated_transactions"), spark.table("marts.quarantined_transactions")
    assert {r[0] for r in curated.select("transaction_id").collect()} == {i for i, r in expected.items() if not r[-1]}
    assert {(r[0], *r[1]) for r in held.select("transaction_id", "failed_checks").collect()} == {(i, *r[-1]) for i, r in expected.items() if r[-1]}
    assert curated.columns == jobs.staged_frame(spark, source, "stg_transactions").columns


def test_an_id_with_two_possible_meanings_is_not_repaired(spark):
    from salesforge.operators.curation import repaired_products

    products = spark.createDataFrame([("P-1",), ("Q-1",), ("q-1 ",)], "product_id string")
    sales = spark.createDataFrame([("p-1 ",), ("Q-1",), (" Q-1",), ("Z",), (None,)], "product_id string")
    found = repaired_products(sales, products).collect()
    assert {tuple(r) for r in found} == {("P-1", True, True), ("Q-1", False, True), (" Q-1", False, False), ("Z", False, False), (None, False, False)}


def test_sales_of_one_product_are_shared_between_tasks(spark):
    """A best-seller's sales are looked up in several tasks, and rows aren't sorted before the shuffle."""
    from pyspark.sql.functions import spark_partition_id

    from salesforge.operators.curation import latest_versions, repaired_products

    products = spark.createDataFrame([("P-1",)], "product_id string")
    sales = spark.createDataFrame([(i, "p-1", date(2024, 5, 1)) for i in range(1000)], "transaction_id int, product_id string, extracted_at date")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repaired_products(sales, products).withColumn("task", spark_partition_id()).collect()
        plan = latest_versions(sales)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 1000 and {(r.product_id, r.product_repaired) for r in found} == {("P-1", True)}
    assert len({r.task for r in found}) > 2
    below_shuffle = plan[plan.index("Exchange") :]
    assert "Sort" not in below_shuffle
