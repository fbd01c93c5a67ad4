"""Warnings name everything, failures name their cause, replacing a table is safe.

The statuses, workbooks and tables here are made up for the tests.
"""

from __future__ import annotations

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salesforge import jobs
from salesforge.operators import cleaning, forecast
from salesforge.operators import workbooks as wb
from salesforge.operators.quality import DataQualityError
from salesforge.sources.store import Store
from tests.test_workbooks import HEADER, _inline, _sheet, _xlsx


def test_every_unexpected_status_is_named(spark, caplog):
    rows = [(f"Odd-{i}", i % 2 == 0) for i in range(80)] + [("Completed", True), (None, False)]
    clean = spark.createDataFrame(rows, "transaction_status string, has_missing_distributor boolean")
    with caplog.at_level(logging.WARNING):
        cleaning.warn_transactions(clean)
    assert all(f"'Odd-{i}'" in caplog.text for i in range(80)) and "None in 1 rows" in caplog.text
    assert "41 transactions have no distributor_id" in caplog.text and "'Completed'" not in caplog.text


def test_every_file_with_missing_sheets_is_named(spark, caplog):
    missing = spark.range(150).select(F.concat(F.lit("book-"), "id", F.lit(".xlsx")).alias("path"), F.lit("Products").alias("sheet"))
    with caplog.at_level(logging.WARNING):
        wb.warn_missing_sheets(missing)
    assert sum("lacks expected sheets: Products" in r.getMessage() for r in caplog.records) == 150


def test_a_category_with_one_month_is_forecast(spark):
    sales = spark.createDataFrame([("P", datetime(2024, 5, 3), 40.0, False)], "product_id string, transaction_date timestamp, revenue_ngn double, is_returned boolean")
    products = spark.createDataFrame([("P", "Tea")], "product_id string, category string")
    rows = forecast.category_revenue_forecast(sales, products).collect()
    assert [r["forecast_revenue_ngn"] for r in rows] == [40.0] * 3


def _book(spark, names: list[str]):
    header = '<row r="1">' + "".join(_inline(f"{chr(65 + i)}1", n) for i, n in enumerate(names)) + "</row>" if names else ""
    line = '<row r="2">' + _inline("A2", "TX-1") + "</row>" if not names else ""
    book = _xlsx({"Cover": _sheet([]), "Transactions": _sheet([header, line])}, [])
    return spark.createDataFrame(
        [("made-up.xlsx", datetime(2024, 1, 1), len(book), book)], "path string, modificationTime timestamp_ntz, length long, content binary"
    )


@pytest.mark.parametrize("left_out", [*range(0, 16, 3), None])
def test_a_sheet_without_a_required_header_fails_with_the_file_named(spark, left_out):
    names = [] if left_out is None else [h for i, h in enumerate(HEADER) if i != left_out]
    with pytest.raises(Exception, match="made-up.xlsx lacks column"):
        wb.workbook_transactions(_book(spark, names)).select("path").collect()
    assert wb.workbook_transactions(_book(spark, HEADER)).count() == 0


def test_a_failed_replacement_leaves_the_old_rows(spark):
    store = Store.scratch(spark)
    store.ensure_namespace("marts")
    store.overwrite("marts", "made_up", spark.range(5))
    with pytest.raises(Exception, match="made-up failure"):
        store.overwrite("marts", "made_up", spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error("made-up failure").cast("long")).otherwise(F.col("id"))))
    assert store.read("marts", "made_up").count() == 5
    assert store.overwrite("marts", "made_up", spark.range(3)).count() == 3


def test_failed_checks_raise_with_the_report(spark, sf0001):
    with pytest.raises(DataQualityError) as failure:
        jobs.quality_report(spark, sf0001)
    assert failure.value.report.count() == 41


def test_distributors_come_back_by_revenue(spark, sf0001):
    revenue = [r[0] for r in jobs.distributor_summary(spark, sf0001).select("total_revenue_ngn").collect()]
    known = [r for r in revenue if r is not None]
    assert known == sorted(known, reverse=True) and revenue[: len(known)] == known
