"""Forecast of monthly kept revenue per product category.

Each category's monthly history is fitted with an ordinary least-squares
line over the month index (``regr_slope`` / ``regr_intercept``, one grouped
aggregation) and extended ``horizon`` months past the last month with
sales.  A category with a single month keeps that level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.functions.dates import month_start


def monthly_category_revenue(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Kept revenue per (category, month) as a double, dated lines only;
    product totals are reduced before the join."""
    per_product = (
        transactions.where(~F.col("is_returned") & F.col("transaction_date").isNotNull())
        .groupBy("product_id", month_start(F.col("transaction_date")).alias("month_start"))
        .agg(F.sum("revenue_ngn").alias("revenue"))
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return joined.groupBy("category", "month_start").agg(
        F.sum("revenue").cast("double").alias("revenue_ngn")
    )


def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def category_revenue_forecast(
    transactions: DataFrame, products: DataFrame, horizon: int = 3
) -> DataFrame:
    """(category, forecast_month, forecast_revenue_ngn, history_months,
    trend_per_month) for the next ``horizon`` months of each category."""
    history = monthly_category_revenue(transactions, products).where(F.col("revenue_ngn").isNotNull())
    fit = (
        history.withColumn("x", _month_index(F.col("month_start")).cast("double"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("history_months"),
            F.max("month_start").alias("last_month"),
            F.max("x").alias("last_x"),
            F.expr("coalesce(regr_slope(revenue_ngn, x), 0)").alias("slope"),
            F.expr("coalesce(regr_intercept(revenue_ngn, x), avg(revenue_ngn))").alias("intercept"),
        )
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return ahead.select(
        "category",
        F.add_months("last_month", F.col("step")).alias("forecast_month"),
        (F.col("intercept") + F.col("slope") * (F.col("last_x") + F.col("step"))).alias("forecast_revenue_ngn"),
        "history_months",
        F.col("slope").alias("trend_per_month"),
    )
