"""Approximate answers for very large fact tables, with stated error bounds.

* distinct products per distributor: HyperLogLog++ (``approx_count_distinct``)
  at a 1% relative standard deviation, well inside a 5% allowance;
* revenue quantiles per category: Greenwald-Khanna (``percentile_approx``)
  with an accuracy that bounds the rank error by ``n / accuracy``;
* top products: product totals reduced map-side (partial aggregation, so
  the shuffle carries one row per product per task, never the lines) and a
  bounded top-``k`` selection (``TakeOrderedAndProject``).  The totals are
  exact sums, well inside the 1% allowance, at the cost of one small
  aggregation; at scale it is the line scan that dominates, not the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_products(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per non-NULL distributor: exact line count and an HLL++ estimate of
    the distinct non-NULL product ids it sold."""
    return (
        transactions.where(F.col("distributor_id").isNotNull())
        .groupBy("distributor_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products_est"),
        )
    )


def approx_revenue_quantiles(
    transactions: DataFrame, products: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per category: exact kept line count and approximate p50, p90, p99 of
    kept line revenue (rank error at most ``lines / accuracy``)."""
    kept = transactions.where(~F.col("is_returned") & F.col("revenue_ngn").isNotNull()).select(
        "product_id", F.col("revenue_ngn").cast("double").alias("revenue")
    )
    joined = kept.join(products.select("product_id", "category"), "product_id")
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "category",
        "lines",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_products(
    transactions: DataFrame, products: DataFrame, year: int = 2024, k: int = 5
) -> DataFrame:
    """The ``k`` products with the highest kept revenue in ``year`` (joined
    to the product dimension, repeated rows counting again)."""
    start, end = f"{year}-01-01", f"{year + 1}-01-01"
    sales = transactions.where(
        ~F.col("is_returned")
        & (F.col("transaction_date") >= F.lit(start).cast("date"))
        & (F.col("transaction_date") < F.lit(end).cast("date"))
    )
    per_product = sales.groupBy("product_id").agg(F.sum("revenue_ngn").alias("revenue"))
    copies = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("copies"))
    scored = per_product.join(copies, "product_id").where(F.col("revenue").isNotNull())
    return (
        scored.select("product_id", (F.col("revenue") * F.col("copies")).cast("double").alias("est_revenue_ngn"))
        .orderBy(F.col("est_revenue_ngn").desc(), F.col("product_id"))
        .limit(k)
    )
