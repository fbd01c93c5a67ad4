"""Marts: wide per-entity summaries stored as tables.

Like the reports, the marts aggregate the sales fact on its keys before
joining dimensions, then regroup.  A dimension that repeats a key repeats
the fact rows in a join; here that becomes a multiplicity per key that
scales the pre-aggregated totals, which gives the same numbers as
joining first while shuffling one row per key instead of every sale line.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions.dates import month_start
from salesforge.functions.numeric import round_ratio
from salesforge.operators.cleaning import run_timestamp
from salesforge.operators.ranking import lag_by_position


def _kept() -> Column:
    """Kept sale lines: not returned (Pending sales count)."""
    return ~F.col("is_returned")


def _kept_sum(c: str) -> Column:
    """Sum over kept (not returned) rows; NULL when there are none."""
    return F.sum(F.when(_kept(), F.col(c)))


def sales_performance(targets: DataFrame, salespersons: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per target record and matching salesperson row: target,
    reported actual and achievement, revenue and profit verified from kept
    sale lines of that salesperson and month, and the change in reported
    actuals from the salesperson's previous target row."""
    verified = (
        transactions.where(_kept())
        .groupBy(
            "salesperson_id",
            month_start(F.col("transaction_date")).alias("month_start_date"),
        )
        .agg(
            F.sum("revenue_ngn").alias("verified_revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("gross_profit_ngn").alias("verified_profit"),
        )
    )
    reps = salespersons.select("salesperson_id", "salesperson_name", "team")
    joined = targets.join(reps, "salesperson_id", "left").join(
        verified, ["salesperson_id", "month_start_date"], "left"
    )
    # The previous target row of the salesperson.
    joined = lag_by_position(
        joined,
        ["salesperson_id"],
        [F.col("month_start_date").asc_nulls_first(), F.col("record_id").asc_nulls_first()],
        "actual_revenue_ngn",
        "_prev_actual",
    )
    actual = F.col("actual_revenue_ngn")
    return joined.select(
        "salesperson_id",
        "salesperson_name",
        "team",
        "region",
        "year",
        "month",
        "month_start_date",
        "target_revenue_ngn",
        "actual_revenue_ngn",
        "achievement_pct",
        F.coalesce(F.col("verified_revenue"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)")
        .alias("verified_txn_revenue_ngn"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.col("verified_profit"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)")
        .alias("gross_profit_ngn"),
        (actual - F.col("_prev_actual")).cast("decimal(19,2)").alias("mom_revenue_change_ngn"),
    )


def _line_totals(transactions: DataFrame) -> DataFrame:
    """Sale lines pre-aggregated per (distributor, product): all lines,
    returned lines, and kept revenue, profit and units."""
    return transactions.groupBy("distributor_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_returned")).alias("returned"),
        _kept_sum("revenue_ngn").alias("revenue"),
        _kept_sum("gross_profit_ngn").alias("profit"),
        _kept_sum("quantity").alias("units"),
    )


def _multiplicity(dimension: DataFrame, key: str) -> DataFrame:
    """How many rows the dimension holds per key value."""
    return dimension.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))


def _scaled(totals: DataFrame, copies_of: DataFrame, key: str) -> DataFrame:
    """Scale pre-aggregated totals by how often a left join to a dimension
    would repeat them (once when the key has no dimension row)."""
    m = F.coalesce(F.col("_copies"), F.lit(1))
    return totals.join(copies_of, key, "left").select(
        "distributor_id",
        "product_id",
        (F.col("lines") * m).alias("lines"),
        (F.col("returned") * m).alias("returned"),
        (F.col("revenue") * m).alias("revenue"),
        (F.col("profit") * m).alias("profit"),
        (F.col("units") * m).alias("units"),
    )


def _sum_totals(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        F.sum("returned").alias("returned"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("units").alias("units"),
    )


def distributor_summary(
    transactions: DataFrame,
    distributors: DataFrame,
    products: DataFrame,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Per distributor: all lines, returns, return rate and kept revenue,
    profit and units.  Lines without a distributor form one NULL group.
    Every line is left-joined to the distributor and then the product, so a
    repeated dimension row repeats the line."""
    lines = _scaled(_line_totals(transactions), _multiplicity(products, "product_id"), "product_id")
    per_distributor = _sum_totals(lines, "distributor_id")
    attrs = distributors.select("distributor_id", "distributor_name", "region", "outlet_type")
    grouped = _sum_totals(
        per_distributor.join(attrs, "distributor_id", "left"),
        "distributor_id",
        "distributor_name",
        "region",
        "outlet_type",
    )
    return _distributor_rows(grouped, run_ts).orderBy(
        F.col("total_revenue_ngn").desc_nulls_last(),
        F.col("distributor_id").asc_nulls_last(),
        F.col("distributor_name").asc_nulls_last(),
    )


def _distributor_rows(totals: DataFrame, run_ts: datetime | None, extra: tuple[str, ...] = ()) -> DataFrame:
    return totals.select(
        "distributor_id",
        "distributor_name",
        "region",
        "outlet_type",
        F.col("lines").cast("bigint").alias("total_transactions"),
        F.col("returned").cast("bigint").alias("returned_transactions"),
        round_ratio("returned * 100", "lines").cast("decimal(5,2)").alias("return_rate_pct"),
        F.col("revenue").cast("decimal(28,2)").alias("total_revenue_ngn"),
        F.col("profit").cast("decimal(28,2)").alias("total_gross_profit_ngn"),
        F.col("units").cast("bigint").alias("total_units_sold"),
        run_timestamp(run_ts).alias("_modelled_at"),
        *extra,
    )


def product_summary(transactions: DataFrame, distributors: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: all lines, kept revenue, profit and units, and the gross
    margin as a percentage of kept revenue (NULL when revenue is 0 or NULL)."""
    lines = _scaled(
        _line_totals(transactions), _multiplicity(distributors, "distributor_id"), "distributor_id"
    )
    per_product = _sum_totals(lines, "product_id")
    attrs = products.select("product_id", "product_name", "category")
    grouped = _sum_totals(
        per_product.join(attrs, "product_id", "left"), "product_id", "product_name", "category"
    )
    return _product_rows(grouped)


def _product_rows(totals: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    revenue = F.col("revenue").cast("decimal(28,2)")
    profit = F.col("profit").cast("decimal(28,2)")
    return totals.select(
        "product_id",
        "product_name",
        "category",
        F.col("lines").cast("bigint").alias("total_transactions"),
        revenue.alias("total_revenue_ngn"),
        profit.alias("total_gross_profit_ngn"),
        F.col("units").cast("bigint").alias("total_units_sold"),
        round_ratio(
            "CAST(profit * 10000 AS DECIMAL(38,0))", "CAST(revenue * 100 AS DECIMAL(38,0))"
        )
        .cast("decimal(38,2)")
        .alias("gross_margin_pct"),
        *extra,
    )


def add_sales(name: str, stored: DataFrame, new: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """The mart ``name`` (distributor_summary or product_summary) after more
    sales: ``stored`` is the mart so far and ``new`` the same mart over the new
    sales alone.  Totals add up exactly, so the history isn't read again.

    Three columns follow the mart's own: ``_touched``, whether a new sale
    belongs to the row, and ``_lines_before`` and ``_revenue_before``, its
    totals so far (NULL for a new row)."""
    keys = ["distributor_id", "distributor_name", "region", "outlet_type"] if name == "distributor_summary" else ["product_id", "product_name", "category"]

    def totals(mart: DataFrame, is_new: bool) -> DataFrame:
        returned = F.col("returned_transactions") if "returned_transactions" in mart.columns else F.lit(0)
        return mart.select(
            *keys,
            F.col("total_transactions").alias("lines"),
            returned.cast("bigint").alias("returned"),
            F.col("total_revenue_ngn").alias("revenue"),
            F.col("total_gross_profit_ngn").alias("profit"),
            F.col("total_units_sold").alias("units"),
            F.lit(is_new).alias("is_new"),
        )

    summed = totals(stored, False).union(totals(new, True)).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("lines", "returned", "revenue", "profit", "units")],
        F.bool_or("is_new").alias("_touched"),
        F.max(F.when(~F.col("is_new"), F.col("lines"))).alias("_lines_before"),
        F.max(F.when(~F.col("is_new"), F.col("revenue"))).alias("_revenue_before"),
    )
    extra = ("_touched", "_lines_before", "_revenue_before")
    return _distributor_rows(summed, run_ts, extra) if name == "distributor_summary" else _product_rows(summed, extra)
