"""Typed staging models over the stored raw tables.

Staging fixes the warehouse types: money becomes ``decimal(18,2)`` (the
double's shortest decimal form rounded half away from zero), counts become
INT and dates DATE.  No row is filtered, so every status survives.  A value
too large for its type fails the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.functions.numeric import MONEY, to_money


def stg_transactions(raw: DataFrame, keep_extracted_at: bool = False) -> DataFrame:
    """The sales fact with its 19 typed columns; ``extracted_at`` is dropped
    unless asked for (row-level diagnostics name rows by it)."""
    extra = ["extracted_at"] if keep_extracted_at else []
    return raw.select(
        "transaction_id",
        F.col("transaction_date").cast("date").alias("transaction_date"),
        "product_id",
        "distributor_id",
        "salesperson_id",
        F.rint(F.col("quantity")).cast("int").alias("quantity"),
        to_money(F.col("unit_price_ngn")).alias("unit_price_ngn"),
        to_money(F.col("discount_pct"), "decimal(5,2)").alias("discount_pct"),
        to_money(F.col("discount_amount_ngn")).alias("discount_amount_ngn"),
        to_money(F.col("revenue_ngn")).alias("revenue_ngn"),
        to_money(F.col("cogs_ngn")).alias("cogs_ngn"),
        to_money(F.col("gross_profit_ngn")).alias("gross_profit_ngn"),
        "payment_method",
        "delivery_status",
        "transaction_status",
        "notes",
        F.col("has_missing_distributor").cast("boolean").alias("has_missing_distributor"),
        F.col("is_returned").cast("boolean").alias("is_returned"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        *extra,
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """The product dimension with typed price, cost, pack size and flag."""
    return raw.select(
        "product_id",
        "product_name",
        "category",
        to_money(F.col("unit_price_ngn")).alias("unit_price_ngn"),
        to_money(F.col("unit_cost_ngn")).alias("unit_cost_ngn"),
        F.col("pack_size").cast("int").alias("pack_size"),
        F.col("is_active").cast("boolean").alias("is_active"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def stg_distributors(raw: DataFrame) -> DataFrame:
    """The distributor dimension with typed onboarding date and flag."""
    return raw.select(
        "distributor_id",
        "distributor_name",
        "region",
        "city",
        "outlet_type",
        F.col("onboarding_date").cast("date").alias("onboarding_date"),
        F.col("is_active").cast("boolean").alias("is_active"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def stg_salespersons(raw: DataFrame) -> DataFrame:
    """The salesperson dimension with typed hire date and monthly target."""
    return raw.select(
        "salesperson_id",
        "salesperson_name",
        "region",
        "team",
        F.col("hire_date").cast("date").alias("hire_date"),
        to_money(F.col("monthly_target_ngn")).alias("monthly_target_ngn"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def stg_monthly_targets(raw: DataFrame) -> DataFrame:
    """Monthly targets typed, with the first day of the target month; an
    invalid month fails the job."""
    year = F.col("year").cast("int")
    month = F.col("month").cast("int")
    return raw.select(
        "record_id",
        "salesperson_id",
        year.alias("year"),
        month.alias("month"),
        F.make_date(year, month, F.lit(1)).alias("month_start_date"),
        "region",
        to_money(F.col("target_revenue_ngn"), MONEY).alias("target_revenue_ngn"),
        to_money(F.col("actual_revenue_ngn"), MONEY).alias("actual_revenue_ngn"),
        to_money(F.col("achievement_pct"), "decimal(8,2)").alias("achievement_pct"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def stg_date_table(raw: DataFrame) -> DataFrame:
    """The calendar typed; the load time is not carried."""
    return raw.select(
        F.col("date").cast("date").alias("date"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        "month_name",
        F.col("week").cast("int").alias("week"),
        "day_of_week",
        F.col("is_weekend").cast("boolean").alias("is_weekend"),
        F.col("is_month_end").cast("boolean").alias("is_month_end"),
    )


# Column each staged table is sorted by within its files, so Parquet
# row-group statistics skip data for the date ranges the reports filter on.
CLUSTER_BY = {"stg_transactions": "transaction_date"}


def clustered(name: str, df: DataFrame) -> DataFrame:
    """The staged model sorted within partitions by its clustering column (no shuffle)."""
    column = CLUSTER_BY.get(name)
    return df.sortWithinPartitions(column) if column else df


STAGING_MODELS = {
    "stg_transactions": ("fct_transactions", stg_transactions),
    "stg_products": ("dim_products", stg_products),
    "stg_distributors": ("dim_distributors", stg_distributors),
    "stg_salespersons": ("dim_salespersons", stg_salespersons),
    "stg_monthly_targets": ("fct_monthly_targets", stg_monthly_targets),
    "stg_date_table": ("dim_date", stg_date_table),
}
