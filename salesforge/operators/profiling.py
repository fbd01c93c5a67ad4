"""Profiles of the raw export: formula errors, repeated ids, restated and
missing target months, late exports and the company-wide monthly overview.

All of them are grouped aggregations with partial (map-side) aggregation,
so a hot key (one product, the NULL distributor, one busy month) is reduced
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.functions.dates import month_start, utc_date
from salesforge.functions.numeric import round_ratio
from salesforge.operators.cleaning import derived_money

MONEY_FIELDS = ("discount_amount_ngn", "revenue_ngn", "gross_profit_ngn")


def source_formula_mismatches(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """One row per (raw row, money field) whose source value differs from the
    re-derived one by more than ``tolerance``, or where exactly one of them is
    NULL.  ``raw`` is the conformed export (source money columns intact)."""
    derived = derived_money(
        F.col("quantity"), F.col("unit_price_ngn"), F.col("discount_pct"), F.col("cogs_ngn")
    )

    def check(field: str):
        src, new = F.col(field), derived[field]
        differs = (src.isNull() != new.isNull()) | (F.abs(src - new) > F.lit(tolerance))
        return F.when(
            F.coalesce(differs, F.lit(False)),
            F.struct(
                F.lit(field).alias("field"), src.alias("source_value"), new.alias("derived_value")
            ),
        )

    found = F.filter(F.array(*[check(f) for f in MONEY_FIELDS]), lambda c: c.isNotNull())
    return raw.select("transaction_id", "extracted_at", F.explode(found).alias("m")).select(
        "transaction_id", "extracted_at", "m.field", "m.source_value", "m.derived_value"
    )


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids on more than one raw row: rows, distinct versions (all columns
    compared, NULL equal to NULL) and the export span.  Versions are counted
    by grouping on the whole row first, which keeps both steps partial."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
        .where(F.col("rows") > 1)
        .select(
            "transaction_id",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("versions").cast("bigint").alias("versions"),
            "first_extracted_at",
            "last_extracted_at",
        )
    )


def restated_target_months(targets: DataFrame) -> DataFrame:
    """Salesperson months with more than one distinct target record (staged
    targets): records, rows and the range of non-NULL reported actuals."""
    per_record = targets.groupBy("salesperson_id", "month_start_date", "record_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("actual_revenue_ngn").alias("lo"),
        F.max("actual_revenue_ngn").alias("hi"),
    )
    return (
        per_record.groupBy("salesperson_id", "month_start_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("rows").alias("rows"),
            F.min("lo").alias("min_actual_revenue_ngn"),
            F.max("hi").alias("max_actual_revenue_ngn"),
        )
        .where(F.col("records") > 1)
        .select(
            "salesperson_id",
            "month_start_date",
            F.col("records").cast("bigint").alias("records"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("min_actual_revenue_ngn").cast("decimal(18,2)").alias("min_actual_revenue_ngn"),
            F.col("max_actual_revenue_ngn").cast("decimal(18,2)").alias("max_actual_revenue_ngn"),
        )
    )


def target_month_gaps(targets: DataFrame) -> DataFrame:
    """Calendar months strictly between a salesperson's first and last target
    month that have no target row.  The candidate months per salesperson are
    bounded by the span of the calendar, not by the data."""
    months = targets.where(F.col("salesperson_id").isNotNull()).select(
        "salesperson_id", F.col("month_start_date").alias("m")
    )
    spans = months.groupBy("salesperson_id").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    candidates = spans.where(F.months_between("last", "first") >= 2).select(
        "salesperson_id",
        F.explode(
            F.sequence(
                F.add_months("first", 1), F.add_months("last", -1), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("missing_month_start"),
    )
    present = months.distinct().withColumnRenamed("m", "missing_month_start")
    return candidates.join(present, ["salesperson_id", "missing_month_start"], "left_anti")


def monthly_sales_overview(transactions: DataFrame) -> DataFrame:
    """Company-wide month summary over staged lines; undated lines form one
    NULL month."""
    kept = ~F.col("is_returned")
    grouped = transactions.groupBy(month_start(F.col("transaction_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_returned")).alias("returned_transactions"),
        F.sum(F.when(kept, F.col("revenue_ngn"))).alias("kept_revenue_ngn"),
        F.sum(F.when(kept, F.col("gross_profit_ngn"))).alias("kept_gross_profit_ngn"),
        F.sum(F.when(kept, F.col("quantity"))).alias("kept_units"),
        F.count_if(F.col("has_missing_distributor")).alias("missing_distributor_rows"),
    )
    return grouped.select(
        "month_start",
        "transactions",
        "returned_transactions",
        round_ratio("returned_transactions * 100", "transactions").cast("decimal(5,2)").alias("return_rate_pct"),
        F.col("kept_revenue_ngn").cast("decimal(28,2)").alias("kept_revenue_ngn"),
        F.col("kept_gross_profit_ngn").cast("decimal(28,2)").alias("kept_gross_profit_ngn"),
        F.col("kept_units").cast("bigint").alias("kept_units"),
        "missing_distributor_rows",
    )


def late_arrivals(clean: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per sale month: rows, rows exported more than ``late_after_days`` days
    after the sale (UTC export date minus sale date), the longest delay and
    the late share."""
    delay = F.datediff(utc_date(F.col("extracted_at")), F.col("transaction_date"))
    dated = clean.where(F.col("transaction_date").isNotNull()).select(
        month_start(F.col("transaction_date")).alias("month_start"), delay.alias("delay_days")
    )
    grouped = dated.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_days") > late_after_days).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"),
    )
    return grouped.select(
        "month_start",
        "rows",
        "late_rows",
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
        round_ratio("late_rows * 100", "rows").cast("decimal(5,2)").alias("share_late_pct"),
    )
