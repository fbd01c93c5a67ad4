"""Cleaning of the six export sheets.

Each cleaner keeps every input row (nothing is dropped or deduplicated),
normalises headers, fixes the columns the export gets wrong and stamps the
run's load time.  The transactions cleaner re-derives the three money
columns from quantity, price, discount rate and cost, because the export's
own formulas are wrong in a share of rows.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions.flags import parse_01_flag, parse_flag
from salesforge.functions.numeric import r2
from salesforge.functions.text import strip_unicode, title_case
from salesforge.sources.sheets import conform

log = logging.getLogger(__name__)

# Statuses a sale line may carry once cleaned.
ACCEPTED_STATUSES = ("Completed", "Returned", "Pending")


def run_timestamp(run_ts: datetime | None = None) -> Column:
    """The run's load time as a timestamp literal; one value for all rows and
    tables of a run.  Defaults to now, in UTC."""
    ts = run_ts if run_ts is not None else datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts).cast("timestamp")


def derived_money(quantity: Column, price: Column, pct: Column, cogs: Column) -> dict[str, Column]:
    """The three re-derived money columns, in IEEE doubles rounded to cents
    with ties to even, in the order written: the revenue uses the already
    rounded discount and the profit the already rounded revenue."""
    discount = r2(quantity * price * pct / F.lit(100.0))
    revenue = r2(quantity * price - discount)
    profit = r2(revenue - cogs)
    return {"discount_amount_ngn": discount, "revenue_ngn": revenue, "gross_profit_ngn": profit}


def clean_status(c: Column) -> Column:
    """Trim Unicode whitespace, then title-case; NULL stays NULL."""
    return title_case(strip_unicode(c))


def clean_transactions(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Clean the transactions sheet; one output row per input row."""
    return clean_transaction_columns(conform(raw, "fct_transactions"), run_ts)


def clean_transaction_columns(df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """The transaction cleaning rules over already conformed columns; keeps
    ``extracted_at`` when the input has it (workbook rows do not)."""
    money = derived_money(
        F.col("quantity"), F.col("unit_price_ngn"), F.col("discount_pct"), F.col("cogs_ngn")
    )
    status = clean_status(F.col("transaction_status"))
    exported = ["extracted_at"] if "extracted_at" in df.columns else []
    return df.select(
        "transaction_id",
        F.to_date("transaction_date").alias("transaction_date"),
        "product_id",
        "distributor_id",
        "salesperson_id",
        "quantity",
        "unit_price_ngn",
        F.col("discount_pct").cast("double").alias("discount_pct"),
        money["discount_amount_ngn"].alias("discount_amount_ngn"),
        money["revenue_ngn"].alias("revenue_ngn"),
        "cogs_ngn",
        money["gross_profit_ngn"].alias("gross_profit_ngn"),
        "payment_method",
        "delivery_status",
        status.alias("transaction_status"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        *exported,
        F.col("distributor_id").isNull().alias("has_missing_distributor"),
        F.coalesce(status == F.lit("Returned"), F.lit(False)).alias("is_returned"),
        run_timestamp(run_ts).alias("loaded_at"),
        *[c for c in df.columns if c.startswith("_")],
    )


def clean_products(raw: DataFrame, run_ts: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the products sheet: parse the active flag, stamp the load time."""
    df = conform(raw, "dim_products", keep)
    return df.withColumns(
        {"is_active": parse_flag(F.col("is_active")), "loaded_at": run_timestamp(run_ts)}
    )


def clean_distributors(raw: DataFrame, run_ts: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the distributors sheet: strip the region, parse onboarding date and flag."""
    df = conform(raw, "dim_distributors", keep)
    return df.withColumns(
        {
            "region": strip_unicode(F.col("region")),
            "onboarding_date": F.to_date("onboarding_date"),
            "is_active": parse_flag(F.col("is_active")),
            "loaded_at": run_timestamp(run_ts),
        }
    )


def clean_salespersons(raw: DataFrame, run_ts: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the salespersons sheet: strip the region, parse the hire date."""
    df = conform(raw, "dim_salespersons", keep)
    return df.withColumns(
        {
            "region": strip_unicode(F.col("region")),
            "hire_date": F.to_date("hire_date"),
            "loaded_at": run_timestamp(run_ts),
        }
    )


def clean_monthly_targets(raw: DataFrame, run_ts: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the monthly targets: achievement is the actual as a percentage
    of a positive target, in doubles rounded to cents (ties to even); the
    region is left as exported."""
    df = conform(raw, "fct_monthly_targets", keep)
    target = F.col("target_revenue_ngn")
    achievement = F.when(target > 0, r2(F.col("actual_revenue_ngn") / target * F.lit(100.0)))
    return df.withColumns(
        {"achievement_pct": achievement.cast("double"), "loaded_at": run_timestamp(run_ts)}
    )


def clean_date_table(raw: DataFrame, run_ts: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the calendar: date to DATE, 0/1 flags to booleans."""
    df = conform(raw, "dim_date", keep)
    return df.withColumns(
        {
            "date": F.to_date("date"),
            "is_weekend": parse_01_flag(F.col("is_weekend")),
            "is_month_end": parse_01_flag(F.col("is_month_end")),
            "loaded_at": run_timestamp(run_ts),
        }
    )


CLEANERS = {
    "fct_transactions": clean_transactions,
    "fct_monthly_targets": clean_monthly_targets,
    "dim_products": clean_products,
    "dim_distributors": clean_distributors,
    "dim_salespersons": clean_salespersons,
    "dim_date": clean_date_table,
}


def clean_all(raw: dict[str, DataFrame], run_ts: datetime | None = None) -> dict[str, DataFrame]:
    """Clean every sheet of one export with one shared load time."""
    ts = run_ts if run_ts is not None else datetime.now(timezone.utc)
    return {name: CLEANERS[name](df, ts) for name, df in raw.items()}


def is_unexpected_status(status: Column) -> Column:
    """True for a cleaned status that is NULL or not one of the accepted three."""
    return status.isNull() | ~status.isin(*ACCEPTED_STATUSES)


def unexpected_statuses(clean: DataFrame) -> DataFrame:
    """Distinct cleaned statuses outside Completed, Returned and Pending,
    NULL included, with how many rows carry each."""
    return (
        clean.where(is_unexpected_status(F.col("transaction_status")))
        .groupBy("transaction_status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def missing_distributor_count(clean: DataFrame) -> DataFrame:
    """One row: how many cleaned rows have no distributor."""
    return clean.agg(F.count_if(F.col("has_missing_distributor")).alias("missing_distributor_rows"))


def warn_transactions(clean: DataFrame) -> None:
    """Log the two cleaning warnings: how many rows lack a distributor, and
    every unexpected status with its rows.  One aggregation by status finds
    both, and its rows are streamed to the log, not collected.  The rows stay;
    the run goes on."""
    by_status = clean.groupBy("transaction_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("has_missing_distributor")).alias("missing")
    )
    missing = 0
    for row in by_status.where(is_unexpected_status(F.col("transaction_status")) | (F.col("missing") > 0)).toLocalIterator():
        missing += row["missing"]
        if row["transaction_status"] not in ACCEPTED_STATUSES:
            log.warning("unexpected transaction_status value: %r in %d rows", row["transaction_status"], row["rows"])
    if missing:
        log.warning("%d transactions have no distributor_id; kept and flagged", missing)
