"""Single-step jobs: each applies one building block of the engine (a
source, a column rule, a filter, a join, an aggregate, a window or a scalar
function) to the export in ``source_dir`` and returns the rows it produces,
so every step can be inspected, checked and timed on its own.

Steps that are already a whole report or model (top-k, rolling windows,
decimal casts) are the jobs in :mod:`salesforge.jobs` and are not repeated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.functions.dates import month_start
from salesforge.functions.flags import parse_01_flag, parse_flag
from salesforge.functions.numeric import round_ratio
from salesforge.functions.text import strip_unicode
from salesforge.jobs import clean_sheet, now_utc, staged_frame, workbook_files
from salesforge.operators import reports, workbooks
from salesforge.operators.ranking import lag_by_position
from salesforge.operators.cleaning import clean_status, derived_money
from salesforge.plans import loading
from salesforge.sources.sheets import read_sheet
from salesforge.sources.store import Store

_ROW = ["transaction_id", "extracted_at"]


def _raw_tx(spark: SparkSession, d: str) -> DataFrame:
    return read_sheet(spark, d, "fct_transactions")


def _clean_tx(spark: SparkSession, d: str) -> DataFrame:
    return clean_sheet(spark, d, "fct_transactions", now_utc())


def _stg(spark: SparkSession, d: str, model: str) -> DataFrame:
    return staged_frame(spark, d, model)


def _kept(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_returned"))


# -- sources ---------------------------------------------------------------------
def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transactions table read against its declared schema."""
    return _raw_tx(spark, source_dir)


def existing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keys of the stored transactions table after loading the export."""
    store = Store.scratch(spark)
    loading.load_incremental(store, "fct_transactions", _clean_tx(spark, source_dir), "transaction_id")
    keys = loading.stored_keys(store, "fct_transactions", "transaction_id")
    return keys.distinct().withColumnRenamed("_stored_key", "transaction_id")


# -- column rules ------------------------------------------------------------------
def flag_missing_distributor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line with its distributor and whether it is missing."""
    return _clean_tx(spark, source_dir).select(*_ROW, "distributor_id", "has_missing_distributor")


def fill_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's notes, NULL turned into empty text."""
    return _clean_tx(spark, source_dir).select(*_ROW, "notes")


def normalize_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's exported status and its stripped, title-cased form."""
    s = F.col("transaction_status")
    return _raw_tx(spark, source_dir).select(*_ROW, s.alias("source_status"), clean_status(s).alias("transaction_status"))


def strip_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributor and salesperson regions before and after stripping."""
    parts = []
    for table, key in (("dim_distributors", "distributor_id"), ("dim_salespersons", "salesperson_id")):
        raw = read_sheet(spark, source_dir, table)
        parts.append(
            raw.select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("key"),
                F.col("region").alias("source_region"),
                strip_unicode(F.col("region")).alias("region"),
            )
        )
    return parts[0].unionByName(parts[1])


def _money_step(*columns: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        raw = _raw_tx(spark, source_dir)
        money = derived_money(F.col("quantity"), F.col("unit_price_ngn"), F.col("discount_pct"), F.col("cogs_ngn"))
        derived = {c: money[c].alias(c) for c in money}
        inputs = ["quantity", "unit_price_ngn", "discount_pct", "cogs_ngn"]
        return raw.select(*_ROW, *inputs, *[derived[c] for c in columns])

    return job


derive_discount = _money_step("discount_amount_ngn")
derive_discount.__doc__ = "Discount amount re-derived from quantity, price and rate."
derive_revenue = _money_step("discount_amount_ngn", "revenue_ngn")
derive_revenue.__doc__ = "Revenue re-derived from gross sales less the rounded discount."
derive_gross_profit = _money_step("revenue_ngn", "gross_profit_ngn")
derive_gross_profit.__doc__ = "Gross profit re-derived from the rounded revenue less the exported cost."


def flag_returned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's cleaned status and whether it is a return (false for NULL)."""
    return _clean_tx(spark, source_dir).select(*_ROW, "transaction_status", "is_returned")


def derive_achievement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Achievement per target record, NULL unless the target is positive."""
    clean = clean_sheet(spark, source_dir, "fct_monthly_targets", now_utc())
    return clean.select("record_id", "actual_revenue_ngn", "target_revenue_ngn", "achievement_pct")


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four exported date columns parsed to calendar dates."""
    specs = (
        ("fct_transactions", "transaction_id", "transaction_date"),
        ("dim_distributors", "distributor_id", "onboarding_date"),
        ("dim_salespersons", "salesperson_id", "hire_date"),
        ("dim_date", "date", "date"),
    )
    parts = [
        read_sheet(spark, source_dir, t).select(
            F.lit(t).alias("table_name"),
            F.col(k).cast("string").alias("key"),
            F.lit(c).alias("column_name"),
            F.to_date(F.col(c)).alias("parsed_date"),
        )
        for t, k, c in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coerce_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exported flag as text and as the boolean it parses to."""
    specs = (
        ("dim_products", "product_id", "is_active", parse_flag),
        ("dim_distributors", "distributor_id", "is_active", parse_flag),
        ("dim_date", "date", "is_weekend", parse_01_flag),
        ("dim_date", "date", "is_month_end", parse_01_flag),
    )
    parts = [
        read_sheet(spark, source_dir, t).select(
            F.lit(t).alias("table_name"),
            F.col(k).cast("string").alias("key"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("source_value"),
            parse(F.col(c)).alias("flag"),
        )
        for t, k, c, parse in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coerce_discount_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's discount rate as a double on the 0-100 scale."""
    return _clean_tx(spark, source_dir).select(*_ROW, "discount_pct")


def stamp_loaded_at(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned sheet: its rows and the single load time they share."""
    ts = now_utc()
    parts = [
        clean_sheet(spark, source_dir, t, ts).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("loaded_at").alias("loaded_at"),
            F.count_distinct("loaded_at").alias("distinct_load_times"),
        ).select(F.lit(t).alias("table_name"), "rows", "loaded_at", "distinct_load_times")
        for t in ("fct_transactions", "fct_monthly_targets", "dim_products", "dim_distributors", "dim_salespersons", "dim_date")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- projections and filters --------------------------------------------------------
def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target months projected to the columns the performance mart uses."""
    return _stg(spark, source_dir, "stg_monthly_targets").select(
        "salesperson_id", "year", "month", "month_start_date", "region",
        "target_revenue_ngn", "actual_revenue_ngn", "achievement_pct",
    )


def exclude_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines that are not returns (Pending counts)."""
    return _kept(_stg(spark, source_dir, "stg_transactions"))


def exclude_unattributed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines that have a distributor."""
    return _stg(spark, source_dir, "stg_transactions").where(~F.col("has_missing_distributor"))


def filter_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Staged lines of one calendar year, as a date range that reaches the scan."""
    d = F.col("transaction_date")
    return _stg(spark, source_dir, "stg_transactions").where(
        (d >= F.lit(date(year, 1, 1))) & (d < F.lit(date(year + 1, 1, 1)))
    )


def filter_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept staged lines from 2024-06-01 up to but excluding 2024-10-01."""
    d = F.col("transaction_date")
    return _kept(_stg(spark, source_dir, "stg_transactions")).where(
        (d >= F.lit(date(2024, 6, 1))) & (d < F.lit(date(2024, 10, 1)))
    )


def filter_after_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region-months of the third quarter of 2024 whose growth is defined."""
    return reports.region_growth_in_quarter().run(
        spark,
        transactions=_stg(spark, source_dir, "stg_transactions"),
        distributors=_stg(spark, source_dir, "stg_distributors"),
    )


# -- joins -----------------------------------------------------------------------------
def join_inner_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept lines with their product; lines of unknown products drop."""
    p = _stg(spark, source_dir, "stg_products").select("product_id", "product_name", "category")
    return _kept(_stg(spark, source_dir, "stg_transactions")).join(p, "product_id", "inner")


def join_left_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed lines with their distributor; unknown ids keep NULL attributes."""
    d = _stg(spark, source_dir, "stg_distributors").select("distributor_id", "distributor_name", "region", "outlet_type")
    lines = _stg(spark, source_dir, "stg_transactions").where(~F.col("has_missing_distributor"))
    return lines.join(d, "distributor_id", "left")


def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line with its distributor and then its product, both left joins."""
    d = _stg(spark, source_dir, "stg_distributors").select("distributor_id", "distributor_name", "region", "outlet_type")
    p = _stg(spark, source_dir, "stg_products").select("product_id", "product_name", "category")
    return _stg(spark, source_dir, "stg_transactions").join(d, "distributor_id", "left").join(p, "product_id", "left")


def _monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _kept(_stg(spark, source_dir, "stg_transactions")).groupBy(
        "salesperson_id", month_start(F.col("transaction_date")).alias("month_start_date")
    ).agg(
        F.sum("revenue_ngn").alias("revenue_ngn"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("gross_profit_ngn").alias("gross_profit_ngn"),
    )


def join_targets_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each target record with the kept sales of its salesperson and month."""
    targets = _stg(spark, source_dir, "stg_monthly_targets").select(
        "record_id", "salesperson_id", "month_start_date", "target_revenue_ngn", "actual_revenue_ngn"
    )
    return targets.join(_monthly_sales(spark, source_dir), ["salesperson_id", "month_start_date"], "left")


def join_anti_new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook sale lines whose id is not in the stored transactions table."""
    store = Store.scratch(spark)
    loading.load_incremental(store, "fct_transactions", _clean_tx(spark, source_dir), "transaction_id")
    batch = workbooks.workbook_transactions(workbook_files(spark, source_dir), now_utc())
    return loading.new_rows(batch, loading.stored_keys(store, "fct_transactions", "transaction_id"), "transaction_id")


# -- aggregates -------------------------------------------------------------------------
def agg_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept revenue and units per product and month; NULL keys form groups."""
    return _kept(_stg(spark, source_dir, "stg_transactions")).groupBy(
        "product_id", month_start(F.col("transaction_date")).alias("month_start")
    ).agg(F.sum("revenue_ngn").alias("revenue_ngn"), F.sum("quantity").alias("units"))


def agg_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows and rows with an achievement, per salesperson."""
    return _stg(spark, source_dir, "stg_monthly_targets").groupBy("salesperson_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("achievement_pct").alias("rows_with_achievement")
    )


def agg_avg_min_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean (exact, half-up), minimum and maximum achievement per salesperson."""
    per = _stg(spark, source_dir, "stg_monthly_targets").groupBy("salesperson_id").agg(
        F.sum("achievement_pct").alias("s"), F.count("achievement_pct").alias("n"),
        F.min("achievement_pct").alias("min_achievement_pct"), F.max("achievement_pct").alias("max_achievement_pct"),
    )
    return per.select(
        "salesperson_id",
        round_ratio("CAST(s * 100 AS DECIMAL(38,0))", "n * 100").cast("decimal(12,2)").alias("avg_achievement_pct"),
        "min_achievement_pct",
        "max_achievement_pct",
    )


def _per_distributor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stg(spark, source_dir, "stg_transactions").groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_returned")).alias("returned_transactions"),
        F.sum(F.when(~F.col("is_returned"), F.col("revenue_ngn"))).alias("kept_revenue_ngn"),
    )


def agg_conditional_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines per distributor, 0 when none."""
    return _per_distributor(spark, source_dir).select("distributor_id", "transactions", "returned_transactions")


def agg_conditional_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept revenue per distributor, NULL when every line is a return."""
    return _per_distributor(spark, source_dir).select("distributor_id", "kept_revenue_ngn")


def agg_ratio_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate per distributor, exact and rounded half away from zero."""
    return _per_distributor(spark, source_dir).select(
        "distributor_id",
        "transactions",
        "returned_transactions",
        round_ratio("returned_transactions * 100", "transactions").cast("decimal(5,2)").alias("return_rate_pct"),
    )


def agg_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept revenue, lines and profit per salesperson and month."""
    return _monthly_sales(spark, source_dir)


# -- windows and scalar functions -----------------------------------------------------
def window_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in reported actuals from each salesperson's previous target row."""
    t = _stg(spark, source_dir, "stg_monthly_targets").select(
        "record_id", "salesperson_id", "month_start_date", "actual_revenue_ngn"
    )
    order = [F.col("month_start_date").asc_nulls_first(), F.col("record_id").asc_nulls_first()]
    with_prev = lag_by_position(t, ["salesperson_id"], order, "actual_revenue_ngn", "_prev")
    return with_prev.select(
        "record_id", "salesperson_id", "month_start_date", "actual_revenue_ngn",
        (F.col("actual_revenue_ngn") - F.col("_prev")).alias("change_ngn"),
    )


def fn_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's sale date and the first day of its month."""
    return _stg(spark, source_dir, "stg_transactions").select(
        "transaction_id", "transaction_date", month_start(F.col("transaction_date")).alias("month_start")
    )


def fn_make_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each target record's year, month and the date of the month's first day."""
    return _stg(spark, source_dir, "stg_monthly_targets").select("record_id", "year", "month", "month_start_date")


def fn_extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's sale date and its year."""
    return _stg(spark, source_dir, "stg_transactions").select(
        "transaction_id", "transaction_date", F.year("transaction_date").alias("year")
    )


def fn_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported actuals rounded to whole naira, half away from zero."""
    return _stg(spark, source_dir, "stg_monthly_targets").select(
        "record_id", "actual_revenue_ngn", F.round("actual_revenue_ngn", 0).alias("actual_revenue_rounded")
    )


def fn_coalesce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verified revenue per target record, 0 when no kept sale matches."""
    joined = join_targets_to_sales(spark, source_dir)
    return joined.select(
        "record_id",
        F.coalesce(F.col("revenue_ngn"), F.lit(0)).cast("decimal(28,2)").alias("verified_txn_revenue_ngn"),
        F.coalesce(F.col("transactions"), F.lit(0)).alias("total_transactions"),
    )


def fn_nullif(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual over target per record, NULL when the target is 0."""
    t = _stg(spark, source_dir, "stg_monthly_targets")
    return t.select(
        "record_id", "actual_revenue_ngn", "target_revenue_ngn",
        (F.col("actual_revenue_ngn") / F.nullif(F.col("target_revenue_ngn"), F.lit(0))).alias("actual_over_target"),
    )


def fn_case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's return indicator as 1 or 0."""
    return _clean_tx(spark, source_dir).select(
        *_ROW, F.when(F.col("is_returned"), F.lit(1)).otherwise(F.lit(0)).alias("returned")
    )
