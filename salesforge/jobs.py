"""Runnable jobs: each takes a Spark session and the folder holding one
day's export tables (``{source_dir}/{table}.parquet``) and returns its
result as a DataFrame.

Jobs that publish tables write them to a store.  Without an explicit
``store`` they use a new scratch store in the shared folder named by
``spark.checkpoint.dir``, so a job always starts from an empty store.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators import (
    analyses,
    approximate,
    baskets,
    cleaning,
    curation,
    forecast,
    marts,
    profiling,
    quality,
    reports,
    workbooks,
)
from salesforge.operators.staging import STAGING_MODELS, clustered
from salesforge.plans import backfill, layers, loading, mart_updates, refresh, workbook_load
from salesforge.schemas import STAR_SCHEMA
from salesforge.session import written_once
from salesforge.sources.sheets import read_sheet
from salesforge.sources.store import Store
from salesforge.sources.workbooks import scan_workbooks

TABLE_SPECS = {s.name: s for s in STAR_SCHEMA}


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def clean_sheet(spark: SparkSession, source_dir: str, table: str, run_ts: datetime) -> DataFrame:
    return cleaning.CLEANERS[table](read_sheet(spark, source_dir, table), run_ts)


# -- cleaning ----------------------------------------------------------------
def clean_transactions(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Cleaned transactions; logs the missing-distributor and status warnings."""
    clean = clean_sheet(spark, source_dir, "fct_transactions", run_ts or now_utc())
    cleaning.warn_transactions(clean)
    return clean


def clean_products(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return clean_sheet(spark, source_dir, "dim_products", run_ts or now_utc())


def clean_distributors(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return clean_sheet(spark, source_dir, "dim_distributors", run_ts or now_utc())


def clean_salespersons(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return clean_sheet(spark, source_dir, "dim_salespersons", run_ts or now_utc())


def clean_monthly_targets(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return clean_sheet(spark, source_dir, "fct_monthly_targets", run_ts or now_utc())


def clean_date_table(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return clean_sheet(spark, source_dir, "dim_date", run_ts or now_utc())


def unexpected_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned statuses outside the accepted three, NULL included; logged as a warning."""
    clean = clean_sheet(spark, source_dir, "fct_transactions", now_utc())
    cleaning.warn_transactions(clean)
    return cleaning.unexpected_statuses(clean)


def missing_distributor_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows without a distributor; logged as a warning."""
    clean = clean_sheet(spark, source_dir, "fct_transactions", now_utc())
    cleaning.warn_transactions(clean)
    return cleaning.missing_distributor_count(clean)


# -- raw loads and staging ---------------------------------------------------
def _load_raw(spark, source_dir, tables, run_ts, store: Store | None = None) -> Store:
    """Clean the named sheets and load them into the raw layer of ``store``
    (a new scratch store by default)."""
    store = store or Store.scratch(spark)
    for t in tables:
        loading.load_table(store, TABLE_SPECS[t], clean_sheet(spark, source_dir, t, run_ts))
    return store


def _staged(spark, source_dir, models, run_ts, store: Store | None = None) -> tuple[Store, dict[str, DataFrame]]:
    """Write the named staging models of a store from the export.

    Into a new (empty) store the raw load of a whole batch stores exactly
    the cleaned batch, so staging is computed from the cleaned sheets
    directly instead of writing and re-reading the raw tables.  With an
    existing store the sheets are loaded into its raw layer first."""
    if store is not None:
        _load_raw(spark, source_dir, [STAGING_MODELS[m][0] for m in models], run_ts, store)
        sources = {m: store.read(loading.RAW, STAGING_MODELS[m][0]) for m in models}
    else:
        store = Store.scratch(spark)
        sources = {m: clean_sheet(spark, source_dir, STAGING_MODELS[m][0], run_ts) for m in models}
    store.ensure_namespace("staging")
    built = {}
    for m in models:
        model = STAGING_MODELS[m][1]
        built[m] = store.overwrite("staging", m, clustered(m, model(sources[m])))
    return store, built


def _stg_job(model: str):
    def job(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
        _, built = _staged(spark, source_dir, [model], run_ts or now_utc())
        return built[model]

    job.__name__ = model
    job.__doc__ = f"Write staging.{model} from the export and return the stored table."
    return job


stg_transactions = _stg_job("stg_transactions")
stg_products = _stg_job("stg_products")
stg_distributors = _stg_job("stg_distributors")
stg_salespersons = _stg_job("stg_salespersons")
stg_monthly_targets = _stg_job("stg_monthly_targets")
stg_date_table = _stg_job("stg_date_table")


# -- marts -------------------------------------------------------------------
def sales_performance(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Write marts.sales_performance and return it."""
    store, s = _staged(
        spark, source_dir, ["stg_monthly_targets", "stg_salespersons", "stg_transactions"], run_ts or now_utc()
    )
    store.ensure_namespace("marts")
    df = marts.sales_performance(s["stg_monthly_targets"], s["stg_salespersons"], s["stg_transactions"])
    return store.overwrite("marts", "sales_performance", df)


def distributor_summary(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Write marts.distributor_summary and return it, highest revenue first."""
    ts = run_ts or now_utc()
    store, s = _staged(spark, source_dir, ["stg_transactions", "stg_distributors", "stg_products"], ts)
    store.ensure_namespace("marts")
    df = marts.distributor_summary(s["stg_transactions"], s["stg_distributors"], s["stg_products"], ts)
    return store.overwrite("marts", "distributor_summary", df).orderBy(F.desc_nulls_last("total_revenue_ngn"))


def product_summary(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Write marts.product_summary and return it."""
    store, s = _staged(
        spark, source_dir, ["stg_transactions", "stg_distributors", "stg_products"], run_ts or now_utc()
    )
    store.ensure_namespace("marts")
    df = marts.product_summary(s["stg_transactions"], s["stg_distributors"], s["stg_products"])
    return store.overwrite("marts", "product_summary", df)


# -- gold reports ------------------------------------------------------------
def _gold_job(report: reports.Report):
    models = [reports.RELATION_TABLES[r] for r in report.relations]

    def job(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
        store, _ = _staged(spark, source_dir, models, run_ts or now_utc())
        return layers.define_gold(store, {report.name: report})[report.name]

    job.__name__ = report.name
    job.__doc__ = f"Stage the export and define the view gold.{report.name}."
    return job


top_products = _gold_job(reports.top_products())
region_mom_growth = _gold_job(reports.region_mom_growth())
salesperson_achievement = _gold_job(reports.salesperson_achievement())
distributor_return_rate = _gold_job(reports.distributor_return_rate())
rolling_revenue = _gold_job(reports.rolling_revenue())


def _staged_report(report: reports.Report):
    models = [reports.RELATION_TABLES[r] for r in report.relations]

    def job(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
        s = _staged_frames(spark, source_dir, models, run_ts)
        frames = {rel: s[reports.RELATION_TABLES[rel]] for rel in report.relations}
        return report.run(spark, **frames)

    job.__name__ = report.name
    job.__doc__ = f"Evaluate the {report.name} report over the export, without writing a table."
    return job


region_mom_growth_all = _staged_report(reports.region_mom_growth_all())


def distributor_return_ranking(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Rank every attributed distributor of the export by return rate."""
    s = _staged_frames(spark, source_dir, ["stg_transactions", "stg_distributors"], run_ts)
    return reports.distributor_return_ranking(spark, s["stg_transactions"], s["stg_distributors"])


# -- loads ---------------------------------------------------------------------
def load_replace_dimension(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Replace raw.dim_products with the cleaned products sheet; returns the stored table."""
    batch = clean_sheet(spark, source_dir, "dim_products", run_ts or now_utc())
    stored = loading.load_replace(Store.scratch(spark), "dim_products", batch)
    return stored if stored is not None else spark.createDataFrame([], batch.schema)


def load_incremental_transactions(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Append unseen transaction ids to raw.fct_transactions; returns the stored table."""
    batch = clean_sheet(spark, source_dir, "fct_transactions", run_ts or now_utc())
    stored, _ = loading.load_incremental(Store.scratch(spark), "fct_transactions", batch, "transaction_id")
    return stored


def load_incremental_targets(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Append unseen record ids to raw.fct_monthly_targets; returns the stored table."""
    batch = clean_sheet(spark, source_dir, "fct_monthly_targets", run_ts or now_utc())
    stored, _ = loading.load_incremental(Store.scratch(spark), "fct_monthly_targets", batch, "record_id")
    return stored


def load_star_schema(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Clean the six sheets and load the raw star schema of a new store."""
    ts = run_ts or now_utc()
    cleaned = {t: clean_sheet(spark, source_dir, t, ts) for t in TABLE_SPECS}
    return loading.load_star_schema(Store.scratch(spark), cleaned)


def materialize_layers(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the raw star schema of a new store, then build every model layer."""
    ts = run_ts or now_utc()
    store = Store.scratch(spark)
    cleaned = {t: clean_sheet(spark, source_dir, t, ts) for t in TABLE_SPECS}
    loading.load_star_schema(store, cleaned)
    return layers.materialize_layers(store, ts)


# -- checks and the daily refresh -----------------------------------------------
def _built_store(spark: SparkSession, source_dir: str, run_ts: datetime) -> Store:
    """A new store with every model published: staging tables (from the
    cleaned sheets, as a whole load into an empty store gives), mart tables
    and gold views."""
    store, staging = _staged(spark, source_dir, list(STAGING_MODELS), run_ts)
    layers.build_models(store, staging, run_ts)
    return store


def check_not_null(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """NULL counts of the 30 declared not-null columns."""
    models = refresh.model_tables(_built_store(spark, source_dir, run_ts or now_utc()))
    return quality.not_null_failures(models)


def check_unique(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Repeated-value counts of the 7 declared unique columns."""
    models = refresh.model_tables(_built_store(spark, source_dir, run_ts or now_utc()))
    return quality.unique_failures(models)


def check_relationships(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Orphan counts of the 3 declared relationships."""
    models = ["stg_transactions", "stg_products", "stg_salespersons", "stg_monthly_targets"]
    return quality.relationship_failures(_staged_frames(spark, source_dir, models, run_ts))


def check_accepted_values(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Staged statuses outside the accepted three, with row counts."""
    return quality.unaccepted_values(_staged_frames(spark, source_dir, ["stg_transactions"], run_ts))


def quality_report(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """All 41 checks over a freshly built store.  Raises ``DataQualityError``,
    which carries the complete report, if any fails."""
    return refresh.run_checks(_built_store(spark, source_dir, run_ts or now_utc()), fail_on_error=True)


def daily_refresh(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The end-to-end daily run into a new store; returns the check report.
    Raises ``DataQualityError`` with that report, after everything is
    published, if any check fails."""
    sheets = {t: read_sheet(spark, source_dir, t) for t in TABLE_SPECS}
    return refresh.daily_refresh(Store.scratch(spark), sheets, run_ts or now_utc())


def check_violations_detail(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Every staged transaction row that breaks a row-level check, once per check."""
    ts = run_ts or now_utc()
    typed = STAGING_MODELS["stg_transactions"][1](clean_sheet(spark, source_dir, "fct_transactions", ts), True)
    products = STAGING_MODELS["stg_products"][1](clean_sheet(spark, source_dir, "dim_products", ts))
    reps = STAGING_MODELS["stg_salespersons"][1](clean_sheet(spark, source_dir, "dim_salespersons", ts))
    return quality.violations_detail(typed, products, reps)


# -- profiles ------------------------------------------------------------------
def source_formula_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines whose exported money columns disagree with the re-derived ones."""
    return profiling.source_formula_mismatches(read_sheet(spark, source_dir, "fct_transactions"))


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids on more than one raw row, with versions and export span."""
    return profiling.duplicate_transaction_ids(read_sheet(spark, source_dir, "fct_transactions"))


def staged_frame(spark, source_dir, model, run_ts=None) -> DataFrame:
    raw_table, model_fn = STAGING_MODELS[model]
    return model_fn(clean_sheet(spark, source_dir, raw_table, run_ts or now_utc()))


def _staged_frames(spark, source_dir, models, run_ts=None) -> dict[str, DataFrame]:
    """Staging models that are not written, so a query reads only the columns it needs."""
    ts = run_ts or now_utc()
    return {model: staged_frame(spark, source_dir, model, ts) for model in models}


def restated_target_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salesperson months with more than one target record."""
    return profiling.restated_target_months(staged_frame(spark, source_dir, "stg_monthly_targets"))


def target_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months missing between each salesperson's first and last target month."""
    return profiling.target_month_gaps(staged_frame(spark, source_dir, "stg_monthly_targets"))


def monthly_sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-wide monthly sales summary."""
    return profiling.monthly_sales_overview(staged_frame(spark, source_dir, "stg_transactions"))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late sale lines are exported, per sale month."""
    return profiling.late_arrivals(clean_sheet(spark, source_dir, "fct_transactions", now_utc()))


# -- workbooks -------------------------------------------------------------------
def workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported workbook listing (path, modificationTime, length, content)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/workbook_files.parquet")


def workbook_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-empty row of every sheet after the first, decoded."""
    return scan_workbooks(workbook_files(spark, source_dir))


def missing_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected sheets absent from each workbook; logged as warnings."""
    missing = workbooks.missing_sheets(workbook_files(spark, source_dir))
    workbooks.warn_missing_sheets(missing)
    return missing


def sheet_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of every sheet after the first."""
    return workbooks.sheet_profile(workbook_files(spark, source_dir))


def workbook_header_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw headers of every sheet with their normalised names and collisions."""
    return workbooks.header_map(scan_workbooks(workbook_files(spark, source_dir)))


def workbook_transactions(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The cleaned Transactions sheets of all workbooks."""
    return workbooks.workbook_transactions(workbook_files(spark, source_dir), run_ts or now_utc())


def workbook_star_schema(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Load all six sheets of every workbook into a new store; returns each
    stored record's table, file, row and key."""
    return workbook_load.record_sources(workbook_load.load_workbooks(Store.scratch(spark), workbook_files(spark, source_dir), run_ts))


def workbook_refresh(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The full run from workbooks to the report of the 41 checks, in a new
    store.  Raises ``DataQualityError`` with that report if any check fails."""
    return workbook_load.refresh_from_workbooks(Store.scratch(spark), workbook_files(spark, source_dir), run_ts)


# -- stored tables -----------------------------------------------------------------
def _replayed_store(spark: SparkSession, source_dir: str, run_ts: datetime) -> Store:
    """A new store whose sales were loaded export day by export day."""
    store = Store.scratch(spark)
    backfill.replay_daily_batches(store, clean_sheet(spark, source_dir, "fct_transactions", run_ts))
    return store


def resize_stored_transactions(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Rewrite the sales that many daily loads have stored into files that suit
    their size; returns the stored table."""
    return _replayed_store(spark, source_dir, run_ts or now_utc()).resize(loading.RAW, "fct_transactions")


def withdraw_export(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 31),
    run_ts: datetime | None = None,
) -> DataFrame:
    """Take the exports of some days out of the stored sales, as if they had
    never been loaded; returns the stored table."""
    ts = run_ts or now_utc()
    clean = clean_sheet(spark, source_dir, "fct_transactions", ts)
    return backfill.withdraw_days(_replayed_store(spark, source_dir, ts), clean, first_day, last_day)


def refresh_marts_after_load(
    spark: SparkSession, source_dir: str, since: date = date(2025, 1, 1), run_ts: datetime | None = None
) -> DataFrame:
    """Load the exports from ``since`` on into a store that has the earlier ones,
    and add them to its distributor and product marts; returns what changed."""
    ts, store = run_ts or now_utc(), Store.scratch(spark)
    clean = clean_sheet(spark, source_dir, "fct_transactions", ts)
    _load_raw(spark, source_dir, ["dim_products", "dim_distributors"], ts, store)
    backfill.replay_daily_batches(store, clean.where(F.col("extracted_at") < backfill.midnight(since)))
    mart_updates.update_summaries(store, ts)
    backfill.replay_daily_batches(store, clean)
    return mart_updates.update_summaries(store, ts)


def build_one_model(
    spark: SparkSession, source_dir: str, model: str = "sales_performance", run_ts: datetime | None = None
) -> DataFrame:
    """Rebuild one model from stored raw tables, after loading them."""
    ts = run_ts or now_utc()
    store = _replayed_store(spark, source_dir, ts)
    _load_raw(spark, source_dir, [t for t in TABLE_SPECS if t != "fct_transactions"], ts, store)
    return layers.build_model(store, model, ts)


# -- analyses ----------------------------------------------------------------------
def _typed_sales(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The typed fact with its export times."""
    return STAGING_MODELS["stg_transactions"][1](clean_sheet(spark, source_dir, "fct_transactions", run_ts or now_utc()), True)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale month's kept revenue as known at the end of each export month."""
    return analyses.revenue_restatement(_typed_sales(spark, source_dir))


def quiet_distributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributors' buying rhythm, and who has stopped buying."""
    s = _staged_frames(spark, source_dir, ["stg_transactions", "stg_distributors"])
    return analyses.quiet_distributors(s["stg_transactions"], s["stg_distributors"])


def price_volume_mix(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Each category's change in kept revenue by cause."""
    s = _staged_frames(spark, source_dir, ["stg_transactions", "stg_products"])
    return analyses.price_volume_mix(s["stg_transactions"], s["stg_products"], year)


def products_bought_together(spark: SparkSession, source_dir: str, min_baskets: int = 10) -> DataFrame:
    """Product pairs that distributors often buy on the same day."""
    return baskets.products_bought_together(staged_frame(spark, source_dir, "stg_transactions"), min_baskets)


def assortment_gaps(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """What each distributor's peers buy and it doesn't."""
    s = _staged_frames(spark, source_dir, ["stg_transactions", "stg_distributors", "stg_products"])
    return baskets.assortment_gaps(s["stg_transactions"], s["stg_distributors"], s["stg_products"], k)


def curated_transactions(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Write marts.curated_transactions, the sales that pass every row-level
    check, and marts.quarantined_transactions, the others with their reasons.
    Returns the outcome for each transaction."""
    ts = run_ts or now_utc()
    s = _staged_frames(spark, source_dir, ["stg_products", "stg_salespersons"], ts)
    checked = curation.checked_transactions(_typed_sales(spark, source_dir, ts), s["stg_products"], s["stg_salespersons"])
    checked, store = written_once(checked, "checked-transactions"), Store.scratch(spark)
    passed = F.size("failed_checks") == 0
    store.overwrite("marts", "curated_transactions", checked.where(passed).drop("extracted_at", "product_repaired", "failed_checks"))
    store.overwrite("marts", "quarantined_transactions", checked.where(~passed))
    return checked.select("transaction_id", "extracted_at", "product_id", "product_repaired", "revenue_ngn", "is_returned", "failed_checks")


# -- backfills -------------------------------------------------------------------
def incremental_batches_replay(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Replay the export as daily insert-only batches into a new store."""
    clean = clean_sheet(spark, source_dir, "fct_transactions", run_ts or now_utc())
    return backfill.replay_daily_batches(Store.scratch(spark), clean)


def workbook_backfill(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Load every workbook's transactions, oldest file first, into a new store."""
    ts = run_ts or now_utc()
    return backfill.backfill_workbooks(
        Store.scratch(spark),
        workbook_files(spark, source_dir),
        lambda group: workbooks.workbook_transactions(group, ts),
    )


# -- approximate answers and forecasts ----------------------------------------
def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five products by 2024 kept revenue for very large fact tables."""
    return approximate.approx_top_products(
        staged_frame(spark, source_dir, "stg_transactions"), staged_frame(spark, source_dir, "stg_products")
    )


def approx_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of kept line revenue per category."""
    return approximate.approx_revenue_quantiles(
        staged_frame(spark, source_dir, "stg_transactions"), staged_frame(spark, source_dir, "stg_products")
    )


def approx_distinct_products_per_distributor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate assortment breadth per distributor."""
    return approximate.approx_distinct_products(staged_frame(spark, source_dir, "stg_transactions"))


def category_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months of kept revenue per category from a linear trend."""
    return forecast.category_revenue_forecast(
        staged_frame(spark, source_dir, "stg_transactions"), staged_frame(spark, source_dir, "stg_products")
    )
