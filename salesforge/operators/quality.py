"""Declarative data-quality checks over the model layers.

Each check returns the violations as a DataFrame; the report reduces the 41
declared checks to one row each and reads a model once for all of them, or
twice where ids must be unique beside other checks by value.  Nothing is
collected except the final 41-row report.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.operators.cleaning import ACCEPTED_STATUSES

log = logging.getLogger(__name__)

# Declared not-null checks: model -> columns (30 in all).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "stg_transactions": ("transaction_id", "product_id", "salesperson_id", "revenue_ngn"),
    "stg_products": ("product_id", "category", "is_active"),
    "stg_distributors": ("distributor_id", "region"),
    "stg_salespersons": ("salesperson_id",),
    "stg_monthly_targets": ("record_id", "salesperson_id", "achievement_pct"),
    "stg_date_table": ("date",),
    "sales_performance": ("salesperson_id", "month_start_date", "achievement_pct", "target_revenue_ngn"),
    "distributor_summary": ("return_rate_pct",),
    "top_products": ("product_id", "total_revenue_ngn"),
    "region_mom_growth": ("region", "mom_growth_pct"),
    "salesperson_achievement": ("salesperson_id", "avg_achievement_pct"),
    "distributor_return_rate": ("distributor_id", "return_rate_pct"),
    "rolling_revenue": ("category", "month_start", "rolling_3m_revenue_ngn"),
}

# Declared unique checks: (model, column), 7 in all.
UNIQUE: tuple[tuple[str, str], ...] = (
    ("stg_transactions", "transaction_id"),
    ("stg_products", "product_id"),
    ("stg_distributors", "distributor_id"),
    ("stg_salespersons", "salesperson_id"),
    ("stg_monthly_targets", "record_id"),
    ("stg_date_table", "date"),
    ("salesperson_achievement", "salesperson_id"),
)

# Declared relationships: (model, column, parent model, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_transactions", "product_id", "stg_products", "product_id"),
    ("stg_transactions", "salesperson_id", "stg_salespersons", "salesperson_id"),
    ("stg_monthly_targets", "salesperson_id", "stg_salespersons", "salesperson_id"),
)

# Declared accepted values: (model, column, values).
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_transactions", "transaction_status", ACCEPTED_STATUSES),
)


class DataQualityError(RuntimeError):
    """Raised after the report is complete when any check failed; carries the report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_failures(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, failures): NULLs per declared not-null column,
    one aggregation per model.  Empty text is not NULL."""
    parts = []
    for model, columns in NOT_NULL.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        long = counts.unpivot([], list(columns), "column_name", "failures")
        parts.append(long.select(F.lit(model).alias("model"), "column_name", "failures"))
    return _union(parts)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values that occur in more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def unique_failures(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, failures): distinct values repeated, per unique check."""
    parts = [
        repeated_values(models[m], c).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), "failures"
        )
        for m, c in UNIQUE
    ]
    return _union(parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value (exact text);
    every repeated child row counts."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def relationship_failures(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, parent_model, parent_column, failures) per relationship."""
    parts = [
        orphans(models[m], c, models[pm], pc).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(m).alias("model"),
            F.lit(c).alias("column_name"),
            F.lit(pm).alias("parent_model"),
            F.lit(pc).alias("parent_column"),
            "failures",
        )
        for m, c, pm, pc in RELATIONSHIPS
    ]
    return _union(parts)


def unaccepted_values(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, value, rows): each distinct non-NULL value
    outside the accepted list, with how many rows carry it."""
    parts = []
    for m, c, values in ACCEPTED_VALUES:
        bad = models[m].where(F.col(c).isNotNull() & ~F.col(c).isin(*values))
        parts.append(
            bad.groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "rows")
        )
    return _union(parts)


def _model_checks(models: dict[str, DataFrame], model: str) -> DataFrame:
    """The declared checks of a model but for the unique ones of a model with
    foreign keys or accepted values: (model, column_name, check, failures).

    The model is read once.  Its rows are first counted by the checked values,
    so parents are joined to one row for each combination of values."""
    parents = [(c, models[pm], pc) for m, c, pm, pc in RELATIONSHIPS if m == model]
    accepted = [(c, values) for m, c, values in ACCEPTED_VALUES if m == model]
    unique = [] if parents or accepted else [c for m, c in UNIQUE if m == model]
    by = [c for c, *_ in parents + accepted] + unique
    empty = [c for c in NOT_NULL.get(model, ()) if c not in by]
    counted = models[model].groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in empty]
    )
    for c, parent, key in parents:
        known = parent.select(F.col(key).alias(f"_key_{c}")).where(F.col(f"_key_{c}").isNotNull()).distinct()
        counted = counted.join(known, F.col(c) == F.col(f"_key_{c}"), "left")

    def rows(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_rows")))

    failures = {("not_null", c): F.sum(f"_null_{c}") if c in empty else rows(F.col(c).isNull()) for c in NOT_NULL.get(model, ())}
    failures |= {("unique", c): F.count_if(F.col(c).isNotNull() & (F.col("_rows") > 1)) for c in unique}
    failures |= {("relationships", c): rows(F.col(c).isNotNull() & F.col(f"_key_{c}").isNull()) for c, *_ in parents}
    failures |= {("accepted_values", c): F.count_distinct(F.when(~F.col(c).isin(*values), F.col(c))) for c, values in accepted}
    found = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check"), F.coalesce(n, F.lit(0)).cast("bigint").alias("failures"))
        for (check, c), n in failures.items()
    ])
    return counted.agg(found.alias("found")).select(F.lit(model).alias("model"), F.inline("found"))


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """All 41 declared checks: (model, column_name, check, failures, passed).
    For accepted values, failures is the number of distinct offending values."""
    grouped = {m for m, *_ in RELATIONSHIPS + ACCEPTED_VALUES}
    repeated = [
        repeated_values(models[m], c).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit("unique").alias("check"), "failures"
        )
        for m, c in UNIQUE
        if m in grouped
    ]
    report = _union([_model_checks(models, m) for m in NOT_NULL] + repeated)
    return report.withColumn("passed", F.col("failures") == 0)


def settle_report(report: DataFrame) -> DataFrame:
    """Evaluate the report once (41 rows) and return the fixed result."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def enforce(report: DataFrame) -> DataFrame:
    """Fail the run when any check failed, after the report is complete.
    Returns the report when every check passed."""
    failed = [r for r in report.collect() if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check']}({r['model']}.{r['column_name']})={r['failures']}" for r in failed)
        raise DataQualityError(f"{len(failed)} of the declared checks failed: {names}", report)
    return report


def row_checks(known_product: Column, known_rep: Column, repeated: Column | None = None) -> Column:
    """The checks that a typed transaction row breaks, as an array of (check,
    column_name).  The caller says whether its product and salesperson are
    known, and whether its id is ``repeated``."""

    def broken(cond: Column, check: str, column: str) -> Column:
        return F.when(cond, F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name")))

    status = F.col("transaction_status")
    checks = F.array(
        *[broken(F.col(c).isNull(), "not_null", c) for c in NOT_NULL["stg_transactions"]],
        broken(F.lit(False) if repeated is None else repeated, "unique", "transaction_id"),
        broken(F.col("product_id").isNotNull() & ~known_product, "relationships", "product_id"),
        broken(F.col("salesperson_id").isNotNull() & ~known_rep, "relationships", "salesperson_id"),
        broken(status.isNotNull() & ~status.isin(*ACCEPTED_STATUSES), "accepted_values", "transaction_status"),
    )
    return F.filter(checks, lambda c: c.isNotNull())


def violations_detail(
    transactions: DataFrame, products: DataFrame, salespersons: DataFrame
) -> DataFrame:
    """One row per (staged transaction row, broken row-level check):
    transaction_id, extracted_at, check, column_name.  ``transactions`` is
    the typed fact with ``extracted_at`` kept."""
    repeated = repeated_values(transactions, "transaction_id").select(
        F.col("transaction_id").alias("_dup_id"), F.lit(True).alias("_dup")
    )
    known_products = products.select(F.col("product_id").alias("_pid")).where(
        F.col("_pid").isNotNull()
    ).distinct().withColumn("_known_product", F.lit(True))
    known_reps = salespersons.select(F.col("salesperson_id").alias("_sid")).where(
        F.col("_sid").isNotNull()
    ).distinct().withColumn("_known_rep", F.lit(True))
    flagged = (
        transactions.join(repeated, F.col("transaction_id") == F.col("_dup_id"), "left")
        .join(known_products, F.col("product_id") == F.col("_pid"), "left")
        .join(known_reps, F.col("salesperson_id") == F.col("_sid"), "left")
    )

    hits = row_checks(F.col("_known_product").isNotNull(), F.col("_known_rep").isNotNull(), F.col("_dup").isNotNull())
    return flagged.select("transaction_id", "extracted_at", F.explode(hits).alias("b")).select(
        "transaction_id", "extracted_at", "b.check", "b.column_name"
    )
