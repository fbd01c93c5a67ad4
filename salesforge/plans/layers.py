"""Building the model layers from the raw tables.

Staging models are written once as tables; marts and gold read the stored
staging tables, so the expensive cleaning casts run once per build and every
later model scans only the Parquet columns it needs.  Marts are tables and
gold reports are persistent views over staging, evaluated when read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.operators import marts, reports
from salesforge.operators.staging import STAGING_MODELS, clustered
from salesforge.plans.loading import RAW, collect_summary
from salesforge.sources.store import Store

_SALES_INPUTS = ("stg_transactions", "stg_distributors", "stg_products")

# Each mart: the staging models that it is built from, and how.
MARTS = {
    "sales_performance": (
        ("stg_monthly_targets", "stg_salespersons", "stg_transactions"),
        lambda run_ts, targets, reps, sales: marts.sales_performance(targets, reps, sales),
    ),
    "distributor_summary": (_SALES_INPUTS, lambda run_ts, *staging: marts.distributor_summary(*staging, run_ts)),
    "product_summary": (_SALES_INPUTS, lambda run_ts, *staging: marts.product_summary(*staging)),
}
MART_MODELS = tuple(MARTS)


def build_staging(store: Store, names: tuple[str, ...] = tuple(STAGING_MODELS)) -> dict[str, DataFrame]:
    """Write the named staging tables (default: all six) from the raw layer."""
    store.ensure_namespace("staging")
    built = {}
    for name in names:
        raw_table, model = STAGING_MODELS[name]
        built[name] = store.overwrite("staging", name, clustered(name, model(store.read(RAW, raw_table))))
    return built


def build_marts(
    store: Store, staging: dict[str, DataFrame], run_ts: datetime | None = None, names: tuple[str, ...] = MART_MODELS
) -> dict[str, DataFrame]:
    """Write the named mart tables (default: all three) from the stored staging tables."""
    store.ensure_namespace("marts")
    built = {}
    for name in names:
        inputs, model = MARTS[name]
        built[name] = store.overwrite("marts", name, model(run_ts, *[staging[i] for i in inputs]))
    return built


def build_model(store: Store, name: str, run_ts: datetime | None = None) -> DataFrame:
    """Rebuild one model and the staging models that it is built from, out of
    the stored raw tables.  Everything else keeps its files.  An unknown name
    or an absent raw table raises ``LookupError``, naming it, before anything
    is written."""
    if name in STAGING_MODELS:
        inputs = (name,)
    elif name in MARTS:
        inputs = MARTS[name][0]
    elif name in reports.GOLD_REPORTS:
        inputs = tuple(dict.fromkeys(reports.RELATION_TABLES[r] for r in reports.GOLD_REPORTS[name].relations))
    else:
        raise LookupError(f"there is no model {name!r}; known are {', '.join([*STAGING_MODELS, *MARTS, *reports.GOLD_REPORTS])}")
    for raw_table in (STAGING_MODELS[i][0] for i in inputs):
        if not store.exists(RAW, raw_table):
            raise LookupError(f"model {name} needs the table {store.namespace(RAW)}.{raw_table}, which does not exist")
    staging = build_staging(store, inputs)
    if name in staging:
        return staging[name]
    if name in MARTS:
        return build_marts(store, staging, run_ts, (name,))[name]
    return define_gold(store, {name: reports.GOLD_REPORTS[name]})[name]


def define_gold(store: Store, gold: dict[str, reports.Report] | None = None) -> dict[str, DataFrame]:
    """Define the gold reports as views over the staging tables."""
    store.ensure_namespace("gold")
    tables = {rel: store.qualified("staging", t) for rel, t in reports.RELATION_TABLES.items()}
    out = {}
    for name, report in (gold or reports.GOLD_REPORTS).items():
        out[name] = store.define_view("gold", name, report.text(**tables))
    return out


def build_models(store: Store, staging: dict[str, DataFrame], run_ts: datetime | None = None) -> dict[str, dict[str, DataFrame]]:
    """Write the marts and define the gold views over stored staging tables;
    returns every model by layer."""
    return {
        "staging": staging,
        "marts": build_marts(store, staging, run_ts),
        "gold": define_gold(store),
    }


def materialize_layers(store: Store, run_ts: datetime | None = None) -> DataFrame:
    """Rebuild every model in full, upstream first: staging tables, mart
    tables, gold views.  Returns one row per model: namespace, name, kind
    and row count."""
    ts = run_ts if run_ts is not None else datetime.now(timezone.utc)
    built = build_models(store, build_staging(store), ts)
    parts = []
    for layer, kind in (("staging", "table"), ("marts", "table"), ("gold", "view")):
        for name, df in built[layer].items():
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(store.namespace(layer)).alias("namespace"),
                    F.lit(name).alias("name"),
                    F.lit(kind).alias("kind"),
                    "row_count",
                )
            )
    return collect_summary(store, parts)
