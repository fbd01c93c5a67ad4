"""The daily refresh: clean one day's export, load the raw star schema,
rebuild every model layer and run the declared checks.

Like a scheduled run it publishes first and checks afterwards: the check
report is complete before the outcome, and a failing check fails the run
without rolling back the published tables.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from salesforge.operators import cleaning, quality
from salesforge.operators.reports import GOLD_REPORTS
from salesforge.operators.staging import STAGING_MODELS
from salesforge.plans.layers import MART_MODELS, materialize_layers
from salesforge.plans.loading import load_star_schema
from salesforge.sources.store import Store

log = logging.getLogger(__name__)


def model_tables(store: Store) -> dict[str, DataFrame]:
    """Every published model of the store by name: staging and mart tables, gold views."""
    spark = store.spark
    models = {name: store.read("staging", name) for name in STAGING_MODELS}
    models.update({name: store.read("marts", name) for name in MART_MODELS})
    models.update({name: spark.table(store.qualified("gold", name)) for name in GOLD_REPORTS})
    return models


def run_checks(store: Store, fail_on_error: bool = True) -> DataFrame:
    """Evaluate the 41 declared checks over the store's models; raise
    :class:`quality.DataQualityError` afterwards when any failed."""
    report = quality.settle_report(quality.quality_report(model_tables(store)))
    if fail_on_error:
        quality.enforce(report)
    return report


def daily_refresh(
    store: Store,
    sheets: dict[str, DataFrame],
    run_ts: datetime | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Clean the six sheets (with warnings), load raw, rebuild staging, marts
    and gold, then check.  Returns the check report; running it again on the
    same input adds no fact rows."""
    ts = run_ts if run_ts is not None else datetime.now(timezone.utc)
    cleaned = cleaning.clean_all(sheets, ts)
    cleaning.warn_transactions(cleaned["fct_transactions"])
    loaded = load_star_schema(store, cleaned)
    for row in loaded.collect():
        log.info("raw.%s (%s on %s): %d rows", row.table_name, row.load_mode, row.key_column, row.rows_stored)
    built = materialize_layers(store, ts)
    for row in built.collect():
        log.info("%s.%s (%s): %d rows", row.namespace, row.name, row.kind, row.row_count)
    return run_checks(store, fail_on_error)
