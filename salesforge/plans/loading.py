"""Loading cleaned sheets into the raw layer.

Dimensions are replaced wholesale (an empty sheet keeps the stored table);
facts are appended insert-only: a batch row lands only when its key is not
stored yet, NULL keys matching each other, and stored rows are never
updated or deleted.  The key test is a distributed anti-join against the
stored key column; no key set ever reaches the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.schemas import STAR_SCHEMA, TableSpec
from salesforge.sources.store import Store

log = logging.getLogger(__name__)

RAW = "raw"


def stored_keys(store: Store, table: str, key: str) -> DataFrame | None:
    """The key column of a stored table, or None when the table is absent."""
    stored = store.read_or_none(RAW, table)
    return None if stored is None else stored.select(F.col(key).alias("_stored_key"))


def stored_has_null_key(keys: DataFrame) -> bool:
    """Whether the stored key column holds a NULL (a pushed-down IS NULL
    probe that stops at the first hit)."""
    return not keys.where(F.col("_stored_key").isNull()).isEmpty()


def new_rows(batch: DataFrame, keys: DataFrame | None, key: str) -> DataFrame:
    """Batch rows whose key is not among ``keys`` (NULL matches NULL).
    Several batch rows sharing an unseen key all stay.

    The anti-join uses plain equality on the key so that a stored table
    bucketed by it is read without a shuffle; NULL keys, which equality never
    matches, are settled by one probe for a stored NULL."""
    if keys is None:
        return batch
    present = keys.where(F.col("_stored_key").isNotNull())
    fresh = batch.join(present, batch[key] == present["_stored_key"], "left_anti")
    if stored_has_null_key(keys):
        fresh = fresh.where(F.col(key).isNotNull())
    return fresh


@dataclass(frozen=True)
class LoadAudit:
    rows_in: int
    rows_existing: int

    @property
    def rows_new(self) -> int:
        return self.rows_in - self.rows_existing


def audit(batch: DataFrame, keys: DataFrame | None, key: str) -> DataFrame:
    """One row (rows_in, rows_existing, rows_new) for a batch against the
    stored keys, in one job; NULL keys match NULL keys.  The distinct stored
    keys of a bucketed table come without a shuffle."""
    if keys is None:
        counted = batch.agg(F.count(F.lit(1)).alias("rows_in"))
        return counted.select(
            "rows_in", F.lit(0).cast("bigint").alias("rows_existing"), F.col("rows_in").alias("rows_new")
        )
    null_is_stored = F.lit(stored_has_null_key(keys))
    distinct_keys = keys.where(F.col("_stored_key").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    flagged = batch.select(key).join(distinct_keys, batch[key] == distinct_keys["_stored_key"], "left")
    hit = F.col("_hit").isNotNull() | (F.col(key).isNull() & null_is_stored)
    counted = flagged.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(hit).alias("rows_existing"))
    return counted.select(
        "rows_in", "rows_existing", (F.col("rows_in") - F.col("rows_existing")).alias("rows_new")
    )


def load_replace(store: Store, table: str, batch: DataFrame) -> DataFrame | None:
    """Replace a stored dimension with ``batch``, rows and schema.  An empty
    batch leaves the stored table (or its absence) as it was.  Returns the
    stored table, or None when there is none."""
    store.ensure_namespace(RAW)
    if batch.isEmpty():
        log.warning("raw.%s: empty input, stored table kept", table)
        return store.read_or_none(RAW, table)
    return store.overwrite(RAW, table, batch)


def load_incremental(store: Store, table: str, batch: DataFrame, key: str) -> tuple[DataFrame, LoadAudit]:
    """Append the batch rows whose key is not stored yet.  The audit counts
    are taken before the write, since afterwards the stored table would
    already hold the new rows."""
    store.ensure_namespace(RAW)
    keys = stored_keys(store, table, key)
    if keys is None:
        # Nothing is stored, so nothing can exist and the whole batch lands;
        # its size is then the stored table's row count, read from Parquet
        # metadata instead of recomputing the batch.
        stored = store.append(RAW, table, batch)
        result = LoadAudit(stored.count(), 0)
        log.info("raw.%s: %d rows in batch, table was absent; all new", table, result.rows_in)
        return stored, result
    counts = audit(batch, keys, key).first()
    result = LoadAudit(counts["rows_in"], counts["rows_existing"])
    log.info(
        "raw.%s: %d rows in batch, %d already stored, %d new",
        table,
        result.rows_in,
        result.rows_existing,
        result.rows_new,
    )
    if result.rows_new == 0:
        return store.read(RAW, table), result
    return store.append(RAW, table, new_rows(batch, keys, key)), result


def load_table(store: Store, spec: TableSpec, batch: DataFrame) -> DataFrame | None:
    if spec.mode == "replace":
        return load_replace(store, spec.name, batch)
    stored, _ = load_incremental(store, spec.name, batch, spec.key)
    return stored


def load_star_schema(store: Store, cleaned: dict[str, DataFrame]) -> DataFrame:
    """Load the six cleaned sheets into the raw layer, dimensions first, each
    table on its own.  Returns one row per table: name, load mode, key and
    rows stored after the load."""
    store.ensure_namespace(RAW)
    counts = []
    for spec in STAR_SCHEMA:
        stored = load_table(store, spec, cleaned[spec.name])
        rows = (
            stored.agg(F.count(F.lit(1)).alias("rows_stored"))
            if stored is not None
            else store.spark.range(1).select(F.lit(0).cast("bigint").alias("rows_stored"))
        )
        counts.append(
            rows.select(
                F.lit(spec.name).alias("table_name"),
                F.lit(spec.mode).alias("load_mode"),
                F.lit(spec.key).alias("key_column"),
                "rows_stored",
            )
        )
    return collect_summary(store, counts)


def collect_summary(store: Store, parts: list[DataFrame]) -> DataFrame:
    """Union small per-table summaries, evaluate them in one job and return
    the fixed rows, so later loads cannot change a finished report."""
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return store.spark.createDataFrame(summary.collect(), summary.schema)
