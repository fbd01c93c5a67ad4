"""Reading export sheets against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.functions.text import normalise_header
from salesforge.schemas import RAW_SCHEMAS


class MissingColumnError(ValueError):
    """A sheet lacks a column its declaration requires."""


def normalise_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalise_header`; two headers that
    normalise to the same name are an error."""
    names = [normalise_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def conform(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise the headers of a raw sheet and select its declared columns,
    in declared order and types.  Extra columns are dropped, but for those in
    ``keep``; a missing one raises :class:`MissingColumnError` naming it."""
    schema = RAW_SCHEMAS[table]
    df = normalise_headers(df)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnError(f"sheet {table} lacks column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *keep)


def read_sheet(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the exported table ``{source_dir}/{table}.parquet`` as its
    declared schema (see :func:`conform`)."""
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet"), table)


def read_sheets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six export tables of one day, by raw table name."""
    return {t: read_sheet(spark, source_dir, t) for t in RAW_SCHEMAS}
