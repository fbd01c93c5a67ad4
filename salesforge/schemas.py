"""Declared schemas of the six export sheets and of the layers built on them.

Sheets are read against these declarations and never inferred.  The raw
types are those of the export; staging fixes the warehouse types (money as
``decimal(18,2)``, dates as DATE, counts as INT).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(ddl: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` with simple types; usable
    before any Spark session exists."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Raw export sheets after header normalisation, in export column order.
RAW_SCHEMAS: dict[str, StructType] = {
    "fct_transactions": schema(
        "transaction_id string, transaction_date timestamp_ntz, product_id string, "
        "distributor_id string, salesperson_id string, quantity bigint, "
        "unit_price_ngn double, discount_pct double, discount_amount_ngn double, "
        "revenue_ngn double, cogs_ngn double, gross_profit_ngn double, "
        "payment_method string, delivery_status string, transaction_status string, "
        "notes string, extracted_at timestamp"
    ),
    "fct_monthly_targets": schema(
        "record_id string, salesperson_id string, year bigint, month bigint, region string, "
        "target_revenue_ngn double, actual_revenue_ngn double, achievement_pct double"
    ),
    "dim_products": schema(
        "product_id string, product_name string, category string, unit_price_ngn double, "
        "unit_cost_ngn double, pack_size bigint, is_active string"
    ),
    "dim_distributors": schema(
        "distributor_id string, distributor_name string, region string, city string, "
        "outlet_type string, onboarding_date timestamp_ntz, is_active string"
    ),
    "dim_salespersons": schema(
        "salesperson_id string, salesperson_name string, region string, team string, "
        "hire_date timestamp_ntz, monthly_target_ngn double"
    ),
    "dim_date": schema(
        "date timestamp_ntz, year bigint, quarter bigint, month bigint, month_name string, "
        "week bigint, day_of_week string, is_weekend bigint, is_month_end bigint"
    ),
}

# The six sheets every workbook should carry after its cover sheet, and their tables.
SHEET_TABLES: dict[str, str] = {
    "Transactions": "fct_transactions",
    "Products": "dim_products",
    "Distributors": "dim_distributors",
    "Salespersons": "dim_salespersons",
    "Monthly_Targets": "fct_monthly_targets",
    "Date_Table": "dim_date",
}
EXPECTED_SHEETS: tuple[str, ...] = tuple(SHEET_TABLES)


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is loaded: its key and whether it is replaced or
    appended insert-only by key."""

    name: str
    key: str
    mode: str  # "replace" or "append_new_keys"


# Load order of the star schema: dimensions first, then facts.
STAR_SCHEMA: tuple[TableSpec, ...] = (
    TableSpec("dim_products", "product_id", "replace"),
    TableSpec("dim_distributors", "distributor_id", "replace"),
    TableSpec("dim_salespersons", "salesperson_id", "replace"),
    TableSpec("dim_date", "date", "replace"),
    TableSpec("fct_transactions", "transaction_id", "append_new_keys"),
    TableSpec("fct_monthly_targets", "record_id", "append_new_keys"),
)
