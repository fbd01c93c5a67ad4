"""Every single-step job on a small made-up export with answers worked out by hand.

The export holds NULL keys, unknown keys and a product that is listed twice.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from salesforge import jobs, steps
from salesforge.schemas import RAW_SCHEMAS

EXPORTED = datetime(2024, 12, 31, tzinfo=timezone.utc)


def _line(key, day, product, distributor, salesperson, quantity, price, pct, cost, status, notes=None):
    # the exported discount, revenue and profit are wrong on purpose: they must be derived anew
    return (key, day, product, distributor, salesperson, quantity, price, pct, -1.0, -1.0, cost, -1.0, "Cash", "Done", status, notes, EXPORTED)


EXPORT = {
    "fct_transactions": [
        _line("T1", datetime(2024, 7, 5, 23, 59), "P1", "D1", "S1", 3, 10.0, 10.0, 20.0, " completed "),
        _line("T2", datetime(2024, 7, 20), "P1", None, "S1", 1, 100.0, 0.0, 60.0, "RETURNED", "torn"),
        _line("T3", datetime(2024, 8, 1), "P9", "D9", "S1", 2, 50.0, 5.0, 95.0, "pending"),
        _line("T4", datetime(2023, 12, 31), "P1", "D1", None, 1, 8.0, 0.0, 3.0, None),
        _line("T5", datetime(2024, 10, 1), "P2", "D2", "S2", 1, 1.0, 0.0, 1.0, "Returned"),
        _line("T6", datetime(2024, 9, 10), "P2", "D1", "S2", 1, 54.0, 0.0, 50.0, "Completed"),
    ],
    "fct_monthly_targets": [
        ("R1", "S1", 2024, 7, " North ", 100.0, 50.5, 1.0),
        ("R2", "S1", 2024, 8, "North", 0.0, 70.0, 1.0),
        ("R3", "S1", 2024, 9, "North", 40.0, 30.0, 1.0),
        ("R4", None, 2024, 7, None, 10.0, None, 1.0),
    ],
    "dim_products": [
        ("P1", "Soap", "Care", 10.0, 5.0, 6, "Yes"),
        ("P1", "Soap", "Care", 10.0, 5.0, 12, "No"),
        ("P2", "Rice", "Food", 1.0, 1.0, 1, "maybe"),
    ],
    "dim_distributors": [
        ("D1", "One", " North\t", "Kano", "Retail", datetime(2020, 2, 29), "true"),
        ("D2", "Two", "South", "Lagos", "Retail", None, None),
    ],
    "dim_salespersons": [("S1", "Ada", "North ", "A", datetime(2021, 1, 1), 5.0), ("S2", "Obi", None, "B", None, None)],
    "dim_date": [(datetime(2024, 8, 31), 2024, 3, 8, "August", 35, "Saturday", 1, 1), (datetime(2024, 9, 2), 2024, 3, 9, "September", 36, "Monday", 0, None)],
}


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("export"))
    for table, rows in EXPORT.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


def _plain(value):
    return float(value) if isinstance(value, Decimal) else value


# job, columns to look at, expected rows in any order
CASES = [
    ("table_scan", "transaction_id quantity revenue_ngn", [("T1", 3, -1.0), ("T2", 1, -1.0), ("T3", 2, -1.0), ("T4", 1, -1.0), ("T5", 1, -1.0), ("T6", 1, -1.0)]),
    ("existing_keys", "transaction_id", [(f"T{i}",) for i in range(1, 7)]),
    ("flag_missing_distributor", "transaction_id has_missing_distributor", [(f"T{i}", i == 2) for i in range(1, 7)]),
    ("fill_notes", "transaction_id notes", [(f"T{i}", "torn" if i == 2 else "") for i in range(1, 7)]),
    ("normalize_status", "transaction_id transaction_status", [("T1", "Completed"), ("T2", "Returned"), ("T3", "Pending"), ("T4", None), ("T5", "Returned"), ("T6", "Completed")]),
    ("strip_region", "key region", [("D1", "North"), ("D2", "South"), ("S1", "North"), ("S2", None)]),
    ("derive_discount", "transaction_id discount_amount_ngn", [("T1", 3.0), ("T2", 0.0), ("T3", 5.0), ("T4", 0.0), ("T5", 0.0), ("T6", 0.0)]),
    ("derive_revenue", "transaction_id revenue_ngn", [("T1", 27.0), ("T2", 100.0), ("T3", 95.0), ("T4", 8.0), ("T5", 1.0), ("T6", 54.0)]),
    ("derive_gross_profit", "transaction_id gross_profit_ngn", [("T1", 7.0), ("T2", 40.0), ("T3", 0.0), ("T4", 5.0), ("T5", 0.0), ("T6", 4.0)]),
    ("flag_returned", "transaction_id is_returned", [(f"T{i}", i in (2, 5)) for i in range(1, 7)]),
    ("derive_achievement", "record_id achievement_pct", [("R1", 50.5), ("R2", None), ("R3", 75.0), ("R4", None)]),
    ("parse_dates", "key parsed_date", [
        ("T1", date(2024, 7, 5)), ("T2", date(2024, 7, 20)), ("T3", date(2024, 8, 1)), ("T4", date(2023, 12, 31)), ("T5", date(2024, 10, 1)), ("T6", date(2024, 9, 10)),
        ("D1", date(2020, 2, 29)), ("D2", None), ("S1", date(2021, 1, 1)), ("S2", None), ("2024-08-31 00:00:00", date(2024, 8, 31)), ("2024-09-02 00:00:00", date(2024, 9, 2)),
    ]),
    ("coerce_flags", "column_name source_value flag", [
        ("is_active", "Yes", True), ("is_active", "No", False), ("is_active", "maybe", None), ("is_active", "true", True), ("is_active", None, None),
        ("is_weekend", "1", True), ("is_weekend", "0", False), ("is_month_end", "1", True), ("is_month_end", None, None),
    ]),
    ("coerce_discount_pct", "transaction_id discount_pct", [("T1", 10.0), ("T2", 0.0), ("T3", 5.0), ("T4", 0.0), ("T5", 0.0), ("T6", 0.0)]),
    ("stamp_loaded_at", "table_name rows distinct_load_times", [(table, len(rows), 1) for table, rows in EXPORT.items()]),
    ("project_columns", "salesperson_id month_start_date region target_revenue_ngn", [
        ("S1", date(2024, 7, 1), " North ", 100.0), ("S1", date(2024, 8, 1), "North", 0.0), ("S1", date(2024, 9, 1), "North", 40.0), (None, date(2024, 7, 1), None, 10.0),
    ]),
    ("exclude_returns", "transaction_id", [("T1",), ("T3",), ("T4",), ("T6",)]),
    ("exclude_unattributed", "transaction_id", [("T1",), ("T3",), ("T4",), ("T5",), ("T6",)]),
    ("filter_year", "transaction_id", [("T1",), ("T2",), ("T3",), ("T5",), ("T6",)]),
    ("filter_date_range", "transaction_id", [("T1",), ("T3",), ("T6",)]),
    ("join_inner_dimension", "transaction_id product_name", [("T1", "Soap"), ("T1", "Soap"), ("T4", "Soap"), ("T4", "Soap"), ("T6", "Rice")]),
    ("join_left_dimension", "transaction_id distributor_name", [("T1", "One"), ("T3", None), ("T4", "One"), ("T5", "Two"), ("T6", "One")]),
    ("join_star", "transaction_id distributor_name product_name", [
        ("T1", "One", "Soap"), ("T1", "One", "Soap"), ("T2", None, "Soap"), ("T2", None, "Soap"), ("T3", None, None), ("T4", "One", "Soap"), ("T4", "One", "Soap"), ("T5", "Two", "Rice"), ("T6", "One", "Rice"),
    ]),
    ("join_targets_to_sales", "record_id revenue_ngn transactions", [("R1", 27.0, 1), ("R2", 95.0, 1), ("R3", None, None), ("R4", None, None)]),
    ("agg_sum", "product_id month_start revenue_ngn units", [
        ("P1", date(2024, 7, 1), 27.0, 3), ("P9", date(2024, 8, 1), 95.0, 2), ("P1", date(2023, 12, 1), 8.0, 1), ("P2", date(2024, 9, 1), 54.0, 1),
    ]),
    ("agg_count", "salesperson_id rows rows_with_achievement", [("S1", 3, 2), (None, 1, 0)]),
    ("agg_avg_min_max", "salesperson_id avg_achievement_pct min_achievement_pct max_achievement_pct", [("S1", 62.75, 50.5, 75.0), (None, None, None, None)]),
    ("agg_conditional_count", "distributor_id transactions returned_transactions", [("D1", 3, 0), (None, 1, 1), ("D9", 1, 0), ("D2", 1, 1)]),
    ("agg_conditional_sum", "distributor_id kept_revenue_ngn", [("D1", 89.0), (None, None), ("D9", 95.0), ("D2", None)]),
    ("agg_ratio_pct", "distributor_id return_rate_pct", [("D1", 0.0), (None, 100.0), ("D9", 0.0), ("D2", 100.0)]),
    ("agg_monthly", "salesperson_id month_start_date revenue_ngn gross_profit_ngn", [
        ("S1", date(2024, 7, 1), 27.0, 7.0), ("S1", date(2024, 8, 1), 95.0, 0.0), (None, date(2023, 12, 1), 8.0, 5.0), ("S2", date(2024, 9, 1), 54.0, 4.0),
    ]),
    ("window_change", "record_id change_ngn", [("R1", None), ("R2", 19.5), ("R3", -40.0), ("R4", None)]),
    ("fn_month_start", "transaction_id month_start", [
        ("T1", date(2024, 7, 1)), ("T2", date(2024, 7, 1)), ("T3", date(2024, 8, 1)), ("T4", date(2023, 12, 1)), ("T5", date(2024, 10, 1)), ("T6", date(2024, 9, 1)),
    ]),
    ("fn_make_date", "record_id month_start_date", [("R1", date(2024, 7, 1)), ("R2", date(2024, 8, 1)), ("R3", date(2024, 9, 1)), ("R4", date(2024, 7, 1))]),
    ("fn_extract_year", "transaction_id year", [("T1", 2024), ("T2", 2024), ("T3", 2024), ("T4", 2023), ("T5", 2024), ("T6", 2024)]),
    ("fn_round", "record_id actual_revenue_rounded", [("R1", 51.0), ("R2", 70.0), ("R3", 30.0), ("R4", None)]),
    ("fn_coalesce", "record_id verified_txn_revenue_ngn total_transactions", [("R1", 27.0, 1), ("R2", 95.0, 1), ("R3", 0.0, 0), ("R4", 0.0, 0)]),
    ("fn_nullif", "record_id actual_over_target", [("R1", 0.505), ("R2", None), ("R3", 0.75), ("R4", None)]),
    ("fn_case_when", "transaction_id returned", [(f"T{i}", int(i in (2, 5))) for i in range(1, 7)]),
]


@pytest.mark.parametrize("job, columns, expected", CASES, ids=[case[0] for case in CASES])
def test_step(spark, export, job, columns, expected):
    found = [tuple(map(_plain, row)) for row in getattr(steps, job)(spark, export).select(*columns.split()).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_growth_in_the_quarter_needs_an_earlier_month(spark, export):
    (row,) = steps.filter_after_window(spark, export).collect()
    assert row["region"] == "North" and 54 in map(_plain, row) and 100 in map(_plain, row)


def test_only_new_workbook_lines_pass_the_anti_join(spark, sf0001):
    stored = {r[0] for r in steps.table_scan(spark, sf0001).select("transaction_id").collect()}
    lines = [r[0] for r in jobs.workbook_transactions(spark, sf0001).select("transaction_id").collect()]
    found = [r[0] for r in steps.join_anti_new_keys(spark, sf0001).select("transaction_id").collect()]
    assert sorted(found, key=str) == sorted((key for key in lines if key not in stored), key=str)


def test_layers_are_materialised_with_their_rows(spark, export):
    found = {(r["namespace"], r["name"]): (r["kind"], r["row_count"]) for r in jobs.materialize_layers(spark, export).collect()}
    assert found["staging", "stg_transactions"] == ("table", 6) and found["staging", "stg_products"] == ("table", 3)
    # one row for each target; one for each distributor, known or not, and the missing one
    assert found["marts", "sales_performance"] == ("table", 4) and found["marts", "distributor_summary"] == ("table", 4)
    assert found["gold", "region_mom_growth"] == ("view", 1)
