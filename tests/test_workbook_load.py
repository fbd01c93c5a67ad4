"""Loading whole workbooks: which file a record comes from, and repeated runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesforge import jobs
from salesforge.operators import workbooks
from salesforge.plans import workbook_load
from salesforge.schemas import STAR_SCHEMA
from salesforge.sources.store import Store
from salesforge.sources.workbooks import scan_workbooks


@pytest.fixture(scope="module")
def files(spark, sf0001):
    """Each workbook twice: once as exported, once as a newer copy."""
    once = jobs.workbook_files(spark, sf0001)
    copy = once.withColumn("path", F.concat("path", F.lit("-copy"))).withColumn("modificationTime", F.col("modificationTime") + F.expr("INTERVAL 5 YEARS"))
    return once.unionByName(copy)


def test_dimensions_come_from_the_newest_file_and_facts_from_the_oldest(spark, files):
    found = workbook_load.record_sources(workbook_load.load_workbooks(Store.scratch(spark), files)).collect()
    age = {r.path: (r.modificationTime, r.path) for r in files.select("path", "modificationTime").collect()}
    scan, expected = scan_workbooks(files), set()
    for spec in STAR_SCHEMA:
        records = workbooks.clean_records(scan, workbook_load.SHEET_OF[spec.name]).select("path", "row_no", F.col(spec.key).cast("string")).collect()
        choose, kept = (max if spec.mode == "replace" else min), {}
        for path, _, key in records:
            kept[key] = choose(kept.get(key, age[path]), age[path])
        expected |= {(spec.name, path, row, key) for path, row, key in records if kept[key] == age[path]}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r.path.endswith("-copy") for r in found if r.table_name == "dim_products"} == {True}
    assert {r.path.endswith("-copy") for r in found if r.table_name == "fct_transactions"} == {False}


def test_a_missing_column_names_file_and_sheet(spark, files):
    scan = scan_workbooks(files)
    broken = scan.withColumn("cells", F.when((F.col("sheet") == "Products") & (F.col("row_no") == 1), F.slice("cells", 1, 3)).otherwise(F.col("cells")))
    with pytest.raises(Exception, match=r"workbook .*export.* lacks column .* in sheet Products"):
        workbooks.clean_records(broken, "Products").collect()


def test_a_second_run_adds_no_facts_and_reports_the_same(spark, files):
    store = Store.scratch(spark)
    first = workbook_load.refresh_from_workbooks(store, files, fail_on_error=False).collect()
    counts = [store.read("raw", t).count() for t in ("fct_transactions", "fct_monthly_targets")]
    second = workbook_load.refresh_from_workbooks(store, files, fail_on_error=False).collect()
    assert len(first) == 41 and sorted(first) == sorted(second)
    assert counts == [store.read("raw", t).count() for t in ("fct_transactions", "fct_monthly_targets")]


def test_sheets_in_no_file_give_empty_tables(spark, files):
    only_cover = files.limit(0)
    stored = workbook_load.load_workbooks(Store.scratch(spark), only_cover)
    assert [stored[s.name].count() for s in STAR_SCHEMA] == [0] * 6
