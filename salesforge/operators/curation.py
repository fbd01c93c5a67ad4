"""A sales fact that passes every row-level check, and what is left out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.text import strip_unicode
from salesforge.operators.quality import row_checks

SPREAD = 16  # tasks that share the sales of one product


def _spelling(product_id: Column) -> Column:
    """A product id without regard to letter case and surrounding white space."""
    return F.lower(strip_unicode(product_id))


def latest_versions(sales: DataFrame) -> DataFrame:
    """The row of each transaction_id with the latest ``extracted_at``; of
    copies one."""
    order = Window.partitionBy("transaction_id").orderBy(F.desc_nulls_last("extracted_at"))
    # Few rows have a later version.  For a filter on the rank, Spark would also sort each file's rows before the shuffle.
    return sales.withColumn("_later", F.lag(F.lit(True)).over(order)).where("_later IS NULL").drop("_later")


def repaired_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``sales`` with mistyped product ids repaired.  An unknown id becomes the
    one known id that differs only in letter case or white space around it;
    with several such ids it stays.  Adds ``product_repaired`` and
    ``_known_product``."""
    ids = products.where("product_id IS NOT NULL").select("product_id").distinct()
    exact = ids.select(F.col("product_id").alias("_exact"))
    spelled = ids.groupBy(_spelling(F.col("product_id")).alias("_spelling")).agg(F.count(F.lit(1)).alias("ids"), F.min("product_id").alias("_meant"))
    # Each distinct id of the sales is looked up once.
    sold = sales.where("product_id IS NOT NULL").select(F.col("product_id").alias("_sold")).distinct()
    found = (
        sold.join(exact, F.col("_sold") == F.col("_exact"), "left")
        .join(spelled.where("ids = 1").drop("ids"), _spelling(F.col("_sold")) == F.col("_spelling"), "left")
        .select("_sold", F.coalesce("_exact", "_meant").alias("_id"))
    )
    # A best-seller can have a tenth of all sales, too many for one task.
    shared = found.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    own_share = F.pmod(F.xxhash64(*sales.columns), F.lit(SPREAD))
    joined = sales.withColumn("_own_share", own_share.cast("int")).join(
        shared, (F.col("product_id") == F.col("_sold")) & (F.col("_own_share") == F.col("_share")), "left"
    )
    return (
        joined.withColumn("product_repaired", F.coalesce(F.col("_id") != F.col("product_id"), F.lit(False)))
        .withColumn("_known_product", F.col("_id").isNotNull())
        .withColumn("product_id", F.coalesce("_id", "product_id"))
        .drop("_sold", "_id", "_share", "_own_share")
    )


def checked_transactions(sales: DataFrame, products: DataFrame, salespersons: DataFrame) -> DataFrame:
    """The latest version of each transaction with ``product_repaired`` and
    ``failed_checks``: 'check:column_name' for every row-level check that it
    breaks, in ascending order.  ``sales`` is the typed fact with
    ``extracted_at``."""
    reps = salespersons.where("salesperson_id IS NOT NULL").select(F.col("salesperson_id").alias("_rep")).distinct()
    rows = repaired_products(latest_versions(sales), products).join(reps, F.col("salesperson_id") == F.col("_rep"), "left")
    broken = row_checks(F.col("_known_product"), F.col("_rep").isNotNull())
    names = F.transform(broken, lambda b: F.concat_ws(":", b["check"], b["column_name"]))
    return rows.withColumn("failed_checks", F.sort_array(names)).drop("_known_product", "_rep")
