"""What distributors buy together, and what they could buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.session import written_once


def products_bought_together(sales: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Product pairs that at least ``min_baskets`` baskets hold, with their lift:
    how many times more often than by chance.  A basket is the set of products
    that a distributor bought on one day; returns and lines without
    distributor, product or date don't count.

    Only products that are in enough baskets themselves are paired, and pairs
    are counted where they arise, before any shuffle."""
    filled = F.col("distributor_id").isNotNull() & F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull()
    bought = sales.where(~F.col("is_returned") & filled)
    items = written_once(bought.select("distributor_id", "transaction_date", "product_id").distinct(), "basket-items")
    baskets = items.select("distributor_id", "transaction_date").distinct().count()
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_baskets)
    frequent = items.join(held, "product_id", "left_semi")
    a = frequent.withColumnRenamed("product_id", "product_a")
    b = frequent.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, ["distributor_id", "transaction_date"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together"))
    together = together.where(F.col("baskets_together") >= min_baskets)
    for side in "ab":
        together = together.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return together.select(
        "product_a",
        "product_b",
        "baskets_together",
        "baskets_a",
        "baskets_b",
        (F.col("baskets_together").cast("double") * F.lit(baskets) / by_chance).alias("lift"),
    )


def assortment_gaps(sales: DataFrame, distributors: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each distributor the ``k`` products that most others of its region buy
    and it never has: distributor_id, rank, product_id, product_name and
    peer_buyers.  Returns don't count as bought; unknown ids are ignored.

    A distributor that buys n products finds its gaps among the first n + k of
    its region, so it meets no more of them than that."""
    buyers = distributors.where("distributor_id IS NOT NULL").dropDuplicates(["distributor_id"]).select("distributor_id", "region")
    names = products.where("product_id IS NOT NULL").dropDuplicates(["product_id"]).select("product_id", "product_name")
    pairs = sales.where(~F.col("is_returned")).select("distributor_id", "product_id").distinct()
    bought = written_once(pairs.join(buyers, "distributor_id").join(names, "product_id", "left_semi"), "bought-products")
    popular = bought.groupBy("region", "product_id").agg(F.count(F.lit(1)).alias("peer_buyers"))
    order = [F.desc("peer_buyers"), F.asc("product_id")]
    popular = popular.select(
        F.col("region").alias("in_region"), "product_id", "peer_buyers", F.row_number().over(Window.partitionBy("region").orderBy(*order)).alias("place")
    )
    counts = bought.groupBy("distributor_id").agg(F.count(F.lit(1)).alias("own"))
    reach = F.sequence(F.lit(1), (F.coalesce("own", F.lit(0)) + k).cast("int"))
    wanted = buyers.join(counts, "distributor_id", "left").select("distributor_id", "region", F.explode(reach).alias("at"))
    offers = wanted.join(popular, F.col("region").eqNullSafe(F.col("in_region")) & (F.col("at") == F.col("place")))
    missing = offers.join(bought.select("distributor_id", "product_id"), ["distributor_id", "product_id"], "left_anti")
    ranked = missing.withColumn("rank", F.row_number().over(Window.partitionBy("distributor_id").orderBy("place"))).where(F.col("rank") <= k)
    return ranked.join(names, "product_id").select("distributor_id", "rank", "product_id", "product_name", "peer_buyers")
