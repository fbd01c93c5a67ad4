"""Analyses of the typed sales fact: restated revenue, buying rhythm, and the
causes of a change in revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.dates import month_start, utc_date


def revenue_restatement(sales: DataFrame) -> DataFrame:
    """How each sale month's kept revenue grew and changed as late rows and
    corrections arrived.

    ``sales`` is the typed fact with ``extracted_at``.  A transaction counts in
    its latest version so far.  One row per sale month and export month, from
    the first export that touched the sale month to the last export of all:
    known_transactions, known_revenue_ngn and change_ngn, the difference from
    the export month before (NULL on the first row).

    Versions become signed changes, what a new one adds less what it replaces,
    so the rows that are summed grow with the versions, not with the months."""
    versions = sales.select(
        "transaction_id",
        "extracted_at",
        month_start(utc_date(F.col("extracted_at"))).alias("export_month"),
        month_start(F.col("transaction_date")).alias("month_start"),
        (~F.col("is_returned")).alias("kept"),
        "revenue_ngn",
    )
    # One shuffle by id serves the copies, the versions and the changes.
    by_id = versions.repartition("transaction_id").dropDuplicates(["transaction_id", "extracted_at"])
    state = F.struct("extracted_at", "month_start", "kept", "revenue_ngn")
    monthly = by_id.groupBy("transaction_id", "export_month").agg(F.max(state).alias("new"))
    before = F.lag("new").over(Window.partitionBy("transaction_id").orderBy("export_month"))

    def signed(version: Column, sign: int) -> Column:
        counts = version["kept"] & version["month_start"].isNotNull()
        return F.when(
            counts,
            F.struct(
                version["month_start"].alias("month_start"),
                F.lit(sign).cast("long").alias("transactions"),
                (sign * F.coalesce(version["revenue_ngn"], F.lit(0))).cast("decimal(19,2)").alias("revenue"),
            ),
        )

    moved = monthly.withColumn("old", before).select(
        "export_month", F.explode(F.filter(F.array(signed(F.col("new"), 1), signed(F.col("old"), -1)), lambda c: c.isNotNull())).alias("c")
    )
    changes = moved.groupBy("c.month_start", "export_month").agg(F.sum("c.transactions").alias("transactions"), F.sum("c.revenue").alias("revenue"))
    spans = versions.groupBy("month_start").agg(F.min("export_month").alias("first"), F.max("export_month").alias("last"))
    # From here on there is one row for each pair of months.
    spans = spans.withColumn("last", F.max("last").over(Window.partitionBy())).where("month_start IS NOT NULL")
    grid = spans.select("month_start", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("export_month"))
    order = Window.partitionBy("month_start").orderBy("export_month")
    known = grid.join(changes, ["month_start", "export_month"], "left").select(
        "month_start",
        "export_month",
        F.coalesce(F.sum("transactions").over(order), F.lit(0)).alias("known_transactions"),
        F.coalesce(F.sum("revenue").over(order), F.lit(0)).cast("decimal(28,2)").alias("known_revenue_ngn"),
    )
    change = F.col("known_revenue_ngn") - F.lag("known_revenue_ngn").over(order)
    return known.withColumn("change_ngn", change.cast("decimal(29,2)"))


def quiet_distributors(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Each distributor's buying rhythm, and whether its silence up to the
    latest sale of all is longer than any before (``is_quiet``).

    Returns and lines without distributor or date don't count.  One row per
    distributor that has bought or is in ``distributors``."""
    bought = sales.where(~F.col("is_returned") & F.col("distributor_id").isNotNull() & F.col("transaction_date").isNotNull())
    # Distinct days come first, so a distributor has no more rows than the calendar has days.
    days = bought.select(F.col("distributor_id").alias("buyer"), F.col("transaction_date").alias("day")).distinct()
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("buyer").orderBy("day")))
    rhythm = days.withColumn("gap", gap).groupBy("buyer").agg(
        F.count(F.lit(1)).alias("days"), F.max("day").alias("last_buying_day"), F.max("gap").alias("longest_gap_days")
    )
    (latest,) = bought.agg(F.max("transaction_date")).first()
    known = distributors.dropDuplicates(["distributor_id"]).select("distributor_id", "distributor_name", "region")
    silent = F.date_diff(F.lit(latest).cast("date"), F.col("last_buying_day"))
    return known.join(rhythm, F.col("distributor_id") == F.col("buyer"), "full").select(
        F.coalesce("distributor_id", "buyer").alias("distributor_id"),
        "distributor_name",
        "region",
        F.coalesce("days", F.lit(0)).alias("buying_days"),
        "last_buying_day",
        "longest_gap_days",
        silent.alias("silent_days"),
        F.coalesce(silent > F.col("longest_gap_days"), F.lit(False)).alias("is_quiet"),
    )


def price_volume_mix(sales: DataFrame, products: DataFrame, year: int = 2024) -> DataFrame:
    """Why each category's kept revenue changed from the year before to ``year``.

    Products sold in both years are split into volume (more or fewer units at
    last year's mix and prices), mix (units moving between products) and price;
    the rest is new or dropped products.  Unrounded, the five effects add up to
    the change.  Sales are summed by product before the join; a product row
    that is repeated repeats its sales."""
    from_, to = F.lit(date(year - 1, 1, 1)), F.lit(date(year + 1, 1, 1))
    day = F.col("transaction_date")
    kept = sales.where(~F.col("is_returned") & F.col("revenue_ngn").isNotNull() & (day >= from_) & (day < to))
    now = day >= F.lit(date(year, 1, 1))

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    sold = kept.groupBy(F.col("product_id").alias("sold_id")).agg(
        total("revenue_ngn", ~now).alias("r0"), total("revenue_ngn", now).alias("r1"), total("quantity", ~now).alias("q0"), total("quantity", now).alias("q1")
    )
    rows = products.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("times"))
    joined = sold.join(rows, F.col("sold_id") == F.col("product_id"))
    each = joined.select("category", *[(F.col(c).cast("double") * F.col("times")).alias(c) for c in ("r0", "r1", "q0", "q1")])
    goes_on = (F.col("q0") > 0) & (F.col("q1") > 0)
    sums = each.groupBy("category").agg(
        F.sum("r0").alias("previous"),
        F.sum("r1").alias("current"),
        *[F.coalesce(F.sum(F.when(~goes_on, F.col(c))), F.lit(0.0)).alias(name) for c, name in (("r0", "dropped"), ("r1", "added"))],
        *[F.sum(F.when(goes_on, F.col(c))).alias(c.upper()) for c in ("r0", "r1", "q0", "q1")],
        F.sum(F.when(goes_on, F.col("q1") * F.col("r0") / F.when(goes_on, F.col("q0")))).alias("S"),
    )
    R0, R1, Q0, Q1, S = (F.col(c) for c in ("R0", "R1", "Q0", "Q1", "S"))
    effects = {
        "previous_revenue_ngn": F.col("previous"),
        "revenue_ngn": F.col("current"),
        "new_ngn": F.col("added"),
        "dropped_ngn": -F.col("dropped"),
        "volume_ngn": (Q1 - Q0) * R0 / Q0,
        "mix_ngn": S - Q1 * R0 / Q0,
        "price_ngn": R1 - S,
    }
    return sums.select("category", *[(F.round(F.coalesce(e, F.lit(0.0)), 2) + F.lit(0.0)).alias(name) for name, e in effects.items()])
