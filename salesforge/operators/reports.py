"""Gold reports over the staging models.

Each report is one Spark SQL text with ``{relation}`` placeholders, so the
same definition serves two uses: run over any DataFrames (``spark.sql`` binds
them) and define a persistent view over the staging tables.

Every report aggregates the fact on its join key *before* joining the
dimension and regroups afterwards.  The partial (map-side) aggregation then
absorbs hot keys such as one product holding a tenth of all lines, and only
one row per key and month crosses the shuffle into the join.  Regrouping
after the join keeps the answer of join-then-aggregate even when a dimension
repeats a key: every repeated dimension row adds the key's totals again.

Ratios and means are rounded half away from zero by exact integer
arithmetic (:func:`round_ratio_sql`); no double or truncated decimal
division takes part.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.functions.numeric import round_ratio_sql
from salesforge.operators.ranking import global_row_number


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS DECIMAL(38,0))"


TOP_PRODUCTS_SQL = """
WITH product_sales AS (
  SELECT product_id,
         sum(revenue_ngn) AS revenue,
         sum(quantity) AS units,
         count(transaction_id) AS lines
  FROM {transactions}
  WHERE NOT is_returned
    AND transaction_date >= {period_start} AND transaction_date < {period_end}
  GROUP BY product_id
),
by_product AS (
  SELECT s.product_id, p.product_name, p.category,
         sum(s.revenue) AS revenue, sum(s.units) AS units, sum(s.lines) AS lines
  FROM product_sales s
  JOIN {products} p ON s.product_id = p.product_id
  GROUP BY s.product_id, p.product_name, p.category
)
SELECT product_id, product_name, category,
       CAST(revenue AS DECIMAL(28,2)) AS total_revenue_ngn,
       CAST(units AS BIGINT) AS total_units_sold,
       CAST(lines AS BIGINT) AS total_transactions
FROM by_product
ORDER BY total_revenue_ngn DESC NULLS FIRST, product_id ASC, product_name ASC, category ASC
LIMIT {k}
"""

# Monthly kept revenue per distributor region, with the previous present
# month and the growth against it; shared by the quarter report and the
# full series.
_REGION_GROWTH_CTE = """
WITH distributor_month AS (
  SELECT distributor_id, trunc(transaction_date, 'MM') AS month_start,
         sum(revenue_ngn) AS revenue
  FROM {transactions}
  WHERE NOT is_returned AND transaction_date IS NOT NULL{date_filter}
  GROUP BY distributor_id, trunc(transaction_date, 'MM')
),
region_month AS (
  SELECT d.region, s.month_start, CAST(sum(s.revenue) AS DECIMAL(28,2)) AS revenue_ngn
  FROM distributor_month s
  JOIN {distributors} d ON s.distributor_id = d.distributor_id
  GROUP BY d.region, s.month_start
),
with_prev AS (
  SELECT region, month_start, revenue_ngn,
         lag(revenue_ngn) OVER (PARTITION BY region ORDER BY month_start) AS prev_revenue_ngn
  FROM region_month
),
growth AS (
  SELECT region, month_start, revenue_ngn, prev_revenue_ngn,
         CAST(GROWTH_PCT AS DECIMAL(38,2)) AS mom_growth_pct
  FROM with_prev
)
""".replace(
    "GROWTH_PCT",
    round_ratio_sql(
        "CAST((revenue_ngn - prev_revenue_ngn) * 10000 AS DECIMAL(38,0))",
        _cents("prev_revenue_ngn"),
    ),
)

# Region-months of one quarter with a growth figure; the sales window starts
# a month before the quarter so its first month has a predecessor.
REGION_GROWTH_IN_QUARTER_SQL = (
    _REGION_GROWTH_CTE.replace(
        "{date_filter}",
        "\n    AND transaction_date >= {window_start} AND transaction_date < {period_end}",
    )
    + """
SELECT region, month_start, revenue_ngn, prev_revenue_ngn, mom_growth_pct
FROM growth
WHERE month_start >= {period_start} AND month_start < {period_end}
  AND mom_growth_pct IS NOT NULL
"""
)

REGION_MOM_GROWTH_SQL = REGION_GROWTH_IN_QUARTER_SQL + """ORDER BY mom_growth_pct DESC, region ASC, month_start ASC
LIMIT {k}
"""

REGION_MOM_GROWTH_ALL_SQL = _REGION_GROWTH_CTE.replace("{date_filter}", "") + """
SELECT region, month_start, revenue_ngn, prev_revenue_ngn, mom_growth_pct
FROM growth
"""

SALESPERSON_ACHIEVEMENT_SQL = """
WITH per_rep AS (
  SELECT salesperson_id,
         count(*) AS months,
         sum(achievement_pct) AS ach_sum,
         count(achievement_pct) AS ach_n,
         min(achievement_pct) AS ach_min,
         max(achievement_pct) AS ach_max,
         sum(actual_revenue_ngn) AS actual,
         sum(target_revenue_ngn) AS target
  FROM {targets}
  GROUP BY salesperson_id
),
by_rep AS (
  SELECT r.salesperson_id, s.salesperson_name, s.region, s.team,
         sum(r.months) AS months, sum(r.ach_sum) AS ach_sum, sum(r.ach_n) AS ach_n,
         min(r.ach_min) AS ach_min, max(r.ach_max) AS ach_max,
         sum(r.actual) AS actual, sum(r.target) AS target
  FROM per_rep r
  JOIN {salespersons} s ON r.salesperson_id = s.salesperson_id
  GROUP BY r.salesperson_id, s.salesperson_name, s.region, s.team
)
SELECT salesperson_id, salesperson_name, region, team,
       CAST(months AS BIGINT) AS months_recorded,
       CAST(AVG_PCT AS DECIMAL(12,2)) AS avg_achievement_pct,
       CAST(round(ach_min, 2) AS DECIMAL(8,2)) AS min_achievement_pct,
       CAST(round(ach_max, 2) AS DECIMAL(8,2)) AS max_achievement_pct,
       CAST(round(actual, 2) AS DECIMAL(28,2)) AS total_actual_revenue_ngn,
       CAST(round(target, 2) AS DECIMAL(28,2)) AS total_target_revenue_ngn
FROM by_rep
ORDER BY avg_achievement_pct DESC NULLS FIRST, salesperson_id ASC, salesperson_name ASC
""".replace("AVG_PCT", round_ratio_sql(_cents("ach_sum"), "ach_n * 100"))

# Return counts per attributed distributor; shared by the worst-distributor
# report and the full ranking.
_DISTRIBUTOR_RETURNS_CTE = """
WITH per_distributor AS (
  SELECT distributor_id, count(*) AS lines, count_if(is_returned) AS returned
  FROM {transactions}
  WHERE NOT has_missing_distributor
  GROUP BY distributor_id
),
by_distributor AS (
  SELECT t.distributor_id, d.distributor_name, d.region, d.outlet_type,
         sum(t.lines) AS lines, sum(t.returned) AS returned
  FROM per_distributor t
  LEFT JOIN {distributors} d ON t.distributor_id = d.distributor_id
  GROUP BY t.distributor_id, d.distributor_name, d.region, d.outlet_type
),
rates AS (
  SELECT distributor_id, distributor_name, region, outlet_type,
         CAST(lines AS BIGINT) AS total_transactions,
         CAST(returned AS BIGINT) AS returned_transactions,
         CAST(RATE_PCT AS DECIMAL(5,2)) AS return_rate_pct
  FROM by_distributor
)
""".replace("RATE_PCT", round_ratio_sql("returned * 100", "lines"))

_RATE_ORDER = (
    "return_rate_pct DESC, distributor_id ASC, distributor_name ASC, region ASC, outlet_type ASC"
)

DISTRIBUTOR_RETURN_RATE_SQL = _DISTRIBUTOR_RETURNS_CTE + f"""
SELECT distributor_id, distributor_name, region, outlet_type,
       total_transactions, returned_transactions, return_rate_pct
FROM rates
ORDER BY {_RATE_ORDER}
LIMIT {{k}}
"""

# Every attributed distributor's return figures, unranked; the ranking is a
# distributed global row number (see operators.ranking).
DISTRIBUTOR_RETURN_RATES_SQL = _DISTRIBUTOR_RETURNS_CTE + """
SELECT distributor_id, distributor_name, region, outlet_type,
       total_transactions, returned_transactions, return_rate_pct
FROM rates
"""

ROLLING_REVENUE_SQL = """
WITH product_month AS (
  SELECT product_id, trunc(transaction_date, 'MM') AS month_start, sum(revenue_ngn) AS revenue
  FROM {transactions}
  WHERE NOT is_returned
  GROUP BY product_id, trunc(transaction_date, 'MM')
),
category_month AS (
  SELECT p.category, s.month_start, CAST(sum(s.revenue) AS DECIMAL(28,2)) AS monthly_revenue_ngn
  FROM product_month s
  JOIN {products} p ON s.product_id = p.product_id
  GROUP BY p.category, s.month_start
),
rolled AS (
  SELECT category, month_start, monthly_revenue_ngn,
         sum(monthly_revenue_ngn) OVER w AS roll_sum,
         count(monthly_revenue_ngn) OVER w AS roll_n
  FROM category_month
  WINDOW w AS (PARTITION BY category ORDER BY month_start ASC NULLS LAST
               ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW)
)
SELECT category, month_start, monthly_revenue_ngn,
       CAST(roll_sum AS DECIMAL(38,2)) AS rolling_3m_revenue_ngn,
       CAST(AVG_REVENUE AS DECIMAL(38,2)) AS rolling_3m_avg_revenue_ngn
FROM rolled
ORDER BY category ASC NULLS LAST, month_start ASC NULLS LAST
""".replace("AVG_REVENUE", round_ratio_sql(_cents("roll_sum"), "roll_n * 100"))


class _KeepMissing(dict):
    """Leaves unknown ``{name}`` placeholders in place for a second pass."""

    def __missing__(self, key: str) -> str:
        return "{" + key + "}"


def _literal(value: object) -> str:
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    raise TypeError(f"unsupported report parameter {value!r}")


@dataclass(frozen=True)
class Report:
    """A gold report: its SQL, the staging relations it reads, and its parameters."""

    name: str
    sql: str
    relations: tuple[str, ...]
    params: dict[str, object] = field(default_factory=dict)

    def text(self, **relations: str) -> str:
        """The SQL with parameters rendered; relations given here are
        substituted, the others stay as ``{placeholders}``."""
        values = _KeepMissing({k: _literal(v) for k, v in self.params.items()})
        values.update(relations)
        return self.sql.format_map(values)

    def run(self, spark: SparkSession, **frames: DataFrame) -> DataFrame:
        """Evaluate the report over DataFrames, one per relation."""
        missing = set(self.relations) - set(frames)
        if missing:
            raise ValueError(f"report {self.name} needs relations {sorted(missing)}")
        return spark.sql(self.text(), **{k: frames[k] for k in self.relations})


def _quarter_bounds(year: int, quarter: int) -> tuple[date, date, date]:
    """Start of the month before the quarter, quarter start, quarter end (exclusive)."""
    first_month = 3 * (quarter - 1) + 1
    start = date(year, first_month, 1)
    before = date(year - 1, 12, 1) if first_month == 1 else date(year, first_month - 1, 1)
    end = date(year + 1, 1, 1) if quarter == 4 else date(year, first_month + 3, 1)
    return before, start, end


def top_products(year: int = 2024, k: int = 5) -> Report:
    """The ``k`` products with the highest kept revenue in ``year``."""
    return Report(
        "top_products",
        TOP_PRODUCTS_SQL,
        ("transactions", "products"),
        {"period_start": date(year, 1, 1), "period_end": date(year + 1, 1, 1), "k": k},
    )


def region_mom_growth(year: int = 2024, quarter: int = 3, k: int = 1) -> Report:
    """The ``k`` region-months of the quarter with the highest month-over-month growth."""
    before, start, end = _quarter_bounds(year, quarter)
    return Report(
        "region_mom_growth",
        REGION_MOM_GROWTH_SQL,
        ("transactions", "distributors"),
        {"window_start": before, "period_start": start, "period_end": end, "k": k},
    )


def region_growth_in_quarter(year: int = 2024, quarter: int = 3) -> Report:
    """Every region-month of the quarter with its month-over-month growth."""
    before, start, end = _quarter_bounds(year, quarter)
    return Report(
        "region_growth_in_quarter",
        REGION_GROWTH_IN_QUARTER_SQL,
        ("transactions", "distributors"),
        {"window_start": before, "period_start": start, "period_end": end},
    )


def region_mom_growth_all() -> Report:
    """Month-over-month growth for every region and month, without filter or limit."""
    return Report("region_mom_growth_all", REGION_MOM_GROWTH_ALL_SQL, ("transactions", "distributors"))


def salesperson_achievement() -> Report:
    """Target attainment per salesperson over all recorded months."""
    return Report("salesperson_achievement", SALESPERSON_ACHIEVEMENT_SQL, ("targets", "salespersons"))


def distributor_return_rate(k: int = 1) -> Report:
    """The ``k`` attributed distributors with the highest return rate."""
    return Report(
        "distributor_return_rate",
        DISTRIBUTOR_RETURN_RATE_SQL,
        ("transactions", "distributors"),
        {"k": k},
    )


def distributor_return_rates() -> Report:
    """Return figures of every attributed distributor, unordered."""
    return Report("distributor_return_rates", DISTRIBUTOR_RETURN_RATES_SQL, ("transactions", "distributors"))


def distributor_return_ranking(spark: SparkSession, transactions: DataFrame, distributors: DataFrame) -> DataFrame:
    """Every attributed distributor ranked 1.. by return rate descending,
    then distributor id; ranks are distinct."""
    rates = distributor_return_rates().run(spark, transactions=transactions, distributors=distributors)
    order = [
        F.col("return_rate_pct").desc_nulls_last(),
        F.col("distributor_id").asc_nulls_first(),
        F.col("distributor_name").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("outlet_type").asc_nulls_first(),
    ]
    return global_row_number(rates, order, "rank")


def rolling_revenue(months: int = 3) -> Report:
    """Monthly kept revenue per category with a rolling sum and mean over
    the current and ``months - 1`` preceding months that had sales."""
    return Report(
        "rolling_revenue",
        ROLLING_REVENUE_SQL,
        ("transactions", "products"),
        {"preceding": months - 1},
    )


# The gold layer: report name -> report with its default parameters.
GOLD_REPORTS: dict[str, Report] = {
    r.name: r
    for r in (
        top_products(),
        region_mom_growth(),
        salesperson_achievement(),
        distributor_return_rate(),
        rolling_revenue(),
    )
}

# Staging table that stands behind each report relation.
RELATION_TABLES = {
    "transactions": "stg_transactions",
    "products": "stg_products",
    "distributors": "stg_distributors",
    "salespersons": "stg_salespersons",
    "targets": "stg_monthly_targets",
}
