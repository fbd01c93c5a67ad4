"""Reference SQL (DuckDB dialect) stating what the staged models, marts and
reports return, written independently of the Spark code: join first and
aggregate afterwards, row by row, with no pre-aggregation.

Each constant is a complete query over the raw export tables registered as
views under their own names (``fct_transactions``, ``dim_products``, ...).
The tests run them with DuckDB and compare with the Spark results.

Conventions: ``round_even(x * 100, 0) / 100`` is the cleaning rule (cents,
ties to even); a double becomes a decimal through its shortest text form;
percentages are exact integer arithmetic on HUGEINT, rounded half away from
zero, and returned as doubles.
"""

# Unicode whitespace at either end of a text (RE2 has only ASCII \s).
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}\x{001C}-\x{001F}]"
_STRIP = f"regexp_replace(regexp_replace({{c}}, '^{_WS}+', ''), '{_WS}+$', '')"


def _strip(c: str) -> str:
    return _STRIP.replace("{c}", c)


def _title(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({c}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR NOT regexp_full_match(substring({c}, i - 1, 1), '\\p{{L}}') "
        f"THEN upper(substring({c}, i, 1)) ELSE lower(substring({c}, i, 1)) END), '') END"
    )


def _money(c: str, t: str = "DECIMAL(18,2)") -> str:
    return f"CAST(CAST({c} AS VARCHAR) AS {t})"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _pct(n: str, d: str, factor: int = 20000) -> str:
    """round_half_up(n / d * factor / 200) as a double, exact on HUGEINT; n and d integers."""
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((CAST({factor} AS HUGEINT) * abs(CAST({n} AS HUGEINT)) + abs(CAST({d} AS HUGEINT))) "
        f"// (2 * abs(CAST({d} AS HUGEINT)))) / 100.0 END)"
    )


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


_STATUS = _title(_strip("transaction_status"))

CLEAN_TRANSACTIONS = f"""
SELECT transaction_id, CAST(transaction_date AS DATE) AS transaction_date, product_id,
       distributor_id, salesperson_id, quantity, unit_price_ngn, discount_pct,
       d AS discount_amount_ngn, r AS revenue_ngn, cogs_ngn, {_r2('r - cogs_ngn')} AS gross_profit_ngn,
       payment_method, delivery_status, status AS transaction_status, coalesce(notes, '') AS notes,
       extracted_at, distributor_id IS NULL AS has_missing_distributor,
       coalesce(status = 'Returned', false) AS is_returned
FROM (
  SELECT *, {_r2('quantity * unit_price_ngn - d')} AS r
  FROM (
    SELECT *, {_r2('quantity * unit_price_ngn * discount_pct / 100')} AS d, {_STATUS} AS status
    FROM fct_transactions
  )
)
"""

STG_TRANSACTIONS = f"""
SELECT transaction_id, transaction_date, product_id, distributor_id, salesperson_id,
       CAST(quantity AS INTEGER) AS quantity,
       {_money('unit_price_ngn')} AS unit_price_ngn, {_money('discount_pct', 'DECIMAL(5,2)')} AS discount_pct,
       {_money('discount_amount_ngn')} AS discount_amount_ngn, {_money('revenue_ngn')} AS revenue_ngn,
       {_money('cogs_ngn')} AS cogs_ngn, {_money('gross_profit_ngn')} AS gross_profit_ngn,
       payment_method, delivery_status, transaction_status, notes,
       has_missing_distributor, is_returned
FROM ({CLEAN_TRANSACTIONS})
"""

STG_PRODUCTS = f"""
SELECT product_id, product_name, category, {_money('unit_price_ngn')} AS unit_price_ngn,
       {_money('unit_cost_ngn')} AS unit_cost_ngn, CAST(pack_size AS INTEGER) AS pack_size,
       CASE WHEN lower({_strip('is_active')}) IN ('true', '1', 'yes', 'y') THEN true
            WHEN lower({_strip('is_active')}) IN ('false', '0', 'no', 'n') THEN false END AS is_active
FROM dim_products
"""

STG_DISTRIBUTORS = f"""
SELECT distributor_id, distributor_name, {_strip('region')} AS region, city, outlet_type,
       CAST(onboarding_date AS DATE) AS onboarding_date,
       CASE WHEN lower({_strip('is_active')}) IN ('true', '1', 'yes', 'y') THEN true
            WHEN lower({_strip('is_active')}) IN ('false', '0', 'no', 'n') THEN false END AS is_active
FROM dim_distributors
"""

STG_SALESPERSONS = f"""
SELECT salesperson_id, salesperson_name, {_strip('region')} AS region, team,
       CAST(hire_date AS DATE) AS hire_date, {_money('monthly_target_ngn')} AS monthly_target_ngn
FROM dim_salespersons
"""

STG_MONTHLY_TARGETS = f"""
SELECT record_id, salesperson_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS month_start_date, region,
       {_money('target_revenue_ngn')} AS target_revenue_ngn, {_money('actual_revenue_ngn')} AS actual_revenue_ngn,
       {_money(f"CASE WHEN target_revenue_ngn > 0 THEN {_r2('actual_revenue_ngn / target_revenue_ngn * 100')} END", 'DECIMAL(8,2)')} AS achievement_pct
FROM fct_monthly_targets
"""

STG_DATE_TABLE = """
SELECT CAST(date AS DATE) AS date, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CAST(month AS INTEGER) AS month, month_name, CAST(week AS INTEGER) AS week, day_of_week,
       CASE is_weekend WHEN 1 THEN true WHEN 0 THEN false END AS is_weekend,
       CASE is_month_end WHEN 1 THEN true WHEN 0 THEN false END AS is_month_end
FROM dim_date
"""

_PRELUDE = f"""
WITH stg_transactions AS ({STG_TRANSACTIONS}),
stg_products AS ({STG_PRODUCTS}),
stg_distributors AS ({STG_DISTRIBUTORS}),
stg_salespersons AS ({STG_SALESPERSONS}),
stg_monthly_targets AS ({STG_MONTHLY_TARGETS})
"""

TOP_PRODUCTS = _PRELUDE + """
SELECT x.product_id, p.product_name, p.category,
       sum(x.revenue_ngn) AS total_revenue_ngn,
       CAST(sum(x.quantity) AS BIGINT) AS total_units_sold,
       count(x.transaction_id) AS total_transactions
FROM stg_transactions x JOIN stg_products p ON x.product_id = p.product_id
WHERE NOT x.is_returned AND year(x.transaction_date) = 2024
GROUP BY x.product_id, p.product_name, p.category
ORDER BY total_revenue_ngn DESC NULLS FIRST, x.product_id
LIMIT 5
"""

_REGION_MONTHS = """
region_month AS (
  SELECT d.region, CAST(date_trunc('month', x.transaction_date) AS DATE) AS month_start,
         sum(x.revenue_ngn) AS revenue_ngn
  FROM stg_transactions x JOIN stg_distributors d ON x.distributor_id = d.distributor_id
  WHERE NOT x.is_returned AND x.transaction_date IS NOT NULL {extra}
  GROUP BY 1, 2
),
growth AS (
  SELECT region, month_start, revenue_ngn,
         lag(revenue_ngn) OVER (PARTITION BY region ORDER BY month_start) AS prev_revenue_ngn
  FROM region_month
)
"""

_GROWTH = _pct(_cents("revenue_ngn - prev_revenue_ngn"), _cents("prev_revenue_ngn"), 20000)

REGION_MOM_GROWTH = _PRELUDE + "," + _REGION_MONTHS.replace(
    "{extra}", "AND x.transaction_date >= DATE '2024-06-01' AND x.transaction_date < DATE '2024-10-01'"
) + f"""
SELECT * FROM (
  SELECT region, month_start, revenue_ngn, prev_revenue_ngn, {_GROWTH} AS mom_growth_pct FROM growth
)
WHERE month_start BETWEEN DATE '2024-07-01' AND DATE '2024-09-01' AND mom_growth_pct IS NOT NULL
ORDER BY mom_growth_pct DESC, region, month_start
LIMIT 1
"""

REGION_MOM_GROWTH_ALL = _PRELUDE + "," + _REGION_MONTHS.replace("{extra}", "") + f"""
SELECT region, month_start, revenue_ngn, prev_revenue_ngn, {_GROWTH} AS mom_growth_pct FROM growth
"""

SALESPERSON_ACHIEVEMENT = _PRELUDE + f"""
SELECT t.salesperson_id, s.salesperson_name, s.region, s.team,
       count(*) AS months_recorded,
       {_pct(_cents('sum(t.achievement_pct)'), 'count(t.achievement_pct)', 2)} AS avg_achievement_pct,
       min(t.achievement_pct) AS min_achievement_pct, max(t.achievement_pct) AS max_achievement_pct,
       sum(t.actual_revenue_ngn) AS total_actual_revenue_ngn,
       sum(t.target_revenue_ngn) AS total_target_revenue_ngn
FROM stg_monthly_targets t JOIN stg_salespersons s ON t.salesperson_id = s.salesperson_id
GROUP BY 1, 2, 3, 4
"""

_RETURN_RATES = f"""
SELECT x.distributor_id, d.distributor_name, d.region, d.outlet_type,
       count(*) AS total_transactions,
       CAST(sum(CASE WHEN x.is_returned THEN 1 ELSE 0 END) AS BIGINT) AS returned_transactions,
       {_pct('sum(CASE WHEN x.is_returned THEN 1 ELSE 0 END)', 'count(*)')} AS return_rate_pct
FROM stg_transactions x LEFT JOIN stg_distributors d ON x.distributor_id = d.distributor_id
WHERE NOT x.has_missing_distributor
GROUP BY 1, 2, 3, 4
"""

DISTRIBUTOR_RETURN_RATE = _PRELUDE + _RETURN_RATES + """
ORDER BY return_rate_pct DESC, distributor_id
LIMIT 1
"""

DISTRIBUTOR_RETURN_RANKING = _PRELUDE + f"""
SELECT CAST(row_number() OVER (ORDER BY return_rate_pct DESC, distributor_id) AS INTEGER) AS rank, *
FROM ({_RETURN_RATES})
"""

ROLLING_REVENUE = _PRELUDE + f"""
, monthly AS (
  SELECT p.category, CAST(date_trunc('month', x.transaction_date) AS DATE) AS month_start,
         sum(x.revenue_ngn) AS monthly_revenue_ngn
  FROM stg_transactions x JOIN stg_products p ON x.product_id = p.product_id
  WHERE NOT x.is_returned
  GROUP BY 1, 2
),
rolled AS (
  SELECT *, sum(monthly_revenue_ngn) OVER w AS s, count(monthly_revenue_ngn) OVER w AS n
  FROM monthly
  WINDOW w AS (PARTITION BY category ORDER BY month_start ASC NULLS LAST
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT category, month_start, monthly_revenue_ngn, s AS rolling_3m_revenue_ngn,
       {_pct(_cents('s'), 'n', 2)} AS rolling_3m_avg_revenue_ngn
FROM rolled
ORDER BY category, month_start
"""

SALES_PERFORMANCE = _PRELUDE + """
, verified AS (
  SELECT salesperson_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m,
         sum(revenue_ngn) AS rev, count(*) AS n, sum(gross_profit_ngn) AS gp
  FROM stg_transactions WHERE NOT is_returned GROUP BY 1, 2
)
SELECT t.salesperson_id, s.salesperson_name, s.team, t.region, t.year, t.month, t.month_start_date,
       t.target_revenue_ngn, t.actual_revenue_ngn, t.achievement_pct,
       coalesce(v.rev, 0) AS verified_txn_revenue_ngn, coalesce(v.n, 0) AS total_transactions,
       coalesce(v.gp, 0) AS gross_profit_ngn,
       t.actual_revenue_ngn - lag(t.actual_revenue_ngn) OVER (
         PARTITION BY t.salesperson_id ORDER BY t.month_start_date, t.record_id) AS mom_revenue_change_ngn
FROM stg_monthly_targets t
LEFT JOIN stg_salespersons s ON t.salesperson_id = s.salesperson_id
LEFT JOIN verified v ON t.salesperson_id = v.salesperson_id AND t.month_start_date = v.m
"""

_STAR = """
FROM stg_transactions x
LEFT JOIN stg_distributors d ON x.distributor_id = d.distributor_id
LEFT JOIN stg_products p ON x.product_id = p.product_id
"""

DISTRIBUTOR_SUMMARY = _PRELUDE + f"""
SELECT x.distributor_id, d.distributor_name, d.region, d.outlet_type,
       count(*) AS total_transactions,
       CAST(sum(CASE WHEN x.is_returned THEN 1 ELSE 0 END) AS BIGINT) AS returned_transactions,
       {_pct('sum(CASE WHEN x.is_returned THEN 1 ELSE 0 END)', 'count(*)')} AS return_rate_pct,
       sum(CASE WHEN NOT x.is_returned THEN x.revenue_ngn END) AS total_revenue_ngn,
       sum(CASE WHEN NOT x.is_returned THEN x.gross_profit_ngn END) AS total_gross_profit_ngn,
       CAST(sum(CASE WHEN NOT x.is_returned THEN x.quantity END) AS BIGINT) AS total_units_sold
{_STAR}
GROUP BY 1, 2, 3, 4
"""

PRODUCT_SUMMARY = _PRELUDE + f"""
SELECT product_id, product_name, category, total_transactions, total_revenue_ngn,
       total_gross_profit_ngn, total_units_sold,
       CASE WHEN total_revenue_ngn IS NOT NULL
            THEN {_pct(_cents('total_gross_profit_ngn'), _cents('total_revenue_ngn'))} END AS gross_margin_pct
FROM (
  SELECT x.product_id, p.product_name, p.category, count(*) AS total_transactions,
         sum(CASE WHEN NOT x.is_returned THEN x.revenue_ngn END) AS total_revenue_ngn,
         sum(CASE WHEN NOT x.is_returned THEN x.gross_profit_ngn END) AS total_gross_profit_ngn,
         CAST(sum(CASE WHEN NOT x.is_returned THEN x.quantity END) AS BIGINT) AS total_units_sold
  {_STAR}
  GROUP BY 1, 2, 3
)
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "stg_transactions": STG_TRANSACTIONS,
    "stg_products": STG_PRODUCTS,
    "stg_distributors": STG_DISTRIBUTORS,
    "stg_salespersons": STG_SALESPERSONS,
    "stg_monthly_targets": STG_MONTHLY_TARGETS,
    "stg_date_table": STG_DATE_TABLE,
    "top_products": TOP_PRODUCTS,
    "region_mom_growth": REGION_MOM_GROWTH,
    "region_mom_growth_all": REGION_MOM_GROWTH_ALL,
    "salesperson_achievement": SALESPERSON_ACHIEVEMENT,
    "distributor_return_rate": DISTRIBUTOR_RETURN_RATE,
    "distributor_return_ranking": DISTRIBUTOR_RETURN_RANKING,
    "rolling_revenue": ROLLING_REVENUE,
    "sales_performance": SALES_PERFORMANCE,
    "distributor_summary": DISTRIBUTOR_SUMMARY,
    "product_summary": PRODUCT_SUMMARY,
}

_FLAG = (
    "CASE WHEN lower({s}) IN ('true', '1', 'yes', 'y') THEN true "
    "WHEN lower({s}) IN ('false', '0', 'no', 'n') THEN false END"
)

CLEAN_PRODUCTS = f"""
SELECT product_id, product_name, category, unit_price_ngn, unit_cost_ngn, pack_size,
       {_FLAG.format(s=_strip('is_active'))} AS is_active
FROM dim_products
"""

CLEAN_DISTRIBUTORS = f"""
SELECT distributor_id, distributor_name, {_strip('region')} AS region, city, outlet_type,
       CAST(onboarding_date AS DATE) AS onboarding_date,
       {_FLAG.format(s=_strip('is_active'))} AS is_active
FROM dim_distributors
"""

CLEAN_SALESPERSONS = f"""
SELECT salesperson_id, salesperson_name, {_strip('region')} AS region, team,
       CAST(hire_date AS DATE) AS hire_date, monthly_target_ngn
FROM dim_salespersons
"""

CLEAN_MONTHLY_TARGETS = f"""
SELECT record_id, salesperson_id, year, month, region, target_revenue_ngn, actual_revenue_ngn,
       CASE WHEN target_revenue_ngn > 0 THEN {_r2('actual_revenue_ngn / target_revenue_ngn * 100')} END AS achievement_pct
FROM fct_monthly_targets
"""

CLEAN_DATE_TABLE = """
SELECT CAST(date AS DATE) AS date, year, quarter, month, month_name, week, day_of_week,
       CASE is_weekend WHEN 1 THEN true WHEN 0 THEN false END AS is_weekend,
       CASE is_month_end WHEN 1 THEN true WHEN 0 THEN false END AS is_month_end
FROM dim_date
"""

UNEXPECTED_STATUSES = f"""
SELECT transaction_status, count(*) AS rows
FROM ({CLEAN_TRANSACTIONS})
WHERE transaction_status IS NULL OR transaction_status NOT IN ('Completed', 'Returned', 'Pending')
GROUP BY transaction_status
"""

MISSING_DISTRIBUTOR_COUNT = """
SELECT count(*) FILTER (WHERE distributor_id IS NULL) AS missing_distributor_rows FROM fct_transactions
"""

CHECK_ACCEPTED_VALUES = f"""
SELECT 'stg_transactions' AS model, 'transaction_status' AS column_name, transaction_status AS value, count(*) AS rows
FROM ({CLEAN_TRANSACTIONS})
WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('Completed', 'Returned', 'Pending')
GROUP BY transaction_status
"""

CHECK_RELATIONSHIPS = _PRELUDE + """
SELECT 'stg_transactions' AS model, 'product_id' AS column_name, 'stg_products' AS parent_model,
       'product_id' AS parent_column,
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)) AS failures
FROM stg_transactions
UNION ALL
SELECT 'stg_transactions', 'salesperson_id', 'stg_salespersons', 'salesperson_id',
       count(*) FILTER (WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL))
FROM stg_transactions
UNION ALL
SELECT 'stg_monthly_targets', 'salesperson_id', 'stg_salespersons', 'salesperson_id',
       count(*) FILTER (WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL))
FROM stg_monthly_targets
"""

SOURCE_FORMULA_MISMATCHES = f"""
WITH d AS (
  SELECT transaction_id, extracted_at,
         discount_amount_ngn AS s1, revenue_ngn AS s2, gross_profit_ngn AS s3,
         dd AS d1, rr AS d2, {_r2('rr - cogs_ngn')} AS d3
  FROM (
    SELECT *, {_r2('quantity * unit_price_ngn - dd')} AS rr
    FROM (SELECT *, {_r2('quantity * unit_price_ngn * discount_pct / 100')} AS dd FROM fct_transactions)
  )
),
pairs AS (
  SELECT transaction_id, extracted_at, 'discount_amount_ngn' AS field, s1 AS source_value, d1 AS derived_value FROM d
  UNION ALL SELECT transaction_id, extracted_at, 'revenue_ngn', s2, d2 FROM d
  UNION ALL SELECT transaction_id, extracted_at, 'gross_profit_ngn', s3, d3 FROM d
)
SELECT * FROM pairs
WHERE (source_value IS NULL) <> (derived_value IS NULL) OR abs(source_value - derived_value) > 0.005
"""

DUPLICATE_TRANSACTION_IDS = """
SELECT transaction_id, count(*) AS rows,
       count(DISTINCT (transaction_id, transaction_date, product_id, distributor_id, salesperson_id, quantity,
                       unit_price_ngn, discount_pct, discount_amount_ngn, revenue_ngn, cogs_ngn, gross_profit_ngn,
                       payment_method, delivery_status, transaction_status, notes, extracted_at)) AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM fct_transactions
GROUP BY transaction_id
HAVING count(*) > 1
"""

RESTATED_TARGET_MONTHS = _PRELUDE + """
SELECT salesperson_id, month_start_date, count(DISTINCT record_id) AS records, count(*) AS rows,
       min(actual_revenue_ngn) AS min_actual_revenue_ngn, max(actual_revenue_ngn) AS max_actual_revenue_ngn
FROM stg_monthly_targets
GROUP BY salesperson_id, month_start_date
HAVING count(DISTINCT record_id) > 1
"""

TARGET_MONTH_GAPS = _PRELUDE + """
, spans AS (
  SELECT salesperson_id, min(month_start_date) AS lo, max(month_start_date) AS hi
  FROM stg_monthly_targets WHERE salesperson_id IS NOT NULL GROUP BY 1
),
months AS (
  SELECT s.salesperson_id, CAST(m AS DATE) AS missing_month_start
  FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 MONTH) AS g(m)
)
SELECT salesperson_id, missing_month_start FROM months m
WHERE missing_month_start > (SELECT lo FROM spans WHERE spans.salesperson_id = m.salesperson_id)
  AND missing_month_start < (SELECT hi FROM spans WHERE spans.salesperson_id = m.salesperson_id)
  AND NOT EXISTS (SELECT 1 FROM stg_monthly_targets t
                  WHERE t.salesperson_id = m.salesperson_id AND t.month_start_date = m.missing_month_start)
"""

MONTHLY_SALES_OVERVIEW = _PRELUDE + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) AS transactions,
       count(*) FILTER (WHERE is_returned) AS returned_transactions,
       {_pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS return_rate_pct,
       sum(revenue_ngn) FILTER (WHERE NOT is_returned) AS kept_revenue_ngn,
       sum(gross_profit_ngn) FILTER (WHERE NOT is_returned) AS kept_gross_profit_ngn,
       CAST(sum(quantity) FILTER (WHERE NOT is_returned) AS BIGINT) AS kept_units,
       count(*) FILTER (WHERE has_missing_distributor) AS missing_distributor_rows
FROM stg_transactions
GROUP BY 1
"""

LATE_ARRIVALS = f"""
WITH d AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
         CAST(timezone('UTC', extracted_at) AS DATE) - CAST(transaction_date AS DATE) AS delay_days
  FROM fct_transactions WHERE transaction_date IS NOT NULL
)
SELECT month_start, count(*) AS rows, count(*) FILTER (WHERE delay_days > 1) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       {_pct('count(*) FILTER (WHERE delay_days > 1)', 'count(*)')} AS share_late_pct
FROM d GROUP BY 1
"""

DISTRIBUTOR_DISTINCT_LINES = """
SELECT distributor_id, count(*) AS lines FROM fct_transactions
WHERE distributor_id IS NOT NULL GROUP BY 1
"""

REFERENCE_SQL.update(
    {
        "clean_products": CLEAN_PRODUCTS,
        "clean_distributors": CLEAN_DISTRIBUTORS,
        "clean_salespersons": CLEAN_SALESPERSONS,
        "clean_monthly_targets": CLEAN_MONTHLY_TARGETS,
        "clean_date_table": CLEAN_DATE_TABLE,
        "clean_transactions": CLEAN_TRANSACTIONS,
        "unexpected_statuses": UNEXPECTED_STATUSES,
        "missing_distributor_count": MISSING_DISTRIBUTOR_COUNT,
        "check_accepted_values": CHECK_ACCEPTED_VALUES,
        "check_relationships": CHECK_RELATIONSHIPS,
        "source_formula_mismatches": SOURCE_FORMULA_MISMATCHES,
        "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS,
        "restated_target_months": RESTATED_TARGET_MONTHS,
        "target_month_gaps": TARGET_MONTH_GAPS,
        "monthly_sales_overview": MONTHLY_SALES_OVERVIEW,
        "late_arrivals": LATE_ARRIVALS,
    }
)

# Loads into an empty store keep every cleaned row.
LOAD_INCREMENTAL_TRANSACTIONS = CLEAN_TRANSACTIONS
LOAD_INCREMENTAL_TARGETS = CLEAN_MONTHLY_TARGETS
LOAD_REPLACE_DIMENSION = CLEAN_PRODUCTS

LOAD_STAR_SCHEMA = """
SELECT 'dim_products' AS table_name, 'replace' AS load_mode, 'product_id' AS key_column, count(*) AS rows_stored FROM dim_products
UNION ALL SELECT 'dim_distributors', 'replace', 'distributor_id', count(*) FROM dim_distributors
UNION ALL SELECT 'dim_salespersons', 'replace', 'salesperson_id', count(*) FROM dim_salespersons
UNION ALL SELECT 'dim_date', 'replace', 'date', count(*) FROM dim_date
UNION ALL SELECT 'fct_transactions', 'append_new_keys', 'transaction_id', count(*) FROM fct_transactions
UNION ALL SELECT 'fct_monthly_targets', 'append_new_keys', 'record_id', count(*) FROM fct_monthly_targets
"""


def _model_sql() -> dict[str, str]:
    """Each checked model as a standalone query."""
    return {
        "stg_transactions": STG_TRANSACTIONS,
        "stg_products": STG_PRODUCTS,
        "stg_distributors": STG_DISTRIBUTORS,
        "stg_salespersons": STG_SALESPERSONS,
        "stg_monthly_targets": STG_MONTHLY_TARGETS,
        "stg_date_table": STG_DATE_TABLE,
        "sales_performance": SALES_PERFORMANCE,
        "distributor_summary": DISTRIBUTOR_SUMMARY,
        "top_products": TOP_PRODUCTS,
        "region_mom_growth": REGION_MOM_GROWTH,
        "salesperson_achievement": SALESPERSON_ACHIEVEMENT,
        "distributor_return_rate": DISTRIBUTOR_RETURN_RATE,
        "rolling_revenue": ROLLING_REVENUE,
    }


def _not_null_sql() -> str:
    from salesforge.operators.quality import NOT_NULL

    models = _model_sql()
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
        f"FROM ({models[m]})"
        for m, cols in NOT_NULL.items()
        for c in cols
    )


def _unique_sql() -> str:
    from salesforge.operators.quality import UNIQUE

    models = _model_sql()
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, "
        f"(SELECT count(*) FROM (SELECT {c} FROM ({models[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
        for m, c in UNIQUE
    )


CHECK_NOT_NULL = _not_null_sql()
CHECK_UNIQUE = _unique_sql()

QUALITY_REPORT = f"""
SELECT model, column_name, 'not_null' AS "check", failures, failures = 0 AS passed FROM ({CHECK_NOT_NULL})
UNION ALL
SELECT model, column_name, 'unique', failures, failures = 0 FROM ({CHECK_UNIQUE})
UNION ALL
SELECT model, column_name, 'relationships', failures, failures = 0 FROM ({CHECK_RELATIONSHIPS})
UNION ALL
SELECT 'stg_transactions', 'transaction_status', 'accepted_values', count(*), count(*) = 0 FROM ({CHECK_ACCEPTED_VALUES})
"""

REFERENCE_SQL.update(
    {
        "load_incremental_transactions": LOAD_INCREMENTAL_TRANSACTIONS,
        "load_incremental_targets": LOAD_INCREMENTAL_TARGETS,
        "load_replace_dimension": LOAD_REPLACE_DIMENSION,
        "load_star_schema": LOAD_STAR_SCHEMA,
        "check_not_null": CHECK_NOT_NULL,
        "check_unique": CHECK_UNIQUE,
        "quality_report": QUALITY_REPORT,
        "daily_refresh": QUALITY_REPORT,
    }
)
