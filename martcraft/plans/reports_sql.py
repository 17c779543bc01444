"""Expected-result SQL (DuckDB dialect) for the reports, analyses and raw profiles.

Each constant is named for what it computes and reads the raw source views;
the cleaned tables and marts come from the shared CTEs.
"""

from __future__ import annotations

from martcraft.plans.cleaning_sql import WEEKDAY_LIST_SQL, cents_ratio_sql, half_up_sql
from martcraft.plans.marts_sql import MART_CTES


def _with(body: str) -> str:
    return f"WITH {MART_CTES} {body}"


def _ratio(num_int: str, den_int: str, scale_pow: int, out: str) -> str:
    num = f"CAST(({num_int}) * {10 ** scale_pow} AS HUGEINT)"
    den = f"CAST(({den_int}) AS HUGEINT)"
    return (f"CAST(CAST({half_up_sql(num, den)} AS DECIMAL(38,0)) * {10.0 ** -scale_pow:.{scale_pow}f}"
            f" AS {out})")


SALES_KPIS_SQL = _with(f"""
SELECT CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(sale_date) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units,
       {cents_ratio_sql('sum(revenue)', 'count(*)')} AS avg_ticket
FROM sales_detail""")

FILTERED_SALES_KPIS_SQL = _with(f"""
SELECT CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(sale_date) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units,
       {cents_ratio_sql('sum(revenue)', 'count(*)')} AS avg_ticket
FROM sales_detail
WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' AND channel = 'online'""")

_LABEL = "CASE channel WHEN 'online' THEN 'E-commerce' WHEN 'store' THEN 'Loja física' END"

REVENUE_BY_DAY_CHANNEL_SQL = _with(f"""
SELECT CAST(sale_date AS TIMESTAMP) AS day, {_LABEL} AS channel_label,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_detail GROUP BY 1, 2""")

REVENUE_BY_CHANNEL_SQL = _with(f"""
SELECT {_LABEL} AS channel_label, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_detail GROUP BY 1""")

AVG_REVENUE_BY_WEEKDAY_SQL = _with(f"""
SELECT {WEEKDAY_LIST_SQL}[dayofweek(sale_date) + 1] AS weekday,
       CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday_num,
       count(*) AS days, {cents_ratio_sql('sum(day_revenue)', 'count(*)')} AS avg_daily_revenue
FROM (SELECT sale_date, sum(revenue) AS day_revenue FROM sales_detail GROUP BY sale_date)
GROUP BY 1, 2 ORDER BY weekday_num""")

REVENUE_BY_HOUR_SQL = _with("""
SELECT hour, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_detail GROUP BY hour ORDER BY hour""")

REVENUE_BY_CATEGORY_SQL = _with("""
SELECT category, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_detail GROUP BY category""")

TOP_PRODUCTS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS BIGINT) AS position, *
FROM (SELECT product_id, max(product_name) AS product_name, max(category) AS category,
             CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
             count(*) AS sales_count
      FROM sales_detail GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 10""")

FACET_COUNTS_SQL = _with("""
SELECT category, count(*) FILTER (WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
                                  AND channel = 'online') AS rows
FROM sales_detail WHERE category IS NOT NULL GROUP BY category""")

EXECUTIVE_KPIS_SQL = _with(f"""
SELECT CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sales,
       {cents_ratio_sql('sum(revenue)', 'count(*)')} AS avg_ticket,
       count(*) FILTER (WHERE channel = 'online') AS online_sales
FROM sales_detail
WHERE sale_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  AND region IN ('Sudeste', 'Sul') AND segment IN ('VIP', 'TOP_TIER')""")


def _totals_sql(keys: str, units: bool = True) -> str:
    unit_col = "CAST(sum(quantity) AS BIGINT) AS units, " if units else ""
    return _with(f"""
SELECT {keys}, count(*) AS sales_count, {unit_col}CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       {cents_ratio_sql('sum(revenue)', 'count(*)')} AS avg_ticket
FROM sales_detail GROUP BY {keys}""")


SALES_BY_REGION_CATEGORY_SQL = _totals_sql("region, category")
SALES_BY_BRAND_SQL = _totals_sql("brand")
TICKET_BY_CHANNEL_SQL = _totals_sql("channel", units=False)
SALES_BREAKDOWN_SQL = _totals_sql("segment, channel")

MONTHLY_COHORTS_SQL = _with("""
SELECT cohort_month, activity_month,
       CAST(datediff('month', cohort_month, activity_month) AS INTEGER) AS months_since_first,
       count(*) AS customers, CAST(sum(n) AS BIGINT) AS sales_count,
       CAST(sum(rev) AS DECIMAL(18,2)) AS revenue
FROM (SELECT s.customer_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS activity_month,
             count(*) AS n, sum(s.revenue) AS rev,
             CAST(min(date_trunc('month', s.sale_date)) OVER (PARTITION BY s.customer_id) AS DATE)
                 AS cohort_month
      FROM clean_sales s WHERE s.customer_id IN (SELECT customer_id FROM clean_customers)
      GROUP BY s.customer_id, date_trunc('month', s.sale_date))
GROUP BY cohort_month, activity_month""")

VIP_CHANNEL_MIX_SQL = _with(f"""
SELECT channel, count(*) AS sales_count, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       {_ratio('sum(revenue) * 100', '(SELECT sum(revenue) * 100 FROM sales_detail WHERE segment = ' + "'VIP')", 4, 'DECIMAL(10,4)')}
           AS revenue_share
FROM sales_detail WHERE segment = 'VIP' GROUP BY channel""")

_VIP_SHARE = """
customer_vip_share AS (
    SELECT *, CASE WHEN segment = 'VIP' THEN 1 ELSE 0 END AS is_vip,
           CASE WHEN segment = 'VIP' THEN revenue ELSE CAST(0 AS DECIMAL(18,2)) END AS vip_revenue,
           (SELECT CASE WHEN sum(revenue) = 0 THEN NULL ELSE
                   CAST(sum(CASE WHEN segment = 'VIP' THEN revenue ELSE 0 END) AS DOUBLE)
                   / CAST(sum(revenue) AS DOUBLE) END FROM customer_segments) AS vip_share
    FROM customer_segments
)"""

CUSTOMER_VIP_SHARE_SQL = f"WITH {MART_CTES}, {_VIP_SHARE} SELECT * FROM customer_vip_share"

FILTERED_CUSTOMER_SEGMENTS_SQL = (
    f"WITH {MART_CTES}, {_VIP_SHARE} SELECT * FROM customer_vip_share "
    "WHERE segment IN ('VIP', 'TOP_TIER') AND region IN ('Sudeste', 'Nordeste')")

CUSTOMER_KPIS_SQL = f"""WITH {MART_CTES}, {_VIP_SHARE}
SELECT count(DISTINCT customer_id) AS customers, CAST(sum(is_vip) AS BIGINT) AS vip_customers,
       {cents_ratio_sql('sum(avg_ticket)', 'count(avg_ticket)')} AS avg_ticket,
       max(vip_share) AS vip_share
FROM customer_vip_share"""

SEGMENT_SUMMARY_SQL = _with("""
SELECT segment, CAST(CASE segment WHEN 'VIP' THEN 1 WHEN 'TOP_TIER' THEN 2 WHEN 'REGULAR' THEN 3 END
                     AS INTEGER) AS position,
       count(*) AS customers, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM customer_segments GROUP BY segment ORDER BY position""")

REVENUE_BY_REGION_SQL = _with("""
SELECT region, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM customer_segments GROUP BY region ORDER BY revenue DESC, region""")

TOP_CUSTOMERS_SQL = _with("""
SELECT revenue_rank, customer_id, customer_name, segment, region, purchases, revenue, avg_ticket
FROM customer_segments WHERE revenue_rank <= 20 ORDER BY revenue_rank""")

VIP_SUMMARY_SQL = _with(f"""
SELECT count(*) AS vip_customers, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS vip_revenue,
       CAST(coalesce(sum(purchases), 0) AS BIGINT) AS vip_purchases,
       {cents_ratio_sql('coalesce(sum(revenue), 0)', 'coalesce(sum(purchases), 0)')} AS vip_avg_ticket
FROM customer_segments WHERE segment = 'VIP'""")

PRICING_KPIS_SQL = _with("""
SELECT count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE price_class = 'ABOVE_ALL' AND NOT has_suspect_quote)
           AS confirmed_above_all,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE has_suspect_quote) AS suspect_products
FROM price_position""")

PRICE_CLASS_SUMMARY_SQL = _with("""
SELECT price_class, count(*) AS products, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM price_position GROUP BY price_class""")

PRICE_GAP_BY_CATEGORY_SQL = _with(f"""
SELECT category, count(*) AS products,
       {cents_ratio_sql('sum(pct_vs_avg)', 'count(pct_vs_avg)')} AS avg_pct_vs_avg
FROM price_position GROUP BY category""")

OVERPRICED_PRODUCTS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS BIGINT) AS position,
       product_id, product_name, category, brand, our_price, avg_quote, max_quote, pct_vs_avg,
       revenue, units
FROM price_position WHERE price_class = 'ABOVE_ALL'
ORDER BY revenue DESC, product_id LIMIT 20""")

FILTERED_PRICE_POSITION_SQL = _with("""
SELECT *, CASE WHEN price_class = 'ABOVE_ALL' AND NOT has_suspect_quote THEN 1 ELSE 0 END
              AS confirmed_above_all,
       CASE WHEN has_suspect_quote THEN 1 ELSE 0 END AS is_suspect
FROM price_position
WHERE category IN ('Eletrônicos', 'Informática', 'Celulares')
  AND price_class IN ('ABOVE_ALL', 'ABOVE_AVG')""")

CATALOGUE_KPIS_SQL = _with("""
SELECT count(*) AS products, count(DISTINCT category) AS categories,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units
FROM product_sales""")

BEST_SELLERS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS BIGINT) AS position,
       product_id, product_name, category, units, sales_count, revenue
FROM product_ranking ORDER BY units DESC, product_id LIMIT 10""")

PEAK_HOUR_SQL = _with("""
SELECT channel, hour, revenue FROM (
    SELECT channel, hour, revenue,
           row_number() OVER (PARTITION BY channel ORDER BY revenue DESC, hour) AS rn
    FROM (SELECT channel, hour, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
          FROM hourly_sales GROUP BY channel, hour))
WHERE rn = 1""")

SUSPECT_REVENUE_BY_DAY_SQL = _with("""
SELECT sale_date, CAST(sum(suspect_revenue) AS DECIMAL(18,2)) AS suspect_revenue,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM daily_sales GROUP BY sale_date""")

UNREGISTERED_PRODUCT_SALES_SQL = _with(f"""
SELECT s.product_id,
       CASE WHEN p.product_id IS NULL THEN 'missing' ELSE 'no_listing_time' END AS reason,
       count(*) AS sales_count, CAST(sum(s.revenue) AS DECIMAL(18,2)) AS revenue,
       {_ratio('count(*)', '(SELECT count(*) FROM clean_sales)', 6, 'DECIMAL(10,6)')} AS share
FROM clean_sales s LEFT JOIN clean_products p ON s.product_id = p.product_id
WHERE NOT s.product_registered
GROUP BY s.product_id, p.product_id""")

SALES_BEFORE_LISTING_SQL = _with("""
SELECT s.product_id, max(p.listed_at) AS listed_at, count(*) AS early_sales,
       CAST(sum(s.revenue) AS DECIMAL(18,2)) AS early_revenue, min(s.sold_at) AS first_sold_at
FROM clean_sales s LEFT JOIN clean_products p ON s.product_id = p.product_id
WHERE s.sold_before_listing GROUP BY s.product_id""")

QUOTE_HISTORY_SQL = _with("""
SELECT q.product_id, q.competitor, q.collected_at, q.competitor_price, p.current_price AS our_price,
       CAST(CAST(CASE WHEN q.competitor_price = 0 THEN NULL ELSE
            sign(CAST((p.current_price - q.competitor_price) * 1000000 AS HUGEINT)) *
            ((2 * abs(CAST((p.current_price - q.competitor_price) * 1000000 AS HUGEINT))
              + CAST(q.competitor_price * 100 AS HUGEINT))
             // (2 * CAST(q.competitor_price * 100 AS HUGEINT))) END AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(18,2)) AS pct_vs_quote,
       coalesce(q.competitor_price < p.current_price * 0.60, false) AS suspect_price
FROM (SELECT DISTINCT product_id, competitor, collected_at, competitor_price FROM quotes_parsed) q
JOIN clean_products p ON q.product_id = p.product_id""")

PRICE_BY_CHANNEL_SQL = _with(f"""
SELECT product_id, channel, count(*) AS sales_count, min(unit_price) AS min_price,
       {cents_ratio_sql('sum(unit_price)', 'count(*)')} AS avg_price, max(unit_price) AS max_price
FROM clean_sales GROUP BY product_id, channel""")

RFM_SCORES_SQL = _with("""
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (
    SELECT *,
        CAST(1 + (5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)) // n
             AS INTEGER) AS r_score,
        CAST(1 + (5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)) // n
             AS INTEGER) AS f_score,
        CAST(1 + (5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)) // n
             AS INTEGER) AS m_score
    FROM (SELECT customer_id, CAST(DATE '2026-01-01' - last_purchase AS INTEGER) AS recency_days,
                 sales_count AS frequency, revenue AS monetary, count(*) OVER () AS n
          FROM customer_sales WHERE sales_count > 0))""")

HOURLY_EXACT_FOR_APPROX_SQL = _with("""
SELECT sale_date, hour, channel, sales_count, revenue, unique_customers AS approx_unique_customers
FROM hourly_sales""")

_RAW_DEFECTS = [
    ("null_sale_id", "count(*) FILTER (WHERE sale_id IS NULL)"),
    ("null_sold_at", "count(*) FILTER (WHERE sold_at IS NULL)"),
    ("null_customer_id", "count(*) FILTER (WHERE customer_id IS NULL)"),
    ("null_product_id", "count(*) FILTER (WHERE product_id IS NULL)"),
    ("null_channel", "count(*) FILTER (WHERE channel IS NULL)"),
    ("null_quantity", "count(*) FILTER (WHERE quantity IS NULL)"),
    ("null_unit_price", "count(*) FILTER (WHERE unit_price IS NULL)"),
    ("null_loaded_at", "count(*) FILTER (WHERE loaded_at IS NULL)"),
    ("repeated_sale_ids", "count(*) - count(DISTINCT sale_id)"),
    ("quantity_not_positive", "count(*) FILTER (WHERE quantity <= 0)"),
    ("price_not_positive", "count(*) FILTER (WHERE unit_price <= 0)"),
    ("empty_strings", "count(*) FILTER (WHERE sale_id = '' OR customer_id = '' OR product_id = '' "
                      "OR channel = '')"),
    ("padded_ids", "count(*) FILTER (WHERE regexp_matches(sale_id, '^ | $') "
                   "OR regexp_matches(customer_id, '^ | $') OR regexp_matches(product_id, '^ | $'))"),
    ("future_sold_at", "count(*) FILTER (WHERE sold_at > TIMESTAMPTZ '2026-01-01 00:00:00+00')"),
    ("early_sold_at", "count(*) FILTER (WHERE sold_at < TIMESTAMPTZ '2020-01-01 00:00:00+00')"),
    ("unknown_channel", "count(*) FILTER (WHERE channel IS NOT NULL "
                        "AND channel NOT IN ('online', 'store'))"),
]

PROFILE_DEFECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS defect, CAST({expr} AS BIGINT) AS rows, "
    f"{_ratio(expr, 'count(*)', 6, 'DECIMAL(10,6)')} AS share FROM shop_sales"
    for name, expr in _RAW_DEFECTS)

PROFILE_NUMERIC_SQL = """
WITH s AS (SELECT count(unit_price) AS rows, avg(unit_price) AS mean,
                  stddev_samp(unit_price) AS stddev, min(unit_price) AS min_price,
                  max(unit_price) AS max_price,
                  avg(unit_price) + 3 * stddev_samp(unit_price) AS "limit"
           FROM shop_sales)
SELECT s.*, (SELECT count(*) FROM shop_sales WHERE unit_price > s."limit") AS outliers FROM s"""

MULTI_PRICE_PRODUCTS_SQL = f"""
SELECT count(*) AS products, count(*) FILTER (WHERE prices > 1) AS multi_price_products,
       {_ratio('count(*) FILTER (WHERE prices > 1)', 'count(*)', 4, 'DECIMAL(10,4)')} AS share
FROM (SELECT product_id, count(DISTINCT unit_price) AS prices FROM shop_sales
      WHERE product_id IS NOT NULL GROUP BY product_id)"""

CHANNEL_VALUE_COUNTS_SQL = "SELECT channel, count(*) AS rows FROM shop_sales GROUP BY channel"

DUPLICATE_SALE_IDS_SQL = """
SELECT sale_id, count(*) AS copies,
       count(DISTINCT (sold_at, customer_id, product_id, channel, quantity, unit_price, loaded_at))
           AS versions,
       timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM shop_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) >= 2"""
