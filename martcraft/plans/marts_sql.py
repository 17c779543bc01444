"""Expected-result SQL (DuckDB dialect) for the marts, over the raw source views."""

from __future__ import annotations

from martcraft.plans.cleaning_sql import (CLEANED_CTES, WEEKDAY_LIST_SQL, cents_ratio_sql,
                                          half_up_sql)


def _pct_sql(price: str, base: str) -> str:
    num = f"CAST(({price} - {base}) * 100 * 10000 AS HUGEINT)"
    den = f"CAST({base} * 100 AS HUGEINT)"
    return f"CAST(CAST({half_up_sql(num, den)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


MART_CTES = CLEANED_CTES + f""",
customer_totals AS (
    SELECT customer_id, count(*) AS n, sum(quantity) AS units, sum(revenue) AS revenue,
           min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
    FROM clean_sales GROUP BY customer_id
),
segmented AS (
    SELECT c.customer_id, c.customer_name, c.state, c.state_name, c.region,
           CAST(coalesce(t.n, 0) AS BIGINT) AS purchases,
           CAST(coalesce(t.revenue, 0) AS DECIMAL(18,2)) AS revenue,
           coalesce({cents_ratio_sql('t.revenue', 't.n')}, CAST(0 AS DECIMAL(18,2))) AS avg_ticket,
           t.first_purchase, t.last_purchase,
           CASE WHEN coalesce(t.revenue, 0) >= 22000 THEN 'VIP'
                WHEN coalesce(t.revenue, 0) >= 17000 THEN 'TOP_TIER'
                ELSE 'REGULAR' END AS segment
    FROM clean_customers c LEFT JOIN customer_totals t ON c.customer_id = t.customer_id
),
customer_segments AS (
    SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS BIGINT) AS revenue_rank
    FROM segmented
),
sales_detail AS (
    SELECT s.sale_id, s.sold_at, s.sale_date, s.weekday, s.weekday_num, s.hour, s.channel,
           s.product_id,
           coalesce(p.product_name, 'Unregistered product') AS product_name,
           coalesce(p.category, 'Unregistered product') AS category,
           coalesce(p.brand, 'Unregistered') AS brand,
           coalesce(p.price_band, 'Unregistered') AS price_band,
           s.customer_id, g.customer_name, g.state, g.region, g.segment,
           s.quantity, s.unit_price, s.revenue, s.product_registered, s.sold_before_listing
    FROM clean_sales s
    LEFT JOIN clean_products p ON s.product_id = p.product_id
    LEFT JOIN segmented g ON s.customer_id = g.customer_id
),
daily_sales AS (
    SELECT sale_date, channel, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
           {cents_ratio_sql('sum(revenue)', 'count(*)')} AS avg_ticket,
           CAST(coalesce(sum(CASE WHEN suspect_price THEN revenue END), 0) AS DECIMAL(18,2))
               AS suspect_revenue
    FROM clean_sales GROUP BY sale_date, channel
),
product_totals AS (
    SELECT product_id, count(*) AS n, sum(quantity) AS units, sum(revenue) AS revenue,
           sum(unit_price) AS price_sum
    FROM clean_sales GROUP BY product_id
),
product_sales AS (
    SELECT p.product_id, p.product_name, p.category, p.brand,
           CAST(coalesce(t.n, 0) AS BIGINT) AS sales_count,
           CAST(coalesce(t.units, 0) AS BIGINT) AS units,
           CAST(coalesce(t.revenue, 0) AS DECIMAL(18,2)) AS revenue,
           {cents_ratio_sql('t.price_sum', 't.n')} AS avg_price,
           {cents_ratio_sql('t.revenue', 't.n')} AS avg_ticket
    FROM clean_products p LEFT JOIN product_totals t ON p.product_id = t.product_id
),
customer_sales AS (
    SELECT c.customer_id, c.customer_name, c.state, c.region,
           CAST(coalesce(t.n, 0) AS BIGINT) AS sales_count,
           CAST(coalesce(t.units, 0) AS BIGINT) AS units,
           CAST(coalesce(t.revenue, 0) AS DECIMAL(18,2)) AS revenue,
           {cents_ratio_sql('t.revenue', 't.n')} AS avg_ticket,
           t.first_purchase, t.last_purchase
    FROM clean_customers c LEFT JOIN customer_totals t ON c.customer_id = t.customer_id
),
ranking_rows AS (
    SELECT t.product_id,
           coalesce(p.product_name, 'Unregistered product') AS product_name,
           coalesce(p.category, 'Unregistered product') AS category,
           coalesce(p.brand, 'Unregistered') AS brand,
           coalesce(p.price_band, 'Unregistered') AS price_band,
           t.product_registered, t.n AS sales_count, CAST(t.units AS BIGINT) AS units,
           CAST(t.revenue AS DECIMAL(18,2)) AS revenue,
           {cents_ratio_sql('t.revenue', 't.n')} AS avg_ticket
    FROM (SELECT product_id, bool_or(product_registered) AS product_registered, count(*) AS n,
                 sum(quantity) AS units, sum(revenue) AS revenue
          FROM clean_sales GROUP BY product_id) t
    LEFT JOIN clean_products p ON t.product_id = p.product_id
),
product_ranking AS (
    SELECT *,
           CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS BIGINT) AS revenue_rank,
           CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)
                AS BIGINT) AS category_rank
    FROM ranking_rows
),
hourly_sales AS (
    SELECT sale_date, {WEEKDAY_LIST_SQL}[dayofweek(sale_date) + 1] AS weekday,
           CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday_num, hour, channel,
           count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
           count(DISTINCT customer_id) AS unique_customers
    FROM clean_sales GROUP BY sale_date, hour, channel
),
quote_stats AS (
    SELECT product_id, sum(competitor_price) AS quote_sum, count(*) AS competitors,
           min(competitor_price) AS min_quote, max(competitor_price) AS max_quote,
           bool_or(suspect_price) AS has_suspect_quote
    FROM clean_competitor_prices GROUP BY product_id
),
position_base AS (
    SELECT p.product_id, p.product_name, p.category, p.brand, p.current_price AS our_price,
           {cents_ratio_sql('q.quote_sum', 'q.competitors', 'DECIMAL(10,2)')} AS avg_quote,
           q.min_quote, q.max_quote, q.competitors, q.has_suspect_quote,
           CAST(coalesce(t.revenue, 0) AS DECIMAL(18,2)) AS revenue,
           CAST(coalesce(t.units, 0) AS BIGINT) AS units
    FROM clean_products p
    JOIN quote_stats q ON p.product_id = q.product_id
    LEFT JOIN product_totals t ON p.product_id = t.product_id
),
price_position AS (
    SELECT product_id, product_name, category, brand, our_price, avg_quote, min_quote, max_quote,
           competitors,
           {_pct_sql('our_price', 'avg_quote')} AS pct_vs_avg,
           {_pct_sql('our_price', 'min_quote')} AS pct_vs_min,
           CASE WHEN our_price > max_quote THEN 'ABOVE_ALL'
                WHEN our_price < min_quote THEN 'BELOW_ALL'
                WHEN our_price > avg_quote THEN 'ABOVE_AVG'
                WHEN our_price < avg_quote THEN 'BELOW_AVG'
                ELSE 'AT_AVG' END AS price_class,
           has_suspect_quote, revenue, units
    FROM position_base
)
"""

CUSTOMER_SEGMENTS_SQL = f"WITH {MART_CTES} SELECT * FROM customer_segments"
SALES_DETAIL_SQL = f"WITH {MART_CTES} SELECT * FROM sales_detail"
DAILY_SALES_SQL = f"WITH {MART_CTES} SELECT * FROM daily_sales"
PRODUCT_SALES_SQL = f"WITH {MART_CTES} SELECT * FROM product_sales"
CUSTOMER_SALES_SQL = f"WITH {MART_CTES} SELECT * FROM customer_sales"
PRODUCT_RANKING_SQL = f"WITH {MART_CTES} SELECT * FROM product_ranking"
HOURLY_SALES_SQL = f"WITH {MART_CTES} SELECT * FROM hourly_sales"
PRICE_POSITION_SQL = f"WITH {MART_CTES} SELECT * FROM price_position"
