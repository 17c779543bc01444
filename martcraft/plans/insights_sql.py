"""Expected-result SQL (DuckDB dialect) for the analyses, over the raw source views."""

from __future__ import annotations

from martcraft.plans.cleaning_sql import cents_ratio_sql
from martcraft.plans.marts_sql import MART_CTES, _pct_sql


def _facets_sql(table: str, filters: dict[str, str]) -> str:
    """One SELECT for each of two filter fields, counting the rows that pass the other field's filter."""
    fields = list(filters)
    return f"WITH {MART_CTES} " + " UNION ALL ".join(
        f"SELECT '{field}' AS field, {field} AS value, count(*) FILTER (WHERE {filters[other]}) AS rows "
        f"FROM {table} WHERE {field} IS NOT NULL GROUP BY {field}"
        for field, other in zip(fields, reversed(fields)))


CUSTOMER_FACET_COUNTS_SQL = _facets_sql("customer_segments", {
    "segment": "segment IN ('VIP', 'TOP_TIER')", "region": "region IN ('Sudeste', 'Nordeste')"})

PRICING_FACET_COUNTS_SQL = _facets_sql("price_position", {
    "category": "category IN ('Eletrônicos', 'Informática', 'Celulares')",
    "price_class": "price_class IN ('ABOVE_ALL', 'ABOVE_AVG')"})

COMPETITOR_COMPARISON_SQL = f"""
WITH {MART_CTES}, named AS (
    SELECT q.product_id, lower(trim(q.competitor)) AS name, q.competitor_price AS price, q.suspect_price,
           row_number() OVER (PARTITION BY q.product_id, lower(trim(q.competitor))
                              ORDER BY q.collected_at DESC NULLS LAST, q.competitor_price) AS place
    FROM clean_competitor_prices q
), compared AS (
    SELECT n.*, p.category, p.current_price, {_pct_sql('p.current_price', 'n.price')} AS gap
    FROM named n JOIN clean_products p ON p.product_id = n.product_id WHERE n.place = 1
)
SELECT name AS competitor, category, count(*) AS products,
       count(*) FILTER (WHERE price < current_price) AS cheaper,
       count(*) FILTER (WHERE price > current_price) AS dearer,
       {cents_ratio_sql('sum(gap)', 'count(*)')} AS avg_gap_pct,
       count(*) FILTER (WHERE suspect_price) AS suspect_quotes
FROM compared GROUP BY name, category"""

SEGMENT_ENTRY_DATES_SQL = f"""
WITH {MART_CTES}, days AS (
    SELECT DISTINCT s.customer_id, s.sale_date,
           sum(s.revenue) OVER (PARTITION BY s.customer_id ORDER BY s.sale_date) AS so_far
    FROM clean_sales s
)
SELECT c.customer_id, min(d.sale_date) AS first_purchase,
       min(d.sale_date) FILTER (WHERE d.so_far >= 17000) AS top_tier_on,
       min(d.sale_date) FILTER (WHERE d.so_far >= 22000) AS vip_on
FROM customer_segments c JOIN days d ON d.customer_id = c.customer_id
WHERE c.segment IN ('VIP', 'TOP_TIER') GROUP BY c.customer_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {MART_CTES}, bought AS (
    SELECT DISTINCT customer_id, product_id FROM clean_sales WHERE customer_id <> 'cus_000000000'
), n AS (SELECT count(DISTINCT customer_id) AS n FROM bought
), buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, common_buyers, x.buyers AS buyers_a, y.buyers AS buyers_b,
       common_buyers::DOUBLE * n / (x.buyers::DOUBLE * y.buyers) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b, n
WHERE common_buyers * 100 >= n"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {MART_CTES}, bought AS (
    SELECT DISTINCT customer_id, product_id FROM clean_sales WHERE sale_date < DATE '2025-12-01'
), buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id
), offers AS (
    SELECT c.customer_id, p.product_id, CAST(row_number() OVER (
               PARTITION BY c.customer_id ORDER BY coalesce(n.buyers, 0) DESC, p.product_id) AS INTEGER) AS position
    FROM clean_customers c CROSS JOIN clean_products p LEFT JOIN buyers n ON n.product_id = p.product_id
    WHERE c.customer_id <> 'cus_000000000' AND NOT EXISTS (
        SELECT 1 FROM bought b WHERE b.customer_id = c.customer_id AND b.product_id = p.product_id)
)
SELECT customer_id, position, product_id FROM offers WHERE position <= 5"""

SALES_METRIC_CUBE_SQL = f"""
WITH {MART_CTES}, lines AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, channel, region, category, quantity, revenue,
           customer_id
    FROM sales_detail
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                                 CASE WHEN grouping(region) = 0 THEN 'region' END,
                                 CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'total') AS level,
       month, channel, region, category, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, {cents_ratio_sql('sum(revenue)', 'count(*)')} AS avg_ticket,
       count(DISTINCT customer_id) AS unique_customers
FROM lines GROUP BY CUBE (month, channel, region, category)"""

REPAIR_SALE_CUSTOMERS_SQL = f"""
WITH {MART_CTES}, owners AS (
    SELECT lower(trim(customer_id)) AS plain, min(customer_id) AS owner
    FROM clean_customers GROUP BY 1 HAVING count(*) = 1
)
SELECT s.customer_id, o.owner AS matched_customer_id, count(*) AS sales_count,
       CAST(sum(s.revenue) AS DECIMAL(18,2)) AS revenue
FROM clean_sales s LEFT JOIN owners o ON o.plain = lower(trim(s.customer_id))
WHERE s.customer_id NOT IN (SELECT customer_id FROM clean_customers)
GROUP BY s.customer_id, o.owner"""
