"""Expected-result SQL (DuckDB dialect) for the delivery analyses, over the raw source views."""

from __future__ import annotations

from martcraft.plans.cleaning_sql import CLEANED_CTES, half_up_sql, money_sql

_VALUES = ("sold_at", "customer_id", "product_id", "channel", "quantity", "unit_price")
_ORDER = ", ".join(f"{c} NULLS LAST" for c in _VALUES)


def _revenue_sql(record: str) -> str:
    return f"CAST({record}.quantity * {money_sql(f'{record}.unit_price')} AS DECIMAL(18,2))"


SALE_CORRECTIONS_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at, {_ORDER}) AS place,
           count(*) OVER (PARTITION BY sale_id) AS records,
           row_number() OVER (PARTITION BY sale_id ORDER BY {_ORDER}, loaded_at) AS kept
    FROM shop_sales
), compared AS (
    SELECT l.sale_id, timezone('UTC', l.loaded_at) AS corrected_at,
           concat_ws(',', {', '.join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _VALUES)}) AS changed,
           {_revenue_sql('f')} AS first_revenue, {_revenue_sql('l')} AS last_revenue, {_revenue_sql('k')} AS reported_revenue
    FROM placed l JOIN placed f ON f.sale_id = l.sale_id AND f.place = 1 JOIN placed k ON k.sale_id = l.sale_id AND k.kept = 1
    WHERE l.place = l.records
)
SELECT * FROM compared WHERE changed <> ''"""

DELIVERY_MONITOR_SQL = """
WITH loads AS (
    SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, CAST(timezone('UTC', sold_at) AS DATE) AS sold_on,
           min(loaded_at) OVER (PARTITION BY sale_id) AS first_loaded,
           row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at) AS place
    FROM shop_sales
), days AS (
    SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date FROM loads
)
SELECT d.load_date, count(l.sale_id) AS records, count(*) FILTER (WHERE l.place = 1) AS new_sales,
       count(*) FILTER (WHERE l.sold_on < d.load_date - 1) AS late_records,
       count(*) FILTER (WHERE l.sale_id IS NOT NULL AND (l.sold_at IS NULL OR l.customer_id IS NULL OR l.product_id IS NULL
                              OR l.channel IS NULL OR l.quantity IS NULL OR l.unit_price IS NULL)) AS incomplete_records,
       count(*) FILTER (WHERE l.product_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id)) AS unknown_products,
       count(*) FILTER (WHERE l.customer_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = l.customer_id)) AS unknown_customers
FROM days d LEFT JOIN loads l ON l.load_date = d.load_date GROUP BY d.load_date"""

PRICE_MATCH_PLAN_SQL = f"""
WITH {CLEANED_CTES}, targets AS (
    SELECT product_id, min(competitor_price) AS target_price FROM clean_competitor_prices WHERE NOT suspect_price GROUP BY 1
), sold AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM clean_sales GROUP BY 1
), plan AS (
    SELECT p.product_id, p.category, p.current_price AS our_price, t.target_price, coalesce(s.units, 0) AS units,
           CAST(p.current_price * 100 AS HUGEINT) AS ours, CAST(t.target_price * 100 AS HUGEINT) AS theirs
    FROM clean_products p JOIN targets t ON t.product_id = p.product_id LEFT JOIN sold s ON s.product_id = p.product_id
    WHERE p.current_price > t.target_price
)
SELECT product_id, category, our_price, target_price, 
       CAST({half_up_sql('(ours - theirs) * 10000', 'ours')} * 0.01 AS DECIMAL(18,2)) AS cut_pct,
       units, CAST(units * (our_price - target_price) AS DECIMAL(18,2)) AS given_up,
       CAST((units * ours + theirs - 1) // theirs AS BIGINT) AS break_even_units
FROM plan"""
