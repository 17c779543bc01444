"""Expected-result SQL (DuckDB dialect) for the cleaned tables.

Each constant computes one cleaned table from the raw tables registered as
views under their source names; the tests compare the Spark results with it.
``CLEANED_CTES`` is shared with the mart and report SQL.
"""

from __future__ import annotations


def money_sql(expr: str) -> str:
    """Round a double half-up to cents through its shortest decimal text, as Spark does."""
    return f"CAST(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(10,2))"


def half_up_sql(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) * sign({den}) END)")


def cents_ratio_sql(num_money: str, den: str, out: str = "DECIMAL(18,2)") -> str:
    """A money amount divided by a count, rounded half-up to cents."""
    num = f"CAST(({num_money}) * 100 AS HUGEINT)"
    return f"CAST(CAST({half_up_sql(num, f'CAST(({den}) AS HUGEINT)')} AS DECIMAL(38,0)) * 0.01 AS {out})"


def initcap_sql(expr: str) -> str:
    """Spark's initcap: lower-case, then capitalise the first letter after each space."""
    return (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


WEEKDAY_LIST_SQL = "['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']"

CLEANED_CTES = f"""
products_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        product_name NULLS LAST, category NULLS LAST, brand NULLS LAST,
        current_price NULLS LAST, listed_at NULLS LAST) AS rn
    FROM shop_products
),
clean_products AS (
    SELECT product_id,
           trim(product_name, ' ') AS product_name,
           category, brand,
           {money_sql('current_price')} AS current_price,
           timezone('UTC', listed_at) AS listed_at,
           CASE WHEN {money_sql('current_price')} > 1000 THEN 'PREMIUM'
                WHEN {money_sql('current_price')} > 500 THEN 'MID'
                ELSE 'BASIC' END AS price_band
    FROM products_ranked WHERE rn = 1
),
customers_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        customer_name NULLS LAST, state NULLS LAST, country NULLS LAST,
        registered_at NULLS LAST) AS rn
    FROM shop_customers
),
clean_customers AS (
    SELECT c.customer_id,
           c.customer_name AS original_name,
           {initcap_sql("regexp_replace(c.customer_name, '^(Srta|Sra|Sr|Dra|Dr)[.]\\s+', '')")}
               AS customer_name,
           upper(c.state) AS state,
           b.state_name, b.region, c.country,
           timezone('UTC', c.registered_at) AS registered_at
    FROM customers_ranked c LEFT JOIN br_states b ON upper(c.state) = b.state
    WHERE c.rn = 1
),
quotes_parsed AS (
    SELECT product_id, competitor,
           {money_sql('competitor_price')} AS competitor_price,
           CASE WHEN regexp_full_match(collected_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                    THEN try_strptime(collected_at, '%Y-%m-%d')
                WHEN regexp_full_match(collected_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}Z?')
                    THEN try_strptime(replace(replace(collected_at, 'T', ' '), 'Z', ''),
                                      '%Y-%m-%d %H:%M:%S')
           END AS collected_at
    FROM competitor_quotes
),
quotes_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, competitor ORDER BY
        collected_at DESC NULLS LAST, competitor_price NULLS LAST) AS rn
    FROM quotes_parsed
),
clean_competitor_prices AS (
    SELECT q.product_id, q.competitor, q.competitor_price, q.collected_at,
           coalesce(q.competitor_price < p.current_price * 0.60, false) AS suspect_price
    FROM quotes_ranked q LEFT JOIN clean_products p ON q.product_id = p.product_id
    WHERE q.rn = 1
),
sales_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY
        sold_at NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, channel NULLS LAST,
        quantity NULLS LAST, unit_price NULLS LAST, loaded_at NULLS LAST) AS rn
    FROM shop_sales
),
sales_priced AS (
    SELECT sale_id, timezone('UTC', sold_at) AS sold_at, customer_id, product_id, channel,
           quantity, {money_sql('unit_price')} AS unit_price
    FROM sales_ranked WHERE rn = 1
),
sales_limit AS (
    SELECT avg(CAST(unit_price AS DOUBLE)) + 3 * stddev_samp(CAST(unit_price AS DOUBLE)) AS lim
    FROM sales_priced
),
clean_sales AS (
    SELECT s.sale_id, s.sold_at,
           CAST(s.sold_at AS DATE) AS sale_date,
           CAST(hour(s.sold_at) AS INTEGER) AS hour,
           CAST(dayofweek(s.sold_at) + 1 AS INTEGER) AS weekday_num,
           {WEEKDAY_LIST_SQL}[dayofweek(s.sold_at) + 1] AS weekday,
           s.customer_id, s.product_id, s.channel, s.quantity, s.unit_price,
           coalesce(CAST(s.unit_price AS DOUBLE) > l.lim, false) AS suspect_price,
           CAST(s.quantity * s.unit_price AS DECIMAL(18,2)) AS revenue,
           p.listed_at IS NOT NULL AS product_registered,
           coalesce(p.listed_at IS NOT NULL AND s.sold_at < p.listed_at, false)
               AS sold_before_listing,
           NOT coalesce(p.listed_at IS NOT NULL AND s.sold_at < p.listed_at, false)
               AS sold_after_listing
    FROM sales_priced s CROSS JOIN sales_limit l
    LEFT JOIN clean_products p ON s.product_id = p.product_id
)
"""

CLEAN_PRODUCTS_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_products"
CLEAN_CUSTOMERS_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_customers"
CLEAN_COMPETITOR_PRICES_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_competitor_prices"
CLEAN_SALES_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_sales"
