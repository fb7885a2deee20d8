"""Independent DuckDB SQL reference queries used by the tests to verify the analytics jobs."""

from shopwright.plans.quality.equivalent_sql import INCOMING_ROWS_CTES

_NET = "quantity * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01"

SOLD_LINES = f"""
sold AS (
    SELECT line.*, customer_id, order_date, product_name, category, brand,
        product.unit_price AS catalogue_price
    FROM (SELECT *, {_NET} AS net FROM shop_order_items) line
    JOIN shop_orders USING (order_id) JOIN shop_products product USING (product_id)
    WHERE status != 'Cancelled')
"""

SALES_FACTS = f"""
SELECT item_id, order_id, order_date, status, customer_id, state, is_premium, product_id, category,
    brand,
    CASE WHEN product.unit_price < 1000 THEN 'Budget' WHEN product.unit_price <= 3000
        THEN 'Mid-Range' WHEN product.unit_price > 3000 THEN 'Premium' END AS price_tier,
    quantity, (quantity * line.unit_price)::DOUBLE AS gross_amount, net::DOUBLE AS net_amount
FROM (SELECT *, {_NET} AS net FROM shop_order_items) line
LEFT JOIN shop_orders USING (order_id) LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products product USING (product_id)
"""

RECONCILED_ORDER_TOTALS = f"""
WITH sums AS (
    SELECT order_id, total_amount AS total, count(item_id) AS line_count,
        coalesce(sum(quantity * unit_price), 0) AS gross, coalesce(sum({_NET}), 0) AS net
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id) GROUP BY order_id, total_amount)
SELECT order_id, total::DOUBLE AS total_amount, line_count, gross::DOUBLE AS gross_amount,
    net::DOUBLE AS net_amount,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN abs(total - net) <= 0.01 THEN 'matches_net'
        WHEN abs(total - gross) <= 0.01 THEN 'matches_gross' ELSE 'differs' END AS verdict
FROM sums
"""

MONTHLY_REVENUE_TREND = """
WITH calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM shop_orders),
months AS (
    SELECT month_start, count(order_id) AS order_count,
        count(*) FILTER (status = 'Cancelled') AS cancelled_count,
        coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0)::DOUBLE AS delivered_revenue
    FROM calendar LEFT JOIN shop_orders ON date_trunc('month', order_date) = month_start
    GROUP BY month_start)
SELECT *, delivered_revenue / nullif(lag(delivered_revenue) OVER in_time, 0) - 1 AS month_growth,
    delivered_revenue / nullif(lag(delivered_revenue, 12) OVER in_time, 0) - 1 AS year_growth
FROM months WINDOW in_time AS (ORDER BY month_start)
"""

CATEGORY_PRICE_EXTREMES = " UNION ALL ".join(
    f"""SELECT category, '{extreme}' AS extreme, product_id, product_name,
        unit_price::DOUBLE AS unit_price
    FROM shop_products QUALIFY unit_price = {agg_func}(unit_price) OVER (PARTITION BY category)"""
    for extreme, agg_func in (("highest", "max"), ("lowest", "min"))
)

PRICE_LEAKAGE = f"""
WITH {SOLD_LINES}
SELECT product_id, catalogue_price::DOUBLE AS catalogue_price, count(*) AS line_count,
    count(*) FILTER (unit_price < catalogue_price) AS lines_below,
    count(*) FILTER (unit_price > catalogue_price) AS lines_above,
    sum(quantity * (catalogue_price - unit_price))::DOUBLE AS price_gap,
    sum(quantity * unit_price - net)::DOUBLE AS discount_amount
FROM sold GROUP BY product_id, catalogue_price
"""

CATEGORY_BRAND_SALES = f"""
WITH {SOLD_LINES}
SELECT CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END
        AS level,
    category, brand, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(net)::DOUBLE AS net_amount
FROM sold GROUP BY ROLLUP (category, brand) HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_STATE = f"""
WITH {SOLD_LINES}
SELECT state, category,
    (row_number() OVER (
        PARTITION BY state, category ORDER BY sum(quantity) DESC, product_id))::INTEGER AS position,
    product_id, product_name, sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS buyers
FROM sold JOIN shop_customers USING (customer_id)
GROUP BY state, category, product_id, product_name QUALIFY position <= 5
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SOLD_LINES},
sales AS (
    SELECT product_id, coalesce(sum(net), 0) AS net
    FROM shop_products LEFT JOIN sold USING (product_id) GROUP BY product_id),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(net) OVER best AS so_far,
        sum(net) OVER () AS total
    FROM sales WINDOW best AS (ORDER BY net DESC, product_id))
SELECT product_id, net::DOUBLE AS net_amount, position,
    so_far::DOUBLE / nullif(total, 0)::DOUBLE AS running_share,
    CASE WHEN so_far - net < total * 0.80 THEN 'A' WHEN so_far - net < total * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
"""

STOCK_COVER = f"""
WITH {SOLD_LINES},
recent AS (FROM sold WHERE order_date >= (SELECT max(order_date) - 89 FROM shop_orders))
SELECT product_id, stock_qty, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    stock_qty * 90 / nullif(units_sold, 0) AS days_of_cover,
    CASE WHEN stock_qty = 0 THEN 'sold_out' WHEN units_sold = 0 THEN 'idle'
        WHEN stock_qty * 3 < units_sold THEN 'low' ELSE 'ok' END AS stock_flag
FROM shop_products LEFT JOIN recent USING (product_id) GROUP BY product_id, stock_qty
"""

BEST_SELLERS = """
SELECT product_id, count(*) AS approx_lines, (SELECT count(*) FROM shop_order_items) AS total_lines
FROM shop_order_items GROUP BY product_id HAVING approx_lines * 200 >= total_lines
"""

PURCHASE_SUMMARIES = f"""
WITH {SOLD_LINES},
favourites AS (
    SELECT customer_id, category FROM sold GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, category) = 1),
placed AS (SELECT *, status != 'Cancelled' AS live FROM shop_orders)
SELECT customer_id, count(*) FILTER (live) AS order_count,
    count(*) FILTER (NOT live) AS cancelled_count,
    coalesce(sum(total_amount) FILTER (live), 0)::DOUBLE AS total_spent,
    total_spent / nullif(order_count, 0) AS avg_order_value,
    min(order_date) FILTER (live) AS first_order_date,
    max(order_date) FILTER (live) AS last_order_date, category AS top_category
FROM shop_customers LEFT JOIN placed USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, category
"""

ORDER_HISTORIES = """
SELECT order_id, customer_id, order_date, row_number() OVER history AS order_number,
    (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
    (sum(total_amount) OVER history)::DOUBLE AS spent_so_far
FROM shop_orders WHERE status != 'Cancelled'
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT *, date_trunc('month', join_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers)
SELECT cohort_month, date_diff('month', join_date, order_date)::INTEGER AS months_since_join,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, sum(total_amount)::DOUBLE AS revenue
FROM members JOIN shop_orders USING (customer_id)
WHERE status != 'Cancelled' AND order_date >= join_date
GROUP BY cohort_month, months_since_join, cohort_size
"""

DUPLICATE_ACCOUNTS = """
WITH RECURSIVE identities AS (
    SELECT customer_id, [lower(trim(part, ' ')) FOR part IN parts] AS identity
    FROM (SELECT customer_id, unnest([[email], [first_name, last_name, city, state]]) AS parts
        FROM shop_customers)),
links AS (
    SELECT one.customer_id, other.customer_id AS linked
    FROM identities one JOIN identities other USING (identity)
    WHERE NOT list_contains(identity, '')),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION SELECT reach.customer_id, linked FROM reach JOIN links ON links.customer_id = reached)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""

BOUGHT_TOGETHER = f"""
WITH {SOLD_LINES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM sold))
SELECT one.product_id,
    (row_number() OVER (
        PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id))::INTEGER AS position,
    other.product_id AS other_product_id, count(*) AS shared_orders,
    count(*) / one.baskets AS confidence
FROM members one JOIN members other USING (order_id) WHERE one.product_id != other.product_id
GROUP BY one.product_id, other.product_id, one.baskets HAVING count(*) >= 2 QUALIFY position <= 3
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {SOLD_LINES},
members AS (SELECT DISTINCT order_id, product_id FROM sold),
total AS (SELECT count(DISTINCT order_id) FROM members),
occurrences(order_id, ids) AS (
    SELECT DISTINCT order_id, []::BIGINT[] FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id) AS longer
    FROM occurrences JOIN members USING (order_id) WHERE len(ids) = 0 OR product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) * 1000 >= greatest(20 * 1000, (FROM total)))
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
    count(*) AS basket_count, count(*) / (FROM total) AS support
FROM occurrences WHERE len(ids) > 1 GROUP BY ids
"""

PRICE_HISTORY = f"""
WITH {INCOMING_ROWS_CTES},
prices AS (
    SELECT product_id, unit_price, sent_at AS valid_from
    FROM sent_products WHERE NOT (lacks_value OR fails_check)
    QUALIFY request_id = max(request_id) OVER (PARTITION BY product_id, sent_at)
    UNION ALL SELECT product_id, unit_price, NULL FROM shop_products),
changes AS (
    SELECT * FROM prices QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST))
SELECT product_id, row_number() OVER in_time AS period_number, unit_price::DOUBLE AS unit_price,
    valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
"""
