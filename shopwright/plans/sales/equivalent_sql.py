"""Independent DuckDB reference queries that the tests compare the sales queries against."""

_ORDERS = "SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM shop_orders"
_CUSTOMER_ORDERS_SELECT = "SELECT customer_id, first_name, last_name, order_id, order_date FROM shop_customers"

ALL_CUSTOMERS = "SELECT * FROM shop_customers"

CUSTOMER_NAMES = "SELECT first_name, last_name, city FROM shop_customers"

CUSTOMERS_JOINED_IN = f"{ALL_CUSTOMERS} WHERE year(join_date) = 2024"

STATE_CUSTOMERS_JOINED_IN = f"{CUSTOMERS_JOINED_IN} AND state = 'Maharashtra'"

CATEGORIES = "SELECT DISTINCT category FROM shop_products"

EXPENSIVE_PRODUCTS = """
SELECT * REPLACE (unit_price::DOUBLE AS unit_price) FROM shop_products
WHERE category = 'Electronics' AND unit_price > 2000
"""

PRODUCT_PRICE_TIERS = """
SELECT product_name, unit_price::DOUBLE AS unit_price,
    if(unit_price < 1000, 'Budget', if(unit_price <= 3000, 'Mid-Range', 'Premium')) AS price_tier
FROM shop_products
"""

CATEGORY_MEAN_PRICES = """
SELECT category, sum(unit_price)::DOUBLE / count(*) AS avg_unit_price
FROM shop_products GROUP BY category
"""

EXPENSIVE_CATEGORIES = (
    f"{CATEGORY_MEAN_PRICES} HAVING sum(unit_price) > 2000 * count(*)"
)

CATEGORY_PRICE_RANGES = """
SELECT category, max(unit_price)::DOUBLE AS max_price, min(unit_price)::DOUBLE AS min_price
FROM shop_products GROUP BY category
"""

ORDERS_WITH_STATUS = f"{_ORDERS} WHERE status = 'Delivered'"

NON_CANCELLED_ORDERS_BETWEEN = f"""
{_ORDERS} WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status != 'Cancelled'
"""

ORDERS_SINCE = f"{_ORDERS} WHERE order_date >= DATE '2024-08-01'"

ORDERS_OF_ONE_MONTH = f"{_ORDERS} WHERE strftime(order_date, '%Y-%m') = '2024-08'"

ORDER_BY_KEY = f"{_ORDERS} WHERE order_id = 1011"

FIRST_ORDERS = f"{_ORDERS} ORDER BY order_id LIMIT 5"

ORDER_COUNT = "SELECT count(*) AS total_orders FROM shop_orders"

DELIVERED_REVENUE = """
SELECT sum(total_amount)::DOUBLE AS delivered_revenue FROM shop_orders WHERE status = 'Delivered'
"""

REVENUE_BY_STATUS = """
SELECT status, count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC, status
"""

DELIVERY_COUNTS = """
SELECT sum((status = 'Delivered')::INTEGER)::BIGINT AS delivered_orders,
    sum((status != 'Delivered')::INTEGER)::BIGINT AS not_delivered_orders
FROM shop_orders
"""

ORDERS_WITH_NAMES = f"""
SELECT order_id, order_date, first_name, last_name, total_amount
FROM ({_ORDERS}) JOIN shop_customers USING (customer_id)
"""

ALL_CUSTOMERS_WITH_ORDERS = (
    f"{_CUSTOMER_ORDERS_SELECT} LEFT JOIN shop_orders USING (customer_id)"
)

ALL_ORDERS_WITH_CUSTOMERS = (
    f"{_CUSTOMER_ORDERS_SELECT} RIGHT JOIN shop_orders USING (customer_id)"
)

ALL_CUSTOMERS_AND_ORDERS = (
    f"{_CUSTOMER_ORDERS_SELECT} FULL JOIN shop_orders USING (customer_id)"
)

LINES_WITH_PRODUCTS = """
SELECT order_id, product_name, quantity, line.unit_price::DOUBLE AS unit_price,
    discount_pct::DOUBLE AS discount_pct
FROM shop_order_items line JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
"""

# Maps each report query to its reference SQL and expected column count.
_REPORT_QUERIES = {
    "table_scan": (ALL_CUSTOMERS, 8),
    "project_columns": (CUSTOMER_NAMES, 3),
    "distinct_values": (CATEGORIES, 1),
    "filter_equals": (ORDERS_WITH_STATUS, 5),
    "filter_conjunction": (EXPENSIVE_PRODUCTS, 6),
    "filter_range_and_equals": (STATE_CUSTOMERS_JOINED_IN, 8),
    "filter_range_excluding": (NON_CANCELLED_ORDERS_BETWEEN, 5),
    "filter_date_from": (ORDERS_SINCE, 5),
    "filter_calendar_year": (CUSTOMERS_JOINED_IN, 8),
    "count_rows": (ORDER_COUNT, 1),
    "filtered_sum": (DELIVERED_REVENUE, 1),
    "group_avg": (CATEGORY_MEAN_PRICES, 2),
    "group_count_sum": (REVENUE_BY_STATUS, 3),
    "group_min_max": (CATEGORY_PRICE_RANGES, 3),
    "group_having": (EXPENSIVE_CATEGORIES, 2),
    "join_inner": (ORDERS_WITH_NAMES, 5),
    "join_left": (ALL_CUSTOMERS_WITH_ORDERS, 5),
    "join_three_way": (LINES_WITH_PRODUCTS, 5),
    "price_tier": (PRODUCT_PRICE_TIERS, 3),
    "conditional_counts": (DELIVERY_COUNTS, 2),
}

SALES_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS question, count(*) AS row_count, {column_count} AS column_count FROM ({query})"
    for name, (query, column_count) in _REPORT_QUERIES.items()
)

SALES_INSIGHTS = """
WITH scores(finding, subject, total, divisor, places) AS (
    SELECT 'top_revenue_status', status, sum(total_amount), 1, 1 FROM shop_orders GROUP BY status
    UNION ALL
    SELECT 'top_price_category', category, sum(unit_price), count(*), 1
    FROM shop_products GROUP BY category
    UNION ALL
    SELECT 'premium_categories', category, count(*), 1, 2
    FROM shop_products WHERE unit_price > 3000 GROUP BY category)
SELECT finding, subject, total::DOUBLE / divisor AS measure FROM scores own
WHERE places > (
    SELECT count(*) FROM scores rival
    WHERE rival.finding = own.finding AND rival.total * own.divisor > own.total * rival.divisor)
"""

STATE_CATEGORY_SALES = """
SELECT state, category, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units
FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
WHERE status = 'Delivered' AND year(order_date) = 2024 GROUP BY state, category
"""
