"""Independent DuckDB reference queries that tests use to verify the streaming jobs' final output."""

from shopwright.plans.listings import equivalent_sql as listings
from shopwright.plans.quality.equivalent_sql import INCOMING_ROWS_CTES

CLEANED_LISTINGS = listings.CLEANED_LISTINGS

STATUS_TOTALS = """
SELECT status, count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue,
    max(order_date) AS latest_order_date
FROM shop_orders GROUP BY status
"""

HOURLY_REQUESTS = f"""
WITH {INCOMING_ROWS_CTES}
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
    count(*) AS request_count,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_count,
    coalesce(sum(total_amount) FILTER (total_amount >= 0), 0)::DOUBLE AS requested_amount
FROM sent_orders GROUP BY hour_start
"""

ORDER_VALIDATION_RESULTS = f"""
WITH {INCOMING_ROWS_CTES}
SELECT request_id, order_id, order_date, status, first_name, last_name,
    CASE WHEN lacks_value THEN 'not_null' WHEN fails_check THEN 'check'
        WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'primary_key'
        WHEN email IS NULL THEN 'foreign_key' ELSE 'passed' END AS verdict
FROM sent_orders LEFT JOIN shop_customers USING (customer_id)
"""

REQUEST_MATCHES = f"""
WITH {INCOMING_ROWS_CTES},
sums AS (
    SELECT request_id, count(*) AS lines,
        sum(quantity * unit_price) FILTER (quantity > 0 AND unit_price > 0) AS gross
    FROM sent_lines GROUP BY request_id)
SELECT request_id, order_id, total_amount::DOUBLE AS total_amount, coalesce(lines, 0) AS line_count,
    coalesce(gross, 0)::DOUBLE AS gross_amount,
    CASE WHEN sent_at IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines' ELSE 'matched' END
        AS match_state
FROM sent_orders FULL JOIN sums USING (request_id)
"""

STOCK_LEVELS = f"""
WITH {INCOMING_ROWS_CTES},
arrivals AS (
    SELECT product_id, stock_qty, quantity, received_at,
        sum(quantity) OVER (PARTITION BY product_id ORDER BY received_at) AS so_far
    FROM sent_lines JOIN shop_products USING (product_id) WHERE quantity > 0)
SELECT product_id, stock_qty, sum(quantity)::BIGINT AS demand, stock_qty - demand AS remaining,
    min(make_timestamp(epoch_us(received_at))) FILTER (so_far > stock_qty) AS oversold_at
FROM arrivals GROUP BY product_id, stock_qty
"""
