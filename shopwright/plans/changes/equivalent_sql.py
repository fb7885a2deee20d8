"""Independent DuckDB reference queries that tests compare with the output of the write jobs.

Jobs whose requests compete in sequence for several keys or resources at once have no SQL
equivalent. The tests process their requests one at a time instead.
"""

from shopwright.plans.quality.equivalent_sql import (
    INCOMING_ROWS_CTES,
    SPELLING_VARIANTS,
    key_conflict_sql,
    missing_parent_sql,
)

_ORDER_COLUMNS = (
    "order_id, customer_id, order_date, status, total_amount::DOUBLE AS total_amount"
)
_PRODUCT_COLUMNS = "product_id, product_name, category, brand, unit_price::DOUBLE AS unit_price, stock_qty"
_BAD_ORDER = f"""(lacks_value OR fails_check OR {key_conflict_sql("shop_orders", "sent_orders", "order_id")}
    OR ({missing_parent_sql("customer_id", "shop_customers")})) IS TRUE"""

LOADED_SHOP_TABLES = f"""
SELECT 'shop_customers' AS table_name, count(*) AS row_count, 8 AS column_count,
    min(customer_id) AS min_key, max(customer_id) AS max_key, 0 AS invalid_rows, 0 AS orphan_rows
FROM shop_customers
UNION ALL
SELECT 'shop_products', count(*), 6, min(product_id), max(product_id),
    count(*) FILTER (unit_price <= 0 OR stock_qty < 0), 0
FROM shop_products
UNION ALL
SELECT 'shop_orders', count(*), 5, min(order_id), max(order_id),
    count(*) FILTER (
        status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') OR total_amount < 0),
    count(*) FILTER ({missing_parent_sql("customer_id", "shop_customers")})
FROM shop_orders
UNION ALL
SELECT 'shop_order_items', count(*), 6, min(item_id), max(item_id),
    count(*) FILTER (quantity <= 0 OR unit_price <= 0 OR discount_pct NOT BETWEEN 0 AND 100),
    count(*) FILTER (
        ({missing_parent_sql("order_id", "shop_orders")}) OR ({missing_parent_sql("product_id", "shop_products")}))
FROM shop_order_items
"""

TYPED_ORDER_REQUESTS = (
    f"WITH {INCOMING_ROWS_CTES} SELECT {_ORDER_COLUMNS} FROM sent_orders"
)

DATED_ORDERS = f"WITH {INCOMING_ROWS_CTES} SELECT request_id, order_id, order_date FROM sent_orders"

ORDERS_AFTER_BULK_APPEND = f"""
{TYPED_ORDER_REQUESTS} WHERE NOT ({_BAD_ORDER})
UNION ALL SELECT {_ORDER_COLUMNS} FROM shop_orders
"""

PRODUCT_INSERT_RESULTS = f"""
WITH {INCOMING_ROWS_CTES}
SELECT request_id, product_id,
    CASE WHEN lacks_value THEN 'not_null' WHEN fails_check THEN 'check'
        WHEN product_id IN (SELECT product_id FROM shop_products) OR 1 < row_number() OVER (
            PARTITION BY product_id, lacks_value OR fails_check ORDER BY sent_at, request_id)
        THEN 'primary_key' ELSE 'inserted' END AS outcome
FROM sent_products
"""

UPSERTED_PRODUCTS = f"""
WITH {INCOMING_ROWS_CTES},
winners AS (
    SELECT * FROM sent_products WHERE NOT (lacks_value OR fails_check)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sent_at DESC, request_id DESC) = 1)
SELECT {_PRODUCT_COLUMNS},
    if(product_id IN (SELECT product_id FROM shop_products), 'replaced', 'inserted') AS action
FROM winners
UNION ALL SELECT {_PRODUCT_COLUMNS}, 'kept' FROM shop_products ANTI JOIN winners USING (product_id)
"""

STOCK_MOVEMENTS = f"""
WITH {INCOMING_ROWS_CTES}
SELECT product_id, stock_qty AS stock_before,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS demand,
    demand > 0 AND demand > stock_qty AS refused,
    if(refused, stock_qty, stock_qty - demand) AS stock_after
FROM shop_products LEFT JOIN sent_lines USING (product_id) GROUP BY product_id, stock_qty
"""

# State of the three tables after committing `new_orders` and `new_lines`, one row per stored row.
_POST_BATCH_TOTALS = """
names(table_name) AS (VALUES ('shop_orders'), ('shop_order_items'), ('shop_products')),
after(table_name, key, amount, changed) AS (
    SELECT 'shop_orders', order_id, total_amount, false FROM shop_orders
    UNION ALL SELECT 'shop_orders', order_id, total_amount, true FROM new_orders
    UNION ALL SELECT 'shop_order_items', item_id, quantity, false FROM shop_order_items
    UNION ALL SELECT 'shop_order_items', item_id, quantity, true FROM new_lines
    UNION ALL
    SELECT 'shop_products', product_id, stock_qty - coalesce(sum(quantity), 0), sum(quantity) > 0
    FROM shop_products LEFT JOIN new_lines USING (product_id) GROUP BY product_id, stock_qty),
totals AS (
    SELECT table_name, count(key) AS row_count, count(*) FILTER (changed) AS changed_rows,
        max(key) AS max_key, sum(amount)::DOUBLE AS total
    FROM names LEFT JOIN after USING (table_name) GROUP BY table_name)
"""

TOTALS_AFTER_VALIDATED_BATCH = f"""
WITH {INCOMING_ROWS_CTES},
well_formed AS (
    SELECT * FROM sent_orders header
    WHERE NOT (lacks_value OR fails_check OR ({missing_parent_sql("customer_id", "shop_customers")}))
        AND NOT EXISTS (
            FROM sent_lines line LEFT JOIN shop_products USING (product_id)
            WHERE line.request_id = header.request_id AND (line.lacks_value OR line.fails_check
                OR stock_qty IS NULL OR line.order_id != header.order_id))),
well_formed_lines AS (FROM sent_lines SEMI JOIN well_formed USING (request_id)),
uncontested AS (
    FROM well_formed WHERE NOT ({key_conflict_sql("shop_orders", "well_formed", "order_id")})
        AND request_id NOT IN (SELECT request_id FROM well_formed_lines
            WHERE {key_conflict_sql("shop_order_items", "well_formed_lines", "item_id")})),
short AS (
    SELECT request_id
    FROM sent_lines SEMI JOIN uncontested USING (request_id) JOIN shop_products USING (product_id)
    QUALIFY sum(quantity) OVER (PARTITION BY product_id) > stock_qty),
new_orders AS (FROM uncontested ANTI JOIN short USING (request_id)),
new_lines AS (FROM sent_lines SEMI JOIN new_orders USING (request_id)),
{_POST_BATCH_TOTALS}
SELECT * FROM totals
"""

TOTALS_AFTER_BATCH_ATTEMPT = f"""
WITH {INCOMING_ROWS_CTES},
bad(table_name, bad_rows) AS (
    SELECT 'shop_orders', count(*) FROM sent_orders WHERE {_BAD_ORDER}
    UNION ALL
    SELECT 'shop_order_items', count(*) FROM sent_lines
    WHERE lacks_value OR fails_check OR {key_conflict_sql("shop_order_items", "sent_lines", "item_id")}
        OR ({missing_parent_sql("order_id", "shop_orders", "sent_orders")})
        OR ({missing_parent_sql("product_id", "shop_products")})
    UNION ALL
    SELECT 'shop_products', count(*) FROM shop_products product
    WHERE stock_qty < (SELECT sum(quantity) FROM sent_lines WHERE product_id = product.product_id)),
decision AS (SELECT sum(bad_rows) = 0 FROM bad),
new_orders AS (FROM sent_orders WHERE (FROM decision)),
new_lines AS (FROM sent_lines WHERE (FROM decision)),
{_POST_BATCH_TOTALS}
SELECT table_name, (FROM decision) AS accepted, bad_rows, row_count, max_key, total
FROM totals JOIN bad USING (table_name)
"""

DAILY_REVENUE = f"""
WITH {INCOMING_ROWS_CTES},
counted AS (
    SELECT order_date, status, total_amount, false AS is_new FROM shop_orders
    UNION ALL
    SELECT order_date, status, total_amount, true
    FROM sent_orders ANTI JOIN shop_orders USING (order_id) WHERE NOT (lacks_value OR fails_check)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, request_id) = 1)
SELECT order_date, status, count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue,
    count(*) FILTER (is_new) AS new_orders
FROM counted GROUP BY order_date, status
"""

STALE_ORDER_CANCELLATIONS = """
WITH stale AS (
    SELECT order_id FROM shop_orders WHERE status = 'Pending' AND order_date < DATE '2025-03-01'),
returned AS (
    SELECT order_id, product_id, quantity, stock_qty
    FROM shop_order_items JOIN stale USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity > 0)
SELECT 'shop_orders' AS table_name, order_id AS row_key,
    coalesce(sum(quantity), 0)::BIGINT AS units, 'Cancelled' AS status, NULL::BIGINT AS stock_qty
FROM stale LEFT JOIN returned USING (order_id) GROUP BY order_id
UNION ALL
SELECT 'shop_products', product_id, sum(quantity)::BIGINT, NULL, (stock_qty + sum(quantity))::BIGINT
FROM returned GROUP BY product_id, stock_qty
"""

REPAIR_LOG = f"""
WITH cells(table_name, row_key, column_name, spelling) AS (
    SELECT 'shop_customers', customer_id, unnest(['city', 'state']), unnest([city, state])
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', product_id, unnest(['category', 'brand']), unnest([category, brand])
    FROM shop_products),
remaining AS (SELECT order_id FROM shop_orders SEMI JOIN shop_customers USING (customer_id))
SELECT table_name, row_key, column_name, 'respelled' AS action, spelling AS old_value,
    usual_spelling AS new_value
FROM cells JOIN ({SPELLING_VARIANTS}) USING (column_name, spelling)
UNION ALL
SELECT 'shop_orders', order_id, 'customer_id', 'removed', customer_id::VARCHAR, NULL
FROM shop_orders ANTI JOIN remaining USING (order_id)
UNION ALL
SELECT 'shop_order_items', item_id, 'order_id', 'removed', order_id::VARCHAR, NULL
FROM shop_order_items ANTI JOIN remaining USING (order_id)
UNION ALL
SELECT 'shop_order_items', item_id, 'product_id', 'removed', product_id::VARCHAR, NULL
FROM shop_order_items SEMI JOIN remaining USING (order_id)
ANTI JOIN shop_products USING (product_id)
"""
