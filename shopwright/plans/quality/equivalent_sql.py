"""Independent DuckDB reference queries that the tests compare the quality checks against."""

# Deduplicate each feed, apply defaults, and flag row-level NOT NULL and CHECK violations.
INCOMING_ROWS_CTES = """
sent_customers AS (
    SELECT *, 'incoming_customers' AS table_name, customer_id AS row_key, false AS fails_check,
        customer_id IS NULL OR join_date IS NULL
            OR (first_name || last_name || email || city || state) IS NULL AS lacks_value
    FROM (SELECT * REPLACE (if(premium_omitted, false, is_premium) AS is_premium)
        FROM (SELECT DISTINCT * FROM incoming_customers))),
sent_products AS (
    SELECT *, 'incoming_products' AS table_name, product_id AS row_key,
        (unit_price <= 0 OR stock_qty < 0) IS TRUE AS fails_check,
        product_id IS NULL OR (product_name || category || brand) IS NULL OR unit_price IS NULL
            OR stock_qty IS NULL AS lacks_value
    FROM (SELECT * REPLACE (if(stock_omitted, 0, stock_qty) AS stock_qty)
        FROM (SELECT DISTINCT * FROM incoming_products))),
sent_orders AS (
    SELECT *, 'incoming_orders' AS table_name, order_id AS row_key,
        make_timestamp(epoch_us(sent_at))::DATE AS order_date,
        (status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') OR total_amount < 0)
            IS TRUE AS fails_check,
        order_id IS NULL OR customer_id IS NULL OR status IS NULL OR total_amount IS NULL
            AS lacks_value
    FROM (SELECT * REPLACE (if(status_omitted, 'Pending', status) AS status)
        FROM (SELECT DISTINCT * FROM incoming_orders))),
sent_lines AS (
    SELECT *, 'incoming_order_items' AS table_name, item_id AS row_key,
        (quantity <= 0 OR unit_price <= 0 OR discount_pct NOT BETWEEN 0 AND 100) IS TRUE
            AS fails_check,
        item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price IS NULL AS lacks_value
    FROM (SELECT * REPLACE (if(discount_omitted, 0, discount_pct) AS discount_pct)
        FROM (SELECT DISTINCT * FROM incoming_order_items)))
"""

# Maps each feed's CTE to its stored table and required columns (primary key first).
_FEEDS = {
    "sent_customers": (
        "shop_customers",
        "customer_id first_name last_name email city state join_date",
    ),
    "sent_products": (
        "shop_products",
        "product_id product_name category brand unit_price stock_qty",
    ),
    "sent_orders": ("shop_orders", "order_id customer_id status total_amount"),
    "sent_lines": (
        "shop_order_items",
        "item_id order_id product_id quantity unit_price",
    ),
}


def _union_over_incoming_sql(selects: list[str]) -> str:
    return f"WITH {INCOMING_ROWS_CTES} " + " UNION ALL ".join(selects)


def _key_counts_sql(stored: str, incoming: str, column: str) -> str:
    return f"""
        SELECT {column} AS key_value, count(*) FILTER (kept) AS stored_rows,
            count(*) FILTER (NOT kept) AS incoming_rows
        FROM (SELECT {column}, true AS kept FROM {stored}
            UNION ALL SELECT {column}, false FROM {incoming})
        GROUP BY {column} HAVING count(*) > 1 OR {column} IS NULL"""


def key_conflict_sql(stored: str, incoming: str, column: str) -> str:
    """Build a predicate matching values duplicated in a stored row or another incoming row."""
    return f"{column} IN (SELECT key_value FROM ({_key_counts_sql(stored, incoming, column)}))"


def missing_parent_sql(column: str, *parents: str) -> str:
    """Build a predicate matching non-null foreign keys not found in any parent table."""
    return " AND ".join(
        f"""{column} IS NOT NULL
        AND {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)"""
        for parent in parents
    )


KEY_CONFLICTS = _union_over_incoming_sql(
    [
        f"SELECT '{stored}' AS table_name, * FROM ({_key_counts_sql(stored, incoming, required.split()[0])})"
        for incoming, (stored, required) in _FEEDS.items()
    ]
)

EMAIL_CONFLICTS = f"""
WITH {INCOMING_ROWS_CTES}
SELECT key_value AS email, stored_rows, incoming_rows
FROM ({_key_counts_sql("shop_customers", "sent_customers", "email")}) WHERE email IS NOT NULL
"""

MISSING_REQUIRED_VALUES = _union_over_incoming_sql(
    [
        f"""SELECT table_name, request_id, row_key, '{column}' AS column_name
        FROM {incoming} WHERE {column} IS NULL"""
        for incoming, (_, required) in _FEEDS.items()
        for column in required.split()
    ]
)

VALUES_BELOW_MINIMUM = _union_over_incoming_sql(
    [
        f"""SELECT table_name, request_id, row_key, '{column}' AS column_name,
            {column}::DOUBLE AS bad_value
        FROM {incoming} WHERE {column} {comparison}"""
        for incoming, column, comparison in (
            ("sent_products", "unit_price", "<= 0"),
            ("sent_products", "stock_qty", "< 0"),
            ("sent_orders", "total_amount", "< 0"),
            ("sent_lines", "quantity", "<= 0"),
            ("sent_lines", "unit_price", "<= 0"),
        )
    ]
)

UNKNOWN_STATUSES = f"""
WITH {INCOMING_ROWS_CTES}
SELECT request_id, order_id, status FROM sent_orders
WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
"""

DISCOUNTS_OUT_OF_RANGE = f"""
WITH {INCOMING_ROWS_CTES}
SELECT request_id, item_id, discount_pct::DOUBLE AS discount_pct FROM sent_lines
WHERE discount_pct < 0 OR discount_pct > 100
"""

ORPHANS = """
SELECT 'shop_orders' AS table_name, order_id AS row_key, 'customer_id' AS column_name,
    customer_id AS missing_key
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
UNION ALL
SELECT 'shop_order_items', item_id, 'order_id', order_id
FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'shop_order_items', item_id, 'product_id', product_id
FROM shop_order_items ANTI JOIN shop_products USING (product_id)
"""

SPELLING_VARIANTS = """
WITH labels(column_name, spelling) AS (
    SELECT 'city', city FROM shop_customers
    UNION ALL SELECT 'state', state FROM shop_customers
    UNION ALL SELECT 'category', category FROM shop_products
    UNION ALL SELECT 'brand', brand FROM shop_products)
SELECT column_name, spelling, count(*) AS row_count,
    first(spelling) OVER (PARTITION BY column_name, lower(trim(spelling, ' '))
        ORDER BY count(*) DESC, spelling) AS usual_spelling
FROM labels GROUP BY column_name, spelling QUALIFY spelling != usual_spelling
"""

DEFAULTED_VALUES = f"""
WITH {INCOMING_ROWS_CTES}
SELECT table_name, request_id, row_key, is_premium FROM sent_customers
UNION ALL BY NAME SELECT table_name, request_id, row_key, stock_qty FROM sent_products
UNION ALL BY NAME SELECT table_name, request_id, row_key, status FROM sent_orders
UNION ALL BY NAME
SELECT table_name, request_id, row_key, discount_pct::DOUBLE AS discount_pct FROM sent_lines
"""


def _rule_counts_sql(
    incoming: str, unique: str = "false", foreign_key: str = "false"
) -> str:
    stored, required = _FEEDS[incoming]
    return f"""
    SELECT replace('{stored}', 'shop', 'incoming') AS table_name, rule, rows_checked, rows_failed
    FROM (
        SELECT count(*) AS rows_checked, count(*) FILTER (lacks_value) AS not_null,
            count(*) FILTER (fails_check) AS "check",
            count(*) FILTER ({key_conflict_sql(stored, incoming, required.split()[0])}) AS primary_key,
            count(*) FILTER ({unique}) AS "unique", count(*) FILTER ({foreign_key}) AS foreign_key
        FROM {incoming})
    UNPIVOT (rows_failed FOR rule IN (not_null, "check", primary_key, "unique", foreign_key))"""


QUALITY_REPORT = _union_over_incoming_sql(
    [
        _rule_counts_sql(
            "sent_customers",
            unique=key_conflict_sql("shop_customers", "sent_customers", "email"),
        ),
        _rule_counts_sql("sent_products"),
        _rule_counts_sql(
            "sent_orders",
            foreign_key=missing_parent_sql(
                "customer_id", "shop_customers", "sent_customers"
            ),
        ),
        _rule_counts_sql(
            "sent_lines",
            foreign_key=f"""({missing_parent_sql("order_id", "shop_orders", "sent_orders")})
                OR ({missing_parent_sql("product_id", "shop_products", "sent_products")})""",
        ),
    ]
)
