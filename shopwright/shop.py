"""The shop's data model: four stored tables, a feed for each, and marketplace listings."""

from shopwright.errors import ShopwrightError
from shopwright.schema import (
    Dataset,
    Feed,
    Field,
    Table,
    greater_than,
    at_least,
    between,
    define_feed,
    one_of,
)

MONEY_TYPE = "decimal(18,2)"
PERCENT_TYPE = "decimal(5,2)"

# Valid order statuses.
PENDING = "Pending"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
STATUSES = (PENDING, SHIPPED, DELIVERED, CANCELLED)

CUSTOMERS = Table(
    "shop_customers",
    (
        Field("customer_id", "bigint"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("email", "string", unique=True),
        Field("city", "string"),
        Field("state", "string"),
        Field("join_date", "date"),
        Field("is_premium", "boolean", required=False, default=False),
    ),
)

PRODUCTS = Table(
    "shop_products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string"),
        Field("category", "string"),
        Field("brand", "string"),
        Field("unit_price", MONEY_TYPE, check=greater_than(0)),
        Field("stock_qty", "bigint", default=0, check=at_least(0)),
    ),
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent=CUSTOMERS),
        Field("order_date", "date"),
        Field("status", "string", default=PENDING, check=one_of(*STATUSES)),
        Field("total_amount", MONEY_TYPE, check=at_least(0)),
    ),
)

ORDER_ITEMS = Table(
    "shop_order_items",
    (
        Field("item_id", "bigint"),
        Field("order_id", "bigint", parent=ORDERS),
        Field("product_id", "bigint", parent=PRODUCTS),
        Field("quantity", "bigint", check=greater_than(0)),
        Field("unit_price", MONEY_TYPE, check=greater_than(0)),
        Field(
            "discount_pct",
            PERCENT_TYPE,
            required=False,
            default=0,
            check=between(0, 100),
        ),
    ),
)

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

CUSTOMER_FEED = define_feed(
    CUSTOMERS,
    "incoming_customers",
    timestamps=("sent_at",),
    omitted={"is_premium": "premium_omitted"},
)

PRODUCT_FEED = define_feed(
    PRODUCTS,
    "incoming_products",
    timestamps=("sent_at",),
    omitted={"stock_qty": "stock_omitted"},
)

ORDER_FEED = define_feed(
    ORDERS,
    "incoming_orders",
    timestamps=("sent_at", "received_at"),
    omitted={"status": "status_omitted"},
    dated="order_date",
)

ORDER_ITEM_FEED = define_feed(
    ORDER_ITEMS,
    "incoming_order_items",
    timestamps=("received_at",),
    omitted={"discount_pct": "discount_omitted"},
)

FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, ORDER_FEED, ORDER_ITEM_FEED)

LISTINGS = Dataset(
    "raw_listings",
    (
        Field("listing_id", "bigint", required=False),
        Field("title", "string", required=False),
        Field("rating", "double", required=False),
        Field("ratings_count", "bigint", required=False),
        Field("final_price", "string", required=False),
        Field("discount", "double", required=False),
        Field("what_customers_said", "string", required=False),
        Field("seller_name", "string", required=False),
        Field("videos", "string", required=False),
        Field("seller_information", "string", required=False),
        Field("variations", "string", required=False),
    ),
)

# Input CSV files as a table: one row per unparsed record, with the header as record 0.
LISTING_RECORDS = Dataset(
    "listing_csv",
    (
        Field("file_name", "string"),
        Field("file_date", "date"),
        Field("record_no", "bigint"),
        Field("record_text", "string"),
    ),
)


def get_shop_table(name: str) -> Table:
    """Look up one of the four stored tables by name."""
    return get_feed(name).table


def get_feed(table_name: str) -> Feed:
    """Look up a stored table's feed by table name."""
    feeds = {feed.table.name: feed for feed in FEEDS}
    if table_name not in feeds:
        raise ShopwrightError(
            f"Unknown table {table_name!r}; choose from {', '.join(feeds)}."
        )
    return feeds[table_name]
