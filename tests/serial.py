"""Serial, pure-Python reference implementations of the parallel request-processing jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

from shopwright.schema import Feed
from shopwright.shop import (
    CUSTOMER_FEED,
    CUSTOMERS,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
)
from tests.building import read_rows


def read_distinct_rows(folder: str, feed: Feed) -> list[dict]:
    return list({tuple(row.values()): row for row in read_rows(folder, feed)}.values())


def read_sorted_requests(folder: str, feed: Feed) -> list[dict]:
    return sorted(
        read_distinct_rows(folder, feed),
        key=lambda row: (row["sent_at"], row["request_id"]),
    )


def register_serially(folder: str) -> list[tuple]:
    existing_rows = read_rows(folder, CUSTOMERS)
    ids = {row["customer_id"] for row in existing_rows}
    emails = {row["email"] for row in existing_rows}
    outcomes = []
    for row in read_sorted_requests(folder, CUSTOMER_FEED):
        if any(value is None for name, value in row.items() if name != "is_premium"):
            outcome = "not_null"
        elif row["customer_id"] in ids:
            outcome = "primary_key"
        elif row["email"] in emails:
            outcome = "unique"
        else:
            outcome = "inserted"
            ids.add(row["customer_id"])
            emails.add(row["email"])
        is_premium = False if row["premium_omitted"] else row["is_premium"]
        outcomes.append((row["request_id"], row["customer_id"], is_premium, outcome))
    return sorted(outcomes)


@dataclass
class SerialShop:
    """In-memory shop state: primary keys, stock levels and incoming order lines by request ID."""

    customers: set[int]
    orders: set[int]
    items: set[int]
    stock: dict[int, int]
    lines: dict[int, list[dict]] = field(default_factory=lambda: defaultdict(list))

    @classmethod
    def of(cls, folder: str) -> SerialShop:
        keys = [
            {row[t.key] for row in read_rows(folder, t)}
            for t in (CUSTOMERS, ORDERS, ORDER_ITEMS)
        ]
        stock = {
            row["product_id"]: row["stock_qty"] for row in read_rows(folder, PRODUCTS)
        }
        shop = cls(*keys, stock)
        for row in read_distinct_rows(folder, ORDER_ITEM_FEED):
            shop.lines[row["request_id"]].append(row)
        return shop

    def judge(self, header: dict) -> str:
        lines = self.lines[header["request_id"]]
        item_ids = {line["item_id"] for line in lines}
        if not _is_valid_header(header) or not all(
            _is_valid_line(line, header) for line in lines
        ):
            return "invalid"
        if (
            header["customer_id"] not in self.customers
            or _quantity_by_product(lines).keys() - self.stock.keys()
        ):
            return "unknown_parent"
        if (
            header["order_id"] in self.orders
            or item_ids & self.items
            or len(item_ids) < len(lines)
        ):
            return "duplicate_key"
        if any(
            quantity > self.stock[product_id]
            for product_id, quantity in _quantity_by_product(lines).items()
        ):
            return "out_of_stock"
        return "committed"

    def place(self, header: dict) -> str:
        outcome = self.judge(header)
        if outcome == "committed":
            self.orders.add(header["order_id"])
            for line in self.lines[header["request_id"]]:
                self.items.add(line["item_id"])
                self.stock[line["product_id"]] -= line["quantity"]
        return outcome


def place_orders_serially(folder: str) -> tuple[list[tuple], SerialShop]:
    shop = SerialShop.of(folder)
    outcomes = [
        (
            header["request_id"],
            header["order_id"],
            header["sent_at"].date(),
            shop.place(header),
        )
        for header in read_sorted_requests(folder, ORDER_FEED)
    ]
    return sorted(outcomes), shop


def _quantity_by_product(lines: list[dict]) -> Counter:
    demand = Counter()
    for line in lines:
        demand[line["product_id"]] += line["quantity"]
    return demand


def _is_valid_header(header: dict) -> bool:
    status = "Pending" if header["status_omitted"] else header["status"]
    return (
        None not in (header["order_id"], header["customer_id"], header["total_amount"])
        and status in ("Pending", "Shipped", "Delivered", "Cancelled")
        and header["total_amount"] >= 0
    )


def _is_valid_line(line: dict, header: dict) -> bool:
    return (
        all(value is not None for name, value in line.items() if name != "discount_pct")
        and line["order_id"] == header["order_id"]
        and line["quantity"] > 0
        and line["unit_price"] > 0
        and (line["discount_omitted"] or 0 <= (line["discount_pct"] or 0) <= 100)
    )
