"""Generators for a small shop dataset full of edge cases.

Values are drawn from short lists so that ties, boundary values and key collisions are common. One
hot key of each kind has about a third of the rows. All text, including corrupt records, is synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from shopwright.shop import STATUSES
from tests.building import (
    CSV_HEADER,
    START_TIME,
    make_csv_records,
    make_customer,
    make_order_item,
    make_order,
    make_product,
    make_request,
)

_LARGE_ID = 2**62
_NAN = float("nan")

_CUSTOMER_IDS = [-5, 0, *range(1, 38), _LARGE_ID]
_PRODUCT_IDS = [-2, 0, *range(1, 24), _LARGE_ID]
_ORDER_IDS = [*range(900, 1200), _LARGE_ID]
_PRICES = ["0.01", "999.99", 1000, 2000, "2000.01", 3000, "3000.01", 9000]
_CATEGORIES = [
    "Electronics",
    "Electronics",
    "electronics",
    "Toys",
    "Toys ",
    "",
    "Épicerie",
    "😀",
]
_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-02-28 2023-12-31 2024-01-01 2024-02-29 2024-07-31 2024-08-01 2024-08-09 2024-08-10 "
        "2024-08-25 2024-08-26 2024-08-31 2024-09-01 2024-12-31 2025-01-01 2025-03-31"
    ).split()
]
_PRICE_TEXTS = [
    *("1299", "₹1,299", '"₹1,299.00"', "\t₹ 1,23,456.50\n", "\u00a0₹3000\u2009"),
    *("1e3", "+.5", "5.", "-0", "0"),
    *("", " ", "₹", "12d", "1 299", "Infinity", "NaN", "1e999", "१२९९", "0x10", None),
]
_TEXTS = [
    "a",
    "A",
    " a ",
    "",
    " ",
    "NA",
    'say "hi", then\nleave',
    "back\\",
    '\\"',
    "#1",
    "😀",
    None,
]
_CSV_NUMBERS = [
    *("35", "35.0", " 35 ", '"35"', "+35", "-0.0", "0", "3.5e1"),
    *("x", "", '"NaN"', "9" * 20),
]
_CSV_TEXTS = [
    *("a", '"a"', " a", " ", "", '""', '""""', "N/A", '"None"', "na", "No Review"),
    *(
        '5" nail',
        'a""b',
        ' "a"',
        '"x,\ny ""z"""',
        "back\\",
        '"back\\"',
        '"₹1,299"',
        "1299",
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    headers, lines = _generate_order_requests(rng)
    return {
        **_generate_stored_tables(rng),
        "incoming_customers": _inject_dirty_data(
            rng, _generate_customer_requests(rng), "is_premium", "premium_omitted"
        ),
        "incoming_products": _inject_dirty_data(
            rng, _generate_product_requests(rng), "stock_qty", "stock_omitted"
        ),
        "incoming_orders": _inject_dirty_data(rng, headers, "status", "status_omitted"),
        "incoming_order_items": _inject_dirty_data(
            rng, lines, "discount_pct", "discount_omitted"
        ),
        "raw_listings": _generate_listings(rng),
        "listing_csv": _generate_listing_files(rng),
    }


def _skewed_choice(rng: Random, values: list) -> object:
    return values[2] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.05 else default


def _generate_stored_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice
    emails = [
        f"{prefix}{n}@shop.example" for n in range(25) for prefix in ("p", "P", " p")
    ]
    customers = [
        make_customer(
            customer_id,
            email=email,
            first_name=pick(["Émil", "émil ", "Emil", "Ona", " "]),
            state=pick(["Maharashtra", "Maharashtra", "maharashtra ", "Goa"]),
            city=pick(["Town", "Old Town", "Old  Town"]),
            join_date=pick(_DAYS),
            is_premium=pick([True, False, None]),
        )
        for customer_id, email in zip(_CUSTOMER_IDS, ["", " ", *rng.sample(emails, 38)])
    ]
    products = [
        make_product(
            product_id,
            product_name=pick(["Kite", "Lamp"]),
            category=pick(_CATEGORIES),
            brand=pick(["B", "b", ""]),
            unit_price=pick(_PRICES),
            stock_qty=60 if product_id == 1 else pick([0, 1, 4, 9, 500]),
        )
        for product_id in _PRODUCT_IDS
    ]
    orders = [
        make_order(
            order_id,
            _skewed_choice(rng, [*_CUSTOMER_IDS[:30], _LARGE_ID, 777]),
            order_date=pick(_DAYS),
            status=pick(STATUSES),
            total_amount=pick([0, *_PRICES]),
        )
        for order_id in _ORDER_IDS
    ]
    lines = [
        make_order_item(
            item_id,
            _skewed_choice(rng, [*_ORDER_IDS, 5, 6, 7]),
            _skewed_choice(rng, [*_PRODUCT_IDS, *[2, 10] * 12, 888]),
            quantity=pick([1, 1, 2, 3]),
            unit_price=pick(_PRICES),
            discount_pct=pick([0, None, "33.33", 50, 100]),
        )
        for item_id in range(1400)
    ]
    return {
        "shop_customers": customers,
        "shop_products": products,
        "shop_orders": orders,
        "shop_order_items": lines,
    }


def _with_random_timestamps(rng: Random, request_id: int, row: dict) -> dict:
    """Wrap a row as a request sent around midnight and received early, on time or late."""
    sent_at = START_TIME + timedelta(
        minutes=30 * rng.randint(-13, 13), microseconds=-(request_id % 2)
    )
    delay = timedelta(seconds=rng.choice([-60, 0, 3600, 3600.000001, 600_000]))
    return make_request(request_id, row, sent_at=sent_at, received_at=sent_at + delay)


def _inject_dirty_data(
    rng: Random, rows: list[dict], default_column: str, omitted_flag: str
) -> list[dict]:
    """Inject nulls, omitted values and duplicate rows, then shuffle."""
    for row in rows:
        if rng.random() < 0.06:
            row[
                rng.choice(sorted(set(row) - {"request_id", "sent_at", "received_at"}))
            ] = None
        if rng.random() < 0.2:
            row.update({default_column: None, omitted_flag: True})
    dirty_rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    )
    rng.shuffle(dirty_rows)
    return dirty_rows


def _generate_customer_requests(rng: Random) -> list[dict]:
    emails = ["", "P1@shop.example", *(f"n{n}@shop.example" for n in range(50))]
    return [
        _with_random_timestamps(
            rng,
            n,
            make_customer(rng.randint(30, 90), email=_skewed_choice(rng, emails)),
        )
        for n in range(150)
    ]


def _generate_product_requests(rng: Random) -> list[dict]:
    def generate_product() -> dict:
        price = rng.choice([-50, 0, *_PRICES])
        stock = rng.choice([-1, 0, 3, 7, 7])
        return make_product(
            _skewed_choice(rng, list(range(45, 15, -1))),
            unit_price=price,
            stock_qty=stock,
        )

    return [_with_random_timestamps(rng, n, generate_product()) for n in range(120)]


def _generate_order_requests(rng: Random) -> tuple[list[dict], list[dict]]:
    headers, lines = [], []
    for request_id in range(200):
        order_id = _maybe_edge_case(rng, rng.randint(2000, 2250), 1011)
        header = make_order(
            order_id,
            _maybe_edge_case(rng, _skewed_choice(rng, _CUSTOMER_IDS), 60, 777),
            status=_maybe_edge_case(
                rng, rng.choice(STATUSES), "pending", "", "Shipped "
            ),
            total_amount=_maybe_edge_case(rng, rng.choice([0, 250]), "-0.01"),
        )
        if request_id % 25:
            headers.append(_with_random_timestamps(rng, request_id, header))
        for _ in range(120 if request_id == 7 else rng.choice([0, 1, 1, 2, 3])):
            item = make_order_item(
                _maybe_edge_case(rng, rng.randint(5000, 5900), 3, 5000),
                _maybe_edge_case(rng, order_id, order_id + 1, 900, 1),
                _maybe_edge_case(rng, _skewed_choice(rng, _PRODUCT_IDS), 40, 888),
                quantity=_maybe_edge_case(rng, rng.randint(1, 5), 0, -3, 10**12),
                unit_price=_maybe_edge_case(rng, "0.01", 0),
                discount_pct=_maybe_edge_case(
                    rng, rng.choice([0, 100, None]), "100.01", "-0.01"
                ),
            )
            lines.append(_with_random_timestamps(rng, request_id, item))
    return headers, lines


def _generate_listings(rng: Random) -> list[dict]:
    choices = {
        "listing_id": [None, *range(12)],
        "title": _TEXTS,
        "rating": [None, _NAN, 1.0, 4.0, 4.1, 5.0, 5.0, 7.0],
        "ratings_count": [None, 0, 1, 3, 10],
        "final_price": _PRICE_TEXTS,
        "discount": [None, _NAN, 0.0, -0.0, 35.0],
        "what_customers_said": ["No Review", "long " * 5000, *_TEXTS],
        "seller_name": [None, "Unknown Seller", "S", "s ", ""],
        "videos": [None, "No video", "a\r\nb"],
        "seller_information": [None, "Not available", "a\rb"],
        "variations": [None, "No variations", "ends\n", "ends\r"],
    }
    rows = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(300)
    ]
    for row in rng.choices(rows, k=200):
        column = rng.choice(list(choices))
        rows.append({**row, column: rng.choice(choices[column])})
    return [*rows, {}, {}, *[rows[0]] * 250]


def _generate_listing_files(rng: Random) -> list[dict]:
    choices = [
        _CSV_NUMBERS if index in (0, 2, 3, 5) else _CSV_TEXTS for index in range(11)
    ]
    base_records = [[rng.choice(values) for values in choices] for _ in range(25)]

    def generate_record() -> str:
        fields = list(rng.choice(base_records))
        index = rng.randrange(11)
        fields[index] = _maybe_edge_case(
            rng, rng.choice(choices[index]), '"open', '"shut"x', '"a" '
        )
        return ",".join(_maybe_edge_case(rng, fields, [*fields, ""], fields[1:], []))

    quoted_header = ",".join(f'"{name}"' for name in CSV_HEADER.split(","))
    file_specs = [(1, 60), (1, 5), (2, 150), (4, 0), (5, 60)]
    return [
        row
        for file_index, (day, record_count) in enumerate(file_specs)
        for row in make_csv_records(
            f"file_{9 - file_index}.csv",
            date(2025, 4, day),
            *(generate_record() for _ in range(record_count)),
            header=quoted_header if file_index % 2 else CSV_HEADER,
        )
    ]
