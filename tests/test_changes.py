"""Tests for jobs that modify tables: request outcomes, written data and idempotency."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from shopwright.errors import DataQualityError
from shopwright.functions.money import cast_decimals_to_double
from shopwright.plans.changes import equivalent_sql
from shopwright.plans.changes.batches import attempt_order_batch, commit_screened_batch
from shopwright.plans.changes.inserts import (
    insert_products,
    register_customers,
    upsert_products,
)
from shopwright.plans.changes.loading import bulk_append, dated_orders, load_shop_tables
from shopwright.plans.changes.placement import (
    book_orders,
    book_orders_on_day,
    place_orders,
)
from shopwright.plans.changes.revenue import refresh_daily_revenue
from shopwright.plans.changes.stock import decrement_stock
from shopwright.plans.changes.upkeep import cancel_stale_orders, repair_shop_tables
from shopwright.plans.quality.summary import quality_gate
from shopwright.shop import (
    CUSTOMERS,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
)
from shopwright.sources.files import StoragePath
from shopwright.sources.snapshots import open_snapshot, open_target
from shopwright.sources.tables import read_shop
from tests.building import (
    START_TIME,
    make_customer,
    append_rows,
    make_order_item,
    make_order,
    make_product,
    make_request,
)
from tests.comparing import assert_matches_sql, collect_rows, collect_values
from tests.serial import read_distinct_rows, place_orders_serially, register_serially


def get_table_state(snapshot):
    """Return the order IDs, the item IDs and the stock quantity of each product."""
    return (
        collect_values(snapshot.read(ORDERS), "order_id"),
        collect_values(snapshot.read(ORDER_ITEMS), "item_id"),
        dict(collect_rows(snapshot.read(PRODUCTS), "product_id", "stock_qty")),
    )


def get_outcomes(result_df):
    return [outcome for _, outcome in collect_rows(result_df, "request_id", "outcome")]


@pytest.fixture
def shop_with_order(shop_with):
    """Create a shop with one existing order and a valid request for all 10 units of product 1."""
    return shop_with(
        shop_customers=[make_customer(1)],
        shop_products=[make_product(1), make_product(2)],
        shop_orders=[make_order(1)],
        shop_order_items=[make_order_item(1, 1, 1)],
        incoming_orders=[
            make_request(1, make_order(2, status=None), status_omitted=True)
        ]
        * 2,
        incoming_order_items=[
            make_request(1, make_order_item(2, 2, 1, quantity=4)),
            make_request(1, make_order_item(3, 2, 1, quantity=6)),
        ],
    )


STATE_BEFORE = ([1], [1], {1: 10, 2: 10})
STATE_AFTER = ([1, 2], [1, 2, 3], {1: 0, 2: 10})


def test_load_validates_written_rows_when_source_is_nondeterministic(
    spark, small_shop, target
):
    source = read_shop(spark, small_shop)
    random_stock_qty = expr(
        "if(double(reflect('java.lang.Math', 'random')) < 0.5, -1, 1)"
    )
    source[PRODUCTS.name] = source[PRODUCTS.name].withColumn(
        "stock_qty", random_stock_qty
    )
    load_shop_tables(spark, source, target)

    snapshot = open_snapshot(spark, target)
    negative_stock_ids = collect_values(
        snapshot.read(PRODUCTS).where("stock_qty < 0"), "product_id"
    )
    assert (
        collect_values(
            snapshot.read("load_violations").where("rule = 'check'"), "row_key"
        )
        == negative_stock_ids
    )
    assert negative_stock_ids and snapshot.version == 1


def test_place_orders_matches_serial_reference(spark, medium_shop):
    assert (
        collect_rows(place_orders(spark, medium_shop))
        == place_orders_serially(medium_shop)[0]
    )


def test_place_orders_table_state_matches_serial_reference_on_edge_cases(
    spark, awkward_shop, as_if_large, target
):
    outcomes, shop = place_orders_serially(awkward_shop)
    assert collect_rows(place_orders(spark, awkward_shop, target)) == outcomes

    snapshot = open_snapshot(spark, target)
    assert get_table_state(snapshot) == (
        sorted(shop.orders),
        sorted(shop.items),
        shop.stock,
    )
    rejected_orders = [(row[0], row[-1]) for row in outcomes if row[-1] != "committed"]
    assert (
        collect_rows(snapshot.read("refused_orders"), "request_id", "fault")
        == rejected_orders
    )

    inserted_count = (
        snapshot.read(ORDER_ITEMS).count()
        - open_snapshot(spark, awkward_shop).read(ORDER_ITEMS).count()
    )
    rejection_reasons = collect_values(snapshot.read("refused_order_items"), "fault")
    assert "no_header" in rejection_reasons
    assert inserted_count + len(rejection_reasons) == len(
        read_distinct_rows(awkward_shop, ORDER_ITEM_FEED)
    )


def test_rejected_order_does_not_reserve_order_id_or_stock(spark, shop_with):
    requests = [(7, 11), (7, 6), (7, 2**63 - 1), (8, 5), (9, 4)]
    source = shop_with(
        shop_customers=[make_customer(1)],
        shop_products=[make_product(1, stock_qty=10)],
        incoming_orders=[
            make_request(n, make_order(order_id))
            for n, (order_id, _) in enumerate(requests)
        ],
        incoming_order_items=[
            make_request(n, make_order_item(n, order_id, 1, quantity=qty))
            for n, (order_id, qty) in enumerate(requests)
        ],
    )
    expected = [
        "out_of_stock",
        "committed",
        "duplicate_key",
        "out_of_stock",
        "committed",
    ]
    assert get_outcomes(place_orders(spark, source)) == expected


@pytest.mark.parametrize(
    "job", [place_orders, commit_screened_batch, attempt_order_batch]
)
def test_order_is_applied_exactly_once_after_failed_commit_and_replay(
    spark, shop_with_order, target, monkeypatch, job
):
    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "publish_text", fail_publish)
        job(spark, shop_with_order, target)
    assert get_table_state(open_target(spark, shop_with_order, target)) == STATE_BEFORE

    for _ in range(2):
        job(spark, shop_with_order, target)
        assert get_table_state(open_snapshot(spark, target)) == STATE_AFTER
    placed_df = open_snapshot(spark, target).read(ORDERS).where("order_id = 2")
    assert collect_rows(placed_df, "order_date", "status") == [
        (START_TIME.date(), "Pending")
    ]


@pytest.mark.parametrize("job", [place_orders, commit_screened_batch])
def test_replay_is_noop_and_incremental_run_commits_only_new_rows(
    spark, shop_with_order, target, job
):
    def run_and_collect_rejections():
        job(spark, shop_with_order, target)
        snapshot = open_snapshot(spark, target)
        table_names = ("refused_orders", "refused_order_items")
        return snapshot.version, *(
            collect_rows(snapshot.read(n), "request_id", "fault") for n in table_names
        )

    item_without_discount = make_request(
        5, make_order_item(5, 5, 2, discount_pct=None), discount_omitted=True
    )
    append_rows(
        shop_with_order, ORDER_FEED, [make_request(5, make_order(5, customer_id=404))]
    )
    append_rows(
        shop_with_order,
        ORDER_ITEM_FEED,
        [item_without_discount, make_request(6, make_order_item(6, 6, 2))],
    )
    rejected = [(5, "unknown_parent")]
    assert (
        run_and_collect_rejections()
        == run_and_collect_rejections()
        == (1, rejected, [*rejected, (6, "no_header")])
    )

    append_rows(shop_with_order, ORDER_FEED, [make_request(6, make_order(6))])
    append_rows(
        shop_with_order, ORDER_ITEM_FEED, [make_request(1, make_order_item(7, 2, 2))]
    )
    assert run_and_collect_rejections() == (
        2,
        rejected,
        [(1, "late_line"), *rejected, (6, "no_header")],
    )
    assert get_table_state(open_snapshot(spark, target)) == (
        [1, 2, 6],
        [1, 2, 3, 6],
        {1: 0, 2: 9},
    )


def test_booked_orders_and_lines_match_serial_reference(spark, awkward_shop):
    outcomes, shop = place_orders_serially(awkward_shop)
    expected = {
        (
            order_id,
            date(2025, 5, 1),
            item.get("item_id"),
            shop.stock.get(item.get("product_id")),
        )
        for request_id, order_id, _, outcome in outcomes
        if outcome == "committed"
        for item in shop.lines[request_id] or [{}]
    }
    booked_df = book_orders_on_day(spark, awkward_shop)
    assert collect_rows(
        booked_df, "order_id", "order_date", "item_id", "stock_left"
    ) == sorted(expected)


def test_book_orders_defaults_to_current_date_and_replay_preserves_it(
    spark, shop_with_order, target
):
    start_date = datetime.now(UTC).date()
    booked_rows = collect_rows(book_orders(spark, shop_with_order, target))
    assert [row[:2] + row[3:] for row in booked_rows] == [
        (2, 1, "Pending", 100, 2, 1, 4, 100, 0, 0),
        (2, 1, "Pending", 100, 3, 1, 6, 100, 0, 0),
    ]
    assert start_date <= booked_rows[0][2] <= datetime.now(UTC).date()
    assert (
        collect_rows(book_orders(spark, shop_with_order, target, as_of=date.max))
        == booked_rows
    )


@pytest.mark.parametrize(
    "job", [place_orders, commit_screened_batch, attempt_order_batch]
)
def test_order_job_uses_as_of_date_for_new_orders(spark, shop_with_order, target, job):
    job(spark, shop_with_order, target, as_of=date(2030, 1, 1))
    dates = collect_values(open_snapshot(spark, target).read(ORDERS), "order_date")
    assert dates == [make_order(1)["order_date"], date(2030, 1, 1)]


def test_demand_overflowing_int64_is_rejected_and_reported(spark, shop_with_order):
    append_rows(
        shop_with_order,
        ORDER_ITEM_FEED,
        [make_request(1, make_order_item(4, 2, 1, quantity=2**63 - 1))],
    )
    result_df = attempt_order_batch(spark, shop_with_order)
    assert ("shop_products", False, 1) in collect_rows(
        result_df, "table_name", "accepted", "bad_rows"
    )
    assert (1, 10, 2**63 - 1, True, 10) in collect_rows(
        decrement_stock(spark, shop_with_order)
    )


def test_one_violation_rolls_back_the_whole_batch(spark, shop_with_order, target):
    append_rows(
        shop_with_order,
        ORDER_ITEM_FEED,
        [make_request(1, make_order_item(1, 2, 1, unit_price=0))],
    )
    result_df = attempt_order_batch(spark, shop_with_order, target)
    assert collect_rows(result_df, "table_name", "accepted", "bad_rows") == [
        ("shop_order_items", False, 1),
        ("shop_orders", False, 0),
        ("shop_products", False, 1),
    ]
    snapshot = open_snapshot(spark, target)
    assert get_table_state(snapshot) == STATE_BEFORE
    assert collect_rows(
        snapshot.read("batch_violations"), "table_name", "rule", "column_names"
    ) == [
        ("shop_order_items", "check", ["unit_price"]),
        ("shop_order_items", "primary_key", ["item_id"]),
        ("shop_products", "check", ["stock_qty"]),
    ]


def test_register_customers_matches_serial_reference(spark, medium_shop):
    assert collect_rows(register_customers(spark, medium_shop)) == register_serially(
        medium_shop
    )


def test_register_customers_keeps_ids_and_emails_unique_on_edge_cases(
    spark, awkward_shop, as_if_large, target
):
    expected = register_serially(awkward_shop)
    assert collect_rows(register_customers(spark, awkward_shop, target)) == expected
    assert "inserted" not in get_outcomes(
        register_customers(spark, awkward_shop, target)
    )

    customers_df = open_snapshot(spark, target).read(CUSTOMERS)
    ids, emails = zip(*collect_rows(customers_df, "customer_id", "email"))
    existing_count = open_snapshot(spark, awkward_shop).read(CUSTOMERS).count()
    inserted_count = sum(row[-1] == "inserted" for row in expected)
    assert (
        len(ids) == len(set(ids)) == len(set(emails)) == existing_count + inserted_count
    )


def test_corrected_retry_of_rejected_product_is_inserted(spark, shop_with, target):
    versions = [
        make_product(2, unit_price=-50),
        make_product(2),
        make_product(2),
        make_product(1),
        make_product(None),
    ]
    source = shop_with(
        shop_products=[make_product(1)],
        incoming_products=[make_request(n, p) for n, p in enumerate(versions)],
    )
    expected = ["check", "inserted", "primary_key", "primary_key", "not_null"]
    assert get_outcomes(insert_products(spark, source, target)) == expected
    rejected_df = open_snapshot(spark, target).read("refused_products")
    assert collect_values(rejected_df, "request_id") == [0, 2, 3, 4]

    assert "inserted" not in get_outcomes(insert_products(spark, source, target))
    assert collect_values(
        open_snapshot(spark, target).read(PRODUCTS), "product_id"
    ) == [1, 2]


def test_upsert_products_is_idempotent(spark, awkward_shop, target):
    upserted_rows = collect_rows(
        upsert_products(spark, awkward_shop, target).drop("action")
    )
    upsert_products(spark, awkward_shop, target)
    assert (
        collect_rows(
            cast_decimals_to_double(open_snapshot(spark, target).read(PRODUCTS))
        )
        == upserted_rows
    )


def test_each_line_decrements_stock_once_across_incremental_runs(
    spark, shop_with, target
):
    source = shop_with(
        shop_products=[make_product(1)],
        incoming_order_items=[make_request(1, make_order_item(1, 1, 1, quantity=3))],
    )
    assert collect_rows(decrement_stock(spark, source, target)) == [
        (1, 10, 3, False, 7)
    ]
    assert collect_rows(decrement_stock(spark, source, target)) == [(1, 7, 0, False, 7)]
    append_rows(
        source, ORDER_ITEM_FEED, [make_request(2, make_order_item(2, 2, 1, quantity=7))]
    )
    assert collect_rows(decrement_stock(spark, source, target)) == [(1, 7, 7, False, 0)]
    assert collect_rows(open_snapshot(spark, target).read(PRODUCTS)) == [
        tuple(make_product(1, stock_qty=0).values())
    ]


def test_rejected_demand_is_recorded_and_applied_after_restock(
    spark, shop_with, target
):
    source = shop_with(
        shop_products=[make_product(1)],
        incoming_order_items=[make_request(1, make_order_item(1, 1, 1, quantity=11))],
        incoming_products=[make_request(1, make_product(1, stock_qty=20))],
    )
    for _ in range(2):
        assert collect_rows(decrement_stock(spark, source, target)) == [
            (1, 10, 11, True, 10)
        ]
        assert collect_rows(open_snapshot(spark, target).read("refused_demand")) == [
            (1, 10, 11)
        ]
    upsert_products(spark, source, target)
    assert collect_rows(decrement_stock(spark, source, target)) == [
        (1, 20, 11, False, 9)
    ]
    assert open_snapshot(spark, target).read("refused_demand").isEmpty()


@pytest.mark.parametrize("in_place", [True, False])
def test_daily_revenue_reflects_changes_to_stored_orders(
    spark, shop_with_order, tmp_path, in_place
):
    source = shop_with_order
    existing_order_date = make_order(1)["order_date"]
    target = source if in_place else str(tmp_path / "daily 100%")

    def refresh_and_collect(**time_range):
        return collect_rows(refresh_daily_revenue(spark, source, target, **time_range))

    assert refresh_and_collect(received_before=START_TIME) == [
        (existing_order_date, "Delivered", 1, 100, 0)
    ]
    place_orders(spark, source, source)
    append_rows(source, ORDERS, [make_order(9)])
    delivered_row = (existing_order_date, "Delivered", 2, 200, 0)
    assert refresh_and_collect() == [
        delivered_row,
        (START_TIME.date(), "Pending", 1, 100, 0),
    ]

    append_rows(source, ORDER_FEED, [make_request(2, make_order(3, status="Pending"))])
    assert refresh_and_collect() == [
        delivered_row,
        (START_TIME.date(), "Pending", 2, 200, 1),
    ]
    place_orders(spark, source, source)
    cancel_stale_orders(spark, source, source, before=date.max)
    assert refresh_and_collect() == [
        delivered_row,
        (START_TIME.date(), "Cancelled", 2, 200, 0),
    ]


def test_cancel_stale_orders_restores_stock_exactly_once(spark, shop_with, target):
    source = shop_with(
        shop_products=[make_product(1), make_product(2)],
        shop_orders=[
            *(make_order(order_id, status="Pending") for order_id in (1, 2)),
            make_order(3, status="Pending", order_date=date(2025, 3, 1)),
            make_order(4, status="Cancelled"),
        ],
        shop_order_items=[
            *(
                make_order_item(1, 1, 1, quantity=2),
                make_order_item(2, 1, 1, quantity=3),
                make_order_item(3, 1, 404),
            ),
            *(make_order_item(4, 3, 2), make_order_item(5, 4, 2)),
        ],
    )
    assert collect_rows(cancel_stale_orders(spark, source, target)) == [
        ("shop_orders", 1, 5, "Cancelled", None),
        ("shop_orders", 2, 0, "Cancelled", None),
        ("shop_products", 1, 5, None, 15),
    ]
    assert cancel_stale_orders(spark, source, target).isEmpty()
    snapshot = open_snapshot(spark, target)
    assert (snapshot.version, get_table_state(snapshot)[2]) == (1, {1: 15, 2: 10})
    assert collect_values(
        snapshot.read(ORDERS).where("status = 'Pending'"), "order_id"
    ) == [3]


def test_no_order_is_cancelled_if_stock_would_overflow(spark, shop_with, target):
    source = shop_with(
        shop_products=[make_product(1, stock_qty=2**63 - 1)],
        shop_orders=[make_order(1, status="Pending")],
        shop_order_items=[make_order_item(1, 1, 1)],
    )
    assert collect_rows(cancel_stale_orders(spark, source, target)) == []
    assert open_snapshot(spark, target).version == 0


def test_repair_quarantines_removed_rows_and_is_idempotent(spark, awkward_shop, target):
    assert not repair_shop_tables(spark, awkward_shop, target).isEmpty()
    assert repair_shop_tables(spark, target).isEmpty()
    original = open_snapshot(spark, awkward_shop)
    repaired = open_snapshot(spark, target)
    for table in (ORDERS, ORDER_ITEMS):
        removed_df = repaired.read(f"removed_{table.name}").drop("broken_reference")
        assert collect_rows(repaired.read(table).union(removed_df)) == collect_rows(
            original.read(table)
        )


def test_incremental_daily_revenue_matches_full_recompute(spark, awkward_shop, target):
    cutoff = START_TIME + timedelta(hours=3)
    for start, end in [
        (None, START_TIME),
        (START_TIME, cutoff),
        (START_TIME, cutoff),
        (cutoff, None),
    ]:
        daily_revenue_df = refresh_daily_revenue(
            spark, awkward_shop, target, received_from=start, received_before=end
        )
    assert_matches_sql(daily_revenue_df, equivalent_sql.DAILY_REVENUE, awkward_shop)

    last_write_df = spark.read.parquet(
        open_snapshot(spark, target).paths("daily_revenue")[-1]
    )
    assert set(collect_values(last_write_df, "order_date")) == {
        date(2025, 3, 31),
        date(2025, 4, 1),
    }


def test_loading_twice_keeps_and_reports_each_invalid_row_once(
    spark, shop_with, target
):
    source = shop_with(
        shop_customers=[
            make_customer(1),
            make_customer(2, email=make_customer(1)["email"], city=None),
        ],
        shop_products=[make_product(1, unit_price=0, stock_qty=-1), make_product(1)],
        shop_orders=[make_order(1, customer_id=9)],
        shop_order_items=[make_order_item(1, 5, 5)],
        incoming_orders=[
            make_request(1, make_order(2)),
            make_request(2, make_order(3)),
            make_request(3, make_order(3)),
        ],
    )
    load_shop_tables(spark, source, target)
    summary_df = load_shop_tables(spark, source, target)
    assert_matches_sql(summary_df, equivalent_sql.LOADED_SHOP_TABLES, source)
    assert spark.sql("SELECT * FROM shop_products").count() == 2

    violations_df = open_snapshot(spark, target).read("load_violations")
    assert collect_rows(violations_df, "rule", "row_key", "column_names") == [
        ("check", 1, ["unit_price", "stock_qty"]),
        ("foreign_key", 1, ["customer_id"]),
        ("foreign_key", 1, ["order_id", "product_id"]),
        ("not_null", 2, ["city"]),
        *[("primary_key", 1, ["product_id"])] * 2,
        ("unique", 1, ["email"]),
        ("unique", 2, ["email"]),
    ]
    assert collect_values(bulk_append(spark, source, target), "order_id") == [1, 2]


def test_dated_orders_uses_as_of_date(spark, shop_with_order):
    as_of_date = date(2024, 9, 1)
    assert collect_rows(dated_orders(spark, shop_with_order, as_of=as_of_date)) == [
        (1, 2, as_of_date)
    ]


def test_quality_gate_passes_only_for_valid_feeds(spark, shop_with_order, target):
    assert (
        collect_values(quality_gate(spark, shop_with_order, target), "rows_failed")
        == [0] * 20
    )
    append_rows(
        shop_with_order, ORDER_ITEM_FEED, [make_request(5, make_order_item(9, 2, 404))]
    )
    with pytest.raises(DataQualityError, match="incoming_order_items foreign_key: 1"):
        quality_gate(spark, shop_with_order, target)
    assert collect_rows(spark.read.parquet(f"{target}/violations")) == [
        ("incoming_order_items", 5, 9, 1, "foreign_key", ["product_id"])
    ]
