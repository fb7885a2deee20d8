"""Tests that streaming results are independent of arrival order, batch size and restarts."""

import threading
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from shopwright.errors import ShopwrightError
from shopwright.plans.changes.loading import load_shop_tables
from shopwright.plans.changes.placement import place_orders
from shopwright.plans.changes.upkeep import cancel_stale_orders
from shopwright.shop import (
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    LISTINGS,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
)
from shopwright.sources.files import StoragePath
from shopwright.sources.snapshots import Snapshot, open_snapshot
from shopwright.streaming import equivalent_sql as sql
from shopwright.streaming.cleaning import clean_listing_stream
from shopwright.streaming.ordering import check_order_stream, place_order_stream
from shopwright.streaming.runner import FILES_PER_BATCH_SETTING
from shopwright.streaming.status_totals import track_revenue_by_status
from shopwright.streaming.stock_levels import track_stock_levels
from shopwright.streaming.totals import match_headers_and_lines, track_hourly_requests
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_customer,
    append_rows,
    make_order_item,
    make_order,
    make_product,
    make_request,
)
from tests.comparing import assert_matches_sql, collect_rows, collect_values
from tests.serial import SerialShop, read_sorted_requests


@pytest.fixture
def run_in_pieces(spark, configure, shop_with, target, monkeypatch):
    """Run a job on shuffled inputs split into three files, crashing after the first batch commits."""
    configure({FILES_PER_BATCH_SETTING: 1})
    original_publish = StoragePath.publish_text

    def publish_and_crash(path, text):
        published = original_publish(path, text)
        in_micro_batch = threading.current_thread() is not threading.main_thread()
        if in_micro_batch:
            raise InterruptedError
        return published

    def run(job, inputs):
        tables = generate_edge_case_tables(seed=1)
        pending_chunks = {}
        for table in inputs:
            Random(0).shuffle(tables[table.name])
            tables[table.name], *pending_chunks[table.name] = (
                tables[table.name][n::3] for n in range(3)
            )
        source = shop_with(**tables)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoragePath, "publish_text", publish_and_crash)
            job(spark, source, target)
        for table in inputs:
            for rows in pending_chunks[table.name]:
                append_rows(source, table, rows)
        return job(spark, source, target), source

    return run


@pytest.mark.parametrize(
    ("job", "inputs", "expected"),
    [
        pytest.param(
            track_revenue_by_status, [ORDERS], sql.STATUS_TOTALS, id="revenue"
        ),
        pytest.param(
            track_hourly_requests, [ORDER_FEED], sql.HOURLY_REQUESTS, id="hours"
        ),
        pytest.param(
            check_order_stream, [ORDER_FEED], sql.ORDER_VALIDATION_RESULTS, id="checks"
        ),
        pytest.param(
            track_stock_levels, [ORDER_ITEM_FEED], sql.STOCK_LEVELS, id="stock"
        ),
        pytest.param(
            match_headers_and_lines,
            [ORDER_FEED, ORDER_ITEM_FEED],
            sql.REQUEST_MATCHES,
            id="matches",
        ),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, run_in_pieces, target, job, inputs, expected
):
    result_df, source = run_in_pieces(job, inputs)
    assert_matches_sql(result_df, expected, source)
    assert open_snapshot(spark, target).version == 3


def test_listings_are_deduplicated_across_restarts(spark, shop_with, target):
    listings = generate_edge_case_tables(seed=1)[LISTINGS.name]
    source = shop_with(raw_listings=listings[::2])
    clean_listing_stream(spark, source, target)
    append_rows(source, LISTINGS, listings)
    assert_matches_sql(
        clean_listing_stream(spark, source, target), sql.CLEANED_LISTINGS, source
    )


def test_order_stream_commits_maximal_conflict_free_set(spark, run_in_pieces, target):
    result_df, source = run_in_pieces(place_order_stream, [ORDER_FEED])
    reference = SerialShop.of(source)
    headers = read_sorted_requests(source, ORDER_FEED)
    eligibility = [
        (h["request_id"], reference.judge(h) in ("committed", "out_of_stock"))
        for h in headers
    ]
    assert collect_rows(result_df, "request_id", "eligible") == sorted(eligibility)

    committed_ids = collect_values(result_df.where("committed"), "request_id")
    assert {
        reference.place(h) for h in headers if h["request_id"] in committed_ids
    } == {"committed"}
    assert "committed" not in {reference.judge(header) for header in headers}

    snapshot = open_snapshot(spark, target)
    assert collect_values(snapshot.read(ORDERS), "order_id") == sorted(reference.orders)
    assert collect_values(snapshot.read(ORDER_ITEMS), "item_id") == sorted(
        reference.items
    )
    assert (
        dict(collect_rows(snapshot.read(PRODUCTS), "product_id", "stock_qty"))
        == reference.stock
    )
    assert snapshot.read("refused_orders").count() == len(headers) - len(committed_ids)


@pytest.fixture
def live_shop(shop_with):
    """Create a shop with one existing order and a valid request for 6 of the 10 units in stock."""
    return shop_with(
        shop_customers=[make_customer(1)],
        shop_products=[make_product(1)],
        shop_orders=[make_order(1)],
        incoming_orders=[make_request(1, make_order(2, status="Pending"))],
        incoming_order_items=[make_request(1, make_order_item(1, 2, 1, quantity=6))],
    )


@pytest.mark.parametrize(
    "job",
    [
        track_stock_levels,
        check_order_stream,
        track_revenue_by_status,
        track_hourly_requests,
        place_order_stream,
    ],
)
def test_stream_returns_same_rows_in_place_and_in_new_target(spark, live_shop, job):
    in_place_rows = collect_rows(job(spark, live_shop, live_shop))
    assert len(in_place_rows) == 1
    assert collect_rows(job(spark, live_shop)) == in_place_rows


@pytest.mark.parametrize("loaded", [False, True])
def test_revenue_by_status_reflects_placed_and_cancelled_orders(
    spark, live_shop, tmp_path, loaded
):
    source = target = live_shop
    if loaded:
        source, target = str(tmp_path / "shop"), str(tmp_path / "totals")
        load_shop_tables(spark, live_shop, source)

    def refresh_order_counts():
        return dict(
            collect_rows(
                track_revenue_by_status(spark, source, target), "status", "order_count"
            )
        )

    assert refresh_order_counts() == {"Delivered": 1}
    for placed_count in (1, 2):
        place_orders(spark, source, source, feeds=live_shop)
        assert refresh_order_counts() == {"Delivered": 1, "Pending": placed_count}
        append_rows(
            live_shop, ORDER_FEED, [make_request(2, make_order(3, status="Pending"))]
        )
    cancel_stale_orders(spark, source, source, before=date.max)
    assert refresh_order_counts() == {"Delivered": 1, "Cancelled": 2}

    version = open_snapshot(spark, target).version
    assert refresh_order_counts() == {"Delivered": 1, "Cancelled": 2}
    assert open_snapshot(spark, target).version == version


def test_item_after_header_is_quarantined_and_item_before_header_is_deferred(
    spark, live_shop, target
):
    place_order_stream(spark, live_shop, target)
    duplicate_item = make_request(1, make_order_item(1, 2, 1, quantity=6))
    late_item = make_request(1, make_order_item(2, 2, 1))
    append_rows(
        live_shop,
        ORDER_ITEM_FEED,
        [duplicate_item, late_item, make_request(2, make_order_item(3, 3, 1))],
    )
    place_order_stream(spark, live_shop, target)
    append_rows(live_shop, ORDER_ITEM_FEED, [late_item])
    append_rows(
        live_shop,
        ORDER_FEED,
        [make_request(2, make_order(3)), make_request(3, make_order(2))],
    )
    decisions_df = place_order_stream(spark, live_shop, target)
    assert collect_rows(decisions_df) == [
        (1, 2, True, True),
        (2, 3, True, True),
        (3, 2, True, False),
    ]

    snapshot = open_snapshot(spark, target)
    assert collect_rows(snapshot.read("refused_order_items"), "item_id", "fault") == [
        (2, "late_line")
    ]
    assert collect_values(snapshot.read(ORDER_ITEMS), "item_id") == [1, 3]
    assert collect_values(snapshot.read(PRODUCTS), "stock_qty") == [3]


def test_stock_levels_clamp_on_int64_overflow_without_rereading_log(
    spark, live_shop, target, monkeypatch
):
    append_rows(
        live_shop,
        ORDER_ITEM_FEED,
        [make_request(2, make_order_item(2, 2, 1, quantity=2**63 - 1))],
    )
    [initial_row] = collect_rows(track_stock_levels(spark, live_shop, target))
    assert initial_row[2:4] == (2**63 - 1, 5 - 2**63)

    original_read = Snapshot.read_or_empty
    tables_read = []
    monkeypatch.setattr(
        Snapshot,
        "read_or_empty",
        lambda *args: tables_read.append(args[1]) or original_read(*args),
    )
    append_rows(
        live_shop,
        ORDER_ITEM_FEED,
        [make_request(3, make_order_item(3, 2, 1, quantity=9))],
    )
    stock_levels_df = track_stock_levels(spark, live_shop, target)
    assert collect_rows(stock_levels_df) == [
        (1, 10, 2**63 - 1, -(2**63), initial_row[-1])
    ]
    assert set(tables_read) == {"stock_levels"}


def test_late_arriving_item_moves_oversold_at_earlier(spark, shop_with, target):
    first_item, middle_item, last_item = (
        make_request(n, make_order_item(n, n, 1, quantity=6)) for n in (1, 2, 3)
    )
    source = shop_with(
        shop_products=[make_product(1)], incoming_order_items=[middle_item, last_item]
    )

    def get_oversold_minute():
        [oversold_at] = collect_values(
            track_stock_levels(spark, source, target), "oversold_at"
        )
        return oversold_at.minute

    assert get_oversold_minute() == last_item["received_at"].minute
    append_rows(source, ORDER_ITEM_FEED, [first_item])
    assert get_oversold_minute() == middle_item["received_at"].minute


@pytest.mark.parametrize(
    "job", [clean_listing_stream, track_hourly_requests, check_order_stream]
)
def test_stream_starts_without_input_files(spark, tmp_path, target, job):
    assert job(spark, str(tmp_path), target).isEmpty()


def test_stream_rejects_versioned_input_table(spark, empty_shop, target):
    headers_df = open_snapshot(spark, empty_shop).read(ORDER_FEED)
    open_snapshot(spark, target).commit(append={ORDER_FEED.name: headers_df})
    with pytest.raises(ShopwrightError, match="plain files"):
        track_hourly_requests(spark, target)


def test_stream_preserves_session_config(spark, empty_shop):
    original_conf = spark.conf.getAll
    track_revenue_by_status(spark, empty_shop)
    assert spark.conf.getAll == original_conf
