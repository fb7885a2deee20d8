"""Tests for sales queries and analytics: expected results, precision and physical plans."""

import re
from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path

import pytest

from shopwright.errors import ShopwrightError
from shopwright.plans.analytics import customers, orders, products
from shopwright.plans.analytics.equivalent_sql import SOLD_LINES
from shopwright.plans.listings import views
from shopwright.plans.quality import checks
from shopwright.plans.sales import adhoc, questions, report
from shopwright.shop import ORDERS, SHOP_TABLES
from shopwright.sources.tables import read_table
from tests.building import make_order_item, make_order, make_product, read_rows
from tests.comparing import (
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    collect_values,
)


def test_statuses_are_sorted_by_revenue_desc_then_name(spark, shop_with):
    amounts = [("Shipped", 5), ("Pending", 9), ("Cancelled", 2), ("Cancelled", 3)]
    source = shop_with(
        shop_orders=[
            make_order(n, status=s, total_amount=a) for n, (s, a) in enumerate(amounts)
        ]
    )
    actual = [
        tuple(row) for row in questions.revenue_by_status(spark, source).collect()
    ]
    assert actual == [("Pending", 1, 9.0), ("Cancelled", 2, 5.0), ("Shipped", 1, 5.0)]


def test_top_price_category_is_exact_beyond_double_precision(spark, shop_with):
    paise_by_category = {
        "thirds": [0, 0, 1],
        "sixths": [0, 0, 0, 0, 1, 1],
        "quarters": [0, 0, 0, 1],
    }
    catalogue = [
        (name, f"{10**15}.0{offset}")
        for name, offsets in paise_by_category.items()
        for offset in offsets
    ]
    source = shop_with(
        shop_products=[
            make_product(n, category=c, unit_price=p)
            for n, (c, p) in enumerate(catalogue)
        ]
    )
    top_category_df = report.sales_insights(spark, source).where(
        "finding = 'top_price_category'"
    )
    assert collect_values(top_category_df, "subject") == ["sixths", "thirds"]


def test_order_totals_reconcile_with_line_items_within_one_paisa(spark, shop_with):
    totals = ["90.01", "99.99", "90.02", 0]
    source = shop_with(
        shop_orders=[
            make_order(n, total_amount=total) for n, total in enumerate(totals)
        ],
        shop_order_items=[make_order_item(n, n, 1, discount_pct=10) for n in range(3)],
    )
    verdicts = dict(
        collect_rows(
            orders.reconcile_order_totals(spark, source), "order_id", "verdict"
        )
    )
    assert list(verdicts.values()) == [
        "matches_net",
        "matches_gross",
        "differs",
        "no_lines",
    ]


@pytest.mark.parametrize(
    ("sales", "expected"),
    [
        ([80, 15, 5], [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")]),
        ([], [(1, None, "C"), (2, None, "C"), (3, None, "C")]),
    ],
)
def test_abc_class_upper_bounds_are_inclusive(spark, shop_with, sales, expected):
    source = shop_with(
        shop_products=[make_product(n) for n in range(3)],
        shop_orders=[make_order(1)],
        shop_order_items=[
            make_order_item(n, 1, n, quantity=units) for n, units in enumerate(sales)
        ],
    )
    classes_df = products.product_abc_classes(spark, source)
    assert (
        collect_rows(classes_df, "position", "running_share", "abc_class") == expected
    )


def test_queries_accept_parameters_and_dataframe_sources(spark, small_shop):
    source = {ORDERS.name: read_table(spark, small_shop, ORDERS).where("order_id <= 7")}
    assert collect_rows(questions.order_count(spark, source)) == [(7,)]
    assert collect_values(
        questions.find_order(spark, source, order_id=3), "order_id"
    ) == [3]


def test_every_table_can_be_previewed(spark, awkward_shop):
    for table in SHOP_TABLES:
        keys = sorted(row[table.key] for row in read_rows(awkward_shop, table))
        preview_df = questions.preview_table(spark, awkward_shop, table=table.name)
        assert collect_values(preview_df, table.key) == keys[:5]
    with pytest.raises(ShopwrightError, match="Unknown table"):
        questions.preview_table(spark, awkward_shop, table="invoices")


def test_sql_parameters_prevent_injection(spark, small_shop):
    sql = "SELECT count(*) FROM shop_orders WHERE status = :status"
    result_df = adhoc.run_sql(
        spark, small_shop, text=sql, parameters={"status": "' OR ''='"}
    )
    assert collect_rows(result_df) == [(0,)]


def test_sales_report_rerun_overwrites_output(spark, small_shop, shop_with, target):
    report.sales_report(spark, small_shop, target)
    report.sales_report(spark, shop_with(shop_orders=[make_order(1)]), target)
    assert {path.name for path in Path(target).glob("[a-z]*")} == set(
        report.REPORT_QUERIES
    )
    assert collect_values(
        spark.read.parquet(f"{target}/filter_equals"), "order_id"
    ) == [1]


def test_date_range_prunes_month_partitions(spark, shop_with, target):
    days = [date(2024, 6, 30), date(2024, 7, 14), date(2024, 7, 15), date(2024, 8, 1)]
    source = shop_with(
        shop_orders=[make_order(n, order_date=day) for n, day in enumerate(days)]
    )
    result_df = adhoc.store_orders_by_month(
        spark, source, target, first_day=days[2], last_day=days[3]
    )
    # Deliberately corrupt the June file to prove that its partition is never read.
    [june_file] = Path(target).glob("orders_by_month/month=2024-06-01/*.parquet")
    june_file.write_bytes(b"corrupt")
    assert collect_values(result_df, "order_id") == [2, 3]


@pytest.mark.parametrize(
    ("question", "pushed"),
    [
        (questions.customers_joined_in, "GreaterThanOrEqual(join_date,2024-01-01)"),
        (questions.dear_products, "GreaterThan(unit_price,2000.00)"),
        (questions.live_orders_between, "LessThanOrEqual(order_date,2024-08-25)"),
        (questions.find_order, "EqualTo(order_id,1011)"),
        (adhoc.state_category_sales, "EqualTo(status,Delivered)"),
        (views.well_rated_listings, "GreaterThan(rating,4.0)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, small_shop, question, pushed):
    assert pushed in get_physical_plan(question(spark, small_shop))


def test_scan_prunes_unused_columns(spark, small_shop):
    plan = get_physical_plan(questions.revenue_by_status(spark, small_shop))
    assert "ReadSchema: struct<status:string,total_amount:decimal(18,2)>" in plan


@pytest.mark.parametrize(
    "check", [checks.missing_required_values, checks.unknown_statuses]
)
def test_row_checks_shuffle_only_invalid_rows(spark, small_shop, check):
    plan_tree = get_physical_plan(check(spark, small_shop)).split("\n\n")[0]
    assert len(
        re.findall(r"Filter \(\d+\)\n.*Scan parquet", plan_tree)
    ) == plan_tree.count("Scan parquet")


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_approx_distinct_buyer_counts_are_within_tolerance(spark, request, shop):
    shop_dir = request.getfixturevalue(shop)
    exact_counts = connect_duckdb(shop_dir).sql(f"""
        WITH {SOLD_LINES}
        SELECT category, date_trunc('month', order_date)::DATE AS month, count(*),
            count(DISTINCT customer_id)
        FROM sold GROUP BY category, ROLLUP (month) ORDER BY ALL NULLS LAST
    """)
    actual = collect_rows(customers.category_buyers(spark, shop_dir))
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.03)) for row in exact_counts.fetchall()
    ]


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, shop
):
    shop_dir = request.getfixturevalue(shop)
    groups = connect_duckdb(shop_dir).sql("""
        SELECT state, status, list(total_amount::DOUBLE ORDER BY total_amount)
        FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY ALL ORDER BY 1, 2
    """)
    actual = collect_rows(orders.order_value_quantiles(spark, shop_dir))
    for row, (state, status, amounts) in zip(actual, groups.fetchall(), strict=True):
        count = len(amounts)
        assert row[:3] == (state, status, count)
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in amounts
            assert bisect_right(amounts, estimate) >= (quantile - 0.001) * count - 1
            assert bisect_left(amounts, estimate) <= (quantile + 0.001) * count + 1
