"""Tests that every job with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopwright.plans.analytics import baskets, customers, orders, prices, products
from shopwright.plans.analytics import equivalent_sql as analytics_sql
from shopwright.plans.changes import batches, inserts, loading, revenue, stock, upkeep
from shopwright.plans.changes import equivalent_sql as changes_sql
from shopwright.plans.listings import deliveries, incremental, reports, views
from shopwright.plans.listings import equivalent_sql as listings_sql
from shopwright.plans.quality import checks, summary
from shopwright.plans.quality import equivalent_sql as quality_sql
from shopwright.plans.sales import adhoc, questions, report
from shopwright.plans.sales import equivalent_sql as sales_sql
from shopwright.streaming import cleaning, ordering, status_totals, stock_levels, totals
from shopwright.streaming import equivalent_sql as streaming_sql
from tests.comparing import assert_matches_sql

REFERENCE_QUERIES = {
    deliveries.clean_listing_files: listings_sql.CLEANED_LISTING_FILES,
    deliveries.profile_listing_files: listings_sql.LISTING_FILE_PROFILE,
    deliveries.infer_listing_schema: listings_sql.INFERRED_LISTING_SCHEMA,
    deliveries.preview_listings: listings_sql.FIRST_LISTINGS,
    deliveries.load_listing_files: listings_sql.LOADED_LISTING_FILES,
    incremental.load_new_listing_files: listings_sql.LISTING_LOAD_HISTORY,
    views.export_listings: listings_sql.EXPORTED_LISTINGS,
    views.listings_as_text: listings_sql.LISTINGS_AS_TEXT,
    views.listings_with_numbers_filled: listings_sql.LISTINGS_WITH_NUMBERS_FILLED,
    views.listings_with_text_filled: listings_sql.LISTINGS_WITH_TEXT_FILLED,
    views.listings_with_text_stripped: listings_sql.LISTINGS_WITH_TEXT_STRIPPED,
    views.prices_without_marks: listings_sql.PRICES_WITHOUT_SYMBOLS,
    views.listing_amounts: listings_sql.LISTING_AMOUNTS,
    views.distinct_listings: listings_sql.DISTINCT_LISTINGS,
    views.well_rated_listings: listings_sql.HIGH_RATED_LISTINGS,
    views.slim_listings: listings_sql.PROJECTED_LISTINGS,
    reports.listing_shape: listings_sql.LISTING_SHAPE,
    reports.listing_gaps: listings_sql.LISTING_NULL_COUNTS,
    reports.parsed_prices: listings_sql.PARSED_PRICES,
    reports.cleaning_audit: listings_sql.CLEANING_AUDIT,
    reports.seller_scorecard: listings_sql.SELLER_SCORECARD,
    reports.top_rated_listings: listings_sql.TOP_RATED_LISTINGS,
    reports.conflicting_prices: listings_sql.CONFLICTING_PRICES,
    report.sales_report: sales_sql.SALES_REPORT,
    report.sales_insights: sales_sql.SALES_INSIGHTS,
    questions.all_customers: sales_sql.ALL_CUSTOMERS,
    questions.customer_names: sales_sql.CUSTOMER_NAMES,
    questions.categories: sales_sql.CATEGORIES,
    questions.orders_with_status: sales_sql.ORDERS_WITH_STATUS,
    questions.dear_products: sales_sql.EXPENSIVE_PRODUCTS,
    questions.state_customers_joined_in: sales_sql.STATE_CUSTOMERS_JOINED_IN,
    questions.live_orders_between: sales_sql.NON_CANCELLED_ORDERS_BETWEEN,
    questions.orders_since: sales_sql.ORDERS_SINCE,
    questions.customers_joined_in: sales_sql.CUSTOMERS_JOINED_IN,
    questions.find_order: sales_sql.ORDER_BY_KEY,
    questions.preview_table: sales_sql.FIRST_ORDERS,
    questions.product_price_tiers: sales_sql.PRODUCT_PRICE_TIERS,
    questions.order_count: sales_sql.ORDER_COUNT,
    questions.delivered_revenue: sales_sql.DELIVERED_REVENUE,
    questions.category_mean_prices: sales_sql.CATEGORY_MEAN_PRICES,
    questions.revenue_by_status: sales_sql.REVENUE_BY_STATUS,
    questions.category_price_ranges: sales_sql.CATEGORY_PRICE_RANGES,
    questions.dear_categories: sales_sql.EXPENSIVE_CATEGORIES,
    questions.delivery_counts: sales_sql.DELIVERY_COUNTS,
    questions.orders_with_names: sales_sql.ORDERS_WITH_NAMES,
    questions.all_customers_with_orders: sales_sql.ALL_CUSTOMERS_WITH_ORDERS,
    questions.all_orders_with_customers: sales_sql.ALL_ORDERS_WITH_CUSTOMERS,
    questions.all_customers_and_orders: sales_sql.ALL_CUSTOMERS_AND_ORDERS,
    questions.lines_with_products: sales_sql.LINES_WITH_PRODUCTS,
    adhoc.state_category_sales: sales_sql.STATE_CATEGORY_SALES,
    adhoc.store_orders_by_month: sales_sql.ORDERS_OF_ONE_MONTH,
    checks.key_clashes: quality_sql.KEY_CONFLICTS,
    checks.email_clashes: quality_sql.EMAIL_CONFLICTS,
    checks.missing_required_values: quality_sql.MISSING_REQUIRED_VALUES,
    checks.values_below_minimum: quality_sql.VALUES_BELOW_MINIMUM,
    checks.unknown_statuses: quality_sql.UNKNOWN_STATUSES,
    checks.discounts_out_of_range: quality_sql.DISCOUNTS_OUT_OF_RANGE,
    checks.orphans: quality_sql.ORPHANS,
    checks.defaulted_values: quality_sql.DEFAULTED_VALUES,
    checks.spelling_variants: quality_sql.SPELLING_VARIANTS,
    summary.quality_report: quality_sql.QUALITY_REPORT,
    loading.load_shop_tables: changes_sql.LOADED_SHOP_TABLES,
    loading.typed_requests: changes_sql.TYPED_ORDER_REQUESTS,
    loading.bulk_append: changes_sql.ORDERS_AFTER_BULK_APPEND,
    loading.dated_orders: changes_sql.DATED_ORDERS,
    inserts.insert_products: changes_sql.PRODUCT_INSERT_RESULTS,
    inserts.upsert_products: changes_sql.UPSERTED_PRODUCTS,
    stock.decrement_stock: changes_sql.STOCK_MOVEMENTS,
    batches.commit_screened_batch: changes_sql.TOTALS_AFTER_VALIDATED_BATCH,
    batches.attempt_order_batch: changes_sql.TOTALS_AFTER_BATCH_ATTEMPT,
    revenue.refresh_daily_revenue: changes_sql.DAILY_REVENUE,
    upkeep.cancel_stale_orders: changes_sql.STALE_ORDER_CANCELLATIONS,
    upkeep.repair_shop_tables: changes_sql.REPAIR_LOG,
    prices.product_price_history: analytics_sql.PRICE_HISTORY,
    orders.build_sales_facts: analytics_sql.SALES_FACTS,
    orders.reconcile_order_totals: analytics_sql.RECONCILED_ORDER_TOTALS,
    orders.monthly_revenue_trend: analytics_sql.MONTHLY_REVENUE_TREND,
    products.category_price_extremes: analytics_sql.CATEGORY_PRICE_EXTREMES,
    products.price_leakage: analytics_sql.PRICE_LEAKAGE,
    products.category_brand_sales: analytics_sql.CATEGORY_BRAND_SALES,
    products.top_products_by_state: analytics_sql.TOP_PRODUCTS_BY_STATE,
    products.product_abc_classes: analytics_sql.PRODUCT_ABC_CLASSES,
    products.stock_cover: analytics_sql.STOCK_COVER,
    products.best_sellers: analytics_sql.BEST_SELLERS,
    customers.purchase_summaries: analytics_sql.PURCHASE_SUMMARIES,
    customers.order_histories: analytics_sql.ORDER_HISTORIES,
    customers.cohort_retention: analytics_sql.COHORT_RETENTION,
    customers.duplicate_accounts: analytics_sql.DUPLICATE_ACCOUNTS,
    baskets.bought_together: analytics_sql.BOUGHT_TOGETHER,
    baskets.frequent_baskets: analytics_sql.FREQUENT_BASKETS,
    cleaning.clean_listing_stream: streaming_sql.CLEANED_LISTINGS,
    status_totals.track_revenue_by_status: streaming_sql.STATUS_TOTALS,
    totals.track_hourly_requests: streaming_sql.HOURLY_REQUESTS,
    totals.match_headers_and_lines: streaming_sql.REQUEST_MATCHES,
    stock_levels.track_stock_levels: streaming_sql.STOCK_LEVELS,
    ordering.check_order_stream: streaming_sql.ORDER_VALIDATION_RESULTS,
}


@pytest.fixture(scope="module")
def comparisons():
    """Cache of completed comparison futures, keyed by test function and then by job."""
    return {}


@pytest.fixture
def compare(request, spark, comparisons):
    """Return a function that asserts a job's output matches its reference SQL.

    These small jobs leave most cores idle, so the first case of a test runs all of its selected
    cases concurrently. Each case then reports its own cached result.
    """
    cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def run_comparison(job, folder):
        assert_matches_sql(job(spark, folder), REFERENCE_QUERIES[job], folder)

    def assert_job_matches(job, folder):
        if request.function not in comparisons:
            with ThreadPoolExecutor(6) as pool:
                jobs = [case.callspec.params["job"] for case in cases]
                comparisons[request.function] = {
                    j: pool.submit(run_comparison, j, folder) for j in jobs
                }
        comparisons[request.function][job].result()

    return assert_job_matches


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_matches_sql_on_typical_tables(compare, small_shop, job):
    compare(job, small_shop)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_matches_sql_on_edge_cases_with_large_data_code_paths(
    compare, awkward_shop, as_if_large, job
):
    compare(job, awkward_shop)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_matches_sql_on_empty_tables(compare, empty_shop, job):
    compare(job, empty_shop)
