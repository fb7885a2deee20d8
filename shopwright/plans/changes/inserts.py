"""Insert and upsert jobs for incoming products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from shopwright.functions.money import cast_decimals_to_double
from shopwright.functions.rows import any_true, first_matching_label
from shopwright.operators.admission import (
    ARRIVAL_ORDER,
    contested_claims,
    find_rejected_requests,
)
from shopwright.operators.constraints import (
    get_distinct_stored_values,
    is_invalid,
    row_violation_conditions,
)
from shopwright.operators.intake import (
    conform_to_schema,
    deduplicate_requests,
    with_defaults,
)
from shopwright.operators.joins import (
    flag_key_membership,
    flag_key_conflicts,
    lookup_join,
    union_all,
)
from shopwright.operators.ranking import first_per_group
from shopwright.schema import Feed, Table
from shopwright.shop import CUSTOMER_FEED, PRODUCT_FEED, PRODUCTS
from shopwright.sources.scratch import materialize
from shopwright.sources.snapshots import Snapshot, open_target
from shopwright.sources.tables import read_table


def insert_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
) -> DataFrame:
    """Insert incoming products in request order and return the outcome of each request.

    Rows that violate a constraint are quarantined in `refused_products`. Existing products are
    never updated.
    """
    incoming = read_table(spark, feeds or source, PRODUCT_FEED)
    outcomes = _insert_or_quarantine(
        open_target(spark, source, target), incoming, PRODUCT_FEED, "refused_products"
    )
    return outcomes.select("request_id", "product_id", "outcome")


def register_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
) -> DataFrame:
    """Insert sign-ups in request order, enforcing unique IDs and emails, and return the outcomes.

    Rows that violate a constraint are quarantined in `refused_customers` and do not reserve their
    ID or email.
    """
    incoming = read_table(spark, feeds or source, CUSTOMER_FEED)
    outcomes = _insert_or_quarantine(
        open_target(spark, source, target), incoming, CUSTOMER_FEED, "refused_customers"
    )
    return outcomes.select("request_id", "customer_id", "is_premium", "outcome")


def upsert_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
) -> DataFrame:
    """Upsert the latest valid version of each incoming product into the catalogue.

    Invalid rows are quarantined in `refused_products`. Returns the updated catalogue with each
    product's `action`: inserted, replaced or kept.
    """
    tables = open_target(spark, source, target)
    existing = tables.read(PRODUCTS)
    incoming = read_table(spark, feeds or source, PRODUCT_FEED)
    valid = with_defaults(incoming, PRODUCT_FEED).where(~is_invalid(PRODUCTS))
    latest = conform_to_schema(
        first_per_group(valid, ["product_id"], [*map(desc, ARRIVAL_ORDER)]), PRODUCTS
    )
    upserts = flag_key_membership(
        latest, existing, "product_id", "known", incoming
    ).selectExpr(*PRODUCTS.columns, "if(known, 'replaced', 'inserted') AS action")
    upserts = materialize(upserts)

    unchanged = existing.join(upserts.select("product_id"), "product_id", "left_anti")
    catalogue = unchanged.withColumn("action", lit("kept")).unionByName(upserts)
    invalid = deduplicate_requests(incoming, PRODUCT_FEED).where(is_invalid(PRODUCTS))
    rejected = invalid.withColumn(
        "outcome", first_matching_label(row_violation_conditions(PRODUCTS))
    )
    tables.commit(
        overwrite={PRODUCTS.name: catalogue.drop("action")},
        append={"refused_products": rejected},
    )
    return cast_decimals_to_double(catalogue)


def validate_inserts(
    requests: DataFrame, table: Table, existing: DataFrame
) -> DataFrame:
    """Add the `outcome` each insert would have if the requests ran sequentially.

    The outcome is the first violated constraint (not_null, check, primary_key, unique), or
    inserted if there is none.
    """
    flagged = requests
    for column in table.unique_rules:
        existing_values = get_distinct_stored_values(existing, table, column)
        flagged = flag_key_conflicts(
            flagged, existing_values, column, f"{column}_stored", requests
        )
    flagged = materialize(flagged)

    has_existing_key = any_true(
        col(f"{column}_stored") for column in table.unique_rules
    )
    candidates = flagged.where(~is_invalid(table) & ~has_existing_key)
    # With one unique column, the earliest candidate for each value is inserted. With several, it
    # may be rejected for a conflict on another column, leaving the value free for a later request.
    if len(table.unique_rules) > 1:
        claims = union_all(
            contested_claims(candidates, column) for column in table.unique_rules
        )
        candidates = candidates.join(
            find_rejected_requests(claims), "request_id", "left_anti"
        )

    arrival_order = struct(*ARRIVAL_ORDER)
    violations = row_violation_conditions(table)
    validated = flagged
    for column, rule in table.unique_rules.items():
        earliest_claims = candidates.groupBy(column).agg(
            F.min(arrival_order).alias(f"{column}_taken")
        )
        validated = lookup_join(
            validated, earliest_claims, column, spread_by="request_id", origin=flagged
        )
        violations.append(
            (rule, col(f"{column}_stored") | (col(f"{column}_taken") < arrival_order))
        )
    return validated.select(
        *requests.columns, first_matching_label(violations, "inserted").alias("outcome")
    )


def _insert_or_quarantine(
    tables: Snapshot, incoming: DataFrame, feed: Feed, quarantine_table: str
) -> DataFrame:
    table = feed.table
    outcomes = materialize(
        validate_inserts(
            deduplicate_requests(incoming, feed), table, tables.read(table)
        )
    )
    is_inserted = col("outcome") == "inserted"
    tables.commit(
        append={
            table.name: conform_to_schema(outcomes.where(is_inserted), table),
            quarantine_table: outcomes.where(~is_inserted),
        }
    )
    return outcomes
