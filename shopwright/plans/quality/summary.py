"""Validate all feeds against all rules, as a summary report or a quality gate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from shopwright.errors import DataQualityError
from shopwright.operators.constraints import RULES, list_violations, with_violations
from shopwright.operators.intake import deduplicate_requests
from shopwright.operators.joins import union_all
from shopwright.operators.sizing import materialize_if_large
from shopwright.schema import Feed
from shopwright.session import run_concurrently
from shopwright.shop import FEEDS
from shopwright.sources.scratch import scratch_path
from shopwright.sources.tables import Source, read_shop, read_tables, save_table


def quality_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    feeds: Source | None = None,
) -> DataFrame:
    """Count the distinct failing rows for each feed and rule type.

    Every violation is written to `violations`. A foreign key may reference a stored row or any
    row in the parent's feed, since both feeds may be loaded together.
    """
    shop = read_shop(spark, source)
    feed_dfs = read_tables(spark, feeds or source, *FEEDS)
    parent_keys = {}
    for feed, incoming in zip(FEEDS, feed_dfs):
        name, key = feed.table.name, feed.table.key
        parent_keys[name] = (
            shop[name].select(key).union(incoming.select(key)).distinct()
        )

    def validate_feed(feed: Feed, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
        requests = materialize_if_large(deduplicate_requests(incoming, feed))
        validated = with_violations(
            requests, feed.table, parent_keys, shop[feed.table.name]
        )
        count_df = requests.selectExpr(
            f"'{feed.name}' AS table_name", "count(*) AS rows_checked"
        )
        return list_violations(validated, feed.table, feed.name), count_df

    violation_dfs, count_dfs = zip(
        *run_concurrently(
            spark, [partial(validate_feed, *args) for args in zip(FEEDS, feed_dfs)]
        )
    )
    target = target or scratch_path(spark, "quality")
    violations = save_table(union_all(violation_dfs), target, "violations")

    failure_counts = violations.groupBy("table_name", "rule").agg(
        count("*").alias("rows_failed")
    )
    feed_rules = union_all(count_dfs).withColumn("rule", explode(lit(list(RULES))))
    return feed_rules.join(failure_counts, ["table_name", "rule"], "left").fillna(
        {"rows_failed": 0}
    )


def quality_gate(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    feeds: Source | None = None,
) -> DataFrame:
    """Run the quality report and raise `DataQualityError` if any rule is violated."""
    report = quality_report(spark, source, target, feeds=feeds)
    failures = report.where("rows_failed > 0").orderBy("table_name", "rule").collect()
    if failures:
        details = "; ".join(
            f"{row.table_name} {row.rule}: {row.rows_failed}" for row in failures
        )
        raise DataQualityError(f"Rows break the declared rules. {details}")
    return report
