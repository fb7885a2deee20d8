"""Tests comparing distributed operators with brute force, forcing their large-data code paths."""

import re
from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from shopwright.operators import admission, cooccurrence
from shopwright.operators.admission import find_rejected_requests
from shopwright.operators.components import connected_components
from shopwright.operators.intake import conform_to_schema
from shopwright.operators.itemsets import find_frequent_itemsets
from shopwright.operators.joins import join_parents, lookup_join
from shopwright.operators.ranking import top_with_ties
from shopwright.operators.running import (
    count_before,
    max_before,
    sum_before,
    with_running_aggregates,
)
from shopwright.operators.sizing import GROUP_LIMIT_CONF
from shopwright.shop import ORDERS
from shopwright.sources.scratch import materialize
from tests.building import START_TIME, make_df
from tests.comparing import (
    largest_task_share,
    get_physical_plan,
    collect_rows,
    collect_values,
)


@pytest.fixture
def many_tasks(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            GROUP_LIMIT_CONF: 500,
        }
    )


def make_skewed_df(spark, num_rows):
    """Return a DataFrame where a third of the keys are 1, a third null and the rest unique."""
    key = expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END")
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    skewed_df = make_skewed_df(spark, 300)
    lookup_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    salted_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_rows(salted_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, many_tasks):
    skewed_df = make_skewed_df(spark, 30_000)
    lookup_df = spark.range(30_000).toDF("key")
    assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 0.33
    assert largest_task_share(lookup_join(skewed_df, lookup_df, "key")) < 0.1


@pytest.mark.parametrize("threshold, limit", [("10MB", 500), (-1, 500), (-1, 100_000)])
def test_lookup_join_uses_requested_partition_count(spark, configure, threshold, limit):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": threshold, GROUP_LIMIT_CONF: limit}
    )
    skewed_df = make_skewed_df(spark, 3_000)
    lookup_df = spark.range(6_000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", tasks=23)
    assert (
        len(
            set(
                collect_values(
                    joined_df.withColumn("task", spark_partition_id()), "task"
                )
            )
        )
        == 23
    )
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("keep, how", [("parents", "right"), ("both", "full")])
def test_unmatched_parents_are_spread_across_partitions(spark, configure, keep, how):
    configure(
        {"spark.sql.shuffle.partitions": 32, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    children_df = make_skewed_df(spark, 150)
    parents_df = spark.range(3_000).toDF("key")
    joined_df = join_parents(children_df, parents_df, "key", keep)
    assert largest_task_share(joined_df) < 0.1
    assert collect_rows(joined_df) == collect_rows(
        children_df.join(parents_df, "key", how)
    )


def test_small_input_prefilters_large_lookup_table_with_semi_join(spark):
    lookup_df = materialize(spark.range(600_000).toDF("key"))
    joined_df = lookup_join(
        make_df(spark, [(5,), (5,), (-1,)], "key bigint"), lookup_df, "key", "inner"
    )
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert collect_values(joined_df, "key") == [5, 5]


@pytest.mark.parametrize("group", ["key", None])
def test_running_aggregates_are_exact_and_spread_across_partitions(
    spark, many_tasks, group
):
    skewed_df = make_skewed_df(spark, 9_000).withColumn(
        "value", expr("nullif(id * 7919 % 101, 0)")
    )
    value_col = col("value")
    aggregates = {
        "count": count_before(),
        "sum": sum_before(value_col),
        "max": max_before(value_col),
    }
    result_df = with_running_aggregates(skewed_df, group, [desc("id")], aggregates)

    expected = []
    state_by_group = defaultdict(lambda: (0, 0, None))
    for row_id, key, value in reversed(collect_rows(skewed_df)):
        count, total, max_value = state_by_group[group and key]
        expected.append((row_id, key, value, count, total, max_value))
        max_value = max(max_value or 0, value or 0) or None
        state_by_group[group and key] = count + 1, total + (value or 0), max_value
    assert collect_rows(result_df) == expected[::-1]
    assert largest_task_share(result_df) < 0.2


def test_top_with_ties_keeps_all_tied_rows_at_same_rank(spark):
    scores = [("a", 9), ("a", 7), ("a", 7), ("a", 7), ("a", 5), ("b", 1)]
    ranked_df = top_with_ties(
        make_df(spark, scores, "tier string, score int"), "tier", "score", 3
    )
    assert collect_rows(ranked_df) == [*[("a", 7, 2)] * 3, ("a", 9, 1), ("b", 1, 1)]


def test_schema_defaults_apply_to_missing_columns_but_not_nulls(spark):
    missing_status_df = conform_to_schema(
        make_df(spark, [("7",)], "order_id string"), ORDERS
    )
    null_status_df = conform_to_schema(
        make_df(spark, [(7, None)], "order_id int, status string"), ORDERS
    )
    assert collect_rows(
        missing_status_df.union(null_status_df), "order_id", "status"
    ) == [(7, "Pending"), (7, None)]


def get_refused_ids_spark(spark, requests, capacities):
    claims = [
        (START_TIME, request_id, "thing", str(resource), amount, capacities[resource])
        for request_id, requested_amounts in enumerate(requests)
        for resource, amount in requested_amounts.items()
    ]
    ddl = (
        "sent_at timestamp, request_id bigint, kind string, resource string, amount bigint, "
        "capacity bigint"
    )
    return collect_values(
        find_rejected_requests(make_df(spark, claims, ddl)), "request_id"
    )


def get_refused_ids_reference(requests, capacities):
    remaining, rejected_ids = Counter(capacities), []
    for request_id, requested_amounts in enumerate(requests):
        if Counter(requested_amounts) <= remaining:
            remaining.subtract(requested_amounts)
        else:
            rejected_ids.append(request_id)
    return rejected_ids


@pytest.mark.parametrize("limit", [3, 60, 10_000])
def test_admission_matches_sequential_reference(spark, configure, limit):
    configure({GROUP_LIMIT_CONF: limit})
    rng = Random(limit)
    capacities = {0: 90} | {resource: rng.randint(0, 12) for resource in range(1, 40)}
    requests = [
        {rng.choice([0, rng.randrange(40)]): rng.randint(1, 6) for _ in range(3)}
        for _ in range(120)
    ]
    assert get_refused_ids_spark(
        spark, requests, capacities
    ) == get_refused_ids_reference(requests, capacities)


def test_admission_resolves_long_dependency_chain(spark, configure):
    configure({GROUP_LIMIT_CONF: 801})
    requests = [{resource: 1, resource + 1: 1} for resource in range(1_000)]
    rejected_ids = get_refused_ids_spark(
        spark, requests, dict.fromkeys(range(1_001), 1)
    )
    assert rejected_ids == list(range(1, 1_000, 2))


def test_independent_chains_are_processed_in_one_parallel_pass(
    spark, configure, monkeypatch
):
    configure({GROUP_LIMIT_CONF: 200})
    serve_queues = admission._serve_queues
    partition_counts = []

    def serve_and_count_partitions(claims_df):
        decisions_df = serve_queues(claims_df)
        partition_counts.append(
            decisions_df.select(spark_partition_id()).distinct().count()
        )
        return decisions_df

    monkeypatch.setattr(admission, "_serve_queues", serve_and_count_partitions)
    requests = [{n: 1, n + 20: 1} for n in range(2_000)]
    capacities = dict.fromkeys(range(2_020), 1)
    assert get_refused_ids_spark(
        spark, requests, capacities
    ) == get_refused_ids_reference(requests, capacities)
    assert partition_counts == [4]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(2**62, leaf) for leaf in range(1_000, 1_200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    components_df = connected_components(
        make_df(spark, chain + star + cycle, "node bigint, other bigint")
    )

    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2, -1],
        [*range(401)],
        [*range(1_000, 1_200), 2**62],
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(make_df(spark, rows, "basket bigint, item bigint"))


@pytest.mark.parametrize(
    ("largest_small", "items", "large_sizes"),
    [
        *((limit, 90, [80, 70, 70, 30, 12, 9]) for limit in (1, 6, 100)),
        (256, 1_000, range(280, 320)),
    ],
)
def test_cooccurrence_is_exact_for_any_large_basket_threshold(
    spark, largest_small, items, large_sizes
):
    rng = Random(largest_small)
    sizes = [*large_sizes, *(rng.randint(1, 6) for _ in range(40))]
    baskets = [rng.sample(range(items), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)

    expected = []
    for item in sorted(item_counts):
        ranking = sorted(
            (-n, other) for other in item_counts if (n := pair_counts[item, other]) > 1
        )
        for position, (n, other) in enumerate(ranking[:3], start=1):
            expected.append((item, position, other, -n, item_counts[item]))
    result_df = cooccurrence.find_top_cooccurring_items(
        make_basket_items_df(spark, baskets), 3, largest_small
    )
    assert (
        collect_rows(result_df, "item", "position", "partner", "shared", "baskets")
        == expected
    )


@pytest.mark.parametrize(("size", "tasks"), [(5, 9), (20, 32)])
def test_cooccurrence_partitions_scale_with_pair_count(spark, configure, size, tasks):
    configure({GROUP_LIMIT_CONF: 20})
    baskets = [range(start, start + size) for start in range(0, 200, size)]
    plan = get_physical_plan(
        cooccurrence.find_top_cooccurring_items(make_basket_items_df(spark, baskets), 3)
    )
    assert re.search(rf"\(item#\w+, partner#\w+, {tasks}\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"\(item#\w+, partner#\w+, \d+\), ENSURE_REQUIREMENTS", plan)


@pytest.mark.parametrize(
    ("limit", "largest_small"), [(1, 256), (3, 256), (3, 3), (100, 256)]
)
def test_cooccurrence_with_nulls_and_duplicates_is_independent_of_skew_thresholds(
    spark, configure, limit, largest_small
):
    configure({GROUP_LIMIT_CONF: limit})
    baskets = {
        1: [1, 2, 3, None],
        2: [1, 2, None],
        3: [1, 2],
        None: [1, 3, 5, 6],
        4: [4, 4, 5],
    }
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    basket_items_df = materialize(make_df(spark, rows, "basket bigint, item bigint"))
    result_df = cooccurrence.find_top_cooccurring_items(
        basket_items_df, 3, largest_small
    )
    assert collect_rows(
        result_df, "item", "position", "partner", "shared", "baskets"
    ) == [
        (1, 1, 2, 3, 4),
        (1, 2, 3, 2, 4),
        (2, 1, 1, 3, 3),
        (3, 1, 1, 2, 2),
        (4, 1, 5, 2, 2),
        (5, 1, 4, 2, 2),
    ]


def test_cooccurrence_avoids_pair_explosion_for_large_baskets(spark):
    large_baskets_df = materialize(
        spark.range(180_000).selectExpr("id % 3 AS basket", "id DIV 3 AS item")
    )
    result_df = materialize(
        cooccurrence.find_top_cooccurring_items(large_baskets_df, 2)
    )
    assert result_df.count() == 120_000
    assert collect_rows(
        result_df.where("item IN (1, 59999)"), "item", "partner", "shared"
    ) == [
        (1, 0, 3),
        (1, 2, 3),
        (59_999, 0, 3),
        (59_999, 1, 3),
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(0)
    baskets = [rng.sample(range(-2, 12), rng.randint(1, 9)) for _ in range(120)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    expected = [(",".join(map(str, s)), len(s), n) for s, n in counts.items() if n >= 7]
    assert max(size for _, size, _ in expected) >= 4
    assert collect_rows(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), 7)
    ) == sorted(expected)


def test_frequent_itemsets_count_basket_containing_all_frequent_items(spark):
    baskets = [range(1_000), [4, 5], *([item] for item in range(1_000))]
    assert collect_rows(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), 2)
    ) == [("4,5", 2, 2)]
