"""Tests for versioned table storage, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from shopwright.errors import ConcurrentChangeError, ShopwrightError
from shopwright.plans.changes.loading import compact_table
from shopwright.shop import PRODUCTS
from shopwright.sources import keyed
from shopwright.sources.scratch import materialize, scratch_path, scratch_scope
from shopwright.sources.snapshots import open_snapshot, open_target
from shopwright.sources.tables import save_table
from tests.building import make_df, make_product
from tests.comparing import collect_rows, collect_values


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def make_failing_df(spark):
    return spark.range(1).selectExpr("bigint(raise_error('a made-up failure')) AS id")


def test_earlier_versions_remain_readable(spark, target):
    snapshot = open_snapshot(spark, target)
    for i in range(5):
        df = spark.range(i, i + 1)
        snapshot = snapshot.commit(append={"log": df}, overwrite={"last": df})
        assert open_snapshot(spark, target).version == i + 1
    assert collect_values(snapshot.read("log"), "id") == [0, 1, 2, 3, 4]
    assert collect_values(snapshot.read("last"), "id") == [4]
    assert collect_values(
        open_snapshot(spark, target, version=2).read("log"), "id"
    ) == [0, 1]
    assert (
        max(Path(target).glob("versions/*.json")).read_text().count("/data/log/") == 1
    )


def test_target_tracks_source_until_it_modifies_a_shop_table(spark, shop_with, target):
    source = shop_with(shop_products=[make_product(1)])
    products_df = open_snapshot(spark, source).read(PRODUCTS)
    for table_name, expected_count in (("report", 2), (PRODUCTS.name, 1)):
        open_target(spark, source, target).commit(overwrite={table_name: products_df})
        open_snapshot(spark, source).commit(
            append={PRODUCTS.name: products_df, "log": products_df}
        )
        snapshot = open_target(spark, source, target)
        assert (snapshot.read(PRODUCTS).count(), snapshot.read("log").count()) == (
            expected_count,
            1,
        )


def test_failed_commit_leaves_all_tables_unchanged(spark, target):
    snapshot = open_snapshot(spark, target).commit(append={"a": spark.range(1)})
    with pytest.raises(PySparkException):
        snapshot.commit(append={"a": spark.range(5), "b": make_failing_df(spark)})
    latest = open_snapshot(spark, target)
    assert (latest.version, latest.read("a").count(), latest.has("b")) == (1, 1, False)


def test_commit_from_stale_snapshot_is_rejected(spark, target):
    first = open_snapshot(spark, target)
    second = open_snapshot(spark, target)
    first.commit(append={"a": spark.range(1)})
    with pytest.raises(ConcurrentChangeError):
        second.commit(append={"a": spark.range(9)})
    assert open_snapshot(spark, target).read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, target):
    snapshot = open_snapshot(spark, target).commit(append={"a": spark.range(1)})
    with pytest.raises(ShopwrightError, match="Cannot append"):
        snapshot.commit(append={"a": spark.range(1).selectExpr("string(id) AS id")})


def test_target_inherits_source_data_without_copying_or_modifying_it(
    spark, shop_with, target
):
    source = shop_with(shop_products=[make_product(1)])
    snapshot = open_target(spark, source, target)
    snapshot.commit(append={PRODUCTS.name: snapshot.read(PRODUCTS)})
    assert open_target(spark, source, target).read(PRODUCTS).count() == 2
    assert open_snapshot(spark, source).read(PRODUCTS).count() == 1
    assert len(list(Path(target).rglob("*.parquet"))) == 1


def test_compaction_preserves_rows_and_reduces_file_count(spark, target):
    snapshot = open_snapshot(spark, target)
    for _ in range(3):
        snapshot = snapshot.commit(append={"log": spark.range(4)})
    compacted_df = compact_table(spark, target, table="log")
    assert collect_rows(compacted_df) == collect_rows(snapshot.read("log"))
    assert len(compacted_df.inputFiles()) == 1


def test_keyed_table_returns_latest_rows_before_and_after_compaction(
    spark, target, monkeypatch
):
    monkeypatch.setattr(keyed, "CHANGES_BEFORE_REWRITE", 2)
    table = keyed.KeyedTable("totals", ("key",), "key int, value int")
    snapshot = open_snapshot(spark, target)
    expected = {}
    for updates in ({1: 10, 2: 20}, {1: 5}, {3: 30}, {2: 0}):
        assert dict(collect_rows(table.read(snapshot))) == expected
        snapshot = table.upsert(snapshot, make_df(spark, updates.items(), table.ddl))
        expected |= updates
    assert dict(collect_rows(table.read(snapshot))) == expected
    assert len(snapshot.paths("totals")) == 2


def test_save_table_replaces_output_only_on_success_and_archives_previous(
    spark, target
):
    save_table(spark.range(1), target, "out")
    with pytest.raises(PySparkException):
        save_table(make_failing_df(spark), target, "out")
    assert [path.name for path in Path(target).iterdir()] == ["out"]

    assert collect_values(save_table(spark.range(5, 6), target, "out"), "id") == [5]
    [archived_path] = Path(target).glob("_earlier/out-*")
    assert collect_values(spark.read.parquet(str(archived_path)), "id") == [0]


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShopwrightError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
