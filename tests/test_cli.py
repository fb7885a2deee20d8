"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from shopwright import cli
from tests.building import make_order
from tests.comparing import collect_values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: shopwright {name}" in capsys.readouterr().out


def test_timestamp_arguments_default_to_utc():
    args = ["refresh-daily-revenue", "in", "out", "--received-from", "2025-04-02"]
    options = cli.build_parser().parse_args(args)
    assert (options.target, options.received_from) == (
        "out",
        datetime(2025, 4, 2, tzinfo=UTC),
    )


def test_result_is_printed_and_saved(spark, run, shop_with, target, capsys):
    source = shop_with(shop_orders=[make_order(41), make_order(42)])
    sql = "SELECT * FROM shop_orders WHERE order_id = :key"
    query_args = ["--text", sql, "--parameters", '{"key": 42}']
    assert run("run-sql", source, *query_args, "--save", target) == 0
    assert "42|" in capsys.readouterr().out
    assert collect_values(spark.read.parquet(target), "order_id") == [42]


@pytest.mark.parametrize(
    ("job", "message"),
    [("order-count", "does not exist"), ("clean-listing-files", "no CSV files")],
)
def test_missing_input_fails_instead_of_reading_as_empty(
    run, tmp_path, caplog, job, message
):
    assert run(job, str(tmp_path)) == 1
    assert message in caplog.text


def test_job_failure_is_logged_and_sets_exit_code(run, awkward_shop, caplog):
    assert run("parsed-prices", awkward_shop, "--strict") == 1
    assert "Some prices are no number" in caplog.text
