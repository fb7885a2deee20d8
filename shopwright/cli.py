"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shopwright.errors import ShopwrightError
from shopwright.plans.analytics import baskets, customers, orders, prices, products
from shopwright.plans.changes import (
    batches,
    inserts,
    loading,
    placement,
    revenue,
    stock,
    upkeep,
)
from shopwright.plans.listings import deliveries, incremental, reports, views
from shopwright.plans.models import (
    cancellations,
    demand,
    ratings,
    recommendations,
    segments,
)
from shopwright.plans.quality import checks, summary
from shopwright.plans.sales import adhoc, questions, report
from shopwright.session import start_session
from shopwright.streaming import cleaning, ordering, status_totals, stock_levels, totals

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(deliveries, incremental, views, reports),
    *(questions, report, adhoc),
    *(checks, summary),
    *(loading, inserts, stock, placement, batches, revenue, upkeep),
    *(orders, products, prices, customers, baskets),
    *(cancellations, ratings, segments, recommendations, demand),
    *(cleaning, status_totals, totals, stock_levels, ordering),
)

log = logging.getLogger("shopwright")


def find_jobs() -> dict[str, Job]:
    """Map command names to public functions whose first parameters are `spark` and `source`."""
    return {
        name.replace("_", "-"): job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopwright", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="a new folder for the whole result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show its result. Return 1 on a `ShopwrightError` or `AnalysisException`."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    show_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)

    spark = start_session()
    try:
        result = job(spark, **options)
    except ShopwrightError as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        log.error("%s", error.getMessage())
        return 1
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if show_rows:
        result.show(show_rows)
    return 0


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    converters = {date: date.fromisoformat, datetime: _utc_instant, dict: json.loads}
    hints = get_type_hints(job)
    parser.add_argument("source", help="the folder to read from")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        hint = hints[parameter.name]
        arg_type = (get_args(hint) or [hint])[0]
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.name == "target":
            parser.add_argument(
                "target", nargs="?", help="where to write; omit for a trial run"
            )
        elif parameter.name == "feeds":
            parser.add_argument(
                flag, help="the folder of the sent rows, if not the source"
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=converters.get(arg_type, arg_type), required=True
            )
        else:
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            parser.add_argument(
                flag,
                type=converters.get(arg_type, arg_type),
                default=parameter.default,
                help=help_text,
            )


def _utc_instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
