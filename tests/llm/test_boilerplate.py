"""Tests for per-host boilerplate removal, using synthetic pages and the equivalent SQL."""

import re

from shopwright.llm.boilerplate import drop_boilerplate_lines, extract_host
from shopwright.llm.equivalent_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from shopwright.llm.queries import documents_without_boilerplate
from tests.building import make_df
from tests.comparing import assert_matches_sql, get_physical_plan, collect_rows

PAGES_SCHEMA = "doc_id long, url string, text string"


def test_sample_corpus_matches_sql_without_python_udfs(spark, medium_shop):
    cleaned_df = documents_without_boilerplate(spark, medium_shop)
    assert_matches_sql(cleaned_df, DOCUMENTS_WITHOUT_BOILERPLATE, medium_shop)
    assert not cleaned_df.where("n_dropped > 0").isEmpty()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned_df))


def test_drops_only_lines_above_per_host_ratio(spark, as_if_large):
    big_host_url = "https://www.Big.example/page"
    cases = [
        *(
            (big_host_url, f"menu\n\npage {n}\nmenu\n", f"\npage {n}\n")
            for n in range(50)
        ),
        ("http://big.example:80", "menu", ""),
        *(("https://big.example/", "often\nMenu", "often\nMenu") for _ in range(25)),
        *(("https://big.example/", text, text) for text in [None, ""] * 12),
        *(
            ("https://small.example/", "menu\nmenu\nmenu", "menu\nmenu\nmenu")
            for _ in range(2)
        ),
        *((url, f"often\n{url}", f"{url}") for url in (None, "no url", "")),
    ]
    pages_df = make_df(
        spark, [(n, url, text) for n, (url, text, _) in enumerate(cases)], PAGES_SCHEMA
    )
    cleaned_df = drop_boilerplate_lines(pages_df, extract_host("url"), ratio=0.25)
    assert collect_rows(cleaned_df) == [
        (n, url, expected) for n, (url, _, expected) in enumerate(cases)
    ]


def test_handles_long_pages_duplicate_rows_and_column_name_collisions(spark):
    shared_text = "\n".join(map(str, range(30_000)))
    rows = [(n, "a", f"{shared_text}\nown {n}") for n in range(3)]
    rows += [(7, "a", "x")] * 5 + [(None, "a", "x")]
    colliding_columns = [
        "1 AS site",
        "2 AS line",
        "3 AS page",
        "4 AS dropped",
        "5 AS `a.b`",
        "6 AS n_lines",
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).selectExpr("*", *colliding_columns)
    assert collect_rows(drop_boilerplate_lines(pages_df, "url", with_counts=True)) == [
        *((n, "a", f"own {n}", 1, 2, 3, 4, 5, 30_001, 30_000) for n in range(3)),
        (7, "a", "x", 1, 2, 3, 4, 5, 1, 0),
    ]


def test_empty_input_returns_no_pages(spark):
    assert drop_boilerplate_lines(make_df(spark, [], PAGES_SCHEMA), "url").isEmpty()
