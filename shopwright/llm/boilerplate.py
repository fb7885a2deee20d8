"""Remove boilerplate lines repeated across a site's pages, using only Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    struct,
    try_parse_url,
    xxhash64,
)

from shopwright.llm.support.identity import deduplicate_by_id
from shopwright.operators.joins import lookup_join
from shopwright.operators.sizing import broadcast_if_small
from shopwright.sources.scratch import materialize

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def extract_host(url: str | Column) -> Column:
    """Return a URL's lowercased host without the "www." prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    pages: DataFrame,
    host: str | Column,
    ratio: float = 0.02,
    min_pages: int = 3,
    with_counts: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than `ratio` of a host's pages (`doc_id`, `text`).

    A line is counted once per page and removed wherever it occurs on that host. Lines are matched
    exactly, by 64-bit hash within a host; blank lines are always kept. Pages with a null host form
    one site. Pages with null or empty text count towards their site's total and are left unchanged.

    Args:
        host: the column or expression identifying a page's site, such as `extract_host("url")`.
        min_pages: lines on fewer pages are kept, so that small sites do not lose all their text.
        with_counts: whether to add `n_lines` (the original line count) and `n_dropped`.

    Returns all pages and columns with the cleaned `text`, which may be empty. Pages are deduplicated
    by id: null ids are dropped, and duplicate ids resolve to the row whose text sorts highest.
    """
    host = col(host) if isinstance(host, str) else host
    pages = deduplicate_by_id(pages, "doc_id", "text", host)
    site_hash = xxhash64(host).alias("site")
    split_lines = split("text", "\n")
    lines = materialize(
        pages.select(
            "doc_id", site_hash, posexplode(split_lines).alias("place", "line")
        )
        .where(col("line").rlike(_WORD_CHARACTER))
        .withColumn("line", xxhash64("site", "line"))
    )
    site_totals = materialize(
        pages.groupBy(site_hash).agg(count("*").alias("site_pages"))
    )
    line_counts = lines.groupBy("site", "line").agg(
        count_distinct("doc_id").alias("line_pages")
    )
    frequent_lines = materialize(line_counts.where(col("line_pages") >= min_pages))
    boilerplate = lookup_join(
        frequent_lines, site_totals, "site", spread_by="line"
    ).where(col("line_pages") / col("site_pages") > ratio)
    boilerplate = materialize(boilerplate.selectExpr("line", "site AS its_site"))

    matches = lookup_join(
        lines, boilerplate, "line", "inner", spread_by="doc_id"
    ).where("site = its_site")
    dropped = materialize(
        matches.groupBy("doc_id").agg(collect_list("place").alias("dropped"))
    )
    dropped = broadcast_if_small(
        dropped, dropped.agg(F.expr("sum(size(dropped) + 1)")).first()[0]
    )

    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    joined = pages.select("doc_id", struct("*").alias("page")).join(
        dropped, "doc_id", "left"
    )
    joined = joined.withColumn("lines", split("page.text", "\n"))
    remaining_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    columns = {name: col("page")[name] for name in pages.columns}
    columns["text"] = F.expr(
        f"if(dropped IS NULL, page.text, array_join({remaining_expr}, '\\n'))"
    )
    if with_counts:
        columns["n_lines"] = F.expr("bigint(coalesce(array_size(lines), 0))")
        columns["n_dropped"] = F.expr("bigint(coalesce(array_size(dropped), 0))")
    return joined.select(*(expr.alias(name) for name, expr in columns.items()))
