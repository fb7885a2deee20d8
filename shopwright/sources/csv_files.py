"""Split a directory of CSV files into records, reading each large file in parallel.

Quoted fields may contain newlines, so Spark's multiline CSV reader uses one task per file.
This module instead reads file blocks as plain text and splits each line as if it were a record.
The result is materialized once, without a shuffle. Per-line flags then identify the lines of
multiline records, and only those are concatenated and split again.

Whether a line ends inside quotes depends only on its text and whether it starts inside quotes.
Each block is evaluated for both start states, and a window over the file's blocks selects the
actual one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
)

from shopwright.functions.dates import utc_date
from shopwright.operators.joins import union_all
from shopwright.operators.running import max_before, with_running_aggregates
from shopwright.operators.sizing import broadcast_if_small
from shopwright.sources.csv_records import (
    FIELD_PATTERN,
    ORIGIN_COLUMNS,
    QUOTED_TEXT_PATTERN,
    split_raw_fields,
    with_fields,
)
from shopwright.sources.files import escape_glob
from shopwright.sources.scratch import materialize

# A quote left open for more than this many bytes is treated as a stray quote.
RECORD_LIMIT_SETTING = "spark.shopwright.maxRecordBytes"
DEFAULT_RECORD_LIMIT = 16 * 1024 * 1024

_CSV_GLOB = "*.[cC][sS][vV]{,.[gG][zZ],.[bB][zZ]2}"
_CSV_PATTERN = r"(?i)\.csv(\.gz|\.bz2)?\z"
_ISO_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"
_MAX_WARNING_EXAMPLES = 5

# Well-formed lines that leave a quoted field open, and those that do not.
_OPEN_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
_COMPLETE_RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\z"

log = logging.getLogger(__name__)


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and `file_date` of each CSV file in a directory, without opening it.

    Matches .csv, .csv.gz and .csv.bz2, case-insensitively. Other files are skipped with a warning.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(escape_glob(folder)).select(*_file_metadata_columns())
    is_csv = col("file_name").rlike(_CSV_PATTERN)
    if examples := [
        row.file_name for row in files.where(~is_csv).take(_MAX_WARNING_EXAMPLES)
    ]:
        count = files.where(~is_csv).count()
        log.warning(
            "Skipping %d files not named like CSV, such as %s",
            count,
            ", ".join(examples),
        )
    return files.where(is_csv)


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files or directories into origin columns, `record_text`, `fields` and `broken`.

    `record_no` is the zero-based number of the record's first line. `file_date` is the last
    YYYY-MM-DD in the path, falling back to the file's modification date.

    A stray opening quote invalidates only its own line. A quote is stray if it is not properly
    closed, if it closes beyond the record size limit, or if closing it would merge a line that
    already has the correct field count into a record with the wrong field count.
    """
    lines = materialize(_split_lines(spark, paths))
    line_states = _propagate_quote_state(
        lines.drop("fields", "text"), Window.partitionBy("block"), "line"
    )
    blocks = materialize(_compute_block_start_states(line_states))
    fragments = materialize(_find_multiline_record_lines(line_states, blocks))

    numbered_lines = (
        lines.join(broadcast_if_small(blocks.select("block", "shift")), "block")
        .withColumn("record_no", col("line") + col("shift"))
        .withColumn("record_text", coalesce("text", array_join("fields", ",")))
    )
    # Fragments of multiline records usually have fewer fields than the header; other lines rarely
    # do. Joining the two groups separately keeps one side small, so most text is never shuffled.
    min_header_width = blocks.agg(F.min("header_width")).first()[0] or 0
    is_full_width = ~col("broken") & (col("width") >= min_header_width)

    def join_fragments(how: str) -> DataFrame:
        return union_all(
            numbered_lines.where(predicate).join(
                fragments.where(predicate).select("line", "head"), "line", how
            )
            for predicate in (is_full_width, ~is_full_width)
        )

    columns = [*ORIGIN_COLUMNS, "record_text", "fields", "broken"]
    multiline_records = materialize(
        with_fields(_concat_record_lines(join_fragments("inner")))
    )
    return join_fragments("left_anti").select(columns).unionByName(multiline_records)


def _file_metadata_columns() -> list[Column]:
    # The path is URL-encoded, except that plus signs are literal.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    path_date = regexp_extract(path, _ISO_DATE_PATTERN, 1).try_cast("date")
    modified_date = utc_date(col("_metadata.file_modification_time"))
    return [
        path.alias("file_name"),
        coalesce(path_date, modified_date).alias("file_date"),
    ]


def _split_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Split each line as a standalone record and compute its quote state transitions."""
    reader = spark.read.options(pathGlobFilter=_CSV_GLOB, recursiveFileLookup=True)
    lines = reader.text([*map(escape_glob, paths)], lineSep="\n").select(
        *_file_metadata_columns(),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line"),
        col("value").endswith("\r").alias("had_return"),
        expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS record_text"
        ),
    )
    text = col("record_text")
    continuation = concat(lit('"'), text)
    opens_quote = col("broken") & text.rlike(_OPEN_QUOTE_PATTERN)
    effect = (
        when(~text.contains('"') | continuation.rlike(_OPEN_QUOTE_PATTERN), "continues")
        .when(continuation.rlike(_COMPLETE_RECORD_PATTERN), "closes")
        .otherwise("breaks")
    )
    # A line that is not a valid continuation of the open field starts a new record.
    stays_open = expr("if(effect = 'breaks', open_if_outside, effect != 'closes')")
    inner_width = when(
        col("effect") != "breaks", array_size(split_raw_fields(continuation))
    )
    return (
        with_fields(lines)
        .withColumns({"open_if_outside": opens_quote, "effect": effect})
        .withColumns(
            {
                "open_if_inside": stays_open,
                "width": array_size("fields"),
                "inner_width": when(text.contains('"'), inner_width),
                "bytes": octet_length(text) + 1,
                "text": when(col("broken"), text),
            }
        )
        .drop("record_text")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and line number offset (`shift`)."""
    blocks = lines.groupBy("block", "file_name", "offset").agg(
        max_by("open_if_outside", "line").alias("open_if_outside"),
        max_by("open_if_inside", "line").alias("open_if_inside"),
        min_by("width", "line").alias("first_width"),
        F.min("line").alias("first_line"),
        F.count("*").alias("lines"),
    )
    file_window = Window.partitionBy("file_name").orderBy("offset")
    return _propagate_quote_state(
        blocks, Window.partitionBy("file_name"), "offset"
    ).select(
        "block",
        lag("open_if_outside", default=False).over(file_window).alias("starts_inside"),
        (F.sum("lines").over(file_window) - col("lines") - col("first_line")).alias(
            "shift"
        ),
        first("first_width").over(file_window).alias("header_width"),
    )


def _find_multiline_record_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the lines of multiline records, with each record's first line number as `head`."""
    block_window = Window.partitionBy("block").orderBy("line")
    starts_in_quotes = coalesce(lag("ends_open").over(block_window), "starts_inside")
    candidates = materialize(
        lines.join(blocks, "block")
        .withColumn(
            "ends_open", expr("if(starts_inside, open_if_inside, open_if_outside)")
        )
        .withColumn("resumes", starts_in_quotes & (col("effect") != "breaks"))
        .where("resumes OR ends_open")
        .withColumn("number", col("line") + col("shift"))
    )
    start_line = when(~col("resumes"), col("number"))
    fragments = with_running_aggregates(
        candidates, "file_name", ["number"], {"head": max_before(start_line)}
    )
    fragments = materialize(fragments.withColumn("head", coalesce(start_line, "head")))

    max_bytes = int(
        lines.sparkSession.conf.get(RECORD_LIMIT_SETTING, str(DEFAULT_RECORD_LIMIT))
    )
    closes_quote = "resumes AND effect = 'closes'"
    records = fragments.groupBy("file_name", "head").agg(
        expr(f"bool_or({closes_quote}) AND sum(bytes) <= {max_bytes} AS closed"),
        expr("sum(if(resumes, inner_width, width)) = max(header_width) AS fits"),
        expr(
            f"bool_or({closes_quote} AND NOT broken AND width = header_width) AS takes_a_record"
        ),
    )
    accepted_records = records.where("closed AND (fits OR NOT takes_a_record)")
    accepted_fragments = fragments.join(
        accepted_records, ["file_name", "head"], "left_semi"
    )
    return accepted_fragments.select("line", "head", "broken", "width")


def _concat_record_lines(fragments: DataFrame) -> DataFrame:
    raw_line = expr(r"if(had_return, concat(record_text, '\r'), record_text) AS text")
    sorted_lines = sort_array(collect_list(struct("record_no", raw_line)))
    text = regexp_replace(array_join(sorted_lines["text"], "\n"), r"\r\z", "")
    records = fragments.groupBy("file_name", "file_date", "head").agg(
        text.alias("record_text")
    )
    return records.withColumnRenamed("head", "record_no")


def _propagate_quote_state(
    segments: DataFrame, window: WindowSpec, order_by: str
) -> DataFrame:
    """Propagate quote state so that `open_if_*` refer to the first segment's start state.

    Each text segment preserves the state, toggles it, or resets it to a fixed value. The state
    after a segment is therefore the last reset value, inverted once for each subsequent toggle.
    """
    if_outside = col("open_if_outside")
    if_inside = col("open_if_inside")
    running_window = window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reset_state = when(if_outside == if_inside, if_outside.cast("int") - col("flips"))

    def ends_in_quotes(initial_state: int) -> Column:
        return (coalesce("forced", lit(initial_state)) + col("flips")) % 2 == 1

    return (
        segments.withColumn(
            "flips", count_if(if_outside & ~if_inside).over(running_window)
        )
        .withColumn("forced", last(reset_state, ignorenulls=True).over(running_window))
        .withColumns(
            {"open_if_outside": ends_in_quotes(0), "open_if_inside": ends_in_quotes(1)}
        )
        .drop("flips", "forced")
    )
