"""Tests for reading and writing CSV. All data, including corrupt records, is synthetic."""

import csv
import gzip
from datetime import date
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwright.shop import LISTING_RECORDS
from shopwright.sources import csv_files
from shopwright.sources.csv_export import save_csv
from shopwright.sources.csv_files import (
    RECORD_LIMIT_SETTING,
    list_csv_files,
    read_csv_records,
)
from shopwright.sources.csv_records import (
    select_malformed,
    parse_records,
    select_well_formed,
)
from shopwright.sources.scratch import materialize, scratch_path
from tests.building import make_csv_records, make_df
from tests.comparing import collect_rows, collect_values

DAY = date(2025, 4, 1)
EDGE_CASE_CHARS = 'ab ,"\\\n\r\t#\0é😀\ufeff\u2028'


def random_text(rng):
    return "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 8)))


def quote_field(text):
    return '"' + text.replace('"', '""') + '"'


def parse(spark, *files, **options):
    records = [tuple(record.values()) for file in files for record in file]
    return parse_records(
        make_df(spark, records, LISTING_RECORDS.ddl), ["a", "b"], **options
    )


def test_parses_fields_according_to_csv_dialect(spark):
    expected = {
        'x,"1,""2""\n3"': ("x", '1,"2"\n3'),
        ' x , "y"': (" x ", ' "y"'),
        '5" nail,a""b': ('5" nail', 'a""b'),
        '"back\\",\\': ("back\\", "\\"),
        'NA,"None"': (None, None),
        '"",': (None, None),
        'na,""""': ("na", '"'),
    }
    parsed_df = parse(spark, make_csv_records("f", DAY, *expected, header="a,b"))
    actual = collect_rows(select_well_formed(parsed_df, keep=["record_no"]))
    assert [row[1:] for row in actual] == list(expected.values())


def test_malformed_records_keep_raw_text_and_error_reason(spark):
    expected = {"": "field_count", "1,2,": "field_count"}
    expected |= dict.fromkeys(['1,"2', '"1"x,2', '1,2,"3" '], "broken_quoting")
    parsed_df = parse(spark, make_csv_records("f", DAY, *expected, header="a,b"))
    assert (
        dict(collect_rows(select_malformed(parsed_df), "record_text", "record_fault"))
        == expected
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    first = make_csv_records("f1", DAY, "1,2", "1,2,3", header="a,b")
    second = make_csv_records("f2", DAY, "4,5,6", header='b,"size (cm.)",a')
    valid_df = select_well_formed(parse(spark, first, second, further_columns=True))
    assert valid_df.columns == ["a", "b", "size (cm.)"]
    assert collect_rows(valid_df) == [("1", "2", None), ("6", "4", "5")]


@pytest.mark.parametrize("further", [False, True])
def test_missing_or_invalid_header_requires_exact_field_count(spark, further):
    headers = [
        "a",
        "a,a",
        "a,b,A",
        "a,b,record_no",
        "x,y,z",
        *(f"other{n}" for n in range(1_100)),
    ]
    files = [
        make_csv_records(f"f{n}", DAY, "1", "1,2", "1,2,3", header=h)
        for n, h in enumerate(headers)
    ]
    files += [
        make_csv_records("headerless", DAY, "1,2")[1:],
        make_csv_records("turned", DAY, "2,1", header="B,a"),
    ]
    parsed_df = parse(spark, *files, further_columns=further)
    assert collect_rows(select_well_formed(parsed_df)) == [("1", "2")] * len(files)
    assert select_malformed(parsed_df).count() == 2 * len(headers)


def test_records_with_extra_columns_are_malformed_by_default(spark):
    parsed_df = parse(spark, make_csv_records("f", DAY, "1,2,3", header="a,b,c"))
    assert collect_rows(select_malformed(parsed_df), "record_text", "record_fault") == [
        ("1,2,3", "field_count")
    ]


@pytest.fixture(params=[61, 1_000_000])
def any_blocks(request, configure, monkeypatch):
    """Parametrize the input split size in bytes for CSV files, but not for derived tables."""
    split_lines = csv_files._split_lines

    def split_lines_with_partition_size(spark, paths):
        configure({"spark.sql.files.maxPartitionBytes": request.param})
        lines_df = materialize(split_lines(spark, paths))
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        return lines_df

    monkeypatch.setattr(csv_files, "_split_lines", split_lines_with_partition_size)


def test_record_boundaries_are_independent_of_split_size(spark, tmp_path, any_blocks):
    rng = Random(1)
    records = [
        ",".join(
            rng.choice([quote_field(random_text(rng)), '5" nail', ""]) for _ in range(3)
        )
        for _ in range(150)
    ]
    records.insert(70, quote_field("a long review\n" * 30 + '"\n"\n'))
    (tmp_path / "listings.csv").write_text("\n".join(records), newline="")
    records_df = read_csv_records(spark, [str(tmp_path)])
    start_lines = accumulate((record.count("\n") + 1 for record in records), initial=0)
    assert collect_rows(records_df, "record_no", "record_text") == list(
        zip(start_lines, records)
    )


def test_unclosed_quote_corrupts_only_one_record(
    spark, configure, tmp_path, any_blocks
):
    configure({RECORD_LIMIT_SETTING: 500})
    lines, expected = ["a,b"], []
    for gap, record_with_quote, values in [
        (20, '3,"quoted"', ("3", "quoted")),
        (20, '4,"two\nlines"', ("4", "two\nlines")),
        (0, '5,7" nail', ("5", '7" nail')),
        (20, '6,nail 7"', ("6", 'nail 7"')),
        (200, '7",nail', ('7"', "nail")),
        (20, '8,""', ("8", None)),
    ]:
        lines += ['"stray,1', *["2,x"] * gap, record_with_quote]
        expected += [*[("2", "x")] * gap, values]
    (tmp_path / "f.csv").write_text("\n".join(lines))
    parsed_df = parse_records(read_csv_records(spark, [str(tmp_path)]), ["a", "b"])
    assert [
        row[1:]
        for row in collect_rows(select_well_formed(parsed_df, keep=["record_no"]))
    ] == expected
    assert (
        collect_values(select_malformed(parsed_df), "record_text") == ['"stray,1'] * 6
    )


def test_random_quoting_matches_sequential_reader(spark, tmp_path, any_blocks):
    def count_fields(text):
        try:
            rows = list(
                csv.reader((text + "\n").splitlines(keepends=True), strict=True)
            )
        except csv.Error:
            return None
        return max(len(rows[0]), 1) if len(rows) == 1 else None

    rng = Random(3)
    lines = [
        "a,b",
        *("".join(rng.choices('x,"', k=rng.randint(0, 5))) for _ in range(400)),
    ]
    expected, start = [], 0
    while start < len(lines):
        ends = (
            end
            for end in range(start, len(lines))
            if count_fields("\n".join(lines[start : end + 1]))
        )
        end = next(ends, start)
        if (
            count_fields(lines[end])
            == 2
            != count_fields("\n".join(lines[start : end + 1]))
        ):
            end = start
        expected.append((start, "\n".join(lines[start : end + 1])))
        start = end + 1
    (tmp_path / "f.csv").write_text("\n".join(lines) + "\n")
    assert (
        collect_rows(
            read_csv_records(spark, [str(tmp_path)]), "record_no", "record_text"
        )
        == expected
    )


def test_extensions_are_case_insensitive_and_skipped_files_are_logged(
    spark, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text("a")
    (tmp_path / "B.CSV").write_text("b")
    (tmp_path / "c.Csv.GZ").write_bytes(gzip.compress(b"c"))
    (tmp_path / "d.tsv").write_text("d")
    assert list_csv_files(spark, str(tmp_path)).count() == 3
    assert "d.tsv" in caplog.text
    assert collect_values(read_csv_records(spark, [str(tmp_path)]), "record_text") == [
        "a",
        "b",
        "c",
    ]


def test_reads_gzip_with_special_path_characters_and_crlf(spark, tmp_path):
    path = tmp_path / "day=2025-04-01" / "a+b [100%].csv.gz"
    path.parent.mkdir()
    path.write_bytes(gzip.compress('\ufeffa,b\r\n1,"x\r\ny"\r\n'.encode()))
    (tmp_path / "notes.txt").write_text("not a delivery")

    [(name, day)] = collect_rows(list_csv_files(spark, str(tmp_path)))
    assert day == DAY
    assert collect_rows(read_csv_records(spark, [name]), *LISTING_RECORDS.columns) == [
        (name, DAY, 0, "a,b"),
        (name, DAY, 1, '1,"x\r\ny"'),
    ]


def test_export_round_trips_through_spark_and_stdlib_csv(spark, target):
    rng = Random(2)
    rows = sorted((random_text(rng), random_text(rng)) for _ in range(3_000))
    saved_df = save_csv(make_df(spark, rows, "a string, b string"), target, "out")
    assert collect_rows(saved_df) == rows

    stdlib_rows = []
    for path in Path(target).glob("out/*.csv"):
        with path.open(newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["a", "b"]
        stdlib_rows += map(tuple, records)
    assert sorted(stdlib_rows) == rows


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(min_size=1), st.none() | st.floats(allow_nan=False)
        ),
        min_size=20,
    )
)
def test_export_round_trips_arbitrary_strings_and_doubles(spark, rows):
    input_df = make_df(spark, rows, "text string, number double")
    assert collect_rows(
        save_csv(input_df, scratch_path(spark, "test"), "out")
    ) == collect_rows(input_df)
