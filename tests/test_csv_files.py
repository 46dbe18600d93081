"""Tests for reading CSV files. All cells are synthetic, and the malformed ones are intentional."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanrisk.functions.csv_cells import (
    MISSING_TOKENS,
    parse_decimal,
    parse_integer,
    split_cells,
    unquote,
)
from loanrisk.plans.csv_ingest import (
    validate_csv_folder,
    csv_inferred_persons,
    describe_csv_folder,
    load_csv_folder,
)
from loanrisk.schema import DEPOSITS, PERSONS, RELATIONS
from loanrisk.sources.csv_exports import load_exports, read_inferred
from loanrisk.sources.csv_files import open_csv_files
from loanrisk.sources.line_archive import restore_files
from loanrisk.sources.stored import read_stored
from tests.helpers import run_sql, collect_sorted_tuples

HEADER = "person_key,accounting_balance,available_balance"


def write(root, relative_path, *lines, end="\n"):
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(end.join(lines).encode())


def load_deposit_rows(spark, root):
    accepted_df = load_exports(spark, str(root), [DEPOSITS]).accepted(DEPOSITS)
    return [
        tuple(row)
        for row in accepted_df.sort("row_ord").drop("file_name", "row_ord").collect()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('a ,"\\é', max_size=6), min_size=2), min_size=30),
    st.booleans(),
)
def test_cells_round_trip_through_csv_writer(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    lines_df = spark.createDataFrame(
        enumerate(buffer.getvalue().splitlines()), "n int, line string"
    )
    cells_df = lines_df.sort("n").select(
        F.transform(split_cells(F.col("line")), unquote)
    )
    assert [row[0] for row in cells_df.collect()] == records


def test_long_quoted_cell_is_not_truncated(spark):
    memo = 'a "b", c' * 100_000
    line_df = spark.createDataFrame(
        [('1,"' + memo.replace('"', '""') + '",2',)], "line string"
    )
    (cells,) = line_df.select(F.transform(split_cells(F.col("line")), unquote)).first()
    assert cells == ["1", memo, "2"]


def test_parses_only_plain_finite_numbers(spark):
    invalid_numbers = ["1e999", "Infinity", "1d", "0x1p3", "1 2", "1\t", "١", ".", "e5"]
    expected = {
        " +12 ": (12.0, 12),
        "-.5e1": (-5.0, None),
        "5.": (5.0, None),
        "9223372036854775807": (2.0**63, 2**63 - 1),
        "9223372036854775808": (2.0**63, None),
        **dict.fromkeys(invalid_numbers, (None, None)),
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_df = texts_df.select(
        "text", parse_decimal(F.col("text")), parse_integer(F.col("text"))
    )
    assert {
        text: (decimal, integer) for text, decimal, integer in parsed_df.collect()
    } == expected


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write(tmp_path, "b/deposit_account_typed.csv", "", "  ", HEADER, "p,1,2", "", "q,3")
    header = '\ufeffavailable_balance,x,"person_key",accounting_balance'
    write(
        tmp_path,
        "a 1+%/deposit_account_typed.csv",
        header,
        '5,"y,z", r ,"4"',
        end="\r\n",
    )
    assert load_deposit_rows(spark, tmp_path) == [
        ("a 1+%", 1, " r ", 4.0, 5.0),
        ("b", 1, "p", 1.0, 2.0),
        ("b", 2, "q", 3.0, None),
    ]


def test_quoted_and_unquoted_missing_tokens_parse_as_null(spark, tmp_path):
    write(
        tmp_path,
        DEPOSITS.file_name,
        HEADER,
        *(f'{t},{t},"{t}"' for t in MISSING_TOKENS),
    )
    assert [row[2:] for row in load_deposit_rows(spark, tmp_path)] == [
        (None,) * 3
    ] * len(MISSING_TOKENS)


def test_rejected_record_reports_first_applicable_reason(spark, tmp_path):
    write(
        tmp_path,
        "a/deposit_account_typed.csv",
        "person_key,Accounting_balance",
        "p,x,1,1",
    )
    write(
        tmp_path,
        "b/deposit_account_typed.csv",
        HEADER,
        "p,x,1,",
        'p,"12,50",1',
        "p",
        "p,na,1",
    )
    write(tmp_path, "b/other.csv", "a", "1,2")
    assert collect_sorted_tuples(
        validate_csv_folder(spark, str(tmp_path)).drop("file_name")
    ) == [
        ("a", 1, "missing_column", "p,x,1,1"),
        ("b", 1, "too_many_cells", "p,x,1,"),
        ("b", 2, "bad_number", 'p,"12,50",1'),
        ("b", 4, "bad_number", "p,na,1"),
    ]


def test_multiline_cell_does_not_create_spurious_records(spark, tmp_path):
    lines = (
        "person_key,remark,marital_status,gender",
        'P1,"line one',
        'line two",married,F',
        "P2",
    )
    write(tmp_path, PERSONS.file_name, *lines)
    single_line, multiline = (
        load_exports(spark, str(tmp_path), [PERSONS], m) for m in (False, True)
    )
    assert collect_sorted_tuples(
        single_line.accepted(PERSONS).select("person_key")
    ) == [("P2",)]
    assert (
        collect_sorted_tuples(single_line.rejected().select("reason"))
        == [("unbalanced_quotes",)] * 2
    )
    assert collect_sorted_tuples(
        multiline.accepted(PERSONS).select("record_no", *PERSONS.needed)
    ) == [
        (1, "P1", "married", "F"),
        (2, "P2", None, None),
    ]


def test_multiline_records_are_parsed_across_file_splits(
    spark, tmp_path, session_settings
):
    rng, buffer = random.Random(1), io.StringIO()
    remarks = [
        "x" + "".join(rng.choices('a,"\n\n\r ', k=rng.randrange(40)))
        for _ in range(2_000)
    ]
    remarks[700] = 'P9,"looks like",a,record\n' * 1_000
    header = ("person_key", "remark", "marital_status", "gender")
    records = [(n, remark, "", "F") for n, remark in enumerate(remarks, 1)]
    csv.writer(buffer).writerows([header, *records])
    write(
        tmp_path,
        f"in/a/{PERSONS.file_name}",
        "",
        buffer.getvalue(),
        " ",
        'P0,"never closed',
        "P0",
    )
    write(
        tmp_path,
        f"in/b/{PERSONS.file_name}",
        "gender,person_key,marital_status",
        'M,"B\n1",',
    )
    session_settings("spark.sql.files.maxPartitionBytes", 5_000)

    loaded_df = load_csv_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), multiline=True
    )
    actual_df = loaded_df.sort("folder", "record_no").select(
        "record_no", "reason", "person_key", "remark"
    )
    assert actual_df.collect() == [
        *((n, None, str(n), remark) for n, remark in enumerate(remarks, 1)),
        (2_001, "unbalanced_quotes", None, None),
        (1, None, "B\n1", None),
    ]
    assert read_stored(spark, str(tmp_path / "out"), "persons").count() == 2_001


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loanrisk.sources.csv_multiline.MAX_RECORD_BYTES", 100)
    write(tmp_path, DEPOSITS.file_name, HEADER, 'p,"1,2', *["q,1,2"] * 50)
    with pytest.raises(ValueError, match="record 1 of .* opens a quote"):
        load_exports(spark, str(tmp_path), [DEPOSITS], multiline=True)


def test_single_cell_can_widen_inferred_column_type(spark, tmp_path):
    write(tmp_path, "a/t.csv", "whole,gap,point,word", "1,1,1,1", "x,x,x,x,x")
    write(tmp_path, "b/t.csv", "word,point,whole,gap", 'one,1.5," -2"')
    write(tmp_path, "b/unused.csv", "nothing")
    assert collect_sorted_tuples(describe_csv_folder(spark, str(tmp_path))) == [
        ("t.csv", "gap", 2, 1, "double"),
        ("t.csv", "point", 2, 0, "double"),
        ("t.csv", "whole", 2, 0, "bigint"),
        ("t.csv", "word", 2, 0, "string"),
        ("unused.csv", "nothing", 0, 0, "double"),
    ]


@pytest.mark.parametrize(
    "index_bytes", [0, 2**20], ids=["shuffled index", "broadcast index"]
)
def test_record_numbers_are_independent_of_file_splits(
    spark, tmp_path, session_settings, monkeypatch, index_bytes
):
    lines = [f"{n},{n}" + "\n" * (n % 97 == 0) for n in range(1, 50_001)]
    write(
        tmp_path,
        RELATIONS.file_name,
        *[" " * 50] * 1_000,
        "person_key,account_key",
        *lines,
    )
    session_settings("spark.sql.files.maxPartitionBytes", 20_000)
    session_settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        "loanrisk.sources.csv_files.MAX_BROADCAST_INDEX_BYTES", index_bytes
    )
    records_df = load_exports(spark, str(tmp_path), [RELATIONS]).accepted(RELATIONS)
    assert records_df.filter("record_no = cast(person_key AS long)").count() == 50_000
    assert records_df.count() == 50_000


def test_file_modified_between_passes_raises(spark, tmp_path):
    write(tmp_path, "t.csv", "a", "123")
    with open_csv_files(spark, str(tmp_path)) as csv_files:
        write(tmp_path, "t.csv", "a", "1", "2")
        with pytest.raises(Exception, match="changed while it was being read"):
            csv_files.numbered_lines().collect()


def test_parallel_restore_preserves_line_order(spark, tmp_path, session_settings):
    lines_df = spark.range(5_000).selectExpr(
        "id AS line_id",
        "'é/1' AS folder",
        "'t.csv' AS file_name",
        "string(id) AS line_text",
    )
    session_settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    restore_files(lines_df.repartition(3), str(tmp_path / "files"))
    assert len(list(tmp_path.rglob("part-*"))) > 1
    with open_csv_files(spark, str(tmp_path / "files")) as csv_files:
        position_matches = (
            "folder = 'é/1' AND file_name = 't.csv' AND record_no = bigint(line_text)"
        )
        assert csv_files.numbered_lines().filter(position_matches).count() == 5_000


def test_files_without_a_schema_are_read_with_inferred_types(spark, tmp_path):
    write(tmp_path, "a/t.csv", "n,rate %,a.b,reason", '+1,2," x",NA', "1,2,3,4,5")
    write(tmp_path, "b/t.csv", "rate %,n", ".5, 007 ", "n/a,3")
    df = read_inferred(spark, str(tmp_path), "t.csv")
    expected_dtypes = [
        ("a.b", "string"),
        ("n", "bigint"),
        ("rate %", "double"),
        ("reason", "double"),
    ]
    assert df.dtypes[2:] == expected_dtypes
    assert collect_sorted_tuples(df) == [
        ("a", 1, " x", 1, 2.0, None),
        ("b", 1, None, 7, 0.5, None),
        ("b", 2, None, 3, None, None),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_inferred_persons_match_python_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = csv_inferred_persons(spark, data_dir)
    parsers = {
        name: {"bigint": int, "double": float}.get(dtype, str)
        for name, dtype in df.dtypes
    }
    archived_files = run_sql(
        data_dir,
        """SELECT folder, list(line_text ORDER BY line_id) AS lines FROM csv_lines
           WHERE file_name = 'person_typed.csv' AND trim(line_text) <> '' GROUP BY folder""",
    )
    expected = []
    for file in archived_files.to_pylist():
        header, *records = csv.reader(file["lines"])
        for record_no, cells in enumerate(records, start=1):
            if len(cells) <= len(header):
                parsed = {
                    n: parsers[n](c)
                    for n, c in zip(header, cells)
                    if c not in MISSING_TOKENS
                }
                expected.append(
                    (file["folder"], record_no, *map(parsed.get, df.columns[2:]))
                )
    assert collect_sorted_tuples(df) == sorted(expected, key=repr)


def test_warns_when_export_is_missing_from_all_deliveries(spark, tmp_path):
    write(tmp_path, DEPOSITS.file_name, HEADER)
    with pytest.warns(
        UserWarning, match=f"found no {RELATIONS.file_name}"
    ) as caught_warnings:
        records = load_exports(spark, str(tmp_path), [RELATIONS, DEPOSITS])
    assert not any(
        DEPOSITS.file_name in str(warning.message) for warning in caught_warnings
    )
    assert records.accepted(RELATIONS).isEmpty()


def test_restore_preserves_special_characters_in_names_and_lines(spark, tmp_path):
    names = [
        "",
        " ",
        "..",
        ".a",
        "*?[x]{y}",
        "delivery=0",
        "😀:\\",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    line = "\ufeffa\rb\r"
    rows = [(line_id, name, name, line) for line_id, name in enumerate(names)]
    schema = "line_id long, folder string, file_name string, line_text string"
    restore_files(spark.createDataFrame(rows, schema), str(tmp_path / "files"))
    with open_csv_files(spark, str(tmp_path / "files")) as csv_files:
        actual = (
            csv_files.numbered_lines()
            .select("folder", "file_name", "line_text")
            .collect()
        )
    assert sorted(actual) == sorted(row[1:] for row in rows)
