"""Tests for invoice export parsing and CSV round trips of published tables. All file contents are synthetic."""

import csv
import io
import math
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import HEADER, column, rows
from tests.comparison import assert_same_rows
from tillscope.jobs.ingest import load_exports
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import CUSTOMER_METRICS
from tillscope.sources import csv_records, customer_csv, deliveries, invoice_csv

fields = st.text(alphabet='ab é,"\\\r\n', max_size=5)
records = st.lists(st.lists(fields, min_size=0, max_size=4), max_size=25)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    records=records,
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    final_line_end=st.booleans(),
    block_bytes=st.integers(3, 400),
)
def test_reads_each_record_once_for_any_block_size(
    records, line_end, quoting, final_line_end, block_bytes
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [["x", "y", "z"], *records]
    )
    content = (
        buffer.getvalue()
        if final_line_end
        else buffer.getvalue().removesuffix(line_end)
    ).encode("latin-1")

    parsed_records, malformed_count = [], 0
    assert csv_records.read_header(pa.BufferReader(content)) == ["x", "y", "z"]
    with mock.patch.object(csv_records, "BLOCK_BYTES", block_bytes):
        for batch in csv_records.read_records(pa.BufferReader(content), 3):
            parsed_records += [
                list(record.values()) for record in batch.rows.to_pylist()
            ]
            malformed_count += len(batch.malformed)
    assert parsed_records == [
        [field or None for field in record] for record in records if len(record) == 3
    ]
    assert malformed_count == sum(len(record) not in (0, 3) for record in records)


def test_binary_file_is_reported_as_missing_columns():
    header = csv_records.read_header(pa.BufferReader(b"\0\xff" * 200_000))
    assert invoice_csv.validate_header(header)[0] == "missing_columns"


def test_large_quoted_field_with_embedded_records_is_not_split(spark, tmp_path):
    record = "1,A,an ordinary mug,1,3/7/2024 9:05,1.5,7,Lorsk\n"
    large_field = record * 45_000
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\nbroken\n{record * 160_000}2,B,"{large_field}",1,d,1,7,Lorsk\n{record * 20_000}'
    )
    lines_df = load_exports(spark, str(tmp_path / "a.csv"), str(tmp_path))
    assert dict(lines_df.groupBy("Description").count().collect()) == {
        "an ordinary mug": 180_000,
        large_field: 1,
    }
    assert column(spark.read.parquet(f"{tmp_path}/rejects"), "rejected_text") == [
        "broken"
    ]


@pytest.mark.parametrize("range_bytes", [7, 150])
def test_split_scan_of_single_line_records_matches_unsplit_scan(
    spark, tmp_path, monkeypatch, range_bytes
):
    records = [
        f'{i},A,"mug, {"é" * i}",1,d,1.5,7' + ",Lorsk" * bool(i % 9) for i in range(40)
    ]
    files = {
        "a": "\r\n".join(["", HEADER, *records]),
        "b": "\n\n".join([HEADER, *records, ""]),
        "c": "x\n" * 99,
        "d": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode("latin-1"))
    monkeypatch.setattr(invoice_csv, "RANGE_BYTES", range_bytes)
    split_df = invoice_csv.scan_exports(spark, str(tmp_path), single_line_records=True)
    assert_same_rows(split_df, invoice_csv.scan_exports(spark, str(tmp_path)))


def test_missing_value_tokens():
    expected = "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null"
    assert list(csv_records.MISSING_TOKENS) == expected.split("|")


def test_maps_columns_by_file_header_and_quarantines_invalid_input(spark, tmp_path):
    input_dir = tmp_path / "drop box 100%"
    input_dir.mkdir()
    files = {
        "usual.csv": f'{HEADER}\n1,A,"7"" CAFÉ, X",6 pcs,d,"2,45",007,NA\n\n1,A,too short\n',
        "reordered.csv": "Till,Country,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo\r\n"
        '9," Lorsk",1.0,1e-3,d,-2,7" pan\\,B,2',
        "incomplete.csv": "InvoiceNo,Country\n3,Lorsk\n",
        "blank.csv": "\n",
        "no bytes.csv": "",
        "_hidden": "",
    }
    for name, content in files.items():
        (input_dir / name).write_bytes(content.encode("latin-1"))

    lines_df = load_exports(spark, str(input_dir), str(tmp_path))
    assert rows(lines_df.drop("source_file")) == [
        ("1", "A", '7" CAFÉ, X', None, "d", None, "007", None),
        ("2", "B", '7" pan\\', -2, "d", 0.001, "1.0", " Lorsk"),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "rejects")), "problem", "rejected_text"
    ) == [
        ("empty", ""),
        ("empty", ""),
        ("malformed_record", "1,A,too short"),
        ("missing_columns", "InvoiceNo,Country"),
    ]


def test_numeric_columns_are_parsed_strictly(spark, tmp_path):
    cases = {
        "+5": (5, 5.0),
        "9" * 19: (None, 1e19),
        "6.0": (None, 6.0),
        "1d": (None, None),
        "-inf": (None, -math.inf),
    }
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(f"{text},A,x,{text},d,{text},1,L" for text in cases)])
    )
    lines_df = load_exports(spark, str(tmp_path / "a.csv"))
    assert {
        text: tuple(parsed)
        for text, *parsed in rows(lines_df, "InvoiceNo", "Quantity", "UnitPrice")
    } == cases


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert load_exports(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        load_exports(spark, str(tmp_path / "absent"))


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        "",
        None,
        " ",
        " padded\t",
        '"',
        '""',
        'a"b',
        '"a"',
        "a,b",
        "\\",
        'end\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    texts += ["#comment", "NA", "null", "São Verím \N{SNOWMAN}", "007"]
    df = create_local_dataframe(
        spark,
        [(first, last) for first in texts for last in texts],
        "CustomerID string, last string",
    )
    assert_same_rows(
        customer_csv.read_csv(spark, customer_csv.write_customers(df, str(tmp_path))),
        df,
    )


def test_spreadsheet_customer_csv_maps_columns_by_header(spark, tmp_path):
    (tmp_path / "customers.csv").write_bytes(
        b"monetary,Note,FREQUENCY,customerid\r\ninf,1.50,3.0,007\r\n"
    )
    customers_df = customer_csv.read_csv(
        spark, str(tmp_path / "customers.csv"), CUSTOMER_METRICS
    )
    assert customers_df.first().asDict() == {
        "Monetary": math.inf,
        "Note": "1.50",
        "Frequency": 3,
        "CustomerID": "007",
    }


def test_customer_csv_with_single_line_records_is_split_into_partitions(
    spark, tmp_path, session_settings
):
    (tmp_path / "customers.csv").write_text(
        "\n".join(["CustomerID,Country", *(f'{i},"a, ""b"""' for i in range(999))])
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "2k"})
    unsplit_df, split_df = (
        customer_csv.read_csv(spark, str(tmp_path), single_line_records=flag)
        for flag in (False, True)
    )
    assert (unsplit_df.rdd.getNumPartitions(), split_df.rdd.getNumPartitions()) == (
        1,
        8,
    )
    assert_same_rows(split_df, unsplit_df)


def test_duplicate_deliveries_reference_lowest_file_id(spark):
    files_df = create_local_dataframe(
        spark,
        [(9, b"x"), (4, b"x"), (7, b"x"), (1, b"")],
        "file_id bigint, file_bytes binary",
    )
    assert column(deliveries.validate_deliveries(files_df), "copy_of", "file_id") == [
        None,
        None,
        4,
        4,
    ]
