"""Build a copy of the retail tables with edge-case rows appended. All appended rows are synthetic test data."""

import math
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import HEADER, line, make_message
from tillscope.schemas import INVOICE_LINE

EDGE_CASE_LINES = [
    line(InvoiceNo="odd-1", UnitPrice=math.inf),
    line(InvoiceNo="odd-1", UnitPrice=-math.inf),
    *[line(InvoiceNo="odd-1", UnitPrice=math.nan)] * 2,
    *[line(InvoiceNo="odd-1", UnitPrice=None)] * 2,
    *[line(InvoiceNo="Codd-2")] * 3,
    *[dict.fromkeys(INVOICE_LINE)] * 2,
    line(InvoiceNo="", StockCode="", Description="", CustomerID=" ", Country="\t"),
    line(
        InvoiceNo="odd-3",
        CustomerID="000",
        Country="\N{EM SPACE}großtal\N{NO-BREAK SPACE}",
    ),
    line(InvoiceNo="odd-3", CustomerID="0.0", Country='Lorsk, "North"\nShore'),
    line(
        InvoiceNo="odd-4",
        CustomerID="0" + "9" * 30 + ".0",
        Description="maßkrug ${env:HOME} \\ 'set'",
    ),
    line(
        InvoiceNo="odd-5", CustomerID="NA", Country="null", InvoiceDate="3/10/2024 2:30"
    ),
    line(InvoiceNo="odd-6", CustomerID="night", InvoiceDate="11/2/2024 12:00"),
    line(InvoiceNo="odd-7", CustomerID="night", InvoiceDate="11/3/2024 11:30"),
    line(InvoiceNo="odd-8", CustomerID="edge", InvoiceDate="6/30/2024 23:59"),
    line(InvoiceNo="odd-8", CustomerID="edge", InvoiceDate="7/1/2024 0:0"),
    line(InvoiceNo="odd-9", CustomerID="noon", InvoiceDate="7/1/2024 12:00"),
    line(InvoiceNo="odd-10", CustomerID="future", InvoiceDate="1/1/2025 14:00"),
    line(InvoiceNo="odd-11", CustomerID="bulk", Quantity=10**9),
    line(InvoiceNo="odd-12", InvoiceDate="3/7/2024 24:00"),
    line(InvoiceNo="odd-12", InvoiceDate="3/7/2024 9:05\n"),
]

_SOLD_AT = datetime(2025, 1, 10, 8)
EDGE_CASE_MESSAGES = [
    *(make_message(datetime(2025, 1, 2), 0, **record) for record in EDGE_CASE_LINES),
    *(
        make_message(datetime(2025, 2, 2), 11, **record | {"StockCode": "B"})
        for record in EDGE_CASE_LINES
    ),
    make_message(
        _SOLD_AT + timedelta(hours=48),
        2,
        InvoiceNo="on-time",
        InvoiceDate="1/10/2025 8:00",
    ),
    make_message(
        _SOLD_AT + timedelta(hours=48, microseconds=1),
        2,
        InvoiceNo="late",
        InvoiceDate="1/10/2025 8:00",
    ),
    make_message(
        datetime(2025, 1, 3), 1, InvoiceNo="misdated", InvoiceDate="3/9/2031 2:15"
    ),
]

_RECORD_TEMPLATE = "odd-f,A,{},1,3/7/2024 9:05,1.5,{},Lorsk"
EDGE_CASE_FILES = [
    b"\r\n\n",
    HEADER.encode(),
    (
        "\n\n"
        + HEADER
        + "\r\n"
        + _RECORD_TEMPLATE.format('"a\r\nb, ""c"" \\"', '" "')
        + "\n \n"
    ).encode(),
    (HEADER.lower() + "\n" + _RECORD_TEMPLATE.format("x", 1)).encode(),
    (
        f"Till,{HEADER},Note\n1,{_RECORD_TEMPLATE.format('café', 7)},\n"
        + _RECORD_TEMPLATE.format("x", 1)
    ).encode("latin-1"),
]

EDGE_CASE_CUSTOMERS = [
    {
        "customerid": "",
        "country": "",
        "monetary": 2.675,
        "recency": 0.5,
        "frequency": 0,
    },
    {
        "customerid": ' a,"b"\\ ',
        "country": "two\r\nlines",
        "monetary": -0.001,
        "avg_transaction_value": 0.125,
    },
    {
        "customerid": "#007",
        "country": "NA",
        "monetary": -math.inf,
        "recency": math.nan,
        "frequency": 1,
    },
]


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> str:
    """Copy a directory of Parquet tables, appending the edge-case rows."""
    edge_cases_by_table = {
        "invoice_lines": EDGE_CASE_LINES,
        "invoice_feed": [
            message | {"message_id": -i}
            for i, message in enumerate(EDGE_CASE_MESSAGES, 1)
        ],
        "invoice_files": [
            {
                "file_id": -i,
                "file_name": "same.csv",
                "delivered_at": _SOLD_AT,
                "file_bytes": content,
            }
            for i, content in enumerate(EDGE_CASE_FILES, 1)
        ],
        "customer_metrics": EDGE_CASE_CUSTOMERS,
        "orders": [
            {
                "o_orderkey": -1,
                "o_custkey": -1,
                "o_totalprice": 0.1,
                "o_orderdate": datetime(2001, 8, 2, 12, 0, 0, 1),
            },
            {
                "o_orderkey": -2,
                "o_custkey": -2,
                "o_totalprice": math.nan,
                "o_orderdate": datetime(2000, 1, 1),
            },
            {"o_orderkey": -3},
        ],
        "category_rules": [
            {"rule_no": -1, "keyword": "${env:home} \\ '", "category": "It's ${odd}"}
        ],
    }
    for path in source_dir.glob("*.parquet"):
        if path.stem not in edge_cases_by_table:
            shutil.copyfile(path, target_dir / path.name)
            continue
        source_table = pq.read_table(path)
        extra_rows = [
            {name.lower(): value for name, value in record.items()}
            for record in edge_cases_by_table[path.stem]
        ]
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(extra_rows, source_table.schema)]
            ),
            target_dir / path.name,
        )
    return str(target_dir)
