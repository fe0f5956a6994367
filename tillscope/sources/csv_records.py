"""Parse a Latin-1 CSV export in batches inside an executor task, using the Python and Arrow CSV readers."""

import csv
import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import csv as arrow_csv

ENCODING = "iso-8859-1"

# Field values that are parsed as null, whether quoted or not.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Initial block size for Arrow's parser. It is increased for files that contain a longer record.
BLOCK_BYTES = 1 << 20


class CsvBatch(NamedTuple):
    """Parsed rows as string columns, plus the raw text of records whose field count doesn't match the header."""

    rows: pa.RecordBatch
    malformed: Sequence[str]


def read_header(file: pa.NativeFile) -> list[str]:
    """Return the fields of the first record, or an empty list if the file has only blank lines.

    If the first record is too long to be a header, as in a binary file, return a single placeholder name.
    """
    try:
        return next(
            filter(
                None,
                csv.reader(
                    io.TextIOWrapper(_open_at_offset(file, 0), ENCODING, newline="")
                ),
            ),
            [],
        )
    except csv.Error:
        return ["unreadable header"]


def read_records(file: pa.NativeFile, num_columns: int) -> Iterator[CsvBatch]:
    """Yield batches of all records after the header, of any length. Blank lines are skipped and nothing is trimmed.

    Arrow fails on a record that is longer than a block. The file is then parsed again with a
    larger block size, skipping the records that were already emitted.
    """
    block_bytes = BLOCK_BYTES
    rows_emitted = 1
    malformed_emitted = 0
    while True:
        rows_seen = malformed_seen = 0
        try:
            for rows, malformed in _parse_batches(file, num_columns, block_bytes):
                new_rows = rows.slice(min(rows_emitted - rows_seen, len(rows)))
                yield CsvBatch(
                    new_rows, malformed[malformed_emitted - malformed_seen :]
                )
                rows_seen, malformed_seen = rows_seen + len(rows), malformed_seen + len(
                    malformed
                )
                rows_emitted, malformed_emitted = max(rows_emitted, rows_seen), max(
                    malformed_emitted, malformed_seen
                )
            return
        except pa.ArrowInvalid:
            # Transcoding Latin-1 to UTF-8 at most doubles the size, so a larger block can't help.
            if block_bytes > 2 * file.size():
                raise
            block_bytes *= 4


def read_lines(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Return the header plus the data lines that start in a byte range. Adjacent ranges have no gaps or overlaps."""
    header = b""
    for line in _open_at_offset(file, 0):
        header += line
        if line.strip(b"\r\n"):
            break

    def find_next_line_start(offset: int) -> int:
        offset = min(offset, file.size())
        return (
            len(header)
            if offset <= len(header)
            else offset - 1 + len(_open_at_offset(file, offset - 1).readline())
        )

    aligned_start = find_next_line_start(start)
    aligned_end = find_next_line_start(end)
    return header + file.read_at(aligned_end - aligned_start, aligned_start)


def _parse_batches(
    file: pa.NativeFile, num_columns: int, block_bytes: int
) -> Iterator[CsvBatch]:
    column_names = [str(index) for index in range(num_columns)]
    malformed = []

    def handle_invalid_row(record: arrow_csv.InvalidRow) -> str:
        malformed.append(record.text)
        return "skip"

    def drain_malformed() -> list[str]:
        drained = malformed[:]
        del malformed[: len(drained)]
        return drained

    with arrow_csv.open_csv(
        file.get_stream(0, file.size()),
        arrow_csv.ReadOptions(
            column_names=column_names,
            use_threads=False,
            block_size=block_bytes,
            encoding=ENCODING,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()),
            null_values=MISSING_TOKENS,
            strings_can_be_null=True,
        ),
    ) as reader:
        for rows in reader:
            yield CsvBatch(rows, drain_malformed())
        if malformed:
            yield CsvBatch(
                pa.RecordBatch.from_pylist([], reader.schema), drain_malformed()
            )


def _open_at_offset(file: pa.NativeFile, offset: int) -> io.BufferedReader:
    return io.BufferedReader(file.get_stream(offset, file.size() - offset))
