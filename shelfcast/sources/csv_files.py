"""Parse CSV files into string columns, and split large files for parallel reads.

Spark's CSV reader maps columns by position across files, silently replaces invalid UTF-8, and
reads a multiline file in a single task. None of these behaviors suits delivered files, so fields
are parsed with Arrow's reader instead.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.session import shuffle_partitions
from shelfcast.sources.task_files import open_file

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal.
_QUOTED = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_ALL_QUOTES_CLOSED = re.compile(rb'(?:[^"]++|' + _QUOTED + rb")*+")
_FIRST_RECORD = re.compile(rb'(?:[^"\n]++|' + _QUOTED + rb")*+\n")

# Only LF and CRLF terminate a record, but Arrow also splits on a lone CR. Lone CRs are therefore
# escaped before parsing, as is the escape character itself.
_LONE_CR = re.compile(rb"\r(?!\n)")
_ESCAPE = b"\x1b"
_ESCAPED_ESCAPE = b"\x1be"
_ESCAPED_CR = b"\x1br"

_PROBE_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("length", pa.int64()),
        ("offset", pa.int64()),
        ("start_if_plain", pa.int64()),
        ("start_if_quoted", pa.int64()),
        ("ends_quoted_if_plain", pa.bool_()),
        ("ends_quoted_if_quoted", pa.bool_()),
    ]
)


def read_header(stream: BinaryIO) -> list[str]:
    """Return the header fields, leaving the stream positioned just after the header."""
    record = stream.readline().removeprefix(codecs.BOM_UTF8)
    while record in (b"\n", b"\r\n"):
        record = stream.readline()
    lines = [record]
    while not _ALL_QUOTES_CLOSED.fullmatch(record) and (line := stream.readline()):
        lines.append(line)
        record = b'"' + line
    if not record:
        return []
    text = _validate_and_escape(b"".join(lines))
    num_columns = re.sub(_QUOTED, b"", text).count(b",") + 1
    return [
        column[0].as_py()
        for column in _parse_with_arrow(text, num_columns, range(num_columns))
    ]


def parse_columns(
    records: bytes, num_columns: int, column_indices: Sequence[int]
) -> list[pa.Array]:
    """Parse selected columns from complete records, skipping empty lines and padding short records.

    Raises:
        ValueError: on invalid UTF-8, an unterminated quoted field, or a record with more than
            ``num_columns`` fields.
    """
    return _parse_with_arrow(_validate_and_escape(records), num_columns, column_indices)


def _validate_and_escape(records: bytes) -> bytes:
    records.decode()
    if not _ALL_QUOTES_CLOSED.fullmatch(records):
        raise ValueError("a quoted field is never closed")
    escaped = _LONE_CR.sub(_ESCAPED_CR, records.replace(_ESCAPE, _ESCAPED_ESCAPE))
    # Prepend a newline so Arrow does not treat a leading U+FEFF as a byte order mark.
    return b"\n" + escaped + b"\n"


def _parse_with_arrow(
    text: bytes, num_columns: int, column_indices: Sequence[int]
) -> list[pa.Array]:
    """Parse with Arrow, then pad and reparse any records rejected for having too few fields."""
    names = [str(index) for index in range(num_columns)]
    invalid_rows = []

    def collect_invalid_row(row: csv.InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    def parse(text: bytes) -> pa.Table:
        return csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(
                column_names=names, block_size=len(text) + 1, use_threads=False
            ),
            csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=collect_invalid_row
            ),
            csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()),
                include_columns=[names[index] for index in column_indices],
            ),
        )

    tables = [parse(text)]
    if any(row.actual_columns > num_columns for row in invalid_rows):
        raise ValueError("a record has more fields than the header")
    if invalid_rows:
        padded_rows = (
            f"\n{row.text}{',' * (num_columns - row.actual_columns)}"
            for row in invalid_rows
        )
        tables.append(parse("".join(padded_rows).encode()))
    columns = [column.combine_chunks() for column in pa.concat_tables(tables).columns]
    for escaped, unescaped in ((_ESCAPED_CR, b"\r"), (_ESCAPED_ESCAPE, _ESCAPE)):
        if escaped in text:
            columns = [
                pc.replace_substring(column, escaped, unescaped) for column in columns
            ]
    return columns


def split_at_record_boundaries(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split files (``path``, ``length``) into record-aligned byte ranges (``start``, ``end``).

    Whether a newline terminates a record depends on every preceding quote. Each byte range is
    therefore scanned independently for both initial states: inside and outside a quoted field.
    A window over each file's ranges then resolves the actual state of each range.
    """
    num_partitions = shuffle_partitions(files.sparkSession)
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(piece_bytes))

    def probe_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = [
                row | _probe_byte_range(piece_bytes=piece_bytes, **row)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(probes, _PROBE_SCHEMA)

    probes_df = (
        files.select("path", "length", F.explode(offsets).alias("offset"))
        .repartition(num_partitions)
        .mapInArrow(probe_ranges, from_arrow_schema(_PROBE_SCHEMA))
    )

    # A range either resets the quote state, or propagates the incoming state, possibly inverted.
    file_window = Window.partitionBy("path").orderBy("offset")
    reset_window = Window.partitionBy("path", "forced_so_far").orderBy("offset")
    resets_state = F.col("ends_quoted_if_plain") == F.col("ends_quoted_if_quoted")
    starts_quoted = F.lag("ends_quoted", default=False).over(file_window)
    start = F.when(starts_quoted, F.col("start_if_quoted")).otherwise(
        F.col("start_if_plain")
    )
    return (
        probes_df.withColumn(
            "forced_so_far", F.count_if(resets_state).over(file_window)
        )
        .withColumn(
            "ends_quoted",
            F.count_if("ends_quoted_if_plain").over(reset_window) % 2 == 1,
        )
        .withColumn("start", start)
        .where("start IS NOT NULL")
        .withColumn("end", F.coalesce(F.lead("start").over(file_window), "length"))
        .where("start < end")
        .select("path", "length", "start", "end")
        .repartition(num_partitions)
    )


def _probe_byte_range(path: str, length: int, offset: int, piece_bytes: int) -> dict:
    """Scan the lines that start within a byte range, for both initial quote states."""
    with open_file(path) as stream:
        start = _next_line_start(stream, offset)
        end = _next_line_start(stream, min(offset + piece_bytes, length))
        stream.seek(start)
        chunk = stream.read(end - start)
    if start == 0:
        chunk = chunk.removeprefix(codecs.BOM_UTF8)
    quoted_chunk = b'"' + chunk
    rest_of_record = _FIRST_RECORD.match(quoted_chunk)
    return {
        "start_if_plain": start,
        "start_if_quoted": start + rest_of_record.end() - 1 if rest_of_record else None,
        "ends_quoted_if_plain": not _ALL_QUOTES_CLOSED.fullmatch(chunk),
        "ends_quoted_if_quoted": not _ALL_QUOTES_CLOSED.fullmatch(quoted_chunk),
    }


def _next_line_start(stream: BinaryIO, position: int) -> int:
    if position == 0:
        return 0
    return stream.seek(position - 1) + len(stream.readline())
