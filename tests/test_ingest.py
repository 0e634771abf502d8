"""Tests for file ingestion. All test files, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast import Warehouse
from shelfcast.errors import LoadRejectedError, ShelfcastError, TableNotEmptyError
from shelfcast.plans.ingest import ingest, load_with_quarantine
from shelfcast.schemas import BUSINESS_COLUMNS
from shelfcast.session import create_small_df
from shelfcast.sources import landing, workbooks
from shelfcast.sources.csv_files import (
    parse_columns,
    read_header,
    split_at_record_boundaries,
)
from shelfcast.sources.deliveries import land_deliveries, with_file_provenance
from shelfcast.sources.landing import ReadOptions
from shelfcast.sources.task_files import list_files
from shelfcast.sources.workbooks import Workbook
from tests.support.files import HEADER, RawCell, csv_bytes, record, workbook_bytes
from tests.support.rows import create_text_df, text_row

TYPED_ROW = (
    "1001",
    "A1",
    "RED MUG",
    2,
    datetime(2024, 3, 1, 9),
    Decimal("2.5"),
    "7.0",
    "Norland",
)
VALID_CSV = csv_bytes([record()])


def row_with_description(text):
    return (*TYPED_ROW[:2], text, *TYPED_ROW[3:])


def csv_with_description(raw_field: bytes) -> bytes:
    return VALID_CSV.replace(b"RED MUG", raw_field)


LOADABLE_FILES = {
    "source_style.csv": (VALID_CSV, [TYPED_ROW]),
    "plain_style.CSV": (csv_bytes([record()], BUSINESS_COLUMNS), [TYPED_ROW]),
    "mixed_style.csv": (
        csv_bytes([record()], ["Invoice", *BUSINESS_COLUMNS[1:]]),
        [TYPED_ROW],
    ),
    "reordered.csv": (
        csv_bytes([["T1", *record()[::-1]]], ["Till", *HEADER[::-1]]),
        [TYPED_ROW],
    ),
    "bom_crlf.csv": (
        b"\xef\xbb\xbf" + csv_bytes([record()] * 2, ending="\r\n"),
        [TYPED_ROW] * 2,
    ),
    "empty_lines.csv": (b"\n" + VALID_CSV.replace(b"\n", b"\n\r\n\n"), [TYPED_ROW]),
    "no_last_ending.csv": (VALID_CSV.rstrip(), [TYPED_ROW]),
    "header_only.csv": (csv_bytes([]), []),
    "short_record.csv": (
        csv_bytes([record()[:4]]),
        [(*TYPED_ROW[:4], None, None, None, None)],
    ),
    "quoted.csv": (
        csv_with_description(b'"A, ""B""\r\n\nC"'),
        [row_with_description('A, "B"\r\n\nC')],
    ),
    "literal.csv": (
        csv_with_description(b' 9" \\N\\ A\rB '),
        [row_with_description(' 9" \\N\\ A\rB ')],
    ),
    "long_note.csv": (
        csv_with_description(b"x" * 300_000),
        [row_with_description("x" * 300_000)],
    ),
    "sub folder/nested.csv": (VALID_CSV, [TYPED_ROW]),
    "_export.csv": (VALID_CSV, [TYPED_ROW]),
    ".hidden.csv": (VALID_CSV, [TYPED_ROW]),
    "_old/deep/below.csv": (VALID_CSV, [TYPED_ROW]),
    "sales 12:30.csv": (VALID_CSV, [TYPED_ROW]),
    "sales[1] 100%.csv": (VALID_CSV, [TYPED_ROW]),
    "n" * 246 + ".csv": (VALID_CSV, [TYPED_ROW]),
    "quoted_header.csv": (
        csv_bytes([["x", *record()]], ['a,\n"b"', *HEADER]),
        [TYPED_ROW],
    ),
    "shared.xlsx": (
        workbook_bytes(dict.fromkeys("AB", [HEADER, record()])),
        [TYPED_ROW] * 2,
    ),
    "inline.XLSX": (
        workbook_bytes({"A": [HEADER, record()]}, shared_strings=False),
        [TYPED_ROW],
    ),
    "numbers.xlsx": (
        workbook_bytes(
            {
                "A": [
                    HEADER,
                    [1001, "A1", None, 2.0, TYPED_ROW[4], 2.5, 7.0, TYPED_ROW[7], "x"],
                ]
            }
        ),
        [("1001", "A1", None, *TYPED_ROW[3:6], "7", "Norland")],
    ),
    "always_renamed.xlsx": (
        workbook_bytes({"A": [["invoice", *HEADER[1:]], record()]}),
        [TYPED_ROW],
    ),
    "spare_sheets.xlsx": (
        workbook_bytes(
            {"Blank": [], "Notes": [["no data"]], "A": [HEADER, [], record()]}
        ),
        [TYPED_ROW],
    ),
}

REJECTED_FILES = {
    "zero_bytes.csv": (b"", "empty"),
    "blank.csv": (b"\n\n", "missing columns"),
    "not_renamed.csv": (
        csv_bytes([record()], ["invoice", *HEADER[1:]]),
        "missing columns",
    ),
    "header_only_short.csv": (csv_bytes([], HEADER[:7]), "missing columns: country"),
    "latin1.csv": (VALID_CSV + b"1002,A1,CAF\xc9\n", "UTF-8"),
    "long_record.csv": (csv_bytes([record(), [*record(), ""]]), "more fields"),
    "open_quote.csv": (csv_with_description(b'"OPEN'), "never closed"),
    "bad_value.csv": (csv_bytes([record(), record(price="2,95")]), "price: '2,95'"),
    "cut_off.xlsx": (workbook_bytes({"A": [HEADER, record()]})[:-40], "unreadable"),
    "really_csv.xlsx": (VALID_CSV, "unreadable"),
    "second_sheet_short.xlsx": (
        workbook_bytes({"A": [HEADER, record()], "B": [HEADER[1:], record()[1:]]}),
        "missing columns: invoice",
    ),
    "second_sheet_bad.xlsx": (
        workbook_bytes({"A": [HEADER, record()], "B": [HEADER, record(quantity=1.5)]}),
        "quantity: '1.5'",
    ),
}


def place(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def parse_records(content: bytes, num_columns: int) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_pylist()
                for column in parse_columns(content, num_columns, range(num_columns))
            )
        )
    )


@pytest.fixture(scope="module", params=[64 << 20, 100], ids=["whole", "in_pieces"])
def outcome(request, spark, tmp_path_factory):
    """Ingest all the files above in one load and return the report and the raw rows."""
    files = {name: case[0] for name, case in (LOADABLE_FILES | REJECTED_FILES).items()}
    folder = place(
        tmp_path_factory.mktemp("landing"),
        files | {"a.csv.bak": VALID_CSV, "b.txt": b""},
    )
    warehouse = Warehouse.temporary(spark)
    result = ingest(warehouse, folder, options=ReadOptions(piece_bytes=request.param))
    return {
        row.file_name: row for row in result.report.collect()
    }, warehouse.raw.read().collect()


@pytest.mark.parametrize("path", LOADABLE_FILES)
def test_file_is_loaded(outcome, path):
    (report, raw_rows), name, expected = (
        outcome,
        path.split("/")[-1],
        LOADABLE_FILES[path][1],
    )
    assert [row[:8] for row in raw_rows if row.source_file == name] == expected
    assert (report[name].status, report[name].rows_loaded) == ("loaded", len(expected))
    assert report[name].sheets_loaded == len(
        {r.source_sheet for r in raw_rows if r.source_file == name}
    )


@pytest.mark.parametrize("name", REJECTED_FILES)
def test_invalid_file_is_rejected_without_partial_load(outcome, name):
    report, raw_rows = outcome
    assert not [row for row in raw_rows if row.source_file == name]
    assert (report[name].status, report[name].rows_loaded) == ("refused", 0)
    assert REJECTED_FILES[name][1] in report[name].reason


def test_load_reports_unsupported_extensions_and_uses_single_timestamp(outcome):
    report, raw_rows = outcome
    assert report["a.csv.bak"].status == report["b.txt"].status == "unsupported"
    assert sum(row.rows_loaded for row in report.values()) == len(raw_rows)
    assert len({row.loaded_at for row in raw_rows}) == 1


def test_load_modes(warehouse, tmp_path):
    single_file = place(tmp_path / "one", {"one.csv": VALID_CSV}) + "/one.csv"
    mixed_folder = place(
        tmp_path / "two", {"two.csv": csv_bytes([record()] * 2), "bad.csv": b"x"}
    )

    def get_source_files():
        return sorted(row.source_file for row in warehouse.raw.read().collect())

    assert ingest(warehouse, single_file).rows_loaded == 1
    with pytest.raises(TableNotEmptyError, match="already has 1 rows"):
        ingest(warehouse, mixed_folder)
    with pytest.raises(LoadRejectedError, match="bad.csv"):
        ingest(warehouse, mixed_folder, "append", all_or_nothing=True)
    with pytest.raises(LoadRejectedError):
        ingest(warehouse, f"{mixed_folder}/bad.csv", "replace")
    assert get_source_files() == ["one.csv"]

    ingest(warehouse, mixed_folder, "append")
    assert get_source_files() == ["one.csv", "two.csv", "two.csv"]
    assert ingest(warehouse, single_file, "replace").rows_removed == 3
    assert get_source_files() == ["one.csv"]
    assert warehouse.load_log.read().count() == 4


@pytest.mark.parametrize("name", ["_export.csv", "sales[1].csv", "sales 12:30.csv"])
def test_explicit_file_path_with_special_characters_is_loaded(
    warehouse, tmp_path, name
):
    source = f"{place(tmp_path / 'in', {name: VALID_CSV})}/{name}"
    assert ingest(warehouse, source, "replace").rows_loaded == 1


def test_replace_from_empty_folder_preserves_existing_rows(warehouse, tmp_path):
    ingest(warehouse, place(tmp_path / "in", {"a.csv": VALID_CSV}))
    (tmp_path / "empty").mkdir()
    with pytest.raises(LoadRejectedError, match="none was found"):
        ingest(warehouse, str(tmp_path / "empty"), "replace")
    assert warehouse.raw.read().count() == 1


def test_report_preserves_original_delivery_file_names(spark, warehouse, tmp_path):
    names = [
        "é" * 300 + ".csv",
        "../a/b:c*.CSV",
        ".csv",
        "w.csv._COPYING_",
        "",
        "a.csv\n",
    ]
    rows = [(delivery_id, name, VALID_CSV) for delivery_id, name in enumerate(names)]
    deliveries = create_small_df(
        spark, rows, "delivery_id bigint, file_name string, content binary"
    )
    folder = place(tmp_path / "in", {".delivery~0~7.draft": VALID_CSV[:9]})
    land_deliveries(deliveries, folder)
    report = ingest(
        warehouse, folder, options=ReadOptions(deliveries=deliveries)
    ).report
    expected = [
        (n, name, "loaded" if n < 3 else "unsupported") for n, name in enumerate(names)
    ]
    assert (
        sorted(report.select("delivery_id", "file_name", "status").collect())
        == expected
    )
    assert {row.source_file for row in warehouse.raw.read().collect()} == set(names[:3])


def test_corrupt_workbooks_do_not_fail_the_load(warehouse, tmp_path):
    content = workbook_bytes({"A": [HEADER, record()]})
    central_dir_offset = content.index(b"PK\x01\x02")
    bit_flips = [(offset, offset % 8) for offset in range(0, len(content), 5)]
    bit_flips += [
        (offset, bit)
        for offset in range(central_dir_offset, central_dir_offset + 46)
        for bit in range(8)
    ]
    files = {
        f"{offset}-{bit}.xlsx": content[:offset]
        + bytes([content[offset] ^ 1 << bit])
        + content[offset + 1 :]
        for offset, bit in bit_flips
    }
    for compression in (12, 14):
        files[f"{compression}.xlsx"] = content.replace(
            b"\x14\0\0\0\x08", b"\x14\0\0\0%c" % compression
        )
    report = ingest(
        warehouse, place(tmp_path / "in", files | {"good.csv": VALID_CSV})
    ).report
    statuses = dict(report.select("file_name", "status").collect())
    assert len(statuses) == len(files) + 1 and set(statuses.values()) == {
        "loaded",
        "refused",
    }
    assert [statuses[name] for name in ("good.csv", "12.xlsx")] == ["loaded", "refused"]


def test_hadoop_only_filesystem_fails_fast(spark, warehouse, tmp_path):
    folder = place(tmp_path / "in", {"a.csv": VALID_CSV})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./in", f"file://{folder}"
    )
    with pytest.raises(ShelfcastError, match="cannot reach"):
        ingest(warehouse, "viewfs://test/in")


def test_invalid_arguments_write_nothing(warehouse, tmp_path):
    with pytest.raises(ValueError, match="apend"):
        ingest(warehouse, place(tmp_path / "in", {"a.csv": VALID_CSV}), "apend")
    with pytest.raises(FileNotFoundError):
        ingest(warehouse, str(tmp_path / "nowhere"))
    assert not (tmp_path / "warehouse").exists()


def test_custom_header_mapping(warehouse, tmp_path):
    headers = {name.upper(): name for name in BUSINESS_COLUMNS}
    folder = place(tmp_path / "in", {"a.csv": csv_bytes([record()], list(headers))})
    assert (
        ingest(warehouse, folder, options=ReadOptions(headers=headers)).rows_loaded == 1
    )


def test_custom_timestamp_formats(warehouse, tmp_path):
    timestamps = {
        " 3/10/2024 2:30 ": datetime(2024, 3, 10, 2, 30),
        "31.12.1969": datetime(1969, 12, 31),
        "2024-03-01 09:00:00": datetime(2024, 3, 1, 9),
    }
    files = {
        "good.csv": csv_bytes(record(invoice_date=text) for text in timestamps),
        "bad.csv": csv_bytes([record(invoice_date="2/30/2024 9:00")]),
    }
    options = ReadOptions(time_formats=("M/d/yyyy H:mm", "dd.MM.yyyy"))
    assert (
        ingest(warehouse, place(tmp_path / "in", files), options=options).files_skipped
        == 1
    )
    assert {row.invoice_date for row in warehouse.raw.read().collect()} == set(
        timestamps.values()
    )


def test_only_invalid_rows_are_quarantined(spark, warehouse):
    rows = [text_row(), text_row(price=" x ", country="NA"), text_row(price="NA")]
    assert load_with_quarantine(warehouse, create_text_df(spark, rows)) == (2, 1)
    quarantined = warehouse.quarantine.read().select("row_id", "price", "country")
    assert quarantined.first() == (1, " x ", "NA")
    assert {row.price for row in warehouse.raw.read().collect()} == {
        Decimal("2.5"),
        None,
    }


def test_csv_splits_cover_each_record_exactly_once(spark, tmp_path):
    rng = random.Random(1)
    fields = ["a", "", '9" x', '"q"', '"a\nb"', '"\n"', '"""\n"",\n"']
    fields += ['",\n\n\n\n\n\n\n\n\n,"', "é"]
    files = {
        f"{file_index}.csv": "".join(
            ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n"])
            for _ in range(60)
        ).encode()
        for file_index in range(8)
    }
    splits = split_at_record_boundaries(
        list_files(spark, place(tmp_path, files)), 7
    ).collect()

    for name, content in files.items():
        byte_ranges = sorted(
            (row.start, row.end) for row in splits if row.path.endswith(name)
        )
        records = [
            r
            for start, end in byte_ranges
            for r in parse_records(content[start:end], 3)
        ]
        assert len(byte_ranges) > 30
        assert records == list(
            map(tuple, csv.reader(io.StringIO(content.decode(), newline="")))
        )


@pytest.mark.parametrize("shares", [1, 2, 7, 500])
def test_workbook_splits_cover_each_row_exactly_once(monkeypatch, shares):
    monkeypatch.setattr(workbooks, "_BLOCK_BYTES", 90)
    fake_row_end_tags = "<!-- </row> --><![CDATA[</row>" + "x" * 99 + "]]>"
    cell_with_fake_tags = RawCell(f't="inlineStr"><is><t>{fake_row_end_tags}</t></is>')
    sheets = {
        "Long": [
            [],
            [],
            ["n", "note"],
            *([n, cell_with_fake_tags if n % 9 == 0 else "a"] for n in range(60)),
        ],
        "Empty": [],
        "Short": [["m"], [60]],
    }
    content, actual = workbook_bytes(sheets), []
    for start, end in pairwise(range(shares + 1)):
        for name, rows in Workbook(io.BytesIO(content)).sheets(
            start / shares, end / shares
        ):
            header, *data = list(rows) or [None]
            actual += [(name, header[1], cells[1]) for cells in data]
    assert actual == [*(("Long", "n", str(n)) for n in range(60)), ("Short", "m", "60")]


def test_large_workbook_is_loaded_by_multiple_tasks(warehouse, tmp_path):
    rows = [record(quantity=n) for n in range(3000)]
    files = {
        "big.xlsx": workbook_bytes(
            {"A": [HEADER, *rows[:2000]], "B": [HEADER, *rows[2000:]]}
        ),
        "bad.xlsx": workbook_bytes({"A": [HEADER, *rows, [RawCell("><unclosed>")]]}),
    }
    folder = place(tmp_path / "in", files)
    options = ReadOptions(piece_bytes=100_000)
    source_files = with_file_provenance(list_files(warehouse.spark, folder), None)
    records = landing.decode_files(source_files, options).filter(
        "source_file = 'big.xlsx'"
    )
    partition_ids = (
        records.dropna(subset="invoice").selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids.count() > 1

    assert ingest(warehouse, folder, options=options).files_skipped == 1
    loaded = warehouse.raw.read().select("quantity", "source_sheet").collect()
    assert sorted(loaded) == [(n, "A" if n < 2000 else "B") for n in range(3000)]


FIELDS = st.text(st.sampled_from('aer ,"\\\n\ré\0\x1b\ufeff'))


@given(st.lists(st.lists(FIELDS, min_size=2, max_size=4)))
@settings(deadline=None)
def test_arbitrary_csv_records_round_trip(records):
    stream = io.BytesIO(csv_bytes(records, ending="\r\n"))
    assert read_header(stream) == HEADER
    padded_records = [(*fields, "", "")[:4] for fields in records]
    assert sorted(parse_records(stream.read(), 4)) == sorted(padded_records)


@pytest.mark.parametrize("date1904", [False, True])
@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (2.45, "2.45"),
        (-3.0, "-3"),
        (1e-7, "0.0000001"),
        (1e21, "1" + "0" * 21),
        (RawCell("><v>-0</v>"), "0"),
        (datetime(2024, 12, 31, 23, 59, 59, 600_000), "2025-01-01 00:00:00"),
        (datetime(2024, 3, 1, 9, 7, 0, 400_000), "2024-03-01 09:07:00"),
        (RawCell('s="3"><v>1.5</v>'), "1.5"),
        (RawCell('t="d"><v>2024-03-01T09:00:00Z</v>'), "2024-03-01 09:00:00"),
        (RawCell('t="b"><v>1</v>'), "True"),
        (RawCell('t="e"><v>#N/A</v>'), "#N/A"),
        (RawCell('t="str"><f>A1</f><v>007</v>'), "007"),
        (
            RawCell(
                't="inlineStr"><is><r><t>A</t></r><r><t>B</t></r><rPh><t>x</t></rPh></is>'
            ),
            "AB",
        ),
        (" a\r\n<b> ", " a\r\n<b> "),
    ],
)
def test_cells_are_converted_to_text(cell, text, date1904):
    workbook = Workbook(
        io.BytesIO(workbook_bytes({"A": [[None, cell]]}, date1904=date1904))
    )
    assert [(name, list(rows)) for name, rows in workbook.sheets()] == [
        ("A", [{2: text}])
    ]


def test_custom_date_format_is_recognised():
    workbook = Workbook(
        io.BytesIO(workbook_bytes({"A": [[RawCell('s="2"><v>45352.5</v>')]]}))
    )
    assert [list(rows) for _, rows in workbook.sheets()] == [
        [{1: "2024-03-01 12:00:00"}]
    ]
