"""Builders for synthetic CSV and XLSX files, and a reference reader for simple workbooks."""

import csv
import io
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

import numpy as np

from shelfcast.sources.landing import SOURCE_HEADERS

HEADER = list(SOURCE_HEADERS)

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """The attributes and content of a cell as XML, such as ``t="b"><v>1</v>``."""


def record(**overrides) -> list:
    """Return the eight business column values of an invoice line, in ``HEADER`` order."""
    defaults = [
        "1001",
        "A1",
        "RED MUG",
        "2",
        "2024-03-01 09:00:00",
        "2.50",
        "7.0",
        "Norland",
    ]
    return list((dict(zip(SOURCE_HEADERS.values(), defaults)) | overrides).values())


def csv_bytes(records, header=HEADER, ending="\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows([header, *records])
    return buffer.getvalue().encode()


def workbook_bytes(
    sheets: dict[str, list], *, shared_strings=True, date1904=False
) -> bytes:
    """Build an XLSX workbook from strings, numbers, datetimes, ``RawCell`` or None (no cell).

    Cell style 1 is a built-in date format, 2 a custom date format and 3 a custom non-date format.
    """
    strings: dict[str, int] = {}
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return f's="1"><v>{(value - epoch).total_seconds() / 86400!r}</v>'
        if not isinstance(value, str):
            return f"><v>{value:.17g}</v>"
        if shared_strings:
            return f't="s"><v>{strings.setdefault(value, len(strings))}</v>'
        return f't="inlineStr"><is>{_text_element(value)}</is>'

    def render_row(row_number: int, values) -> str:
        non_null = (
            (col, v) for col, v in zip(ascii_uppercase, values) if v is not None
        )
        cells = "".join(
            f'<c r="{col}{row_number}" {render_cell(v)}</c>' for col, v in non_null
        )
        return f"<row>{cells}</row>"

    parts, sheets_xml, rels_xml = {}, "", ""
    for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
        # Number the parts in reverse sheet order to simulate reordered tabs.
        part = f"worksheets/sheet{len(sheets) - sheet_id + 1}.xml"
        body = "".join(
            render_row(*numbered_row) for numbered_row in enumerate(rows, start=1)
        )
        parts[part] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="rId{sheet_id}" Target="{part}"/>'
    parts["workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{RELATIONSHIPS_NS}">{rels_xml}</Relationships>'
    )
    parts["styles.xml"] = (
        f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>"
    )
    if strings:
        items = "".join(f"<si>{_text_element(value)}</si>" for value in strings)
        parts["sharedStrings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{items}</sst>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}", xml)
    return buffer.getvalue()


def read_workbook_naively(content: bytes) -> dict[str, list[dict[str, str]]]:
    """Read each sheet's rows as strings by column letter. Styled numbers are treated as dates."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_text(node) -> str:
        return getattr(node, "data", "") + "".join(map(extract_text, node.childNodes))

    def parse_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        text = extract_text(cell)
        if cell_type:
            return strings[int(text)] if cell_type == "s" else text
        if cell.getAttribute("s"):
            return str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(text) * 86400))
            )
        return np.format_float_positional(float(text), trim="-")

    strings = [extract_text(item) for item in find_elements("sharedStrings.xml", "si")]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    return {
        sheet.getAttribute("name"): [
            {cell.getAttribute("r")[0]: parse_cell(cell) for cell in row.childNodes}
            for row in find_elements(parts[sheet.getAttribute("r:id")], "row")
        ]
        for sheet in find_elements("workbook.xml", "sheet")
    }


def _text_element(value: str) -> str:
    return '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"
